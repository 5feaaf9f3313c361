"""Incremental updates of movie effects, user effects and latent factors from the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions import alias_columns
from ratewise.functions.dates import received_week
from ratewise.functions.numeric import snap_to_zero
from ratewise.functions.ratings import USER_ITEM_KEY, is_usable, is_delete_event
from ratewise.functions.statistics import prediction_error
from ratewise.operators import merging
from ratewise.operators.effects import (
    DEFAULT_PENALTY,
    ITEM,
    USER,
    EffectModel,
    fit_effects,
)
from ratewise.operators.factors import FactorModel, fit_factors, gradient_step
from ratewise.operators.joins import lookup
from ratewise.runtime import materialize, releasing_shuffles, scratch_scope, union_all
from ratewise.sources.catalog import SCHEMAS, Catalog
from ratewise.sources.output import Output
from ratewise.sources.periods import Period, split_into_periods
from ratewise.sources.tables import AppendTable, UpsertTable, RunningSumTable
from ratewise.streaming.changes import capture_version_changes
from ratewise.streaming.runner import run_available_batches, read_usable_events

ITEM_SUM_SCHEMA = "item_id bigint, n bigint, total double"
USER_EFFECT_SCHEMA = "user_id bigint, n_stored bigint, n_new bigint, b_u double"


def _compute_item_deltas(changes_df: DataFrame) -> DataFrame:
    """Return the delta in the item's rating count and total for each changed user-item pair."""
    return changes_df.selectExpr(
        "item_id",
        "bigint(new.rating IS NOT NULL) - bigint(old.rating IS NOT NULL) AS n",
        "coalesce(new.rating, 0) - coalesce(old.rating, 0) AS total",
    )


def _get_item_sums_table(output: Output) -> RunningSumTable:
    return RunningSumTable(
        output.spark, output.path("live_item_sums"), ITEM_SUM_SCHEMA, ["item_id"]
    )


def read_live_item_effects(output: Output) -> DataFrame:
    """Return ``(item_id, n, b_i)`` as of the latest batch of ``stream_item_effects``, even while it is running.

    Every event shifts the global mean and therefore every effect. The table stores running sums instead,
    so each batch only adds its own deltas, and the mean is applied at read time.
    """
    sums_df = materialize(_get_item_sums_table(output).read().filter("n > 0"))
    mu = sums_df.selectExpr("sum(total) / sum(n)").scalar()
    effects_df = sums_df.withColumn(
        "b_i", (F.col("total") - F.col("n") * mu) / (F.col("n") + DEFAULT_PENALTY)
    )
    return effects_df.select("item_id", "n", snap_to_zero("b_i"))


def stream_item_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each movie's regularized ``b_i`` over the feed's current ratings, handling updates and deletes.

    Current ratings are kept in Spark's state store. Each batch touches only its own user-item pairs, and only
    the resulting changes are applied to the item sums. Duplicate and superseded events have no effect.
    """
    output = Output(spark, output_dir)
    sums_table = _get_item_sums_table(output)
    events_df = (
        Catalog(spark, data_dir)
        .stream("rating_feed")
        .filter(is_usable() | is_delete_event())
    )

    def write_batch(changes_df: DataFrame, batch_id: int) -> None:
        sums_table.add(_compute_item_deltas(changes_df), batch_id)

    run_available_batches(
        capture_version_changes(
            events_df, USER_ITEM_KEY, F.struct(*merging.PRECEDENCE)
        ),
        write_batch,
        output,
        "live_item_sums",
    )
    return read_live_item_effects(output)


def _fold_in_user_effects(new_sums_df: DataFrame, model: EffectModel) -> DataFrame:
    """Compute user effects by combining residual sums from the feed and from the training data of ``model``."""
    # Semi-join to the batch's users first to avoid shuffling all users for a small batch.
    stored_df = model.effects[USER].join(new_sums_df, "user_id", "left_semi")
    return (
        new_sums_df.join(
            stored_df.selectExpr("user_id", "n AS n_stored", "s AS s_stored"),
            "user_id",
            "left",
        )
        .fillna(0, ["n_stored", "s_stored"])
        .withColumn(
            "b_u", F.expr(f"(s_stored + s_new) / (n_stored + n_new + {model.penalty}D)")
        )
        .select("user_id", "n_stored", "n_new", snap_to_zero("b_u"))
    )


def stream_user_fold_in(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update user effects as live ratings arrive, without waiting for the next full refit.

    Returns one row per user with a usable event: ``b_u`` over their ``n_stored`` historical and ``n_new``
    live ratings. The global mean and the item effects are frozen after the first run.
    """
    catalog = Catalog(spark, data_dir)
    output = Output(spark, output_dir, resume=True)
    table = UpsertTable(
        spark, output.path("live_user_effects"), USER_EFFECT_SCHEMA, ["user_id"]
    )
    model = output.stage_model(
        "frozen_model",
        EffectModel,
        lambda: fit_effects(catalog.usable_ratings(), terms=[ITEM, USER]),
    )
    residual = prediction_error(model.prediction(depth=1, fallback=True))
    item_effects_df = model.effects[ITEM].select("item_id", "b_i")
    events_df = lookup(
        read_usable_events(catalog),
        item_effects_df,
        "item_id",
        like=catalog.table("rating_feed"),
    )
    running_sums_df = events_df.groupBy("user_id").agg(
        *alias_columns(n_new="count(*)", s_new=F.sum(residual))
    )

    def write_batch(updated_sums_df: DataFrame, batch_id: int) -> None:
        table.upsert(_fold_in_user_effects(updated_sums_df, model), batch_id)

    run_available_batches(running_sums_df, write_batch, output, "live_user_effects")
    return table.read()


def _apply_gradient_steps(
    start: FactorModel, table: UpsertTable, weeks: dict[int, Period]
) -> None:
    """Upsert one gradient step per week, looking keys up once and carrying each row forward to its next step."""
    spark, key_columns = table.spark, list(table.keys)
    unpivot_expr = "stack(2, 'user', user_id, 'item', item_id) AS (kind, key_id)"
    key_steps_df = union_all(
        week.events.selectExpr(unpivot_expr, f"{step} AS step")
        for step, week in weeks.items()
    )
    schedule_df = materialize(
        key_steps_df.repartition(*key_columns)
        .groupBy(*key_columns)
        .agg(*alias_columns(steps="sort_array(collect_set(step))"))
    )
    pending_dfs = [
        materialize(
            table.read(near=schedule_df)
            .join(schedule_df, key_columns)
            .selectExpr("* EXCEPT (steps)", "steps[0] AS due")
        )
    ]
    for step, week in weeks.items():
        with scratch_scope(spark):
            updated_model = gradient_step(
                start.with_rows(
                    union_all(pending_dfs).filter(f"due = {step}").drop("due")
                ),
                week.events,
            )
            table.upsert(updated_model.as_rows(), step, week.history)
        next_steps_df = schedule_df.select(
            *key_columns,
            *alias_columns(
                due=f"get(steps, int(nullif(array_position(steps, {step}), 0)))"
            ),
        )
        pending_dfs.append(
            materialize(
                table.upserted_by(step).join(
                    next_steps_df.filter("due IS NOT NULL"), key_columns
                )
            )
        )


def stream_factor_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update a factor model from the feed, with one gradient step per UTC week of ``received_at``.

    The factors are initialized by fitting the historical ratings. Users and items share one table, so each
    step updates both atomically. Returns that table: ``(kind, key_id, n, bias, f1, ...)``. The result depends
    only on the events, not their delivery: when a week gains events, steps are recomputed from that week on.
    """
    catalog = Catalog(spark, data_dir)
    output = Output(spark, output_dir, resume=True)
    initial_model = output.stage_model(
        "starting_factors", FactorModel, lambda: fit_factors(catalog.usable_ratings())
    )
    events_table = AppendTable(
        spark, output.path("factor_events"), SCHEMAS["rating_feed"]
    )
    run_available_batches(
        read_usable_events(catalog), events_table.append, output, "factor_events"
    )

    weeks = split_into_periods(events_table.read(), received_week())
    schema = initial_model.as_rows().schema.toDDL()
    valid_tags = {week.history for week in weeks}
    table = UpsertTable(
        spark,
        output.path("live_factors"),
        schema,
        ["kind", "key_id"],
        only_tags=valid_tags,
    )
    table.seed(initial_model.as_rows())
    if pending_weeks := {
        step: weeks[step] for step in range(table.next_batch(), len(weeks))
    }:
        with scratch_scope(spark), releasing_shuffles(spark):
            _apply_gradient_steps(initial_model, table, pending_weeks)
    return table.read()
