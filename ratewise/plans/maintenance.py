"""Jobs that incrementally update the stored ratings, the movie table and the model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions import alias_columns
from ratewise.functions.dates import received_month
from ratewise.functions.ratings import USER_ITEM_KEY, RATING_COLUMNS, is_usable
from ratewise.functions.statistics import rmse
from ratewise.operators import merging
from ratewise.operators.effects import ITEM, USER, fit_effects
from ratewise.operators.evaluation import fit_summary_columns
from ratewise.operators.joins import filter_known_rows
from ratewise.runtime import (
    IterationCheckpointer,
    map_concurrently,
    materialize,
    scratch_scope,
    union_all,
)
from ratewise.sources.catalog import MOVIE_SCHEMA, RATING_SCHEMA, Catalog
from ratewise.sources.output import Output
from ratewise.sources.periods import Period, split_into_periods
from ratewise.sources.tables import AppendTable, UpsertTable, read_parquet_dirs

APPENDED_SCHEMA = f"event_id bigint, {RATING_SCHEMA}, received_month date"
REFRESH_SCHEMA = "refresh_month date, n_fit bigint, n_users bigint, n_items bigint, mu double, rmse double"


def _merge_periods(target: UpsertTable, periods: list[Period]) -> None:
    """Upsert one batch per period, scanning the target table only once for the keys of all periods."""
    event_keys = union_all(period.events.select(*USER_ITEM_KEY) for period in periods)
    affected_rows = target.read(near=event_keys).join(
        event_keys, list(USER_ITEM_KEY), "left_semi"
    )
    checkpointer = IterationCheckpointer(target.spark)
    for period in periods:
        affected_rows = checkpointer.store(affected_rows)
        batch = target.next_batch()
        with scratch_scope(target.spark):
            target.upsert(
                merging.winning_events(affected_rows, period.events),
                batch,
                period.digest,
            )
        upserted_rows = target.upserted_by(batch)
        affected_rows = affected_rows.join(
            upserted_rows, list(USER_ITEM_KEY), "left_anti"
        ).unionByName(upserted_rows)


def upsert_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the rating feed into a table of current ratings per user and movie, seeded from the history.

    Returns the rating with the latest ``ts`` unless it was deleted, with its origin in ``source``.
    Each month of the feed is merged atomically. Later runs merge only the months that have new events,
    however late those events arrive.
    """
    catalog = Catalog(spark, data_dir)
    target = UpsertTable(
        spark,
        Output(spark, output_dir).path("current_ratings"),
        merging.STANDING_SCHEMA,
        USER_ITEM_KEY,
    )
    target.seed(merging.as_standing(catalog.usable_ratings()))
    merged_versions = target.changes.versions.tagged()
    months = split_into_periods(catalog.table("rating_feed"), received_month())
    if pending := [month for month in months if month.digest not in merged_versions]:
        with scratch_scope(spark):
            _merge_periods(target, pending)
    current_ratings = target.read().filter(F.isnotnull("rating"))
    return current_ratings.selectExpr(
        *RATING_COLUMNS, "if(event_id IS NULL, 'stored', 'feed') AS source"
    )


def upsert_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the editors' corrections and additions into the movie table.

    Returns the full table, with each movie's ``status`` relative to ``movies``: inserted, updated or
    unchanged. Only changed movies are written, so merging the same edits again is a no-op.
    """
    catalog = Catalog(spark, data_dir)
    path = Output(spark, output_dir).path("current_movies")
    target = UpsertTable(spark, path, f"{MOVIE_SCHEMA}, status string", ["item_id"])
    target.seed(catalog.movies().withColumn("status", F.lit("unchanged")))
    edits = catalog.table("movie_edits")
    changed_movies = merging.edited_movies(target.read(near=edits), edits)
    target.upsert(
        merging.with_status(changed_movies, catalog.movies()), target.next_batch()
    )
    return target.read()


def refresh_model_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the standard model at the end of each month of the feed, and keep every version.

    Returns one row per ``refresh_month`` with the model's size and its ``rmse`` on a fixed set of known
    probes. The training data is the history, read in place, plus each month's events, appended exactly
    once. Later runs resume with the months that have no model yet; late-arriving events trigger a refit
    of their month and all subsequent months.
    """
    catalog = Catalog(spark, data_dir)
    output = Output(spark, output_dir)
    history = catalog.usable_ratings()
    movies = catalog.movies()
    append_table = AppendTable(spark, output.path("appended_ratings"), APPENDED_SCHEMA)
    model_versions = output.versions("monthly_models")
    months = split_into_periods(catalog.table("rating_feed"), received_month())

    batch_dirs = append_table.versions.tagged()
    for month in months:
        if month.digest not in batch_dirs:
            month_dirs = [
                batch_dir
                for digest, batch_dir in batch_dirs.items()
                if digest.startswith(str(month.start))
            ]
            events = (
                month.events.filter(is_usable())
                .select("event_id", *RATING_COLUMNS)
                .distinct()
            )
            new_events = events.join(
                read_parquet_dirs(spark, month_dirs, APPENDED_SCHEMA),
                "event_id",
                "left_anti",
            )
            append_table.append(
                new_events.withColumn("received_month", F.lit(month.start)),
                append_table.next_batch(),
                month.digest,
            )

    def retrain_model(versioned_month: tuple[int, Period]) -> None:
        version, month = versioned_month
        events = (
            append_table.read()
            .filter(F.col("received_month") <= month.start)
            .select(*RATING_COLUMNS)
        )
        model = fit_effects(history.unionByName(events), movies)
        summary = (
            model.transform(probes, movies)
            .agg(*alias_columns(rmse=rmse()))
            .select(
                F.lit(month.start).alias("refresh_month"),
                model.effects[USER].selectExpr("count(*)").scalar().alias("n_users"),
                model.effects[ITEM].selectExpr("count(*)").scalar().alias("n_items"),
                *fit_summary_columns(model),
                "rmse",
            )
        )
        with model_versions.new(version, month.history) as version_dir:
            model.save(spark, version_dir)
            summary.write.parquet(f"{version_dir}/summary")

    model_dirs = model_versions.tagged()
    if pending := [month for month in months if month.history not in model_dirs]:
        with scratch_scope(spark):
            probes = materialize(filter_known_rows(catalog.usable_probes(), history))
            map_concurrently(
                spark,
                retrain_model,
                enumerate(pending, max(model_versions.committed(), default=-1) + 1),
            )
        model_dirs = model_versions.tagged()
    return read_parquet_dirs(
        spark,
        [f"{model_dirs[month.history]}/summary" for month in months],
        REFRESH_SCHEMA,
    )
