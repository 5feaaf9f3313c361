"""Experiments that refit the effect model per seed, year, training fraction or term order.

Runs that differ only in their input rows share their passes over the data: each run has its own columns,
so a rating is shuffled once by item and once by user, however many runs it belongs to. For large tables,
the ratings are shuffled by user as packed blocks, and the per-run columns are attached after the shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from fractions import Fraction
from functools import partial
from itertools import permutations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions import alias_columns
from ratewise.functions.dates import is_valid_timestamp, utc_date
from ratewise.functions.numeric import double_literal
from ratewise.functions.ratings import USER_ITEM_KEY
from ratewise.functions.statistics import rmse
from ratewise.kernels.runs import (
    BITS_PER_RUN,
    FITTED,
    GROUP_SUMS,
    MAX_RUNS,
    SCORED,
    RunEvaluator,
)
from ratewise.operators.effects import (
    CHECKED_RATING,
    DEFAULT_PENALTY,
    ITEM,
    USER,
    EffectModel,
    Term,
    fit_effects,
)
from ratewise.operators.joins import LookupTable, lookup_all
from ratewise.operators.skew import Salting
from ratewise.operators.splitting import TEST_DRAW, Draw, with_holdout_flags, with_folds
from ratewise.operators.user_blocks import cached_user_blocks, can_use_user_blocks
from ratewise.runtime import (
    cached,
    create_literal_df,
    map_concurrently,
    materialize,
    repartition_small_input,
    union_all,
)

ERROR_SCHEMA = "n_fit bigint, n_scored bigint, n_cold bigint, rmse double"


class _RunFilters(NamedTuple):
    """SQL predicates that select one run's training rows (``fitted``) and evaluation rows (``scored``)."""

    label: float
    fitted: str
    scored: str


_ModelsByTerms = dict[tuple[Term, ...], EffectModel]


def _format_per_run(runs: Sequence[_RunFilters], *templates: str) -> list[str]:
    return [
        template.format(k=k, **run._asdict())
        for template in templates
        for k, run in enumerate(runs)
    ]


def _item_effect_sql(k: int, mu: float | None, penalty: float) -> str:
    return f"(total{k} - n{k} * {double_literal(mu)}) / (nullif(n{k}, 0) + {penalty}D)"


def _group_sums_by_joins(
    rows: DataFrame,
    items: DataFrame,
    runs: Sequence[_RunFilters],
    means: Sequence,
    penalty: float,
    known_only: bool,
) -> DataFrame:
    """Compute each run's ``b_g``, ``n``, ``n_cold``, ``total`` and ``sse`` by genres. Residuals exclude ``b_g``."""
    per_run = partial(_format_per_run, runs)
    genre_cols = [] if "genres" in rows.columns else ["genres"]
    item_lookup = LookupTable(
        items.select("item_id", *genre_cols, *per_run("n{k}", "total{k}")),
        ("item_id",),
        counts=items,
    )
    item_residuals = [
        f"rating - {double_literal(mu)} - coalesce({_item_effect_sql(k, mu, penalty)}, 0) AS e{k}"
        for k, mu in enumerate(means)
    ]

    salting = Salting.measure(rows, ["user_id"])
    by_user = (
        salting.cluster(lookup_all(rows, [item_lookup]))
        .drop("item_id")
        .sortWithinPartitions(*salting.shuffle_keys)
    )
    effect = f"sum(e{{k}}) FILTER (WHERE {{fitted}}) / (nullif(count_if({{fitted}}), 0) + {penalty}D)"
    is_known = "(n{k} > 0 AND b_u{k} IS NOT NULL)"
    with cached(by_user):
        residuals = by_user.selectExpr("*", *item_residuals)
        user_effects = materialize(
            residuals.groupBy("user_id").agg(
                *map(F.expr, per_run(f"{effect} AS b_u{{k}}"))
            )
        )
        residuals = residuals.join(
            salting.replicate(user_effects).hint("merge"), list(salting.shuffle_keys)
        ).selectExpr(
            *dict.fromkeys(["genres", *rows.drop(*USER_ITEM_KEY).columns]),
            *per_run(
                "e{k} - coalesce(b_u{k}, 0) AS e{k}", f"NOT {is_known} AS cold{{k}}"
            ),
            *per_run(
                f"({{scored}}) AND {is_known if known_only else 'true'} AS scored{{k}}"
            ),
        )
        group_sums = per_run(
            f"coalesce({effect}, 0) AS b_g{{k}}",
            "count_if(scored{k}) AS n{k}",
            "count_if(scored{k} AND cold{k}) AS n_cold{k}",
            "sum(e{k}) FILTER (WHERE scored{k}) AS total{k}",
            "sum(e{k} * e{k}) FILTER (WHERE scored{k}) AS sse{k}",
        )
        return materialize(residuals.groupBy("genres").agg(*map(F.expr, group_sums)))


def _group_sums_in_blocks(
    rows: DataFrame,
    items: DataFrame,
    runs: Sequence[_RunFilters],
    means: Sequence,
    penalty: float,
    known_only: bool,
) -> DataFrame:
    """Like ``_group_sums_by_joins``, but without shuffling user effects or per-rating copies of item columns."""
    role_bitmask = " + ".join(
        f"shiftleft(if({run.fitted}, {FITTED}L, 0L) + if({run.scored}, {SCORED}L, 0L), {BITS_PER_RUN * k})"
        for k, run in enumerate(runs)
    )
    effects = (
        f"{_item_effect_sql(k, mu, penalty)} AS b_i{k}" for k, mu in enumerate(means)
    )
    rows = rows.withColumn("roles", F.expr(role_bitmask))
    items = items.selectExpr("item_id", "genres", *effects)
    group_sums = _format_per_run(
        runs,
        f"coalesce(sum(total_fit) FILTER (WHERE run = {{k}})"
        f" / (nullif(sum(n_fit) FILTER (WHERE run = {{k}}), 0) + {penalty}D), 0) AS b_g{{k}}",
        *(
            f"sum(bigint({name})) FILTER (WHERE run = {{k}}) AS {name}{{k}}"
            for name in ("n", "n_cold")
        ),
        *(
            f"sum({name}) FILTER (WHERE run = {{k}} AND n > 0) AS {name}{{k}}"
            for name in ("total", "sse")
        ),
    )
    evaluator = RunEvaluator(means, float(penalty), known_only)
    hot_user_sums = {}
    with cached_user_blocks(rows, "roles", items) as blocks:
        if blocks.edges.hot:
            schema = "user_id bigint, run int, n double, total double"
            partial_sums = blocks.map_rows(
                evaluator.user_sums, schema, only_hot=True
            ).groupBy("user_id", "run")
            hot_user_sums = {
                (user_id, run): sums
                for user_id, run, *sums in partial_sums.sum("n", "total").collect()
            }
        schema = ", ".join(
            ["genres double, run int", *(f"{name} double" for name in GROUP_SUMS)]
        )
        partial_sums = blocks.map_rows(
            partial(evaluator.group_sums, hot=hot_user_sums), schema
        )
        return materialize(partial_sums.groupBy("genres").agg(*map(F.expr, group_sums)))


def _evaluate_runs(
    rows: DataFrame,
    movies: DataFrame,
    runs: Sequence[_RunFilters],
    label: str,
    penalty: float,
    known_only: bool = False,
) -> DataFrame:
    """Fit and evaluate one standard model per run, returning the ``label`` column (given as DDL) and ``ERROR_SCHEMA``.

    An unseen key contributes 0 to a prediction. With ``known_only``, cold-start rows are not scored.
    """
    spark = rows.sparkSession
    schema = f"{label}, {ERROR_SCHEMA}"
    per_run = partial(_format_per_run, runs)
    if not runs:
        return create_literal_df(spark, [], schema)

    def per_run_array(template: str) -> str:
        return f"array({', '.join(per_run(template))})"

    sums = per_run(
        "count_if({fitted}) AS n{k}",
        f"sum({CHECKED_RATING}) FILTER (WHERE {{fitted}}) AS total{{k}}",
    )
    items = rows.groupBy("item_id").agg(
        *alias_columns(n="count(*)"), *map(F.expr, sums)
    )
    if "genres" not in rows.columns:
        items = items.join(movies.select("item_id", "genres"), "item_id", "left")
    items = materialize(items)
    n_rows, train_sizes, means = items.selectExpr(
        "coalesce(sum(n), 0)",
        per_run_array("coalesce(sum(n{k}), 0)"),
        per_run_array("sum(total{k}) / sum(n{k})"),
    ).first()
    use_blocks = (
        len(runs) <= MAX_RUNS
        and None not in means
        and can_use_user_blocks(rows, n_rows)
    )
    compute_group_sums = _group_sums_in_blocks if use_blocks else _group_sums_by_joins
    group_sums = compute_group_sums(rows, items, runs, means, penalty, known_only)
    # The genres effect is constant within a group, so the final SSE can be derived from the group's sums.
    sse = "sse{k} - least(b_g{k} * (2 * total{k} - n{k} * b_g{k}), sse{k})"
    metric_templates = (
        "coalesce(sum(n{k}), 0)",
        "coalesce(sum(n_cold{k}), 0)",
        f"sqrt(sum({sse}) / sum(n{{k}}))",
    )
    metrics = group_sums.selectExpr(*map(per_run_array, metric_templates)).first()
    return create_literal_df(
        spark, zip((run.label for run in runs), train_sizes, *metrics), schema
    )


def evaluate_repeated_holdout(
    ratings: DataFrame,
    movies: DataFrame,
    seeds: Sequence[int],
    share: Fraction = TEST_DRAW.share,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Return ``(seed, n_fit, n_scored, rmse)`` for one stratified holdout per seed, excluding cold-start rows."""
    rows = with_holdout_flags(ratings, [Draw(seed, share) for seed in seeds]).drop("ts")
    runs = [
        _RunFilters(seed, f"NOT held{k}", f"held{k}") for k, seed in enumerate(seeds)
    ]
    return _evaluate_runs(
        materialize(rows), movies, runs, "seed int", penalty, known_only=True
    ).drop("n_cold")


def backtest_by_year(
    ratings: DataFrame, movies: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Score the ratings of each ``rating_year`` with a model trained on all earlier years."""
    year = F.year(utc_date(F.col("ts"))).alias("rating_year")
    rows = repartition_small_input(
        ratings.filter(is_valid_timestamp(F.col("ts"))).select(
            *USER_ITEM_KEY, "rating", year
        )
    )
    years = sorted(rows.select("rating_year").distinct().collect())[1:]
    runs = [
        _RunFilters(year, f"rating_year < {year}", f"rating_year = {year}")
        for (year,) in years
    ]
    return _evaluate_runs(rows, movies, runs, "rating_year int", penalty)


def compute_learning_curve(
    train: DataFrame,
    test: DataFrame,
    movies: DataFrame,
    steps: int = 5,
    seed: int = 9,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Score all test rows with models trained on nested subsets covering a growing ``share`` of the training pairs."""
    columns = [
        *USER_ITEM_KEY,
        "rating",
        *({"genres"} & set(train.columns) & set(test.columns)),
    ]
    rows = with_folds(train.select(columns), seed, steps).union(
        test.selectExpr(*columns, f"{steps}L")
    )
    runs = [
        _RunFilters(step / steps, f"own_fold < {step}", f"own_fold = {steps}")
        for step in range(1, steps + 1)
    ]
    return _evaluate_runs(rows, movies, runs, "share double", penalty).filter(
        "n_fit > 0 AND n_scored > 0"
    )


def _fit_orders_sequentially(
    train: DataFrame, movies: DataFrame, terms: Sequence[Term], penalty: float
) -> _ModelsByTerms:
    """Fit every permutation of ``terms``, reusing the effects of common prefixes."""
    models: _ModelsByTerms = {}

    def fit(order: tuple[Term, ...]) -> EffectModel:
        if len(order) == 1:
            return fit_effects(train, movies, order, penalty)
        return models[order[:-1]].extend(train, order[-1], movies)

    for length in range(1, len(terms) + 1):
        orders = list(permutations(terms, length))
        models.update(zip(orders, map_concurrently(train.sparkSession, fit, orders)))
    return models


def _fit_orders_from_item_sums(
    train: DataFrame, movies: DataFrame, terms: Sequence[Term], penalty: float
) -> _ModelsByTerms:
    """Fit every permutation of the user effect and the item-level ``terms``, joining the ratings only twice.

    Item-level terms are fitted to per-item sums. The first join adds the offsets of every prefix that can
    precede the user effect, to aggregate by user. The second adds all user effects, to aggregate by item.
    """
    spark = train.sparkSession
    item_model = fit_effects(train, terms=[ITEM], penalty=penalty)
    mean_model = replace(item_model, effects={})
    movie_attrs = movies.select(
        "item_id", *sorted({key for term in terms for key in term.keys} - {"item_id"})
    )
    totals = item_model.effects[ITEM].selectExpr(
        "item_id", "n", f"s + n * {double_literal(mean_model.mu)} AS total"
    )
    items = materialize(totals.join(movie_attrs, "item_id", "left"))

    def extend_model(
        model: EffectModel, order: Sequence[Term], item_sums: DataFrame, total_col: str
    ) -> EffectModel:
        rows = item_sums.selectExpr(
            *movie_attrs.columns, "n AS times", f"({total_col}) / n AS rating"
        )
        for term in order:
            model = model.extend(rows, term, weight="times")
        return model

    prefixes = [
        prefix
        for length in range(len(terms) + 1)
        for prefix in permutations(terms, length)
    ]
    prefix_models = map_concurrently(
        spark, lambda prefix: extend_model(mean_model, prefix, items, "total"), prefixes
    )
    offsets = items
    for k, model in enumerate(prefix_models):
        offsets = (
            replace(model, mu=0.0)
            .transform(offsets, like=items)
            .selectExpr(*offsets.columns, f"pred AS b{k}")
        )

    def sum_residuals(effects: DataFrame, join_key: str, group_key: str) -> DataFrame:
        lookup = LookupTable(
            effects.select(join_key, *(f"b{k}" for k in range(len(prefixes)))),
            (join_key,),
        )
        sums = {f"total{k}": f"sum(rating - b{k})" for k in range(len(prefixes))}
        return (
            lookup_all(train, [lookup])
            .groupBy(group_key)
            .agg(*alias_columns(n="count(*)", **sums))
        )

    users = materialize(sum_residuals(materialize(offsets), "item_id", "user_id"))
    effects = [
        f"(total{k} - n * {double_literal(mean_model.mu)}) / (n + {penalty}D) AS b{k}"
        for k in range(len(prefixes))
    ]
    residual_sums = sum_residuals(
        users.selectExpr("user_id", *effects), "user_id", "item_id"
    )
    item_residuals = materialize(
        residual_sums.join(items.select(movie_attrs.columns), "item_id")
    )

    def fit(order: tuple[Term, ...]) -> EffectModel:
        prefix = order[: order.index(USER)]
        suffix = order[order.index(USER) + 1 :]
        k = prefixes.index(prefix)
        model = extend_model(prefix_models[k], suffix, item_residuals, f"total{k}")
        return model.with_effect(
            USER, users.selectExpr("user_id", "n", f"total{k} AS total")
        )

    orders = list(permutations([*terms, USER]))
    return dict(zip(orders, map_concurrently(spark, fit, orders)))


def compare_term_orders(
    train: DataFrame,
    test: DataFrame,
    movies: DataFrame,
    terms: Mapping[str, Term],
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Return ``(key_order, rmse)`` for every permutation of the named terms, excluding cold-start rows."""
    item_terms = [term for term in terms.values() if term.is_of_movie(train)]
    if movies is not None and set(terms.values()) - set(item_terms) == {USER}:
        models = _fit_orders_from_item_sums(train, movies, item_terms, penalty)
    else:
        models = _fit_orders_sequentially(train, movies, list(terms.values()), penalty)

    def score(order: tuple[str, ...]) -> DataFrame:
        scored = models[tuple(terms[name] for name in order)].transform_known(
            test, movies
        )
        return scored.agg(*alias_columns(key_order=F.lit(",".join(order)), rmse=rmse()))

    return union_all(map_concurrently(train.sparkSession, score, permutations(terms)))
