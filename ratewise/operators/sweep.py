"""Grid search that computes the test error of the item, user and genres model for all penalties at once.

Refitting per penalty would shuffle the ratings hundreds of times. Here the number of passes is
independent of the grid size, and each rating is shuffled with only a few numeric columns:

* An item's row count and residual sum determine its effect at any penalty, so these are joined to each row.
* Rows are partitioned by user. Each task iterates over the folds and the grid locally, so rows are
  never replicated and user effects are never shuffled. For large tables, rows are shuffled in packed
  blocks and matched to their item's sums inside the task.
* The genres effect is never joined back. It is constant within a group, so the remaining squared
  error can be derived from the group's sums.
* In cross-validation, each row includes its item's sums for every fold. A holdout is treated as a single fold.

Below, ``e0``, ``e1`` and ``e2`` are a row's residuals with zero, one and two effects, and ``sse0`` to
``sse3`` are sums of squared errors.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions import alias_columns
from ratewise.kernels.penalties import PenaltyGridSearch
from ratewise.operators.effects import CHECKED_RATING, ITEM
from ratewise.operators.joins import LookupTable, lookup_all
from ratewise.operators.skew import Salting
from ratewise.operators.splitting import union_with_held_flag, with_folds
from ratewise.operators.user_blocks import cached_user_blocks, can_use_user_blocks
from ratewise.runtime import cached, materialize

# Array columns returned by `PenaltyGridSearch.error_sums`, with one element per grid point.
_ARRAY_COLUMNS = ("total", "train_total", "sse0", "sse1", "sse2")
_SUM_SCHEMA = ", ".join(
    [
        "fold int, genres string, n bigint, train_n bigint",
        *(f"{s} array<double>" for s in _ARRAY_COLUMNS),
    ]
)
_USER_SUMS_SCHEMA = "fold int, sums array<double>"


class Penalties(NamedTuple):
    """A grid point, with one regularization penalty per effect."""

    lam_item: float
    lam_user: float
    lam_genres: float


def shared_penalties(values: Iterable[float]) -> list[Penalties]:
    return [Penalties(value, value, value) for value in values]


PENALTY_GRID = shared_penalties(tenths / 10 for tenths in range(10, 101))


def _penalty_sql_at_index(points: Sequence[Penalties], index: str) -> dict[str, str]:
    """Return a SQL expression for each penalty of the grid point at ``index``."""
    return {
        name: f"array({', '.join(f'{value}D' for value in values)})[{index}]"
        for name, values in zip(Penalties._fields, zip(*points))
    }


def _compute_item_sums(
    rows: DataFrame, folds: int
) -> tuple[DataFrame, int, dict[int, float]]:
    """Compute each item's row count ``n`` and its out-of-fold count ``n<fold>`` and rating sum ``total<fold>``.

    Also returns the total row count and the training mean of each fold that has training rows.
    """
    agg_exprs = {"n": "count(*)"}
    for fold in range(folds):
        agg_exprs[f"n{fold}"] = f"count_if(own_fold != {fold})"
        agg_exprs[f"total{fold}"] = f"sum(if(own_fold != {fold}, {CHECKED_RATING}, 0D))"
    item_sums = materialize(rows.groupBy("item_id").agg(*alias_columns(**agg_exprs)))
    mean_exprs = (
        f"try_divide(sum(total{fold}), sum(n{fold}))" for fold in range(folds)
    )
    n_rows, *means = item_sums.selectExpr("coalesce(sum(n), 0)", *mean_exprs).first()
    return (
        item_sums,
        n_rows,
        {fold: mu for fold, mu in enumerate(means) if mu is not None},
    )


def _merge_hot_user_sums(partial_sums: DataFrame) -> dict[int, dict[int, list[float]]]:
    """Merge partial ``PenaltyGridSearch.user_sums`` by user and fold and collect them to the driver.

    The result is small because there are at most a few hot users per partition.
    """
    element_sums = (
        partial_sums.select("user_id", "fold", F.posexplode("sums"))
        .groupBy("user_id", "fold", "pos")
        .sum("col")
    )
    hot_user_sums = defaultdict(dict)
    for user_id, fold, _, value in sorted(element_sums.collect()):
        hot_user_sums[user_id].setdefault(fold, []).append(value)
    return dict(hot_user_sums)


def _compute_scores(
    sums: DataFrame, grid: Sequence[Penalties], depth: int, groups: Sequence[str]
) -> DataFrame:
    """Aggregate per-task ``PenaltyGridSearch.error_sums`` into RMSE, adjusting for the genres effect at depth 3."""
    point_sum_exprs = {name: f"sum({name}[point])" for name in _ARRAY_COLUMNS}
    per_genres = (
        sums.repartition("fold", "genres")
        .selectExpr("*", f"explode(sequence(0, {len(grid) - 1})) AS point")
        .groupBy("fold", "genres", "point")
        .agg(
            *alias_columns(
                n="sum(n)", train_n="nullif(sum(train_n), 0)", **point_sum_exprs
            )
        )
        .selectExpr(
            "*",
            f"coalesce(train_total / (train_n + {_penalty_sql_at_index(grid, 'point')['lam_genres']}), 0) AS b_g",
        )
    )
    # Placeholder rows keep every grid point in the output even when there is nothing to score.
    placeholders = sums.sparkSession.range(0, len(grid), numPartitions=1).selectExpr(
        "int(id) AS point"
    )
    sse_exprs = [
        "sum(sse0)",
        "sum(sse1)",
        "sum(sse2)",
        "greatest(sum(sse2) - sum(b_g * (2 * total - n * b_g)), 0)",
    ]
    rmse_sql = ", ".join(
        f"sqrt(try_divide({sse}, sum(n)))" for sse in sse_exprs[: depth + 1]
    )
    penalty_exprs = [
        f"{value} AS {name}"
        for name, value in _penalty_sql_at_index(grid, "point").items()
    ]
    return (
        per_genres.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("point", *groups)
        .agg(
            *alias_columns(n_scored="coalesce(sum(n), 0)", scores=f"array({rmse_sql})")
        )
        .selectExpr(*penalty_exprs, "n_scored", "posexplode(scores) AS (depth, rmse)")
    )


def _compute_fold_curves(
    rows: DataFrame,
    folds: int,
    movies: DataFrame | None,
    grid: Sequence[Penalties],
    depth: int,
) -> DataFrame:
    """Compute the errors of each ``own_fold`` below ``folds``, using a model trained on all other rows."""
    item_sums, n_rows, means = _compute_item_sums(rows, folds)
    grid_search = PenaltyGridSearch(
        means, [(point.lam_item, point.lam_user) for point in grid], depth
    )

    def materialize_scores(sums: DataFrame) -> DataFrame:
        return materialize(
            _compute_scores(sums, grid, depth, ["fold"] if folds > 1 else [])
        )

    if depth > 1 and can_use_user_blocks(rows, n_rows):
        if depth < 3:
            item_features = item_sums.drop("n").withColumn(
                "genres", F.expr("string(NULL)")
            )
        else:
            item_features = materialize(
                item_sums.drop("n").join(
                    movies.select("item_id", "genres"), "item_id", "left"
                )
            )
        with cached_user_blocks(rows, "own_fold", item_features, n_rows) as blocks:
            hot_user_sums = {}
            if blocks.edges.hot:
                partial_sums = blocks.map_rows(
                    grid_search.user_sums,
                    f"user_id bigint, {_USER_SUMS_SCHEMA}",
                    only_hot=True,
                )
                hot_user_sums = _merge_hot_user_sums(partial_sums)
            return materialize_scores(
                blocks.map_rows(
                    lambda batches: grid_search.error_sums(batches, hot_user_sums),
                    _SUM_SCHEMA,
                )
            )

    lookup_tables = [item_sums.drop("n")]
    if depth < 3:
        rows = rows.withColumn("genres", F.expr("string(NULL)"))
    elif "genres" not in rows.columns:
        lookup_tables.insert(0, movies.select("item_id", "genres"))
    with_sums = lookup_all(
        rows,
        [LookupTable(table, ITEM.keys, counts=item_sums) for table in lookup_tables],
    ).filter("n0 IS NOT NULL")
    projected = with_sums.select(
        "user_id",
        "genres",
        "rating",
        "own_fold",
        *item_sums.drop("item_id", "n").columns,
    )

    def score_partitions(df: DataFrame, hot_user_sums: dict) -> DataFrame:
        return materialize_scores(
            df.mapInArrow(
                lambda batches: grid_search.error_sums(batches, hot_user_sums),
                _SUM_SCHEMA,
            )
        )

    if depth == 1:
        return score_partitions(projected.filter(f"own_fold < {folds}"), {})
    user_salting = Salting.measure(rows, ["user_id"])
    clustered = user_salting.cluster(
        projected.filter("user_id IS NOT NULL")
    ).sortWithinPartitions("user_id")
    if not user_salting.hot:
        return score_partitions(clustered, {})
    with cached(clustered):
        schema = f"{rows.select('user_id').schema.toDDL()}, {_USER_SUMS_SCHEMA}"
        partial_sums = clustered.filter(user_salting.is_hot()).mapInArrow(
            lambda batches: grid_search.user_sums(batches), schema
        )
        return score_partitions(clustered, _merge_hot_user_sums(partial_sums))


def compute_holdout_curves(
    rows: DataFrame, movies: DataFrame | None, grid: Sequence[Penalties], depth: int = 3
) -> DataFrame:
    """Compute ``penalty_curves`` from a single DataFrame whose test rows are flagged ``held``."""
    return _compute_fold_curves(
        rows.withColumn("own_fold", F.expr("int(NOT held)")), 1, movies, grid, depth
    )


def penalty_curves(
    train: DataFrame,
    test: DataFrame,
    movies: DataFrame | None = None,
    grid: Sequence[Penalties] = PENALTY_GRID,
    depth: int = 3,
) -> DataFrame:
    """Return ``(lam_item, lam_user, lam_genres, n_scored, depth, rmse)`` for models with 0 to ``depth`` effects.

    Test rows with an unseen item are excluded. At depth 2 and above, so are those with an unseen user.
    At depth 3, ``genres`` is joined from ``movies`` unless the input already has that column.
    """
    return compute_holdout_curves(
        union_with_held_flag(train, test), movies, grid, depth
    )


def is_best(score: str = "rmse") -> Column:
    """Flag the lowest non-null score per depth, breaking ties by the smallest penalties."""
    window = Window.partitionBy("depth").orderBy(
        F.asc_nulls_last(score), *Penalties._fields
    )
    return (F.isnotnull(score) & (F.row_number().over(window) == 1)).alias("is_best")


def cross_validate(
    ratings: DataFrame,
    movies: DataFrame | None = None,
    grid: Sequence[Penalties] = PENALTY_GRID,
    folds: int = 5,
    seed: int = 9,
) -> DataFrame:
    """Run k-fold cross-validation, returning ``n_scored``, ``mean_rmse`` and ``sd_rmse`` per depth and grid point."""
    rows = with_folds(ratings.drop("ts"), seed, folds)
    curves = _compute_fold_curves(rows, folds, movies, grid, depth=3)
    return curves.groupBy("depth", *Penalties._fields).agg(
        *alias_columns(
            n_scored="sum(n_scored)", mean_rmse="avg(rmse)", sd_rmse="stddev_samp(rmse)"
        )
    )
