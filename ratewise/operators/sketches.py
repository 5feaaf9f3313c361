"""Single-pass approximate aggregations with bounded memory."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions import alias_columns

PERCENTS = (10, 25, 50, 75, 90, 99)

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION = 14

# A frequent-items sketch with m counters overcounts by at most OVERCOUNT_FACTOR / m of the total row count.
OVERCOUNT_FACTOR = 3.5

# Sketches are merged in two stages so that no single task reads a sketch from every input partition.
MERGE_GROUPS = 256


def find_heavy_hitters(
    df: DataFrame, value: Column, share: float, tolerance: float
) -> DataFrame:
    """Return ``(value, n_estimate, n_total)`` for every value whose relative frequency exceeds ``share``.

    Counts are overestimated by at most ``tolerance`` of the total row count, so values within ``tolerance``
    below ``share`` may appear as false positives. The result has at most ``1 / (share - tolerance)`` rows.
    """
    num_counters = math.ceil(OVERCOUNT_FACTOR / tolerance)
    max_results = math.ceil(1 / (share - tolerance))
    merge_group = (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")
    partial_sketches = (
        df.select(value.alias("value"), merge_group)
        .groupBy("merge_group")
        .agg(
            *alias_columns(
                sketch=f"approx_top_k_accumulate(value, {num_counters})", n="count(*)"
            )
        )
    )
    # Group by a constant instead of aggregating globally: Spark cannot serialize the merge of zero sketches.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        *alias_columns(
            sketch=f"approx_top_k_combine(sketch, {num_counters})", n_total="sum(n)"
        )
    )
    top_k = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_results}))", "n_total"
    )
    return top_k.toDF("value", "n_estimate", "n_total").filter(
        f"n_estimate > {share}D * n_total"
    )


def compute_percentiles(
    df: DataFrame, value: Column, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Return ``(pct, n, value)`` per approximate percentile, without interpolation. Empty input yields no rows."""
    estimates = F.percentile_approx(
        value, [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    summary = df.agg(*alias_columns(n=F.count(value), value=estimates)).filter("n > 0")
    exploded = F.inline(F.arrays_zip("pct", "value"))
    return (
        summary.withColumn("pct", F.lit(list(percents)))
        .select(exploded, "n")
        .select("pct", "n", "value")
    )


def estimate_audience_per_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``(is_total, genres, n, n_users, n_items)`` per genre combination, plus a grand total.

    Only ``n_users`` is approximate. Per-item HyperLogLog sketches are rolled up to avoid joining individual ratings.
    """
    item_stats = ratings.groupBy("item_id").agg(
        *alias_columns(n="count(*)", users=F.hll_sketch_agg("user_id", HLL_PRECISION))
    )
    with_genres = item_stats.withColumn("n_items", F.lit(1)).join(
        movies, "item_id", "left"
    )
    agg_exprs = alias_columns(
        n="coalesce(sum(n), 0)",
        users="hll_union_agg(users)",
        n_items="coalesce(sum(n_items), 0)",
    )
    per_genres = with_genres.groupBy("genres").agg(
        *agg_exprs, *alias_columns(is_total="false")
    )
    with_total = per_genres.unionByName(
        per_genres.agg(*agg_exprs, *alias_columns(is_total="true")),
        allowMissingColumns=True,
    )
    # An unmerged sketch's estimate depends on row order; a union with itself makes it deterministic.
    n_users = "hll_sketch_estimate(hll_union(users, users)) AS n_users"
    return with_total.selectExpr("is_total", "genres", "n", n_users, "n_items")
