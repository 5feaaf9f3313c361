"""Point-in-time model effects for each rating, computed only from earlier ratings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions import alias_columns
from ratewise.operators.effects import DEFAULT_PENALTY
from ratewise.operators.joins import LookupTable, lookup_all
from ratewise.operators.skew import Salting
from ratewise.runtime import materialize

DEFAULT_MEAN_RATING = 2.5

# Time buckets (``span``) are 2^16 seconds wide, so a century has fewer buckets than a bucket has seconds.
TIME_BUCKET_BITS = 16

MAX_ROWS_PER_SPAN = 1_000_000


def with_prior_totals(
    rows: DataFrame, keys: Sequence[str], value: str, count: str
) -> DataFrame:
    """Add the running ``count`` and sum of ``value`` (``past_sum``) over rows with the same ``keys`` and an earlier ``ts``.

    Hot keys are accumulated per time bucket, starting from the total of the earlier buckets, so that no
    task has to sort a key's full history. If any bucket is still too large for one task, rows are
    pre-aggregated per second.
    """
    is_hot = Salting.measure(rows, keys).is_hot() if keys else F.lit(True)
    bucket_keys = (*keys, "span")
    agg_exprs = alias_columns(n="count(*)", total=f"sum({value})")
    bucketed = rows.withColumn(
        "span", F.when(is_hot, F.shiftright("ts", TIME_BUCKET_BITS))
    )
    bucket_totals = materialize(
        bucketed.filter("span IS NOT NULL").groupBy(*bucket_keys).agg(*agg_exprs)
    )

    def sum_preceding(
        expr: str, partition_cols: Sequence[str], order_col: str
    ) -> Column:
        window = (
            Window.partitionBy(F.lit(0), *partition_cols)
            .orderBy(order_col)
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(F.expr(expr)).over(window), F.lit(0))

    bucket_offsets = bucket_totals.select(
        *bucket_keys,
        *alias_columns(
            n_start=sum_preceding("n", keys, "span"),
            start=sum_preceding("total", keys, "span"),
        ),
    )

    def add_running_totals(
        df: DataFrame, count_expr: str, value_expr: str
    ) -> DataFrame:
        with_offsets = df.join(
            materialize(bucket_offsets), list(bucket_keys), "left"
        ).fillna(0, ["n_start", "start"])
        running_totals = {
            count: F.col("n_start") + sum_preceding(count_expr, bucket_keys, "ts"),
            "past_sum": F.col("start") + sum_preceding(value_expr, bucket_keys, "ts"),
        }
        return with_offsets.withColumns(running_totals)

    if bucket_totals.filter(F.col("n") > MAX_ROWS_PER_SPAN).isEmpty():
        return add_running_totals(bucketed, "1L", value).select(
            *rows.columns, count, "past_sum"
        )
    per_second_totals = materialize(
        bucketed.groupBy(*bucket_keys, "ts").agg(*agg_exprs)
    )
    prior_totals = materialize(
        add_running_totals(per_second_totals, "n", "total").select(
            *keys, "ts", count, "past_sum"
        )
    )
    return lookup_all(
        rows, [LookupTable(prior_totals, (*keys, "ts"), counts=per_second_totals)]
    )


def compute_point_in_time_effects(
    ratings: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Add ``mu``, ``n_item``, ``b_i``, ``n_user`` and ``b_u`` as of just before each usable, timestamped rating.

    A user's effect is based on the point-in-time residuals of their earlier ratings, so later data
    never changes a row.
    """
    mean_expr = f"coalesce(try_divide(past_sum, n_all), {DEFAULT_MEAN_RATING}D) AS mu"
    with_mean = materialize(
        with_prior_totals(ratings, [], "rating", "n_all").selectExpr(
            *ratings.columns, mean_expr
        )
    )
    item_effect_expr = f"(past_sum - n_item * mu) / (n_item + {penalty}D) AS b_i"
    with_item_effect = materialize(
        with_prior_totals(with_mean, ["item_id"], "rating", "n_item").selectExpr(
            "* EXCEPT (past_sum)", item_effect_expr
        )
    )
    user_effect_expr = f"past_sum / (n_user + {penalty}D) AS b_u"
    return with_prior_totals(
        with_item_effect, ["user_id"], "rating - mu - b_i", "n_user"
    ).selectExpr("* EXCEPT (past_sum)", user_effect_expr)
