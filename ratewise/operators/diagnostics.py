"""Diagnostics for a fitted effect model: variance components and per-item drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.dates import SECONDS_PER_DAY, is_valid_timestamp
from ratewise.functions.numeric import FLOAT_TOLERANCE
from ratewise.functions.statistics import RELATIVE_ROUNDING_ERROR
from ratewise.operators.effects import EffectModel
from ratewise.runtime import create_literal_df, union_all

YEAR_SECONDS = 365.25 * SECONDS_PER_DAY

# Two-sided 5% critical values of Student's t for 1 to 5 degrees of freedom.
T_CRITICAL_VALUES = (12.706, 4.303, 3.182, 2.776, 2.571)

VARIANCE_SCHEMA = (
    "effect string, n_keys bigint, within_variance double, between_variance double"
)


def estimate_variance_components(model: EffectModel, train: DataFrame) -> DataFrame:
    """Return ``(effect, n_keys, within_variance, between_variance, lam)`` per effect, on earlier effects' residuals.

    The variance of per-key means combines true differences between keys with sampling noise.
    Subtracting the noise gives the between-key variance. The penalty ``lam`` that minimizes expected
    error is the ratio of within-key to between-key variance; it is null if the latter is zero.
    """
    sum_of_squares = train.selectExpr(
        "coalesce(var_pop(rating) * count(*), 0)"
    ).first()[0]
    summaries = union_all(
        table.selectExpr(
            f"{position} AS position",
            f"'{term.name}' AS effect",
            "count(*) AS n_keys",
            "sum(s * s / n) AS explainable",
            f"coalesce(sum({term.name} * (2 * s - n * {term.name})), 0) AS explained",
            "var_samp(s / n) AS variance_of_means",
            "avg(1 / n) AS noise_share",
        )
        for position, (term, table) in enumerate(model.effects.items())
    )
    rows = []
    for summary in sorted(summaries.collect()):
        within_variance = between_variance = None
        if 1 < summary.n_keys < model.n_fit:
            within_variance = (sum_of_squares - summary.explainable) / (
                model.n_fit - summary.n_keys
            )
            between_variance = max(
                summary.variance_of_means - within_variance * summary.noise_share, 0.0
            )
        rows.append((summary.effect, summary.n_keys, within_variance, between_variance))
        sum_of_squares -= summary.explained
    variances = create_literal_df(train.sparkSession, rows, VARIANCE_SCHEMA)
    return variances.withColumn(
        "lam", F.try_divide("within_variance", "between_variance")
    )


def _t_critical_value(dof: Column) -> Column:
    """Return the two-sided 5% critical value of Student's t, using a Cornish-Fisher expansion beyond the table."""
    table_value = F.try_element_at(
        F.lit(list(T_CRITICAL_VALUES)),
        F.least(dof, F.lit(len(T_CRITICAL_VALUES) + 1)).cast("int"),
    )
    return F.coalesce(
        table_value, 1.95996 + 2.37227 / dof + 2.8225 / dof**2 + 2.55585 / dof**3
    )


def compute_item_trends(scored: DataFrame) -> DataFrame:
    """Regress each item's prediction errors on time and return ``(item_id, n, stars_per_year, se, is_clear)``.

    Includes every item whose slope and standard error are defined, which requires at least three
    timestamped ratings and two distinct timestamps.
    """
    points = scored.filter(is_valid_timestamp(F.col("ts"))).selectExpr(
        "item_id", "rating - pred AS error", f"ts / {YEAR_SECONDS}D AS year"
    )
    moments = [f"regr_{name}(error, year) AS {name}" for name in ("sxx", "sxy", "syy")]
    rss_expr = "syy - sxy * sxy / sxx"
    return (
        points.groupBy("item_id")
        .agg(
            F.count("*").alias("n"),
            *map(F.expr, moments),
            F.expr("min(year) < max(year) AS is_spread"),
        )
        .filter("n > 2 AND is_spread")
        .selectExpr(
            "item_id",
            "n",
            "sxy / sxx AS stars_per_year",
            f"sqrt(if({rss_expr} > {RELATIVE_ROUNDING_ERROR}D * syy, {rss_expr}, 0) / ((n - 2) * sxx)) AS se",
        )
        .withColumn(
            "is_clear",
            F.abs("stars_per_year")
            > _t_critical_value(F.col("n") - 2) * F.col("se") + FLOAT_TOLERANCE,
        )
    )
