"""Error metrics and statistical moments."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum acceptable RMSE on held-out ratings.
TARGET_RMSE = 0.86490

RELATIVE_ROUNDING_ERROR = 1e-12


def prediction_error(prediction: Column | str = "pred") -> Column:
    return F.col("rating") - (
        F.col(prediction) if isinstance(prediction, str) else prediction
    )


def rmse(prediction: Column | str = "pred") -> Column:
    """Compute the root mean squared error. Null if any prediction is missing, which ``avg`` would silently skip."""
    error = prediction_error(prediction)
    return F.when(F.count(error) == F.count("*"), F.sqrt(F.avg(error * error))).alias(
        "rmse"
    )


def meets_target(rmse_col: str = "rmse") -> Column:
    return (F.col(rmse_col) <= TARGET_RMSE).alias("meets_target")


def improvement_pct(before: Column, after: Column) -> Column:
    """Compute the percentage reduction in error, rounded half to even to two decimal places."""
    return F.bround(100 - F.try_divide(100 * after, before), 2)


def standard_error(value: Column | str) -> Column:
    """Compute the standard error of the mean from the sample standard deviation. Null for a single row."""
    return F.try_divide(F.stddev_samp(value), F.sqrt(F.count(value)))


def scatter(n: str, sum_col: str, sum_squares_col: str) -> Column:
    """Compute ``n`` times the sum of squared deviations from additive aggregates. Exactly 0 for constant values."""
    scale = F.col(n) * F.col(sum_squares_col)
    difference = scale - F.col(sum_col) * F.col(sum_col)
    return F.when(difference > RELATIVE_ROUNDING_ERROR * scale, difference).otherwise(
        0.0
    )


def standard_error_from_sums(n: str, sum_col: str, sum_squares_col: str) -> Column:
    """Compute ``standard_error`` from pre-aggregated sums, for multi-stage aggregations."""
    return F.sqrt(
        F.try_divide(scatter(n, sum_col, sum_squares_col), F.col(n) - 1)
    ) / F.col(n)
