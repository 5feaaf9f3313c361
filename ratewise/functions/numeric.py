"""Numeric helpers that keep floating-point error from affecting results."""

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPARISON_DECIMALS = 9
FLOAT_TOLERANCE = 10.0**-COMPARISON_DECIMALS


def double_literal(value: float | None) -> str:
    """Format a nullable double as a SQL literal. Without the ``D`` suffix, Spark would parse it as a decimal."""
    return "double(NULL)" if value is None else f"{value}D"


def is_near_zero(name: str) -> Column:
    return F.abs(name) <= FLOAT_TOLERANCE


def snap_to_zero(name: str) -> Column:
    """Replace values within ``FLOAT_TOLERANCE`` of zero with exactly zero, to remove summation error."""
    return F.when(is_near_zero(name), 0.0).otherwise(F.col(name)).alias(name)


def rounded_sort_key(value: Column | str) -> Column:
    """Round a sort key so that values differing only by summation order compare equal."""
    return F.round(value, COMPARISON_DECIMALS)


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full 64-bit range."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "int"
    )


def power_of_ten_bucket(count_col: str) -> Column:
    """Round a positive count down to a power of ten (1, 10, 100, ...)."""
    return F.pow(10.0, F.length(F.col(count_col).cast("string")) - 1).cast("bigint")


def hashed_uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a pseudorandom number in [0, 1) that is deterministic across retries."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)
