"""Deterministic, bounded-size sampling for models that are fitted in a single process."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def take_lowest_draws(df: DataFrame, n: int, approx_row_count: int) -> DataFrame:
    """Return the ``n`` rows with the lowest ``draw``, whose values must be distinct and uniform in [0, 1).

    A loose prefilter based on ``approx_row_count`` keeps each partition from sending ``n`` rows to the sort.
    """
    return (
        df.filter(F.col("draw") * approx_row_count < 2 * n + 100)
        .orderBy("draw")
        .limit(n)
    )
