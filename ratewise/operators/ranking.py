"""Top-k and row-numbering operators that never shuffle an unbounded number of rows into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.runtime import materialize

Order = Sequence[Column | str]


def top_k_rows(
    df: DataFrame, order_by: Order, k: int, output_col: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1. Spark keeps ``k`` per partition, so only ``k`` reach the window."""
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).withColumn(output_col, rank)


def top_k_rows_per_group(
    df: DataFrame, group_col: str, order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered in ``rank``.

    Spark applies the limit in each partition before the shuffle, so a skewed group does not overload one task.
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def with_row_number(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add a global row number starting at 1, using a range-partitioned sort and per-partition offsets."""
    # Break ties by input partition ID so that many rows with equal sort keys can span several partitions.
    sorted_df = df.withColumn("_part", F.spark_partition_id()).orderBy(
        *order_by, "_part"
    )
    indexed_df = materialize(
        sorted_df.withColumns(
            {
                "_part": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        indexed_df.groupBy("_part").agg(F.count("*"), F.min(output_col)).collect()
    )
    offsets = [0] * (1 + max((row[0] for row in partition_stats), default=0))
    running_count = 0
    for partition_id, row_count, first_id in sorted(partition_stats):
        offsets[partition_id] = running_count + 1 - first_id
        running_count += row_count
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_part]"
    return indexed_df.withColumn(
        output_col, F.expr(f"{output_col} + {offset_expr}")
    ).drop("_part")
