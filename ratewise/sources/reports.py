"""Export reports for external tools as CSV and Parquet, with lossless round trips."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions import alias_columns
from ratewise.sources.tables import VersionStore

CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so keep each file small.
ROWS_PER_CSV_FILE = 1_000_000


class LossyExportError(RuntimeError):
    """Raised when the CSV export of a report does not match its Parquet export."""


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write CSV, encoding null as an empty field and the empty string as ``""``."""
    rows.write.options(**CSV_DIALECT, maxRecordsPerFile=ROWS_PER_CSV_FILE).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read files written by ``write_csv`` without data loss."""
    return spark.read.schema(schema).csv(
        folder,
        **CSV_DIALECT,
        multiLine=True,
        # Empty fields are always null; a sentinel that never occurs in the data stops "" from being read as null.
        nullValue=uuid.uuid4().hex,
        # The default is the NUL character, which would then be dropped from quoted text.
        charToEscapeQuoteEscaping='"',
    )


def have_same_rows(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Return whether both DataFrames contain the same rows, counting duplicates and ignoring order."""
    signed_df = left_df.withColumn("_sign", F.lit(1)).unionByName(
        right_df.withColumn("_sign", F.lit(-1))
    )
    return (
        signed_df.groupBy(*left_df.columns)
        .agg(*alias_columns(_excess="sum(_sign)"))
        .filter("_excess != 0")
        .isEmpty()
    )


def export_report(report_df: DataFrame, schema: str, target: VersionStore) -> DataFrame:
    """Write ``csv/`` and ``parquet/`` as one new version, commit it only if they match, and return the CSV rows."""
    spark = report_df.sparkSession
    with target.new() as folder:
        report_df.write.parquet(f"{folder}/parquet")
        parquet_df = spark.read.schema(schema).parquet(f"{folder}/parquet")
        write_csv(parquet_df, f"{folder}/csv")
        csv_df = read_csv(spark, f"{folder}/csv", schema)
        if not have_same_rows(parquet_df, csv_df):
            raise LossyExportError(folder)
    return csv_df
