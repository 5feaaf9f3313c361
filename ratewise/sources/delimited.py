"""Read, parse and convert '::'-delimited rating and movie files, which have no header or quoting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.ratings import RATING_COLUMNS
from ratewise.functions.text import parse_decimal, parse_integer, split_fixed
from ratewise.kernels import files
from ratewise.operators.joins import lookup
from ratewise.runtime import materialize, get_shuffle_partitions
from ratewise.sources.folders import Delivery

DELIMITER = "::"
SPLIT_BYTES = 128 << 20


def _read_lines_from_files(listed: DataFrame) -> DataFrame:
    """Read the lines of the files in a ``(source, length)`` listing, using byte-range splits if uncompressed."""
    is_compressed = F.concat(F.lit("."), F.substring_index("source", ".", -1)).isin(
        *files.CODECS
    )
    split_size = F.when(is_compressed, 1 << 62).otherwise(SPLIT_BYTES)
    splits_df = listed.select(
        "source",
        F.explode(F.sequence(F.lit(0), F.col("length") - 1, split_size)).alias("start"),
    )
    num_partitions = min(splits_df.count(), get_shuffle_partitions(listed.sparkSession))
    repartitioned_df = splits_df.withColumn(
        "stop", F.col("start") + split_size
    ).repartition(num_partitions)
    lines_df = repartitioned_df.mapInArrow(
        files.split_lines, "source string, line binary"
    )
    return lines_df.withColumn("line", F.col("line").cast("string"))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(source, line)`` for every raw line of the text files in ``folder``. Lines end at LF, CR or CRLF.

    Spark's reader strips a byte order mark (BOM) only from a file's first line, which would make results depend
    on line order. Files that start with a BOM are therefore read with Arrow, provided it supports the filesystem.
    """
    delivery = Delivery.at(spark, folder)
    lines_df = delivery.read(
        lambda: spark.read.format("text").schema("line string"), _read_lines_from_files
    )
    files_df = delivery.scanned_files()
    bom_files_df = materialize(
        files_df.filter(F.arrow_udf(files.begin_with_mark, "boolean")("source"))
    )
    if bom_files_df.isEmpty():
        return lines_df
    return lookup(lines_df, bom_files_df.select("source"), "source", "left_anti").union(
        _read_lines_from_files(bom_files_df)
    )


def _count_delimiters() -> Column:
    removed_bytes = F.octet_length("line") - F.octet_length(
        F.replace("line", F.lit(DELIMITER))
    )
    return (removed_bytes / len(DELIMITER)).cast("int")


def has_rating_shape() -> Column:
    """Check that ``line`` has four fields. Filter on this before parsing; filtering on ``status`` parses twice."""
    return _count_delimiters() == len(RATING_COLUMNS) - 1


def _split_rating_fields() -> Column:
    """Split ``line`` into fields. A single-character separator avoids compiling a regex for every row."""
    tsv_line = F.replace(
        F.replace("line", F.lit("\t"), F.lit("?")), F.lit(DELIMITER), F.lit("\t")
    )
    return F.split(tsv_line, "\t", len(RATING_COLUMNS) + 1)


def parse_rating_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line`` into ``user_id, item_id, rating, ts`` and a ``status``. Supports batch and streaming input.

    ``status`` is 'bad_shape' unless there are exactly four fields (all four columns are then
    null), 'bad_field' if a field is not numeric (only that column is null), and 'ok' otherwise.
    """
    has_valid_field_count = F.size("fields") == len(RATING_COLUMNS)
    parsers = (parse_integer, parse_integer, parse_decimal, parse_integer)
    parsed_columns = {
        name: F.when(has_valid_field_count, parse(F.get("fields", index)))
        for index, (name, parse) in enumerate(zip(RATING_COLUMNS, parsers))
    }
    has_null_field = F.expr(" OR ".join(f"{name} IS NULL" for name in RATING_COLUMNS))
    status = (
        F.when(~has_valid_field_count, "bad_shape")
        .when(has_null_field, "bad_field")
        .otherwise("ok")
    )
    return (
        lines_df.withColumn("fields", _split_rating_fields())
        .withColumns(parsed_columns)
        .withColumn("status", status)
        .drop("fields")
    )


def parse_movie_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line`` into ``item_id, title, genres`` by splitting on its first two delimiters."""
    item_id, title, genres = split_fixed("line", DELIMITER, 3)
    return lines_df.withColumns(
        {"item_id": parse_integer(item_id), "title": title, "genres": genres}
    )


def to_tab_separated(lines_df: DataFrame) -> DataFrame:
    """Replace ``line`` with a tab-separated ``tsv_line`` and count the replaced delimiters in ``n_replaced``."""
    tsv_line = F.replace("line", F.lit(DELIMITER), F.lit("\t"))
    return lines_df.withColumns(
        {"tsv_line": tsv_line, "n_replaced": _count_delimiters()}
    ).drop("line")


def write_lines_by_file(lines_df: DataFrame, column: str, folder: str) -> None:
    """Write ``column`` as text, partitioned by ``file_name`` and sorted by ``line_id``.

    A large file is written by many tasks; concatenating its part files in name order preserves the line order.
    """
    sorted_df = lines_df.orderBy("file_name", "line_id").select("file_name", column)
    sorted_df.write.partitionBy("file_name").text(folder)
