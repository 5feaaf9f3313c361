"""Read every file in an input directory, including hidden files that Spark silently skips.

Spark ignores any name starting with ``_`` or ``.`` below the input path. Hidden directories are
therefore passed as additional input paths, and hidden files are read on the executors with Arrow.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from ratewise.kernels import files
from ratewise.runtime import create_literal_df, new_scratch_path
from ratewise.sources import filesystem

FILE_SCHEMA = "source string, length bigint, modified bigint"
GLOB_CHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")


def _scan_with_source_path(
    reader: DataFrameReader, root_paths: Sequence[str]
) -> DataFrame:
    df = reader.option("recursiveFileLookup", True).load(list(root_paths))
    return df.select(F.col("_metadata.file_path").alias("source"), "*")


@dataclass(frozen=True)
class Delivery:
    """An input directory, described by the ``roots`` for Spark to scan and the ``hidden`` files that the scan skips."""

    spark: SparkSession
    roots: list[str]
    hidden: list[tuple[str, int, int]]

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "Delivery":
        hidden_dirs, hidden_files = filesystem.list_hidden_entries(spark, folder)
        return cls(
            spark,
            [
                folder,
                *(GLOB_CHAR_PATTERN.sub(r"\\\g<0>", path) for path in hidden_dirs),
            ],
            hidden_files,
        )

    def scanned_files(self) -> DataFrame:
        """Return ``(source, length, modified)`` for the files that Spark scans, without reading their content."""
        files_df = _scan_with_source_path(
            self.spark.read.format("binaryFile"), self.roots
        )
        return files_df.select(
            "source", "length", F.unix_millis("modificationTime").alias("modified")
        )

    def read(
        self,
        reader_factory: Callable[[], DataFrameReader],
        read_hidden: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Read all rows with their ``source``, using ``reader_factory`` for visible files and ``read_hidden`` otherwise.

        Hidden files whose filesystem or codec Arrow does not support are copied to a visible scratch path and scanned.
        """
        df = _scan_with_source_path(reader_factory(), self.roots)
        non_empty_files = [file for file in self.hidden if file[1]]
        is_fs_supported = bool(non_empty_files) and files.can_reach(
            non_empty_files[0][0]
        )
        if arrow_files := [
            file
            for file in non_empty_files
            if is_fs_supported and files.can_decode(file[0])
        ]:
            arrow_files_df = create_literal_df(self.spark, arrow_files, FILE_SCHEMA)
            df = df.unionByName(read_hidden(arrow_files_df), allowMissingColumns=True)
        if sources_to_copy := sorted(
            source for source, *_ in set(non_empty_files) - set(arrow_files)
        ):
            staging_dir = new_scratch_path(self.spark)
            for index, source in enumerate(sources_to_copy):
                filesystem.copy(
                    self.spark,
                    source,
                    f"{staging_dir}/{index}/copy-{source.rpartition('/')[2]}",
                )
            original_source = F.lit(sources_to_copy)[
                F.split_part("source", F.lit("/"), F.lit(-2)).cast("int")
            ]
            df = df.unionByName(
                _scan_with_source_path(reader_factory(), [staging_dir]).withColumn(
                    "source", original_source
                )
            )
        return df


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(source, length, modified)`` for every file under ``folder``. Spark's file listing stays in the JVM."""
    delivery = Delivery.at(spark, folder)
    non_empty_df = delivery.scanned_files()
    # Zero-byte files appear in inputFiles() but are skipped by the scan.
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        non_empty_df._jdf.inputFiles()
    )
    uris = spark._jsparkSession.createDataset(input_files, spark._jvm.Encoders.STRING())
    paths_df = DataFrame(uris.toDF(), spark).select(
        F.regexp_replace("value", "^([^:/]+):///", "$1:/").alias("source")
    )
    visible_df = paths_df.join(non_empty_df, "source", "left").fillna(0, ["length"])
    return visible_df.unionByName(
        create_literal_df(spark, delivery.hidden, FILE_SCHEMA)
    )
