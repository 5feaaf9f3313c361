"""Readers for ZIP exports containing ``ratings.dat`` and ``movies.dat``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.kernels.files import whole_files
from ratewise.kernels.unzip import decompress_archives
from ratewise.runtime import materialize
from ratewise.sources.folders import Delivery, list_files

RATING_MEMBER = "ratings.dat"
MOVIE_MEMBER = "movies.dat"


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(source, content)`` for every file under ``folder``. Spark limits each file to 2 GiB."""

    def read_with_arrow(files_df: DataFrame) -> DataFrame:
        return files_df.mapInArrow(whole_files, "source string, content binary")

    archives_df = Delivery.at(spark, folder).read(
        lambda: spark.read.format("binaryFile"), read_with_arrow
    )
    empty_files_df = (
        list_files(spark, folder).filter("length = 0").select("source", F.lit(b""))
    )
    return archives_df.select("source", "content").union(empty_files_df)


@dataclass(frozen=True)
class UnpackedArchives:
    """Decompressed archive text, stored in chunks split on line boundaries."""

    chunks: DataFrame
    id_column: str

    def lines(self, member_name: str | None = None) -> DataFrame:
        """Return ``(id, member, line_no, line)`` for the rating and movie members, or only for ``member_name``."""
        chunks_df = self.chunks.filter(F.isnull("problem"))
        if member_name:
            chunks_df = chunks_df.filter(
                F.substring_index("member", "/", -1) == member_name
            )
        exploded_df = chunks_df.select(
            "*", F.posexplode(F.split("text", "\n")).alias("offset", "line")
        )
        return exploded_df.selectExpr(
            self.id_column, "member", "first_line_no + offset AS line_no", "line"
        )

    def problems(self) -> DataFrame:
        """Return ``(id, reason, detail)`` for each corrupt archive and each missing member."""
        errors_df = self.chunks.filter(F.isnotnull("problem"))
        return errors_df.selectExpr(self.id_column, "problem AS reason", "detail")


def unpack_archives(archives_df: DataFrame, id_column: str) -> UnpackedArchives:
    """Decompress the ``content`` of every archive and materialize the result.

    Decompression is not splittable, but downstream work is: the chunks are rebalanced across
    partitions, so a single very large archive is parsed by many tasks.
    """
    id_type = archives_df.schema[id_column].dataType.simpleString()
    schema = (
        f"{id_column} {id_type}, member string, first_line_no bigint, text string,"
        " problem string, detail string"
    )
    members = (RATING_MEMBER, MOVIE_MEMBER)
    chunks_df = archives_df.select(id_column, "content").mapInArrow(
        lambda batches: decompress_archives(batches, members), schema
    )
    return UnpackedArchives(materialize(chunks_df.hint("rebalance")), id_column)
