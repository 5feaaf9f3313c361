"""Jobs that ingest raw source files: ZIP exports and '::'-delimited text."""

from pyspark.sql import DataFrame, SparkSession

from ratewise.functions.ratings import RATING_COLUMNS
from ratewise.operators.ingestion import INGESTED_TABLES, ingest_lines
from ratewise.sources import archives, delimited
from ratewise.sources.catalog import FACT_SCHEMA, Catalog
from ratewise.sources.output import Output, Tables

ARCHIVE_QUARANTINE = "quarantine/archives"


def build_archive_tables(
    spark: SparkSession, archive_dir: str, output: Output
) -> Tables:
    """Build the fact, movie and quarantine tables from a folder of ZIP files."""

    def build_tables() -> Tables:
        unpacked = archives.unpack_archives(
            archives.read_archive_folder(spark, archive_dir), "source"
        )
        lines = (
            unpacked.lines(member)
            for member in (archives.RATING_MEMBER, archives.MOVIE_MEMBER)
        )
        return ingest_lines(*lines) | {ARCHIVE_QUARANTINE: unpacked.problems()}

    return output.stage([*INGESTED_TABLES, ARCHIVE_QUARANTINE], build_tables)


def ingest_archive_folder(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a folder of ZIP exports into a ``facts`` table of typed ratings with movie titles and genres.

    Movie lines from all archives are merged into one table. Corrupt archives, rejected rating lines and
    unused movie lines are quarantined with a reason. Reruns are idempotent and overwrite the tables.
    """
    output = Output(spark, output_dir)
    build_archive_tables(spark, archive_dir, output)
    return output.table("facts").read(FACT_SCHEMA)


def ingest_text_folders(
    spark: SparkSession, rating_dir: str, movie_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest folders of '::'-delimited rating files and movie files into a ``facts`` table.

    Rejected rating lines and unused movie lines are quarantined with a reason. Reruns are idempotent
    and overwrite the tables.
    """
    output = Output(spark, output_dir)
    output.publish_all(
        ingest_lines(
            delimited.read_lines(spark, rating_dir),
            delimited.read_lines(spark, movie_dir),
        )
    )
    return output.table("facts").read(FACT_SCHEMA)


def scan_zip_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every raw line of the rating and movie members of the stored ZIP exports.

    Lines are numbered from 1 per ``archive_id`` and ``member``. A corrupt archive yields no lines.
    Corrupt archives and archives with a missing member are recorded in ``quarantine/archives``.
    """
    unpacked = archives.unpack_archives(
        Catalog(spark, data_dir).table("rating_archives"), "archive_id"
    )
    Output(spark, output_dir).publish(ARCHIVE_QUARANTINE, unpacked.problems())
    return unpacked.lines()


def scan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw rating lines without dropping malformed ones.

    Returns one row per ``line_id`` with the four typed fields and a ``status`` of ok, bad_field or bad_shape.
    Values are not validated against the rating scale.
    """
    lines = Catalog(spark, data_dir).table("rating_lines")
    return delimited.parse_rating_lines(lines).select(
        "line_id", *RATING_COLUMNS, "status"
    )


def scan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw movie lines without dropping malformed ones.

    Returns one row per ``line_id``. ``item_id`` is null if it is not an integer; ``title`` and ``genres``
    keep their raw values, and are empty if missing.
    """
    return delimited.parse_movie_lines(
        Catalog(spark, data_dir).table("movie_lines")
    ).drop("line")


def rating_lines_to_tsv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the rating files to TSV for tools that only accept a single-character delimiter.

    Each '::' is replaced with a tab and nothing else changes. The output is written under ``tsv``, one
    folder per source file. Returns the converted lines with their replacement counts.
    """
    converted = delimited.to_tab_separated(
        Catalog(spark, data_dir).table("rating_lines")
    )
    with Output(spark, output_dir).versions("tsv").new() as version_dir:
        delimited.write_lines_by_file(converted, "tsv_line", version_dir)
    return converted
