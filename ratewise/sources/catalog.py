"""Input tables of the rating service, each read with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ratewise.functions.ratings import is_usable

RATING_SCHEMA = "user_id bigint, item_id bigint, rating double, ts bigint"
MOVIE_SCHEMA = "item_id bigint, title string, genres string"
FACT_SCHEMA = f"{RATING_SCHEMA}, title string, genres string"

SCHEMAS = {
    "ratings": RATING_SCHEMA,
    "movies": MOVIE_SCHEMA,
    "probe_ratings": f"probe_id bigint, {RATING_SCHEMA}",
    "rating_feed": f"event_id bigint, {RATING_SCHEMA}, received_at timestamp_ltz",
    "movie_edits": f"edit_id bigint, {MOVIE_SCHEMA}, edited_at timestamp_ltz",
    "rating_lines": "line_id bigint, file_name string, line string",
    "movie_lines": "line_id bigint, line string",
    "rating_archives": "archive_id bigint, file_name string, content binary",
}

# With the default maxFileAge, Spark would skip late-arriving files whose modification time is over a week old.
STREAM_OPTIONS = {"maxBytesPerTrigger": 4 << 30, "maxFileAge": "36500d"}


@dataclass(frozen=True)
class Catalog:
    """A directory containing one ``<name>.parquet`` file or subdirectory per table in ``SCHEMAS``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Read the table as a file stream with size-limited micro-batches."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(**STREAM_OPTIONS)
        # The file stream source accepts a single file only if the path is a glob pattern.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def movies(self) -> DataFrame:
        return self.table("movies")

    def usable_ratings(self) -> DataFrame:
        """Return the valid historical ratings used for model training."""
        return self.table("ratings").filter(is_usable())

    def usable_probes(self) -> DataFrame:
        """Return the valid probe ratings, which are collected separately and used for model evaluation."""
        return self.table("probe_ratings").filter(is_usable())
