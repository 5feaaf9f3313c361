"""Streaming ingestion of rating files and feed events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions import alias_columns
from ratewise.functions.dates import SECONDS_PER_DAY, received_seconds
from ratewise.functions.ratings import FACT_COLUMNS, RATING_COLUMNS, reject_reason
from ratewise.operators.joins import enrich, flag_cold_start, get_distinct_ids
from ratewise.runtime import run_concurrently
from ratewise.sources.catalog import FACT_SCHEMA, RATING_SCHEMA, SCHEMAS, Catalog
from ratewise.sources.delimited import parse_rating_lines
from ratewise.sources.output import Output
from ratewise.sources.tables import AppendTable
from ratewise.streaming.runner import run_available_batches, read_usable_events

LINE_COUNT_EXPRS = {
    "n_lines": "count(*)",
    "n_rejected": "count_if(reason = 'bad_shape')",
    "n_usable": "count_if(reason IS NULL)",
    "n_unusable": "count_if(reason != 'bad_shape')",
}
FILE_TOTAL_SCHEMA = ", ".join(
    [
        "file_name string",
        *(f"{name} bigint" for name in LINE_COUNT_EXPRS),
        "total double",
    ]
)
ENRICHED_EVENT_SCHEMA = (
    f"event_id bigint, {FACT_SCHEMA}, is_late boolean, is_cold boolean"
)


def stream_ingest_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route each incoming rating line to a typed table or a quarantine table, exactly once.

    Returns the counts of rejected, usable and unusable lines and the mean usable rating for each
    ``file_name``.
    """
    output = Output(spark, output_dir)
    ratings_table = AppendTable(
        spark,
        output.path("line_ratings"),
        f"line_id bigint, file_name string, {RATING_SCHEMA}",
    )
    quarantine_table = AppendTable(
        spark,
        output.path("quarantine/lines"),
        f"{SCHEMAS['rating_lines']}, reason string",
    )
    totals_table = AppendTable(spark, output.path("file_totals"), FILE_TOTAL_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        usable_df = batch_df.filter("reason IS NULL").select(
            "line_id", "file_name", *RATING_COLUMNS
        )
        invalid_df = batch_df.filter("reason IS NOT NULL").select(
            "line_id", "file_name", "line", "reason"
        )
        counts_df = batch_df.groupBy("file_name").agg(
            *alias_columns(
                **LINE_COUNT_EXPRS, total="sum(if(reason IS NULL, rating, NULL))"
            )
        )
        run_concurrently(
            spark,
            lambda: ratings_table.append(usable_df, batch_id),
            lambda: quarantine_table.append(invalid_df, batch_id),
            lambda: totals_table.append(counts_df, batch_id),
        )

    reason = F.when(F.col("status") == "bad_shape", "bad_shape").otherwise(
        reject_reason()
    )
    parsed_df = parse_rating_lines(
        Catalog(spark, data_dir).stream("rating_lines")
    ).withColumn("reason", reason)
    run_available_batches(parsed_df, write_batch, output, "line_ratings")
    agg_exprs = alias_columns(
        **{name: F.sum(name) for name in LINE_COUNT_EXPRS},
        avg="try_divide(sum(total), sum(n_usable))",
    )
    return totals_table.read().groupBy("file_name").agg(*agg_exprs)


def stream_enrich_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the usable feed events and enrich them with movie titles and genres.

    ``is_late`` flags events received more than a day after their ``ts``. ``is_cold`` flags events whose
    user or movie is missing from the historical ratings.
    """
    catalog = Catalog(spark, data_dir)
    output = Output(spark, output_dir)
    table = AppendTable(spark, output.path("enriched_events"), ENRICHED_EVENT_SCHEMA)
    known_users_df, known_items_df = get_distinct_ids(catalog.usable_ratings())
    flag_columns = alias_columns(
        is_late=F.col("ts") < received_seconds() - SECONDS_PER_DAY,
        is_cold="cold IS NOT NULL",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = enrich(
            flag_cold_start(batch_df, known_users_df, known_items_df),
            catalog.movies(),
            like=batch_df,
        )
        table.append(
            enriched_df.select("event_id", *FACT_COLUMNS, *flag_columns), batch_id
        )

    run_available_batches(
        read_usable_events(catalog), write_batch, output, "enriched_events"
    )
    return table.read()
