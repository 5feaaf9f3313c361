"""Split the feed into calendar periods, each with a digest for detecting changes between job runs."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """The ``events`` received in one period, with their ``digest`` and the cumulative digest ``history``."""

    start: date
    events: DataFrame
    digest: str
    history: str


def split_into_periods(feed_df: DataFrame, period_start: Column) -> list[Period]:
    """Return the non-empty periods in chronological order. ``period_start`` is the first day of an event's period.

    Using a checksum of event IDs rather than a high-water mark detects events however late they
    arrive, and is unaffected by redelivery.
    """
    received_micros = F.unix_micros("received_at")
    checksum = F.sum_distinct(F.xxhash64("event_id").cast("decimal(38, 0)"))
    periods, cumulative_checksum = [], 0
    period_stats_df = feed_df.groupBy(period_start).agg(
        F.min(received_micros), F.max(received_micros), checksum
    )
    for start_date, min_micros, max_micros, period_checksum in sorted(
        period_stats_df.collect()
    ):
        cumulative_checksum += int(period_checksum)
        events_df = feed_df.filter(
            f"received_at BETWEEN timestamp_micros({min_micros}) AND timestamp_micros({max_micros})"
        )
        periods.append(
            Period(
                start_date,
                events_df,
                *(
                    f"{start_date}-{value % (1 << 64):016x}"
                    for value in (int(period_checksum), cumulative_checksum)
                ),
            )
        )
    return periods
