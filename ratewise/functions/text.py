"""Strict parsing of numbers, titles and genre strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A *-?[0-9]+ *\z"
DECIMAL_PATTERN = r"\A *-?[0-9]+(\.[0-9]+)? *\z"
RELEASE_YEAR_PATTERN = r"\(([0-9]{4})\) *\z"


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a bigint. Null on invalid input or overflow."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse like ``parse_integer``, allowing a fractional part. A plain cast would also accept 'NaN' or '1e3'."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def split_fixed(text: Column | str, delimiter: str, n_fields: int) -> list[Column]:
    """Split into exactly ``n_fields`` strings. The last holds the remaining text, and missing fields are empty."""
    parts = F.split(text, delimiter, n_fields)
    return [F.coalesce(F.get(parts, index), F.lit("")) for index in range(n_fields)]


def release_year(title: Column | str = "title") -> Column:
    """Extract the four-digit year in parentheses at the end of a title, or null if there is none."""
    return F.regexp_extract(title, RELEASE_YEAR_PATTERN, 1).try_cast("int")


def parse_genres(genres: Column | str = "genres") -> Column:
    """Split a pipe-delimited genre string into distinct, trimmed, non-empty labels."""
    labels = F.transform(F.split(genres, r"\|"), lambda label: F.trim(label))
    return F.array_distinct(F.array_remove(labels, ""))
