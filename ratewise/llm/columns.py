"""Text column expressions and helpers for adding result columns without name collisions."""

from collections.abc import Callable
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions import alias_columns
from ratewise.llm.kernels.arrays import make_batched_kernel

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
    batch_bytes: int,
) -> Column:
    """Apply an Arrow kernel to batches of about ``batch_bytes``. Texts are never split or passed as null."""
    return F.arrow_udf(make_batched_kernel(kernel, batch_bytes), return_type)(
        sanitize_text(text)
    )


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    temp_name = unique_column_name(df, "result")
    # Wrap the struct in a generator so that a downstream filter on one of its fields does not recompute it.
    with_struct = df.select("*", F.explode(F.array(struct_col)).alias(temp_name))
    return (
        with_struct.drop(*with_struct.schema[temp_name].dataType.names)
        .select("*", f"{temp_name}.*")
        .drop(temp_name)
    )


def unpack_record(df: DataFrame, struct_name: str, **results: Column) -> DataFrame:
    """Restore the caller's columns from the struct ``struct_name`` and add ``results``, which win on a name clash."""
    passthrough_names = [
        name
        for name in df.schema[struct_name].dataType.names
        if name.lower() not in results
    ]
    return df.select(
        *(F.col(struct_name)[name].alias(name) for name in passthrough_names),
        *alias_columns(**results),
    )
