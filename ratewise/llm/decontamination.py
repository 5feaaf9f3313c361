"""Detect benchmark contamination in a corpus, including approximate matches of benchmark passages."""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions import alias_columns
from ratewise.llm.blocks import BlockSearch
from ratewise.llm.columns import unique_column_name, sanitize_text, with_struct_fields
from ratewise.llm.kernels.arrays import make_batched_kernel
from ratewise.llm.kernels.passages import LeakRule, cut_items, index_items
from ratewise.llm.kernels.qgrams import PassageIndex, merge_leaks
from ratewise.runtime import materialize

LEAKS_TYPE = "array<struct<item_id: bigint, start: bigint, end: bigint, edits: bigint>>"

# A block of this size produces a broadcast of about 30 MB and an index of about 100 MB per task.
BENCHMARK_CHARS_PER_BLOCK = 4_000_000
PIECES_PER_BLOCK = 32
TEXT_BATCH_BYTES = 1 << 19


def _merge_block_leaks(per_block: Column) -> Column:
    return F.arrow_udf(merge_leaks, LEAKS_TYPE)(F.flatten(per_block))


def _with_leaks(
    documents: DataFrame,
    output_col: str,
    benchmark: DataFrame,
    rule: LeakRule,
    block_chars: int,
) -> DataFrame:
    def open_index(index_fields: dict) -> Callable[[pa.Array], pa.Array]:
        return make_batched_kernel(
            PassageIndex(rule, **index_fields).search, TEXT_BATCH_BYTES
        )

    items = benchmark.select(
        *alias_columns(item_id="bigint(item_id)", text=sanitize_text())
    ).distinct()
    split_items = partial(
        cut_items,
        rule=rule,
        piece_chars=max(block_chars // PIECES_PER_BLOCK, rule.passage_chars),
    )
    entries = materialize(
        items.mapInArrow(split_items, "item_id bigint, text string")
    ).withColumn("size", F.length("text"))
    search = BlockSearch(
        partial(index_items, rule=rule), open_index, LEAKS_TYPE, _merge_block_leaks
    )
    return search.apply(documents, output_col, [sanitize_text()], entries, block_chars)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_chars: int = BENCHMARK_CHARS_PER_BLOCK,
) -> DataFrame:
    """Add ``contaminated`` and ``leaks`` by matching each document's ``text`` against ``benchmark`` ``(item_id, text)``.

    Each leak holds the item ID, the matched code point range ``[start, end)`` and the minimum ``edits`` over its
    passages. The search is exact under ``rule``: the filter has no false negatives and every candidate is verified.

    The index is split into blocks of ``block_chars``, and the documents are scanned once per block. They are
    never materialized, and are shuffled only if multiple blocks find more leaks than can be broadcast.

    Null texts and texts without letters or digits never match, in either table. Long texts are searched in
    full using bounded windows. Alignment ties go to the longest match. Items with identical text are all
    reported, while duplicate benchmark rows are reported once. Duplicate documents get identical results, and
    either table may be empty. Other columns pass through, including nulls, unless an output column replaces them.
    """
    leaks_col = unique_column_name(documents, "leaks")
    result = F.struct(
        *alias_columns(
            contaminated=F.isnotnull(leaks_col),
            leaks=F.coalesce(F.sort_array(leaks_col), F.array()),
        )
    )
    return with_struct_fields(
        _with_leaks(documents, leaks_col, benchmark, rule, block_chars), result
    ).drop(leaks_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_chars: int = BENCHMARK_CHARS_PER_BLOCK,
) -> DataFrame:
    """Return the rows for which ``find_leaks`` finds no leaks, with their columns unchanged."""
    leaks_col = unique_column_name(documents, "leaks")
    # Null out the item IDs so that a passage shared by thousands of items produces a single match.
    benchmark_texts = benchmark.select("text", F.lit(None).alias("item_id"))
    return (
        _with_leaks(documents, leaks_col, benchmark_texts, rule, block_chars)
        .filter(F.isnull(leaks_col))
        .drop(leaks_col)
    )
