"""Read and write a tokenized corpus as flat little-endian files that a trainer can memory-map.

The corpus is a sequence of parts, each consisting of three files:

- ``<name>.tokens``: token ids as uint16, or uint32 if the vocabulary requires it.
- ``<name>.offsets``: each document's start offset within the part, plus the final end offset, as uint64.
- ``<name>.doc_ids``: document ids as int64. The first ``n_unnamed`` entries represent null ids.

The ``manifest`` table is committed last. It lists the valid parts, each with its ``base``, the total
token count of all preceding parts. Unlisted files are orphans from failed attempts.
"""

import math
from functools import partial
from itertools import accumulate
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratewise.functions import alias_columns
from ratewise.llm.columns import sanitize_text
from ratewise.llm.kernels import token_parts
from ratewise.llm.kernels.encoding import Encoder
from ratewise.llm.sharding import assign_ordered_parts
from ratewise.runtime import create_literal_df, materialize
from ratewise.sources.filesystem import qualify_path
from ratewise.sources.tables import SnapshotTable

PART_SCHEMA = (
    "part bigint, name string, n_docs bigint, n_unnamed bigint, n_tokens bigint"
)
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

TEXT_BYTES_PER_PART = 128 << 20
INDEX_BYTES_PER_DOCUMENT = 16

# Caps the number of shuffle partitions. A larger corpus gets larger parts, which are streamed.
MAX_PARTS = 100_000

# Below this part size, the extra parallelism is not worth the cost of loading the tokenizer.
SMALLEST_PART_BYTES = 4 << 20


def get_manifest_table(spark: SparkSession, folder: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{folder}/manifest")


def _compute_positions_and_sizes(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(doc_id, text, copy)`` with a ``position`` sort key, and the materialized size of each position."""
    keyed = texts.withColumn(
        "position",
        F.struct(*alias_columns(key="doc_id", tie="xxhash64(text)", copy="copy")),
    )
    aggregations = alias_columns(
        size=f"sum(bigint(octet_length(text)) + {INDEX_BYTES_PER_DOCUMENT})",
        n_rows="count(*)",
    )
    return keyed, materialize(keyed.groupBy("position").agg(*aggregations))


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    part_bytes: int = TEXT_BYTES_PER_PART,
    special_as_text: bool = False,
) -> DataFrame:
    """Tokenize ``(doc_id, text)``, append ``end_id`` to each document, write in id order and return the manifest.

    ``tokenizer_file`` is a ``tokenizers`` JSON file and only needs to be readable by the driver.
    ``folder`` must be shared by the executors. Texts are shuffled once, into parts of about ``part_bytes``.
    By default a special token's string is encoded as that token's id, as in the library. With ``special_as_text``
    it is encoded as ordinary text, so an end token quoted in a document is not mistaken for a document boundary.

    A null or empty text produces only the end id, and long texts are not truncated. Null ids sort first.
    Rows with duplicate ids are all written, ordered by text hash. Empty input gives an empty
    manifest. Other columns are ignored.
    """
    spark = documents.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    dtype = "<u2" if max_token_id < 1 << 16 else "<u4"

    texts = documents.select(
        *alias_columns(doc_id="bigint(doc_id)", text=sanitize_text())
    )
    keyed, sizes = _compute_positions_and_sizes(
        texts.withColumn("copy", F.spark_partition_id().cast("bigint"))
    )
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 1
    target_parallelism = min(
        spark.sparkContext.defaultParallelism, total_bytes // SMALLEST_PART_BYTES
    )
    part_size = math.ceil(
        total_bytes
        / min(max(math.ceil(total_bytes / part_bytes), target_parallelism), MAX_PARTS)
    )
    if not sizes.filter(f"n_rows > 1 AND size > {part_size}").isEmpty():
        # Duplicate rows within a partition need a materialized row id to be distinguished consistently across retries.
        keyed, sizes = _compute_positions_and_sizes(
            materialize(texts.withColumn("copy", F.monotonically_increasing_id()))
        )
    part_id, n_parts = assign_ordered_parts(sizes, part_size)
    partitioned = keyed.withColumn("part", part_id).repartitionById(n_parts, "part")
    ordered = partitioned.sortWithinPartitions("doc_id", "position.tie")
    encoder_factory = partial(Encoder, tokenizer_json, dtype, special_as_text)
    write_partition = partial(
        token_parts.write_part,
        folder=qualify_path(spark, folder),
        new_encoder=encoder_factory,
        end_id=end_id,
    )
    part_metadata = ordered.select(
        F.spark_partition_id().alias("part"), "doc_id", "text"
    ).mapInArrow(write_partition, PART_SCHEMA)

    parts = sorted(part_metadata.collect())
    base_offsets = accumulate((part.n_tokens for part in parts), initial=0)
    rows = [(*part, base, dtype) for part, base in zip(parts, base_offsets)]
    return get_manifest_table(spark, folder).replace(
        create_literal_df(spark, rows, f"{PART_SCHEMA}, base bigint, dtype string")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` per document, with ``ids`` packed as little-endian uint32.

    ``start`` is the total token count of all preceding documents. A file of unexpected length raises an error.
    """
    manifest = get_manifest_table(spark, folder).read()
    n_parts = (manifest.agg(F.max("part")).first()[0] or 0) + 1
    read_partition = partial(token_parts.read_parts, folder=qualify_path(spark, folder))
    return manifest.repartitionById(n_parts, F.col("part").cast("int")).mapInArrow(
        read_partition, DOCUMENT_SCHEMA
    )
