"""Match every row of a table against an arbitrarily large list, using an index split into size-bounded blocks.

Executors build the blocks in parallel. A single block is broadcast directly. Multiple blocks are broadcast
and destroyed one at a time, and only their matches are materialized, keyed by a hash of the probe columns.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.columns import unique_column_name, with_struct_fields
from ratewise.llm.kernels.arrays import slice_by_total_size
from ratewise.operators.joins import lookup
from ratewise.runtime import materialize, materialize_with_cleanup, union_all

# Entries are hash-partitioned, so leave headroom for uneven block sizes.
TARGET_FILL_RATIO = 0.9


@dataclass(frozen=True)
class BlockSearch:
    """A search over an index that is built and broadcast in blocks.

    ``build`` converts entries to picklable index data, and ``open`` turns that data into a search function
    over the probe columns. The function produces values of type ``returns``, or null if there is no match.
    ``merge`` combines an array of per-block results into one.
    """

    build: Callable[[pa.Table], object]
    open: Callable[[object], Callable[..., pa.Array]]
    returns: str
    merge: Callable[[Column], Column]

    def _blocks(self, entries: DataFrame, max_block_size: int) -> DataFrame:
        """Materialize ``(block, index)`` rows, each covering at most ``max_block_size`` total ``size`` or one entry."""
        build = self.build
        total_size = entries.agg(F.sum("size")).first()[0] or 0
        num_groups = (
            1
            if total_size <= max_block_size
            else math.ceil(total_size / max_block_size / TARGET_FILL_RATIO)
        )

        def build_blocks(group: pa.Table) -> pa.Table:
            slices = slice_by_total_size(group["size"].to_numpy(), max_block_size)
            return pa.table(
                {
                    "index": [
                        pickle.dumps(build(group[block_slice]))
                        for block_slice in slices
                    ]
                }
            )

        grouped = entries.withColumn(
            "group", F.pmod(F.xxhash64(*entries.columns), F.lit(num_groups))
        ).groupBy("group")
        indexes = grouped.applyInArrow(build_blocks, "index binary")
        return materialize(
            indexes.select(F.monotonically_increasing_id().alias("block"), "index")
        )

    def _findings(self, index: Broadcast, probe_cols: Sequence[Column]) -> Column:
        open_index, search_fn_cache = self.open, []

        def search(*columns: pa.Array) -> pa.Array:
            if not search_fn_cache:
                search_fn_cache.append(open_index(index.value))
            return search_fn_cache[0](*columns)

        return F.arrow_udf(search, self.returns)(*probe_cols)

    def apply(
        self,
        rows: DataFrame,
        name: str,
        probe_cols: Sequence[Column],
        entries: DataFrame,
        max_block_size: int,
    ) -> DataFrame:
        """Add the column ``name`` with the result of matching each row's ``probe_cols`` against ``entries``.

        ``entries`` must have a ``size`` column. The probe columns must be strings that stay distinct when
        concatenated. ``rows`` is scanned once per block, plus once more if there are multiple blocks.
        """
        spark = rows.sparkSession
        blocks = self._blocks(entries, max_block_size)
        block_ids = [row.block for row in blocks.select("block").collect()]

        def broadcast_block(block_id: int) -> Broadcast:
            [block_row] = blocks.filter(F.col("block") == block_id).collect()
            return spark.sparkContext.broadcast(pickle.loads(block_row["index"]))

        if not block_ids:
            return rows.withColumn(name, F.lit(None).cast(self.returns))
        if len(block_ids) == 1:
            return rows.withColumn(
                name, self._findings(broadcast_block(block_ids[0]), probe_cols)
            )
        join_key = unique_column_name(rows, "digest")
        digest = F.unhex(F.sha2(F.concat(*probe_cols), 256)).alias(join_key)

        def iter_block_matches() -> Iterator[DataFrame]:
            for index in map(broadcast_block, block_ids):
                try:
                    results = with_struct_fields(
                        rows, F.struct(self._findings(index, probe_cols).alias(name))
                    )
                    yield materialize(
                        results.filter(F.isnotnull(name))
                        .select(digest, name)
                        .distinct()
                    )
                finally:
                    index.destroy()

        def merge_matches() -> DataFrame:
            matches = (
                union_all(iter_block_matches())
                .groupBy(join_key)
                .agg(F.collect_list(name).alias(name))
            )
            return matches.withColumn(name, self.merge(F.col(name)))

        return lookup(
            rows.select("*", digest),
            materialize_with_cleanup(spark, merge_matches),
            join_key,
        ).drop(join_key)
