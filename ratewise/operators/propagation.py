"""Message passing for iterative fits: send a value along every edge and sum the values per target.

Edges stay partitioned by target for the duration of a fit. Values too large to broadcast are sent once
to each edge block that needs them, so a pass never shuffles a row per edge. Fewer blocks mean less
replication, so edges are stored compressed and decompressed one chunk at a time.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratewise.functions import alias_columns
from ratewise.kernels.edges import (
    CHUNK_COLUMNS,
    EDGE_COLUMNS,
    CONVERGENCE_METRICS,
    MODULUS,
    MULTIPLIER,
    TermsFunction,
    aggregate_replies,
    address,
    build_edge_chunks,
    pack_edges,
    compute_effect_replies,
    sum_per_target,
    join_source_values,
)
from ratewise.kernels.packing import coalesce_batches
from ratewise.operators.sketches import find_heavy_hitters
from ratewise.operators.skew import MIN_HOT_KEY_SHARE
from ratewise.runtime import (
    get_broadcast_threshold,
    cached,
    choose_num_partitions,
    releasing_shuffles,
)

BYTES_PER_VALUE = 8

# Per-task memory limits: a block's compressed edges, its source values, and one uncompressed piece during the build.
EDGES_PER_BLOCK = 16_000_000
NUMBERS_PER_BLOCK = 24_000_000
EDGES_PER_PIECE = 2_000_000

# Sources are hash-partitioned, and each partition (``part``) sends one message per block.
VALUES_PER_PART = 2_000_000

BatchMap = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class RowEdges:
    """Edges partitioned by target, used when the source values are small enough to broadcast."""

    rows: DataFrame
    source: str
    target: str

    def gather(self, values: DataFrame) -> GroupedData:
        """Broadcast-join ``values`` (one row per source) to the edges and group by target."""
        return self.rows.join(F.broadcast(values), self.source).groupBy(self.target)

    def weighted_sums(self, values: DataFrame) -> DataFrame:
        """Return per-target sums of ``n``, ``s`` and each column of the source ``values`` weighted by ``n``."""
        weighted_exprs = {
            name: f"sum(n * {name})" for name in values.drop(self.source).columns
        }
        return self.gather(values).agg(
            *alias_columns(n="sum(n)", s="sum(s)", **weighted_exprs)
        )


def _cogroup_with_cached(
    kept: DataFrame,
    incoming: DataFrame,
    key: str,
    num_partitions: int,
    run: Callable,
    schema: str,
) -> DataFrame:
    """Co-partition ``incoming`` with the cached DataFrame ``kept``, cogroup them by ``key`` and apply ``run``."""
    incoming_groups = incoming.repartitionById(num_partitions, key).groupBy(key)
    return (
        kept.toDF(*kept.columns)
        .groupBy(key)
        .cogroup(incoming_groups)
        .applyInArrow(run, schema)
    )


@dataclass(frozen=True)
class BlockEdges:
    """Blocks of compressed edge ``chunks``, with ``routes`` listing the sources each block needs from each partition.

    The ``hot`` targets are spread across all blocks. A block holds up to ``max_numbers`` values per source.
    """

    chunks: DataFrame
    routes: DataFrame
    source: str
    target: str
    n_blocks: int
    n_parts: int
    max_numbers: int
    hot: list[int]

    def _map_blocks(
        self,
        values: DataFrame,
        run: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        partition_expr = f"int(pmod(bigint({self.source}), {MODULUS}) * {MULTIPLIER} % {MODULUS} % {self.n_parts})"
        keyed_values = values.select(
            *alias_columns(part=partition_expr),
            self.source,
            *values.drop(self.source).columns,
        )
        message_schema = "block int, part int, n_ids bigint, values binary"
        messages = _cogroup_with_cached(
            self.routes, keyed_values, "part", self.n_parts, address, message_schema
        )
        return _cogroup_with_cached(
            self.chunks, messages, "block", self.n_blocks, run, schema
        )

    def map_edges(
        self, values: DataFrame, run: BatchMap, schema: str, only_hot: bool = False
    ) -> DataFrame:
        """Apply ``run`` to each block's ``join_source_values`` output, given one row of ``values`` per source."""
        column_names = [self.target, "n", "s", *values.drop(self.source).columns]
        target_filter = self.hot if only_hot else None
        empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

        def process_block(chunks: pa.Table, messages: pa.Table) -> pa.Table:
            batches = list(
                run(join_source_values(chunks, messages, column_names, target_filter))
            )
            return pa.Table.from_batches(batches) if batches else empty_table

        return self._map_blocks(values, process_block, schema)

    def map_sums(
        self,
        values: DataFrame,
        terms: TermsFunction,
        finalize: Callable[[pa.RecordBatch], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply ``finalize`` to each block's ``sum_per_target`` output, given one row of ``values`` per source."""
        target = self.target

        def process_block(chunks: pa.Table, messages: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                map(finalize, sum_per_target(chunks, messages, terms, target))
            )

        return self._map_blocks(values, process_block, schema)

    def round_trip(
        self, offsets: DataFrame, penalty: float, share: float = 1.0
    ) -> DataFrame:
        """Fit an effect for each target within its block, given one offset per source, and aggregate back to the sources.

        A target's residual is ``share * s`` minus the offsets of its edges, and its effect is the residual divided
        by ``n + penalty``. For each source, ``returned`` is the sum of its targets' effects weighted by ``n``.
        The convergence metrics must be aggregated over all rows: ``sum(energy)`` is the sum of residual times effect,
        ``sum(squares)`` is the sum of squared residuals, and ``max(largest)`` is the largest absolute effect.
        """
        source, hot_sums = self.source, {}
        if self.hot:
            hot_sums_df = self.weighted_sums(offsets).where(
                F.col(self.target).isin(self.hot)
            )
            hot_sums = {key: tuple(sums) for key, *sums in hot_sums_df.collect()}
        metric_fields = ", ".join(f"{name} double" for name in CONVERGENCE_METRICS)
        replies = self._map_blocks(
            offsets,
            lambda chunks, messages: compute_effect_replies(
                chunks, messages, penalty, share, hot_sums
            ),
            f"part int, block int, values binary, {metric_fields}",
        )
        schema = f"{source} bigint, returned double, {metric_fields}"
        return _cogroup_with_cached(
            self.routes,
            replies,
            "part",
            self.n_parts,
            lambda kept, incoming: aggregate_replies(kept, incoming, source),
            schema,
        )

    def weighted_sums(self, values: DataFrame) -> DataFrame:
        """Return the same sums as ``RowEdges.weighted_sums``, sending at most ``max_numbers`` columns at a time."""
        value_cols = values.drop(self.source).columns
        column_batches = (
            value_cols[start : start + self.max_numbers]
            for start in range(0, len(value_cols), self.max_numbers)
        )
        batch_sums = (
            self._weighted_sums(values.select(self.source, *cols))
            for cols in column_batches
        )
        return reduce(
            lambda left, right: left.join(right.drop("n", "s"), self.target), batch_sums
        )

    def _weighted_sums(self, values: DataFrame) -> DataFrame:
        target = self.target
        sum_cols = ["n", "s", *values.drop(self.source).columns]

        def compute_terms(
            n: np.ndarray, s: np.ndarray, source_values: np.ndarray
        ) -> Iterator[np.ndarray]:
            yield from (n, s, *(n * source_values))

        def unpack_sums(batch: pa.RecordBatch) -> pa.RecordBatch:
            n, *sums = batch["sums"].flatten().to_numpy().reshape(len(batch), -1).T
            return pa.record_batch(
                [batch[target], n.astype(np.int64), *sums], [target, *sum_cols]
            )

        schema = ", ".join(
            [f"{target} bigint, n bigint", *(f"{name} double" for name in sum_cols[1:])]
        )
        block_sums = self.map_sums(values, compute_terms, unpack_sums, schema)
        return (
            block_sums.groupBy(target).agg(
                *(F.sum(name).alias(name) for name in sum_cols)
            )
            if self.hot
            else block_sums
        )


Edges = RowEdges | BlockEdges


def _max_values_per_source(n_edges: float, n_sources: int) -> int:
    """Return how many values per source fit in a block of ``n_edges``, assuming the worst case of uniformly spread edges."""
    return int(
        NUMBERS_PER_BLOCK
        / max(-n_sources * math.expm1(-n_edges / max(n_sources, 1)), 1)
    )


@contextmanager
def cached_blocks(
    rows: DataFrame,
    source: str,
    target: str,
    n_sources: int,
    numbers_per_source: int = 1,
    n_rows: int | None = None,
) -> Iterator[BlockEdges]:
    """Cache edges like ``cached_edges``, but always in blocks. Duplicate source-target pairs are allowed.

    Counts the rows first unless ``n_rows`` is provided.
    """
    n_edges = rows.count() if n_rows is None else n_rows
    parallelism = min(
        choose_num_partitions(rows), rows.sparkSession.sparkContext.defaultParallelism
    )
    n_blocks = parallelism * max(math.ceil(n_edges / EDGES_PER_BLOCK / parallelism), 1)
    while (
        max_values := _max_values_per_source(n_edges / n_blocks, n_sources)
    ) < numbers_per_source:
        n_blocks += parallelism
    n_pieces = n_blocks * max(math.ceil(n_edges / EDGES_PER_PIECE / n_blocks), 1)
    n_parts = max(n_blocks, math.ceil(n_sources * numbers_per_source / VALUES_PER_PART))

    hot_threshold = max(0.5 / n_pieces, MIN_HOT_KEY_SHARE)
    hot_targets = [
        row.value
        for row in find_heavy_hitters(
            rows, F.col(target), hot_threshold, hot_threshold / 2
        ).collect()
    ]
    edge_hash = F.when(
        F.col(target).isin(hot_targets), F.xxhash64(source, F.spark_partition_id())
    ).otherwise(F.xxhash64(target))
    edges = rows.select(
        *alias_columns(
            piece=F.pmod(edge_hash, F.lit(n_pieces)), source=source, target=target
        ),
        "n",
        "s",
    )
    schema = ", ".join(
        ["piece bigint, n_edges bigint", *(f"{name} binary" for name in EDGE_COLUMNS)]
    )
    packed_edges = edges.mapInArrow(
        lambda batches: map(pack_edges, coalesce_batches(batches)), schema
    )
    blocks = packed_edges.withColumn(
        "block", F.expr(f"int(piece % {n_blocks})")
    ).repartitionById(n_blocks, "block")

    metadata_fields = "block int, n_targets bigint, routes array<struct<part: int, n_ids: bigint, gaps: binary>>"
    schema = ", ".join([metadata_fields, *(f"{name} binary" for name in CHUNK_COLUMNS)])
    edge_chunks = blocks.groupBy("block").applyInArrow(
        lambda block: build_edge_chunks(block, n_parts), schema
    )
    with (
        releasing_shuffles(rows.sparkSession),
        cached(
            edge_chunks.repartitionById(n_blocks, "block").sortWithinPartitions("block")
        ) as chunks,
    ):
        routing_table = chunks.select("block", F.inline("routes"))
        with cached(
            routing_table.repartitionById(n_parts, "part").sortWithinPartitions("part")
        ) as routes:
            yield BlockEdges(
                chunks.drop("routes"),
                routes,
                source,
                target,
                n_blocks,
                n_parts,
                max_values,
                hot_targets,
            )


@contextmanager
def cached_edges(
    rows: DataFrame,
    source: str,
    target: str,
    n_sources: int,
    numbers_per_source: int = 1,
) -> Iterator[Edges]:
    """Cache a materialized table with one row of ``n`` and ``s`` per source-target pair for the duration of a fit.

    If the values of all ``n_sources`` can be broadcast, a target has at most that many edges and a pass
    needs no shuffle. Otherwise the edges are packed into blocks. Shuffle files are released at the
    end of each pass.
    """
    spark = rows.sparkSession
    with releasing_shuffles(spark):
        if n_sources * (
            1 + numbers_per_source
        ) * BYTES_PER_VALUE <= get_broadcast_threshold(spark):
            with cached(
                rows.repartition(choose_num_partitions(rows), target)
            ) as partitioned:
                yield RowEdges(partitioned, source, target)
        else:
            with cached_blocks(
                rows, source, target, n_sources, numbers_per_source
            ) as edges:
                yield edges
