"""SimHash near-duplicate detection, using per-segment popcounts for an exact Hamming distance search.

1. Each fingerprint maps to a point with one axis per segment, holding that segment's popcount. The Manhattan
   distance between two points is a lower bound on the Hamming distance between their fingerprints.
2. Points within distance r differ on at most r axes, so they share a unit cell in one of r + 1 grids over
   disjoint axes. Oversized cells are split recursively along the axes that vary within them: first in
   Spark until each fits in a task, then within the task until few of a cell's points remain unconnected.
3. Candidate pairs in a cell are pruned by the Manhattan bound, then verified by Hamming distance.

Texts are never shuffled. Identical fingerprints are deduplicated, and each task emits one edge per point
rather than every matching pair.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions import alias_columns
from ratewise.llm.columns import apply_text_kernel, with_struct_fields
from ratewise.llm.components import connected_components
from ratewise.llm.kernels import fingerprints
from ratewise.llm.kernels.arrays import make_list_array, make_struct_array
from ratewise.llm.kernels.fingerprints import FINGERPRINT_BITS
from ratewise.operators.joins import lookup
from ratewise.runtime import (
    materialize,
    choose_num_partitions,
    releasing_shuffles,
    materialize_with_cleanup,
    union_all,
)

GRIDS_TYPE = "masks array<bigint>, by_bits boolean"
BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class SimHashSettings:
    """Fingerprints use ``n``-word shingles hashed with ``seed``, and match within Hamming distance ``radius``.

    The other settings affect only performance. A task processes about ``points_per_task`` points and compares
    each with fewer than ``points_per_cell`` others per cell. Narrower segments give a tighter bound: two
    unrelated fingerprints pass it with a probability of 3e-10 at 2 bits, 3e-6 at 4 bits and 1e-3 at 8 bits.
    """

    n: int = 3
    radius: int = 3
    seed: int = 42
    segment_bits: int = 2
    points_per_task: int = 500_000
    points_per_cell: int = 64

    def __post_init__(self):
        if (
            self.n < 1
            or self.segment_bits not in (1, 2, 4, 8, 16)
            or not 0 <= self.radius < FINGERPRINT_BITS // self.segment_bits
        ):
            raise ValueError(
                "Shingles need a word, and a fingerprint more equal segments than the radius."
            )
        if min(self.points_per_task, self.points_per_cell) < max(1 << self.radius, 2):
            raise ValueError(
                "A cell must have room for 2 ** radius points, which no grid may be able to part."
            )


def simhash(
    text: Column | str = "text", settings: SimHashSettings = SimHashSettings()
) -> Column:
    """Compute the 64-bit SimHash of the full text, lowercasing A to Z and weighting shingles by frequency.

    A text with fewer than ``n`` words is one shingle. Null, empty and blank texts hash to 0, and tied bits are 0.
    """
    return apply_text_kernel(
        partial(fingerprints.simhashes, n=settings.n, seed=settings.seed),
        "bigint",
        text,
        BATCH_BYTES,
    )


def segment_counts(fingerprint: str, segment_bits: int) -> Column:
    """Encode each segment's popcount in unary at that segment's bit offset.

    With this encoding, the Manhattan distance between two points is ``bit_count(a ^ b)``.
    """
    popcounts = {
        shift: f"bit_count(shiftright({fingerprint}, {shift}) & {(1 << segment_bits) - 1})"
        for shift in range(0, FINGERPRINT_BITS, segment_bits)
    }
    encoded_segments = (
        F.expr(f"shiftleft(shiftleft(1L, {popcount}) - 1, {shift})")
        for shift, popcount in popcounts.items()
    )
    return reduce(Column.bitwiseOR, encoded_segments)


def _expand_to_finer_grids(entries: DataFrame) -> DataFrame:
    """Explode each ``(cell, fingerprint, point)`` row into its subcell in every grid defined by ``(masks, by_bits)``."""
    exploded = entries.select("*", F.explode("masks").alias("mask"))
    cell = F.expr("xxhash64(cell, mask, if(by_bits, fingerprint, point) & mask)")
    return exploded.select(cell.alias("cell"), "fingerprint", "point")


def _assign_grid_cells(points: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return ``(cell, fingerprint, point)`` rows where every matching pair shares a cell and every cell fits in a task."""
    segment_bits = settings.segment_bits
    radius = settings.radius

    def compute_grids(varying_counts: pa.Array, varying_bits: pa.Array) -> pa.Array:
        masks, by_bits = fingerprints.refine_grids(
            varying_counts.to_numpy(), varying_bits.to_numpy(), segment_bits, radius
        )
        return make_struct_array(
            masks=make_list_array(
                masks.ravel(), np.arange(len(masks) + 1) * (radius + 1)
            ),
            by_bits=by_bits,
        )

    [initial_grids] = compute_grids(pa.array([-1]), pa.array([-1])).to_pylist()
    root_cell = points.withColumns(
        {name: F.lit(value) for name, value in (initial_grids | {"cell": 0}).items()}
    )
    entries = _expand_to_finer_grids(root_cell)
    finalized_entries = []
    varying_masks = alias_columns(
        counts="bit_or(point) ^ bit_and(point)",
        bits="bit_or(fingerprint) ^ bit_and(fingerprint)",
    )
    while True:
        cell_stats = entries.groupBy("cell").agg(
            *varying_masks, *alias_columns(n="count(*)")
        )
        oversized_cells = materialize(
            cell_stats.filter(F.col("n") > settings.points_per_task)
        )
        if oversized_cells.isEmpty():
            return union_all([*finalized_entries, entries])
        refined_grids = materialize(
            with_struct_fields(
                oversized_cells,
                F.arrow_udf(compute_grids, GRIDS_TYPE)("counts", "bits"),
            )
        )
        entries_with_grids = materialize(
            lookup(entries, refined_grids.select("cell", "masks", "by_bits"), "cell")
        )
        finalized_entries.append(
            entries_with_grids.filter("by_bits IS NULL").select(entries.columns)
        )
        entries = _expand_to_finer_grids(entries_with_grids)


def _build_spanning_edges(
    distinct_fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return materialized edges ``(a, b)`` with the same connected components as the full graph of matching pairs."""
    segment_bits = settings.segment_bits
    radius = settings.radius
    max_cell_size = settings.points_per_cell

    def find_edges(entries: pa.Table) -> pa.Table:
        return fingerprints.link_within_cells(
            entries, segment_bits, radius, max_cell_size
        )

    points = distinct_fingerprints.select(
        "fingerprint", segment_counts("fingerprint", segment_bits).alias("point")
    )
    entries = _assign_grid_cells(points, settings)
    num_partitions = choose_num_partitions(distinct_fingerprints)
    num_buckets = max(
        math.ceil(entries.count() / settings.points_per_task), num_partitions
    )
    partitioned = entries.withColumn(
        "part", F.pmod("cell", F.lit(num_buckets)).cast("int")
    ).repartitionById(num_partitions, "part")
    return materialize(
        partitioned.groupBy("part")
        .applyInArrow(find_edges, "a bigint, b bigint")
        .distinct()
    )


def cluster_fingerprints(
    df: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Cluster ``(doc_id, fingerprint)`` rows, returning ``(doc_id, fingerprint, component_id, n_members)`` for each.

    ``component_id`` is the smallest id in the connected component, and ``n_members`` is its row count. The
    ``radius`` is inclusive, and a null fingerprint is treated as 0. Ids need not be unique: each row is
    assigned to the cluster of its own fingerprint, and ``component_id`` is null only if all ids in the
    cluster are null. Empty input gives empty output. Other columns are ignored.
    """

    def build_clusters() -> DataFrame:
        members = materialize(
            df.select(
                *alias_columns(
                    doc_id="bigint(doc_id)", fingerprint="coalesce(fingerprint, 0L)"
                )
            )
        )
        fingerprint_stats = members.groupBy("fingerprint").agg(
            *alias_columns(component_id="min(doc_id)", n_members="count(*)")
        )
        distinct_fingerprints = materialize(fingerprint_stats)
        labels = connected_components(
            _build_spanning_edges(distinct_fingerprints, settings)
        ).toDF("fingerprint", "label")
        aggregations = alias_columns(
            component_id="min(component_id)", n_members="sum(n_members)"
        )
        components = materialize(
            distinct_fingerprints.join(labels, "fingerprint")
            .groupBy("label")
            .agg(*aggregations)
        )
        exact_match_clusters = distinct_fingerprints.filter("n_members > 1").join(
            labels, "fingerprint", "left_anti"
        )
        cluster_lookup = materialize(
            lookup(labels, components, "label")
            .drop("label")
            .unionByName(exact_match_clusters)
        )
        singleton_defaults = {
            "component_id": F.coalesce("component_id", "doc_id"),
            "n_members": F.expr("coalesce(n_members, 1)"),
        }
        return lookup(members, cluster_lookup, "fingerprint").withColumns(
            singleton_defaults
        )

    with releasing_shuffles(df.sparkSession):
        return materialize_with_cleanup(df.sparkSession, build_clusters)


def cluster_by_simhash(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Compute the ``simhash`` of each ``(doc_id, text)`` row and cluster the results with ``cluster_fingerprints``.

    Texts are not truncated. Texts without words all get fingerprint 0, which is matched like any other.
    """
    return cluster_fingerprints(
        documents.select("doc_id", simhash("text", settings).alias("fingerprint")),
        settings,
    )
