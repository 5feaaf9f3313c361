"""The k-core of the rating graph: the largest subgraph in which every user and item has at least k neighbours.

Nodes with degree below k, the frontier, are peeled iteratively until none remain.

- The edge table is compacted only after a tenth of it has been removed, so the total rewrite cost is linear.
- Between compactions, the stored degrees are unchanged and each iteration writes only the degree decrements
  for the frontier's neighbours.
- Removals cascade only through low-degree nodes, those with degree close to k. Each connected component of
  these nodes is assigned to one task, which runs the cascade to completion within a single iteration.
"""

import math
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions import alias_columns
from ratewise.functions.ratings import USER_ITEM_KEY
from ratewise.kernels.peeling import cascade_removals
from ratewise.operators.components import label_connected_components
from ratewise.operators.joins import LookupTable, lookup, lookup_all
from ratewise.runtime import (
    IterationCheckpointer,
    create_literal_df,
    materialize,
    choose_num_partitions,
    materialize_with_cleanup,
)

NODE_COLUMNS = ("is_item", "id")
NODE_SCHEMA = "is_item boolean, id bigint"
REWRITE_FRACTION = 0.1

# A node is low-degree if its degree is below k + margin. This is the initial margin and its growth factor per iteration.
SPARE_FACTOR = 4

PAIRS_PER_TASK = 1_000_000


def _build_degree_lookups(nodes: DataFrame) -> list[LookupTable]:
    """Split ``(is_item, id, n)`` into lookup tables of ``n_items`` per user and ``n_users`` per item."""
    users, items = (
        nodes.filter(F.col("is_item") == is_item).select("id", "n")
        for is_item in (False, True)
    )
    return [
        LookupTable(users.toDF("user_id", "n_items"), ("user_id",)),
        LookupTable(items.toDF("item_id", "n_users"), ("item_id",)),
    ]


@dataclass(frozen=True)
class _Graph:
    """Checkpointed edges (``pairs``) and node ``degrees``, plus the removals and decrements since then (``losses``)."""

    pairs: DataFrame
    n_pairs: int
    degrees: DataFrame
    losses: DataFrame

    @classmethod
    def of(
        cls,
        pairs: DataFrame,
        pair_checkpointer: IterationCheckpointer,
        degree_checkpointer: IterationCheckpointer,
    ) -> "_Graph":
        stored_pairs = pair_checkpointer.store(pairs)
        endpoints = stored_pairs.selectExpr(
            "stack(2, false, user_id, true, item_id) AS (is_item, id)"
        )
        degrees = degree_checkpointer.store(
            endpoints.groupBy(*NODE_COLUMNS).agg(*alias_columns(n="count(*)"))
        )
        empty_losses = create_literal_df(
            pairs.sparkSession, [], f"{NODE_SCHEMA}, lost bigint, gone boolean"
        )
        return cls(stored_pairs, stored_pairs.count(), degrees, empty_losses)

    def remaining(self) -> DataFrame:
        """Return the remaining nodes with their current degree ``n``."""
        active_nodes = self.degrees.join(
            self.losses, list(NODE_COLUMNS), "left"
        ).filter("gone IS NOT TRUE")
        return active_nodes.selectExpr(*NODE_COLUMNS, "n - coalesce(lost, 0) AS n")

    def without(
        self, removed: DataFrame, checkpointer: IterationCheckpointer
    ) -> "_Graph":
        deltas = self.losses.union(removed.selectExpr(*NODE_COLUMNS, "0", "true"))
        for is_item, (join_key, neighbour_key) in (
            (False, USER_ITEM_KEY),
            (True, USER_ITEM_KEY[::-1]),
        ):
            removed_ids = removed.filter(F.col("is_item") == is_item).selectExpr(
                f"id AS {join_key}"
            )
            incident_pairs = lookup(self.pairs, removed_ids, join_key, "left_semi")
            deltas = deltas.union(
                incident_pairs.selectExpr(f"{not is_item}", neighbour_key, "1", "false")
            )
        return replace(
            self,
            losses=checkpointer.store(
                deltas.groupBy(*NODE_COLUMNS).agg(
                    *alias_columns(lost="sum(lost)", gone="max(gone)")
                )
            ),
        )


@dataclass(frozen=True)
class _Region:
    """Materialized edges between low-degree nodes, partitioned by ``part``. ``intact`` means no component was split."""

    pairs: DataFrame
    intact: bool

    @classmethod
    def below(
        cls, degree_threshold: int, graph: _Graph, pairs_per_task: int
    ) -> "_Region":
        low_degree_nodes = materialize(
            graph.remaining().filter(F.col("n") < degree_threshold)
        )
        pairs = materialize(
            lookup_all(
                graph.pairs, _build_degree_lookups(low_degree_nodes), "left_semi"
            )
        )
        n_parts = math.ceil(pairs.count() / pairs_per_task)
        if n_parts <= 1:
            return cls(pairs.withColumn("part", F.lit(0)), True)
        # A collision between a hashed user id and an item id is harmless: two components just share a task.
        edges = pairs.selectExpr("xxhash64(user_id) AS a", "item_id AS b")
        labels = materialize_with_cleanup(
            pairs.sparkSession, lambda: label_connected_components(edges)
        )
        labelled_pairs = materialize(
            lookup(pairs, labels.toDF("item_id", "label"), "item_id")
        )
        split_counts = labelled_pairs.groupBy("label").agg(
            F.ceil(F.count("*") / pairs_per_task).alias("pieces")
        )
        oversized_components = materialize(split_counts.filter("pieces > 1"))
        part_id = F.expr(
            f"int(pmod(xxhash64(label, pmod(xxhash64(user_id), pieces)), {2 * n_parts}))"
        )
        assigned_pairs = lookup(labelled_pairs, oversized_components, "label").select(
            *USER_ITEM_KEY, part_id.alias("part")
        )
        return cls(materialize(assigned_pairs), oversized_components.isEmpty())

    def collapsing(self, graph: _Graph, k: int) -> DataFrame:
        """Return non-core nodes whose degree drops below ``k`` even if all neighbours outside their part remain."""

        def peel_part(pairs: pa.Table) -> pa.Table:
            return cascade_removals(pairs, k)

        active_pairs = lookup_all(
            self.pairs, _build_degree_lookups(graph.remaining()), "inner"
        )
        partitioned = active_pairs.repartitionById(
            choose_num_partitions(self.pairs), "part"
        )
        return partitioned.groupBy("part").applyInArrow(peel_part, NODE_SCHEMA)


def compute_k_core(
    ratings: DataFrame, k: int = 10, pairs_per_task: int = PAIRS_PER_TASK
) -> DataFrame:
    """Return the valid ratings in the ``k``-core, with in-core degrees ``n_items`` per user and ``n_users`` per item.

    There is no iteration limit, and ``pairs_per_task`` affects only performance. In a low-degree component
    too large for a single task, a cascade still advances only one or two steps per iteration.
    """
    pair_checkpointer, degree_checkpointer, loss_checkpointer, frontier_checkpointer = (
        IterationCheckpointer(ratings.sparkSession) for _ in range(4)
    )
    graph = _Graph.of(
        ratings.select(*USER_ITEM_KEY).distinct(),
        pair_checkpointer,
        degree_checkpointer,
    )
    n_removed_pairs = 0
    region, degree_margin, can_expand = None, 1, True
    while True:
        frontier = frontier_checkpointer.store(graph.remaining().filter(F.col("n") < k))
        frontier_degree_sum = frontier.agg(F.sum("n")).first()[0]
        if frontier_degree_sum is None:
            return lookup_all(
                ratings, _build_degree_lookups(materialize(graph.remaining())), "inner"
            )
        n_removed_pairs += frontier_degree_sum
        if n_removed_pairs >= REWRITE_FRACTION * graph.n_pairs:
            retained_nodes = frontier_checkpointer.store(
                graph.remaining().filter(F.col("n") >= k)
            )
            graph = _Graph.of(
                lookup_all(
                    graph.pairs, _build_degree_lookups(retained_nodes), "left_semi"
                ),
                pair_checkpointer,
                degree_checkpointer,
            )
            n_removed_pairs = 0
            continue
        if can_expand:
            degree_margin *= SPARE_FACTOR
            expanded = _Region.below(k + degree_margin, graph, pairs_per_task)
            region = expanded if expanded.intact or region is None else region
            can_expand = expanded.intact
        removed = frontier_checkpointer.store(
            frontier.select(*NODE_COLUMNS).union(region.collapsing(graph, k)).distinct()
        )
        graph = graph.without(removed, loss_checkpointer)
