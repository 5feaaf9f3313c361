"""Connected components of the bipartite user-item rating graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions import alias_columns
from ratewise.functions.ratings import USER_ITEM_KEY
from ratewise.operators.joins import LookupTable, lookup, lookup_all
from ratewise.runtime import materialize


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for each endpoint of ``edges`` ``(a, b)``. Connected nodes share a label.

    The graph is contracted until no edges remain: each node picks a leader from itself and its
    neighbours, and nodes with the same leader are merged. Picking the smallest id collapses hubs
    immediately. Alternate iterations pick by a reseeded hash, which shrinks any graph by a constant
    factor in expectation, so even a long chain needs only O(log n) iterations.
    """
    edges, leader_history = materialize(edges), []
    while not leader_history or not edges.isEmpty():
        priority = (
            F.xxhash64(F.lit(len(leader_history)), "other")
            if len(leader_history) % 2
            else F.col("other")
        )
        candidates = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        leaders = materialize(
            candidates.groupBy("node").agg(
                *alias_columns(label=F.min_by("other", priority))
            )
        )
        leader_lookups = [
            LookupTable(leaders.toDF(endpoint, f"new_{endpoint}"), (endpoint,))
            for endpoint in ("a", "b")
        ]
        remaining_edges = lookup_all(edges, leader_lookups).filter("new_a != new_b")
        edges = materialize(
            remaining_edges.selectExpr(
                "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
            ).distinct()
        )
        leader_history.append(leaders)

    labels = leader_history.pop()
    for leaders in reversed(leader_history):
        joined = lookup(leaders, labels.toDF("label", "final"), "label")
        labels = materialize(
            joined.selectExpr("node", "coalesce(final, label) AS label")
        )
    return labels


def summarize_rating_components(ratings: DataFrame) -> DataFrame:
    """Return ``(component, n_users, n_items, n_ratings)`` per component, identified by its smallest item id.

    User nodes are eliminated first by linking each user's items to the one with the smallest id.
    """
    users = materialize(
        ratings.groupBy("user_id").agg(
            *alias_columns(anchor="min(item_id)", n="count(*)")
        )
    )
    item_edges = (
        lookup(ratings.select(*USER_ITEM_KEY), users, "user_id")
        .selectExpr("anchor AS a", "item_id AS b")
        .distinct()
    )
    anchor_counts = users.groupBy(*alias_columns(node="anchor")).agg(
        *alias_columns(n_users="count(*)", n="sum(n)")
    )
    aggregations = alias_columns(
        component="min(node)",
        n_users="sum(n_users)",
        n_items="count(*)",
        n_ratings="sum(n)",
    )
    return (
        label_connected_components(item_edges)
        .join(anchor_counts, "node", "left")
        .groupBy("label")
        .agg(*aggregations)
        .drop("label")
    )
