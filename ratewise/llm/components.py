"""Compute the connected components of an arbitrarily large graph in a small number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions import alias_columns
from ratewise.llm.kernels.forest import smallest_connected
from ratewise.operators.joins import LookupTable, lookup, lookup_all
from ratewise.runtime import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, label)`` for each endpoint of the materialized ``edges`` ``(a, b)``, one label per component.

    Uses randomized contraction: each iteration maps every node to the minimum of itself and its neighbours
    under a new pseudo-random order, which shrinks any graph by a constant factor in expectation. The first
    iteration prefers ``b`` endpoints, so stars centred on them collapse immediately. Once at most
    ``edges_per_task`` edges remain, a single task computes their components.
    """
    contractions = []
    while not contractions or edges.count() > edges_per_task:
        stack_args = "4, a, a, a, b, b, a, b, b" if contractions else "2, a, b, b, b"
        candidates = edges.selectExpr(f"stack({stack_args}) AS (node, other)")
        representative = F.min_by(
            "other", F.xxhash64(F.lit(len(contractions)), "other")
        )
        contractions.append(
            materialize(
                candidates.groupBy("node").agg(*alias_columns(label=representative))
            )
        )
        relabelled = lookup_all(
            edges,
            [
                LookupTable(contractions[-1].toDF(end, f"new_{end}"), (end,))
                for end in "ab"
            ],
        )
        remaining = relabelled.filter("new_a != new_b").selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges = materialize(remaining.distinct())

    labels = materialize(
        edges.groupBy().applyInArrow(smallest_connected, "node bigint, label bigint")
    )
    for contraction in reversed(contractions):
        resolved = lookup(contraction, labels.toDF("label", "final"), "label")
        labels = materialize(
            resolved.selectExpr("node", "coalesce(final, label) AS label")
        )
    return labels
