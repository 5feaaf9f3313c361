"""Exact top-k retrieval of each user's unrated items under a factor model, without scoring every pair.

An item's score for a user is the dot product of (item bias, item factors) with (1, user factors).
By the Cauchy-Schwarz inequality it is at most the item norm (``reach``) times the user norm
(``length``). Items are split into blocks by descending norm. All users score the first block, which
sets the threshold that any other item must exceed, and then only the blocks whose upper bound could
exceed it. Regularization keeps the norms of long-tail items small, so nearly all blocks are pruned
for nearly all users.

Each (user, block) query costs one shuffled row, so blocks are large. Within a block, similar users
are batched together and score only the items that could be in the top k for at least one of them.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions import alias_columns
from ratewise.functions.numeric import FLOAT_TOLERANCE
from ratewise.functions.ratings import USER_ITEM_KEY
from ratewise.kernels.retrieval import top_k_unseen_items
from ratewise.operators.charts import CHART_LENGTH
from ratewise.operators.factors import FactorModel, factor_names
from ratewise.operators.joins import lookup
from ratewise.operators.ranking import top_k_rows_per_group, with_row_number
from ratewise.runtime import (
    materialize,
    materialize_unless_small,
    choose_num_partitions,
    releasing_shuffles,
)

ITEMS_PER_BLOCK = 65_536
USERS_PER_GROUP = 65_536

# Norms are checked only at geometrically spaced blocks, which keeps the cutoff list short for any catalogue size.
CUTOFF_GROWTH_FACTOR = 1.25


def _compute_factor_norms(model: FactorModel) -> tuple[DataFrame, DataFrame]:
    """Return users and items, each with a ``vector`` and a norm (``length`` for users, ``reach`` for items).

    Scaling user factors up and item factors down by the same constant leaves scores unchanged but
    affects the bound, which is tightest when a typical user vector is aligned with the top items.
    """
    factors = ", ".join(factor_names(model.rank))
    sum_of_squares = " + ".join(f"{name} * {name}" for name in factor_names(model.rank))
    scale = model.users.selectExpr(f"sqrt(avg({sum_of_squares}))").first()[0] or 1.0
    user_norm = f"sqrt(1 + ({sum_of_squares}) / {scale}D)"
    item_norm = f"sqrt(pow(greatest(bias, 0), 2) + ({sum_of_squares}) * {scale}D)"
    return (
        model.users.selectExpr(
            "user_id",
            "bias",
            f"array(1D, {factors}) AS vector",
            f"{user_norm} AS length",
        ),
        model.items.selectExpr(
            "item_id", f"array(bias, {factors}) AS vector", f"{item_norm} AS reach"
        ),
    )


def _get_top_k_per_block(
    queries: DataFrame, items: DataFrame, ratings: DataFrame, k: int
) -> DataFrame:
    """Return ``(user_id, item_id, score)`` for up to ``k`` unrated items above ``to_beat`` per (user, block) query.

    A block's queries are split into groups of bounded size, and the block is replicated to each group.
    """
    n_groups = materialize(
        queries.groupBy("block").agg(
            *alias_columns(groups=F.ceil(F.count("*") / USERS_PER_GROUP))
        )
    )
    candidates = materialize_unless_small(items.join(n_groups, "block", "left_semi"))
    blocks = candidates.groupBy("block").agg(
        *alias_columns(members="sort_array(collect_list(struct(item_id, vector)))")
    )
    rated = lookup(
        ratings.select(*USER_ITEM_KEY),
        candidates.select("item_id", "block"),
        "item_id",
        "inner",
    )
    seen = rated.groupBy("user_id", "block").agg(
        *alias_columns(seen=F.collect_set("item_id"))
    )
    salted = lookup(queries, n_groups, "block").withColumn(
        "group", F.expr("pmod(xxhash64(user_id), groups)")
    )
    queries_with_seen = salted.join(seen, ["user_id", "block"], "left")
    replicas = blocks.join(n_groups, "block").selectExpr(
        "block", "explode(sequence(0L, groups - 1)) AS group", "members"
    )
    # An explicit partition count stops Spark from coalescing these small but compute-heavy partitions.
    num_partitions = choose_num_partitions(queries)
    partition_id = f"int(pmod(hash(block) + group, {num_partitions})) AS task"
    left, right = (
        df.toDF(*df.columns)
        .selectExpr("*", partition_id)
        .repartitionById(num_partitions, "task")
        .groupBy("task", "block", "group")
        for df in (queries_with_seen, replicas)
    )
    top_k = left.cogroup(right).applyInArrow(
        lambda users, block: top_k_unseen_items(users, block, k),
        "user_id bigint, item_id bigint, score double",
    )
    with releasing_shuffles(queries.sparkSession):
        return materialize(top_k)


def _count_candidate_blocks(
    items: DataFrame, min_norm: Column, block_size: int
) -> Column:
    """Return a number of leading blocks that covers every item whose norm is at least ``min_norm``."""
    n_blocks = math.ceil(items.count() / block_size)
    cutoffs = {
        int(CUTOFF_GROWTH_FACTOR**power)
        for power in range(math.ceil(math.log(n_blocks + 1, CUTOFF_GROWTH_FACTOR)))
    }
    max_norms = items.filter(
        F.col("place").isin([cutoff * block_size + 1 for cutoff in cutoffs])
    ).select("block", "reach")
    pruned_blocks = [
        F.when(min_norm > norm + FLOAT_TOLERANCE, block)
        for block, norm in sorted(max_norms.collect())
    ]
    return F.coalesce(*pruned_blocks, F.lit(n_blocks))


def recommend_by_factors(
    model: FactorModel,
    ratings: DataFrame,
    k: int = CHART_LENGTH,
    block_size: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Return each user's top ``k`` unrated items as ``(user_id, rank, item_id, pred)``."""
    users, unranked_items = _compute_factor_norms(model)
    ranked_items = with_row_number(
        unranked_items, [F.desc("reach"), "item_id"], "place"
    )
    items = ranked_items.selectExpr("*", f"(place - 1) DIV {block_size} AS block")

    initial_queries = users.selectExpr(
        "user_id", "vector", "double('-inf') AS to_beat", "0L AS block"
    )
    initial_top_k = _get_top_k_per_block(initial_queries, items, ratings, k)
    thresholds = initial_top_k.groupBy("user_id").agg(
        *alias_columns(to_beat=f"if(count(*) = {k}, min(score), NULL)")
    )
    remaining_queries = materialize(
        users.join(thresholds, "user_id", "left")
        .fillna(-math.inf, "to_beat")
        .withColumn(
            "n_blocks",
            _count_candidate_blocks(items, F.expr("to_beat / length"), block_size),
        )
        .filter("n_blocks > 1")
        .selectExpr(
            "user_id",
            "vector",
            "to_beat",
            "explode(sequence(1L, n_blocks - 1)) AS block",
        )
    )
    candidates = initial_top_k.unionByName(
        _get_top_k_per_block(remaining_queries, items, ratings, k)
    )
    top_k = top_k_rows_per_group(candidates, "user_id", [F.desc("score"), "item_id"], k)
    return top_k.join(users, "user_id").selectExpr(
        "user_id", "rank", "item_id", f"{model.mu}D + bias + score AS pred"
    )
