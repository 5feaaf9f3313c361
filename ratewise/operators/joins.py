"""Skew-tolerant joins for data in which one key has a large share of the rows."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.ratings import USER_ITEM_KEY
from ratewise.operators.skew import Salting
from ratewise.runtime import (
    can_broadcast,
    materialize,
    materialize_unless_small,
    get_shuffle_partitions,
)

ROWS_PER_TILE_SIDE = 2048


@dataclass(frozen=True)
class LookupTable:
    """A lookup table with one row, or a small bounded number of rows, per join key.

    ``match_nulls`` makes the join null-safe. ``counts`` optionally provides the precomputed
    number ``n`` of left-side rows for each key.
    """

    table: DataFrame
    keys: tuple[str, ...]
    match_nulls: bool = False
    counts: DataFrame | None = None


def _join_lookup_table(rows: DataFrame, side: LookupTable, how: str) -> DataFrame:
    key_aliases = {key: f"_side_{key}" for key in side.keys}
    equality_op = "<=>" if side.match_nulls else "="
    condition = F.expr(
        " AND ".join(
            f"{key} {equality_op} {alias}" for key, alias in key_aliases.items()
        )
    )
    return rows.join(side.table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def lookup_all(
    rows: DataFrame,
    sides: Iterable[LookupTable],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join each lookup table in order. A table may use a join key added by an earlier one.

    Tables within the session's broadcast threshold are broadcast. The rest use a shuffle join with
    the hot keys of ``rows`` salted; consecutive tables with the same keys share that shuffle. A
    stream cannot be scanned for hot keys in advance, so pass a representative batch table as ``like``.
    """
    joined = rows
    salting_by_keys = {}
    like = rows if like is None else like
    for side in sides:
        if can_broadcast(side.table):
            joined = _join_lookup_table(
                joined, replace(side, table=F.broadcast(side.table)), how
            )
            continue
        if side.keys not in salting_by_keys:
            key_source = like if set(side.keys) <= set(like.columns) else joined
            salting_by_keys[side.keys] = Salting.measure(
                key_source, side.keys, side.counts
            )
            joined = salting_by_keys[side.keys].scatter(joined)
        salting = salting_by_keys[side.keys]
        joined = _join_lookup_table(
            joined,
            replace(
                side, table=salting.replicate(side.table), keys=salting.shuffle_keys
            ),
            how,
        )
    return joined.drop(*(salting.salt_column for salting in salting_by_keys.values()))


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join one lookup table on a single key. See ``lookup_all``."""
    return lookup_all(rows, [LookupTable(lookup_df, (key,))], how, like)


def join_in_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    side: int = ROWS_PER_TILE_SIDE,
) -> DataFrame:
    """Inner-join two tables that may both have many distinct rows per key. Each table is read twice.

    The cost of a key is the product of its two row counts. If that exceeds ``side`` squared, both sides are
    hashed into buckets of about ``side`` rows, and each pair of buckets (a tile) gets its own shuffle key.
    """
    left_counts, right_counts = (
        df.groupBy(*keys).count().toDF(*keys, count_col)
        for df, count_col in ((left, "_left"), (right, "_right"))
    )
    hot_keys = left_counts.join(right_counts, list(keys)).filter(
        f"double(_left) * _right > {side * side}"
    )
    bucket_counts = materialize(
        hot_keys.withColumns(
            {name: F.ceil(F.col(name) / side) for name in ("_left", "_right")}
        )
    )
    if bucket_counts.isEmpty():
        return left.join(right, list(keys))

    def assign_tiles(
        rows: DataFrame, bucket_col: str, other_bucket_col: str
    ) -> DataFrame:
        with_bucket_counts = lookup_all(
            rows, [LookupTable(bucket_counts, tuple(keys))]
        ).fillna(1, [bucket_col, other_bucket_col])
        bucketed = with_bucket_counts.withColumn(
            bucket_col, F.pmod(F.xxhash64(*rows.columns), bucket_col) + 1
        )
        replicated = bucketed.withColumn(
            other_bucket_col, F.explode(F.sequence(F.lit(1), other_bucket_col))
        )
        return replicated.repartition(
            get_shuffle_partitions(rows.sparkSession), *keys, "_left", "_right"
        )

    joined = assign_tiles(left, "_left", "_right").join(
        assign_tiles(right, "_right", "_left"), [*keys, "_left", "_right"]
    )
    return joined.drop("_left", "_right")


def enrich(
    ratings: DataFrame, movies: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add ``title`` and ``genres`` to every rating. Both are null if the item is not in ``movies``."""
    return lookup(
        ratings, movies.select("item_id", "title", "genres"), "item_id", like=like
    )


def get_distinct_ids(train: DataFrame) -> list[DataFrame]:
    """Return the distinct user IDs and item IDs in ``train`` as two single-column DataFrames."""
    return [
        materialize_unless_small(train.select(key).distinct()) for key in USER_ITEM_KEY
    ]


def filter_known_rows(rows: DataFrame, train: DataFrame) -> DataFrame:
    """Keep the rows whose user and item both occur in ``train``, though not necessarily together."""
    return lookup_all(
        rows,
        [LookupTable(ids, tuple(ids.columns)) for ids in get_distinct_ids(train)],
        "left_semi",
    )


def flag_cold_start(rows: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``cold``: 'user', 'item' or 'both' depending on which IDs are unknown, otherwise null."""
    lookup_tables = [
        LookupTable(users.withColumn("_seen_user", F.lit(True)), ("user_id",)),
        LookupTable(items.withColumn("_seen_item", F.lit(True)), ("item_id",)),
    ]
    is_new_user = F.isnull("_seen_user")
    is_new_item = F.isnull("_seen_item")
    cold_start_type = (
        F.when(is_new_user & is_new_item, "both")
        .when(is_new_user, "user")
        .when(is_new_item, "item")
    )
    return (
        lookup_all(rows, lookup_tables)
        .withColumn("cold", cold_start_type)
        .drop("_seen_user", "_seen_item")
    )
