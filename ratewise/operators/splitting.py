"""Seeded, stratified holdout splits of an exact size, independent of row order and partitioning.

Rows are stratified by rating quartile and ordered by a seeded hash of their user and item IDs;
the first rows of each stratum are held out. This needs no global sort. A histogram of the first
hash byte identifies which of 256 buckets contains a stratum's cutoff, and ranking only that
bucket gives the cutoff row. Holdout membership then reduces to a filter.
"""

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ratewise.functions import alias_columns
from ratewise.functions.dates import is_valid_timestamp
from ratewise.functions.ratings import (
    USER_ITEM_KEY,
    assign_fold,
    hash_prefix,
    pair_hash,
)
from ratewise.operators.joins import (
    LookupTable,
    lookup,
    lookup_all,
    flag_cold_start,
    get_distinct_ids,
)
from ratewise.operators.quantiles import quantiles_by_sorting, quantiles_of_counts
from ratewise.operators.ranking import with_row_number
from ratewise.runtime import (
    map_concurrently,
    materialize,
    materialize_unless_small,
    repartition_small_input,
    union_all,
)

STRATIFICATION_QUANTILES = (0.0, 0.25, 0.5, 0.75)

# Above these limits, fall back to a distributed sort.
MAX_COUNTED_CELLS = 32_768
MAX_ROWS_RANKED_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Draw:
    """Sampling parameters: the random seed and the fraction of each stratum to hold out."""

    seed: int
    share: Fraction

    def __post_init__(self):
        if self.seed < 0 or not 0 < self.share <= 1:
            raise ValueError(
                f"{self} needs a seed of 0 or more and a share above 0, up to 1."
            )

    @property
    def bucket_column(self) -> str:
        return f"_bucket_{self.seed}"


VALIDATION_DRAW = Draw(seed=1, share=Fraction(1, 10))
TEST_DRAW = Draw(seed=9, share=Fraction(1, 5))


@dataclass(frozen=True)
class Holdout:
    """A training (``kept``) and holdout (``held``) split. In ``held``, ``cold`` names an ID missing from ``kept``."""

    kept: DataFrame
    held: DataFrame

    @classmethod
    def of(cls, marked: DataFrame) -> "Holdout":
        """Split rows on their ``held`` flag and mark the cold-start holdout rows."""
        kept, held = (
            marked.filter(condition).drop("held") for condition in ("NOT held", "held")
        )
        return cls(kept, flag_cold_start(held, *get_distinct_ids(kept)))

    @property
    def warm(self) -> DataFrame:
        return self.held.filter("cold IS NULL").drop("cold")

    @property
    def cold(self) -> DataFrame:
        return self.held.filter("cold IS NOT NULL").drop("cold")


@dataclass(frozen=True)
class Splits:
    """The validation and development sets. Development rows flagged ``held`` form the test set.

    The test set can contain cold-start rows, which scoring skips. Use ``Holdout.of(marked_dev)`` to identify them.
    """

    marked_dev: DataFrame
    validation: DataFrame

    @property
    def dev(self) -> DataFrame:
        return self.marked_dev.drop("held")

    @property
    def train(self) -> DataFrame:
        return self.marked_dev.filter("NOT held").drop("held")

    @property
    def held(self) -> DataFrame:
        return self.marked_dev.filter("held").drop("held")


class _StratumCutoff(NamedTuple):
    """A stratum's holdout boundary, which falls after ``n_held`` of the ``n_rows`` rows in ``bucket``."""

    stratum: int
    bucket: int
    n_rows: int
    n_held: int


class _DrawResult(NamedTuple):
    """The result of a draw. ``candidates``, the rows through the last cutoff bucket, is a tight superset of the holdout."""

    stratum: Column
    held: Column
    candidates: DataFrame


def _materialize_with_hashes(rows: DataFrame, draws: Sequence[Draw]) -> DataFrame:
    """Materialize the rows with a hash bucket per draw and a unique row ID that distinguishes duplicates."""
    bucket_columns = {
        draw.bucket_column: hash_prefix(draw.seed, digits=2) for draw in draws
    }
    return materialize(
        repartition_small_input(rows).withColumns(
            bucket_columns | {"_row": F.monotonically_increasing_id()}
        )
    )


def _stratify(bucketed: DataFrame, draw: Draw) -> tuple[Column, dict[int, Counter]]:
    """Return the stratum expression and the row counts per stratum and bucket.

    A row's stratum is the number of distinct quartiles strictly between the minimum rating and its own.
    Star ratings have low cardinality, so one histogram gives both results; continuous ratings need a sort.
    """
    counts = bucketed.groupBy("rating", draw.bucket_column).count()
    histogram = counts.orderBy("rating").limit(MAX_COUNTED_CELLS + 1).collect()
    is_complete = len(histogram) <= MAX_COUNTED_CELLS
    if is_complete:
        quantiles = quantiles_of_counts(
            [(rating, n) for rating, _, n in histogram], STRATIFICATION_QUANTILES
        )
    else:
        quantiles = quantiles_by_sorting(bucketed, "rating", STRATIFICATION_QUANTILES)

    boundaries = sorted(set(quantiles))[1:]
    cases = " ".join(
        f"WHEN rating <= {value}D THEN {stratum_id}"
        for stratum_id, value in enumerate(boundaries)
    )
    stratum = F.expr(
        f"CASE {cases} ELSE {len(boundaries)} END" if boundaries else "int(0)"
    )
    if not is_complete:
        grouped = bucketed.groupBy(stratum, draw.bucket_column).agg(
            *alias_columns(rating="min(rating)", n="count(*)")
        )
        histogram = grouped.select("rating", draw.bucket_column, "n").collect()
    sizes = defaultdict(Counter)
    for rating, bucket, n in histogram:
        sizes[bisect_left(boundaries, rating)][bucket] += n
    return stratum, sizes


def _find_cutoff(stratum: int, sizes: Counter, share: Fraction) -> _StratumCutoff:
    buckets = sorted(sizes)
    cumulative_counts = list(accumulate(sizes[bucket] for bucket in buckets))
    holdout_size = math.ceil(cumulative_counts[-1] * share)
    index = bisect_left(cumulative_counts, holdout_size)
    n_rows = sizes[buckets[index]]
    return _StratumCutoff(
        stratum,
        buckets[index],
        n_rows,
        n_held=holdout_size - (cumulative_counts[index] - n_rows),
    )


def _sort_key(seed: int) -> Column:
    tiebreakers = (
        "rating",
        "ts IS NULL AS undated",
        "coalesce(ts, 0) AS ts",
        "_row AS row",
    )
    return F.struct(pair_hash(seed).alias("hash"), *map(F.expr, tiebreakers))


def _sort_key_literal(key: Row) -> str:
    return (
        f"struct('{key.hash}' AS hash, {key.rating}D AS rating, {key.undated} AS undated,"
        f" {key.ts}L AS ts, {key.row}L AS row)"
    )


def _lookup_by_stratum(stratum: Column, literals: dict[int, int | str]) -> Column:
    elements = ", ".join(
        str(literals.get(stratum_id, "NULL")) for stratum_id in range(max(literals) + 1)
    )
    return F.get(F.expr(f"array({elements})"), stratum)


def _find_cutoff_keys(
    boundary_rows: DataFrame, cutoffs: Sequence[_StratumCutoff]
) -> dict[int, str]:
    """Rank the ``(stratum, key)`` rows in the cutoff buckets and return each stratum's last holdout key as SQL."""
    if all(cutoff.n_rows <= MAX_ROWS_RANKED_PER_TASK for cutoff in cutoffs):
        ranked = boundary_rows.withColumn(
            "place", F.row_number().over(Window.partitionBy("stratum").orderBy("key"))
        )
        offsets = [0] * len(cutoffs)
    else:
        ranked = with_row_number(boundary_rows, ["stratum", "key"], "place")
        offsets = accumulate((cutoff.n_rows for cutoff in cutoffs), initial=0)
    cutoff_ranks = {
        cutoff.stratum: offset + cutoff.n_held
        for cutoff, offset in zip(cutoffs, offsets)
    }
    cutoff_rows = ranked.filter(
        F.col("place") == _lookup_by_stratum(F.col("stratum"), cutoff_ranks)
    ).collect()
    return {row.stratum: _sort_key_literal(row.key) for row in cutoff_rows}


def _apply_draw(
    bucketed: DataFrame, draw: Draw, store_candidates: bool = False
) -> _DrawResult:
    stratum, sizes = _stratify(bucketed, draw)
    cutoffs = [
        _find_cutoff(stratum_id, sizes[stratum_id], draw.share)
        for stratum_id in sorted(sizes)
    ]
    if not cutoffs:
        return _DrawResult(stratum, F.lit(False), bucketed)
    bucket = F.col(draw.bucket_column)
    key = _sort_key(draw.seed)
    cutoff_bucket = _lookup_by_stratum(
        stratum, {cutoff.stratum: cutoff.bucket for cutoff in cutoffs}
    )
    in_cutoff_bucket = bucket == cutoff_bucket
    # Cutoffs are close together across strata, so these two cheap predicates short-circuit for nearly every row.
    below_cutoffs = bucket < min(cutoff.bucket for cutoff in cutoffs)
    is_candidate = bucket <= max(cutoff.bucket for cutoff in cutoffs)
    candidates = bucketed.filter(is_candidate)
    if store_candidates:
        candidates = materialize(candidates)
    boundary_rows = candidates.filter(in_cutoff_bucket).select(
        stratum.alias("stratum"), key.alias("key")
    )
    cutoff_key = _lookup_by_stratum(stratum, _find_cutoff_keys(boundary_rows, cutoffs))
    held = below_cutoffs | (
        is_candidate
        & F.when(in_cutoff_bucket, key <= cutoff_key).otherwise(bucket < cutoff_bucket)
    )
    return _DrawResult(stratum, held, candidates)


def _mark_holdout(
    bucketed: DataFrame, draw: Draw, store_held: bool
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all rows with a ``held`` flag, the training rows and the holdout rows.

    With ``store_held``, the holdout rows can be read without a full scan.
    """
    _, held, candidates = _apply_draw(bucketed, draw, store_candidates=store_held)
    return (
        bucketed.withColumn("held", held),
        bucketed.filter(~held),
        candidates.filter(held),
    )


def _split_with_warm_holdout(
    bucketed: DataFrame, draw: Draw
) -> tuple[DataFrame, DataFrame]:
    marked, kept, held = _mark_holdout(bucketed, draw, store_held=True)

    # There are far fewer holdout-only IDs than training IDs, so they are cheaper to look up.
    def find_unseen_ids(key: str) -> LookupTable:
        ids = marked.groupBy(key).agg(F.bool_and("held").alias(f"_unseen_{key}"))
        return LookupTable(materialize(ids.filter(f"_unseen_{key}")), (key,))

    is_cold_start = " OR ".join(
        f"_unseen_{key} OR {key} IS NULL" for key in USER_ITEM_KEY
    )
    cold_start = lookup_all(
        held, map_concurrently(bucketed.sparkSession, find_unseen_ids, USER_ITEM_KEY)
    ).filter(is_cold_start)
    cold_start = materialize(cold_start.select(held.columns).hint("rebalance"))
    return kept.unionByName(cold_start), held.join(cold_start, "_row", "left_anti")


def stratified_sample(rows: DataFrame, draw: Draw) -> DataFrame:
    """Add ``stratum`` and ``held`` columns to usable ratings, rounding each stratum's holdout size up."""
    bucketed = _materialize_with_hashes(rows, [draw])
    stratum, held, _ = _apply_draw(bucketed, draw)
    return bucketed.withColumns({"stratum": stratum, "held": held}).select(
        *rows.columns, "stratum", "held"
    )


def with_holdout_flags(rows: DataFrame, draws: Sequence[Draw]) -> DataFrame:
    """Add one holdout flag per draw to usable ratings, named ``held0``, ``held1``, etc."""
    bucketed = _materialize_with_hashes(rows, draws)
    results = map_concurrently(
        rows.sparkSession, lambda draw: _apply_draw(bucketed, draw), draws
    )
    return bucketed.select(
        *rows.columns,
        *(result.held.alias(f"held{i}") for i, result in enumerate(results)),
    )


def hold_out(rows: DataFrame, draw: Draw) -> Holdout:
    """Hold out a stratified sample of usable ratings."""
    return Holdout.of(stratified_sample(rows, draw).drop("stratum"))


def get_development_set(rows: DataFrame, draw: Draw = VALIDATION_DRAW) -> DataFrame:
    """Return the same ``dev`` set as ``split_ratings``, without computing the train/test split."""
    dev, _ = _split_with_warm_holdout(_materialize_with_hashes(rows, [draw]), draw)
    return dev.select(*rows.columns)


def split_ratings(
    rows: DataFrame,
    first: Draw = VALIDATION_DRAW,
    second: Draw = TEST_DRAW,
    store_held: bool = False,
) -> Splits:
    """Sample a validation set from usable ratings, move its cold-start rows back to dev, then sample test from dev.

    With ``store_held``, the test rows can be read without a full scan, which helps if they are read repeatedly.
    """
    dev, validation = _split_with_warm_holdout(
        _materialize_with_hashes(rows, [first, second]), first
    )
    marked, train, held = _mark_holdout(dev, second, store_held)
    if store_held:
        marked = union_with_held_flag(train, held)
    return Splits(
        marked.select(*rows.columns, "held"), validation.select(*rows.columns)
    )


def mark_latest_item(rows: DataFrame) -> DataFrame:
    """Flag each user's ratings of their most recently rated item as ``held``, unless it is their only item."""
    timestamped_item = F.when(
        is_valid_timestamp(F.col("ts")), F.struct("ts", "item_id")
    )
    latest_item = F.when(
        F.min("item_id") < F.max("item_id"), F.max(timestamped_item)["item_id"]
    )
    latest_by_user = materialize_unless_small(
        rows.groupBy("user_id").agg(latest_item.alias("_latest"))
    )
    return materialize(
        lookup(rows, latest_by_user, "user_id").selectExpr(
            *rows.columns, "item_id <=> _latest AS held"
        )
    )


def with_folds(rows: DataFrame, seed: int, folds: int) -> DataFrame:
    """Add an ``own_fold`` column and materialize the result so later passes do not recompute the hash."""
    return materialize(
        repartition_small_input(rows).withColumn("own_fold", assign_fold(seed, folds))
    )


def union_with_held_flag(kept: DataFrame, held: DataFrame) -> DataFrame:
    """Union training and holdout rows, using the columns of ``kept`` plus a ``held`` flag."""
    return kept.selectExpr("*", "false AS held").union(
        held.selectExpr(*kept.columns, "true")
    )


def union_with_split_labels(**splits: DataFrame) -> DataFrame:
    """Union the splits, labeling each row with its split name in a ``split`` column."""
    return union_all(df.withColumn("split", F.lit(name)) for name, df in splits.items())
