"""Size-balanced sharding using sampled split points and only built-in functions.

A size-weighted sample of the keys gives quantile boundaries for ranges much smaller than a shard.
Range sizes are computed exactly, and oversized ranges are split by resampling. Only range metadata is
collected to the driver; it scales with the number of shards and shuffle partitions, not the data volume.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, compress, count, groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions import alias_columns
from ratewise.functions.numeric import hashed_uniform
from ratewise.llm.columns import unpack_record
from ratewise.runtime import materialize, get_shuffle_partitions

SAMPLES_PER_RANGE = 8
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
POSITION_TYPE = "struct<key: bigint, tie: bigint, copy: bigint>"

Position = tuple[int, int, int]


@dataclass(frozen=True)
class KeyRange:
    """Size statistics for the rows from position ``low`` to ``high``, inclusive."""

    low: Position
    high: Position
    low_size: int
    size: int
    n_rows: int

    @property
    def after_low(self) -> Position:
        key, tie, copy = self.low
        return key, tie, copy + 1


def _total_size(ranges: Iterable[KeyRange]) -> int:
    return sum(key_range.size for key_range in ranges)


def stored_size(text: Column | str = "text") -> Column:
    """Return the text's length in UTF-8 bytes (0 for null), plus one for a terminator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def _nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal from a single JSON string rather than element by element."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _find_range_index(lower_bounds: Sequence[Position]) -> Column:
    """Binary search the sorted ``lower_bounds`` for the index of the last one at or below the row's position."""
    bounds = _nested_literal(
        [dict(zip(("key", "tie", "copy"), low)) for low in lower_bounds],
        f"array<{POSITION_TYPE}>",
    )
    steps = _nested_literal(
        [1 << bit for bit in reversed(range(len(lower_bounds).bit_length()))],
        "array<int>",
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda index, step: F.when(
            F.get(bounds, index + step) <= F.col("position"), index + step
        ).otherwise(index),
    )


def _compute_range_stats(
    position_sizes: DataFrame, lower_bounds: Sequence[Position]
) -> list[KeyRange]:
    aggregations = (
        F.min("position"),
        F.max("position"),
        F.min_by("size", "position"),
        F.sum("size"),
        F.sum("n_rows"),
    )
    stats = sorted(
        position_sizes.groupBy(_find_range_index(lower_bounds))
        .agg(*aggregations)
        .collect()
    )
    return [KeyRange(tuple(low), tuple(high), *sizes) for _, low, high, *sizes in stats]


def _weighted_sample(
    position_sizes: DataFrame, interval: float, seed: int
) -> list[tuple[Position, float]]:
    """Sample about one position per ``interval`` of size and return sorted ``(position, sample weight)`` pairs."""
    sampled = position_sizes.filter(
        hashed_uniform(F.lit(seed), "position") * interval < F.col("size")
    )
    return sorted(
        (tuple(row.position), max(row.size, interval)) for row in sampled.collect()
    )


def _find_split_points(
    key_range: KeyRange, sample: Sequence[tuple[Position, float]], target_size: float
) -> Iterator[Position]:
    """Yield split points for subranges of about ``target_size``, given a sample excluding the range's first position."""
    scale = (key_range.size - key_range.low_size) / sum(size for _, size in sample)
    current_size = key_range.low_size
    for position, size in sample:
        if current_size + size * scale > target_size:
            yield position
            current_size = 0
        current_size += size * scale


def split_ranges(
    position_sizes: DataFrame,
    isolated_keys: Sequence[int],
    max_range_size: float,
    seed: int,
) -> list[KeyRange]:
    """Split distinct ``(position, size, n_rows)`` rows into ranges within ``max_range_size`` or with a single position.

    Keys in ``isolated_keys`` never share a range with another key.
    """
    boundary_keys = {
        LOWEST,
        *isolated_keys,
        *(key + 1 for key in isolated_keys if key < HIGHEST),
    }
    ranges = _compute_range_stats(
        position_sizes, [(key, LOWEST, 0) for key in sorted(boundary_keys)]
    )
    for attempt_seed in count(seed):
        oversized = [
            key_range.size > max_range_size and key_range.low != key_range.high
            for key_range in ranges
        ]
        if not any(oversized):
            break
        lower_bounds, target_size = [
            key_range.low for key_range in ranges
        ], max_range_size / 2
        # Index each range as two intervals: its first position, which is already a split point, and the rest.
        bounds = [
            bound
            for key_range in ranges
            for bound in (key_range.low, key_range.after_low)
        ]
        should_sample = _nested_literal(
            [flag for is_oversized in oversized for flag in (False, is_oversized)],
            "array<boolean>",
        )
        sample = _weighted_sample(
            position_sizes.filter(should_sample[_find_range_index(bounds)]),
            target_size / SAMPLES_PER_RANGE,
            attempt_seed,
        )
        samples_by_range = groupby(
            sample, lambda entry: bisect_right(lower_bounds, entry[0]) - 1
        )
        split_points = [
            low
            for index, entries in samples_by_range
            for low in _find_split_points(ranges[index], list(entries), target_size)
        ]
        # Always split after a large first position, since the rest of the range may be too small to ever be sampled.
        split_points += [
            key_range.after_low
            for key_range in compress(ranges, oversized)
            if key_range.low_size > target_size
        ]
        ranges = _compute_range_stats(
            position_sizes, sorted(lower_bounds + split_points)
        )
    return ranges


def assign_ordered_parts(
    position_sizes: DataFrame, part_size: int
) -> tuple[Column, int]:
    """Return the part index column and the part count for materialized, distinct ``(position, size)`` rows.

    Rows are split at multiples of ``part_size`` in the cumulative size, ordered by position. Each part is
    smaller than twice ``part_size`` or has a single row.
    """
    sorted_sizes = materialize(
        position_sizes.orderBy("position").withColumn("stretch", F.spark_partition_id())
    )
    partition_sizes = dict(sorted_sizes.groupBy("stretch").sum("size").collect())
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    running_size = F.sum("size").over(Window.partitionBy("stretch").orderBy("position"))
    partition_offset = _nested_literal(list(offsets), "array<bigint>")[F.col("stretch")]
    with_offsets = sorted_sizes.withColumn(
        "start", partition_offset + running_size - F.col("size")
    )
    parts = with_offsets.groupBy(
        F.expr(f"start DIV {part_size}"), F.col("size") > part_size
    ).agg(F.min("position"))
    lower_bounds = [tuple(low) for *_, low in sorted(parts.collect())]
    return _find_range_index(lower_bounds), max(len(lower_bounds), 1)


def _find_oversized_groups(
    ranges: Sequence[KeyRange], max_range_size: float, shard_size: float
) -> Iterator[list[KeyRange]]:
    """Yield each oversized key's ranges as one group if they fit in a shard, or else its oversized ranges individually."""
    for _, key_ranges in groupby(ranges, lambda key_range: key_range.low[0]):
        group = list(key_ranges)
        if _total_size(group) > shard_size:
            yield from (
                [key_range] for key_range in group if key_range.size > max_range_size
            )
        elif _total_size(group) > max_range_size:
            yield group


def _assign_ranges_to_shards(
    ranges: Sequence[KeyRange], num_shards: int, max_range_size: float
) -> list[int]:
    """Return each range's shard. Oversized groups go to the least loaded shard; the rest balance the load in key order."""
    loads, assignments = [0] * num_shards, {}
    for group in sorted(
        _find_oversized_groups(
            ranges, max_range_size, _total_size(ranges) / num_shards
        ),
        key=_total_size,
        reverse=True,
    ):
        least_loaded = loads.index(min(loads))
        assignments |= dict.fromkeys(group, least_loaded)
        loads[least_loaded] += _total_size(group)
    unassigned = [key_range for key_range in ranges if key_range not in assignments]
    unassigned_size = _total_size(unassigned)
    target_load = min(
        (unassigned_size + load) / n
        for n, load in enumerate(accumulate(sorted(loads)), 1)
    )
    shard_ends = list(accumulate(max(target_load - load, 0) for load in loads))
    for key_range, end in zip(
        unassigned, accumulate(key_range.size for key_range in unassigned)
    ):
        assignments[key_range] = bisect_left(
            shard_ends, end - key_range.size / 2, hi=num_shards - 1
        )
    return [assignments[key_range] for key_range in ranges]


def _compute_range_destinations(
    ranges: Sequence[KeyRange], shard_ids: Sequence[int], task_size: float
) -> list[dict[str, int]]:
    """Return each range's shard, the slot of its first row, and the task that assigns its row numbers."""
    destinations = {}
    next_slot = dict.fromkeys(shard_ids, 0)
    cumulative_size = 0
    for index in sorted(range(len(ranges)), key=shard_ids.__getitem__):
        shard = shard_ids[index]
        destinations[index] = {
            "shard": shard,
            "first_slot": next_slot[shard],
            "task": int(cumulative_size / task_size),
        }
        next_slot[shard] += ranges[index].n_rows
        cumulative_size += ranges[index].size
    return [destinations[index] for index in range(len(ranges))]


def _find_hot_keys(
    df: DataFrame, key_columns: Sequence[str], task_size: float
) -> DataFrame:
    """Return keys with multiple rows and a total size above ``task_size``. There are fewer such keys than tasks."""
    key_stats = df.groupBy(*key_columns).agg(
        *alias_columns(size="sum(size)", n_rows="count(*)")
    )
    return key_stats.filter((F.col("size") > task_size) & (F.col("n_rows") > 1))


def assign_shards(
    records: DataFrame,
    num_shards: int,
    key: Column | None = None,
    tie: Column | None = None,
    size: Column | None = None,
    tolerance: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot`` (consecutive row index within the shard), shuffling the records once.

    ``key``, the tiebreaker ``tie`` and ``size`` are integer columns that default to a hash of ``text``,
    ``doc_id`` and ``stored_size``. Every shard is within ``tolerance`` of the mean size, unless large rows
    prevent it. Rows with the same key are colocated and ordered by ``tie``. A key that exceeds a shard is
    split by ``tie``, and row by row if necessary. Hot keys are spread across tasks for row numbering.
    ``records`` is read twice and must be deterministic.

    A null key or tiebreaker sorts first, and sizes are clamped to at least 1, so null and empty texts are
    also assigned. Rows are never split, and duplicate rows get distinct slots. Small inputs may leave shards
    empty, and empty input gives empty output. Other columns pass through unless named ``shard`` or ``slot``.
    """
    if num_shards < 1 or tolerance <= 0:
        raise ValueError("Sharding needs at least one shard and a positive tolerance.")
    sharding_columns = alias_columns(
        key=F.coalesce(
            (F.xxhash64("text") if key is None else key).cast("bigint"), F.lit(LOWEST)
        ),
        tie=F.coalesce(
            (F.col("doc_id") if tie is None else tie).cast("bigint"), F.lit(LOWEST)
        ),
        copy="0L",
        size=F.greatest(
            (stored_size() if size is None else size).cast("bigint"), F.lit(1)
        ),
    )
    keyed = records.select(F.struct("*").alias("record"), *sharding_columns)
    key_sizes = materialize(keyed.drop("record"))
    total_size = key_sizes.agg(F.sum("size")).first()[0] or 1
    num_tasks = max(num_shards, get_shuffle_partitions(records.sparkSession))
    task_size = total_size / num_tasks
    max_range_size = min(tolerance * total_size / num_shards, task_size / 2)

    hot_keys = [
        row.key for row in _find_hot_keys(key_sizes, ["key"], task_size).collect()
    ]
    is_hot_key = F.col("key").isin(hot_keys)
    if not _find_hot_keys(
        key_sizes.filter(is_hot_key), ["key", "tie"], task_size
    ).isEmpty():
        # Materialize a unique id with the records so that later passes can distinguish duplicate rows consistently.
        key_sizes = keyed = materialize(
            keyed.withColumn("copy", F.monotonically_increasing_id())
        )
    position = F.struct(
        "key",
        *(
            F.when(is_hot_key, F.col(name)).otherwise(0).alias(name)
            for name in ("tie", "copy")
        ),
    )
    position_sizes = key_sizes.groupBy(position.alias("position")).agg(
        *alias_columns(size="sum(size)", n_rows="count(*)")
    )
    ranges = split_ranges(materialize(position_sizes), hot_keys, max_range_size, seed)

    destinations = _nested_literal(
        _compute_range_destinations(
            ranges,
            _assign_ranges_to_shards(ranges, num_shards, max_range_size),
            task_size,
        ),
        "array<struct<shard: int, first_slot: bigint, task: int>>",
    )
    destination = F.get(
        destinations, _find_range_index([key_range.low for key_range in ranges])
    )
    routed = keyed.withColumn("position", position).select(
        "record", "key", "tie", F.inline(F.array(destination))
    )
    row_number = F.row_number().over(
        Window.partitionBy("task", "shard", "first_slot").orderBy("key", "tie")
    )
    with_slots = routed.repartitionById(num_tasks, "task").withColumn(
        "slot", F.col("first_slot") + row_number - 1
    )
    return unpack_record(with_slots, "record", shard=F.col("shard"), slot=F.col("slot"))


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard and sorted by slot.

    All rows are written unchanged, including nulls and duplicates. Empty shards get no ``shard=<n>/`` directory.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
