"""Salting for skewed keys that would overload a single shuffle partition."""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.ratings import USER_ITEM_KEY
from ratewise.operators.sketches import find_heavy_hitters
from ratewise.runtime import (
    can_broadcast,
    choose_num_partitions,
    get_shuffle_partitions,
)

# Half a partition at 50,000 partitions, the resolution limit of Spark's largest frequent-items sketch.
MIN_HOT_KEY_SHARE = 0.00001

# Salt buckets are much smaller than a partition, so little skew results when several hash to the same one.
PARTS_PER_PARTITION = 16


@dataclass(frozen=True)
class Salting:
    """Salting plan for a shuffle into ``partitions``. ``hot`` maps each hot key's hash to its salt bucket count."""

    keys: tuple[str, ...]
    partitions: int
    hot: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], counts: DataFrame | None = None
    ) -> "Salting":
        """Detect hot keys, meaning those that would fill more than half a shuffle partition.

        Scans the key columns of ``df`` once, unless ``counts`` already provides each key's row count ``n``.
        Tables small enough for one task have no hot keys, and streaming inputs cannot be measured.
        """
        if df.isStreaming:
            return cls(tuple(keys), get_shuffle_partitions(df.sparkSession))
        partitions = choose_num_partitions(df)
        if can_broadcast(df):
            return cls(tuple(keys), partitions)
        hot_threshold = max(0.5 / partitions, MIN_HOT_KEY_SHARE)
        key_hash = F.xxhash64(*keys)
        if counts is None:
            shares = find_heavy_hitters(
                df, key_hash, hot_threshold, hot_threshold / 2
            ).selectExpr("value", "n_estimate / n_total")
        else:
            share = F.col("n") / counts.selectExpr("sum(n)").scalar()
            shares = counts.filter(share > hot_threshold).select(key_hash, share)
        total_buckets = partitions * PARTS_PER_PARTITION
        buckets_by_hash = {
            value: 2 ** math.ceil(math.log2(share * total_buckets))
            for value, share in shares.collect()
        }
        return cls(tuple(keys), partitions, buckets_by_hash)

    @property
    def salt_column(self) -> str:
        return "_salt_" + "_".join(self.keys)

    @property
    def shuffle_keys(self) -> tuple[str, ...]:
        return (*self.keys, self.salt_column) if self.hot else self.keys

    def _key_among(self, hashes: Iterable[int]) -> str:
        return f"xxhash64({', '.join(self.keys)}) IN ({', '.join(f'{value}L' for value in hashes)})"

    def is_hot(self) -> Column:
        return F.expr(self._key_among(self.hot) if self.hot else "false")

    def _parts_of_key(self) -> Column:
        hashes_by_bucket_count = defaultdict(list)
        for key_hash, num_buckets in self.hot.items():
            hashes_by_bucket_count[num_buckets].append(key_hash)
        cases = " ".join(
            f"WHEN {self._key_among(hashes)} THEN {num_buckets}"
            for num_buckets, hashes in hashes_by_bucket_count.items()
        )
        return F.when(self.is_hot(), F.expr(f"CASE {cases} ELSE 1 END")).otherwise(1)

    def scatter(self, df: DataFrame) -> DataFrame:
        """Add a salt column that distributes each hot key's rows across its salt buckets.

        The salt is derived from the input partition ID and the row's IDs. Unlike a random salt, it is
        stable across task retries, and unlike a hash of the row alone, it also spreads duplicate rows.
        """
        if not self.hot:
            return df
        id_hash = F.hash(F.lit(0), *(key for key in USER_ITEM_KEY if key in df.columns))
        salt = F.pmod(
            F.spark_partition_id() + id_hash.cast("bigint"), self._parts_of_key()
        )
        return df.withColumn(self.salt_column, salt.cast("int"))

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each hot key's row once per salt bucket so it can be joined to the salted rows."""
        if not self.hot:
            return lookup_df
        return lookup_df.withColumn(
            self.salt_column, F.explode(F.sequence(F.lit(0), self._parts_of_key() - 1))
        )

    def cluster(self, df: DataFrame) -> DataFrame:
        """Repartition to co-locate the rows of each key, or of each salt bucket of a hot key."""
        return self.scatter(df).repartition(self.partitions, *self.shuffle_keys)
