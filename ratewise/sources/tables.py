"""Output tables stored as versioned Parquet directories.

Every write goes to a new directory and is committed by creating a marker file. Readers therefore never
see partial writes, failed attempts need no cleanup, and nothing is ever deleted in place.
"""

import math
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.runtime import estimated_bytes, create_literal_df, get_shuffle_partitions
from ratewise.sources import filesystem

COMMIT_MARKER = "_COMMITTED"

MIN_BATCH_SENTINEL = -(1 << 63)
MAX_BATCH_SENTINEL = 1 << 63

PART_BYTES = 256 << 20


def read_parquet_dirs(
    spark: SparkSession, paths: Sequence[str], schema: str
) -> DataFrame:
    """Read the given Parquet directories, returning an empty DataFrame if there are none."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_literal_df(spark, [], schema)
    )


class VersionStore:
    """Numbered version directories under one path. Assumes a single writer at a time.

    A version may have a tag identifying its input. With ``only_tags``, versions with any other tag are ignored.
    """

    def __init__(
        self, spark: SparkSession, path: str, only_tags: Collection[str] | None = None
    ):
        self.spark = spark
        self.path = path
        self.only_tags = only_tags

    def _finished(self) -> list[tuple[int, str, str]]:
        dir_names = [
            name
            for name, _ in filesystem.list_subdir_entries(
                self.spark, self.path, COMMIT_MARKER
            )
        ]
        entries = (
            (int(name[1:].split("_")[0]), name.partition("@")[2], f"{self.path}/{name}")
            for name in dir_names
        )
        return sorted(
            entry
            for entry in entries
            if self.only_tags is None or not entry[1] or entry[1] in self.only_tags
        )

    def committed(self) -> dict[int, str]:
        """Return the directory of each committed version, oldest first."""
        return {version: version_dir for version, _, version_dir in self._finished()}

    def tagged(self) -> dict[str, str]:
        """Return the directory of the latest committed version for each tag."""
        return {tag: version_dir for _, tag, version_dir in self._finished()}

    def latest(self) -> str:
        committed = self.committed()
        if not committed:
            raise FileNotFoundError(f"No finished version under {self.path}")
        return committed[max(committed)]

    @contextmanager
    def new(self, version: int | None = None, tag: str = "") -> Iterator[str]:
        """Yield a new version directory to write to, and commit it unless the block raises."""
        if version is None:
            version = max(self.committed(), default=-1) + 1
        version_dir = f"{self.path}/v{version:06d}_{uuid.uuid4().hex[:8]}" + (
            f"@{tag}" if tag else ""
        )
        yield version_dir
        filesystem.touch(self.spark, f"{version_dir}/{COMMIT_MARKER}")


class SnapshotTable:
    """A table where each write is a full snapshot and reads return the latest version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = VersionStore(spark, path)

    def exists(self) -> bool:
        return bool(self.versions.committed())

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as a new snapshot and read it back."""
        with self.versions.new(version) as version_dir:
            df.write.parquet(version_dir)
        return self.spark.read.schema(df.schema).parquet(version_dir)

    def read(self, schema: str | None = None) -> DataFrame:
        return self.spark.read.load(self.versions.latest(), "parquet", schema)


class AppendTable:
    """An append-only table. Appends are idempotent per batch ID."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        only_tags: Collection[str] | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.versions = VersionStore(spark, path, only_tags)

    def append(self, df: DataFrame, batch_id: int, tag: str = "") -> None:
        if batch_id not in self.versions.committed():
            with self.versions.new(batch_id, tag) as version_dir:
                df.write.parquet(version_dir)

    def next_batch(self) -> int:
        return max(self.versions.committed(), default=-1) + 1

    def read(
        self, after: int = MIN_BATCH_SENTINEL, through: int = MAX_BATCH_SENTINEL
    ) -> DataFrame:
        """Read the batches with IDs in ``(after, through]``, or all batches by default."""
        batch_dirs = [
            path
            for batch_id, path in self.versions.committed().items()
            if after < batch_id <= through
        ]
        return read_parquet_dirs(self.spark, batch_dirs, self.schema)


class RunningSumTable:
    """Running sums per key. Each batch appends its deltas without reading existing rows; replays are idempotent.

    Every ``compact_every`` batches, the deltas are compacted into the base if they have reached an eighth
    of its size, which bounds write amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 16,
    ):
        self.spark = spark
        self.schema = schema
        self.keys = keys
        self.compact_every = compact_every
        self.base = VersionStore(spark, f"{path}/sums")
        self.differences = AppendTable(spark, f"{path}/differences", schema)

    def add(self, deltas_df: DataFrame, batch_id: int) -> None:
        self.differences.append(self._summed(deltas_df), batch_id)
        if (
            batch_id + 1
        ) % self.compact_every == 0 and batch_id not in self.base.committed():
            base_df, pending_df = self._parts(through=batch_id)
            if 8 * estimated_bytes(pending_df) >= estimated_bytes(base_df):
                with self.base.new(batch_id) as version_dir:
                    self._summed(base_df.union(pending_df)).write.parquet(version_dir)

    def read(self) -> DataFrame:
        base_df, pending_df = self._parts()
        return self._summed(base_df.union(pending_df))

    def _summed(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in df.drop(*self.keys).columns)
        )

    def _parts(self, through: int = MAX_BATCH_SENTINEL) -> tuple[DataFrame, DataFrame]:
        """Return the latest base and the uncompacted deltas as of batch ``through``."""
        base_dirs = {
            batch_id: path
            for batch_id, path in self.base.committed().items()
            if batch_id <= through
        }
        base_df = read_parquet_dirs(
            self.spark, list(base_dirs.values())[-1:], self.schema
        )
        return base_df, self.differences.read(
            max(base_dirs, default=MIN_BATCH_SENTINEL), through
        )


class UpsertTable:
    """A merge-on-read table with one row per key, upserted in batches with increasing IDs.

    Each batch writes only its own rows, which override the base on read. The base is hash-partitioned by
    key into buckets of about ``part_bytes``. Lookups read only the buckets containing their keys, and
    compaction rewrites the changed buckets every ``compact_every`` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 16,
        part_bytes: int = PART_BYTES,
        only_tags: Collection[str] | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.keys = keys
        self.compact_every = compact_every
        self.part_bytes = part_bytes
        self.base = VersionStore(spark, f"{path}/base", only_tags)
        self.changes = AppendTable(
            spark, f"{path}/changes", f"{schema}, batch bigint", only_tags
        )

    def has_batch(self, batch_id: int) -> bool:
        return batch_id < self.next_batch()

    def next_batch(self) -> int:
        return self.changes.next_batch()

    def seed(self, df: DataFrame) -> None:
        """Write the table's initial contents, unless a base already exists."""
        if not self.base.committed():
            # Cap the bucket count because the size estimate for an unmaterialized DataFrame can be far too high.
            num_buckets = min(self._parts_for(df), get_shuffle_partitions(self.spark))
            self._write_parts(df, num_buckets, MIN_BATCH_SENTINEL, "")

    def upsert(self, df: DataFrame, batch_id: int, tag: str = "") -> None:
        """Upsert ``df``, which must have at most one row per key. Replaying a batch is a no-op."""
        if self.has_batch(batch_id):
            return
        self.changes.append(
            df.withColumn("batch", F.lit(batch_id).cast("bigint")), batch_id, tag
        )
        if len(self.changes.versions.committed()) % self.compact_every == 0:
            num_buckets, bucket_dirs = self._layout()
            required_buckets = self._parts_for(
                self._pending(),
                read_parquet_dirs(self.spark, list(bucket_dirs.values()), self.schema),
            )
            if required_buckets > 2 * num_buckets:
                self._write_parts(self.read(), required_buckets, batch_id, tag)
            else:
                self._write_parts(
                    self.read(near=self._pending()), num_buckets, batch_id, tag
                )

    def upserted_by(self, batch_id: int) -> DataFrame:
        return self.changes.read(after=batch_id - 1, through=batch_id).drop("batch")

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or only the buckets that the keys in ``near`` hash to."""
        (num_buckets, bucket_dirs), changes_df = self._layout(), self._pending()
        if near is not None and num_buckets > 1:
            target_buckets = [
                bucket
                for (bucket,) in near.select(self._part(num_buckets))
                .distinct()
                .collect()
            ]
            bucket_dirs = {
                bucket: bucket_dirs[bucket]
                for bucket in target_buckets
                if bucket in bucket_dirs
            }
            changes_df = changes_df.filter(self._part(num_buckets).isin(target_buckets))
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("batch"))
        )
        latest_df = (
            changes_df.withColumn("age", recency_rank)
            .filter("age = 1")
            .drop("age", "batch")
        )
        base_df = read_parquet_dirs(self.spark, list(bucket_dirs.values()), self.schema)
        join_condition = [base_df[key].eqNullSafe(changes_df[key]) for key in self.keys]
        return base_df.join(changes_df, join_condition, "left_anti").unionByName(
            latest_df
        )

    def _part(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(num_buckets))

    def _parts_for(self, *dfs: DataFrame) -> int:
        return max(math.ceil(sum(map(estimated_bytes, dfs)) / self.part_bytes), 1)

    def _pending(self) -> DataFrame:
        return self.changes.read(
            after=max(self.base.committed(), default=MIN_BATCH_SENTINEL)
        )

    def _layout(self) -> tuple[int, dict[int, str]]:
        """Return the bucket count, which never decreases, and the latest directory of each bucket."""
        versions_by_dir = {
            version_dir: version
            for version, version_dir in self.base.committed().items()
        }
        bucket_entries = sorted(
            (
                versions_by_dir[version_dir],
                *map(int, name.removeprefix("part=").split("-of-")),
                f"{version_dir}/{name}",
            )
            for version_name, name in filesystem.list_subdir_entries(
                self.spark, self.base.path, "part=*"
            )
            if (version_dir := f"{self.base.path}/{version_name}") in versions_by_dir
        )
        num_buckets = max((count for _, _, count, _ in bucket_entries), default=1)
        return num_buckets, {
            bucket: path
            for _, bucket, count, path in bucket_entries
            if count == num_buckets
        }

    def _write_parts(
        self, df: DataFrame, num_buckets: int, batch_id: int, tag: str
    ) -> None:
        bucketed_df = df.withColumn(
            "part",
            F.concat(
                self._part(num_buckets).cast("string"), F.lit(f"-of-{num_buckets}")
            ),
        )
        with self.base.new(batch_id, tag) as version_dir:
            (
                bucketed_df.hint("rebalance", "part")
                if num_buckets > 1
                else bucketed_df
            ).write.partitionBy("part").parquet(version_dir)
