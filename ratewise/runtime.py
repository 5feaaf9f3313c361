"""Session-level helpers for shared scratch storage, size estimates and concurrent jobs."""

import tempfile
import threading
import uuid
from collections import Counter, deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratewise.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_CONCURRENT_JOBS = 6
MIN_FILE_SPLIT_BYTES = 4 << 20

T = TypeVar("T")
R = TypeVar("R")

_scratch_dirs_by_app: dict[str, TemporaryFolder] = {}
_scoped_scratch_dir: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch", default=None
)
_scratch_lock = threading.Lock()

_shuffle_cleanup_ref_counts: Counter[SparkSession] = Counter()
_shuffle_cleanup_exit_stacks: dict[SparkSession, ExitStack] = {}
_shuffle_cleanup_lock = threading.Lock()

_cache_holders: dict[object, DataFrame] = {}
_cache_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a folder that goes when the application exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(TemporaryFolder(spark, tempfile.gettempdir(), "ratewise-").path)
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/ratewise-{purpose}-{uuid.uuid4().hex}"


def _create_scratch_dir(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(spark, get_shared_dir(spark), "ratewise-scratch-")


def _get_current_scratch_dir(spark: SparkSession) -> TemporaryFolder:
    if scoped_dir := _scoped_scratch_dir.get():
        return scoped_dir
    app_id = spark.sparkContext.applicationId
    with _scratch_lock:
        if app_id not in _scratch_dirs_by_app:
            _scratch_dirs_by_app[app_id] = _create_scratch_dir(spark)
        return _scratch_dirs_by_app[app_id]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate tables created in this context when it exits, rather than on application exit.

    Any result needed afterwards must be written or collected before the context exits.
    """
    scratch_dir = _create_scratch_dir(spark)
    token = _scoped_scratch_dir.set(scratch_dir)
    try:
        yield
    finally:
        _scoped_scratch_dir.reset(token)
        scratch_dir.discard()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up with the current scratch directory."""
    return f"{_get_current_scratch_dir(spark).path}/{uuid.uuid4().hex}"


def _materialize_to_scratch(
    frame: DataFrame, scratch_dir: TemporaryFolder
) -> DataFrame:
    path = f"{scratch_dir.path}/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch Parquet table and read it back.

    This truncates the lineage in a way that survives executor loss, and gives downstream
    joins accurate size statistics instead of an estimate.
    """
    return _materialize_to_scratch(frame, _get_current_scratch_dir(frame.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn``, then delete the intermediate tables it created."""
    outer_scratch_dir = _get_current_scratch_dir(spark)
    with scratch_scope(spark):
        return _materialize_to_scratch(build_fn(), outer_scratch_dir)


class IterationCheckpointer:
    """Checkpoints each iteration of an iterative fit, retaining only the last two checkpoints."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folders: deque[TemporaryFolder] = deque()

    def store(self, frame: DataFrame) -> DataFrame:
        self._folders.append(
            TemporaryFolder(
                self.spark, _get_current_scratch_dir(self.spark).path, "pass-"
            )
        )
        checkpointed_df = _materialize_to_scratch(frame, self._folders[-1])
        if len(self._folders) > 2:
            self._folders.popleft().discard()
        return checkpointed_df


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each job's shuffle files as soon as it finishes. Intended for steps that materialize all their results.

    Contexts are reference-counted and may overlap across threads; the last to exit restores the session setting.
    """
    with _shuffle_cleanup_lock:
        if not _shuffle_cleanup_ref_counts[spark]:
            _shuffle_cleanup_exit_stacks[spark] = ExitStack()
            _shuffle_cleanup_exit_stacks[spark].enter_context(
                session_settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"})
            )
        _shuffle_cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            _shuffle_cleanup_ref_counts[spark] -= 1
            if not _shuffle_cleanup_ref_counts[spark]:
                del _shuffle_cleanup_ref_counts[spark]
                _shuffle_cleanup_exit_stacks.pop(spark).close()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` within the context, preserving its partitioning. Lost partitions are recomputed.

    Spark shares one cache entry between equivalent plans, so only the last overlapping context unpersists it.
    """
    token = object()
    with _cache_lock:
        _cache_holders[token] = frame.persist()
    try:
        # Populate the cache eagerly so that concurrent readers do not each compute it.
        frame.count()
        yield frame
    finally:
        with _cache_lock:
            del _cache_holders[token]
            if not any(frame.sameSemantics(other) for other in _cache_holders.values()):
                frame.unpersist()


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the file size for a scan but a large overestimate for a join."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jconf.autoBroadcastJoinThreshold()


def can_broadcast(frame: DataFrame) -> bool:
    return estimated_bytes(frame) <= get_broadcast_threshold(frame.sparkSession)


def materialize_unless_small(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` unless it is already broadcastable. Its actual size may then fall below the threshold."""
    return frame if can_broadcast(frame) else materialize(frame)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _underutilizes_cores(frame: DataFrame) -> bool:
    return (
        estimated_bytes(frame)
        < frame.sparkSession.sparkContext.defaultParallelism * MIN_FILE_SPLIT_BYTES
    )


def choose_num_partitions(frame: DataFrame) -> int:
    """Return the configured number of shuffle partitions, capped at one per core for small inputs."""
    spark = frame.sparkSession
    configured = get_shuffle_partitions(spark)
    return (
        min(configured, spark.sparkContext.defaultParallelism)
        if _underutilizes_cores(frame)
        else configured
    )


def repartition_small_input(frame: DataFrame) -> DataFrame:
    """Repartition an input with too few bytes and files for one split per core, so expensive work uses every core."""
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    if not _underutilizes_cores(frame) or len(frame.inputFiles()) >= num_cores:
        return frame
    # Hash partitioning avoids the sort that round-robin requires, and the input is too small for skew to matter.
    return frame.repartition(num_cores, *frame.columns)


def map_concurrently(
    spark: SparkSession, job: Callable[[T], R], inputs: Iterable[T]
) -> list[R]:
    """Run independent Spark jobs concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job), value
            )
            for value in inputs
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    return map_concurrently(spark, lambda job: job(), jobs)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
