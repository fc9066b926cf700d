"""Intermediate results, stored in the cluster's shared folder so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from servicebay.sources.files import TemporaryFolder
from servicebay.sources.sealing import encrypt_passwords, decrypt_passwords

_FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)

# Number of active `_eager_shuffle_cleanup` blocks per session.
_shuffle_cleanup_refcounts: Counter[SparkSession] = Counter()
_refcount_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, in which each run makes and removes its own.

    Only a session that runs in a single process may leave it unset.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, valid until the current scope (or run) ends."""
    return _current_folder(spark) / uuid.uuid4().hex


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit. Streams need this for each micro-batch."""
    folder = TemporaryFolder(spark, shared_folder(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.discard()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to scratch storage and read them back, using the `spark` session if given.

    This truncates lineage and gives the planner accurate size statistics. Unlike a checkpoint,
    the Parquet copy supports column pruning and predicate pushdown. Passwords are
    encrypted on disk (see `sealing`).
    """
    spark = spark or rows.sparkSession
    return _written(spark, rows, scratch_path(spark))


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, then delete its intermediate tables and shuffle files.

    This limits a multi-step job's peak disk usage to that of its largest step.
    """
    return _build_and_write(spark, build, scratch_path(spark))


class RollingCheckpoint:
    """A checkpoint that keeps only the latest materialized result on disk."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._parent = _current_folder(spark).path
        self._folder: TemporaryFolder | None = None

    def advance(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Write the next result like `materialize_and_clean_up`, invalidating the previous one."""
        previous, self._folder = self._folder, TemporaryFolder(
            self._spark, self._parent
        )
        result = _build_and_write(self._spark, build, self._folder / "rows")
        if previous:
            previous.discard()
        return result


class AppendOnlyTable:
    """Accumulates a loop's output so that finished rows aren't rewritten on every iteration."""

    def __init__(self, spark: SparkSession):
        self._path = scratch_path(spark)

    def add(self, rows: DataFrame) -> DataFrame:
        """Append `rows` and return the full table."""
        return _written(rows.sparkSession, rows.hint("rebalance"), self._path, "append")


def _build_and_write(
    spark: SparkSession, build: Callable[[], DataFrame], path: str
) -> DataFrame:
    with scratch_scope(spark), _eager_shuffle_cleanup(spark):
        return _written(spark, build(), path)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files when their query ends instead of at the next garbage collection.

    The setting doesn't affect results, so jobs that share the session don't block on it. The last
    job to exit disables it, unless the session already had it enabled.
    """
    with _refcount_lock:
        is_refcounted = (
            spark in _shuffle_cleanup_refcounts
            or spark.conf.get(_FREE_SHUFFLE_FILES) != "true"
        )
        if is_refcounted:
            _shuffle_cleanup_refcounts[spark] += 1
            spark.conf.set(_FREE_SHUFFLE_FILES, True)
    try:
        yield
    finally:
        with _refcount_lock:
            _shuffle_cleanup_refcounts[spark] -= is_refcounted
            if not _shuffle_cleanup_refcounts[spark]:
                del _shuffle_cleanup_refcounts[spark]
                spark.conf.set(_FREE_SHUFFLE_FILES, not is_refcounted)


def _current_folder(spark: SparkSession) -> TemporaryFolder:
    return _scope.get() or _run_folder(shared_folder(spark))


def _written(
    spark: SparkSession, rows: DataFrame, path: str, mode: str = "error"
) -> DataFrame:
    encrypted_df = encrypt_passwords(rows)
    encrypted_df.write.mode(mode).parquet(path)
    return decrypt_passwords(
        spark.read.schema(encrypted_df.schema).parquet(path), rows.schema
    )


@cache
def _run_folder(shared: str) -> TemporaryFolder:
    return TemporaryFolder(SparkSession.active(), shared)
