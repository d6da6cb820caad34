"""Materialize intermediate results in the cluster's shared checkpoint directory.

Lineage is truncated by writing to shared storage, so losing an executor only reruns its
in-flight tasks. Tables are deleted when the enclosing `scratch_scope` exits or, outside any
scope, when the application exits.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache, reduce
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from basketry.session import set_defaults
from basketry.sources import files
from basketry.sources.tables import write_table

# Without this, a completed step's shuffle files remain until the driver runs garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_app_scratch_dirs: WeakKeyDictionary = WeakKeyDictionary()
_lock = threading.RLock()
# Holds a function that returns the directory of the innermost active scope.
_scratch_scope: ContextVar[Callable[[SparkSession], str]] = ContextVar("scratch_scope")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (spark.checkpoint.dir), optional only in local mode."""
    sc = spark.sparkContext
    root_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root_dir = files.create_temp_dir(spark, f"{tempfile.gettempdir()}/basketry")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root_dir)
    return root_dir


def _get_app_scratch_dir(spark: SparkSession) -> str:
    set_defaults(spark, _SHUFFLE_CLEANUP_CONF)
    with _lock:
        if spark.sparkContext not in _app_scratch_dirs:
            prefix = f"{get_scratch_root(spark)}/basketry"
            _app_scratch_dirs[spark.sparkContext] = files.create_temp_dir(spark, prefix)
        return _app_scratch_dirs[spark.sparkContext]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete all scratch tables created in the `with` block or decorated function.

    Results that must outlive the scope must be written to paths allocated outside it. Scopes can
    be nested and propagate to steps started by `run_in_parallel`, but not to other threads.
    """
    with ExitStack() as stack:

        @cache
        def get_scope_dir(spark: SparkSession) -> str:
            prefix = f"{_get_app_scratch_dir(spark)}/scope"
            return stack.enter_context(files.scoped_temp_dir(spark, prefix))

        stack.callback(_scratch_scope.reset, _scratch_scope.set(get_scope_dir))
        yield


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path on shared storage within the current scope."""
    with _lock:
        return f"{_scratch_scope.get(_get_app_scratch_dir)(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back, enabling downstream pruning and size estimates."""
    return write_table(df, new_scratch_path(df.sparkSession, "table"))


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, then delete the intermediate tables it created."""
    path = new_scratch_path(spark, "table")
    with scratch_scope():
        return write_table(build(), path)


class RollingCheckpoints:
    """Checkpoints for an iterative job, retaining only the latest `keep` tables."""

    def __init__(self, keep: int) -> None:
        self._keep, self._removers = keep, []

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df`, then evict old checkpoints; `df` may depend on an evicted table."""
        spark = df.sparkSession
        temp_dir, cleanup = files.create_temp_dir_with_cleanup(
            spark, new_scratch_path(spark, "passing")
        )
        materialized_df = write_table(df, f"{temp_dir}/table")
        self._removers.append(cleanup)
        self.release(self._keep)
        return materialized_df

    def release(self, keep: int = 0) -> None:
        """Delete all but the latest `keep` tables."""
        while len(self._removers) > keep:
            self._removers.pop(0)()


class ChunkedCheckpoint:
    """Checkpoint for an iterative job, replaced chunk by chunk to avoid storing two full copies."""

    def __init__(self, spark: SparkSession) -> None:
        self._prefix = f"{new_scratch_path(spark, 'passing')}/piece"
        self._pieces, self._removers = {}, {}

    def replace(self, chunk_id: int, df: DataFrame) -> None:
        """Write `df` as chunk `chunk_id`; `df` may depend on the chunk it replaces."""
        temp_dir, cleanup = files.create_temp_dir_with_cleanup(
            df.sparkSession, self._prefix
        )
        self._pieces[chunk_id] = write_table(df, f"{temp_dir}/table")
        if chunk_id in self._removers:
            self._removers[chunk_id]()
        self._removers[chunk_id] = cleanup

    def read(self, first: int = 0) -> DataFrame:
        """Return the union of all chunks whose ID is at least `first`."""
        chunks = [
            chunk_df for chunk_id, chunk_df in self._pieces.items() if chunk_id >= first
        ]
        return reduce(DataFrame.unionByName, chunks)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to a reliable checkpoint, preserving its partitioning."""
    _get_app_scratch_dir(df.sparkSession)
    return df.checkpoint()
