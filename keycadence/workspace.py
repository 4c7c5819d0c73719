"""Temporary directories on shared cluster storage, and concurrent execution of Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from pathlib import Path
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from keycadence import filesystem

ROWS_PER_TASK = 1_000_000
MAX_ROWS_PER_TASK = 5_000_000

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_root_creation_lock = Lock()


@cache
def _local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="keycadence-", ignore_cleanup_errors=True)


def shared_root(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a local session may go without the setting; it gets a folder that ends with the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    with _root_creation_lock:
        return Path(_local_root().name).as_uri()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory, deleted when its `scratch_scope` or application exits."""
    scope_dir = _current_scope.get()
    path = f"{scope_dir or shared_root(spark)}/keycadence-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = filesystem.resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)
    if scope_dir is None:
        fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit, so streaming jobs do not accumulate them."""
    scope_dir = scratch_folder(spark, "scope")
    token = _current_scope.set(scope_dir)
    try:
        yield
    finally:
        _current_scope.reset(token)
        filesystem.remove(spark, scope_dir)


def stage(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize `rows` as Parquet on shared storage and read it back with `spark`.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so a later join broadcasts the data only if it really is small.
    """
    spark = spark or rows.sparkSession
    path = scratch_folder(spark, "stage")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def estimate_scan_bytes(rows: DataFrame) -> int:
    """Return the size in bytes of the largest table `rows` scans, or 0 if no size is known."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    default_size = rows.sparkSession._jconf.defaultSizeInBytes()
    return max((size for size in sizes if size < default_size), default=0)


def estimate_task_count(*tables: DataFrame) -> int:
    """Return the task count for the tables at `ROWS_PER_TASK` rows each, at least one per core.

    Scan tasks stream their shuffle output to at most `spark.shuffle.sort.bypassMergeThreshold`
    partitions. Above that, each one buffers its whole split uncompressed and spills it. Tasks
    therefore grow to `MAX_ROWS_PER_TASK` rows before the task count exceeds the threshold.

    Compressed file size is a poor predictor of memory use, so this counts rows. Pass plain table
    scans to keep the count cheap.
    """
    sc = tables[0].sparkSession.sparkContext
    num_rows = sum(table.count() for table in tables)
    num_tasks = max(num_rows // ROWS_PER_TASK + 1, sc.defaultParallelism)
    bypass_limit = int(
        sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    if (
        sc.defaultParallelism <= bypass_limit
        and num_rows <= bypass_limit * MAX_ROWS_PER_TASK
    ):
        return min(num_tasks, bypass_limit)
    return num_tasks


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure is raised, so no write outlives the call.
    """
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, make_inheritable(action))
            for action in actions
        ]
    return [future.result() for future in futures]
