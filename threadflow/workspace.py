"""Shared storage for intermediate results, so that jobs survive the loss of an executor."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from threadflow.sources.files import StoragePath

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_CONF_KEY = "spark.sql.shuffle.partitions"
SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_settings_lock = threading.Lock()
_staged_dirs: ContextVar[list[StoragePath] | None] = ContextVar("staged", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for compute-heavy work, regardless of input size."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS_CONF_KEY)))
    )


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors, which must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_DIR_CONF_KEY} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="threadflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def generate_workspace_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark)}/threadflow/{purpose}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return the job's output directory, defaulting to a new workspace path."""
    return str(out_dir or generate_workspace_path(spark, "run"))


def materialize(rows: DataFrame) -> DataFrame:
    """Evaluate ``rows`` into a reliable checkpoint for reuse.

    A checkpoint inherits the planner's size estimate, which is far too low after an explode
    and would trigger a broadcast join. A union with an empty DataFrame of unknown size
    invalidates the estimate, so only runtime statistics can trigger a broadcast.
    """
    spark = rows.sparkSession
    get_shared_root(spark)
    unknown_size_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), rows.schema)
    return rows.union(unknown_size_df).checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a Parquet staging table in the shared directory and read it back.

    This is slightly more expensive than ``materialize``, but gives Spark accurate size
    statistics, so joins broadcast the table when it is small and shuffle it otherwise.
    """
    spark = rows.sparkSession
    path = generate_workspace_path(spark, "stage")
    if (staged_paths := _staged_dirs.get()) is not None:
        staged_paths.append(StoragePath(spark, path))
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_stages() -> Iterator[None]:
    """On exit, delete the staging tables created by ``stage`` within this context."""
    staged_paths = []
    token = _staged_dirs.set(staged_paths)
    try:
        yield
    finally:
        _staged_dirs.reset(token)
        for path in staged_paths:
            path.remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, unless the user has configured otherwise.

    By default, shuffle files stay on disk until their plan is garbage collected.
    """
    if was_unset := spark.conf.get(SHUFFLE_CLEANUP_CONF_KEY, None) is None:
        spark.conf.set(SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF_KEY)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary path under the shared directory and delete it on exit."""
    path = generate_workspace_path(spark, purpose)
    try:
        yield path
    finally:
        StoragePath(spark, path).remove()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys, so a new stream or cache inherits them."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across multiple writes and unpersist on exit."""
    # Without coalescing, a small batch would keep every shuffle partition and write a file for each.
    coalesce_conf = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with default_settings(rows.sparkSession, coalesce_conf):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently; wait for all, then raise the first error, if any."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
