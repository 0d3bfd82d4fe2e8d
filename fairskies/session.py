"""Spark session configuration, shared scratch storage and concurrent job submission."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_FORCED_SKEW_SPLIT = "spark.sql.adaptive.forceOptimizeSkewedJoin"
_SCAN_TASK_SIZE = "spark.sql.files.maxPartitionBytes"
_FILE_OPEN_COST = "spark.sql.files.openCostInBytes"
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even at the cost of an extra shuffle: one city can hold a third of the rows.
    _FORCED_SKEW_SPLIT: "true",
    # Readings compress to a few bytes per row, so even one megabyte is worth splitting across tasks.
    _FILE_OPEN_COST: "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Tables have a few hundred folders at most, so listing on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    # Every run date and micro-batch needs the same few hundred generated classes; the default cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Readings compress so well that a default-sized partition holds more rows than a task can sort in memory.
ROWS_PER_TASK = 250_000

# A reading takes as little as three bytes in Parquet but about a hundred in a sort or shuffle buffer.
BYTES_PER_SCAN_TASK = 4 * 2**20

# Each open file has its own buffers. A task that reaches this limit falls back to sorting its remaining rows.
MAX_OPEN_FILES = 20

Result = TypeVar("Result")

# A function that materializes a DataFrame and returns the stored result: ``materialize`` or a transaction's ``stage``.
Stage = Callable[[DataFrame], DataFrame]


def get_session(
    app_name: str = "fairskies", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings. The master and resources are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def enable_skew_join(spark: SparkSession) -> None:
    """Force skew join optimization on an externally created session, unless the option is already set."""
    if spark.conf.get(_FORCED_SKEW_SPLIT, None) is None:
        spark.conf.set(_FORCED_SKEW_SPLIT, "true")


def estimate_task_count(spark: SparkSession, n_rows: int) -> int | None:
    """Return the task count needed to stay within ``ROWS_PER_TASK``, or None if Spark's default parallelism suffices."""
    n_tasks = math.ceil(n_rows / ROWS_PER_TASK)
    n_default_tasks = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return n_tasks if n_tasks > n_default_tasks else None


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap scan partitions at ``BYTES_PER_SCAN_TASK`` so that sorting them does not spill.

    Small files are still packed into shared tasks. Settings are only ever lowered, and are restored on exit. They are
    session-wide, so concurrent jobs must share a single enclosing block.
    """
    parse_bytes = (
        spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    limits = {
        _SCAN_TASK_SIZE: BYTES_PER_SCAN_TASK,
        _FILE_OPEN_COST: parse_bytes(SETTINGS[_FILE_OPEN_COST]),
    }
    with ExitStack() as exit_stack:
        for setting, limit in limits.items():
            previous_value = spark.conf.get(setting, None)
            if previous_value is None:
                exit_stack.callback(spark.conf.unset, setting)
            elif parse_bytes(previous_value) > limit:
                exit_stack.callback(spark.conf.set, setting, previous_value)
            else:
                continue
            spark.conf.set(setting, limit)
        yield


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, so partitioned writes avoid sorting each task's rows.

    As with ``small_scans``, the setting is session-wide and is restored on exit.
    """
    previous_value = spark.conf.get(_OPEN_FILES, None)
    spark.conf.set(_OPEN_FILES, MAX_OPEN_FILES)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_OPEN_FILES)
        else:
            spark.conf.set(_OPEN_FILES, previous_value)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new path in the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    scratch_root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not scratch_root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        scratch_root = tempfile.mkdtemp(prefix="fairskies-")
        spark.sparkContext.setCheckpointDir(scratch_root)
    return f"{scratch_root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet under ``folder`` (the shared scratch folder by default) and read the result back.

    The result survives executor loss, has no lineage, and gives the planner an accurate size for join selection.
    """
    spark = rows.sparkSession
    path = (
        f"{folder}/step-{uuid.uuid4().hex}" if folder else scratch_path(spark, "step")
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_by(rows: DataFrame, partition_column: str, folder: str) -> DataFrame:
    """Materialize ``rows`` partitioned by a low-cardinality column, so that filters on it can prune partitions."""
    spark = rows.sparkSession
    path = f"{folder}/step-{uuid.uuid4().hex}"
    with unsorted_writes(spark):
        rows.write.partitionBy(partition_column).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_in_parallel(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run a few independent Spark jobs concurrently, so that one job's straggler tasks do not leave the cluster idle.

    All jobs finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
