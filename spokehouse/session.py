"""Spark session configuration, shared temporary storage and helpers for reusing intermediate results."""

import gc
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, suppress
from typing import Any
from urllib.parse import unquote

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from spokehouse.sources.files import HadoopFileSystem

# Eagerly writes a DataFrame to shared storage and reads it back.
Materializer = Callable[[DataFrame], DataFrame]

MAX_GROUP_ROWS_SETTING = "spark.spokehouse.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 50_000
_MAX_CONCURRENT_JOBS = 10
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SORT_FALLBACK_SETTING = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Spark's default, INT96, has no Parquet statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Optimize skewed joins even when that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session tuned for this library. Results do not depend on this tuning."""
    builder = SparkSession.builder.appName("spokehouse").config(
        map=_DEFAULT_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def num_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key that one task may process; operators split larger groups."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(_DEFAULT_MAX_GROUP_ROWS)))


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), which all executors must share."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="spokehouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory in shared storage that is deleted when the application exits."""
    path = f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"
    HadoopFileSystem(spark, path).make_temporary_folder(path)
    return path


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage. The checkpoint survives executor loss."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialized(
    rows: DataFrame, folder: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back.

    Slower to start than ``checkpoint_reliably``, but the result is compressed and its size is known.
    """
    path = f"{folder or create_temp_dir(rows.sparkSession, 'rows')}/{uuid.uuid4().hex[:12]}"
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def union_materialized(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union ``materialized`` results in a single scan, so the query plan doesn't grow with their number."""
    input_dirs = {
        unquote(file.rpartition("/")[0]) for df in dfs for file in df.inputFiles()
    }
    return dfs[0].sparkSession.read.schema(dfs[0].schema).parquet(*sorted(input_dirs))


@contextmanager
def work_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new directory in shared storage that is deleted when the context exits."""
    path = f"{_get_checkpoint_dir(spark)}/work-{uuid.uuid4().hex[:12]}"
    with HadoopFileSystem(spark, path).folder_for_block(path):
        yield path


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer whose files are deleted when the context exits. Intended for recurring jobs."""
    with work_folder(spark) as folder:
        yield lambda rows: materialized(rows, folder)


@contextmanager
def configured(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of the context."""
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        # When contexts overlap across threads, only the one that changed the value restores it.
        if previous_value != value:
            spark.conf.set(setting, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark delete shuffle files after each action instead of at garbage collection."""
    return configured(spark, _SHUFFLE_CLEANUP_SETTING, "true")


def release_memory(spark: SparkSession) -> None:
    """Free driver memory held by completed actions. Intended for jobs that run many actions.

    Spark retains their plans and broadcasts until garbage collection, and the JVM tends to grow the heap
    rather than collect. It also retains freed native memory, which not every JVM can trim on request.
    """
    gc.collect()
    spark._jvm.System.gc()
    with suppress(Py4JError):
        _run_diagnostic_command(spark, "systemTrimNativeHeap")


def _run_diagnostic_command(spark: SparkSession, command: str) -> str:
    """Run a ``jcmd`` diagnostic command in the driver JVM."""
    jvm = spark._jvm
    arguments = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    arguments[0], arguments[1] = (
        jvm.javax.management.ObjectName("com.sun.management:type=DiagnosticCommand"),
        command,
    )
    # The MBean server implementation is JDK-internal, so invoke the method through its public interface.
    methods = jvm.Class.forName("javax.management.MBeanServer").getDeclaredMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    return invoke_method.invoke(
        jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
    )


def sort_fallback_threshold(
    spark: SparkSession, max_groups: int
) -> AbstractContextManager[None]:
    """Temporarily set the per-task group count at which object hash aggregation falls back to sorting."""
    return configured(spark, _SORT_FALLBACK_SETTING, str(max_groups))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors for the duration of the context; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
