"""Spark session configuration, the shared checkpoint directory and concurrent job execution."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_PLAN_SETTINGS = {
    # Split skewed join partitions at a lower threshold, even if that adds a shuffle.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Small partitions can still be expensive, e.g. a small batch that spans many hours.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Whole-stage codegen turns feature encoding into a method too large for the JVM to
    # JIT-compile. Encoding is three times faster without it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The default INT96 timestamps have no statistics, so time filters could not skip any data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_SCRATCH_SETTINGS = {
    # Delete a step's shuffle files once its output is written, to free disk for the next step.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Rows with long strings would otherwise reach Python workers in very large Arrow batches.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

SESSION_SETTINGS = {
    **_PLAN_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Delete checkpoints that no DataFrame references. Long-running streams rely on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loops and streams run the same plans repeatedly, so cache and share their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def session_builder(
    app_name: str = "clickprep", lasting: bool = False
) -> SparkSession.Builder:
    """Return a session builder with the recommended settings.

    The default in-memory catalog is lost when the session ends. Jobs that resume from an earlier
    run must set ``lasting``, which registers tables in the Hive metastore.
    """
    builder = SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)
    return builder.enableHiveSupport() if lasting else builder


def get_plan_settings(spark: SparkSession) -> dict[str, str]:
    """Return the SQL settings that the jobs' query plans rely on."""
    # With few cores, Spark's default 64 MB partitions would put a skewed day in a single task.
    partition_size_mb = min(max(spark.sparkContext.defaultParallelism // 2, 4), 64)
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        partition_size_mb = 64
    return {
        # Target size when splitting skewed join and output partitions.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{partition_size_mb}m",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": f"{2 * partition_size_mb}m",
        **_PLAN_SETTINGS,
    }


@contextmanager
def job_settings(
    spark: SparkSession, further: dict[str, str] | None = None
) -> Iterator[None]:
    """Temporarily apply :func:`get_plan_settings` and ``further``, skipping keys already set."""
    settings = get_plan_settings(spark) | (further or {})
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder, which
    is removed when the process ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="clickprep-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, where it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    with job_settings(frame.sparkSession):
        return frame.checkpoint()


def materialize_measured(frame: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also compute aggregate metrics in the same pass."""
    return _store_with_metrics(materialize, frame, metrics)


def _store_with_metrics(
    store_fn: Callable[[DataFrame], DataFrame],
    frame: DataFrame,
    metrics: dict[str, Column],
) -> tuple[DataFrame, dict]:
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return store_fn(frame.observe(observation, *metric_exprs)), observation.get


class ScratchTables:
    """Stores the intermediate results of a multi-step job as Parquet in the shared directory.

    A checkpoint retains Spark's size estimate. Joins multiply these estimates, and after a few
    iterations the numbers are so large that planning takes minutes. Writing to Parquet resets the
    estimate to the actual file size and lets later steps read only the columns they need.

    The tables are written to a new directory that is deleted when the ``with`` block exits, so
    :func:`materialize` any result that is needed afterwards.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = make_scratch_path(spark, prefix)
        self._tables: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> "ScratchTables":
        return self

    def __exit__(self, *exc_info) -> None:
        self._remove(self._folder)

    def write(self, frame: DataFrame, partition_by: str | None = None) -> DataFrame:
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with job_settings(self._spark, _SCRATCH_SETTINGS):
            frame.write.parquet(path, partitionBy=partition_by, compression="zstd")
        stored_df = self._spark.read.schema(frame.schema).parquet(path)
        self._tables.append((stored_df, path))
        return stored_df

    def write_measured(
        self, frame: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like :meth:`write`, but also compute aggregate metrics in the same pass."""
        return _store_with_metrics(self.write, frame, metrics)

    def discard(self, *dfs: DataFrame) -> None:
        """Delete the files of DataFrames returned by :meth:`write` that are no longer needed."""
        for stored_df, path in self._tables:
            if any(stored_df is df for df in dfs):
                self._remove(path)

    def _remove(self, scratch_path: str) -> None:
        file_system, path = resolve_hadoop_path(self._spark, scratch_path)
        file_system.delete(path, True)


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Resolve a location to its Hadoop file system and qualified path, as Spark's readers do."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(path)


def rename_with_overwrite(spark: SparkSession, source: str, target: str) -> None:
    """Rename the file ``source`` to ``target``, overwriting any existing file."""
    (file_system, src_path), (_, dst_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    # The local file system overwrites by default, but HDFS needs an explicit option.
    if not file_system.rename(src_path, dst_path):
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(
            dst_path.toUri(), file_system.getConf()
        ).rename(src_path, dst_path, options)


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Run an independent Spark job per item in a thread pool, propagating any exception."""
    get_shared_dir(spark)
    with job_settings(spark), ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
