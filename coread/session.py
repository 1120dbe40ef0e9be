"""Spark session configuration tuned for this project's jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Streaming state grows with the number of readers, so keep it off the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

STARTUP_SETTINGS = {
    # Iterations and micro-batches repeat the same plans, so reuse their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column takes longer than planning most of these jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **STATE_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

RUNTIME_SETTINGS = {
    # Bestsellers skew every join on book; split skewed partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when runtime statistics show all partitions of one side are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Reuse compiled code across identical stages, and avoid methods too large for the JIT compiler.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Compressed logs and ids are expensive to process per megabyte, so allow smaller partitions than the default.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Aggregating and sorting ids takes over 10x their shuffle size in memory, and joins with lists multiply that again.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Several copies of each Arrow batch are held off-heap, so cap the batch size for wide rows.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Parquet keeps off-heap buffers: one column chunk per vectored read thread, and two pages per codec.
    # To limit them, disable vectored I/O and allow full pages to be flushed before they reach 100 rows.
    "parquet.hadoop.vectored.io.enabled": "false",
    "parquet.page.size.row.check.min": "1",
    # Intermediate results are materialized, so shuffle files can be deleted once a step finishes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    **STATE_SETTINGS,
}

# On a cluster, start with many shuffle partitions and let AQE coalesce the small ones.
PARTITIONS_PER_CORE = 4
MIN_CLUSTER_PARTITIONS = 2048


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder with the startup settings. Master, memory and cores are left to the deployment."""
    return SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default runtime settings without overriding values already set on the session."""
    settings = {
        **RUNTIME_SETTINGS,
        "spark.sql.shuffle.partitions": _get_shuffle_partitions(spark),
    }
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    if is_local(spark):
        # Let local Python workers import the library from the same path as the driver.
        spark.sparkContext.environment.setdefault(
            "PYTHONPATH", str(Path(__file__).resolve().parents[1])
        )
    return spark


@contextmanager
def configured(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether all executors run on this machine."""
    return spark.sparkContext.master.startswith("local")


def _get_shuffle_partitions(spark: SparkSession) -> int:
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(PARTITIONS_PER_CORE * cores, MIN_CLUSTER_PARTITIONS)
    )
