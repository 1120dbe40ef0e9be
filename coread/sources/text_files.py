"""Read and write text file directories, either unpartitioned or partitioned by day as ``ds=YYYY-MM-DD``."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coread.days import Days
from coread.session import configured
from coread.storage.files import Folder
from coread.storage.scratch import temporary_path

LINES_PER_TASK = 200_000
# Maximum concurrent file writers (one per day) in a task before it falls back to sorting its remaining rows.
MAX_OPEN_DAYS = 64


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files in a directory into a ``line`` column, one row per line."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column to a new directory, with a ``_SUCCESS`` marker on completion."""
    lines.select("line").write.text(path)


def read_day_folders(
    spark: SparkSession, root: str, days: Days, skip_missing: bool = False
) -> DataFrame:
    """Read ``ds`` and ``line`` for the given days without scanning any other partitions.

    A missing partition means the data has not been delivered, and is an error unless ``skip_missing`` is set.
    """
    existing_partitions = set(Folder(spark, root).names())
    missing_days = [str(day) for day in days if f"ds={day}" not in existing_partitions]
    if missing_days and not skip_missing:
        raise FileNotFoundError(f"{root} has no folder for {', '.join(missing_days)}")
    paths = [f"{root}/ds={day}" for day in days if f"ds={day}" in existing_partitions]
    lines = spark.read.option("basePath", root).text(paths)
    # Spark only discovers the partition column if there is at least one file.
    day = F.col("ds") if "ds" in lines.columns else F.lit(None)
    return lines.select(day.cast("date").alias("ds"), F.col("value").alias("line"))


def stream_day_folders(spark: SparkSession, root: str, **options: str) -> DataFrame:
    """Stream ``ds`` and ``line`` from files arriving in the daily partitions, regardless of modification time."""
    source = spark.readStream.schema("value string, ds date").options(
        **{"maxFileAge": "36500d", **options}
    )
    return source.text(root).select("ds", F.col("value").alias("line"))


def repartition_by_day(df: DataFrame) -> DataFrame:
    """Range-partition and sort by ``ds`` into balanced partitions, to avoid every task writing a file for every day.

    A large day spans several partitions. The input is scanned more than once and should be a cheap view of a stored table.
    """
    n_partitions = math.ceil(df.count() / LINES_PER_TASK)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    salt_columns = [F.xxhash64(*df.columns)] if n_partitions > 1 else []
    return df.repartitionByRange(
        max(n_partitions, parallelism), "ds", *salt_columns
    ).sortWithinPartitions("ds")


def write_day_folders(
    log: DataFrame, root: str, days: Days | None = None, compression: str | None = None
) -> None:
    """Append lines to their daily partitions, creating a directory for each of ``days`` even if it has no data."""
    lines = log.select("ds", "line")
    # Compressed files are not splittable, so cap the records per file in case a task holds many rows for one day.
    writer = (
        lines.write.option("maxRecordsPerFile", LINES_PER_TASK)
        if _is_partitioned_by_day(lines)
        else repartition_by_day(lines).write
    )
    with configured(
        log.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": MAX_OPEN_DAYS}
    ):
        writer.mode("append").partitionBy("ds").text(root, compression=compression)
    if days:
        folder = Folder(log.sparkSession, root)
        for name in {f"ds={day}" for day in days} - set(folder.names()):
            (folder / name).make()


@contextmanager
def as_text_folder(lines: DataFrame) -> Iterator[str]:
    """Export lines to a temporary directory and yield its path, for jobs that read text files."""
    with temporary_path(lines.sparkSession, "lines") as path:
        write_lines(lines, path)
        yield path


@contextmanager
def as_day_folders(log: DataFrame, days: Days) -> Iterator[str]:
    """Export a log to a temporary directory and yield its path, for jobs that expect a partition for each of ``days``."""
    with temporary_path(log.sparkSession, "log") as root:
        # Compress the log, which would otherwise be the job's largest output.
        write_day_folders(log, root, days, compression="lz4")
        yield root


def _is_partitioned_by_day(df: DataFrame) -> bool:
    """Return whether partition skew and output file count are already comparable to repartitioning by day."""
    rows_per_file = df.groupBy(F.spark_partition_id().alias("task"), "ds").count()
    partition_stats = rows_per_file.groupBy("task").agg(
        F.sum("count").alias("n_rows"), F.collect_list("ds").alias("days")
    )
    n_rows, max_partition_rows, n_files, span_days = partition_stats.agg(
        F.sum("n_rows"),
        F.max("n_rows"),
        F.sum(F.size("days")),
        F.datediff(F.max(F.array_max("days")), F.min(F.array_min("days"))),
    ).first()
    if span_days is None:
        return False
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_files_after_repartition = span_days + max(n_rows / LINES_PER_TASK, parallelism)
    return (
        max_partition_rows <= max(2 * n_rows / parallelism, LINES_PER_TASK)
        and n_files <= 2 * n_files_after_repartition
    )
