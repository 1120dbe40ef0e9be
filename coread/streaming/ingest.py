"""Streaming ingestion of raw log files into a clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from coread.functions.text import as_time
from coread.sources.events import SERVER_TIME, classify_lines
from coread.streaming.job import StreamJob

READS, QUARANTINE = "reads", "quarantine"
SCHEMA = (
    "reader string, book string, appid string, userarea string, opened_at timestamp, received_at timestamp, "
    "line string, reason string, table string, ds date"
)


class ReadIngest(StreamJob):
    """Appends reads to ``lines/table=reads`` and rejected lines to ``lines/table=quarantine``, partitioned by day.

    Both tables share one file sink, so each line is parsed once and a batch commits to both atomically.
    """

    def writer(self, log: DataFrame) -> DataStreamWriter:
        is_rejected = F.col("reason").isNotNull()
        lines = classify_lines(log, ["appid", "userarea", "time", SERVER_TIME]).select(
            "reader",
            "book",
            "appid",
            "userarea",
            as_time(F.col("time")).alias("opened_at"),
            as_time(F.col(SERVER_TIME)).alias("received_at"),
            F.when(is_rejected, F.col("line")).alias("line"),
            "reason",
            F.when(is_rejected, QUARANTINE).otherwise(READS).alias("table"),
            "ds",
        )
        return (
            lines.writeStream.format("parquet")
            .partitionBy("table", "ds")
            .option("path", f"{self.path}/lines")
        )

    def result(self) -> DataFrame:
        return self._table(READS).select(
            "ds", "reader", "book", "appid", "userarea", "opened_at", "received_at"
        )

    def quarantine(self) -> DataFrame:
        return self._table(QUARANTINE).select("ds", "line", "reason")

    def _table(self, name: str) -> DataFrame:
        return (
            self.spark.read.schema(SCHEMA)
            .parquet(f"{self.path}/lines")
            .filter(F.col("table") == name)
        )
