"""Base classes for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from coread.session import configured
from coread.storage.scratch import scratch_scope

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
ADAPTIVE_EXECUTION = "spark.sql.adaptive.enabled"
AUTO_BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"
ADAPTIVE_BROADCAST_THRESHOLD = "spark.sql.adaptive.autoBroadcastJoinThreshold"
STATE_PARTITIONS_PER_CORE = 2
MIN_STATE_PARTITIONS = 16


class StreamJob(ABC):
    """A streaming job with its checkpoint and tables under ``path``. A new job on the same path resumes it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def start(self, *sources: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the streaming query. Without a ``trigger``, it processes the available files and stops.

        Every stateful task sends the driver one metric per state partition, so this traffic grows
        quadratically with the partition count. The session's shuffle partitions are therefore capped based
        on the number of cores. The checkpoint pins the partition count used on the first run.
        """
        writer = self.writer(*sources).option(
            "checkpointLocation", f"{self.path}/checkpoint"
        )
        session = sources[0].sparkSession
        limit = max(
            STATE_PARTITIONS_PER_CORE * session.sparkContext.defaultParallelism,
            MIN_STATE_PARTITIONS,
        )
        with configured(
            session,
            {SHUFFLE_PARTITIONS: min(int(session.conf.get(SHUFFLE_PARTITIONS)), limit)},
        ):
            return writer.trigger(**(trigger or {"availableNow": True})).start()

    @abstractmethod
    def writer(self, *sources: DataFrame) -> DataStreamWriter:
        """Define the stream's transformations and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""


class TableJob(StreamJob):
    """A streaming job that merges each micro-batch into stored tables."""

    def writer(self, *sources: DataFrame) -> DataStreamWriter:
        batch_conf = {
            name: self.spark.conf.get(name)
            for name in (SHUFFLE_PARTITIONS, ADAPTIVE_EXECUTION)
        }
        # Broadcasts go through the driver on every batch, and compressed files make large tables look small.
        limit = self.spark.conf.get(
            ADAPTIVE_BROADCAST_THRESHOLD, None
        ) or self.spark.conf.get(AUTO_BROADCAST_THRESHOLD)
        batch_conf |= {
            AUTO_BROADCAST_THRESHOLD: "-1",
            ADAPTIVE_BROADCAST_THRESHOLD: limit,
        }

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A batch runs in the stream's own session, with the state partition count and no adaptive execution.
            # The stateful operators are already planned, so downstream tasks can scale with the batch size.
            with scratch_scope(self.spark), configured(
                batch_df.sparkSession, batch_conf
            ):
                self.apply(batch_df, batch_id)

        return (
            self.events(*sources)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )

    @abstractmethod
    def events(self, *sources: DataFrame) -> DataFrame:
        """Transform the raw sources into the input of :meth:`apply`. Aggregations emit only updated rows."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. Must be idempotent, even when retried after a failure at any point.

        ``batch_df`` must be evaluated exactly once per call, including on retries, for Spark to rebuild its state.
        """
