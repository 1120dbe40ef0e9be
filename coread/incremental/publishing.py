"""The published similarity table and the changelog between its versions."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coread.storage.scratch import write_and_reload
from coread.storage.tables import StoredTable

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
KEEP = "keep"


def classify_changes(pairs: DataFrame) -> DataFrame:
    """Derive each pair's ``change_kind`` from its ``old_sim`` and ``new_sim``, one of which may be null."""
    old_sim = F.col("old_sim")
    new_sim = F.col("new_sim")
    change_kind = (
        F.when(old_sim.isNull(), INSERT)
        .when(new_sim.isNull(), DELETE)
        .when(old_sim == new_sim, KEEP)
        .otherwise(UPDATE)
    )
    return pairs.select(
        "book1", "book2", change_kind.alias("change_kind"), old_sim, new_sim
    )


class PublishedSimilarity:
    """Published book pairs (``book1`` < ``book2``) with their similarity score ``sim``.

    Each version is published atomically with its changelog. An interrupted publish is safe
    to retry.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._pairs = StoredTable(spark, path, "book1 string, book2 string, sim double")

    def pairs(self) -> DataFrame:
        return self._pairs.read()

    def changes(self) -> DataFrame:
        """Return the latest changelog, covering every pair in the previous or current version."""
        return self.spark.read.parquet(
            f"{self.path}/{self._pairs.version().notes['change_list']}"
        )

    def adopt(self, pairs: DataFrame) -> None:
        """Bootstrap the table from pairs that consumers already have. No-op if the table exists."""
        if not self._pairs.version().number:
            self._pairs.replace(pairs)

    def publish(self, new_pairs: DataFrame) -> None:
        """Diff ``new_pairs`` against the published table, then write and apply the changelog."""
        old_scores = self.pairs().withColumnRenamed("sim", "old_sim")
        new_scores = new_pairs.select("book1", "book2", F.col("sim").alias("new_sim"))
        changelog_dir = f"changes/{uuid4().hex}"
        changes = write_and_reload(
            classify_changes(old_scores.join(new_scores, ["book1", "book2"], "full")),
            f"{self.path}/{changelog_dir}",
        )
        snapshot = changes.filter(F.col("change_kind") != DELETE).withColumnRenamed(
            "new_sim", "sim"
        )
        self._pairs.replace(snapshot, change_list=changelog_dir)
