"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of an iterative job, and gives the
planner its actual size: a join broadcasts it only if it really is small, and otherwise shuffles it in
a way that lets adaptive execution split skewed partitions.
"""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coread.session import is_local
from coread.storage.files import Folder

_application_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a local session may do without one. It gets a temporary folder, which is removed when the process ends.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(prefix="coread-", ignore_cleanup_errors=True)
    atexit.register(temp_dir.cleanup)
    context.setCheckpointDir(temp_dir.name)
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up when the application or the current :func:`scratch_scope` ends."""
    root = get_scratch_root(spark)
    if root not in _application_folders:
        _application_folders[root] = (
            Folder(spark, f"{root}/coread-{uuid4().hex}").claim_until_exit().path
        )
    return f"{_scope_folder.get() or _application_folders[root]}/{label}-{uuid4().hex}"


@contextmanager
def temporary_path(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique path that is cleaned up when the block exits."""
    folder = Folder(spark, scratch_path(spark, label)).claim()
    try:
        yield folder.path
    finally:
        folder.discard()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block when it exits. Intended for long-running applications."""
    with temporary_path(spark, "scope") as path:
        token = _scope_folder.set(path)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def write_and_reload(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write the DataFrame as a new Parquet table and read it back."""
    df.write.parquet(path, partitionBy=partition_by)
    reloaded = df.sparkSession.read.schema(df.schema).parquet(path)
    return reloaded.select(*df.columns) if partition_by else reloaded


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write the DataFrame to a scratch table so it can be reused without recomputation."""
    return write_and_reload(df, scratch_path(df.sparkSession, "table"), partition_by)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and compute aggregate metrics in the same pass."""
    return _write_with_metrics(df, scratch_path(df.sparkSession, "table"), metrics)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and count its rows in the same pass."""
    materialized, metrics = materialize_with_metrics(df, n_rows=F.count("*"))
    return materialized, metrics["n_rows"]


def materialize_with_source_metric(
    source: DataFrame, metric: Column, transform: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, Any]:
    """Materialize ``transform(source)`` and compute an aggregate metric on the source in the same scan."""
    observation = Observation()
    materialized, n_rows = materialize_with_count(
        transform(source.observe(observation, metric.alias("measure")))
    )
    # Adaptive execution prunes empty stages from the plan, along with their observations.
    return materialized, (
        observation.get["measure"] if n_rows else source.agg(metric).first()[0]
    )


class IterationCheckpoint:
    """A checkpoint table that is rewritten on every iteration. Only the latest state is retained."""

    def __init__(self) -> None:
        self._folder: Folder | None = None

    def advance(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize the next state and compute its metrics. DataFrames of the previous state become unreadable."""
        spark = df.sparkSession
        previous_folder = self._folder
        self._folder = Folder(spark, scratch_path(spark, "state")).claim()
        result = _write_with_metrics(df, self._folder.path, metrics)
        if previous_folder:
            previous_folder.discard()
        return result


def _write_with_metrics(
    df: DataFrame, path: str, metrics: dict[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    if not metrics:
        return write_and_reload(df, path), {}
    observation = Observation()
    observed = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return write_and_reload(observed, path), observation.get
