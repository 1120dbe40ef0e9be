"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coread.llm import stages
from coread.llm.tables import read_table
from coread.storage.scratch import scratch_path, scratch_scope, write_and_reload

STAGES = [
    ("quality", stages.keep_good),
    ("near_duplicates", stages.keep_one_copy),
    ("personal_data", stages.mask_personal_data),
    ("mixing", stages.mix),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Each reads the previous stage's materialized output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            docs = write_and_reload(stage(spark, docs, sf_dir), path)
    return docs
