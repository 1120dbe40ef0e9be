import os
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from coread.storage import tables
from coread.storage.files import Folder
from coread.storage.outputs import JobOutputs
from coread.storage.scratch import (
    IterationCheckpoint,
    materialize,
    scratch_scope,
    get_scratch_root,
)
from coread.storage.tables import UpsertTable, MergedTable, StoredTable, merge_by
from tests.comparison import assert_rows
from tests.made_up import frame

SCHEMA = "key string, n long"


def get_existing_paths(spark, paths):
    return [path for path in paths if Folder(spark, path).exists()]


def test_unowned_directory_cannot_be_deleted_or_overwritten(spark, tmp_path):
    (tmp_path / "precious").write_text("keep")
    folder = Folder(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        folder.claim()
    folder.discard()
    with pytest.raises(FileExistsError):
        folder.write_text("precious", "lost")
    assert (tmp_path / "precious").read_text() == "keep"


def test_scratch_tables_use_scratch_root_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        files = materialize(spark.range(3)).inputFiles()
        assert files and all(
            get_scratch_root(spark).removeprefix("file:") in path for path in files
        )
    assert not get_existing_paths(spark, files)


def test_cluster_session_requires_checkpoint_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)


def test_iteration_checkpoint_retains_only_latest_state(spark):
    checkpoint = IterationCheckpoint()
    first_df, _ = checkpoint.advance(spark.range(3))
    files = first_df.inputFiles()
    second_df, metrics = checkpoint.advance(
        first_df.select((F.col("id") * 2).alias("id")), total=F.sum("id")
    )
    assert metrics == {"total": 6} and not get_existing_paths(spark, files)
    assert_rows(second_df, zip([0, 2, 4]))


def test_begin_clears_owned_incomplete_outputs(spark, tmp_path):
    outputs = JobOutputs(Folder(spark, str(tmp_path)), ["one", "two"])
    paths = outputs.begin()
    spark.range(1).write.parquet(paths["one"])
    assert not outputs.is_finished()
    assert outputs.begin() == paths and not Path(paths["one"]).exists()


def test_begin_rejects_unowned_or_completed_outputs(spark, tmp_path):
    (tmp_path / "foreign").mkdir()
    owned, unowned = (
        JobOutputs(Folder(spark, str(tmp_path)), [name]) for name in ("own", "foreign")
    )
    spark.range(1).write.parquet(owned.begin()["own"])
    for outputs in (owned, unowned):
        with pytest.raises(FileExistsError):
            outputs.begin()
    assert owned.is_finished() and (tmp_path / "foreign").exists()


def test_failed_replace_preserves_previous_table_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    assert table.read().isEmpty()
    table.replace(frame(spark, [("a", 1)], SCHEMA), day="first")
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            table.read().withColumn("n", F.raise_error("stopped").cast("long")),
            day="second",
        )
    reopened = StoredTable(spark, str(tmp_path), SCHEMA)
    assert_rows(reopened.read(), [("a", 1)])
    assert reopened.version().notes == {"day": "first"}


def test_merged_table_appends_are_idempotent_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FAN_IN", 2)
    table = MergedTable(spark, str(tmp_path), SCHEMA, merge_by(["key"], n=F.sum))
    for batch_id in [0, 1, 1, 2, 0, 3, 4]:
        table.append(
            frame(spark, [("a", 1), ("a", 1), (f"k{batch_id}", batch_id)], SCHEMA),
            batch_id,
        )
    assert_rows(
        table.read(),
        [("a", 10), *((f"k{batch_id}", batch_id) for batch_id in range(5))],
    )
    assert_rows(
        table.read(matching=frame(spark, [("a",), ("a",)], "key string")), [("a", 10)]
    )
    assert (
        len(list((tmp_path / "data").iterdir()))
        == len(list((tmp_path / "versions").glob("*.json")))
        == 2
    )


def test_small_appends_are_compacted_without_rewriting_large_directory(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FAN_IN", 2)
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    dirs_by_version = []
    for n in range(6):
        table.append(frame(spark, [("a", n)], SCHEMA))
        dirs_by_version.append(table.version().folders)
    assert (
        list(map(len, dirs_by_version)) == [1, 1, 2, 1, 2, 2]
        and dirs_by_version[5][0] == dirs_by_version[3][0]
    )
    assert_rows(table.read(), [("a", n) for n in range(6)])


def test_upserts_and_deletes_are_preserved_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FAN_IN", 2)
    table, expected = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"]), {}
    for upserts, deleted_keys in [
        ({"a": 1, "b": 2}, "z"),
        ({"a": None, "c": 3}, "ab"),
        ({}, "c"),
        ({"b": 5}, ""),
    ]:
        table.upsert(
            frame(spark, upserts.items(), SCHEMA),
            delete=frame(spark, zip(deleted_keys), "key string"),
        )
        expected = {
            key: n for key, n in expected.items() if key not in deleted_keys
        } | upserts
        assert_rows(table.read(), expected.items())


def test_local_session_removes_fallback_scratch_directory_on_exit(tmp_path):
    script = """
from coread.session import session_builder
from coread.storage.scratch import scratch_path

print(scratch_path(session_builder("bare").master("local[1]").getOrCreate(), "table"))
"""
    env = os.environ | {"TMPDIR": str(tmp_path), "SPARK_CONF_DIR": str(tmp_path)}
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1], env=env
    )
    assert f"{tmp_path}/coread-" in stdout.decode() and not list(
        tmp_path.glob("coread-*")
    )
