"""Check that a new process can resume a crashed run using the same output paths."""

import subprocess
import sys
from pathlib import Path

import pytest

from coread.cli import main
from coread.days import Days
from coread.plans.backfill import Backfill
from coread.plans.daily import DailyRun
from tests.comparison import assert_rows
from tests.run_files import (
    BOOK_LIST_LINES,
    SECOND,
    SIMILARITY_LINES,
    THIRD,
    write_small_log,
    snapshot_mtimes,
    write_text_folder,
    written,
)

OUTPUTS = {"reader_map", "book_map", "book_readers", "similarity", "lists"}
# Simulate a crash: create synthetic partial output files, then exit without running any cleanup.
CRASH_SCRIPT = """
import os, sys
from datetime import date
from pathlib import Path
from pyspark.sql import DataFrameWriter
from coread.cli import main
from coread.session import session_builder

class Killed(BaseException):
    pass

def dying(write):
    def write_or_die(writer, path, *args, **options):
        if "similarity" not in Path(path).name:
            return write(writer, path, *args, **options)
        Path(path, "_temporary").mkdir(parents=True)
        Path(path, "part-half").write_text("i_half\\ti_written\\t0.5")
        raise Killed
    return write_or_die

log, root, scratch = sys.argv[1:]
session_builder("doomed").master("local[2]").config("spark.checkpoint.dir", scratch).getOrCreate()
DataFrameWriter.text, DataFrameWriter.parquet = dying(DataFrameWriter.text), dying(DataFrameWriter.parquet)
daily = ["daily", "--run-date", "2019-03-01", "--days", "3"]
for command in (daily, ["backfill", "2019-02-28", "2019-02-28", "--days", "2"]):
    try:
        main([command[0], log, root, *command[1:]])
    except Killed:
        continue
os._exit(9)
"""


def test_restart_after_crash_removes_partial_outputs_and_completes_run(spark, tmp_path):
    log_root = write_small_log(tmp_path / "log")
    root = tmp_path / "runs"
    command = [
        sys.executable,
        "-c",
        CRASH_SCRIPT,
        log_root,
        str(root),
        str(tmp_path / "scratch"),
    ]
    assert (
        subprocess.run(command, cwd=Path(__file__).parents[1], timeout=300).returncode
        == 9
    )
    assert len(list(root.rglob("part-half"))) == 2
    run_dir = root / str(THIRD) / "3-days"
    initial_mtimes = (
        snapshot_mtimes(run_dir / "book_readers")
        | snapshot_mtimes(run_dir / "book_map")
        | snapshot_mtimes(run_dir / "reader_map")
    )

    main(["resume", str(run_dir)])
    main(["backfill", log_root, str(root), str(SECOND), str(SECOND), "--days", "2"])
    assert {path.name for path in run_dir.iterdir() if path.is_dir()} == OUTPUTS
    assert not [*root.rglob("part-half"), *root.rglob("_temporary")]
    assert (written(run_dir / "similarity"), written(run_dir / "lists")) == (
        SIMILARITY_LINES,
        BOOK_LIST_LINES,
    )
    expected = [
        (book1, book2, float(sim))
        for book1, book2, sim in map(str.split, SIMILARITY_LINES)
    ]
    assert_rows(
        Backfill(spark, str(root), 2)
        .tables(Days(SECOND, SECOND))
        .select("book1", "book2", "sim"),
        expected,
    )

    final_mtimes = snapshot_mtimes(root)
    main(["resume", str(run_dir)])
    assert (
        initial_mtimes.items() < final_mtimes.items()
        and snapshot_mtimes(root) == final_mtimes
    )


def test_unowned_output_directory_is_rejected_and_left_unchanged(spark, tmp_path):
    log_root = write_small_log(tmp_path / "log")
    root = tmp_path / "runs"
    write_text_folder(root / str(THIRD) / "3-days" / "book_map", ["someone else's"])
    write_text_folder(
        root / str(THIRD) / "3-days" / "similarity_table", ["someone else's"]
    )
    initial_mtimes = snapshot_mtimes(root)
    for command in (
        ["daily", "--run-date", str(THIRD)],
        ["backfill", str(THIRD), str(THIRD)],
    ):
        with pytest.raises(FileExistsError, match="did not make"):
            main([command[0], log_root, str(root), *command[1:], "--days", "3"])
    assert snapshot_mtimes(root) == initial_mtimes


def test_resume_requires_first_stage_outputs(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        DailyRun.stored_in(spark, f"{tmp_path}/{THIRD}/3-days")
    with pytest.raises(ValueError):
        DailyRun.stored_in(spark, str(tmp_path))
