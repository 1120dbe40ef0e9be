"""Tests for the nightly jobs' output files, failure handling and restarts."""

from datetime import date, datetime
from pathlib import Path

import pytest

from coread.cli import main
from coread.days import Days, yesterday
from coread.plans.backfill import Backfill
from coread.plans.daily import DailyRun
from coread.plans.queries import daily_recommendation_run
from coread.plans.runs import UnfinishedRunError
from coread.plans.score import run_score_job
from coread.plans.stored import BadIndexError
from coread.sources.tables import SCHEMAS
from tests.comparison import as_rows, assert_rows
from tests.made_up import frame, make_log_line
from tests.run_files import (
    FIRST,
    BOOK_LIST_LINES,
    SECOND,
    SIMILARITY_LINES,
    TEN_MEMBER_LIST,
    THIRD,
    write_small_log,
    snapshot_mtimes,
    write_text_folder,
    written,
)


@pytest.fixture
def log_root(tmp_path):
    return write_small_log(tmp_path / "log")


def test_prepare_score_and_lists_commands_chain_through_output_files(
    spark, log_root, tmp_path
):
    book_map, reader_map, readers, similarity, lists = (
        f"{tmp_path}/out{i}" for i in range(5)
    )
    commands = [
        ["prepare", log_root, str(THIRD), "3", book_map, reader_map, readers],
        ["score", readers, book_map, similarity],
        ["lists", similarity, lists],
    ]
    for command in commands:
        main(command)
    assert written(book_map) == ["i_1\t0", "i_2\t1", "i_3\t2"]
    assert written(reader_map) == [f"r{i:02d}\t{i}" for i in range(20)]
    assert written(readers) == [
        f"0\t{TEN_MEMBER_LIST}",
        "1\t" + "{]".join(map(str, range(5, 20))),
        "2\t0",
    ]
    assert written(similarity) == SIMILARITY_LINES
    assert written(lists) == BOOK_LIST_LINES

    mtimes_before = snapshot_mtimes(tmp_path)
    for command in commands:
        with pytest.raises(FileExistsError):
            main(command)
        with pytest.raises(SystemExit):
            main(command[:-1])
    assert snapshot_mtimes(tmp_path) == mtimes_before


def test_scoring_reports_bad_indexes_and_blanks_unmapped_pairs(spark, tmp_path):
    # Synthetic malformed input: index 1 has no dictionary entry, and three lines have no valid index.
    paths = {
        "book_readers": write_text_folder(
            tmp_path / "lists",
            [
                f"0\t{TEN_MEMBER_LIST}",
                f"1\t{TEN_MEMBER_LIST}",
                f"x\t{TEN_MEMBER_LIST}",
                f"-1\t{TEN_MEMBER_LIST}",
                "",
            ],
        ),
        "book_map": write_text_folder(tmp_path / "map", ["i_a\t0", "i_b\tone"]),
        "similarity": f"{tmp_path}/similarity",
    }
    with pytest.raises(BadIndexError):
        run_score_job(spark, **paths, strict=True)
    result = run_score_job(spark, **paths)
    assert (
        result.n_books,
        result.n_bad_list_indexes,
        result.n_bad_dictionary_indexes,
    ) == (2, 2, 1)
    assert written(paths["similarity"]) == ["", "", "", "i_a\ti_a\t1.0"]


def test_strict_mode_fails_when_all_lines_are_invalid(spark, tmp_path):
    lists = write_text_folder(tmp_path / "lists", [f"x\t{TEN_MEMBER_LIST}"])
    book_map = write_text_folder(tmp_path / "map", [])
    with pytest.raises(BadIndexError, match="1 in"):
        run_score_job(
            spark,
            book_readers=lists,
            book_map=book_map,
            similarity=f"{tmp_path}/out",
            strict=True,
        )


def test_as_table_flag_writes_long_format_tables(spark, log_root, tmp_path):
    book_map, reader_map, readers, similarity, lists = (
        f"{tmp_path}/out{i}" for i in range(5)
    )
    input_paths = write_text_folder(
        tmp_path / "lists", [f"0\t{TEN_MEMBER_LIST}"]
    ), write_text_folder(tmp_path / "map", ["i_1\t0"])
    main(
        [
            "prepare",
            log_root,
            str(THIRD),
            "3",
            book_map,
            reader_map,
            readers,
            "--as-table",
        ]
    )
    main(["score", *input_paths, similarity, "--as-table"])
    main(
        [
            "lists",
            write_text_folder(tmp_path / "scores", SIMILARITY_LINES),
            lists,
            "--as-table",
            "--without-owner",
        ]
    )
    assert_rows(spark.read.parquet(book_map), [("i_1", 0), ("i_2", 1), ("i_3", 2)])
    assert_rows(
        spark.read.parquet(readers),
        [*((0, n) for n in range(10)), *((1, n) for n in range(5, 20)), (2, 0)],
    )
    assert_rows(spark.read.parquet(similarity), [(0, 0, "i_1", "i_1", 1.0)])
    assert_rows(
        spark.read.parquet(lists), [("i_1", "i_2", "0.25"), ("i_2", "i_1", "0.25")]
    )


def test_scores_requested_books_from_stored_reader_lists(spark, tmp_path):
    def format_members(reader_indexes):
        return "{]".join(map(str, reader_indexes))

    # Index 1 spans two lines, 2 has only nine members, 3 has no dictionary entry, and i_c also maps to index 4.
    lines = [
        f"0\t{TEN_MEMBER_LIST}",
        f"1\t{format_members(range(5, 15))}",
        f"1\t{format_members(range(10, 20))}",
        f"2\t{format_members(range(9))}",
    ]
    lines += [f"3\t{format_members(range(30, 40))}", f"4\t{TEN_MEMBER_LIST}"]
    input_paths = write_text_folder(tmp_path / "lists", lines), write_text_folder(
        tmp_path / "map", ["i_a\t0", "i_b\t1", "i_c\t2", "i_c\t4"]
    )
    expected_pairs = [
        ("i_b", "i_a", 1, 0, 0.25),
        ("i_a", "i_a", 0, 0, 1.0),
        ("i_a", "i_c", 0, 2, 0.0),
        (None, "I_A", None, None, 0.0),
    ]
    frame(spark, expected_pairs, "book1 string, book2 string").write.parquet(
        f"{tmp_path}/requests"
    )
    main(["pairs", *input_paths, f"{tmp_path}/pairs", f"{tmp_path}/requests"])
    main(["one-vs-all", *input_paths, f"{tmp_path}/flat", "i_a", "i_a", "unknown"])
    main(["one-vs-all", *input_paths, f"{tmp_path}/nested", "i_a", "--nested"])
    assert_rows(spark.read.parquet(f"{tmp_path}/pairs"), expected_pairs)
    expected_scores = [
        (0, "i_a", 1.0),
        (1, "i_b", 0.25),
        (3, None, 0.0),
        (4, "i_c", 1.0),
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/flat"),
        [(0, "i_a", *row) for row in expected_scores],
    )
    nested_scores = [
        {"book_index": index, "sim": sim} for index, _, sim in expected_scores
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/nested"), [(0, "i_a", nested_scores)])


def test_regional_run_writes_each_stage_and_recommends_per_region(spark, tmp_path):
    # Book 1 is co-read with book 2 in region 1 and with book 3 in region 2. Reader 10 is in both regions.
    reads = [(reader, book, 1) for reader in range(1, 11) for book in (1, 2)]
    reads += [(reader, book, 2) for reader in range(10, 20) for book in (1, 3)] + [
        (20, 3, 2),
        (21, 1, 4),
    ]
    write_text_folder(
        tmp_path / "log" / f"ds={THIRD}",
        [make_log_line(dict(zip(("uid", "gid", "userarea"), read))) for read in reads],
    )
    before_midnight = datetime(2019, 3, 1, 23, 59, 59)
    midnight = datetime(2019, 3, 2)
    shelf_adds = [
        ("10", "1", before_midnight),
        ("21", "1", before_midnight),
        ("1", "1", before_midnight),
        ("1", "2", before_midnight),
        ("2", "1", midnight),
    ]
    changes = [
        (change_id, uid, "", gid, "add", ts, ts)
        for change_id, (uid, gid, ts) in enumerate(shelf_adds)
    ]
    frame(spark, changes, SCHEMAS["shelf_changes"]).write.parquet(f"{tmp_path}/changes")
    main(
        [
            "regional",
            *(f"{tmp_path}/{name}" for name in ("log", "changes", "runs")),
            "--run-date",
            str(THIRD),
            "--days",
            "1",
        ]
    )

    def read_output_table(name):
        assert (tmp_path / f"runs/{THIRD}/1-days/{name}/_SUCCESS").exists()
        return spark.read.parquet(f"{tmp_path}/runs/{THIRD}/1-days/{name}")

    reader_counts = read_output_table("region_book_readers").selectExpr(
        "userarea", "book", "size(readers)"
    )
    assert_rows(
        reader_counts, [(1, "i_1", 10), (1, "i_2", 10), (2, "i_1", 10), (2, "i_3", 11)]
    )
    assert read_output_table("region_similarity").count() == 8
    assert_rows(
        read_output_table("shelves"),
        [("10", "i_1"), ("21", "i_1"), ("1", "i_1"), ("1", "i_2")],
    )
    assert_rows(
        read_output_table("region_lists"),
        [("10", 1, "i_2", 1.0, 1), ("10", 1, "i_3", 10 / 11, 2)],
    )


def test_failed_stage_is_retried_and_restart_skips_completed_stages(
    spark, log_root, tmp_path
):
    class FlakyDailyRun(DailyRun):
        has_failed = False

        def score(self, similarity):
            if not self.has_failed:
                self.has_failed = True
                write_text_folder(Path(similarity), ["i_half\ti_written\t0.5"])
                raise OSError("made-up failure")
            return super().score(similarity)

    root = f"{tmp_path}/runs"
    with pytest.raises(UnfinishedRunError, match="lists"):
        FlakyDailyRun(spark, log_root, root, THIRD, 3).start()
    mtimes_after_failure = snapshot_mtimes(root)

    run = DailyRun(spark, log_root, root, THIRD, 3)
    assert list(run.start()) == ["lists"]
    assert mtimes_after_failure.items() < snapshot_mtimes(root).items()
    assert written(run.paths()["similarity"]) == SIMILARITY_LINES
    assert written(run.paths()["lists"]) == BOOK_LIST_LINES

    mtimes_after_restart = snapshot_mtimes(root)
    main(["daily", log_root, root, "--run-date", str(THIRD), "--days", "3"])
    assert snapshot_mtimes(root) == mtimes_after_restart


def test_rerunning_completed_run_is_idempotent(spark, untidy_dir, tmp_path):
    first_run_rows = as_rows(
        daily_recommendation_run(spark, untidy_dir, output=str(tmp_path))
    )
    mtimes_before = snapshot_mtimes(tmp_path)
    assert_rows(
        daily_recommendation_run(spark, untidy_dir, output=str(tmp_path)),
        first_run_rows,
    )
    assert snapshot_mtimes(tmp_path) == mtimes_before


def test_run_fails_in_first_stage_when_log_partitions_are_missing(
    spark, log_root, tmp_path
):
    run = DailyRun(spark, log_root, f"{tmp_path}/runs")
    with pytest.raises(
        UnfinishedRunError, match=f"prepare of {yesterday()}"
    ) as exc_info:
        run.start()
    assert isinstance(exc_info.value.__cause__, FileNotFoundError)
    assert not any(Path(path).exists() for path in run.paths().values())


def test_backfill_skips_completed_dates(spark, log_root, tmp_path):
    root = f"{tmp_path}/runs"
    main(["backfill", log_root, root, str(SECOND), str(SECOND), "--days", "2"])
    mtimes_before = snapshot_mtimes(root)
    main(["backfill", log_root, root, str(SECOND), str(THIRD), "--days", "2"])
    assert mtimes_before.items() < snapshot_mtimes(root).items()
    expected = [
        (SECOND, book1, book2, float(sim))
        for book1, book2, sim in map(str.split, SIMILARITY_LINES)
    ]
    actual = Backfill(spark, root, 2).tables(Days(FIRST, THIRD)).drop("n_shared")
    assert_rows(actual, [*expected, (THIRD, "i_2", "i_2", 1.0)])


def test_cli_runs_named_query(spark, untidy_dir, tmp_path):
    main(
        [
            "query",
            "resolve_reads",
            untidy_dir,
            "--run-date",
            "2019-06-01",
            "--save",
            f"{tmp_path}/reads",
        ]
    )
    assert Days.spanning(spark.read.parquet(f"{tmp_path}/reads")) == Days.ending(
        date(2019, 6, 1), 30
    )
