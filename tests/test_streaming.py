"""Tests that streaming jobs match the batch result regardless of arrival order or failure point."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from coread.cli import main
from coread.registry import get_reference_sql
from coread.sources.tables import Tables
from coread.sources.text_files import stream_day_folders, write_day_folders
from coread.storage import tables as stored_tables
from coread.streaming import queries
from coread.streaming.chart import LiveChart
from coread.streaming.ingest import ReadIngest
from coread.streaming.model import BookSupport, IdDictionaries
from coread.streaming.read_next import ReadNext
from coread.streaming.sessions import ReadingSessions
from coread.streaming.similarity import LiveSimilarity
from tests.comparison import assert_rows, assert_same_table, run_sql
from tests.made_up import frame, make_read_line
from tests.stops import stop_at_every_commit, stop_before_every_commit

MONDAY = date(2019, 7, 1)
TUESDAY = date(2019, 7, 2)


def write_log_file(root, day, filename, *lines):
    (root / f"ds={day}").mkdir(parents=True, exist_ok=True)
    (root / f"ds={day}" / filename).write_text("".join(f"{line}\n" for line in lines))


@pytest.mark.parametrize(
    ("query", "job_class", "name", "n_commits"),
    [
        (queries.stream_live_chart, LiveChart, "chart", 1),
        (queries.stream_book_support, BookSupport, "support", 3),
    ],
)
def test_stateful_streams_match_batch_after_out_of_order_files_and_restarts(
    spark, untidy_dir, tmp_path, monkeypatch, query, job_class, name, n_commits
):
    monkeypatch.setattr(stored_tables, "FAN_IN", 2)
    log_df = Tables(spark, untidy_dir).log()
    command = ["stream", name, f"{tmp_path}/log", f"{tmp_path}/state"]
    is_early = F.pmod(F.xxhash64("*"), F.lit(2)) == 0
    write_day_folders(log_df.filter(is_early), f"{tmp_path}/log")
    main([*command, "--files-per-batch", "60"])
    write_day_folders(log_df.filter(~is_early), f"{tmp_path}/log")
    for _ in range(n_commits):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            stop_at_every_commit(patch)
            main(command)
    main(command)
    assert_same_table(
        job_class(spark, f"{tmp_path}/state").result(),
        run_sql(get_reference_sql(query), untidy_dir),
    )


def test_chart_with_max_lateness_drops_late_events(spark, tmp_path):
    command = [
        "stream",
        "chart",
        f"{tmp_path}/log",
        f"{tmp_path}/state",
        "--max-lateness",
        "2 days",
    ]
    batches = [
        {"early": "2019-07-01", "recent": "2019-07-20"},
        {"too late": "2019-07-01", "in time": "2019-07-20"},
    ]
    for batch_index, batch in enumerate(batches):
        lines = [
            make_read_line(reader, 1, f"{day} 08:00:00")
            for reader, day in batch.items()
        ]
        write_log_file(tmp_path / "log", MONDAY, f"part-{batch_index}", *lines)
        main(command)
    assert_rows(
        LiveChart(spark, f"{tmp_path}/state").result().select("n_readers"),
        [(1,)] * 4 + [(2,)] * 4,
    )


@pytest.mark.parametrize("stop", [stop_before_every_commit, stop_at_every_commit])
def test_failed_stream_resumes_without_reassigning_indexes(spark, tmp_path, stop):
    log_dir = tmp_path / "log"
    command = ["stream", "ids", f"{tmp_path}/log", f"{tmp_path}/state"]
    write_log_file(
        log_dir, MONDAY, "one", make_read_line("z", 9), make_read_line("y", 9)
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        stop(patch)
        main(command)
    write_log_file(
        log_dir, TUESDAY, "two", make_read_line("a", 1), make_read_line("z", 1)
    )
    main(command)
    readers = [
        ("reader", "y", MONDAY, 0),
        ("reader", "z", MONDAY, 1),
        ("reader", "a", TUESDAY, 2),
    ]
    books = [("book", "i_9", MONDAY, 0), ("book", "i_1", TUESDAY, 1)]
    assert_rows(IdDictionaries(spark, f"{tmp_path}/state").result(), readers + books)


def test_ingest_processes_each_file_once_and_quarantines_invalid_lines(spark, tmp_path):
    log_dir = tmp_path / "log"
    command = ["stream", "ingest", f"{tmp_path}/log", f"{tmp_path}/state"]
    write_log_file(
        log_dir,
        TUESDAY,
        "one",
        *[make_read_line("r", 1, "2019-07-02 08:00:00")] * 2,
        "a made-up cut line",
    )
    main(command)
    write_log_file(
        log_dir, MONDAY, "late", make_read_line("r", 2, "never"), make_read_line("r", 0)
    )
    main(command)
    main(command)
    job = ReadIngest(spark, f"{tmp_path}/state")
    event_time = datetime(2019, 7, 2, 8)
    expected = [(TUESDAY, "r", "i_1", "", "", event_time, event_time)] * 2 + [
        (MONDAY, "r", "i_2", "", "", None, None)
    ]
    assert_rows(job.result(), expected)
    assert_rows(
        job.quarantine(),
        [
            (TUESDAY, "a made-up cut line", "short"),
            (MONDAY, make_read_line("r", 0), "no_book"),
        ],
    )


def ingest_lines(job, base_dir, day, *lines):
    write_log_file(
        base_dir / "log", day, f"part-{len(list(base_dir.glob('log/*/*')))}", *lines
    )
    job.start(stream_day_folders(job.spark, f"{base_dir}/log")).awaitTermination()


def test_late_read_merges_two_sessions(spark, tmp_path):
    job = ReadingSessions(spark, f"{tmp_path}/state")
    for reads in [{"10:00:00": 1, "11:00:00": 2, "11:30:01": 2}, {"10:30:00": 3}]:
        ingest_lines(
            job,
            tmp_path,
            MONDAY,
            *(
                make_read_line("r", book, f"2019-07-01 {time}")
                for time, book in reads.items()
            ),
        )
    start = datetime(2019, 7, 1, 10)
    end = datetime(2019, 7, 1, 11)
    next_start = datetime(2019, 7, 1, 11, 30, 1)
    assert_rows(
        job.result(),
        [
            ("r", start, end, 3, ["i_1", "i_2", "i_3"]),
            ("r", next_start, next_start, 1, ["i_2"]),
        ],
    )


def test_recommendations_are_cleared_when_no_candidates_remain_even_for_sharded_reader(
    spark, tmp_path
):
    links_df = frame(
        spark, [("i_1", "i_2", 0.5)], "book1 string, book2 string, sim double"
    )
    job = ReadNext(spark, f"{tmp_path}/state", links_df)
    readers = ("r", "null")
    ingest_lines(
        job,
        tmp_path,
        MONDAY,
        *(make_read_line(reader, 1, "2019-07-01 10:00:00") for reader in readers),
    )
    assert_rows(job.result(), [(reader, 1, "i_1", "i_2", 0.5) for reader in readers])
    ingest_lines(
        job,
        tmp_path,
        MONDAY,
        *(make_read_line(reader, 2, "2019-07-01 09:00:00") for reader in readers),
    )
    assert job.result().isEmpty()


def test_inactive_readers_expire_when_any_line_advances_window(spark, tmp_path):
    job = LiveSimilarity(spark, f"{tmp_path}/state", n_days=2, min_readers=1)
    ingest_lines(
        job,
        tmp_path,
        MONDAY,
        make_read_line("a", 1),
        make_read_line("a", 2),
        make_read_line("b", 1),
        make_read_line("c", 1),
    )
    ingest_lines(job, tmp_path, TUESDAY, make_read_line("b", 1), make_read_line("b", 2))
    assert_rows(job.result(), [("i_1", "i_2", 2, 2 / 3)])
    ingest_lines(job, tmp_path, date(2019, 7, 3), "a made-up cut line")
    assert_rows(job.result(), [("i_1", "i_2", 1, 1.0)])
    ingest_lines(job, tmp_path, MONDAY, make_read_line("too late", 1))
    assert_rows(job.result(), [("i_1", "i_2", 1, 1.0)])


def test_day_expires_without_updating_per_reader_state(spark, tmp_path):
    job = LiveSimilarity(spark, f"{tmp_path}/state", n_days=2, min_readers=1)

    def ingest_and_count_state_updates(day, *lines):
        write_log_file(tmp_path / "log", day, "part", *lines)
        query = job.start(stream_day_folders(spark, f"{tmp_path}/log"))
        query.awaitTermination()
        return sum(
            operator.numRowsUpdated
            for progress in query.recentProgress
            for operator in progress.stateOperators
        )

    ingest_and_count_state_updates(
        MONDAY,
        *(
            make_read_line(f"r{reader}", book)
            for reader in range(50)
            for book in (1, 2)
        ),
    )
    ingest_and_count_state_updates(
        TUESDAY,
        *(
            make_read_line(f"r{reader}", book)
            for reader in range(50)
            for book in (2, 3)
        ),
    )
    assert ingest_and_count_state_updates(date(2019, 7, 3), "a made-up cut line") <= 2
    assert_rows(job.result(), [("i_2", "i_3", 50, 1.0)])


def test_session_books_join_does_not_broadcast_either_table(spark, tmp_path, capsys):
    job = ReadingSessions(spark, f"{tmp_path}/state")
    event_time = datetime(2019, 7, 1, 10)
    ingest_lines(job, tmp_path, MONDAY, make_read_line("r", 1, f"{event_time}"))
    assert_rows(job.result(), [("r", event_time, event_time, 1, ["i_1"])])
    sessions_df = job.result()
    sessions_df.collect()
    sessions_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
