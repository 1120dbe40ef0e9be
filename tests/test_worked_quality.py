"""Tests for data quality checks on small synthetic tables, some deliberately malformed, with hand-computed results."""

from datetime import timedelta

from coread.decoding.queries import event_field_maps
from coread.defaults import RUN_DATE
from coread.quality import queries
from coread.sources.events import POSITIONAL_FIELDS
from tests.comparison import as_rows, assert_rows
from tests.made_up import (
    days_ago,
    make_log_line,
    make_read_line,
    make_read_log_rows,
    write_tables,
)


def test_event_field_maps_and_key_statistics(spark, tmp_path):
    line = make_log_line(
        "gid\x031\x02 gid \x032\x03x\x02GID\x02os\x03\x02server_time\x03no",
        "noon",
        os="ios",
        cpid="\\N",
    )
    data_dir = write_tables(
        tmp_path,
        read_log=[
            (days_ago(2), line),
            (days_ago(1), line),
            (days_ago(0), make_log_line("")),
            (days_ago(0), "cut"),
        ],
    )
    empty_fields = dict.fromkeys([*POSITIONAL_FIELDS, "server_time"], "")
    field_maps = [
        empty_fields | {"gid": "2", "GID": "", "server_time": "noon", "cpid": "\\N"}
    ] * 2 + [empty_fields | {"": ""}]
    expected = [
        (days_ago(2 - i), sorted(fields), [fields[name] for name in sorted(fields)])
        for i, fields in enumerate(field_maps)
    ]
    assert_rows(event_field_maps(spark, data_dir), expected)
    key_stats = {
        name: stats
        for name, *stats in as_rows(queries.event_key_census(spark, data_dir))
    }
    assert len(key_stats) == 25 and key_stats["os"] == [
        3,
        0,
        0,
        days_ago(2),
        days_ago(0),
    ]
    assert key_stats["gid"] == [2, 2, 1, days_ago(2), days_ago(1)] and key_stats[
        ""
    ] == [1, 0, 0, days_ago(0), days_ago(0)]


def test_log_quality_reports_daily_counts_and_quarantines_invalid_lines(
    spark, tmp_path
):
    rejected = [
        ("", "short"),
        ("", "short"),
        (make_read_line("0", ""), "no_reader"),
        (make_read_line("r", "-1"), "no_book"),
    ]
    log_rows = [(days_ago(2), line) for line, _ in rejected] + [
        (days_ago(2), make_log_line({"appudid": "d", "gid": 1}))
    ]
    data_dir = write_tables(
        tmp_path, read_log=log_rows + [(days_ago(0), make_read_line("r", 1))] * 3
    )
    counts_df = queries.log_quality_by_day(
        spark, data_dir, output=f"{tmp_path}/quarantine"
    )
    assert_rows(
        counts_df,
        [
            (days_ago(2), 5, 2, 1, 1, 1, 1, 1),
            (days_ago(1), 0, 0, 0, 0, 0, 0, 0),
            (days_ago(0), 3, 0, 0, 0, 3, 0, 2),
        ],
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"),
        [(days_ago(2), *row) for row in rejected],
    )


def test_event_deduplication_ignores_only_date_and_server_time(spark, tmp_path):
    deliveries = [(3, "early", "7"), (1, "late", "7"), (1, "late", "8")]
    log_rows = [
        (
            days_ago(age),
            make_log_line(
                {"uid": "r", "gid": 1}, server_time, time="t", event_id=event_id
            ),
        )
        for age, server_time, event_id in deliveries
    ]
    events_df = queries.drop_resent_events(
        spark, write_tables(tmp_path, read_log=log_rows)
    )
    assert_rows(
        events_df,
        [
            ("r", "i_1", "", "7", "t", days_ago(3), days_ago(1), 2),
            ("r", "i_1", "", "8", "t", days_ago(1), days_ago(1), 1),
        ],
    )


def test_late_arrival_bucket_boundaries(spark, tmp_path):
    event_times = [
        f"{RUN_DATE - timedelta(days=lag)} 23:59:59"
        for lag in (-1, 0, 1, 2, 7, 8, 30, 30, 31)
    ] + ["2019-02-30 10:00:00"]
    data_dir = write_tables(
        tmp_path,
        read_log=[
            (RUN_DATE, make_read_line(event_time, 1, event_time))
            for event_time in event_times
        ],
    )
    counts_by_bucket = {
        "future": (1, 1),
        "same_day": (1, 1),
        "next_day": (1, 1),
        "week": (2, 2),
        "month": (3, 2),
        "older": (1, 1),
    }
    expected = [
        (RUN_DATE, bucket, *counts, counts[0] / 10)
        for bucket, counts in (counts_by_bucket | {"invalid": (1, 1)}).items()
    ]
    assert_rows(queries.late_arrival_profile(spark, data_dir), expected)


def test_stage_file_audit_counts_each_violation_type(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        book_map_lines=zip(["a\t0", "a\t0", "b\t0", "a\t4", "", "", "c\tx"]),
        reader_map_lines=zip(["r\t0", "s\t1\t"]),
        book_reader_lines=zip(
            ["0\t0{]1", "0\t0{]1", "4\t01{]2", "4\tx{]2{]", "9\t0", "7"]
        ),
    )
    violation_types = "bad_line", "shared_index", "shared_key", "gap"
    expected = [("book_map_lines", *row) for row in zip(violation_types, (3, 1, 1, 3))]
    expected += [("reader_map_lines", violation, 0) for violation in violation_types]
    reader_list_violations = {
        "bad_line": 1,
        "split_list": 1,
        "unknown_book": 1,
        "unknown_reader": 2,
    }
    assert_rows(
        queries.audit_stage_files(spark, data_dir),
        expected
        + [("book_reader_lines", *row) for row in reader_list_violations.items()],
    )


def test_similarity_file_audit_reports_each_invariant_violation(spark, tmp_path):
    triples = [
        "a a 1.0",
        "a a 1e0",
        "b b 0.5",
        "a b 0.2",
        "a b 0.3",
        "b a 0.2",
        "a c NaN",
        "no triple",
    ]
    data_dir = write_tables(
        tmp_path, similarity_lines=[(triple.replace(" ", "\t"),) for triple in triples]
    )
    violations = [
        "b b self_not_one",
        "a b many_scores",
        "a b asymmetric",
        "b a asymmetric",
        "a c bad_score",
        "a c no_mirror",
    ]
    assert_rows(
        queries.audit_similarity_file(spark, data_dir),
        map(str.split, [*violations, "c c no_self"]),
    )


def test_counts_book_pairs_generated_per_reader(spark, tmp_path):
    log_rows = make_read_log_rows(
        {1: range(1, 11), 2: range(9, 19), 3: [10, *range(20, 29)], 4: range(2, 11)}
    )
    pair_load_df = queries.reader_pair_load(
        spark, write_tables(tmp_path, read_log=log_rows)
    )
    assert_rows(pair_load_df, [(1, "10", 3, 3, 0.75, 0.75), (2, "9", 2, 1, 0.25, 1.0)])


def test_window_and_min_support_boundaries(spark, tmp_path):
    log_rows = (
        make_read_log_rows({1: range(1, 6)}, age=6)
        + make_read_log_rows({2: range(5, 15)}, age=7)
        + make_read_log_rows({1: range(6, 11)}, age=30)
    )
    counts_by_params = {
        (7, 5): (1, 5, 5, 0),
        (30, 5): (2, 14, 15, 1),
        (30, 10): (1, 10, 10, 0),
        (90, 5): (2, 14, 20, 1),
        (90, 10): (2, 14, 20, 1),
    }
    expected = [
        (days, min_readers, *counts_by_params.get((days, min_readers), (0, 0, 0, 0)))
        for days in (7, 30, 90)
        for min_readers in (5, 10, 20, 50)
    ]
    data_dir = write_tables(
        tmp_path, read_log=log_rows + make_read_log_rows({3: range(1, 60)}, age=90)
    )
    assert_rows(queries.support_window_sweep(spark, data_dir), expected)


def test_catalog_coverage_per_attribute(spark, tmp_path):
    catalog_rows = [
        (days_ago(9), "i_1\tgone\tx"),
        (days_ago(1), "i_1\tname\t \tTags\t"),
        (days_ago(1), "i_2\tname\t"),
    ]
    data_dir = write_tables(
        tmp_path,
        book_lines=catalog_rows,
        read_log=make_read_log_rows({1: "aa", 2: "ab", 3: "a"}),
    )
    assert_rows(
        queries.catalog_coverage(spark, data_dir),
        [("name", 2, 1, 0.25), ("Tags", 1, 0, 0.0)],
    )


def test_neighbour_drift_measures_overlap_between_windows(spark, tmp_path):
    shared_readers = range(1, 11)
    other_readers = range(11, 21)
    log_rows = make_read_log_rows(
        {1: shared_readers, 2: shared_readers, 3: shared_readers}, age=30
    ) + make_read_log_rows(
        {1: shared_readers, 2: shared_readers, 4: shared_readers, 5: other_readers},
        age=29,
    )
    assert_rows(
        queries.neighbour_drift(spark, write_tables(tmp_path, read_log=log_rows)),
        [
            ("i_1", 2, 2, 1, 1 / 3),
            ("i_2", 2, 2, 1, 1 / 3),
            ("i_3", 2, 0, 0, 0.0),
            ("i_4", 0, 2, 0, 0.0),
            ("i_5", 0, 0, 0, None),
        ],
    )
