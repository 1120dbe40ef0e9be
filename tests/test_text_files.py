from datetime import date
from pathlib import Path

import pytest

from coread.days import Days
from coread.sources import stage_files, text_files
from coread.sources.text_files import (
    read_day_folders,
    read_lines,
    write_day_folders,
    write_lines,
)
from tests.comparison import as_rows, assert_rows
from tests.made_up import EDGE_CASE_IDS, frame, lines

MAY = [date(2019, 5, day) for day in range(1, 6)]


@pytest.fixture
def log_root(spark, tmp_path):
    log_df = frame(
        spark,
        [(MAY[0], "a"), (MAY[1], "b"), (MAY[1], ""), (MAY[3], "d")],
        "ds date, line string",
    )
    write_day_folders(log_df, str(tmp_path), Days(MAY[0], MAY[3]))
    return str(tmp_path)


def test_reads_only_requested_date_partitions(spark, log_root):
    log_df = read_day_folders(spark, log_root, Days(MAY[1], MAY[2]))
    assert_rows(log_df, [(MAY[1], "b"), (MAY[1], "")])
    assert all(f"ds={MAY[1]}" in path for path in log_df.inputFiles())


@pytest.mark.parametrize("days", [Days(MAY[2], MAY[2]), Days.ending(MAY[2], "x")])
def test_date_range_without_data_returns_empty_log(spark, log_root, days):
    log_df = read_day_folders(spark, log_root, days)
    assert log_df.dtypes == [("ds", "date"), ("line", "string")]
    assert log_df.isEmpty()


def test_small_shuffled_log_writes_one_file_per_date_partition(spark, tmp_path):
    log_df = frame(
        spark,
        [(day, str(number)) for day in MAY for number in range(40)],
        "ds date, line string",
    )
    write_day_folders(log_df.repartition(8), str(tmp_path))
    assert len(list(tmp_path.glob("ds=*/part-*"))) == len(MAY)


def test_large_date_partition_is_split_across_tasks(spark, tmp_path):
    log_df = spark.range(0, 600_000, numPartitions=1).selectExpr(
        "DATE '2019-05-01' AS ds", "string(id) AS line"
    )
    write_day_folders(log_df, str(tmp_path))
    line_counts = [
        len(file.read_text().splitlines()) for file in tmp_path.glob("ds=*/part-*")
    ]
    assert (
        sum(line_counts) == 600_000
        and max(line_counts) < 1.5 * text_files.LINES_PER_TASK
    )


def test_exported_log_is_compressed_and_round_trips(spark):
    rows = [
        (day, f"made-up line {number} " * 20) for day in MAY for number in range(200)
    ]
    days = Days(MAY[0], MAY[-1])
    with text_files.as_day_folders(
        frame(spark, rows, "ds date, line string"), days
    ) as root:
        assert_rows(read_day_folders(spark, root, days), rows)
        n_bytes = sum(
            file.stat().st_size
            for file in Path(root.removeprefix("file:")).glob("ds=*/part-*")
        )
    assert 0 < n_bytes < sum(len(line) for _, line in rows) / 3


def test_missing_date_partition_raises_unless_skipped(spark, log_root):
    with pytest.raises(FileNotFoundError, match="2019-05-05"):
        read_day_folders(spark, log_root, Days(MAY[3], MAY[4]))
    assert_rows(
        read_day_folders(spark, log_root, Days(MAY[3], MAY[4]), skip_missing=True),
        [(MAY[3], "d")],
    )


def test_dictionary_file_round_trips(spark, tmp_path):
    entries = [(key, index) for index, key in enumerate(EDGE_CASE_IDS)]
    write_lines(
        stage_files.format_dictionary(frame(spark, entries, "id string, idx long")),
        f"{tmp_path}/map",
    )
    lines_df = read_lines(spark, f"{tmp_path}/map")
    assert_rows(stage_files.parse_dictionary_lossless(lines_df), entries)
    assert_rows(
        stage_files.get_dictionary_entries(lines_df),
        [(index, key) for key, index in entries if "\t" not in key],
    )


def test_long_reader_list_serializes_to_one_line_and_round_trips(spark):
    members = [(0, reader) for reader in range(1000)] + [(1, 5), (1, 3)]
    lines_df = stage_files.format_reader_lists(
        frame(spark, members, "book_index long, reader_index long")
    )
    assert sorted(as_rows(lines_df)) == [
        ("0\t" + "{]".join(map(str, range(1000))),),
        ("1\t3{]5",),
    ]
    assert_rows(
        stage_files.list_members(lines_df),
        [(book, str(reader)) for book, reader in members],
    )


def test_formats_and_parses_similarity_lines(spark):
    pairs = [("a", "b", 0.25), ("a", "a", 1.0), ("b", "c", 0.0009), ("a", None, 0.5)]
    lines_df = stage_files.format_similarities(
        frame(spark, pairs, "book1 string, book2 string, sim double")
    )
    assert_rows(lines_df, zip(["a\tb\t0.25", "a\ta\t1.0", "b\tc\t9.0E-4", ""]))
    assert_rows(
        stage_files.similarity_links(lines_df), [("a", "b", 0.25), ("b", "c", 0.0009)]
    )


def test_only_trailing_empty_fields_are_dropped(spark):
    # Synthetic malformed lines.
    malformed_df = lines(spark, "a\tb\tc\t\t", "\t\tc", "a\tb\t", "a\tb\t\tc", "")
    assert_rows(
        stage_files.similarity_triples(malformed_df), [("a", "b", "c"), ("", "", "c")]
    )


def test_log_clustered_by_date_is_fully_written_without_shuffle(spark, tmp_path):
    log_df = spark.range(0, 4000, numPartitions=2).selectExpr(
        "DATE '2019-05-01' + int(id / 800) AS ds", "string(id) line"
    )
    write_day_folders(log_df, str(tmp_path))
    files = tmp_path.glob("ds=*/part-*")
    actual = [
        (int(line), file.parent.name, file.name[:10])
        for file in files
        for line in file.read_text().split()
    ]
    assert sorted(actual) == [
        (line, f"ds={MAY[line // 800]}", f"part-{line // 2000:05d}")
        for line in range(4000)
    ]
