"""Tests for parsing log lines, book lines and individual fields.

All lines are synthetic, and many are deliberately malformed.
"""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from coread.functions.sets import array_jaccard
from coread.functions.text import PADDING, as_index, as_score, as_time
from coread.sources.books import decode_attributes, project_attributes
from coread.sources.events import (
    POSITIONAL_FIELDS,
    explode_fields,
    classify_lines,
    decode_events,
    extract_field_maps,
)
from tests.comparison import as_rows, assert_rows
from tests.made_up import EDGE_CASE_TIMESTAMPS, frame, lines, make_log_line


def expected_fields(line):
    parts = line.split("\x01")
    if len(parts) < 23:
        return {}
    pairs = ([*pair.split("\x03"), ""] for pair in parts[21].split("\x02"))
    named_fields = {pair[0].strip(PADDING): pair[1] for pair in pairs}
    return (
        dict(zip(POSITIONAL_FIELDS, parts)) | named_fields | {"server_time": parts[22]}
    )


@pytest.fixture(scope="module")
def random_lines():
    rng = random.Random(7)
    tokens = (
        ["\x02"] * 6
        + ["\x03"] * 5
        + ["uid"] * 4
        + ["os", "server_time", "a.b", "axb", "x", "7"]
    )
    tokens += [" ", "\t", "\x00", "\u3000", "\u2028", "\x85", "UID"]
    log_lines = [
        make_log_line(
            "".join(rng.choices(tokens, k=rng.randrange(14))), "noon", os="linux"
        )
        for _ in range(4000)
    ]
    return [
        rng.choices([line, line + "\x01more", line[6:], ""], [20, 1, 1, 1])[0]
        for line in log_lines
    ]


def test_decodes_named_fields_from_random_lines(spark, random_lines):
    field_names = ["uid", "os", "server_time", "a.b", "", "x 7", "absent", "uid\x03x"]
    expected = [
        (
            line,
            bool(fields := expected_fields(line)),
            *(fields.get(name, "") for name in field_names),
        )
        for line in random_lines
    ]
    assert_rows(decode_events(lines(spark, *random_lines), field_names), expected)


def test_extracts_field_maps_without_per_key_array_search(spark, random_lines, capsys):
    field_maps = extract_field_maps(lines(spark, *random_lines, None))
    expected = [
        (line, sorted(fields.items()))
        for line in random_lines
        if (fields := expected_fields(line))
    ]
    actual = field_maps.select("line", F.map_entries("fields")).collect()
    assert sorted(
        (line, list(map(tuple, entries))) for line, entries in actual
    ) == sorted(expected)
    assert extract_field_maps(lines(spark, "a made-up cut line")).isEmpty()
    field_maps.explain()
    assert "array_position" not in capsys.readouterr().out


def test_explodes_all_fields_from_random_lines(spark, random_lines):
    expected = [
        item for line in random_lines[:1000] for item in expected_fields(line).items()
    ]
    assert_rows(explode_fields(lines(spark, *random_lines[:1000])), expected)


def test_requested_field_names_are_trimmed_and_keep_their_order(spark):
    events = decode_events(
        lines(spark, make_log_line({"uid": " 7", "gid": "3"})), ["\tgid ", "uid"]
    ).drop("line")
    assert events.columns == ["well_formed", "gid", "uid"]
    assert as_rows(events) == [(True, "3", " 7")]


def test_classifies_lines_as_valid_reads_or_rejects(spark):
    cases = {
        make_log_line({"uid": "u", "appudid": "d", "gid": "12"}): (
            "u",
            "i_12",
            False,
            None,
        ),
        make_log_line({"uid": "0", "appudid": "d", "gid": "12"}): (
            "d",
            "i_12",
            True,
            None,
        ),
        make_log_line({"uid": " 0", "gid": " 0"}): (" 0", "i_ 0", False, None),
        make_log_line({"uid": "-1", "appudid": "", "gid": "12"}): (
            None,
            "i_12",
            True,
            "no_reader",
        ),
        make_log_line({"uid": "u", "gid": "-1"}): ("u", None, False, "no_book"),
        make_log_line({"uid": "u", "gid": "12"})[1:]: (None, None, True, "short"),
    }
    assert_rows(
        classify_lines(lines(spark, *cases)),
        [(line, *expected) for line, expected in cases.items()],
    )


def test_decodes_attributes_with_custom_separator(spark):
    books = decode_attributes(
        lines(spark, "g; k ;v;;;k,w\\n;dangling", "", "bare"), separator="[;,]"
    )
    assert_rows(books, [("g", [("", ""), ("k", "w\\n")]), ("", []), ("bare", [])])


def test_projected_attribute_names_are_not_trimmed(spark):
    book_lines = lines(spark, "g\t name\t Far Sea\tauthor\tBo")
    assert as_rows(project_attributes(book_lines, ["author", " name", "name"])) == [
        ("g", "Bo", "", " Far Sea")
    ]
    assert project_attributes(book_lines, []).columns == []


@pytest.mark.parametrize(
    ("read", "accepted", "refused"),
    [
        (
            as_index,
            {"0": 0, "007": 7, "9" * 18: 10**18 - 1},
            ["", "-1", "+1", " 1", "1.0", "9" * 19, "١"],
        ),
        (
            as_score,
            {"1": 1.0, "0.25": 0.25, "9.0E-4": 0.0009},
            ["NaN", "0", "1.01", ".5", "0.5d", "1e-400", "1e999"],
        ),
        (
            as_time,
            {"2020-02-29 23:59:59": datetime(2020, 2, 29, 23, 59, 59)},
            EDGE_CASE_TIMESTAMPS[:-2],
        ),
    ],
)
def test_strict_parsers_accept_only_valid_values(spark, read, accepted, refused):
    parsed = lines(spark, *accepted, *refused).select("line", read(F.col("line")))
    assert dict(as_rows(parsed)) == accepted | dict.fromkeys(refused)


def test_array_jaccard(spark):
    array_pairs = frame(
        spark,
        [([1, 2, 3, 3], [2, 3, 4]), ([1], [2]), ([], [])],
        "a array<int>, b array<int>",
    )
    assert_rows(
        array_pairs.select(array_jaccard(F.col("a"), F.col("b"))),
        [(0.5,), (0.0,), (None,)],
    )
