"""Test data builders. All ids, titles and malformed lines are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import date, datetime, time, timedelta, timezone
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coread.defaults import RUN_DATE
from coread.sources.events import POSITIONAL_FIELDS

_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_COLUMNS = {
    "read_log": {"ds": pa.date32(), "line": _TEXT},
    "book_lines": {"ds": pa.date32(), "line": _TEXT},
    "shelf_changes": {
        "change_id": pa.int64(),
        **dict.fromkeys(["uid", "appudid", "gid", "op"], _TEXT),
        **dict.fromkeys(["changed_at", "received_at"], _TIME),
    },
    "reader_map_lines": {"line": _TEXT},
    "book_map_lines": {"line": _TEXT},
    "book_reader_lines": {"line": _TEXT},
    "similarity_lines": {"line": _TEXT},
    "pair_requests": {"request_id": pa.int64(), "book1": _TEXT, "book2": _TEXT},
    "featured_books": {"slot": _TEXT, "book": _TEXT},
}

# Valid ids that resemble null markers, contain delimiters, or sort differently by code point and by UTF-16 code unit.
EDGE_CASE_IDS = [
    " 0",
    "null",
    "7\t7",
    "8\t",
    "a,b|0.5{]c",
    "\\N",
    "é",
    "e\u0301",
    "～",
    "\U0001f4d6",
    "\ufeff1",
]
EDGE_CASE_TIMESTAMPS = [
    "",
    "2019-02-30 10:00:00",
    "2019-07-20 24:00:00",
    "2019-07-20 10:00:60",
    "2019-7-20 10:00:00",
    "2019-07-20 10:00:00 ",
    "2019-07-20T10:00:00",
    "２019-07-20 10:00:00",
    "1969-12-31 23:59:59",
    "1970-01-01 00:00:00",
    "2999-12-31 23:59:59",
]
INVALID_SCORES = [
    "NaN",
    "0",
    "0.0",
    "-0.5",
    "1.5",
    ".5",
    "5.",
    " 0.5",
    "0.5d",
    "1e-400",
    "1e999",
]
EDGE_CASE_SCORES = [*INVALID_SCORES, "0.500", "9.0E-4", "1e+0"]


def frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def lines(spark: SparkSession, *texts: str) -> DataFrame:
    return frame(spark, zip(texts), "line string")


def make_log_line(
    payload: str | Mapping[str, object], server_time: str = "", **positional_fields: str
) -> str:
    if not isinstance(payload, str):
        payload = "\x02".join(f"{name}\x03{value}" for name, value in payload.items())
    return "\x01".join(
        [
            *(positional_fields.get(name, "") for name in POSITIONAL_FIELDS),
            payload,
            server_time,
        ]
    )


def make_read_line(reader: object, book_id: object, timestamp: str = "") -> str:
    return make_log_line(
        {"uid": reader, "gid": book_id}, server_time=timestamp, time=timestamp
    )


def days_ago(n_days: int) -> date:
    return RUN_DATE - timedelta(days=n_days)


def make_read_log_rows(
    readers_by_book: Mapping[int, Iterable[object]], age: int = 0, **fields: object
) -> list[tuple]:
    """Return one read log row per (reader, book id) pair, dated ``age`` days before the run date."""
    pairs = (
        (reader, book_id)
        for book_id, readers in readers_by_book.items()
        for reader in readers
    )
    return [
        (days_ago(age), make_log_line({"uid": reader, "gid": book_id, **fields}))
        for reader, book_id in pairs
    ]


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all raw tables as Parquet and return the folder path. Omitted tables are written empty."""
    for name, columns in _COLUMNS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return str(folder)


def make_skewed_reader_sets(
    seed: int, n_books: int = 60, n_readers: int = 150, n_crawlers: int = 4
) -> dict[str, set[str]]:
    """Return each book's readers, skewed by a bestseller, crawlers and a ring of coordinated accounts."""
    rng = random.Random(seed)
    books = [f"b{i:03d}" for i in range(n_books)]
    readers_by_book = defaultdict(set)
    for i in range(n_readers):
        for book in rng.choices(
            books, [1 / (rank + 1) for rank in range(n_books)], k=rng.randint(1, 5)
        ):
            readers_by_book[book].add(f"r{i}")
    for i in range(n_crawlers):
        for book in rng.sample(books, n_books * 9 // (10 + 2 * i)):
            readers_by_book[book].add(f"crawler{i}")
    for i in range(14):
        for book in rng.sample(books[-7:], 6):
            readers_by_book[book].add(f"ring{i}")
    return dict(readers_by_book)


def memberships(
    spark: SparkSession, readers_by_book: Mapping[str, set[str]]
) -> DataFrame:
    rows = [
        (reader, book)
        for book, readers in readers_by_book.items()
        for reader in sorted(readers)
    ]
    return frame(spark, rows, "reader string, book string")


def brute_force_similarities(
    readers_by_book: Mapping[str, set[str]], min_readers: int
) -> dict[tuple[str, str], float]:
    """Return nonzero Jaccard similarities between books with at least ``min_readers`` readers, keyed by sorted pair."""
    books = sorted(
        book for book, readers in readers_by_book.items() if len(readers) >= min_readers
    )
    return {
        (book1, book2): len(shared_readers)
        / len(readers_by_book[book1] | readers_by_book[book2])
        for book1, book2 in combinations(books, 2)
        if (shared_readers := readers_by_book[book1] & readers_by_book[book2])
    }


def make_dirty_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate small raw tables with many ties, duplicates, edge-case ids and malformed lines."""
    rng = random.Random(seed)
    book_ids = [*EDGE_CASE_IDS, *map(str, range(1, 111))]
    accounts = [*EDGE_CASE_IDS, *(f"u{i}" for i in range(70))]
    book_keys = [f"i_{book_id}" for book_id in book_ids]
    return {
        "read_log": _read_log(rng, accounts, book_ids),
        "book_lines": _make_book_lines(rng, book_keys),
        "shelf_changes": _shelf_changes(rng, accounts, book_ids),
        "reader_map_lines": _make_dictionary_lines(rng, accounts[:50]),
        "book_map_lines": _make_dictionary_lines(rng, book_keys[:30]),
        "book_reader_lines": _make_reader_list_lines(rng),
        "similarity_lines": _make_similarity_lines(rng, book_keys),
        "pair_requests": [
            (n, *rng.choices([None, "", "1", "I_1", *book_keys[:30]], k=2))
            for n in range(300)
        ],
        "featured_books": [
            ("top", key)
            for key in [
                None,
                "i_unknown",
                book_keys[0],
                book_keys[0],
                book_keys[2],
                *book_keys[12:22],
                book_keys[-1],
            ]
        ],
    }


def _random_timestamp(rng: random.Random, day: date) -> datetime:
    """Return a random timestamp on a coarse grid, so that ties and gaps of exactly 30 minutes or one day are common."""
    return datetime.combine(day, time(), timezone.utc) + timedelta(
        seconds=1800 * rng.randrange(9) + rng.randrange(2)
    )


def _read_log(
    rng: random.Random, accounts: list[str], book_ids: list[str]
) -> list[tuple]:
    popularity = [1 / (rank + 3) if rank < 40 else 0 for rank in range(len(book_ids))]
    events = [
        (rng.choice(accounts), *rng.choices(book_ids, popularity), rng.randint(-2, 95))
        for _ in range(1500)
    ]
    events += [
        (rng.choice(accounts[:3]), rng.choice(book_ids[:3]), rng.randint(0, 3))
        for _ in range(60)
    ]
    events += [("crawler", book_id, 5) for book_id in book_ids]
    events += [
        (f"ring{n}", book_id, 9)
        for n in range(14)
        for book_id in rng.sample(book_ids[50:62], 10)
    ]
    events += [
        (f"twin{n}", book_id, 3)
        for n in range(6)
        for book_id in rng.sample(book_ids[70:90], 16)
    ]
    rows = []
    for account, book_id, age in events:
        day = RUN_DATE - timedelta(days=age)
        payload = {
            "uid": rng.choices([account, "", "0", "-1"], [30, 1, 1, 1])[0],
            "appudid": rng.choices(
                [f"d{account}", f"d{rng.choice(accounts)}", "shared", "0"],
                [90, 2, 4, 4],
            )[0],
            rng.choices(["gid", "\tgid ", "GID"], [60, 2, 1])[0]: rng.choices(
                [book_id, "-1"], [80, 1]
            )[0],
            rng.choices(["appid", ""], [9, 1])[0]: rng.choice(["1", "2"]),
            "userarea": rng.choice(["1", "1", "1", "2", "2", "3", "01", ""]),
            "chapter": rng.choice(["1", "2", "3", ""]),
            "origin": ["related", "shelf", "Related"][len(rows) % 3],
        }
        event_time = f"{_random_timestamp(rng, day - timedelta(days=rng.choice([0] * 20 + [-1, 1, 2, 7, 8, 30, 31]))):%F %T}"
        timestamps = [
            rng.choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.05 else ts
            for ts in (event_time, f"{_random_timestamp(rng, day):%F %T}")
        ]
        line = make_log_line(
            payload,
            server_time=timestamps[1],
            time=timestamps[0],
            event_id=str(rng.randrange(2)),
        )
        line = rng.choices(
            [line, line + "\x01extra", line.rpartition("\x01")[0], ""], [96, 2, 1, 1]
        )[0]
        if age != 17:
            rows += [(day, line)] * rng.choices([1, 2], [9, 1])[0]
    return rows


def _make_book_lines(rng: random.Random, book_keys: list[str]) -> list[tuple]:
    tags = [" a", "A", "", *"abcdefghijk"]
    rows = []
    for key in rng.choices(["", *book_keys], k=220):
        attributes = {
            rng.choice(["name", "name", " name "]): rng.choice(
                ["", " ", "Far Sea", "farsea", "Été", key]
            ),
            "author": rng.choice(["", "anonymous", "Ann Oak", "ann oak", "Bo", "Cy"]),
            "category": rng.choice(["", "", "", " ", "city", "sea"]),
            "status": rng.choice(["serial", "serial", "offline", "Offline"]),
            "tags": ",".join(rng.choices(tags, k=rng.choice([0, 1, 2, 3, 4, 25]))),
        }
        line = "\t".join(
            [
                key,
                *(
                    part
                    for item in attributes.items()
                    if rng.random() < 0.9
                    for part in item
                ),
            ]
        )
        suffix = rng.choice(["", "", "", "\t", "\tdangling", "\tauthor\tLater", "\t\t"])
        rows.append((RUN_DATE - timedelta(days=rng.choice([0, 40, 90])), line + suffix))
    return [*rows, (RUN_DATE, ""), (RUN_DATE, "i_bare")]


def _shelf_changes(
    rng: random.Random, accounts: list[str], book_ids: list[str]
) -> list[tuple]:
    rows = []
    for change_id in range(500):
        changed_at = _random_timestamp(
            rng, RUN_DATE - timedelta(days=rng.randint(-1, 4))
        ) + timedelta(microseconds=rng.choice([0, 0, 1]))
        ids = (
            rng.choice([None, "0", *accounts[:12]]),
            rng.choice([None, "", "d1"]),
            rng.choice([None, *book_ids[:12]]),
        )
        op = rng.choices(["add", "remove", "ADD", None], [12, 6, 1, 1])[0]
        row = (
            change_id,
            *ids,
            op,
            rng.choices([changed_at, None], [19, 1])[0],
            changed_at + timedelta(days=rng.choice([0, 0, 12])),
        )
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def _make_dictionary_lines(rng: random.Random, ids: list[str]) -> list[tuple]:
    entries = [f"{key}\t{index}" for index, key in enumerate(ids) if rng.random() < 0.9]
    malformed = ["", "lonely", "bad\t-3", "long\t" + "9" * 19, "\t3", "zeros\t0012\t\t"]
    conflicting = [f"{ids[20]}\t70", f"{ids[21]}\t2"]
    return list(zip([*entries, *entries[:3], *malformed, *conflicting]))


def _make_reader_list_lines(rng: random.Random) -> list[tuple]:
    reader_ids = ["", "007", "x", *map(str, range(120))]
    suffixes = ["", "{]", "\tmore"]
    raw_lines = [
        f"{rng.randrange(34)}\t"
        + "{]".join(rng.choices(reader_ids, k=rng.randint(1, 14)))
        + rng.choice(suffixes)
        for _ in range(60)
    ]
    return list(
        zip(
            [
                *raw_lines,
                *raw_lines[:4],
                "",
                "5",
                "5\t\t",
                "x\t1{]2",
                "0099\t\tno members",
                "007\t1",
            ]
        )
    )


def _make_similarity_lines(rng: random.Random, book_keys: list[str]) -> list[tuple]:
    edges = [(key, key, rng.choice(["1.0", "1.0", "0.5"])) for key in book_keys[:40]]
    for _ in range(400):
        book1, book2 = rng.choice(["", *book_keys[:45]]), rng.choice(book_keys[:45])
        score = (
            rng.choice(EDGE_CASE_SCORES)
            if rng.random() < 0.1
            else rng.choices(["0.05", "0.1", "0.25"], [20, 1, 1])[0]
        )
        edges += [(book1, book2, score), (book2, book1, score)][
            : rng.choices([1, 2], [1, 9])[0]
        ]
    chain = [book_keys[0], *(f"i_far{i}" for i in range(6))]
    edges += [(book1, book2, "0.9") for book1, book2 in zip(chain, chain[1:])] + [
        ("i_x", "i_y", "0.3")
    ]
    raw_lines = [
        "\t".join(edge) + rng.choices(["", "\t", "\tmore"], [30, 1, 1])[0]
        for edge in edges
    ]
    return list(zip([*raw_lines, "", "i_1\ti_2"]))
