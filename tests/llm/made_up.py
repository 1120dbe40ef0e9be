"""Test data and helpers for the corpus tests. All texts, addresses and numbers here are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import cache
from itertools import accumulate
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.made_up import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th ing er ed wh ly ea ou sh ble".split(),
    "de": "sch ung ei keit ä ü pf tz ver ge".split(),
    "fr": "eau é è oi que ment ç aux ier ê".split(),
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: object, n_words: int = 80, lang: str = "en") -> str:
    """Generate text in a synthetic language with Zipf-distributed words, one sentence per line."""
    words, cum_weights = _vocabulary(lang)
    sampled = Random(str(seed)).choices(words, cum_weights=cum_weights, k=n_words)
    return "\n".join(
        " ".join(sampled[start : start + 20]).capitalize() + "."
        for start in range(0, n_words, 20)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return frame(
        spark,
        [
            (doc_id, text, "en", "web", len(text or ""))
            for doc_id, text in enumerate(texts)
        ],
        DOCUMENTS_SCHEMA,
    )


def make_edge_case_documents() -> list[tuple]:
    """Build documents covering nulls in every column, empty and very long texts, duplicate rows and a duplicate ID."""
    rows = [(doc_id, prose(doc_id), "en", f"s{doc_id % 3}") for doc_id in range(24)]
    rows += [
        rows[0],
        rows[0],
        (1, prose("reused id"), "en", "s1"),
        (30, rows[2][1], "en", "s0"),
    ]
    rows += [
        (None, prose("no id"), "en", "s0"),
        (31, None, "en", "s0"),
        (32, "", "en", "s1"),
        (33, " \n\t", "en", "s2"),
    ]
    rows += [
        (34, prose("no language"), None, "s0"),
        (35, prose("no source"), "en", None),
        (None, None, None, None),
    ]
    rows += [
        (36, prose("long", 150_000), "en", "s1"),
        (37, "x" * 300_000, "en", "s2"),
        (38, "\0 📖 é", "en", "s2"),
    ]
    return [(*row, len(row[1]) if row[1] else None) for row in rows]


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with the operators' output and temporary columns, with mismatched case and type."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*map(str.upper, names), *EXTRA_COLUMNS)}
    )


EXTRA_COLUMNS = (
    "key",
    "count",
    "node",
    "shard",
    "_key0",
    "_entry0",
    "_fields0",
    "_row0",
    "_evidence0",
    "a.b",
)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, asserting that column names are unique and any ``EXTRA_COLUMNS`` are unchanged."""
    records = df.toArrow().to_pylist()
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    assert all(
        row[name] == "mine" for row in records for name in EXTRA_COLUMNS if name in row
    )
    return records


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in collect_records(df)}


def read_sample_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@cache
def _vocabulary(lang: str) -> tuple[list[str], list[float]]:
    rng = Random(lang)
    words = list(
        dict.fromkeys(
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
            for _ in range(900)
        )
    )
    return words, list(accumulate(1 / rank for rank in range(3, len(words) + 3)))
