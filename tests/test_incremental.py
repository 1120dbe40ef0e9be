"""Tests that incremental loads are order-independent, idempotent and recoverable after a crash."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from coread.days import Days
from coread.defaults import RUN_DATE
from coread.incremental import queries
from coread.incremental.dictionaries import extend_dictionaries
from coread.incremental.feeds import Catalog, ReadingHistory, Shelves
from coread.incremental.publishing import PublishedSimilarity
from coread.incremental.sliding import SlidingSimilarity
from coread.registry import get_reference_sql
from coread.similarity.audiences import Audiences
from coread.similarity.pairs import compute_jaccard_pairs
from coread.sources.shelves import filter_valid_changes
from coread.sources.tables import Tables
from tests.comparison import as_rows, assert_rows, assert_same_table, run_sql
from tests.made_up import frame
from tests.stops import SimulatedCrash, stop_at_every_commit, stop_before_every_commit

PAIRS_SCHEMA = "book1 string, book2 string, sim double"


def test_catalog_upsert_handles_out_of_order_and_repeated_loads(
    spark, untidy_dir, tmp_path
):
    exports = Tables(spark, untidy_dir)["book_lines"]
    catalog = Catalog(spark, str(tmp_path))
    early, middle, late = Days.spanning(exports).split(3)
    for days in (late, early, middle, early):
        catalog.load(exports.filter(days.covers()))
    books = catalog.books("name", "author", "category", "status")
    assert_same_table(
        books, run_sql(get_reference_sql(queries.catalog_upsert), untidy_dir)
    )


def test_shelf_merge_handles_out_of_order_and_repeated_loads(
    spark, untidy_dir, tmp_path
):
    changes = Tables(spark, untidy_dir)["shelf_changes"]
    shelves = Shelves(spark, str(tmp_path))
    for parity in (1, 0, 1):
        shelves.load(changes.filter(F.col("change_id") % 2 == parity))
    assert_same_table(
        shelves.shelved(), run_sql(get_reference_sql(queries.shelf_merge), untidy_dir)
    )
    reasons = [reason for (reason,) in as_rows(shelves.rejected().select("reason"))]
    assert set(reasons) == {"no_reader", "no_book", "no_time", "unknown_op"}
    assert (
        len(reasons)
        == changes.distinct().count() - filter_valid_changes(changes).distinct().count()
    )


def test_history_upsert_handles_overlapping_loads_and_retry_after_crash(
    spark, untidy_dir, tmp_path, monkeypatch
):
    log = Tables(spark, untidy_dir).log()
    _, middle, _ = Days.spanning(log).split(3)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        stop_at_every_commit(patch)
        ReadingHistory(spark, str(tmp_path)).load(log, middle)
    history = ReadingHistory(spark, str(tmp_path))
    history.load(log, middle)
    history.load(log, Days.spanning(log))
    assert_same_table(
        history.pairs(),
        run_sql(get_reference_sql(queries.reading_history_upsert), untidy_dir),
    )


def test_extend_dictionaries_is_idempotent(spark, untidy_dir):
    extended = queries.extend_id_dictionaries(spark, untidy_dir)
    extended_twice = extend_dictionaries(
        extended, Tables(spark, untidy_dir).reads(Days.ending(RUN_DATE, 30))
    )
    assert_rows(extended_twice.drop("old_idx"), as_rows(extended.drop("old_idx")))


def test_sliding_similarity_matches_full_recompute_after_crashes(
    spark, untidy_dir, tmp_path, monkeypatch
):
    tables = Tables(spark, untidy_dir)
    sliding = SlidingSimilarity(spark, str(tmp_path))
    stop_at_every_commit(monkeypatch)
    for day in (RUN_DATE - timedelta(days=days_ago) for days_ago in (55, 12, 0)):
        for _ in ("pairs", "members"):
            with pytest.raises(SimulatedCrash):
                sliding.advance_to(day, tables.reads())
        sliding.advance_to(day, tables.reads())
        recomputed = compute_jaccard_pairs(Audiences.recent(tables, day))
        assert_rows(
            sliding.table(),
            as_rows(recomputed.select("book1", "book2", "n_shared", "sim")),
        )


def test_republishing_same_pairs_reports_no_changes(spark, tmp_path):
    published = PublishedSimilarity(spark, f"{tmp_path}/table")
    published.adopt(
        frame(spark, [("a", "b", 0.5), ("a", "c", 0.5), ("a", "d", 0.5)], PAIRS_SCHEMA)
    )
    new_pairs = [("a", "b", 0.5), ("a", "c", 0.25), ("a", "e", 0.5)]
    published.publish(frame(spark, new_pairs, PAIRS_SCHEMA))
    assert_rows(
        published.changes().select("book2", "change_kind"),
        zip("bcde", ["keep", "update", "delete", "insert"]),
    )
    published.publish(frame(spark, new_pairs, PAIRS_SCHEMA))
    assert_rows(published.changes().select("change_kind"), [("keep",)] * 3)
    assert_rows(published.pairs(), new_pairs)


def test_failed_publish_leaves_table_unchanged_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    published = PublishedSimilarity(spark, str(tmp_path))
    old_pairs = [("a", "b", 0.5)]
    new_pairs = [("a", "b", 0.25)]
    published.adopt(frame(spark, old_pairs, PAIRS_SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        stop_before_every_commit(patch)
        published.publish(frame(spark, new_pairs, PAIRS_SCHEMA))
    assert_rows(published.pairs(), old_pairs)
    published.publish(frame(spark, new_pairs, PAIRS_SCHEMA))
    assert_rows(published.changes(), [("a", "b", "update", 0.5, 0.25)])
