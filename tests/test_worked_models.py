"""Tests for similarity metrics, recommendations and graph queries on small synthetic tables with hand-computed results."""

import math
from datetime import datetime, timezone

from coread.defaults import RUN_DATE
from coread.graph import queries as graph
from coread.incremental.queries import extend_id_dictionaries
from coread.recommend import queries as recommend
from coread.similarity import queries as similarity
from tests.comparison import as_rows, assert_rows
from tests.made_up import make_log_line, make_read_log_rows, write_tables
from tests.run_files import written

# Books 1 and 2 have 10 and 16 readers, with 6 in common. Book 3 is below the minimum support.
THREE_BOOKS = {1: range(1, 11), 2: range(5, 21), 3: [5, 21, 22, 23, 24]}


def links(*triples):
    return [(triple.replace(" ", "\t"),) for triple in triples]


def make_export_rows(*lines):
    return [(RUN_DATE, line.replace(",", "\t")) for line in lines]


def test_similarity_metrics_for_single_pair(spark, tmp_path):
    second_chapter_rows = make_read_log_rows(
        {1: [1, 5, 6], 2: [6]}, age=14, chapter="2"
    )
    data_dir = write_tables(
        tmp_path,
        read_log=make_read_log_rows(THREE_BOOKS, age=14)
        + second_chapter_rows
        + make_read_log_rows({1: [5]}),
    )
    pair = "i_1", "i_2"
    assert_rows(
        similarity.association_measures(spark, data_dir),
        [(*pair, 6, 0.3, 6 / 160**0.5, 0.6, 0.6, 0.375, 0.9)],
    )
    assert_rows(
        similarity.depth_weighted_similarity(spark, data_dir), [(*pair, 7 / 23)]
    )
    damped_score = (5 / math.log(3) + 1 / math.log(4)) / 160**0.5
    assert_rows(
        similarity.activity_damped_similarity(spark, data_dir),
        [(*pair, 6, damped_score)],
    )
    assert_rows(
        similarity.time_decayed_similarity(spark, data_dir),
        [(*pair, (5 / 4 + 1 / 2) / (3.25 * 4) ** 0.5)],
    )


def test_crawler_filter_excludes_only_readers_with_over_100_books(spark, tmp_path):
    log_rows = make_read_log_rows(
        {book: ["avid", "crawler"] for book in range(1, 101)} | {101: ["crawler"]}
    )
    log_rows += make_read_log_rows({1: range(1, 10), 2: range(9, 18), 3: range(1, 9)})
    pairs_df = similarity.similarity_without_crawlers(
        spark, write_tables(tmp_path, read_log=log_rows), output=f"{tmp_path}/out"
    )
    assert_rows(pairs_df, [("i_1", "i_2", 2, 2 / 18)])
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), [("crawler", 101)])


def test_merges_readers_across_editions(spark, tmp_path):
    catalog_rows = make_export_rows(
        "i_3,name,Far Sea,author,Bo",
        "i_4,name,farsea,author,B O",
        "i_1,name,É,author,Bo",
        "i_2,name,é,author,Bo",
    )
    log_rows = make_read_log_rows(
        {
            3: range(1, 7),
            4: range(5, 11),
            9: range(6, 16),
            1: range(1, 7),
            2: range(5, 11),
        }
    )
    data_dir = write_tables(tmp_path, read_log=log_rows, book_lines=catalog_rows)
    assert_rows(
        similarity.edition_merged_similarity(spark, data_dir, output=f"{tmp_path}/out"),
        [("i_3", "i_9", 1 / 3)],
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        [("i_1", "i_1"), ("i_2", "i_2"), ("i_3", "i_3"), ("i_4", "i_3")],
    )


def test_display_lists_exclude_offline_and_unknown_books_and_cap_at_two_per_author(
    spark, tmp_path
):
    catalog_rows = make_export_rows(
        "a,author,Bo,status,offline",
        *(f"{key},author,Bo,name,N" for key in "bcd"),
        "e",
        "f",
        "g,status,Offline",
    )
    data_dir = write_tables(
        tmp_path,
        book_lines=catalog_rows,
        similarity_lines=links("d x 0.9", *(f"x {key} 0.5" for key in "abcefgh")),
    )
    expected = [
        ("d", 0.9, "N", "Bo"),
        ("b", 0.5, "N", "Bo"),
        *((key, 0.5, "", "") for key in "efg"),
    ]
    assert_rows(
        recommend.display_lists(spark, data_dir),
        [("x", pos, *row) for pos, row in enumerate(expected, start=1)],
    )


def test_list_exposure_and_dated_shelf_recommendation_output(spark, tmp_path):
    added_at = datetime(2019, 7, 1, tzinfo=timezone.utc)
    log_rows = make_read_log_rows(THREE_BOOKS | {4: range(20, 30), 5: range(40, 50)})
    data_dir = write_tables(
        tmp_path,
        read_log=log_rows,
        shelf_changes=[
            (book, "r", "", str(book), "add", added_at, added_at) for book in (1, 4)
        ],
    )
    expected_exposure = [
        ("i_1", 10, 1, 1, 10),
        ("i_2", 16, 2, 1, 13),
        ("i_4", 10, 1, 2, 15),
        ("i_5", 10, 0, None, 0),
    ]
    assert_rows(recommend.list_exposure(spark, data_dir), expected_exposure)
    recommend.shelf_recommendations(spark, data_dir, output=f"{tmp_path}/out")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/2019-07-29"),
        [("r", 1, "i_2", 0.3 + 1 / 25, 2)],
    )


def test_region_top_books_compares_with_previous_week(spark, tmp_path):
    log_rows = make_read_log_rows(
        {1: "a", 2: "abb", 3: "c"}, age=6, userarea=1
    ) + make_read_log_rows({1: "ab", 4: "abc"}, age=7, userarea=1)
    log_rows += make_read_log_rows(
        {2: "abcd"}, age=14, userarea=1
    ) + make_read_log_rows({5: "a"}, userarea="01")
    top_books_df = recommend.region_top_books(
        spark, write_tables(tmp_path, read_log=log_rows)
    )
    assert_rows(
        top_books_df,
        [
            ("1", 1, "i_2", 2, None, 0),
            ("1", 2, "i_1", 1, 2, 2),
            ("1", 3, "i_3", 1, None, 0),
        ],
    )


def test_audience_rollup_sums_reads_and_counts_distinct_readers(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, read_log=make_read_log_rows({1: "aab", 2: "a"}, userarea=1)
    )
    counts_by_book = {"i_1": (3, 2), "i_2": (1, 1), None: (4, 2)}
    expected = [
        (book, area, app, *counts)
        for book, counts in counts_by_book.items()
        for area in ("1", None)
        for app in ("", None)
    ]
    assert_rows(recommend.audience_rollup(spark, data_dir), expected)


def test_recommendations_are_evaluated_on_holdout_week(spark, tmp_path):
    # In the holdout week, reader 1 starts books 2 and 3, reader 21 starts book 1, reader 5 only rereads, and reader 99 is new.
    log_rows = make_read_log_rows(THREE_BOOKS, age=14) + make_read_log_rows(
        {2: [1, 5, 99], 3: [1], 1: [21]}, age=6
    )
    data_dir = write_tables(tmp_path, read_log=log_rows)
    rank_2_discount = 1 / math.log2(3)
    assert_rows(
        recommend.holdout_evaluation(spark, data_dir),
        [
            ("neighbours", 2, 0.5, 0.05, 0.25, 0.5 / (1 + rank_2_discount)),
            ("popular", 2, 1.0, 0.15, 1.0, (1 + rank_2_discount) / 2),
        ],
    )
    hits_by_window = {7: 0, 30: 1, 60: 1}
    expected = [
        (days, k, 3, hits, hits / 3, (days, k) == (30, 5))
        for days, hits in hits_by_window.items()
        for k in (5, 20)
    ]
    assert_rows(recommend.tune_window_and_neighbours(spark, data_dir), expected)


def test_book_start_is_attributed_to_latest_strictly_earlier_read(spark, tmp_path):
    reads = [
        (1, 1, "related", ""),
        (3, 2, "shelf", ""),
        (2, 2, "shelf", ""),
        (4, 3, "search", "1"),
        (4, 3, "related", "2"),
    ]
    reads += [(5, 3, "related", "1"), (2, 4, "related", ""), (4, 99, "related", "3")]
    log_rows = [
        (
            RUN_DATE,
            make_log_line(
                {"uid": "r", "gid": book, "origin": origin, "chapter": chapter},
                time=f"2019-07-01 {hour:02d}:00:00",
            ),
        )
        for book, hour, origin, chapter in reads
    ]
    data_dir = write_tables(
        tmp_path,
        read_log=log_rows,
        similarity_lines=links("i_4 i_2 0.5", "i_2 i_3 0.5", "i_2 i_9 0.7"),
    )
    first_start = datetime(2019, 7, 1, 1)
    later_start = datetime(2019, 7, 1, 3)
    expected = [
        ("r", "i_1", first_start, None, None, 0),
        ("r", "i_4", later_start, "i_2", 3, 2),
        ("r", "i_5", later_start, "i_2", None, 1),
    ]
    assert_rows(recommend.recommendation_attribution(spark, data_dir), expected)


def test_recommendation_reach_traverses_only_top_10_neighbours(spark, tmp_path):
    lines = links(
        *(f"s n{number:02d} 0.5" for number in range(11)), "t n00 0.1", "n00 far 0.1"
    )
    data_dir = write_tables(
        tmp_path,
        similarity_lines=lines,
        featured_books=[("top", "t"), ("top", "s"), ("top", "unlinked")],
    )
    one_hop_rows = [(f"n{number:02d}", 1, "s") for number in range(10)]
    assert_rows(
        graph.recommendation_reach(spark, data_dir),
        [
            ("s", 0, "s"),
            ("t", 0, "t"),
            *one_hop_rows,
            ("n10", None, None),
            ("far", 2, "s"),
        ],
    )


def test_categories_propagate_only_over_edges_meeting_similarity_threshold(
    spark, tmp_path
):
    lines = links("a x 0.3", "b x 0.1", "c x 0.2", "x y 0.1", "y z 0.0999")
    data_dir = write_tables(
        tmp_path,
        similarity_lines=lines,
        book_lines=make_export_rows(
            "a,category,city", "b,category,sea", "c,category,sea"
        ),
    )
    seed_rows = [("a", "city", 0), ("b", "sea", 0), ("c", "sea", 0)]
    assert_rows(
        graph.category_propagation(spark, data_dir),
        [*seed_rows, ("x", "city", 1), ("y", "city", 2), ("z", None, None)],
    )


def test_identity_stitching_links_device_with_10_users_but_not_11(spark, tmp_path):
    log_rows = make_read_log_rows(
        {0: range(1, 11)}, appudid="ten"
    ) + make_read_log_rows({0: range(10, 21)}, appudid="eleven")
    identities = {
        node: rest
        for node, *rest in as_rows(
            graph.identity_stitching(spark, write_tables(tmp_path, read_log=log_rows))
        )
    }
    stitched = dict.fromkeys(
        ["d:ten", *(f"u:{user_id}" for user_id in range(1, 11))], ["d:ten", 11]
    )
    assert identities == stitched | {
        node: [node, 1]
        for node in ["d:eleven", *(f"u:{user_id}" for user_id in range(11, 21))]
    }


def test_dense_core_iteratively_prunes_low_degree_readers_and_books(spark, tmp_path):
    core_readers = list(range(1, 11))
    log_rows = make_read_log_rows(
        {
            1: [*core_readers, "second"],
            2: [*core_readers, "second"],
            3: core_readers,
            4: [*core_readers[:8], "first", "second"],
        }
    )
    core_df = graph.dense_reading_core(spark, write_tables(tmp_path, read_log=log_rows))
    assert_rows(
        core_df,
        [
            (str(reader), f"i_{book}", 10, 3)
            for reader in core_readers
            for book in (1, 2, 3)
        ],
    )


def test_extended_dictionaries_are_written_in_job_input_format(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        read_log=make_read_log_rows({1: "a", 2: "a"}),
        book_map_lines=links("i_2 4", "i_7 1"),
    )
    extend_id_dictionaries(spark, data_dir, output=f"{tmp_path}/out")
    assert written(tmp_path / "out/book_map") == ["i_1\t5", "i_2\t4", "i_7\t1"]
    assert written(tmp_path / "out/reader_map") == ["a\t0"]
