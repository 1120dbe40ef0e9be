import random
from collections import Counter
from functools import partial
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from coread.operators import grouping
from coread.operators.dictionaries import (
    decode,
    encode,
    assign_new_indexes,
    assign_indexes,
    select_dictionary,
)
from coread.operators.gathering import collect_sorted_sets
from coread.operators.lookup import LookupTable
from coread.operators.pairing import co_occurrences, tiled_join
from coread.operators.ranking import rank_rows, top_k
from coread.operators.reshaping import deduplicate_within_batches
from tests.comparison import as_rows, assert_rows, get_output_row_counts
from tests.made_up import EDGE_CASE_IDS, frame


@pytest.fixture
def table_of(spark_at_scale):
    return partial(frame, spark_at_scale)


def make_skewed_rows(seed, n_rows):
    rng = random.Random(seed)
    return [
        (rng.choice(["hot", f"k{rng.randrange(20)}"]), item)
        for item in rng.sample(range(10 * n_rows), n_rows)
    ]


def test_ranks_are_consecutive_across_partitions(table_of):
    rows = make_skewed_rows(1, 500)
    key_counts = Counter()
    expected = []
    for key, item in sorted(rows, reverse=True):
        key_counts[key] += 1
        expected.append((key, item, key_counts[key]))
    df = table_of(rows, "key string, item long")
    assert_rows(rank_rows(df, ["key"], [F.desc("item")]), expected)
    assert_rows(
        top_k(df, ["key"], [F.desc("item")], 3),
        [row for row in expected if row[2] <= 3],
    )


@pytest.mark.parametrize(("tile_side", "max_hot_keys"), [(8, 100), (2, 3)])
def test_tiled_join_returns_each_match_once(
    table_of, monkeypatch, tile_side, max_hot_keys
):
    monkeypatch.setattr(grouping, "MAX_HOT_KEYS", max_hot_keys)
    left_rows = make_skewed_rows(2, 90)
    right_rows = make_skewed_rows(3, 40)
    input_dfs = table_of(left_rows, "key string, a long"), table_of(
        right_rows, "key string, b long"
    )
    joined_df = tiled_join(*input_dfs, ["key"], tile_side)
    assert_rows(
        joined_df,
        [
            (key, a, b)
            for (key, a), (right_key, b) in product(left_rows, right_rows)
            if key == right_key
        ],
    )


def test_tiled_join_drops_unmatched_hot_key(table_of):
    left_df = table_of(
        [("cold", 1), *(("hot", item) for item in range(30))], "key string, a long"
    )
    right_df = table_of([("cold", 2), (None, 3)], "key string, b long")
    assert_rows(tiled_join(left_df, right_df, ["key"], tile_side=4), [("cold", 1, 2)])


def test_transform_groups_splits_only_hot_keys_across_tasks(table_of):
    rows = make_skewed_rows(5, 400)
    df = table_of(rows, "key string, item long")

    def transform(groups_df):
        return groups_df.distinct().withColumn("task", F.spark_partition_id())

    actual = as_rows(
        grouping.transform_groups(df, df.select("key"), transform, max_members=50)
    )
    assert sorted(row[:2] for row in actual) == sorted(rows)
    tasks_per_key = Counter(key for key, _ in {(key, task) for key, _, task in actual})
    assert [key for key, n in tasks_per_key.items() if n > 1] == ["hot"]


@pytest.mark.parametrize("n_members", [2000, 8000])
def test_transform_groups_bounds_partition_size_as_input_grows(spark, n_members):
    df = spark.range(n_members).select((F.col("id") / 4).cast("long").alias("key"))
    result_df = grouping.transform_groups(
        df,
        df,
        lambda groups_df: groups_df.select(F.spark_partition_id()),
        max_members=200,
    )
    partition_sizes = Counter(as_rows(result_df)).values()
    assert sum(partition_sizes) == n_members and max(partition_sizes) < 400


def test_removes_duplicates_within_each_partition(spark):
    df = spark.range(0, 3000, numPartitions=2).select((F.col("id") % 3).alias("id"))
    assert_rows(deduplicate_within_batches(df), zip([0, 1, 2] * 2))


def test_hot_key_pairs_are_complete_and_distributed_across_tasks(table_of):
    rows = sorted(make_skewed_rows(4, 240))
    pairs_df = co_occurrences(
        table_of(rows, "key string, item long"), ["key"], "item", tile_side=10
    )
    actual = as_rows(pairs_df.withColumn("task", F.spark_partition_id()))
    expected = [
        (key, a, b)
        for (key, a), (other_key, b) in combinations(rows, 2)
        if key == other_key
    ]
    assert sorted(row[:3] for row in actual) == expected
    assert max(Counter(row[3] for row in actual).values()) < 0.4 * len(actual)


def test_hot_key_generates_only_upper_triangle_tiles(table_of):
    pairs_df = co_occurrences(
        table_of(product(["hot"], range(100)), "key string, item long"),
        ["key"],
        "item",
        tile_side=10,
    )
    assert len(as_rows(pairs_df)) == 4950
    assert sum(get_output_row_counts(pairs_df, "Generate")) == 100 * 11


def test_collect_sorted_sets_merges_partial_sets_and_enforces_row_size_limit(table_of):
    df = table_of(
        [("hot", item % 3000) for item in range(5000)] + [("cold", 1), (None, 2)],
        "key string, item long",
    )
    assert_rows(
        collect_sorted_sets(df, ["key"], "item"),
        [("hot", list(range(3000))), ("cold", [1]), (None, [2])],
    )
    with pytest.raises(Exception, match="the list of hot does not fit"):
        collect_sorted_sets(df, ["key"], "item", max_row_bytes=10_000).collect()


@pytest.mark.parametrize(
    ("max_broadcast_bytes", "rows_per_salt"), [(10**6, 10), (0, 10), (0, 10**6)]
)
def test_lookup_is_consistent_across_broadcast_salted_and_shuffle_joins(
    table_of, max_broadcast_bytes, rows_per_salt
):
    rows = [*make_skewed_rows(6, 400), (None, 0)]
    entries = {"hot": 1, "k3": 2, "unused": 3}
    lookup = LookupTable(
        table_of(entries.items(), "key string, value long"),
        max_broadcast_bytes,
        rows_per_salt,
    )
    input_df = (
        table_of(rows, "name string, key long")
        .withColumn("VALUE", F.lit("replaced"))
        .repartition(16)
    )
    actual = as_rows(
        lookup.attach(input_df, F.col("name")).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert Counter(row[:3] for row in actual) == Counter(
        (name, item, entries.get(name)) for name, item in rows
    )
    assert (len({row[3] for row in actual if row[0] == "hot"}) > 1) == (
        rows_per_salt == 10
    )


def test_dictionary_encoding_round_trip(table_of):
    ids_df = table_of(
        product(["book", "reader"], EDGE_CASE_IDS), "kind string, id string"
    )
    dictionary = select_dictionary(assign_indexes(ids_df), "book")
    encoded_df = encode(
        table_of(zip([*EDGE_CASE_IDS, "unknown"]), "book string"),
        dictionary,
        "book",
        "number",
    )
    decoded_df = decode(encoded_df, dictionary, "number", "again").select(
        "book", "number", "again"
    )
    assert_rows(
        decoded_df,
        [
            *((key, idx, key) for idx, key in enumerate(sorted(EDGE_CASE_IDS))),
            ("unknown", None, None),
        ],
    )


def test_new_indexes_continue_from_max_index_per_kind(table_of):
    ids_df = table_of(product(["book", "reader"], "xy"), "kind string, id string")
    indexed_df = assign_new_indexes(
        ids_df, table_of([("book", 2), ("book", 7)], "kind string, idx long")
    )
    assert_rows(
        indexed_df,
        [("book", "x", 8), ("book", "y", 9), ("reader", "x", 0), ("reader", "y", 1)],
    )


@pytest.mark.parametrize("pairing", ["within", "between"])
def test_matches_per_task_are_limited_to_about_one_million(spark, pairing):
    df = spark.range(120_000).selectExpr("id % 1200 AS key", "id AS item")
    if pairing == "within":
        matches_df = co_occurrences(df, ["key"], "item")
    else:
        matches_df = tiled_join(df, df.toDF("key", "other"), ["key"])
    rows_per_task = [
        row["count"]
        for row in matches_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(rows_per_task) == 1200 * (4950 if pairing == "within" else 10_000)
        and max(rows_per_task) < 1_400_000
    )
