"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from coread.days import Days
from coread.defaults import RUN_DATE
from coread.recommend.readers import (
    generate_neighbour_candidates,
    recommend_popular_books,
)
from coread.session import apply_runtime_defaults
from coread.similarity.audiences import Audiences
from coread.similarity.neighbours import find_nearest_neighbours
from coread.similarity.pairs import compute_jaccard_pairs, compute_upper_triangle
from coread.sources.tables import Tables
from coread.storage.scratch import materialize


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def audiences(spark, untidy_dir):
    return Audiences.recent(Tables(spark, untidy_dir), RUN_DATE)


def test_date_filter_is_pushed_down_and_each_field_is_parsed_once(
    spark, untidy_dir, plan_of
):
    plan = plan_of(
        Tables(spark, untidy_dir).reads(Days.ending(RUN_DATE, 30)), "formatted"
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ds,2019-06-30\), LessThanOrEqual\(ds,2019-07-29\)",
        plan,
    )
    assert plan.count("regexp_extract(") == 3
    assert plan.count("split(") == 1 and "Python" not in plan


def test_date_filter_applied_after_parsing_is_pushed_down(spark, untidy_dir, plan_of):
    plan = plan_of(
        Tables(spark, untidy_dir).reads().filter(Days.ending(RUN_DATE, 1).covers()),
        "formatted",
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(ds,2019-07-29\)", plan)


def test_pairs_are_partially_aggregated_before_single_shuffle(audiences, plan_of):
    post_join_plan = plan_of(compute_jaccard_pairs(audiences)).partition("Join")[0]
    assert post_join_plan.count("Exchange") == 1 and "partial_count" in post_join_plan


def test_neighbour_limit_is_applied_before_shuffle(audiences, plan_of):
    assert re.search(
        r"WindowGroupLimit .*, 20, Partial", plan_of(find_nearest_neighbours(audiences))
    )


def test_dense_matrix_avoids_cross_join(audiences, plan_of):
    assert not re.search(
        "CartesianProduct|NestedLoop", plan_of(compute_upper_triangle(audiences))
    )


@pytest.mark.parametrize("job", ["supported", "offers"])
def test_aqe_applies_skew_join_for_hot_book(spark_at_scale, plan_of, job):
    session = apply_runtime_defaults(spark_at_scale.newSession())
    for key, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }.items():
        session.conf.set(key, value)
    reads_df = session.range(0, 12_000, numPartitions=8).selectExpr(
        "id AS reader", "if(id % 3 = 0, -1, id % 500) AS book"
    )
    skewed = Audiences.of(reads_df)
    neighbours_df = materialize(
        skewed.books.selectExpr("book", "book + 1 AS neighbour", "0.5D AS sim")
    )
    result_df = (
        skewed.supported()
        if job == "supported"
        else generate_neighbour_candidates(skewed.memberships, neighbours_df)
    )
    result_df.toArrow()
    assert "skew=true" in plan_of(result_df)


def test_candidates_are_repartitioned_by_reader_before_aggregation(audiences, plan_of):
    neighbours_df = audiences.books.selectExpr(
        "book", "book AS neighbour", "0.5D AS sim"
    )
    plan = plan_of(generate_neighbour_candidates(audiences.memberships, neighbours_df))
    assert "Aggregate" in plan and "Aggregate" not in plan.partition("Exchange")[2]


def test_popular_recommendations_avoid_skewed_shuffle_on_rank(audiences, plan_of):
    assert "hashpartitioning(rank" not in plan_of(
        recommend_popular_books(audiences.memberships, audiences.books)
    )


def test_dense_matrix_cells_use_whole_stage_codegen(audiences, plan_of):
    cells_df = compute_upper_triangle(audiences)
    cells_df.toArrow()
    generate_node = next(
        line for line in plan_of(cells_df).splitlines() if "Generate" in line
    )
    assert re.search(r"\*\(\d+\) Generate", generate_node)
