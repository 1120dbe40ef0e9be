"""Check that every deterministic query matches its reference SQL."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from coread.registry import discover_queries, get_reference_sql
from tests.comparison import assert_same_table, run_sql

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, untidy_dir) -> Iterator[dict[tuple[str, str], Future]]:
    """Run all selected comparisons concurrently, since one small query leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    input_dirs = {"untidy": untidy_dir}
    if any(case["tables"] == "sample" for case in cases):
        input_dirs["sample"] = f"{request.getfixturevalue('sample_root')}/sf0.01"

    def assert_matches_reference(name: str, tables: str) -> None:
        query = QUERIES[name]
        input_dir = input_dirs[tables]
        expected = run_sql(get_reference_sql(query), input_dir)
        assert expected.num_rows, "the tables do not exercise this query"
        assert_same_table(query(spark, input_dir), expected)

    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(assert_matches_reference, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "untidy"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
