"""Helpers for comparing Spark results against DuckDB or plain Python references."""

from __future__ import annotations

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from coread.registry import with_shared_ctes
from coread.sources.tables import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def as_table(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with timezone-naive UTC timestamps and normalized nullability."""

    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us")
        return (
            pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type
        )

    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def as_rows(result: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in as_table(result).columns)))


def query_reference_rows(query: str, data_dir: str) -> list[tuple]:
    """Run a query in DuckDB with the library's shared CTEs and return its rows."""
    return as_rows(run_sql(with_shared_ctes(query), data_dir))


def assert_rows(
    result: DataFrame | pa.Table, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a relative tolerance."""

    def sort_key(row: tuple) -> tuple:
        return repr([value for value in row if not isinstance(value, float)]), [
            v for v in row if isinstance(v, float)
        ]

    def values_match(left: object, right: object) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=tolerance)
            if both_floats
            else left == right
        )

    actual = sorted(as_rows(result), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_same_table(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that the schemas (column names, types and order) and the rows match."""
    result = as_table(result)
    expected = as_table(expected)
    assert (
        result.schema == expected.schema
    ), f"got\n{result.schema}\nexpected\n{expected.schema}"
    assert_rows(result, as_rows(expected))


def get_output_row_counts(df: DataFrame, node_name: str) -> list[int]:
    """Return the output row count of each ``node_name`` node in the executed plan. ``df`` must have been collected."""
    row_counts = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == node_name:
            row_counts.append(node.metrics().apply("numOutputRows").value())
        children = node.children()
        stack += map(children.apply, range(children.size()))
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
    return row_counts
