"""Narrow transformations that reshape DataFrames without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Predicate pushdown through a projection inlines the projected expression at every reference in
    the filter. Filters on a generator's output cannot be pushed down, so these are evaluated once.
    """
    computed = df.withColumns(columns)
    passthrough_cols = [name for name in df.columns if name not in columns]
    return computed.select(
        *passthrough_cols, F.stack(F.lit(1), *columns).alias(*columns)
    )


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate an expensive struct once and add its fields as columns, replacing any with the same name."""
    temp_col = make_unique_column_name(df, "fields")
    return flatten_struct(
        df.select("*", F.stack(F.lit(1), struct_expr).alias(temp_col)), temp_col
    )


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields, overwriting any columns with the same names."""
    field_names = df.schema[struct_col].dataType.names
    return df.withColumns({name: F.col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )


def make_unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{base_name}{suffix}") not in existing_names
    )


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming ``dropDuplicates`` shuffles every row, which would send all duplicates of a hot row to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def add_column_suffix(
    df: DataFrame, suffix: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Append ``suffix`` to every column name not in ``exclude``, marking ``df`` as one side of a pair."""
    return df.toDF(*(name if name in exclude else name + suffix for name in df.columns))


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions, swapping every ``<name>1`` and ``<name>2`` column for the reverse."""
    base_names = [
        name[:-1]
        for name in pairs.columns
        if name.endswith("1") and f"{name[:-1]}2" in pairs.columns
    ]
    forward = [base_name + side for base_name in base_names for side in "12"]
    reverse = [base_name + side for base_name in base_names for side in "21"]
    shared_cols = [name for name in pairs.columns if name not in forward]
    return pairs.select(
        *shared_cols, F.stack(F.lit(2), *forward, *reverse).alias(*forward)
    ).select(*pairs.columns)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
