"""Keyed state in Spark's state store, for jobs where late-arriving rows retract earlier results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

StateUpdateFunc = Callable[[tuple, Iterator[tuple], GroupState], Iterable[tuple]]


def batch_marker() -> Column:
    """Return a value that is constant within a micro-batch and differs between batches. It is checkpointed for replay."""
    return F.current_timestamp()


def update_by_key(
    stream: DataFrame,
    keys: Sequence[str],
    update_func: StateUpdateFunc,
    state_schema: str,
    output_schema: str,
) -> DataFrame:
    """Apply ``update_func`` to each key in a micro-batch and return the rows it emits; other keys are untouched.

    The function receives the key, the non-key columns of the key's new rows, and the key's state.
    """
    value_cols = [name for name in stream.columns if name not in keys]
    schema = StructType.fromDDL(output_schema)

    def update_group(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        input_rows = (
            row
            for pdf in pdfs
            for row in zip(*(pdf[name].tolist() for name in value_cols))
        )
        if output_rows := list(update_func(key, input_rows, state)):
            yield pd.DataFrame(output_rows, columns=schema.names, dtype=object)

    by_key = stream.groupBy(*keys)
    return by_key.applyInPandasWithState(
        update_group, schema, state_schema, "update", GroupStateTimeout.NoTimeout
    )


def pre_aggregate(
    stream: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Aggregate map-side within each Arrow batch, applying ``"min"``, ``"max"`` or ``"sum"`` to each named column.

    Spark shuffles every input row of a stateful function, so one task would otherwise receive all rows of a hot key.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aggregated = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate(list(aggregates.items()))
            )
            yield from aggregated.rename_columns([*keys, *aggregates]).to_batches()

    projected = stream.select(*keys, *aggregates)
    return projected.mapInArrow(aggregate_batches, projected.schema)
