"""Check that micro-batch cost depends on batch size rather than accumulated history."""

from datetime import date, datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from coread.sources.tables import SCHEMAS
from coread.streaming.read_next import ReadNext
from coread.streaming.sessions import ReadingSessions
from coread.streaming.shelves import ShelfCounts, ShelfToRead
from coread.streaming.similarity import LiveSimilarity
from tests.comparison import assert_rows
from tests.made_up import frame, make_read_line

DAY = date(2019, 7, 1)
NOON = datetime(2019, 7, 1, 12, tzinfo=timezone.utc)
LINKS_SCHEMA = "book1 string, book2 string, sim double"


def make_reader_activity(readers, timestamps):
    """Generate one synthetic read event and one shelf addition per reader and timestamp."""
    events = [
        (f"r{reader}", 1 + (reader + i) % 7, ts)
        for reader in readers
        for i, ts in enumerate(timestamps)
    ]
    return {
        "read_log": [
            (DAY, make_read_line(reader, book, f"{ts:%Y-%m-%d %H:%M:%S}"))
            for reader, book, ts in events
        ],
        "shelf_changes": [
            (hash(event), event[0], "", str(event[1]), "add", event[2], NOON)
            for event in events
        ],
    }


def count_parquet_rows(monkeypatch, row_counts, base_dir):
    """Patch Parquet reads and writes to add each table's row count to `row_counts`."""

    def count_rows(path):
        return sum(
            pq.read_metadata(file).num_rows
            for file in (base_dir / path.removeprefix("file:")).glob("*.parquet")
        )

    def instrument(method, metric):
        def wrapper(self, *paths, **options):
            result = method(self, *paths, **options)
            row_counts[metric] += sum(map(count_rows, paths))
            return result

        return wrapper

    monkeypatch.setattr(
        DataFrameReader, "parquet", instrument(DataFrameReader.parquet, "read")
    )
    monkeypatch.setattr(
        DataFrameWriter, "parquet", instrument(DataFrameWriter.parquet, "written")
    )


@pytest.mark.parametrize(
    ("job_class", "inputs"),
    [
        (LiveSimilarity, ["read_log"]),
        (ReadingSessions, ["read_log"]),
        (ShelfCounts, ["shelf_changes"]),
        (ShelfToRead, ["shelf_changes", "read_log"]),
        (ReadNext, ["read_log"]),
    ],
)
def test_small_batch_cost_is_unchanged_with_10x_history(
    spark, tmp_path, job_class, inputs
):
    static_dfs = (
        [
            frame(
                spark, [(f"i_{book}", "i_9", 0.5) for book in range(1, 8)], LINKS_SCHEMA
            )
        ]
        if job_class is ReadNext
        else []
    )
    job = job_class(spark, f"{tmp_path}/state", *static_dfs)

    def run_batch(readers, timestamps):
        for name in inputs:
            frame(
                spark, make_reader_activity(readers, timestamps)[name], SCHEMAS[name]
            ).write.mode("append").parquet(f"{tmp_path}/{name}")
        row_counts = {"read": 0, "written": 0}
        with pytest.MonkeyPatch.context() as monkeypatch:
            count_parquet_rows(monkeypatch, row_counts, tmp_path)
            query = job.start(
                *(
                    spark.readStream.schema(SCHEMAS[name]).parquet(f"{tmp_path}/{name}")
                    for name in inputs
                )
            )
            query.awaitTermination()
        return row_counts | {
            "state": sum(
                operator.numRowsUpdated
                for progress in query.recentProgress
                for operator in progress.stateOperators
            )
        }

    history_timestamps = [NOON - timedelta(days=3), NOON - timedelta(days=1)]
    clock_skew_timestamps = [NOON - timedelta(days=3), NOON, NOON.replace(year=2009)]
    run_batch(range(70), history_timestamps)
    baseline_cost = run_batch([0, 1], clock_skew_timestamps)
    run_batch(range(70, 700), history_timestamps)
    assert run_batch([7, 8], clock_skew_timestamps) == baseline_cost
    assert all(0 < n_rows < 70 for n_rows in baseline_cost.values())


def test_shelf_counts_handle_late_and_duplicate_changes_without_pandas_state_udf(
    spark, tmp_path, capsys
):
    job = ShelfCounts(spark, f"{tmp_path}/state")
    schema = SCHEMAS["shelf_changes"]
    # Synthetic changes to one shelf, numbered in event-time order, with the expected counts after each batch.
    batches = [
        ({2: "add"}, (1, 0)),
        ({1: "remove", 2: "add"}, (1, 0)),
        ({3: "add", 4: "remove"}, (0, 1)),
    ]
    for changes, expected_counts in batches:
        rows = [
            (seq, "r", "", "1", op, NOON + timedelta(hours=seq), NOON)
            for seq, op in changes.items()
        ]
        frame(spark, rows, schema).write.mode("append").parquet(f"{tmp_path}/feed")
        query = job.start(spark.readStream.schema(schema).parquet(f"{tmp_path}/feed"))
        query.awaitTermination()
        assert_rows(job.result().select("n_shelved", "n_removed"), [expected_counts])
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "PandasWithState" not in plan
