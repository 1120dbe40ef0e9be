"""Check that state partition count is independent of data size, since each task reports on every state partition."""

from datetime import date, datetime, timezone

import pytest

from coread.sources.tables import SCHEMAS
from coread.streaming.chart import LiveChart
from coread.streaming.model import BookSupport, IdDictionaries
from coread.streaming.read_next import ReadNext
from coread.streaming.sessions import ReadingSessions
from coread.streaming.shelves import ShelfCounts, ShelfToRead
from tests.made_up import frame, make_read_line

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
NOON = datetime(2019, 7, 1, 12, tzinfo=timezone.utc)
# Synthetic input: one reader shelves and opens a book.
ROWS = {
    "read_log": [(date(2019, 7, 1), make_read_line("r", 1, "2019-07-01 12:00:00"))],
    "shelf_changes": [(1, "r", "", "1", "add", NOON, NOON)],
}


def read_next(spark, path):
    return ReadNext(
        spark,
        path,
        frame(spark, [("i_1", "i_2", 0.5)], "book1 string, book2 string, sim double"),
    )


@pytest.mark.parametrize(
    ("make_job", "inputs"),
    [
        (LiveChart, ["read_log"]),
        (IdDictionaries, ["read_log"]),
        (BookSupport, ["read_log"]),
        (read_next, ["read_log"]),
        (ShelfToRead, ["shelf_changes", "read_log"]),
        (ReadingSessions, ["read_log"]),
        (ShelfCounts, ["shelf_changes"]),
    ],
)
def test_state_partitions_depend_on_core_count_and_other_shuffles_use_session_config(
    spark, tmp_path, make_job, inputs
):
    session = spark.newSession()
    batch_shuffle_partitions = set()
    session.conf.set(SHUFFLE_PARTITIONS, "20")
    for name in inputs:
        frame(session, ROWS[name], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}")
    job = make_job(session, f"{tmp_path}/job")

    def record_shuffle_partitions(batch_df, batch_id):
        batch_shuffle_partitions.add(batch_df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
        assert batch_df.collect()

    job.apply = record_shuffle_partitions
    sources = (
        session.readStream.schema(SCHEMAS[name]).parquet(f"{tmp_path}/{name}")
        for name in inputs
    )
    job.start(*sources).awaitTermination()
    assert len(list(tmp_path.glob("job/checkpoint/state/0/[0-9]*"))) == 16
    assert (
        batch_shuffle_partitions == {"20"}
        and session.conf.get(SHUFFLE_PARTITIONS) == "20"
    )


@pytest.mark.parametrize(
    ("make_job", "tables"),
    [
        (IdDictionaries, ["read_log"]),
        (BookSupport, ["read_log"]),
        (read_next, ["read_log"]),
        (ShelfToRead, ["shelf_changes", "read_log"]),
        (ReadingSessions, ["read_log"]),
        (ShelfCounts, ["shelf_changes"]),
    ],
)
def test_small_batch_stages_use_fewer_tasks_than_session_shuffle_partitions(
    spark, tmp_path, make_job, tables
):
    session = spark.newSession()
    tracker = spark.sparkContext.statusTracker()
    session.conf.set(SHUFFLE_PARTITIONS, "100")
    for name in tables:
        frame(session, ROWS[name], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}")
    sources = (
        session.readStream.schema(SCHEMAS[name]).parquet(f"{tmp_path}/{name}")
        for name in tables
    )
    query = make_job(session, f"{tmp_path}/job").start(*sources)
    query.awaitTermination()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = [
        tracker.getStageInfo(stage_id)
        for job in jobs
        if job
        for stage_id in job.stageIds
    ]
    assert 0 < max(stage.numTasks for stage in stages if stage) < 100


@pytest.mark.parametrize("job_class", [BookSupport, IdDictionaries])
def test_stateful_deduplication_scans_input_once(spark, tmp_path, job_class):
    frame(spark, ROWS["read_log"], SCHEMAS["read_log"]).write.parquet(f"{tmp_path}/log")
    log_df = spark.readStream.schema(SCHEMAS["read_log"]).parquet(f"{tmp_path}/log")
    query = job_class(spark, f"{tmp_path}/job").start(log_df)
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(
        ROWS["read_log"]
    )
