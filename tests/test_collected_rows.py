"""Tests that tables that grow with the input are not collected to the driver."""

from datetime import date

from coread.operators import ranking
from coread.sources.tables import SCHEMAS
from coread.storage.scratch import materialize
from coread.streaming.read_next import ReadNext
from tests.comparison import assert_rows
from tests.made_up import frame, make_read_line


def test_micro_batch_does_not_broadcast_large_compressed_table(spark, tmp_path, capsys):
    # 40 MB of synthetic titles that compress to very small files.
    large_df = materialize(
        spark.range(20_000).selectExpr(
            "concat('r', id) AS reader", "repeat('x', 2000) AS title"
        )
    )
    job = ReadNext(
        spark,
        f"{tmp_path}/job",
        frame(spark, [("a", "b", 0.5)], "book1 string, book2 string, sim double"),
    )

    def process_batch(events, batch_id):
        joined = materialize(events).join(large_df, "reader", "left")
        assert [row.title for row in joined.collect()] == ["x" * 2000]
        joined.explain()

    job.apply = process_batch
    log = frame(
        spark,
        [(date(2019, 7, 1), make_read_line("r1", 1, "2019-07-01 12:00:00"))],
        SCHEMAS["read_log"],
    )
    log.write.parquet(f"{tmp_path}/log")
    job.start(
        spark.readStream.schema(log.schema).parquet(f"{tmp_path}/log")
    ).awaitTermination()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan


def test_ranking_limits_range_boundary_sample_with_many_partitions(spark, monkeypatch):
    session, sample_sizes = spark.newSession(), []
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    config_key = "spark.sql.execution.rangeExchange.sampleSizePerPartition"

    def spy_materialize(df):
        sample_sizes.append(2000 * int(session.conf.get(config_key)))
        return materialize(df)

    monkeypatch.setattr(ranking, "materialize", spy_materialize)
    assert_rows(
        ranking.rank_rows(session.range(500), [], ["id"]),
        [(i, i + 1) for i in range(500)],
    )
    assert sample_sizes == [20_000] and session.conf.get(config_key, None) is None
