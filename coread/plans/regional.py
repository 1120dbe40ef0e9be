"""Regional pipeline: build a similarity model per region class and recommend books based on readers' shelves."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coread.days import Days, yesterday
from coread.defaults import N_NEIGHBOURS, QUARTER_DAYS
from coread.operators.gathering import collect_sorted_sets
from coread.operators.ranking import top_k
from coread.plans.runs import Stage, StagedRun, get_run_folder
from coread.recommend.readers import recommend_from_neighbours
from coread.similarity.audiences import REGION, Audiences, extract_regional_memberships
from coread.similarity.pairs import similarity_table
from coread.sources.shelves import get_shelves_as_of
from coread.storage.outputs import JobOutputs
from coread.storage.scratch import materialize, scratch_scope

# Schemas of the run's Parquet tables, in write order.
SCHEMAS = {
    "region_book_readers": f"book string, readers array<string>, {REGION} string",
    "region_similarity": f"book1 string, book2 string, sim double, {REGION} string",
    "shelves": "reader string, book string",
    "region_lists": f"reader string, pos int, book string, score double, {REGION} string",
}


class RegionalRun(StagedRun):
    """Write the tables in ``SCHEMAS`` for one run date. All except ``shelves`` are partitioned by region class.

    A reader belongs to every region class in which they have reads, and has the same shelf in each.

    :param read_log: returns the log lines for a given date range.
    """

    def __init__(
        self,
        spark: SparkSession,
        read_log: Callable[[Days], DataFrame],
        shelf_changes: DataFrame,
        output_root: str,
        run_date: date | None = None,
        n_days: int | str = QUARTER_DAYS,
    ) -> None:
        self._read_log = read_log
        self._shelf_changes = shelf_changes
        days = Days.ending(run_date or yesterday(), n_days)
        folder = get_run_folder(spark, output_root, days)
        jobs = map(
            self._writing,
            (self._reader_lists, self._similarity, self._shelves, self._personal_lists),
        )
        stages = [
            Stage(name, JobOutputs(folder, [name]), job)
            for name, job in zip(SCHEMAS, jobs)
        ]
        super().__init__(spark, days, stages)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.paths()[name])

    def _writing(self, build_table: Callable[[], DataFrame]) -> Callable[..., None]:
        def write_table(**outputs: str) -> None:
            with scratch_scope(self.spark):
                df = build_table()
                df.write.parquet(
                    *outputs.values(),
                    partitionBy=REGION if REGION in df.columns else None,
                )

        return write_table

    def _reader_lists(self) -> DataFrame:
        reader_lists = collect_sorted_sets(
            extract_regional_memberships(self._read_log(self.days)),
            [REGION, "book"],
            "reader",
        )
        return reader_lists.withColumnRenamed("values", "readers")

    def _memberships(self) -> DataFrame:
        return self.table("region_book_readers").select(
            REGION, "book", F.explode("readers").alias("reader")
        )

    def _similarity(self) -> DataFrame:
        return similarity_table(Audiences.of(self._memberships(), scope=[REGION])).drop(
            "n_shared"
        )

    def _shelves(self) -> DataFrame:
        return get_shelves_as_of(self._shelf_changes, self.days.last)

    def _personal_lists(self) -> DataFrame:
        pairs = self.table("region_similarity").withColumnsRenamed(
            {"book1": "book", "book2": "neighbour"}
        )
        non_self_pairs = pairs.filter(F.col("book") != F.col("neighbour"))
        neighbours = materialize(
            top_k(
                non_self_pairs,
                [REGION, "book"],
                [F.desc("sim"), "neighbour"],
                N_NEIGHBOURS,
            )
        )
        reader_regions = materialize(
            self._memberships().select(REGION, "reader").distinct()
        )
        shelves = materialize(self.table("shelves").join(reader_regions, "reader"))
        return recommend_from_neighbours(shelves, neighbours, scope=[REGION]).select(
            REGION, "reader", "pos", "book", "score"
        )
