"""The daily pipeline: three sequential jobs that exchange data through folders under the run date."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coread.days import Days, yesterday
from coread.defaults import MONTH_DAYS
from coread.plans.lists import build_book_lists, run_lists_job
from coread.plans.prepare import run_prepare_job
from coread.plans.runs import Stage, StagedRun, get_run_folder
from coread.plans.score import ScoreResult, run_score_job
from coread.sources.stage_files import split_elements
from coread.sources.text_files import read_lines
from coread.storage.outputs import JobOutputs

_RUN_FOLDER_PATTERN = re.compile(
    r"(?:(?P<root>.*)/)?(?P<date>[0-9]{4}-[0-9]{2}-[0-9]{2})/(?P<days>[0-9]+)-days/?"
)


class DailyRun(StagedRun):
    """Builds the dictionaries, reader lists, similarities and recommendation lists for one run date."""

    def __init__(
        self,
        spark: SparkSession,
        log_root: str | None,
        output_root: str,
        run_date: date | None = None,
        n_days: int | str = MONTH_DAYS,
    ) -> None:
        self.log_root = log_root
        date_range = Days.ending(run_date or yesterday(), n_days)
        folder = get_run_folder(spark, output_root, date_range)
        stages = (
            Stage(
                "prepare",
                JobOutputs(folder, ["reader_map", "book_map", "book_readers"]),
                self.prepare,
            ),
            Stage("score", JobOutputs(folder, ["similarity"]), self.score),
            Stage("lists", JobOutputs(folder, ["lists"]), self.make_lists),
        )
        super().__init__(spark, date_range, stages)

    @classmethod
    def stored_in(cls, spark: SparkSession, folder: str) -> DailyRun:
        """Load a run from a ``<date>/<n>-days`` folder to resume without its log. The first stage must be complete."""
        if not (match := _RUN_FOLDER_PATTERN.fullmatch(folder)):
            raise ValueError(f"{folder} is not named like the folder of a run")
        root = "." if match["root"] is None else match["root"]
        run = cls(spark, None, root, date.fromisoformat(match["date"]), match["days"])
        if not run.stages[0].outputs.is_finished():
            raise FileNotFoundError(
                f"{folder} has no finished reader lists; start the run again with its log"
            )
        return run

    def finish(self) -> DataFrame:
        """Run the remaining stages and return the lists as rows of ``book``, ``element_book`` and ``sim``."""
        lists = self.start().get("lists")
        if lists is None:
            # Book keys may contain the list delimiters, so recompute a previous run's lists instead of parsing them.
            lists = build_book_lists(read_lines(self.spark, self.paths()["similarity"]))
        return split_elements(lists).select(
            "book", "element_book", F.col("score").cast("double").alias("sim")
        )

    def prepare(self, **output_paths: str) -> None:
        run_prepare_job(self.spark, self.log_root, self.days, **output_paths)

    def score(self, similarity: str) -> ScoreResult:
        paths = self.paths()
        return run_score_job(
            self.spark,
            book_readers=paths["book_readers"],
            book_map=paths["book_map"],
            similarity=similarity,
        )

    def make_lists(self, lists: str) -> DataFrame:
        return run_lists_job(
            self.spark, similarity=self.paths()["similarity"], lists=lists
        )
