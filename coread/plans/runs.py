"""Multi-stage runs whose jobs exchange data through per-run-date folders with completion markers."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from coread.days import Days
from coread.storage.files import Folder
from coread.storage.outputs import JobOutputs

logger = logging.getLogger(__name__)


class UnfinishedRunError(RuntimeError):
    """Raised when a run exhausts its stage attempts. Restarting resumes from the first unfinished stage."""


@dataclass(frozen=True)
class Stage:
    """A job and its output folders, whose paths are passed to the job as keyword arguments."""

    name: str
    outputs: JobOutputs
    job: Callable[..., object]


def get_run_folder(spark: SparkSession, output_root: str, days: Days) -> Folder:
    """Return a run's output folder. Runs with the same date but different window lengths get separate folders."""
    return Folder(spark, f"{output_root}/{days.last}/{len(days)}-days")


class StagedRun:
    """A sequence of stages, each reading upstream outputs. Progress is determined solely from the stored files."""

    def __init__(
        self, spark: SparkSession, days: Days, stages: Sequence[Stage]
    ) -> None:
        self.spark = spark
        self.days = days
        self.stages = tuple(stages)

    def paths(self) -> dict[str, str]:
        """Return the path of each output, keyed by name."""
        return {
            name: path
            for stage in self.stages
            for name, path in stage.outputs.paths().items()
        }

    def start(self, max_stage_attempts: int | None = None) -> dict[str, object]:
        """Run the unfinished stages in order and return their results by stage name.

        Finished stages are skipped. A failed stage is retried while attempts remain. ``max_stage_attempts``
        limits the total attempts across all stages and defaults to the number of stages.
        """
        results, last_error = {}, None
        for _ in range(max_stage_attempts or len(self.stages)):
            stage = self._next_stage()
            if stage is None:
                break
            paths = stage.outputs.begin()
            try:
                results[stage.name] = stage.job(**paths)
            except Exception as error:
                logger.warning(
                    "stage %s of %s failed: %s", stage.name, self.days.last, error
                )
                last_error = error
        if stage := self._next_stage():
            raise UnfinishedRunError(
                f"stage {stage.name} of {self.days.last} is not done"
            ) from last_error
        return results

    def _next_stage(self) -> Stage | None:
        return next(
            (stage for stage in self.stages if not stage.outputs.is_finished()), None
        )
