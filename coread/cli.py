"""The command line: the nightly jobs, the streaming jobs and the named queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from coread.days import Days
from coread.defaults import MIN_READERS, MONTH_DAYS, QUARTER_DAYS
from coread.plans.backfill import Backfill
from coread.plans.daily import DailyRun
from coread.plans.lists import run_lists_job
from coread.plans.prepare import run_prepare_job
from coread.plans.regional import RegionalRun
from coread.plans.runs import StagedRun
from coread.plans.score import run_score_job
from coread.plans.stored import run_one_vs_all_job, run_pairs_job
from coread.registry import discover_queries
from coread.session import session_builder, apply_runtime_defaults
from coread.sources.stage_files import similarity_links
from coread.sources.tables import SCHEMAS
from coread.sources.text_files import read_day_folders, read_lines, stream_day_folders
from coread.streaming.chart import LiveChart
from coread.streaming.ingest import ReadIngest
from coread.streaming.model import BookSupport, IdDictionaries
from coread.streaming.read_next import ReadNext
from coread.streaming.sessions import ReadingSessions
from coread.streaming.shelves import ShelfCounts, ShelfToRead
from coread.streaming.similarity import LiveSimilarity

# Each streaming job with the folders it reads.
STREAMS = {
    "ingest": (ReadIngest, ["log"]),
    "ids": (IdDictionaries, ["log"]),
    "support": (BookSupport, ["log"]),
    "similarity": (LiveSimilarity, ["log"]),
    "chart": (LiveChart, ["log"]),
    "sessions": (ReadingSessions, ["log"]),
    "shelf-counts": (ShelfCounts, ["shelf_changes"]),
    "shelf-to-read": (ShelfToRead, ["shelf_changes", "log"]),
    "read-next": (ReadNext, ["log", "similarity"]),
}
LOG_HELP = "folder that holds the log's ds=YYYY-MM-DD folders"
STORED_RUN_PATHS = ("book_readers", "book_map", "output")


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("coread").setLevel(logging.INFO)
    options.run(options)


def _prepare(options: argparse.Namespace) -> None:
    """Turn log folders into two dictionaries and each book's list of readers."""
    run_prepare_job(
        _get_spark_session(options),
        options.log,
        Days.ending(options.run_date, options.days),
        book_map=options.book_map,
        reader_map=options.reader_map,
        book_readers=options.book_readers,
        skip_missing_days=options.skip_missing_days,
        as_table=options.as_table,
    )


def _score(options: argparse.Namespace) -> None:
    """Turn reader lists into the similarity of all books with enough readers."""
    run_score_job(
        _get_spark_session(options),
        book_readers=options.book_readers,
        book_map=options.book_map,
        similarity=options.similarity,
        min_readers=options.min_readers,
        strict=options.strict,
        as_table=options.as_table,
    )


def _lists(options: argparse.Namespace) -> None:
    """Turn a similarity file into one recommendation list per book."""
    run_lists_job(
        _get_spark_session(options),
        similarity=options.similarity,
        lists=options.lists,
        include_owner=options.owner,
        as_table=options.as_table,
    )


def _pairs(options: argparse.Namespace) -> None:
    """Score requested pairs of books from a stored run's reader lists."""
    spark = _get_spark_session(options)
    run_pairs_job(
        spark,
        **_get_provided_options(options, *STORED_RUN_PATHS),
        requests=spark.read.parquet(options.requests),
    )


def _one_vs_all(options: argparse.Namespace) -> None:
    """Score chosen books against all reader lists of a stored run."""
    spark = _get_spark_session(options)
    chosen = spark.createDataFrame(zip(options.books), "book string")
    run_one_vs_all_job(
        spark,
        **_get_provided_options(options, *STORED_RUN_PATHS),
        chosen=chosen,
        nested=options.nested,
    )


def _daily(options: argparse.Namespace) -> None:
    """Run, or go on with, all three jobs for one date, and print where the outputs lie."""
    _complete_run(
        DailyRun(
            _get_spark_session(options),
            options.log,
            options.output_root,
            options.run_date,
            options.days,
        )
    )


def _resume(options: argparse.Namespace) -> None:
    """Finish a stopped daily run from its folder alone, without the log."""
    _complete_run(DailyRun.stored_in(_get_spark_session(options), options.folder))


def _regional(options: argparse.Namespace) -> None:
    """Run, or go on with, each region class's similarity and the personal lists made from the shelves."""
    spark = _get_spark_session(options)
    log = partial(read_day_folders, spark, options.log)
    changes = spark.read.schema(SCHEMAS["shelf_changes"]).parquet(options.shelf_changes)
    _complete_run(
        RegionalRun(
            spark, log, changes, options.output_root, options.run_date, options.days
        )
    )


def _backfill(options: argparse.Namespace) -> None:
    """Build the similarity tables of a range of dates, skipping those that are finished."""
    spark = _get_spark_session(options)
    backfill = Backfill(spark, options.output_root, options.days)
    backfill.run(
        partial(read_day_folders, spark, options.log),
        Days(options.first_date, options.last_date),
    )


def _stream(options: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    spark = _get_spark_session(options)
    job_class, inputs = STREAMS[options.job]
    sources, fixed = [], []
    pace = (
        {"maxFilesPerTrigger": options.files_per_batch}
        if options.files_per_batch
        else {}
    )
    if "shelf_changes" in inputs:
        sources.append(
            spark.readStream.schema(SCHEMAS["shelf_changes"])
            .options(**pace)
            .parquet(options.shelf_changes)
        )
    if "log" in inputs:
        sources.append(stream_day_folders(spark, options.log, **pace))
    if "similarity" in inputs:
        fixed.append(similarity_links(read_lines(spark, options.similarity)))
    trigger = {"processingTime": options.every} if options.every else {}
    job = job_class(
        spark, options.state, *fixed, **_get_provided_options(options, "max_lateness")
    )
    job.start(*sources, **trigger).awaitTermination()


def _query(options: argparse.Namespace) -> None:
    """Run a named query on a folder of raw Parquet tables."""
    settings = _get_provided_options(options, "run_date", "output")
    result = discover_queries()[options.name](
        _get_spark_session(options), options.data_dir, **settings
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=60)


def _complete_run(run: StagedRun) -> None:
    run.start()
    for name, path in run.paths().items():
        print(f"{name}\t{path}")


def _get_provided_options(
    options: argparse.Namespace, *names: str
) -> dict[str, object]:
    return {
        name: getattr(options, name) for name in names if getattr(options, name, None)
    }


def _get_spark_session(options: argparse.Namespace) -> SparkSession:
    return apply_runtime_defaults(
        session_builder(f"coread {options.command}").getOrCreate()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="coread", description="Book recommendations from reading logs."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run: Callable[[argparse.Namespace], None]) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        return added

    prepare = command(_prepare)
    prepare.add_argument("log", help=LOG_HELP)
    prepare.add_argument("run_date", type=date.fromisoformat)
    prepare.add_argument("days", help="number of days up to the run date")
    for output in ("book_map", "reader_map", "book_readers"):
        prepare.add_argument(output, help="new output folder")
    prepare.add_argument(
        "--skip-missing-days",
        action="store_true",
        help="do not fail on a day without a folder",
    )

    score = command(_score)
    score.add_argument("book_readers")
    score.add_argument("book_map")
    score.add_argument("similarity", help="new output folder")
    score.add_argument("--min-readers", type=int, default=MIN_READERS)
    score.add_argument(
        "--strict", action="store_true", help="fail on lines with a bad index"
    )

    lists = command(_lists)
    lists.add_argument("similarity")
    lists.add_argument("lists", help="new output folder")
    lists.add_argument(
        "--without-owner",
        dest="owner",
        action="store_false",
        help="list only other books",
    )
    for job in (prepare, score, lists):
        job.add_argument(
            "--as-table",
            action="store_true",
            help="write Parquet, with a row for each entry of a list",
        )

    pairs = command(_pairs)
    one_vs_all = command(_one_vs_all)
    for job in (pairs, one_vs_all):
        for path in STORED_RUN_PATHS:
            job.add_argument(path)
    pairs.add_argument("requests", help="Parquet table with the keys book1 and book2")
    one_vs_all.add_argument("books", nargs="+", help="keys of the chosen books")
    one_vs_all.add_argument(
        "--nested",
        action="store_true",
        help="write one array of scores per chosen book",
    )

    command(_resume).add_argument(
        "folder", help="the run's folder, <output root>/<run date>/<n>-days"
    )
    daily = command(_daily)
    regional = command(_regional)
    backfill = command(_backfill)
    for run, n_days in (
        (daily, MONTH_DAYS),
        (regional, QUARTER_DAYS),
        (backfill, MONTH_DAYS),
    ):
        run.add_argument("log", help=LOG_HELP)
        if run is regional:
            run.add_argument("shelf_changes", help="Parquet table of bookshelf edits")
        run.add_argument(
            "output_root", help="folder that holds one folder per run date"
        )
        run.add_argument(
            "--days",
            default=n_days,
            help="number of days up to the run date (default: %(default)s)",
        )
    for run in (daily, regional):
        run.add_argument(
            "--run-date", type=date.fromisoformat, help="default: yesterday"
        )
    backfill.add_argument("first_date", type=date.fromisoformat)
    backfill.add_argument("last_date", type=date.fromisoformat)

    _add_stream_parsers(command(_stream))
    _add_query_parsers(command(_query))
    return parser


def _add_stream_parsers(parser: argparse.ArgumentParser) -> None:
    jobs = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (job_class, inputs) in STREAMS.items():
        job = jobs.add_parser(
            name,
            help=_get_doc_summary(job_class),
            description=inspect.getdoc(job_class),
        )
        for folder in inputs:
            job.add_argument(folder, help="input folder")
        job.add_argument("state", help="folder of the job's checkpoint and tables")
        job.add_argument(
            "--every",
            help="keep running, with a batch at this interval, such as '5 minutes'",
        )
        job.add_argument(
            "--files-per-batch",
            type=int,
            help="work off a backlog in batches of this many files",
        )
        if "max_lateness" in inspect.signature(job_class).parameters:
            job.add_argument(
                "--max-lateness",
                help="drop later reads, and the state kept for them, such as '14 days'",
            )


def _add_query_parsers(parser: argparse.ArgumentParser) -> None:
    names = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, function in discover_queries().items():
        query = names.add_parser(
            name, help=_get_doc_summary(function), description=inspect.getdoc(function)
        )
        query.add_argument("data_dir", help="folder of the raw tables")
        query.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing it",
        )
        parameters = inspect.signature(function).parameters
        if "run_date" in parameters:
            query.add_argument(
                "--run-date",
                type=date.fromisoformat,
                help=f"default: {parameters['run_date'].default}",
            )
        if "output" in parameters:
            query.add_argument(
                "--output",
                help="keep the tables, files or model that the query stores in this folder",
            )


def _get_doc_summary(documented: object) -> str:
    return inspect.getdoc(documented).splitlines()[0].replace("``", "")
