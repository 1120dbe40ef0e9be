"""Named queries that train a model, save it to ``output``, and apply it."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coread.days import Days
from coread.defaults import MONTH_DAYS, RUN_DATE, WEEK_DAYS
from coread.learning import continuation, reranking
from coread.learning.classifier import Classifier
from coread.learning.embeddings import embed_books
from coread.learning.factors import Factorization
from coread.learning.retrieval import recommend_from_factors
from coread.learning.segments import segment_readers
from coread.recommend.sequences import get_start_times
from coread.similarity.audiences import Audiences
from coread.sources.tables import Tables
from coread.storage.scratch import scratch_path, write_and_reload

# End date of the prediction week. The continuation model scores the books started in that week.
LAST_PREDICTED_START = date(2019, 7, 24)


def factor_model_recommendations(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Recommend ten unread books per reader with ALS. The week ending on ``run_date`` is held out of training."""
    audiences = Audiences.recent(
        Tables(spark, data_dir), run_date - timedelta(days=WEEK_DAYS)
    )
    factors = Factorization().fit(
        audiences.supported().withColumn("weight", F.lit(1.0))
    )
    return recommend_from_factors(
        write_and_reload(
            factors, output or scratch_path(spark, "factors"), partition_by="kind"
        ),
        audiences,
    )


def book_embeddings(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Learn book embeddings from reading order, as a compact alternative to the similarity table."""
    start_times = get_start_times(
        Tables(spark, data_dir).reads(Days.ending(run_date, MONTH_DAYS), ["time"])
    )
    return write_and_reload(
        embed_books(Audiences.of(start_times)),
        output or scratch_path(spark, "embeddings"),
    ).drop("is_learned")


def reader_segments(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Cluster readers into eight segments by categories read, and save each segment's size and mean profile."""
    tables = Tables(spark, data_dir)
    categories = tables.catalog("category").filter(F.col("category") != "")
    segmentation = segment_readers(
        tables.memberships(Days.ending(run_date, MONTH_DAYS)).join(categories, "book")
    )
    segmentation.profiles.write.parquet(output or scratch_path(spark, "segments"))
    return segmentation.readers


def continue_reading_model(
    spark: SparkSession,
    data_dir: str,
    run_date: date = LAST_PREDICTED_START,
    output: str | None = None,
) -> DataFrame:
    """Predict whether readers continue the books they started in the week ending on ``run_date``.

    Returns the predicted probability and the actual outcome. The model is trained only on examples
    whose labels were final before that week began.
    """
    output = output or scratch_path(spark, "continuation")
    week = Days.ending(run_date, WEEK_DAYS)
    examples = continuation.build_continuation_examples(
        Tables(spark, data_dir).reads(fields=continuation.READ_FIELDS)
    )
    training_examples = examples.filter(
        F.col("first_ds") < week.before(continuation.RETURN_DAYS).first
    )
    model = Classifier.fit(training_examples, continuation.FEATURES, "continued")
    model.save(spark, output)
    scoring_examples = examples.filter(week.covers("first_ds"))
    return scoring_examples.select(
        "reader",
        "book",
        "first_ds",
        "continued",
        model.probability().alias("probability"),
    )


def candidate_reranker(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Train a reranker and rank each recent reader's candidates from reading history, shelves, tags and the chart."""
    tables = Tables(spark, data_dir)
    model = reranking.fit_reranker(tables, Days.ending(run_date, WEEK_DAYS))
    model.save(spark, output or scratch_path(spark, "reranker"))
    return reranking.rerank(reranking.generate_candidates(tables, run_date), model)
