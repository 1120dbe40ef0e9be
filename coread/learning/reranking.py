"""Rerank candidates from reading history, shelves, tags and the chart into one list per reader.

The model is trained on candidates generated a week earlier, labelled by whether the reader then started them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coread.days import Days
from coread.defaults import LIST_LENGTH
from coread.learning.classifier import Classifier
from coread.operators.grouping import transform_groups
from coread.operators.ranking import top_k
from coread.operators.reshaping import union_all
from coread.recommend.readers import score_desc, recommend_popular_books
from coread.recommend.tags import find_tag_neighbours, extract_tag_sets
from coread.similarity.audiences import Audiences
from coread.similarity.neighbours import find_nearest_neighbours
from coread.sources.shelves import get_shelves_as_of
from coread.sources.tables import Tables
from coread.storage.scratch import materialize

# 'reading' and 'shelf' supply the neighbours of read and shelved books; 'shelved' supplies the shelved books themselves.
SOURCES = ("reading", "shelf", "shelved", "tags", "chart")
FEATURES = (
    *SOURCES,
    *(f"in_{source}" for source in ("reading", "shelf", "tags")),
    "popularity",
)

N_TAG_NEIGHBOURS = 5


def generate_candidates(
    tables: Tables, as_of_date: date, readers: DataFrame | None = None
) -> DataFrame:
    """Return one row per recent ``reader`` and unread candidate ``book``, with the ``FEATURES`` columns.

    No data after ``as_of_date`` is used. If ``readers`` is given, only those readers get candidates.
    """
    audiences = Audiences.recent(tables, as_of_date)
    history = (
        audiences.memberships
        if readers is None
        else materialize(audiences.only_readers(readers).memberships)
    )
    active_readers = materialize(history.select("reader").distinct())
    shelves = get_shelves_as_of(tables["shelf_changes"], as_of_date).join(
        active_readers, "reader"
    )
    shelved = materialize(shelves.join(audiences.books, "book", "left"))
    tag_sets = extract_tag_sets(tables.catalog("tags", on=as_of_date))
    tag_neighbours = find_tag_neighbours(
        tag_sets, tag_sets.join(audiences.books, "book"), N_TAG_NEIGHBOURS
    )
    # Look up each candidate's reader count now, before the join with readers fans out the rows.
    reader_counts = audiences.books.withColumnRenamed("book", "neighbour")
    similar_by_readers, similar_by_tags = (
        materialize(df.join(reader_counts, "neighbour"))
        for df in (find_nearest_neighbours(audiences), tag_neighbours)
    )

    candidates_by_source = {
        "reading": history.join(similar_by_readers, "book").select(
            "reader", "neighbour", "n_readers", "sim"
        ),
        "shelf": shelved.drop("n_readers")
        .join(similar_by_readers, "book")
        .select("reader", "neighbour", "n_readers", "sim"),
        "shelved": shelved.select("reader", "book", "n_readers", F.lit(1.0)),
        "tags": history.join(similar_by_tags, "book").select(
            "reader", "neighbour", "n_readers", "tag_sim"
        ),
        "chart": recommend_popular_books(history, audiences.books).select(
            "reader", "book", "n_readers", 1 / F.col("pos")
        ),
    }
    renamed = (
        df.toDF("reader", "book", "n_readers", source)
        for source, df in candidates_by_source.items()
    )
    combined = union_all(*renamed, history.withColumn("is_read", F.lit(True)))
    return transform_groups(
        combined, union_all(history, shelved).select("reader"), _build_features
    )


def fit_reranker(tables: Tables, label_window: Days) -> Classifier:
    """Train a classifier to predict which candidates are read during ``label_window``.

    Candidates are generated as of the day before the window, for readers who were active during it.
    """
    labels = materialize(
        tables.memberships(label_window).withColumn("was_read", F.lit(True))
    )
    candidates = generate_candidates(
        tables,
        label_window.before(1).last,
        materialize(labels.select("reader").distinct()),
    )
    examples = candidates.join(labels, ["reader", "book"], "left").fillna(
        False, ["was_read"]
    )
    return Classifier.fit(examples, FEATURES, "was_read")


def rerank(candidates: DataFrame, model: Classifier, k: int = LIST_LENGTH) -> DataFrame:
    """Return each reader's top ``k`` candidates with ``pos``, ``book``, ``score`` and the contributing ``sources``."""
    top_candidates = top_k(
        candidates.withColumn("score", model.probability()),
        ["reader"],
        [score_desc(), "book"],
        k,
    )
    sources = F.array_compact(
        F.array(*(F.when(F.col(source) > 0, source) for source in SOURCES))
    )
    return top_candidates.select(
        "reader", "pos", "book", "score", sources.alias("sources")
    )


def _build_features(offers: DataFrame) -> DataFrame:
    aggregated = offers.groupBy("reader", "book").agg(
        *(
            F.sqrt(F.coalesce(F.sum(source), F.lit(0.0))).alias(source)
            for source in SOURCES
        ),
        F.log1p(F.coalesce(F.max("n_readers"), F.lit(0))).alias("popularity"),
        F.max("is_read").alias("is_read"),
    )
    unread = aggregated.filter(F.col("is_read").isNull())
    flagged = unread.withColumns(
        {f"in_{source}": F.signum(source) for source in SOURCES}
    )
    return flagged.select("reader", "book", *FEATURES)
