"""Book embeddings learned from the order in which readers start books.

As in skip-gram models, books started within a few positions of each other should have similar embeddings.
Factorising the co-occurrence matrix (see Levy and Goldberg 2014) keeps the model distributed,
whereas Word2Vec would hold the whole catalog on one machine.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coread.functions.vectors import l2_normalize
from coread.learning.factors import Factorization
from coread.operators.reshaping import symmetrize_pairs, union_all
from coread.recommend.sequences import followers
from coread.similarity.audiences import Audiences
from coread.storage.scratch import materialize_with_metrics

logger = logging.getLogger(__name__)

CONTEXT_WINDOW = 5
# A low-weight context shared by all books, like a sentence boundary token. Book keys are never empty.
BACKGROUND, BACKGROUND_WEIGHT = "", 0.01
MODEL = Factorization(rank=32, n_iterations=8, regularization=0.05, confidence=10.0)


def embed_books(audiences: Audiences, model: Factorization = MODEL) -> DataFrame:
    """Return each supported ``book`` with ``n_readers``, a unit-norm ``embedding`` and an ``is_learned`` flag.

    The background context connects all books, so the factors of books with few contexts do not collapse
    to zero. Any that still do get a uniform placeholder vector, and the number of such books is logged.
    The memberships must include ``started_at``.
    """
    transitions = followers(
        audiences.supported().select("reader", "book", "started_at"), CONTEXT_WINDOW
    )
    weighted_pairs = transitions.select(
        "book", "next_book", 1 / F.col("distance")
    ).toDF("book1", "book2", "weight")
    self_pairs, background_pairs = (
        audiences.books.select("book", context, F.lit(weight)).toDF(
            "book1", "book2", "weight"
        )
        for context, weight in (
            (F.col("book"), 1.0),
            (F.lit(BACKGROUND), BACKGROUND_WEIGHT),
        )
    )
    contexts = union_all(
        symmetrize_pairs(weighted_pairs), self_pairs, background_pairs
    ).groupBy("book1", "book2")

    factors = model.fit(
        contexts.agg(F.log1p(F.sum("weight"))).toDF("reader", "book", "weight")
    )
    book_factors = factors.groupBy(F.col("id").alias("book")).agg(
        F.collect_list("factors").alias("roles")
    )
    learned = l2_normalize(
        F.zip_with(
            F.col("roles")[0], F.col("roles")[1], lambda x, y: x.cast("double") + y
        )
    )
    embedding = F.coalesce(
        learned, F.array_repeat(F.lit(model.rank**-0.5), model.rank)
    ).cast("array<float>")
    vectors = audiences.books.join(book_factors, "book").select(
        "book",
        "n_readers",
        embedding.alias("embedding"),
        learned.isNotNull().alias("is_learned"),
    )
    vectors, metrics = materialize_with_metrics(
        vectors, n_unlearned=F.count_if(~F.col("is_learned"))
    )
    if metrics["n_unlearned"]:
        logger.warning(
            "the factors of %d books vanished; they share one placeholder vector",
            metrics["n_unlearned"],
        )
    return vectors
