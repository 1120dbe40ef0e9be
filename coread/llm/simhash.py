"""Near-duplicate document detection using SimHash fingerprints (Charikar 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from coread.graph.components import connected_components, get_distinct_nodes
from coread.llm.columns import row_key, sanitize_text
from coread.llm.results import join_results
from coread.llm.vantage import find_spanning_edges
from coread.operators.lookup import lookup
from coread.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 65_535


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a long: the bits set in more than half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms a single shingle, and
    a text with no words has fingerprint zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash(text.cast("binary"))


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Adds the ``fingerprint`` of ``text``, the group's smallest ``doc_id`` as ``component_id``, and a ``kept`` flag
    marking the group's representative. The search is exact and processes each distinct fingerprint once,
    regardless of how many documents share it.

    Null and empty texts have fingerprint zero and form one group. Long texts are never truncated.
    A row with a null id is the representative only if every id in its group is null. Different texts with the
    same id are distinguished by their hash. Duplicate rows get identical results; :func:`drop_near_duplicates`
    keeps only one of them. Empty input produces empty output.
    """
    return join_results(
        documents,
        row_key("text"),
        _compute_duplicate_groups(documents, shingle_words, max_distance),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row from each group found by :func:`group_near_duplicates`."""
    kept_keys = materialize(
        _compute_duplicate_groups(documents, shingle_words, max_distance)
        .filter("kept")
        .select("key")
    )
    # Cast to the stored key's exact type so the aggregation and the join share a single shuffle of the texts.
    key = row_key("text").cast(kept_keys.schema["key"].dataType)
    keyed = documents.select(key.alias("key"), F.struct("*").alias("row"))
    deduplicated = keyed.groupBy("key").agg(
        F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")
    )
    return deduplicated.join(kept_keys, "key", "left_semi").select("row.*")


def _compute_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``fingerprint``, ``component_id`` and ``kept`` for each distinct row ``key``."""
    key = row_key("text")
    hashed = documents.select(
        key.alias("key"),
        fingerprint(sanitize_text(), shingle_words).alias("fingerprint"),
    )
    hashed = materialize(hashed.distinct())
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    fingerprints = materialize(
        hashed.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    edges = materialize(find_spanning_edges(fingerprints, max_distance))
    labels = connected_components(get_distinct_nodes(edges), edges).toDF(
        "fingerprint", "label"
    )
    labelled = materialize(
        fingerprints.join(labels, "fingerprint", "left").withColumn(
            "label", F.coalesce("label", "fingerprint")
        )
    )
    representatives = labelled.groupBy(F.col("label").alias("key")).agg(
        F.min("first").alias("first")
    )
    representatives = lookup(labelled, F.col("label"), representatives).select(
        F.col("fingerprint").alias("key"), "first"
    )
    return lookup(hashed, F.col("fingerprint"), representatives).select(
        "key",
        "fingerprint",
        F.col("first.key.doc_id").alias("component_id"),
        (F.col("key") == F.col("first.key")).alias("kept"),
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])
