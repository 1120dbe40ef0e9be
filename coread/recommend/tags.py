"""Tag-based neighbours for cold-start books with too few readers for collaborative filtering.

Popular tags cover much of the catalog, so joining on individual tags is quadratic. However, if a
neighbour shares exactly the tags ``S`` with a book, any candidate with all of ``S`` and fewer tags
is more similar. It is therefore enough to index the top k candidates per tag subset and look up
each book's subsets. Books with too many tags to enumerate subsets fall back to a per-tag join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coread.defaults import LIST_LENGTH
from coread.functions.sets import array_jaccard, subsets
from coread.operators.pairing import tiled_join
from coread.operators.ranking import Order, top_k
from coread.operators.reshaping import union_all
from coread.storage.scratch import materialize, materialize_with_metrics

MAX_TAGS_FOR_SUBSETS = 8


def extract_tag_sets(catalog: DataFrame) -> DataFrame:
    """Parse comma-separated ``tags`` into a sorted, deduplicated array per ``book``, dropping untagged books."""
    tags = F.sort_array(F.array_distinct(F.array_remove(F.split("tags", ","), "")))
    return catalog.select("book", tags.alias("tags")).filter(F.size("tags") > 0)


def find_tag_neighbours(
    books: DataFrame,
    targets: DataFrame,
    k: int = LIST_LENGTH,
    max_subset_tags: int = MAX_TAGS_FOR_SUBSETS,
) -> DataFrame:
    """Return the ``k`` most similar ``targets`` for each of ``books``, as ``pos``, ``neighbour`` and ``tag_sim``.

    Both inputs come from :func:`extract_tag_sets`. ``targets`` also needs ``n_readers``, which breaks ties.
    """
    popularity_order = [F.desc("n_readers"), "neighbour"]
    targets = targets.select(
        F.col("book").alias("neighbour"), F.col("tags").alias("its_tags"), "n_readers"
    )
    targets = top_k(targets, ["its_tags"], popularity_order, k).drop("pos")
    targets, target_metrics = materialize_with_metrics(
        targets, longest=F.max(F.size("its_tags"))
    )
    probes, probe_metrics = materialize_with_metrics(
        books.select("tags").distinct(), longest=F.max(F.size("tags"))
    )

    is_short_probe = F.size("tags") <= max_subset_tags
    is_short_target = F.size("its_tags") <= max_subset_tags
    matches = [
        _match_by_subset(
            probes.filter(is_short_probe),
            targets.filter(is_short_target),
            popularity_order,
            k,
        )
    ]
    if (probe_metrics["longest"] or 0) > max_subset_tags:
        matches.append(_match_by_tag(probes.filter(~is_short_probe), targets))
    if (target_metrics["longest"] or 0) > max_subset_tags:
        matches.append(
            _match_by_tag(
                probes.filter(is_short_probe), targets.filter(~is_short_target)
            )
        )

    scored = union_all(*matches).withColumn(
        "tag_sim", array_jaccard(F.col("tags"), F.col("its_tags"))
    )
    top_matches = top_k(
        scored, ["tags"], [F.desc("tag_sim"), *popularity_order], k
    ).select("tags", "pos", "neighbour", "tag_sim")
    return books.join(materialize(top_matches), "tags").select(
        "book", "pos", "neighbour", "tag_sim"
    )


def _match_by_subset(
    probes: DataFrame, targets: DataFrame, tie_breakers: Order, k: int
) -> DataFrame:
    target_subsets = targets.withColumn(
        "common", F.explode_outer(subsets(F.col("its_tags")))
    )
    subset_index = materialize(
        top_k(target_subsets, ["common"], [F.size("its_tags"), *tie_breakers], k)
    )
    matches = probes.withColumn("common", F.explode_outer(subsets(F.col("tags")))).join(
        subset_index, "common"
    )
    return matches.filter(
        F.size("common") == F.size(F.array_intersect("tags", "its_tags"))
    ).drop("common", "pos")


def _match_by_tag(probes: DataFrame, targets: DataFrame) -> DataFrame:
    exploded_inputs = probes.withColumn("tag", F.explode("tags")), targets.withColumn(
        "tag", F.explode("its_tags")
    )
    first_common_tag = F.array_min(F.array_intersect("tags", "its_tags"))
    return (
        tiled_join(*exploded_inputs, ["tag"])
        .filter(F.col("tag") == first_common_tag)
        .drop("tag")
    )
