"""Identity resolution: link the accounts and devices that belong to one person or household."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coread.functions.ids import nullify_missing_id
from coread.graph.components import connected_components, canonicalize_labels
from coread.operators.reshaping import symmetrize_pairs
from coread.sources.events import decode_events
from coread.storage.scratch import materialize

ACCOUNT_PREFIX, DEVICE_PREFIX = "u:", "d:"
# An id linked to more ids than this is treated as a placeholder shared by unrelated users.
MAX_PARTNERS = 10


def stitch_identities(log: DataFrame, max_partners: int = MAX_PARTNERS) -> DataFrame:
    """Return each account and device as a ``node``, with its resolved ``person`` and that person's ``n_nodes``."""
    account = F.concat(F.lit(ACCOUNT_PREFIX), nullify_missing_id(F.col("uid"))).alias(
        "node1"
    )
    device = F.concat(F.lit(DEVICE_PREFIX), nullify_missing_id(F.col("appudid"))).alias(
        "node2"
    )
    id_pairs = materialize(
        decode_events(log, ["uid", "appudid"]).select(account, device).distinct()
    )

    by_node = (
        symmetrize_pairs(id_pairs)
        .dropna(subset=["node1"])
        .groupBy(F.col("node1").alias("node"))
    )
    nodes = materialize(by_node.agg(F.count("node2").alias("n_partners")))
    placeholders = materialize(
        nodes.filter(F.col("n_partners") > max_partners).select("node")
    )
    edges = (
        id_pairs.dropna()
        .join(placeholders.toDF("node1"), "node1", "left_anti")
        .join(placeholders.toDF("node2"), "node2", "left_anti")
    )
    return canonicalize_labels(connected_components(nodes, edges)).toDF(
        "node", "person", "n_nodes"
    )
