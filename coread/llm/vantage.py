"""Find all pairs of 64-bit fingerprints within a Hamming distance using vantage-point trees (Yianilos 1993).

Each node splits its fingerprints by distance to a vantage point. By the triangle inequality, two
fingerprints' distances to that point differ by at most the distance between them. Extending the inner
branch beyond the radius by that margin (``reach``) therefore keeps every close pair together in at
least one branch, so the two branches never need to be compared.

Distances between fingerprints concentrate around their mean, so a margin of three would replicate 30%
of them at every level. However, two fingerprints that differ in three bits differ in at most one bit
in one of their two halves. Each half therefore gets its own tree, which measures only those bits, with
half the margin and far less overlap.

The top levels of the trees are built from a sample and route each fingerprint to its shards. Each shard
then builds local trees whose leaves are searched by brute force. The sample affects only load balancing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coread.graph.components import local_connected_components

MAX_SHARD_SIZE = 1_000_000
MAX_SAMPLE = 2_000_000
SAMPLES_PER_SHARD = 64
SHARDS_PER_CORE = 2
LEAF_SIZE = 256
VANTAGE_TRIALS = 4
# A split must leave at most this fraction of a node's comparisons to justify replicating its overlap.
MAX_SPLIT_COST = 0.95
COMPARISON_BATCH_SIZE = 1 << 20
ROUTING_BUFFER_BATCHES = 100

Pairs = tuple[np.ndarray, np.ndarray]


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, max_sample: int = MAX_SAMPLE
) -> DataFrame:
    """Return every pair ``node1`` < ``node2`` of fingerprints within ``max_distance``.

    :param fingerprints: a materialized DataFrame of distinct ``fingerprint`` values.
    :param max_sample: maximum number of fingerprints sampled to build the routing trees.
    """

    def find_pairs(shard: np.ndarray) -> Iterator[Pairs]:
        return _find_pairs_in_shard(shard, max_distance)

    return _search_shards(fingerprints, max_distance, max_sample, find_pairs).distinct()


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_sample: int = MAX_SAMPLE
) -> DataFrame:
    """Return edges that form the same connected components as :func:`find_close_pairs`.

    Each shard emits at most one edge per fingerprint.
    """

    def build_spanning_forest(shard: np.ndarray) -> Iterator[Pairs]:
        roots = np.arange(len(shard))
        for pairs in _find_pairs_in_shard(shard, max_distance):
            roots = local_connected_components(
                len(shard), *roots[np.searchsorted(shard, pairs)]
            )[roots]
        is_non_root = shard[roots] != shard
        yield shard[roots[is_non_root]], shard[is_non_root]

    return _search_shards(fingerprints, max_distance, max_sample, build_spanning_forest)


@dataclass(frozen=True)
class Split:
    """A Hamming ball around ``vantage``, measured over the bits in ``mask``. Its branches overlap by ``reach``."""

    vantage: np.int64
    mask: np.int64
    radius: int
    reach: int

    def branches(self, fingerprints: np.ndarray) -> Pairs:
        distances = _popcount((fingerprints ^ self.vantage) & self.mask)
        return (
            fingerprints[distances <= self.radius + self.reach],
            fingerprints[distances > self.radius],
        )

    @classmethod
    def best(
        cls,
        fingerprints: np.ndarray,
        mask: np.int64,
        reach: int,
        rng: np.random.Generator,
    ) -> Split | None:
        """Return the split that minimizes comparisons over a few random vantage points and all radii.

        Returns None if its cost exceeds ``MAX_SPLIT_COST``.
        """
        candidates = fingerprints[rng.integers(len(fingerprints), size=VANTAGE_TRIALS)]
        distances = _popcount((fingerprints ^ candidates[:, None]) & mask)
        cdf = np.cumsum(
            [np.bincount(row, minlength=65 + reach) for row in distances], axis=1
        ) / len(fingerprints)
        costs = cdf[:, reach:] ** 2 + (1 - cdf[:, :65]) ** 2
        trial, radius = divmod(int(costs.argmin()), 65)
        return (
            cls(candidates[trial], mask, radius, reach)
            if costs[trial, radius] <= MAX_SPLIT_COST
            else None
        )


@dataclass(frozen=True)
class Node:
    """A numbered leaf, a split with two branches, or a fork that sends all fingerprints to both subtrees."""

    children: tuple[Node, ...] = ()
    split: Split | None = None
    number: int = 0

    def route(self, fingerprints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the number of each leaf reached, along with the fingerprints routed to it."""
        if not self.children:
            yield self.number, fingerprints
            return
        branches = (
            self.split.branches(fingerprints)
            if self.split
            else (fingerprints, fingerprints)
        )
        for child, members in zip(self.children, branches):
            if len(members):
                yield from child.route(members)


def build_vp_trees(fingerprints: np.ndarray, max_distance: int, leaf_size: int) -> Node:
    """Build trees in which any two values within ``max_distance`` share a leaf, even values not in ``fingerprints``."""
    rng, leaf_ids = np.random.default_rng(0), count()

    def build_fork(members: np.ndarray) -> Node:
        return Node(
            tuple(
                build_tree(members, mask, len(members))
                for mask in _split_bit_masks(members)
            )
        )

    def build_tree(members: np.ndarray, mask: np.int64, n_at_fork: int) -> Node:
        if len(members) > leaf_size:
            if split := Split.best(members, mask, max_distance // 2, rng):
                return Node(
                    tuple(
                        build_tree(branch, mask, n_at_fork)
                        for branch in split.branches(members)
                    ),
                    split,
                )
            if 2 * len(members) <= n_at_fork:
                # Too similar under this mask (e.g. near-duplicates), so redistribute the varying bits over new masks.
                return build_fork(members)
        return Node(number=next(leaf_ids))

    return build_fork(fingerprints) if len(fingerprints) > leaf_size else Node()


def _search_shards(
    fingerprints: DataFrame,
    max_distance: int,
    max_sample: int,
    search_fn: Callable[[np.ndarray], Iterator[Pairs]],
) -> DataFrame:
    """Route fingerprints to overlapping shards and return the pairs that ``search_fn`` finds in each sorted shard."""
    fingerprints = fingerprints.select("fingerprint")
    trees = fingerprints.sparkSession.sparkContext.broadcast(
        _build_routing_trees(fingerprints, max_distance, max_sample)
    )

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while buffer := [
            batch["fingerprint"].to_numpy()
            for batch in islice(batches, ROUTING_BUFFER_BATCHES)
        ]:
            shard_ids, members = zip(*trees.value.route(np.concatenate(buffer)))
            yield pa.record_batch(
                {"shard": pa.array(shard_ids, pa.int64()), "members": pa.array(members)}
            )

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = np.sort(
            np.concatenate(
                [pc.list_flatten(batch["members"]).to_numpy() for batch in batches]
            )
        )
        for node1, node2 in search_fn(shard):
            yield pa.record_batch({"node1": node1, "node2": node2})

    routed = fingerprints.mapInArrow(route_to_shards, "shard long, members array<long>")
    # Shards are small but CPU-intensive, so AQE must not coalesce these partitions.
    n_tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        routed.repartition(n_tasks, "shard")
        .groupBy("shard")
        .applyInArrow(search_shard, "node1 long, node2 long")
    )


def _build_routing_trees(
    fingerprints: DataFrame, max_distance: int, max_sample: int
) -> Node:
    n_fingerprints = fingerprints.count()
    n_cores = fingerprints.sparkSession.sparkContext.defaultParallelism
    shard_size = min(
        max(n_fingerprints // (SHARDS_PER_CORE * n_cores), LEAF_SIZE), MAX_SHARD_SIZE
    )
    sample_rate = min(
        SAMPLES_PER_SHARD / shard_size, max_sample / max(n_fingerprints, 1)
    )
    sample = fingerprints.filter(
        F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 40)) < sample_rate * (1 << 40)
    )
    values = np.sort(sample.limit(max_sample).toArrow()["fingerprint"].to_numpy())
    return build_vp_trees(values, max_distance, max(round(sample_rate * shard_size), 1))


def _find_pairs_in_shard(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[Pairs]:
    """Yield a shard's close pairs in bounded-size chunks. Overlapping leaves may produce duplicate pairs."""
    pairs, n_pairs = [], 0
    for _, leaf in build_vp_trees(fingerprints, max_distance, LEAF_SIZE).route(
        fingerprints
    ):
        step = max(COMPARISON_BATCH_SIZE // len(leaf), 1)
        for start in range(0, len(leaf), step):
            tail = leaf[start:]
            rows, columns = np.divmod(
                np.flatnonzero(_popcount(tail[:step, None] ^ tail) <= max_distance),
                len(tail),
            )
            pairs.append(tail[np.stack([rows, columns])[:, rows < columns]])
            n_pairs += pairs[-1].shape[1]
            if n_pairs >= COMPARISON_BATCH_SIZE:
                yield tuple(np.hstack(pairs))
                pairs, n_pairs = [], 0
    if n_pairs:
        yield tuple(np.hstack(pairs))


def _split_bit_masks(fingerprints: np.ndarray) -> tuple[np.int64, np.int64]:
    """Return two complementary 64-bit masks, with the high-variance bits divided evenly between them."""
    bits = np.int64(1) << np.arange(64)
    bit_frequencies = np.array(
        [np.count_nonzero(fingerprints & bit) for bit in bits]
    ) / len(fingerprints)
    mask = np.bitwise_or.reduce(
        bits[np.argsort(np.abs(bit_frequencies - 0.5), kind="stable")[::2]]
    )
    return mask, ~mask


def _popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))
