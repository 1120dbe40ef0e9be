"""Extract the main text of web pages using per-host consensus.

Pages on the same host share a few templates. Extraction from a single page can go wrong, for example when a
short article sits next to a long teaser, but most pages of a template agree on the same container. Each page
therefore votes for the generalised path of its best container. Votes are aggregated by host, and a second
pass extracts the text using the top-ranked paths.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coread.llm.columns import extract_host, let, sanitize_text
from coread.llm.markup import Page
from coread.operators.lookup import lookup
from coread.operators.ranking import top_k
from coread.operators.reshaping import with_struct_fields

PATHS_PER_HOST = 4
MIN_VOTES = 2
MIN_SHARE_OF_WINNER = 0.25

_EXTRACTION_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_chars": pa.int64(),
        "path": pa.string(),
        "by_consensus": pa.bool_(),
    }
)


def extract_main_text(
    pages: DataFrame, paths_per_host: int = PATHS_PER_HOST, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Add the main content of each ``html`` as ``text``, one line per block, and its length as ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments are excluded.
    ``path`` is the container's path, and ``by_consensus`` is true if it is a consensus path for the host of ``url``.
    A page with no host, or with no matching consensus path, falls back to its own best container.

    Null, empty and boilerplate-only pages yield empty text. Pages are parsed in full regardless of length or
    nesting depth. Duplicate rows each vote and get identical results, ties are broken by path hash,
    and empty input returns an empty DataFrame.
    """

    @F.arrow_udf("text string, n_chars long, path string, by_consensus boolean")
    def extract(htmls: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            [
                _extract_article(html.as_py(), host_paths or ())
                for html, host_paths in zip(htmls, paths.to_pylist())
            ],
            _EXTRACTION_TYPE,
        )

    pages_with_paths = lookup(
        pages, _host_key(), _find_consensus_paths(pages, paths_per_host, min_votes)
    )
    return with_struct_fields(pages_with_paths, extract(sanitize_text("html"), "path"))


def _host_key() -> Column:
    return let(
        extract_host(F.col("url")),
        lambda host: F.when(host.isNotNull(), F.xxhash64(host)),
    )


def _find_consensus_paths(
    pages: DataFrame, paths_per_host: int, min_votes: int
) -> DataFrame:
    """Return the hashes of each host's consensus paths, ordered by descending vote count."""

    @F.arrow_udf("long")
    def find_best_paths(htmls: pa.Array) -> pa.Array:
        containers = (Page(html.as_py()).best_container() for html in htmls)
        return pa.array(
            [container and container.path for container in containers], pa.int64()
        )

    pages_with_host = pages.select(_host_key().alias("key"), "html").filter(
        F.col("key").isNotNull()
    )
    candidate_paths = pages_with_host.select(
        "key", find_best_paths(sanitize_text("html")).alias("path")
    )
    vote_counts = candidate_paths.groupBy("key", "path").agg(
        F.count("path").alias("votes")
    )
    eligible_paths = vote_counts.filter(F.col("votes") >= max(min_votes, 1))
    top_paths = top_k(
        eligible_paths, ["key"], [F.desc("votes"), "path"], paths_per_host
    )
    ranked = top_paths.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("pos", "path", "votes"))).alias("ranked")
    )
    vote_threshold = F.col("ranked")[0]["votes"] * MIN_SHARE_OF_WINNER
    return ranked.select(
        "key",
        F.filter("ranked", lambda candidate: candidate["votes"] >= vote_threshold)[
            "path"
        ].alias("path"),
    )


def _extract_article(
    html: str, consensus_paths: Sequence[int]
) -> tuple[str, int, str | None, bool]:
    page = Page(html)
    consensus_containers = next(
        filter(None, map(page.containers_at, consensus_paths)), []
    )
    containers = consensus_containers or page.own_containers()
    text = page.text_of(containers)
    return (
        text,
        len(text),
        containers[0].describe() if containers else None,
        bool(consensus_containers),
    )
