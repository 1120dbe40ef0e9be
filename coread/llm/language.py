"""Identify the language of web text by Bayesian fusion of its content, declared language and host.

    P(language | evidence) ~ P(text | language) * P(declared | language) * P(language | host)

The text likelihood comes from byte trigrams. The reliability of declared languages is estimated by
comparing all declarations with their texts. A host's prior is the language distribution of its other pages,
smoothed hierarchically towards the other hosts in its domain, then the other domains under its suffix, and
finally the corpus distribution, adjusted for country-code suffixes. The text likelihood dominates for long
texts, while the other evidence matters more for short ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coread.llm.batches import matrix_to_list_array, split_batches, slice_by_bytes
from coread.llm.columns import extract_host, let, sanitize_text
from coread.llm.markup import Page
from coread.operators.lookup import lookup
from coread.operators.reshaping import (
    flatten_struct,
    make_unique_column_name,
    with_struct_fields,
)
from coread.storage.scratch import materialize, materialize_with_metrics

MAX_LANGUAGES = 200
TRIGRAM_BITS = 16
# Each byte appears in three trigrams, so their log likelihoods are weighted by one third.
TEXT_WEIGHT = 1 / 3
# Interpolation weight for smoothing a language's trigram frequencies with the mean over all languages.
BACKGROUND_SHARE = 0.01
# Pseudocount given to the parent's prior at each level of the hierarchy.
PRIOR_STRENGTH = 3.0
# Confidence in a declared language or a country-code suffix before any data is observed.
INITIAL_TRUST = 0.7

# The main language for selected country-code suffixes.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "id": "id",
    "ie": "en",
    "il": "he",
    "ir": "fa",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "th": "th",
    "tr": "tr",
    "tw": "zh",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}

# Matches the registered domain: one label followed by the suffix, or by a two-part suffix like "co.uk".
_DOMAIN_PATTERN = (
    r"(?:\A|\.)([^.]++(?:\.(?:ac|co|com|edu|gov|net|org)(?=\.[a-z]{2}\z))?\.[^.]++)\z"
)
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of hashed byte trigrams, with one row per entry in ``languages``."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, max_languages: int = MAX_LANGUAGES
    ) -> LanguageModel:
        """Count trigrams in each ``text`` with a ``lang`` label. Raise if there are over ``max_languages`` languages."""
        labelled = documents.select(
            primary_language(F.col("lang")).alias("lang"), sanitize_text().alias("text")
        ).dropna()
        languages = sorted(
            lang
            for (lang,) in labelled.select("lang")
            .distinct()
            .limit(max_languages + 1)
            .collect()
        )
        if len(languages) > max_languages:
            raise ValueError(f"the labels name more than {max_languages} languages")

        def count_trigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(languages) << TRIGRAM_BITS, np.int64)
            for batch in split_batches(batches):
                trigrams, lengths = _hash_trigrams(batch["text"])
                language_indices = pc.index_in(
                    batch["lang"], pa.array(languages)
                ).to_numpy()
                np.add.at(
                    counts,
                    np.repeat(language_indices << TRIGRAM_BITS, lengths) + trigrams,
                    1,
                )
            yield pa.record_batch(
                {"cell": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        flat_indices, totals = (
            labelled.mapInArrow(count_trigrams, "cell long, n long")
            .groupBy("cell")
            .sum("n")
            .toArrow()
            .columns
        )
        counts = np.zeros((len(languages), 1 << TRIGRAM_BITS))
        counts.ravel()[flat_indices.to_numpy()] = totals.to_numpy()
        counts[:, 0] = 0
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        smoothed = (
            1 - BACKGROUND_SHARE
        ) * frequencies + BACKGROUND_SHARE * frequencies.sum(axis=0) / max(
            len(languages), 1
        )
        # Trigrams unseen in every language get a log probability of zero, so they do not affect scores.
        return cls(
            tuple(languages),
            np.log(np.where(smoothed > 0, smoothed, 1)).astype(np.float32),
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return weighted log likelihoods by language, one row per text. Texts with no known trigrams get zeros."""
        trigrams, lengths = _hash_trigrams(texts)
        sums = [
            np.add.reduceat(row.take(trigrams), np.cumsum(lengths) - lengths)
            for row in self.log_probabilities
        ]
        return TEXT_WEIGHT * np.array(sums, np.float64).T


def primary_language(tag: Column) -> Column:
    """Return the lowercase primary subtag of a language tag like ``en-GB``, or null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(tag, r"\A\s*+([A-Za-z]*)", 1)), F.lit(""))


def extract_language_evidence(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with its main ``text`` and ``declared`` language, and add the ``host`` of ``url``."""

    @F.arrow_udf("text string, declared string")
    def parse_pages(htmls: pa.Array) -> pa.Array:
        parsed = (Page(html.as_py()) for html in htmls)
        records = [
            (page.text_of(page.own_containers()), page.language) for page in parsed
        ]
        return pa.array(
            records, pa.struct({"text": pa.string(), "declared": pa.string()})
        )

    return (
        with_struct_fields(pages, parse_pages(sanitize_text("html")))
        .withColumn("host", extract_host(F.col("url")))
        .drop("html")
    )


def identify_languages(df: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` with its most probable ``language``, given the text, its ``declared`` language and its ``host``.

    Also adds the ``confidence`` of the prediction, the ``probabilities`` of all the model's languages, and the
    ``text_language`` predicted from the text alone. Texts are read once and are not shuffled.

    Evidence that is null, empty or unknown to the model is ignored: a text without letters has a null
    ``text_language`` and contributes to no prior, and a row with no evidence gets the most common language in
    the corpus. Ties are broken alphabetically. Texts are never truncated, duplicate rows each count, and empty
    input returns an empty DataFrame. A model with no languages yields nulls.
    """
    vector_ops = _LanguageVectorOps(model.languages or (None,))
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def log_likelihoods(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield matrix_to_list_array(
                np.vstack(
                    [
                        broadcast_model.value.log_likelihoods(texts[text_slice])
                        for text_slice in slice_by_bytes(texts)
                    ]
                )
            )

    evidence_col = make_unique_column_name(df, "evidence")
    text_posterior = (
        let(log_likelihoods(sanitize_text()), _posterior)
        if model.languages
        else F.lit(None).cast("array<double>")
    )
    evidence_struct = F.struct(
        text_posterior.alias("text"),
        vector_ops.number(primary_language(F.col("declared"))).alias("declared"),
    )
    materialized = materialize(
        df.withColumn(evidence_col, evidence_struct).drop("text")
    )

    evidence = materialized.select("host", f"{evidence_col}.*")
    host_priors, corpus_prior = _estimate_host_priors(evidence, vector_ops)
    with_priors = lookup(
        materialized,
        F.col("host"),
        host_priors.select("key", F.struct("counts", "prior").alias("probabilities")),
    )
    text_probabilities = F.col(evidence_col)["text"]
    host_stats = F.col("probabilities")
    prior = F.coalesce(
        _smooth_counts(
            _leave_one_out(host_stats["counts"], text_probabilities),
            host_stats["prior"],
        ),
        corpus_prior,
    )
    declared_likelihoods = F.get(
        _declaration_likelihoods(evidence, vector_ops), F.col(evidence_col)["declared"]
    )
    posterior = _normalize(
        _apply_likelihoods(
            _apply_likelihoods(prior, text_probabilities), declared_likelihoods
        )
    )
    prediction = let(
        posterior,
        lambda probabilities: F.struct(
            vector_ops.likeliest(probabilities).alias("language"),
            F.array_max(probabilities).alias("confidence"),
            vector_ops.likeliest(text_probabilities).alias("text_language"),
            vector_ops.as_map(probabilities).alias("probabilities"),
        ),
    )
    return flatten_struct(
        with_priors.withColumn(
            evidence_col, F.when(F.lit(bool(model.languages)), prediction)
        ),
        evidence_col,
    )


@dataclass(frozen=True)
class _LanguageVectorOps:
    """Column expressions for arrays with one value per language."""

    names: tuple[str | None, ...]

    def each(self, make_element: Callable[[int], Column]) -> Column:
        return F.array(*map(make_element, range(len(self.names))))

    def summed(self, vector_col: str) -> Column:
        return self.each(lambda i: F.coalesce(F.sum(F.col(vector_col)[i]), F.lit(0.0)))

    def number(self, language: Column) -> Column:
        return (
            F.nullif(F.array_position(self._array(), language).cast("int"), F.lit(0))
            - 1
        )

    def likeliest(self, probabilities: Column) -> Column:
        return F.get(
            self._array(),
            F.array_position(probabilities, F.array_max(probabilities)).cast("int") - 1,
        )

    def as_map(self, probabilities: Column) -> Column:
        return F.map_from_arrays(self._array(), probabilities)

    def _array(self) -> Column:
        return self.each(lambda i: F.lit(self.names[i]).cast("string"))


def _estimate_host_priors(
    evidence: DataFrame, vector_ops: _LanguageVectorOps
) -> tuple[DataFrame, Column]:
    """Return a DataFrame of language ``counts`` and parent ``prior`` by host ``key``, and the corpus-wide prior.

    Each host has one vote in its domain and each domain one vote in its suffix, regardless of page count.
    """
    hosts = evidence.groupBy(F.col("host").alias("key")).agg(
        vector_ops.summed("text").alias("counts")
    )
    hosts, metrics = materialize_with_metrics(
        hosts,
        **{str(i): F.sum(F.col("counts")[i]) for i in range(len(vector_ops.names))},
    )
    corpus_prior = _normalize(
        vector_ops.each(lambda i: F.lit(1 + (metrics[str(i)] or 0.0)))
    )
    key = F.col("key")
    vote = _normalize(F.col("counts"))
    domain = F.coalesce(
        F.nullif(F.regexp_extract(key, _DOMAIN_PATTERN, 1), F.lit("")), key
    )
    suffix = F.when(key.contains("."), F.substring_index(key, ".", -1)).otherwise("")

    def aggregate_by_parent(children: DataFrame, parent_key: Column) -> DataFrame:
        votes = children.select(parent_key.alias("key"), vote.alias("vote"))
        return votes.groupBy("key").agg(vector_ops.summed("vote").alias("counts"))

    def with_prior(
        children: DataFrame, parent_key: Column, parents: DataFrame
    ) -> DataFrame:
        joined = lookup(
            children, parent_key, parents.withColumnRenamed("counts", "votes")
        )
        return joined.select(
            "key",
            "counts",
            _smooth_counts(_leave_one_out(F.col("votes"), vote), F.col("prior")).alias(
                "prior"
            ),
        )

    hosts = hosts.dropna(subset="key")
    domains = materialize(aggregate_by_parent(hosts, domain))
    language_by_suffix = F.create_map(
        *(F.lit(code) for entry in SUFFIX_LANGUAGES.items() for code in entry)
    )
    suffix_prior = let(
        vector_ops.number(language_by_suffix[key]),
        lambda language_index: F.transform(
            corpus_prior,
            lambda probability, i: (1 - INITIAL_TRUST) * probability
            + F.when(i == language_index, INITIAL_TRUST).otherwise(0),
        ),
    )
    suffixes = aggregate_by_parent(domains, suffix).withColumn(
        "prior", _normalize(suffix_prior)
    )
    return (
        with_prior(hosts, domain, with_prior(domains, suffix, suffixes)),
        corpus_prior,
    )


def _declaration_likelihoods(
    evidence: DataFrame, vector_ops: _LanguageVectorOps
) -> Column:
    """Estimate P(declared | language) as a nested array, indexed by declared language and then by text language."""
    n_languages = len(vector_ops.names)
    counts = PRIOR_STRENGTH * (
        INITIAL_TRUST * np.eye(n_languages) + (1 - INITIAL_TRUST) / n_languages
    )
    by_declaration = evidence.dropna(subset="declared").groupBy("declared")
    for declared_index, observed_counts in by_declaration.agg(
        vector_ops.summed("text")
    ).collect():
        counts[declared_index] += observed_counts
    return F.array(*map(F.lit, counts / counts.sum(axis=0)))


def _posterior(log_likelihoods: Column) -> Column:
    """Return the text-only posterior (softmax of the log likelihoods), or null if the text provides no evidence."""
    ratios = let(
        F.array_max(log_likelihoods),
        lambda maximum: F.transform(log_likelihoods, lambda x: F.exp(x - maximum)),
    )
    return F.when(F.array_min(log_likelihoods) < 0, _normalize(ratios))


def _normalize(vector: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        return F.aggregate(
            values,
            F.lit(0.0),
            lambda acc, x: acc + x,
            lambda total: F.when(total > 0, F.transform(values, lambda x: x / total)),
        )

    return let(vector, divide_by_sum)


def _smooth_counts(counts: Column, prior: Column) -> Column:
    return _normalize(
        F.zip_with(
            counts,
            prior,
            lambda count, probability: count + PRIOR_STRENGTH * probability,
        )
    )


def _leave_one_out(counts: Column, contribution: Column) -> Column:
    """Subtract a member's contribution, if any, from the counts so that it does not influence its own prior."""
    return F.coalesce(
        F.zip_with(
            counts,
            contribution,
            lambda count, member_count: F.greatest(count - member_count, F.lit(0.0)),
        ),
        counts,
    )


def _apply_likelihoods(prior: Column, likelihoods: Column) -> Column:
    return let(
        prior,
        lambda probabilities: F.coalesce(
            F.zip_with(probabilities, likelihoods, lambda x, y: x * y), probabilities
        ),
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed byte trigrams of the texts' lowercased letters and the count per text. Hash 0 means no trigram."""
    encoded = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(
        b"  ".join([b"", *encoded, b""]).translate(_LETTERS_ONLY), np.uint8
    ).astype(np.uint32)
    hashes = (
        (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1)
    ) >> (32 - TRIGRAM_BITS)
    return (hashes * (data[1:-1] != 0x20)).astype(np.intp), np.array(
        [len(text) + 2 for text in encoded]
    )
