"""Line-level text cleaning and document-level quality filtering.

All logic uses built-in per-row expressions, so the job is a single scan without a shuffle.
Duplicates are detected by sorting, which keeps the cost near linear for very long texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coread.llm.columns import let, words
from coread.operators.reshaping import with_struct_fields

REPEAT_WINDOW = 5
RULES = ("navigation", "boilerplate", "punctuation")

SYMBOL_PATTERN = r"[#*$%&|<>]"
# Symbols that are rare in prose, and consecutive exclamation or question marks.
NOISE_PATTERN = r"[#*$%&|<>^~=\\{}!?](?:(?<![!?])|(?=[!?])|(?<=[!?]{2}))"
# Terminal punctuation in several scripts, optionally followed by closing quotes or brackets.
SENTENCE_END_PATTERN = r"""[.!?:;…。！？؟।]["'”’»)\]]*+\z"""
# Pipes, arrows and bullets, plus > or / when surrounded by spaces.
MENU_SEPARATOR_PATTERN = r"[|»›·•>/](?:(?<![>/])|(?<=\x20.)(?=\x20))"

# Lines consisting only of one of these labels are classified as navigation.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "learn more",
    "log in",
    "log out",
    "menu",
    "next",
    "next page",
    "previous",
    "previous page",
    "read more",
    "search",
    "share",
    "sign in",
    "sign up",
    "skip to content",
    "skip to main content",
)
# Short lines containing one of these phrases are classified as boilerplate.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "click here",
    "cookie policy",
    "copyright ©",
    "enable javascript",
    "follow us on",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds for the line and document filters.

    :param min_words: minimum word count for a document to pass the base check.
    :param max_repeat_percent: maximum percentage of words in repeated n-grams to pass the base check.
    :param max_noise_share: maximum fraction of noise characters in a line that has at least three of them.
    :param min_open_line_words: minimum word count for a line without terminal punctuation.
    :param max_menu_item_words: maximum average words per item for a line with several separators to be a menu.
    :param max_notice_words: longer lines are treated as prose even if they contain a boilerplate phrase.
    :param max_lost_share: maximum fraction of a document's word characters that line removal may drop.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_noise_share: float = 0.15
    min_open_line_words: int = 6
    max_menu_item_words: int = 3
    max_notice_words: int = 30
    max_lost_share: float = 0.3


def clean_lines(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Remove lines of ``text`` that violate a rule, and flag documents that lose too much content.

    A line is removed if it is a menu or link label (navigation), a site notice or duplicate of an earlier line
    (boilerplate), or symbol-heavy or a short fragment without terminal punctuation (punctuation). It is counted
    under the first matching rule. Lines with no words are kept. Adds these columns:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (words covered by
      repeated 5-grams), all computed on the original text;
    - ``base_failed``: the text is too short or too repetitive, regardless of the line rules;
    - ``kept``: it passes the base check and ``lost_share`` (fraction of word characters removed) is within the limit;
    - ``n_navigation_lines``, ``n_boilerplate_lines``, ``n_punctuation_lines`` and ``cleaned_text``.

    Null text is treated as empty and rejected. Texts are never truncated, the loss limit is inclusive,
    duplicate rows get identical results, and empty input produces empty output.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    parts = F.struct(
        let(F.split(text, "\n"), lambda lines: _classify_lines(lines, rules)).alias(
            "lines"
        ),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
    )
    return with_struct_fields(
        documents,
        let(
            let(parts, _compute_quality_metrics),
            lambda metrics: _evaluate_quality(metrics, rules),
        ),
    )


def _classify_lines(lines: Column, rules: LineRules) -> Column:
    """Annotate each ``line`` with its ``words``, ``chars``, ``is_repeat`` flag and first violated rule (``breaks``)."""

    def annotate_line(line: Column, is_duplicate: Column) -> Column:
        return let(
            words(line),
            lambda line_words: F.struct(
                line.alias("line"),
                line_words.alias("words"),
                F.length(F.concat_ws("", line_words)).alias("chars"),
                (is_duplicate & (F.size(line_words) > 0)).alias("is_repeat"),
            ),
        )

    annotated_lines = F.zip_with(lines, _flag_duplicates(lines), annotate_line)
    return F.transform(
        annotated_lines,
        lambda line: line.withField("breaks", _first_violated_rule(line, rules)),
    )


def _first_violated_rule(line: Column, rules: LineRules) -> Column:
    text = line["line"]
    n_words = F.size(line["words"])
    is_label = text.rlike(rf"(?i)\A\W*+(?:{'|'.join(NAVIGATION_LABELS)})\W*+\z")
    is_menu = let(
        F.regexp_count(text, F.lit(MENU_SEPARATOR_PATTERN)),
        lambda n: (n >= 2) & (n_words - n <= (n + 1) * rules.max_menu_item_words),
    )
    is_notice = (n_words <= rules.max_notice_words) & text.rlike(
        rf"(?i)\b(?:{'|'.join(BOILERPLATE_PHRASES)})"
    )
    is_noisy = let(
        F.regexp_count(text, F.lit(NOISE_PATTERN)),
        lambda n: (n >= 3) & (n > line["chars"] * rules.max_noise_share),
    )
    is_fragment = (n_words < rules.min_open_line_words) & ~F.get(
        line["words"], n_words - 1
    ).rlike(SENTENCE_END_PATTERN)
    return (
        F.when(n_words == 0, None)
        .when(is_label | is_menu, "navigation")
        .when(line["is_repeat"] | is_notice, "boilerplate")
        .when(is_fragment | is_noisy, "punctuation")
    )


def _compute_quality_metrics(parts: Column) -> Column:
    lines = parts["lines"]
    removed_lines = F.filter(lines, lambda line: line["breaks"].isNotNull())
    return F.struct(
        _array_sum(F.transform(lines, lambda line: F.size(line["words"]))).alias(
            "n_words"
        ),
        _array_sum(lines["chars"]).alias("word_chars"),
        parts["n_symbols"].cast("long").alias("n_symbols"),
        _array_sum(lines["is_repeat"].cast("array<int>")).alias("n_dup_lines"),
        let(F.flatten(lines["words"]), _count_words_in_repeated_ngrams).alias(
            "n_repeat_words"
        ),
        _array_sum(removed_lines["chars"]).alias("lost_chars"),
        removed_lines["breaks"].alias("broken_rules"),
        F.array_join(
            F.filter(lines, lambda line: line["breaks"].isNull())["line"], "\n"
        ).alias("cleaned_text"),
    )


def _evaluate_quality(metrics: Column, rules: LineRules) -> Column:
    def count_violations(rule: str) -> Column:
        return F.size(
            F.filter(
                metrics["broken_rules"], lambda violated_rule: violated_rule == rule
            )
        ).cast("long")

    n_words = metrics["n_words"]
    base_failed = (n_words < rules.min_words) | (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    )
    lost_share = F.coalesce(
        F.try_divide(metrics["lost_chars"], metrics["word_chars"]), F.lit(0.0)
    )
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return F.struct(
        *(metrics[name].alias(name) for name in count_fields),
        base_failed.alias("base_failed"),
        (~base_failed & (lost_share <= rules.max_lost_share)).alias("kept"),
        lost_share.alias("lost_share"),
        *(count_violations(rule).alias(f"n_{rule}_lines") for rule in RULES),
        metrics["cleaned_text"].alias("cleaned_text"),
    )


def _count_words_in_repeated_ngrams(all_words: Column) -> Column:
    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(entry: Column, i: Column) -> Column:
            return (entry["item"] == F.get(sorted_ngrams, i - 1)["item"]) | (
                entry["item"] == F.get(sorted_ngrams, i + 1)["item"]
            )

        return F.sort_array(F.filter(sorted_ngrams, has_duplicate)["position"])

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            F.transform(
                starts,
                lambda start, i: F.least(
                    F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
                ),
            )
        )

    def count_repeated_words(ngrams: Column) -> Column:
        has_repeats = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_repeats,
            let(
                let(_sorted_with_positions(ngrams), find_duplicate_starts),
                count_covered_words,
            ),
        )

    n_ngrams = F.size(all_words) - (REPEAT_WINDOW - 1)
    ngrams = F.transform(
        F.sequence(F.lit(1), n_ngrams),
        lambda start: F.concat_ws(" ", F.slice(all_words, start, REPEAT_WINDOW)),
    )
    return F.coalesce(
        F.when(n_ngrams > 1, let(ngrams, count_repeated_words)), F.lit(0).cast("long")
    )


def _flag_duplicates(items: Column) -> Column:
    """Return a boolean array marking each item that duplicates an earlier one."""

    def compute_flags(sorted_entries: Column) -> Column:
        def flag_entry(entry: Column, i: Column) -> Column:
            seen = entry["item"].eqNullSafe(F.get(sorted_entries, i - 1)["item"])
            return F.struct(entry["position"].alias("position"), seen.alias("seen"))

        return F.sort_array(F.transform(sorted_entries, flag_entry))["seen"]

    return let(_sorted_with_positions(items), compute_flags)


def _sorted_with_positions(items: Column) -> Column:
    return F.sort_array(
        F.transform(
            items, lambda item, i: F.struct(item.alias("item"), i.alias("position"))
        )
    )


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)
