import re
from collections import Counter
from random import Random

from coread.llm.line_rules import LineRules, clean_lines
from coread.llm.queries import line_quality
from tests.llm.made_up import (
    collect_by_id,
    documents,
    make_edge_case_documents,
    prose,
    collect_records,
    read_sample_table,
    split_words,
    with_clashing_columns,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def assert_counts(row, text):
    assert tuple(row[name] for name in COUNT_COLUMNS) == reference_counts(text)
    assert not (row["kept"] and row["base_failed"])


def test_counts_match_reference_for_random_text_with_mixed_whitespace(spark):
    rng = Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "a\n",
        "📖",
        "<|",
        "\n",
        "\r",
        "\x0b",
        "\t",
        "\xa0",
        "\x1c",
        "\x85",
    ]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(3, 14)], k=rng.randint(0, 60)))
        for _ in range(400)
    ]
    for row in collect_records(clean_lines(documents(spark, texts))):
        assert_counts(row, row["text"])


def test_each_rule_removes_only_matching_lines(spark):
    invalid_lines_by_rule = {
        "navigation": [
            "Home | News | About us | Contact",
            "Shop > Books > Crime",
            "« Previous page",
        ],
        "boilerplate": [
            "© 2020 Example. All rights reserved.",
            "This site uses cookies.",
        ],
        "punctuation": [
            "BUY!! NOW!! AND!! SAVE!! LOTS!! OF!! MONEY!!",
            "Posted by admin",
            "a### b$$$ c%%% d&&& e*** f.",
        ],
    }
    valid_lines = [
        "",
        "Really?",
        "“Yes.”",
        "Tom & Jo pay $5, or 3% more.",
        "a line of prose that simply breaks off",
        "A | B is a union.",
    ]
    body = "\n".join([prose(1, 200), *valid_lines])
    texts = ["\n".join([*lines, body]) for lines in invalid_lines_by_rule.values()] + [
        f"{body}\nReally?\n\nReally?"
    ]
    rows = collect_by_id(clean_lines(documents(spark, texts)))
    for doc_id, (rule, lines) in enumerate(invalid_lines_by_rule.items()):
        assert rows[doc_id]["cleaned_text"] == body and rows[doc_id][
            f"n_{rule}_lines"
        ] == len(lines)
    assert (
        rows[3]["cleaned_text"] == f"{body}\n" and rows[3]["n_boilerplate_lines"] == 2
    )
    assert all(row["kept"] for row in rows.values())


def test_max_lost_share_is_inclusive(spark):
    line = "a b c d e f g h i."
    rows = collect_by_id(
        clean_lines(
            documents(spark, [f"{line}\n{'x' * 10}", f"{line}\n{'x' * 11}"]),
            LineRules(max_lost_share=0.5),
        )
    )
    assert [
        (rows[doc_id]["base_failed"], rows[doc_id]["kept"]) for doc_id in (0, 1)
    ] == [(False, True), (False, False)]


def test_handles_edge_cases_and_empty_input(odd_documents, no_documents):
    rows = collect_records(
        clean_lines(with_clashing_columns(odd_documents, "kept", "n_words"))
    )
    assert len(rows) == len(make_edge_case_documents())
    for row in rows:
        assert_counts(row, row["text"])
        assert row["text"] or (row["cleaned_text"], row["lost_share"], row["kept"]) == (
            "",
            0.0,
            False,
        )
    assert clean_lines(no_documents).isEmpty()


def test_sample_data_matches_labels_without_shuffle_or_python_udfs(
    spark, sample_dir, capsys
):
    result = line_quality(spark, sample_dir)
    result.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
    rows = collect_by_id(result)
    for document in read_sample_table(sample_dir, "documents"):
        assert_counts(rows[document["doc_id"]], document["text"])
    labels = [
        label
        for label in read_sample_table(sample_dir, "labels")
        if not rows[label["doc_id"]]["base_failed"]
    ]
    assert sum(
        rows[label["doc_id"]]["kept"] == bool(label["quality"]) for label in labels
    ) >= 0.99 * len(labels)
