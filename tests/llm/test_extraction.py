"""All pages in these tests are synthetic, some with deliberately malformed markup."""

import re
from html import unescape
from operator import itemgetter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from coread.llm.extraction import extract_main_text
from coread.llm.markup import Page
from coread.llm.queries import page_texts
from tests.llm.made_up import (
    collect_by_id,
    collect_records,
    read_sample_table,
    with_clashing_columns,
)
from tests.made_up import frame

PAGES_SCHEMA = "page_id long, url string, html string"
MAIN_TEXT = (
    "A paragraph that is long enough to be the main thing on any of these small pages."
)
UNMARKED_COMMENT_HTML = "<div><p>What a reader had to say, in markup that does not give it away at all.</div>"
BOILERPLATE_HTML = """
    <header><h1>Site</h1></header><nav>Menu</nav><div class="cookie-notice">We use cookies.</div><aside>More</aside>
    <div id="adSlot3">Buy</div><form><label>Name</label><button>Send</button></form><p hidden>Hidden</p>
    <ul><li><a href=a>One</a><li><a href=b>Two</a><li><a href=c>Three</a></ul><div role="dialog">Sign up</div>
    <section class="comments"><p>A reader's comment that goes on and on and on and on and on and on and on and on and on
    for much longer than the article does.</section><script>write("<p>no</p>")</script><footer>Imprint</footer>
"""


def own_text(html):
    page = Page(html)
    return page.text_of(page.own_containers())


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp;amp; &lt;b&gt; &#233;&#x1F4D6; &copy 1 < 2",
            "a &amp; <b> é📖 © 1 < 2",
        ),
        (
            "<P> one\n\t two&nbsp; <B>th</B>ree <p>four<br>five<li>six<li>seven",
            "one two three\nfour\nfive\nsix\nseven",
        ),
        (
            '<p title="a>b">one<!-- <p>no --> two<style>p{}</style></b></div><img alt=">">',
            "one two",
        ),
        (
            "<title>no</title><table><tr><td><h2>one</h2>two<p>three<script>cut off",
            "one\ntwo\nthree",
        ),
        ("<article><p><b>one<br><p>two</b> more</article><footer>no", "one\ntwo more"),
        (
            "<article><header><h1>Title</h1></header><p>See <a href=x>this</a>.<p><a>Link</a></article>",
            "Title\nSee this.\nLink",
        ),
        (
            f"{BOILERPLATE_HTML}<div><p>{MAIN_TEXT}</p>{BOILERPLATE_HTML}<p>End.</div>{BOILERPLATE_HTML}",
            f"{MAIN_TEXT}\nEnd.",
        ),
        (
            f"<form><div class='has-sidebar'><h1>Title</h1><p>{MAIN_TEXT}</div></form>",
            f"Title\n{MAIN_TEXT}",
        ),
        (f"<p>&#{'0' * 5000}65;&#{'9' * 5000};", "A�"),
        ("<div>" * 30_000 + "deep" + "</b>" * 30_000, "deep"),
        (BOILERPLATE_HTML, ""),
        (
            f"<div><div><h1>Title</h1><p>{MAIN_TEXT}</div><div>{UNMARKED_COMMENT_HTML * 3}</div></div>",
            f"Title\n{MAIN_TEXT}",
        ),
        (
            f"<div><h1>Title</h1><div><div class=text><p>{MAIN_TEXT}</div></div></div><div>Imprint</div>",
            f"Title\n{MAIN_TEXT}",
        ),
        (
            f"<article><h1>Title</h1><div><p>{MAIN_TEXT}</div><article>{UNMARKED_COMMENT_HTML}</article>",
            f"Title\n{MAIN_TEXT}",
        ),
        (
            f"<div><section>{MAIN_TEXT}</section><section>End.</section></div>",
            f"{MAIN_TEXT}\nEnd.",
        ),
    ],
    ids=range(15),
)
def test_extracts_text_from_single_page(html, text):
    assert own_text(html) == text


@pytest.mark.parametrize(
    ("whole", "part"),
    [
        (
            "<div>{}</div>",
            "<div><p>{}</p></div><div></div><div role=dialog>Sign up</div>",
        ),
        ("<div>{}</div>", "<div><div><p>{}</p></div></div>"),
        ("<div><table>{}</table></div>", "<tr><td><p>{}</p></td></tr>"),
    ],
)
def test_extracts_full_article_split_across_plain_containers(whole, part):
    texts = ["A short opening.", " ".join([MAIN_TEXT] * 6), " ".join([MAIN_TEXT] * 3)]
    article = whole.format("".join(map(part.format, texts)))
    assert own_text(f"{article}<div><div>Imprint</div></div>") == "\n".join(texts)


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' &#;a!-",
                "<p>",
                "</p>",
                "<div>",
                "</div>",
                "<a>",
                "<td>",
                "<script>",
                "<nav>",
            ]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_lines(fragments):
    assert all(
        line and line == " ".join(line.split())
        for line in own_text("".join(fragments)).splitlines()
    )


def test_host_consensus_corrects_outlier_page_and_supports_multiple_templates(spark):
    def make_post(page_id, content):
        return f'<div class="c{page_id} k"><p>{content}</div><div class="t"><p>{MAIN_TEXT}</div>'

    rows = [
        (page_id, f"https://A.example/{page_id}", make_post(page_id, MAIN_TEXT * 9))
        for page_id in range(6)
    ]
    rows += [
        (page_id, f"http://a.example:80/{page_id}", f"<main>{MAIN_TEXT}</main>")
        for page_id in (6, 7)
    ]
    rows += [
        (8, "//me@a.example./", make_post(8, "Brief.")),
        (9, "http://b.example", make_post(9, "Brief.")),
    ]
    rows += [(10, "a.example/other", "<section>Unlike the rest.</section>")]
    actual = collect_by_id(
        extract_main_text(frame(spark, rows, PAGES_SCHEMA)), "page_id"
    )
    assert [
        itemgetter("text", "path", "by_consensus")(actual[page_id])
        for page_id in range(7, 11)
    ] == [
        (MAIN_TEXT, "body>main", True),
        ("Brief.", "body>div.c#.k", True),
        (MAIN_TEXT, "body>div.t", False),
        ("Unlike the rest.", "body>section", False),
    ]


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        (1, None, "<p>one"),
        (None, "http://a", "<p>📖"),
        (2, "http://a", None),
        (3, "::", ""),
        (3, "::", ""),
    ]
    rows.append((4, "http://a", "<p>word</p>" * 100_000))
    actual = collect_records(
        extract_main_text(
            with_clashing_columns(frame(spark, rows, PAGES_SCHEMA), "text", "path")
        )
    )
    assert sorted(row["n_chars"] for row in actual) == [0, 0, 0, 1, 3, 499_999]
    assert all(len(row["text"]) == row["n_chars"] for row in actual)
    assert extract_main_text(frame(spark, [], PAGES_SCHEMA)).isEmpty()


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    actual = collect_by_id(page_texts(spark, sample_dir), "page_id")
    for page in read_sample_table(sample_dir, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        assert actual[page["page_id"]]["text"] == "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block
        )
