"""HTML parsing and container scoring for main content extraction.

This is not a full HTML parser. It matches browser behavior only where nesting and text require it: void and raw-text
elements, omitted or unmatched end tags, and truncated pages. Runtime is linear in the page size.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

from xxhash import xxh64_intdigest

CONTAINERS = frozenset("article body center div form main section td".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = (
    CONTAINERS
    | HEADINGS
    | frozenset(
        "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer header hgroup "
        "hr legend li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
    )
)
# Void elements, plus the elements that every page has implicitly (html, head, body).
VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Maps a start tag to the open blocks it implicitly closes. Every block also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Boilerplate around the main content is detected by tag, ARIA role, or a keyword in the class or id.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies disqus foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo related replies reply share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Classes with these prefixes describe state or layout, not the element itself.
MODIFIER_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-")

# Fraction of a container's prose propagated to its parent. Higher for sections, which are parts of a larger text.
OUTWARD_SHARE, SECTION_OUTWARD_SHARE = 0.5, 0.75
# Score multipliers for a container's tag, a content keyword in its class or id, and prose next to a title.
TAG_BONUS = {"article": 2.0, "main": 1.4}
NAME_BONUS = 1.25
TITLE_BONUS = 2.0
# A container is expanded to include its title if that adds at most a byline's length of other prose.
MAX_BYLINE_CHARS = 60
MIN_MENU_LINKS = 3
MIN_MENU_LINK_SHARE = 0.8

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | [!?/][^>]*>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_ID_PATTERN = re.compile(r"(?<![a-z0-9])(?=[a-f]*[0-9])[0-9a-f]{4,}|[0-9]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{9,})")


class TagFeatures(NamedTuple):
    """Features extracted from a start tag. ``step`` is the tag, classes and id, with page-specific parts masked."""

    step: str
    bonus: float
    is_furniture: bool
    may_wrap_page: bool


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with statistics aggregated over its subtree.

    ``has_title`` and the link and character counts include boilerplate, because they are used to detect it.
    The other statistics exclude it: ``own_prose`` counts prose outside nested containers, ``inner_prose`` is the
    weighted count propagated from them, ``body_prose`` counts all prose outside headings, and ``owns_title`` flags
    a title outside nested containers. ``n_prose_boxes`` counts nested containers with their own prose, and
    ``group`` is the nearest ancestor container that is not just a wrapper. ``is_furniture`` flags boilerplate.
    """

    tag: str
    traits: TagFeatures
    parent: Element | None
    path: int
    block_depth: int
    in_link: bool = False
    article: Element | None = None
    has_title: bool = False
    n_links: int = 0
    link_chars: int = 0
    prose_chars: int = 0
    is_furniture: bool = False
    owns_title: bool = False
    has_paragraph: bool = False
    own_prose: int = 0
    inner_prose: float = 0.0
    body_prose: int = 0
    n_prose_boxes: int = 0
    group: Element | None = None

    @property
    def merit(self) -> float:
        return (
            self.own_prose * (TITLE_BONUS if self.owns_title else 1) + self.inner_prose
        ) * self.traits.bonus

    def describe(self) -> str:
        """Return the normalized DOM path, the readable form of the ``path`` hash."""
        steps, element = [], self
        while element:
            steps.append(element.traits.step)
            element = element.parent
        return ">".join(reversed(steps))


class Page:
    """A parsed page with its scored ``containers`` and the ``language`` declared in its markup."""

    def __init__(self, html: str) -> None:
        self.language: str | None = None
        self._elements = [
            Element(
                "body", _extract_tag_features("body", ""), None, path=0, block_depth=0
            )
        ]
        self._stack = self._elements[:]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._runs: list[tuple[int, Element, str]] = []
        self._read(html.lstrip("\ufeff"))
        self._mark_furniture()
        self._score()
        self.containers = [
            element
            for element in self._elements
            if element.tag in CONTAINERS and not element.is_furniture
        ]

    def best_container(self) -> Element | None:
        """Return the highest-scoring container, expanded to its article or title, or None if there is no prose."""
        best = ancestor = max(reversed(self.containers), key=attrgetter("merit"))
        if not best.merit:
            return None
        if best.article or best.tag == "article":
            return best.article or best
        while ancestor and ancestor.body_prose <= best.body_prose + MAX_BYLINE_CHARS:
            if ancestor.owns_title and ancestor.tag in CONTAINERS:
                return ancestor
            ancestor = ancestor.parent
        return best

    def own_containers(self) -> list[Element]:
        """Return the main content containers, using only signals from this page."""
        best = self.best_container()
        return self.containers_at(best.path) if best else []

    def containers_at(self, path: int) -> list[Element]:
        """Return the containers matching ``path``, in document order.

        A non-section tag with no class or id is ambiguous, so in that case return only the best match and
        the neighboring matches that continue its prose.
        """
        matches = [container for container in self.containers if container.path == path]
        is_ambiguous = matches and matches[0].traits.step == matches[0].tag != "section"
        if not is_ambiguous:
            return matches
        best = max(matches, key=attrgetter("merit"))
        return [
            container
            for container in matches
            if container is best or _is_continuation(container, best)
        ]

    def text_of(self, containers: Sequence[Element]) -> str:
        """Extract the containers' text without boilerplate, one line per block, with whitespace collapsed."""
        included = set(containers)
        for element in self._elements:
            if element.parent in included and not element.is_furniture:
                included.add(element)
        blocks = groupby(
            (run for run in self._runs if run[1] in included), key=itemgetter(0)
        )
        lines = (
            " ".join("".join(_unescape_html(text) for _, _, text in runs).split())
            for _, runs in blocks
        )
        return "\n".join(filter(None, lines))

    def _read(self, html: str) -> None:
        block_id = 0
        tokens = iter([None, None, None, None, *_MARKUP_PATTERN.split(html)])
        for _, is_end_tag, tag, attributes, text in zip(*[tokens] * 5):
            if tag:
                tag = tag.lower()
                block_id += tag in BLOCKS
                if is_end_tag:
                    self._end(tag)
                else:
                    self._start(tag, attributes)
            if text:
                element = self._stack[-1]
                n_chars = len(text.strip())
                self._runs.append((block_id, element, text))
                if element.in_link:
                    element.link_chars += n_chars
                else:
                    element.prose_chars += n_chars
                    element.own_prose += n_chars
                    element.body_prose += n_chars

    def _start(self, tag: str, attributes: str) -> None:
        stack = self._stack
        if tag in BLOCKS and tag != "br":
            tags_to_close = ("p", *IMPLIED_END_TAGS.get(tag, ()))
            while stack[stack[-1].block_depth].tag in tags_to_close:
                self._close_from(stack[-1].block_depth)
        elif tag == "a":
            self._end(tag)
        if tag in VOID_TAGS:
            if (
                self.language is None
                and tag in ("html", "body", "meta")
                and "lang" in attributes.lower()
            ):
                self.language = _declared_language(_parse_attributes(attributes))
        elif tag in BLOCKS or tag == "a" or not attributes.endswith("/"):
            parent = stack[-1]
            features = _extract_tag_features(tag, attributes)
            path = (
                xxh64_intdigest(features.step.encode(), parent.path) >> 1
                if tag in CONTAINERS
                else parent.path
            )
            block_depth = len(stack) if tag in BLOCKS else parent.block_depth
            in_link = parent.in_link or tag == "a"
            article = parent if parent.tag == "article" else parent.article
            element = Element(
                tag,
                features,
                parent,
                path,
                block_depth,
                in_link,
                article,
                tag in ("h1", "main"),
            )
            self._depths[tag].append(len(stack))
            stack.append(element)
            self._elements.append(element)

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag``, unless it is an inline formatting element containing an open block."""
        if depths := self._depths.get(tag):
            if depths[-1] >= self._stack[-1].block_depth or tag not in (
                "b",
                "em",
                "font",
                "i",
                "span",
                "strong",
                "u",
            ):
                self._close_from(depths[-1])

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()

    def _mark_furniture(self) -> None:
        root, *descendants = self._elements
        for element in reversed(descendants):
            parent = element.parent
            parent.has_title |= element.has_title
            parent.n_links += element.n_links + (element.tag == "a")
            parent.link_chars += element.link_chars
            parent.prose_chars += element.prose_chars
        for element in descendants:
            element.is_furniture = element.parent.is_furniture or _is_boilerplate(
                element, root.prose_chars
            )

    def _score(self) -> None:
        for element in reversed(self._elements[1:]):
            if element.is_furniture:
                continue
            parent = element.parent
            parent.body_prose += 0 if element.tag in HEADINGS else element.body_prose
            parent.has_paragraph |= element.has_paragraph or (
                element.tag in BLOCKS and element.tag not in CONTAINERS
            )
            parent.n_prose_boxes += element.n_prose_boxes + (
                element.tag in CONTAINERS and element.own_prose > 0
            )
            if element.tag in CONTAINERS:
                share = (
                    SECTION_OUTWARD_SHARE if element.tag == "section" else OUTWARD_SHARE
                )
                parent.inner_prose += share * (element.own_prose + element.inner_prose)
            else:
                parent.own_prose += element.own_prose
                parent.inner_prose += element.inner_prose
                parent.owns_title |= element.owns_title or element.tag == "h1"
        for element in self._elements[1:]:
            parent = element.parent
            parent_has_more_prose = (
                parent.tag in CONTAINERS and parent.body_prose > element.body_prose
            )
            element.group = parent if parent_has_more_prose else parent.group


def _is_continuation(container: Element, best: Element) -> bool:
    # If the best container has its own prose, one with only several nested prose containers is a comment thread.
    is_comment_thread = (
        best.own_prose and not container.own_prose and container.n_prose_boxes > 1
    )
    # If the best container has a title, short text outside any paragraph is a label.
    is_label = (
        best.has_title
        and not container.has_paragraph
        and container.prose_chars <= MAX_BYLINE_CHARS
    )
    is_neighbor = container.parent is best.parent or container.group is best.group
    return is_neighbor and container.merit > 0 and not (is_comment_thread or is_label)


def _is_boilerplate(element: Element, page_prose_chars: int) -> bool:
    if (
        element.tag == "article"
        and element.article
        and element.article.has_title
        and not element.has_title
    ):
        # HTML uses nested articles for comments on the outer article.
        return True
    if element.traits.is_furniture:
        # Exempt an article's title block and misleadingly named wrappers around the whole page.
        is_main_content = element.article or 2 * element.prose_chars > page_prose_chars
        return not (
            element.traits.may_wrap_page and element.has_title and is_main_content
        )
    return (
        element.n_links >= MIN_MENU_LINKS
        and element.tag in ("div", "ol", "section", "td", "ul")
        and not element.has_title
        and element.link_chars
        >= MIN_MENU_LINK_SHARE * (element.link_chars + element.prose_chars)
    )


@lru_cache(maxsize=1024)
def _extract_tag_features(tag: str, attributes: str) -> TagFeatures:
    attrs = _parse_attributes(attributes)
    names = f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
    names = [name for name in names if not name.lower().startswith(MODIFIER_PREFIXES)]
    words = {
        word.lower() for name in names for word in _NAME_WORD_PATTERN.findall(name)
    }
    role = attrs.get("role", "").lower()
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    is_explicit_boilerplate = (
        is_hidden or role in BOILERPLATE_ROLES or tag in BOILERPLATE_TAGS
    )
    return TagFeatures(
        step=".".join(
            [
                tag,
                *sorted(
                    {_GENERATED_ID_PATTERN.sub("#", name.lower()) for name in names}
                ),
            ]
        ),
        bonus=TAG_BONUS.get(role or tag, NAME_BONUS if words & CONTENT_WORDS else 1.0),
        is_furniture=is_explicit_boilerplate or bool(words & BOILERPLATE_WORDS),
        may_wrap_page=not is_explicit_boilerplate
        or (tag in ("form", "header") and not is_hidden),
    )


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(attributes))
    }


def _declared_language(attrs: dict[str, str]) -> str | None:
    if attrs.get("http-equiv", attrs.get("name", "")).lower() in (
        "content-language",
        "language",
    ):
        return attrs.get("content") or None
    return (
        None
        if "content" in attrs
        else attrs.get("lang") or attrs.get("xml:lang") or None
    )


def _unescape_html(text: str) -> str:
    """Decode character references, first truncating long numeric ones to stay within Python's integer digit limit."""
    if "&" not in text:
        return text
    return unescape(
        _LONG_CHAR_REF_PATTERN.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )
