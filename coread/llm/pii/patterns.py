"""Regex-based PII detection for email addresses, IPv4 addresses, card numbers and phone numbers.

Matches are leftmost and non-overlapping within each kind. A match that fails validation is dropped without
retrying a shorter one. All searches run in linear time, even on very long runs of digits or letters.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "account", "ssn", "secret", "name", "address", "birthday")

# Each digit's contribution to the Luhn sum when it is in a doubled position.
LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII span from code point ``start`` to ``end`` (exclusive), labeled with one of ``KINDS``."""

    start: int
    end: int
    kind: str


def find_pattern_spans(text: str) -> list[Span]:
    """Return the sorted email, IP, card and phone matches that pass validation."""
    rules = (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    numeric_spans = (
        Span(*match.span(), kind)
        for kind, pattern, is_valid in rules
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )
    return sort_spans([*_find_emails(text), *numeric_spans])


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def luhn_remainder(digits: str) -> int:
    """Return the Luhn sum modulo 10, which is zero if the check digit is valid."""
    return (
        sum(map(int, digits[::-2]))
        + sum(LUHN_DOUBLED[int(digit)] for digit in digits[-2::-2])
    ) % 10


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards for the local part, since testing every word as a local part is slow."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span(start, domain.end(), "email")
        min_start = domain.end() if start < domain.start() else domain.start()


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _is_ip(text: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def _is_card(text: str) -> bool:
    return 14 <= len(digits := _extract_digits(text)) <= 19 and not luhn_remainder(
        digits
    )


def _is_phone(text: str) -> bool:
    return 10 <= len(_extract_digits(text)) <= 15
