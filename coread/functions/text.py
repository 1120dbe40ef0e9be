"""String splitting and strict parsing. Parsers return null for invalid input instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from field names: control characters and the space.
PADDING = "".join(map(chr, range(0x21)))

_TRAILING_TABS_PATTERN = r"(?<!\t)\t++\z"
_INDEX_PATTERN = r"\A[0-9]{1,18}\z"
_SCORE_PATTERN = r"\A[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?:19[7-9]\d|[2-9]\d{3})-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
)


def strip_padding(text: Column) -> Column:
    """Trim leading and trailing characters in the range U+0000 to U+0020."""
    return F.btrim(text, F.lit(PADDING))


def text_after(text: Column, marker: str) -> Column:
    """Return the substring after the first ``marker``, or ``''``. Slices bytes to avoid counting characters."""
    start = F.octet_length(F.substring_index(text, marker, 1)) + (
        len(marker.encode()) + 1
    )
    return F.substr(text.cast("binary"), start).cast("string")


def split_last(text: Column, separator: str) -> tuple[Column, Column]:
    """Return the substrings before and after the last ``separator``."""
    suffix = F.substring_index(text, separator, -1)
    return F.left(text, F.length(text) - F.length(suffix) - len(separator)), suffix


def tab_fields(line: Column) -> Column:
    """Split a line on tabs, dropping trailing empty fields."""
    return F.split(
        F.when(
            line.endswith("\t"), F.regexp_replace(line, _TRAILING_TABS_PATTERN, "")
        ).otherwise(line),
        "\t",
    )


def as_index(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a long."""
    return F.when(text.rlike(_INDEX_PATTERN), text.try_cast("long"))


def as_score(text: Column) -> Column:
    """Parse a similarity score in decimal or scientific notation; null if it is outside (0, 1]."""
    value = text.try_cast("double")
    return F.when((value > 0) & (value <= 1) & text.rlike(_SCORE_PATTERN), value)


def as_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` (1970 or later) as a UTC timestamp, regardless of the session time zone."""
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def extract_date(text: Column) -> Column:
    """Extract the date from a timestamp string that :func:`as_time` accepts."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("date"))
