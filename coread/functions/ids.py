"""Convert the app's raw ids to reader ids and book keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel values the app sends for a missing id, and the prefix that turns a book number into a book key.
MISSING_IDS = ("", "0", "-1")
BOOK_PREFIX = "i_"


def nullify_missing_id(raw_id: Column) -> Column:
    """Replace missing-id sentinels with null, leaving other ids unchanged."""
    return F.when(~raw_id.isin(*MISSING_IDS), raw_id)


def reader_id(account_id: Column, device_id: Column) -> Column:
    """Return the account id, falling back to the device id for signed-out users; both share one id space."""
    return F.coalesce(nullify_missing_id(account_id), nullify_missing_id(device_id))


def book_key(book_number: Column) -> Column:
    """Return the key for a book number, or null if the number is missing."""
    return F.concat(F.lit(BOOK_PREFIX), nullify_missing_id(book_number))
