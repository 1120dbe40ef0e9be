"""Parse the reading log, where each line records a chapter-open event.

A line holds 21 positional fields, one field of name-value pairs, and the log collector's timestamp.
Every function takes rows with a ``line`` column and passes the input columns through unless noted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coread.functions.ids import book_key, nullify_missing_id, reader_id
from coread.functions.text import PADDING, as_time, strip_padding, text_after
from coread.operators.reshaping import with_columns_once

# Log line format: separators and positional field names.
FIELD_SEPARATOR = "\x01"
PAIR_SEPARATOR = "\x02"
VALUE_SEPARATOR = "\x03"
POSITIONAL_FIELDS = (
    "os",
    "phone_udid2",
    "phone_softversion",
    "last_cpid",
    "package_name",
    "appkey",
    "sdk_version",
    "cpid",
    "currentnetworktype",
    "type",
    "phone_imei",
    "phone_apn",
    "phone_udid",
    "gatewayip",
    "phone_mac",
    "phone_imsi",
    "phone_city",
    "src_code",
    "status",
    "time",
    "event_id",
)
PAIRS_POSITION = 21
SERVER_TIME_POSITION = 22
SERVER_TIME = "server_time"

# Name-value fields that identify the reader, book, app and region class.
ID_FIELDS = ("uid", "appudid", "gid")
READ_FIELDS = (*ID_FIELDS, "appid", "userarea")

# Rejection reasons for lines that are not valid read events.
SHORT = "short"
NO_READER = "no_reader"
NO_BOOK = "no_book"


def decode_events(log: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add ``well_formed`` and the requested fields, in the given order.

    Each field resolves to the last pair with that name, then the positional value, then ``''``.
    ``server_time`` always comes from the collector. Names are trimmed both in ``names`` and in the
    line. Lines with too few fields get ``''`` for every field.
    """
    trimmed_names = [name.strip(PADDING) for name in names]
    return _split_lines(log).select(
        *log.columns,
        "well_formed",
        *(_extract_field(name).alias(name) for name in trimmed_names),
    )


def classify_lines(log: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Add ``reader``, ``book``, ``via_device``, the requested ``fields``, and a rejection ``reason`` (null if valid)."""
    account_id, device_id, book_id = map(F.col, ID_FIELDS)
    lines = with_columns_once(
        _split_lines(log),
        **{name: _extract_field(name) for name in (*ID_FIELDS, *fields)},
    )
    reader = reader_id(account_id, device_id)
    book = book_key(book_id)
    reason = (
        F.when(~F.col("well_formed"), SHORT)
        .when(reader.isNull(), NO_READER)
        .when(book.isNull(), NO_BOOK)
    )
    return lines.select(
        *log.columns,
        reader.alias("reader"),
        book.alias("book"),
        nullify_missing_id(account_id).isNull().alias("via_device"),
        *fields,
        reason.alias("reason"),
    )


def extract_reads(log: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Keep lines with a reader and a book, replacing ``line`` with ``reader``, ``book``, ``via_device`` and ``fields``."""
    return (
        classify_lines(log, fields)
        .filter(F.col("reason").isNull())
        .drop("line", "reason")
    )


def extract_timed_reads(log: DataFrame, timestamp_field: str) -> DataFrame:
    """Return only ``reader``, ``book`` and the timestamp ``at`` for reads with a valid ``timestamp_field``."""
    reads = with_columns_once(
        extract_reads(log, [timestamp_field]), at=as_time(F.col(timestamp_field))
    )
    return reads.filter(F.col("at").isNotNull()).select("reader", "book", "at")


def explode_fields(log: DataFrame) -> DataFrame:
    """Explode each well-formed line into one row per field, replacing ``line`` with ``name`` and ``value``."""
    exploded = _extract_names_and_values(log).withColumn(
        "name", F.explode_outer(F.array_distinct("_names"))
    )
    return exploded.select(
        *log.drop("line").columns,
        "name",
        _get_value_by_name(F.col("name")).alias("value"),
    )


def extract_field_maps(log: DataFrame) -> DataFrame:
    """Return each well-formed line with a ``fields`` map of all its fields, sorted by name.

    Lines share nearly all field names, so names are compared once per Arrow batch rather than once per line.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_separators = pc.count_substring(batch["_text"], FIELD_SEPARATOR)
            if len(
                lines := batch.filter(
                    pc.greater_equal(n_separators, SERVER_TIME_POSITION)
                )
            ):
                yield lines.drop_columns("_text").append_column(
                    "fields", _parse_field_maps(lines["_text"])
                )

    output_template = log.select(
        "*", F.lit(None).cast("map<string, string>").alias("fields")
    )
    return log.withColumn("_text", F.make_valid_utf8("line")).mapInArrow(
        decode_batches, output_template.schema
    )


def _parse_field_maps(lines: pa.Array) -> pa.MapArray:
    """Parse well-formed lines into maps of field name to value."""
    raw_fields = pc.split_pattern(
        lines, FIELD_SEPARATOR, max_splits=SERVER_TIME_POSITION + 1
    )
    pairs = pc.split_pattern(
        pc.list_element(raw_fields, PAIRS_POSITION).cast(pa.string()), PAIR_SEPARATOR
    )
    # Append a separator so that a name without a value gets an empty string.
    terminated_pairs = pc.binary_join_element_wise(pairs.values, "", VALUE_SEPARATOR)
    split_pairs = pc.split_pattern(terminated_pairs, VALUE_SEPARATOR, max_splits=2)
    pair_names = pc.ascii_trim(
        pc.list_element(split_pairs, 0), PADDING
    ).dictionary_encode()
    fixed_names = pa.array([SERVER_TIME, *POSITIONAL_FIELDS])
    names = pa.concat_arrays([fixed_names, pair_names.dictionary]).unique().sort()
    values = pa.concat_arrays(
        [pc.list_element(split_pairs, 1), raw_fields.values.cast(pa.string())]
    )

    # Each field gets a sort key (by line, then name) and an index into `values`.
    line_start_keys = np.arange(len(lines) + 1) * len(names)
    fixed_keys = line_start_keys[:-1, None] + pc.index_in(fixed_names, names).to_numpy()
    fixed_indices = (
        len(split_pairs)
        + raw_fields.offsets.to_numpy()[:-1, None]
        + [SERVER_TIME_POSITION, *range(PAIRS_POSITION)]
    )
    pair_ranks = (
        pc.index_in(pair_names.dictionary, names).take(pair_names.indices).to_numpy()
    )
    pair_keys = line_start_keys[pc.list_parent_indices(pairs).to_numpy()] + pair_ranks
    # Keys and indices are ordered by precedence, so deduplication keeps the first occurrence of each key.
    keys = np.concatenate(
        [fixed_keys[:, 0], pair_keys[::-1], fixed_keys[:, 1:].ravel()]
    )
    value_indices = np.concatenate(
        [
            fixed_indices[:, 0],
            np.arange(len(split_pairs))[::-1],
            fixed_indices[:, 1:].ravel(),
        ]
    )
    keys, first_indices = np.unique(keys, return_index=True)
    offsets = np.searchsorted(keys, line_start_keys).astype(np.int32)
    return pa.MapArray.from_arrays(
        offsets,
        names.take(keys % len(names)),
        values.take(value_indices[first_indices]),
    )


def _get_value_by_name(name: Column) -> Column:
    return F.element_at("_values", F.array_position("_names", name).cast("int"))


def _extract_names_and_values(log: DataFrame) -> DataFrame:
    """Return well-formed lines with all their fields in parallel ``_names`` and ``_values`` arrays."""
    raw_fields = F.col("_positions")
    pairs = F.transform(
        F.reverse(F.split(F.get(raw_fields, PAIRS_POSITION), PAIR_SEPARATOR)),
        lambda pair: F.split(pair, VALUE_SEPARATOR),
    )
    # Names and values are ordered by precedence, so lookups use the first occurrence of a name.
    names = F.concat(
        F.array(F.lit(SERVER_TIME)),
        F.transform("_split_pairs", lambda pair: strip_padding(pair[0])),
        F.lit(list(POSITIONAL_FIELDS)),
    )
    values = F.concat(
        F.array(F.get(raw_fields, SERVER_TIME_POSITION)),
        F.transform("_split_pairs", lambda pair: F.coalesce(F.get(pair, 1), F.lit(""))),
        F.slice(raw_fields, 1, len(POSITIONAL_FIELDS)),
    )
    lines = _split_lines(log).filter("well_formed").withColumn("_split_pairs", pairs)
    return lines.withColumns({"_names": names, "_values": values})


def _split_lines(log: DataFrame) -> DataFrame:
    """Add ``well_formed`` and the ``_positions`` and ``_pairs`` columns used for field lookups."""
    well_formed = F.size("_positions") > SERVER_TIME_POSITION
    pairs = F.concat(F.lit(PAIR_SEPARATOR), F.get("_positions", PAIRS_POSITION))
    return log.withColumn("_positions", F.split("line", FIELD_SEPARATOR)).withColumns(
        {"well_formed": well_formed, "_pairs": F.when(well_formed, pairs).otherwise("")}
    )


@cache
def _extract_field(name: str) -> Column:
    pairs = F.col("_pairs")
    if name == SERVER_TIME:
        return _get_positional_field(SERVER_TIME_POSITION)
    if PAIR_SEPARATOR in name or VALUE_SEPARATOR in name:
        return F.lit("")

    # The regex handles padded, valueless and duplicate names but is slow; a substring fast path covers nearly every line.
    padding = r"[\x00\x04-\x20]*+"
    last_pair_pattern = rf"(?s)\A.*\x02{padding}{re.escape(name)}{padding}(?:\x03([^\x02\x03]*+)|\x02|\z)"
    regex_value = F.regexp_extract(pairs, last_pair_pattern, 1)
    if name in POSITIONAL_FIELDS:
        is_overridden = pairs.contains(name) & pairs.rlike(last_pair_pattern)
        return F.when(is_overridden, regex_value).otherwise(
            _get_positional_field(POSITIONAL_FIELDS.index(name))
        )
    remainder = text_after(pairs, f"{PAIR_SEPARATOR}{name}{VALUE_SEPARATOR}")
    substring_value = F.substring_index(
        F.substring_index(remainder, PAIR_SEPARATOR, 1), VALUE_SEPARATOR, 1
    )
    return F.when(remainder.contains(name) | (remainder == ""), regex_value).otherwise(
        substring_value
    )


def _get_positional_field(position: int) -> Column:
    return F.when(F.col("well_formed"), F.get("_positions", position)).otherwise("")
