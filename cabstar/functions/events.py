"""Decoding of ride messages and zone-safe time helpers.

A message body is UTF-8 JSON text holding one object. Numbers and times are
read through Spark's VARIANT type, so that the JSON type of the value can be
checked: a value of the wrong type (a quoted number, a fraction where an integer
is expected) becomes NULL on its own. A text field takes any value: a number
gives its digits, an object or array its JSON text. A body that is not exactly
one JSON object yields NULL in every field. Keys are matched case-sensitively;
unknown keys are ignored, also when they are repeated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabstar.schemas import RIDE_EVENT_FIELDS

# ISO-8601 local date-time with 'T' or a space, an optional fraction and an
# optional 'Z'; such a time is read in UTC.
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$"

# One object without others in it, as nearly all messages are.
FLAT_OBJECT_PATTERN = r"^\s*+\{[^{}]*+\}\s*+$"

_EPOCH_NTZ_TEXT = "1970-01-01 00:00:00"


def decode_body(body: Column) -> Column:
    """Message bytes read as UTF-8 text."""
    return body.cast("string")


def iso_utc_timestamp(text: Column) -> Column:
    """Parse ISO-8601 text ('T' or space, optional fraction, optional 'Z') as UTC.

    Anything else, including impossible dates, gives NULL.
    """
    utc_text = F.concat(F.regexp_replace(text, "Z$", ""), F.lit("Z"))
    return F.when(text.rlike(ISO_TIME_PATTERN), utc_text.try_cast("timestamp"))


def _field(value: Column, kind: str) -> Column:
    if kind == "string":
        return value
    json_type = F.schema_of_variant(value)
    if kind == "int":
        return F.when(json_type == "BIGINT", F.try_variant_get(value, "$", "int"))
    if kind == "timestamp":
        return iso_utc_timestamp(F.when(json_type == "STRING", F.try_variant_get(value, "$", "string")))
    raise ValueError(f"unsupported field type {kind}")


def json_object(text: Column) -> Column:
    """The ride fields of one JSON object as they are, or NULL when the text is anything else.

    The text is parsed as a value within an object, which text after it would break. Text that
    closes that object itself holds more than one value when read as the content of an array; only
    text with more than one pair of braces needs that second look.
    """
    fields = ", ".join(f"{name}: {'string' if kind == 'string' else 'variant'}" for name, kind in RIDE_EVENT_FIELDS)
    parsed = F.from_json(F.concat(F.lit('{"ride":'), text, F.lit("}")), f"ride struct<{fields}>")
    single = F.rlike(text, F.lit(FLAT_OBJECT_PATTERN)) | (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
    return F.when(single, parsed["ride"])


def parse_ride_event(text: Column) -> Column:
    """The eight typed ride fields of one JSON text, as a struct."""
    return typed_ride(json_object(text))


def typed_ride(ride: Column) -> Column:
    """The eight typed ride fields of an already parsed object, as a struct."""
    return F.struct(*[_field(ride[name], kind).alias(name) for name, kind in RIDE_EVENT_FIELDS])


def ntz_as_utc(ts: Column) -> Column:
    """Read a zone-less timestamp as a UTC instant, whatever the session zone."""
    epoch = F.lit(_EPOCH_NTZ_TEXT).cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, ts))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))
