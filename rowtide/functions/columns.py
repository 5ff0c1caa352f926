"""Scalar conversions used by the decoders, all built-in Catalyst expressions.

ANSI mode makes plain casts throw on bad input; the change feed is dirty, so
every conversion here uses the ``try_`` forms and yields NULL instead.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.spec import WIRE_TYPES, Field


def message_text(c: str | Column = "value") -> Column:
    """Message bytes as UTF-8 text."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def _only_object(text: Column, element_type: str) -> Column:
    """The text parsed as ``element_type`` if it is exactly one JSON object, else NULL.

    A JSON parser stops after the first value and ignores what follows.  The
    text is therefore parsed as the first of two array elements.  The second
    holds a hash of the text, which the text itself cannot foresee: anything
    before, after or missing in the object changes what the parser finds there.
    """
    mark = F.xxhash64(text).cast("string")
    marked = F.concat(F.lit("["), text, F.lit(',{"_end":'), mark, F.lit("}]"))
    whole = F.from_json(marked, f"ARRAY<{element_type}>", {"allowSingleQuotes": "false"})
    ended = lambda a: (F.size(a) == 2) & (F.get(a, F.lit(1))["_end"] == mark)
    return F.get(F.get(F.filter(F.array(whole), ended), F.lit(0)), F.lit(0))


def parse_object(text: Column, fields_ddl: str) -> Column:
    """One JSON object as a struct of the given fields, and ``_end`` for internal use; NULL for any other text."""
    return _only_object(text, f"STRUCT<{fields_ddl}, _end STRING>")


def object_fields(text: Column) -> Column:
    """All fields of one JSON object as text, by name; NULL for any other text."""
    return _only_object(text, "MAP<STRING, STRING>")


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one well-formed JSON object (not an array, scalar or junk)."""
    return object_fields(text).isNotNull()


# A full ISO-8601 date and time with a zone.
ISO_INSTANT = r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s*(Z|[+-]\d{2}(:?\d{2})?)\s*$"


def parse_timestamp(c: Column) -> Column:
    """ISO-8601 text with a zone to an instant; NULL for numbers, bare dates or times, and text without a zone."""
    return F.try_to_timestamp(F.when(c.rlike(ISO_INSTANT), c))


def cents_to_decimal(c: Column, precision: int = 10, scale: int = 2) -> Column:
    """An unscaled integer (such as cents) to decimal(precision, scale); NULL on overflow."""
    unit = Decimal(1).scaleb(-scale)
    return (c.try_cast("decimal(20,0)") * F.lit(unit)).try_cast(f"decimal({precision},{scale})")


def micros_to_timestamp(c: Column) -> Column:
    """Epoch microseconds (UTC) to an instant."""
    return F.timestamp_micros(c)


_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400


def utc_day(c: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(_SECONDS_PER_DAY)).cast("int"))


def utc_hour(c: Column) -> Column:
    """The start of the UTC hour holding an instant, whatever the session time zone."""
    secs = F.unix_seconds(c)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(_SECONDS_PER_HOUR)))


def whole_second(c: Column) -> Column:
    """An instant cut to the whole second, toward the past (also before 1970)."""
    micros = F.unix_micros(c)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_SECOND)))


def normalise_status(c: Column) -> Column:
    """Status text trimmed of white space and upper-cased; NULL stays NULL."""
    return F.upper(F.trim(c))


def typed_value(c: Column, field: Field) -> Column:
    """Convert one wire-typed JSON field to the column's typed value."""
    wire = field.wire
    if wire in ("int", "long", "text"):
        out = c
    elif wire == "number":
        out = c.try_cast(field.dtype)
    elif wire == "iso_time":
        out = parse_timestamp(c)
    elif wire == "cents":
        dt = field.spark_type()
        out = cents_to_decimal(c, dt.precision, dt.scale)
    elif wire == "micros":
        out = micros_to_timestamp(c)
    else:
        raise ValueError(f"unknown wire encoding {wire!r}")
    if wire in ("int", "long") and WIRE_TYPES[wire].lower() != field.dtype.lower():
        out = out.try_cast(field.dtype)
    return out.alias(field.name)


def stamp_ingestion(rows: DataFrame, at=None, name: str = "inserted_at") -> DataFrame:
    """Add the ingestion time: the micro-batch time, or a fixed ``at`` for repeatable runs.

    In a streaming plan ``current_timestamp()`` is the batch time recorded in
    the offset log, so a batch re-run after a failure keeps its stamp.
    """
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return rows.withColumn(name, value)
