"""Decoding landed change messages into typed rows and events.

Every decoder is one ``from_json`` projection over the whole table or stream:
fields match by exact, case-sensitive name, unknown fields are ignored, and a
malformed message or a field of the wrong JSON type becomes NULL rather than
failing the job.  Exactly one output row is produced per input record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.columns import message_text, parse_object, typed_value
from rowtide.spec import WIRE_TYPES, TableSpec

# Metadata the capture service attaches to every full change envelope.
SOURCE_STRUCT = "STRUCT<ts_ms: BIGINT, snapshot: STRING, db: STRING, `table`: STRING, file: STRING, pos: BIGINT, `row`: INT>"


def envelope_ddl(spec: TableSpec) -> str:
    """Schema of a full change envelope whose row images follow ``spec``."""
    image = f"STRUCT<{', '.join(f'`{f.name}`: {WIRE_TYPES[f.wire]}' for f in spec.fields)}>"
    return f"before {image}, after {image}, source {SOURCE_STRUCT}, op STRING, ts_ms BIGINT"


def with_parsed(df: DataFrame, parsed: Column, name: str) -> DataFrame:
    """Add a parsed-message column that is computed once per row.

    Filters on fields of a projected ``from_json`` are pushed below the
    projection by the optimizer, and each pushed condition would parse the
    message again.  Emitting the parsed struct from a one-element ``inline``
    generator makes it a materialised column: later filters run on it and
    the message is parsed exactly once.
    """
    return df.select("*", F.inline(F.array(F.struct(parsed.alias(name)))))


def decode_rows(records: DataFrame, spec: TableSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flat messages to typed rows of ``spec``, one per record, keeping ``keep`` columns."""
    msg = parse_object(message_text("value"), spec.wire_ddl())
    parsed = with_parsed(records.select(*keep, "value"), msg, "_m")
    return parsed.select(*keep, *[typed_value(F.col("_m")[f.name], f) for f in spec.fields])


def image_struct(img: Column, spec: TableSpec) -> Column:
    """A wire-typed row image to a typed struct; a missing image stays NULL."""
    typed = F.struct(*[typed_value(img[f.name], f) for f in spec.fields])
    return F.when(img.isNull(), F.lit(None)).otherwise(typed)


def parse_envelopes(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Full change envelopes to typed events, keeping every record column.

    Adds ``before``, ``after`` (typed images), ``op``, ``ts_ms``, the source
    position (``source_file``, ``source_pos``, ``source_row``), the commit
    time ``source_ts_ms`` and ``id``: the key of the changed row, taken from
    the after image, or from the before image for deletes.
    """
    env = parse_object(message_text("value"), envelope_ddl(spec))
    key = spec.key[0] if spec.key else spec.fields[0].name
    parsed = with_parsed(records, env, "_env")
    out = parsed.select(
        *records.columns,
        image_struct(F.col("_env.before"), spec).alias("before"),
        image_struct(F.col("_env.after"), spec).alias("after"),
        F.col("_env.op").alias("op"),
        F.col("_env.ts_ms").alias("ts_ms"),
        F.col("_env.source.ts_ms").alias("source_ts_ms"),
        F.col("_env.source.file").alias("source_file"),
        F.col("_env.source.pos").alias("source_pos"),
        F.col("_env.source.row").alias("source_row"),
    )
    return out.withColumn(
        "id", F.when(F.col("op") == "d", F.col("before")[key]).otherwise(F.col("after")[key])
    )


def decode_envelopes(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Envelope records to ``partition, offset, before, after, op, ts_ms, source_file, source_pos``."""
    return parse_envelopes(records, spec).select(
        "partition", "offset", "before", "after", "op", "ts_ms", "source_file", "source_pos"
    )


def present_fields(text: Column, spec: TableSpec) -> Column:
    """Each spec field as raw JSON text: non-NULL when present with a non-null value."""
    return parse_object(text, ", ".join(f"`{f.name}` STRING" for f in spec.fields))
