"""Validating decoded messages and watching feed quality."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.columns import message_text, parse_object, typed_value, utc_day
from rowtide.functions.decode import present_fields, with_parsed
from rowtide.spec import TableSpec

# Reasons a record is quarantined, in the order they are checked.
REASONS = ("tombstone", "unparseable", "missing_id", "bad_field")
QUARANTINE_COLUMNS = ("topic", "partition", "offset", "reason", "raw")


def classify_order_records(records: DataFrame, spec: TableSpec, keep=("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """Decode flat messages and give each record the first reason it is bad, or NULL.

    ``tombstone``: null value; ``unparseable``: not a JSON object;
    ``missing_id``: the key column decodes to NULL; ``bad_field``: a field is
    present with a non-null JSON value but decodes to NULL (text where a
    number belongs, a number where a time belongs, an out-of-range value).
    Adds ``raw`` (the value as text) and the typed columns.
    """
    text = message_text("value")
    parsed = with_parsed(
        records.select(*keep, text.alias("raw")),
        F.struct(
            parse_object(F.col("raw"), spec.wire_ddl()).alias("typed"),
            present_fields(F.col("raw"), spec).alias("present"),
        ),
        "_msg",
    ).select(*keep, "raw", F.col("_msg.typed").alias("_typed"), F.col("_msg.present").alias("_present"))
    typed = parsed.select(
        *keep, "raw", "_present", *[typed_value(F.col("_typed")[f.name], f) for f in spec.fields]
    )
    lost = [F.col("_present")[f.name].isNotNull() & F.col(f.name).isNull() for f in spec.fields]
    key = spec.key[0] if spec.key else spec.fields[0].name
    reason = (
        F.when(F.col("raw").isNull(), F.lit("tombstone"))
        .when(F.col("_present").isNull(), F.lit("unparseable"))
        .when(F.col(key).isNull(), F.lit("missing_id"))
        .when(reduce(lambda a, b: a | b, lost), F.lit("bad_field"))
    )
    return typed.withColumn("reason", reason).drop("_present")


def decode_error_summary(classified: DataFrame) -> DataFrame:
    """Per UTC day and reason: bad records and their share of all records that day.

    One aggregation pass: per day, the total and the count of every reason
    are computed together and then unpivoted, so no join is needed.
    """
    day = utc_day(F.col("timestamp"))
    per_day = classified.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in REASONS],
    )
    stacked = per_day.select(
        "day",
        "_all",
        F.explode(F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("n")) for r in REASONS])).alias("_r"),
    )
    return stacked.where(F.col("_r.n") > 0).select(
        "day",
        F.col("_r.reason").alias("reason"),
        F.col("_r.n").cast("bigint").alias("bad_records"),
        (F.col("_r.n") / F.col("_all")).cast("double").alias("share"),
    )
