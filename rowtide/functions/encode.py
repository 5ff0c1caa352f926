"""Encoding typed rows as schema-less JSON change messages.

Null columns are written as ``null`` rather than omitted, times as ISO-8601
UTC text with microseconds, decimals as exact JSON numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.spec import TableSpec

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def json_key(spec: TableSpec) -> Column:
    """The message key: a JSON object of the primary-key columns, as bytes."""
    return F.to_json(F.struct(*[F.col(k) for k in spec.key]), JSON_OPTIONS).cast("binary")


def encode_records(rows: DataFrame, spec: TableSpec, topic_prefix: str | None = None, columns=None, keep=()) -> DataFrame:
    """Rows to ``key, value`` message records.

    With ``topic_prefix`` a ``topic`` column names the table's topic; ``keep``
    passes other columns through (for example a topic chosen per row).  The
    message holds ``columns`` or, without them, the spec's columns and then
    any others of ``rows``, such as one that the source table has just gained.
    """
    if columns is None:
        known = [n for n in spec.names if n in rows.columns]
        columns = known + [c for c in rows.columns if c not in known and c not in keep]
    names = list(columns)
    value = F.to_json(F.struct(*[F.col(n) for n in names]), JSON_OPTIONS).cast("binary")
    cols = [json_key(spec).alias("key"), value.alias("value")]
    if topic_prefix is not None:
        cols.append(F.lit(spec.topic(topic_prefix)).alias("topic"))
    return rows.select(*cols, *keep)
