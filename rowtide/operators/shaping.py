"""Filtering, routing, unwrapping and conforming change data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.columns import message_text, whole_second
from rowtide.spec import TableSpec


def _matches_any(c: Column, patterns) -> Column:
    """Whole-name, case-sensitive regular-expression match against any pattern."""
    cond = F.lit(False)
    for p in patterns:
        cond = cond | c.rlike(f"^(?:{p})$")
    return cond


def filter_tables(records: DataFrame, databases, tables, prefix: str) -> DataFrame:
    """Keep records of captured databases and tables, unchanged and with duplicates.

    A topic ``<prefix>.DB.TABLE`` is kept when ``DB`` matches a database
    pattern and ``DB.TABLE`` a table pattern.  A record on the bare
    ``<prefix>`` topic is a schema change and is judged by the
    ``databaseName`` field of its message alone.  Other topics are dropped.
    """
    parts = F.split(F.col("topic"), r"\.", 3)
    in_prefix = (F.size(parts) == 3) & (parts[0] == prefix)
    db = parts[1]
    qualified = F.concat_ws(".", parts[1], parts[2])
    row_event = in_prefix & _matches_any(db, databases) & _matches_any(qualified, tables)
    schema_db = F.get_json_object(message_text("value"), "$.databaseName")
    schema_event = (F.col("topic") == prefix) & F.coalesce(_matches_any(schema_db, databases), F.lit(False))
    return records.where(F.coalesce(row_event, F.lit(False)) | schema_event)


def route_topics(events: DataFrame, prefix: str, schema_changes: str = "label") -> DataFrame:
    """Label events with the topic the capture service publishes them on.

    Row events go to ``prefix.db.tbl``.  Schema-change events (no ``tbl``) go
    to ``prefix`` with ``schema_changes='label'`` or are dropped with ``'drop'``.
    """
    topic = F.when(F.col("tbl").isNull(), F.lit(prefix)).otherwise(F.concat_ws(".", F.lit(prefix), "db", "tbl"))
    out = events.withColumn("topic", topic)
    if schema_changes == "drop":
        out = out.where(F.col("tbl").isNotNull())
    return out


def unwrap(events: DataFrame, keep=()) -> DataFrame:
    """Replace each envelope by its new row image; ``keep`` names event columns to retain."""
    return events.select("after.*", *keep)


def drop_deletes(events: DataFrame) -> DataFrame:
    return events.where(~F.col("op").eqNullSafe("d"))


def drop_tombstones(records: DataFrame) -> DataFrame:
    """Remove records whose value is null (log-compaction markers); run before decoding."""
    return records.where(F.col("value").isNotNull())


def conform(rows: DataFrame, spec: TableSpec, on_null: str = "default", truncate_seconds: bool = True) -> DataFrame:
    """Fit rows to non-null warehouse columns, in the spec's column order.

    ``on_null='default'`` fills each column's declared default, ``'keep'``
    leaves NULLs, ``'error'`` fails the job on the first NULL.  Timestamps
    are cut to whole seconds toward the past.  Text is left as it is.
    """
    cols = []
    for f in spec.fields:
        c = F.col(f.name)
        if f.dtype == "timestamp" and truncate_seconds:
            c = whole_second(c)
        if on_null == "default" and f.default is not None:
            c = F.coalesce(c, F.lit(f.default).cast(f.dtype))
        elif on_null == "error":
            c = F.when(c.isNull(), F.raise_error(F.lit(f"NULL in non-null column {f.name}"))).otherwise(c)
        elif on_null not in ("default", "keep", "error"):
            raise ValueError(f"unknown on_null mode {on_null!r}")
        cols.append(c.cast(f.dtype).alias(f.name))
    return rows.select(*cols)
