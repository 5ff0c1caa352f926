"""Continuous replication of a captured table into the warehouse.

The live path: read change records as a stream, keep the table's topic,
decode each flat message into a typed row, stamp it with the micro-batch time
and hand each micro-batch to a sink (sorted Parquet, JDBC, ...).  Every
input record gives one appended row; updates add versions and nothing is
updated or deleted.  The plan is narrow (scan, filter, one JSON projection),
so no shuffle sits between source and sink.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.columns import stamp_ingestion, whole_second
from rowtide.functions.decode import decode_rows, parse_envelopes
from rowtide.operators.quality import classify_order_records
from rowtide.operators.shaping import conform, drop_deletes, drop_tombstones
from rowtide.sources.feed import landed_lanes
from rowtide.spec import TableSpec


def stream_rows(records: DataFrame, spec: TableSpec, topic: str, fit: bool = False) -> DataFrame:
    """Typed, stamped rows of one table from a frame of change records.

    ``fit`` makes them fit a table without nulls: defaults instead of nulls, and times in whole seconds.
    """
    rows = decode_rows(records.where(F.col("topic") == topic), spec)
    if not fit:
        return stamp_ingestion(rows)
    return stamp_ingestion(conform(rows, spec)).withColumn("inserted_at", whole_second(F.col("inserted_at")))


def _start(rows: DataFrame, sink, checkpoint: str, trigger: dict | None, name: str | None) -> StreamingQuery:
    writer = rows.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def replicate(records: DataFrame, spec: TableSpec, topic: str, sink, checkpoint: str, trigger: dict | None = None, name: str | None = None, fit: bool = False) -> StreamingQuery:
    """Start the replication stream of one table.

    ``records`` is a streaming frame from :func:`rowtide.sources.read_changes`
    (its source decides the per-batch record cap and the starting position).
    ``sink`` is a ``foreachBatch`` callable such as
    :class:`rowtide.sinks.BatchTableSink`.  ``trigger`` defaults to
    ``availableNow`` (drain what is there, then stop); pass
    ``{"processingTime": "10 seconds"}`` to run continuously.  The checkpoint
    makes a restart resume at the first uncommitted batch.  ``fit`` fills
    nulls and cuts times to whole seconds, for targets that refuse nulls.
    """
    return _start(stream_rows(records, spec, topic, fit), sink, checkpoint, trigger, name)


def replicate_envelopes(records: DataFrame, spec: TableSpec, topic: str, sink, checkpoint: str, trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Replicate a full-envelope feed: tombstones and deletes give nothing, the after image is stored."""
    events = parse_envelopes(drop_tombstones(records.where(F.col("topic") == topic)), spec)
    rows = drop_deletes(events).select(*[F.col("after")[n].alias(n) for n in spec.names])
    return _start(stamp_ingestion(rows), sink, checkpoint, trigger, name)


def replicate_validated(records: DataFrame, spec: TableSpec, topic: str, sink, checkpoint: str, trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Replicate with validation: ``sink`` gets each batch with a ``reason`` column (NULL for good rows)."""
    classified = classify_order_records(records.where(F.col("topic") == topic), spec)
    return _start(stamp_ingestion(classified), sink, checkpoint, trigger, name)


def run_until_drained(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and re-raise its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
    return query


def run_lanes(spark: SparkSession, log_path: str, job: Callable[[str], object]) -> list:
    """Call ``job(lane)`` for all lanes of a log at once and return the results; fails if one of them fails.

    A capped micro-batch is too small to keep a cluster busy, and a stream runs
    one at a time.  So each lane (see :func:`rowtide.sources.feed.land_lanes`)
    gets a stream of its own, with its own checkpoint.
    """
    lanes = landed_lanes(spark, log_path)
    with ThreadPoolExecutor(max(len(lanes), 1)) as pool:
        return list(pool.map(job, lanes))
