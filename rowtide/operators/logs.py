"""Health of landed change logs: gaps, late and repeated records, schema changes, compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.columns import message_text, object_fields, parse_object, utc_day
from rowtide.functions.decode import with_parsed
from rowtide.operators.dedupe import LOG_POSITION, distinct_records
from rowtide.operators.sequence import offset_chunk, with_neighbour, with_running_max_before

PARTITION_KEY = ["topic", "partition"]


def offset_gaps(records: DataFrame) -> DataFrame:
    """Maximal runs of absent offsets between the smallest and largest offset of each topic partition."""
    positions = records.select("topic", "partition", "offset").distinct().withColumn("_chunk", offset_chunk())
    with_prev = with_neighbour(positions, PARTITION_KEY, ["_chunk"], ["offset"], ["offset"], direction="prev")
    gaps = with_prev.where(F.col("offset") - F.col("prev_offset") > 1)
    return gaps.select(
        "topic",
        "partition",
        (F.col("prev_offset") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
    )


def late_records(records: DataFrame, threshold_seconds: float = 60.0) -> DataFrame:
    """Records whose timestamp lies more than ``threshold_seconds`` behind an earlier record of their partition.

    ``prior_max`` is a running maximum over lower offsets, computed as a
    chunked prefix scan so one busy partition is spread over many tasks.
    """
    positions = distinct_records(records, ["timestamp"])
    positions = positions.withColumn("_chunk", offset_chunk())
    scanned = with_running_max_before(positions, PARTITION_KEY, ["_chunk"], ["offset"], "timestamp", "prior_max")
    lateness = (F.unix_micros("prior_max") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return scanned.where(lateness > F.lit(threshold_seconds)).select(
        "topic", "partition", "offset", "timestamp", lateness.alias("lateness_seconds")
    )


def repeated_deliveries(records: DataFrame) -> DataFrame:
    """Per topic partition and UTC day: records delivered again with identical key and value.

    A record repeats an earlier one when a record with the same key (NULL
    keys equal) and value bytes exists at a lower offset of its partition.
    Counting needs no join of records to records: per content group only the
    first copy is not a repeat, so ``repeated = records - first copies`` for
    each day, and both counts are plain aggregations.  Contents are compared
    by their SHA-256 digests, so no message is shuffled.
    """
    hashed = records.where(F.col("value").isNotNull()).select(
        *LOG_POSITION, F.unhex(F.sha2("key", 256)).alias("key"), F.unhex(F.sha2("value", 256)).alias("value"), utc_day(F.col("timestamp")).alias("day")
    )
    recs = hashed.distinct()
    per_day = recs.groupBy("topic", "partition", "day").agg(F.count(F.lit(1)).alias("records"))
    firsts = (
        recs.groupBy("topic", "partition", "key", "value")
        .agg(F.min(F.struct("offset", "day")).alias("_f"))
        .groupBy("topic", "partition", F.col("_f.day").alias("day"))
        .agg(F.count(F.lit(1)).alias("_firsts"))
    )
    joined = per_day.join(firsts, ["topic", "partition", "day"], "left")
    repeated = F.col("records") - F.coalesce(F.col("_firsts"), F.lit(0))
    return joined.select("topic", "partition", "day", repeated.alias("repeated"), "records").where(
        F.col("repeated") > 0
    )


def schema_changes(records: DataFrame, topics) -> DataFrame:
    """Schema-change statements on the given topics, one per log position, with database and DDL text."""
    recs = distinct_records(records.where(F.col("topic").isin(list(topics))))
    msg = parse_object(message_text("value"), "databaseName STRING, ddl STRING")
    return recs.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        msg["databaseName"].alias("database"),
        msg["ddl"].alias("statement"),
    )


def unknown_fields(records: DataFrame, declared) -> DataFrame:
    """Top-level message fields outside ``declared``: first and last record time and record count."""
    parsed = with_parsed(records.select(*LOG_POSITION, "timestamp", "value"), object_fields(message_text("value")), "_fields")
    unknown = F.array_except(F.map_keys("_fields"), F.array(*map(F.lit, declared)))
    found = parsed.where(F.col("_fields").isNotNull()).select(*LOG_POSITION, "timestamp", F.explode(unknown).alias("field")).distinct()
    return (
        found.groupBy("field")
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.count(F.lit(1)).alias("records"),
        )
    )


def compact_log(records: DataFrame) -> DataFrame:
    """What a compacted topic keeps: the last record per (topic, key), tombstoned keys removed.

    Keys compare as bytes; records without a key are dropped.  The last
    record is picked by ``max(struct(partition, offset, ...))``, which is
    combined map-side, so a hot key does not gather in one task.
    """
    keyed = records.where(F.col("key").isNotNull())
    last = keyed.groupBy("topic", "key").agg(
        F.max(F.struct("partition", "offset", "value", "timestamp", "timestampType")).alias("_l")
    )
    return last.where(F.col("_l.value").isNotNull()).select(
        "key",
        F.col("_l.value").alias("value"),
        "topic",
        F.col("_l.partition").alias("partition"),
        F.col("_l.offset").alias("offset"),
        F.col("_l.timestamp").alias("timestamp"),
        F.col("_l.timestampType").alias("timestampType"),
    )
