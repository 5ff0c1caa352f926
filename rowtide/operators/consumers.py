"""How far the consumers of a partitioned log have read, and giving them more partitions to read."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.operators.dedupe import distinct_records
from rowtide.operators.sequence import offset_chunk

# Keys are dealt to new partitions in so many groups.
KEY_GROUPS = 1024


def consumer_backlog(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per consumer and partition: its position, the records waiting and the positions that expired unread.

    A consumer reads every partition of a topic on which it has committed
    anything; its position is the last one committed, NULL if it has none, and
    then the whole partition waits.  Records are not joined to consumers: the
    committed positions cut each partition into spans, every record is counted
    in its span, and a consumer's backlog is the sum of the spans from its
    position on.
    """
    last = commits.groupBy("consumer", "topic", "partition").agg(F.max(F.struct("commit_id", "next_offset")).alias("_last"))
    positions = last.select("consumer", "topic", "partition", F.col("_last.next_offset").alias("position"))
    marks = positions.groupBy("topic", "partition").agg(F.collect_set("position").alias("_marks"))
    log = distinct_records(records, ["timestamp"]).join(marks, ["topic", "partition"], "left")
    span = F.array_max(F.filter("_marks", lambda mark: mark <= F.col("offset")))
    spans = log.groupBy("topic", "partition", span.alias("_span")).agg(
        F.count(F.lit(1)).alias("_records"), F.min("offset").alias("_first"), F.min("timestamp").alias("_oldest")
    )
    reads = commits.select("consumer", "topic").distinct().join(spans, "topic")
    reads = reads.join(positions, ["consumer", "topic", "partition"], "left")
    waits = F.col("position").isNull() | (F.col("_span") >= F.col("position"))
    return reads.groupBy("consumer", "topic", "partition", "position").agg(
        F.coalesce(F.sum(F.when(waits, F.col("_records"))), F.lit(0)).cast("bigint").alias("waiting"),
        F.greatest(F.min("_first") - F.col("position"), F.lit(0)).cast("bigint").alias("expired"),
        F.min(F.when(waits, F.col("_oldest"))).alias("oldest_waiting"),
    )


def even_partitions(sizes: dict[int, int], partitions: int) -> list[int]:
    """A partition for each key group: large groups first, each to the emptiest partition so far."""
    filled = [(0, p) for p in range(partitions)]
    placed = [group % partitions for group in range(KEY_GROUPS)]
    for group, size in sorted(sizes.items(), key=lambda g: (-g[1], g[0])):
        total, partition = heapq.heappop(filled)
        placed[group] = partition
        heapq.heappush(filled, (total + size, partition))
    return placed


def widen_topic(records: DataFrame, partitions: int) -> DataFrame:
    """One topic's records dealt to ``partitions`` new partitions, with new offsets that run from 0 without gaps.

    Records with the same key bytes, or without a key, share a partition, and
    those of one old partition keep their order, so a consumer can switch over
    at any old position.  Only the sizes of 1024 groups of keys are compared to
    fill the partitions evenly; no more than one hot key weighs on any of them.
    Offsets are counted per stretch of the old log and then shifted by the
    stretches before, so no partition is numbered by a single task.
    """
    group = F.pmod(F.xxhash64("key"), F.lit(KEY_GROUPS)).cast("int")
    sizes = distinct_records(records, ["key"]).groupBy(group.alias("group")).count().collect()
    placed = F.lit(even_partitions({r["group"]: r["count"] for r in sizes}, partitions))
    moved = distinct_records(records).select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "key", "value", "timestamp",
        F.get(placed, group).alias("partition"), offset_chunk().alias("_stretch"),
    )
    place = F.row_number().over(Window.partitionBy("partition", "_stretch").orderBy("source_offset", "source_partition"))
    before = Window.partitionBy("partition").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = moved.groupBy("partition", "_stretch").agg(F.count(F.lit(1)).alias("_n"))
    stretches = stretches.select("partition", "_stretch", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    numbered = moved.withColumn("_place", place).join(stretches, ["partition", "_stretch"])
    return numbered.select(
        "source_partition", "source_offset", "key", "value", "timestamp", "partition", (F.col("_start") + F.col("_place") - 1).cast("bigint").alias("offset")
    )
