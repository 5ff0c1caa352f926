"""Capacity and abuse watch over the landed feeds: volume forecasts and change bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.dedupe import distinct_records
from rowtide.operators.trends import flag_bursts, forecast_hourly, hourly_counts, without_loads, without_snapshot
from rowtide.plans.envelopes import order_events
from rowtide.plans.feed import distinct_order_changes
from rowtide.sources.tables import read_table


def forecast_change_volume(spark: SparkSession, tables_dir: str, horizon_hours: int = 24) -> DataFrame:
    """Next-day hourly record volume per topic with a 95% upper bound, to size batch caps."""
    records = distinct_records(read_table(spark, tables_dir, "change_records"), ["timestamp"])
    counts = hourly_counts(records, ["topic"], "timestamp")
    return forecast_hourly(without_loads(counts, ["topic"], F.sum("records")), ["topic"], horizon_hours)


def detect_change_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and customers whose hourly change count is far above that of their peers.

    Counts come from both feeds: the flat feed (by log time, decoded
    customer) and the envelope feed (by source commit time).  An
    (entity, hour) is flagged when it exceeds the 99th percentile of its
    feed and entity kind and at least five changes.  Snapshot rows are no
    changes and are left out; busy hours count, however many entities change.
    """
    rows = without_snapshot(distinct_order_changes(spark, tables_dir))
    env = order_events(spark, tables_dir).where(F.col("op").isin("c", "u", "d"))
    env_rows = env.select(
        "id",
        F.coalesce(F.col("after")["customer_id"], F.col("before")["customer_id"]).alias("customer_id"),
        F.timestamp_millis("source_ts_ms").alias("timestamp"),
    )
    def entities(frame: DataFrame, feed: str) -> DataFrame:
        kinds = F.array(
            F.struct(F.lit("order").alias("entity"), F.col("id").cast("bigint").alias("entity_id")),
            F.struct(F.lit("customer").alias("entity"), F.col("customer_id").cast("bigint").alias("entity_id")),
        )
        out = frame.select(F.lit(feed).alias("feed"), "timestamp", F.explode(kinds).alias("_e"))
        return out.select("feed", "_e.entity", "_e.entity_id", "timestamp").where(F.col("entity_id").isNotNull())

    allrows = entities(rows, "flat").unionByName(entities(env_rows, "envelope"))
    counts = hourly_counts(allrows, ["feed", "entity", "entity_id"], "timestamp")
    return flag_bursts(counts, ["feed", "entity"], "entity_id")
