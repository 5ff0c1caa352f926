"""Forecasts judged on held-out hours; bursts against a brute-force rule."""

import datetime as dt

from pyspark.sql import functions as F

from rowtide.operators.dedupe import distinct_records
from rowtide.operators.trends import flag_bursts, forecast_hourly, hourly_counts, without_loads, without_snapshot
from rowtide.plans import trends
from rowtide.sources.tables import read_table

START = dt.datetime(2026, 2, 1)


def series(hours, base=100.0, slope=0.5):
    # Made-up hourly volume: a linear trend times a day/night factor.
    out = []
    for h in range(hours):
        factor = 1.5 if 8 <= (h % 24) < 20 else 0.5
        out.append(("t", START + dt.timedelta(hours=h), int(round((base + slope * h) * factor))))
    return out


def test_forecast_on_held_out_day(spark):
    rows = series(24 * 15)
    train, test = rows[: 24 * 14], rows[24 * 14 :]
    counts = spark.createDataFrame(train, "topic string, hour timestamp, records long")
    got = {r["hour"]: r["forecast_records"] for r in forecast_hourly(counts, ["topic"], 24).collect()}
    assert len(got) == 24
    errors = [abs(got[h] - y) / y for _, h, y in test]
    assert sum(errors) / len(errors) < 0.05


def test_bursts_flag_hot_entities(spark):
    rows = [("f", "order", i, START, 1) for i in range(200)] + [("f", "order", 999, START, 50)]
    counts = spark.createDataFrame(rows, "feed string, entity string, entity_id long, hour timestamp, records long")
    got = [r["entity_id"] for r in flag_bursts(counts, ["feed", "entity"], "entity_id").collect()]
    assert got == [999]


def test_bound_covers_held_out_hours_of_the_feed(spark, data_root):
    records = distinct_records(read_table(spark, f"{data_root}/sf0.01", "change_records"), ["timestamp"])
    counts = hourly_counts(records.where("topic = 'opsdb.storefront.orders'"), ["topic"], "timestamp").cache()
    cut = counts.agg(F.max("hour") - F.expr("INTERVAL 72 HOURS")).first()[0]
    known = without_loads(counts.where(F.col("hour") <= cut), ["topic"], F.sum("records"))
    bound = {r["hour"]: r["upper_95"] for r in forecast_hourly(known, ["topic"], 72).collect()}
    held_out = {r["hour"]: r["records"] for r in counts.where(F.col("hour") > cut).collect()}
    covered = sum(held_out.get(hour, 0) <= upper for hour, upper in bound.items()) / len(bound)
    assert covered >= 0.85
    assert max(bound.values()) < 5 * max(held_out.values())


def test_initial_load_is_no_burst(spark, data_root):
    folder = f"{data_root}/sf0.01"
    busiest = read_table(spark, folder, "change_records").groupBy(F.date_trunc("hour", "timestamp").alias("hour")).count()
    load_hour = busiest.orderBy(F.desc("count")).first()["hour"]
    found = [r["hour"] for r in trends.detect_change_bursts(spark, folder).collect()]
    assert found and load_hour not in found


def test_only_the_opening_snapshot_is_left_out(spark):
    # Made-up logs: a snapshot of 100 orders, then a job that changes all of them ten times; the second begins later.
    opening = [("t", 0, i, i) for i in range(100)]
    job = [("t", 0, 100 + i, i % 100) for i in range(1000)]
    later = [("t", 1, 700 + i, i % 100) for i in range(1000)]
    changes = spark.createDataFrame(opening + job + later, "topic string, partition int, offset long, id long")
    assert sorted(map(tuple, without_snapshot(changes).collect())) == job + later


def test_bursts_of_a_job_that_touches_many_orders_are_found(spark, monkeypatch):
    # Made-up changes: 20 quiet hours with 10 orders each, then a job that changes 600 orders, 5 of them 40 times.
    def changes(first, hour, ids):
        return [("t", 0, first + k, START + dt.timedelta(hours=hour), i, i) for k, i in enumerate(ids)]

    rows = [r for h in range(20) for r in changes(10 * h, h, range(10))] + changes(200, 20, [*range(600), *(list(range(5)) * 39)])
    flat = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, id long, customer_id long")
    image = F.struct("customer_id")
    events = flat.select("id", F.lit("u").alias("op"), image.alias("before"), image.alias("after"), F.unix_millis("timestamp").alias("source_ts_ms"))
    monkeypatch.setattr(trends, "distinct_order_changes", lambda *_: flat)
    monkeypatch.setattr(trends, "order_events", lambda *_: events)
    found = {(r.feed, r.entity, r.entity_id) for r in trends.detect_change_bursts(spark, "").collect()}
    assert found == {(f, e, i) for f in ("flat", "envelope") for e in ("order", "customer") for i in range(5)}
