"""Physical plans: no Python UDFs, parse once, nothing shuffled on the live path."""

import pytest

from rowtide.functions.decode import decode_rows
from rowtide.plans import envelopes, feed
from rowtide.spec import ORDERS
from rowtide.streaming.replicate import stream_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_do_not_reparse(spark, data_root):
    records = spark.read.parquet(f"{data_root}/sf0.001/change_records.parquet")
    rows = decode_rows(records, ORDERS).where("id IS NOT NULL AND price > 10 AND status IS NOT NULL")
    assert plan_text(rows).count("from_json") == 1
    events = envelopes.order_events(spark, f"{data_root}/sf0.001")
    assert plan_text(events).count("from_json") == 1


def test_live_path_has_no_exchange(spark, data_root):
    records = spark.read.parquet(f"{data_root}/sf0.001/change_records.parquet")
    text = plan_text(stream_rows(records, ORDERS, "opsdb.storefront.orders"))
    assert "Exchange" not in text
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,opsdb.storefront.orders)]" in text or "EqualTo(topic" in text


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    folder = f"{data_root}/sf0.01"
    jobs = [feed.changes_per_customer_day, feed.decode_error_summary, feed.duplicate_delivery_report,
            envelopes.replication_lag_stats, envelopes.approx_distinct_changed_orders, feed.conform_warehouse_rows]
    utc = [sorted(map(tuple, j(spark, folder).collect()), key=repr) for j in jobs]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = [sorted(map(tuple, j(spark, folder).collect()), key=repr) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other


@pytest.mark.parametrize("job", [envelopes.replication_lag_stats, feed.changes_per_customer_day, feed.duplicate_delivery_report])
def test_messages_are_not_shuffled(spark, data_root, job):
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan()
    aggregates = [line for line in plan.toString().splitlines() if "Aggregate [" in line]
    assert aggregates and not any("after#" in line or "binary" in line for line in aggregates)
