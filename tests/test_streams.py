"""Stream scenarios: batch cap, replay, restarts, crashes, empty batches, target ownership."""

import tempfile
import time
import uuid

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rowtide.operators.shaping import drop_tombstones
from rowtide.sinks.parquet import BatchTableSink
from rowtide.sources.feed import LandedFeed, read_changes, replay_from
from rowtide.spec import ORDERS
from rowtide.streaming.replicate import replicate, run_until_drained
from tests.records import frame, record

TOPIC = "opsdb.storefront.orders"


def msg(i, status="ACTIVE", created="2026-02-01T00:00:00Z"):
    # Made-up order message for the test.
    return {"id": i, "customer_id": 1, "product_name": "p", "price": 1.5, "status": status, "created_at": created}


def land_files(spark, root, batches):
    """Write one Parquet file per list of records, oldest first."""
    for rows in batches:
        frame(spark, rows).coalesce(1).write.mode("append").parquet(root)
        time.sleep(1.1)


def offsets_files(n_files=3, per_file=10):
    return [[record(msg(f * per_file + i), offset=f * per_file + i) for i in range(per_file)] for f in range(n_files)]


class Crash(RuntimeError):
    pass


def start(spark, work, sink=None, after_write=None):
    sink = sink or BatchTableSink(f"{work}/wh", f"{work}/ck", ORDERS.sort_key, f"{work}/metrics", after_write)
    records = read_changes(spark, LandedFeed(f"{work}/log"))
    return replicate(records, ORDERS, TOPIC, sink, f"{work}/ck")


@pytest.fixture
def work():
    return tempfile.mkdtemp(prefix="rowtide-stream-")


def test_batch_cap_and_metrics(spark, work):
    land_files(spark, f"{work}/log", offsets_files())
    run_until_drained(start(spark, work))
    metrics = {r["batch_id"]: r["rows"] for r in spark.read.parquet(f"{work}/metrics").collect()}
    assert metrics == {0: 10, 1: 10, 2: 10}
    wh = spark.read.parquet(f"{work}/wh")
    assert wh.count() == 30
    per_batch = wh.groupBy("batch_id").agg(F.countDistinct("inserted_at").alias("n")).collect()
    assert all(r["n"] == 1 for r in per_batch)


def test_replay_from_offset(spark):
    rows = [record(msg(i), offset=i) for i in range(30)]
    assert replay_from(frame(spark, rows), 20).count() == 10
    assert replay_from(frame(spark, rows), {0: 25, 3: 0}).count() == 5


def test_clean_restart_adds_no_batch(spark, work):
    land_files(spark, f"{work}/log", offsets_files(2))
    run_until_drained(start(spark, work))
    run_until_drained(start(spark, work))
    assert spark.read.parquet(f"{work}/wh").select("batch_id").distinct().count() == 2
    assert spark.read.parquet(f"{work}/wh").count() == 20


def test_crash_between_write_and_commit_rewrites_batch(spark, work):
    land_files(spark, f"{work}/log", offsets_files())

    def crash(batch_id, rows):
        if batch_id == 1:
            raise Crash("after write")

    with pytest.raises(StreamingQueryException):
        run_until_drained(start(spark, work, after_write=crash))
    first_stamp = spark.read.parquet(f"{work}/wh").where("batch_id = 1").select("inserted_at").distinct().collect()
    run_until_drained(start(spark, work))
    wh = spark.read.parquet(f"{work}/wh")
    assert wh.count() == 30
    assert wh.select("id").distinct().count() == 30
    again = wh.where("batch_id = 1").select("inserted_at").distinct().collect()
    assert again == first_stamp


def test_empty_batch_leaves_target_untouched(spark, work):
    # Tombstones only: a key and no value.
    land_files(spark, f"{work}/log", [[record(None, offset=i, key={"id": i}) for i in range(5)]])
    sink = BatchTableSink(f"{work}/wh", f"{work}/ck", ORDERS.sort_key)
    records = drop_tombstones(read_changes(spark, LandedFeed(f"{work}/log")))
    run_until_drained(replicate(records, ORDERS, TOPIC, sink, f"{work}/ck"))
    import os

    assert not os.path.exists(f"{work}/wh")


def test_target_of_another_checkpoint_is_refused(spark, work):
    land_files(spark, f"{work}/log", offsets_files(1))
    run_until_drained(start(spark, work))
    other = BatchTableSink(f"{work}/wh", f"{work}/ck2", ORDERS.sort_key)
    records = read_changes(spark, LandedFeed(f"{work}/log"))
    with pytest.raises(StreamingQueryException, match="belongs to stream"):
        run_until_drained(replicate(records, ORDERS, TOPIC, other, f"{work}/ck2"))


def test_row_lifetime_and_late_row(spark, work):
    rows = [
        record(msg(1), offset=0, key={"id": 1}),
        record(msg(1, status="SHIPPED"), offset=1, key={"id": 1}),
        record(None, offset=2, key={"id": 1}),  # delete leaves a tombstone
        record(msg(2, created="2019-05-01T00:00:00Z"), offset=3, key={"id": 2}),
    ]
    land_files(spark, f"{work}/log", [rows])
    sink = BatchTableSink(f"{work}/wh", f"{work}/ck", ORDERS.sort_key)
    records = drop_tombstones(read_changes(spark, LandedFeed(f"{work}/log")))
    run_until_drained(replicate(records, ORDERS, TOPIC, sink, f"{work}/ck"))
    wh = spark.read.parquet(f"{work}/wh")
    assert wh.where("id = 1").count() == 2
    assert wh.where("id = 2").count() == 1


def test_files_are_sorted_by_storage_key(spark, work):
    rows = [record(msg(i), offset=k) for k, i in enumerate([5, 3, 9, 1, 7])]
    land_files(spark, f"{work}/log", [rows])
    run_until_drained(start(spark, work))
    ids = [r["id"] for r in spark.read.parquet(f"{work}/wh").collect()]
    assert ids == sorted(ids)
