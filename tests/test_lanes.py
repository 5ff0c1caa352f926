"""Lanes of a log, whose streams run side by side. Records are made up for the tests."""

import threading

from pyspark.sql import functions as F
from rowtide.sources.feed import land_lanes, landed_lanes
from rowtide.streaming.replicate import run_lanes
from rowtide.operators.history import change_events
from tests.records import frame, record


def test_lanes_hold_every_record_and_run_at_once(spark, tmp_path):
    rows = [record({"id": n}, offset=n * 1000) for n in range(400)]
    log = str(tmp_path / "log")
    land_lanes(frame(spark, rows + rows[:50]).repartition(3), log, 20)
    landed = spark.read.parquet(log)
    assert landed.count() == 450
    assert landed.groupBy("offset").agg(F.countDistinct("lane").alias("n")).where("n > 1").isEmpty()
    assert landed.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] <= 20
    lanes = landed_lanes(spark, log)
    assert len(lanes) == 8
    meeting = threading.Barrier(len(lanes), timeout=30)  # passed only if all lanes are there together
    assert len(set(run_lanes(spark, log, lambda lane: meeting.wait()))) == len(lanes)
