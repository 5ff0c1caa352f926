"""Recovering bad messages, repairing the warehouse, widening tables and strict database tables."""

import datetime as dt
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from rowtide.operators.consumers import consumer_backlog
from rowtide.operators.quality import classify_order_records
from rowtide.operators.reconcile import rows_to_repair
from rowtide.operators.recovery import retry_bad_records
from rowtide.spec import ORDERS
from rowtide.streaming.widening import WideningTableSink, added_columns, read_widened
from tests.records import T0, frame, record

# Made-up order messages for the tests.
ORDER = {"id": 1, "customer_id": 2, "product_name": "p", "price": 1.5, "status": "NEW", "created_at": "2026-02-01T00:00:00Z"}


def test_only_whole_messages_are_recovered(spark):
    values = [
        ORDER | {"id": "7", "price": "2.25"},
        ORDER | {"created_at": 1769904000000},
        ORDER | {"id": None},
        ORDER | {"customer_id": "7 "},
        ORDER | {"customer_id": "1.0"},
        ORDER | {"created_at": "1769904000000"},
        ORDER | {"created_at": 10**18},
        {k: v for k, v in ORDER.items() if k != "status"} | {"id": "7"},
        None,
        '{"id": "7"} junk',
        ORDER | {"id": "7", "status": None},
    ]
    records = frame(spark, [record(v, offset=n, key={"id": 99}) for n, v in enumerate(values)])
    bad = classify_order_records(records, ORDERS, keep=("offset", "key")).where(F.col("reason").isNotNull())
    assert bad.count() == len(values)
    found = {r["offset"]: r for r in retry_bad_records(bad.select("offset", "key", "raw"), ORDERS, ("offset",)).where("recovered").collect()}
    assert {n: r["id"] for n, r in found.items()} == {0: 7, 1: 1, 2: 99, 10: 7}
    assert str(found[0]["price"]) == "2.25"
    assert found[1]["created_at"] == dt.datetime(2026, 2, 1)


def test_repaired_warehouse_needs_no_repair(spark):
    row = "id bigint, status string, created_at timestamp"
    source = spark.createDataFrame([(1, "A", T0), (2, "B", T0), (3, "C", T0)], row)
    old = T0 - dt.timedelta(days=1)
    history = spark.createDataFrame([(1, "A", T0, old), (2, "b", T0, old), (9, "X", T0, old)], row + ", inserted_at timestamp")
    compare = ["status", "created_at"]
    repairs = rows_to_repair(source, history, compare)
    assert sorted(r["id"] for r in repairs.collect()) == [2, 3]
    repaired = history.unionByName(repairs.withColumn("inserted_at", F.lit(T0)))
    assert rows_to_repair(source, repaired, compare).count() == 0


def test_backlog_by_last_commit(spark):
    log = frame(spark, [record(ORDER, offset=n, partition=p) for p in (0, 1) for n in (5, 6, 6, 8)])
    topic = "opsdb.storefront.orders"
    commits = spark.createDataFrame(
        [(1, "a", topic, 0, 9), (2, "a", topic, 0, 6), (3, "b", topic, 0, 2), (4, "b", topic, 1, None), (5, "c", "other", 0, 1), (6, "d", topic, 1, 9)],
        "commit_id bigint, consumer string, topic string, partition int, next_offset bigint",
    )
    found = {(r["consumer"], r["partition"]): (r["position"], r["waiting"], r["expired"]) for r in consumer_backlog(log, commits).collect()}
    assert found == {
        ("a", 0): (6, 2, 0), ("a", 1): (None, 3, 0), ("b", 0): (2, 3, 3), ("b", 1): (None, 3, 0), ("d", 0): (None, 3, 0), ("d", 1): (9, 0, 0),
    }


@pytest.mark.parametrize("database,ddl,names", [
    ("storefront", "alter table `orders` add `gift` int, ADD COLUMN note text, add index by_note (note)", ["gift", "note"]),
    ("other", "ALTER TABLE storefront.orders ADD COLUMN gift INT COMMENT 'add column no'", ["gift"]),
    ("other", "ALTER TABLE orders ADD COLUMN gift INT", []),
    ("storefront", "ALTER TABLE orders_old ADD COLUMN gift INT", []),
    ("storefront", "ALTER TABLE orders ADD (coupon_code VARCHAR(32), `rate` DECIMAL(10,2) DEFAULT (1+(2)), KEY by_code (coupon_code))", ["coupon_code", "rate"]),
    ("storefront", "ALTER TABLE orders ADD COLUMN (coupon_code ENUM('a', 'b)')), ADD gift INT", ["coupon_code", "gift"]),
    ("storefront", "/* it's new */ -- see 'notes'\nALTER TABLE orders ADD gift INT", ["gift"]),
    ("storefront", 'ALTER TABLE orders COMMENT "to add column foo int"', []),
    ("storefront", "ALTER TABLE orders DROP COLUMN gift, ADD UNIQUE KEY one (id), ADD Status INT", []),
])
def test_added_columns(spark, database, ddl, names):
    changes = frame(spark, [record({"databaseName": database, "ddl": ddl}, topic="opsdb")])
    assert sorted(r["name"] for r in added_columns(changes, ORDERS).collect()) == names


def test_values_read_before_their_schema_change_are_kept(spark):
    work = tempfile.mkdtemp(prefix="rowtide-widening-")
    spark.createDataFrame([("made-up",)], "id string").write.json(f"{work}/checkpoint/metadata")
    sink = WideningTableSink(f"{work}/orders", f"{work}/checkpoint", ORDERS, "opsdb")
    change = {"databaseName": "storefront", "ddl": "ALTER TABLE orders ADD COLUMN gift VARCHAR(9)"}
    early = record(ORDER | {"gift": "yes", "ID": 5})
    for batch, rows in enumerate([[early], [record(change, topic="opsdb")], [record(ORDER | {"id": 2}, offset=1)]]):
        sink(frame(spark, rows).withColumn("inserted_at", F.lit(T0)), batch)
    table = read_widened(spark, f"{work}/orders", ORDERS)
    assert table.columns == [*ORDERS.names, "gift", "inserted_at"]
    assert {r["id"]: r["gift"] for r in table.collect()} == {1: "yes", 2: None}
