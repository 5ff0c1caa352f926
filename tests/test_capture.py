"""Capture from table versions, and publishing rows as messages."""

import datetime as dt
import json
from decimal import Decimal

from rowtide.functions.decode import decode_rows
from rowtide.functions.encode import encode_records
from rowtide.operators.capture import apply_changes, capture_changes, snapshot_events, without_equal_ranges
from rowtide.spec import ORDERS, ORDERS_IMAGE

SCHEMA = "id bigint, customer_id int, product_name string, price decimal(10,2), status string, created_at timestamp"
NEW_SCHEMA = SCHEMA + ", coupon_code string"
D = dt.datetime(2026, 1, 1, 12, 0)


def test_diff_events_and_round_trip(spark):
    old = spark.createDataFrame(
        [
            (1, 10, "a", Decimal("1.00"), "ACTIVE", D),
            (2, None, "b", None, "PENDING", D),
            (3, 30, "c", Decimal("3.00"), "ACTIVE", D),
            (4, 40, "Ünïcode \"q\"", Decimal("4.00"), None, None),
        ],
        SCHEMA,
    )
    new = spark.createDataFrame(
        [
            (1, 10, "a", Decimal("1.00"), "ACTIVE", D, None),  # unchanged (coupon NULL both sides)
            (2, None, "b", None, "pending", D, None),  # text compared exactly
            (4, 40, "Ünïcode \"q\"", Decimal("4.00"), None, None, "X1"),  # new column set
            (5, 50, "e", Decimal("5.00"), "ACTIVE", D, None),
        ],
        NEW_SCHEMA,
    )
    events = capture_changes(old, new, "id", 1772323200000, "storefront", "orders")
    ops = {(r["after"] or r["before"])["id"]: r["op"] for r in events.collect()}
    assert ops == {2: "u", 3: "d", 4: "u", 5: "c"}
    old_aligned = old.selectExpr("*", "CAST(NULL AS string) AS coupon_code")
    rebuilt = apply_changes(old_aligned, events, "id")
    assert sorted(map(tuple, rebuilt.collect()), key=lambda r: r[0]) == sorted(map(tuple, new.collect()), key=lambda r: r[0])


def test_only_ranges_with_changes_are_joined(spark):
    old = spark.range(-500, 9500).selectExpr("id", "CAST(id % 7 AS int) AS a", "CAST(NULL AS int) AS b")
    swap = "id = 4242"  # the value moves to the other column, which a hash that skips nulls would miss
    new = old.where("id <> 17").selectExpr("id", f"IF({swap}, b, a) AS a", f"IF({swap}, a, b) AS b")
    new = new.unionByName(spark.createDataFrame([(None, 1, 1), (9600, 1, None)], "id long, a int, b int"))
    left = [t.select("id").collect() for t in without_equal_ranges(old, new, "id", ranges=100)]
    ids = {r.id for rows in left for r in rows}
    assert {None, 17, 4242, 9600} <= ids and len(ids) < 500
    plain, pruned = ({(r.op, str(r.before), str(r.after)) for r in capture_changes(old, new, "id", 1, "d", "t", ranges=n).collect()} for n in (None, 100))
    assert plain == pruned and len(plain) == 4
    assert capture_changes(old, old, "id", 1, "d", "t", ranges=10).count() == 0
    assert capture_changes(old.limit(0), old.limit(0), "id", 1, "d", "t", ranges=10).count() == 0


def test_snapshot_events(spark):
    t = spark.createDataFrame([(1, 10, "a", Decimal("1.00"), "ACTIVE", D)], SCHEMA)
    (e,) = snapshot_events(t, 5, "storefront", "orders").collect()
    assert e["op"] == "r" and e["before"] is None and e["after"]["id"] == 1 and e["ts_ms"] == 5


def test_encode_decode_round_trip(spark):
    rows = [
        # Made-up rows for the test, with quotes, tabs, Unicode and nulls.
        (1, 7, 'bolt "M6"\tx', Decimal("99999999.99"), "ACTIVE", D, None),
        (2, None, None, None, None, None, "C-1"),
        (3, 9, "ünï ✓", Decimal("0.01"), " shipped ", dt.datetime(1969, 7, 20, 20, 17, 40, 123456), None),
    ]
    df = spark.createDataFrame(rows, NEW_SCHEMA)
    spec = ORDERS_IMAGE.with_types(id="bigint").with_wire(id="long", price="number", created_at="iso_time")
    enc = encode_records(df, spec)
    got = decode_rows(enc, spec).collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == rows
    for r in enc.collect():
        value = json.loads(bytes(r["value"]))
        assert set(value) == set(spec.names)  # nulls written, never omitted
        assert json.loads(bytes(r["key"])) == {"id": value["id"]}


def test_flat_spec_decodes_published_snapshot(spark):
    rows = [(1, 7, "bolt", Decimal("19.99"), "ACTIVE", D)]
    df = spark.createDataFrame(rows, SCHEMA)
    enc = encode_records(df, ORDERS.with_types(id="bigint"), "opsdb")
    assert enc.first()["topic"] == "opsdb.storefront.orders"
    assert [tuple(r) for r in decode_rows(enc, ORDERS).collect()] == [(1, 7, "bolt", Decimal("19.99"), "ACTIVE", D)]


def test_kafka_feed_options():
    from rowtide.sources.feed import KafkaFeed

    opts = KafkaFeed("b:9092", ("t1", "t2"), max_records=20000, starting={"t1": {"0": 100}}, fail_on_data_loss=False).options()
    assert opts["subscribe"] == "t1,t2"
    assert opts["maxOffsetsPerTrigger"] == "20000"
    assert opts["startingOffsets"] == '{"t1": {"0": 100}}'
    assert opts["failOnDataLoss"] == "false"


def test_route_and_filter_topics(spark):
    from rowtide.operators.shaping import filter_tables, route_topics
    from tests.records import frame, record

    ev = spark.createDataFrame([("storefront", "orders"), ("storefront", None)], "db string, tbl string")
    assert sorted(r["topic"] for r in route_topics(ev, "p").collect()) == ["p", "p.storefront.orders"]
    assert route_topics(ev, "p", schema_changes="drop").count() == 1
    recs = frame(spark, [
        record({}, 0, topic="p.storefront.orders"),
        record({}, 1, topic="p.storefront.orders_archive"),
        record({}, 2, topic="p.billing.invoices"),
        record({"databaseName": "storefront"}, 3, topic="p"),
        record({"databaseName": "billing"}, 4, topic="p"),
        record("junk", 5, topic="p"),
        record({}, 6, topic="q.storefront.orders"),
    ])
    kept = sorted(r["offset"] for r in filter_tables(recs, ["storefront"], [r"storefront\.orders"], "p").collect())
    assert kept == [0, 3]


def test_unknown_columns_are_published(spark):
    rows = spark.createDataFrame([(1, 7, "bolt", Decimal("19.99"), "ACTIVE", D)], SCHEMA).selectExpr("*", "'blue' AS colour")
    value = json.loads(bytes(encode_records(rows, ORDERS.with_types(id="bigint")).first()["value"]))
    assert value["colour"] == "blue" and value["id"] == 1
