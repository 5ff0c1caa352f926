"""State replay over small made-up event sequences, including hot keys across chunks."""

import datetime as dt
from decimal import Decimal

import pytest

from rowtide.operators.history import current_state, merge_into, net_changes, state_at, version_history
from rowtide.spec import ORDERS_IMAGE

IMG = "struct<id:int,customer_id:int,product_name:string,price:decimal(10,2),status:string,created_at:timestamp,coupon_code:string>"
SCHEMA = (
    f"partition int, offset bigint, before {IMG}, after {IMG}, op string, source_ts_ms bigint, "
    "source_file string, source_pos bigint, source_row int, id int"
)
D = dt.datetime(2026, 1, 1)


def img(i, status):
    return (i, 1, "p", Decimal("1.00"), status, D, None)


def ev(offset, op, i, status, ts, pos, file="f1", before=None):
    after = None if op == "d" else img(i, status)
    return (0, offset, before, after, op, ts, file, pos, 0, i)


def events(spark):
    rows = [
        ev(0, "r", 1, "A", 100, 4),
        ev(1, "r", 2, "A", 100, 4),
        ev(2, "u", 1, "B", 200, 50, before=img(1, "A")),
        ev(3, "u", 1, "B", 200, 50, before=img(1, "A")),  # replayed copy
        ev(4, "d", 2, None, 300, 70, before=img(2, "A")),
        ev(5, "c", 3, "A", 400, 10, file="f2"),
        ev(6, "u", 3, "C", 500, 20, file="f2", before=img(3, "A")),
    ]
    # A hot key with many updates spread over positions.
    rows += [ev(10 + k, "u", 4, f"S{k}", 1000 + k, 100 + 7 * k, before=img(4, "x")) for k in range(40)]
    return spark.createDataFrame(rows, SCHEMA)


def test_current_state_and_point_in_time(spark):
    e = events(spark)
    cur = {r["id"]: r["status"] for r in current_state(e, ORDERS_IMAGE).collect()}
    assert cur == {1: "B", 3: "C", 4: "S39"}
    at = {r["id"]: r["status"] for r in state_at(e, ORDERS_IMAGE, 250).collect()}
    assert at == {1: "B", 2: "A"}


def test_net_changes(spark):
    got = {r["id"]: r["op"] for r in net_changes(events(spark), ORDERS_IMAGE, 150, 450).collect()}
    assert got == {1: "u", 2: "d", 3: "c"}


def test_merge_into_table(spark):
    table = spark.createDataFrame([(1, 1, "p", Decimal("1.00"), "A", D), (2, 1, "p", Decimal("1.00"), "A", D), (9, 1, "p", Decimal("1.00"), "Z", D)],
                                  "id bigint, customer_id int, product_name string, price decimal(10,2), status string, created_at timestamp")
    merged = {r["id"]: r["status"] for r in merge_into(table, events(spark), ORDERS_IMAGE).collect()}
    assert merged == {1: "B", 3: "C", 4: "S39", 9: "Z"}


def test_version_history_across_chunks(spark):
    for chunk in (1, 16, 1 << 24):
        h = version_history(events(spark), ORDERS_IMAGE, chunk_bytes=chunk)
        hot = h.where("id = 4").orderBy("valid_from").collect()
        assert len(hot) == 40
        for a, b in zip(hot, hot[1:]):
            assert a["valid_to"] == b["valid_from"] and not a["is_current"]
        assert hot[-1]["is_current"] and hot[-1]["valid_to"] is None
        one = h.where("id = 1").orderBy("valid_from").collect()
        assert [(r["status"], r["is_current"]) for r in one] == [("A", False), ("B", True)]
        two = h.where("id = 2").collect()
        assert len(two) == 1 and not two[0]["is_current"]
        assert two[0]["valid_to"] == dt.datetime(1970, 1, 1, 0, 0, 0, 300000)
