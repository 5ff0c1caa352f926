"""Decoding flat order messages: one typed row per record, NULL where a field does not decode."""

import datetime as dt
from decimal import Decimal

import pytest

from rowtide.functions.decode import decode_rows
from rowtide.operators.quality import classify_order_records, decode_error_summary
from rowtide.operators.shaping import conform
from rowtide.spec import ORDERS
from tests.records import frame, record

# Made-up order messages for the test.
BASE = {"id": 1, "customer_id": 7, "product_name": "bolt", "price": 19.99, "status": "ACTIVE", "created_at": "2024-03-01T10:00:00Z"}
TEN = dt.datetime(2024, 3, 1, 10, 0)
GOOD = (1, 7, "bolt", Decimal("19.99"), "ACTIVE", TEN)
NONE6 = (None,) * 6


def with_(**changes):
    msg = dict(BASE)
    msg.update(changes)
    return msg


CASES = [
    ("base", BASE, GOOD),
    ("extra field", with_(extra=1), GOOD),
    ("only id", {"id": 1}, (1, None, None, None, None, None)),
    ("null id", with_(id=None), (None,) + GOOD[1:]),
    ("quoted id", with_(id="1"), (None,) + GOOD[1:]),
    ("id beyond 32 bits", with_(id=2147483648), (None,) + GOOD[1:]),
    ("whole price", with_(price=20), GOOD[:3] + (Decimal("20.00"),) + GOOD[4:]),
    ("half-up price", with_(price=1.005), GOOD[:3] + (Decimal("1.01"),) + GOOD[4:]),
    ("price too large", '{"id":1,"customer_id":7,"product_name":"bolt","price":1e8,"status":"ACTIVE","created_at":"2024-03-01T10:00:00Z"}', GOOD[:3] + (None,) + GOOD[4:]),
    ("price as text", with_(price="19.99"), GOOD[:3] + (None,) + GOOD[4:]),
    ("numeric name", with_(product_name=5), (1, 7, "5") + GOOD[3:]),
    ("offset time", with_(created_at="2024-03-01T17:00:00+07:00"), GOOD),
    ("fraction kept", with_(created_at="2024-03-01T10:00:00.987Z"), GOOD[:5] + (TEN.replace(microsecond=987000),)),
    ("time as text", with_(created_at="soon"), GOOD[:5] + (None,)),
    ("time as epoch ms", with_(created_at=1709287200000), GOOD[:5] + (None,)),
    ("wrong case", {"ID": 1}, NONE6),
    ("not json", "not json", NONE6),
    ("truncated", '{"id":1,"price":', NONE6),
    ("empty", "", NONE6),
    ("null value", None, NONE6),
    ("envelope", {"before": None, "after": BASE, "op": "c"}, NONE6),
    ("array", "[1, 2]", NONE6),
    ("closed early", '{"id":1},{}]', NONE6),
    ("closed early with an end", '{"id":1},{"_end":1}]', NONE6),
    ("two objects", '{"id":1},{"id":2}', NONE6),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [record(v, offset=i) for i, (_, v, _) in enumerate(CASES)]
    out = decode_rows(frame(spark, rows), ORDERS, keep=("offset",)).orderBy("offset").collect()
    return {r["offset"]: tuple(r[n] for n in ORDERS.names) for r in out}


@pytest.mark.parametrize("i", range(len(CASES)), ids=[c[0] for c in CASES])
def test_decode_case(decoded, i):
    assert decoded[i] == CASES[i][2]


def test_one_row_per_record_including_duplicates(spark):
    rows = [record(BASE, offset=0), record(BASE, offset=0), record(None, offset=1)]
    assert decode_rows(frame(spark, rows), ORDERS).count() == 3


def test_reasons_in_order(spark):
    rows = [
        record(BASE, 0),
        record(None, 1),
        record("junk", 2),
        record(with_(id=None), 3),
        record(with_(price="19.99"), 4),
        record(with_(created_at=1709287200000), 5),
        record(with_(status=None), 6),  # null JSON value is not a bad field
        record({"id": 9}, 7),  # missing fields are not bad either
        record('{"id":1},{}]', 8),
    ]
    got = {r["offset"]: r["reason"] for r in classify_order_records(frame(spark, rows), ORDERS).collect()}
    assert got == {0: None, 1: "tombstone", 2: "unparseable", 3: "missing_id", 4: "bad_field", 5: "bad_field", 6: None, 7: None, 8: "unparseable"}


def test_error_summary_shares(spark):
    rows = [record(BASE, 0), record(None, 1), record("junk", 2), record(BASE, 3, seconds=86400)]
    out = {(r["day"].isoformat(), r["reason"]): (r["bad_records"], r["share"]) for r in decode_error_summary(classify_order_records(frame(spark, rows), ORDERS)).collect()}
    assert out == {("2026-02-01", "tombstone"): (1, 1 / 3), ("2026-02-01", "unparseable"): (1, 1 / 3)}


def test_conform_fills_defaults_and_truncates(spark):
    rows = [record({"id": None, "created_at": "1969-12-31T23:59:59.5Z"}, 0), record(with_(created_at="2024-03-01T10:00:00.987Z"), 1)]
    out = conform(decode_rows(frame(spark, rows), ORDERS, keep=("offset",)), ORDERS).collect()
    got = sorted(tuple(r) for r in out)
    assert (0, 0, "", Decimal("0.00"), "", dt.datetime(1969, 12, 31, 23, 59, 59)) in got
    assert GOOD in got
    for r in out:
        assert all(v is not None for v in r)


MALFORMED = ['{"id":1} junk', '{"id":1}{"id":2}', "{'id':1}", '[{"id":1}]', "1", "", "null", '{"id":1', '{"id":1},{"id":2}']
NO_INSTANT = [2024, "10:30", "2026-02-03", "2026-02-03T04:05:06", "soon", True]


def test_only_whole_json_objects_decode(spark):
    """Values made up for the test: text around, after or instead of one object."""
    from rowtide.functions.decode import decode_rows
    from rowtide.operators.quality import classify_order_records
    from rowtide.spec import ORDERS
    from tests.records import frame, record

    rows = frame(spark, [record(v, offset=i) for i, v in enumerate([*MALFORMED, '{"id":7}'])])
    assert [r.id for r in decode_rows(rows, ORDERS, keep=("offset",)).orderBy("offset").collect()] == [None] * len(MALFORMED) + [7]
    reasons = classify_order_records(rows, ORDERS, keep=("offset",)).orderBy("offset").collect()
    assert [r.reason for r in reasons] == ["unparseable"] * len(MALFORMED) + [None]


def test_only_full_instants_decode(spark):
    from rowtide.functions.decode import decode_rows
    from rowtide.spec import ORDERS
    from tests.records import frame, record

    values = [*NO_INSTANT, "2026-02-03T04:05:06Z", "2026-02-03T04:05:06.5+02:00"]
    rows = frame(spark, [record({"id": 1, "created_at": v}, offset=i) for i, v in enumerate(values)])
    found = [r.created_at is not None for r in decode_rows(rows, ORDERS, keep=("offset",)).orderBy("offset").collect()]
    assert found == [False] * len(NO_INSTANT) + [True, True]
