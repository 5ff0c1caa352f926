"""Approximate and sampled jobs checked against exact computations and their error bounds."""

import math
from collections import Counter

import pytest

from rowtide.plans import envelopes, feed
from tests.compare import duck

TABLE_SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_distinct_orders_within_two_percent(spark, data_root, table_set):
    folder = f"{data_root}/{table_set}"
    exact = {
        r[0]: r[1]
        for r in duck(folder).sql(envelopes.APPROX_DISTINCT_CHANGED_ORDERS_SQL).fetchall()
    }
    got = {r["day"]: r["approx_orders"] for r in envelopes.approx_distinct_changed_orders(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.02 * n


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_sample_size_membership_and_repeatability(spark, data_root, table_set):
    folder = f"{data_root}/{table_set}"
    n = duck(folder).sql(
        "SELECT count(*) FROM (SELECT DISTINCT \"partition\", \"offset\" FROM change_records WHERE topic = 'opsdb.storefront.orders')"
    ).fetchall()[0][0]
    a = feed.sample_records_for_audit(spark, folder, seed=11)
    rows = [(r["partition"], r["offset"]) for r in a.collect()]
    assert len(rows) == len(set(rows))
    assert abs(len(rows) - 0.01 * n) <= 5 * math.sqrt(0.0099 * n)
    b = feed.sample_records_for_audit(spark, folder, seed=11)
    assert sorted(rows) == sorted((r["partition"], r["offset"]) for r in b.collect())


def test_heavy_hitters_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    keys = [r[0] for r in duck(folder).sql(
        "SELECT decode(key) FROM change_records WHERE topic = 'opsdb.storefront.orders' AND key IS NOT NULL").fetchall()]
    n = len(keys)
    truth = Counter(keys)
    got = {r["key"]: r["approx_count"] for r in feed.approx_heavy_hitter_keys(spark, folder).collect()}
    for k, c in truth.items():
        if c >= 0.001 * n:
            assert k in got
        if c < 0.9 * 0.001 * n:
            assert k not in got
    for k, c in got.items():
        assert abs(c - truth[k]) <= 0.0001 * n
