"""Chunked neighbour and running-max helpers against a brute-force computation."""

import random

import pytest
from pyspark.sql import functions as F

from rowtide.operators.loads import generate_orders, number_consecutively
from rowtide.operators.sequence import with_neighbour, with_running_max_before


@pytest.fixture(scope="module")
def seq(spark):
    rnd = random.Random(3)
    rows = []
    # One hot key holding most rows, a few small keys, and gaps in positions.
    for key, n in (("hot", 300), ("a", 7), ("b", 1), ("c", 25)):
        positions = sorted(rnd.sample(range(0, 5 * n), n))
        rows += [(key, p, rnd.randint(0, 1000)) for p in positions]
    return rows, spark.createDataFrame(rows, "k string, pos long, v long")


def brute(rows, direction):
    out = {}
    by_key = {}
    for k, p, v in rows:
        by_key.setdefault(k, []).append((p, v))
    for k, items in by_key.items():
        items.sort()
        for i, (p, v) in enumerate(items):
            j = i + 1 if direction == "next" else i - 1
            out[(k, p)] = items[j] if 0 <= j < len(items) else (None, None)
    return out


@pytest.mark.parametrize("direction", ["next", "prev"])
@pytest.mark.parametrize("chunk", [1, 4, 50, 10**9])
def test_neighbour_matches_brute_force(seq, direction, chunk):
    rows, df = seq
    df = df.withColumn("c", F.floor(F.col("pos") / chunk))
    out = with_neighbour(df, ["k"], ["c"], ["pos"], ["pos", "v"], direction).collect()
    want = brute(rows, direction)
    got = {(r["k"], r["pos"]): (r[f"{direction}_pos"], r[f"{direction}_v"]) for r in out}
    assert got == want


@pytest.mark.parametrize("chunk", [1, 7, 10**9])
def test_running_max_matches_brute_force(seq, chunk):
    rows, df = seq
    df = df.withColumn("c", F.floor(F.col("pos") / chunk))
    out = with_running_max_before(df, ["k"], ["c"], ["pos"], "v", "m").collect()
    want = {}
    for k in {r[0] for r in rows}:
        best = None
        for _, p, v in sorted(r for r in rows if r[0] == k):
            want[(k, p)] = best
            best = v if best is None else max(best, v)
    assert {(r["k"], r["pos"]): r["m"] for r in out} == want


def test_consecutive_numbers_follow_order(spark):
    rnd = random.Random(5)
    keys = rnd.sample(range(10**6), 500)
    df = spark.createDataFrame([(k,) for k in keys], "r long").repartition(7)
    out = number_consecutively(df, "r", F.lit(100).cast("bigint"), "n").collect()
    got = {r["r"]: r["n"] for r in out}
    assert got == {k: 100 + i + 1 for i, k in enumerate(sorted(keys))}


def test_generated_orders_are_repeatable_and_drawn_from_the_source(spark):
    rows = [(i * 3, i % 7 or None, f"p{i % 5}", None, "NEW" if i % 2 else "sent ") for i in range(1, 201)]
    orders = spark.createDataFrame(rows, "id long, customer_id int, product_name string, price decimal(10,2), status string")
    a = generate_orders(orders, "2026-03-01T00:00:00Z", seed=4).collect()
    b = generate_orders(orders.repartition(7), "2026-03-01T00:00:00Z", seed=4).collect()
    assert sorted(map(str, a)) == sorted(map(str, b))
    assert sorted(r.id for r in a) == list(range(1, 2001))
    assert {r.status for r in a} == {"NEW", "sent "} and {r.price for r in a} == {None}
    assert 700 < sum(r.status == "NEW" for r in a) < 1300
    assert {r.customer_id for r in a} == {None, 1, 2, 3, 4, 5, 6}


def test_later_draws_move_neither_text_nor_row_numbers(spark):
    orders = spark.range(50).selectExpr("id", "1 AS customer_id", "'text' AS product_name", "1.5BD AS price", "'NEW' AS status")
    plan = generate_orders(orders, "2026-03-01T00:00:00Z")._jdf.queryExecution().optimizedPlan().toString()
    _, *joined = [line for line in plan.splitlines() if "Project [id#" in line]
    assert len(joined) == 3
    assert not any("product_name" in line or "_row" in line for line in joined)
