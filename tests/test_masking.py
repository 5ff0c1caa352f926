"""Pseudonyms for customer numbers. Messages and secrets are made up for the tests."""

import json
from collections import Counter

from pyspark.sql import functions as F

from rowtide.operators.masking import mask_messages, pseudonym
from rowtide.plans.privacy import mask_customer_ids
from rowtide.session import scratch_dir
from tests.records import frame, record


def names(spark, numbers, secret):
    rows = spark.createDataFrame([(n,) for n in numbers], "n int")
    return {r.n: r.p for r in rows.select("n", pseudonym(F.col("n"), secret).alias("p")).collect()}


def test_pseudonyms_are_one_to_one_and_hide_order(spark):
    numbers = [*range(-3000, 3000), 2**31 - 1, -(2**31), None]
    found = names(spark, numbers, "a")
    assert found[0] == 0 and found[None] is None
    assert len(set(found.values())) == len(numbers)
    rises = sum(found[n] < found[n + 1] for n in range(1, 2999))
    assert 1350 < rises < 1650 and sum(found[n] == n for n in range(1, 3000)) < 3
    assert names(spark, [5, 7], "a") == {5: found[5], 7: found[7]} != names(spark, [5, 7], "b")


def test_a_pseudonym_is_computed_once_for_each_row(spark, data_root):
    plan = lambda rows: rows._jdf.queryExecution().optimizedPlan().toString()
    one = plan(spark.range(1).select(pseudonym(F.col("id").cast("int"), "a").alias("p"))).count("sha2(")
    masked = mask_messages(spark.read.parquet(f"{data_root}/odd/change_records.parquet"), "customer_id", "a")
    # The second is for the number whose pseudonym would be 0.
    assert one == plan(masked).count("sha2(") == 2


def test_pseudonyms_keep_their_values(spark):
    assert names(spark, [1, 7, -5, 2**31 - 1], "a") == {1: 1777205856, 7: -1549642679, -5: -194873913, 2**31 - 1: -1035376452}


def test_only_the_number_in_a_message_changes(spark):
    good = [
        '{"id":1,"customer_id":7,"price":1.2345678E7,"name":"a\\"customer_id\\":7 ü","x":null,"y":[1,{"customer_id":2.50}],"t":true}',
        '{"customer_id":null,"id":2}', '{"id":3,"Customer_ID":7}', "{}", None, '{"customer_id":0}',
    ]
    bad = ["junk", "", "[7]", '{"customer_id":"7"}', '{"customer_id":7.5}', '{"customer_id":4294967296}', '{"customer_id":7} 7', '{"customer_id":[7]}']
    records = frame(spark, [record(v, offset=n) for n, v in enumerate(good + bad)])
    found = {r.offset: r for r in mask_messages(records, "customer_id", "a").collect()}
    assert set(found) == set(range(len(good)))
    want = json.loads(good[0]) | {"customer_id": names(spark, [7], "a")[7]}
    assert json.loads(found[0].value) == want
    assert [found[n].value and bytes(found[n].value).decode() for n in range(1, 6)] == good[1:]


def test_masked_copies_join(spark, data_root):
    folder, target = f"{data_root}/odd", scratch_dir(spark, "masking-test")
    feed = mask_customer_ids(spark, folder, "a", target)
    records = spark.read.parquet(f"{folder}/change_records.parquet").where("topic = 'opsdb.storefront.orders'")
    number = F.get_json_object(F.col("value").cast("string"), "$.customer_id").try_cast("int").alias("n")
    plain, masked = (Counter(r.n for r in t.select(number).collect()) for t in (records, feed))
    stored = [spark.read.parquet(f"{d}/warehouse_orders.parquet") for d in (folder, target)]
    assert stored[0].drop("customer_id").exceptAll(stored[1].drop("customer_id")).isEmpty()
    pairs = names(spark, [n for n in plain if n is not None], "a")
    assert {n: c for n, c in masked.items() if n is not None} == {pairs[n]: plain[n] for n in pairs}
    customers = [{r.customer_id for r in t.select("customer_id").distinct().collect()} for t in stored]
    assert len(customers[0] & set(plain)) == len(customers[1] & set(masked)) > 1
