"""Copies of production data for test systems."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators.masking import mask_messages, pseudonym
from rowtide.plans.settings import ORDERS_TOPIC
from rowtide.session import scratch_dir
from rowtide.sources.feed import read_records
from rowtide.sources.tables import read_table


def mask_customer_ids(spark: SparkSession, tables_dir: str, secret: str | None = None, target: str | None = None) -> DataFrame:
    """Copy the order feed and the warehouse below ``target`` with customer numbers replaced; the copied feed.

    Both copies have the same pseudonyms, so they still join.  Without a
    ``secret`` a new one is drawn and forgotten; pass one to let later copies
    join with this one.
    """
    secret = secret or secrets.token_hex(32)
    target = target or scratch_dir(spark, "masked")
    mask_messages(read_records(spark, tables_dir, topics=ORDERS_TOPIC), "customer_id", secret).write.parquet(f"{target}/change_records.parquet")
    warehouse = read_table(spark, tables_dir, "warehouse_orders")
    warehouse.withColumn("customer_id", pseudonym(warehouse["customer_id"], secret)).write.parquet(f"{target}/warehouse_orders.parquet")
    return spark.read.parquet(f"{target}/change_records.parquet")
