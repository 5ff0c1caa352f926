"""Bulk loads into a source table: keyed inserts with consecutive new keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.session import checkpoint_root

# monotonically_increasing_id() keeps the partition index above this bit.
_PARTITION_SHIFT = 1 << 33


def number_consecutively(rows: DataFrame, order_by: str, start, name: str) -> DataFrame:
    """Give rows consecutive numbers ``start + 1, start + 2, ...`` in ``order_by`` order.

    A global ``row_number()`` would move every row into one task.  Instead
    the rows are range-partitioned and sorted, materialised with
    ``checkpoint()`` (so partitioning and order are fixed), counted per
    partition, and each row's number is its partition's running offset plus
    its position inside the partition.  The per-partition counts are one row
    per partition: a size bound that makes the broadcast safe.
    ``order_by`` must be unique.
    """
    checkpoint_root(rows.sparkSession)
    ordered = rows.repartitionByRange(order_by).sortWithinPartitions(order_by).checkpoint(eager=True)
    local = F.monotonically_increasing_id() - F.spark_partition_id().cast("bigint") * F.lit(_PARTITION_SHIFT)
    numbered = ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_local", local)
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    value = start + F.col("_start") + F.col("_local") + F.lit(1)
    return numbered.join(F.broadcast(starts), "_pid").withColumn(name, value.cast("bigint")).drop("_pid", "_local", "_start")


def insert_rows(table: DataFrame, requests: DataFrame, order_by: str, key: str = "id", defaults: dict | None = None) -> DataFrame:
    """``table`` plus one row per request, keyed ``max(key) + k`` for the k-th request in ``order_by`` order.

    Columns the requests lack are filled from ``defaults`` (for example the
    load time for a creation timestamp) or NULL.  ``max(key)`` is a scalar
    subquery, so it never travels through the driver.
    """
    top = F.coalesce(table.select(F.max(key)).scalar(), F.lit(0)).cast("bigint")
    numbered = number_consecutively(requests, order_by, top, "_new_key")
    defaults = dict(defaults or {})
    types = dict(table.dtypes)
    cols = []
    for c in table.columns:
        if c == key:
            cols.append(F.col("_new_key").cast(types[c]).alias(c))
        elif c in requests.columns:
            cols.append(F.col(c).cast(types[c]).alias(c))
        else:
            cols.append(F.lit(defaults.get(c)).cast(types[c]).alias(c))
    return table.unionByName(numbered.select(*cols))


def generate_orders(orders: DataFrame, at: str, factor: int = 10, seed: int = 0) -> DataFrame:
    """A table ``factor`` times as large as ``orders``, with each column's values drawn from its rows.

    Ids run from 1 without gaps and ``created_at`` is ``at`` in every row.
    The columns are drawn independently, so values keep their frequencies but
    not their combinations.  A draw hashes the new id, the column and the
    seed, and the source rows are numbered in the order of their ids, so the
    same seed and rows give the same table however they are stored.
    """
    columns = ("customer_id", "product_name", "price", "status")
    source = number_consecutively(orders.select("id", *columns), "id", F.lit(-1).cast("bigint"), "_row")
    total = orders.count()
    drawn = orders.sparkSession.range(1, factor * total + 1)
    # Every join moves the columns drawn before it, so numbers come first and text last.
    for column in ("customer_id", "price", "status", "product_name"):
        pick = F.pmod(F.xxhash64("id", F.lit(seed), F.lit(columns.index(column))), F.lit(max(total, 1)))
        drawn = drawn.join(source.select("_row", column), pick == F.col("_row")).drop("_row")
    return drawn.select("id", *columns, F.lit(at).cast("timestamp").alias("created_at"))
