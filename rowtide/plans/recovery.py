"""Jobs that mend what replication left out: quarantined messages and wrong or missing warehouse rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.columns import stamp_ingestion
from rowtide.operators.dedupe import LOG_POSITION
from rowtide.operators.quality import QUARANTINE_COLUMNS, classify_order_records
from rowtide.operators.reconcile import fill_defaults, rows_to_repair
from rowtide.operators.recovery import retry_bad_records
from rowtide.plans.feed import QUARANTINE_CTE
from rowtide.plans.settings import ORDERS_TOPIC
from rowtide.session import checkpoint_root, scratch_dir
from rowtide.sources.feed import read_records
from rowtide.sources.tables import read_table
from rowtide.spec import ORDERS

REPAIR_TIME = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def recover_quarantined_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode bad order messages again, leniently: append what is now whole to the warehouse, keep the rest in quarantine.

    Returns the recovered rows with their log position.
    """
    work = scratch_dir(spark, "recovered_orders")
    records = read_records(spark, tables_dir, topics=ORDERS_TOPIC)
    classified = classify_order_records(records, ORDERS, keep=(*LOG_POSITION, "key"))
    bad = classified.where(F.col("reason").isNotNull()).select("key", *QUARANTINE_COLUMNS).distinct()
    checkpoint_root(spark)
    retried = retry_bad_records(bad, ORDERS, keep=(*LOG_POSITION, "reason")).checkpoint()
    recovered = retried.where("recovered")
    stamp_ingestion(recovered.select(*ORDERS.names)).write.mode("append").parquet(f"{work}/warehouse")
    retried.where("NOT recovered").select(*QUARANTINE_COLUMNS).write.parquet(f"{work}/quarantine")
    return recovered.select("partition", "offset", *ORDERS.names)


def repair_warehouse(spark: SparkSession, tables_dir: str, at: dt.datetime = REPAIR_TIME) -> DataFrame:
    """Append the current source row of every order that the warehouse lacks or whose newest version is wrong.

    Only the repair rows are written, beside the stored history; returns both.
    """
    compared = [name for name in ORDERS.names if name != "id"]
    source = fill_defaults(read_table(spark, tables_dir, "orders_t0").where("id <> 0"), ORDERS, compared)
    history = read_table(spark, tables_dir, "warehouse_orders")
    path = f"{scratch_dir(spark, 'warehouse_repairs')}/orders"
    repairs = stamp_ingestion(rows_to_repair(source, history, compared), at)
    repairs.select(*history.columns).write.mode("append").parquet(path)
    return history.unionByName(spark.read.parquet(path))


# Expected-result SQL (DuckDB, tables registered as views by name).

RECOVER_QUARANTINED_ORDERS_SQL = rf"""
WITH {QUARANTINE_CTE},
bad AS (SELECT DISTINCT "partition", "offset", key, txt FROM classified WHERE reason IS NOT NULL AND j IS NOT NULL),
messages AS (SELECT "partition", "offset", TRY(decode(key)) AS k, txt::JSON AS j FROM bad),
retried AS (
  SELECT "partition", "offset", j,
    coalesce(CASE WHEN regexp_full_match(j->>'$.id', '-?(0|[1-9][0-9]*)') THEN TRY_CAST(j->>'$.id' AS INTEGER) END,
             CASE WHEN json_valid(k) AND json_type(k::JSON, '$.id') IN ('BIGINT', 'UBIGINT')
                  THEN TRY_CAST(k::JSON->>'$.id' AS INTEGER) END) AS id,
    CASE WHEN regexp_full_match(j->>'$.customer_id', '-?(0|[1-9][0-9]*)') THEN TRY_CAST(j->>'$.customer_id' AS INTEGER) END AS customer_id,
    CASE WHEN json_type(j, '$.product_name') <> 'NULL' THEN j->>'$.product_name' END AS product_name,
    CASE WHEN regexp_full_match(j->>'$.price', '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(j->>'$.price' AS DECIMAL(10,2)) END AS price,
    CASE WHEN json_type(j, '$.status') <> 'NULL' THEN j->>'$.status' END AS status,
    CASE WHEN json_type(j, '$.created_at') = 'VARCHAR' THEN TRY_CAST(j->>'$.created_at' AS TIMESTAMPTZ)
         WHEN json_type(j, '$.created_at') IN ('BIGINT', 'UBIGINT')
         THEN timezone('UTC', make_timestamp(TRY_CAST(j->>'$.created_at' AS BIGINT) * 1000)) END AS created_at
  FROM messages
)
SELECT "partition", "offset", id, customer_id, product_name, price, status, created_at FROM retried
WHERE id IS NOT NULL AND json_exists(j, '$.id')
  AND (json_type(j, '$.customer_id') = 'NULL' OR customer_id IS NOT NULL)
  AND (json_type(j, '$.product_name') = 'NULL' OR product_name IS NOT NULL)
  AND (json_type(j, '$.price') = 'NULL' OR price IS NOT NULL)
  AND (json_type(j, '$.status') = 'NULL' OR status IS NOT NULL)
  AND (json_type(j, '$.created_at') = 'NULL' OR created_at IS NOT NULL)
"""

REPAIR_WAREHOUSE_SQL = """
WITH src AS (
  SELECT id, coalesce(customer_id, 0) AS customer_id, coalesce(product_name, '') AS product_name,
         coalesce(price, 0.00) AS price, coalesce(status, '') AS status,
         coalesce(created_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS created_at
  FROM orders_t0 WHERE id <> 0
),
ranked AS (SELECT *, rank() OVER (PARTITION BY id ORDER BY inserted_at DESC, created_at DESC) AS rk FROM warehouse_orders)
SELECT * FROM warehouse_orders
UNION ALL
SELECT *, TIMESTAMPTZ '2026-02-01 00:00:00+00' AS inserted_at FROM src
WHERE NOT EXISTS (
  SELECT 1 FROM ranked n
  WHERE n.rk = 1 AND n.id = src.id AND n.customer_id = src.customer_id AND n.product_name = src.product_name
    AND n.price = src.price AND n.status = src.status AND n.created_at = src.created_at)
"""
