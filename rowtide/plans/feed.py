"""Jobs over the landed flat feed: filtering, fan-out, de-duplication, log health, quality, activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.columns import message_text
from rowtide.functions.decode import decode_rows
from rowtide.operators import logs, metrics, quality
from rowtide.operators.dedupe import LOG_POSITION, distinct_records
from rowtide.operators.shaping import conform, filter_tables
from rowtide.plans.settings import ENVELOPE_PREFIX, FLAT_PREFIX, ORDERS_TOPIC
from rowtide.session import scratch_dir
from rowtide.sinks.parquet import read_current, write_version
from rowtide.sources.feed import read_records
from rowtide.sources.tables import read_table
from rowtide.spec import ORDERS, RECORD_COLUMNS

# Capture include lists of the flat deployment: whole-name regular expressions.
CAPTURED_DATABASES = ["storefront"]
CAPTURED_TABLES = [r"storefront\.orders", r"storefront\.products"]


def filter_captured_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records of the captured databases and tables; schema changes judged by database."""
    return filter_tables(read_table(spark, tables_dir, "change_records"), CAPTURED_DATABASES, CAPTURED_TABLES, FLAT_PREFIX)


def split_feed_by_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fan the feed out into one folder per topic; returns records written per topic.

    ``partitionBy("topic")`` lets every task write its own files of each
    topic, so a dominant topic is written in parallel, not by one task.
    """
    out = scratch_dir(spark, "split_feed")
    records = read_table(spark, tables_dir, "change_records")
    records.sortWithinPartitions("topic").write.partitionBy("topic").parquet(out)
    written = spark.read.parquet(out)
    return written.groupBy("topic").agg(F.count(F.lit(1)).alias("records"))


def dedupe_landed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each log position of the feed once; replays at other offsets stay."""
    return distinct_records(read_table(spark, tables_dir, "change_records"))


def compact_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last record per (topic, key) with tombstoned keys removed, written as a new table."""
    root = scratch_dir(spark, "compacted_feed")
    write_version(logs.compact_log(read_table(spark, tables_dir, "change_records")), root, sort_key=("topic", "key"))
    return read_current(spark, root).select(*RECORD_COLUMNS)


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing offsets in each topic partition of both landed feeds."""
    both = read_table(spark, tables_dir, "change_records").unionByName(read_table(spark, tables_dir, "envelope_records"))
    return logs.offset_gaps(both)


def late_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records logged more than a minute behind an earlier record of their partition."""
    return logs.late_records(read_table(spark, tables_dir, "change_records"), 60.0)


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records re-delivered with identical key and value, per topic partition and day."""
    return logs.repeated_deliveries(read_table(spark, tables_dir, "change_records"))


def schema_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema-change statements of both capture deployments, one per log position."""
    flat = read_records(spark, tables_dir, "change_records", FLAT_PREFIX)
    env = read_records(spark, tables_dir, "envelope_records", ENVELOPE_PREFIX)
    return logs.schema_changes(flat.unionByName(env), [FLAT_PREFIX, ENVELOPE_PREFIX])


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order message fields the declared schema does not know, with first and last sighting."""
    return logs.unknown_fields(read_records(spark, tables_dir, topics=ORDERS_TOPIC), ORDERS.names)


def sample_records_for_audit(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A repeatable one-percent sample of the order feed's records."""
    records = distinct_records(read_records(spark, tables_dir, topics=ORDERS_TOPIC))
    return metrics.sample_positions(records, fraction, seed)


def top_changed_orders(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The most frequently changed orders (rank at most ``k``, ties included)."""
    return metrics.top_changed(read_records(spark, tables_dir, topics=ORDERS_TOPIC), k)


def approx_heavy_hitter_keys(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """Record keys holding at least ``share`` of the order feed."""
    records = read_records(spark, tables_dir, topics=ORDERS_TOPIC).where(F.col("key").isNotNull())
    return metrics.heavy_hitters(records.select(message_text("key").alias("key")), share)


def changes_per_customer_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and distinct orders per customer and UTC day of the flat order feed."""
    return metrics.activity_per_customer_day(distinct_order_changes(spark, tables_dir))


def distinct_order_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log time, order and customer of every order message, landed copies once; decoded before the shuffle."""
    records = read_records(spark, tables_dir, topics=ORDERS_TOPIC)
    rows = decode_rows(records, ORDERS, keep=(*LOG_POSITION, "timestamp")).where(F.col("id").isNotNull())
    return distinct_records(rows, ["timestamp", "id", "customer_id"])


def classified_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.classify_order_records(read_records(spark, tables_dir, topics=ORDERS_TOPIC), ORDERS)


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the order feed: bad records with a reason go to a quarantine table, good ones to typed rows.

    Records are decoded and classified once and written in one pass into two
    folders, ``quarantine`` (topic, partition, offset, reason, raw) and
    ``good`` (typed rows); the quarantine table is returned.
    """
    work = scratch_dir(spark, "quarantine")
    split = write_classified(classified_orders(spark, tables_dir), f"{work}/classified")
    return split["quarantine"]


def write_classified(classified: DataFrame, path: str) -> dict:
    """Write classified records once, split into ``table=quarantine`` and ``table=good`` folders."""
    spark = classified.sparkSession
    table = F.when(F.col("reason").isNotNull(), F.lit("quarantine")).otherwise(F.lit("good"))
    classified.withColumn("table", table).write.partitionBy("table").parquet(path)
    written = spark.read.parquet(path)
    return {
        "quarantine": written.where(F.col("table") == "quarantine").select(*quality.QUARANTINE_COLUMNS),
        "good": written.where(F.col("table") == "good").select(*ORDERS.names),
    }


def decode_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bad order messages by reason and their share of the day's records."""
    return quality.decode_error_summary(classified_orders(spark, tables_dir))


def conform_warehouse_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded order rows fitted to the non-null warehouse columns (defaults, whole seconds)."""
    rows = decode_rows(read_records(spark, tables_dir, topics=ORDERS_TOPIC), ORDERS)
    return conform(rows, ORDERS, on_null="default")


def current_orders_from_flat_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest decoded row per order id of the flat feed; a tombstone removes the id."""
    records = read_records(spark, tables_dir, topics=ORDERS_TOPIC)
    keyed = records.select(metrics.key_id("id", "INT").alias("_kid"), "partition", "offset", "value")
    keyed = keyed.where(F.col("_kid").isNotNull())
    last = keyed.groupBy("_kid").agg(F.max(F.struct("partition", "offset", "value")).alias("_l"))
    live = last.where(F.col("_l.value").isNotNull()).select("_kid", F.col("_l.value").alias("value"))
    rows = decode_rows(live, ORDERS, keep=("_kid",))
    return rows.select(F.col("_kid").alias("id"), *[n for n in ORDERS.names if n != "id"])


# Expected-result SQL (DuckDB, tables registered as views by name) for the jobs
# above.  Each states the result independently of the Spark code: JSON is
# read with DuckDB's own functions, with JSON types checked the way the
# decoders define them.

# Flat order messages decoded: 32-bit JSON integers, text kept, JSON numbers
# rounded half-up to decimal(10,2), ISO-8601 text with zone to an instant.
FLAT_ORDERS_CTE = """
flat_raw AS (
  SELECT key, value, topic, "partition", "offset", timestamp, timestampType, TRY(decode(value)) AS txt
  FROM change_records WHERE topic = 'opsdb.storefront.orders'
),
flat_json AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt::JSON END AS j
  FROM flat_raw
),
flat_orders AS (
  SELECT key, value, topic, "partition", "offset", timestamp, timestampType, txt, j,
    CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.id' AS INTEGER) END AS id,
    CASE WHEN json_type(j, '$.customer_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.customer_id' AS INTEGER) END AS customer_id,
    CASE WHEN json_type(j, '$.product_name') <> 'NULL' THEN j->>'$.product_name' END AS product_name,
    CASE WHEN json_type(j, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(j->>'$.price' AS DECIMAL(10,2)) END AS price,
    CASE WHEN json_type(j, '$.status') <> 'NULL' THEN j->>'$.status' END AS status,
    CASE WHEN json_type(j, '$.created_at') = 'VARCHAR' THEN TRY_CAST(j->>'$.created_at' AS TIMESTAMPTZ) END AS created_at
  FROM flat_json
)
"""

DISTINCT_RECORDS_SQL = "SELECT DISTINCT * FROM change_records"

FILTER_CAPTURED_TABLES_SQL = r"""
SELECT key, value, topic, "partition", "offset", timestamp, timestampType FROM change_records
WHERE (split_part(topic, '.', 1) = 'opsdb' AND len(string_split(topic, '.')) >= 3
       AND regexp_full_match(split_part(topic, '.', 2), 'storefront')
       AND regexp_full_match(substr(topic, length('opsdb.') + 1), 'storefront\.orders|storefront\.products'))
   OR (topic = 'opsdb' AND json_valid(TRY(decode(value)))
       AND regexp_full_match(TRY(decode(value))::JSON->>'$.databaseName', 'storefront'))
"""

DECODE_ORDER_RECORDS_SQL = f"""
WITH {FLAT_ORDERS_CTE}
SELECT "partition", "offset", id, customer_id, product_name, price, status, created_at FROM flat_orders
"""

REPLAY_FROM_OFFSET_SQL = f"""
WITH {FLAT_ORDERS_CTE}
SELECT "partition", "offset", id, customer_id, product_name, price, status, created_at FROM flat_orders
WHERE "offset" >= 100
"""

CONFORM_WAREHOUSE_ROWS_SQL = f"""
WITH {FLAT_ORDERS_CTE}
SELECT coalesce(id, 0) AS id, coalesce(customer_id, 0) AS customer_id, coalesce(product_name, '') AS product_name,
       coalesce(price, 0.00)::DECIMAL(10,2) AS price, coalesce(status, '') AS status,
       coalesce(to_timestamp(floor(epoch_us(created_at) / 1000000)), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS created_at
FROM flat_orders
"""

QUARANTINE_CTE = f"""
{FLAT_ORDERS_CTE},
classified AS (
  SELECT *, CASE
    WHEN value IS NULL THEN 'tombstone'
    WHEN j IS NULL THEN 'unparseable'
    WHEN id IS NULL THEN 'missing_id'
    WHEN (json_type(j, '$.customer_id') NOT IN ('NULL') AND customer_id IS NULL)
      OR (json_type(j, '$.product_name') NOT IN ('NULL') AND product_name IS NULL)
      OR (json_type(j, '$.price') NOT IN ('NULL') AND price IS NULL)
      OR (json_type(j, '$.status') NOT IN ('NULL') AND status IS NULL)
      OR (json_type(j, '$.created_at') NOT IN ('NULL') AND created_at IS NULL) THEN 'bad_field'
  END AS reason
  FROM flat_orders
)
"""

QUARANTINE_BAD_RECORDS_SQL = f"""
WITH {QUARANTINE_CTE}
SELECT topic, "partition", "offset", reason, txt AS raw FROM classified WHERE reason IS NOT NULL
"""

DECODE_ERROR_SUMMARY_SQL = f"""
WITH {QUARANTINE_CTE},
daily AS (SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day, reason FROM classified)
SELECT day, reason, count(*) AS bad_records,
       count(*) / (SELECT count(*) FROM daily d2 WHERE d2.day = daily.day) AS share
FROM daily WHERE reason IS NOT NULL GROUP BY day, reason
"""

CHANGES_PER_CUSTOMER_DAY_SQL = f"""
WITH {FLAT_ORDERS_CTE},
positions AS (SELECT DISTINCT "partition", "offset", timestamp, id, customer_id FROM flat_orders)
SELECT customer_id, CAST(timezone('UTC', timestamp) AS DATE) AS day, count(*) AS records, count(DISTINCT id) AS orders
FROM positions WHERE id IS NOT NULL GROUP BY ALL
"""

CURRENT_ORDERS_FROM_FLAT_FEED_SQL = f"""
WITH {FLAT_ORDERS_CTE},
keyed AS (
  SELECT *, CASE WHEN json_valid(TRY(decode(key))) AND json_type(TRY(decode(key))::JSON, '$.id') IN ('BIGINT', 'UBIGINT')
                 THEN TRY_CAST(TRY(decode(key))::JSON->>'$.id' AS INTEGER) END AS kid
  FROM flat_orders WHERE key IS NOT NULL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY kid ORDER BY "partition" DESC, "offset" DESC) AS rn FROM keyed WHERE kid IS NOT NULL)
SELECT kid AS id, customer_id, product_name, price, status, created_at FROM ranked WHERE rn = 1 AND value IS NOT NULL
"""

TOP_CHANGED_ORDERS_SQL = """
WITH positions AS (SELECT DISTINCT "partition", "offset", key FROM change_records WHERE topic = 'opsdb.storefront.orders' AND key IS NOT NULL),
ids AS (
  SELECT CASE WHEN json_valid(TRY(decode(key))) AND json_type(TRY(decode(key))::JSON, '$.id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(TRY(decode(key))::JSON->>'$.id' AS BIGINT) END AS id
  FROM positions
),
counts AS (SELECT id, count(*) AS changes FROM ids WHERE id IS NOT NULL GROUP BY id),
ranked AS (SELECT id, changes, CAST(rank() OVER (ORDER BY changes DESC) AS INTEGER) AS rank FROM counts)
SELECT * FROM ranked WHERE rank <= 100
"""

OFFSET_GAP_REPORT_SQL = """
WITH positions AS (
  SELECT DISTINCT topic, "partition", "offset" FROM (
    SELECT topic, "partition", "offset" FROM change_records
    UNION ALL SELECT topic, "partition", "offset" FROM envelope_records)
),
stepped AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM positions)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM stepped WHERE "offset" - prev > 1
"""

LATE_RECORD_REPORT_SQL = """
WITH positions AS (SELECT DISTINCT topic, "partition", "offset", timestamp FROM change_records),
scanned AS (
  SELECT *, max(timestamp) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM positions
)
SELECT topic, "partition", "offset", timestamp, (epoch_us(prior_max) - epoch_us(timestamp)) / 1000000.0 AS lateness_seconds
FROM scanned WHERE epoch_us(prior_max) - epoch_us(timestamp) > 60000000
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
WITH recs AS (SELECT DISTINCT * FROM change_records WHERE value IS NOT NULL),
numbered AS (
  SELECT topic, "partition", CAST(timezone('UTC', timestamp) AS DATE) AS day,
         row_number() OVER (PARTITION BY topic, "partition", key, value ORDER BY "offset") AS copy
  FROM recs
)
SELECT topic, "partition", day, count(*) FILTER (WHERE copy > 1) AS repeated, count(*) AS records
FROM numbered GROUP BY ALL HAVING count(*) FILTER (WHERE copy > 1) > 0
"""

SCHEMA_CHANGE_LOG_SQL = """
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", timestamp, value FROM (
    SELECT topic, "partition", "offset", timestamp, value FROM change_records WHERE topic = 'opsdb'
    UNION ALL SELECT topic, "partition", "offset", timestamp, value FROM envelope_records WHERE topic = 'opsraw')
),
parsed AS (SELECT *, CASE WHEN json_valid(TRY(decode(value))) AND json_type(TRY(decode(value))) = 'OBJECT'
                          THEN TRY(decode(value))::JSON END AS j FROM recs)
SELECT topic, "partition", "offset", timestamp, j->>'$.databaseName' AS database, j->>'$.ddl' AS statement FROM parsed
"""

SCHEMA_DRIFT_REPORT_SQL = """
WITH recs AS (SELECT DISTINCT "partition", "offset", timestamp, value FROM change_records WHERE topic = 'opsdb.storefront.orders'),
objects AS (SELECT timestamp, TRY(decode(value)) AS txt FROM recs),
fields AS (SELECT timestamp, unnest(list_distinct(json_keys(txt))) AS field FROM objects
           WHERE json_valid(txt) AND json_type(txt) = 'OBJECT')
SELECT field, min(timestamp) AS first_seen, max(timestamp) AS last_seen, count(*) AS records FROM fields
WHERE field NOT IN ('id', 'customer_id', 'product_name', 'price', 'status', 'created_at') GROUP BY field
"""

COMPACT_CHANGE_LOG_SQL = """
WITH recs AS (SELECT DISTINCT * FROM change_records WHERE key IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY "partition" DESC, "offset" DESC) AS rn FROM recs)
SELECT key, value, topic, "partition", "offset", timestamp, timestampType FROM ranked WHERE rn = 1 AND value IS NOT NULL
"""

SPLIT_FEED_BY_TABLE_SQL = "SELECT topic, count(*) AS records FROM change_records GROUP BY topic"

GOOD_ORDER_ROWS_SQL = f"""
WITH {QUARANTINE_CTE}
SELECT id, customer_id, product_name, price, status, created_at FROM classified WHERE reason IS NULL
"""

EVOLVING_ORDERS_SQL = f"""
WITH {FLAT_ORDERS_CTE}
SELECT id, customer_id, product_name, price, status, created_at,
       CASE WHEN json_type(j, '$.coupon_code') <> 'NULL' THEN j->>'$.coupon_code' END AS coupon_code
FROM flat_orders
"""

CHANGE_VOLUME_BY_WINDOW_SQL = """
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", timestamp FROM change_records)
SELECT to_timestamp(floor(epoch(timestamp) / 300) * 300) AS window_start, topic, count(*) AS records
FROM recs GROUP BY ALL
"""
