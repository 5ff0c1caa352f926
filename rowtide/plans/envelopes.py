"""Jobs over the full change-envelope feed: decoding, state replay, history, lag and activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.decode import decode_envelopes as decode_envelope_records
from rowtide.functions.decode import decode_rows
from rowtide.operators import history, metrics
from rowtide.operators.reconcile import compare_states
from rowtide.plans.settings import ENVELOPE_ORDERS_TOPIC, FLAT_PREFIX
from rowtide.plans.feed import FLAT_ORDERS_CTE, current_orders_from_flat_feed
from rowtide.session import scratch_dir
from rowtide.sinks.parquet import read_current, write_version
from rowtide.sources.feed import read_records
from rowtide.sources.tables import read_table
from rowtide.spec import INVOICES, ORDERS_IMAGE, RECORD_COLUMNS

STATE_COLUMNS = ORDERS_IMAGE.names
COMPARED = [n for n in ORDERS_IMAGE.names if n != "id"]


def epoch_ms(text: str) -> int:
    """ISO-8601 instant to epoch milliseconds."""
    return int(dt.datetime.fromisoformat(text.replace("Z", "+00:00")).timestamp() * 1000)


def envelope_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_records(spark, tables_dir, "envelope_records", ENVELOPE_ORDERS_TOPIC)


def order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replayable order events of the envelope feed."""
    return history.change_events(envelope_records(spark, tables_dir), ORDERS_IMAGE, ENVELOPE_ORDERS_TOPIC)


def positioned_order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.positioned_events(envelope_records(spark, tables_dir), ORDERS_IMAGE, ENVELOPE_ORDERS_TOPIC)


def deduped_order_events(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    """Order events with re-sent copies removed (the first copy of each source event kept)."""
    return history.dedupe_source_events(positioned_order_events(spark, tables_dir), columns=columns)


def decode_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed before/after images, op, event time and source position of every order envelope."""
    records = envelope_records(spark, tables_dir).where(F.col("value").isNotNull())
    return decode_envelope_records(records, ORDERS_IMAGE)


def dedupe_envelopes_by_source_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope records with events re-sent after capture restarts removed; record columns unchanged."""
    return deduped_order_events(spark, tables_dir).select(*RECORD_COLUMNS)


def current_orders_from_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current order table replayed from the envelope feed, written as a table."""
    root = scratch_dir(spark, "current_orders")
    write_version(history.current_state(order_events(spark, tables_dir), ORDERS_IMAGE), root, sort_key=("id",))
    return read_current(spark, root)


def current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.current_state(order_events(spark, tables_dir), ORDERS_IMAGE)


def merge_changes_into_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The start-of-window order table brought up to date with the feed's c/u/d events."""
    root = scratch_dir(spark, "merged_orders")
    merged = history.merge_into(read_table(spark, tables_dir, "orders_t0"), order_events(spark, tables_dir), ORDERS_IMAGE)
    write_version(merged, root, sort_key=("id",))
    return read_current(spark, root)


def scd2_order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versioned order history with validity intervals, written as a table."""
    root = scratch_dir(spark, "order_history")
    write_version(history.version_history(order_events(spark, tables_dir), ORDERS_IMAGE), root, sort_key=("id", "valid_from"))
    return read_current(spark, root)


def find_lost_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose change history has a hole: events that start from a state no earlier event left."""
    return history.lost_changes(order_events(spark, tables_dir))


def point_in_time_orders(spark: SparkSession, tables_dir: str, instant: str = "2026-02-15T00:00:00Z") -> DataFrame:
    """The order table as it stood at ``instant`` (by source commit time)."""
    return history.state_at(order_events(spark, tables_dir), ORDERS_IMAGE, epoch_ms(instant))


ENRICHED_COLUMNS = ("customer_id", "product_name", "price", "status")


def enrich_invoices_with_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invoice with its order as it stood when the invoice was issued, whatever happened to the order since.

    Of an invoice that was changed, the last record counts.  Invoices without
    such an order stay, with ``order_found`` false.
    """
    spec = INVOICES.with_types(amount="decimal(10,2)")
    records = decode_rows(read_records(spark, tables_dir, topics=spec.topic(FLAT_PREFIX)), spec, keep=("partition", "offset"))
    newest = F.max(F.struct("partition", "offset", "order_id", "amount", "issued_at")).alias("last")
    invoices = records.where(F.col("invoice_id").isNotNull()).groupBy("invoice_id").agg(newest).select("invoice_id", "last.order_id", "last.amount", "last.issued_at")
    orders = history.rows_as_of(invoices, order_events(spark, tables_dir), "order_id", "issued_at")
    joined = invoices.join(orders, ["order_id", "issued_at"], "left")
    return joined.select(
        "invoice_id", "order_id", "amount", "issued_at", F.col("row").isNotNull().alias("order_found"), *(F.col("row")[c].alias(c) for c in ENRICHED_COLUMNS)
    )


def net_changes_between(spark: SparkSession, tables_dir: str, start: str = "2026-02-10T00:00:00Z", end: str = "2026-02-20T00:00:00Z") -> DataFrame:
    """Net change per order between two instants, for incremental downstream loads."""
    return history.net_changes(order_events(spark, tables_dir), ORDERS_IMAGE, epoch_ms(start), epoch_ms(end))


# What capture lag is computed from, besides an event's identity.
LAG_COLUMNS = ("timestamp", "source_ts_ms")


def replication_lag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly capture lag (commit to log) of change events."""
    events = deduped_order_events(spark, tables_dir, LAG_COLUMNS).where(F.col("op").isin(*history.CHANGE_OPS))
    return metrics.lag_stats(events)


def approx_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly approximate median, 95th and 99th percentile capture lag."""
    events = deduped_order_events(spark, tables_dir, LAG_COLUMNS).where(F.col("op").isin(*history.CHANGE_OPS))
    return metrics.lag_percentiles(events)


def approx_distinct_changed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct orders changed per UTC day."""
    events = order_events(spark, tables_dir).where(F.col("op").isin(*history.CHANGE_OPS))
    return metrics.distinct_keys_per_day(events)


def _updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deduped_order_events(spark, tables_dir, ("source_ts_ms", "before", "after")).where(F.col("op") == "u")


def status_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How orders move between (normalised) statuses."""
    return metrics.status_transitions(_updates(spark, tables_dir))


def price_change_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every update event that changed an order's price."""
    return metrics.price_changes(_updates(spark, tables_dir))


def time_to_ship(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from creation to first shipment of orders created in the window."""
    return history.first_shipment(order_events(spark, tables_dir))


def current_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders per normalised status."""
    return metrics.status_counts(current_state(spark, tables_dir))


def reconcile_feed_with_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does the feed, replayed to its end, reproduce the current source table?"""
    t1 = read_table(spark, tables_dir, "orders_t1")
    found = compare_states(t1, current_state(spark, tables_dir), COMPARED, labels=("missing_in_feed", "extra_in_feed", "mismatch"))
    return found.select(F.col("id").cast("bigint").alias("id"), "finding")


def compare_feeds_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the flat feed's and the envelope feed's current order states disagree."""
    compared = [c for c in COMPARED if c != "coupon_code"]
    found = compare_states(
        current_orders_from_flat_feed(spark, tables_dir),
        current_state(spark, tables_dir),
        compared,
        labels=("only_flat", "only_envelope", "differs"),
    )
    return found.select(F.col("id").cast("int").alias("id"), "finding")


def deleted_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids whose last event in the envelope feed is a delete."""
    last = history.last_events(order_events(spark, tables_dir), payload=("op",))
    return last.where(F.col("op") == "d").select("id")


def purge_deleted_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse history without any version of orders the feed shows deleted, rewritten."""
    root = scratch_dir(spark, "purged_warehouse")
    warehouse = read_table(spark, tables_dir, "warehouse_orders")
    kept = warehouse.join(deleted_ids(spark, tables_dir), "id", "left_anti")
    write_version(kept, root, sort_key=("id", "created_at"))
    return read_current(spark, root)


# Expected-result SQL (DuckDB, tables registered as views by name), stating each
# result with DuckDB's own JSON functions and window functions.


def _image_sql(side: str) -> str:
    p = f"$.{side}"
    return f"""CASE WHEN json_type(j, '{p}') = 'OBJECT' THEN struct_pack(
      id := TRY_CAST(j->>'{p}.id' AS INTEGER),
      customer_id := TRY_CAST(j->>'{p}.customer_id' AS INTEGER),
      product_name := j->>'{p}.product_name',
      price := TRY_CAST(TRY_CAST(j->>'{p}.price' AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)),
      status := j->>'{p}.status',
      created_at := timezone('UTC', make_timestamp(TRY_CAST(j->>'{p}.created_at' AS BIGINT))),
      coupon_code := j->>'{p}.coupon_code') END"""


# Envelope records of the order topic parsed into events with typed images.
ENVELOPE_EVENTS_CTE = f"""
env_raw AS (
  SELECT key, value, topic, "partition", "offset", timestamp, timestampType, TRY(decode(value)) AS txt
  FROM envelope_records WHERE topic = 'opsraw.storefront.orders' AND value IS NOT NULL
),
env_json AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt::JSON END AS j FROM env_raw
),
env_parsed AS (
  SELECT key, value, topic, "partition", "offset", timestamp, timestampType, j,
    {_image_sql("before")} AS before,
    {_image_sql("after")} AS after,
    j->>'$.op' AS op,
    TRY_CAST(j->>'$.ts_ms' AS BIGINT) AS ts_ms,
    TRY_CAST(j->>'$.source.ts_ms' AS BIGINT) AS source_ts_ms,
    j->>'$.source.file' AS source_file,
    TRY_CAST(j->>'$.source.pos' AS BIGINT) AS source_pos,
    TRY_CAST(j->>'$.source.row' AS INTEGER) AS source_row
  FROM env_json
),
env_events AS (
  SELECT *, CASE WHEN op = 'd' THEN before.id ELSE after.id END AS id FROM env_parsed
),
replayable AS (
  SELECT * FROM env_events
  WHERE op IN ('r', 'c', 'u', 'd') AND source_file IS NOT NULL AND source_pos IS NOT NULL AND id IS NOT NULL
),
deduped AS (
  SELECT * EXCLUDE (first_copy) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, source_pos, source_row, op, id
                                 ORDER BY "partition", "offset") AS first_copy
    FROM env_events WHERE source_file IS NOT NULL AND source_pos IS NOT NULL)
  WHERE first_copy = 1
),
last_event AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY source_file DESC, source_pos DESC, source_row DESC NULLS LAST,
                                 "partition" DESC, "offset" DESC) AS rn
    FROM replayable)
  WHERE rn = 1
),
current_state AS (
  SELECT after.id AS id, after.customer_id AS customer_id, after.product_name AS product_name, after.price AS price,
         after.status AS status, after.created_at AS created_at, after.coupon_code AS coupon_code
  FROM last_event WHERE op IN ('r', 'c', 'u')
)
"""

DECODE_ENVELOPES_SQL = f"""
WITH {ENVELOPE_EVENTS_CTE}
SELECT "partition", "offset", before, after, op, ts_ms, source_file, source_pos FROM env_events
"""

DEDUPE_ENVELOPES_BY_SOURCE_POSITION_SQL = f"""
WITH {ENVELOPE_EVENTS_CTE}
SELECT key, value, topic, "partition", "offset", timestamp, timestampType FROM deduped
"""

CURRENT_ORDERS_FROM_ENVELOPES_SQL = f"WITH {ENVELOPE_EVENTS_CTE} SELECT * FROM current_state"

CURRENT_STATUS_COUNTS_SQL = f"""
WITH {ENVELOPE_EVENTS_CTE}
SELECT upper(trim(status)) AS status, count(*) AS orders FROM current_state GROUP BY 1
"""


def _state_at_sql(ms: int) -> str:
    return f"""
    SELECT * EXCLUDE (rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY id ORDER BY source_file DESC, source_pos DESC, source_row DESC NULLS LAST,
                                   "partition" DESC, "offset" DESC) AS rn
      FROM replayable WHERE source_ts_ms <= {ms})
    WHERE rn = 1 AND op IN ('r', 'c', 'u')"""


POINT_IN_TIME_ORDERS_SQL = f"""
WITH {ENVELOPE_EVENTS_CTE}, at_t AS ({_state_at_sql(epoch_ms("2026-02-15T00:00:00Z"))})
SELECT after.id AS id, after.customer_id AS customer_id, after.product_name AS product_name, after.price AS price,
       after.status AS status, after.created_at AS created_at, after.coupon_code AS coupon_code FROM at_t
"""

ENRICH_INVOICES_WITH_ORDERS_SQL = f"""
WITH {ENVELOPE_EVENTS_CTE},
invoice_raw AS (SELECT "partition", "offset", TRY(decode(value)) AS txt FROM change_records WHERE topic = 'opsdb.billing.invoices'),
invoice_json AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt::JSON END AS j FROM invoice_raw),
invoice_rows AS (
  SELECT "partition", "offset",
    CASE WHEN json_type(j, '$.invoice_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.invoice_id' AS BIGINT) END AS invoice_id,
    CASE WHEN json_type(j, '$.order_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.order_id' AS BIGINT) END AS order_id,
    CASE WHEN json_type(j, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(j->>'$.amount' AS DECIMAL(10,2)) END AS amount,
    CASE WHEN json_type(j, '$.issued_at') = 'VARCHAR' THEN TRY_CAST(j->>'$.issued_at' AS TIMESTAMPTZ) END AS issued_at
  FROM invoice_json
),
invoices AS (
  SELECT * FROM invoice_rows WHERE invoice_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY "partition" DESC, "offset" DESC) = 1
),
then_current AS (
  SELECT i.invoice_id, e.op, e.after FROM invoices i
  JOIN replayable e ON e.id = i.order_id AND make_timestamptz(e.source_ts_ms * 1000) <= i.issued_at
  QUALIFY row_number() OVER (PARTITION BY i.invoice_id ORDER BY e.source_file DESC, e.source_pos DESC, e.source_row DESC NULLS LAST,
                             e."partition" DESC, e."offset" DESC) = 1
)
SELECT i.invoice_id, i.order_id, i.amount, i.issued_at, t.invoice_id IS NOT NULL AS order_found,
       t.after.customer_id AS customer_id, t.after.product_name AS product_name, t.after.price AS price, t.after.status AS status
FROM invoices i LEFT JOIN then_current t ON t.invoice_id = i.invoice_id AND t.op <> 'd'
"""

NET_CHANGES_BETWEEN_SQL = f"""
WITH {ENVELOPE_EVENTS_CTE},
s1 AS ({_state_at_sql(epoch_ms("2026-02-10T00:00:00Z"))}),
s2 AS ({_state_at_sql(epoch_ms("2026-02-20T00:00:00Z"))}),
both_states AS (
  SELECT coalesce(s1.id, s2.id) AS id, s1.after AS before, s2.after AS after
  FROM s1 FULL OUTER JOIN s2 ON s1.id = s2.id
)
SELECT id, CASE WHEN before IS NULL THEN 'c' WHEN after IS NULL THEN 'd' ELSE 'u' END AS op, before, after
FROM both_states WHERE before IS NULL OR after IS NULL OR before IS DISTINCT FROM after
"""

MERGE_CHANGES_INTO_SNAPSHOT_SQL = f"""
WITH {ENVELOPE_EVENTS_CTE},
last_change AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY source_file DESC, source_pos DESC, source_row DESC NULLS LAST,
                                 "partition" DESC, "offset" DESC) AS rn
    FROM replayable WHERE op IN ('c', 'u', 'd'))
  WHERE rn = 1
)
SELECT id, customer_id, product_name, price, status, created_at, CAST(NULL AS VARCHAR) AS coupon_code FROM orders_t0
WHERE id NOT IN (SELECT id FROM last_change)
UNION ALL
SELECT CAST(after.id AS BIGINT), after.customer_id, after.product_name, after.price, after.status, after.created_at, after.coupon_code
FROM last_change WHERE op IN ('c', 'u')
"""

SCD2_ORDER_HISTORY_SQL = f"""
WITH {ENVELOPE_EVENTS_CTE},
events AS (SELECT * FROM deduped WHERE op IN ('r', 'c', 'u', 'd') AND id IS NOT NULL),
chained AS (
  SELECT *, lead(source_ts_ms) OVER (PARTITION BY id ORDER BY source_file, source_pos, source_row NULLS FIRST, "partition", "offset") AS next_ts
  FROM events
)
SELECT after.id AS id, after.customer_id AS customer_id, after.product_name AS product_name, after.price AS price,
       after.status AS status, after.created_at AS created_at, after.coupon_code AS coupon_code,
       make_timestamptz(source_ts_ms * 1000) AS valid_from, make_timestamptz(next_ts * 1000) AS valid_to,
       next_ts IS NULL AS is_current
FROM chained WHERE op IN ('r', 'c', 'u')
"""

FIND_LOST_CHANGES_SQL = f"""
WITH {ENVELOPE_EVENTS_CTE},
events AS (SELECT * FROM deduped WHERE op IN ('r', 'c', 'u', 'd') AND id IS NOT NULL),
chained AS (
  SELECT *, lag(after) OVER w AS left_behind, lag(source_ts_ms) OVER w AS previous_ts
  FROM events
  WINDOW w AS (PARTITION BY id ORDER BY source_file, source_pos, source_row NULLS FIRST, "partition", "offset")
)
SELECT id, source_file, source_pos, op,
       make_timestamptz(previous_ts * 1000) AS lost_after, make_timestamptz(source_ts_ms * 1000) AS seen_at
FROM chained WHERE op <> 'r' AND before IS DISTINCT FROM left_behind
"""

REPLICATION_LAG_STATS_SQL = f"""
WITH {ENVELOPE_EVENTS_CTE},
lagged AS (
  SELECT date_trunc('hour', make_timestamptz(source_ts_ms * 1000)) AS hour, epoch_ms(timestamp) - source_ts_ms AS lag_ms
  FROM deduped WHERE op IN ('c', 'u', 'd')
)
SELECT hour, count(*) AS events, avg(lag_ms) AS avg_lag_ms, max(lag_ms) AS max_lag_ms FROM lagged GROUP BY hour
"""

APPROX_DISTINCT_CHANGED_ORDERS_SQL = f"""
WITH {ENVELOPE_EVENTS_CTE}
SELECT CAST(timezone('UTC', make_timestamptz(source_ts_ms * 1000)) AS DATE) AS day, count(DISTINCT id) AS approx_orders
FROM replayable WHERE op IN ('c', 'u', 'd') GROUP BY 1
"""

STATUS_TRANSITION_COUNTS_SQL = f"""
WITH {ENVELOPE_EVENTS_CTE},
moves AS (SELECT upper(trim(before.status)) AS from_status, upper(trim(after.status)) AS to_status FROM deduped WHERE op = 'u')
SELECT from_status, to_status, count(*) AS transitions FROM moves
WHERE from_status IS DISTINCT FROM to_status GROUP BY ALL
"""

PRICE_CHANGE_AUDIT_SQL = f"""
WITH {ENVELOPE_EVENTS_CTE}
SELECT id, before.price AS old_price, after.price AS new_price, make_timestamptz(source_ts_ms * 1000) AS changed_at
FROM deduped WHERE op = 'u' AND before.price IS DISTINCT FROM after.price
"""

TIME_TO_SHIP_SQL = f"""
WITH {ENVELOPE_EVENTS_CTE},
created AS (
  SELECT * FROM (SELECT id, source_file, source_pos, source_row, source_ts_ms,
                        row_number() OVER (PARTITION BY id ORDER BY source_file, source_pos, source_row) AS rn
                 FROM replayable WHERE op = 'c') WHERE rn = 1
),
shipped AS (
  SELECT c.id, c.source_ts_ms AS created_ms, e.source_ts_ms AS shipped_ms,
         row_number() OVER (PARTITION BY c.id ORDER BY e.source_file, e.source_pos, e.source_row) AS rn
  FROM created c JOIN replayable e ON e.id = c.id
   AND (e.source_file, e.source_pos, e.source_row) > (c.source_file, c.source_pos, c.source_row)
  WHERE upper(trim(e.after.status)) = 'SHIPPED'
)
SELECT id, make_timestamptz(created_ms * 1000) AS created_at_source, make_timestamptz(shipped_ms * 1000) AS shipped_at,
       (shipped_ms - created_ms) / 1000.0 AS seconds
FROM shipped WHERE rn = 1
"""

RECONCILE_FEED_WITH_SNAPSHOT_SQL = f"""
WITH {ENVELOPE_EVENTS_CTE}
SELECT coalesce(t.id, CAST(f.id AS BIGINT)) AS id,
       CASE WHEN f.id IS NULL THEN 'missing_in_feed' WHEN t.id IS NULL THEN 'extra_in_feed' ELSE 'mismatch' END AS finding
FROM orders_t1 t FULL OUTER JOIN current_state f ON t.id = f.id
WHERE t.id IS NULL OR f.id IS NULL
   OR t.customer_id IS DISTINCT FROM f.customer_id OR t.product_name IS DISTINCT FROM f.product_name
   OR t.price IS DISTINCT FROM f.price OR t.status IS DISTINCT FROM f.status
   OR t.created_at IS DISTINCT FROM f.created_at OR t.coupon_code IS DISTINCT FROM f.coupon_code
"""

PURGE_DELETED_ORDERS_SQL = f"""
WITH {ENVELOPE_EVENTS_CTE}
SELECT * FROM warehouse_orders WHERE id NOT IN (SELECT id FROM last_event WHERE op = 'd')
"""

COMPARE_FEEDS_CURRENT_STATE_SQL = f"""
WITH {ENVELOPE_EVENTS_CTE}, {FLAT_ORDERS_CTE},
keyed AS (
  SELECT *, CASE WHEN json_valid(TRY(decode(key))) AND json_type(TRY(decode(key))::JSON, '$.id') IN ('BIGINT', 'UBIGINT')
                 THEN TRY_CAST(TRY(decode(key))::JSON->>'$.id' AS INTEGER) END AS kid
  FROM flat_orders WHERE key IS NOT NULL
),
flat_last AS (SELECT *, row_number() OVER (PARTITION BY kid ORDER BY "partition" DESC, "offset" DESC) AS rn FROM keyed WHERE kid IS NOT NULL),
flat_state AS (SELECT kid AS id, customer_id, product_name, price, status, created_at FROM flat_last WHERE rn = 1 AND value IS NOT NULL)
SELECT coalesce(f.id, e.id) AS id,
       CASE WHEN e.id IS NULL THEN 'only_flat' WHEN f.id IS NULL THEN 'only_envelope' ELSE 'differs' END AS finding
FROM flat_state f FULL OUTER JOIN current_state e ON f.id = e.id
WHERE f.id IS NULL OR e.id IS NULL
   OR f.customer_id IS DISTINCT FROM e.customer_id OR f.product_name IS DISTINCT FROM e.product_name
   OR f.price IS DISTINCT FROM e.price OR f.status IS DISTINCT FROM e.status OR f.created_at IS DISTINCT FROM e.created_at
"""
