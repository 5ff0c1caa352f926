"""Replaying change events into table state.

Events of one row are ordered by their position in the source database's
log: ``(source_file, source_pos)``, then ``source_row`` for statements that
change several rows.  Records repeated after a capture restart carry the
same position and equal content.

Per-key state is computed with aggregations rather than key-partitioned
windows: ``max(struct(position, payload))`` picks the last event of each key
and is pre-aggregated on the map side, so a key changed millions of times
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.decode import parse_envelopes
from rowtide.operators.sequence import with_neighbour
from rowtide.operators.shaping import drop_tombstones
from rowtide.spec import TableSpec

# Order of events of one row: log position, then the record's own position.
POSITION = ("source_file", "source_pos", "source_row", "partition", "offset")
# Columns identifying one source event; snapshot events share a position and
# differ by row key.
EVENT_IDENTITY = ("source_file", "source_pos", "source_row", "op", "id")
ROW_OPS = ("r", "c", "u")
CHANGE_OPS = ("c", "u", "d")
# Binlog bytes per chunk when ordering the events of one row (see sequence.py).
POSITION_CHUNK = 1 << 24


def positioned_events(records: DataFrame, spec: TableSpec, topic: str) -> DataFrame:
    """Envelopes of one topic that carry a source position; tombstones and junk dropped."""
    events = parse_envelopes(drop_tombstones(records.where(F.col("topic") == topic)), spec)
    return events.where(F.col("source_file").isNotNull() & F.col("source_pos").isNotNull())


def change_events(records: DataFrame, spec: TableSpec, topic: str) -> DataFrame:
    """Row events that can be replayed: a known op, a source position and a row key."""
    events = positioned_events(records, spec, topic)
    return events.where(F.col("op").isin(*ROW_OPS, "d") & F.col("id").isNotNull())


def dedupe_source_events(events: DataFrame, identity=EVENT_IDENTITY, columns=None) -> DataFrame:
    """One row per source event: the copy with the smallest (partition, offset), columns unchanged.

    All columns pass through the shuffle; name the needed ones in ``columns``
    (identity, partition and offset are always kept) to leave out the rest.
    """
    identity = list(identity)
    if columns is not None:
        events = events.select(*dict.fromkeys([*identity, "partition", "offset", *columns]))
    rest = [c for c in events.columns if c not in identity and c not in ("partition", "offset")]
    first = F.min(F.struct("partition", "offset", *rest)).alias("_first")
    return events.groupBy(*identity).agg(first).select(*identity, "_first.*").select(*events.columns)


def last_events(events: DataFrame, payload=("op", "after"), key: str = "id", position=POSITION, when: Column | None = None) -> DataFrame:
    """The last event of each key (optionally among events where ``when`` holds)."""
    packed = F.struct(*position, *payload)
    if when is not None:
        packed = F.when(when, packed)
    return events.groupBy(key).agg(F.max(packed).alias("_last")).where(F.col("_last").isNotNull()).select(
        key, *[F.col("_last")[c].alias(c) for c in (*position, *payload)]
    )


def state_rows(last: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of keys whose last event inserts, reads or updates them; deletes drop the key."""
    return last.where(F.col("op").isin(*ROW_OPS)).select(*[F.col("after")[n].alias(n) for n in spec.names])


def current_state(events: DataFrame, spec: TableSpec) -> DataFrame:
    """The table as the events leave it: the last event's after image per key, deletes applied."""
    return state_rows(last_events(events), spec)


def state_at(events: DataFrame, spec: TableSpec, instant_ms: int) -> DataFrame:
    """The table as it stood at ``instant_ms`` (epoch ms of source commit time)."""
    return state_rows(last_events(events, when=F.col("source_ts_ms") <= F.lit(instant_ms)), spec)


def _image_at(events_cutoff: Column) -> Column:
    return F.max(F.when(events_cutoff, F.struct(*POSITION, "op", "after")))


def net_changes(events: DataFrame, spec: TableSpec, t1_ms: int, t2_ms: int) -> DataFrame:
    """Net change per key between two instants, in one aggregation over the events.

    ``c``: absent at t1, present at t2; ``d``: the reverse; ``u``: present at
    both with any column different (NULL equal to NULL).  Keys that changed
    and changed back give nothing.
    """
    ts = F.col("source_ts_ms")
    both = events.groupBy("id").agg(
        _image_at(ts <= F.lit(t1_ms)).alias("_s1"), _image_at(ts <= F.lit(t2_ms)).alias("_s2")
    )

    def image(s):
        return F.when(F.col(s)["op"].isin(*ROW_OPS), F.col(s)["after"])

    both = both.select("id", image("_s1").alias("before"), image("_s2").alias("after"))
    op = (
        F.when(F.col("before").isNull() & F.col("after").isNotNull(), F.lit("c"))
        .when(F.col("before").isNotNull() & F.col("after").isNull(), F.lit("d"))
        .when(F.col("before").isNotNull() & ~F.col("before").eqNullSafe(F.col("after")), F.lit("u"))
    )
    return both.select("id", op.alias("op"), "before", "after").where(F.col("op").isNotNull())


def merge_into(table: DataFrame, events: DataFrame, spec: TableSpec, key: str = "id") -> DataFrame:
    """Upsert: bring ``table`` up to date with insert, update and delete events.

    The last c/u/d event of each key wins: ``c``/``u`` set the row to the
    after image and ``d`` removes it; keys without events keep their row.
    Columns the table lacks are taken as NULL.  The per-key summary is unique
    per key, so the anti-join and the union never fan out.
    """
    last = last_events(events.where(F.col("op").isin(*CHANGE_OPS)))
    kept = table.join(last.select(F.col("id").alias(key)), key, "left_anti")
    types = {f.name: f.dtype for f in spec.fields}
    target_types = dict(table.dtypes)
    cols = []
    for n in spec.names:
        c = F.col(n) if n in table.columns else F.lit(None).cast(types[n]).alias(n)
        cols.append(c)
    kept = kept.select(*cols)
    upserts = state_rows(last, spec)
    if key in target_types:
        kept = kept.withColumn(key, F.col(key).cast(target_types[key]))
        upserts = upserts.withColumn(key, F.col(key).cast(target_types[key]))
    return kept.unionByName(upserts)


def version_history(events: DataFrame, spec: TableSpec, chunk_bytes: int = POSITION_CHUNK) -> DataFrame:
    """Versioned rows with validity intervals (type-2 history).

    One row per ``r``/``c``/``u`` event: its after image, ``valid_from`` the
    event's commit time, ``valid_to`` the commit time of the key's next
    event of any kind (NULL if none) and ``is_current``.  The next event is
    found per (key, log chunk) with a bounded window; see ``sequence.py``.
    """
    ev = dedupe_source_events(events, columns=("source_ts_ms", "after")).withColumn(
        "_chunk", F.floor(F.col("source_pos") / F.lit(chunk_bytes)).cast("bigint")
    )
    ev = with_neighbour(
        ev,
        keys=["id"],
        chunk=["source_file", "_chunk"],
        order=list(POSITION),
        values=["source_ts_ms"],
        direction="next",
    )
    rows = ev.where(F.col("op").isin(*ROW_OPS))
    valid_to = F.timestamp_millis(F.col("next_source_ts_ms"))
    return rows.select(
        *[F.col("after")[n].alias(n) for n in spec.names],
        F.timestamp_millis(F.col("source_ts_ms")).alias("valid_from"),
        valid_to.alias("valid_to"),
        F.col("next_source_ts_ms").isNull().alias("is_current"),
    )


def lost_changes(events: DataFrame, chunk_bytes: int = POSITION_CHUNK) -> DataFrame:
    """Changes whose before image is not what the key's previous event left behind.

    Between the two events at least one change is missing from the feed, or its
    message was damaged.  ``lost_after`` is the commit time of the previous
    event, NULL if there is none.  Snapshot events are never reported.  Holes
    after a key's last event do not show.
    """
    ev = dedupe_source_events(events, columns=("source_ts_ms", "before", "after"))
    ev = ev.withColumn("_chunk", F.floor(F.col("source_pos") / F.lit(chunk_bytes)).cast("bigint"))
    ev = with_neighbour(ev, ["id"], ["source_file", "_chunk"], POSITION, ["source_ts_ms", "after"], direction="prev")
    return ev.where(F.col("op").isin(*CHANGE_OPS) & ~F.col("before").eqNullSafe(F.col("prev_after"))).select(
        "id", "source_file", "source_pos", "op",
        F.timestamp_millis("prev_source_ts_ms").alias("lost_after"), F.timestamp_millis("source_ts_ms").alias("seen_at"),
    )


def rows_as_of(wanted: DataFrame, events: DataFrame, key: str, at: str, salts: int = 8) -> DataFrame:
    """``(key, at, row)`` for each distinct pair of ``wanted``: the row with that key as it stood at that instant.

    Pairs without a row then, because it came later or was deleted, are left
    out.  Each pair meets the events of its key in ``salts`` slices of the
    source log and keeps the last one of each slice, so a hot key is spread over
    several tasks and only one event for each slice is compared at the end.
    """
    asked = wanted.select(F.col(key).alias("_key"), F.col(at).alias("_at")).where("_key IS NOT NULL AND _at IS NOT NULL").distinct()
    asked = asked.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    event = events.select(
        F.col("id").cast("bigint").alias("_key"), F.pmod(F.hash("source_file", "source_pos", "source_row"), F.lit(salts)).alias("_salt"),
        F.timestamp_millis("source_ts_ms").alias("_from"), F.struct(*POSITION, "op", "after").alias("_event"),
    )
    met = asked.join(event, ["_key", "_salt"]).where(F.col("_from") <= F.col("_at"))
    last = met.groupBy("_key", "_at").agg(F.max("_event").alias("_last")).where(F.col("_last.op").isin(*ROW_OPS))
    return last.select(F.col("_key").alias(key), F.col("_at").alias(at), F.col("_last.after").alias("row"))


def first_shipment(events: DataFrame, shipped: str = "SHIPPED", salts: int = 8) -> DataFrame:
    """Per key created by a ``c`` event: creation and first later shipment time.

    The creation summary has one row per key.  It is repeated for each of
    ``salts`` slices of the source log, and shipments meet it by key and
    slice, so those of a hot key are spread over several tasks and reduced
    there before they are grouped by key alone.
    """
    created = events.where(F.col("op") == "c").groupBy("id").agg(
        F.min(F.struct("source_file", "source_pos", "source_row", "source_ts_ms")).alias("_c")
    )
    created = created.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    status = F.upper(F.trim(F.col("after")["status"]))
    ships = events.where(status == shipped).select(
        "id",
        F.struct("source_file", "source_pos", "source_row", "source_ts_ms").alias("_s"),
        F.pmod(F.hash("source_file", "source_pos", "source_row"), F.lit(salts)).alias("_salt"),
    )
    later = ships.join(created, ["id", "_salt"]).where(
        F.struct(F.col("_s.source_file"), F.col("_s.source_pos"), F.col("_s.source_row"))
        > F.struct(F.col("_c.source_file"), F.col("_c.source_pos"), F.col("_c.source_row"))
    )
    first = later.groupBy("id").agg(F.min("_s").alias("_s"), F.max("_c").alias("_c"))
    created_at = F.timestamp_millis(F.col("_c.source_ts_ms"))
    shipped_at = F.timestamp_millis(F.col("_s.source_ts_ms"))
    return first.select(
        "id",
        created_at.alias("created_at_source"),
        shipped_at.alias("shipped_at"),
        ((F.col("_s.source_ts_ms") - F.col("_c.source_ts_ms")) / F.lit(1000.0)).alias("seconds"),
    )
