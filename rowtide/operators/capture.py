"""Deriving change events from table versions.

Log-based capture reads the database's binary log; here the same events are
derived from data the warehouse can see: a snapshot of a table (every row as
a read event) or two versions of it (a keyed diff giving inserts, updates and
deletes with full row images).  The diff sees net changes only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _align(old: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give ``old`` every column of ``new`` (missing ones as typed NULLs) in ``new``'s order."""
    types = dict(new.dtypes)
    cols = [F.col(c) if c in old.columns else F.lit(None).cast(types[c]).alias(c) for c in new.columns]
    return old.select(*cols), new


def snapshot_events(table: DataFrame, ts_ms: int, db: str, tbl: str) -> DataFrame:
    """Every existing row as a read (``r``) event with a null before image."""
    image = F.struct(*[F.col(c) for c in table.columns])
    return table.select(
        F.lit(db).alias("db"),
        F.lit(tbl).alias("tbl"),
        F.lit(None).cast(image_type(table)).alias("before"),
        image.alias("after"),
        F.lit("r").alias("op"),
        F.lit(ts_ms).cast("bigint").alias("ts_ms"),
    )


def image_type(table: DataFrame) -> str:
    return "struct<" + ",".join(f"`{c}`:{t}" for c, t in table.dtypes) + ">"


def without_equal_ranges(old: DataFrame, new: DataFrame, key: str, ranges: int = 4096) -> tuple[DataFrame, DataFrame]:
    """Both table versions without the ranges of ``key`` in which they hold the same rows.

    Each version gives one digest for each of at most ``ranges`` equally wide
    ranges of the integer ``key``: a row count and two 64-bit sums over row
    hashes.  Only these digests are shuffled.  Where most rows lie in ranges
    that did not change, such as old orders, far fewer rows are left to join.
    Rows without a key stay.
    """
    ends = old.select(key).unionByName(new.select(key)).agg(F.min(key), F.max(key)).first()
    if ends[0] is None:
        return old, new
    width = (int(ends[1]) - int(ends[0])) // ranges + 1
    place = F.floor((F.col(key).cast("decimal(20,0)") - F.lit(int(ends[0]))) / F.lit(width)).cast("int")

    def digests(table: DataFrame, name: str) -> DataFrame:
        # A hash passes over nulls, so it also covers which columns are null.
        values = [F.struct(*(F.col(c).isNull() for c in table.columns)), *table.columns]
        sums = (F.bit_xor(F.xxhash64(F.lit(salt), *values)) for salt in (1, 2))
        return table.groupBy(place.alias("_range")).agg(F.struct(F.count(F.lit(1)), *sums).alias(name))

    both = digests(old, "_old").join(digests(new, "_new"), "_range", "full_outer")
    differ = F.broadcast(both.where(~F.col("_old").eqNullSafe(F.col("_new")) & F.col("_range").isNotNull()).select("_range"))
    keep = lambda t: t.withColumn("_range", place).join(differ, "_range", "left_semi").drop("_range").unionByName(t.where(F.col(key).isNull()))
    return keep(old), keep(new)


def capture_changes(old: DataFrame, new: DataFrame, key, ts_ms: int, db: str, tbl: str, ranges: int | None = None) -> DataFrame:
    """Insert, update and delete events that turn ``old`` into ``new``.

    Rows are matched on ``key`` with one full outer join (both sides are
    unique per key, so the join cannot fan out).  ``c``: only in new;
    ``d``: only in old; ``u``: in both and any column differs, NULL equal to
    NULL and text compared exactly.  Unchanged keys give nothing.  Columns
    only ``new`` has are NULL in the old image.  With ``ranges``, the first key
    column must be an integer, and rows in ranges without a change are left out
    before the join (see :func:`without_equal_ranges`).
    """
    key = [key] if isinstance(key, str) else list(key)
    old, new = _align(old, new)
    if ranges:
        old, new = without_equal_ranges(old, new, key[0], ranges)
    cols = new.columns
    before = old.select(*[F.col(k).alias(f"_k_{k}") for k in key], F.struct(*cols).alias("before"))
    after = new.select(*[F.col(k).alias(f"_j_{k}") for k in key], F.struct(*cols).alias("after"))
    cond = [F.col(f"_k_{k}") == F.col(f"_j_{k}") for k in key]
    joined = before.join(after, cond, "full_outer")
    op = (
        F.when(F.col("before").isNull(), F.lit("c"))
        .when(F.col("after").isNull(), F.lit("d"))
        .otherwise(F.lit("u"))
    )
    changed = F.col("before").isNull() | F.col("after").isNull() | ~F.col("before").eqNullSafe(F.col("after"))
    return joined.where(changed).select(
        F.lit(db).alias("db"),
        F.lit(tbl).alias("tbl"),
        "before",
        "after",
        op.alias("op"),
        F.lit(ts_ms).cast("bigint").alias("ts_ms"),
    )


def apply_changes(table: DataFrame, events: DataFrame, key) -> DataFrame:
    """Apply one net event per key to ``table``: the inverse of :func:`capture_changes`."""
    key = [key] if isinstance(key, str) else list(key)
    touched = events.select(
        *[F.coalesce(F.col("after")[k], F.col("before")[k]).alias(k) for k in key]
    )
    kept = table.join(touched, key, "left_anti")
    upserts = events.where(F.col("op") != "d").select("after.*")
    return kept.unionByName(upserts.select(*table.columns))
