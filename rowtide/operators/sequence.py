"""Neighbour and running values along ordered sequences, safe for hot keys.

A window partitioned by a key puts every row of that key in one task; one
hot order or one busy log partition would then be processed by a single
task.  These helpers bound the work per task by adding a *chunk*: a column
(or columns) that is non-decreasing along the order and caps how many rows
share a (key, chunk) group, such as ``offset div 2^20`` for log positions.

The window runs per (key, chunk).  The row at a chunk edge takes its
neighbour from a small per-chunk summary (one row per key and chunk), which
is ordered with a second window over chunks only.  Both windows see bounded
groups, and the summary is joined back on (key, chunk), a key that is unique
on the summary side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per chunk of a dense log-offset sequence.
OFFSET_CHUNK = 1 << 20


def offset_chunk(c: str = "offset", size: int = OFFSET_CHUNK):
    """Chunk of a dense integer position: ``position div size``."""
    return F.floor(F.col(c) / F.lit(size)).cast("bigint")


def with_neighbour(df: DataFrame, keys, chunk, order, values, direction: str = "next", prefix: str | None = None) -> DataFrame:
    """Add the previous or next row's ``values`` within each key, in ``order``.

    ``keys`` must be non-null columns; ``chunk`` names columns already on
    ``df`` that are non-decreasing along ``order``; ``order`` must be unique
    within a key.  New columns are ``<prefix><value>`` (prefix defaults to
    ``next_`` or ``prev_``) and are NULL where there is no neighbour.
    """
    if direction not in ("next", "prev"):
        raise ValueError("direction must be 'next' or 'prev'")
    keys, chunk, order, values = list(keys), list(chunk), list(order), list(values)
    prefix = prefix if prefix is not None else f"{direction}_"
    step = F.lead if direction == "next" else F.lag
    w = Window.partitionBy(*keys, *chunk).orderBy(*order)
    inner = df.select(
        "*",
        F.struct(*[step(F.col(v)).over(w).alias(v) for v in values]).alias("_in"),
        step(F.lit(1)).over(w).isNull().alias("_edge"),
    )
    # First row of each chunk (for 'next') or last row (for 'prev'), taken
    # from the windowed frame: it is already clustered by (key, chunk), so the
    # summary needs no second shuffle of the rows.
    pick = F.min if direction == "next" else F.max
    packed = list(dict.fromkeys([*order, *values]))
    bounds = inner.groupBy(*keys, *chunk).agg(pick(F.struct(*packed)).alias("_b"))
    w2 = Window.partitionBy(*keys).orderBy(*chunk)
    across = bounds.select(*keys, *chunk, step(F.col("_b")).over(w2).alias("_nb"))
    joined = inner.join(across, keys + chunk, "left")
    out = joined.select(
        *df.columns,
        *[F.when(F.col("_edge"), F.col("_nb")[v]).otherwise(F.col("_in")[v]).alias(f"{prefix}{v}") for v in values],
    )
    return out


def with_running_max_before(df: DataFrame, keys, chunk, order, value: str, name: str) -> DataFrame:
    """Add the largest ``value`` over earlier rows of the same key (NULL for the first row).

    Per-chunk running maxima are combined with the maxima of all earlier
    chunks, taken from a per-chunk summary: a parallel prefix scan.
    """
    keys, chunk, order = list(keys), list(chunk), list(order)
    earlier = Window.partitionBy(*keys, *chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = df.withColumn("_in", F.max(value).over(earlier))
    per_chunk = inner.groupBy(*keys, *chunk).agg(F.max(value).alias("_cm"))
    earlier_chunks = Window.partitionBy(*keys).orderBy(*chunk).rowsBetween(Window.unboundedPreceding, -1)
    prior = per_chunk.select(*keys, *chunk, F.max("_cm").over(earlier_chunks).alias("_pc"))
    joined = inner.join(prior, keys + chunk, "left")
    return joined.select(*df.columns, F.greatest(F.col("_in"), F.col("_pc")).alias(name))
