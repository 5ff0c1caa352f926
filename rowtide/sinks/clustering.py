"""Storing a table so that filters on any of several columns skip most of its files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each column is cut into 2**BITS parts of about equally many rows.
BITS = 4


def curve_place(df: DataFrame, columns, bits: int = BITS) -> Column:
    """Each row's place on a curve that runs through all ``columns`` at once (Z-order).

    Columns count by rank, not by value, so outliers and gaps do not matter:
    quantiles of each column, from one pass of sketches, cut it into equally
    full parts.  The bits of the part numbers then take turns, so rows that are
    near each other in every column lie near each other on the curve.  Nulls
    come first.
    """
    shares = [i / 2**bits for i in range(1, 2**bits)]
    cuts = df.agg(*(F.percentile_approx(c, shares, 100 * 2**bits) for c in columns)).first()
    parts = [reduce(lambda a, b: a + b, (F.coalesce((F.col(c) > v).cast("int"), F.lit(0)) for v in cut or []), F.lit(0)) for c, cut in zip(columns, cuts, strict=True)]
    taken = [F.shiftleft(F.shiftright(part, bit).bitwiseAND(F.lit(1)), bit * len(parts) + i) for bit in range(bits) for i, part in enumerate(parts)]
    return reduce(lambda a, b: a.bitwiseOR(b), taken)


def clustered(df: DataFrame, columns, files: int, bits: int = BITS) -> DataFrame:
    """``df`` in ``files`` partitions, each a stretch of the curve through ``columns``, ready to be written."""
    placed = df.withColumn("_place", curve_place(df, columns, bits))
    return placed.repartitionByRange(files, "_place", *columns).sortWithinPartitions(*columns).drop("_place")
