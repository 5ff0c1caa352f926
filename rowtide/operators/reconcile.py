"""Comparing table states: newest warehouse versions, source against warehouse, feed against feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.spec import TableSpec


def latest_versions(history: DataFrame, key: str = "id") -> DataFrame:
    """Per key, the stored rows with the greatest ``inserted_at`` and then ``created_at``; exact copies once.

    The newest (inserted_at, created_at) per key is a map-side combined
    aggregation.  The rows are matched to it on all three columns, so the
    versions of a key that holds much of the table (such as the default id)
    are spread over many tasks.  Rows still tied after that are all returned,
    as the history cannot order them.
    """
    newest = history.groupBy(key).agg(F.max(F.struct("inserted_at", "created_at")).alias("_n"))
    newest = newest.select(F.col(key).alias("_key"), F.col("_n.inserted_at").alias("_inserted"), F.col("_n.created_at").alias("_created"))
    same = (
        (F.col(key) == F.col("_key"))
        & F.col("inserted_at").eqNullSafe(F.col("_inserted"))
        & F.col("created_at").eqNullSafe(F.col("_created"))
    )
    return history.join(newest, same, "left_semi").distinct()


def fill_defaults(rows: DataFrame, spec: TableSpec, columns) -> DataFrame:
    """Replace NULLs in ``columns`` by the spec's warehouse defaults (no other change)."""
    out = rows
    for name in columns:
        f = spec.field(name)
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(f.default).cast(f.dtype)))
    return out


def _all_equal(cols, left: str, right: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def reconcile_with_history(source: DataFrame, history: DataFrame, compare, key: str = "id") -> DataFrame:
    """Findings per key: ``missing`` (only in source), ``extra`` (only in history) or
    ``mismatch`` (no newest history version equals the source row on ``compare``)."""
    newest = latest_versions(history, key)
    src = source.select(key, F.struct(*compare).alias("s"))
    ver = newest.select(key, F.struct(*compare).alias("h"))
    checked = ver.join(src, key, "left").groupBy(key).agg(
        F.max(F.col("s").isNotNull()).alias("_in_source"),
        F.max(_all_equal(compare, "h", "s")).alias("_agrees"),
    )
    found = checked.select(
        key,
        F.when(~F.col("_in_source"), F.lit("extra")).when(~F.col("_agrees"), F.lit("mismatch")).alias("finding"),
    ).where(F.col("finding").isNotNull())
    missing = src.join(ver.select(key).distinct(), key, "left_anti").select(key, F.lit("missing").alias("finding"))
    return found.unionByName(missing)


def rows_to_repair(source: DataFrame, history: DataFrame, compare, key: str = "id") -> DataFrame:
    """Source rows that the history lacks, or of which no newest version is equal on ``compare``."""
    return source.join(reconcile_with_history(source, history, compare, key), key, "left_semi")


def compare_states(left: DataFrame, right: DataFrame, compare, key: str = "id", labels=("only_left", "only_right", "differs")) -> DataFrame:
    """Findings per key between two states unique per key: only in one side, or differing on ``compare``."""
    a = left.select(F.col(key).alias("_ka"), F.struct(*compare).alias("a"))
    b = right.select(F.col(key).alias("_kb"), F.struct(*compare).alias("b"))
    joined = a.join(b, F.col("_ka") == F.col("_kb"), "full_outer")
    finding = (
        F.when(F.col("b").isNull(), F.lit(labels[0]))
        .when(F.col("a").isNull(), F.lit(labels[1]))
        .when(~_all_equal(compare, "a", "b"), F.lit(labels[2]))
    )
    return joined.select(F.coalesce("_ka", "_kb").alias(key), finding.alias("finding")).where(F.col("finding").isNotNull())
