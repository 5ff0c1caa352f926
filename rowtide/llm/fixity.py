"""Fixity audit of archive replicas with hash trees.

Every record is hashed.  Ranges of consecutive offsets are hashed from the
hashes of their records, ranges of ranges above them, up to one root.  Two
replicas are equal if their roots are; otherwise only branches whose hashes
differ are followed down to the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.common import cut_lineage

FANOUT = 256


def record_digest(columns: list[str]) -> Column:
    """SHA-256 of a record's fields in order; a null field differs from an empty one."""
    fields = [F.coalesce(F.concat(F.length(F.col(c).cast("string")).cast("string"), F.lit(":"), F.col(c).cast("string")), F.lit("-")) for c in columns]
    return F.sha2(F.concat_ws(",", *fields), 256)


def hash_tree(records: DataFrame, offset_col: str, columns: list[str], levels: int, fanout: int = FANOUT) -> list[DataFrame]:
    """Levels of the tree as tables ``(node, digest)``, from records to the root.

    A record's place is its offset, a range's the offsets divided by the
    fanout.  Repeated offsets are one node whose hash covers all their
    records; records without an offset share the node -1.
    """
    node = F.coalesce(F.col(offset_col).cast("long"), F.lit(-1)).alias("node")
    digest = record_digest(columns)
    # The parts of equal-offset records' hashes are added up, which each task
    # can begin on its own, however many records share an offset.
    parts = [F.conv(F.substring(digest, at, 15), 16, 10).cast("decimal(20,0)").alias(f"part{at}") for at in (1, 16, 31, 46)]
    summed = records.select(node, *parts).groupBy("node").agg(F.count("*").alias("n"), *(F.sum(f"part{at}").alias(f"part{at}") for at in (1, 16, 31, 46)))
    whole = F.sha2(F.concat_ws(",", "n", "part1", "part16", "part31", "part46"), 256)
    tree = [cut_lineage(summed.select("node", whole.alias("digest")))]
    for _ in range(levels):
        ranges = tree[-1].groupBy(F.floor(F.col("node") / fanout).alias("node")).agg(
            F.sha2(F.to_json(F.sort_array(F.collect_list(F.struct("node", "digest")))), 256).alias("digest")
        )
        tree.append(ranges)
    return tree


def audit_replicas(left: DataFrame, right: DataFrame, offset_col: str, columns: list[str], fanout: int = FANOUT) -> DataFrame:
    """Rows ``(offset, finding)`` for each offset at which two replicas differ.

    ``finding`` is ``missing`` (only in ``left``), ``added`` (only in
    ``right``) or ``changed``.  Equal and empty replicas give no rows.
    Offsets are integers; null offsets are reported as -1.
    """
    spread = left.select(offset_col).unionByName(right.select(offset_col)).agg(F.max(F.abs(F.col(offset_col).cast("long")))).first()[0] or 0
    levels = 1
    while fanout**levels <= spread:
        levels += 1
    trees = [hash_tree(x, offset_col, columns, levels, fanout) for x in (left, right)]
    trees = [[t[0], *(cut_lineage(level) for level in t[1:])] for t in trees]
    suspects = None
    for depth in range(levels, -1, -1):
        a, b = (t[depth].withColumn("up", F.floor(F.col("node") / fanout)) for t in trees)
        if suspects is not None:
            a, b = (x.join(suspects, "up", "left_semi") for x in (a, b))
        pair = a.select("node", F.col("digest").alias("ours")).join(b.select("node", F.col("digest").alias("theirs")), "node", "full")
        differing = pair.where(~F.col("ours").eqNullSafe(F.col("theirs")))
        suspects = differing.select(F.col("node").alias("up"))
    finding = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "added").otherwise("changed")
    return differing.select(F.col("node").alias("offset"), finding.alias("finding"))
