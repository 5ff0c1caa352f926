"""Near-duplicate vectors through a pivot-permutation index.

Every vector is described by its nearest reference points in order.  It is
stored in the inverted list of the first one and looked up in the lists of all
of them; two vectors are candidates if the first reference point of one is
among the other's.  Candidates are verified by their cosine in double precision.

Equal vectors are one entry with a count.  Lists are cut into blocks of
bounded size that meet in pairs, so a crowded list is spread over many tasks.
A pair of blocks returns link counts and a spanning forest of its links, never
all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.common import bounded_sample, cut_lineage
from rowtide.llm.components import connected_components, spanning_links

BLOCK_ROWS = 1024
NEAREST = 12
SAMPLE_ROWS = 4096


def choose_pivots(vectors: np.ndarray, count: int) -> np.ndarray:
    """Reference points spread over a sample of unit vectors: each next one is far from those before."""
    chosen = [0]
    closest = vectors @ vectors[0]
    for _ in range(min(count, len(vectors)) - 1):
        chosen.append(int(closest.argmin()))
        closest = np.maximum(closest, vectors @ vectors[chosen[-1]])
    return vectors[chosen]


def nearest_pivots(pivots: int) -> int:
    """How many reference points describe a vector: more if there are more, so that as many links are found."""
    return max(NEAREST, math.ceil(2 * math.log2(pivots)))


def vector_components(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding", pivots: int | None = None) -> DataFrame:
    """Rows ``(id_col, n_links, component_id)``, one for each row of ``vectors``.

    ``n_links`` counts the other rows with a cosine of at least ``threshold``,
    ``component_id`` is the smallest id reachable by links.  Null vectors, zero
    vectors and vectors with a null or non-finite component link with nothing;
    only vectors of equal length link.  The index finds almost all links, and
    none below the threshold.  ``pivots`` is by default the square root of the
    number of vectors, and they are chosen from a sample of 4,096.
    """
    x = F.col("vector")
    usable = F.coalesce(
        (F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0), F.lit(False)
    )
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    own = rows.where(usable).groupBy("vector").agg(F.min("id").alias("least_id"), F.count("*").alias("copies"))
    entries = cut_lineage(own.select("*", F.size("vector").alias("size"), F.monotonically_increasing_id().alias("entry")))
    total = entries.count()
    sample = [r.vector for r in bounded_sample(entries, "vector", SAMPLE_ROWS).select("vector").collect()]
    by_size: dict[int, list] = {}
    for v in sample:
        by_size.setdefault(len(v), []).append(v)
    count = pivots or min(SAMPLE_ROWS, max(16, math.isqrt(total)))
    nearest = nearest_pivots(count)
    points = {size: choose_pivots(unit(np.array(v)), count) for size, v in by_size.items()}

    def describe(batches):
        for batch in batches:
            sizes = np.array(batch.column(3))
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                matrix = unit(np.array(part.column(0).to_pylist()))
                near = matrix @ points[size].T if size in points else np.zeros((len(matrix), 1))
                order = np.argsort(-near, axis=1, kind="stable")[:, :nearest].astype(np.int32)
                columns = [
                    part.column(1), part.column(2), part.column(3),
                    pa.array([v.tobytes() for v in matrix], pa.binary()), pa.array(order.tolist(), pa.list_(pa.int32())),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["entry", "copies", "size", "unit", "near"])

    indexed = entries.select("vector", "entry", "copies", "size").mapInArrow(describe, "entry long, copies long, size int, unit binary, near array<int>")
    indexed = cut_lineage(indexed.withColumn("list", F.col("near")[0]))

    # How many blocks the stored and the searching side of each list need.
    stored = indexed.groupBy("size", "list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    searching = indexed.select("size", F.explode("near").alias("list")).groupBy("size", "list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("searches"))
    lists = F.broadcast(cut_lineage(stored.join(searching, ["size", "list"])))  # one row for each pivot
    block = lambda of: F.pmod(F.xxhash64("unit"), F.col(of)).cast("int")
    every = lambda of: F.explode(F.sequence(F.lit(0), F.col(of) - 1))
    columns = ["size", "list", "entry", "copies", "unit", "near"]
    home = indexed.join(lists, ["size", "list"]).select(*columns, block("blocks").alias("block"), every("searches").alias("search"))
    home = home.select(*(F.col(c).alias(c) for c in home.columns))
    visits = indexed.drop("list").withColumn("list", F.explode("near")).join(lists, ["size", "list"])
    visits = visits.select(*columns, block("searches").alias("search"), every("blocks").alias("block"))
    key = ["size", "list", "block", "search"]

    def link(key, visitors: pa.Table, stored: pa.Table) -> pa.Table:
        a, b = (np.frombuffer(b"".join(t["unit"].to_pylist()), np.float64).reshape(len(t), -1) for t in (visitors, stored))
        linked = (a @ b.T >= threshold) if len(a) and len(b) else np.zeros((len(a), len(b)), bool)
        ids = [t["entry"].to_pylist() for t in (visitors, stored)]
        mirrored = np.zeros_like(linked)
        place = {i: k for k, i in enumerate(ids[1])}
        for r, i in enumerate(ids[0]):
            if i in place:
                linked[r, place[i]] = False
        if linked.any():
            # A stored vector that does not visit the visitor's list gets its link here, others count their own.
            near = [np.array(t["near"].to_pylist()) for t in (visitors, stored)]
            visits_back = np.zeros((len(b), 1 + max(int(n.max()) for n in near)), bool)
            np.put_along_axis(visits_back, near[1], True, axis=1)
            mirrored = linked & ~visits_back[:, near[0][:, 0]].T
        copies = [np.array(t["copies"].to_pylist(), np.int64) for t in (visitors, stored)]
        weights = np.concatenate([linked @ copies[1], copies[0] @ mirrored])
        counted, found = ids[0] + ids[1], np.flatnonzero(weights)
        forest = spanning_links(linked)
        return pa.table({
            "entry": pa.array([counted[r] for r in found.tolist()] + [ids[0][r] for r, _ in forest], pa.int64()),
            "other": pa.array([None] * len(found) + [ids[1][c] for _, c in forest], pa.int64()),
            "n": pa.array(weights[found].tolist() + [0] * len(forest), pa.int64()),
        })

    linked = cut_lineage(visits.groupBy(*key).cogroup(home.groupBy(*key)).applyInArrow(link, "entry long, other long, n long"))
    links = linked.groupBy("entry").agg(F.sum("n").alias("n"))
    parts = connected_components(linked.where("other is not null"), "entry", "other").toDF("entry", "component")
    placed = entries.join(links, "entry", "left").join(parts, "entry", "left").withColumn("component", F.coalesce("component", "entry"))
    named = placed.groupBy("component").agg(F.min("least_id").alias("component_id"))
    of_vector = placed.join(named, "component").select("vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    # Rows go back to their entry through a digest of the vector; -0.0 and 0.0 are the same there as in the grouping.
    digest = lambda c: F.xxhash64(F.transform(c, lambda v: v + F.lit(0.0)))
    of_vector = of_vector.withColumn("digest", digest(F.col("vector"))).withColumnRenamed("vector", "same")
    keyed = rows.withColumn("digest", F.when(usable, digest(x)))
    joined = keyed.join(of_vector, (keyed["digest"] == of_vector["digest"]) & (F.col("vector") == F.col("same")), "left")
    return joined.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, safe for very large and very small components."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
