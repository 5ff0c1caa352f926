"""Hard negatives: vectors close to an anchor, but not too close, that carry another label.

Every vector is rotated and stored as a few one-bit codes, each the signs of
what the codes before it left over, together with its alignment with each code
and the length of the rest.  Counting differing bits estimates an inner
product, and the Cauchy-Schwarz inequality bounds what the rests can add, so an
interval surely holds the true value.  Pairs whose interval cannot matter are
passed over; all others are scored exactly, in whole numbers.

Anchors are taken in blocks of bounded size.  Each block is sent to all tasks
and meets every vector in one scan, and a task returns only the best few rows
for each question, so no pairs are stored or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.common import cut_lineage
from rowtide.session import scratch_dir

CODES = 4
BLOCK_ANCHORS = 4096
BLOCK_BYTES = 32_000_000
PAIRS = 1 << 18
LARGEST = 1 << 24
INDEX = "id long, label long, anchor boolean, size int, whole binary, bits binary, lengths binary"
FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """A random rotation of ``size`` dimensions, the same in every task."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


@dataclass
class Coded:
    """Vectors of one length in whole numbers, their codes, and lengths: alignment with each code, whole, coded part, rest."""

    ids: np.ndarray
    labels: np.ndarray
    whole: np.ndarray
    bits: np.ndarray
    lengths: np.ndarray

    def part(self, rows: slice) -> Coded:
        return Coded(self.ids[rows], self.labels[rows], self.whole[rows], self.bits[rows], self.lengths[rows])


def encode(whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes of each row as 64-bit words, and the lengths that ``Coded`` describes."""
    n, size = whole.shape
    rest = whole @ rotation(size)
    bits, lengths = np.zeros((n, CODES, -(-size // 64) * 8), np.uint8), np.zeros((n, CODES + 3))
    coded = np.zeros_like(rest)
    for code in range(CODES):
        signs = np.where(rest >= 0, 1.0, -1.0)
        bits[:, code, : -(-size // 8)] = np.packbits(signs > 0, axis=1)
        lengths[:, code] = np.abs(rest).mean(axis=1)
        coded += lengths[:, code, None] * signs
        rest -= lengths[:, code, None] * signs
    lengths[:, CODES:] = np.stack([np.linalg.norm(x, axis=1) for x in (whole, coded, rest)], axis=1)
    return bits.view(np.uint64), lengths


def intervals(a: Coded, b: Coded) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the inner product of each row of ``a`` with each row of ``b``."""
    size = a.whole.shape[1]
    estimate = np.zeros((len(a.ids), len(b.ids)))
    for i in range(CODES):
        for j in range(CODES):
            differ = sum(np.bitwise_count(x[:, None] ^ y[None, :]).astype(np.float64) for x, y in zip(a.bits[:, i].T, b.bits[:, j].T, strict=True))
            estimate += (size - 2 * differ) * a.lengths[:, i, None] * b.lengths[None, :, j]
    (whole, coded, rest), (_, _, others) = a.lengths[:, CODES:].T, b.lengths[:, CODES:].T
    # What the codes leave out, and a little more for rounding.
    reach = np.outer(coded, others) + np.outer(rest, b.lengths[:, CODES]) + 1e-9 * np.outer(whole, b.lengths[:, CODES]) + 1e-6
    return estimate - reach, estimate + reach


@dataclass
class Questions:
    """What is asked of an anchor: the best ``keep`` rows with a score from ``low`` to ``high``, of its own label or of others."""

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    keep: int
    same_label: bool


def best(question: np.ndarray, score: np.ndarray, row: np.ndarray, keep: int) -> np.ndarray:
    """Places of the ``keep`` highest scores of each question; smaller ids win ties."""
    order = np.lexsort((row, -score, question))
    sorted_ = question[order]
    first = np.searchsorted(sorted_, sorted_, "left")
    return order[np.arange(len(order)) - first < keep]


def answer(anchors: Coded, asked: Questions, chunks: Iterator[Coded]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The question, score and row id of the best rows among ``chunks`` for every question."""
    found = tuple(np.zeros(0, np.int64) for _ in range(3))
    order = np.argsort(asked.anchor, kind="stable")
    first = np.searchsorted(asked.anchor[order], np.arange(len(anchors.ids) + 1))
    highest = np.full(len(anchors.ids), -np.inf)
    np.maximum.at(highest, asked.anchor, asked.high)
    for rows in chunks:
        # Questions with enough answers only take rows that are as good as the worst of these.
        least = asked.low.astype(np.float64)
        full = np.flatnonzero(np.bincount(found[0], minlength=len(least)) >= asked.keep)
        worst = np.full(len(least), np.inf)
        np.minimum.at(worst, found[0], found[1])
        least[full] = np.maximum(least[full], worst[full])
        lowest = np.full(len(anchors.ids), np.inf)
        np.minimum.at(lowest, asked.anchor, least)
        low, high = intervals(anchors, rows)
        possible = (high >= lowest[:, None]) & (low <= highest[:, None])
        possible &= (anchors.labels[:, None] == rows.labels[None, :]) == asked.same_label
        a, r = np.nonzero(possible & (anchors.ids[:, None] != rows.ids[None, :]))
        score = np.einsum("ij,ij->i", anchors.whole[a], rows.whole[r])
        good = (score >= lowest[a]) & (score <= highest[a])
        a, r, score = a[good], r[good], score[good]
        # Each pair that is left meets all questions of its anchor.
        times = first[a + 1] - first[a]
        pair = np.repeat(np.arange(len(a)), times)
        question = order[np.arange(len(pair)) - np.repeat(np.cumsum(times) - times, times) + first[a][pair]]
        score = score[pair]
        fits = (score >= least[question]) & (score <= asked.high[question])
        new = (question[fits], score[fits], rows.ids[r[pair[fits]]])
        found = tuple(np.concatenate(x) for x in zip(found, new, strict=True))
        kept = best(*found, asked.keep)
        found = tuple(x[kept] for x in found)
    return found


def unpack(table: pa.Table | pa.RecordBatch, size: int) -> Coded:
    """The rows of the index that have ``size`` components."""
    table = table.filter(pa.array(np.array(table["size"]) == size))
    whole, bits, lengths = (
        np.frombuffer(b"".join(table[c].to_pylist()), kind).reshape(len(table["size"]), *shape)
        for c, kind, shape in (("whole", np.int32, (size,)), ("bits", np.uint64, (CODES, -(-size // 64))), ("lengths", np.float64, (CODES + 3,)))
    )
    return Coded(np.array(table["id"]), np.array(table["label"]), whole.astype(np.int64), bits, lengths)


def index_vectors(vectors: DataFrame, anchors: Column, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """Codes of all usable rows, written to the shared checkpoint folder."""
    x = F.col(vector_col).cast("array<double>")
    usable = F.coalesce((F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False))
    rows = vectors.where(usable & F.col(label_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"), F.coalesce(anchors, F.lit(False)).alias("anchor"), F.size(x).alias("size"), x.alias("vector")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array(batch.column(3))
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                exact = np.array(part.column(4).to_pylist(), np.float64)
                whole = np.clip(np.floor(scale * exact), -LARGEST, LARGEST)
                made = (whole.astype(np.int32), *encode(whole))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:4], *(pa.array([v.tobytes() for v in m], pa.binary()) for m in made)],
                    names=["id", "label", "anchor", "size", "whole", "bits", "lengths"],
                )

    return cut_lineage(rows.mapInArrow(run, INDEX))


def search(index: DataFrame, anchors: Coded, asked: Questions) -> DataFrame:
    """Rows ``(question, rank, score, id)``: the answers to all questions from the whole index, ranks from 1."""
    size, step = anchors.whole.shape[1], max(1, PAIRS // len(anchors.ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chunks() -> Iterator[Coded]:
            for batch in batches:
                rows = unpack(batch, size)
                for start in range(0, len(rows.ids), step):
                    yield rows.part(slice(start, start + step))

        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in answer(anchors, asked, chunks())], names=["question", "score", "id"])

    found = index.where(F.col("size") == size).mapInArrow(run, "question long, score long, id long")
    rank = F.row_number().over(Window.partitionBy("question").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= asked.keep)


def hard_negatives(
    vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, scale: int = 256,
) -> DataFrame:
    """Rows ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Components are multiplied by ``scale`` and rounded down, and a score is the
    inner product of two such vectors.  The ``positives`` best rows with an
    anchor's label are its positives.  For each, the ``negatives`` best rows of
    other labels are returned whose score is at least ``least`` and at most
    ``most`` hundredths of the positive's; ranks begin at 1.  Smaller ids win ties.
    ``anchors`` says which rows are anchors.

    Rows without a label or with a null, empty or non-finite vector take no
    part.  Vectors are compared with those of equal length.  Repeated rows
    count one by one, but no row with the anchor's id answers it.  Scaled components are held within
    2**24, so that scores of up to 2**14 components are exact.
    """
    spark = vectors.sparkSession
    index = index_vectors(vectors, anchors, id_col, vector_col, label_col, scale)
    chosen = cut_lineage(index.where("anchor").withColumn("number", F.monotonically_increasing_id()))
    folder = scratch_dir(spark, "negatives")
    spark.createDataFrame([], FOUND).write.parquet(f"{folder}/0")
    written = 1
    for size, count in chosen.groupBy("size").count().collect():
        blocks = -(-count // max(1, min(BLOCK_ANCHORS, BLOCK_BYTES // (8 * size))))
        of_size = chosen.where(F.col("size") == size)
        for block in range(blocks):
            asking = unpack(of_size.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == block).drop("number").toArrow(), size)
            if not len(asking.ids):
                continue
            every = np.arange(len(asking.ids))
            limits = np.full(len(every), np.iinfo(np.int64).max)
            pairs = search(index, asking, Questions(every, -limits, limits, positives, True)).orderBy("question", "rank").toArrow()
            if not len(pairs):
                continue
            anchor, score, positive = (np.array(pairs[c]) for c in ("question", "score", "id"))
            # Bounds in whole numbers: rounded up below and down above.
            asked = Questions(anchor, -(-least * score // 100), most * score // 100, negatives, False)
            names = spark.createDataFrame(pa.table({"question": np.arange(len(anchor)), "anchor_id": asking.ids[anchor], "positive_id": positive, "positive_score": score}))
            found = search(index, asking, asked).join(F.broadcast(names), "question")
            found.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).write.parquet(f"{folder}/{written}")
            written += 1
    return spark.read.schema(FOUND).parquet(*(f"{folder}/{i}" for i in range(written)))
