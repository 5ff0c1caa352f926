"""Removal of lines that many documents repeat, such as notices and menus.

Lines are known by a hash.  Counts of all hashes are kept in sorted runs, and
documents come in batches: a new batch is anti-joined with the runs, which
leaves out lines already known to be common, and what is left becomes a run of
its own.  When a level has several runs they are merged into one of the next
level, so a hash is rewritten as often as the logarithm of the number of
batches, and a later batch never reads the texts of earlier ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.common import cut_lineage, keyed_schema, slices
from rowtide.session import scratch_dir

BATCHES = 4
RUNS_PER_LEVEL = 2
SPACE = b" \t\n\x0b\x0c\r"
# Bytes that continue a character in UTF-8.
CONTINUATION = bytes(range(0x80, 0xC0))


def line_key(line: bytes, least_chars: int) -> bytes | None:
    """A hash of the line without outer white space and with A-Z as a-z; none if fewer than ``least_chars`` are left."""
    line = line.strip(SPACE).lower()
    if len(line) < least_chars or len(line.translate(None, CONTINUATION)) < least_chars:
        return None
    return xxhash.xxh3_128_digest(line)


class LineRuns:
    """How many documents hold each line, and the last of them, in levels of sorted runs below ``folder``.

    Rows are ``(line, n_docs, last_id)``.  A run is written once and never
    changed.  Counts of common lines are lower bounds: once a line is in
    ``enough`` documents, it is only written again with a greater ``last_id``.
    """

    def __init__(self, folder: str, enough: int):
        self.folder, self.enough = folder, enough
        self.levels: list[list[DataFrame]] = []
        self.written = 0

    def _write(self, rows: DataFrame) -> DataFrame:
        path = f"{self.folder}/run-{self.written}"
        self.written += 1
        rows.sortWithinPartitions("line").write.parquet(path)
        return rows.sparkSession.read.parquet(path)

    @staticmethod
    def _merge(runs: list[DataFrame]) -> DataFrame:
        merged = runs[0]
        for run in runs[1:]:
            merged = merged.unionByName(run)
        return merged.groupBy("line").agg(F.sum("n_docs").alias("n_docs"), F.max("last_id").alias("last_id"))

    def add(self, lines: DataFrame) -> None:
        """Take in a batch of new documents, given as rows ``(id, line)`` with each line of a document once."""
        counts = lines.groupBy("line").agg(F.count("*").alias("n_docs"), F.max("id").alias("last_id"))
        for run in (r for level in self.levels for r in level):
            common = run.where(F.col("n_docs") >= self.enough).select(F.col("line").alias("known"), F.col("last_id").alias("known_id"))
            settled = F.col("last_id").isNull() | F.coalesce(F.col("last_id") <= F.col("known_id"), F.lit(False))
            counts = counts.join(common, (F.col("line") == F.col("known")) & settled, "left_anti")
        run, level = self._write(counts), 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < RUNS_PER_LEVEL:
                return
            run = self._write(self._merge(self.levels[level]))
            self.levels[level] = []
            level += 1

    def common(self) -> DataFrame:
        """Rows ``(line, last_id)`` of the lines in ``enough`` documents or more."""
        return self._merge([r for level in self.levels for r in level]).where(F.col("n_docs") >= self.enough).select("line", "last_id")


def drop_common_lines(
    docs: DataFrame, least_chars: int = 40, least_docs: int = 5, id_col: str = "doc_id", text_col: str = "text", batches: int = BATCHES
) -> DataFrame:
    """Rows ``(id_col, n_lines, n_dropped, kept)``, one for each row of ``docs``.

    Lines of ``least_chars`` characters or more that ``least_docs`` documents
    hold are dropped everywhere but in the document with the largest id that
    holds them.  Outer white space and the case of A-Z do not matter.  Every
    row counts as a document, and those with the last id all keep the line; a
    null id comes before all others.  ``kept`` is the remaining lines joined by
    line breaks; a null text is one empty line.  Lines are compared by 128-bit
    hashes.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "lines")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [{k for line in text.split(b"\n") if (k := line_key(line, least_chars))} for text in batch.column(1).to_pylist()]
            owner = pa.array([i for i, keys in enumerate(found) for _ in keys], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(owner), pa.array([k for keys in found for k in keys], pa.binary())], names=["id", "line"])

    lines = rows.mapInArrow(find, keyed_schema(rows, "line binary")).withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(batches)).cast("int"))
    lines.write.partitionBy("batch").parquet(f"{folder}/lines")
    lines = spark.read.schema(lines.schema).parquet(f"{folder}/lines")
    runs = LineRuns(f"{folder}/runs", least_docs)
    for number in range(batches):
        runs.add(lines.where(F.col("batch") == number))

    # Written first, so that a line in very many documents can be split over tasks.
    elsewhere = lines.join(cut_lineage(runs.common()), "line").where(~F.col("id").eqNullSafe(F.col("last_id")))
    elsewhere.groupBy("id").agg(F.collect_set("line").alias("dropped")).write.parquet(f"{folder}/dropped")
    # One kind of join at every size: texts are shuffled once.
    dropped = spark.read.parquet(f"{folder}/dropped").withColumnRenamed("id", "of").hint("merge")
    joined = rows.join(dropped, F.col("id").eqNullSafe(F.col("of")), "left").select(F.col("id").alias(id_col), "data", "dropped")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, kept = [], []
            for text, keys in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                split, keys = text.split(b"\n"), set(keys or [])
                left = [line for line in split if line_key(line, least_chars) not in keys] if keys else split
                sizes.append((len(split), len(split) - len(left)))
                kept.append(b"\n".join(left))
            columns = [batch.column(0), *(pa.array([s[i] for s in sizes], pa.int64()) for i in (0, 1)), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, "n_lines", "n_dropped", "kept"])

    made = joined.mapInArrow(remove, keyed_schema(joined, "n_lines long, n_dropped long, kept binary"))
    return made.withColumn("kept", F.col("kept").cast("string"))
