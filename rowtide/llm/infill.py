"""Fill-in-the-middle training texts, and the way back to the original.

A text is cut into prefix, middle and suffix at line ends.  A sentinel goes
before each part, and two neighbouring segments are exchanged, so that the
middle comes last and a model learns to write it from what surrounds it.  The
exchange is a rotation by three reversals within one buffer, and undoing it
restores the text to the byte.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.common import keyed_schema, slices

# What stands before the prefix, the suffix and the middle.
SENTINELS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


def exchange(data: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange the neighbouring segments ``data[start:middle]`` and ``data[middle:end]`` in place."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        data[a:b] = data[a:b][::-1]


def rearrange(text: bytes, first: int, second: int, form: str, marks: tuple[bytes, ...]) -> bytes:
    """``text``, cut at the offsets ``first`` and ``second``, with sentinels and in the order of ``form``."""
    prefix, suffix, middle = marks
    data = bytearray(text)
    for at, mark in ((second, suffix), (first, middle), (0, prefix)):
        data[at:at] = mark
    cut = len(prefix) + first
    tail = cut + len(middle) + second - first
    exchange(data, cut if form == PREFIX_FIRST else 0, tail, len(data))
    return bytes(data)


def restore(output: bytes, form: str, marks: tuple[bytes, ...]) -> bytes:
    """The text from which ``rearrange`` made ``output``."""
    if form == PLAIN:
        return output
    prefix, suffix, middle = marks
    data = bytearray(output)
    start = data.index(suffix)
    after = data.index(middle if form == PREFIX_FIRST else prefix, start + len(suffix))
    exchange(data, start, after, len(data))
    tail = start + len(data) - after
    cut = start if form == PREFIX_FIRST else data.index(middle)
    for at, mark in ((tail, suffix), (cut, middle), (0, prefix)):
        del data[at : at + len(mark)]
    return bytes(data)


def line_ends(text: bytes) -> np.ndarray:
    """Where each line of ``text`` ends, its line break included; 0 comes first."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return np.concatenate([[0], ends, [len(text)] if text and text[-1:] != b"\n" else []]).astype(np.int64)


def characters(data: bytes) -> int:
    """How many code points a piece of UTF-8 holds."""
    return len(data) - int(np.count_nonzero((np.frombuffer(data, np.uint8) & 0xC0) == 0x80))


def encoded_marks(sentinels: tuple[str, str, str]) -> tuple[bytes, ...]:
    """The sentinels in UTF-8, if none can begin inside another or where text and sentinel meet."""
    marks = tuple(s.encode() for s in sentinels)
    if not all(marks) or len(set(marks)) < 3 or any(m[:1] in other[1:] for m in marks for other in marks):
        raise ValueError("sentinels must differ and begin with a character that comes nowhere else in them")
    return marks


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 100, suffix_first: int = 50,
    seed: int = 7, sentinels: tuple[str, str, str] = SENTINELS,
) -> DataFrame:
    """Rows ``(id_col, n_lines, form, prefix_chars, middle_chars, output)``, one for each row of ``docs``.

    ``percent`` of the texts are rearranged, and of these ``suffix_first``
    hundredths begin with the suffix (form ``spm``), the others with the prefix
    (``psm``).  Cuts and forms depend on ``seed`` and the id alone, so repeated
    ids are cut by the same draws and a null id has draws of its own.  Texts
    that are null or empty or hold a sentinel stay as they are (``plain``, a
    null text as an empty one) and have null sizes.
    """
    marks = encoded_marks(sentinels)
    rows = docs.select(
        F.col(id_col), F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("name"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data")
    )

    def transform(name: str, text: bytes) -> tuple:
        ends = line_ends(text)
        n = len(ends) - 1
        draws = struct.unpack(">4I", hashlib.sha256(f"{seed}:{name}".encode()).digest()[:16])
        if not text or draws[2] % 100 >= percent or any(m in text for m in marks):
            return n, PLAIN, None, None, text
        first, second = sorted(int(ends[d % (n + 1)]) for d in draws[:2])
        form = SUFFIX_FIRST if draws[3] % 100 < suffix_first else PREFIX_FIRST
        return n, form, characters(text[:first]), characters(text[first:second]), rearrange(text, first, second, form, marks)

    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
    names = [id_col, "n_lines", "form", "prefix_chars", "middle_chars", "output"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            made = zip(*(transform(*row) for row in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)), strict=True)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(made, kinds, strict=True))], names=names)

    made = rows.mapInArrow(run, keyed_schema(rows, "n_lines long, form string, prefix_chars long, middle_chars long, output binary"))
    return made.withColumn("output", F.col("output").cast("string"))


def restore_middle(made: DataFrame, sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """``made``, rows of ``fill_in_middle``, with the original text as ``restored`` instead of ``output``."""
    marks = encoded_marks(sentinels)
    others = F.struct(*(c for c in made.columns if c != "output"))
    rows = made.select(others.alias("row"), "form", F.col("output").cast("binary").alias("output"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [restore(o, f, marks) for f, o in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], names=["row", "restored"])

    return rows.mapInArrow(run, keyed_schema(rows, "restored binary")).select("row.*", F.col("restored").cast("string").alias("restored"))
