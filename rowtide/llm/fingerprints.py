"""Document fingerprints that tell which paragraphs two versions do not share.

A fingerprint is an invertible Bloom lookup sketch of a text's paragraphs:
every paragraph digest is added to a few cells, each with a count, the
exclusive or of the digests and of their check values.  Subtracting two
sketches cancels what both texts hold; peeling cells that hold a single digest
then recovers all that differ.  If the cells are too few for the differences,
the comparison is repeated with larger sketches.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.common import bounded_sample, keyed_schema, slices
from rowtide.llm.shingles import mix

BASE_CELLS = 18
HASHES = 3
LONGEST_PARAGRAPH = 200
MOST_GROUPS = 65_536
SAMPLE_OF_GROUP = 16
PLACE = np.dtype([("named", np.int64), ("id", np.int64), ("hash", np.int64)])


def paragraphs(text: str) -> list[str]:
    """Lines of ``text``, cut after sentences and after 200 characters where none ends."""
    found = []
    for end in ".!?":
        text = text.replace(end + " ", end + "\n")
    for part in text.split("\n"):
        if len(part) <= LONGEST_PARAGRAPH:
            found.append(part)
        else:
            found.extend(part[i : i + LONGEST_PARAGRAPH] for i in range(0, len(part), LONGEST_PARAGRAPH))
    return found if text else []


@dataclass
class Digests:
    """Paragraph digests of several texts: which text each belongs to, and its 64-bit value."""

    texts: int
    owner: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Digests:
        """The second copy of a paragraph in a text has another digest than the first, and so on."""
        lists = [[xxhash.xxh3_64_intdigest(p) for p in paragraphs(t)] for t in texts]
        owner = np.repeat(np.arange(len(texts)), [len(x) for x in lists])
        value = np.array([v for x in lists for v in x], np.uint64)
        order = np.lexsort((value, owner))
        owner, value = owner[order], value[order]
        first = np.ones(len(value), bool)
        first[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
        place = np.arange(len(value))
        copies = place - np.maximum.accumulate(np.where(first, place, 0))
        return cls(len(texts), owner, mix(value ^ mix(copies.astype(np.uint64), 7), 5))

    def counts(self) -> np.ndarray:
        return np.bincount(self.owner, minlength=self.texts)


class Sketches:
    """Invertible Bloom lookup sketches of several texts, built and peeled together.

    ``part`` is the number of cells that each hash function has in a text's sketch.
    """

    def __init__(self, part: np.ndarray):
        self.part = part
        self.start = np.concatenate([[0], np.cumsum(part * HASHES)])
        self.count = np.zeros(self.start[-1], np.int32)
        self.digests = np.zeros(self.start[-1], np.uint64)
        self.checks = np.zeros(self.start[-1], np.uint64)

    def add(self, owner: np.ndarray, value: np.ndarray, signs: np.ndarray) -> None:
        checks, part = mix(value, 1), self.part[owner]
        for i in range(HASHES):
            at = self.start[owner] + i * part + (mix(value, 2 + i) % part.astype(np.uint64)).astype(np.int64)
            np.add.at(self.count, at, signs)
            np.bitwise_xor.at(self.digests, at, value)
            np.bitwise_xor.at(self.checks, at, checks)

    @classmethod
    def of(cls, digests: Digests, part: np.ndarray) -> Sketches:
        made = cls(part)
        made.add(digests.owner, digests.value, np.ones(len(digests.value), np.int32))
        return made

    def packed(self) -> list[str]:
        """Each text's cells as printable characters."""
        cells = [x.astype(kind).view(np.uint8).reshape(len(x), -1) for x, kind in ((self.count, "<i4"), (self.digests, "<u8"), (self.checks, "<u8"))]
        rows = np.hstack(cells)
        return [base64.b64encode(rows[a:b].tobytes()).decode() for a, b in zip(self.start[:-1], self.start[1:], strict=True)]

    def minus(self, other: Sketches) -> Sketches:
        rest = Sketches(self.part)
        rest.count = self.count - other.count
        rest.digests, rest.checks = self.digests ^ other.digests, self.checks ^ other.checks
        return rest

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Texts, digests and signs of all recovered entries, and which texts are recovered whole."""
        of_cell = np.repeat(np.arange(len(self.part)), self.part * HASHES)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int32))]
        while True:
            at = np.flatnonzero(np.abs(self.count) == 1)
            at = at[self.checks[at] == mix(self.digests[at], 1)]
            if not len(at):
                break
            # One digest may be alone in several cells of its text.
            at = at[np.unique(self.digests[at] ^ mix(of_cell[at].astype(np.uint64), 9), return_index=True)[1]]
            found.append((of_cell[at], self.digests[at], self.count[at]))
            self.add(of_cell[at], found[-1][1], -found[-1][2])
        left = np.bincount(of_cell[(self.count != 0) | (self.digests != 0)], minlength=len(self.part))
        return *(np.concatenate(x) for x in zip(*found, strict=True)), left == 0


def differing_digests(a: Digests, b: Digests) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What the texts in ``a`` and ``b`` do not share, pair by pair: text numbers, digests, and 1 for ``a`` or -1 for ``b``.

    Pairs whose small sketches do not give all their differences are compared
    again with sketches large enough for all their paragraphs, and with twice
    as many cells if that should fail.
    """
    part = np.full(a.texts, BASE_CELLS // HASHES)
    open_, found = np.ones(a.texts, bool), []
    while open_.any():
        number = np.cumsum(open_) - 1
        chosen = [Digests(int(open_.sum()), number[d.owner[keep]], d.value[keep]) for d in (a, b) for keep in [open_[d.owner]]]
        texts = np.flatnonzero(open_)
        owner, value, sign, whole = Sketches.of(chosen[0], part[texts]).minus(Sketches.of(chosen[1], part[texts])).peel()
        keep = whole[owner]
        found.append((texts[owner[keep]], value[keep], sign[keep]))
        open_[texts[whole]] = False
        part = np.maximum(part * 2, (a.counts() + b.counts()) * 2 // HASHES + 4)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, int),) * 3


def likeness(a: Digests, b: Digests) -> np.ndarray:
    """The share of paragraphs that two texts have in common, pair by pair; 1 for two texts without any."""
    total = a.counts() + b.counts()
    differing = np.bincount(differing_digests(a, b)[0], minlength=a.texts)
    return 1 - differing / np.maximum(total, 1)


def compare_fingerprints(texts: DataFrame, id_col: str, text_col: str, others: list[str]) -> DataFrame:
    """Fingerprints of a text and of other texts in the same row, and how alike they are.

    Rows ``(id_col, fingerprint)`` and, for each column ``x`` in ``others``,
    ``x_fingerprint`` and ``near_x`` (0 to 1).  Null texts count as empty.
    Equal texts have equal fingerprints and likeness 1.
    """
    names = ["fingerprint", *(n for x in others for n in (f"{x}_fingerprint", f"near_{x}"))]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            digests = [Digests.of([t or "" for t in c.to_pylist()]) for c in batch.columns[1:]]
            base = np.full(batch.num_rows, BASE_CELLS // HASHES)
            prints = [Sketches.of(d, base).packed() for d in digests]
            columns = [prints[0]]
            for own, theirs in zip(prints[1:], digests[1:], strict=True):
                columns += [own, likeness(digests[0], theirs)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names=[id_col, *names])

    rows = texts.select(id_col, text_col, *others)
    kinds = [f"`{n}` {'double' if n.startswith('near_') else 'string'}" for n in names]
    return rows.mapInArrow(compare, keyed_schema(rows, ", ".join(kinds)))


def choose_edges(rows: DataFrame, groups: int) -> np.ndarray:
    """Places at which about ``groups`` groups of equally many rows begin, from a sample of 16 rows for each; descending."""
    sample = bounded_sample(rows.select("place"), "place", groups * SAMPLE_OF_GROUP).distinct().collect()
    places = np.sort(np.array([tuple(r.place) for r in sample], PLACE))[::-1]
    return places[SAMPLE_OF_GROUP - 1 :: SAMPLE_OF_GROUP]


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_rows: int = 4_000) -> DataFrame:
    """Rows ``(id_col, text_col, next_text)``: the text that follows in descending order of integer ids.

    After the last row comes the first.  Rows with equal ids follow in the
    order of a hash of their texts, null ids come last.  The rows are put into
    at most 65,536 groups of successive ids and hashes, whose edges come from a
    sample, so their sizes do not depend on how the ids are spread.  The text of
    a row moves once, with a copy of each group's first row for the group
    before it.  Only rows equal in id and text always share a group.
    """
    place = F.struct(F.col(id_col).isNotNull().cast("long").alias("named"), F.coalesce(F.col(id_col).cast("long"), F.lit(0)).alias("id"), F.xxhash64(text_col).alias("hash"))
    rows = docs.select(F.col(id_col).alias("own_id"), F.col(text_col).alias("own_text"), place.alias("place"))
    first, total = rows.agg(F.max("place"), F.count("*")).first()
    edges = choose_edges(rows, min(MOST_GROUPS, total // group_rows)) if total > group_rows else np.zeros(0, PLACE)
    firsts = np.unique(np.append(edges, np.array([tuple(first)] if first else [], PLACE)))

    @F.pandas_udf("group int, before int")
    def find_groups(places: pd.DataFrame) -> pd.DataFrame:
        own = np.rec.fromarrays([places[c].to_numpy() for c in PLACE.names], dtype=PLACE)
        group = np.searchsorted(firsts, own)
        # The first row of a group also ends the group before it, which is the next in ascending order.
        before = np.where(firsts[group] == own, (group + 1) % len(firsts), -1)
        return pd.DataFrame({"group": group, "before": before})

    placed = rows.withColumn("found", find_groups("place"))
    own = F.struct(F.col("found.group").alias("group"), F.lit(False).alias("copy"))
    extra = F.struct(F.col("found.before").alias("group"), F.lit(True).alias("copy"))
    dealt = placed.select("own_id", "own_text", "place", F.inline(F.when(F.col("found.before") < 0, F.array(own)).otherwise(F.array(own, extra))))
    order = Window.partitionBy("group").orderBy("copy", F.desc("place"))
    following = dealt.withColumn("next_text", F.lead("own_text").over(order))
    return following.where(~F.col("copy")).select(F.col("own_id").alias(id_col), F.col("own_text").alias(text_col), "next_text")
