"""Corpus-wide counts of hashed items, for texts that are grouped into blocks.

A block of texts sends each of its distinct items once, with its count, to the
range of hashes that the item belongs to, and gets the count in the whole
corpus back.  So an item that occurs everywhere reaches its range as often as
there are blocks, not texts, and no table of all items has to fit anywhere.

In a large corpus a block would have few items for each of very many ranges.
There the counts take two steps: blocks form teams, a team adds up what its
blocks send to a stretch of neighbouring ranges, and only the sums go on.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.common import cut_lineage

BLOCK_BYTES = 4_000_000
RANGE_BYTES = 8_000_000
LOW_BITS = np.uint64(40)
MOST_RANGES = 1024


def planes(numbers: np.ndarray, size: int | None = None) -> bytes:
    """The low ``size`` bytes of each number, first bytes first, which compresses well; by default as many as the largest needs."""
    size = size or max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    return np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T).tobytes()


def from_planes(data: bytes, size: int) -> np.ndarray:
    columns = np.frombuffer(data, np.uint8).reshape(size, -1)
    wide = np.zeros((columns.shape[1], 8), np.uint8)
    wide[:, :size] = columns.T
    return wide.view("<u8").ravel()


def in_blocks(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """Rows ``(id, text, block)`` and the number of ranges for their items; null texts are empty.

    Rows with one id or one text are spread over blocks, unless both are equal.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    place = F.xxhash64("id", F.length("text"), F.substring("text", -40, 40))
    return rows.withColumn("block", F.pmod(place, F.lit(size // BLOCK_BYTES + 1))), size // RANGE_BYTES + 1


def stretch_of(ranges: int) -> int:
    """How many neighbouring ranges a block sends its items to at once."""
    return 1 if ranges <= MOST_RANGES else math.isqrt(ranges - 1) + 1


def key_bytes(stretch: int) -> int:
    """Bytes of a key that is counted from the beginning of its stretch."""
    return (int(LOW_BITS) + (stretch - 1).bit_length() + 7) // 8


def cut(keys: np.ndarray, stretch: int) -> list[tuple[int, slice]]:
    """The stretches of ranges that sorted ``keys`` belong to, and where the keys of each lie."""
    numbers, starts = np.unique((keys >> LOW_BITS) // np.uint64(stretch), return_index=True)
    ends = np.append(starts, len(keys))[1:]
    return [(n, slice(a, b)) for n, a, b in zip(numbers.tolist(), starts.tolist(), ends.tolist(), strict=True)]


def parcels(sender: int, keys: np.ndarray, counts: np.ndarray, stretch: int) -> pa.Table:
    """A row for each stretch that sorted ``keys`` belong to."""
    parts = cut(keys, stretch)
    return pa.table({
        "range": pa.array([n for n, _ in parts], pa.int64()), "block": pa.array([sender] * len(parts), pa.int64()),
        "items": pa.array([planes(keys[p] - np.uint64((n * stretch) << int(LOW_BITS)), key_bytes(stretch)) for n, p in parts], pa.binary()),
        "counts": pa.array([planes(counts[p]) for _, p in parts], pa.binary()),
    })


def add_up(parcels: pa.Table, stretch: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The distinct keys of parcels for one stretch, their summed counts, and the place of each parcel's keys among them."""
    lists = [from_planes(s, key_bytes(stretch)) for s in parcels["items"].to_pylist()]
    counts = np.concatenate([from_planes(c, len(c) // len(keys)) for c, keys in zip(parcels["counts"].to_pylist(), lists, strict=True)])
    keys, place = np.unique(np.concatenate(lists), return_inverse=True)
    sums = np.bincount(place, weights=counts).astype(np.uint64)
    return keys, sums, np.split(place, np.cumsum([len(x) for x in lists])[:-1])


def opened(answers: pa.Table, sizes: list[int]) -> np.ndarray:
    """Totals of all keys in their order, from answers for stretches that hold so many keys."""
    totals = answers.sort_by("range")["totals"].to_pylist()
    return np.concatenate([np.zeros(0, np.uint64), *(from_planes(t, len(t) // n) for t, n in zip(totals, sizes, strict=True))])


class Items:
    """The distinct hashed items of a block, in the order of their ranges.

    Items with hash 0 are no items and count 0.  A range takes the hashes with
    one remainder and keeps 40 other bits of each; both make up an item's key.
    """

    def __init__(self, hashes: np.ndarray, ranges: int):
        distinct, self.place, self.counts = np.unique(hashes, return_inverse=True, return_counts=True)
        self.counts[distinct == 0] = 0
        keys = (distinct >> LOW_BITS) % np.uint64(ranges) << LOW_BITS | distinct & np.uint64((1 << int(LOW_BITS)) - 1)
        self.order = np.argsort(keys, kind="stable")
        self.keys, self.stretch = keys[self.order], stretch_of(ranges)

    def corpus_counts(self, answers: pa.Table) -> np.ndarray:
        """The count of each item given to the constructor, in its order."""
        totals = np.zeros(len(self.order), np.int64)
        totals[self.order] = opened(answers, [p.stop - p.start for _, p in cut(self.keys, self.stretch)])
        return totals[self.place]


def count_in_corpus(blocks: DataFrame, hashes: Callable[[list[str]], np.ndarray], ranges: int) -> DataFrame:
    """Rows ``(block, range, totals)``, from which ``Items.corpus_counts`` takes the counts of a block's items.

    With n ranges beyond 1,024, a block sends rows to about sqrt(n) stretches
    of ranges, and so does each team of sqrt(n) blocks for every block in it.
    """
    stretch = stretch_of(ranges)
    parcel, answer = "range long, block long, items binary, counts binary", "block long, range long, totals binary"

    def send(block: pa.Table) -> pa.Table:
        items = Items(hashes(block["text"].to_pylist()), ranges)
        return parcels(block["block"][0].as_py(), items.keys, items.counts[items.order], stretch)

    def total(part: pa.Table) -> pa.Table:
        _, sums, places = add_up(part, 1)
        return pa.table({"block": part["block"], "range": part["range"], "totals": pa.array([planes(sums[p]) for p in places], pa.binary())})

    sent = blocks.groupBy("block").applyInArrow(send, parcel)
    if stretch == 1:
        return sent.groupBy("range").applyInArrow(total, answer)

    def merge(part: pa.Table) -> pa.Table:
        keys, sums, _ = add_up(part, stretch)
        first = np.uint64((part["range"][0].as_py() * stretch) << int(LOW_BITS))
        return parcels(part["block"][0].as_py() // stretch, keys + first, sums, 1)

    def hand_back(part: pa.Table, answers: pa.Table) -> pa.Table:
        keys, _, places = add_up(part, stretch)
        sums = opened(answers, [p.stop - p.start for _, p in cut(keys, 1)])
        return pa.table({"block": part["block"], "range": part["range"], "totals": pa.array([planes(sums[p]) for p in places], pa.binary())})

    sent = cut_lineage(sent)
    of_team = [F.floor(F.col("block") / stretch).alias("team"), F.col("range").alias("part")]
    totals = sent.groupBy(*of_team).applyInArrow(merge, parcel).groupBy("range").applyInArrow(total, answer)
    to_team = [F.col("block").alias("team"), F.floor(F.col("range") / stretch).alias("part")]
    return sent.groupBy(*of_team).cogroup(totals.groupBy(*to_team)).applyInArrow(hand_back, answer)
