"""Packing documents into training sequences of a fixed length with little waste.

Only documents longer than a sequence are cut.  Full pieces are sequences of
their own; the others are dealt evenly into groups of bounded size, and each
group is packed by one task: every piece starts in the fullest sequence that
still holds it, then a local search works on the underfull sequences.  It
moves pieces, exchanges one for one and two for one, always so that the sum of
squared fills rises, until sequences run empty.  A group wastes at most about
one sequence, so the waste does not grow with the size of the corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.common import cut_lineage

GROUP_ROWS = 20_000


def cut_pieces(encoded: DataFrame, capacity: int, id_col: str = "doc_id", end_id: int = 0) -> DataFrame:
    """Rows ``(id_col, piece, start, length, ids)`` from packed ids, each text followed by ``end_id``.

    A text of more than ``capacity`` ids is cut into full pieces after a first
    one that may be shorter.  Null ids count as none, which leaves ``end_id``.
    """
    ids = F.concat(F.coalesce("ids", F.lit(b"")), F.lit(int(end_id).to_bytes(4, "little")))
    total = F.length("ids") / 4
    first = F.pmod(F.col("total") - 1, F.lit(capacity)) + 1
    piece = lambda i: F.struct(
        i.cast("int").alias("piece"),
        F.when(i == 0, F.lit(0)).otherwise(F.col("first") + (i - 1) * capacity).cast("long").alias("start"),
        F.when(i == 0, F.col("first")).otherwise(F.lit(capacity)).cast("long").alias("length"),
    )
    cut = lambda p: F.struct(
        p["piece"], p["start"], p["length"],
        F.col("ids").substr((p["start"] * 4 + 1).cast("int"), (p["length"] * 4).cast("int")).alias("ids"),
    )
    counts = F.sequence(F.lit(0), F.ceil(F.col("total") / capacity).cast("int") - 1)
    return (
        encoded.select(id_col, ids.alias("ids"))
        .withColumn("total", total.cast("long"))
        .withColumn("first", first)
        .select(id_col, F.inline(F.transform(F.transform(counts, piece), cut)))
    )


class Bins:
    """Sequences being filled; the gap of a sequence is the room left in it."""

    def __init__(self, lengths: Sequence[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.items: list[list[int]] = []
        self.gap: list[int] = []
        self.by_gap: dict[int, set[int]] = defaultdict(set)
        self.gaps = 0  # bit g is set when some sequence has gap g

    def _set_gap(self, b: int, gap: int) -> None:
        old = self.gap[b]
        self.by_gap[old].discard(b)
        if not self.by_gap[old]:
            self.gaps &= ~(1 << old)
        self.gap[b] = gap
        self.by_gap[gap].add(b)
        self.gaps |= 1 << gap

    def tightest(self, length: int, without: int = -1) -> int:
        """The fullest sequence with room for ``length``, or -1."""
        gaps = self.gaps >> length
        while gaps:
            low = (gaps & -gaps).bit_length() - 1
            for b in self.by_gap[length + low]:
                if b != without:
                    return b
            gaps &= gaps - 1
        return -1

    def add(self, item: int, b: int) -> None:
        if b < 0:
            b = len(self.items)
            self.items.append([])
            self.gap.append(self.capacity)
            self.by_gap[self.capacity].add(b)
            self.gaps |= 1 << self.capacity
        self.items[b].append(item)
        self._set_gap(b, self.gap[b] - self.lengths[item])

    def take(self, item: int, b: int) -> None:
        self.items[b].remove(item)
        self._set_gap(b, self.gap[b] + self.lengths[item])

    def fewest(self) -> int:
        """A lower bound of the number of sequences."""
        return -(-sum(self.lengths) // self.capacity)

    def used(self) -> int:
        return len(self.items) - len(self.by_gap[self.capacity])

    def improve(self, b: int) -> bool:
        """Make one change that takes length out of ``b`` and fills a fuller sequence; False if there is none."""
        own = sorted(self.items[b], key=self.lengths.__getitem__, reverse=True)
        for x in own:
            to = self.tightest(self.lengths[x], without=b)
            if to >= 0 and self.gap[to] <= self.gap[b]:
                self.take(x, b)
                self.add(x, to)
                return True
        pairs = [(x,) for x in own] + [(x, y) for i, x in enumerate(own) for y in own[i + 1 :]]
        for to in [t for g in sorted(self.by_gap) if 0 < g <= self.gap[b] for t in self.by_gap[g] if t != b]:
            room = self.gap[to]
            # Longest first: the pieces that leave ``b`` replace a shorter one and fit into its room.
            for out in self.items[to]:
                for into in pairs:
                    gain = sum(self.lengths[x] for x in into) - self.lengths[out]
                    if 0 < gain <= room:
                        for x in into:
                            self.take(x, b)
                        self.take(out, to)
                        for x in into:
                            self.add(x, to)
                        self.add(out, b)
                        return True
        return False


def pack_lengths(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Item numbers of each sequence, for items of the given lengths (1 to ``capacity``)."""
    bins = Bins(lengths, capacity)
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        bins.add(item, bins.tightest(lengths[item]))
    fewest = bins.fewest()
    while bins.used() > fewest:
        emptiest = max((b for b, items in enumerate(bins.items) if items), key=bins.gap.__getitem__)
        if not bins.improve(emptiest):
            break
    return [items for items in bins.items if items]


def pack_pieces(pieces: DataFrame, capacity: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each piece in its sequence.

    ``pieces`` needs a ``length`` from 1 to ``capacity``.  Its rows are kept as
    they are, repeated ones included, and written once to the checkpoint
    folder, so leave out columns that are not needed in the result.
    """
    clash = {"sequence_id", "offset", "pack_group"} & set(pieces.columns)
    pieces = cut_lineage(pieces.drop(*clash).withColumn("pack_group", F.monotonically_increasing_id()))
    full = pieces.where(F.col("length") == capacity)
    rest = pieces.where(F.col("length") < capacity)
    groups = max(1, round(rest.count() / group_rows))

    def pack(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_pylist()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for number, items in enumerate(pack_lengths(lengths, capacity)):
            place = 0
            for i in items:
                sequence[i], offset[i] = number, place
                place += lengths[i]
        # Odd numbers here, even ones for full pieces.
        sequence = ((group["pack_group"][0].as_py() << 32) + sequence) * 2 + 1
        return group.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema) + ", sequence_id long, offset long"
    packed = (
        rest.withColumn("pack_group", F.pmod(F.xxhash64("pack_group"), F.lit(groups)))
        .groupBy("pack_group")
        .applyInArrow(pack, schema)
    )
    alone = full.withColumn("sequence_id", F.col("pack_group") * 2).withColumn("offset", F.lit(0).cast("long"))
    return packed.unionByName(alone).drop("pack_group")
