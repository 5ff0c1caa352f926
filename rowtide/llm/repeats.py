"""Removal of passages that occur more than once in a corpus, to the byte.

A byte is repeated if it lies in a string of a given length that also starts
somewhere else, in the same text or another.  The length is a number of bytes;
strings of a number of words can count as well.  Two steps find all of them:

1. Texts are cut into phrases at points that depend only on the bytes around
   them, so equal passages are cut alike.  A repeated string always holds a
   whole phrase in its middle, so only places around phrases that occur more
   than once go on.
2. The strings that start at those places are sorted by their hashes, in
   ranges of hashes, and equal neighbours are the repeated ones.

Only the stretches of text around those places are stored and exchanged.  They
are grouped into blocks of bounded size.  A block sends each string at
most once to the range that it belongs to, so a passage in millions of texts
does not gather in one task, and gets back one bit for each string.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.common import cut_lineage, join_checked, keyed_schema, slices, write_out
from rowtide.llm.shingles import BASE, between, mix, prefix_sums, substring_hashes

GRAM = 8
BLOCK_BYTES = 3_000_000
RANGE_STRINGS = 2_000_000
PLACE_BITS = 28
SPANS = "array<struct<start:bigint,end:bigint>>"
LETTERS = mix(np.arange(256, dtype=np.uint64), 5)


def least_places(grams: np.ndarray, width: int) -> np.ndarray:
    """Where the least of each ``width`` successive hashes is; ties go to the first."""
    n = len(grams)
    if n < width:
        return np.zeros(0, np.int64)
    low = np.uint64((1 << PLACE_BITS) - 1)
    key = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    key[:n] = (grams & ~low) | (np.arange(n, dtype=np.uint64) & low)
    rows = key.reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(after[: n - width + 1], before[width - 1 : n])
    return (least & low).astype(np.int64)


def cut_points(grams: np.ndarray, width: int) -> np.ndarray:
    """Places that hold the least of some ``width`` successive hashes."""
    return np.unique(least_places(grams, width))


def word_places(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text start and end; white space of one byte lies between them."""
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = (data == 32) | ((data >= 9) & (data <= 13))
    return np.flatnonzero(gap[:-1] & ~gap[1:]), np.flatnonzero(~gap[:-1] & gap[1:])


def byte_phrases(data: np.ndarray, sums: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the phrases of a text with these prefix sums; the last one has no end and is left out."""
    n = max(0, len(data) - GRAM + 1)
    # A product spreads the grams well enough, as only its high bits are compared.
    grams = np.ndarray((n,), "<u8", data.tobytes(), strides=(1,)) * BASE if n else np.zeros(0, np.uint64)
    cuts = cut_points(grams, (length - GRAM) // 2 - 4)
    if len(cuts) < 2:
        return cuts[:0], np.zeros(0, np.uint64)
    return cuts[:-1], between(sums, cuts[:-1], cuts[1:])


def word_phrases(hashes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The same for phrases of whole words, given the words' hashes; starts are numbers of words."""
    cuts = cut_points(hashes, (words - 1) // 2)
    if len(cuts) < 2:
        return cuts[:0], np.zeros(0, np.uint64)
    return cuts[:-1], substring_hashes(np.arange(len(hashes)), hashes, cuts[:-1], cuts[1:])


def phrases(text: bytes, length: int, words: int | None = None) -> np.ndarray:
    """Hashes of all phrases of ``text``, those of whole words included if ``words`` is given."""
    data = np.frombuffer(text, np.uint8)
    sums = prefix_sums(data, LETTERS)
    found = byte_phrases(data, sums, length)[1]
    if words is None:
        return found
    return np.concatenate([found, word_phrases(between(sums, *word_places(data)), words)[1]])


@dataclass
class MarkedStrings:
    """All strings of some number of words in several texts.

    Each is marked by the hash of a string of half as many words in it.  Equal
    strings have equal marks, and successive strings often share theirs.
    """

    words: int
    hashes: np.ndarray  # of the words of all texts
    owner: np.ndarray  # the text that each word belongs to
    halves: np.ndarray
    starts: np.ndarray  # the first word of each string
    places: np.ndarray  # which half marks it

    def by_text(self, values: np.ndarray, at: np.ndarray, texts: int) -> list[np.ndarray]:
        """``values`` that belong to the words ``at``, in order, for each text."""
        return np.split(values, np.searchsorted(self.owner[at], np.arange(1, texts)))

    def marks(self, texts: int) -> list[np.ndarray]:
        """The marks of each text, once for each place that they are taken from."""
        at = np.unique(self.places)
        return self.by_text(self.halves[at], at, texts)

    def strings(self, marks: list[np.ndarray]) -> list[np.ndarray]:
        """Hashes of the strings of each text that have one of the ``marks`` given for any text."""
        at = self.starts[np.isin(self.halves[self.places], np.concatenate(marks))]
        return self.by_text(substring_hashes(np.arange(len(self.hashes)), self.hashes, at, at + self.words), at, len(marks))


def marked_strings(texts: list[str], words: int) -> MarkedStrings:
    encoded = [t.encode() for t in texts]
    data = np.frombuffer(b" ".join(encoded), np.uint8)
    first, last = word_places(data)
    hashes = between(prefix_sums(data, LETTERS), first, last)
    owner = np.searchsorted(np.cumsum([len(e) + 1 for e in encoded]), first, "right")
    half = (words + 1) // 2
    starts = np.arange(max(0, len(hashes) - half + 1))
    halves = substring_hashes(np.arange(len(hashes)), hashes, starts, starts + half)
    places = least_places(halves, words - half + 1)
    starts = np.flatnonzero(owner[: len(places)] == owner[words - 1 :][: len(places)])
    return MarkedStrings(words, hashes, owner, halves, starts, places[starts])


def hash_rows(batch: pa.RecordBatch, hashes: list[np.ndarray], name: str) -> pa.RecordBatch:
    """A row for each distinct hash of each text: the text's two keys, the hash, and how often it occurs there."""
    found = [np.unique(h, return_counts=True) for h in hashes]
    at = pa.array(np.repeat(np.arange(batch.num_rows), [len(h) for h, _ in found]))
    values, counts = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, int) for i in (0, 1))
    columns = [batch.column(0).take(at), batch.column(1).take(at), pa.array(values.astype(np.uint64).view(np.int64)), pa.array(counts, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, names=["key_a", "key_b", name, "n"])


def around(starts: np.ndarray, hashes: np.ndarray, repeated: np.ndarray, units: int, length: int) -> np.ndarray:
    """Starts of the strings of ``length`` units whose middle phrase is among the ``repeated`` ones."""
    places = np.arange(max(0, units - length + 1))
    if not len(starts) or not len(places):
        return places[:0]
    # The phrase that begins last before the middle lies whole inside the string.
    middle = np.searchsorted(starts, places + length // 2, "right") - 1
    return places[(middle >= 0) & np.isin(hashes, repeated)[middle]]


def runs(places: np.ndarray) -> list[tuple[int, int]]:
    """The first and last of each run of successive numbers."""
    breaks = np.flatnonzero(np.diff(places) > 1)
    return list(zip(places[np.append(0, breaks + 1)].tolist(), places[np.append(breaks, len(places) - 1)].tolist(), strict=True)) if len(places) else []


def stretches(text: bytes, repeated: np.ndarray, length: int, words: int | None = None) -> list[tuple[int, bool, bytes]]:
    """The parts of ``text`` in which strings can repeat: where each begins, whether its strings are of whole words, and its bytes."""
    data = np.frombuffer(text, np.uint8)
    sums = prefix_sums(data, LETTERS)
    places = around(*byte_phrases(data, sums, length), repeated, len(data), length)
    found = [(a, False, text[a : b + length]) for a, b in runs(places)]
    if words is None:
        return found
    first, last = word_places(data)
    places = around(*word_phrases(between(sums, first, last), words), repeated, len(first), words)
    return found + [(int(first[a]), True, text[first[a] : last[b + words - 1]]) for a, b in runs(places)]


def strings_of(part: bytes, of_words: bool, length: int, words: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of all strings in one stretch."""
    data = np.frombuffer(part, np.uint8)
    if not of_words:
        starts = np.arange(len(data) - length + 1)
        return starts, starts + length, substring_hashes(data, LETTERS, starts, starts + length)
    first, last = word_places(data)
    places = np.arange(len(first) - words + 1)
    return first[places], last[places + words - 1], substring_hashes(np.arange(len(first)), substring_hashes(data, LETTERS, first, last), places, places + words)


def covered(starts: np.ndarray, ends: np.ndarray) -> list[dict[str, int]]:
    """Maximal runs of bytes in the given strings."""
    if not len(starts):
        return []
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    breaks = np.flatnonzero(starts[1:] > reach[:-1])
    starts, ends = starts[np.append(0, breaks + 1)], reach[np.append(breaks, len(reach) - 1)]
    return [{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]


def merged(places: list[tuple[np.ndarray, np.ndarray]]) -> list[dict[str, int]]:
    """Maximal runs of bytes in strings given as several pairs of starts and ends."""
    return covered(*(np.concatenate(x) for x in zip(*places, strict=True))) if places else []


def repeated_spans(docs: DataFrame, length: int = 400, text_col: str = "text", words: int | None = None) -> DataFrame:
    """Rows ``(key_a, key_b, spans, word_spans)`` for every distinct text with repeated strings.

    The keys are hashes of the text (see ``with_keys``).  ``spans`` are the
    maximal runs of bytes in repeated strings of ``length`` bytes, as offsets
    into its UTF-8 form, and ``word_spans`` those in strings of ``words`` words.
    """
    keys = ["key_a", "key_b"]
    has_words = F.lit(False) if words is None else F.regexp_count("text", F.lit(r"[^ \t-\r]+")) >= words
    rows = with_keys(docs.select(F.col(text_col).alias("text"))).where((F.octet_length("text") >= length) | has_words)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield hash_rows(batch, [phrases(t.encode(), length, words) for t in batch.column(2).to_pylist()], "phrase")

    found = write_out(rows.select(*keys, "text").mapInArrow(cut, "key_a long, key_b long, phrase long, n long"), "phrases")
    often = found.groupBy("phrase").agg(F.min("key_a").alias("least"), F.max("key_a").alias("most"), F.max("n").alias("n"))
    often = often.where("least < most or n > 1").select("phrase")
    suspect = cut_lineage(found.join(often, "phrase").groupBy(*keys).agg(F.collect_set("phrase").alias("phrases")))

    # Texts of which there are copies are repeated as a whole.
    copied = rows.groupBy(*keys, F.octet_length("text").alias("size"), has_words.alias("has_words")).count().where("count > 1")
    everything = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("size").cast("long").alias("end")))
    of_kind = lambda counts: F.when(counts, everything).otherwise(F.array().cast(SPANS))
    whole = copied.select(*keys, of_kind(F.col("size") >= length).alias("spans"), of_kind(F.col("has_words")).alias("word_spans"))

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [stretches(t.encode(), np.array(p, np.int64).view(np.uint64), length, words) for t, p in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            at = pa.array([i for i, f in enumerate(found) for _ in f], pa.int64())
            columns = [pa.array([s[i] for f in found for s in f], k) for i, k in enumerate((pa.int64(), pa.bool_(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), *columns], names=[*keys, "at", "of_words", "part"])

    # Only these stretches go on, once for each distinct text.
    taken = join_checked(rows.select(*keys, "text"), suspect, keys).mapInArrow(take, "key_a long, key_b long, at long, of_words boolean, part binary")
    parts = write_out(taken.groupBy(*keys, "at", "of_words").agg(F.first("part").alias("part")), "repeats")
    total = parts.agg(F.sum(F.octet_length("part"))).first()[0] or 0
    blocks, ranges = total // BLOCK_BYTES + 1, total // RANGE_STRINGS + 1
    parts = parts.withColumn("block", F.pmod("key_b", F.lit(blocks)))

    def strings(block: pa.Table) -> tuple[list, np.ndarray, np.ndarray, np.ndarray]:
        """Strings of each stretch, their sorted distinct hashes, counts, and where each range begins."""
        found = [strings_of(part, of_words, length, words) for part, of_words in zip(block["part"].to_pylist(), block["of_words"].to_pylist(), strict=True)]
        distinct, counts = np.unique(np.concatenate([hashes for _, _, hashes in found]), return_counts=True)
        edges = np.searchsorted(distinct, np.array([(i << 64) // ranges for i in range(ranges)], np.uint64))
        return found, distinct, counts, np.append(edges, len(distinct))

    def send(block: pa.Table) -> pa.Table:
        _, distinct, counts, edges = strings(block)
        parts = [slice(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        return pa.table({
            "range": pa.array(np.arange(ranges)), "block": pa.array([block["block"][0].as_py()] * ranges, pa.int64()),
            "hashes": pa.array([distinct[p].tobytes() for p in parts], pa.binary()),
            "again": pa.array([np.packbits(counts[p] > 1).tobytes() for p in parts], pa.binary()),
        })

    def compare(part: pa.Table) -> pa.Table:
        lists = [np.frombuffer(h, np.uint64) for h in part["hashes"].to_pylist()]
        again = [np.unpackbits(np.frombuffer(a, np.uint8), count=len(h)) for a, h in zip(part["again"].to_pylist(), lists, strict=True)]
        order = np.sort(np.concatenate([*lists, *(h[a > 0] for a, h in zip(again, lists, strict=True))]))
        twice = np.unique(order[1:][order[1:] == order[:-1]])
        bits = [np.packbits(np.isin(h, twice, assume_unique=True)).tobytes() for h in lists]
        return pa.table({"block": part["block"], "range": part["range"], "bits": pa.array(bits, pa.binary())})

    def collect(block: pa.Table, answers: pa.Table) -> pa.Table:
        own, distinct, _, edges = strings(block)
        bits = dict(zip(answers["range"].to_pylist(), answers["bits"].to_pylist(), strict=True))
        sizes = np.diff(edges)
        flags = np.concatenate([np.unpackbits(np.frombuffer(bits[i], np.uint8), count=n) for i, n in enumerate(sizes.tolist())])
        places: dict[tuple[int, int], tuple] = {}
        for a, b, at, of_words, (starts, ends, hashes) in zip(*(block[c].to_pylist() for c in (*keys, "at", "of_words")), own, strict=True):
            again = flags[np.searchsorted(distinct, hashes)] > 0
            places.setdefault((a, b), ([], []))[of_words].append((starts[again] + at, ends[again] + at))
        spans = [pa.array([merged(found[kind]) for found in places.values()], span_type) for kind in (0, 1)]
        columns = [pa.array([key[i] for key in places], pa.int64()) for i in (0, 1)]
        return pa.table({"key_a": columns[0], "key_b": columns[1], "spans": spans[0], "word_spans": spans[1]})

    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    sent = parts.groupBy("block").applyInArrow(send, "range long, block long, hashes binary, again binary")
    answers = sent.groupBy("range").applyInArrow(compare, "block long, range long, bits binary")
    found = parts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(collect, f"key_a long, key_b long, spans {SPANS}, word_spans {SPANS}")
    return cut_lineage(found.join(whole, keys, "left_anti").where((F.size("spans") > 0) | (F.size("word_spans") > 0)).unionByName(whole))


def texts_sharing_words(docs: DataFrame, words: int, known: DataFrame, text_col: str = "text") -> DataFrame:
    """Keys of the texts with a string of ``words`` words that also starts elsewhere, but for those in ``known``.

    Strings are compared only where their marks occur more than once, and at
    least once outside the ``known`` texts.  Those may be many and much alike.
    """
    keys = ["key_a", "key_b"]
    rows = with_keys(docs.select(F.col(text_col).alias("text"))).where(F.octet_length("text") >= 2 * words - 1)
    known = known.select(*keys)
    repeated = lambda found, name: found.groupBy(name).agg(F.sum("n").alias("total")).where("total > 1").select(name)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 32):
            yield hash_rows(batch, marked_strings(batch.column(2).to_pylist(), words).marks(batch.num_rows), "mark")

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 32):
            wanted = [np.array(m, np.int64).view(np.uint64) for m in batch.column(3).to_pylist()]
            yield hash_rows(batch, marked_strings(batch.column(2).to_pylist(), words).strings(wanted), "string")

    found = write_out(rows.select(*keys, "text").mapInArrow(mark, "key_a long, key_b long, mark long, n long"), "marks")
    again = write_out(found.join(repeated(found, "mark"), "mark").select(*keys, "mark"), "repeated_marks")
    wanted = cut_lineage(join_checked(again, known, keys, "left_anti").select("mark").distinct())
    suspect = cut_lineage(join_checked(again, wanted, ["mark"], "left_semi").groupBy(*keys).agg(F.collect_set("mark").alias("marks")))
    taken = join_checked(rows.select(*keys, "text"), suspect, keys).mapInArrow(take, "key_a long, key_b long, string long, n long")
    strings = write_out(taken, "strings")
    sharing = strings.join(repeated(strings, "string"), "string").select(*keys).distinct()
    return join_checked(sharing, known, keys, "left_anti")


def with_keys(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with two 64-bit hashes of the text, which stand for equal texts."""
    return docs.select(F.xxhash64(text_col).alias("key_a"), F.xxhash64(F.lit(1), text_col).alias("key_b"), "*")


def remove_repeats(
    docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text", words: int | None = None, keep_words: bool = False,
    seek_words: int | None = None,
) -> DataFrame:
    """Rows ``(id_col, spans, word_spans, kept)``, one for each row of ``docs``.

    ``spans`` are the runs of bytes that lie in a string of ``length`` bytes
    which also starts elsewhere.  With ``words``, ``word_spans`` are those in
    repeated strings of so many whole words, however short they are and
    whatever white space lies between the words.  ``kept`` is the text's UTF-8
    form without both, or without ``spans`` alone if ``keep_words``.  All
    strings are judged on the input, so every copy of a passage goes.  Null
    texts count as empty.  Strings are compared by 64-bit hashes.

    ``spans`` are null in texts without repeated strings.  With ``seek_words``,
    they are empty, not null, in texts whose only repeated strings are of so
    many words; nothing is removed there.  This takes less than ``words``.
    """
    found = repeated_spans(docs, length, text_col, words)
    if seek_words is not None:
        none = F.array().cast(SPANS)
        sharing = texts_sharing_words(docs, seek_words, found, text_col).withColumns({"spans": none, "word_spans": none})
        found = cut_lineage(found.unionByName(sharing))
    rows = with_keys(docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")))
    joined = join_checked(rows, found, ["key_a", "key_b"], "left").select("id", "text", "spans", "word_spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept = []
            for text, spans, word_spans in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
                text, parts, end = text.encode(), [], 0
                spans = (spans or []) + ([] if keep_words else word_spans or [])
                for span in sorted(spans, key=lambda s: s["start"]):
                    parts.append(text[end : span["start"]])
                    end = max(end, span["end"])
                kept.append(b"".join([*parts, text[end:]]))
            yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[2:], pa.array(kept, pa.binary())], names=[id_col, "spans", "word_spans", "kept"])

    joined = joined.withColumnRenamed("id", id_col)
    return joined.mapInArrow(remove, keyed_schema(joined, f"spans {SPANS}, word_spans {SPANS}, kept binary"))
