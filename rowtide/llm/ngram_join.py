"""Groups of near-duplicate texts by the Jaccard similarity of their word n-grams.

The join follows prefix filtering.  All n-grams are put into one order, rare
ones first; two sets that are similar enough must share an n-gram among the
first few of each.  Texts that meet there form small families.  Within a
family every pair of different sets is verified once, after length and suffix
filters have removed what cannot reach the threshold.

Texts with the same set are one entry from the start.  A large family is dealt
into blocks that meet in pairs, so its pairs are spread over many tasks and
never become rows: a pair of blocks returns a spanning forest of its links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.common import cut_lineage, keyed_schema
from rowtide.llm.components import connected_components, spanning_links
from rowtide.llm.hash_counts import Items, count_in_corpus, in_blocks
from rowtide.llm.shingles import Shingles, mix, shingle_sets

BLOCK_ROWS = 512
BLOCK_CHARS = 2_000_000
RANGES = 16
COLUMNS = 4096


def prefixes(sets: Shingles, texts: np.ndarray, percent: int) -> list[np.ndarray]:
    """The rarest n-grams of each set: as many as it may lack in a similar one, and one more.

    ``texts`` counts the texts that hold each n-gram.  Those of a single text
    come first in the order and are left out, as no other text can meet there.
    """
    order = np.lexsort((sets.value, texts, sets.owner))
    ranked, shared = sets.value[order].view(np.int64), texts[order] > 1
    starts = np.cumsum(sets.counts) - sets.counts
    sizes = np.where(sets.counts > 0, sets.counts - (sets.counts * percent + 99) // 100 + 1, 0)
    return [ranked[a : a + n][shared[a : a + n]] for a, n in zip(starts.tolist(), sizes.tolist(), strict=True)]


def similar(sets: Shingles, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Which texts of ``left`` and ``right`` (numbers) have similar sets."""
    n, m = sets.counts[left][:, None], sets.counts[right][None, :]
    possible = (np.minimum(n, m) * 100 >= percent * np.maximum(n, m)) & (n > 0)
    # No more n-grams can be shared than the smaller count in each range of hashes allows.
    ranges = np.zeros((len(sets.counts), RANGES), np.int64)
    np.add.at(ranges, (sets.owner, (sets.value >> np.uint64(60)).astype(np.int64)), 1)
    bound = sum(np.minimum(ranges[left, r][:, None], ranges[right, r][None, :]) for r in range(RANGES))
    possible &= 100 * bound >= percent * (n + m - bound)
    rows, columns = np.flatnonzero(possible.any(axis=1)), np.flatnonzero(possible.any(axis=0))
    if not len(rows):
        return possible
    _, column, copies = np.unique(sets.value, return_inverse=True, return_counts=True)
    common = copies > 1
    column = np.where(common, np.cumsum(common) - 1, -1)[column] if len(common) else column
    shared = np.zeros((len(rows), len(columns)), np.float32)
    for start in range(0, int(common.sum()), COLUMNS):
        inside = (column >= start) & (column < start + COLUMNS)
        flags = np.zeros((len(sets.counts), COLUMNS), np.float32)
        flags[sets.owner[inside], column[inside] - start] = 1
        shared += flags[left[rows]] @ flags[right[columns]].T
    union = (n + m)[np.ix_(rows, columns)] - shared
    possible[np.ix_(rows, columns)] &= 100 * shared >= percent * union
    return possible


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(id_col, n_shingles, component_id)``, one for each row of ``docs``.

    Two texts are linked if their sets of ``words``-word n-grams have at least
    ``percent`` hundredths of their union in common.  ``component_id`` is the
    smallest id reachable by links.  Null and empty texts have no n-grams and
    link with nothing.  Rows may repeat and ids may be null.  N-grams are
    compared by 64-bit hashes.
    """
    texts, ranges = in_blocks(docs, id_col, text_col)

    def describe(block: pa.Table, answers: pa.Table) -> pa.Table:
        sets = shingle_sets(block["text"].to_pylist(), words)
        digest = np.zeros((2, len(block)), np.uint64)
        for i in range(2):
            np.add.at(digest[i], sets.owner, mix(sets.value, 21 + i))
        rare = prefixes(sets, Items(sets.value, ranges).corpus_counts(answers), percent)
        return pa.table({
            "id": block["id"], "text_hash": block["text_hash"], "size": pa.array([len(t) for t in block["text"].to_pylist()], pa.int64()), "n": pa.array(sets.counts, pa.int64()),
            "set_a": pa.array(digest[0].view(np.int64)), "set_b": pa.array(digest[1].view(np.int64)), "prefix": pa.array(rare, pa.list_(pa.int64())),
        })

    schema = keyed_schema(texts.select("id"), "text_hash long, size long, n long, set_a long, set_b long, prefix array<long>")
    rows = texts.withColumn("text_hash", F.xxhash64("text"))
    counts = count_in_corpus(rows, lambda block: shingle_sets(block, words).value, ranges)
    described = cut_lineage(rows.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(describe, schema))
    rows = rows.drop("block")

    same = ["n", "set_a", "set_b"]
    of_set = described.where("n > 0").groupBy(*same).agg(F.min(F.struct("id", "text_hash", "size")).alias("sample"), F.min("id").alias("least_id"))
    entries = cut_lineage(of_set.withColumn("entry", F.monotonically_increasing_id()))
    samples = entries.select("entry", "sample.id", "sample.text_hash", "sample.size")
    prefix = (
        described.join(samples.drop("size"), described["id"].eqNullSafe(samples["id"]) & (described["text_hash"] == samples["text_hash"]))
        .select("entry", F.explode("prefix").alias("ngram"))
    )
    prefix = cut_lineage(prefix)
    met = prefix.groupBy("ngram").agg(F.min("entry").alias("first"), F.max("entry").alias("last")).where("first < last")
    families = connected_components(prefix.join(met.select("ngram", "first"), "ngram"), "entry", "first").toDF("entry", "family")

    # Blocks are bounded by rows and by characters.
    needed = F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("size") / BLOCK_CHARS)).cast("int")
    blocks = samples.join(families, "entry").groupBy("family").agg(needed.alias("blocks"))
    block = F.pmod(F.xxhash64("entry"), F.col("blocks")).cast("int")
    members = samples.drop("size").join(families.join(blocks, "family").withColumn("block", block), "entry")
    texts = rows.join(members.withColumnsRenamed({"id": "own", "text_hash": "own_hash"}), F.col("id").eqNullSafe(F.col("own")) & (F.col("text_hash") == F.col("own_hash")))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = texts.select("family", "entry", "block", "text", other).select(
        "family", "entry", "block", "text", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )

    def verify(group: pa.Table) -> pa.Table:
        block, entry = np.array(group["block"]), np.array(group["entry"])
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        linked = similar(shingle_sets(group["text"].to_pylist(), words), left, right, percent)
        linked &= entry[left][:, None] != entry[right][None, :]
        forest = np.array(spanning_links(linked), np.int64).reshape(-1, 2)
        return pa.table({"a": entry[left[forest[:, 0]]], "b": entry[right[forest[:, 1]]]})

    links = dealt.groupBy("family", "low", "high").applyInArrow(verify, "a long, b long")
    groups = connected_components(links, "a", "b").toDF("entry", "component")
    placed = entries.join(groups, "entry", "left").withColumn("component", F.coalesce("component", "entry"))
    named = placed.join(placed.groupBy("component").agg(F.min("least_id").alias("component_id")), "component")
    result = described.select("id", *same).join(named.select(*same, "component_id"), same, "left")
    return result.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
