"""Stupid-backoff language model scores of texts against the rest of their corpus.

The model is the table of all 1- to 3-word sequences with their counts,
partitioned by hash.  Texts are grouped into blocks; a block sends each
distinct sequence once, with its count, to the range of hashes it belongs to,
and gets the corpus count back.  The scores of a text's words are then summed.
A text's own counts are taken off first, so it is judged by other texts only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.hash_counts import Items, count_in_corpus, in_blocks
from rowtide.llm.shingles import mix, word_hashes

ORDER = 3
WORD = r"[^ \t-\r]+"  # as in word_hashes


def sequences(hashes: np.ndarray, owner: np.ndarray) -> list[np.ndarray]:
    """For 1, 2 and 3 words, the hash of the sequence that ends at each word; 0 where a text has too few words before."""
    found = [mix(hashes, 31)]
    for n in range(1, ORDER):
        longer = np.zeros(len(hashes), np.uint64)
        same = owner[n:] == owner[:-n]
        longer[n:] = np.where(same, mix(found[-1][n - 1 : -1], 40 + n) + found[0][n:], np.uint64(0))
        found.append(mix(longer, 50 + n) * (longer > 0))
    return found


def backoff_logs(totals: list[np.ndarray], own: list[np.ndarray], owner: np.ndarray, alpha: float, words: float) -> np.ndarray:
    """The natural logarithm of each word's score, from counts of the sequences that end at it."""
    left = [np.maximum(t - o, 0) for t, o in zip(totals, own, strict=True)]
    score = np.log(alpha) * (ORDER - 1) + np.log(np.maximum(left[0], 0.5) / words)
    for n in range(1, ORDER):
        context = np.zeros(len(owner))
        context[1:] = left[n - 1][:-1]
        seen = (left[n] > 0) & (context > 0)
        score[seen] = np.log(alpha) * (ORDER - 1 - n) + np.log(left[n][seen] / np.maximum(context[seen], left[n][seen]))
    return score


def score_texts(docs: DataFrame, alpha: float = 0.4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(id_col, n_words, log_score)``, one for each row of ``docs``.

    ``log_score`` is the sum of the logarithms of the words' stupid-backoff
    scores, so divide by ``n_words`` to compare texts.  A word that no other
    text holds counts as half an occurrence.  Null and empty texts have no
    words and score 0.  Copies of a text count as other texts.
    """
    texts, ranges = in_blocks(docs, id_col, text_col)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pc.count_substring_regex(batch.column(0), WORD).cast(pa.int64())], names=["n"])

    words = float(texts.select("text").mapInArrow(count_words, "n long").agg(F.sum("n")).first()[0] or 1)

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        hashes, owner = word_hashes(block["text"].to_pylist())
        items = Items(np.concatenate(sequences(hashes, owner)), ranges)
        totals, own = items.corpus_counts(answers).reshape(ORDER, -1), []
        for place in items.place.reshape(ORDER, -1):
            _, at, n = np.unique(owner * np.int64(len(items.order) + 1) + place, return_inverse=True, return_counts=True)
            own.append(n[at])
        logs = backoff_logs(list(totals), own, owner, alpha, words)
        n = np.bincount(owner, minlength=len(block))
        total = np.bincount(owner, weights=logs, minlength=len(block))
        return pa.table({"id": block["id"], "n_words": pa.array(n, pa.int64()), "log_score": pa.array(total, pa.float64())})

    kind = texts.schema["id"].dataType.simpleString()
    counts = count_in_corpus(texts, lambda block: np.concatenate(sequences(*word_hashes(block))), ranges)
    scored = texts.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(score, f"id {kind}, n_words long, log_score double")
    return scored.withColumnRenamed("id", id_col)
