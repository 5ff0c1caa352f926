"""Corpus-wide counts of hashed items on small texts made up for the tests."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rowtide.llm.hash_counts import Items, add_up, count_in_corpus, from_planes, parcels, planes
from rowtide.llm.shingles import word_hashes


@pytest.mark.parametrize("ranges", [1, 7, 1025, 3000])
def test_counts_are_the_same_for_any_number_of_ranges(spark, ranges):
    rnd = random.Random(ranges)
    texts = [" ".join(f"w{int(rnd.paretovariate(0.6)) % 900}" for _ in range(rnd.randint(0, 60))) for _ in range(200)]
    blocks = [i * 37 % 140 for i in range(200)]
    rows = spark.createDataFrame(list(zip(texts, blocks, strict=True)), "text string, block long")
    answers = count_in_corpus(rows, lambda block: word_hashes(block)[0], ranges).toArrow()
    total = Counter(w for t in texts for w in t.split())
    for number in set(blocks):
        own = [t for t, b in zip(texts, blocks, strict=True) if b == number]
        found = Items(word_hashes(own)[0], ranges).corpus_counts(answers.filter(pa.array(np.array(answers["block"]) == number)))
        assert found.tolist() == [total[w] for t in own for w in t.split()]


def test_exchanged_rows_grow_more_slowly_than_blocks_times_ranges(spark):
    def rows(blocks, ranges):
        texts = spark.range(blocks).select(F.col("id").alias("block"), F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(4000)), lambda i: (i * 7919 + F.col("id") * 104729).cast("string"))).alias("text"))
        return count_in_corpus(texts, lambda block: word_hashes(block)[0], ranges).count()

    assert rows(4, 1000) > 3900
    assert rows(8, 2000) <= 8 * 45


def test_counts_beyond_32_bits_are_kept():
    keys, many = np.array([3, 9], np.uint64), np.array([2**33, 1])
    table = pa.concat_tables([parcels(block, keys, many, 1) for block in (1, 2)])
    assert add_up(table, 1)[1].tolist() == [2**34, 2]
    assert from_planes(planes(np.array([2**34, 2])), 5).tolist() == [2**34, 2]
