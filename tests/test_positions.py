"""Log positions: ranges of those seen, and records moved to more partitions. Records are made up for the tests."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowtide.operators.consumers import widen_topic
from tests.records import frame, record


def check_widened(found, records, partitions):
    rows = sorted(found.collect(), key=lambda r: (r.partition, r.offset))
    assert {(r.source_partition, r.source_offset) for r in rows} == {(r.partition, r.offset) for r in records}
    by_key, last, sizes = {}, {}, defaultdict(int)
    for r in rows:
        assert by_key.setdefault(r.key, r.partition) == r.partition
        assert r.offset == sizes[r.partition]
        sizes[r.partition] += 1
        before = last.get((r.partition, r.source_partition), -1)
        assert before < r.source_offset
        last[r.partition, r.source_partition] = r.source_offset
    keys = defaultdict(int)
    for r in rows:
        keys[r.key] += 1
    assert max(sizes.values()) <= len(rows) / 3 + max(keys.values()) and set(sizes) <= set(range(partitions))


def test_widened_hot_and_missing_keys(spark):
    rows = [record({"id": 1}, offset=n * 700_000, partition=n % 2, key=None if n % 5 == 0 else {"id": 0 if n % 3 == 0 else n}) for n in range(300)]
    records = frame(spark, rows + rows[:20])
    check_widened(widen_topic(records, 4), records.select("partition", "offset").distinct().collect(), 4)
    assert widen_topic(records.limit(0), 4).count() == 0
