"""Versioned table rewrites and strict conforming."""

import tempfile

import pytest

from rowtide.operators.shaping import conform
from rowtide.sinks.parquet import read_current, write_version
from rowtide.spec import ORDERS


def test_new_version_becomes_current_only_when_complete(spark):
    root = tempfile.mkdtemp(prefix="rowtide-versions-")
    first = spark.createDataFrame([(3, "c"), (1, "a")], "id int, v string")
    write_version(first, root, sort_key=("id",))
    assert sorted(r["id"] for r in read_current(spark, root).collect()) == [1, 3]
    second = spark.createDataFrame([(2, "b")], "id int, v string")
    write_version(second, root, sort_key=("id",), range_partition=True)
    assert [tuple(r) for r in read_current(spark, root).collect()] == [(2, "b")]


def test_conform_error_mode_raises_on_null(spark):
    rows = spark.createDataFrame([(1, None, "p", None, "s", None)], ORDERS.row_schema())
    with pytest.raises(Exception, match="NULL in non-null column"):
        conform(rows, ORDERS, on_null="error").collect()
    kept = conform(rows, ORDERS, on_null="keep").first()
    assert kept["customer_id"] is None and kept["id"] == 1
