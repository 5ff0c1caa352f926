"""Building small change-record frames for tests."""

from __future__ import annotations

import datetime as dt
import json

from rowtide.spec import RECORD_SCHEMA

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def record(value, offset=0, topic="opsdb.storefront.orders", partition=0, key=None, seconds=None):
    """One log record; ``value`` may be a dict (encoded as JSON), text, bytes or None."""
    if isinstance(value, dict):
        value = json.dumps(value)
    if isinstance(value, str):
        value = value.encode("utf-8")
    if isinstance(key, dict):
        key = json.dumps(key).encode("utf-8")
    ts = T0 + dt.timedelta(seconds=offset if seconds is None else seconds)
    return (key, value, topic, partition, offset, ts, 0)


def frame(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)
