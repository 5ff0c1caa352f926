"""Removing repeated rows: landed copies, re-sent events, retried warehouse batches."""

from __future__ import annotations

from pyspark.sql import DataFrame

# A record's position in the log; rows at the same position are copies.
LOG_POSITION = ("topic", "partition", "offset")


def distinct_records(records: DataFrame, columns=None) -> DataFrame:
    """One row per log position, optionally keeping only ``columns``.

    Rows landed twice at one position are equal in every column, so a plain
    ``distinct`` keeps exactly one per position.  Projecting first (the
    position columns are always kept) means only the needed columns are
    shuffled, not the message bytes.  It runs as a hash aggregation with
    map-side combining, so a record copied a million times is collapsed
    before the shuffle.  Records with the same content at different offsets
    (replays) all stay.
    """
    if columns is not None:
        keep = list(dict.fromkeys([*LOG_POSITION, *columns]))
        records = records.select(*keep)
    return records.distinct()


def dedupe_rows(rows: DataFrame) -> DataFrame:
    """Each distinct row once, all columns compared exactly (text byte for byte)."""
    return rows.distinct()
