"""Where rows come from: tables, change-record logs and the warehouse."""

from rowtide.sources.feed import (
    KafkaFeed,
    LandedFeed,
    land_records,
    read_changes,
    read_records,
    replay_from,
)
from rowtide.sources.tables import read_table, table_path

__all__ = [
    "KafkaFeed",
    "LandedFeed",
    "land_records",
    "read_changes",
    "read_records",
    "read_table",
    "replay_from",
    "table_path",
]
