"""Where rows go: sorted Parquet warehouse tables, versioned tables and JDBC."""
from rowtide.sinks.parquet import (
    BatchTableSink,
    TargetOwnedElsewhere,
    read_current,
    write_batch,
    write_version,
)

__all__ = [
    "BatchTableSink",
    "TargetOwnedElsewhere",
    "read_current",
    "write_batch",
    "write_version",
]
