"""Structured Streaming jobs: replication, upserts, de-duplication, monitors."""

from rowtide.streaming.replicate import (
    replicate,
    replicate_envelopes,
    replicate_validated,
    run_until_drained,
    stream_rows,
)

__all__ = [
    "replicate",
    "replicate_validated",
    "run_until_drained",
    "stream_rows",
]
