"""Parquet warehouse sinks.

``write_batch`` stores one micro-batch as its own ``batch_id=N`` partition of
the target, sorted by the table's storage key within each file.  Only that
partition's folder is written, so a batch that is re-run after a failure
replaces its earlier output instead of appending it twice.

``write_version`` rewrites a whole table into a fresh folder and only then
records it as the table's current version, so readers never see a
half-written table.
"""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


class TargetOwnedElsewhere(RuntimeError):
    """The target table was written by a stream with another checkpoint."""


def write_batch(df: DataFrame, target: str, batch_id: int, sort_key=()) -> None:
    """Write (or rewrite) partition ``batch_id=N`` of ``target``, sorted by ``sort_key`` in each file."""
    rows = df.sortWithinPartitions(*sort_key) if sort_key else df
    rows.write.mode("overwrite").parquet(f"{target}/batch_id={int(batch_id)}")


def read_written(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """What a sink has written to ``path``; an empty frame of ``schema`` if it had nothing to write yet."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _read_first(spark: SparkSession, path: str, column: str):
    """First value of one string column of a small JSON file, or None if it does not exist."""
    row = read_written(spark, path, f"`{column}` string", "json").first()
    return None if row is None else row[0]


def claim_target(spark: SparkSession, target: str, checkpoint: str) -> None:
    """Mark ``target`` as written by the stream of ``checkpoint``; refuse another stream's target.

    The stream's identity is the id Spark keeps in the checkpoint metadata,
    which survives restarts; a new checkpoint gets a new id and batch ids that
    restart at 0, which must not overwrite another stream's batches.
    """
    stream_id = _read_first(spark, f"{checkpoint}/metadata", "id")
    owner_path = f"{target}/_owner"
    owner = _read_first(spark, owner_path, "stream_id")
    if owner is None:
        spark.createDataFrame([(stream_id, checkpoint)], "stream_id string, checkpoint string").coalesce(1).write.mode(
            "overwrite"
        ).json(owner_path)
    elif owner != stream_id:
        raise TargetOwnedElsewhere(f"{target} belongs to stream {owner}, not {stream_id}")


class BatchTableSink:
    """``foreachBatch`` sink appending each micro-batch to a sorted Parquet table.

    * empty batches leave the target untouched;
    * a re-run batch replaces its own partition (exactly-once output);
    * the target is refused if it belongs to another checkpoint;
    * rows are counted on the write itself with an ``Observation`` and the
      count and wall time of each batch go to a metrics table;
    * failures propagate so the stream stops and the batch is retried on
      restart.
    """

    def __init__(self, target: str, checkpoint: str, sort_key=(), metrics: str | None = None, after_write=None):
        self.target = target
        self.checkpoint = checkpoint
        self.sort_key = tuple(sort_key)
        self.metrics = metrics
        self.after_write = after_write
        self._claimed = False

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        if df.isEmpty():
            log.info("batch %s is empty; target untouched", batch_id)
            return
        spark = df.sparkSession
        if not self._claimed:
            claim_target(spark, self.target, self.checkpoint)
            self._claimed = True
        started = time.monotonic()
        obs = Observation(f"rowtide_batch_{uuid.uuid4().hex[:8]}")
        write_batch(df.observe(obs, F.count(F.lit(1)).alias("rows")), self.target, batch_id, self.sort_key)
        rows = obs.get["rows"]
        seconds = time.monotonic() - started
        log.info("batch %s: wrote %s rows in %.3fs", batch_id, rows, seconds)
        if self.metrics:
            record_metrics(spark, self.metrics, batch_id, rows, seconds)
        if self.after_write is not None:
            self.after_write(batch_id, rows)


def record_metrics(spark: SparkSession, path: str, batch_id: int, rows: int, seconds: float) -> None:
    """Store one (batch_id, rows, seconds) row; a re-run batch replaces its row."""
    row = spark.range(int(batch_id), int(batch_id) + 1, numPartitions=1).select(
        F.col("id").alias("batch_id"), F.lit(int(rows)).cast("bigint").alias("rows"), F.lit(float(seconds)).alias("seconds")
    )
    row.write.mode("overwrite").parquet(f"{path}/batch={int(batch_id)}")


VERSION_SCHEMA = "path string, committed_ms bigint, through bigint"


def write_version(df: DataFrame, root: str, sort_key=(), range_partition: bool = False, max_records_per_file=None, through: int | None = None) -> str:
    """Write ``df`` as a new complete version of the table at ``root`` and make it current.

    The rows go to a fresh folder; only after that write has committed is the
    version appended to ``<root>/_versions``.  Readers use :func:`read_current`.
    Older versions are kept for readers still using them.  ``through`` notes
    the last micro-batch that the version includes.
    """
    spark = df.sparkSession
    path = f"{root}/v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    out = df
    if sort_key and range_partition:
        out = out.repartitionByRange(*sort_key)
    if sort_key:
        out = out.sortWithinPartitions(*sort_key)
    writer = out.write.mode("errorifexists")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)
    entry = spark.createDataFrame([(path, int(time.time() * 1000), through)], VERSION_SCHEMA)
    entry.coalesce(1).write.mode("append").json(f"{root}/_versions")
    return path


def current_version(spark: SparkSession, root: str):
    """Path, commit time and last micro-batch of the last committed version, or None if there is none."""
    versions = read_written(spark, f"{root}/_versions", VERSION_SCHEMA, "json")
    return versions.orderBy(F.col("committed_ms").desc(), F.col("path").desc()).first()


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The current (last committed) version of a table written by :func:`write_version`."""
    latest = current_version(spark, root)
    if latest is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(latest["path"])
