"""Change-record logs: Kafka topics or records landed as Parquet files.

Both give the same columns (``key, value, topic, partition, offset,
timestamp, timestampType``), so every operator runs unchanged on either and
on batch or streaming frames.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.sequence import offset_chunk, with_running_max_before
from rowtide.sources.tables import read_table
from rowtide.spec import RECORD_COLUMNS, RECORD_SCHEMA


# Streams that share the work on one log.
LANES = 8
POSITION_COLUMNS = ("topic", "partition", "offset", "timestamp")


@dataclass(frozen=True)
class KafkaFeed:
    """Topics on a Kafka cluster.

    ``max_records`` caps each micro-batch so a backlog drains in bounded
    steps; ``starting`` is ``earliest``, ``latest`` or a per-partition offset
    map; ``fail_on_data_loss=False`` tolerates offsets that expired.
    """

    bootstrap_servers: str
    topics: tuple[str, ...]
    max_records: int | None = 20000
    starting: str | dict = "earliest"
    fail_on_data_loss: bool = True
    min_partitions: int | None = None
    extra: dict = field(default_factory=dict)

    def options(self) -> dict:
        opts = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": ",".join(self.topics),
            "startingOffsets": self.starting if isinstance(self.starting, str) else json.dumps(self.starting),
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
        }
        if self.max_records:
            opts["maxOffsetsPerTrigger"] = str(self.max_records)
        if self.min_partitions:
            opts["minPartitions"] = str(self.min_partitions)
        opts.update(self.extra)
        return opts


@dataclass(frozen=True)
class LandedFeed:
    """Records landed as Parquet files in a folder, read in file order.

    With files of at most N records (see :func:`land_records`) and
    ``max_files_per_trigger=1`` each micro-batch holds at most N records.
    """

    path: str
    max_files_per_trigger: int | None = 1


def read_changes(spark: SparkSession, source) -> DataFrame:
    """An unbounded table of raw change records, starting at the earliest record."""
    if isinstance(source, KafkaFeed):
        df = spark.readStream.format("kafka").options(**source.options()).load()
        return df.select(*RECORD_COLUMNS)
    if isinstance(source, LandedFeed):
        reader = spark.readStream.schema(RECORD_SCHEMA)
        if source.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", source.max_files_per_trigger)
        return reader.parquet(source.path)
    raise TypeError(f"unknown change source {source!r}")


def read_records(spark: SparkSession, folder: str, name: str = "change_records", topics=None) -> DataFrame:
    """A landed log table as a batch frame, optionally only some topics (pushed into the scan)."""
    df = read_table(spark, folder, name)
    if topics is not None:
        topics = [topics] if isinstance(topics, str) else list(topics)
        df = df.where(F.col("topic").isin(topics))
    return df


def replay_from(records: DataFrame, start) -> DataFrame:
    """Records at or after ``start`` in their partition.

    ``start`` is one offset for every partition, or a ``{partition: offset}``
    map (partitions not named start at 0).  Offsets that no longer exist are
    simply absent; nothing fails.
    """
    if isinstance(start, dict):
        cond = F.lit(False)
        for p, off in start.items():
            cond = cond | ((F.col("partition") == p) & (F.col("offset") >= off))
        known = F.col("partition").isin(list(start))
        return records.where(cond | ~known)
    return records.where(F.col("offset") >= F.lit(int(start)))


def land_records(records: DataFrame, path: str, max_records_per_file: int = 20000) -> None:
    """Write records in parallel as a replayable log folder: files of at most N records in no given order."""
    records.write.mode("errorifexists").option("maxRecordsPerFile", max_records_per_file).parquet(path)


def land_lanes(records: DataFrame, path: str, max_records_per_file: int = 20000, by=None, lanes: int = LANES) -> None:
    """Write records in parallel as ``lanes`` replayable logs, ``<path>/lane=N``, for streams that run side by side.

    Records with equal columns ``by`` share a lane.  Without it, stretches of
    4096 positions of a log partition do, so all copies of a position meet.
    """
    by = by or ["topic", "partition", F.floor(F.col("offset") / F.lit(4096))]
    dealt = records.select(*RECORD_COLUMNS, F.pmod(F.xxhash64(*by), F.lit(lanes)).cast("int").alias("lane"))
    dealt.write.mode("errorifexists").option("maxRecordsPerFile", max_records_per_file).partitionBy("lane").parquet(path)


def landed_lanes(spark: SparkSession, path: str) -> list[str]:
    """Names of the lanes below ``path`` that hold records."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/lane=*")
    return sorted(f.getPath().getName() for f in pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern))


def _place(file) -> tuple[int, ...]:
    """A data file's place in the order of the frame it was written from."""
    # part-<task>-<id>-c<file>.<format>, both numbers with leading zeros up to a width.
    return tuple(int(n) for n in re.fullmatch(r"part-(\d+)-.*-c(\d+)\..*", file.getName()).groups())


def set_reading_order(spark: SparkSession, path: str) -> None:
    """Give the data files below ``path`` rising modification times in the order of their names.

    A file stream takes files by modification time.  Files that were written in
    parallel by a sorted frame carry its order in their names, so afterwards the
    stream reads them in that order.  Raises where a store does not keep the times it is given.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    times = {f.getPath(): f.getModificationTime() for f in store.listStatus(folder) if f.getPath().getName().startswith("part-")}
    files = sorted(times, key=_place)
    # One millisecond apart and all in the past, as a stream may pass over files that are too old or too new.
    first = min(times.values(), default=0) - len(files)
    for number, file in enumerate(files):
        store.setTimes(file, first + number, -1)
    kept = sorted((f.getModificationTime(), _place(f.getPath())) for f in store.listStatus(folder) if f.getPath() in times)
    if [time for time, _ in kept] != list(range(first, first + len(files))) or [at for _, at in kept] != [_place(f) for f in files]:
        raise RuntimeError(f"{path} does not keep modification times, so its files cannot be read in order")


def deal_in_turn(spark: SparkSession, path: str, lanes: int = LANES) -> None:
    """Deal the data files below ``path`` to ``lanes`` logs, ``<path>/lane=N``, in turn and in the order of their names.

    A stream that takes one file with each micro-batch then reads file ``n`` as batch ``n // lanes`` of lane ``n % lanes``.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    files = sorted((f.getPath() for f in store.listStatus(folder) if f.getPath().getName().startswith("part-")), key=_place)
    for lane in range(min(lanes, len(files))):
        into = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/lane={lane}")
        store.mkdirs(into)
        for file in files[lane::lanes]:
            if not store.rename(file, into):
                raise RuntimeError(f"{file} could not be moved to {into}")
        set_reading_order(spark, f"{path}/lane={lane}")


def land_positions_in_order(records: DataFrame, path: str, max_records_per_file: int = 20000) -> None:
    """Write the log positions of records as files of at most N positions, dealt in consumption order to lanes.

    A consumer of a multi-partition log advances all partitions together in
    time.  Each record is therefore placed by its partition's running
    maximum log time (the newest timestamp at or before its offset), which
    never decreases along a partition, so every partition keeps its offset
    order while all partitions progress through time side by side; a late
    record stays exactly as late as it was in its partition.  The running
    maximum is a chunked prefix scan, so a busy partition is spread over
    many tasks.  Sorted ranges are written in parallel, and the files are then
    dealt in the order of their ranges (see :func:`deal_in_turn`).
    """
    base = records.select(*POSITION_COLUMNS).withColumn("_chunk", offset_chunk())
    scanned = with_running_max_before(base, ["topic", "partition"], ["_chunk"], ["offset"], "timestamp", "_prior")
    log_time = F.greatest(F.col("_prior"), F.col("timestamp"))
    ordered = scanned.withColumn("_log_time", log_time).orderBy("_log_time", "topic", "partition", "offset")
    ordered.select(*POSITION_COLUMNS).write.mode("errorifexists").option("maxRecordsPerFile", max_records_per_file).parquet(path)
    deal_in_turn(records.sparkSession, path)
