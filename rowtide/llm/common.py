"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.session import checkpoint_root, scratch_dir

SLICE_ROWS = 256


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into short ones, so that what a task makes from long texts stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` chosen by the hash of ``key``; all rows if there are fewer.

    The choice is the same on every run and every retry.
    """
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit(17), F.col(key)), F.lit(1_000_000)) < int(1e6 * rows / total))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def join_checked(rows: DataFrame, small: DataFrame, on: list[str], how: str = "inner", most: int = 200_000_000) -> DataFrame:
    """Join that sends ``small`` to every task if it takes at most ``most`` bytes as JSON, and shuffles both sides beyond.

    ``small`` is measured first, so pass a table that is already written.
    """
    size = small.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return rows.join(F.broadcast(small) if size <= most else small, on, how)


def write_out(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder, compressed, and read it from there."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def take_short_batches(spark: SparkSession) -> None:
    """Let the session hand 500 rows at a time to Python, as whole texts are long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 500)


def keyed_schema(rows: DataFrame, others: str) -> StructType:
    """The first column of ``rows`` as it is, followed by the columns that ``others`` declares."""
    return StructType([rows.schema[0], *StructType.fromDDL(others)])
