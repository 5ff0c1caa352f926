"""Reading database tables in even parts, and appending micro-batches to them exactly once."""

import datetime as dt
import uuid

import pytest
from rowtide.session import scratch_dir
from rowtide.sources.feed import set_reading_order


def database():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"


def stored(spark, url, table):
    return spark.read.format("jdbc").options(url=url, dbtable=table).load()


def part_sizes(df):
    return [n for n in df.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect() if n]


class Stopped(RuntimeError):
    """Stands for a crash after the database has committed and before the stream has."""


def test_files_are_read_in_the_order_of_their_ranges(spark):
    path = scratch_dir(spark, "order-test")
    spark.range(2000).repartition(7).orderBy("id").write.option("maxRecordsPerFile", 100).parquet(path)
    set_reading_order(spark, path)
    seen = []
    stream = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(path)
    query = stream.writeStream.foreachBatch(lambda df, _: seen.append([r.id for r in df.collect()])).option("checkpointLocation", f"{path}-ck")
    query.trigger(availableNow=True).start().awaitTermination()
    assert [i for batch in seen for i in sorted(batch)] == list(range(2000))
    assert len(seen) >= 20 and max(map(len, seen)) <= 100
