"""Storage order over several columns, and the table of stream progress."""

from pyspark.sql import functions as F
from rowtide.sinks.clustering import clustered
from rowtide.session import scratch_dir


def files_read(table, column, value):
    """How many files may hold ``value``, by the ranges that a Parquet reader sees."""
    ranges = table.groupBy(F.input_file_name()).agg(F.min(column).alias("low"), F.max(column).alias("high"))
    return ranges.where((F.col("low") <= value) & (F.col("high") >= value)).count()


def test_filters_on_either_column_skip_files(spark):
    rows = spark.range(20000).select((F.col("id") * 7919 % 20000).alias("a"), F.pow(F.col("id") % 1000, F.lit(3)).alias("b"))
    stored = {}
    for name, df in (("curve", clustered(rows, ["a", "b"], 16)), ("sorted", rows.repartitionByRange(16, "a").sortWithinPartitions("a"))):
        path = scratch_dir(spark, name)
        df.write.parquet(path)
        stored[name] = spark.read.parquet(path)
    assert files_read(stored["sorted"], "b", 500.0**3) == 16
    assert files_read(stored["curve"], "b", 500.0**3) <= 8 and files_read(stored["curve"], "a", 777) <= 8
    assert stored["curve"].exceptAll(rows).isEmpty() and stored["curve"].count() == 20000


def test_rows_without_values_are_stored_too(spark):
    rows = spark.createDataFrame([(None, None), (None, 1), (2, None)], "a int, b int")
    for table in (rows, rows.limit(0), rows.where("a IS NULL AND b IS NULL")):
        assert sorted(map(str, clustered(table, ["a", "b"], 4).collect())) == sorted(map(str, table.collect()))
