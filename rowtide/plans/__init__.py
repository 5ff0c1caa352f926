"""Ready-made jobs over a folder of Parquet tables.

Each job is a function ``job(spark, tables_dir, ...) -> DataFrame`` reading
the tables it needs from ``tables_dir`` (``<tables_dir>/<name>.parquet``).
Jobs that write (replication, compaction, merges) put their output below the
session's ``spark.checkpoint.dir`` and return the written table read back.
"""
