"""Replication into a table that gains the columns its source table gains.

Fields that the table does not know are stored with each row, by name.  A
schema change on the log only adds a name to the table's column list, and
readers take that column's values from the stored fields.  So no stored row is
rewritten, and a message read before its schema change loses nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.columns import message_text, object_fields, parse_object
from rowtide.functions.decode import decode_rows
from rowtide.sinks.parquet import BatchTableSink, read_written, write_batch
from rowtide.spec import TableSpec

# Comments and text in quotes, which can hold anything.
NOT_CODE = r"""(?s)/\*.*?\*/|--[^\n]*|#[^\n]*|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
# Things that ALTER TABLE can add besides columns.
OTHER_PARTS = r"(?!(?:column|index|key|unique|primary|foreign|constraint|fulltext|spatial|check|partition)\b)"
ADD_COLUMN = rf"(?i)\badd\s+(?:column\s+(?:if\s+not\s+exists\s+)?|{OTHER_PARTS})`?(\w+)`?\s+\w"
ADD_LIST = r"(?i)\badd\s*(?:column\s*)?\("
LISTED_COLUMN = rf"(?i)^\s*{OTHER_PARTS}`?(\w+)`?\s+\w"


def _column_names(ddl: Column) -> Column:
    """Names of all columns that one statement adds, alone (``ADD a INT``) or in a list (``ADD (a INT, b INT)``)."""
    ddl = F.regexp_replace(ddl, ADD_LIST, "add [")
    for _ in range(2):  # sizes such as (10,2), and what is left around them
        ddl = F.regexp_replace(ddl, r"\([^()]*\)", " ")
    lists = F.regexp_extract_all(ddl, F.lit(r"add \[([^)]*)"), F.lit(1))
    listed = F.transform(F.flatten(F.transform(lists, lambda x: F.split(x, ","))), lambda x: F.regexp_extract(x, LISTED_COLUMN, 1))
    return F.filter(F.concat(F.regexp_extract_all(ddl, F.lit(ADD_COLUMN), F.lit(1)), listed), lambda name: name != "")


def added_columns(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Names of the columns that schema-change records add to the table of ``spec``, one column per row."""
    message = parse_object(message_text("value"), "databaseName STRING, ddl STRING")
    changes = changes.select(message["databaseName"].alias("database"), F.regexp_replace(message["ddl"], NOT_CODE, " ").alias("ddl"))
    alter, table = r"(?i)^\s*alter\s+table\s+(?-i)", rf"`?{re.escape(spec.table)}`?\s"
    named = F.col("ddl").rlike(rf"{alter}`?{re.escape(spec.database)}`?\s*\.\s*{table}")
    unnamed = F.col("ddl").rlike(alter + table) & (F.col("database") == spec.database)
    names = changes.where(named | unnamed).select(F.explode(_column_names(F.col("ddl"))).alias("name"))
    return names.where(~F.lower("name").isin([n.lower() for n in spec.names]))


class WideningTableSink:
    """``foreachBatch`` sink for stamped records of one table's topic and of the schema-change topic."""

    def __init__(self, target: str, checkpoint: str, spec: TableSpec, prefix: str, metrics: str | None = None, lane: str = ""):
        self.columns = f"{target}/_columns/{lane}"
        self.spec = spec
        self.prefix = prefix
        self.rows = BatchTableSink(f"{target}/{lane}", checkpoint, spec.sort_key, metrics)

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            changes = df.where(df.topic == self.prefix)
            if not changes.isEmpty():
                write_batch(added_columns(changes, self.spec), self.columns, batch_id)
            records = df.where(df.topic == self.spec.topic(self.prefix))
            rows = decode_rows(records, self.spec, keep=("inserted_at", "value"))
            other = F.map_filter(object_fields(message_text("value")), lambda name, _: ~name.isin(self.spec.names))
            self.rows(rows.select(*self.spec.names, other.alias("other_fields"), "inserted_at"), batch_id)
        finally:
            df.unpersist()


def read_widened(spark: SparkSession, target: str, spec: TableSpec) -> DataFrame:
    """The stored rows with the columns of ``spec``, all columns added since (as text), and ``inserted_at``."""
    names = read_written(spark, f"{target}/_columns", "name string").select("name").distinct().collect()
    added = {row["name"].lower(): row["name"] for row in sorted(names)}
    fields = [f"`{f.name}` {f.dtype}" for f in spec.fields] + ["other_fields map<string,string>", "inserted_at timestamp"]
    rows = read_written(spark, target, ", ".join(fields))
    return rows.select(*spec.names, *[F.try_element_at("other_fields", F.lit(n)).alias(n) for n in added.values()], "inserted_at")
