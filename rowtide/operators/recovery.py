"""Second chance for messages whose values are only written in the wrong form."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.columns import message_text, parse_object, typed_value
from rowtide.functions.decode import present_fields, with_parsed
from rowtide.spec import WIRE_TYPES, Field, TableSpec

# JSON's grammar of whole numbers and of all numbers.
JSON_INTEGER = r"^-?(0|[1-9][0-9]*)\z"
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# First and last millisecond of the years 1 to 9999.
MILLIS_RANGE = (-62135596800000, 253402300799999)


def _lenient_value(text: Column, integer: Column, field: Field) -> Column:
    """A field's typed value; numbers may be quoted, times may be epoch milliseconds."""
    if field.wire in ("int", "long", "number"):
        grammar = JSON_NUMBER if field.wire == "number" else JSON_INTEGER
        return typed_value(F.when(text.rlike(grammar), text).try_cast(WIRE_TYPES[field.wire]), field)
    if field.wire == "iso_time":
        return F.coalesce(typed_value(text, field), F.timestamp_millis(F.when(integer.between(*MILLIS_RANGE), integer)))
    return typed_value(text, field)


def retry_bad_records(bad: DataFrame, spec: TableSpec, keep: tuple[str, ...]) -> DataFrame:
    """Decode quarantined messages again, leniently; ``recovered`` tells which are now whole.

    ``bad`` has the message text in ``raw`` and the record's ``key``, which
    gives the id if the message does not.  A record is recovered if it names
    every column of ``spec``, its id is known and no other value is lost.
    """
    text = F.col("raw")
    integers = parse_object(text, ", ".join(f"`{f.name}` BIGINT" for f in spec.fields))
    parsed = with_parsed(bad, F.struct(present_fields(text, spec).alias("text"), integers.alias("integer")), "_m")
    id_field = spec.field(spec.key[0])
    key_id = parse_object(message_text("key"), f"`{id_field.name}` {id_field.dtype}")[id_field.name]
    values = {f.name: _lenient_value(F.col("_m.text")[f.name], F.col("_m.integer")[f.name], f) for f in spec.fields}
    values[id_field.name] = F.coalesce(values[id_field.name], key_id)
    typed = parsed.select(*keep, "raw", "_m", *[value.alias(name) for name, value in values.items()])

    complete = F.size(F.array_except(F.array(*map(F.lit, spec.names)), F.json_object_keys("raw"))) == 0
    kept = [F.col("_m.text")[n].isNull() | F.col(n).isNotNull() for n in spec.names]
    whole = reduce(lambda a, b: a & b, kept, F.col("_m.text").isNotNull() & complete & F.col(id_field.name).isNotNull())
    return typed.withColumn("recovered", F.coalesce(whole, F.lit(False))).drop("_m")
