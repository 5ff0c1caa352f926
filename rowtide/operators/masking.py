"""Replacing numbers that identify people by pseudonyms that still join."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.columns import is_json_object, message_text

ROUNDS = 8
HALF = 1 << 16


def _shuffled(number: Column, secret: str) -> Column:
    """A 32-bit number's place in an order of all 32-bit numbers that only ``secret`` tells (a Feistel network)."""
    unsigned = F.pmod(number.cast("bigint"), F.lit(HALF * HALF))
    start = F.struct(F.floor(unsigned / HALF).cast("bigint").alias("left"), F.pmod(unsigned, F.lit(HALF)).alias("right"))

    def turn(halves: Column, step: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(secret), step, halves["right"]), 256)
        mixed = halves["left"].bitwiseXOR(F.conv(F.substring(digest, 1, 4), 16, 10).cast("bigint"))
        return F.struct(halves["right"].alias("left"), mixed.alias("right"))

    def signed(halves: Column) -> Column:
        upper = halves["left"] - F.when(halves["left"] >= HALF // 2, HALF).otherwise(0)
        return (upper * HALF + halves["right"]).cast("int")

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, signed)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def pseudonym(number: Column, secret: str) -> Column:
    """A 32-bit number's pseudonym, another 32-bit number: no two share one, and 0 and NULL stay.

    It depends on the number and ``secret`` alone, so copies made at different
    times join, and shows neither the order nor the closeness of numbers.
    """
    # The number whose pseudonym would be 0 takes the one that 0 leaves free.
    free = lambda made: F.when(made == 0, _shuffled(F.lit(0), secret)).otherwise(made)
    return _once(number.cast("int"), lambda n: F.when(n != 0, _once(_shuffled(n, secret), free)).otherwise(n))


def mask_messages(records: DataFrame, field: str, secret: str) -> DataFrame:
    """Change records with the number in ``field`` of each JSON message replaced by its pseudonym.

    All other fields keep their values.  Tombstones and messages without the
    number stay as they are.  Records whose value is no JSON object, or whose
    ``field`` is neither null nor a 32-bit integer, could reveal a number in a
    form that is not recognised, so they are left out.
    """
    text = message_text("value")
    fields = F.when(is_json_object(text), F.from_json(text, "MAP<STRING, VARIANT>"))
    parsed = records.select("*", F.inline(F.array(F.struct(fields.alias("_fields")))))
    found = F.col("_fields")[field]
    missing = found.isNull() | F.is_variant_null(found)
    number = F.when(F.schema_of_variant(found) == "BIGINT", F.try_variant_get(found, "$", "int"))
    masked = F.transform_values("_fields", lambda name, value: F.when(name == field, F.parse_json(F.col("_masked").cast("string"))).otherwise(value))
    # As a generated column, the pseudonym is computed once and not again wherever it is used.
    known = parsed.select("*", F.inline(F.array(F.struct(pseudonym(number, secret).alias("_masked"))))).where(
        F.col("value").isNull() | (F.col("_fields").isNotNull() & (missing | F.col("_masked").isNotNull()))
    )
    value = F.when(F.col("_masked").isNull(), F.col("value")).otherwise(F.to_json(masked).cast("binary"))
    return known.select(*(value.alias("value") if c == "value" else F.col(c) for c in records.columns))
