"""Table descriptions shared by every operator.

A :class:`TableSpec` names a captured source table and describes each column
twice: the typed column of the row, and how its value travels inside a change
message (its *wire* encoding).  Wire, envelope and warehouse schemas are all
derived from the spec, so no operator hard-codes a particular table.
"""

from __future__ import annotations

import datetime as _dt
import re
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import types as T

# Wire encodings a column can use inside a JSON change message.
#   int      JSON integer, 32-bit
#   long     JSON integer, 64-bit
#   text     JSON string kept exactly (a JSON number becomes its text)
#   number   JSON number turned into a decimal, rounding half-up
#   iso_time ISO-8601 text with zone, read as an instant
#   cents    JSON integer holding the decimal unscaled (for example cents)
#   micros   JSON integer holding epoch microseconds
WIRE_TYPES = {
    "int": "INT",
    "long": "BIGINT",
    "text": "STRING",
    "number": "DOUBLE",
    "iso_time": "STRING",
    "cents": "BIGINT",
    "micros": "BIGINT",
}


_SIMPLE_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
}


def spark_type(dtype: str) -> T.DataType:
    """Spark type for the small set of column types specs use."""
    name = dtype.strip().lower()
    if name in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[name]
    m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", name)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    raise ValueError(f"unsupported column type {dtype!r}")


@dataclass(frozen=True)
class Field:
    """One column: typed Spark type, wire encoding and warehouse default."""

    name: str
    dtype: str
    wire: str
    default: object = None

    def spark_type(self) -> T.DataType:
        return spark_type(self.dtype)


@dataclass(frozen=True)
class TableSpec:
    """An immutable description of one captured table."""

    database: str
    table: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    sort_key: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    def topic(self, prefix: str) -> str:
        """Topic name the capture service publishes this table on."""
        return f"{prefix}.{self.database}.{self.table}"

    def row_schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.spark_type(), True) for f in self.fields])

    def row_ddl(self) -> str:
        return ", ".join(f"{f.name}: {f.dtype}" for f in self.fields)

    def wire_ddl(self) -> str:
        """Schema of a flat message: one wire-typed field per column."""
        return ", ".join(f"`{f.name}` {WIRE_TYPES[f.wire]}" for f in self.fields)

    def with_types(self, **dtypes: str) -> "TableSpec":
        return replace(self, fields=tuple(replace(f, dtype=dtypes.get(f.name, f.dtype)) for f in self.fields))

    def with_wire(self, **wires: str) -> "TableSpec":
        return replace(self, fields=tuple(replace(f, wire=wires.get(f.name, f.wire)) for f in self.fields))

    def with_fields(self, *extra: Field) -> "TableSpec":
        return replace(self, fields=self.fields + tuple(extra))


EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)

# The shop's order table as the flat feed carries it: the new row only, with
# the price as a JSON number and the creation time as ISO-8601 text.  Defaults
# are the warehouse's type defaults for its non-null columns.
ORDERS = TableSpec(
    database="storefront",
    table="orders",
    fields=(
        Field("id", "int", "int", 0),
        Field("customer_id", "int", "int", 0),
        Field("product_name", "string", "text", ""),
        Field("price", "decimal(10,2)", "number", Decimal("0.00")),
        Field("status", "string", "text", ""),
        Field("created_at", "timestamp", "iso_time", EPOCH),
    ),
    key=("id",),
    sort_key=("id", "created_at"),
)

# Row images inside full change envelopes: integer cents, epoch microseconds,
# and the coupon column added by a schema change during capture.
ORDERS_IMAGE = ORDERS.with_wire(price="cents", created_at="micros").with_fields(
    Field("coupon_code", "string", "text", None)
)

# The second captured table of the shop database.
PRODUCTS = TableSpec(
    database="storefront",
    table="products",
    fields=(
        Field("product_id", "bigint", "long", 0),
        Field("sku", "string", "text", ""),
        Field("title", "string", "text", ""),
        Field("list_price", "decimal(10,2)", "number", Decimal("0.00")),
        Field("active", "int", "int", 0),
        Field("updated_at", "timestamp", "iso_time", EPOCH),
    ),
    key=("product_id",),
    sort_key=("product_id", "updated_at"),
)

# An append-only table without a primary key (its records carry no key).
AUDIT_EVENTS = TableSpec(
    database="storefront",
    table="audit_events",
    fields=(
        Field("actor", "string", "text", ""),
        Field("action", "string", "text", ""),
        Field("detail", "string", "text", ""),
        Field("at", "timestamp", "iso_time", EPOCH),
    ),
    key=(),
    sort_key=("at",),
)

# A table of another database on the same server.
INVOICES = TableSpec(
    database="billing",
    table="invoices",
    fields=(
        Field("invoice_id", "bigint", "long", 0),
        Field("order_id", "bigint", "long", 0),
        Field("amount", "decimal(12,2)", "number", Decimal("0.00")),
        Field("issued_at", "timestamp", "iso_time", EPOCH),
    ),
    key=("invoice_id",),
    sort_key=("invoice_id", "issued_at"),
)

# Columns of a log record as a stream reader returns it.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]
