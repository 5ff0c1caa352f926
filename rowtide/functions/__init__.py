"""Column functions: JSON message decoding and encoding, typed conversions."""

from rowtide.functions.columns import (
    cents_to_decimal,
    is_json_object,
    message_text,
    micros_to_timestamp,
    normalise_status,
    parse_timestamp,
    stamp_ingestion,
    typed_value,
    utc_day,
    utc_hour,
    whole_second,
)
from rowtide.functions.decode import (
    decode_envelopes,
    decode_rows,
    image_struct,
    parse_envelopes,
    present_fields,
)
from rowtide.functions.encode import encode_records, json_key

__all__ = [
    "cents_to_decimal",
    "decode_envelopes",
    "decode_rows",
    "encode_records",
    "image_struct",
    "is_json_object",
    "json_key",
    "message_text",
    "micros_to_timestamp",
    "normalise_status",
    "parse_envelopes",
    "parse_timestamp",
    "present_fields",
    "stamp_ingestion",
    "typed_value",
    "utc_day",
    "utc_hour",
    "whole_second",
]
