"""Column expressions used across the operators: parsing wire text into typed
values, ranking change kinds, and formatting typed values back to wire text."""

from ledgerlake.functions.parsing import (
    amount_decimal,
    iso_timestamp,
    op_rank,
    pattern_timestamp,
    soft_op_rank,
    is_iso_timestamp_text,
    is_amount_text,
)
from ledgerlake.functions.formatting import amount_text, wire_time

__all__ = [
    "amount_decimal",
    "iso_timestamp",
    "op_rank",
    "pattern_timestamp",
    "soft_op_rank",
    "is_iso_timestamp_text",
    "is_amount_text",
    "amount_text",
    "wire_time",
]
