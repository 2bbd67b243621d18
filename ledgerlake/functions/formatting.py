"""Formatting of typed values back to wire text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def wire_time(c: str | Column) -> Column:
    """TIMESTAMP to yyyy-MM-ddTHH:mm:ssZ, whole seconds, in the session zone
    (which must be UTC)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, WIRE_TIME_FORMAT)


def amount_text(c: str | Column) -> Column:
    """DECIMAL amount to plain decimal text that reads back to the same value;
    None stays None."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")
