"""Parsing of wire text into typed columns.

All functions return Catalyst expressions (no Python UDFs), so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: date, 'T' or space, hh:mm:ss, optional fraction,
# optional zone (Z or a numeric offset).  No zone means UTC (the session zone).
ISO_DATETIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
)

# The one wire layout of the keyed-upsert track: yyyy-MM-ddTHH:mm:ssZ.
WIRE_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"

# A decimal number with an optional sign, fraction and exponent.
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

AMOUNT_TYPE = "decimal(18,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strip(c: Column) -> Column:
    """Without outer white space (what `\\s` matches).  Most texts have none, which
    this finds from two characters; a pattern would search all of them."""
    return F.trim(c, F.lit(" \t\n\x0b\f\r"))


def is_iso_timestamp_text(c: str | Column) -> Column:
    """True when the text has an ISO-8601 date-time layout (the calendar
    check happens in the cast)."""
    return F.coalesce(_col(c).rlike(ISO_DATETIME_PATTERN), F.lit(False))


def iso_timestamp(c: str | Column) -> Column:
    """ISO-8601 text to TIMESTAMP, honouring a zone; None when the layout is
    wrong or the date impossible.  Needs a UTC session for zone-less text."""
    c = _col(c)
    return F.when(is_iso_timestamp_text(c), c.try_cast("timestamp"))


def pattern_timestamp(c: str | Column) -> Column:
    """Strict yyyy-MM-ddTHH:mm:ssZ text to TIMESTAMP (UTC); anything else,
    including impossible dates, gives None."""
    c = _col(c)
    return F.when(F.coalesce(c.rlike(WIRE_DATETIME_PATTERN), F.lit(False)),
                  c.try_cast("timestamp"))


def is_amount_text(c: str | Column) -> Column:
    """True when the text (outer white space ignored) is a decimal number."""
    return F.coalesce(_strip(_col(c)).rlike(DECIMAL_NUMBER_PATTERN), F.lit(False))


def amount_decimal(c: str | Column) -> Column:
    """Decimal text to DECIMAL(18,2), rounding half up to cents; None when
    not a number or too large for the type."""
    c = _col(c)
    return F.when(is_amount_text(c), _strip(c).try_cast(AMOUNT_TYPE))


def op_rank(c: str | Column) -> Column:
    """Order of change kinds at one instant: insert < update < delete.
    Other values give None (they are never valid changes)."""
    c = _col(c)
    return (F.when(c == "I", F.lit(0))
            .when(c == "U", F.lit(1))
            .when(c == "D", F.lit(2)))


def soft_op_rank(c: str | Column) -> Column:
    """Keyed-upsert order of change kinds: null < I < U < D < anything else."""
    c = _col(c)
    return (F.when(c.isNull(), F.lit(-1))
            .when(c == "I", F.lit(0))
            .when(c == "U", F.lit(1))
            .when(c == "D", F.lit(2))
            .otherwise(F.lit(3)))


def true_or_false(col: str) -> Column:
    """Boolean from the words true and false in any case; null otherwise."""
    return F.when(F.lower(col) == "true", True).when(F.lower(col) == "false", False)
