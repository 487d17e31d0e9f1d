"""Column expressions that read the text cells of landed CSV files.

All work stays in Catalyst expressions (regular expressions, casts), so parsing runs inside
whole-stage code generation at scan time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cell values that mean "missing" in every column: matched exactly, case as listed, no trimming.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
                  "None", "<NA>", "#N/A", "#NA")

AMOUNT_TYPE = T.DecimalType(28, 8)

# A plain decimal number: optional sign, digits with an optional fraction (no exponent).
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Event times: date, space or T, time, up to 6 fraction digits, then optionally Z or +-HH:mm.
_TIMESTAMP_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
                      r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$")
_HAS_ZONE_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the cell is null or one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def is_token(c: Column | str) -> Column:
    """True when the cell is a non-null missing-value token."""
    c = _col(c)
    return c.isNotNull() & c.isin(*MISSING_TOKENS)


def text_cell(c: Column | str) -> Column:
    """The cell's text, exactly as landed, or null when it is missing."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def amount_cell(c: Column | str) -> Column:
    """Trimmed decimal text as DECIMAL(28,8); missing or non-numeric text gives null."""
    c = _col(c)
    trimmed = F.trim(c)
    ok = ~is_missing(c) & trimmed.rlike(_DECIMAL_PATTERN)
    return F.when(ok, trimmed.try_cast(AMOUNT_TYPE))


def timestamp_cell(c: Column | str) -> Column:
    """Event time text as a UTC instant.

    ``yyyy-MM-dd HH:mm:ss`` (or ``T`` for the space) with up to six fraction digits; a ``Z`` or
    ``+-HH:mm`` offset converts to UTC, no offset means UTC. Other text is missing. The zone is
    always made explicit, so the result does not depend on the session time zone.
    """
    c = _col(c)
    ok = ~is_missing(c) & c.rlike(_TIMESTAMP_PATTERN)
    zoned = F.when(c.rlike(_HAS_ZONE_PATTERN), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(ok, zoned.try_cast(T.TimestampType()))


def amount_is_bad(c: Column | str) -> Column:
    """Non-missing amount text that does not read as a decimal number."""
    c = _col(c)
    return ~is_missing(c) & amount_cell(c).isNull()


def timestamp_is_bad(c: Column | str) -> Column:
    """Non-missing time text that does not read as an event time."""
    c = _col(c)
    return ~is_missing(c) & timestamp_cell(c).isNull()
