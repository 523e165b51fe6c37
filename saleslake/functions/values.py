"""Column functions that read money, epoch times and integers from text.

Casting raw text directly is too lenient for validation (Spark trims white
space and accepts forms the order feed does not allow), so each reader checks
the text's shape first and only then casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number, optionally signed, plain or with an exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An optionally signed run of ASCII digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Epoch milliseconds of 0001-01-01 00:00:00.000 and 9999-12-31 23:59:59.999 UTC.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999
# Orders paying less than this are dropped (inclusive threshold).
MIN_PAY_AMOUNT = 10
# Exact type of amounts before rounding.
_EXACT = "decimal(38,18)"
# Small amounts keep twice the places when they are compared; larger ones don't fit and need no more than a double.
_COMPARED = "decimal(38,36)"


def is_decimal_text(text: Column) -> Column:
    """True when ``text`` is a finite decimal number; 'NaN', 'Infinity' and '12,50' are not."""
    return F.coalesce(text.rlike(DECIMAL_TEXT), F.lit(False))


def at_least(text: Column, threshold: float = MIN_PAY_AMOUNT) -> Column:
    """True when the decimal ``text`` is at least ``threshold``, compared unrounded."""
    return is_decimal_text(text) & F.coalesce(
        text.try_cast(_COMPARED) >= F.lit(threshold).try_cast(_COMPARED),
        text.try_cast(_EXACT) >= F.lit(threshold).cast(_EXACT),
        text.try_cast("double") >= F.lit(float(threshold)),
        F.lit(False))


def money(text: Column, scale: int = 2, precision: int = 18) -> Column:
    """The decimal ``text`` rounded half up to ``scale`` places, as DECIMAL(precision, scale)."""
    exact = text.try_cast(_EXACT)
    return F.when(is_decimal_text(text), F.round(exact, scale).try_cast(f"decimal({precision},{scale})"))


def epoch_millis(text: Column) -> Column:
    """Epoch milliseconds from integer text, or null when malformed or outside years 1-9999."""
    value = F.when(F.coalesce(text.rlike(INTEGER_TEXT), F.lit(False)), text.try_cast("bigint"))
    return F.when(value.between(MIN_EPOCH_MS, MAX_EPOCH_MS), value)


def millis_to_ts(ms: Column) -> Column:
    """TIMESTAMP of epoch milliseconds."""
    return F.timestamp_millis(ms)


def long_text(text: Column) -> Column:
    """A signed 64-bit integer from text that is only an optional sign and digits, else null."""
    return F.when(F.coalesce(text.rlike(INTEGER_TEXT), F.lit(False)), text.try_cast("bigint"))


def int_text(text: Column) -> Column:
    """A signed 32-bit integer from text that is only an optional sign and digits, else null."""
    return F.when(F.coalesce(text.rlike(INTEGER_TEXT), F.lit(False)), text.try_cast("int"))
