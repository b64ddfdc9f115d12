"""Text conversions used by catalog and batch jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as exported by the catalog: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
# An optionally signed decimal integer.
INTEGER_PATTERN = r"^[+-]?\d+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text_to_double(text: str | Column) -> Column:
    """Read decimal text such as ``123.45`` or ``-1.0``; anything else (``n/a``, ``1,234.00``) is null."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def int32_from_text(text: str | Column) -> Column:
    """Integer text without surrounding blanks that fits 32 bits, else null (``12.0`` and ``n/a`` give null)."""
    t = F.trim(_col(text))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def small_letters(text: str | Column) -> Column:
    """A to Z as small letters; other characters stay as they are."""
    return F.translate(_col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def product_label(name: str | Column) -> Column:
    """First character upper case, the rest lower case, then `` Product``; null stays null."""
    n = _col(name)
    rest = F.substr(n, F.lit(2))
    return F.concat(F.upper(F.substr(n, F.lit(1), F.lit(1))), F.lower(rest), F.lit(" Product"))


def cents_from_decimal_text(text: str | Column) -> Column:
    """Decimal text times 100, rounded half away from zero to a whole number of cents."""
    t = _col(text)
    exact = t.try_cast("decimal(38,12)")
    return F.when(t.rlike(DECIMAL_PATTERN), F.round(exact * F.lit(100), 0).try_cast("bigint"))


def price_from_cents(cents: str | Column) -> Column:
    """Whole cents to currency units, rounded to two places with halves to even."""
    return F.bround(_col(cents).cast("double") / F.lit(100.0), 2)


def json_string(value: str | Column) -> Column:
    """A JSON string literal of the text, or ``null``."""
    arr = F.to_json(F.array(_col(value).cast("string")))
    return F.substr(arr, F.lit(2), F.length(arr) - F.lit(2))
