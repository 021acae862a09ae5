"""Casting and display formatting of fundamentals and prices.

Payload values arrive as JSON text; these expressions type them without
raising under ANSI mode (every cast is a ``try_cast``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts whose rounded absolute value reaches this limit do not fit the
# legacy ten-digit decimal and are shown as missing in the legacy format.
LEGACY_AMOUNT_LIMIT = 10_000_000_000


def _is_finite(d: Column) -> Column:
    return ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))


def _number(text: Column) -> Column:
    """The text, or null where a cast would read a trailing type letter (``12d``) as part of a number."""
    return F.when(~text.rlike(r"[0-9.][dDfF]\s*$"), text)


def to_double(text: Column) -> Column:
    """Ratio: any numeric text to double; infinities kept, NaN and junk null."""
    d = _number(text).try_cast("double")
    return F.when(~F.isnan(d), d)


def to_int_truncated(text: Column) -> Column:
    """Integer count (employees): numeric text truncated toward zero, else null."""
    d = _number(text).try_cast("double")
    return F.when(_is_finite(d), d.try_cast("int"))


def to_amount(text: Column) -> Column:
    """Amount: numeric text rounded half-up to a whole number as bigint, else null.

    Goes through an exact decimal so that values of ten billion and more, and
    halves such as 9999999999.5, round exactly.
    """
    dec = text.try_cast("decimal(38,18)")
    via_double = _number(text).try_cast("double")
    dec = F.coalesce(dec, F.when(_is_finite(via_double), via_double.try_cast("decimal(38,18)")))
    return F.round(dec, 0).try_cast("bigint")


def format_ratio(d: Column) -> Column:
    """Two decimals with thousands commas, rounding the exact binary value half-up.

    2.675 gives 2.67, 0.125 gives 0.13, -0.001 gives -0.00, infinity gives ∞ and -∞.
    """
    # Only odd multiples of 1/8 lie exactly between two hundredths; format_number would round them to even.
    tie = (F.abs(d) < 1e15) & (F.abs(d * 8) % 2 == 1)
    return F.when(tie, F.format_number(F.round(d.try_cast("decimal(38,3)"), 2), 2)).otherwise(F.format_number(d, 2))


def format_amount(n: Column) -> Column:
    """Whole number with thousands commas."""
    return F.format_number(n.cast("decimal(38,0)"), 0)


def format_amount_legacy(n: Column) -> Column:
    """As :func:`format_amount`, but null when the amount has ten or more digits."""
    return F.when(F.abs(n.cast("decimal(38,0)")) < F.lit(LEGACY_AMOUNT_LIMIT), format_amount(n))


def price_round(d: Column) -> Column:
    """Display price: close×100 rounded half-even in double precision, over 100."""
    return F.rint(d * F.lit(100.0)) / F.lit(100.0)
