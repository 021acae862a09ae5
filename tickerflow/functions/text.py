"""Text handling for symbols and listing fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that a pandas CSV reader treats as missing by default; the legacy
# listing universe drops any field equal to one of them (exact, case-sensitive).
LEGACY_MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def empty_as_null(c: Column) -> Column:
    """Missing listing text: absent, null and the empty string all become null."""
    return F.nullif(c, F.lit(""))


def normalize_symbol(raw: Column) -> Column:
    """Typed input to a symbol: outer spaces, tabs and newlines removed, upper-cased.

    Empty results are not symbols (null). No other Unicode normalisation is done,
    so full-width letters stay distinct and match nothing.
    """
    trimmed = F.regexp_replace(raw, r"^[ \t\n\r\f\u000B]+|[ \t\n\r\f\u000B]+$", "")
    return F.nullif(F.upper(trimmed), F.lit(""))


def normalize_symbol_value(s: str | None) -> str | None:
    """The same normalisation for a single parameter value on the driver."""
    if s is None:
        return None
    v = s.strip(" \t\n\r\f\v").upper()
    return v or None


def legacy_missing(c: Column) -> Column:
    """True when the field counts as missing after the legacy CSV round trip."""
    return c.isNull() | c.isin(*LEGACY_MISSING_TOKENS)
