"""Company profile fetches: one flat JSON object per successful request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.schema import PROFILE_BODY, PROFILE_KEYS

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}


_STRING_OR_NUMBER = r'("(?:[^"\\]|\\.)*+")|(-?(?:[0-9][0-9.eE+-]*|Infinity)|NaN)'
#: A control character, which valid JSON never holds unescaped.
_MARK = "\x01"


def numbers_as_text(body: Column) -> Column:
    """A JSON text with every number turned into a string, digit for digit.

    The JSON parser re-renders numbers (``34638730506.31`` becomes
    ``3.463873050631E10``) and rejects ``Infinity`` and ``NaN``. Strings are matched
    first, so numbers inside them stay as they are.
    """
    marked = F.regexp_replace(body, _STRING_OR_NUMBER, f"$1{_MARK}$2{_MARK}")
    return F.replace(F.replace(marked, F.lit(_MARK * 2), F.lit("")), F.lit(_MARK), F.lit('"'))


def body_size(body: Column) -> Column:
    """How many keys a JSON object has; null for text that is no complete object."""
    return F.when(body.rlike(r"^\s*\{"), F.size(F.from_json(numbers_as_text(body), "map<string,string>")))


def successful_profiles(fetches: DataFrame) -> DataFrame:
    """Successful fetches, once per fetch_id, with the 29 wanted keys as text.

    Success means status 200 and a body that parses as a JSON object; ``{}``
    counts (all keys null), truncated or non-object bodies do not. Rows landed
    twice are exact copies and count once.
    """
    p = (
        fetches.where(F.col("status") == 200)
        .dropDuplicates(["fetch_id"])
        .withColumn("_p", F.from_json(numbers_as_text(F.col("body")), PROFILE_BODY, _PARSE_OPTIONS))
        .where(F.col("_p").isNotNull() & F.col("_p._corrupt").isNull() & F.col("body").rlike(r"^\s*\{"))
    )
    return p.select(
        "fetch_id", "symbol", "fetched_at",
        *[F.col("_p")[k].alias(k) for k in PROFILE_KEYS],
    )
