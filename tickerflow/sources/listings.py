"""Listing page downloads: JSON pages of exchange listing records.

A page is usable when its HTTP status is 200 and its body is a JSON object whose
``data.rows`` is an array. Each element of ``data.rows`` is one listing record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.text import empty_as_null
from tickerflow.schema import LISTING_BODY, LISTING_PAYLOAD_KEYS

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}


def _parsed(pages: DataFrame) -> DataFrame:
    return pages.withColumn("_p", F.from_json("body", LISTING_BODY, _PARSE_OPTIONS))


def _unusable_reason(status: Column, parsed: Column, body: Column) -> Column:
    return (
        F.when(status != 200, F.lit("status"))
        .when(body.isNull(), F.lit("no_body"))
        .when(parsed.isNull() | parsed["_corrupt"].isNotNull(), F.lit("unparseable"))
        .when(parsed["data"].isNull(), F.lit("no_data"))
        .when(parsed["data"]["rows"].isNull(), F.lit("no_rows_array"))
    )


def usable_pages(pages: DataFrame) -> DataFrame:
    """Usable pages with their parsed record array in column ``rows``."""
    p = _parsed(pages)
    return (
        p.where(_unusable_reason(p["status"], p["_p"], p["body"]).isNull())
        .select("page_id", "requested_at", F.col("_p.data.rows").alias("rows"))
    )


def quarantined_pages(pages: DataFrame) -> DataFrame:
    """Unusable pages with page_id, status and the reason they were set aside."""
    p = _parsed(pages)
    reason = _unusable_reason(p["status"], p["_p"], p["body"])
    return p.where(reason.isNotNull()).select("page_id", "status", reason.alias("reason"))


def listing_rows(pages: DataFrame) -> DataFrame:
    """One typed row per listing record of every usable page.

    Text is kept exactly (untrimmed, case preserved); empty strings are missing.
    ``ipo_year`` is null unless the text is an integer; ``last_sale`` drops a
    leading ``$``. A page downloaded twice yields its rows twice.
    """
    rows = usable_pages(pages).select(
        "page_id", "requested_at", F.posexplode("rows").alias("row_pos", "r")
    )

    def field(k: str) -> Column:
        return empty_as_null(F.col("r")[k])

    last_sale = F.regexp_replace(field("lastsale"), r"^\$", "")
    return rows.select(
        "page_id",
        F.col("row_pos").cast("int").alias("row_pos"),
        "requested_at",
        field("symbol").alias("symbol"),
        field("name").alias("name"),
        field("country").alias("country"),
        field("sector").alias("sector"),
        field("industry").alias("industry"),
        F.when(field("ipoyear").rlike(r"^\s*[+-]?[0-9]+\s*$"), field("ipoyear").try_cast("int")).alias("ipo_year"),
        last_sale.try_cast("double").alias("last_sale"),
        field("marketCap").try_cast("double").alias("market_cap"),
    )


def payload_rows(usable: DataFrame) -> DataFrame:
    """The twelve payload fields of every listing record as text, repeated and nameless symbols included."""
    records = usable.select(F.explode("rows").alias("r"))
    return records.select(*[empty_as_null(F.col("r")[k]).alias(k) for k in LISTING_PAYLOAD_KEYS])
