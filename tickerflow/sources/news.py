"""News search responses: JSON with an ``articles`` array, newest first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.schema import NEWS_BODY

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}


def successful_responses(responses: DataFrame) -> DataFrame:
    """Responses with status 200 whose body parses with ``articles`` an array.

    Adds the parsed ``articles`` column. Any other status gives nothing, even
    with a valid body.
    """
    p = (
        responses.where(F.col("status") == 200)
        .withColumn("_p", F.from_json("body", NEWS_BODY, _PARSE_OPTIONS))
        .where(F.col("_p").isNotNull() & F.col("_p._corrupt").isNull() & F.col("_p.articles").isNotNull())
    )
    return p.select("response_id", "query", "requested_at", F.col("_p.articles").alias("articles"))


def news_articles(responses: DataFrame) -> DataFrame:
    """One row per article of every successful response, in list order (``pos``)."""
    a = successful_responses(responses).select(
        "response_id", "query", "requested_at", F.posexplode("articles").alias("pos", "a")
    )
    return a.select(
        "response_id", "query", "requested_at",
        F.col("pos").cast("int").alias("pos"),
        F.col("a.source.name").alias("source_name"),
        F.col("a.author").alias("author"),
        F.col("a.title").alias("title"),
        F.col("a.description").alias("description"),
        F.col("a.url").alias("url"),
        F.col("a.urlToImage").alias("url_to_image"),
        F.col("a.publishedAt").alias("published_at"),
        F.col("a.content").alias("content"),
    )
