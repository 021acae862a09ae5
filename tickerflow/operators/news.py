"""News feeds for the lookup page and article-level news analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.dates import trade_date_of

FEED_SIZE = 9
# Zero-based list position of the article the legacy page appends when fewer
# than nine described articles qualify.
LEGACY_EXTRA_POS = 9


def _described(c):
    return c.isNotNull() & (F.length(c) > 0)


def news_described(articles: DataFrame) -> DataFrame:
    """Articles whose description is present and non-empty (blank text passes)."""
    return articles.where(_described(F.col("description"))).select(
        "response_id", "query", "pos", "title", "description", "url", "url_to_image", "published_at"
    )


def top_described(articles: DataFrame, n: int = FEED_SIZE) -> DataFrame:
    """Per response, the first ``n`` described articles in list order, ranked 1..n.

    Responses hold at most a hundred articles, so the window is bounded.
    """
    w = Window.partitionBy("response_id").orderBy("pos")
    return (
        news_described(articles)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
    )


def news_top_n(articles: DataFrame) -> DataFrame:
    return top_described(articles).select(
        "response_id", "query", "rank", "pos", "title", "url", "description", "published_at"
    )


def news_tenth_fallback(articles: DataFrame) -> DataFrame:
    """The legacy list: first nine described articles, plus the tenth article unfiltered.

    The tenth (position 9) is appended, whatever its description, when fewer
    than nine articles qualified and the response has at least ten articles.
    """
    top = top_described(articles).select("response_id", F.col("rank").alias("slot"), "pos", "title", "url", "description")
    per_response = articles.groupBy("response_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.least(F.count_if(_described(F.col("description"))), F.lit(FEED_SIZE)).alias("_k"),
    )
    extra = (
        articles.where(F.col("pos") == LEGACY_EXTRA_POS)
        .join(per_response, "response_id")
        .where((F.col("_k") < FEED_SIZE) & (F.col("_n") > LEGACY_EXTRA_POS))
        .select("response_id", (F.col("_k") + 1).cast("int").alias("slot"), "pos", "title", "url", "description")
    )
    return top.unionByName(extra)


def latest_successful_response(articles_source: DataFrame) -> DataFrame:
    """Per query, the id of its latest successful response (requested_at, then response_id)."""
    m = articles_source.groupBy("query").agg(F.max(F.struct("requested_at", "response_id")).alias("_m"))
    return m.select("query", F.col("_m.response_id").alias("response_id"))


def news_feed(responses_ok: DataFrame, articles: DataFrame) -> DataFrame:
    """Per queried symbol, the up to nine described articles of its latest successful response."""
    latest = latest_successful_response(responses_ok).select("response_id")
    top = top_described(articles.join(latest, "response_id", "left_semi"))
    return top.select(
        F.col("query").alias("symbol"), "rank", "pos", "title", "url", "description", "published_at",
        F.nullif(F.col("url_to_image"), F.lit("")).alias("image_url"),
    )


def _none_if_null(c):
    return F.coalesce(c, F.lit("None"))


def news_cards(feed: DataFrame) -> DataFrame:
    """Markdown card text for each feed article plus its optional image URL."""
    card = F.concat(
        F.lit("**["), _none_if_null(F.col("title")), F.lit("]("), _none_if_null(F.col("url")), F.lit(")**\n"),
        _none_if_null(F.col("description")), F.lit("\n*Published on "), _none_if_null(F.col("published_at")),
        F.lit("*"),
    )
    return feed.select("symbol", "rank", card.alias("card"), F.nullif(F.col("image_url"), F.lit("")).alias("image_url"))


def news_dedup(articles: DataFrame) -> DataFrame:
    """One row per distinct URL: first seen, times seen, distinct queries, earliest details."""
    a = articles.where(F.col("url").isNotNull())
    first = F.min(F.struct("requested_at", "response_id", "pos", "title", "published_at", "source_name"))
    g = a.groupBy("url").agg(
        F.min("requested_at").alias("first_seen"),
        F.count(F.lit(1)).alias("times_seen"),
        F.count_distinct("query").alias("queries"),
        first.alias("_f"),
    )
    return g.select(
        "url", "first_seen", "times_seen", "queries",
        F.col("_f.title").alias("title"), F.col("_f.published_at").alias("published_at"),
        F.col("_f.source_name").alias("source_name"),
    )


def news_daily_mentions(articles: DataFrame) -> DataFrame:
    """Distinct articles per symbol per publication day."""
    d = trade_date_of(F.col("published_at"))
    return (
        articles.where(F.col("url").isNotNull()).select("query", d.alias("published_date"), "url")
        .where(F.col("published_date").isNotNull())
        .groupBy("query", "published_date").agg(F.count_distinct("url").alias("articles"))
    )


def news_source_counts(articles: DataFrame) -> DataFrame:
    """Per source: distinct articles, distinct symbols and the share of described articles."""
    a = articles.where(F.col("url").isNotNull())
    per_url = a.groupBy("source_name", "url").agg(F.max(_described(F.col("description")).cast("int")).alias("_d"))
    urls = per_url.groupBy("source_name").agg(F.count(F.lit(1)).alias("articles"), F.avg("_d").alias("described_share"))
    syms = a.groupBy("source_name").agg(F.count_distinct("query").alias("symbols"))
    return urls.join(syms, urls["source_name"].eqNullSafe(syms["source_name"])).select(
        urls["source_name"], "articles", "symbols", "described_share"
    )


def news_distinct_urls_approx(articles: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct article URLs per symbol (HyperLogLog++ sketch)."""
    return articles.where(F.col("url").isNotNull()).groupBy("query").agg(
        F.approx_count_distinct("url", rsd).alias("approx_articles")
    )


def news_price_reaction(articles: DataFrame, daily: DataFrame) -> DataFrame:
    """For each (symbol, article), the close before publication and the return to the next trading day.

    The as-of lookup becomes an equi-join: each bar covers the calendar days
    from its date up to the day before the symbol's next bar (the last bar up
    to the newest publication day), so every publication day maps to exactly
    one base bar. That calendar holds one row per symbol and day, bounded by
    the time span of the history.
    """
    a = articles.where(F.col("url").isNotNull())
    first = a.groupBy("query", "url").agg(F.min(F.struct("requested_at", "response_id", "pos", "published_at")).alias("_f"))
    arts = first.select(
        F.col("query").alias("symbol"), "url", trade_date_of(F.col("_f.published_at")).alias("published_date")
    ).where(F.col("published_date").isNotNull())
    newest = arts.select(F.max("published_date")).scalar()
    w = Window.partitionBy("symbol").orderBy("trade_date")
    bars = daily.select(
        "symbol", F.col("trade_date").alias("base_date"), F.col("close").alias("base_close"),
        F.lead("trade_date").over(w).alias("next_date"), F.lead("close").over(w).alias("next_close"),
    )
    last_day = F.coalesce(F.date_sub("next_date", 1), F.greatest(F.col("base_date"), newest))
    calendar = bars.select("*", F.explode(F.sequence("base_date", last_day)).alias("published_date"))
    j = arts.join(calendar, ["symbol", "published_date"])
    reaction = F.when(
        F.col("next_close").isNotNull() & (F.col("base_close") > 0), F.col("next_close") / F.col("base_close") - 1
    )
    return j.select(
        F.col("symbol").alias("query"), "url", "published_date", "base_date", "base_close", "next_date",
        "next_close", reaction.alias("reaction"),
    )
