"""Streaming jobs over landed tables, run to the end of the available input.

Each function takes ``(spark, base)`` and an optional output folder, runs the
stream until all landed rows are processed (resuming from its checkpoint if
the folder was used before) and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.dates import utc_hour_of_instant
from tickerflow.functions.text import normalize_symbol
from tickerflow.operators import fundamentals, history, news
from tickerflow.session import run_dir
from tickerflow.sinks import versioned
from tickerflow.sources import news as news_source
from tickerflow.sources import profiles as profile_source
from tickerflow.streaming.common import landed_stream, run_to_end


def _out(spark: SparkSession, out: str | None, job: str) -> str:
    return out.rstrip("/") if out else run_dir(spark, job)


def stream_search_counts_hourly(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Searches per symbol per UTC hour, counted continuously; late rows still count.

    A search logged twice is dropped by a stateful de-duplication on search_id;
    counts are kept in streaming state and emitted as updates, which replace
    the stored counts of the same (hour, symbol).
    """
    out = _out(spark, out, "search_counts_hourly")
    root = f"{out}/table"
    s = landed_stream(spark, base, "symbol_searches").dropDuplicates(["search_id"])
    counts = (
        s.select(utc_hour_of_instant(F.col("searched_at")).alias("window_start"),
                 normalize_symbol(F.col("raw_input")).alias("symbol"))
        .where(F.col("symbol").isNotNull())
        .groupBy("window_start", "symbol").agg(F.count(F.lit(1)).alias("searches"))
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        versioned.merge_by_key(batch.sparkSession, batch, root, ["window_start", "symbol"])

    run_to_end(counts, f"{out}/checkpoint", upsert, output_mode="update")
    return _final(spark, root, "window_start timestamp, symbol string, searches bigint")


def stream_profile_upsert(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per symbol the newest successful profile fetch, merged as fetches stream in any order."""
    out = _out(spark, out, "profile_upsert")
    root = f"{out}/table"
    cols = ["symbol", "fetch_id", "fetched_at", "market_capitalization", "eps_trailing", "pe_ratio_trailing", "beta"]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        typed = fundamentals.typed_profiles(profile_source.successful_profiles(batch)).select(*cols)
        versioned.keep_newest(batch.sparkSession, root, typed, ["symbol"], ["fetched_at", "fetch_id"])

    run_to_end(landed_stream(spark, base, "profile_fetches"), f"{out}/checkpoint", upsert)
    return _final(spark, root, "symbol string, fetch_id bigint, fetched_at timestamp, market_capitalization bigint, "
                               "eps_trailing double, pe_ratio_trailing double, beta double")


def stream_latest_close(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every symbol's latest daily close, kept current while bar landings stream in.

    Rows of a landing may arrive in several micro-batches and landings may
    arrive out of fetch order. Each batch therefore leaves one bar per landing
    and period, that of its last day, in a store (one folder per batch id,
    rewritten on replay). The symbols it touched are recomputed from the store
    with the day-level merge rule and upserted into the keyed table.
    """
    out = _out(spark, out, "latest_close")
    store = f"{out}/last_days"
    root = f"{out}/table"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        sp = batch.sparkSession
        history.last_day_bars(batch).write.mode("overwrite").parquet(f"{store}/batch={batch_id}")
        kept = sp.read.parquet(store).drop("batch")
        touched = sp.read.parquet(f"{store}/batch={batch_id}").select("symbol").distinct()
        days = history.upsert_by_day(kept.join(touched, "symbol", "left_semi"))
        latest = days.groupBy("symbol").agg(F.max(F.struct("trade_date", "close", "fetch_id")).alias("_l")).select(
            "symbol", "_l.trade_date", "_l.close", "_l.fetch_id"
        )
        versioned.merge_by_key(sp, latest, root, ["symbol"])

    run_to_end(landed_stream(spark, base, "price_bars"), f"{out}/checkpoint", upsert)
    return _final(spark, root, "symbol string, trade_date date, close double, fetch_id bigint")


def stream_news_feed(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Each symbol's nine-article feed, replaced when a newer successful response arrives.

    The state keeps, per symbol, the response its feed came from; a late
    response older than that one is ignored. Feed rows and applied responses
    live in one version folder committed at once, so a symbol's feed changes
    atomically.
    """
    out = _out(spark, out, "news_feed")
    root = f"{out}/state"
    feed_schema = ("symbol string, rank int, pos int, title string, url string, description string, "
                   "published_at string, image_url string")
    applied_schema = "query string, requested_at timestamp, response_id bigint"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        sp = batch.sparkSession
        ok = news_source.successful_responses(batch)
        cand = ok.groupBy("query").agg(F.max(F.struct("requested_at", "response_id")).alias("_n"))
        state = versioned.current_path(sp, root)
        held = sp.read.schema(applied_schema).parquet(f"{state}/applied") if state else None
        if held is not None:
            cand = cand.join(held.select("query", F.struct("requested_at", "response_id").alias("_h")), "query", "left")
            cand = cand.where(F.col("_h").isNull() | (F.col("_n") > F.col("_h"))).drop("_h")
        newer = cand.select(
            "query", F.col("_n.requested_at").alias("requested_at"), F.col("_n.response_id").alias("response_id")
        )
        articles = news_source.news_articles(batch.join(newer.select("response_id"), "response_id", "left_semi"))
        fresh = news.news_feed(newer, articles)
        if held is None:
            feed, applied = fresh, newer
        else:
            old_feed = sp.read.schema(feed_schema).parquet(f"{state}/feed")
            feed = old_feed.join(newer.select(F.col("query").alias("symbol")), "symbol", "left_anti").unionByName(fresh)
            applied = held.join(newer.select("query"), "query", "left_anti").unionByName(newer)
        staged = versioned.stage(root)
        feed.write.parquet(f"{staged}/feed")
        applied.write.parquet(f"{staged}/applied")
        versioned.commit(sp, root, staged)

    run_to_end(landed_stream(spark, base, "news_responses"), f"{out}/checkpoint", upsert)
    state = versioned.current_path(spark, root)
    if state is None:
        return spark.createDataFrame([], feed_schema)
    return spark.read.schema(feed_schema).parquet(f"{state}/feed")


def _final(spark: SparkSession, root: str, schema: str) -> DataFrame:
    df = versioned.read_current(spark, root, schema)
    return df if df is not None else spark.createDataFrame([], schema)
