"""Read-only jobs over the landed tables of one folder.

Every function takes ``(spark, base)``, where ``base`` holds the landed tables
as ``<name>.parquet``, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators import fundamentals, history, listing, news, panel, peers, prices, quality, rebasing, searches, serving
from tickerflow.plans.market import Market
from tickerflow.sources import listings as listing_source

# Symbol used by the single-symbol lookups when none is given.
DEFAULT_LOOKUP_SYMBOL = "zqtx"


# Listing
def current_listing(spark: SparkSession, base: str) -> DataFrame:
    return Market(spark, base).current


def kpi_universe(spark: SparkSession, base: str) -> DataFrame:
    return Market(spark, base).kpi_universe


def history_universe(spark: SparkSession, base: str) -> DataFrame:
    return Market(spark, base).history_universe


def listing_universe_legacy(spark: SparkSession, base: str) -> DataFrame:
    return listing.legacy_kpi_universe(Market(spark, base).current)


def listing_rows(spark: SparkSession, base: str) -> DataFrame:
    return Market(spark, base).listing_rows


def listing_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return listing_source.quarantined_pages(Market(spark, base).listing_pages)


def listing_diff(spark: SparkSession, base: str) -> DataFrame:
    m = Market(spark, base)
    return listing.listing_changes(m.listing_rows, listing_source.usable_pages(m.listing_pages))


# Fundamentals
def profile_extract(spark: SparkSession, base: str) -> DataFrame:
    return Market(spark, base).profiles_text


def profile_latest(spark: SparkSession, base: str) -> DataFrame:
    return Market(spark, base).profile_latest


def kpi_table(spark: SparkSession, base: str) -> DataFrame:
    return Market(spark, base).kpis


def kpi_formatted_view(spark: SparkSession, base: str) -> DataFrame:
    return fundamentals.kpi_formatted(Market(spark, base).kpis)


def kpi_amounts_legacy(spark: SparkSession, base: str) -> DataFrame:
    return fundamentals.kpi_amounts_legacy(Market(spark, base).kpis)


def kpi_metrics(spark: SparkSession, base: str) -> DataFrame:
    return fundamentals.kpi_metrics(Market(spark, base).kpis)


def kpi_unpivot(spark: SparkSession, base: str) -> DataFrame:
    return fundamentals.kpi_unpivot(Market(spark, base).kpis)


def kpi_labels(spark: SparkSession, base: str) -> DataFrame:
    return fundamentals.kpi_labels(Market(spark, base).kpis)


def company_peers(spark: SparkSession, base: str) -> DataFrame:
    """The five companies of its sector most like each company, by their descriptions."""
    return peers.company_peers(Market(spark, base).kpis)


def kpi_coverage(spark: SparkSession, base: str) -> DataFrame:
    return fundamentals.kpi_coverage(Market(spark, base).kpis)


def sector_summary(spark: SparkSession, base: str) -> DataFrame:
    return fundamentals.sector_summary(Market(spark, base).kpis)


def sector_pe_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    return fundamentals.sector_pe_quantiles(Market(spark, base).kpis)


def market_cap_top_by_sector(spark: SparkSession, base: str) -> DataFrame:
    return fundamentals.market_cap_top_by_sector(Market(spark, base).kpis)


def kpi_change_versions(spark: SparkSession, base: str) -> DataFrame:
    return fundamentals.kpi_change_history(Market(spark, base).profiles_typed)


# Price history
def history_for_universe(spark: SparkSession, base: str) -> DataFrame:
    m = Market(spark, base)
    return history.bars_for_universe(m.bars, m.history_universe)


def history_period_fallback(spark: SparkSession, base: str) -> DataFrame:
    return history.period_fallback(Market(spark, base).bars)


def bar_trade_dates(spark: SparkSession, base: str) -> DataFrame:
    return history.bar_trade_dates(Market(spark, base).bars)


def consolidated_history(spark: SparkSession, base: str) -> DataFrame:
    return Market(spark, base).history


def daily_bars(spark: SparkSession, base: str) -> DataFrame:
    return Market(spark, base).daily


def daily_returns(spark: SparkSession, base: str) -> DataFrame:
    return Market(spark, base).returns


def upsert_by_day(spark: SparkSession, base: str) -> DataFrame:
    return history.upsert_by_day(Market(spark, base).bars)


def history_rebased(spark: SparkSession, base: str) -> DataFrame:
    """All landings of every symbol as one history, on the newest landing's price basis."""
    return rebasing.rebased_history(Market(spark, base).bars)


def history_revisions(spark: SparkSession, base: str) -> DataFrame:
    return history.revisions(Market(spark, base).bars)


def stale_symbols(spark: SparkSession, base: str) -> DataFrame:
    m = Market(spark, base)
    return history.stale_symbols(m.bars, m.current)


def bar_sanity_violations(spark: SparkSession, base: str) -> DataFrame:
    return history.bar_sanity_violations(Market(spark, base).bars)


# Serving
def kpi_lookup(spark: SparkSession, base: str, symbol: str = DEFAULT_LOOKUP_SYMBOL) -> DataFrame:
    return serving.kpi_lookup(Market(spark, base).kpis, symbol)


def close_series(spark: SparkSession, base: str, symbol: str = DEFAULT_LOOKUP_SYMBOL) -> DataFrame:
    return serving.close_series(Market(spark, base).history, symbol)


def latest_close(spark: SparkSession, base: str, symbol: str = DEFAULT_LOOKUP_SYMBOL) -> DataFrame:
    return serving.latest_close(Market(spark, base).history, symbol)


def latest_close_all(spark: SparkSession, base: str) -> DataFrame:
    return Market(spark, base).latest_close_all


def symbol_overview(spark: SparkSession, base: str) -> DataFrame:
    m = Market(spark, base)
    return serving.symbol_overview(m.searches, m.latest_close_all, m.kpis)


# Price analytics
def moving_averages(spark: SparkSession, base: str) -> DataFrame:
    return prices.moving_averages(Market(spark, base).daily)


def rolling_volatility(spark: SparkSession, base: str) -> DataFrame:
    return prices.rolling_volatility(Market(spark, base).returns)


def ewma_volatility(spark: SparkSession, base: str) -> DataFrame:
    return prices.ewma_volatility(Market(spark, base).returns)


def max_drawdown(spark: SparkSession, base: str) -> DataFrame:
    return prices.max_drawdown(Market(spark, base).daily)


def ma_crossovers(spark: SparkSession, base: str) -> DataFrame:
    return prices.ma_crossovers(prices.moving_averages(Market(spark, base).daily))


def monthly_bars(spark: SparkSession, base: str) -> DataFrame:
    return prices.monthly_bars(Market(spark, base).daily)


def week52_range(spark: SparkSession, base: str) -> DataFrame:
    return prices.week52_range(Market(spark, base).daily)


def history_gaps(spark: SparkSession, base: str) -> DataFrame:
    return prices.history_gaps(Market(spark, base).daily)


def calendar_fill(spark: SparkSession, base: str) -> DataFrame:
    return prices.calendar_fill(Market(spark, base).daily)


def dividend_by_year(spark: SparkSession, base: str) -> DataFrame:
    return prices.dividend_by_year(Market(spark, base).daily)


def split_events(spark: SparkSession, base: str) -> DataFrame:
    return prices.split_events(Market(spark, base).daily)


def top_movers_daily(spark: SparkSession, base: str) -> DataFrame:
    return prices.top_movers_daily(Market(spark, base).returns)


def return_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    return prices.return_quantiles(Market(spark, base).returns)


def beta_recompute(spark: SparkSession, base: str) -> DataFrame:
    m = Market(spark, base)
    return prices.beta_recompute(m.returns, m.profile_latest)


def moving_average_drift(spark: SparkSession, base: str) -> DataFrame:
    m = Market(spark, base)
    mas = prices.moving_averages(m.daily)
    last = mas.groupBy("symbol").agg(F.max(F.struct("trade_date", "sma50", "sma200")).alias("_l")).select(
        "symbol", F.col("_l.sma50").alias("computed_ma50"), F.col("_l.sma200").alias("computed_ma200")
    )
    vendor = m.profile_latest.select(
        "symbol", F.col("fifty_day_moving_average").alias("vendor_ma50"),
        F.col("two_hundred_day_moving_average").alias("vendor_ma200"),
    )
    j = vendor.join(last, "symbol")

    def rel(v: str, c: str):
        return F.when(F.col(c) != 0, (F.col(v) - F.col(c)) / F.col(c))

    return j.select(
        "symbol", "vendor_ma50", "computed_ma50", rel("vendor_ma50", "computed_ma50").alias("rel_diff50"),
        "vendor_ma200", "computed_ma200", rel("vendor_ma200", "computed_ma200").alias("rel_diff200"),
    )


def previous_close_check(spark: SparkSession, base: str) -> DataFrame:
    m = Market(spark, base)
    p = m.profile_latest.where(F.col("previous_close").isNotNull()).select(
        "symbol", "fetched_at", F.col("previous_close").alias("vendor_previous_close")
    )
    from tickerflow.functions.dates import utc_date_of_instant

    before = m.daily.join(p.select("symbol", utc_date_of_instant(F.col("fetched_at")).alias("_fd")), "symbol").where(
        F.col("trade_date") < F.col("_fd")
    )
    last = before.groupBy("symbol").agg(F.max(F.struct("trade_date", "close")).alias("_b")).select(
        "symbol", F.col("_b.trade_date").alias("bar_date"), F.col("_b.close").alias("bar_close")
    )
    return p.join(last, "symbol").select(
        "symbol", "fetched_at", "vendor_previous_close", "bar_date", "bar_close",
        F.abs(F.col("vendor_previous_close") - F.col("bar_close")).alias("abs_diff"),
    )


def sector_index_daily(spark: SparkSession, base: str) -> DataFrame:
    m = Market(spark, base)
    return prices.sector_index(m.returns, m.current)


def point_in_time_panel(spark: SparkSession, base: str) -> DataFrame:
    m = Market(spark, base)
    days = listing.snapshot_days(listing_source.usable_pages(m.listing_pages))
    return panel.point_in_time_panel(history.upsert_by_day(m.bars), m.profiles_typed, listing.snapshots(m.listing_rows), days)


def momentum_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Whether the past year's winners go on to beat its losers, delisted symbols included."""
    return panel.momentum_backtest(point_in_time_panel(spark, base))


# News
def news_articles(spark: SparkSession, base: str) -> DataFrame:
    return Market(spark, base).articles


def news_described(spark: SparkSession, base: str) -> DataFrame:
    return news.news_described(Market(spark, base).articles)


def news_top_n(spark: SparkSession, base: str) -> DataFrame:
    return news.news_top_n(Market(spark, base).articles)


def news_tenth_fallback(spark: SparkSession, base: str) -> DataFrame:
    return news.news_tenth_fallback(Market(spark, base).articles)


def news_feed(spark: SparkSession, base: str) -> DataFrame:
    m = Market(spark, base)
    return news.news_feed(m.responses_ok, m.articles)


def news_cards(spark: SparkSession, base: str) -> DataFrame:
    return news.news_cards(news_feed(spark, base))


def news_dedup(spark: SparkSession, base: str) -> DataFrame:
    return news.news_dedup(Market(spark, base).articles)


def news_daily_mentions(spark: SparkSession, base: str) -> DataFrame:
    return news.news_daily_mentions(Market(spark, base).articles)


def news_source_counts(spark: SparkSession, base: str) -> DataFrame:
    return news.news_source_counts(Market(spark, base).articles)


def news_distinct_urls_approx(spark: SparkSession, base: str) -> DataFrame:
    return news.news_distinct_urls_approx(Market(spark, base).articles)


def news_price_reaction(spark: SparkSession, base: str) -> DataFrame:
    m = Market(spark, base)
    return news.news_price_reaction(m.articles, m.daily)


# Searches
def search_normalize(spark: SparkSession, base: str) -> DataFrame:
    m = Market(spark, base)
    return searches.search_normalize(m.searches, m.history_universe)


def search_top_symbols_daily(spark: SparkSession, base: str) -> DataFrame:
    return searches.search_top_symbols_daily(Market(spark, base).searches)


def search_distinct_symbols_approx(spark: SparkSession, base: str) -> DataFrame:
    return searches.search_distinct_symbols_approx(Market(spark, base).searches)


def search_did_you_mean(spark: SparkSession, base: str) -> DataFrame:
    m = Market(spark, base)
    return searches.did_you_mean(search_normalize(spark, base), m.history_universe)


def search_price_shown(spark: SparkSession, base: str) -> DataFrame:
    """The price that each search could be answered with, and how old it was."""
    m = Market(spark, base)
    return searches.prices_shown(m.searches, m.bars)


# Calls of a daily run
def fetch_payloads(spark: SparkSession, base: str) -> DataFrame:
    """The run's vendor calls, answered from recorded replies."""
    return Market(spark, base).payloads


# Quality
def constraint_violations(spark: SparkSession, base: str) -> DataFrame:
    m = Market(spark, base)
    return quality.constraint_violations(m.kpis, m.history)


def ingest_report(spark: SparkSession, base: str) -> DataFrame:
    m = Market(spark, base)
    prof = quality.profile_outcomes(m.profile_fetches, m.kpi_universe)
    chosen = history.latest_landings(m.bars, m.history_universe)
    hist = quality.history_outcomes(m.bars, chosen, m.history_universe)
    return quality.ingest_report(prof, hist)


def coverage_reconcile(spark: SparkSession, base: str) -> DataFrame:
    m = Market(spark, base)
    return quality.coverage_reconcile(m.current, m.kpis, m.profile_fetches, m.bars, m.history, m.articles, m.news_responses)


# Models
def sector_from_description(spark: SparkSession, base: str) -> DataFrame:
    from tickerflow.operators import models

    return models.sector_from_description(Market(spark, base).kpis)


def symbol_clusters_kmeans(spark: SparkSession, base: str) -> DataFrame:
    from tickerflow.operators import models

    m = Market(spark, base)
    return models.symbol_clusters(models.symbol_features(m.returns, m.profile_latest))


def close_forecast(spark: SparkSession, base: str) -> DataFrame:
    from tickerflow.operators import models

    return models.close_forecast(Market(spark, base).daily)


# Correlation
def return_correlation_pairs(spark: SparkSession, base: str) -> DataFrame:
    from tickerflow.operators import correlation

    m = Market(spark, base)
    return correlation.correlation_pairs(m.returns, symbols=m.history_universe)


def correlation_clusters(spark: SparkSession, base: str) -> DataFrame:
    from tickerflow.operators import correlation

    return correlation.correlation_clusters(return_correlation_pairs(spark, base))


def symbol_lookup_page(spark: SparkSession, base: str, symbol: str = DEFAULT_LOOKUP_SYMBOL) -> DataFrame:
    """The lookup page for one typed symbol as (section, position, key, value, extra) rows."""
    m = Market(spark, base)
    cards = news.news_cards(news.news_feed(m.responses_ok, m.articles))
    return serving.lookup_page(m.kpis, m.history, cards, fundamentals.kpi_labels(m.kpis), symbol)
