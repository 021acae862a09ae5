"""Lazily built intermediate tables shared by the jobs.

Each property is a DataFrame plan over the landed tables in one folder; nothing
runs until a job's result is written or collected.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tickerflow.operators import fundamentals, history, listing, prices
from tickerflow.sources import listings as listing_source
from tickerflow.sources import news as news_source
from tickerflow.sources import profiles as profile_source
from tickerflow.sources import replies
from tickerflow.sources.tables import read_landed


class Market:
    """The landed tables of one folder and the tables derived from them."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def table(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.base, name)

    # Listing
    @cached_property
    def listing_pages(self) -> DataFrame:
        return self.table("listing_pages")

    @cached_property
    def listing_rows(self) -> DataFrame:
        return listing_source.listing_rows(self.listing_pages)

    @cached_property
    def current(self) -> DataFrame:
        return listing.current_listing(self.listing_rows, listing_source.usable_pages(self.listing_pages))

    @cached_property
    def kpi_universe(self) -> DataFrame:
        return listing.kpi_universe(self.current)

    @cached_property
    def history_universe(self) -> DataFrame:
        return listing.history_universe(self.current)

    # Fundamentals
    @cached_property
    def profile_fetches(self) -> DataFrame:
        return self.table("profile_fetches")

    @cached_property
    def profiles_text(self) -> DataFrame:
        return profile_source.successful_profiles(self.profile_fetches)

    @cached_property
    def profiles_typed(self) -> DataFrame:
        return fundamentals.typed_profiles(self.profiles_text)

    @cached_property
    def profile_latest(self) -> DataFrame:
        return fundamentals.profile_latest(self.profiles_typed)

    @cached_property
    def kpis(self) -> DataFrame:
        return fundamentals.kpi_table(self.kpi_universe, self.profile_latest)

    # Prices
    @cached_property
    def bars(self) -> DataFrame:
        return self.table("price_bars")

    @cached_property
    def history(self) -> DataFrame:
        return history.consolidate(self.bars, self.history_universe)

    @cached_property
    def daily(self) -> DataFrame:
        return history.daily_bars(self.history)

    @cached_property
    def returns(self) -> DataFrame:
        return prices.daily_returns(self.daily)

    @cached_property
    def latest_close_all(self) -> DataFrame:
        return prices.latest_close_all(self.history)

    # News
    @cached_property
    def news_responses(self) -> DataFrame:
        return self.table("news_responses")

    @cached_property
    def responses_ok(self) -> DataFrame:
        return news_source.successful_responses(self.news_responses)

    @cached_property
    def articles(self) -> DataFrame:
        return news_source.news_articles(self.news_responses)

    # Calls of a daily run
    @cached_property
    def payloads(self) -> DataFrame:
        return replies.payloads(self.kpi_universe, self.history_universe, self.table("vendor_replies"))

    # Searches
    @cached_property
    def searches(self) -> DataFrame:
        return self.table("symbol_searches")
