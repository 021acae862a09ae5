"""Each job with reference SQL returns the same rows as DuckDB on the landed tables."""

import math

import duckdb
import pytest

from tickerflow.plans import jobs, loads
from tickerflow.plans.reference_sql import all_sql

TABLES = ["listing_pages", "profile_fetches", "price_bars", "news_responses", "symbol_searches"]

JOBS = {
    "current_listing": jobs.current_listing,
    "kpi_universe": jobs.kpi_universe,
    "history_universe": jobs.history_universe,
    "listing_universe_legacy": jobs.listing_universe_legacy,
    "history_period_fallback": jobs.history_period_fallback,
    "history_for_universe": jobs.history_for_universe,
    "history_consolidate": jobs.consolidated_history,
    "daily_bars": jobs.daily_bars,
    "history_rebased": jobs.history_rebased,
    "daily_returns": jobs.daily_returns,
    "latest_close_all": jobs.latest_close_all,
    "dividend_by_year": jobs.dividend_by_year,
    "split_events": jobs.split_events,
    "bar_sanity_violations": jobs.bar_sanity_violations,
    "news_articles": jobs.news_articles,
    "news_described": jobs.news_described,
    "news_top_n": jobs.news_top_n,
    "news_tenth_fallback": jobs.news_tenth_fallback,
    "news_feed_build": loads.news_feed_build,
    "search_top_symbols_daily": jobs.search_top_symbols_daily,
    "search_normalize": jobs.search_normalize,
}


def _norm(v):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.10g}"))
    return ("v", v)


def _rows(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module")
def duck_by_folder(data_dir):
    cons = {}

    def get(folder):
        if folder not in cons:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{folder}/{t}.parquet')")
            cons[folder] = con
        return cons[folder]

    return get


def test_every_reference_query_has_a_job():
    assert set(all_sql()) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_dir, duck_by_folder, folder, name):
    df = JOBS[name](spark, f"{data_dir}/{folder}")
    got = df.collect()
    expected = duck_by_folder(folder).execute(all_sql()[name]).fetchall()
    assert len(got) == len(expected)
    assert _rows(got) == _rows(expected)
