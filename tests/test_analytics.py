"""Market analytics against plain pandas or hand-made values."""

import datetime as dt
import json
import math

import numpy as np
import pandas as pd
import pytest

from tests.landed import bar, listing_body, listing_row, ts, write_landed
from tickerflow.plans import jobs


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def returns(spark, base):
    """Daily returns of every symbol, in order."""
    return jobs.daily_returns(spark, base).toPandas().sort_values(["symbol", "trade_date"], ignore_index=True)


def same(got, expect, keys):
    got, expect = (d.sort_values(keys, ignore_index=True)[list(expect.columns)] for d in (got, expect))
    pd.testing.assert_frame_equal(got, expect, check_dtype=False, rtol=1e-9)


def test_averages_and_volatility(spark, base, returns):
    by = returns.groupby("symbol")
    expect = returns[["symbol", "trade_date"]].copy()
    for days in (50, 200):
        average = by["close"].transform(lambda c: c.rolling(days, min_periods=1).mean())
        expect[f"sma{days}"] = average.where(by.cumcount() >= days - 1)
    same(jobs.moving_averages(spark, base).toPandas(), expect, ["symbol", "trade_date"])
    crossed = []
    for symbol, rows in expect.dropna().groupby("symbol"):
        above, equal = rows["sma50"] > rows["sma200"], rows["sma50"] == rows["sma200"]
        below = ~above & ~equal
        golden, death = above & (below | equal).shift(fill_value=False), below & (above | equal).shift(fill_value=False)
        crossed += [(symbol, d, "golden") for d in rows["trade_date"][golden]] + [(symbol, d, "death") for d in rows["trade_date"][death]]
    assert sorted(tuple(r)[:3] for r in jobs.ma_crossovers(spark, base).collect()) == sorted(crossed)

    spread = by["ret"].transform(lambda r: r.rolling(21, min_periods=2).std()) * math.sqrt(252)
    expect = returns[["symbol", "trade_date"]].assign(vol21=spread.where(by.cumcount() >= 20))
    got = jobs.rolling_volatility(spark, base).toPandas()
    both = got.merge(expect, on=["symbol", "trade_date"])
    assert len(both) == len(expect) and np.allclose(both["vol21_x"], both["vol21_y"], rtol=1e-6, equal_nan=True)


def test_movers_and_beta(spark, base, returns):
    known = returns.dropna(subset=["ret"])
    up = known.sort_values(["trade_date", "ret", "symbol"], ascending=[True, False, True]).groupby("trade_date").head(5)
    got = jobs.top_movers_daily(spark, base).where("side = 'gainer'").toPandas()
    same(got, up[["trade_date", "symbol", "ret"]], ["trade_date", "symbol"])

    market = known.groupby("trade_date")["ret"].mean()
    betas = {}
    for symbol, rows in known.groupby("symbol"):
        last = rows.tail(252)
        against = last["trade_date"].map(market)
        betas[symbol] = np.cov(last["ret"], against, bias=True)[0, 1] / against.var(ddof=0) if len(last) >= 60 else None
    got = {r.symbol: r.beta for r in jobs.beta_recompute(spark, base).collect()}
    assert got.keys() == betas.keys() and all(got[s] == pytest.approx(b) for s, b in betas.items())


def test_sector_index(spark, base, returns):
    sectors = {r.symbol: r.sector for r in jobs.current_listing(spark, base).collect() if r.sector}
    days = returns.dropna(subset=["ret"]).assign(sector=lambda r: r["symbol"].map(sectors)).dropna(subset=["sector"])
    days = days.groupby(["sector", "trade_date"])["ret"].agg(members="size", ret="mean").reset_index()
    days["level"] = 100 * (1 + days["ret"]).groupby(days["sector"]).cumprod()
    same(jobs.sector_index_daily(spark, base).toPandas(), days, ["sector", "trade_date"])


def _market(spark, closes, **tables):
    """One listed symbol with these closes by day."""
    page = (1, ts("2026-07-01 10:00:00"), 1, 100, 200, listing_body([listing_row("A")]))
    bars = [bar(1, "2026-07-05 00:00:00", "A", "max", day, close) for day, close in closes.items()]
    return write_landed(spark, {"listing_pages": [page], "price_bars": bars} | tables)


def test_drawdown_and_range(spark):
    base = _market(spark, {"2024-01-02": 99.0, "2026-01-05": 10.0, "2026-01-06": 8.0, "2026-01-07": 10.0, "2026-01-08": 5.0, "2026-01-09": 5.0, "2026-01-12": 6.0})
    day = lambda d: dt.date(2026, 1, d)
    assert [tuple(r) for r in jobs.week52_range(spark, base).collect()] == [("A", day(12), 10.0, 5.0, 6.0, 0.2)]
    assert [tuple(r) for r in jobs.max_drawdown(spark, base).collect()] == [("A", 1 - 5 / 99, dt.date(2024, 1, 2), day(8))]
    base = _market(spark, {"2026-01-05": 10.0, "2026-01-06": 8.0, "2026-01-07": 10.0, "2026-01-08": 5.0, "2026-01-09": None})
    assert [tuple(r) for r in jobs.max_drawdown(spark, base).collect()] == [("A", 0.5, day(7), day(8))]
    base = _market(spark, {"2026-01-05": 10.0, "2026-01-06": 11.0})
    assert [tuple(r) for r in jobs.max_drawdown(spark, base).collect()] == [("A", 0.0, None, None)]


def test_bar_rules_and_coverage(spark):
    at = "2026-07-05 00:00:00"
    bars = [bar(1, at, "A", "max", "2026-01-05", None, open_=0.0, high=1.0, low=2.0), bar(1, at, "A", "max", "2026-01-05", 3.0, high=2.0, low=1.0),
            bar(1, at, "B", "max", "2026-01-05", 1.0, volume=-1), bar(1, at, "B", "5d", "2026-01-05", 1.0)]
    base = _market(spark, {}, price_bars=bars, news_responses=[(1, "N", ts(at), 500, None)])
    assert {r.rule: (r.violations, r.symbols) for r in jobs.bar_sanity_violations(spark, base).collect()} == {
        "null_close": (1, 1), "zero_open": (1, 1), "high_below_low": (1, 1), "close_outside_range": (1, 1), "negative_volume": (1, 1), "duplicate_day": (3, 2)}
    assert {tuple(r) for r in jobs.coverage_reconcile(spark, base).collect()} == {
        ("A", True, False, True, True, False), ("B", False, False, True, False, False), ("N", False, False, False, False, False)}
    assert jobs.bar_sanity_violations(spark, _market(spark, {})).where("violations = 0 and symbols = 0").count() == 6


def test_panel_shows_only_what_was_known(spark):
    page = lambda i, day, rows: (i, ts(f"{day} 10:00:00"), 1, 100, 200, listing_body(rows))
    fetch = lambda i, at, cap: (i, "A", ts(at), 200, json.dumps({"marketCap": cap}), None)
    base = _market(
        spark, {"2026-05-29": 1.0, "2026-06-30": 2.0, "2026-07-30": 3.0, "2026-09-30": 4.0},
        listing_pages=[page(1, "2026-06-15", [listing_row("A", sector="Old")]), page(2, "2026-07-31", [listing_row("A", sector="New")]), page(3, "2026-09-01", [])],
        profile_fetches=[fetch(1, "2026-06-30 23:59:00", 5), fetch(2, "2026-07-31 00:00:00", 6), fetch(3, "2026-06-01 00:00:00", 7)],
    )
    got = [(r.as_of.month, r.close, r.fetch_id, r.market_capitalization, r.sector, r.next_return) for r in jobs.point_in_time_panel(spark, base).orderBy("as_of").collect()]
    assert got == [(5, 1.0, None, None, None, 1.0), (6, 2.0, 1, 5, "Old", 0.5), (7, 3.0, 1, 5, "Old", None), (9, 4.0, 2, 6, None, None)]


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, above[j] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_equal_a_full_comparison(spark):
    listed = ["A", "AB", "ABCD", "abcx", " BCDA ", "ACBD", "ZZZZZZ", "NÄ", "AAAA", " "]
    typed = ["abc", "ABC ", "zzzz", "q", "ABCX", "bacd", "AAAAAA", "nÄÄ", "no such symbol; drop table", None, "", "AB"]
    base = write_landed(spark, {
        "listing_pages": [(1, ts("2026-07-01 10:00:00"), 1, 100, 200, listing_body([listing_row(s) for s in listed]))],
        "symbol_searches": [(i, ts("2026-07-01 10:00:00"), t) for i, t in enumerate(typed)],
    })
    searched = [t.strip().upper() for t in typed if t and t.strip().upper() not in listed]
    expect = []
    for s in set(searched):
        near = sorted((_edits(s, c.strip().upper()), c) for c in listed)
        expect += [(s, rank, c, d, searched.count(s)) for rank, (d, c) in enumerate(near[:3], 1) if d <= 2]
    assert sorted(map(tuple, jobs.search_did_you_mean(spark, base).collect())) == sorted(expect)


def test_monthly_bars_and_previous_close(spark):
    fetch = (1, "A", ts("2026-02-03 09:00:00"), 200, json.dumps({"previousClose": 6.5}), None)
    at = "2026-07-05 00:00:00"
    bars = [
        bar(1, at, "A", "max", "2026-01-05", 3.0, volume=1, open_=2.0, high=4.0, low=2.0),
        bar(1, at, "A", "max", "2026-01-06", 6.0, volume=3, open_=3.0, high=7.0, low=5.0),
        bar(1, at, "A", "max", "2026-02-02", 6.0, volume=0),
        bar(1, at, "A", "max", "2026-02-03", 9.0, volume=0),
    ]
    base = _market(spark, {}, price_bars=bars, profile_fetches=[fetch])
    months = {r.month.month: r for r in jobs.monthly_bars(spark, base).collect()}
    january, february = months[1], months[2]
    assert (january.open, january.high, january.low, january.close, january.volume, january.days, january.vwap) == (2.0, 7.0, 2.0, 6.0, 4, 2, 5.25)
    assert (february.close, february.volume, february.vwap) == (9.0, 0, None)
    # The bar of the fetch day itself was not known yet.
    assert [(r.bar_date.day, r.bar_close, r.abs_diff) for r in jobs.previous_close_check(spark, base).collect()] == [(2, 6.0, 0.5)]


def test_typed_lookup_and_table_rules(spark):
    long = "ELEVENCHARS"
    page = (1, ts("2026-07-01 10:00:00"), 1, 100, 200, listing_body([listing_row("A"), listing_row(long, name="n" * 256)]))
    fetches = [(i, s, ts("2026-07-01 00:00:00"), 200, json.dumps({"marketCap": 5 + i, "beta": 1.5}), None) for i, s in enumerate(["A", long])]
    base = _market(spark, {}, listing_pages=[page], profile_fetches=fetches, price_bars=[bar(1, "2026-07-05 00:00:00", long, "max", "2026-01-05", 1.0)] * 2)
    found = jobs.kpi_lookup(spark, base, " a\t").collect()
    assert [(r.symbol, r.market_capitalization, r.beta) for r in found] == [("A", 5, 1.5)] and len(found[0]) == 34
    assert jobs.kpi_lookup(spark, base, "' or 1=1 --").count() == 0
    assert {r.rule: r.violations for r in jobs.constraint_violations(spark, base).collect()} == {
        "kpi_null_symbol": 0, "kpi_duplicate_symbol": 0, "kpi_symbol_too_long": 1, "kpi_text_too_long": 1, "history_null_symbol": 0, "history_symbol_too_long": 2}
