"""Price bars: period fallback, consolidation, day-level merging and analytics."""

from tests.landed import bar, listing_body, listing_row, ts, write_landed
from tickerflow.plans import jobs, loads


def landed(spark):
    listing = listing_body([listing_row("AAA"), listing_row("BBB"), listing_row("0012"), listing_row("B/W")])
    bars = [
        # AAA: an older max landing, then a newer landing whose max period is empty.
        bar(1, "2026-07-01 00:00:00", "AAA", "max", "2026-06-26", 10.0),
        bar(1, "2026-07-01 00:00:00", "AAA", "max", "2026-06-29", 11.0),
        bar(1, "2026-07-01 00:00:00", "AAA", "max", "2026-06-30", 12.0),
        bar(2, "2026-07-03 00:00:00", "AAA", "5d", "2026-06-30", 12.5),
        bar(2, "2026-07-03 00:00:00", "AAA", "5d", "2026-07-01", None),
        bar(2, "2026-07-03 00:00:00", "AAA", "5d", "2026-07-01", 13.0, volume=5),
        bar(2, "2026-07-03 00:00:00", "AAA", "5d", "2026-07-02", None),
        bar(2, "2026-07-03 00:00:00", "AAA", "1d", "2026-07-02", 99.0),
        # BBB: one landing with days across a gap; a lone 1d landing of an unlisted symbol.
        bar(3, "2026-07-10 00:00:00", "BBB", "max", "2026-06-29", 20.0, dividends=0.5),
        bar(3, "2026-07-10 00:00:00", "BBB", "max", "2026-07-06", 22.0, splits=2.0, offset="+00:00"),
        bar(3, "2026-07-10 00:00:00", "BBB", "max", "2026-07-07", 21.0),
        bar(4, "2026-07-10 00:00:00", "GONE", "1d", "2026-01-02", 5.0),
        bar(5, "2026-07-10 00:00:00", "0012", "max", "2026-07-09", 1.0),
        bar(6, "2026-07-10 00:00:00", "B/W", "max", "2026-07-09", 2.0),
    ]
    return write_landed(spark, {"listing_pages": [(1, ts("2026-07-01 10:00:00"), 1, 100, 200, listing)],
                                "price_bars": bars})


def test_period_fallback_and_consolidation(spark):
    base = landed(spark)
    fb = jobs.history_period_fallback(spark, base).collect()
    assert sorted((r.fetch_id, r.period) for r in fb if r.fetch_id == 2) == [(2, "5d")] * 4
    hist = jobs.consolidated_history(spark, base).collect()
    aaa = sorted((str(r.trade_date), r.close if r.close is not None else -1.0) for r in hist if r.symbol == "AAA")
    # Latest landing only: its 5d period, the repeated day kept.
    assert aaa == [("2026-06-30", 12.5), ("2026-07-01", -1.0), ("2026-07-01", 13.0), ("2026-07-02", -1.0)]
    assert "GONE" not in {r.symbol for r in hist}
    written = loads.history_consolidate(spark, base)

    def key(r):
        return (r.symbol, str(r.trade_date), r.close if r.close is not None else -1.0)

    assert sorted(map(key, written.collect())) == sorted(map(key, hist))
    assert {"0012", "B/W"} <= {r.symbol for r in written.collect()}


def test_daily_bars_and_latest_close(spark):
    base = landed(spark)
    daily = {(r.symbol, str(r.trade_date)): r for r in jobs.daily_bars(spark, base).collect()}
    assert daily[("AAA", "2026-07-01")].close == 13.0
    latest = {r.symbol: r for r in jobs.latest_close_all(spark, base).collect()}
    # The latest day's only close is null: the price stays null.
    assert str(latest["AAA"].trade_date) == "2026-07-02" and latest["AAA"].close is None
    assert latest["BBB"].price == 21.0
    one = jobs.latest_close(spark, base, "  bbb\n").collect()
    assert len(one) == 1 and one[0].close == 21.0
    assert jobs.latest_close(spark, base, "a' or 1=1 --").count() == 0
    series = jobs.close_series(spark, base, "bbb").collect()
    assert [str(r.trade_date) for r in series] == ["2026-06-29", "2026-07-06", "2026-07-07"]


def test_upsert_revisions_and_stale(spark):
    base = landed(spark)
    up = {(r.symbol, str(r.trade_date)): r for r in jobs.upsert_by_day(spark, base).collect()}
    assert up[("AAA", "2026-06-30")].close == 12.5 and up[("AAA", "2026-06-30")].fetch_id == 2
    assert up[("AAA", "2026-06-26")].fetch_id == 1 and up[("AAA", "2026-07-02")].close is None
    rev = [(r.symbol, str(r.trade_date), r.old_close, r.new_close) for r in jobs.history_revisions(spark, base).collect()]
    assert rev == [("AAA", "2026-06-30", 12.0, 12.5)]
    stale = {r.symbol: r for r in jobs.stale_symbols(spark, base).collect()}
    assert set(stale) == {"GONE"} and stale["GONE"].listed is False and stale["GONE"].days_behind == 188


def test_price_analytics(spark):
    base = landed(spark)
    rets = {(r.symbol, str(r.trade_date)): r for r in jobs.daily_returns(spark, base).collect()}
    assert rets[("BBB", "2026-06-29")].ret is None
    assert abs(rets[("BBB", "2026-07-06")].ret - 0.1) < 1e-12
    gaps = [(str(r.gap_start), str(r.gap_end), r.missing_days) for r in jobs.history_gaps(spark, base).collect()
            if r.symbol == "BBB"]
    # 30 June to 3 July are missing; 4 July is a Saturday in 2026.
    assert gaps == [("2026-06-30", "2026-07-03", 4)]
    cal = [r for r in jobs.calendar_fill(spark, base).collect() if r.symbol == "BBB"]
    assert len(cal) == 7 and sum(r.is_filled for r in cal) == 4 and all(r.close == 20.0 for r in cal if r.is_filled)
    divs = jobs.dividend_by_year(spark, base).collect()
    assert [(r.symbol, r.year, r.total, r.payments) for r in divs] == [("BBB", 2026, 0.5, 1)]
    splits = jobs.split_events(spark, base).collect()
    assert [(r.symbol, r.ratio, r.kind) for r in splits] == [("BBB", 2.0, "split")]
    dd = {r.symbol: r for r in jobs.max_drawdown(spark, base).collect()}
    assert abs(dd["BBB"].max_drawdown - (1 - 21 / 22)) < 1e-12 and str(dd["BBB"].peak_date) == "2026-07-06"
    sanity = {r.rule: (r.violations, r.symbols) for r in jobs.bar_sanity_violations(spark, base).collect()}
    assert sanity["null_close"] == (2, 1) and sanity["duplicate_day"] == (2, 1) and sanity["negative_volume"] == (0, 0)


def test_a_landing_with_several_times_is_one_landing(spark):
    listing = {"listing_pages": [(1, ts("2026-07-01 10:00:00"), 1, 100, 200, listing_body([listing_row("A")]))]}
    rows = [bar(1, "2026-07-05 10:00:00", "A", "max", day, 1.0) for day in ("2026-07-01", "2026-07-02")]
    base = write_landed(spark, listing | {"price_bars": [*rows, bar(1, "2026-07-05 11:00:00", "A", "5d", "2026-07-02", 9.0)]})
    for job in (jobs.consolidated_history, loads.history_incremental_resume, loads.history_symbol_files):
        assert [(r.period, r.close) for r in job(spark, base).collect()] == [("max", 1.0)] * 2
