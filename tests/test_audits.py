"""Prices shown to searches and the momentum test, on rows made up for the tests."""

import datetime as dt

import pytest

from tests.landed import bar, ts, write_landed
from tickerflow.operators import panel
from tickerflow.plans import jobs


def test_a_search_sees_the_newest_landing_before_it(spark):
    bars = [
        bar(1, "2026-07-01 12:00:00", "A", "max", "2026-06-30", 1.005), bar(1, "2026-07-01 12:00:00", "A", "max", "2026-06-29", 7.0),
        bar(2, "2026-07-01 15:00:00", "A", "5d", "2026-07-01", 2.0), bar(2, "2026-07-01 14:00:00", "A", "1d", "2026-07-01", 9.0),
        bar(3, "2026-07-05 08:00:00", "A", "max", "2026-07-03", None), bar(4, "2026-07-09 08:00:00", "B", "max", "2026-07-08", 4.0),
    ]
    asked = {
        1: ("2026-07-01 11:59:59", "a"), 2: ("2026-07-01 12:00:00", " A\n"), 3: ("2026-07-01 14:30:00", "a"), 4: ("2026-07-04 23:59:59", "A"),
        5: ("2026-07-05 07:00:00", "A"), 6: ("2026-07-20 00:00:00", "a"), 7: ("2026-07-09 07:00:00", "B"), 8: ("2026-07-09 09:00:00", "C"), 9: ("2026-07-09 09:00:00", " "),
    }
    searches = [(i, ts(at), typed) for i, (at, typed) in asked.items()]
    base = write_landed(spark, {"price_bars": bars, "symbol_searches": [*searches, searches[1]]})
    rows = jobs.search_price_shown(spark, base).collect()
    got = {r["search_id"]: (r["fetch_id"], r["price"], r["age_days"]) for r in rows}
    none = (None, None, None)
    assert len(rows) == 8 and got == {1: none, 2: (1, 1.0, 1), 3: (1, 1.0, 1), 4: (2, 2.0, 3), 5: (2, 2.0, 4), 6: (3, None, 17), 7: none, 8: none}


def test_winners_and_losers(spark):
    rows = []
    for i in range(7):
        rows += [(f"S{i}", dt.date(2024, 1, 31), 10.0, None), (f"S{i}", dt.date(2025, 1, 30), 10.0 + i, 0.1 * i), (f"S{i}", dt.date(2025, 2, 27), 5.0, 0.5)]
    rows += [("ZERO", dt.date(2024, 1, 31), 0.0, 0.1), ("ZERO", dt.date(2025, 1, 31), 1.0, 0.1), ("S0", dt.date(2024, 2, 29), 5.0, 0.2)]
    got = {(str(r["month"]), r["group"]): r for r in panel.momentum_backtest(spark.createDataFrame(rows, "symbol string, as_of date, close double, next_return double")).collect()}
    january = [got["2025-01-01", g]["symbols"] for g in range(1, 6)]
    assert january == [2, 1, 2, 1, 1] and len(got) == 6
    assert got["2025-01-01", 5]["past_return"] == pytest.approx(0.6) and got["2025-01-01", 5]["level"] == pytest.approx(160)
    assert got["2025-02-01", 1]["level"] == pytest.approx(100 * 1.05 * 1.5)
