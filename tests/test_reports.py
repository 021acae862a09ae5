"""Reports and typed values on hand-made payloads with damage and odd numbers, all made up for the test."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tests.landed import listing_body, listing_row, ts, write_landed
from tickerflow.functions.numbers import format_ratio, to_amount, to_double, to_int_truncated
from tickerflow.plans import jobs
from tickerflow.sources.profiles import body_size, numbers_as_text
from tickerflow.sources.tables import read_landed

BODIES = {
    '{"officer": {"marketCap": 5}, "marketCap": 7}': 2,
    '{"trailingPE": Infinity, "beta": NaN, "marketCap": 34638730506.31}': 3,
    '{"longBusinessSummary": "costs: 5, \\"beta\\": 3, end", "beta": -0.10}': 2,
    "{}": 0,
    '{"beta": 1.0, "mark': None,
    "[1]": None,
    "busy": None,
}


def test_numbers_keep_their_digits(spark):
    rows = spark.createDataFrame([(b,) for b in BODIES], "b string").select("b", numbers_as_text(F.col("b")).alias("t"), body_size(F.col("b")).alias("n")).collect()
    assert {r.b: r.n for r in rows} == BODIES
    texts = [json.loads(r.t) for r in rows[:3]]
    assert texts[0] == {"officer": {"marketCap": "5"}, "marketCap": "7"}
    assert texts[1] == {"trailingPE": "Infinity", "beta": "NaN", "marketCap": "34638730506.31"}
    assert texts[2] == {"longBusinessSummary": 'costs: 5, "beta": 3, end', "beta": "-0.10"}


def test_profiles_and_ingest_report(spark):
    symbols = [f"S{i}" for i in range(len(BODIES))]
    fetches = [(i, s, ts("2026-07-01 00:00:00"), 200, b, None) for i, (s, b) in enumerate(zip(symbols, BODIES))]
    listing = listing_body([listing_row(s) for s in [*symbols, "NEW"]])
    base = write_landed(spark, {"listing_pages": [(1, ts("2026-07-01 10:00:00"), 1, 100, 200, listing)], "profile_fetches": fetches})
    found = {r.symbol: r for r in jobs.profile_extract(spark, base).collect()}
    assert (found["S0"].marketCap, found["S1"].trailingPE, found["S1"].marketCap, found["S2"].beta) == ("7", "Infinity", "34638730506.31", "-0.10")
    report = {(r.stage, r.outcome): r.symbols for r in jobs.ingest_report(spark, base).collect()}
    assert report == {("profile", "ok"): 3, ("profile", "empty"): 1, ("profile", "error"): 3, ("profile", "not_fetched"): 1, ("history", "not_fetched"): 8}


def test_ties_round_up_and_type_letters_are_refused(spark):
    values = [0.125, 0.375, 2.675, -0.125, 1234.625, 0.5, float("inf"), None]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(format_ratio(F.col("v"))).collect()]
    assert got == ["0.13", "0.38", "2.67", "-0.13", "1,234.63", "0.50", "∞", None]
    text = spark.createDataFrame([("12d",), ("1.5F ",), ("7",), ("Infinity",)], "t string")
    rows = text.select(to_double(F.col("t")), to_amount(F.col("t")), to_int_truncated(F.col("t"))).collect()
    assert [tuple(r) for r in rows] == [(None, None, None), (None, None, None), (7.0, 7, 7), (float("inf"), None, None)]


def test_a_day_without_symbols_is_a_snapshot(spark):
    page = lambda i, day, rows: (i, ts(f"2026-07-{day} 10:00:00"), 1, 100, 200, listing_body(rows))
    base = write_landed(spark, {"listing_pages": [page(1, "01", [listing_row("A")]), page(2, "02", []), page(3, "03", [listing_row("A")])]})
    got = sorted((r.snapshot_date.day, r.symbol, r.change) for r in jobs.listing_diff(spark, base).collect())
    assert got == [(2, "A", "removed"), (3, "A", "added")]


def test_landed_instants_in_the_hour_that_clocks_repeat(spark):
    base = write_landed(spark, {"price_bars": [], "symbol_searches": [(1, ts("2026-11-01 05:30:00"), "a"), (2, ts("2026-11-01 06:30:00"), "b")]})
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        seconds = [r[0] for r in read_landed(spark, base, "symbol_searches").orderBy("search_id").select(F.unix_seconds("searched_at")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert seconds == [int(dt.datetime(2026, 11, 1, h, 30, tzinfo=dt.timezone.utc).timestamp()) for h in (5, 6)]
