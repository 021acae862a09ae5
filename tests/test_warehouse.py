"""Answers from written warehouse tables."""

import contextlib
import io

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.landed import bar, listing_body, listing_row, ts, write_landed
from tickerflow.operators import prices, serving
from tickerflow.plans import jobs, warehouse
from tickerflow.sinks import tables


def plan_of(df):
    with contextlib.redirect_stdout(io.StringIO()) as text:
        df.explain("formatted")
    return text.getvalue()


def test_breaches_are_counted_while_writing(spark, odd, tmp_out):
    found = warehouse.load_lookup_tables(spark, odd, tmp_out, "lookup_kpis", "lookup_history")
    assert dict(found.collect()) == dict(jobs.constraint_violations(spark, odd).collect())
    assert spark.table("lookup_kpis").count() == jobs.kpi_table(spark, odd).count()
    searched = serving.requested_symbols(spark.read.parquet(f"{odd}/symbol_searches.parquet"))
    charts = serving.price_charts(searched, "lookup_kpis", "lookup_history")
    expected = jobs.consolidated_history(spark, odd).join(searched, "symbol", "left_semi")
    key = lambda rows: sorted(map(str, rows.select("symbol", "trade_date", "date", "close").collect()))
    assert key(charts) == key(expected)
    assert "dynamicpruning" in plan_of(charts)

    one = serving.price_chart(spark, " zqtx\n", "lookup_kpis", "lookup_history")
    series = jobs.close_series(spark, odd, "ZQTX").select("trade_date", "date", "close")
    assert sorted(map(str, one.select("trade_date", "date", "close").collect())) == sorted(map(str, series.collect()))
    assert "PartitionFilters: [isnotnull(symbol_key" in plan_of(one)
    for typed in ("a' or 1=1 --", "", None):
        assert serving.price_chart(spark, typed, "lookup_kpis", "lookup_history").count() == 0
    for name in ("lookup_kpis", "lookup_history"):
        spark.sql(f"DROP TABLE {name}")


def test_repeated_symbols_and_long_texts_count(spark):
    from tickerflow.operators import quality

    rows = [("A", "x" * 256)] * 3 + [("B", "y"), (None, "z"), (None, "z"), ("ELEVENCHARS", None)]
    kpis = spark.createDataFrame(rows, "symbol string, name string").select("*", *[F.lit("x").alias(c) for c in ("website", "country", "industry", "sector")])
    watched, seen = quality.watched_kpis(kpis)
    assert watched.columns == kpis.columns and len(watched.collect()) == 7
    assert seen.get == {"kpi_null_symbol": 2, "kpi_symbol_too_long": 1, "kpi_text_too_long": 3, "kpi_duplicate_symbol": 1}


def test_performance_over_each_span(spark, tmp_out):
    listing = listing_body([listing_row(s) for s in ("A", "B", "C")])
    closes = {"2025-07-02": 50.0, "2025-07-03": 1.0, "2025-12-31": 80.0, "2026-04-02": 90.0, "2026-06-02": 200.0, "2026-06-26": 160.0, "2026-07-02": 100.0, "2026-07-03": None}
    bars = [bar(1, "2026-07-05 00:00:00", "A", "max", day, close) for day, close in closes.items()]
    bars += [bar(2, "2026-07-05 00:00:00", "B", "max", "2026-07-02", 5.0), bar(3, "2026-07-05 00:00:00", "C", "max", "2026-07-02", 0.0)]
    base = write_landed(spark, {"listing_pages": [(1, ts("2026-07-01 10:00:00"), 1, 100, 200, listing)], "price_bars": bars})
    got = {r["symbol"]: r.asDict() for r in warehouse.symbol_performance(spark, base, tmp_out, buckets=3).collect()}
    assert set(got) == {"A", "B"} and [got["B"][c] for c in prices.SPANS] == [None] * 4
    assert str(got["A"]["as_of"]) == "2026-07-02" and got["A"]["close"] == 100
    expected = {"ret_7d": 100 / 200, "ret_30d": 100 / 200, "ret_91d": 100 / 90, "ret_365d": 100 / 50, "ret_ytd": 100 / 80}
    assert {c: got["A"][c] + 1 for c in expected} == pytest.approx(expected)


def test_work_by_symbol_needs_no_shuffle(spark, sf001, tmp_out):
    tables.write_days_by_symbol(jobs.daily_bars(spark, sf001), "days_layout", f"{tmp_out}/days", 4)
    days = spark.table("days_layout")
    before = days.select("symbol", F.lag("close").over(Window.partitionBy("symbol").orderBy("trade_date")).alias("before"))
    assert "Exchange" not in plan_of(before) and "Exchange" not in plan_of(prices.performance(days))
    assert "SelectedBucketsCount: 1 out of 4" in plan_of(days.where("symbol = 'ZQTX'").groupBy("symbol").count())
    spark.sql("DROP TABLE days_layout")
