"""Table-writing jobs: round trips, reruns, resumes and streams against batch results."""

import json

import pytest
from pyspark.sql import functions as F

from tests.counting import counted
from tests.landed import bar, listing_body, listing_row, ts, write_landed
from tickerflow.operators import history
from tickerflow.plans import jobs, loads
from tickerflow.sinks import tables
from tickerflow.streaming import jobs as streams


def rows_of(df):
    return sorted(tuple("<null>" if v is None else v for v in r) for r in df.collect())


def test_kpi_csv_round_trip_is_exact(spark):
    listing = listing_body([listing_row("NA"), listing_row("1E5"), listing_row("0012", name='Quote "Co", Ltd.')])
    # Invented summary with quotes, commas, a newline, outer spaces and non-ASCII letters.
    summary = '  Makes "widgets", gears,\nand more — für alle  '
    fetches = [
        (1, "NA", ts("2026-07-01 00:00:00"), 200, json.dumps({"longBusinessSummary": summary, "trailingPE": 1e300,
                                                              "beta": -0.1, "marketCap": 10 ** 13}), None),
        (2, "1E5", ts("2026-07-01 00:00:00"), 200, '{"trailingPE": Infinity, "website": ""}', None),
        (3, "0012", ts("2026-07-01 00:00:00"), 200, "{}", None),
    ]
    base = write_landed(spark, {"listing_pages": [(1, ts("2026-07-01 10:00:00"), 1, 100, 200, listing)],
                                "profile_fetches": fetches})
    original = jobs.kpi_table(spark, base)
    back = loads.kpi_csv_roundtrip(spark, base)
    assert back.dtypes == original.dtypes

    def norm(df):
        return rows_of(df.na.replace("", None, subset=["website"]))

    assert norm(back) == norm(original)
    assert {r.description for r in back.collect()} >= {summary}


def test_history_layout_reads_symbols_back_as_text(spark, tmp_out):
    listing = listing_body([listing_row(s) for s in ["NA", "0012", "1E5", "B/W"]])
    bars = [
        (i, ts("2026-07-01 00:00:00"), s, "max", "2026-06-30 00:00:00-04:00", 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0)
        for i, s in enumerate(["NA", "0012", "1E5", "B/W"])
    ]
    base = write_landed(spark, {"listing_pages": [(1, ts("2026-07-01 10:00:00"), 1, 100, 200, listing)],
                                "price_bars": bars})
    loads.history_consolidate(spark, base, tmp_out)
    from tickerflow.sinks.tables import read_history_by_symbol

    assert sorted(r.symbol for r in read_history_by_symbol(spark, f"{tmp_out}/history_by_symbol").collect()) == \
        sorted(["NA", "0012", "1E5", "B/W"])


def test_full_refresh_rerun_is_identical(spark, data_dir, tmp_out):
    base = f"{data_dir}/sf0.001"
    first = rows_of(loads.full_refresh(spark, base, tmp_out, "2026-12-31"))
    tables_1 = {n: rows_of(loads.refreshed_table(spark, tmp_out, n)) for n in loads.REFRESH_TABLES}
    second = rows_of(loads.full_refresh(spark, base, tmp_out, "2026-12-31"))
    tables_2 = {n: rows_of(loads.refreshed_table(spark, tmp_out, n)) for n in loads.REFRESH_TABLES}
    assert first == second and tables_1 == tables_2
    counts = dict(first)
    assert counts["kpi"] == jobs.kpi_table(spark, base).count()
    assert counts["history"] == jobs.consolidated_history(spark, base).count()


def test_incremental_history_resumes_to_the_full_result(spark, data_dir, tmp_out):
    base = f"{data_dir}/odd"
    part = loads.history_incremental_resume(spark, base, tmp_out, max_batches=2)
    assert part.count() >= 0
    done = rows_of(loads.history_incremental_resume(spark, base, tmp_out))
    again = rows_of(loads.history_incremental_resume(spark, base, tmp_out))
    assert done == again == rows_of(jobs.consolidated_history(spark, base))


def test_incremental_history_takes_late_landings(spark, tmp_out):
    """A newer and an older landing of a month that an earlier run has already applied."""
    listing = {"listing_pages": [(1, ts("2026-07-01 10:00:00"), 1, 100, 200, listing_body([listing_row("A"), listing_row("B")]))]}
    first = [bar(1, "2026-07-05 00:00:00", "A", "max", "2026-07-02", 1.0), bar(2, "2026-07-05 00:00:00", "B", "max", "2026-07-02", 2.0)]
    late = [bar(3, "2026-07-15 00:00:00", "A", "5d", "2026-07-14", 3.0), bar(4, "2026-07-01 00:00:00", "B", "max", "2026-06-30", 4.0)]
    loads.history_incremental_resume(spark, write_landed(spark, listing | {"price_bars": first}), tmp_out)
    base = write_landed(spark, listing | {"price_bars": first + late})
    got = rows_of(loads.history_incremental_resume(spark, base, tmp_out))
    assert got == rows_of(jobs.consolidated_history(spark, base)) and {r[0]: r[6] for r in got} == {"A": 3.0, "B": 2.0}


def test_incremental_history_finds_its_landings_once(spark, tmp_out, monkeypatch):
    """However many months are waiting."""
    listing = {"listing_pages": [(1, ts("2026-07-01 10:00:00"), 1, 100, 200, listing_body([listing_row("A")]))]}
    bars = [bar(n, f"2026-0{n}-05 00:00:00", "A", "max", "2026-01-02", float(n)) for n in range(1, 6)]
    newest_by_month, counts = history.newest_by_month, []

    def counting(bars):
        landings, seen = counted(spark, newest_by_month(bars))
        counts.append(seen)
        return landings

    monkeypatch.setattr(history, "newest_by_month", counting)
    got = loads.history_incremental_resume(spark, write_landed(spark, listing | {"price_bars": bars}), tmp_out)
    assert [r.close for r in got.collect()] == [5.0] and [seen.value for seen in counts] == [5]


def test_late_landing_only_adds_days(spark, tmp_out):
    """The second run sees only a landing that is older than the one already merged."""
    new = [bar(2, "2026-07-05 00:00:00", "A", "max", "2026-07-02", 2.0)]
    old = [bar(1, "2026-07-03 00:00:00", "A", "max", day, 1.0) for day in ("2026-07-01", "2026-07-02")]
    loads.history_upsert_by_day(spark, write_landed(spark, {"price_bars": new}), tmp_out)
    got = loads.history_upsert_by_day(spark, write_landed(spark, {"price_bars": old}), tmp_out)
    assert sorted((r.trade_date.day, r.close, r.fetch_id) for r in got.collect()) == [(1, 1.0, 1), (2, 2.0, 2)]


def test_late_fetch_leaves_one_current_version(spark, tmp_out):
    fetch = lambda i, day, cap: (i, "A", ts(f"2026-07-{day} 00:00:00"), 200, json.dumps({"marketCap": cap}), None)
    early = [fetch(1, "01", 5), fetch(2, "20", 6)]
    loads.kpi_change_history(spark, write_landed(spark, {"profile_fetches": early}), tmp_out)
    # The late fetch makes the version of the 20th disappear into its own.
    got = loads.kpi_change_history(spark, write_landed(spark, {"profile_fetches": [*early, fetch(3, "10", 6)]}), tmp_out)
    assert [(r.valid_from.day, r.is_current) for r in got.orderBy("valid_from").collect()] == [(1, False), (10, True)]


def test_kpi_table_refuses_null_and_repeated_symbols(spark, data_dir, tmp_out):
    kpis = jobs.kpi_table(spark, f"{data_dir}/sf0.001").limit(1)
    tables.create_kpi_table(spark, "kpi_key_test", f"{tmp_out}/kpi")
    for bad in (kpis.withColumn("symbol", F.lit(None).cast("string")), kpis.unionByName(kpis)):
        with pytest.raises(ValueError):
            tables.overwrite_kpi_table(spark, bad, "kpi_key_test")
    spark.sql("DROP TABLE kpi_key_test")


def test_streams_match_batch_results(spark, data_dir):
    base = f"{data_dir}/odd"
    feed = streams.stream_news_feed(spark, base)
    assert rows_of(feed) == rows_of(jobs.news_feed(spark, base))
    prof = streams.stream_profile_upsert(spark, base)
    cols = ["symbol", "fetch_id", "fetched_at", "market_capitalization", "eps_trailing", "pe_ratio_trailing", "beta"]
    assert rows_of(prof) == rows_of(jobs.profile_latest(spark, base).select(*cols))
    latest = streams.stream_latest_close(spark, base)
    expect = jobs.upsert_by_day(spark, base).groupBy("symbol").agg(
        F.max(F.struct("trade_date", "close", "fetch_id")).alias("m")).select("symbol", "m.*")
    assert rows_of(latest) == rows_of(expect)
    hourly = streams.stream_search_counts_hourly(spark, base)
    s = jobs.search_normalize(spark, base).where("symbol is not null")
    expect_h = s.groupBy(F.date_trunc("hour", "searched_at").alias("window_start"), "symbol").count()
    assert rows_of(hourly) == rows_of(expect_h)
