"""Listing files, per-symbol files, the history table and recorded replies, on rows made up for the tests."""

import json

from tests.landed import bar, listing_body, listing_row, ts, write_landed
from tickerflow.plans import jobs, loads
from tickerflow.streaming import jobs as streams


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def page(i, day, rows):
    return (i, ts(f"2026-07-{day} 10:00:00"), 1, 100, 200, listing_body(rows))


def test_listing_csv_keeps_every_text(spark, tmp_out):
    names = ['Quote "Co", Ltd.', "back\\slash\\", "two\nlines", "old\r\nlines", "  outer  ", "für", "NULL", '"', "#1", "a\rb"]
    records = [listing_row("NA", name=n) for n in names] + [listing_row("", name=...), {}, {}]
    base = write_landed(spark, {"listing_pages": [page(1, "01", [listing_row("OLD")]), page(2, "02", records), page(3, "02", records)]})
    fields = ["symbol", "name", "lastsale", "netchange", "pctchange", "volume", "marketCap", "country", "ipoyear", "industry", "sector", "url"]
    expect = sorted([tuple(r.get(f) or None for f in fields) for r in records] * 2, key=repr)
    for _ in range(2):
        assert rows_of(loads.listing_csv_roundtrip(spark, base, tmp_out)) == expect


def test_symbol_files_keep_the_newest_landing(spark, tmp_out):
    first = [bar(i, "2026-07-05 00:00:00", s, "max", "2026-07-02", float(i)) for i, s in enumerate(["NA", "0012", "1E5", "B/W", "ab", "AB", " x "])]
    got = loads.history_symbol_files(spark, write_landed(spark, {"price_bars": first + first[:1]}), tmp_out)
    assert sorted((r.symbol, r.close) for r in got.collect()) == sorted((b[2], b[8]) for b in first + first[:1])
    # A newer landing of one symbol and a late, older one of another; the others have left.
    later = [bar(20, "2026-07-06 00:00:00", "ab", "5d", "2026-07-03", 9.0), bar(20, "2026-07-06 00:00:00", "ab", "1d", "2026-07-03", 8.0),
             bar(22, "2026-07-01 00:00:00", "AB", "max", "2026-06-30", 7.0)]
    got = {r.symbol: r.close for r in loads.history_symbol_files(spark, write_landed(spark, {"price_bars": later}), tmp_out).collect()}
    assert got == {b[2]: b[8] for b in first} | {"ab": 9.0}


def test_history_table_sets_long_symbols_aside(spark, tmp_out):
    symbols = ["NA", "0012", "ab", "AB", " x ", "ELEVENCHARS", "TENCHARSÄÖ"]
    bars = [bar(i, "2026-07-05 00:00:00", s, "max", "2026-07-02", float(i)) for i, s in enumerate(symbols)]
    base = write_landed(spark, {"listing_pages": [page(1, "01", [listing_row(s) for s in symbols])], "price_bars": bars})
    for _ in range(2):
        got = loads.history_table_load(spark, base, tmp_out, "history_load_test")
        assert sorted((r.symbol, r.close) for r in got.collect()) == sorted((s, float(i)) for i, s in enumerate(symbols) if s != "ELEVENCHARS")
    assert [r.symbol for r in spark.read.parquet(f"{tmp_out}/history_rejected").collect()] == ["ELEVENCHARS"]
    spark.sql("DROP TABLE history_load_test")


def test_recorded_replies_become_dated_bars(spark):
    def body(zone, seconds, **lists):
        return json.dumps({"timezone": zone, "timestamp": seconds, "close": [1.5] * len(seconds)} | lists)

    at = ts("2026-07-01 00:00:00")
    replies = [
        (1, "history/max", "A", at, 200, body("America/New_York", [1750046400, 1768453200], volume=[7, None]), None),
        (2, "history/5d", "A", at, 200, body("UTC", [0]), None),
        (3, "history/max", "B", at, 200, body("UTC", [0]), None),
        (4, "history/max", "B", ts("2026-07-02 00:00:00"), 200, body("UTC", []), None),
        (5, "history/5d", "B", at, 200, body("UTC", [86400])[:-5], None),
        (6, "history/1d", "B", at, 200, body("Asia/Kolkata", [86400 - 19800]), None),
        (7, "news", "A", at, 429, None, "slow down"),
    ]
    base = write_landed(spark, {"listing_pages": [page(1, "01", [listing_row("A"), listing_row("B", country=...)])], "vendor_replies": replies})
    calls = {(r.request, r.symbol): (r.status, r.error) for r in jobs.fetch_payloads(spark, base).collect()}
    assert calls == {
        ("profile", "A"): (None, "no recorded reply"), ("news", "A"): (429, "slow down"), ("history/max", "A"): (200, None),
        ("history/max", "B"): (200, None), ("history/5d", "B"): (200, None), ("history/1d", "B"): (200, None),
    }
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = rows_of(loads.history_extract(spark, base).select("symbol", "period", "date", "close", "volume"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [
        ("A", "max", "2025-06-16 00:00:00-04:00", 1.5, 7), ("A", "max", "2026-01-15 00:00:00-05:00", 1.5, None),
        ("B", "1d", "1970-01-02 00:00:00+05:30", 1.5, None),
    ]


def test_streams_take_late_rows_after_a_restart(spark, tmp_out):
    """Landings arrive out of order and in parts; each run goes on from the checkpoint."""
    base = write_landed(spark, {})
    batches = [
        [bar(2, "2026-07-10 00:00:00", "A", "max", "2026-07-08", 5.0), bar(2, "2026-07-10 00:00:00", "A", "max", "2026-07-09", 6.0)],
        # An older landing of the same last day, and an unused period.
        [bar(1, "2026-07-09 20:00:00", "A", "max", "2026-07-09", 4.0), bar(2, "2026-07-10 00:00:00", "A", "1d", "2026-07-20", 1.0)],
        # The rest of the first landing repeats its last day; B is new.
        [bar(2, "2026-07-10 00:00:00", "A", "max", "2026-07-09", 6.5), bar(3, "2026-07-10 00:00:00", "B", "1d", "2026-07-09", None)],
    ]
    schema = spark.read.parquet(f"{base}/price_bars.parquet").schema
    for number, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{base}/price_bars.parquet")
        search = [(number, ts("2026-07-01 10:30:00"), " a"), (0, ts("2026-07-01 10:30:00"), " a")]
        spark.createDataFrame(search, "search_id bigint, searched_at timestamp_ntz, raw_input string").coalesce(1).write.mode("append").parquet(f"{base}/symbol_searches.parquet")
        latest = streams.stream_latest_close(spark, base, f"{tmp_out}/latest")
        counts = streams.stream_search_counts_hourly(spark, base, f"{tmp_out}/counts")
        assert [(r.symbol, r.searches) for r in counts.collect()] == [("A", number + 1)]
        assert {r.symbol: (r.trade_date.day, r.close, r.fetch_id) for r in latest.collect()}["A"] == (9, 6.5 if number == 2 else 6.0, 2)
    assert {r.symbol: r.close for r in latest.collect()} == {"A": 6.5, "B": None}
