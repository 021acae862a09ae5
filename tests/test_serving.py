"""The lookup page and symbol overview on the landed tables."""

from tickerflow.plans import jobs


def test_lookup_page_sections(spark, sf001):
    rows = jobs.symbol_lookup_page(spark, sf001, "  zqtx ").collect()
    by = {}
    for r in rows:
        by.setdefault(r.section, []).append(r)
    assert len(by["kpi"]) == 7 and len(by["metric"]) == 26 and len(by["price"]) == 1
    assert len(by["series"]) == jobs.close_series(spark, sf001, "zqtx").count()
    assert len(by.get("news", [])) <= 9
    assert jobs.symbol_lookup_page(spark, sf001, "a' or 1=1 --").count() == 0


def test_symbol_overview_one_row_per_requested_symbol(spark, sf001):
    df = jobs.symbol_overview(spark, sf001)
    rows = df.collect()
    assert len(rows) == len({r.symbol for r in rows})
    latest = {r.symbol: r.price for r in jobs.latest_close_all(spark, sf001).collect()}
    for r in rows:
        assert r.price == latest.get(r.symbol)
