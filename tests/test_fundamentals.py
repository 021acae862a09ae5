"""Profile parsing, the typed KPI table and its display forms."""

import json
import math

from tests.landed import listing_body, listing_row, ts, write_landed
from tickerflow.plans import jobs, loads
from tickerflow.schema import KPI_NAMES, METRIC_NAMES


def landed(spark):
    listing = listing_body([listing_row("AAA"), listing_row("BBB"), listing_row("CCC"), listing_row("NA"),
                            listing_row("DDD")])
    # Invented vendor payloads; the summary carries quotes, commas, a newline and outer spaces.
    full = ('{"website": "https://a.example", "longBusinessSummary": "  Says \\"hi\\", then\\nleaves  ", '
            '"fullTimeEmployees": 12.0, "marketCap": 34638730506.31, "totalRevenue": 9999999999.5, '
            '"trailingPE": Infinity, "forwardPE": NaN, "beta": 1.25, "currency": "USD", "dividendYield": 0.0044}')
    older = json.dumps({"marketCap": 1, "beta": 0.5})
    return write_landed(spark, {
        "listing_pages": [(1, ts("2026-09-01 10:00:00"), 1, 100, 200, listing)],
        "profile_fetches": [
            (10, "AAA", ts("2026-09-02 00:00:00"), 200, older, None),
            (11, "AAA", ts("2026-09-03 00:00:00"), 200, full, None),
            (11, "AAA", ts("2026-09-03 00:00:00"), 200, full, None),
            (12, "AAA", ts("2026-09-04 00:00:00"), 429, None, "Too Many Requests"),
            (13, "AAA", ts("2026-09-05 00:00:00"), 200, '{"marketCap": 5', None),
            (20, "BBB", ts("2026-09-02 00:00:00"), 200, "{}", None),
            (30, "CCC", ts("2026-09-02 00:00:00"), 404, None, "Not Found"),
            (40, "NA", ts("2026-09-02 00:00:00"), 200, json.dumps({"fullTimeEmployees": "n/a", "marketCap": "12"}), None),
            (50, "ZZZ", ts("2026-09-02 00:00:00"), 200, json.dumps({"beta": 2}), None),
        ],
    })


def test_profile_extract_keeps_numbers_as_written(spark):
    base = landed(spark)
    rows = {r.fetch_id: r for r in jobs.profile_extract(spark, base).collect()}
    assert set(rows) == {10, 11, 20, 40, 50}
    a = rows[11]
    assert a.fullTimeEmployees == "12.0" and a.marketCap == "34638730506.31" and a.totalRevenue == "9999999999.5"
    assert a.trailingPE == "Infinity" and a.forwardPE == "NaN" and a.dividendYield == "0.0044"
    assert a.longBusinessSummary == '  Says "hi", then\nleaves  '
    assert all(v is None for k, v in rows[20].asDict().items() if k not in ("fetch_id", "symbol", "fetched_at"))


def test_kpi_table(spark):
    base = landed(spark)
    kpis = {r.symbol: r for r in jobs.kpi_table(spark, base).collect()}
    # CCC failed, DDD never fetched, ZZZ is not listed.
    assert set(kpis) == {"AAA", "BBB", "NA"}
    a = kpis["AAA"]
    assert a.employees == 12 and a.market_capitalization == 34638730506 and a.total_revenue == 10000000000
    assert a.pe_ratio_trailing == math.inf and a.pe_ratio_forward is None and a.beta == 1.25
    assert all(kpis["BBB"][c] is None for c in KPI_NAMES[6:])
    assert kpis["NA"].employees is None and kpis["NA"].market_capitalization == 12
    table = loads.kpi_daily_load(spark, base)
    assert table.columns == KPI_NAMES and table.count() == 3
    assert dict(table.dtypes)["market_capitalization"] == "bigint"


def test_formatted_views_and_long_forms(spark):
    base = landed(spark)
    f = {r.symbol: r for r in jobs.kpi_formatted_view(spark, base).collect()}
    assert f["AAA"].market_capitalization == "34,638,730,506" and f["AAA"].pe_ratio_trailing == "∞"
    assert f["AAA"].dividend_yield == "0.00" and f["AAA"].employees == 12
    legacy = {r.symbol: r for r in jobs.kpi_amounts_legacy(spark, base).collect()}
    assert legacy["AAA"].market_capitalization is None and legacy["NA"].market_capitalization == "12"
    unp = jobs.kpi_unpivot(spark, base).collect()
    assert len(unp) == 3 * 26
    assert [r.metric for r in sorted((r for r in unp if r.symbol == "AAA"), key=lambda r: r.ordinal)] == METRIC_NAMES
    labels = {(r.symbol, r.ordinal): r for r in jobs.kpi_labels(spark, base).collect()}
    assert labels[("AAA", 1)].label == "Market Capitalization" and labels[("AAA", 1)].display == "34,638,730,506"
    assert labels[("BBB", 19)].label == "50-Day Moving Average" and labels[("BBB", 19)].display == "--"
    cov = {r.column: r for r in jobs.kpi_coverage(spark, base).collect()}
    assert len(cov) == 33 and cov["name"].share == 1.0 and cov["beta"].filled == 1


def test_profile_latest_and_changes(spark):
    base = landed(spark)
    latest = {r.symbol: r for r in jobs.profile_latest(spark, base).collect()}
    assert latest["AAA"].fetch_id == 11 and latest["ZZZ"].beta == 2.0 and "CCC" not in latest
    versions = [r for r in jobs.kpi_change_versions(spark, base).collect() if r.symbol == "AAA"]
    versions.sort(key=lambda r: r.valid_from)
    assert len(versions) == 2 and versions[0].valid_to == versions[1].valid_from and versions[1].is_current
