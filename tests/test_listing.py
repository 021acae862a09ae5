"""Listing pages: parsing, the current snapshot and the fetch universes."""

from tests.landed import listing_body, listing_row, ts, write_landed
from tickerflow.plans import jobs, loads


def pages():
    # Invented listing downloads, with the kinds of damage real downloads show.
    day1 = listing_body([listing_row("OLD"), listing_row("MOVE", sector="Energy")])
    good = listing_body([
        listing_row("ZQTX"),
        listing_row("NA", country=""),
        listing_row("na "),
        listing_row("MOVE", sector="Technology"),
        listing_row("DUP", name="First"),
        listing_row("DUP", name="Second"),
        listing_row("", name="No symbol"),
        listing_row("NUL", name="N/A", ipoyear="2001.5", lastsale="abc"),
        listing_row("MISS", sector=...),
    ])
    later = listing_body([listing_row("DUP", name="Later page"), listing_row("NEW")])
    return [
        (1, ts("2026-06-01 10:00:00"), 1, 100, 200, day1),
        (2, ts("2026-09-01 10:00:00"), 1, 100, 200, good),
        (3, ts("2026-09-01 11:00:00"), 2, 100, 200, later),
        (4, ts("2026-09-02 10:00:00"), 1, 100, 500, None),
        (5, ts("2026-09-02 11:00:00"), 1, 100, 200, '{"data": {"rows": [{"symbol": "TRUNC"'),
        (6, ts("2026-09-02 12:00:00"), 1, 100, 200, '{"data": null, "message": "x"}'),
        (7, ts("2026-09-02 13:00:00"), 1, 100, 200, "<html>busy</html>"),
        (8, ts("2026-09-01 12:00:00"), 2, 100, 200, later),
    ]


def test_listing_rows_and_quarantine(spark):
    base = write_landed(spark, {"listing_pages": pages()})
    rows = jobs.listing_rows(spark, base).collect()
    assert len(rows) == 2 + 9 + 2 + 2
    by_key = {(r.page_id, r.row_pos): r for r in rows}
    na = by_key[(2, 1)]
    assert na.symbol == "NA" and na.country is None
    assert by_key[(2, 2)].symbol == "na "
    assert by_key[(2, 6)].symbol is None
    nul = by_key[(2, 7)]
    assert nul.name == "N/A" and nul.ipo_year is None and nul.last_sale is None
    assert by_key[(2, 0)].last_sale == 10.0 and by_key[(2, 0)].ipo_year == 2001
    assert by_key[(2, 8)].sector is None
    bad = {r.page_id: r.reason for r in jobs.listing_quarantine(spark, base).collect()}
    assert set(bad) == {4, 5, 6, 7}
    loaded = loads.listing_snapshot_load(spark, base)
    assert loaded.count() == len(rows)


def test_current_listing_and_universes(spark):
    base = write_landed(spark, {"listing_pages": pages()})
    cur = {r.symbol: r for r in jobs.current_listing(spark, base).collect()}
    # Latest day with a usable page is 2026-09-01; the 09-02 pages are all unusable.
    assert set(cur) == {"ZQTX", "NA", "na ", "MOVE", "DUP", "NUL", "MISS", "NEW"}
    # DUP: latest page (8, then 3 by page_id) wins over page 2.
    assert cur["DUP"].name == "Later page"
    kpi = {r.symbol for r in jobs.kpi_universe(spark, base).collect()}
    hist = {r.symbol for r in jobs.history_universe(spark, base).collect()}
    assert kpi == {"ZQTX", "na ", "MOVE", "DUP", "NUL", "NEW"}
    assert kpi <= hist and hist == set(cur)
    legacy = {r.symbol for r in jobs.listing_universe_legacy(spark, base).collect()}
    assert legacy == kpi - {"NUL"}


def test_listing_diff(spark):
    base = write_landed(spark, {"listing_pages": pages()})
    got = {(r.symbol, r.change, r.old_sector, r.new_sector) for r in jobs.listing_diff(spark, base).collect()}
    assert ("OLD", "removed", "Technology", None) in got
    assert ("MOVE", "reclassified", "Energy", "Technology") in got
    assert ("ZQTX", "added", None, "Technology") in got
    assert all(r[0] != "OLD" or r[1] == "removed" for r in got)
