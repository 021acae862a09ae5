"""Helpers that write small landed tables for tests."""

import datetime as dt
import json
import tempfile

LISTING_DDL = "page_id bigint, requested_at timestamp_ntz, page int, rows_per_page int, status int, body string"
PROFILE_DDL = "fetch_id bigint, symbol string, fetched_at timestamp_ntz, status int, body string, error string"
BARS_DDL = (
    "fetch_id bigint, fetched_at timestamp_ntz, symbol string, period string, date string, open double, "
    "high double, low double, close double, volume bigint, dividends double, stock_splits double"
)
NEWS_DDL = "response_id bigint, query string, requested_at timestamp_ntz, status int, body string"
SEARCH_DDL = "search_id bigint, searched_at timestamp_ntz, raw_input string"
REPLIES_DDL = "reply_id bigint, request string, symbol string, recorded_at timestamp_ntz, status int, body string, error string"
DDL = {
    "listing_pages": LISTING_DDL,
    "profile_fetches": PROFILE_DDL,
    "price_bars": BARS_DDL,
    "news_responses": NEWS_DDL,
    "symbol_searches": SEARCH_DDL,
    "vendor_replies": REPLIES_DDL,
}


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def listing_body(rows) -> str:
    return json.dumps({"data": {"rows": rows}, "message": None, "status": {"rCode": 200}})


def listing_row(symbol, name="Name Inc.", country="United States", sector="Technology", industry="Software", **kw):
    r = {"symbol": symbol, "name": name, "lastsale": "$10.00", "netchange": "0.1", "pctchange": "1.0%",
         "volume": "100", "marketCap": "1000000.5", "country": country, "ipoyear": "2001",
         "industry": industry, "sector": sector, "url": "/x"}
    r.update(kw)
    return {k: v for k, v in r.items() if v is not ...}


def write_landed(spark, tables: dict) -> str:
    """Write ``{name: rows}`` as landed Parquet tables into a new folder; missing tables are empty."""
    base = tempfile.mkdtemp(prefix="landed-")
    for name, ddl in DDL.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(f"{base}/{name}.parquet")
    return base


def bar(fetch_id, fetched_at, symbol, period, day, close, volume=100, open_=None, high=None, low=None,
        dividends=0.0, splits=0.0, offset="-05:00"):
    o = close if open_ is None else open_
    h = (close if close is not None else o) if high is None else high
    lo = (close if close is not None else o) if low is None else low
    return (fetch_id, ts(fetched_at), symbol, period, f"{day} 00:00:00{offset}", o, h, lo, close, volume,
            dividends, splits)
