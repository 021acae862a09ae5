"""Parallel vendor calls with a stand-in fetcher."""

import json

from tickerflow.sources.fetch import fetch_payloads


def fake_fetcher(symbol):
    # A stand-in vendor for the test: one symbol fails, one is unknown.
    if symbol == "BAD":
        raise ConnectionError("reset by peer")
    if symbol == "UNK":
        return 404, None, "Not Found"
    return 200, json.dumps({"symbol": symbol}), None


def test_fetch_payloads_lands_one_row_per_symbol(spark):
    symbols = spark.createDataFrame([("AAA",), ("BAD",), ("UNK",), ("AAA",), (None,)], "symbol string")
    rows = {r.symbol: r for r in fetch_payloads(symbols, fake_fetcher, 3).collect()}
    assert set(rows) == {"AAA", "BAD", "UNK"}
    assert rows["AAA"].status == 200 and json.loads(rows["AAA"].body) == {"symbol": "AAA"}
    assert rows["BAD"].status is None and rows["BAD"].error.startswith("ConnectionError")
    assert rows["UNK"].status == 404 and rows["UNK"].body is None
