"""Calling a vendor for many symbols in parallel and landing one payload row per call.

The fetcher is supplied by the caller (it must be importable on executors);
it takes a symbol and returns ``(status, body, error)``. One symbol's failure
is recorded as an error row and never stops the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAYLOAD_SCHEMA = "symbol string, status int, body string, error string"


def fetch_payloads(symbols: DataFrame, fetcher: Callable[[str], tuple[int, str | None, str | None]],
                   partitions: int) -> DataFrame:
    """One payload row per distinct symbol, fetched in ``partitions`` parallel tasks.

    Filter the symbols before calling this: the optimizer cannot see into the
    fetcher. Write the result once before using it twice, since a retried task
    calls the vendor again.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for s in pdf["symbol"]:
                try:
                    status, body, error = fetcher(s)
                except Exception as exc:  # a failed call becomes an error row
                    status, body, error = None, None, f"{type(exc).__name__}: {exc}"
                out.append((s, status, body, error))
            yield pd.DataFrame(out, columns=["symbol", "status", "body", "error"]).astype({"status": "Int32"})

    distinct = symbols.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    return distinct.repartition(partitions, "symbol").mapInPandas(run, PAYLOAD_SCHEMA)
