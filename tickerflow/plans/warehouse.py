"""Jobs that write warehouse tables and then answer from the tables, not from the landings.

Each takes ``(spark, base)`` plus an optional output folder; without one, a fresh
folder under the session's shared checkpoint folder is used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators import prices, quality, serving
from tickerflow.plans.market import Market
from tickerflow.session import run_dir
from tickerflow.sinks import tables


def load_lookup_tables(spark: SparkSession, base: str, out: str, kpis: str, history: str) -> DataFrame:
    """Write the KPI and history tables that serve lookups, and return the breaches of their rules.

    The breaches are counted while the rows are written, without another pass.
    """
    m = Market(spark, base)
    tables.create_kpi_table(spark, kpis, f"{out}/kpis")
    rows, seen_kpis = quality.watched_kpis(m.kpis)
    rows.select(*spark.table(kpis).columns).write.insertInto(kpis, overwrite=True)
    rows, seen_history = quality.watched_history(m.history)
    tables.overwrite_chart_table(rows, history, f"{out}/history")
    found = seen_kpis.get | seen_history.get
    breaches = spark.createDataFrame([(rule, n) for rule, n in found.items()], "rule string, violations bigint")
    breaches.write.mode("overwrite").parquet(f"{out}/breaches")
    return spark.read.parquet(f"{out}/breaches")


def warehouse_query(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The price chart of every symbol searched on the page, answered from the written tables."""
    out = out or run_dir(spark, "lookup_tables")
    kpis, history = (f"{name}_{uuid.uuid4().hex[:12]}" for name in ("kpis", "history"))
    load_lookup_tables(spark, base, out, kpis, history)
    return serving.price_charts(serving.requested_symbols(Market(spark, base).searches), kpis, history)


def symbol_performance(spark: SparkSession, base: str, out: str | None = None, buckets: int | None = None) -> DataFrame:
    """Each symbol's returns over several spans, from daily bars laid out by symbol for all such jobs."""
    out = out or run_dir(spark, "days_by_symbol")
    table = f"days_{uuid.uuid4().hex[:12]}"
    tables.write_days_by_symbol(Market(spark, base).daily, table, f"{out}/days", buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    return prices.performance(spark.table(table))
