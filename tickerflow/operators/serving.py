"""Queries behind the symbol lookup page.

A typed symbol is normalised (outer white space removed, upper-cased) and
compared as a value: it is never pasted into query text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.functions.text import normalize_symbol, normalize_symbol_value
from tickerflow.operators.prices import latest_close_all
from tickerflow.schema import KPI_NAMES


def _matches(symbol: str | None):
    s = normalize_symbol_value(symbol)
    return F.col("symbol") == F.lit(s) if s is not None else F.lit(False)


def kpi_lookup(kpis: DataFrame, symbol: str | None) -> DataFrame:
    """All KPI columns of one typed symbol; stored symbols are not case-folded."""
    return kpis.where(_matches(symbol)).select(*KPI_NAMES)


def close_series(history: DataFrame, symbol: str | None) -> DataFrame:
    """One symbol's trade date, date text and close, oldest first."""
    return history.where(_matches(symbol)).select("trade_date", "date", "close").orderBy("trade_date")


def latest_close(history: DataFrame, symbol: str | None) -> DataFrame:
    """One symbol's close on its latest trading day and the rounded display price."""
    return latest_close_all(history.where(_matches(symbol)))


def requested_symbols(searches: DataFrame) -> DataFrame:
    """Every symbol typed into the page, once."""
    # A plain comparison tells the optimizer that few symbols are left, so it lets them choose partitions.
    typed = searches.where(F.col("raw_input") != "")
    return typed.select(normalize_symbol(F.col("raw_input")).alias("symbol")).where("symbol is not null").distinct()


#: One symbol's row of the KPI table beside its price history, from the warehouse tables.
PRICE_CHART = """
    SELECT r.symbol, k.name, k.sector, h.trade_date, h.date, h.close
    FROM {requested} r
    JOIN IDENTIFIER(:history) h ON h.symbol_key = r.symbol
    LEFT JOIN IDENTIFIER(:kpis) k ON k.symbol = r.symbol
"""


def price_charts(requested: DataFrame, kpis: str, history: str) -> DataFrame:
    """The price chart of each of the ``requested`` symbols, from the tables named ``kpis`` and ``history``.

    History is partitioned by symbol, so only the partitions of requested symbols are read.
    """
    return requested.sparkSession.sql(PRICE_CHART, args={"kpis": kpis, "history": history}, requested=requested)


def price_chart(spark: SparkSession, typed: str | None, kpis: str, history: str) -> DataFrame:
    """The price chart of one typed symbol. The text is a parameter of the query, never a part of it."""
    one = spark.sql("SELECT :symbol AS symbol", args={"symbol": normalize_symbol_value(typed)})
    return price_charts(one, kpis, history)


def symbol_overview(searches: DataFrame, latest: DataFrame, kpis: DataFrame) -> DataFrame:
    """Every searched symbol with its rounded latest price beside its KPIs."""
    j = requested_symbols(searches).join(latest.select("symbol", "price"), "symbol", "left").join(kpis, "symbol", "left")
    return j.select("symbol", "price", *KPI_NAMES[1:])



def lookup_page(kpis: DataFrame, history: DataFrame, feed_cards: DataFrame, labelled: DataFrame,
                symbol: str | None) -> DataFrame:
    """Everything the lookup page shows for one typed symbol, one row per element.

    Sections: ``kpi`` (the descriptive fields), ``price`` (rounded latest
    close), ``series`` (close by trade date, oldest first), ``metric`` (label
    and display text) and ``news`` (card text and image URL), each with its
    position on the page.
    """
    s = normalize_symbol_value(symbol)
    match = F.col("symbol") == F.lit(s) if s is not None else F.lit(False)
    k = kpis.where(match)
    fields = ["name", "country", "sector", "industry", "website", "description", "employees"]
    kpi_rows = k.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("key"), F.col(c).cast("string").alias("value"),
                 F.lit(None).cast("string").alias("extra"))
        for i, c in enumerate(fields)
    ]))).withColumn("section", F.lit("kpi"))
    price = latest_close_all(history.where(match)).select(
        F.lit("price").alias("section"), F.lit(1).alias("position"), F.col("trade_date").cast("string").alias("key"),
        F.col("price").cast("string").alias("value"), F.lit(None).cast("string").alias("extra"),
    )
    w = Window.orderBy("trade_date", "date")
    series = history.where(match).select(
        F.lit("series").alias("section"), F.row_number().over(w).alias("position"),
        F.col("trade_date").cast("string").alias("key"), F.col("close").cast("string").alias("value"),
        F.col("date").alias("extra"),
    )
    metrics = labelled.where(match).select(
        F.lit("metric").alias("section"), F.col("ordinal").alias("position"), F.col("label").alias("key"),
        F.col("display").alias("value"), F.lit(None).cast("string").alias("extra"),
    )
    news = feed_cards.where(match).select(
        F.lit("news").alias("section"), F.col("rank").alias("position"), F.lit("card").alias("key"),
        F.col("card").alias("value"), F.col("image_url").alias("extra"),
    )
    cols = ["section", "position", "key", "value", "extra"]
    out = kpi_rows.select(*cols)
    for part in (price, series, metrics, news):
        out = out.unionByName(part.select(*cols))
    return out.withColumn("position", F.col("position").cast("int"))
