"""Data-quality reports over the warehouse tables and the fetch outcomes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tickerflow.sources.profiles import body_size
from tickerflow.operators.fundamentals import latest_per_symbol

# Declared limits of the warehouse tables: symbol key up to 10 characters,
# names and websites up to 255, country, industry and sector up to 100.
SYMBOL_MAX = 10
LONG_TEXT_MAX = {"name": 255, "website": 255, "country": 100, "industry": 100, "sector": 100}


def kpi_rules() -> dict[str, Column]:
    """What a single KPI row must not be, by rule."""
    too_long = [F.coalesce(F.char_length(c), F.lit(0)) > n for c, n in LONG_TEXT_MAX.items()]
    return {
        "kpi_null_symbol": F.col("symbol").isNull(),
        "kpi_symbol_too_long": F.char_length("symbol") > SYMBOL_MAX,
        "kpi_text_too_long": reduce(Column.__or__, too_long),
    }


def history_rules() -> dict[str, Column]:
    """What a single history row must not be, by rule."""
    return {"history_null_symbol": F.col("symbol").isNull(), "history_symbol_too_long": F.char_length("symbol") > SYMBOL_MAX}


def watched_kpis(kpis: DataFrame) -> tuple[DataFrame, Observation]:
    """The KPI rows, and the breaches of their rules that whatever reads them will have counted.

    The second row of a symbol stands for the symbol that occurs more than once.
    """
    turn = F.row_number().over(Window.partitionBy("symbol").orderBy("symbol"))
    rules = kpi_rules() | {"kpi_duplicate_symbol": (F.col("turn") == 2) & F.col("symbol").isNotNull()}
    rows, seen = _watched(kpis.withColumn("turn", turn), rules)
    return rows.drop("turn"), seen


def watched_history(history: DataFrame) -> tuple[DataFrame, Observation]:
    """The history rows, and the breaches of their rules that whatever reads them will have counted."""
    return _watched(history, history_rules())


def _watched(rows: DataFrame, rules: dict[str, Column]) -> tuple[DataFrame, Observation]:
    seen = Observation()
    return rows.observe(seen, *[F.count_if(broken).alias(rule) for rule, broken in rules.items()]), seen


def constraint_violations(kpis: DataFrame, history: DataFrame) -> DataFrame:
    """Breaches of the declared rules of the KPI and history tables, one row per rule."""
    k = kpis.agg(*[F.count_if(broken).alias(rule) for rule, broken in kpi_rules().items()])
    dup = (
        kpis.where(F.col("symbol").isNotNull()).groupBy("symbol").count().where(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("kpi_duplicate_symbol"))
    )
    h = history.agg(*[F.count_if(broken).alias(rule) for rule, broken in history_rules().items()])
    # Each side is a single-row aggregate, turned into one row per rule.
    def long(agg: DataFrame, rules: list[str]) -> DataFrame:
        stack = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations")) for r in rules])
        return agg.select(F.inline(stack))

    return (
        long(k, ["kpi_null_symbol"])
        .unionByName(long(dup, ["kpi_duplicate_symbol"]))
        .unionByName(long(k, ["kpi_symbol_too_long", "kpi_text_too_long"]))
        .unionByName(long(h, ["history_null_symbol", "history_symbol_too_long"]))
    )


def profile_outcomes(fetches: DataFrame, universe: DataFrame) -> DataFrame:
    """Per universe symbol, the outcome of its latest profile fetch of any status."""
    f = fetches.dropDuplicates(["fetch_id"]).select("symbol", "fetch_id", "fetched_at", "status", "body")
    latest = latest_per_symbol(f, [F.col("fetched_at"), F.col("fetch_id")])
    keys = body_size(F.col("body"))
    outcome = (
        F.when((F.col("status") == 200) & (keys > 0), F.lit("ok"))
        .when((F.col("status") == 200) & (keys == 0), F.lit("empty"))
        .otherwise(F.lit("error"))
    )
    latest = latest.select("symbol", outcome.alias("outcome"))
    u = universe.select("symbol").distinct()
    return u.join(latest, "symbol", "left").select(
        "symbol", F.coalesce("outcome", F.lit("not_fetched")).alias("outcome")
    )


def history_outcomes(bars: DataFrame, chosen: DataFrame, universe: DataFrame) -> DataFrame:
    """Per listed symbol, the period its history came from, or not_fetched."""
    u = universe.select("symbol").distinct()
    return u.join(chosen.select("symbol", F.col("period").alias("_p")), "symbol", "left").select(
        "symbol", F.coalesce("_p", F.lit("not_fetched")).alias("outcome")
    )


def ingest_report(profile_outcome: DataFrame, history_outcome: DataFrame) -> DataFrame:
    """Counts of fetch outcomes per stage."""
    p = profile_outcome.groupBy("outcome").agg(F.count(F.lit(1)).alias("symbols")).withColumn("stage", F.lit("profile"))
    h = history_outcome.groupBy("outcome").agg(F.count(F.lit(1)).alias("symbols")).withColumn("stage", F.lit("history"))
    return p.unionByName(h).select("stage", "outcome", "symbols")


def coverage_reconcile(current: DataFrame, kpis: DataFrame, fetches: DataFrame, bars: DataFrame,
                       history: DataFrame, articles: DataFrame, responses: DataFrame) -> DataFrame:
    """Per symbol seen anywhere: listed, has KPIs, has bars, has history, has news.

    Every table names the symbols it holds; one grouping brings them together.
    """
    flags = ["listed", "has_kpis", "has_bars", "has_history", "has_news"]
    holders = [(current, "symbol"), (kpis, "symbol"), (bars, "symbol"), (history, "symbol"), (articles, "query"),
               (fetches, "symbol"), (responses, "query")]
    named = None
    for at, (table, column) in enumerate(holders):
        part = table.select(F.col(column).alias("symbol"), F.lit(at).alias("holder"))
        named = part if named is None else named.unionByName(part)
    return named.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        *[F.bool_or(F.col("holder") == at).alias(flag) for at, flag in enumerate(flags)]
    )
