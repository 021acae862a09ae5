"""Company fundamentals: typed profiles, the KPI table and its display forms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.labels import display_or_dash, metric_label_value
from tickerflow.functions.numbers import (
    format_amount,
    format_amount_legacy,
    format_ratio,
    to_amount,
    to_double,
    to_int_truncated,
)
from tickerflow.schema import AMOUNT_NAMES, KPI_COLUMNS, KPI_NAMES, METRIC_COLUMNS, METRIC_NAMES, PROFILE_COLUMNS

_TYPERS = {"text": lambda c: c, "int": to_int_truncated, "amount": to_amount, "ratio": to_double}


def typed_profiles(extracted: DataFrame) -> DataFrame:
    """Profile payload text typed into the 29 KPI columns (DDL names)."""
    return extracted.select(
        "fetch_id", "symbol", "fetched_at",
        *[_TYPERS[c.kind](F.col(c.payload_key)).alias(c.name) for c in PROFILE_COLUMNS],
    )


def latest_per_symbol(df: DataFrame, order: list[Column]) -> DataFrame:
    """Per symbol text, the row greatest by ``order``.

    A grouped max over a struct whose leading fields are the ordering keys: the
    aggregate combines map-side, so a symbol holding a large share of the rows
    is reduced before the shuffle instead of landing whole in one task.
    """
    others = [c for c in df.columns if c != "symbol"]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], F.struct(*others).alias("_row"))
    return df.groupBy("symbol").agg(F.max(packed).alias("_m")).select("symbol", "_m._row.*")


def profile_latest(typed: DataFrame) -> DataFrame:
    """Per symbol, the typed values of its latest successful fetch (fetched_at, then fetch_id)."""
    cols = ["fetch_id", "fetched_at", *[c.name for c in PROFILE_COLUMNS]]
    latest = latest_per_symbol(typed.select("symbol", *cols), [F.col("fetched_at"), F.col("fetch_id")])
    return latest.select("symbol", *cols)


def kpi_table(universe: DataFrame, latest_profiles: DataFrame) -> DataFrame:
    """The 34-column KPI record: listing fields beside the latest successful profile.

    Universe symbols without a successful profile are dropped.
    """
    j = universe.join(latest_profiles, "symbol", "inner")
    return j.select(*KPI_NAMES)


def kpi_formatted(kpis: DataFrame) -> DataFrame:
    """Display form: ratios with two decimals, amounts whole, both with commas."""
    out = []
    for c in KPI_COLUMNS:
        if c.kind == "ratio":
            out.append(format_ratio(F.col(c.name)).alias(c.name))
        elif c.kind == "amount":
            out.append(format_amount(F.col(c.name)).alias(c.name))
        else:
            out.append(F.col(c.name))
    return kpis.select(*out)


def kpi_amounts_legacy(kpis: DataFrame) -> DataFrame:
    """The legacy amount format, where amounts of ten billion or more are null."""
    return kpis.select("symbol", *[format_amount_legacy(F.col(n)).alias(n) for n in AMOUNT_NAMES])


def kpi_metrics(kpis: DataFrame) -> DataFrame:
    """Symbol and the 26 numeric metrics, without the descriptive columns."""
    return kpis.select("symbol", *METRIC_NAMES)


def _long_form(df: DataFrame, value_of) -> DataFrame:
    """26 rows per KPI row: (ordinal, metric, value) in column order, nulls kept."""
    pairs = F.array(*[
        F.struct(F.lit(i + 1).alias("ordinal"), F.lit(c.name).alias("metric"), value_of(c).alias("value"))
        for i, c in enumerate(METRIC_COLUMNS)
    ])
    return df.select("symbol", F.inline(pairs))


def kpi_unpivot(kpis: DataFrame) -> DataFrame:
    """Each KPI row as 26 metric-value pairs, values as double."""
    return _long_form(kpis, lambda c: F.col(c.name).cast("double"))


def kpi_labels(kpis: DataFrame) -> DataFrame:
    """Each metric with its display label and formatted value, or ``--`` when missing."""
    formatted = kpi_formatted(kpis)
    labels = F.create_map(*[x for c in METRIC_COLUMNS for x in (F.lit(c.name), F.lit(metric_label_value(c.file_name)))])
    long = _long_form(formatted, lambda c: F.col(c.name))
    return long.select(
        "symbol", "ordinal", labels[F.col("metric")].alias("label"), display_or_dash(F.col("value")).alias("display")
    )


def kpi_coverage(kpis: DataFrame) -> DataFrame:
    """Per column other than symbol: how many KPI rows have it filled, out of how many."""
    filled = []
    for c in KPI_COLUMNS[1:]:
        cond = F.col(c.name).isNotNull()
        if c.kind == "text":
            cond = cond & (F.length(c.name) > 0)
        filled.append(F.count_if(cond).alias(c.name))
    counts = kpis.agg(F.count(F.lit(1)).alias("_total"), *filled)
    stack = F.array(*[
        F.struct(F.lit(c.name).alias("column"), F.col(c.name).alias("filled")) for c in KPI_COLUMNS[1:]
    ])
    long = counts.select(F.col("_total").alias("total"), F.inline(stack))
    return long.select(
        "column", "filled", "total",
        F.when(F.col("total") > 0, F.col("filled") / F.col("total")).alias("share"),
    )


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def sector_summary(kpis: DataFrame) -> DataFrame:
    """Per sector: companies, total market cap (decimal) and exact median trailing P/E."""
    pe = F.when(_finite(F.col("pe_ratio_trailing")), F.col("pe_ratio_trailing"))
    return kpis.groupBy("sector").agg(
        F.count(F.lit(1)).alias("companies"),
        F.sum(F.col("market_capitalization").cast("decimal(38,0)")).cast("decimal(38,0)").alias("total_market_cap"),
        F.median(pe).alias("median_pe"),
        F.count(pe).alias("covered"),
    )


def sector_pe_quantiles(kpis: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate P/E quartiles and 90th percentile per sector (bounded-memory sketch)."""
    pe = F.col("pe_ratio_trailing")
    q = F.percentile_approx(pe, [0.25, 0.5, 0.75, 0.9], accuracy)
    return (
        kpis.where(_finite(pe)).groupBy("sector")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("sector", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])])
    )


def market_cap_top_by_sector(kpis: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest companies by market capitalization in each sector."""
    w = Window.partitionBy("sector").orderBy(F.col("market_capitalization").desc(), F.col("symbol").asc())
    return (
        kpis.where(F.col("market_capitalization").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("sector", F.col("rank").cast("int"), "symbol", "name", "market_capitalization")
    )


CHANGE_TRACKED = [
    "market_capitalization", "total_revenue", "net_income", "eps_trailing",
    "pe_ratio_trailing", "beta", "dividend_yield",
]


def kpi_change_history(typed: DataFrame) -> DataFrame:
    """Validity intervals of each symbol's tracked fundamentals.

    A fetch opens a new version when any tracked value differs from the previous
    fetch (null equals null); the others are absorbed. Fetches per symbol are
    few, so a window per symbol is bounded.
    """
    w = Window.partitionBy("symbol").orderBy("fetched_at", "fetch_id")
    prev = typed.select(
        "symbol", "fetch_id", "fetched_at", *CHANGE_TRACKED,
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in CHANGE_TRACKED],
        F.row_number().over(w).alias("_n"),
    )
    changed = F.lit(False)
    for c in CHANGE_TRACKED:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
    versions = prev.where((F.col("_n") == 1) | changed)
    w2 = Window.partitionBy("symbol").orderBy("fetched_at", "fetch_id")
    nxt = F.lead("fetched_at").over(w2)
    return versions.select(
        "symbol",
        F.col("fetched_at").alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
        *CHANGE_TRACKED,
    )

