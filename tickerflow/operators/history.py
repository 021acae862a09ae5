"""Landed price bars: period fallback, consolidation and day-level merging.

``price_bars`` is the largest table and one symbol may hold a large share of
it. Everything here is keyed by landing (``fetch_id``) or reduced with grouped
aggregates that combine map-side, so a hot symbol never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.dates import bar_instant_of, trade_date_of, utc_date_of_instant
from tickerflow.schema import BAR_VALUE_COLUMNS, HISTORY_COLUMNS, PERIOD_ORDER, PRICE_BARS_COLUMNS


def period_priority(period: Column) -> Column:
    """Position of a vendor period in the fallback order; other periods are never used."""
    expr = F.when(period == PERIOD_ORDER[0], F.lit(0))
    for i, p in enumerate(PERIOD_ORDER[1:], start=1):
        expr = expr.when(period == p, F.lit(i))
    return expr


def landing_choices(bars: DataFrame) -> DataFrame:
    """One row per landing, that is per symbol and fetch_id: its greatest fetched_at and its first non-empty period.

    A grouped minimum over the landing; the result is far smaller than the bars.
    """
    found = bars.groupBy("symbol", "fetch_id").agg(F.max("fetched_at").alias("fetched_at"), F.min(period_priority(F.col("period"))).alias("_prio"))
    return found.where(F.col("_prio").isNotNull())


def _chosen_period(choices: DataFrame) -> DataFrame:
    expr = F.when(F.col("_prio") == 0, F.lit(PERIOD_ORDER[0]))
    for i, p in enumerate(PERIOD_ORDER[1:], start=1):
        expr = expr.when(F.col("_prio") == i, F.lit(p))
    return choices.withColumn("period", expr).drop("_prio")


def period_fallback(bars: DataFrame) -> DataFrame:
    """Per landing, the bars of its first non-empty period in the order max, 5d, 1d.

    The chosen (fetch_id, period) pairs are joined back to the bars; the join
    key is the landing, which is bounded in size, so the shuffle is balanced.
    """
    per_landing = (
        bars.select("fetch_id", period_priority(F.col("period")).alias("_prio"))
        .where(F.col("_prio").isNotNull())
        .groupBy("fetch_id")
        .agg(F.min("_prio").alias("_prio"))
    )
    chosen = _chosen_period(per_landing).select("fetch_id", "period")
    return bars.join(chosen, ["fetch_id", "period"], "left_semi").select(*PRICE_BARS_COLUMNS)


def bars_for_universe(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Landed bars whose symbol is in the universe (exact text), duplicates kept."""
    return bars.join(universe.select("symbol").distinct(), "symbol", "left_semi").select(*PRICE_BARS_COLUMNS)


def bar_trade_dates(bars: DataFrame) -> DataFrame:
    """Each bar's trading day (from the text) and the instant the text denotes."""
    return bars.select(
        "fetch_id", "symbol", "period", "date",
        trade_date_of(F.col("date")).alias("trade_date"),
        bar_instant_of(F.col("date")).alias("bar_instant"),
    )


def landings(bars: DataFrame) -> DataFrame:
    """Every landing (symbol, fetch_id) with its fetched_at and the period that it brings."""
    return _chosen_period(landing_choices(bars))


def latest_landings(bars: DataFrame, universe: DataFrame | None = None) -> DataFrame:
    """Per symbol, its latest landing (fetched_at, then fetch_id) and that landing's period."""
    choices = landing_choices(bars)
    if universe is not None:
        choices = choices.join(universe.select("symbol").distinct(), "symbol", "left_semi")
    packed = F.max(F.struct("fetched_at", "fetch_id", "_prio")).alias("_m")
    latest = choices.groupBy("symbol").agg(packed).select("symbol", "_m.fetched_at", "_m.fetch_id", "_m._prio")
    return _chosen_period(latest)


def consolidate(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """The consolidated history: per listed symbol, its latest landing's first non-empty period.

    Repeated days are kept as landed. ``trade_date`` comes from the date text.
    """
    return landing_rows(bars, latest_landings(bars, universe)).select(*HISTORY_COLUMNS)


def landing_rows(bars: DataFrame, landings: DataFrame) -> DataFrame:
    """The bars of each of ``landings`` (symbol, fetch_id, period), with their trade date and ``landed_at``, the landing's time."""
    chosen = landings.select("symbol", "fetch_id", "period", F.col("fetched_at").alias("landed_at"))
    return bars.join(chosen, ["symbol", "fetch_id", "period"]).withColumn("trade_date", trade_date_of(F.col("date")))


def newest_by_month(bars: DataFrame) -> DataFrame:
    """For each symbol and month of landing (``landed_month``, in UTC), the newest landing and its period."""
    month = F.date_format(utc_date_of_instant(F.col("fetched_at")), "yyyy-MM").alias("landed_month")
    packed = F.max(F.struct("fetched_at", "fetch_id", "_prio")).alias("_m")
    return _chosen_period(landing_choices(bars).groupBy(month, "symbol").agg(packed).select("landed_month", "symbol", "_m.*"))


def best_bar(*first: Column) -> Column:
    """Struct ordering that picks one bar per day: greatest close (null lowest), volume, open."""
    return F.struct(
        *first,
        F.col("close").isNotNull().alias("_has_close"),
        F.col("close"), F.col("volume"), F.col("open"),
        F.col("high"), F.col("low"), F.col("dividends"), F.col("stock_splits"),
    )


def daily_bars(history: DataFrame) -> DataFrame:
    """One bar per symbol and trading day; repeated days resolved by close, volume, open."""
    m = history.groupBy("symbol", "trade_date").agg(F.max(best_bar()).alias("_b"))
    return m.select("symbol", "trade_date", *[F.col(f"_b.{c}").alias(c) for c in BAR_VALUE_COLUMNS])


def landing_day_bars(bars: DataFrame) -> DataFrame:
    """One bar per landing, symbol and day, using only the landing's chosen period."""
    kept = period_fallback(bars).withColumn("trade_date", trade_date_of(F.col("date")))
    m = kept.groupBy("fetch_id", "fetched_at", "symbol", "trade_date").agg(F.max(best_bar()).alias("_b"))
    return m.select(
        "symbol", "trade_date", "fetch_id", "fetched_at", *[F.col(f"_b.{c}").alias(c) for c in BAR_VALUE_COLUMNS]
    )


def upsert_by_day(bars: DataFrame) -> DataFrame:
    """One bar per symbol and day from the newest landing that has the day."""
    return newest_day_bars(bars).drop("fetched_at")


def newest_day_bars(bars: DataFrame) -> DataFrame:
    """One bar per symbol and day with the landing it came from, the newest that has the day.

    A grouped max over (symbol, day) keyed first by landing recency; partial
    aggregation reduces a frequently refetched symbol before the shuffle.
    """
    per_landing = landing_day_bars(bars)
    packed = F.struct(
        "fetched_at", "fetch_id", *[F.col(c) for c in BAR_VALUE_COLUMNS]
    )
    m = per_landing.groupBy("symbol", "trade_date").agg(F.max(packed).alias("_b"))
    return m.select(
        "symbol", "trade_date", *[F.col(f"_b.{c}").alias(c) for c in BAR_VALUE_COLUMNS], "_b.fetch_id", "_b.fetched_at"
    )


def newest_of(days: DataFrame) -> DataFrame:
    """Of each symbol and day the bar that was fetched last."""
    others = [c for c in days.columns if c not in ("symbol", "trade_date")]
    newest = F.max(F.struct("fetched_at", "fetch_id", F.struct(*others).alias("bar"))).alias("newest")
    return days.groupBy("symbol", "trade_date").agg(newest).select("symbol", "trade_date", "newest.bar.*").select(*days.columns)


def revisions(bars: DataFrame) -> DataFrame:
    """Days whose close a later landing of the same symbol changed.

    For every (symbol, day), the landings having that day are ordered by
    recency and each is compared with the one before it.
    """
    per_landing = landing_day_bars(bars)
    w = Window.partitionBy("symbol", "trade_date").orderBy("fetched_at", "fetch_id")
    prev = per_landing.select(
        "symbol", "trade_date", "fetch_id", "close",
        F.lag("fetch_id").over(w).alias("previous_fetch_id"),
        F.lag("close").over(w).alias("old_close"),
    )
    return prev.where(
        F.col("previous_fetch_id").isNotNull() & ~F.col("old_close").eqNullSafe(F.col("close"))
    ).select("symbol", "trade_date", "fetch_id", "previous_fetch_id", "old_close", F.col("close").alias("new_close"))


def stale_symbols(bars: DataFrame, current: DataFrame, days: int = 10) -> DataFrame:
    """Symbols whose last bar is more than ``days`` days before the newest bar anywhere."""
    td = bars.select("symbol", trade_date_of(F.col("date")).alias("trade_date"))
    last = td.groupBy("symbol").agg(F.max("trade_date").alias("last_date"))
    newest = td.select(F.max("trade_date")).scalar()
    listed = current.select("symbol").distinct().withColumn("listed", F.lit(True))
    return (
        last.withColumn("days_behind", F.date_diff(newest, F.col("last_date")).cast("int"))
        .where(F.col("days_behind") > days)
        .join(listed, "symbol", "left")
        .select("symbol", "last_date", "days_behind", F.coalesce("listed", F.lit(False)).alias("listed"))
    )


def bar_sanity_violations(bars: DataFrame) -> DataFrame:
    """Per price-bar rule, the rows breaking it and the distinct symbols among them.

    The rules on single rows are counted per symbol before anything is shuffled.
    Repeated days are found by a count first, so only their own rows are looked up.
    """
    close = F.col("close")
    rules = {
        "null_close": close.isNull(),
        "zero_open": F.col("open") == 0,
        "high_below_low": F.col("high") < F.col("low"),
        "close_outside_range": (close < F.col("low")) | (close > F.col("high")),
        "negative_volume": F.col("volume") < 0,
    }
    per_symbol = bars.groupBy("symbol").agg(*[F.count_if(broken).alias(rule) for rule, broken in rules.items()])
    landed_day = bars.select("symbol", "fetch_id", "period", F.substring("date", 1, 10).alias("day"))
    repeated = landed_day.groupBy("fetch_id", "period", "day").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    repeats = landed_day.join(repeated, ["fetch_id", "period", "day"], "left_semi").groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
    found = per_symbol.unpivot("symbol", list(rules), "rule", "n").unionByName(repeats.withColumn("rule", F.lit("duplicate_day"))).where("n > 0")
    # Every rule shows, also without a violation.
    none = found.sparkSession.createDataFrame([(rule,) for rule in [*rules, "duplicate_day"]], "rule string")
    every = found.withColumn("broken", F.lit(True)).unionByName(none, allowMissingColumns=True)
    return every.groupBy("rule").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"),
        F.count_distinct(F.when(F.col("broken"), F.col("symbol"))).alias("symbols"),
    )


def last_day_bars(bars: DataFrame) -> DataFrame:
    """Per landing and period, the best bar of its last day, in the form of a landed bar.

    A symbol's latest close depends on nothing else: no landing that holds the
    latest day of all has a later one.
    """
    m = bars.withColumn("trade_date", trade_date_of(F.col("date"))).groupBy("fetch_id", "fetched_at", "symbol", "period").agg(
        F.max(best_bar(F.col("trade_date"))).alias("_b")
    )
    return m.select(
        "fetch_id", "fetched_at", "symbol", "period", F.col("_b.trade_date").cast("string").alias("date"),
        *[F.col(f"_b.{c}").alias(c) for c in BAR_VALUE_COLUMNS],
    )


def newest_landing_bars(bars: DataFrame) -> DataFrame:
    """Of every symbol, listed or not, the rows of its newest landing's first non-empty period."""
    chosen = latest_landings(bars).select("symbol", "fetch_id", "period")
    return bars.join(chosen, ["symbol", "fetch_id", "period"], "left_semi").select(*PRICE_BARS_COLUMNS)
