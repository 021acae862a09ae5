"""Price analytics over clean daily bars.

Daily bars hold at most one row per symbol and trading day, so a window
partitioned by symbol is bounded by the length of the price history (the time
span of the data), not by the size of the table.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.numbers import price_round

TRADING_DAYS_PER_YEAR = 252
# Fixed-date holidays that never count as missing trading days.
FIXED_HOLIDAYS = ((1, 1), (7, 4), (12, 25))


def _by_symbol() -> Window:
    return Window.partitionBy("symbol").orderBy("trade_date")


def latest_close_all(history: DataFrame) -> DataFrame:
    """Per symbol: latest trade_date, the greatest non-null close that day, display price.

    A grouped max over (trade_date, close): null closes order lowest, so a null
    is returned only when every bar of the latest day lacks a close.
    """
    m = history.groupBy("symbol").agg(F.max(F.struct("trade_date", "close")).alias("_m"))
    return m.select(
        "symbol", F.col("_m.trade_date").alias("trade_date"), F.col("_m.close").alias("close"),
        price_round(F.col("_m.close")).alias("price"),
    )


def daily_returns(daily: DataFrame) -> DataFrame:
    """Simple return of each day's close against the previous row's close."""
    prev = F.lag("close").over(_by_symbol())
    return daily.select("symbol", "trade_date", "close", prev.alias("prev_close")).withColumn(
        "ret",
        F.when(
            F.col("close").isNotNull() & (F.col("prev_close") > 0), F.col("close") / F.col("prev_close") - 1
        ),
    )


def moving_averages(daily: DataFrame, short: int = 50, long: int = 200) -> DataFrame:
    """Simple moving averages of close over the last ``short`` and ``long`` rows."""
    w = _by_symbol()
    n = F.row_number().over(w)

    def sma(k: int):
        frame = w.rowsBetween(-(k - 1), Window.currentRow)
        return F.when(n >= k, F.avg("close").over(frame))

    return daily.select("symbol", "trade_date", sma(short).alias(f"sma{short}"), sma(long).alias(f"sma{long}"))


def rolling_volatility(returns: DataFrame, days: int = 21) -> DataFrame:
    """Annualised sample standard deviation of returns over the last ``days`` rows."""
    w = _by_symbol()
    frame = w.rowsBetween(-(days - 1), Window.currentRow)
    n = F.row_number().over(w)
    sd = F.stddev_samp("ret").over(frame)
    enough = (n >= days) & (F.count("ret").over(frame) >= 2)
    return returns.select("symbol", "trade_date", F.when(enough, sd * math.sqrt(TRADING_DAYS_PER_YEAR)).alias("vol21"))


def ewma_volatility(returns: DataFrame, decay: float = 0.94) -> DataFrame:
    """Exponentially weighted volatility: v1 = r1², vt = decay·vt-1 + (1-decay)·rt².

    The recursion runs per symbol in pandas over that symbol's daily returns
    (bounded by the history length), as Arrow batches.
    """
    alpha = 1.0 - decay

    def per_symbol(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("trade_date")
        var = (pdf["ret"] ** 2).ewm(alpha=alpha, adjust=False).mean()
        return pd.DataFrame({"symbol": pdf["symbol"], "trade_date": pdf["trade_date"], "ewma_vol": var ** 0.5})

    r = returns.where(F.col("ret").isNotNull()).select("symbol", "trade_date", "ret")
    return r.groupBy("symbol").applyInPandas(per_symbol, "symbol string, trade_date date, ewma_vol double")


def max_drawdown(daily: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall of close per symbol, with its peak and trough days.

    The running maximum carries its latest day along, so one window and one
    grouping over the same partitioning are enough.
    """
    so_far = _by_symbol().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = daily.where(F.col("close") > 0).select(
        "symbol", "trade_date", "close", F.max(F.struct("close", "trade_date")).over(so_far).alias("_peak")
    )
    # The largest drawdown, earliest day first.
    fall = F.struct(
        (1 - F.col("close") / F.col("_peak.close")).alias("drawdown"),
        F.negative(F.unix_date("trade_date")).alias("earliest"),
        F.col("_peak.trade_date").alias("peak_date"),
    )
    worst = run.groupBy("symbol").agg(F.max(fall).alias("_w"))
    fell = F.col("_w.drawdown") != 0
    return worst.select(
        "symbol", F.col("_w.drawdown").alias("max_drawdown"),
        F.when(fell, F.col("_w.peak_date")).alias("peak_date"),
        F.when(fell, F.date_from_unix_date(F.negative(F.col("_w.earliest")))).alias("trough_date"),
    )


def ma_crossovers(mas: DataFrame) -> DataFrame:
    """Days on which the 50-day average crosses the 200-day average (golden or death)."""
    w = _by_symbol()
    p = mas.select(
        "symbol", "trade_date", "sma50", "sma200",
        F.lag("sma50").over(w).alias("_p50"), F.lag("sma200").over(w).alias("_p200"),
    ).where(F.col("sma50").isNotNull() & F.col("sma200").isNotNull() & F.col("_p50").isNotNull() & F.col("_p200").isNotNull())
    kind = (
        F.when((F.col("sma50") > F.col("sma200")) & (F.col("_p50") <= F.col("_p200")), F.lit("golden"))
        .when((F.col("sma50") < F.col("sma200")) & (F.col("_p50") >= F.col("_p200")), F.lit("death"))
    )
    return p.withColumn("kind", kind).where(F.col("kind").isNotNull()).select(
        "symbol", "trade_date", "kind", "sma50", "sma200"
    )


def monthly_bars(daily: DataFrame) -> DataFrame:
    """Monthly bars per symbol with a volume-weighted average price."""
    ok = (
        F.col("high").isNotNull() & F.col("low").isNotNull() & F.col("close").isNotNull() & (F.col("volume") > 0)
    )
    typical = (F.col("high") + F.col("low") + F.col("close")) / 3
    m = daily.withColumn("month", F.trunc("trade_date", "month")).groupBy("symbol", "month").agg(
        F.min_by(F.struct("open"), "trade_date").alias("_o"),
        F.max_by(F.struct("close"), "trade_date").alias("_c"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.sum(F.when(ok, typical * F.col("volume"))).alias("_pv"),
        F.sum(F.when(ok, F.col("volume"))).alias("_v"),
    )
    return m.select(
        "symbol", "month", F.col("_o.open").alias("open"), "high", "low", F.col("_c.close").alias("close"),
        "volume", "days", (F.col("_pv") / F.col("_v")).alias("vwap"),
    )


def week52_range(daily: DataFrame) -> DataFrame:
    """52-week high and low as of each symbol's latest day, and the latest close's place between them."""
    dated = daily.withColumn("as_of", F.max("trade_date").over(Window.partitionBy("symbol")))
    rng = dated.where(F.col("trade_date") > F.date_sub("as_of", 365)).groupBy("symbol", "as_of").agg(
        F.max("high").alias("high52"), F.min("low").alias("low52"), F.max_by("close", "trade_date").alias("last_close")
    )
    pct = F.when(F.col("high52") != F.col("low52"), (F.col("last_close") - F.col("low52")) / (F.col("high52") - F.col("low52")))
    return rng.select("symbol", "as_of", "high52", "low52", "last_close", pct.alias("pct_of_range"))


def _is_weekday(d):
    return F.dayofweek(d).between(2, 6)


def _is_fixed_holiday(d):
    cond = F.lit(False)
    for month, day in FIXED_HOLIDAYS:
        cond = cond | ((F.month(d) == month) & (F.dayofmonth(d) == day))
    return cond


def history_gaps(daily: DataFrame) -> DataFrame:
    """Runs of missing weekdays between consecutive trading days of each symbol."""
    w = _by_symbol()
    pairs = daily.select("symbol", "trade_date", F.lead("trade_date").over(w).alias("_next")).where(
        F.col("_next") > F.date_add("trade_date", 1)
    )
    between = F.sequence(F.date_add("trade_date", 1), F.date_sub("_next", 1))
    weekdays = F.filter(between, _is_weekday)
    g = pairs.select("symbol", weekdays.alias("_wd")).where(F.size("_wd") > 0)
    g = g.select(
        "symbol", F.col("_wd")[0].alias("gap_start"), F.element_at("_wd", -1).alias("gap_end"),
        F.size(F.filter("_wd", lambda d: ~_is_fixed_holiday(d))).cast("int").alias("missing_days"),
    )
    return g.where(F.col("missing_days") > 0)


def calendar_fill(daily: DataFrame) -> DataFrame:
    """Every weekday from each symbol's first to last trading day, last known close carried forward."""
    w = _by_symbol()
    carried = F.last("close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = daily.select(
        "symbol", "trade_date", "close", carried.alias("_carry"), F.lead("trade_date").over(w).alias("_next")
    )
    span = F.when(
        F.col("_next").isNull(), F.array(F.col("trade_date"))
    ).otherwise(F.sequence(F.col("trade_date"), F.date_sub("_next", 1)))
    exploded = rows.select("symbol", "trade_date", "close", "_carry", F.explode(span).alias("cal_date")).where(
        _is_weekday(F.col("cal_date"))
    )
    return exploded.select(
        "symbol", "cal_date", F.col("_carry").alias("close"),
        ((F.col("cal_date") != F.col("trade_date")) | F.col("close").isNull()).alias("is_filled"),
    )


def dividend_by_year(daily: DataFrame) -> DataFrame:
    """Cash dividends per share per symbol and calendar year, with the number of payments."""
    return daily.where(F.col("dividends") > 0).groupBy("symbol", F.year("trade_date").alias("year")).agg(
        F.sum("dividends").alias("total"), F.count(F.lit(1)).cast("int").alias("payments"),
        F.max("trade_date").alias("last_ex_date"),
    )


def split_events(daily: DataFrame) -> DataFrame:
    """Stock splits and reverse splits with their ratio."""
    r = F.col("stock_splits")
    kind = F.when(r > 1, F.lit("split")).when(r < 1, F.lit("reverse")).otherwise(F.lit("none"))
    return daily.where(r.isNotNull() & (r != 0)).select("symbol", "trade_date", r.alias("ratio"), kind.alias("kind"))


def top_movers_daily(returns: DataFrame, k: int = 5) -> DataFrame:
    """Per trading day the ``k`` biggest gainers and losers by return.

    The rank filter lets Spark keep only the top rows per day before the
    shuffle (a window group limit).
    """
    r = returns.where(F.col("ret").isNotNull()).select("trade_date", "symbol", "ret")
    up = Window.partitionBy("trade_date").orderBy(F.col("ret").desc(), F.col("symbol").asc())
    down = Window.partitionBy("trade_date").orderBy(F.col("ret").asc(), F.col("symbol").asc())
    g = r.withColumn("rank", F.row_number().over(up)).where(F.col("rank") <= k).withColumn("side", F.lit("gainer"))
    lo = r.withColumn("rank", F.row_number().over(down)).where(F.col("rank") <= k).withColumn("side", F.lit("loser"))
    cols = ["trade_date", "side", F.col("rank").cast("int").alias("rank"), "symbol", "ret"]
    return g.select(*cols).unionByName(lo.select(*cols))


def return_quantiles(returns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 1/5/50/95/99th percentiles of each symbol's daily returns."""
    qs = [0.01, 0.05, 0.5, 0.95, 0.99]
    names = ["q01", "q05", "q50", "q95", "q99"]
    g = returns.where(F.col("ret").isNotNull()).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("ret", qs, accuracy).alias("_q")
    )
    return g.select("symbol", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def sector_index(returns: DataFrame, current: DataFrame) -> DataFrame:
    """Equal-weighted daily return of every sector and the index level it makes, starting from 100."""
    sectors = current.where(F.col("sector").isNotNull()).select("symbol", "sector")
    days = returns.where(F.col("ret").isNotNull()).join(sectors, "symbol").groupBy("sector", "trade_date").agg(
        F.count(F.lit(1)).alias("members"), F.avg("ret").alias("ret")
    )
    so_far = Window.partitionBy("sector").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("level", 100 * F.product(1 + F.col("ret")).over(so_far))


def market_returns(returns: DataFrame) -> DataFrame:
    """Equal-weighted market return per trading day: mean return over symbols."""
    return returns.where(F.col("ret").isNotNull()).groupBy("trade_date").agg(F.avg("ret").alias("mkt"))


def beta_recompute(returns: DataFrame, latest_profiles: DataFrame, window_days: int = 252, min_days: int = 60) -> DataFrame:
    """Beta of each symbol's last ``window_days`` returns against the equal-weighted market."""
    r = returns.where(F.col("ret").isNotNull())
    w = Window.partitionBy("symbol").orderBy(F.col("trade_date").desc())
    recent = r.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= window_days)
    j = recent.join(market_returns(returns), "trade_date")
    g = j.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("int").alias("days"),
        F.covar_pop("ret", "mkt").alias("_cov"),
        F.var_pop("mkt").alias("_var"),
    )
    beta = F.when((F.col("days") >= min_days) & (F.col("_var") > 0), F.col("_cov") / F.col("_var"))
    vendor = latest_profiles.select("symbol", F.col("beta").alias("vendor_beta"))
    return g.select("symbol", "days", beta.alias("beta")).join(vendor, "symbol", "left")


#: Days back from a symbol's latest day, by the name of the return over them.
SPANS = {"ret_7d": 7, "ret_30d": 30, "ret_91d": 91, "ret_365d": 365}


def performance(days: DataFrame) -> DataFrame:
    """Each symbol's return up to its latest day over a week, a month, a quarter, a year and the year to date.

    A return is measured from the last close on or before the day that many days ago,
    or from the last close of the year before; it is null without one. Days without a
    positive, finite close don't count. ``days`` has one bar per symbol and day.
    """
    days = days.where((F.col("close") > 0) & (F.col("close") < float("inf"))).select("symbol", "trade_date", "close")
    as_of = F.max("trade_date").over(Window.partitionBy("symbol"))
    starts = {name: F.date_sub("as_of", n) for name, n in SPANS.items()} | {"ret_ytd": F.date_sub(F.trunc("as_of", "year"), 1)}
    last = lambda until: F.max(F.when(F.col("trade_date") <= until, F.struct("trade_date", "close")))["close"]
    found = days.withColumn("as_of", as_of).groupBy("symbol").agg(
        F.max("as_of").alias("as_of"), last(F.col("as_of")).alias("close"), *[last(start).alias(name) for name, start in starts.items()]
    )
    return found.select("symbol", "as_of", "close", *[(F.col("close") / F.col(name) - 1).alias(name) for name in starts])
