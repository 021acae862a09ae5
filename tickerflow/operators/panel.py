"""Research tables that show each month only what was known then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.dates import utc_date_of_instant


def point_in_time_panel(daily: DataFrame, profiles: DataFrame, snapshots: DataFrame, snapshot_days: DataFrame) -> DataFrame:
    """Per symbol and month: the last close, the fundamentals and sector known by then, and the next month's return.

    ``profiles`` are all typed fetches, not only the latest. They are lined up
    with the months in one window per symbol, so no fetch is joined with every
    month. ``snapshot_days`` has one row per listing day; a listing that lacks a
    symbol gives it no sector.
    """
    facts = ["fetch_id", "market_capitalization", "pe_ratio_trailing", "beta"]
    months = daily.groupBy("symbol", F.trunc("trade_date", "month").alias("month")).agg(F.max(F.struct("trade_date", "close")).alias("_l"))
    months = months.where("month is not null").select("symbol", "month", F.col("_l.trade_date").alias("as_of"), "_l.close")

    known = profiles.select("symbol", utc_date_of_instant(F.col("fetched_at")).alias("as_of"), "fetched_at", F.struct(*facts).alias("_facts"))
    # On one day fetches come before the month's row, which has no fetched_at.
    in_order = Window.partitionBy("symbol").orderBy("as_of", F.col("fetched_at").asc_nulls_last(), "_facts.fetch_id")
    lined_up = months.unionByName(known, allowMissingColumns=True).withColumn("_known", F.last("_facts", ignorenulls=True).over(in_order))

    by_month = Window.partitionBy("symbol").orderBy("month")
    follows = F.lead("month").over(by_month) == F.add_months("month", 1)
    next_return = F.when(follows & (F.col("close") > 0), F.lead("close").over(by_month) / F.col("close") - 1)
    days = snapshot_days.select(F.collect_set("snapshot_date")).scalar()
    panel = lined_up.where("month is not null").withColumn("next_return", next_return).withColumn("_days", days)
    panel = panel.withColumn("snapshot_date", F.array_max(F.filter("_days", lambda d: d <= F.col("as_of"))))
    return panel.join(snapshots.select("snapshot_date", "symbol", "sector"), ["snapshot_date", "symbol"], "left").select(
        "symbol", "as_of", "close", *[F.col(f"_known.{c}").alias(c) for c in facts], "sector", "next_return"
    )


def momentum_backtest(panel: DataFrame, groups: int = 5) -> DataFrame:
    """How each month's groups by past return did in the month after, and what 100 put into a group has become.

    ``panel`` has one row per symbol and month. The past return is measured from the
    symbol's close twelve calendar months earlier; the last group holds the winners.
    Rows without two positive, finite closes or without a next return don't count.
    """
    month = F.trunc("as_of", "month")
    year_ago = Window.partitionBy("symbol").orderBy(F.year("as_of") * 12 + F.month("as_of")).rangeBetween(-12, -12)
    usable = lambda close: (close > 0) & (close < float("inf"))
    rows = panel.select("symbol", month.alias("month"), "close", F.max("close").over(year_ago).alias("before"), "next_return")
    rows = rows.where(usable(F.col("close")) & usable(F.col("before")) & F.col("next_return").isNotNull())
    rows = rows.withColumn("past_return", F.col("close") / F.col("before") - 1)
    # A month has one row for each symbol at most.
    by_month = Window.partitionBy("month")
    rank = F.row_number().over(by_month.orderBy("past_return", "symbol"))
    group = 1 + F.floor(groups * (rank - 1) / F.count(F.lit(1)).over(by_month))
    found = rows.withColumn("group", group.cast("int")).groupBy("month", "group").agg(
        F.count(F.lit(1)).alias("symbols"), F.avg("past_return").alias("past_return"), F.avg("next_return").alias("next_return")
    )
    so_far = Window.partitionBy("group").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return found.withColumn("level", 100 * F.product(1 + F.col("next_return")).over(so_far))
