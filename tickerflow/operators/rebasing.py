"""One long price history from all landings of a symbol, on the newest landing's price basis.

A vendor adjusts a symbol's whole history after each split or dividend, so two
landings can price the same day differently, and a short refetch covers only a
few days. Every day comes from the newest landing that has it. Where an older
landing supplies days, the nearest later day that both share gives the factor
between them; that day may itself have been rebased, so factors are chained.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.operators.history import best_bar, landing_rows, landings
from tickerflow.schema import BAR_VALUE_COLUMNS

PRICES = ("open", "high", "low", "close")
_LINKED = "symbol string, trade_date date, {bars}, fetch_id bigint, linked_date date, linked_close double, factor double"


def rebased_history(bars: DataFrame) -> DataFrame:
    """Each day that any landing of a symbol has, once, with ``factor`` and the ``fetch_id`` that supplied it.

    Prices are multiplied by ``factor``; volume, dividends and splits stay as
    landed. The factor is 1 for the newest landing and for days without a later
    day shared with a newer landing at positive closes in both. Bars whose date
    text holds no day are left out.
    """
    schema = _LINKED.format(bars=", ".join(f"{c} {'bigint' if c == 'volume' else 'double'}" for c in BAR_VALUE_COLUMNS))
    # A symbol has one row for each day here, however often it was fetched.
    chained = _linked_days(bars).groupBy("symbol").applyInArrow(_chain_factors, schema)
    rebased = [(F.col(c) * F.col("factor")).alias(c) if c in PRICES else F.col(c) for c in BAR_VALUE_COLUMNS]
    return chained.select("symbol", "trade_date", *rebased, "fetch_id", "factor")


def _linked_days(bars: DataFrame) -> DataFrame:
    """Every symbol's days as their newest landing has them, each with the later day that ties it to a newer landing.

    ``linked_close`` is the supplying landing's own close on ``linked_date``.
    Without such a day, ``linked_date`` is the day itself.
    """
    # Dealt by symbol and day once, which serves the grouping and the first window.
    dealt = landing_rows(bars, landings(bars)).where("trade_date is not null").repartition("symbol", "trade_date")
    days = dealt.groupBy("symbol", "trade_date", "landed_at", "fetch_id").agg(F.max(best_bar()).alias("bar"))
    same_day = Window.partitionBy("symbol", "trade_date")
    days = days.withColumn("newest", F.max(F.struct("landed_at", "fetch_id", "bar.close")).over(same_day))

    supplied = F.col("newest.fetch_id") == F.col("fetch_id")
    shared = ~supplied & _positive(F.col("bar.close")) & _positive(F.col("newest.close"))
    # One landing's days, latest first.
    backwards = Window.partitionBy("symbol", "fetch_id").orderBy(F.desc("trade_date")).rowsBetween(Window.unboundedPreceding, 0)
    link = F.last(F.when(shared, F.struct("trade_date", "bar.close")), ignorenulls=True).over(backwards)
    return days.select("*", supplied.alias("supplied"), link.alias("link")).where("supplied").select(
        "symbol", "trade_date", *[f"bar.{c}" for c in BAR_VALUE_COLUMNS], "fetch_id",
        F.coalesce("link.trade_date", "trade_date").alias("linked_date"), F.col("link.close").alias("linked_close"),
        F.lit(1.0).alias("factor"),
    )


def _positive(price: Column) -> Column:
    """Above zero and finite; NaN counts as greater than any number."""
    return (price > 0) & (price < float("inf"))


def _chain_factors(days: pa.Table) -> pa.Table:
    """Fill in one symbol's factors from its latest day to its earliest, as each rests on a later day's."""
    days = days.sort_by("trade_date")
    date, linked_date, close, linked_close, factor = (
        days[c].to_numpy() for c in ("trade_date", "linked_date", "close", "linked_close", "factor")
    )
    factor = factor.copy()
    place = np.searchsorted(date, linked_date)
    for i in np.flatnonzero(linked_date > date)[::-1]:
        factor[i] = close[place[i]] * factor[place[i]] / linked_close[i]
    return days.set_column(days.schema.get_field_index("factor"), "factor", pa.array(factor))
