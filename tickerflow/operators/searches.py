"""The lookup page's search log: normalised symbols and search statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.dates import utc_date_of_instant
from tickerflow.functions.numbers import price_round
from tickerflow.functions.text import normalize_symbol
from tickerflow.operators.history import landing_rows, landings


def normalized_searches(searches: DataFrame) -> DataFrame:
    """One row per distinct search_id with the normalised symbol (null when not a symbol)."""
    return searches.dropDuplicates(["search_id"]).select(
        "search_id", "searched_at", "raw_input", normalize_symbol(F.col("raw_input")).alias("symbol")
    )


def search_normalize(searches: DataFrame, universe: DataFrame) -> DataFrame:
    """Every search with its symbol and whether the warehouse knows it."""
    known = universe.select("symbol").distinct().withColumn("known", F.lit(True))
    n = normalized_searches(searches)
    return n.join(known, "symbol", "left").select(
        "search_id", "searched_at", "raw_input", "symbol",
        (F.col("symbol").isNotNull() & F.coalesce("known", F.lit(False))).alias("known"),
    )


def _daily_symbols(searches: DataFrame) -> DataFrame:
    return normalized_searches(searches).where(F.col("symbol").isNotNull()).select(
        utc_date_of_instant(F.col("searched_at")).alias("search_date"), "symbol"
    )


def search_top_symbols_daily(searches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most searched symbols each day (ties by symbol)."""
    counts = _daily_symbols(searches).groupBy("search_date", "symbol").agg(F.count(F.lit(1)).alias("searches"))
    w = Window.partitionBy("search_date").orderBy(F.col("searches").desc(), F.col("symbol").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "search_date", "rank", "symbol", "searches"
    )


def search_distinct_symbols_approx(searches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct symbols searched each day."""
    return _daily_symbols(searches).groupBy("search_date").agg(
        F.approx_count_distinct("symbol", rsd).alias("approx_symbols")
    )


def _with_deletions(text: Column) -> Column:
    """The text and everything that deleting one or two of its characters leaves."""
    def shorter(t: Column) -> Column:
        cut = F.transform(F.sequence(F.lit(1), F.char_length(t)), lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.char_length(t))))
        return F.when(F.char_length(t) > 0, cut).otherwise(F.array().cast("array<string>"))

    once = F.array_distinct(shorter(text))
    return F.array_distinct(F.concat(F.array(text), once, F.flatten(F.transform(once, shorter))))


def did_you_mean(searched: DataFrame, universe: DataFrame, k: int = 3) -> DataFrame:
    """Up to ``k`` listed symbols within two typing errors of every searched symbol that is not listed.

    Two texts at most two edits apart share a text that is left when up to two
    characters of each are deleted. Joining on those texts finds every pair
    without comparing all searches with all symbols.
    """
    unknown = searched.where(F.col("symbol").isNotNull() & ~F.col("known")).groupBy(F.col("symbol").alias("searched")).agg(F.count(F.lit(1)).alias("searches"))
    plain = F.coalesce(normalize_symbol(F.col("symbol")), F.lit(""))
    listed = universe.select(F.col("symbol").alias("suggestion"), plain.alias("plain"))
    longest = listed.select(F.max(F.char_length("plain"))).scalar()
    # Longer texts can't match; leaving them out keeps the deletions of pasted texts away.
    typed = unknown.where(F.char_length("searched") <= longest + 2)
    pairs = typed.withColumn("left", F.explode(_with_deletions(F.col("searched")))).join(
        listed.withColumn("left", F.explode(_with_deletions(F.col("plain")))), "left"
    )
    near = pairs.withColumn("distance", F.levenshtein("searched", "plain")).where("distance <= 2").select("searched", "searches", "suggestion", "distance").distinct()
    order = Window.partitionBy("searched").orderBy("distance", "suggestion")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("searched", "rank", "suggestion", "distance", "searches")


def prices_shown(searches: DataFrame, bars: DataFrame) -> DataFrame:
    """For every search of a symbol, the price that the page could show at that moment and its age in days.

    A search is answered by the newest landing of its symbol up to then; its last four
    columns are null if there was none. Landings become a calendar with one row for
    each symbol and day, so searches meet them by an equi-join, and the searches of a
    popular symbol are spread over its days.
    """
    asked = normalized_searches(searches).where("symbol is not null").withColumn("day", utc_date_of_instant(F.col("searched_at")))
    asked = asked.select("search_id", "searched_at", "symbol", "day")
    rows = landing_rows(bars, landings(bars))
    shown = rows.groupBy("symbol", "fetch_id", "landed_at").agg(F.max(F.struct("trade_date", "close")).alias("last"))
    one = F.struct("landed_at", "fetch_id", F.col("last.trade_date").alias("trade_date"), price_round(F.col("last.close")).alias("price"))
    days = shown.groupBy("symbol", utc_date_of_instant(F.col("landed_at")).alias("landed")).agg(F.collect_list(one).alias("landings"))

    in_order = Window.partitionBy("symbol").orderBy("landed")
    newest = F.array_max("landings")
    until = F.coalesce(F.date_sub(F.lead("landed").over(in_order), 1), F.greatest("landed", asked.select(F.max("day")).scalar()))
    days = days.select("symbol", "landed", "landings", newest.alias("newest"), F.lag(newest).over(in_order).alias("before"), until.alias("until"))
    calendar = days.select("*", F.explode(F.sequence("landed", "until")).alias("day"))
    # On the day itself a search may come before its landings; on later days only the newest counts.
    known = F.when(F.col("day") == F.col("landed"), F.array_append("landings", F.col("before"))).otherwise(F.array("newest"))
    joined = asked.join(calendar.select("symbol", "day", known.alias("known")), ["symbol", "day"], "left")
    answer = F.array_max(F.filter("known", lambda landing: landing["landed_at"] <= F.col("searched_at")))
    found = joined.select("search_id", "searched_at", "symbol", "day", answer.alias("answer"))
    return found.select(
        "search_id", "searched_at", "symbol", "answer.fetch_id", "answer.trade_date", "answer.price", F.date_diff("day", F.col("answer.trade_date")).alias("age_days")
    )
