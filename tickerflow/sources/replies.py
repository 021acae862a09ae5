"""Recorded vendor replies, matched to the calls that a daily run makes.

A run asks for the profile of every company, for news and for price history. It
asks for a shorter history only where the longer one has no bars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.schema import HISTORY_BODY, PERIOD_ORDER

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}


def _history(body: Column) -> Column:
    return F.from_json(body, HISTORY_BODY, _PARSE_OPTIONS)


def _has_bars() -> Column:
    parsed = _history(F.col("body"))
    return F.coalesce((F.col("status") == 200) & parsed["_corrupt"].isNull() & (F.size(parsed["timestamp"]) > 0), F.lit(False))


def payloads(companies: DataFrame, listed: DataFrame, replies: DataFrame) -> DataFrame:
    """One row per call: ``request``, ``symbol`` as sent, ``status``, ``body`` and ``error``.

    ``companies`` get a profile and a news call, news under the upper-case symbol;
    every ``listed`` symbol gets history calls. The newest recording of a call
    answers it. A call without one has a null status and an error text.
    """
    newest = replies.groupBy("request", "symbol").agg(F.max(F.struct("recorded_at", "reply_id", "status", "body", "error")).alias("_r"))
    answers = newest.select("request", "symbol", "_r.status", "_r.body", "_r.error", F.lit(True).alias("recorded"))
    symbols = companies.select("symbol")
    plain = symbols.select(F.lit("profile").alias("request"), "symbol").unionByName(symbols.select(F.lit("news").alias("request"), F.upper("symbol").alias("symbol")))

    periods = F.array(*[F.struct(F.lit(i).alias("turn"), F.lit(f"history/{p}").alias("request")) for i, p in enumerate(PERIOD_ORDER)])
    history = listed.select("symbol", F.inline(periods)).distinct().join(answers, ["request", "symbol"], "left")
    asked = history.groupBy("symbol").agg(F.min(F.when(_has_bars(), F.col("turn"))).alias("last"))
    history = history.join(asked, "symbol").where("last is null or turn <= last").drop("turn", "last")

    answered = plain.distinct().join(answers, ["request", "symbol"], "left").unionByName(history)
    error = F.when(F.col("recorded"), F.col("error")).otherwise(F.lit("no recorded reply"))
    return answered.select("request", "symbol", "status", "body", error.alias("error"))


def history_bars(calls: DataFrame) -> DataFrame:
    """The bars of every answered history call, one per position of its ``timestamp`` list.

    ``date`` is the day's instant as text in the reply's own zone with the offset
    valid then, whatever the session's zone.
    """
    answered = calls.where(F.col("request").startswith("history/") & _has_bars())
    parsed = answered.select("symbol", F.substring_index("request", "/", -1).alias("period"), _history(F.col("body")).alias("h"))
    rows = parsed.select("symbol", "period", "h", F.posexplode("h.timestamp").alias("at", "seconds"))
    utc = F.expr("timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, seconds)")
    rows = rows.withColumn("utc", utc).withColumn("local", F.convert_timezone(F.lit("UTC"), F.col("h.timezone"), F.col("utc")))
    minutes = F.expr("extract(day from local - utc) * 1440 + extract(hour from local - utc) * 60 + cast(extract(minute from local - utc) as int)")
    sign = F.when(F.col("offset") < 0, F.lit("-")).otherwise(F.lit("+"))
    offset = F.format_string("%s%02d:%02d", sign, F.floor(F.abs("offset") / 60), F.abs("offset") % 60)
    values = {"open": "open", "high": "high", "low": "low", "close": "close", "volume": "volume", "dividends": "dividends", "splits": "stock_splits"}
    return rows.withColumn("offset", minutes).select(
        "symbol", "period", F.when(F.col("local").isNotNull(), F.concat(F.col("local").cast("string"), offset)).alias("date"),
        *[F.get(F.col(f"h.{key}"), F.col("at")).alias(name) for key, name in values.items()],
    )
