"""Jobs that write warehouse tables and return what they wrote, read back.

Each takes ``(spark, base)`` plus an optional output location; without one, a
fresh folder under the session's shared checkpoint folder is used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow.operators import fundamentals, history, listing, news
from tickerflow.plans.market import Market
from tickerflow.schema import BARS_STRUCT, HISTORY_COLUMNS, HISTORY_STRUCT, PRICE_BARS_COLUMNS
from tickerflow.session import Workspace, run_dir
from tickerflow.sinks import tables, versioned
from tickerflow.sources import listings as listing_source
from tickerflow.sources import replies
from tickerflow.sources.batches import combine_batches


def _out(spark: SparkSession, out: str | None, job: str) -> str:
    return out.rstrip("/") if out else run_dir(spark, job)


def listing_snapshot_load(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Parse every listing page into typed rows; quarantine unusable pages; replace the snapshot."""
    out = _out(spark, out, "listing_snapshot")
    m = Market(spark, base)
    versioned.write_version(spark, listing_source.quarantined_pages(m.listing_pages), f"{out}/listing_quarantine")
    versioned.write_version(spark, m.listing_rows, f"{out}/listing_snapshot")
    return versioned.read_current(spark, f"{out}/listing_snapshot")


def kpi_daily_load(spark: SparkSession, base: str, out: str | None = None, table: str | None = None) -> DataFrame:
    """Build the typed KPI table and replace its rows in one overwrite.

    The table is created once with its declared types and non-null key; the
    overwrite keeps that definition.
    """
    out = _out(spark, out, "kpi")
    table = table or f"kpi_{uuid.uuid4().hex[:12]}"
    tables.create_kpi_table(spark, table, f"{out}/kpi_table")
    tables.overwrite_kpi_table(spark, Market(spark, base).kpis, table)
    return spark.table(table)


def history_consolidate(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Consolidate landed bars into the history table and the per-symbol layout."""
    out = _out(spark, out, "history")
    versioned.write_version(spark, Market(spark, base).history, f"{out}/history", tables.write_history_table)
    written = versioned.read_current(spark, f"{out}/history", HISTORY_STRUCT).select(*HISTORY_COLUMNS)
    tables.write_history_by_symbol(written, f"{out}/history_by_symbol")
    return written


def news_feed_build(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The page's nine-article feed per queried symbol, written as a table."""
    out = _out(spark, out, "news_feed")
    m = Market(spark, base)
    versioned.write_version(spark, news.news_feed(m.responses_ok, m.articles), f"{out}/news_feed")
    return versioned.read_current(spark, f"{out}/news_feed")


def kpi_csv_roundtrip(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the KPI snapshot as headered CSV under the display names and read it back."""
    out = _out(spark, out, "kpi_csv")
    tables.write_kpi_csv(Market(spark, base).kpis, f"{out}/kpi_csv")
    return tables.read_kpi_csv(spark, f"{out}/kpi_csv")


def listing_csv_roundtrip(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write every record of the current listing snapshot as headered CSV and read it back."""
    path = f"{_out(spark, out, 'listing_csv')}/listing_csv"
    pages = listing.current_pages(listing_source.usable_pages(Market(spark, base).listing_pages))
    tables.write_listing_csv(listing_source.payload_rows(pages), path)
    return tables.read_listing_csv(spark, path)


def history_symbol_files(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Keep every symbol's newest landing in files of its own and read all symbols back.

    A later run replaces only symbols with a newer landing than the one on file,
    so landings may arrive in any order.
    """
    path = f"{_out(spark, out, 'symbol_files')}/history"
    bars = history.newest_landing_bars(Market(spark, base).bars)
    newest = lambda rows: rows.groupBy("symbol").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("at"))
    held = tables.read_symbol_files(spark, path, bars.schema)
    if held is not None:
        older = newest(bars).join(newest(held).withColumnRenamed("at", "held"), "symbol").where("at <= held")
        bars = bars.join(older.select("symbol"), "symbol", "left_anti")
    tables.write_symbol_files(bars, path)
    written = tables.read_symbol_files(spark, path, bars.schema)
    return (spark.createDataFrame([], bars.schema) if written is None else written).select(*PRICE_BARS_COLUMNS[2:], *PRICE_BARS_COLUMNS[:2])


def history_table_load(spark: SparkSession, base: str, out: str | None = None, table: str | None = None) -> DataFrame:
    """Load the consolidated history into its declared table and return what the table holds."""
    out = _out(spark, out, "history_table")
    table = table or f"history_{uuid.uuid4().hex[:12]}"
    tables.load_history_table(spark, Market(spark, base).history, table, f"{out}/history_table", f"{out}/history_rejected")
    return spark.table(table)


def history_extract(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Turn the run's price payloads into dated bars, kept in files of their own per symbol."""
    path = f"{_out(spark, out, 'history_extract')}/bars"
    bars = replies.history_bars(Market(spark, base).payloads)
    tables.write_symbol_files(bars, path)
    written = tables.read_symbol_files(spark, path, bars.schema)
    return spark.createDataFrame([], bars.schema) if written is None else written


REFRESH_TABLES = ("listing_snapshot", "kpi", "history")


def full_refresh(spark: SparkSession, base: str, out: str | None = None, run_date: str | None = None) -> DataFrame:
    """Daily rebuild of the listing snapshot, KPI and history tables from landed payloads.

    All three tables are written into one new version folder and committed
    together at the end: readers keep seeing the previous run's tables until
    then, and a failed run commits nothing. Rerunning on the same inputs writes
    identical tables.
    """
    out = _out(spark, out, "refresh")
    root = f"{out}/warehouse"
    m = Market(spark, base)
    staged = versioned.stage(root)
    m.listing_rows.write.parquet(f"{staged}/listing_snapshot")
    m.kpis.write.parquet(f"{staged}/kpi")
    tables.write_history_table(m.history, f"{staged}/history")
    versioned.commit(spark, root, staged, meta=run_date or "")
    return refresh_counts(spark, out)


def refreshed_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """One table of the latest committed refresh."""
    path = versioned.current_path(spark, f"{out.rstrip('/')}/warehouse")
    if path is None:
        raise ValueError(f"no committed refresh under {out}")
    return spark.read.parquet(f"{path}/{name}")


def refresh_counts(spark: SparkSession, out: str) -> DataFrame:
    parts = [
        refreshed_table(spark, out, n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in REFRESH_TABLES
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def history_incremental_resume(spark: SparkSession, base: str, out: str | None = None, max_batches: int | None = None) -> DataFrame:
    """Maintain the consolidated history from bar landings in monthly batches of increasing fetched_at.

    The table is partitioned by the month of landing. A partition holds the bars of
    each symbol's newest landing of that month and is replaced as a whole, so a batch
    is applied completely or not at all. The table itself is the record of progress:
    a run takes the months that have a newer landing than the table, however late
    it arrived. Readers choose each symbol's newest landing. ``max_batches`` stops
    early, as a stop between batches would.
    """
    path = f"{_out(spark, out, 'history_incremental')}/history"
    m = Market(spark, base)
    schema = T.StructType([*HISTORY_STRUCT, T.StructField("landed_at", T.TimestampType()), T.StructField("landed_month", T.StringType())])
    # Landings are few beside their bars. Once they are written, Spark knows how few, and need not shuffle all bars for each month.
    work, key = Workspace(spark, "landings"), ["landed_month", "symbol", "fetch_id"]
    newest = work.keep(history.newest_by_month(history.bars_for_universe(m.bars, m.history_universe)), "newest")
    held = tables.read_if_written(spark, path, schema)
    waiting = newest if held is None else newest.join(held.select(*key).distinct(), key, "left_anti")
    for month in sorted(r[0] for r in waiting.select("landed_month").distinct().collect())[:max_batches]:
        rows = history.landing_rows(m.bars.select(*PRICE_BARS_COLUMNS), newest.where(F.col("landed_month") == month))
        tables.overwrite_partitions(rows.withColumn("landed_month", F.lit(month)), path, "landed_month", "symbol", "trade_date")
    held = tables.read_if_written(spark, path, schema)
    if held is None:
        return spark.createDataFrame([], HISTORY_STRUCT)
    latest = held.groupBy("symbol").agg(F.max(F.struct("landed_at", "fetch_id")).alias("_n")).select("symbol", "_n.fetch_id")
    latest = work.keep(latest.join(m.history_universe.select("symbol").distinct(), "symbol", "left_semi"), "latest")
    return held.join(latest, ["symbol", "fetch_id"], "left_semi").select(*HISTORY_COLUMNS)


def kpi_change_history(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merge fundamentals versions into the change-history table, closing superseded rows."""
    out = _out(spark, out, "kpi_change_history")
    root = f"{out}/kpi_change_history"
    versions = fundamentals.kpi_change_history(Market(spark, base).profiles_typed)
    # A late fetch can end or split earlier versions, so a symbol's versions change together.
    versioned.merge_by_key(spark, versions, root, ["symbol"])
    return versioned.read_current(spark, root)


def history_upsert_by_day(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merge every landing into the daily bar table by symbol and day (update or insert).

    The table is partitioned by month, and only months with a new or newer bar are
    written again. It keeps when each bar was fetched, so a late, older landing never
    replaces a newer bar.
    """
    path = f"{_out(spark, out, 'daily_bar_table')}/daily_bar_table"
    month = F.coalesce(F.date_format("trade_date", "yyyy-MM"), F.lit("none"))
    days = history.newest_day_bars(Market(spark, base).bars).withColumn("month", month)
    held = tables.read_if_written(spark, path, days.schema)
    if held is not None:
        known = held.select("symbol", "trade_date", F.struct("fetched_at", "fetch_id").alias("held"))
        both = days.join(known, days["symbol"].eqNullSafe(known["symbol"]) & days["trade_date"].eqNullSafe(known["trade_date"]), "left")
        months = both.where(F.col("held").isNull() | (F.struct("fetched_at", "fetch_id") > F.col("held"))).select("month").distinct()
        days = history.newest_of(held.unionByName(days).join(months, "month", "left_semi"))
    tables.overwrite_partitions(days, path, "month", "symbol", "trade_date")
    written = tables.read_if_written(spark, path, days.schema)
    return (days if written is None else written).drop("fetched_at", "month")


def history_batches(spark: SparkSession, paths: list[str], out: str) -> DataFrame:
    """Combine batches of history files into one table of bars.

    Batches whose types conflict are copied unchanged to ``out``/aside, and the
    conflicts are reported in ``out``/conflicts.
    """
    found = combine_batches(spark, paths, BARS_STRUCT)
    found.conflicts.write.mode("overwrite").parquet(f"{out}/conflicts")
    for path in found.aside:
        spark.read.parquet(path).write.mode("overwrite").parquet(f"{out}/aside/{path.rstrip('/').rsplit('/', 1)[-1]}")
    found.rows.write.mode("overwrite").parquet(f"{out}/bars")
    return spark.read.schema(found.rows.schema).parquet(f"{out}/bars")


def kpi_file_records(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Every record of a KPI CSV file, typed, or with its text if it is damaged.

    The records are written by whether they are damaged: ``damaged=true`` under the
    output folder is the quarantine.
    """
    out = f"{_out(spark, out, 'kpi_records')}/records"
    records = tables.read_kpi_records(spark, path)
    records.write.mode("overwrite").partitionBy("damaged").parquet(out)
    return spark.read.schema(records.schema).parquet(out).select(records.columns)
