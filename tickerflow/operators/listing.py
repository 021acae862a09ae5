"""The exchange listing: current snapshot, fetch universes and snapshot changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.dates import utc_date_of_instant
from tickerflow.functions.text import legacy_missing
from tickerflow.schema import LISTING_FIELDS


def _snapshot_day(rows: DataFrame) -> DataFrame:
    # Calendar day of the download in UTC, whatever the session zone.
    return rows.withColumn("snapshot_date", utc_date_of_instant(F.col("requested_at")))


def _one_row_per_symbol(rows: DataFrame, by: list[str]) -> DataFrame:
    """Per symbol text (and ``by``), the row of the latest page, then lowest position."""
    w = Window.partitionBy(*by, "symbol").orderBy(
        F.col("requested_at").desc(), F.col("page_id").desc(), F.col("row_pos").asc()
    )
    return (
        rows.where(F.col("symbol").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def current_listing(listing_rows: DataFrame, usable_pages: DataFrame) -> DataFrame:
    """One row per symbol text from the latest snapshot day of usable pages.

    The snapshot day is the latest calendar day with any usable page, even one
    with an empty record array. Symbols differing in case or spaces are distinct.
    """
    latest_day = _snapshot_day(usable_pages).select(F.max("snapshot_date")).scalar()
    rows = _snapshot_day(listing_rows).where(F.col("snapshot_date") == latest_day)
    return _one_row_per_symbol(rows, []).select(*LISTING_FIELDS)


def current_pages(usable_pages: DataFrame) -> DataFrame:
    """The pages of the latest snapshot day."""
    days = _snapshot_day(usable_pages)
    return days.where(F.col("snapshot_date") == days.select(F.max("snapshot_date")).scalar()).drop("snapshot_date")


def snapshot_days(usable_pages: DataFrame) -> DataFrame:
    """Every calendar day with a usable page, even one that lists nothing."""
    return _snapshot_day(usable_pages).select("snapshot_date").distinct()


def snapshots(listing_rows: DataFrame) -> DataFrame:
    """Every snapshot day, one row per symbol text per day, as in the current listing."""
    return _one_row_per_symbol(_snapshot_day(listing_rows), ["snapshot_date"]).select(
        "snapshot_date", *LISTING_FIELDS
    )


def kpi_universe(current: DataFrame) -> DataFrame:
    """Listing rows eligible for profile fetching: all five listing fields present."""
    return current.na.drop("any", subset=LISTING_FIELDS).select(*LISTING_FIELDS)


def history_universe(current: DataFrame) -> DataFrame:
    """Every non-missing symbol of the current listing, a superset of the KPI universe."""
    return current.where(F.col("symbol").isNotNull()).select("symbol").distinct()


def legacy_kpi_universe(current: DataFrame) -> DataFrame:
    """The KPI universe after a pandas-style CSV round trip: tokens like NA count as missing."""
    keep = None
    for c in LISTING_FIELDS:
        ok = ~legacy_missing(F.col(c))
        keep = ok if keep is None else keep & ok
    return current.where(keep).select(*LISTING_FIELDS)


def listing_changes(listing_rows: DataFrame, pages: DataFrame) -> DataFrame:
    """Symbols added, removed or reclassified between consecutive snapshot days.

    Every day with a usable page (``pages``) is a snapshot, even if it lists nothing.
    Each day is paired with the previous snapshot day through a window over the
    (small) list of distinct days, then the two snapshots are full-outer joined
    on (day, symbol).
    """
    snaps = snapshots(listing_rows)
    pairs = snapshot_days(pages).withColumn("prev_date", F.lag("snapshot_date").over(Window.orderBy("snapshot_date"))).where(
        F.col("prev_date").isNotNull()
    )
    new = snaps.join(pairs, "snapshot_date").select(
        "snapshot_date", "symbol", F.col("sector").alias("new_sector"), F.col("industry").alias("new_industry")
    )
    old = snaps.join(pairs.withColumnRenamed("snapshot_date", "later").withColumnRenamed("prev_date", "snapshot_date"),
                     "snapshot_date").select(
        F.col("later").alias("snapshot_date"), "symbol",
        F.col("sector").alias("old_sector"), F.col("industry").alias("old_industry"),
    ).withColumn("_in_old", F.lit(True))
    new = new.withColumn("_in_new", F.lit(True))
    j = new.join(old, ["snapshot_date", "symbol"], "full_outer")
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("removed"))
        .when(
            ~F.col("old_sector").eqNullSafe(F.col("new_sector"))
            | ~F.col("old_industry").eqNullSafe(F.col("new_industry")),
            F.lit("reclassified"),
        )
    )
    return j.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "snapshot_date", "symbol", "change", "old_sector", "new_sector"
    )
