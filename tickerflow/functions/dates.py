"""Dates and instants of landed data.

Landed timestamps are UTC wall-clock values without a zone; bar dates are text
such as ``2024-03-11 00:00:00-04:00`` whose first ten characters are the
trading day in the exchange's calendar.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trade_date_of(date_text: Column) -> Column:
    """Trading day from the first ten characters of the bar's date text.

    Taken from the text rather than through an instant, so no offset or session
    zone can move the day.
    """
    return F.try_to_date(F.substring(date_text, 1, 10), "yyyy-MM-dd")


def bar_instant_of(date_text: Column) -> Column:
    """The instant the full date text denotes (offset applied), null if unparseable."""
    return F.try_to_timestamp(date_text, F.lit("yyyy-MM-dd HH:mm:ssXXX"))


def utc_date_of_instant(ts: Column) -> Column:
    """Calendar day in UTC of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86_400).cast("int"))


def utc_hour_of_instant(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3_600) * 3_600)
