"""Landed tables, read from a folder that holds one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Landed tables and their zone-less timestamp columns.
LANDED_TIMESTAMPS = {
    "listing_pages": ["requested_at"],
    "profile_fetches": ["fetched_at"],
    "price_bars": ["fetched_at"],
    "news_responses": ["requested_at"],
    "symbol_searches": ["searched_at"],
    "vendor_replies": ["recorded_at"],
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table exactly as landed (timestamps as UTC wall clock, no zone)."""
    return spark.read.parquet(table_path(base, name))


def landed_schema(spark: SparkSession, base: str, name: str) -> T.StructType:
    """The table's schema with its landing timestamps as instants.

    Read under this schema, the stored UTC wall clock is taken as UTC in any
    session zone, and the column stays plain, so filters reach the scan.
    """
    instants = LANDED_TIMESTAMPS.get(name, [])
    fields = read_raw(spark, base, name).schema.fields
    return T.StructType([T.StructField(f.name, T.TimestampType() if f.name in instants else f.dataType) for f in fields])


def read_landed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table with its landing timestamps as instants."""
    return spark.read.schema(landed_schema(spark, base, name)).parquet(table_path(base, name))
