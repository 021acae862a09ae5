"""Warehouse tables and file snapshots written by the daily jobs.

Every writer takes its destination as an argument and overwrites only what it
is told to. Paths may use any Hadoop file system scheme (``s3a://`` included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tickerflow.schema import HISTORY_COLUMNS, HISTORY_STRUCT, KPI_COLUMNS, LISTING_PAYLOAD_KEYS, kpi_ddl_columns, kpi_file_struct, kpi_struct

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def create_kpi_table(spark: SparkSession, table: str, location: str) -> None:
    """Create the typed KPI table, keyed by a non-null symbol, if it does not exist."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({kpi_ddl_columns()}) USING parquet LOCATION '{location}'")


def overwrite_kpi_table(spark: SparkSession, kpis: DataFrame, table: str) -> None:
    """Replace the KPI table's rows in one overwrite, keeping its declared types.

    Parquet tables enforce no keys, so null and repeated symbols are refused here.
    """
    bad = kpis.groupBy("symbol").agg(F.count(F.lit(1)).alias("n")).where("symbol is null or n > 1").select("symbol").take(3)
    if bad:
        raise ValueError(f"KPI rows need one non-null symbol each; refused: {[r['symbol'] for r in bad]}")
    cols = [F.col(c.name).cast(f.dataType) for c, f in zip(KPI_COLUMNS, kpi_struct().fields)]
    kpis.select(*cols).write.insertInto(table, overwrite=True)


def write_kpi_csv(kpis: DataFrame, path: str) -> None:
    """The KPI snapshot as headered CSV under the display file names; nulls as empty fields."""
    renamed = kpis.select(*[F.col(c.name).alias(c.file_name) for c in KPI_COLUMNS])
    renamed.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_kpi_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a KPI CSV snapshot back with an explicit schema, under the warehouse names.

    Quoted fields may span lines (descriptions with newlines), so the files
    are read whole rather than split.
    """
    df = spark.read.schema(kpi_file_struct()).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
    return df.select(*[F.col(f"`{c.file_name}`").alias(c.name) for c in KPI_COLUMNS])


def read_kpi_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a KPI CSV snapshot that may be damaged: one row per record, with ``damaged`` and ``record``.

    A record is damaged if it hasn't one field for each column or a field can't be
    read as its column's type. Then ``record`` holds its text as in the file, and all
    columns but the symbol, its first field, are null. Others have a null ``record``.
    """
    schema = kpi_file_struct().add("record", T.StringType())
    reader = spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true", mode="PERMISSIVE", columnNameOfCorruptRecord="record")
    damaged = F.col("record").isNotNull()
    values = [F.col(f"`{c.file_name}`") for c in KPI_COLUMNS]
    kept = [(v if c.name == "symbol" else F.when(~damaged, v)).alias(c.name) for c, v in zip(KPI_COLUMNS, values)]
    return reader.csv(path).select(*kept, damaged.alias("damaged"), "record")


def write_listing_csv(rows: DataFrame, path: str) -> None:
    """The listing snapshot as headered CSV, replacing the previous one; nulls as empty fields."""
    rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_listing_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a listing CSV back as text. Header names must match the columns, letter case aside."""
    schema = ", ".join(f"{k} string" for k in LISTING_PAYLOAD_KEYS)
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").option("enforceSchema", "false").csv(path)


def write_symbol_files(bars: DataFrame, path: str) -> None:
    """One folder of files per symbol; replaces only the folders of the symbols in ``bars``.

    The folder's name is a copy of the symbol. The files hold the symbol too, so
    no rule for folder names can change it.
    """
    (
        bars.withColumn("folder", F.col("symbol"))
        .repartitionByRange("symbol", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("folder")
        .parquet(path)
    )


def overwrite_partitions(rows: DataFrame, path: str, column: str, *order: str) -> None:
    """Replace the partitions of ``column`` that ``rows`` has, each as a whole; others stay as they are."""
    ranged = rows.repartitionByRange(column, *order).sortWithinPartitions(column, *order)
    ranged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def read_if_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The table at ``path``, or None before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_symbol_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """All symbols' files as one table, or None before the first write."""
    held = read_if_written(spark, path, T.StructType([*schema.fields, T.StructField("folder", T.StringType())]))
    return None if held is None else held.drop("folder")


#: The declared history table: the landed bar values, then the symbol that partitions it.
HISTORY_TABLE = "date string, open double, high double, low double, close double, volume bigint, dividends double, stock_splits double, symbol string"
SYMBOL_LIMIT = 10


def load_history_table(spark: SparkSession, history: DataFrame, table: str, location: str, rejected: str) -> None:
    """Replace the rows of the declared history table in one overwrite; create it first if it is absent.

    Rows whose symbol is null or has more than ten characters break the
    declaration. They are written to ``rejected`` unchanged.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({HISTORY_TABLE}) USING parquet PARTITIONED BY (symbol) LOCATION '{location}'")
    rows = history.select(*spark.table(table).columns)
    fits = F.coalesce(F.char_length("symbol") <= SYMBOL_LIMIT, F.lit(False))
    rows.where(~fits).write.mode("overwrite").parquet(rejected)
    rows.where(fits).repartitionByRange("symbol", "date").write.insertInto(table, overwrite=True)


def overwrite_chart_table(history: DataFrame, table: str, location: str) -> None:
    """Replace the history table that serves lookups; create it first if it is absent.

    It is partitioned by ``symbol_key``, a copy of the symbol, so no rule for folder names can change a symbol.
    """
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in HISTORY_STRUCT)
    history.sparkSession.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, symbol_key string) USING parquet PARTITIONED BY (symbol_key) LOCATION '{location}'")
    rows = history.select(*HISTORY_COLUMNS, F.col("symbol").alias("symbol_key"))
    rows.repartitionByRange("symbol_key", "trade_date").sortWithinPartitions("symbol_key", "trade_date").write.insertInto(table, overwrite=True)


def write_days_by_symbol(days: DataFrame, table: str, location: str, buckets: int) -> None:
    """One bar per symbol and day as a table bucketed by symbol and sorted by day.

    Joins, groupings and windows by symbol over it need no shuffle. Each bucket is one
    file; ``buckets`` should keep them at a few hundred megabytes.
    """
    dealt = days.repartition(buckets, "symbol").write.mode("overwrite").option("path", location)
    dealt.bucketBy(buckets, "symbol").sortBy("symbol", "trade_date").saveAsTable(table)


def write_history_by_symbol(history: DataFrame, path: str) -> None:
    """Per-symbol history folders; replaces only the symbols present in ``history``.

    Range partitioning on (symbol, trade_date) splits a symbol with a long or
    repeated history over several tasks instead of one.
    """
    (
        history.repartitionByRange("symbol", "trade_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("symbol")
        .parquet(path)
    )


def read_history_by_symbol(spark: SparkSession, path: str) -> DataFrame:
    """Per-symbol history with the symbol read back as text (``0012`` stays ``0012``)."""
    return spark.read.schema(HISTORY_STRUCT).parquet(path).select(*HISTORY_COLUMNS)


def write_history_table(history: DataFrame, path: str) -> None:
    """The consolidated history in one overwrite, clustered by symbol and trade date.

    Files hold contiguous symbol ranges sorted by day, so Parquet min/max
    statistics prune a single-symbol lookup to few row groups.
    """
    (
        history.repartitionByRange("symbol", "trade_date")
        .sortWithinPartitions("symbol", "trade_date")
        .write.mode("overwrite")
        .parquet(path)
    )


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], truncate: bool = True) -> None:
    """Replace a JDBC table's rows; with ``truncate`` the table (and its key) is kept."""
    df.write.mode("overwrite").option("truncate", str(truncate).lower()).jdbc(url, table, properties=properties)
