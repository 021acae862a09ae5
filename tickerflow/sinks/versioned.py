"""Versioned tables: each write goes to a new folder and is committed last.

A table is a root folder holding one folder per version plus an append-only
commit log. Readers take the newest committed version, so a failed or
half-finished write never changes what readers see, and a rerun only adds a
version.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LOG = "_commits"


def _log_path(root: str) -> str:
    return f"{root.rstrip('/')}/{LOG}"


def commits(spark: SparkSession, root: str) -> DataFrame | None:
    """The commit log of a versioned table, or None before its first commit."""
    try:
        return spark.read.parquet(_log_path(root))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed version (one small row from the log)."""
    log = commits(spark, root)
    if log is None:
        return None
    row = log.orderBy(F.col("committed_ms").desc(), F.col("version").desc()).select("path").first()
    return row["path"] if row else None


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    path = current_path(spark, root)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def stage(root: str) -> str:
    """A new, not yet committed version folder."""
    return f"{root.rstrip('/')}/v-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, root: str, path: str, meta: str = "") -> None:
    """Make a staged version current by appending it to the commit log."""
    row = [(path.rsplit("/", 1)[-1], path, int(time.time() * 1000), meta)]
    spark.createDataFrame(row, "version string, path string, committed_ms long, meta string").coalesce(1).write.mode(
        "append"
    ).parquet(_log_path(root))


def write_version(spark: SparkSession, df: DataFrame, root: str, writer=None) -> str:
    """Write ``df`` as a new version and commit it; returns the version folder."""
    path = stage(root)
    if writer is None:
        df.write.mode("error").parquet(path)
    else:
        writer(df, path)
    commit(spark, root, path)
    return path


def merge_by_key(spark: SparkSession, incoming: DataFrame, root: str, keys: list[str], writer=None) -> str:
    """Upsert: rows of ``incoming`` replace current rows with the same key; others are kept."""
    current = read_current(spark, root, incoming.schema)
    merged = incoming if current is None else current.join(incoming.select(*keys), keys, "left_anti").unionByName(incoming)
    return write_version(spark, merged, root, writer)


def keep_newest(spark: SparkSession, root: str, incoming: DataFrame, keys: list[str], order: list[str]) -> None:
    """Merge ``incoming`` into the keyed table, keeping per key the row greatest by ``order``."""
    current = read_current(spark, root, incoming.schema)
    both = incoming if current is None else current.unionByName(incoming)
    others = [c for c in incoming.columns if c not in keys]
    packed = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], F.struct(*others).alias("_row"))
    merged = both.groupBy(*keys).agg(F.max(packed).alias("_m")).select(*keys, "_m._row.*").select(*incoming.columns)
    write_version(spark, merged, root)
