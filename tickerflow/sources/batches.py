"""Batches of files whose columns and types differ, combined into one table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Combined:
    """``rows`` of all batches that fit, and one row of ``conflicts`` for each column that keeps a batch out."""

    rows: DataFrame
    conflicts: DataFrame
    #: Batches without and with conflicts.
    taken: list[str]
    aside: list[str]


def combine_batches(spark: SparkSession, paths: list[str], declared: T.StructType) -> Combined:
    """Combine the Parquet folders ``paths`` by column name, repeated rows kept.

    The result has the ``declared`` columns and then, by name, the others that any
    batch has. A column that a batch lacks is null in its rows. A number of another
    number type takes the declared type if all values of the batch keep their worth.
    Any other difference of types is a conflict and keeps the whole batch out, as does
    a column that isn't declared and differs between batches. The order of ``paths``
    doesn't matter.
    """
    found = {path: spark.read.parquet(path).schema for path in sorted(paths)}
    wanted = {f.name: f.dataType for f in declared}
    extra: dict[str, set[str]] = {}
    for schema in found.values():
        for f in schema:
            if f.name not in wanted:
                extra.setdefault(f.name, set()).add(f.dataType.simpleString())

    conflicts = []
    for path, schema in found.items():
        narrowed = [f for f in schema if f.name in wanted and f.dataType != wanted[f.name]]
        numbers = [f for f in narrowed if _number(f.dataType) and _number(wanted[f.name])]
        lost = _lossy(spark.read.schema(schema).parquet(path), {f.name: wanted[f.name] for f in numbers})
        conflicts += [(path, f.name, wanted[f.name].simpleString(), f.dataType.simpleString()) for f in narrowed if f not in numbers or f.name in lost]
        conflicts += [(path, f.name, " or ".join(sorted(extra[f.name])), f.dataType.simpleString()) for f in schema if len(extra.get(f.name, ())) > 1]

    aside = sorted({c[0] for c in conflicts})
    taken = [path for path in found if path not in aside]
    columns = T.StructType([*declared, *sorted((f for f in {f.name: f for p in taken for f in found[p] if f.name not in wanted}.values()), key=lambda f: f.name)])
    # Batches of one schema are read together.
    kinds: dict[str, list[str]] = {}
    for path in taken:
        kinds.setdefault(found[path].json(), []).append(path)
    parts = [_as_declared(spark.read.schema(found[same[0]]).parquet(*same), columns) for same in kinds.values()]
    rows = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], columns)
    return Combined(rows, spark.createDataFrame(conflicts, "batch string, column string, declared_type string, found_type string"), taken, aside)


def _number(kind: T.DataType) -> bool:
    return isinstance(kind, T.NumericType)


def _lossy(rows: DataFrame, kinds: dict[str, T.DataType]) -> set[str]:
    """Columns with a value that doesn't come back from a cast to its new type; read only if there is any to cast."""
    if not kinds:
        return set()
    back = {c: F.col(f"`{c}`").try_cast(kind).try_cast(rows.schema[c].dataType) for c, kind in kinds.items()}
    lost = rows.agg(*[F.coalesce(F.bool_or(~value.eqNullSafe(F.col(f"`{c}`"))), F.lit(False)).alias(c) for c, value in back.items()]).first()
    return {c for c in kinds if lost[c]}


def _as_declared(rows: DataFrame, columns: T.StructType) -> DataFrame:
    held = set(rows.columns)
    return rows.select(*[(F.col(f"`{f.name}`") if f.name in held else F.lit(None)).cast(f.dataType).alias(f.name) for f in columns])
