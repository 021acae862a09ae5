"""Batches of differing files and damaged records, made up for the tests."""

import pytest
from pyspark.sql import types as T

from tickerflow.operators import fundamentals
from tickerflow.plans import loads
from tickerflow.schema import KPI_COLUMNS, METRIC_NAMES, kpi_struct
from tickerflow.sinks import tables
from tickerflow.sources.batches import combine_batches

DECLARED = T.StructType().add("symbol", "string").add("close", "double").add("volume", "long")


@pytest.fixture()
def write(spark, tmp_out):
    def written(name, rows, ddl):
        spark.createDataFrame(rows, ddl).write.parquet(f"{tmp_out}/{name}")
        return f"{tmp_out}/{name}"

    return written


def test_batches_combine_by_name(spark, write):
    from decimal import Decimal

    paths = [
        write("plain", [("A", 1.5, 7), ("A", 1.5, 7), (None, None, None)], "symbol string, close double, volume bigint"),
        write("turned", [(Decimal(9), "B")], "volume decimal(19,0), symbol string"),
        write("more", [("USD", "C", 2, 3.0)], "currency string, symbol string, close int, volume double"),
        write("text", [("D", "x")], "symbol string, close string"),
        write("parts", [("E", 0.5), ("F", 1.0)], "symbol string, volume double"),
        write("large", [("G", Decimal(10**18) * 10)], "symbol string, volume decimal(20,0)"),
    ]
    for order in (paths, paths[::-1]):
        found = combine_batches(spark, order, DECLARED)
        assert found.rows.dtypes == [("symbol", "string"), ("close", "double"), ("volume", "bigint"), ("currency", "string")]
        assert sorted(map(tuple, found.rows.collect()), key=str) == sorted(
            [("A", 1.5, 7, None), ("A", 1.5, 7, None), (None, None, None, None), ("B", None, 9, None), ("C", 2.0, 3, "USD")], key=str)
        conflicts = {(r["batch"].rsplit("/", 1)[1], *r[1:]) for r in found.conflicts.collect()}
        assert conflicts == {("text", "close", "double", "string"), ("parts", "volume", "bigint", "double"), ("large", "volume", "bigint", "decimal(20,0)")}


def test_undeclared_columns_must_agree(spark, write):
    paths = [write("a", [("A", 1)], "symbol string, x int"), write("b", [("B", "1")], "symbol string, x string"), write("c", [("C",)], "symbol string")]
    found = combine_batches(spark, paths, DECLARED)
    assert found.rows.columns == ["symbol", "close", "volume"] and [r["symbol"] for r in found.rows.collect()] == ["C"]
    assert {r["declared_type"] for r in found.conflicts.collect()} == {"int or string"} and found.aside == paths[:2]
    assert combine_batches(spark, paths[:2], DECLARED).rows.collect() == combine_batches(spark, [], DECLARED).rows.collect() == []


def kpi_row(symbol, **values):
    return tuple({"symbol": symbol, **values}.get(c.name) for c in KPI_COLUMNS)


def test_damaged_records_keep_their_text(spark, tmp_out):
    odd = 'He said "x, y"\nand, ""more""\r\nlines'
    rows = [kpi_row("A", description=odd, employees=5, beta=0.1), kpi_row("B", description=odd, total_revenue=7), kpi_row("NA", beta=float("inf"))]
    tables.write_kpi_csv(spark.createDataFrame(rows, kpi_struct()).coalesce(1).sortWithinPartitions("symbol"), f"{tmp_out}/good")
    text = spark.read.text(f"{tmp_out}/good", wholetext=True).first()[0]
    commas = "," * (len(KPI_COLUMNS) - 1)
    broken = [f"X{commas},more", "Y,cut,off", f'Z,"two\nlines"{commas[:-8]}many{commas[:7]}']
    header, rest = text.split("\n", 1)
    spark.createDataFrame([("\n".join([header, *broken[:2], rest + broken[2]]),)], "t string").coalesce(1).write.text(f"{tmp_out}/mixed")
    for _ in range(2):
        got = {r["symbol"]: r for r in loads.kpi_file_records(spark, f"{tmp_out}/mixed", tmp_out).collect()}
        assert {s: r["record"] for s, r in got.items() if r["damaged"]} == dict(zip("XYZ", broken))
        assert [tuple(got[r[0]])[:-2] for r in rows] == rows
        assert all(v is None for s in "XYZ" for v in tuple(got[s])[1:-2])
    assert spark.read.parquet(f"{tmp_out}/records/damaged=true").count() == 3


def test_metrics_are_the_numbers_of_a_row(spark):
    values = {c.name: i + 1 if c.kind in ("int", "amount") else i + 0.5 if c.kind == "ratio" else f"text {i}" for i, c in enumerate(KPI_COLUMNS)}
    kpis = spark.createDataFrame([tuple(values.values()), kpi_row("EMPTY")], kpi_struct())
    got = {r["symbol"]: r.asDict() for r in fundamentals.kpi_metrics(kpis).collect()}
    assert len(METRIC_NAMES) == 26 and list(got["text 0"]) == ["symbol", *METRIC_NAMES]
    assert got["text 0"] == {c: values[c] for c in ["symbol", *METRIC_NAMES]} and set(list(got["EMPTY"].values())[1:]) == {None}
    assert "employees" not in METRIC_NAMES
