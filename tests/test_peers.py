"""Peers by description; the small descriptions are made up for the tests."""

import random

import duckdb
import pytest

from tickerflow.operators.peers import company_peers
from tickerflow.plans import jobs
from tickerflow.plans.reference_sql import COMPANY_PEERS_SQL

KPIS = "symbol string, sector string, description string"


def expected(kpis):
    con = duckdb.connect()
    con.register("kpis", kpis.select("symbol", "sector", "description").toArrow())
    return {(symbol, rank): (peer, pytest.approx(similarity, abs=2e-9)) for symbol, rank, peer, similarity in con.execute(COMPANY_PEERS_SQL).fetchall()}


def found(peers):
    rows = peers.collect()
    by_rank = {(r["symbol"], r["rank"]): (r["peer"], r["similarity"]) for r in rows}
    assert len(by_rank) == len(rows)
    return by_rank


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_peers_equal_the_reference_sql(spark, data_dir, folder):
    kpis = jobs.kpi_table(spark, f"{data_dir}/{folder}")
    assert found(jobs.company_peers(spark, f"{data_dir}/{folder}")) == expected(kpis)


@pytest.mark.parametrize("block_size", [9, 512])
def test_sectors_of_many_blocks_and_many_words(spark, block_size):
    draw = random.Random(3)
    letters = "abcdefghij"

    def described(i):
        shared = [letters[draw.randrange(10)] * draw.randrange(1, 9) for _ in range(12)]
        own = ["".join(letters[int(d)] for d in f"{i:03}{j:02}") for j in range(60)]
        return " ".join([*shared, *own])

    kpis = spark.createDataFrame([(f"S{i}", "xy"[i % 7 == 0], described(i)) for i in range(90)], KPIS)
    assert found(company_peers(kpis, block_size=block_size)) == expected(kpis)


def test_case_ties_and_missing_values(spark):
    kpis = spark.createDataFrame([
        ("C", "x", "Größe, KUPFER!"), ("B", "x", "kupfer\ngröße"), ("A", "x", "Kupfer 77 größe"), ("D", "x", "銅 kupfer"), ("E", "y", "kupfer größe"),
        ("F", "x", ""), ("G", "x", None), ("H", None, "kupfer größe"), ("I", None, "kupfer größe"), ("J", "x", "zinn"),
    ], KPIS)
    got = found(company_peers(kpis))
    assert [got[s, r][0] for s in "ABC" for r in (1, 2, 3)] == ["B", "C", "D", "A", "C", "D", "A", "B", "D"]
    assert got["A", 1][1] == 1 and {s for s, _ in got} == set("ABCD")
    assert found(company_peers(kpis.limit(0))) == {}
