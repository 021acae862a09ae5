"""The text jobs on whole tables with odd rows: every document once, with the digests of its real outputs."""

import hashlib

import pytest

from tickerflow.llm import queries


def test_personal_items_counts_and_digests(spark, odd):
    rows = queries.personal_items(spark, odd).collect()
    assert len({r["doc_id"] for r in rows}) == len(rows) == spark.read.parquet(f"{odd}/documents.parquet").count()
    assert sum(r["n_email"] for r in rows) > 3 and sum(r["n_ip"] for r in rows) > 3
    for r in rows:
        base = [s for s in r["spans"].split(",") if s.split(":")[0] in ("email", "ip", "card", "phone")]
        assert len(base) == r["n_email"] + r["n_ip"] + r["n_card"] + r["n_phone"]
        assert r["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest()


@pytest.mark.parametrize("job", ["near_copy_groups", "repeated_passages", "document_languages", "token_ids", "simhash_groups"])
def test_one_row_per_document(spark, odd, job):
    ids = [r["doc_id"] for r in getattr(queries, job)(spark, odd).select("doc_id").collect()]
    assert sorted(ids) == sorted(r["doc_id"] for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id").collect())
