"""Encoding and decoding against the tokenizers library on the same file."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickerflow.llm.pair_merges import PairMerges, _Pieces, encode_texts, worker_pieces

ODD = ["", " ", "It's we'LL I'd", "ΑΣ ΟΔΟΣ Σ", "İstanbul ǅ ß", "é äb", "a b c\x1cd\x85e", "x" * 3000, "12 345 ½ Ⅷ ٣", "👩‍👩‍👧 ok!!! ...",
       "<|endoftext|> a<|startoftext|>b <|END", "日本語 テキスト", "́start", "tab\tnew\nline\r\n", "don't 're 's's", "a​b﻿c", "\x00\x01"]


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts():
    rng = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyzABCéüñßçÀ'’.,!?-#$%&0123 \t\n" + "αβγΣжщ中字́ "
    return ["".join(rng.choice(letters) for _ in range(rng.randint(1, 200))) for _ in range(400)]


def test_matches_the_library(spark, file):
    library = Tokenizer.from_file(file)
    texts = ODD + made_up_texts()
    docs = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in encode_texts(docs, file).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(rows[i]["ids"], "<u4").tolist() == ids, repr(text)
        assert rows[i]["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert (bytes(rows[None]["ids"]), rows[None]["decoded"]) == (b"", "")


def test_lowest_rank_merges_first_from_the_left(file):
    coder = PairMerges(open(file, encoding="utf-8").read())
    assert coder.decode(coder.encode("thththat")).replace("</w>", "").replace(" ", "") == "thththat"


def test_long_texts_without_spaces_take_bounded_memory(file):
    pieces = _Pieces(PairMerges(open(file, encoding="utf-8").read()), limit=100_000)
    for i in range(2000):
        pieces[f"piece{i}".encode()]
    assert 0 < pieces.size <= 100_000 and len(pieces) < 1000
    assert len(pieces["語".encode() * 3000][0]) > 4 and "語".encode() * 3000 not in pieces


def test_a_later_task_knows_the_words_of_an_earlier_one(file):
    read = lambda: open(file, encoding="utf-8").read()
    worker_pieces(read())[b"remembered"]
    assert b"remembered" in worker_pieces(read())


def test_repeated_rows_and_an_empty_table(spark, file):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two")], "doc_id long, text string")
    assert len(encode_texts(docs, file).collect()) == 2 and encode_texts(docs.where("false"), file).collect() == []
