"""Byte-pair encoding and decoding with a segment tree over the ranks of adjacent pairs.

Reads the JSON file of a word-level tokenizer: NFC, white space folded, lower
case, words split by a pattern, bytes written as printable characters, and a
suffix that marks the end of a word.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from sys import getsizeof

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_PAIR = 1 << 62
#: Longer pieces are not remembered; a text without spaces can be one piece.
SHORT = 64


class RankTree:
    """Least rank of all adjacent pairs, and where it is, at the root of a binary tree.

    A leaf holds ``rank * width + position``, so the root is the lowest rank and
    the leftmost place among equals. Changing a leaf updates the nodes above it.
    """

    def __init__(self, ranks: list[int]):
        self.width = 1 << max(0, len(ranks) - 1).bit_length()
        leaves = [r * self.width + i if r < NO_PAIR else NO_PAIR for i, r in enumerate(ranks)]
        self.nodes = [NO_PAIR] * self.width + leaves + [NO_PAIR] * (self.width - len(ranks))
        for i in range(self.width - 1, 0, -1):
            left, right = self.nodes[2 * i], self.nodes[2 * i + 1]
            self.nodes[i] = left if left < right else right

    def best(self) -> int | None:
        """Position of the leftmost pair of the lowest rank, or None when no pair can merge."""
        root = self.nodes[1] if self.width > 1 else self.nodes[-1]
        return None if root >= NO_PAIR else root & (self.width - 1)

    def put(self, position: int, rank: int) -> None:
        nodes, i = self.nodes, position + self.width
        least = rank * self.width + position if rank < NO_PAIR else NO_PAIR
        while nodes[i] != least:
            nodes[i] = least
            if i == 1:
                break
            other = nodes[i ^ 1]
            if other < least:
                least = other
            i >>= 1


class PairMerges:
    """Encoder and decoder for one tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.vocabulary = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        # Both by (left id, right id).
        pairs = [(self.vocabulary[a], self.vocabulary[b]) for a, b in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.merges = {pair: self.vocabulary[a + b] for pair, (a, b) in zip(pairs, model["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in self.vocabulary.items()} | {i: t for t, i in self.special.items()}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")["pattern"]["Regex"]
        # Python's \s also takes four control characters that Unicode doesn't count as white space.
        self.words = regex.compile(split.replace("[^\\s", "[^\\p{White_Space}"))
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        # Ids of single bytes inside a word and at its end.
        self.inner = [self.vocabulary[c] for c in _printable_bytes()]
        self.final = [self.vocabulary[c + self.suffix] for c in _printable_bytes()]
        self.remembered = lru_cache(600_000)(self._merge)

    def merged(self, word: str) -> tuple[int, ...]:
        return self.remembered(word) if len(word) <= SHORT else self._merge(word)

    def _merge(self, word: str) -> tuple[int, ...]:
        """Ids of one word, from its bytes upwards."""
        raw = word.encode("utf-8", "surrogatepass")
        ids = [self.inner[b] for b in raw]
        ids[-1] = self.final[raw[-1]]
        end, rank, merges = len(ids), self.ranks.get, self.merges
        if end == 1:
            return (ids[0],)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        tree = RankTree([rank(pair, NO_PAIR) for pair in zip(ids, ids[1:])])
        while (i := tree.best()) is not None:
            gone = after[i]
            ids[i] = new = merges[ids[i], ids[gone]]
            ids[gone] = -1
            after[i] = following = after[gone]
            if following < end:
                before[following] = i
                tree.put(gone, NO_PAIR)
                tree.put(i, rank((new, ids[following]), NO_PAIR))
            else:
                tree.put(i, NO_PAIR)
            if (previous := before[i]) >= 0:
                tree.put(previous, rank((ids[previous], new), NO_PAIR))
        return tuple([i for i in ids if i >= 0])

    def encode(self, text: str) -> list[int]:
        if text.isalpha() and (word := _lower(unicodedata.normalize("NFC", text))).isalpha():
            return list(self.merged(word))
        ids: list[int] = []
        for part in self.specials.split(text) if self.specials else [text]:
            if part in self.special:
                ids.append(self.special[part])
            else:
                for word in self.words.findall(_lower(unicodedata.normalize("NFC", part))):
                    ids.extend(self.merged(word))
        return ids

    def decode(self, ids: list[int]) -> str:
        """The tokens' own texts, word ends included, joined by single spaces."""
        return " ".join([self.tokens[i] for i in ids])


def _lower(text: str) -> str:
    """Lower case letter by letter; Python alone turns a sigma at a word's end into its final form."""
    return text.replace("Σ", "σ").lower()


def _printable_bytes() -> list[str]:
    """A printable character for every byte: itself where it has one, else the next from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(rest)) for b in range(256)]


class _Pieces(dict):
    """Ids and decoded text of pieces between ASCII white space, which no word crosses.

    Short ones are remembered, up to ``limit`` bytes of memory in all.
    """

    def __init__(self, coder: PairMerges, limit: int = 200_000_000):
        super().__init__()
        self.coder, self.limit, self.size = coder, limit, 0
        self.packed = {i: i.to_bytes(4, "little") for i in coder.tokens}

    def __missing__(self, piece: bytes) -> tuple[bytes, str]:
        ids = self.coder.encode(piece.decode("utf-8", "surrogatepass"))
        found = b"".join([self.packed[i] for i in ids]), self.coder.decode(ids)
        if len(piece) <= SHORT:
            self.size += sum(map(getsizeof, (piece, found, *found))) + 100
            if self.size > self.limit:
                self.clear()
                self.size = 0
            self[piece] = found
        return found


@lru_cache(1)
def worker_pieces(definition: str) -> _Pieces:
    """The pieces that a Python worker remembers from task to task, since texts share most of their words."""
    return _Pieces(PairMerges(definition))


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``ids`` and ``decoded``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers,
    ``decoded`` the text that decoding them gives. Whole texts are encoded; null
    counts as empty and gives no ids. Special tokens written out in a text become
    their ids. The driver reads ``tokenizer_file`` and sends it to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = worker_pieces(definition.value)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start : start + 1000]
                found = [[p for w in (t or "").encode("utf-8", "surrogatepass").split() if (p := pieces[w])[0]] for t in part["text"]]
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].astype("Int64"),
                    "ids": [b"".join([ids for ids, _ in f]) for f in found],
                    "decoded": [" ".join([text for _, text in f]) for f in found],
                })

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(run, "doc_id long, ids binary, decoded string")
