"""Removal of passages that occur more than once, found by recompression.

Recompression shortens all texts at the same time. One round names every run of
one repeated word; further rounds name pairs of neighbouring symbols, where a
bit of each name says whether it may open or close a pair. Names are hashes of
what they stand for, so every task gives equal pieces the same name without a
shared dictionary, and equal passages get the same symbols inside, whatever
stands around them.

Each symbol carries its *context*: the words on which its forming depended. If
two equal windows hold the context of a symbol, both hold that symbol at the
same place. So every window is filed under the least name whose context it
holds, or under a hash of its own words where it holds none, and a window can
recur only where its name does. Most names occur once and end there. The shared
ones are verified on the words themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.text import WordCodes, mixed, split_words
from tickerflow.session import Workspace

#: Rounds of pair naming, and the most words that a pair may stand for.
ROUNDS, LONGEST = 6, 10
#: Words that are parsed together; a longer text is parsed alone.
CHUNK = 250_000

_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
_INVERSE = np.uint64(pow(int(_B), -1, 2**64))


def remove_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept``, the words left joined by single spaces.

    A word is removed when some run of ``window`` words around it starts at
    another place too, in any document. Windows are judged on the input texts,
    so every occurrence goes. Rows with a repeated or null id are documents of
    their own. Null, empty and short texts lose nothing unless they recur; a null
    text has no words and an empty ``kept``. Columns of ``docs`` stay as they are,
    apart from any that have the three new names.
    """
    work = Workspace(docs.sparkSession, "recompression")
    # The columns travel in a struct of their own, so none can clash with a helper column.
    columns = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("n_words", "n_removed", "kept")]).alias("row")
    keyed = docs.select(columns, F.xxhash64(F.col(id_col), F.col(text_col)).alias("_key"))
    texts = docs.select(F.xxhash64(F.col(id_col), F.col(text_col)).alias("_key"), F.col(text_col).alias("text"))

    places = work.keep(texts.mapInPandas(_file_windows(window), "name long, body long, _key long, first int, last int"), "places")
    # Equal surroundings are counted before names meet, so a passage with many copies stays one row.
    bodies = places.groupBy("name", "body").agg(F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for c in ("_key", "first", "last")])
    names = bodies.groupBy("name").agg(F.sum("n").alias("places"), (F.count(F.lit(1)) > 1).alias("varied")).where("places > 1").drop("places")
    bodies = work.keep(bodies.join(names, "name"), "bodies")
    # A place whose surroundings recur as a whole needs no closer look.
    whole = work.keep(places.join(bodies.where("n > 1").select("name", "body"), ["name", "body"]).select("_key", "first", "last"), "whole")
    work.drop("places")
    # The others are compared window by window with one example of each variant.
    asked = _columns(bodies.where("varied").groupBy("_key").agg(F.collect_list(F.struct("name", "n", "first", "last")).alias("at")), "name", "n", "first", "last")
    windows = work.keep(texts.join(asked, "_key").mapInPandas(_hash_windows(window), "name long, hash long, single boolean, _key long, first int"), "windows")
    place = F.xxhash64("_key", "first")
    twice = windows.groupBy("name", "hash").agg((F.min(place) != F.max(place)).alias("recurs")).where("recurs").drop("recurs")
    part = windows.where("single").join(twice, ["name", "hash"]).select("_key", "first", F.col("first").alias("last"))

    spans = whole.unionByName(part).groupBy("_key").agg(F.collect_list(F.struct(F.col("first").alias("_first"), F.col("last").alias("_last"))).alias("at"))
    spans = work.keep(_columns(spans, "_first", "_last"), "spans")
    work.drop("bodies", "whole", "windows")
    kept = keyed.join(spans, "_key", "left").select("row", _cut(window)(F.col(f"row.{text_col}"), F.col("_first"), F.col("_last")).alias("left"))
    return kept.select("row.*", "left.*")


def _columns(lists: DataFrame, *names: str) -> DataFrame:
    """An array column for each field of the structs in ``at``; tasks read those as numpy arrays."""
    return lists.select("_key", *[F.col(f"at.{n}").alias(n) for n in names])


class Parsed:
    """The symbols of one stretch of words: names and contexts, in text order.

    ``codes`` holds the word codes of several texts, ``barrier`` marks places
    between them; nothing merges with a barrier.
    """

    def __init__(self, codes: np.ndarray, barrier: np.ndarray):
        self.name = codes
        self.low = np.arange(len(codes))
        self.high = self.low + 1
        self.size = np.where(barrier, LONGEST + 1, 1)
        self._name_runs()
        for turn in range(ROUNDS):
            self._name_pairs(np.uint64(7 * turn))

    def _name_runs(self) -> None:
        # Single words have size 1 and barriers more than any pair may have.
        same = (self.name[1:] == self.name[:-1]) & (self.size[1:] == 1) & (self.size[:-1] == 1)
        heads = np.flatnonzero(np.concatenate([[True], ~same]))
        counts = np.diff(np.append(heads, len(self.name)))
        name = self.name[heads]
        self.name = np.where(counts > 1, mixed(name * _A + counts.astype(np.uint64)), name)
        self.size = np.where(counts > 1, counts, self.size[heads])
        # Where a run ends shows only in the symbols beside it.
        self.low = np.maximum(heads - 1, 0)
        self.high = np.minimum(heads + counts + 1, self.high[-1])

    def _name_pairs(self, bit: np.uint64) -> None:
        opens = (self.name >> bit) & np.uint64(1) == 1
        joins = opens[:-1] & ~opens[1:] & (self.size[:-1] + self.size[1:] <= LONGEST)
        first = np.append(joins, False)
        second = np.insert(joins, 0, False)
        # A symbol that stays alone depends on the neighbour it could have joined.
        free = ~first & ~second & (self.size < LONGEST)
        low = np.where(free & ~opens, np.insert(self.low[:-1], 0, self.low[0]), self.low)
        high = np.where(free & opens, np.append(self.high[1:], self.high[-1]), self.high)
        at = np.flatnonzero(first)
        name, size = self.name.copy(), self.size.copy()
        name[at] = mixed(name[at] * _A + name[at + 1] * _C + bit)
        size[at] += size[at + 1]
        high[at] = high[at + 1]
        self.name, self.size, self.low, self.high = (x[~second] for x in (name, size, low, high))

    def least_held(self, begins: np.ndarray, window: int) -> np.ndarray:
        """For each window the symbol of the least name whose context it holds, the first of equals; -1 for none."""
        a = np.searchsorted(self.low, begins)
        b = np.searchsorted(self.high, begins + window, "right")
        level = np.log2(np.maximum(b - a, 1)).astype(np.int64)
        best, held = np.arange(len(self.name)), np.full(len(begins), -1)
        for k in range(int(level.max(initial=0)) + 1):
            if k:
                other = best[np.minimum(np.arange(len(best)) + 2 ** (k - 1), len(best) - 1)]
                best = np.where(self.name[other] < self.name[best], other, best)
            at = np.flatnonzero((level == k) & (a < b))
            left, right = best[a[at]], best[b[at] - 2**k]
            held[at] = np.where(self.name[right] < self.name[left], right, left)
        return held


class Sums:
    """Hashes of any stretch of words in constant time each."""

    def __init__(self, codes: np.ndarray):
        powers = np.full(len(codes) + 1, _B, np.uint64)
        powers[0] = 1
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * np.cumprod(powers)[:-1], dtype=np.uint64)])
        powers[1:] = _INVERSE
        self.back = np.cumprod(powers)

    def of(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[begins]) * self.back[begins] + (ends - begins).astype(np.uint64))


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list, list[list[bytes]]]]:
    """Keys and words of texts that are parsed together."""
    for batch in batches:
        keys, texts, size = [], [], 0
        for key, text in zip(batch["_key"], batch["text"]):
            keys.append(key)
            texts.append(split_words(text))
            size += len(texts[-1])
            if size >= CHUNK:
                yield keys, texts
                keys, texts, size = [], [], 0
        yield keys, texts


def _file_windows(window: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = WordCodes()
        for keys, texts in _chunks(batches):
            long = [(k, t) for k, t in zip(keys, texts) if len(t) >= window]
            if not long:
                continue
            joined: list[np.ndarray] = [np.zeros(1, np.uint64)]
            for _, words in long:
                joined += [codes.of(words), np.zeros(1, np.uint64)]
            stream = np.concatenate(joined)
            lengths = np.array([len(t) for _, t in long])
            starts = np.cumsum(lengths + 1) - lengths
            barrier = np.ones(len(stream), bool)
            begins = np.concatenate([np.arange(s, s + n - window + 1) for s, n in zip(starts, lengths)])
            for s, n in zip(starts, lengths):
                barrier[s : s + n] = False
            parsed, sums = Parsed(stream, barrier), Sums(stream)
            held = parsed.least_held(begins, window)
            # Neighbouring windows of one text under the same symbol make one place.
            text = np.repeat(np.arange(len(long)), lengths - window + 1)
            new = np.concatenate([[True], (held[1:] != held[:-1]) | (held[1:] < 0) | (text[1:] != text[:-1])])
            head = np.flatnonzero(new)
            first, last, text, held = begins[head], begins[np.append(head[1:], len(begins)) - 1], text[head], held[head]
            body = sums.of(first, last + window)
            yield pd.DataFrame({
                "name": np.where(held >= 0, parsed.name[held], mixed(body)).view(np.int64),
                "body": body.view(np.int64),
                "_key": np.array([k for k, _ in long], np.int64)[text],
                "first": (first - starts[text]).astype(np.int32),
                "last": (last - starts[text]).astype(np.int32),
            })

    return run


def _hash_windows(window: int):
    """Every window of the places asked for, under the name of its place."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = WordCodes()
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                hashes, begins = [], []
                for text, first, last in zip(part["text"], part["first"], part["last"]):
                    counts = last - first + 1
                    at = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                    low = at.min()
                    sums = Sums(codes.of(split_words(text)[low : at.max() + window]))
                    hashes.append(sums.of(at - low, at - low + window))
                    begins.append(at)
                first, last = np.concatenate(part["first"].tolist()), np.concatenate(part["last"].tolist())
                yield pd.DataFrame({
                    "name": np.repeat(np.concatenate(part["name"].tolist()), last - first + 1),
                    "hash": np.concatenate(hashes).view(np.int64),
                    "single": np.repeat(np.concatenate(part["n"].tolist()) == 1, last - first + 1),
                    "_key": np.repeat(part["_key"].to_numpy(), [len(b) for b in begins]),
                    "first": np.concatenate(begins).astype(np.int32),
                })

    return run


def _cut(window: int):
    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, first, last in zip(texts, firsts, lasts):
            words = split_words(text)
            left = words
            if first is not None:
                # A place opens at its first word and closes after its last window.
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, first, 1)
                np.add.at(depth, last + window, -1)
                left = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
            rows.append((len(words), len(words) - len(left), b" ".join(left).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    return cut
