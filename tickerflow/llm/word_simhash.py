"""Near-duplicate groups by 64-bit SimHash fingerprints of word shingles.

Two fingerprints link when they differ in at most three bits. To find them
without comparing all pairs, a fingerprint is cut into four segments of 16 bits.
Three errors leave some segment untouched whose right neighbour has at most one.
(Going round the four, only the segment before one with two or three errors can
fail, and then another one is untouched.) So a key is made of an exact segment and
the index of a Golay codeword for the segment after it.

The perfect Golay code has a codeword within three bits of any 23-bit word.
Segments that differ in one bit share one within four bits of each, and no segment
has more than six of those. Every such codeword gives a key, and linked
fingerprints meet under at least one. Pairs under a key are verified by their
exact distance; a key passes on only the links that join its groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.text import split_words
from tickerflow.operators.components import connected_components
from tickerflow.session import Workspace

#: Words of a shingle, the seed of its hash, and the most bits in which linked fingerprints differ.
WORDS, SEED, BITS = 3, 42, 3
#: Fingerprints of one key that a task compares at once; a larger key is dealt out in blocks.
BLOCK = 4096
#: The generator polynomial of the binary Golay code of length 23.
GOLAY = 0b101011100011


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``simhash`` (64 bits as a long) and ``component_id``.

    ``component_id`` is the least id that links reach, the document's own included.
    A text with fewer than three words counts as one shingle. Null and blank texts
    have the fingerprint zero and link like any other. Rows with a repeated or null
    id are documents of their own; a group whose ids are all null has a null
    component. Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "simhash")
    fingerprint = F.pandas_udf(lambda texts: pd.Series([simhash(t) for t in texts], dtype="int64"), "long")
    marked = work.keep(docs.select(F.col(id_col).cast("long").alias("doc_id"), fingerprint(F.col(text_col)).alias("simhash")), "fingerprints")
    # Equal fingerprints are one from here on.
    groups = marked.groupBy("simhash").agg(F.min("doc_id").alias("least"))
    labels = connected_components(_links(groups.select("simhash"), work))
    groups = groups.join(labels.withColumnRenamed("node", "simhash"), "simhash", "left").withColumn("label", F.coalesce("label", "simhash"))
    groups = work.keep(groups, "groups")
    least = groups.groupBy("label").agg(F.min("least").alias("component_id"))
    return marked.join(groups.join(least, "label").select("simhash", "component_id"), "simhash").select("doc_id", "simhash", "component_id")


def simhash(text: str | None) -> int:
    """A bit is set if it is set in more than half of the hashes of the text's shingles."""
    words = split_words(text, lower=True)
    if not words:
        return 0
    shingles = [b" ".join(words)] if len(words) < WORDS else map(b" ".join, zip(*[words[i:] for i in range(WORDS)]))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
    counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view("<i8")[0])


def near_codewords() -> np.ndarray:
    """For each 16-bit segment the numbers of the codewords within four bits, filled up with -1."""
    words = np.zeros(1, np.uint32)
    for shift in range(12):
        words = np.concatenate([words, words ^ np.uint32(GOLAY << shift)])
    # A segment has no bits in the upper seven places of a 23-bit word, so few codewords come near it.
    number = np.flatnonzero(np.bitwise_count(words >> np.uint32(16)) <= BITS + 1)
    near, filled = np.full((2**16, 6), -1, np.int16), np.zeros(2**16, np.int64)
    segments = np.arange(2**16, dtype=np.uint32)
    for n in number:
        close = np.flatnonzero(np.bitwise_count(segments ^ words[n]) <= BITS + 1)
        near[close, filled[close]] = n
        filled[close] += 1
    return near


def keys_of(marks: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of each fingerprint, and for each key the place of its fingerprint."""
    marks = marks.view(np.uint64)
    segments = [((marks >> np.uint64(16 * i)) & np.uint64(0xFFFF)).astype(np.int64) for i in range(4)]
    keys = [((i << 28) | (segments[i] << 12))[:, None] | near[segments[(i + 1) % 4]] for i in range(4)]
    keys, held = np.hstack(keys), np.hstack([near[segments[(i + 1) % 4]] >= 0 for i in range(4)])
    return keys[held], np.nonzero(held)[0]


def _links(marks: DataFrame, work: Workspace) -> DataFrame:
    """Links ``a``, ``b`` that join the fingerprints of a group, not one for each of its pairs."""
    near = near_codewords()

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = batch["simhash"].to_numpy(np.int64)
            keys, at = keys_of(held, near)
            yield pd.DataFrame({"key": keys, "simhash": held[at]})

    rows = work.keep(marks.mapInPandas(keyed, "key long, simhash long"), "keys")
    sizes = rows.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    # Each block of a key meets itself and every other block of the key once.
    own = F.pmod(F.xxhash64("simhash"), F.col("blocks")).cast("int")
    dealt = rows.join(sizes, "key").withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    dealt = dealt.select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "simhash")
    # Tasks read many small keys at once, sorted, instead of one call for each key.
    ordered = dealt.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    return work.keep(ordered.mapInPandas(_joined, "a long, b long").distinct(), "links")


def _joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The joining links of each key; rows of one key stand together and may go on in the next batch."""
    rest = pd.DataFrame({c: np.zeros(0, np.int64) for c in ("key", "low", "high", "simhash")})
    for batch in batches:
        rows = pd.concat([rest, batch], ignore_index=True)
        group = rows[["key", "low", "high"]].to_numpy(np.int64)
        new = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]).any(1)]))
        yield _compare(rows["simhash"].to_numpy(np.int64)[: new[-1]], new)
        rest = rows.iloc[new[-1] :]
    yield _compare(rest["simhash"].to_numpy(np.int64), np.array([0, len(rest)]))


def _compare(marks: np.ndarray, starts: np.ndarray) -> pd.DataFrame:
    """Links within the stretches between ``starts`` that join what earlier links leave apart."""
    ends = np.repeat(starts[1:], np.diff(starts))
    group, left, right = np.arange(len(marks)), [], []
    live, gap = np.arange(len(marks)), 1
    while len(live := live[live + gap < ends[live]]):
        near = live[np.bitwise_count((marks[live] ^ marks[live + gap]).view(np.uint64)) <= BITS]
        for a in near[_root(group, near) != _root(group, near + gap)].tolist():
            x, y = _find(group, a), _find(group, a + gap)
            if x != y:
                group[max(x, y)] = min(x, y)
                left.append(a)
                right.append(a + gap)
        gap += 1
    return pd.DataFrame({"a": marks[left], "b": marks[right]}, dtype="int64")


def _find(group: np.ndarray, x: int) -> int:
    while group[x] != x:
        group[x] = x = group[group[x]]
    return x


def _root(group: np.ndarray, places: np.ndarray) -> np.ndarray:
    while (above := group[places]).tobytes() != places.tobytes():
        places = above
    return places
