"""Similarity join of documents on their sets of word n-grams.

Two documents link when the Jaccard similarity of their sets reaches a
threshold. The join counts the links of each document without writing out the
pairs of a group:

1. Every text becomes a set of 64-bit n-gram codes; equal sets share a key, so
   exact copies count once from here on.
2. N-grams are put in one order for the whole table. Of two sets that link, the
   prefixes in this order share an n-gram, so only prefixes can make candidates.
   First come the n-grams of a share of the hash range just wide enough to fill
   the prefixes, rare-first by exact counts over all documents; the others need
   no counts and follow by hash. A prefix of n-grams that occur nowhere else
   makes no candidate and goes no further.
3. Sets that share prefix n-grams, directly or through others, form a family.
   Only families are read in full, in blocks of bounded size. A large family is
   dealt to blocks by length, and only blocks whose lengths allow a link meet.
   Inside a block, length, positional and suffix filters discard candidates and
   each remaining pair is verified once. A block returns one row for each set
   that links: its number of links and a set that they lead to.
4. Connected components of the links are the groups of near copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.text import WordCodes, shingles
from tickerflow.operators.components import connected_components
from tickerflow.session import Workspace

#: Classes of n-gram codes whose counts the suffix filter compares.
CLASSES = 16
#: Sets whose overlaps in common n-grams are computed in one matrix product.
ROWS = 256
#: Bits of the table that marks which documents are read in full; 4 MB, whatever the input.
MARKS = 2**25


@dataclass(frozen=True)
class JaccardRule:
    """Sets of distinct ``words``-grams link at a similarity of ``percent`` / 100 or more.

    ``block``: n-grams of the sets that one task compares.
    """

    words: int = 5
    percent: int = 80
    block: int = 2_000_000

    def ngrams(self, codes: WordCodes, text: str | None) -> np.ndarray:
        """The sorted distinct n-gram codes of a text, A-Z lower-cased."""
        words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
        return np.unique(shingles(codes.of(words), self.words))

    @property
    def counted(self) -> np.uint64:
        """N-grams below this code are counted: 1.6 times the share that a prefix takes."""
        return np.uint64(min(1.0, 0.016 * (100 - self.percent)) * (2**64 - 2**12))

    def prefix(self, n: np.ndarray | int) -> np.ndarray | int:
        """How many of the rarest n-grams a set of ``n`` must show to meet every set it links with."""
        return n - -(-self.percent * n // 100) + 1


def _set_key(grams: np.ndarray) -> int:
    return int(np.array([xxhash.xxh3_64_intdigest(grams.tobytes())], np.uint64).view(np.int64)[0])


def near_copies(docs: DataFrame, rule: JaccardRule = JaccardRule(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    ``component_id`` is the least id that links reach from the document, itself
    included. ``n_links`` is the number of other documents that the document itself
    links with, exact copies among them. A text with fewer words than an n-gram counts as one n-gram. Null
    and empty texts have an empty set and link with nothing. Rows with a
    repeated or null id are documents of their own; a group whose ids are all
    null has a null component. Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "jaccard-join")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    docs = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    base = work.keep(docs.mapInPandas(_sets(rule), "doc_id long, row_key long, n_shingles long, set_key long, spare int, counted array<long>, rest array<long>"), "sets")
    families = _families(base, work)
    links = _links(docs, base, families, rule, work)
    labels = connected_components(links.where("a <> b").select("a", "b")).select(F.col("node").alias("set_key"), F.col("label"))
    copies = base.where("set_key is not null").groupBy("set_key").agg((F.count(F.lit(1)) - 1).alias("n")).where("n > 0")
    counts = copies.unionByName(links.select(F.col("a").alias("set_key"), "n")).groupBy("set_key").agg(F.sum("n").alias("n_links"))
    found = base.select("doc_id", "n_shingles", "set_key").join(counts.join(labels, "set_key", "left"), "set_key", "left")
    grouped = work.keep(found.withColumn("label", F.coalesce("label", "set_key")), "grouped")
    least = grouped.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("least"))
    component = F.when(F.col("label").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    return grouped.join(least, "label", "left").select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def _sets(rule: JaccardRule):
    """Each document's set: its size, key and the n-grams among which its prefix lies.

    ``spare`` is how many n-grams ``counted`` has beyond the prefix; ``rest`` fills
    a prefix for which ``counted`` is too short.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = WordCodes()
        for batch in batches:
            sets = [rule.ngrams(codes, t) for t in batch["text"]]
            # Sorted, so the counted n-grams come first and the others follow by hash.
            counted = [int(np.searchsorted(s, rule.counted)) for s in sets]
            prefix = [rule.prefix(len(s)) if len(s) else 0 for s in sets]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"),
                "row_key": batch["row_key"],
                "n_shingles": [len(s) for s in sets],
                "set_key": pd.array([_set_key(s) if len(s) else None for s in sets], dtype="Int64"),
                "spare": np.array(counted, np.int32) - np.array(prefix, np.int32),
                "counted": [s[:c].view(np.int64) for s, c in zip(sets, counted)],
                "rest": [s[c : max(c, p)].view(np.int64) for s, c, p in zip(sets, counted, prefix)],
            })

    return run


def _families(sets: DataFrame, work: Workspace) -> DataFrame:
    """Sets (``set_key``) that share prefix n-grams, directly or through others, with their ``family``."""
    ends = F.min("set_key").alias("first"), F.max("set_key").alias("last")
    counted = sets.select("set_key", "spare", F.explode("counted").alias("gram"))
    # Kept, so that the files of this shuffle are gone before the next one moves the n-grams again.
    shared = work.keep(counted.groupBy("gram").agg(*ends, F.count(F.lit(1)).alias("n")).where("first < last").select("gram", "n"), "shared")
    # N-grams of a single set come first in its prefix; only what they leave open is filled with shared ones.
    found = counted.join(shared, "gram").groupBy("set_key", "spare").agg(F.sort_array(F.collect_set(F.struct("n", "gram"))).alias("grams"))
    open_places = found.where(F.size("grams") > F.col("spare")).select("set_key", F.expr("slice(grams.gram, 1, size(grams) - spare)").alias("grams"))
    prefixes = open_places.unionByName(sets.where(F.size("rest") > 0).select("set_key", F.col("rest").alias("grams")))
    rows = work.keep(prefixes.select("set_key", F.explode("grams").alias("gram")), "prefixes")
    work.drop("shared")

    hubs = rows.groupBy("gram").agg(*ends).where("first < last")
    # One edge from each set to the first of its n-gram, not one for each pair.
    edges = rows.join(hubs, "gram").where("set_key <> first").select("first", "set_key").distinct()
    families = work.keep(connected_components(edges, "first", "set_key"), "families")
    work.drop("prefixes")
    return families.select(F.col("node").alias("set_key"), F.col("label").alias("family"))


def _links(docs: DataFrame, base: DataFrame, families: DataFrame, rule: JaccardRule, work: Workspace) -> DataFrame:
    """For each set ``a`` and each comparison in which it links: ``n`` documents of other sets, and a set ``b`` of its group.

    ``b`` may be the set itself; the other sets of the group then lead to it.
    """
    members = base.join(families, "set_key").groupBy("set_key", "family").agg(F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n"), F.count(F.lit(1)).alias("copies"))
    members = work.keep(_in_blocks(work.keep(members, "members"), rule), "blocks")

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = WordCodes()
        for batch in batches:
            batch = batch.drop_duplicates("set_key")
            yield batch.drop(columns="text").assign(grams=[rule.ngrams(codes, t).tobytes() for t in batch["text"]])

    texts = _marked(docs, members).select("row_key", "text").join(members, "row_key").drop("row_key")
    full = texts.mapInPandas(full_sets, "set_key long, family long, copies long, own long, first long, last long, grams binary")
    dealt = full.withColumn("other", F.explode(F.sequence("first", "last")))
    dealt = dealt.select("family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "set_key", "copies", "grams")

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("set_key").sort_values("set_key", ignore_index=True)
        side = (group["own"] != group["low"]).to_numpy()
        across = bool((group["low"] != group["high"]).iloc[0])
        block = Block([np.frombuffer(g, np.uint64) for g in group["grams"]], rule)
        root, n = block.links(group["copies"].to_numpy(), side if across else None)
        keys, linked = group["set_key"].to_numpy(), n > 0
        return pd.DataFrame({"a": keys[linked], "b": keys[root[linked]], "n": n[linked]}, dtype="int64")

    return work.keep(dealt.groupBy("family", "low", "high").applyInPandas(verify, "a long, b long, n long"), "links")


def _in_blocks(members: DataFrame, rule: JaccardRule) -> DataFrame:
    """Deals each family to blocks of ``rule.block`` n-grams, short sets first.

    ``own`` is a set's block; ``first`` to ``last`` are those that hold sets of a length it can link with.
    """
    reach = math.log(100 / rule.percent) + 1e-9
    near = f"OVER (PARTITION BY family ORDER BY ln(n) RANGE BETWEEN {reach:.12f}D PRECEDING AND {reach:.12f}D FOLLOWING)"
    lengths = members.groupBy("family", "n").agg(F.sum("n").alias("grams"))
    lengths = lengths.withColumn("upto", F.expr("sum(grams) OVER (PARTITION BY family ORDER BY n)")).withColumn("before", F.col("upto") - F.col("grams"))
    lengths = lengths.select("family", "n", "grams", "before", F.expr(f"min(before) {near} div {rule.block}").alias("first"), F.expr(f"(max(upto) {near} - 1) div {rule.block}").alias("last"))
    own = F.expr(f"(before + pmod(set_key, grams)) div {rule.block}")
    return members.join(lengths, ["family", "n"]).select("row_key", "set_key", "family", "copies", own.alias("own"), "first", "last")


def _marked(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` is in ``wanted``, and a few others, found without moving any text.

    One bit stands for all keys with the same remainder, so no wanted row is missed.
    """
    mark = F.pmod("row_key", F.lit(MARKS))
    place = F.bitmap_bucket_number(mark).alias("bucket"), F.bitmap_bit_position(mark).alias("bit")
    bits = wanted.select(*place).repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))
    is_set = F.expr("getbit(cast(conv(hex(substring(bits, cast(bit div 8 as int) + 1, 1)), 16, 10) as int), cast(bit % 8 as int)) = 1")
    return docs.select("*", *place).join(F.broadcast(bits), "bucket").where(is_set)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class Block:
    """Sets compared inside one task, through an index from n-gram to sets."""

    def __init__(self, sets: list[np.ndarray], rule: JaccardRule):
        self.rule, self.n = rule, np.array([len(s) for s in sets], np.int64)
        grams = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), self.n)
        _, gram, count = np.unique(grams, return_inverse=True, return_counts=True)
        self.classes = np.zeros((len(sets), CLASSES), np.int64)
        np.add.at(self.classes, (owner, (grams & np.uint64(CLASSES - 1)).astype(np.int64)), 1)
        rare_first = np.lexsort((gram, count[gram], owner))
        self.gram = gram[rare_first]
        self.begins = np.cumsum(self.n) - self.n
        position = np.arange(len(gram)) - self.begins[owner]
        by_gram = np.argsort(self.gram, kind="stable")
        self.owner, self.position = owner[by_gram], position[by_gram]
        self.count, self.first = count, np.cumsum(count) - count
        # N-grams of an eighth of the sets or more: a column each, since their index entries would be read for nearly every set.
        self.common = count >= max(8, len(sets) / 8)
        column = np.cumsum(self.common) - 1
        self.dense = np.zeros((len(sets), int(self.common.sum())), np.float32)
        held = self.common[gram]
        self.dense[owner[held], column[gram[held]]] = 1

    def links(self, copies: np.ndarray, side: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """For each set, one set of the group that links join it to, and the ``copies`` of all sets that it links with.

        With ``side``, only links between the two sides count.
        """
        group, n = np.arange(len(self.n)), np.zeros(len(self.n), np.int64)
        for start in range(0, len(self.n), ROWS):
            shared = self.dense[start : start + ROWS] @ self.dense[: start + ROWS].T
            for x in range(start, min(start + ROWS, len(self.n))):
                others = self.candidates(x)
                if side is not None:
                    others = others[side[others] != side[x]]
                if not len(others):
                    continue
                others = others[self.similar(x, others, shared[x - start])]
                n[x] += copies[others].sum()
                n[others] += copies[x]
                while len(others := others[group[others] != group[x]]):
                    group[group == group[others[0]]] = group[x]
        return group, n

    def _postings(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index entries of these n-grams, and for each entry the place of its n-gram in ``grams``."""
        lengths = self.count[grams]
        return _ranges(self.first[grams], lengths), np.repeat(np.arange(len(grams)), lengths)

    def candidates(self, x: int) -> np.ndarray:
        """Sets before ``x`` that its prefix and the length, positional and suffix filters leave."""
        n, percent = self.n, self.rule.percent
        entry, at = self._postings(self.gram[self.begins[x] : self.begins[x] + self.rule.prefix(n[x])])
        y, position = self.owner[entry], self.position[entry]
        keep = (y < x) & (position < self.rule.prefix(n[y])) & (100 * np.minimum(n[y], n[x]) >= percent * np.maximum(n[y], n[x]))
        y, position, at = y[keep], position[keep], at[keep]
        if not len(y):
            return y
        # Entries come in the order of x's n-grams, so the last one written is the last common one.
        common = np.bincount(y, minlength=x)
        last_x, last_y = np.zeros(x, np.int64), np.zeros(x, np.int64)
        last_x[y], last_y[y] = at, position
        y = np.flatnonzero(common)
        needed = -(-percent * (n[x] + n[y]) // (100 + percent))
        y = y[common[y] + np.minimum(n[x] - last_x[y], n[y] - last_y[y]) - 1 >= needed]
        needed = -(-percent * (n[x] + n[y]) // (100 + percent))
        # Sets with o common n-grams differ in n[x] + n[y] - 2 * o; class counts differ in no more.
        return y[np.abs(self.classes[x] - self.classes[y]).sum(1) <= n[x] + n[y] - 2 * needed]

    def similar(self, x: int, others: np.ndarray, shared: np.ndarray) -> np.ndarray:
        """Whether each of ``others`` reaches the threshold with ``x``, by exact overlap; ``shared`` counts the common n-grams in it."""
        grams = self.gram[self.begins[x] : self.begins[x] + self.n[x]]
        entry, _ = self._postings(grams[~self.common[grams]])
        overlap = np.bincount(self.owner[entry], minlength=len(self.n))[others] + shared[others].astype(np.int64)
        return 100 * overlap >= self.rule.percent * (self.n[x] + self.n[others] - overlap)
