"""Spellings of one word, found among all words of a corpus.

Two words are near when one inserted, deleted or replaced letter turns one into the
other. A word's letters, counted without order, form a binary vector with a place for
the first, second, third ... of each letter. The vectors of near words differ in two
places at most. Partition and enumerate: with every place a part of its own, leaving
out the two right parts makes both vectors equal. A replaced letter is set in one
vector and its replacement in the other, an inserted letter in one only. So a word's
signatures are its sorted letters, whole and with each single letter left out, and
near words share one. An equi-join on signatures finds the candidates, and the edit
distance verifies them. Few other words have the same letters but one, so the join
stays small however large the vocabulary.

A rare word near a much more frequent one counts as its spelling variant.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.session import Workspace

#: Letters that make up words; all others end one. A-Z are lower-cased before.
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
#: Different words that a task counts before it passes them on.
HELD = 300_000


def spelling_variants(docs: DataFrame, shortest: int = 7, least: int = 2, times: int = 10, text_col: str = "text") -> DataFrame:
    """One row per word of at least ``shortest`` letters that occurs ``least`` times or more in all texts.

    ``n`` counts the word's occurrences and ``n_near`` the other words near it.
    ``form`` is the most frequent of these (of equals the first in code-point
    order) if it occurs ``times`` as often as the word or more, else null;
    ``form_n`` is its count. ``root`` is where the forms lead from word to word, the
    word itself if it has no form. Null and empty texts have no words; repeated rows
    count again; other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "spelling")
    counted = docs.select(F.col(text_col).alias("text")).mapInPandas(_counts(shortest), "word string, n long")
    words = work.keep(counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "words")

    near = work.keep(_near_words(words), "near")
    both = near.unionByName(near.select(F.col("b").alias("a"), F.col("b_n").alias("a_n"), F.col("a").alias("b"), F.col("a_n").alias("b_n")))
    # The least struct has the greatest count, and of equals the first word.
    best = both.groupBy(F.col("a").alias("word")).agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("n"), "b")).alias("best"))
    frequent = -F.col("best.n") >= times * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.b")).alias("form"), F.when(frequent, -F.col("best.n")).alias("form_n")
    )
    found = work.keep(found, "forms")
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")), work)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _counts(shortest: int):
    run = re.compile(f"[{LETTERS}]{{{shortest},}}")
    table = lambda held: pd.DataFrame({"word": pd.Series(list(held), dtype="str"), "n": pd.Series(list(held.values()), dtype="int64")})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"].dropna():
                # Lower-casing bytes changes A-Z only.
                held.update(run.findall(text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")))
                if len(held) > HELD:
                    yield table(held)
                    held.clear()
        yield table(held)

    return count


def _near_words(words: DataFrame) -> DataFrame:
    """Each pair of near words once, ``a`` before ``b``, with their counts."""
    letters = F.array_join(F.array_sort(F.split("word", "")), "").alias("letters")
    short = F.transform(F.sequence(F.lit(1), F.length("letters")), lambda i: F.concat(F.substr("letters", F.lit(1), i - 1), F.substr("letters", i + 1)))
    signed = words.select("word", "n", letters).select("word", "n", F.explode(F.array_distinct(F.array_append(short, F.col("letters")))).alias("signature"))
    a = signed.select("signature", F.col("word").alias("a"), F.col("n").alias("a_n"))
    b = signed.select("signature", F.col("word").alias("b"), F.col("n").alias("b_n"))
    pairs = a.join(b, "signature").where((F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1))
    return pairs.select("a", "a_n", "b", "b_n").distinct()


def _roots(paths: DataFrame, work: Workspace) -> DataFrame:
    """Where the forms lead in the end. Every round doubles the steps taken; each step multiplies the count, so there are few."""
    turn, moved = 0, True
    while moved:
        ahead = paths.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        paths = work.keep(paths.join(ahead, "root", "left").select("word", F.coalesce("ahead", "root").alias("root"), F.col("ahead").isNotNull().alias("moved")), f"roots-{turn}")
        moved = not paths.where("moved").isEmpty()
        paths, turn = paths.drop("moved"), turn + 1
    return paths
