"""Words of a text and the 64-bit codes that stand for them inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Odd multipliers that mix the codes of neighbouring words.
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def beside(docs: DataFrame, found: Column, *names: str) -> DataFrame:
    """``docs`` with the fields of the struct ``found``, called ``names``, in place of any columns with these names.

    The other columns travel in a struct of their own, so none can clash with a helper column.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in names]
    return docs.select(F.struct(*kept).alias("row"), found.alias("found")).select("row.*", *[f"found.{n}" for n in names])


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """Runs of characters other than space and the five ASCII controls tab to carriage return, as UTF-8.

    ``bytes.split`` splits at exactly these; ``str.split`` knows more kinds of
    white space. ``lower`` lower-cases A-Z only.
    """
    coded = text.encode("utf-8", "surrogatepass") if text else b""
    return (coded.lower() if lower else coded).split()


class WordCodes(dict):
    """A word's 64-bit hash, remembered while the table is below ``limit`` words."""

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread the bits of each code over all 64."""
    codes = (codes ^ (codes >> np.uint64(32))) * _A
    codes = (codes ^ (codes >> np.uint64(29))) * _B
    return codes ^ (codes >> np.uint64(32))


def shingles(codes: np.ndarray, size: int) -> np.ndarray:
    """A code for each run of ``size`` words; shorter texts give one code for the whole sequence."""
    width = min(size, len(codes))
    if not width:
        return codes[:0]
    total = np.full(len(codes) - width + 1, width, np.uint64)
    for i in range(width):
        total = total * _B + codes[i : len(codes) - width + 1 + i]
    return mixed(total)
