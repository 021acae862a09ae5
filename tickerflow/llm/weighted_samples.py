"""Document fingerprints by consistent weighted sampling.

A text is a bag of neighbouring word pairs with their counts. Each of ``SAMPLES``
samples draws one (pair, level) so that two texts draw the same with a
probability equal to their generalised Jaccard similarity, the sum of the lesser
counts over the sum of the greater ones. The share of equal samples estimates it.

A sample takes the pair with the least c * exp(r * b - r * level - r), where
level = floor(log(count) / r + b), r and c are gamma(2, 1) and b is uniform. All
three come from the pair's full 64-bit code. A gamma(2, 1) number split at a uniform
place gives two independent exponential ones, so they are built from three:

    r * (1 - b) = -log(share),  r * b = second,  c = first + third,  share = first / c

Of a pair that occurs once the value is then ``first`` alone, and comparing the
hashes that it is made from is enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerflow.llm.text import WordCodes, mixed, split_words

#: Samples of a fingerprint, and the hexadecimal digits that each takes.
SAMPLES, DIGITS = 64, 4
#: Pairs whose numbers are drawn at a time.
BATCH = 2048
#: For each kind of number and each sample, two odd multipliers.
_SEEDS = np.random.default_rng(20240611).integers(0, 2**31, (3, 2, SAMPLES), np.uint32) * np.uint32(2) + np.uint32(1)


def _hashes(codes: np.ndarray, kind: int) -> np.ndarray:
    """A 32-bit hash of each code for each sample."""
    low, high = codes.astype(np.uint32)[:, None], (codes >> np.uint64(32)).astype(np.uint32)[:, None]
    x = low * _SEEDS[kind, 0]
    x ^= high * _SEEDS[kind, 1]
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x2C1B3C6D)
    x ^= x >> np.uint32(16)
    return x


def _exponential(hashes: np.ndarray) -> np.ndarray:
    """Exponential numbers that grow with the hashes."""
    return -np.log1p(-(hashes + 0.5) / 2.0**32)


def _least_single(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per sample, the least value of pairs that occur once, and its code."""
    hashes = _hashes(codes, 0)
    at = hashes.argmin(0)
    return _exponential(hashes[at, np.arange(SAMPLES)]), codes[at]


def _least_repeated(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per sample, the least value of pairs with these counts, its code and its level."""
    first, second, third = (_exponential(_hashes(codes, kind)) for kind in range(3))
    c = first + third
    r = second - np.log(first / c)
    level = np.floor(np.log(counts)[:, None] / r + second / r)
    value = np.where(level == 0, first, first * np.exp(-r * level))
    at, sample = value.argmin(0), np.arange(SAMPLES)
    return value[at, sample], codes[at], level[at, sample].astype(np.int64).astype(np.uint64)


class Sampler:
    """Draws the samples of texts; keeps word codes between them."""

    def __init__(self):
        self.codes = WordCodes()

    def fingerprint(self, text: str | None) -> str:
        """Hexadecimal samples; null, empty and blank texts share the fingerprint of zeros."""
        words = self.codes.of(split_words(text))
        if not len(words):
            return "0" * (SAMPLES * DIGITS)
        before = np.insert(words[:-1], 0, np.uint64(0))
        codes, counts = np.unique(mixed(before * np.uint64(0x9E3779B97F4A7C15) + words), return_counts=True)
        least, drawn, levels = np.full(SAMPLES, np.inf), np.zeros(SAMPLES, np.uint64), np.zeros(SAMPLES, np.uint64)
        once, many = codes[counts == 1], np.flatnonzero(counts > 1)
        found = [(*_least_single(once[i : i + BATCH]), np.uint64(0)) for i in range(0, len(once), BATCH)]
        found += [_least_repeated(codes[part], counts[part]) for i in range(0, len(many), BATCH) for part in [many[i : i + BATCH]]]
        for value, code, level in found:
            less = value < least
            least, drawn, levels = np.where(less, value, least), np.where(less, code, drawn), np.where(less, level, levels)
        return (mixed(drawn + levels * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(64 - 4 * DIGITS)).astype(">u2").tobytes().hex()


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column: 64 samples of four hexadecimal digits. Equal texts have equal fingerprints."""

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sampler = Sampler()
        for texts in batches:
            yield texts.map(sampler.fingerprint)

    return run(text)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples of two fingerprint columns, 0 to 1; null if either is null."""
    samples = F.array(*[(F.substring(a, i * DIGITS + 1, DIGITS) == F.substring(b, i * DIGITS + 1, DIGITS)).cast("int") for i in range(SAMPLES)])
    return F.aggregate(samples, F.lit(0), lambda x, y: x + y) / F.lit(float(SAMPLES))
