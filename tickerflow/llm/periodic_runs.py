"""Stretches of a text in which the same words come again and again.

A run is a stretch of words that repeats with some period and holds at least four
periods. Runs are found by minimizers at several scales. At the scale of ``k``
words every place has a code for the ``k`` words that begin there, and every
window of ``k / 2`` places marks its least code. Inside a run of period ``k / 2``
to ``k`` the windows repeat, so the marks do too: two neighbouring marks of one
code lie a period apart. Each such pair is a seed, extended word by word to the
ends of its run. Periods too short for the smallest scale are found by comparing
the text with itself at every short lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.text import beside, mixed, split_words

#: Periods up to this are found by direct comparison; the first scale is twice as wide.
SHORTEST = 8
#: Fewest words of a run, and fewest of its periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Words that are searched together; a longer text is searched alone.
CHUNK = 200_000

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0x165667B19E3779F9)


def find_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``.

    ``runs`` lists each run's ``start`` (word number from 0), ``length`` and
    ``period`` in words, by start and then period. ``collapsed`` holds the words
    left when every run keeps its first period only, joined by single spaces. A
    null, empty or short text has no runs; a null text's ``collapsed`` is empty.
    Rows don't depend on each other, so repeated rows give repeated results. Other
    columns stay as they are, apart from any that have the two new names.
    """

    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [row for words in _chunks(texts) for row in _search(words)]
            yield pd.DataFrame(found, columns=["runs", "collapsed"])

    return beside(docs, search(F.col(text_col)), "runs", "collapsed")


def _chunks(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append(split_words(text))
        size += len(chunk[-1])
        if size >= CHUNK:
            yield chunk
            chunk, size = [], 0
    yield chunk


def _search(texts: list[list[bytes]]) -> Iterator[tuple[list[dict], str]]:
    """The runs and the collapsed text of each of several texts, searched as one stretch of words."""
    number: dict[bytes, int] = {}
    lengths = np.array([len(t) for t in texts], np.int64)
    begins = np.cumsum(lengths + 1) - lengths - 1
    # After each text stands a number that occurs nowhere else, so no run crosses it.
    codes = np.array([c for i, t in enumerate(texts) for c in (*[number.setdefault(w, len(number)) for w in t], -1 - i)], np.int64)
    start, end, period = runs_of(codes, int(lengths.max(initial=0)))
    owner = np.searchsorted(begins, start, "right") - 1
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    for i, words in enumerate(texts):
        mine = slice(first[i], first[i + 1])
        if first[i] == first[i + 1]:
            yield [], b" ".join(words).decode("utf-8", "surrogatepass")
            continue
        s, e, p = start[mine] - begins[i], end[mine] - begins[i], period[mine]
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, s + p, 1)
        np.add.at(depth, e, -1)
        left = b" ".join([words[j] for j in np.flatnonzero(np.cumsum(depth[:-1]) == 0)])
        yield [{"start": a, "length": b - a, "period": q} for a, b, q in zip(s.tolist(), e.tolist(), p.tolist())], left.decode("utf-8", "surrogatepass")


def runs_of(codes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of every run in a row of word numbers, by start and then period.

    ``longest`` is the most words that one run can have.
    """
    found = [(s, e, lag) for lag in range(1, min(SHORTEST, longest // LEAST_PERIODS) + 1) for s, e in _runs_at_lag(codes, lag)]
    width, names = 1, codes.astype(np.uint64)
    while SHORTEST < longest // LEAST_PERIODS > width:
        # Codes of twice as many words each; the last places have no full stretch.
        names = mixed(names[:-width] * _A + names[width:] * _B)
        width *= 2
        if width > SHORTEST:
            found += _runs_at_scale(codes, names, width)
    if not found:
        return (np.zeros(0, np.int64),) * 3
    start, end, period = np.array(found, np.int64).T
    # A run also repeats at multiples of its period, over the same words; the least is the period.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.concatenate([[True], (start[1:] != start[:-1]) | (end[1:] != end[:-1])])
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _runs_at_lag(codes: np.ndarray, lag: int) -> list[tuple[int, int]]:
    """Runs of a given short period: long stretches of words that equal the word ``lag`` later."""
    breaks = np.concatenate([[-1], np.flatnonzero(codes[lag:] != codes[:-lag]), [len(codes) - lag]])
    long = np.flatnonzero(np.diff(breaks) - 1 + lag >= max(LEAST_WORDS, LEAST_PERIODS * lag))
    return list(zip((breaks[long] + 1).tolist(), (breaks[long + 1] + lag).tolist()))


def _runs_at_scale(codes: np.ndarray, names: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """Runs with periods over ``width / 2`` and up to ``width``; ``names`` has the code of each ``width`` words."""
    window = width // 2
    if len(names) < window:
        return []
    # The least code of each window and the first place that has it, by doubling.
    at, reach = np.arange(len(names)), 1
    while reach < window:
        left, right = at[:-reach], at[reach:]
        at = np.where(names[right] < names[left], right, left)
        reach *= 2
    marks = at[np.concatenate([[True], at[1:] != at[:-1]])]
    marks = marks[np.lexsort((marks, names[marks]))]
    lag = np.diff(marks)
    seeds = np.flatnonzero((names[marks[1:]] == names[marks[:-1]]) & (lag > window) & (lag <= width))
    found: list[tuple[int, int, int]] = []
    reached: dict[int, int] = {}
    for place, period in sorted(zip(marks[seeds].tolist(), lag[seeds].tolist())):
        # Seeds of one run come in order; the first one finds it whole.
        if place + period < reached.get(period, 0):
            continue
        start, end = place - _equal_before(codes, place, place + period), place + period + _equal_after(codes, place, place + period)
        reached[period] = end
        if end - start >= LEAST_PERIODS * period:
            found.append((start, end, period))
    return found


def _equal_after(codes: np.ndarray, a: int, b: int) -> int:
    """How many words from ``a`` on equal those from ``b`` on, ``a`` before ``b``."""
    done, step = 0, 64
    while b + done < len(codes):
        size = min(step, len(codes) - b - done)
        differ = codes[a + done : a + done + size] != codes[b + done : b + done + size]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + size, 2 * step
    return done


def _equal_before(codes: np.ndarray, a: int, b: int) -> int:
    """How many words before ``a`` equal those before ``b``, counted backwards."""
    done, step = 0, 64
    while done < a:
        size = min(step, a - done)
        differ = codes[a - done - size : a - done] != codes[b - done - size : b - done]
        if differ.any():
            return done + int(differ[::-1].argmax())
        done, step = done + size, 2 * step
    return done
