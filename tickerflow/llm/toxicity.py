"""Toxicity scores from a bidirectional recurrent network.

A word enters as the embedding of its hash joined with the greatest values among
the embeddings of its letter n-grams, so that changed and unseen forms of a word
still carry its letters. Two gated recurrent layers read a window of words in
both directions, attention pools their states, and a logistic unit gives the
window's score. Every overlapping window of a text is scored; the text gets the
greatest score. The network is trained in numpy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of a window, and words between the starts of neighbouring ones.
WINDOW, STRIDE = 32, 16
#: Cells of the word and n-gram tables, values per embedding, states per direction.
WORD_CELLS, GRAM_CELLS, WIDTH, STATES = 2**12, 2**15, 8, 8
GRAMS = (3, 4, 5)

_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall(text.lower()) if text else []


def cells_of(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word cells; n-gram cells for every place in ``<word>``, 0 where none fits; each word's first place."""
    own = np.array([xxhash.xxh32_intdigest(w.encode("utf-8", "surrogatepass")) % WORD_CELLS for w in words], np.int64)
    letters = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.array([len(w) + 2 for w in words])
    ends = np.repeat(np.cumsum(lengths), lengths)
    places, at = np.zeros((len(letters), len(GRAMS)), np.int64), np.arange(len(letters))
    for column, n in enumerate(GRAMS):
        code = np.full(len(letters), n, np.uint64)
        for i in range(n):
            code = code * np.uint64(0x100000001B3) + letters[np.minimum(at + i, len(letters) - 1)]
        code = (code ^ (code >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)
        places[:, column] = np.where(at + n <= ends, code % np.uint64(GRAM_CELLS - 1) + 1, 0)
    return own, places, np.cumsum(lengths) - lengths


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Network:
    """Parameters by name: ``word`` and ``gram`` embeddings; per direction d ``in{d}``, ``state{d}``, ``bias{d}``; ``look``, ``out``, ``shift``."""

    p: dict[str, np.ndarray]

    @classmethod
    def new(cls, random: np.random.Generator) -> Network:
        draw = lambda *shape, scale: (random.normal(size=shape) * scale).astype(np.float32)
        p = {"word": draw(WORD_CELLS, WIDTH, scale=0.1), "gram": draw(GRAM_CELLS, WIDTH, scale=0.1)}
        for d in "01":
            p |= {f"in{d}": draw(2 * WIDTH, 3 * STATES, scale=0.3), f"state{d}": draw(STATES, 3 * STATES, scale=0.3), f"bias{d}": np.zeros(3 * STATES, np.float32)}
        return cls(p | {"look": draw(2 * STATES, scale=0.3), "out": draw(2 * STATES, scale=0.3), "shift": np.zeros(1, np.float32)})

    def inputs(self, cells: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        own, places, starts = cells
        table = self.p["gram"].copy()
        table[0] = -9
        return np.hstack([self.p["word"][own], np.maximum.reduceat(table[places].max(1), starts)])

    def projected(self, x: np.ndarray) -> np.ndarray:
        """What each word adds to the gates of both directions."""
        return np.hstack([x @ self.p[f"in{d}"] + self.p[f"bias{d}"] for d in "01"])

    def forward(self, gates: np.ndarray, steps: np.ndarray, filled: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Logit of each window. ``steps`` (window, place) holds rows of ``gates``; ``filled`` marks real words."""
        n, length = steps.shape
        states = np.zeros((length, n, 2 * STATES), np.float32)
        for d in (0, 1):
            h, recur = np.zeros((n, STATES), np.float32), self.p[f"state{d}"]
            for t in range(length) if d == 0 else range(length - 1, -1, -1):
                x, s = gates[steps[:, t], 3 * STATES * d : 3 * STATES * (d + 1)], h @ recur
                zr = _sigmoid(x[:, : 2 * STATES] + s[:, : 2 * STATES])
                z, r = zr[:, :STATES], zr[:, STATES:]
                c = np.tanh(x[:, 2 * STATES :] + r * s[:, 2 * STATES :])
                new = np.where(filled[:, t, None], c + z * (h - c), h)
                if keep is not None:
                    keep.append((d, t, h, s, z, r, c))
                states[t, :, d * STATES : (d + 1) * STATES] = h = new
        weight = np.where(filled.T, states @ self.p["look"], -1e9)
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tns->ns", weight, states)
        if keep is not None:
            keep.append((states, weight, pooled))
        return pooled @ self.p["out"] + self.p["shift"]

    def gradients(self, cells, steps: np.ndarray, filled: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss over the windows."""
        p, keep = self.p, []
        x = self.inputs(cells)
        error = (_sigmoid(self.forward(self.projected(x), steps, filled, keep)) - labels).astype(np.float32) / len(labels)
        states, weight, pooled = keep.pop()
        g = {k: np.zeros_like(v) for k, v in p.items()}
        g["out"], g["shift"] = error @ pooled, error.sum(keepdims=True)
        d_pooled = error[:, None] * p["out"]
        d_weight = np.einsum("tns,ns->tn", states, d_pooled)
        d_look = weight * (d_weight - (weight * d_weight).sum(0))
        g["look"] = np.einsum("tn,tns->s", d_look, states)
        d_states = weight[:, :, None] * d_pooled + d_look[:, :, None] * p["look"]
        d_gates = np.zeros((len(x), 6 * STATES), np.float32)
        carried, direction = 0, 1
        for d, t, h, s, z, r, c in reversed(keep):
            carried, direction = (carried, d) if d == direction else (0, d)
            total = d_states[t, :, d * STATES : (d + 1) * STATES] + carried
            live = total * filled[:, t, None]
            d_c = live * (1 - z) * (1 - c * c)
            d_x = np.hstack([live * (h - c) * z * (1 - z), d_c * s[:, 2 * STATES :] * r * (1 - r), d_c])
            d_s = np.hstack([d_x[:, : 2 * STATES], d_c * r])
            g[f"state{d}"] += h.T @ d_s
            carried = total - live + live * z + d_s @ p[f"state{d}"].T
            np.add.at(d_gates[:, 3 * STATES * d : 3 * STATES * (d + 1)], steps[:, t], d_x)
        d_input = 0
        for d in (0, 1):
            part = d_gates[:, 3 * STATES * d : 3 * STATES * (d + 1)]
            g[f"in{d}"], g[f"bias{d}"] = x.T @ part, part.sum(0)
            d_input = d_input + part @ p[f"in{d}"].T
        own, places, starts = cells
        np.add.at(g["word"], own, d_input[:, :WIDTH])
        word = np.repeat(np.arange(len(own)), np.diff(np.append(starts, len(places))))
        for column in range(places.shape[1]):
            greatest = (p["gram"][places[:, column]] == x[word, WIDTH:]) & (places[:, column, None] > 0)
            np.add.at(g["gram"], places[:, column], d_input[word, WIDTH:] * greatest)
        return g


def windows_of(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over texts that stand one after another: their text, their places, and which places are filled.

    Windows start every ``STRIDE`` words until one reaches the text's end.
    """
    counts = np.maximum(1, -(-(lengths - WINDOW) // STRIDE) + 1) * (lengths > 0)
    text = np.repeat(np.arange(len(lengths)), counts)
    first = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * STRIDE
    places = first[:, None] + np.arange(WINDOW)
    filled = places < lengths[text][:, None]
    begins = (np.cumsum(lengths) - lengths)[text]
    return text, np.where(filled, places, 0) + begins[:, None], filled


def _window_logits(net: Network, gates: np.ndarray, words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    text, places, filled = windows_of(lengths)
    logits = [net.forward(gates, words[places[i : i + 2048]], filled[i : i + 2048]) for i in range(0, len(text), 2048)]
    return text, places, filled, np.concatenate(logits) if logits else np.zeros(0)


def train(texts: list[str], labels: np.ndarray, epochs: int = 5, batch: int = 128, rate: float = 0.01, seed: int = 5) -> Network:
    """A network trained on whole texts that have a single label each.

    Which windows of a text earned its label is unknown, so each epoch learns from
    the highest-scoring window of every text and one drawn from each harmless text,
    twice over.
    Embeddings begin with how much more often a word or n-gram occurs in toxic texts.
    """
    random = np.random.default_rng(seed)
    net = Network.new(random)
    vocabulary: dict[str, int] = {}
    own = [[vocabulary.setdefault(w, len(vocabulary)) for w in words_of(t)] for t in texts]
    lengths = np.array([len(o) for o in own], np.int64)
    if not vocabulary or len(set(labels)) < 2:
        net.p["out"][:] = 0
        net.p["shift"][:] = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        return net
    words = np.array([w for o in own for w in o], np.int64)
    names = list(vocabulary)
    _begin_with_odds(net, names, own, labels)

    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.p.items()}
    cells, step = cells_of(names), 0
    for _ in range(epochs):
        text, places, filled, logits = _window_logits(net, net.projected(net.inputs(cells)), words, lengths)
        best = np.lexsort((-logits, text))
        chosen = best[np.unique(text[best], return_index=True)[1]]
        drawn = random.permutation(len(text))
        drawn = drawn[np.unique(text[drawn], return_index=True)[1]]
        chosen = np.concatenate([chosen, drawn[labels[text[drawn]] == 0]])
        chosen = np.concatenate([random.permutation(chosen), random.permutation(chosen)])
        for i in range(0, len(chosen), batch):
            at, step = chosen[i : i + batch], step + 1
            used, local = np.unique(words[places[at]], return_inverse=True)
            g = net.gradients(cells_of([names[u] for u in used]), local.reshape(len(at), WINDOW), filled[at], labels[text[at]])
            for k, (m, v) in moments.items():
                m += 0.1 * (g[k] - m)
                v += 0.01 * (g[k] ** 2 - v)
                net.p[k] -= (rate * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return net


def _begin_with_odds(net: Network, names: list[str], own: list[list[int]], labels: np.ndarray) -> None:
    word, places, starts = cells_of(names)
    ends = np.append(starts[1:], len(places))
    seen = {k: np.zeros((2, len(net.p[k]))) for k in ("word", "gram")}
    for held, label in zip(own, labels):
        held = np.unique(held).astype(np.int64)
        seen["word"][int(label), np.unique(word[held])] += 1
        if len(held):
            seen["gram"][int(label), np.unique(np.concatenate([places[starts[w] : ends[w]].ravel() for w in held]))] += 1
    for k, (harmless, toxic) in seen.items():
        odds = np.log((toxic + 1) / (labels.sum() + 2)) - np.log((harmless + 1) / (len(labels) - labels.sum() + 2))
        # Rare ones say little.
        net.p[k][:, 0] = odds * np.minimum(1, (harmless + toxic) / 8)


class Scorer:
    """Scores texts with a trained network; remembers the gate inputs of words."""

    def __init__(self, net: Network, limit: int = 300_000):
        self.net, self.limit, self.rows = net, limit, {}
        self.gates = np.zeros((0, 6 * STATES), np.float32)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        own = [words_of(t) for t in texts]
        if len(self.rows) > self.limit:
            self.rows, self.gates = {}, self.gates[:0]
        new = list({w for o in own for w in o}.difference(self.rows))
        if new:
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            self.gates = np.vstack([self.gates, self.net.projected(self.net.inputs(cells_of(new)))])
        words = np.fromiter((self.rows[w] for o in own for w in o), np.int64)
        text, _, _, logits = _window_logits(self.net, self.gates, words, np.array([len(o) for o in own], np.int64))
        greatest = np.full(len(texts), -np.inf)
        np.maximum.at(greatest, text, logits)
        return np.where(np.isfinite(greatest), _sigmoid(greatest), 0.0)


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 1500, longest: int = 20_000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Network:
    """A network trained on those of ``docs`` that ``labels`` marks 0 or 1.

    At most ``per_class`` documents of each label are drawn, by a hash of their id;
    those of over ``longest`` characters are left out. Only these are read and sent to
    the driver. An id with several texts or labels counts once.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null")
    drawn = [known.where(F.col("label") == label).distinct().orderBy(F.xxhash64("id"), "id").limit(per_class) for label in (0, 1)]
    texts = docs.where(F.length(text_col) <= longest).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Two times per_class ids at most.
    found = texts.join(F.broadcast(drawn[0].unionByName(drawn[1])), "id").groupBy("id").agg(F.min(F.struct("text", "label")).alias("one"))
    rows = sorted(tuple(r) for r in found.select("id", "one.text", "one.label").collect())
    return train([r[1] for r in rows], np.array([r[2] for r in rows], np.float32))


def score(text: Column, net: Network) -> Column:
    """The greatest window score of each text, 0 to 1. Texts that are null or hold no word score 0."""

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(net)
        for texts in batches:
            yield pd.Series(np.concatenate([np.zeros(0), *(scorer.scores(list(texts[i : i + 200])) for i in range(0, len(texts), 200))]))

    return run(text)
