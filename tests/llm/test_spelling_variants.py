"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

from tickerflow.llm.spelling_variants import spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    cuts = {b[:i] + b[i + 1 :] for i in range(len(b))}
    if len(a) < len(b):
        return a in cuts
    return sum(x != y for x, y in zip(a, b)) == 1


def expected(counts):
    """Word, form, root, count, near words and the form's count, by comparing all pairs."""
    form, near = {}, {}
    for word, n in counts.items():
        near[word] = [w for w in counts if one_edit(word, w)]
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 10 * n else None
    def root(word):
        return root(form[word]) if form[word] else word
    return sorted((w, form[w] or "", root(w), n, len(near[w]), counts[form[w]] if form[w] else 0) for w, n in counts.items())


def test_equals_a_comparison_of_all_pairs(spark):
    # Invented for this test: words with slips, some again slips of slips.
    draw, texts = random.Random(8), []
    for _ in range(25):
        word, n = "".join(draw.choice("aabcdeéßÀ÷zq") for _ in range(draw.randint(7, 9))), draw.choice([2, 30, 400])
        while n > 1:
            texts += [word] * n
            at, n = draw.randrange(len(word)), n // draw.choice([3, 10, 12])
            word = word[:at] + draw.choice(["", "x", word[at] + "x"]) + word[at + 1 :]
    draw.shuffle(texts)
    counts = {w: n for w, n in Counter(texts).items() if n > 1 and len(w) >= 7}
    upper = str.maketrans({c: c.upper() for c in "abcdeqzx"})
    rows = [(i, " ,".join(texts[i::40]).translate(upper if i % 2 else {})) for i in range(40)]
    got = spelling_variants(spark.createDataFrame(rows, "id int, text string").repartition(4)).collect()
    want = expected(counts)
    assert sum(1 for w in want if w[1]) > 10 and any(w[1] and w[2] != w[1] for w in want)
    assert sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"] or 0) for r in got) == want


def test_odd_rows(spark):
    rows = [(None, "x"), ("", "x"), ("letters letter7letters", None), ("shorts shorts Ωletters", "x"), ("anagram anagram granama granama", "x")]
    docs = spark.createDataFrame(rows, "text string, word string")
    got = sorted(tuple(r) for r in spelling_variants(docs).collect())
    assert got == [("anagram", None, "anagram", 2, 0, None), ("granama", None, "granama", 2, 0, None), ("letters", None, "letters", 3, 0, None)]
    assert spelling_variants(docs.where("false")).collect() == []
