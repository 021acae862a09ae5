"""Personal data in texts, found by anchor expansion.

One Aho-Corasick pass finds the characters and words that such data can't do
without: at-signs, digits, plus signs, URL schemes and identifier cues. From
each anchor a small parser expands to the boundaries of the item and validates
it. Text without anchors is never looked at again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.text import beside

#: Kinds in the order in which spans with the same start are listed.
KINDS = ["email", "ip", "card", "phone", "url_login", "iban", "secret"]
#: The first four are counted; their spans don't depend on the others.
BASE_KINDS = KINDS[:4]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")
_IBAN = re.compile(r"[\s:#]{1,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b")
_SECRET = re.compile(r"\s{0,2}[=:]\s{0,2}([\"']?)([A-Za-z0-9+/_.-]{16,})\1")

_CUES = {"iban": ["iban"], "secret": ["token", "secret", "password", "api_key", "apikey"]}


def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, "digit")
    for word, name in (("@", "at"), ("+", "plus"), ("://", "scheme")):
        found.add_word(word, name)
    for name, words in _CUES.items():
        for word in words:
            for form in (word, word.upper(), word.capitalize()):
                found.add_word(form, name)
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def iban_valid(account: str) -> bool:
    turned = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def find_spans(text: str, anchors: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every item, in code points with the end exclusive, by start and kind.

    Items of one kind don't overlap: the leftmost wins, and the search goes on
    after it even where its validation fails.
    """
    spans, done = [], dict.fromkeys(KINDS, 0)

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        done[kind] = end
        if valid:
            spans.append((kind, start, end))

    for at, anchor in anchors.iter(text):
        if anchor == "digit":
            if at and "0" <= text[at - 1] <= "9":
                continue
            if at >= done["ip"] and (m := _IP.match(text, at)):
                take("ip", at, m.end(), all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")))
            if at >= done["card"] and (m := _CARD.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                take("card", at, m.end(), 14 <= len(digits) <= 19 and luhn(digits))
        elif anchor == "at":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at)):
                take("email", start, m.end(), True)
        elif anchor == "plus":
            if at >= done["phone"] and (m := _PHONE.match(text, at)):
                take("phone", at, m.end(), 10 <= sum("0" <= c <= "9" for c in m[0]) <= 15)
        elif anchor == "scheme":
            start = at - 2
            while start > done["url_login"] and text[start - 1].isalpha() and text[start - 1].isascii():
                start -= 1
            if start < at - 2 and (m := _LOGIN.match(text, at - 2)):
                take("url_login", start, m.end(), True)
        elif anchor == "iban":
            if at >= done["iban"] and (m := _IBAN.match(text, at + 1)):
                take("iban", m.start(1), m.end(1), iban_valid(m[1].replace(" ", "")))
        elif at >= done["secret"] and (m := _SECRET.match(text, at + 1)):
            take("secret", m.start(2), m.end(2), any("0" <= c <= "9" for c in m[2]))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each stretch of spans replaced by the name of its first kind."""
    out, end = [], 0
    for kind, start, stop in spans:
        if start >= end:
            out += [text[end:start], f"[{kind.upper()}]"]
        end = max(end, stop)
    return "".join([*out, text[end:]])


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``personal``, an array of (kind, start, end), and ``masked``, the text without the items.

    Null and empty texts have no items; the masked text of null is null. Columns
    of ``docs`` stay as they are, apart from any named ``personal`` or ``masked``.
    """

    @F.pandas_udf("personal array<struct<kind: string, start: int, end: int>>, masked string")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        anchors = _anchors()
        for texts in batches:
            found = [find_spans(t, anchors) if t else [] for t in texts]
            yield pd.DataFrame({
                "personal": [[{"kind": k, "start": s, "end": e} for k, s, e in f] for f in found],
                "masked": [masked(t, f) if f else t for t, f in zip(texts, found)],
            })

    return beside(docs, search(F.col(text_col)), "personal", "masked")
