"""Personal data against plain regular expressions over whole texts. All items are made up for the test."""

import random
import re

from tickerflow.llm.personal_data import BASE_KINDS, find_personal_data, luhn

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, item):
    digits = re.sub("[^0-9]", "", item)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(p) <= 255 for p in item.split(".")),
        "card": lambda: 14 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 10 <= len(digits) <= 15,
    }[kind]()


def by_patterns(text):
    found = [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if valid(k, m[0])]
    return sorted(found, key=lambda s: (s[1], BASE_KINDS.index(s[0])))


def test_base_kinds_equal_patterns(spark):
    rng = random.Random(2)
    pieces = ["a.b@c.de", "@", "x@y", "a@b@c.d", "1.2.3.4", "256.1.1.1", "1.2.3.4.5.6.7.8", "4539 1488 0343 6467", "4539148803436467", "+1 (974) 555-3436",
              "+12", "0", "7", ".", " ", "-", "é", "+", "😀", "word", "..", "(", "00001.2.3.4", "٣", "%+@q.r-s..t"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 14))) for _ in range(3000)] + [None, "", "no data here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in find_personal_data(docs).collect():
        base = [tuple(s) for s in row["personal"] if s["kind"] in BASE_KINDS]
        assert base == by_patterns(row["text"]), repr(row["text"])


def test_added_kinds_and_masking(spark):
    texts = ["see ftp://joe:pw1@host.example/x now", "IBAN: GB82 WEST 1234 5698 7654 32.", 'token = "04dbebab91ab85687d33eeaaf9ac"', "token of thanks", "mail a@b.example, ok"]
    rows = find_personal_data(spark.createDataFrame([(t, "x") for t in texts], "text string, masked string")).collect()
    assert [r["masked"] for r in rows] == ["see [URL_LOGIN]/x now", "IBAN: [IBAN].", 'token = "[SECRET]"', "token of thanks", "mail [EMAIL], ok"]


def test_numbers_with_thousands_of_zeros(spark):
    long = "1." + "0" * 5000 + "7.2.3 and 1.2.3." + "0" * 5000
    docs = spark.createDataFrame([(long, "x")], "text string, _found string")
    found = find_personal_data(docs).first()
    assert [(s["kind"], s["start"], s["end"]) for s in found["personal"] if s["kind"] == "ip"] == [("ip", 0, 5007), ("ip", 5012, len(long))]
    assert found["_found"] == "x" and find_personal_data(docs.where("false")).collect() == []
