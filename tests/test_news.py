"""News responses: flattening, the page feed, the legacy list and cards."""

import json

from tests.landed import ts, write_landed
from tickerflow.plans import jobs, loads


def article(i, described=True, title="T", url=None, image="img"):
    # Invented articles for the test.
    return {"source": {"id": None, "name": "Wire" if i % 2 else None}, "author": None,
            "title": None if title is None else f"{title}{i}", "description": f"D{i}" if described else ("" if i % 2 else None),
            "url": url or f"https://n.example/{i}", "urlToImage": image,
            "publishedAt": f"2026-07-{(i % 9) + 1:02d}T10:00:00Z", "content": "c"}


def body(arts):
    return json.dumps({"status": "ok", "totalResults": len(arts), "articles": arts})


def landed(spark):
    twelve = [article(i) for i in range(12)]
    ten_two = [article(i, described=i in (0, 9)) for i in range(10)]
    ten_none = [article(i, described=False) for i in range(10)]
    nine_none = [article(i, described=False) for i in range(9)]
    blank = [article(0, image=""), {**article(1), "description": "   ", "title": None}]
    return write_landed(spark, {"news_responses": [
        (1, "AAA", ts("2026-07-01 00:00:00"), 200, body(twelve)),
        (2, "BBB", ts("2026-07-01 00:00:00"), 200, body(ten_two)),
        (3, "CCC", ts("2026-07-01 00:00:00"), 200, body(ten_none)),
        (4, "DDD", ts("2026-07-01 00:00:00"), 200, body(nine_none)),
        (5, "EEE", ts("2026-07-01 00:00:00"), 200, body(blank)),
        (6, "EEE", ts("2026-07-02 00:00:00"), 429, json.dumps({"status": "error", "code": "rateLimited"})),
        (7, "EEE", ts("2026-07-03 00:00:00"), 426, body(twelve)),
        (8, "EEE", ts("2026-07-04 00:00:00"), 200, body(twelve)[:50]),
        (9, "AAA", ts("2026-06-01 00:00:00"), 200, body(ten_two)),
        (10, "FFF", ts("2026-07-01 00:00:00"), 500, None),
    ]})


def test_articles_and_described(spark):
    base = landed(spark)
    arts = jobs.news_articles(spark, base).collect()
    assert {r.response_id for r in arts} == {1, 2, 3, 4, 5, 9}
    assert len(arts) == 12 + 10 + 10 + 9 + 2 + 10
    described = {(r.response_id, r.pos) for r in jobs.news_described(spark, base).collect()}
    assert (5, 1) in described and (2, 1) not in described


def test_top_n_and_tenth_fallback(spark):
    base = landed(spark)
    top = jobs.news_top_n(spark, base).collect()
    assert sorted(r.pos for r in top if r.response_id == 1) == list(range(9))
    legacy = {}
    for r in jobs.news_tenth_fallback(spark, base).collect():
        legacy.setdefault(r.response_id, []).append((r.slot, r.pos))
    assert sorted(legacy[1]) == [(i + 1, i) for i in range(9)]
    assert sorted(legacy[2]) == [(1, 0), (2, 9), (3, 9)]
    assert sorted(legacy[3]) == [(1, 9)]
    assert 4 not in legacy


def test_feed_and_cards(spark):
    base = landed(spark)
    feed = jobs.news_feed(spark, base).collect()
    by_symbol = {}
    for r in feed:
        by_symbol.setdefault(r.symbol, []).append(r)
    # AAA's latest successful response is 1 (twelve described articles).
    assert [r.pos for r in sorted(by_symbol["AAA"], key=lambda r: r.rank)] == list(range(9))
    # EEE: 426, 429 and truncated responses never count; its 200 response does.
    eee = sorted(by_symbol["EEE"], key=lambda r: r.rank)
    assert [r.pos for r in eee] == [0, 1] and eee[0].image_url is None
    assert "CCC" not in by_symbol and "DDD" not in by_symbol
    cards = {(r.symbol, r.rank): r for r in jobs.news_cards(spark, base).collect()}
    assert cards[("EEE", 2)].card == "**[None](https://n.example/1)**\n   \n*Published on 2026-07-02T10:00:00Z*"
    assert cards[("AAA", 1)].card.startswith("**[T0](https://n.example/0)**\nD0\n")
    written = loads.news_feed_build(spark, base)
    assert written.count() == len(feed)


def test_article_statistics(spark):
    base = landed(spark)
    dedup = {r.url: r for r in jobs.news_dedup(spark, base).collect()}
    first = dedup["https://n.example/0"]
    assert first.times_seen == 5 + 1 and first.queries == 5 and str(first.first_seen) == "2026-06-01 00:00:00"
    approx = {r.query: r.approx_articles for r in jobs.news_distinct_urls_approx(spark, base).collect()}
    assert approx["AAA"] == 12 and approx["EEE"] == 2
    src = {r.source_name: r for r in jobs.news_source_counts(spark, base).collect()}
    assert src["Wire"].articles == 6 and src[None].articles == 6
