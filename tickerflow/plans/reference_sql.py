"""Reference SQL for DuckDB over the landed tables, registered as views by name.

Each constant states independently what one job returns; the tests run it
next to the Spark job on the same tables and compare the rows.
"""

from __future__ import annotations

# Usable listing pages and their records, typed; shared by the listing queries.
LISTING_ROWS_CTE = """
usable_pages AS (
  SELECT page_id, requested_at, body FROM listing_pages
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.data.rows') = 'ARRAY'
),
listing_records AS (
  SELECT p.page_id, p.requested_at, CAST(r.key AS INTEGER) AS row_pos,
         nullif(r.value->>'symbol', '') AS symbol, nullif(r.value->>'name', '') AS name,
         nullif(r.value->>'country', '') AS country, nullif(r.value->>'sector', '') AS sector,
         nullif(r.value->>'industry', '') AS industry
  FROM usable_pages p, json_each(p.body, '$.data.rows') r
),
current_listing AS (
  SELECT symbol, name, country, sector, industry FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY requested_at DESC, page_id DESC, row_pos) AS rn
    FROM listing_records
    WHERE symbol IS NOT NULL
      AND CAST(requested_at AS DATE) = (SELECT max(CAST(requested_at AS DATE)) FROM usable_pages)
  ) WHERE rn = 1
)"""

CURRENT_LISTING_SQL = f"WITH {LISTING_ROWS_CTE} SELECT symbol, name, country, sector, industry FROM current_listing"

KPI_UNIVERSE_SQL = f"""WITH {LISTING_ROWS_CTE}
SELECT symbol, name, country, sector, industry FROM current_listing
WHERE symbol IS NOT NULL AND name IS NOT NULL AND country IS NOT NULL AND sector IS NOT NULL AND industry IS NOT NULL"""

HISTORY_UNIVERSE_SQL = f"WITH {LISTING_ROWS_CTE} SELECT DISTINCT symbol FROM current_listing WHERE symbol IS NOT NULL"

# Cosine similarity of the companies' descriptions; needs a view ``kpis`` with symbol, sector and description.
COMPANY_PEERS_SQL = r"""
WITH described AS (SELECT symbol, sector, description FROM kpis WHERE description IS NOT NULL),
words AS (
  SELECT symbol, sector, lower(word) AS word, count(*) AS times
  FROM (SELECT symbol, sector, unnest(regexp_extract_all(description, '\p{L}+')) AS word FROM described) GROUP BY ALL
),
rarity AS (SELECT word, ln((SELECT count(*) FROM described) / count(*)) AS rarity FROM words GROUP BY word),
weights AS (SELECT symbol, sector, word, times * rarity AS weight FROM words JOIN rarity USING (word)),
lengths AS (SELECT symbol, sum(weight * weight) AS squared FROM weights GROUP BY symbol),
pairs AS (
  SELECT a.symbol, b.symbol AS peer, round(sum(a.weight * b.weight) / sqrt(any_value(x.squared) * any_value(y.squared)), 9) AS similarity
  FROM weights a JOIN weights b ON a.word = b.word AND a.sector = b.sector AND a.symbol <> b.symbol
  JOIN lengths x ON x.symbol = a.symbol JOIN lengths y ON y.symbol = b.symbol
  WHERE x.squared > 0 AND y.squared > 0
  GROUP BY a.symbol, b.symbol
)
SELECT symbol, CAST(row_number() OVER best AS INTEGER) AS rank, peer, similarity FROM pairs WHERE similarity > 0
WINDOW best AS (PARTITION BY symbol ORDER BY similarity DESC, peer) QUALIFY rank <= 5"""

# Text values a pandas CSV reader treats as missing, used by the legacy universe.
_LEGACY_TOKENS = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
                  "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'")

LISTING_UNIVERSE_LEGACY_SQL = f"""WITH {LISTING_ROWS_CTE}
SELECT symbol, name, country, sector, industry FROM current_listing
WHERE coalesce(symbol NOT IN ({_LEGACY_TOKENS}), false) AND coalesce(name NOT IN ({_LEGACY_TOKENS}), false)
  AND coalesce(country NOT IN ({_LEGACY_TOKENS}), false) AND coalesce(sector NOT IN ({_LEGACY_TOKENS}), false)
  AND coalesce(industry NOT IN ({_LEGACY_TOKENS}), false)"""

_BAR_COLUMNS = "fetch_id, fetched_at, symbol, period, date, open, high, low, close, volume, dividends, stock_splits"

HISTORY_PERIOD_FALLBACK_SQL = f"""
WITH prio AS (
  SELECT fetch_id, min(CASE period WHEN 'max' THEN 0 WHEN '5d' THEN 1 WHEN '1d' THEN 2 END) AS p
  FROM price_bars GROUP BY fetch_id
)
SELECT {_BAR_COLUMNS} FROM price_bars b JOIN prio USING (fetch_id)
WHERE CASE b.period WHEN 'max' THEN 0 WHEN '5d' THEN 1 WHEN '1d' THEN 2 END = prio.p"""

HISTORY_FOR_UNIVERSE_SQL = f"""WITH {LISTING_ROWS_CTE}
SELECT {_BAR_COLUMNS} FROM price_bars WHERE symbol IN (SELECT symbol FROM current_listing)"""

# The consolidated history: per listed symbol its latest landing's first non-empty period.
HISTORY_CTE = f"""{LISTING_ROWS_CTE},
landings AS (
  SELECT symbol, fetch_id, fetched_at,
         min(CASE period WHEN 'max' THEN 0 WHEN '5d' THEN 1 WHEN '1d' THEN 2 END) AS p
  FROM price_bars WHERE symbol IN (SELECT symbol FROM current_listing)
  GROUP BY symbol, fetch_id, fetched_at HAVING p IS NOT NULL
),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, fetch_id DESC) AS rn
                 FROM landings) WHERE rn = 1
),
history AS (
  SELECT b.symbol, try_strptime(substr(b.date, 1, 10), '%Y-%m-%d')::DATE AS trade_date, b.date, b.open, b.high,
         b.low, b.close, b.volume, b.dividends, b.stock_splits, b.period, b.fetch_id, b.fetched_at
  FROM price_bars b JOIN latest l ON b.symbol = l.symbol AND b.fetch_id = l.fetch_id
  WHERE CASE b.period WHEN 'max' THEN 0 WHEN '5d' THEN 1 WHEN '1d' THEN 2 END = l.p
),
daily AS (
  SELECT symbol, trade_date, open, high, low, close, volume, dividends, stock_splits FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date
             ORDER BY close DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST,
                      high DESC NULLS LAST, low DESC NULLS LAST) AS rn
    FROM history) WHERE rn = 1
),
returns AS (
  SELECT symbol, trade_date, close, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close
  FROM daily
)"""

HISTORY_CONSOLIDATE_SQL = f"""WITH {HISTORY_CTE}
SELECT symbol, trade_date, date, open, high, low, close, volume, dividends, stock_splits, period, fetch_id, fetched_at
FROM history"""

DAILY_BARS_SQL = f"WITH {HISTORY_CTE} SELECT * FROM daily"

# Every day once, on the newest landing's price basis; ``linked`` ties a day to a later one of a newer landing.
HISTORY_REBASED_SQL = """WITH RECURSIVE
landings AS (
  SELECT symbol, fetch_id, max(fetched_at) AS landed_at,
         min(CASE period WHEN 'max' THEN 0 WHEN '5d' THEN 1 WHEN '1d' THEN 2 END) AS p
  FROM price_bars GROUP BY symbol, fetch_id
),
days AS (
  SELECT b.* EXCLUDE (fetched_at, period, date), l.landed_at, try_strptime(substr(b.date, 1, 10), '%Y-%m-%d')::DATE AS trade_date
  FROM price_bars b JOIN landings l ON b.symbol = l.symbol AND b.fetch_id = l.fetch_id
  WHERE CASE b.period WHEN 'max' THEN 0 WHEN '5d' THEN 1 WHEN '1d' THEN 2 END = l.p AND trade_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY b.symbol, b.fetch_id, trade_date
    ORDER BY close DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) = 1
),
aged AS (
  SELECT *, row_number() OVER newest AS age, first_value(close) OVER newest AS newest_close FROM days
  WINDOW newest AS (PARTITION BY symbol, trade_date ORDER BY landed_at DESC, fetch_id DESC)
),
linked AS (
  SELECT * FROM (
    SELECT *, min(CASE WHEN age > 1 AND close > 0 AND newest_close > 0 THEN struct_pack(d := trade_date, c := close) END) OVER (
      PARTITION BY symbol, fetch_id ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS link
    FROM aged) WHERE age = 1
),
rebased AS (
  SELECT symbol, trade_date, close, 1.0::DOUBLE AS factor FROM linked WHERE link IS NULL
  UNION ALL
  SELECT l.symbol, l.trade_date, l.close, r.close * r.factor / l.link.c
  FROM linked l JOIN rebased r ON l.symbol = r.symbol AND l.link.d = r.trade_date
)
SELECT l.symbol, l.trade_date, l.open * factor AS open, l.high * factor AS high, l.low * factor AS low, l.close * factor AS close,
       l.volume, l.dividends, l.stock_splits, l.fetch_id, factor
FROM linked l JOIN rebased r ON l.symbol = r.symbol AND l.trade_date = r.trade_date"""

DAILY_RETURNS_SQL = f"""WITH {HISTORY_CTE}
SELECT symbol, trade_date, close, prev_close,
       CASE WHEN close IS NOT NULL AND prev_close > 0 THEN close / prev_close - 1 END AS ret
FROM returns"""

LATEST_CLOSE_ALL_SQL = f"""WITH {HISTORY_CTE}
SELECT symbol, trade_date, close, round_even(close * 100, 0) / 100 AS price FROM (
  SELECT symbol, trade_date, close,
         row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC NULLS LAST, close DESC NULLS LAST) AS rn
  FROM history) WHERE rn = 1"""

DIVIDEND_BY_YEAR_SQL = f"""WITH {HISTORY_CTE}
SELECT symbol, CAST(year(trade_date) AS INTEGER) AS year, sum(dividends) AS total,
       CAST(count(*) AS INTEGER) AS payments, max(trade_date) AS last_ex_date
FROM daily WHERE dividends > 0 GROUP BY ALL"""

SPLIT_EVENTS_SQL = f"""WITH {HISTORY_CTE}
SELECT symbol, trade_date, stock_splits AS ratio,
       CASE WHEN stock_splits > 1 THEN 'split' WHEN stock_splits < 1 THEN 'reverse' ELSE 'none' END AS kind
FROM daily WHERE stock_splits IS NOT NULL AND stock_splits <> 0"""

BAR_SANITY_VIOLATIONS_SQL = """
WITH flagged AS (
  SELECT symbol,
    close IS NULL AS null_close,
    coalesce(open = 0, false) AS zero_open,
    coalesce(high < low, false) AS high_below_low,
    coalesce(close IS NOT NULL AND (close < low OR close > high), false) AS close_outside_range,
    coalesce(volume < 0, false) AS negative_volume,
    count(*) OVER (PARTITION BY fetch_id, period, substr(date, 1, 10)) > 1 AS duplicate_day
  FROM price_bars
),
long AS (
  UNPIVOT flagged ON null_close, zero_open, high_below_low, close_outside_range, negative_volume, duplicate_day
  INTO NAME rule VALUE hit
),
rules AS (
  SELECT unnest(['null_close', 'zero_open', 'high_below_low', 'close_outside_range', 'negative_volume',
                 'duplicate_day']) AS rule
)
SELECT r.rule, count(*) FILTER (WHERE l.hit) AS violations,
       count(DISTINCT l.symbol) FILTER (WHERE l.hit) AS symbols
FROM rules r LEFT JOIN long l USING (rule) GROUP BY r.rule"""

# Articles of successful news responses, in list order.
ARTICLES_CTE = """
ok_responses AS (
  SELECT response_id, query, requested_at, body FROM news_responses
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.articles') = 'ARRAY'
),
articles AS (
  SELECT r.response_id, r.query, r.requested_at, CAST(a.key AS INTEGER) AS pos,
         a.value->'source'->>'name' AS source_name, a.value->>'author' AS author, a.value->>'title' AS title,
         a.value->>'description' AS description, a.value->>'url' AS url, a.value->>'urlToImage' AS url_to_image,
         a.value->>'publishedAt' AS published_at, a.value->>'content' AS content
  FROM ok_responses r, json_each(r.body, '$.articles') a
),
described AS (
  SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY pos) AS rank
  FROM articles WHERE description IS NOT NULL AND length(description) > 0
)"""

NEWS_ARTICLES_SQL = f"""WITH {ARTICLES_CTE}
SELECT response_id, query, requested_at, pos, source_name, author, title, description, url, url_to_image,
       published_at, content FROM articles"""

NEWS_DESCRIBED_SQL = f"""WITH {ARTICLES_CTE}
SELECT response_id, query, pos, title, description, url, url_to_image, published_at FROM described"""

NEWS_TOP_N_SQL = f"""WITH {ARTICLES_CTE}
SELECT response_id, query, CAST(rank AS INTEGER) AS rank, pos, title, url, description, published_at
FROM described WHERE rank <= 9"""

NEWS_TENTH_FALLBACK_SQL = f"""WITH {ARTICLES_CTE},
top AS (SELECT response_id, CAST(rank AS INTEGER) AS slot, pos, title, url, description FROM described WHERE rank <= 9),
k AS (SELECT response_id, count(*) AS k FROM top GROUP BY response_id),
n AS (SELECT response_id, count(*) AS n FROM articles GROUP BY response_id)
SELECT * FROM top
UNION ALL
SELECT a.response_id, CAST(coalesce(k.k, 0) + 1 AS INTEGER) AS slot, a.pos, a.title, a.url, a.description
FROM articles a JOIN n USING (response_id) LEFT JOIN k USING (response_id)
WHERE a.pos = 9 AND coalesce(k.k, 0) < 9 AND n.n >= 10"""

NEWS_FEED_BUILD_SQL = f"""WITH {ARTICLES_CTE},
latest AS (
  SELECT response_id FROM (
    SELECT response_id, row_number() OVER (PARTITION BY query ORDER BY requested_at DESC, response_id DESC) AS rn
    FROM ok_responses) WHERE rn = 1
)
SELECT query AS symbol, CAST(rank AS INTEGER) AS rank, pos, title, url, description, published_at,
       nullif(url_to_image, '') AS image_url
FROM described WHERE rank <= 9 AND response_id IN (SELECT response_id FROM latest)"""

# Searches normalised to symbols, one row per search_id.
SEARCHES_CTE = """
searches AS (
  SELECT DISTINCT ON (search_id) search_id, searched_at, raw_input,
         nullif(upper(regexp_replace(raw_input, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')), '') AS symbol
  FROM symbol_searches
)"""

SEARCH_TOP_SYMBOLS_DAILY_SQL = f"""WITH {SEARCHES_CTE},
counts AS (
  SELECT CAST(searched_at AS DATE) AS search_date, symbol, count(*) AS searches
  FROM searches WHERE symbol IS NOT NULL GROUP BY ALL
)
SELECT search_date, CAST(rank AS INTEGER) AS rank, symbol, searches FROM (
  SELECT *, row_number() OVER (PARTITION BY search_date ORDER BY searches DESC, symbol) AS rank FROM counts
) WHERE rank <= 10"""

SEARCH_NORMALIZE_SQL = f"""WITH {LISTING_ROWS_CTE}, {SEARCHES_CTE}
SELECT search_id, searched_at, raw_input, symbol,
       coalesce(symbol IN (SELECT symbol FROM current_listing), false) AS known
FROM searches"""


def all_sql() -> dict[str, str]:
    """Reference SQL by job name."""
    return {
        "current_listing": CURRENT_LISTING_SQL,
        "kpi_universe": KPI_UNIVERSE_SQL,
        "history_universe": HISTORY_UNIVERSE_SQL,
        "listing_universe_legacy": LISTING_UNIVERSE_LEGACY_SQL,
        "history_period_fallback": HISTORY_PERIOD_FALLBACK_SQL,
        "history_for_universe": HISTORY_FOR_UNIVERSE_SQL,
        "history_consolidate": HISTORY_CONSOLIDATE_SQL,
        "daily_bars": DAILY_BARS_SQL,
        "history_rebased": HISTORY_REBASED_SQL,
        "daily_returns": DAILY_RETURNS_SQL,
        "latest_close_all": LATEST_CLOSE_ALL_SQL,
        "dividend_by_year": DIVIDEND_BY_YEAR_SQL,
        "split_events": SPLIT_EVENTS_SQL,
        "bar_sanity_violations": BAR_SANITY_VIOLATIONS_SQL,
        "news_articles": NEWS_ARTICLES_SQL,
        "news_described": NEWS_DESCRIBED_SQL,
        "news_top_n": NEWS_TOP_N_SQL,
        "news_tenth_fallback": NEWS_TENTH_FALLBACK_SQL,
        "news_feed_build": NEWS_FEED_BUILD_SQL,
        "search_top_symbols_daily": SEARCH_TOP_SYMBOLS_DAILY_SQL,
        "search_normalize": SEARCH_NORMALIZE_SQL,
    }
