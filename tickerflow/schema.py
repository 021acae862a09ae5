"""Column registry shared by extraction, casting, formatting, DDL and labels.

Every column of the 34-column KPI record is described once: its warehouse (DDL)
name, the display/file name used in CSV exports and page labels, the profile
payload key it comes from (``None`` for listing fields) and its value class.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class KpiColumn:
    name: str          # warehouse column name
    file_name: str     # CSV header and label source
    payload_key: str | None  # profile payload key, None when it comes from the listing
    kind: str          # text, int, amount or ratio


# The KPI record in warehouse column order: (DDL name, file name, payload key, class).
KPI_COLUMNS: tuple[KpiColumn, ...] = (
    KpiColumn("symbol", "Symbol", None, "text"),
    KpiColumn("name", "Name", None, "text"),
    KpiColumn("country", "Country", None, "text"),
    KpiColumn("website", "Website", "website", "text"),
    KpiColumn("industry", "Industry", None, "text"),
    KpiColumn("sector", "Sector", None, "text"),
    KpiColumn("description", "Description", "longBusinessSummary", "text"),
    KpiColumn("employees", "Employees", "fullTimeEmployees", "int"),
    KpiColumn("market_capitalization", "Market_Capitalization", "marketCap", "amount"),
    KpiColumn("total_revenue", "Total_Revenue", "totalRevenue", "amount"),
    KpiColumn("net_income", "Net_Income", "netIncomeToCommon", "amount"),
    KpiColumn("eps_trailing", "EPS_Trailing", "trailingEps", "ratio"),
    KpiColumn("eps_forward", "EPS_Forward", "forwardEps", "ratio"),
    KpiColumn("gross_margin", "Gross_Margin", "grossMargins", "ratio"),
    KpiColumn("operating_margin", "Operating_Margin", "operatingMargins", "ratio"),
    KpiColumn("profit_margin", "Profit_Margin", "profitMargins", "ratio"),
    KpiColumn("total_debt", "Total_Debt", "totalDebt", "amount"),
    KpiColumn("enterprise_value", "Enterprise_Value", "enterpriseValue", "amount"),
    KpiColumn("return_on_assets", "Return_on_Assets", "returnOnAssets", "ratio"),
    KpiColumn("return_on_equity", "Return_on_Equity", "returnOnEquity", "ratio"),
    KpiColumn("pe_ratio_trailing", "PE_Ratio_Trailing", "trailingPE", "ratio"),
    KpiColumn("pe_ratio_forward", "PE_Ratio_Forward", "forwardPE", "ratio"),
    KpiColumn("beta", "Beta", "beta", "ratio"),
    KpiColumn("dividend_rate", "Dividend_Rate", "dividendRate", "ratio"),
    KpiColumn("dividend_yield", "Dividend_Yield", "dividendYield", "ratio"),
    KpiColumn("regular_market_previous_close", "Regular_Market_Previous_Close", "regularMarketPreviousClose", "ratio"),
    KpiColumn("fifty_day_moving_average", "50-Day_Moving_Average", "fiftyDayAverage", "ratio"),
    KpiColumn("two_hundred_day_moving_average", "200-Day_Moving_Average", "twoHundredDayAverage", "ratio"),
    KpiColumn("previous_close", "Previous_Close", "previousClose", "ratio"),
    KpiColumn("audit_risk", "Audit_Risk", "auditRisk", "ratio"),
    KpiColumn("board_risk", "Board_Risk", "boardRisk", "ratio"),
    KpiColumn("compensation_risk", "Compensation_Risk", "compensationRisk", "ratio"),
    KpiColumn("shareholder_rights_risk", "Shareholder_Rights_Risk", "shareHolderRightsRisk", "ratio"),
    KpiColumn("overall_risk", "Overall_Risk", "overallRisk", "ratio"),
)

KPI_NAMES = [c.name for c in KPI_COLUMNS]
LISTING_FIELDS = ["symbol", "name", "country", "sector", "industry"]
PROFILE_COLUMNS = [c for c in KPI_COLUMNS if c.payload_key is not None]
PROFILE_KEYS = [c.payload_key for c in PROFILE_COLUMNS]
AMOUNT_NAMES = [c.name for c in KPI_COLUMNS if c.kind == "amount"]
RATIO_NAMES = [c.name for c in KPI_COLUMNS if c.kind == "ratio"]
TEXT_NAMES = [c.name for c in KPI_COLUMNS if c.kind == "text"]
# The 26 numeric metrics shown on the lookup page, in column order.
METRIC_COLUMNS = [c for c in KPI_COLUMNS if c.kind in ("amount", "ratio")]
METRIC_NAMES = [c.name for c in METRIC_COLUMNS]
DESCRIPTIVE_NAMES = [c.name for c in KPI_COLUMNS if c.kind in ("text", "int") and c.name != "symbol"]

_SPARK_TYPES = {"text": T.StringType(), "int": T.IntegerType(), "amount": T.LongType(), "ratio": T.DoubleType()}
_DDL_TYPES = {"text": "STRING", "int": "INT", "amount": "BIGINT", "ratio": "DOUBLE"}


def kpi_struct() -> T.StructType:
    """Typed KPI record; symbol is the non-null key."""
    return T.StructType([
        T.StructField(c.name, _SPARK_TYPES[c.kind], c.name != "symbol") for c in KPI_COLUMNS
    ])


def kpi_ddl_columns() -> str:
    """Column list for ``CREATE TABLE`` with the declared types and a non-null key."""
    parts = []
    for c in KPI_COLUMNS:
        ddl = _DDL_TYPES[c.kind]
        if c.name == "symbol":
            ddl += " NOT NULL"
        parts.append(f"`{c.name}` {ddl}")
    return ", ".join(parts)


def kpi_file_struct() -> T.StructType:
    """The KPI record under its display file names, as written to CSV."""
    return T.StructType([
        T.StructField(c.file_name, _SPARK_TYPES[c.kind], True) for c in KPI_COLUMNS
    ])


# Raw vendor bar columns as landed, in landing order.
BAR_VALUE_COLUMNS = ["open", "high", "low", "close", "volume", "dividends", "stock_splits"]
PRICE_BARS_COLUMNS = ["fetch_id", "fetched_at", "symbol", "period", "date", *BAR_VALUE_COLUMNS]

# Vendor history periods in fallback order: the first non-empty one wins.
PERIOD_ORDER = ["max", "5d", "1d"]

HISTORY_COLUMNS = [
    "symbol", "trade_date", "date", "open", "high", "low", "close", "volume",
    "dividends", "stock_splits", "period", "fetch_id", "fetched_at",
]

HISTORY_STRUCT = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("date", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("dividends", T.DoubleType()),
    T.StructField("stock_splits", T.DoubleType()),
    T.StructField("period", T.StringType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

BARS_STRUCT = T.StructType([HISTORY_STRUCT[c] for c in PRICE_BARS_COLUMNS])

# Listing page body: one JSON object per download with records under data.rows.
LISTING_BODY = T.StructType([
    T.StructField("data", T.StructType([
        T.StructField("rows", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
    ])),
    T.StructField("_corrupt", T.StringType()),
])

# Keys of a listing record, in the order of the listing file.
LISTING_PAYLOAD_KEYS = [
    "symbol", "name", "lastsale", "netchange", "pctchange", "volume",
    "marketCap", "country", "ipoyear", "industry", "sector", "url",
]

# A recorded price history: lists aligned by position, oldest first.
HISTORY_BODY = (
    "timezone string, timestamp array<bigint>, open array<double>, high array<double>, low array<double>, "
    "close array<double>, volume array<bigint>, dividends array<double>, splits array<double>, _corrupt string"
)

# News response body: articles in list order, newest first.
ARTICLE_STRUCT = T.StructType([
    T.StructField("source", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
    ])),
    T.StructField("author", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("urlToImage", T.StringType()),
    T.StructField("publishedAt", T.StringType()),
    T.StructField("content", T.StringType()),
])

NEWS_BODY = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("totalResults", T.LongType()),
    T.StructField("articles", T.ArrayType(ARTICLE_STRUCT)),
    T.StructField("_corrupt", T.StringType()),
])

PROFILE_BODY = T.StructType(
    [T.StructField(k, T.StringType()) for k in PROFILE_KEYS] + [T.StructField("_corrupt", T.StringType())]
)
