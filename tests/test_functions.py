"""Casting, formatting, rounding, labels and symbol normalisation on hand-made values."""

import math

from pyspark.sql import functions as F

from tickerflow.functions.dates import bar_instant_of, trade_date_of
from tickerflow.functions.labels import metric_label_value
from tickerflow.functions.numbers import (
    format_amount,
    format_amount_legacy,
    format_ratio,
    price_round,
    to_amount,
    to_double,
    to_int_truncated,
)
from tickerflow.functions.text import normalize_symbol, normalize_symbol_value


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


def test_amounts_round_half_up_and_keep_large_values(spark):
    df = one_col(spark, ["9999999999.4", "9999999999.5", "3e12", "2.5", "-2.5", "abc", "NaN", None, "12"], "string")
    got = [r[0] for r in df.select(to_amount(F.col("v"))).collect()]
    assert got == [9999999999, 10000000000, 3000000000000, 3, -3, None, None, None, 12]


def test_employees_truncate_toward_zero(spark):
    df = one_col(spark, ["12.0", "12.9", "x", "-3.7", "Infinity", None], "string")
    assert [r[0] for r in df.select(to_int_truncated(F.col("v"))).collect()] == [12, 12, None, -3, None, None]


def test_doubles_keep_infinity_and_drop_nan(spark):
    df = one_col(spark, ["1.5", "Infinity", "-Infinity", "NaN", "n/a"], "string")
    got = [r[0] for r in df.select(to_double(F.col("v"))).collect()]
    assert got[0] == 1.5 and got[1] == math.inf and got[2] == -math.inf and got[3] is None and got[4] is None


def test_ratio_format(spark):
    df = one_col(spark, [1234.5, 0.0044, -0.001, math.inf, -math.inf, None, 2.675], "double")
    got = [r[0] for r in df.select(format_ratio(F.col("v"))).collect()]
    assert got == ["1,234.50", "0.00", "-0.00", "∞", "-∞", None, "2.67"]


def test_amount_formats(spark):
    df = one_col(spark, [9999999999, 10000000000, 3000000000000, -10000000000, None], "bigint")
    rows = df.select(format_amount(F.col("v")), format_amount_legacy(F.col("v"))).collect()
    assert [r[0] for r in rows] == ["9,999,999,999", "10,000,000,000", "3,000,000,000,000", "-10,000,000,000", None]
    assert [r[1] for r in rows] == ["9,999,999,999", None, None, None, None]


def test_price_round_half_even_in_double(spark):
    df = one_col(spark, [0.125, 1.015, 2.675, None], "double")
    assert [r[0] for r in df.select(price_round(F.col("v"))).collect()] == [0.12, 1.01, 2.68, None]


def test_metric_labels():
    assert metric_label_value("50-Day_Moving_Average") == "50-Day Moving Average"
    assert metric_label_value("PE_Ratio_Trailing") == "Pe Ratio Trailing"
    assert metric_label_value("Return_on_Assets") == "Return On Assets"
    assert metric_label_value("EPS_Trailing") == "Eps Trailing"


def test_symbol_normalisation(spark):
    # Inputs as a person might type them, made up for the test.
    values = ["  zqtx\t", "\nZqTx \n", "", "   ", None, "ｚｑｔｘ", "a' or 1=1 --", "brk/w"]
    df = one_col(spark, values, "string")
    got = [r[0] for r in df.select(normalize_symbol(F.col("v"))).collect()]
    assert got == ["ZQTX", "ZQTX", None, None, None, "ｚｑｔｘ".upper(), "A' OR 1=1 --", "BRK/W"]
    assert [normalize_symbol_value(v) for v in values] == got


def test_trade_date_ignores_offset_and_session_zone(spark):
    values = ["2024-03-08 00:00:00-05:00", "2024-03-11 00:00:00-04:00", "2024-03-11 00:00:00+09:00", "junk"]
    df = one_col(spark, values, "string")
    for zone in ["UTC", "America/New_York", "Asia/Tokyo"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        rows = df.select(trade_date_of(F.col("v")).cast("string"), bar_instant_of(F.col("v"))).collect()
        assert [r[0] for r in rows] == ["2024-03-08", "2024-03-11", "2024-03-11", None]
        assert rows[3][1] is None
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    inst = df.select(bar_instant_of(F.col("v")).cast("string")).collect()
    assert inst[1][0] == "2024-03-11 04:00:00"
    assert inst[2][0] == "2024-03-10 15:00:00"
