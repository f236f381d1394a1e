"""Column helpers on small rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from storelens.functions import (
    count_value,
    email_hash,
    is_plain_number,
    money_value,
    parse_time,
    period_bounds,
    rate_value,
    round_ratio,
    spend_tier,
    stock_badge,
    stock_status,
    text_or_empty,
    utc_date,
    variant_label,
)
from storelens.operators.quarantine import rejection_reason


def test_typing_helpers(spark):
    df = spark.createDataFrame(
        [("2024-02-29T22:30:00-0300", "123.405", "1.2345675", "7", None),
         ("2024-01-01 10:00:00", "", None, "", "x"),
         (None, "abc", "-0.0000005", "-3", "")],
        "t string, m string, r string, c string, s string",
    )
    rows = df.select(
        parse_time("t").alias("t"), money_value("m").alias("m"), rate_value("r").alias("r"),
        count_value("c").alias("c"), text_or_empty("s").alias("s"), is_plain_number("m").alias("ok"),
        utc_date(parse_time("t")).alias("d"),
    ).collect()
    assert rows[0]["t"] == dt.datetime(2024, 3, 1, 1, 30) and rows[0]["d"] == dt.date(2024, 3, 1)
    assert (rows[0]["m"], rows[0]["r"], rows[0]["c"], rows[0]["s"], rows[0]["ok"]) == (
        Decimal("123.41"), Decimal("1.234568"), 7, "", True)
    assert (rows[1]["t"], rows[1]["m"], rows[1]["r"], rows[1]["c"], rows[1]["ok"]) == (None, Decimal("0.00"), Decimal("0.000000"), 0, False)
    assert (rows[2]["m"], rows[2]["r"], rows[2]["c"]) == (None, Decimal("-0.000001"), -3)


def test_labels_and_ratios(spark):
    df = spark.createDataFrame(
        [(Decimal("0"), 0, Decimal("10.01"), 3), (Decimal("-5"), -1, Decimal("-10.01"), 3),
         (Decimal("200000"), 5, Decimal("1"), 0), (Decimal("49999.99"), 2, Decimal("0.05"), 2)],
        "spent decimal(18,2), stock long, num decimal(18,2), den long",
    )
    rows = df.select(
        spend_tier("spent").alias("tier"), stock_status("stock").alias("st"),
        stock_badge(stock_status("stock")).alias("badge"), round_ratio("num", "den").alias("q"),
    ).collect()
    assert [r["tier"] for r in rows] == ["Sin compras", "Bajo (< $50k)", "Alto (> $200k)", "Bajo (< $50k)"]
    assert [r["st"] for r in rows] == ["Sin Stock", "Stock Critico", "OK", "Stock Critico"]
    assert rows[0]["badge"] == "🔴 Sin Stock"
    assert [r["q"] for r in rows] == [Decimal("3.34"), Decimal("-3.34"), None, Decimal("0.03")]


def test_hash_and_variant_label(spark):
    df = spark.createDataFrame(
        [(" Buyer@Example.COM\t", [{"es": "M"}, {"es": "", "en": "Blue"}, {}]), ("", None), (None, [])],
        "e string, v array<map<string,string>>",
    )
    rows = df.select(email_hash("e").alias("h"), variant_label("v").alias("l")).collect()
    import hashlib

    assert rows[0]["h"] == hashlib.sha256(b"buyer@example.com").hexdigest()
    assert rows[0]["l"] == "M, Blue, "
    assert (rows[1]["h"], rows[1]["l"], rows[2]["h"], rows[2]["l"]) == (None, "", None, "")


def test_period_presets_across_year_end_and_leap_day():
    assert period_bounds("last_month", "2024-01-10T00:00:00Z") == (dt.date(2023, 12, 1), dt.date(2023, 12, 31))
    assert period_bounds("last_month", "2024-03-01T00:00:00Z") == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))
    assert period_bounds("last_7_days", "2024-03-01T00:00:00Z") == (dt.date(2024, 2, 23), dt.date(2024, 3, 1))
    assert period_bounds("this_year", "2024-06-20T12:00:00Z") == (dt.date(2024, 1, 1), dt.date(2024, 6, 20))
    assert period_bounds("all", "2024-06-20T12:00:00Z") == (None, dt.date(2024, 6, 20))
    import pytest

    with pytest.raises(ValueError):
        period_bounds("fortnight", "2024-06-20T12:00:00Z")


def test_rejection_reason_column(spark):
    df = spark.createDataFrame([(None, "1"), (1, "1,5"), (2, "2.5")], "id long, total string").select(
        "*", F.lit(None).cast("string").alias("subtotal"), F.lit(None).cast("string").alias("discount")
    )
    assert [r["why"] for r in df.select(rejection_reason("shop_orders").alias("why")).collect()] == [
        "missing_id", "bad_number", None]
