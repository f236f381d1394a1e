"""State kept between runs: landing runs that arrive late, and time windows
that move on. All records are made up for the tests."""

from __future__ import annotations

import os

import pytest

from compare import diff
from landing import write_runs, write_zone
from storelens.functions.parsing import count_value_sql, is_plain_number_sql, parse_time_sql
from storelens.operators.events import event_batches
from storelens.plans import reports

ORDER = {"created_at": "2024-06-10T00:00:00Z", "payment_status": "paid", "total": "5"}
EARLY = ("2024-06-11T00:00:00Z", [{"id": 1, **ORDER}])
LATER = ("2024-06-12T00:00:00Z", [{"id": 2, **ORDER}])


def test_refund_after_a_refund_and_a_payment(spark, scratch):
    states = (("2024-06-01", "refunded"), ("2024-06-02", "paid"), ("2024-06-03", "refunded"))
    runs = [(f"{day}T00:00:00Z", [{"id": 1, **ORDER, "payment_status": status}]) for day, status in states]
    write_runs(scratch, "shop_orders", runs)
    assert [(str(row["date"]), row["refunds"]) for row in reports.refund_activity(spark, scratch).collect()] == [("2024-06-03", 1)]


def test_ads_reports_without_ads(spark, scratch):
    zone = write_zone(scratch, {"shop_orders": [{"id": 1, **ORDER}]})
    assert reports.ads_detail(spark, zone).count() == reports.daily_roas(spark, zone).count() == 0
    assert reports.ads_kpis(spark, zone).count() == 1


def test_text_must_match_to_its_end(spark):
    times = ("2024-06-10T00:00:00Z", "2024-06-10t00:00:00z", "2024-06-10T00:00:00Z\n")
    frame = spark.createDataFrame([(time,) for time in times], "c string")
    assert [row[0] is None for row in frame.selectExpr(parse_time_sql("c")).collect()] == [False, True, True]
    counts = spark.createDataFrame([("7",), ("9" * 20,)], "c string")
    assert [row[0] for row in counts.selectExpr(count_value_sql("c")).collect()] == [7, None]
    numbers = spark.createDataFrame([("5",), ("5\n",)], "c string")
    assert [row[0] for row in numbers.selectExpr(is_plain_number_sql("c")).collect()] == [True, False]


def test_batch_ids_are_keys_beyond_ten_thousand_buckets(spark):
    events = spark.range(3000).selectExpr("cast(id as string) event_id", "id event_time")
    batches = event_batches(events, shards=200_000)
    assert batches.select("batch_id").distinct().count() == batches.count() > 2900
