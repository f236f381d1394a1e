"""Reading landed pages: JSON array pages, JSON Lines, Parquet folders, and
what happens to malformed pages and error bodies."""

from __future__ import annotations

import json
import os

import pytest

from storelens.operators.quarantine import quarantine
from storelens.plans import reports
from storelens.sources.landing import landed_path, read_landed, read_landed_optional


def test_json_array_pages_concatenate(spark, scratch):
    folder = os.path.join(scratch, "zone", "shop_orders")
    os.makedirs(folder)
    # two made-up pages of the store's order listing
    pages = [
        [{"id": 1, "payment_status": "paid", "total": "1.00", "landed_at": "2024-06-01T00:00:00Z"},
         {"id": 2, "payment_status": "paid", "total": 2, "landed_at": "2024-06-01T00:00:00Z"}],
        [{"id": 3, "payment_status": "pending", "total": "3", "landed_at": "2024-06-01T00:00:00Z"}],
    ]
    for i, page in enumerate(pages):
        with open(os.path.join(folder, f"page-{i}.json"), "w") as out:
            json.dump(page, out)
    raw = read_landed(spark, os.path.join(scratch, "zone"), "shop_orders", multi_line=True)
    assert sorted(r["id"] for r in raw.collect()) == [1, 2, 3]
    assert sorted(r["total"] for r in raw.collect()) == ["1.00", "2", "3"]


def test_malformed_page_aborts_the_read(spark, scratch):
    zone = os.path.join(scratch, "zone")
    os.makedirs(zone)
    with open(os.path.join(zone, "shop_orders.jsonl"), "w") as out:
        out.write('{"id": 1, "landed_at": "2024-06-01T00:00:00Z"}\n{"id": 2, "total": \n')  # truncated on purpose
    with pytest.raises(Exception):
        read_landed(spark, zone, "shop_orders").collect()


def test_error_body_lands_as_null_record_and_is_quarantined(spark, scratch):
    zone = os.path.join(scratch, "zone")
    os.makedirs(zone)
    with open(os.path.join(zone, "shop_orders.jsonl"), "w") as out:
        # a made-up error body saved by a failed page request, then a good record
        out.write('{"code": 404, "message": "Not Found", "landed_at": "2024-06-01T00:00:00Z"}\n')
        out.write('{"id": 7, "payment_status": "paid", "total": "5", "landed_at": "2024-06-01T00:00:00Z"}\n')
    raw = read_landed(spark, zone, "shop_orders")
    assert [r["reason"] for r in quarantine(raw, "shop_orders").collect()] == ["missing_id"]
    assert [r["order_id"] for r in reports.orders_table(spark, zone).collect()] == ["7"]


def test_absent_tables(spark, scratch):
    assert landed_path(spark, scratch, "shop_orders") is None
    assert read_landed_optional(spark, scratch, "ad_insights") is None
    assert reports.cart_report(spark, scratch).count() == 0
    with pytest.raises(FileNotFoundError):
        read_landed(spark, scratch, "shop_orders")


def test_parquet_folder_of_runs(spark, sample_dir, scratch):
    zone = os.path.join(scratch, "zone")
    raw = spark.read.parquet(os.path.join(sample_dir, "shop_orders.parquet"))
    raw.repartition(3, "landed_at").write.parquet(os.path.join(zone, "shop_orders"))
    assert landed_path(spark, zone, "shop_orders")[1] == "parquet"
    assert read_landed(spark, zone, "shop_orders").count() == raw.count()
