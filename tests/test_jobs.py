"""Write jobs, run merges and streams: tables replaced only after success,
reruns changing nothing, any grouping of landing runs and any micro-batching
giving the same table as a full load."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pytest

from compare import diff, duck_connection
from landing import write_runs, write_zone
from storelens.plans import jobs, reports
from storelens.plans.report_sql import REFERENCE_SQL
from storelens.sources.csv import read_csv_text, write_csv
from storelens.sources.tables import ChangeTable, VersionedTable, read_table, replace_table


def test_replace_keeps_old_table_on_empty_result(spark, scratch):
    path = os.path.join(scratch, "t")
    assert replace_table(spark, path, spark.range(3)) == 3
    assert replace_table(spark, path, spark.range(0)) is None
    assert read_table(spark, path).count() == 3
    assert replace_table(spark, path, spark.range(0), skip_empty=False) == 0
    assert read_table(spark, path).count() == 0


def test_earlier_result_stays_readable_until_trimmed(spark, scratch):
    path = os.path.join(scratch, "t")
    replace_table(spark, path, spark.range(1))
    first = read_table(spark, path)
    replace_table(spark, path, spark.range(2))
    replace_table(spark, path, spark.range(3))
    assert first.count() == 1
    VersionedTable(spark, path).trim(keep=2)
    assert sorted(name for name in os.listdir(path) if name.startswith("v=")) == ["v=00000002", "v=00000003"]
    assert read_table(spark, path).count() == 3


def test_uncommitted_version_is_invisible(spark, scratch):
    path = os.path.join(scratch, "t")
    replace_table(spark, path, spark.range(2))
    table = VersionedTable(spark, path)
    spark.range(5).write.parquet(table.version_path(2))  # written, never committed
    assert table.current_version() == 1
    assert read_table(spark, path).count() == 2


def test_refresh_twice_leaves_tables_unchanged(spark, sample_dir, scratch):
    first = dict(jobs.warehouse_refresh(spark, sample_dir, scratch).collect())
    orders_v1 = read_table(spark, os.path.join(scratch, "orders")).collect()
    second = dict(jobs.warehouse_refresh(spark, sample_dir, scratch).collect())
    assert first == second
    assert diff(read_table(spark, os.path.join(scratch, "orders")).collect(), orders_v1) == ""
    con = duck_connection(sample_dir)
    assert diff(list(first.items()), con.sql(REFERENCE_SQL["warehouse_refresh"]).fetchall()) == ""


def test_refresh_can_skip_ads_and_events(spark, sample_dir, scratch):
    rows = dict(jobs.warehouse_refresh(spark, sample_dir, scratch, with_ads=False, with_events=False).collect())
    assert set(rows) == {"orders", "products", "customers", "abandoned_carts"}


def test_carts_load_without_checkouts_is_empty(spark, scratch):
    zone = write_zone(os.path.join(scratch, "zone"), {"shop_orders": []})
    assert jobs.abandoned_carts_load(spark, zone, os.path.join(scratch, "wh")).count() == 0


def test_orders_append_skips_runs_already_appended(spark, sample_dir, scratch):
    table = os.path.join(scratch, "history")
    once = jobs.orders_append(spark, sample_dir, table).count()
    twice = jobs.orders_append(spark, sample_dir, table).count()
    raw = spark.read.parquet(os.path.join(sample_dir, "shop_orders.parquet")).where("id is not null").count()
    assert once == twice == raw


# Order records of three landing runs, made up for the test: order 1 turns
# from pending to paid to refunded, order 2 repeats within a run, order 3
# lands late, order 4 has no id.
RUNS = [
    ("2024-06-01T00:00:00Z", [
        {"id": 1, "created_at": "2024-05-31T10:00:00Z", "payment_status": "pending", "total": "10.00"},
        {"id": 2, "created_at": "2024-05-31T11:00:00-0300", "payment_status": "paid", "total": "20.005",
         "customer": {"id": 7, "email": "\tBuyer@Example.com "}},
        {"id": 2, "created_at": "2024-05-31T11:00:00-0300", "payment_status": "paid", "total": "20.005",
         "customer": {"id": 7, "email": "\tBuyer@Example.com "}},
        {"id": None, "total": None},
    ]),
    ("2024-06-01T04:00:00Z", [
        {"id": 1, "created_at": "2024-05-31T10:00:00Z", "payment_status": "paid", "total": "10.00"},
    ]),
    ("2024-06-20T08:00:00Z", [
        {"id": 1, "created_at": "2024-05-31T10:00:00Z", "payment_status": "refunded", "total": "10.00"},
        {"id": 3, "created_at": "2024-06-01T00:00:00Z", "payment_status": "paid", "total": "5"},
    ]),
]


@pytest.fixture()
def run_zone(scratch):
    zone = os.path.join(scratch, "zone")
    write_runs(zone, "shop_orders", RUNS)
    return zone


def _expected_orders(spark, zone):
    return reports.orders_table(spark, zone).collect()


def test_leads_csv_round_trip_keeps_spaces_quotes_and_accents(spark, scratch):
    path = os.path.join(scratch, "leads")
    # made-up contacts with commas, quotes, padding and accents
    leads = spark.createDataFrame(
        [
            (" José, \"Pepe\" ", "  pepe@example.com", "Sin compras", "0.00"),
            (None, "x@example.com ", "Carrito abandonado", "1.50"),
            ("", "línea\nnueva@example.com", "Sin compras", "0.00"),
        ],
        "name string, email string, origen string, monto string",
    ).repartition(2)
    jobs.export_leads(spark, leads, path)
    back = jobs.read_csv_text(spark, path, jobs.LEAD_CSV_COLUMNS).collect()
    assert sorted(map(tuple, back), key=str) == sorted(map(tuple, leads.collect()), key=str)
    parts = [f for f in sorted(os.listdir(path)) if f.startswith("part-")]
    texts = [open(os.path.join(path, f), encoding="utf-8").read() for f in parts]
    assert all(t.startswith("name,email,origen,monto\n") for t in texts)
    body = "".join(texts)
    assert '" José, ""Pepe"" ","  pepe@example.com",Sin compras,0.00' in body
    assert ',"x@example.com ",Carrito abandonado,1.50' in body
    assert '"","línea\nnueva@example.com"' in body


@pytest.mark.parametrize("rows", [0, 6])
def test_csv_files_have_one_header_under_a_record_limit(spark, scratch, rows):
    path = os.path.join(scratch, "numbers")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "2")
    try:
        write_csv(spark.range(0, rows, 1, 2), path)
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    files = [open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.startswith("part-")]
    texts = [text for text in files if text]
    assert texts and all(text.startswith("id\n") and text.count("id") == 1 for text in texts)
    assert sorted(int(row["id"]) for row in read_csv_text(spark, path, ["id"]).collect()) == list(range(rows))


def test_quarantine_lists_bad_records(spark, scratch):
    zone = write_zone(os.path.join(scratch, "zone"), {
        # made-up malformed records
        "shop_orders": [{"id": None}, {"id": 5, "total": "12,50"}, {"id": 6, "total": "1.5"}],
        "ad_insights": [{"campaign_id": "9", "date_start": "2024-13-01"}, {"campaign_id": "9", "date_start": "2024-01-01", "ctr": "x"}],
    })
    found = jobs.raw_quarantine(spark, zone, os.path.join(scratch, "q")).collect()
    rows = sorted(((r["source"], r["record_id"], r["reason"]) for r in found), key=str)
    assert rows == sorted([("ad_insights", "9", "bad_date"), ("ad_insights", "9", "bad_number"),
                           ("shop_orders", "5", "bad_number"), ("shop_orders", None, "missing_id")], key=str)
    assert [r["order_id"] for r in reports.orders_table(spark, zone).collect()] == ["6"]


def test_outbox_batches_cover_every_event_once(spark, sample_dir, scratch):
    from storelens.operators.events import event_batches

    events = reports.purchase_events(spark, sample_dir, as_of="2024-07-01T00:00:00Z")
    n = events.count()
    assert n > 5
    batches = event_batches(events, batch_size=4, shards=3).collect()
    ids = [i for b in batches for i in b["event_ids"]]
    assert sorted(ids) == sorted(r["event_id"] for r in events.collect())
    assert all(1 <= b["event_count"] <= 4 and b["event_count"] == len(b["event_ids"]) for b in batches)
    for b in batches:
        assert [e["event_id"] for e in json.loads(b["payload"])] == b["event_ids"]


def test_order_versions_counts(spark, run_zone):
    rows = {r["order_id"]: r for r in reports.order_versions(spark, run_zone).collect()}
    assert (rows["1"]["landings"], rows["1"]["versions"], rows["1"]["changed"]) == (3, 3, True)
    assert (rows["2"]["landings"], rows["2"]["versions"], rows["2"]["changed"]) == (2, 1, False)
    assert rows["1"]["last_payment_status"] == "refunded"


def _files(folder: str) -> dict[str, float]:
    found = [os.path.join(where, name) for where, _, names in os.walk(folder) for name in names]
    return {path: os.stat(path).st_mtime_ns for path in found}


def test_unfinished_change_set_is_invisible(spark, scratch):
    table = ChangeTable(spark, os.path.join(scratch, "t"))
    table.append({"data": spark.range(2)})
    spark.range(5).write.parquet(os.path.join(table.path, "change-00000002", "data"))  # a writer that stopped
    assert table.read("data").count() == 2
    table.append({"data": spark.range(3)})
    assert table.read("data").count() == 5


def test_reports_over_warehouse_tables_equal_reports_over_landed_records(spark, sample_dir, scratch):
    from storelens.operators import customers as cust_ops
    from storelens.operators import inventory as inv_ops
    from storelens.operators import revenue as rev_ops
    from storelens.sources.schemas import WAREHOUSE

    jobs.refresh(spark, sample_dir, scratch, with_events=False)

    def table(name):
        return read_table(spark, os.path.join(scratch, name), WAREHOUSE[name])

    pairs = [
        (rev_ops.daily_revenue(table("orders")), reports.daily_revenue(spark, sample_dir)),
        (cust_ops.customer_segments(table("customers")), reports.customer_segments(spark, sample_dir)),
        (inv_ops.inventory_kpis(inv_ops.inventory_status(table("products"))), reports.inventory_kpis(spark, sample_dir)),
        (cust_ops.cart_report(table("abandoned_carts")), reports.cart_report(spark, sample_dir)),
    ]
    for from_tables, from_landing in pairs:
        assert diff(from_tables.collect(), from_landing.collect()) == ""


def test_refund_activity_counts_refunds_after_payment(spark, run_zone):
    # order 1 was paid on 1 June and refunded on the 20 June landing
    rows = [tuple(r) for r in reports.refund_activity(spark, run_zone).collect()]
    assert [(d.isoformat(), n, v) for d, n, v in rows] == [("2024-06-20", 1, Decimal("10.00"))]
