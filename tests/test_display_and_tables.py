"""Display labels, warehouse views and outbox delivery."""

from __future__ import annotations

import os

import pytest

from storelens.functions.display import change_label, date_label, money_label, pct_label, ratio_label, relabel
from storelens.plans import jobs, reports, warehouse
from storelens.sources.tables import register_tables


def test_labels(spark):
    df = spark.createDataFrame(
        [(1234.5, 0.25, 12.345, 4.0, "2024-03-05"), (None, -3.05, None, None, None), (-1235.5, None, None, None, None)],
        "money double, change double, pct double, ratio double, day string",
    )
    rows = df.select(
        money_label("money").alias("m"),
        change_label("change").alias("c"),
        pct_label("pct").alias("p"),
        ratio_label("ratio").alias("r"),
        date_label(df["day"].cast("date")).alias("d"),
    ).collect()
    assert tuple(rows[0]) == ("$1,234", "+0.3%", "12.35%", "4.00x", "05/03/2024")  # the pages round halves to even
    assert tuple(rows[1]) == (None, "-3.1%", None, None, None)
    assert rows[2]["m"] == "$-1,236"


def test_relabel_keeps_unknown_columns(spark):
    df = spark.createDataFrame([(1, 2)], "revenue int, other int")
    assert relabel(df, "daily_revenue").columns == ["Ingresos", "other"]


def test_register_tables_reads_current_versions(spark, sample_dir, scratch):
    jobs.refresh(spark, sample_dir, scratch, with_events=False)
    names = register_tables(spark, scratch)
    assert "orders" in names
    got = spark.sql("SELECT count(*) AS n FROM orders").first()["n"]
    assert got == jobs.orders_load(spark, sample_dir, os.path.join(scratch, "again")).count()


def test_send_batches_calls_sender_per_batch(spark, sample_dir, scratch):
    outbox = jobs.purchase_event_outbox(spark, sample_dir, os.path.join(scratch, "outbox"), as_of="2024-07-01T00:00:00Z", batch_size=5)
    sent = spark.sparkContext.accumulator(0)

    def send(batch_id, payload):
        assert payload.startswith("[")
        sent.add(1)

    jobs.send_batches(outbox, send)
    assert sent.value == outbox.count()


def test_shuffle_partitions_grow_with_landed_bytes(spark, data_root):
    from storelens.session import landed_bytes, shuffle_partitions_for

    small = landed_bytes(spark, os.path.join(data_root, "sf0.001"))
    large = landed_bytes(spark, os.path.join(data_root, "sf0.1"))
    assert 0 < small < large
    assert shuffle_partitions_for(spark, os.path.join(data_root, "sf0.1"), target_bytes=1024 * 1024) > 8
    assert shuffle_partitions_for(spark, os.path.join(data_root, "sf0.001")) == 8


def test_analysts_statement_sees_only_the_warehouse(spark, sample_dir, scratch):
    spark.range(1).createOrReplaceTempView("orders")
    got = warehouse.warehouse_sql(spark, sample_dir, sql="WITH o AS (SELECT * FROM orders) SELECT count(*) AS n, 1 AS n FROM o; ", warehouse_dir=scratch)
    assert tuple(got.first()) == (jobs.orders_load(spark, sample_dir).count(), 1)
    assert spark.table("orders").count() == 1
    spark.catalog.dropTempView("orders")
    with pytest.raises(Exception, match="(?i)syntax"):
        warehouse.query_tables(spark, scratch, "CREATE TABLE t AS SELECT 1")


def test_monthly_summary_equals_the_reports(spark, small_dir):
    summary = {row["month"]: row for row in warehouse.warehouse_sql(spark, small_dir).collect()}
    revenue = {row["month"]: row["revenue"] for row in reports.monthly_revenue(spark, small_dir).collect() if row["month"]}
    assert {month: row["revenue"] for month, row in summary.items() if row["revenue"]} == revenue
    registered = {row["cohort"]: row["customers"] for row in reports.customer_cohorts(spark, small_dir).collect() if row["cohort"]}
    assert {month: row["new_customers"] for month, row in summary.items() if row["new_customers"]} == registered


@pytest.mark.parametrize("preset", ["this_month", "last_90_days"])
def test_revenue_page_holds_the_reports(spark, small_dir, preset):
    page = reports.revenue_page(spark, small_dir, preset=preset).collect()
    value = {(row["section"], row["item"], row["heading"]): row["value"] for row in page}
    kpis = reports.revenue_kpis(spark, small_dir, preset=preset).first()
    daily = reports.daily_revenue_in_period(spark, small_dir, preset=preset).collect()
    expected = {
        ("KPI", "", "Ingresos del período"): kpis["revenue"], ("KPI", "", "Total Ordenes"): kpis["orders"],
        ("KPI", "", "Ticket Promedio"): kpis["avg_order_value"], ("KPI", "", "Descuentos"): kpis["discounts"],
    }
    for row in daily:
        day = str(row["date"])
        expected[("Ingresos diarios", day, "Ingresos (ARS)")] = row["revenue"]
        for heading, column in (("Ordenes", "total_orders"), ("Ingresos", "revenue"), ("Ticket Promedio", "avg_order_value"), ("Descuentos", "total_discounts")):
            expected[("Detalle diario", day, heading)] = row[column]
    for row in reports.months_in_period(spark, small_dir, preset=preset).collect():
        expected[("Ingresos por mes", row["month"], "Ingresos (ARS)")] = row["revenue"]
    for row in reports.orders_by_status(spark, small_dir).collect():
        expected[("Ordenes por estado de pago", row["payment_status"], "Ordenes")] = row["orders"]
    assert value == {key: float(number) for key, number in expected.items()} and len(page) == len(value)
    assert list(dict.fromkeys(row["section"] for row in page)) == ["KPI", "Ingresos diarios", "Ingresos por mes", "Ordenes por estado de pago", "Detalle diario"][: 5]
    assert [row["item"] for row in page if row["section"] == "Detalle diario"][::4] == [str(row["date"]) for row in daily]
    assert {row["heading"]: row["shown"] for row in page if row["shown"]}["Ingresos del período"] == f"${kpis['revenue']:,.0f}"
    assert reports.revenue_page(spark, small_dir, "2010-01-01T00:00:00Z").count() == 0
