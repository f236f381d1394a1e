"""A key holding a large share of all rows: one order landed a thousand
times, one walk-in customer on most orders. Results must stay exact; the
plan reduces repeats before the shuffle (see test_plans)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from storelens.operators import customers as cust_ops
from storelens.operators import revenue as rev_ops
from storelens.operators.loads import load_orders
from storelens.sources.schemas import RAW_ORDERS

BASE = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)


def test_hot_order_and_hot_customer(spark):
    rows = []
    # made-up data: order 1 re-landed 1,000 times, the last landing refunded
    for i in range(1000):
        status = "refunded" if i == 999 else "paid"
        rows.append((1, "2024-05-31T10:00:00Z", None, None, status, None, "10.00", None, None, "ARS",
                     (1, "Venta Mostrador", ""), BASE + dt.timedelta(minutes=i)))
    # 2,000 other orders, most of them on the same walk-in customer
    for oid in range(2, 2002):
        cust = (1, "Venta Mostrador", "") if oid % 10 else (oid, f"c{oid}", f"c{oid}@example.com")
        rows.append((oid, "2024-05-30T10:00:00Z", None, None, "paid", None, "1.50", None, None, "ARS", cust, BASE))
    raw = spark.createDataFrame(rows, RAW_ORDERS).repartition(8)
    orders = load_orders(raw, "2024-06-20T12:00:00Z")
    assert orders.count() == 2001
    hot = orders.where("order_id = '1'").first()
    assert hot["payment_status"] == "refunded"
    daily = {r["date"].isoformat(): (r["total_orders"], r["revenue"]) for r in rev_ops.daily_revenue(orders).collect()}
    assert daily == {"2024-05-30": (2000, Decimal("3000.00"))}
    customers = spark.createDataFrame([("1", Decimal("5"))], "customer_id string, total_spent decimal(18,2)")
    rec = cust_ops.customer_spend_reconciliation(customers, rev_ops.paid_orders(orders)).first()
    walk_in = sum(1 for oid in range(2, 2002) if oid % 10)
    assert (rec["paid_orders"], rec["paid_revenue"]) == (walk_in, Decimal("1.50") * walk_in)
