"""The overview page: month-over-month figures, inventory and pending
figures, and alerts, each computed as one row.

All inputs are stacked into one frame and reduced by a single global
aggregate, so the page is one job with no joins, whatever the data size.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.labels import STOCK_STATUSES
from storelens.functions.metrics import round_ratio
from storelens.functions.parsing import MONEY, utc_date
from storelens.operators.revenue import month_over_month_columns, month_period, with_changes

OVERVIEW_COLUMNS = [
    "revenue_current",
    "revenue_previous",
    "revenue_change_pct",
    "orders_current",
    "orders_previous",
    "orders_change_pct",
    "aov_current",
    "aov_previous",
    "aov_change_pct",
    "variants",
    "out_of_stock",
    "critical",
    "inventory_value",
    "pending_value",
    "unconverted_customers",
]


def overview_figures(
    orders: DataFrame, inventory: DataFrame, unconverted: DataFrame, as_of: str | datetime | None = None
) -> DataFrame:
    """One row: this month against last month (revenue, orders, mean daily
    order value, changes), inventory counts and value, the pending payment
    amount and the number of unconverted customers.

    Orders are reduced once, to one row per (UTC day, payment status) for the
    paid and pending statuses; paid rows are the daily revenue rows and
    pending rows sum to the pending amount, so the orders' version choice
    runs once for the whole page.
    """
    out, crit = STOCK_STATUSES[0], STOCK_STATUSES[1]
    status = F.col("payment_status")
    by_day = (
        orders.where(status.isin("paid", "pending"))
        .groupBy(utc_date("created_at").alias("date"), "payment_status")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total").cast(MONEY).alias("amount"))
    )
    paid = status == F.lit("paid")
    day_rows = by_day.select(
        F.when(paid, month_period(F.col("date"), as_of)).alias("period"),
        F.when(paid, F.col("amount")).alias("revenue"),
        F.when(paid, F.col("n")).alias("total_orders"),
        F.when(paid, round_ratio("amount", "n")).alias("avg_order_value"),
        F.when(status == F.lit("pending"), F.col("amount")).alias("pending"),
    )
    stacked = (
        day_rows.unionByName(
            inventory.select(F.lit(1).alias("variant"), "stock_status", "inventory_value"),
            allowMissingColumns=True,
        )
        .unionByName(unconverted.select(F.lit(1).alias("unconverted")), allowMissingColumns=True)
    )
    totals = stacked.agg(
        *month_over_month_columns(),
        F.coalesce(F.sum("variant"), F.lit(0)).cast("bigint").alias("variants"),
        F.count_if(F.col("stock_status") == F.lit(out)).alias("out_of_stock"),
        F.count_if(F.col("stock_status") == F.lit(crit)).alias("critical"),
        F.coalesce(F.sum("inventory_value"), F.lit(0)).cast(MONEY).alias("inventory_value"),
        F.coalesce(F.round(F.sum("pending"), 2), F.lit(0)).cast(MONEY).alias("pending_value"),
        F.coalesce(F.sum("unconverted"), F.lit(0)).cast("bigint").alias("unconverted_customers"),
    )
    extra = ["variants", "out_of_stock", "critical", "inventory_value", "pending_value", "unconverted_customers"]
    return with_changes(totals, *extra)


def overview_alerts(figures: DataFrame) -> DataFrame:
    """One row per fired alert, from ``overview_figures``: stock outages
    (error), critical stock and pending payments (warnings), unconverted
    customers (info), or an all-clear when the first three are all zero.
    The all-clear and the info alert can fire together."""
    rules = [
        ("out_of_stock", "error", F.col("out_of_stock"), F.col("out_of_stock") > 0),
        ("critical_stock", "warning", F.col("critical"), F.col("critical") > 0),
        ("pending_payments", "warning", F.col("pending_value"), F.col("pending_value") > 0),
        ("unconverted_customers", "info", F.col("unconverted_customers"), F.col("unconverted_customers") > 0),
        (
            "all_clear",
            "success",
            F.lit(0),
            (F.col("out_of_stock") == 0) & (F.col("critical") == 0) & (F.col("pending_value") == 0),
        ),
    ]
    alerts = F.array(
        *[
            F.struct(
                F.lit(name).alias("alert"),
                F.lit(severity).alias("severity"),
                value.cast(MONEY).alias("value"),
                fired.alias("fired"),
            )
            for name, severity, value, fired in rules
        ]
    )
    fired = figures.select(F.explode(F.filter(alerts, lambda a: a["fired"])).alias("a"))
    return fired.select("a.alert", "a.severity", "a.value")
