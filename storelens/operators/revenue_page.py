"""The revenue page as readers see it: every figure under its heading."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.display import DISPLAY_NAMES, money_label
from storelens.functions.metrics import round_ratio
from storelens.functions.parsing import MONEY, utc_date
from storelens.operators.revenue import PAID, filter_period, months_in_period, revenue_kpis

HEADINGS = DISPLAY_NAMES["daily_revenue"]
IN_PESOS = "Ingresos (ARS)"


def days_by_status(orders: DataFrame) -> DataFrame:
    """Orders, value and discounts per UTC day and payment status: all that the
    page needs, in one pass over the orders."""
    return orders.groupBy(utc_date("created_at").alias("date"), "payment_status").agg(
        F.count("*").alias("total_orders"),
        F.sum("total").cast(MONEY).alias("revenue"),
        F.sum("discount").cast(MONEY).alias("total_discounts"),
    )


def _figures(rows: DataFrame, section: int, item: Column, figures: dict[str, Column], order: Column | None = None) -> DataFrame:
    """One row per figure of each of the rows."""
    cells = [
        F.struct(F.lit(heading).alias("heading"), F.lit(i).alias("place"), value.cast("double").alias("value"), money_label(value).alias("shown"))
        for i, (heading, value) in enumerate(figures.items())
    ]
    order = F.lit(0) if order is None else order
    return rows.select(F.lit(section).alias("section"), order.alias("row"), item.cast("string").alias("item"), F.inline(F.array(*cells)))


def revenue_page(days: DataFrame, preset: str, as_of: str | datetime | None = None) -> DataFrame:
    """Headline figures, revenue per day and month, orders per payment status and
    daily detail of a period, from ``days_by_status``. Without paid orders in the
    period the page is empty."""
    daily = filter_period(days.where(F.col("payment_status") == F.lit(PAID)), preset, as_of)
    daily = daily.withColumn("avg_order_value", round_ratio("revenue", "total_orders"))
    if daily.isEmpty():
        return daily.sparkSession.createDataFrame([], "section string, item string, heading string, value double, shown string")
    paid = days.where(F.col("payment_status") == F.lit(PAID))
    months = months_in_period(paid.groupBy(F.date_format("date", "yyyy-MM").alias("month")).agg(F.sum("revenue").alias("revenue")), preset, as_of)
    statuses = days.groupBy("payment_status").agg(F.sum("total_orders").alias("orders"))
    day = F.datediff("date", F.lit("1970-01-01"))
    detail = {heading: F.col(column) for column, heading in HEADINGS.items() if column != "date"}
    kpis = {
        "Ingresos del período": F.col("revenue"),
        "Total Ordenes": F.col("orders"),
        HEADINGS["avg_order_value"]: F.col("avg_order_value"),
        HEADINGS["total_discounts"]: F.col("discounts"),
    }
    sections = {
        "KPI": (revenue_kpis(daily), F.lit(""), kpis, None),
        "Ingresos diarios": (daily, F.col("date"), {IN_PESOS: F.col("revenue")}, day),
        "Ingresos por mes": (months, F.col("month"), {IN_PESOS: F.col("revenue")}, F.regexp_replace("month", "-", "").cast("int")),
        "Ordenes por estado de pago": (statuses, F.col("payment_status"), {HEADINGS["total_orders"]: F.col("orders")}, None),
        "Detalle diario": (daily, F.col("date"), detail, -day),
    }
    page = None
    for number, parts in enumerate(sections.values(), 1):
        rows = _figures(parts[0], number, *parts[1:])
        page = rows if page is None else page.unionByName(rows)
    shown = F.when(F.col("heading") == "Total Ordenes", F.col("value").cast("long").cast("string")).otherwise(F.col("shown"))
    ordered = page.orderBy("section", "row", F.col("item").asc_nulls_last(), "place")
    return ordered.select(
        F.element_at(F.array(*map(F.lit, sections)), F.col("section")).alias("section"),
        "item", "heading", "value",
        F.when(F.col("section") == 1, shown).alias("shown"),
    )
