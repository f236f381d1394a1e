"""Revenue reports over the typed orders table.

Every function takes the orders table (or a report derived from it) and
returns a lazy DataFrame. Daily and monthly aggregates are hash aggregates
with map-side partial sums; money stays decimal so totals do not depend on
partitioning. Period filters are date literals applied after aggregation, as
the reports define periods over aggregated days and whole months.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.metrics import pct_change, round_ratio, share_of
from storelens.functions.parsing import MONEY, utc_date
from storelens.functions.periods import in_period, month_start, previous_month, today_of

PAID = "paid"


def paid_orders(orders: DataFrame) -> DataFrame:
    """Orders that count as revenue: payment status exactly ``paid``.

    The order status is ignored, so a cancelled but paid order counts.
    """
    return orders.where(F.col("payment_status") == F.lit(PAID))


def daily_sales(orders: DataFrame) -> DataFrame:
    """Unrounded paid revenue and paid order count per UTC day."""
    return (
        paid_orders(orders)
        .groupBy(utc_date("created_at").alias("date"))
        .agg(F.sum("total").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("orders"))
    )


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Paid orders per UTC day: order count, revenue, average order value
    (rounded half away from zero) and discounts. Orders with an unknown
    creation time form one row with a NULL date."""
    days = (
        paid_orders(orders)
        .groupBy(utc_date("created_at").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("total").cast(MONEY).alias("revenue"),
            F.sum("discount").cast(MONEY).alias("total_discounts"),
        )
    )
    return days.select(
        "date",
        "total_orders",
        "revenue",
        round_ratio("revenue", "total_orders").alias("avg_order_value"),
        "total_discounts",
    )


def daily_revenue_by_currency(orders: DataFrame) -> DataFrame:
    """Paid orders per UTC day and currency (NULL currency is a group):
    order count, revenue and average order value. The other reports sum
    amounts across currencies; this one keeps them apart."""
    days = (
        paid_orders(orders)
        .groupBy(utc_date("created_at").alias("date"), "currency")
        .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("total").cast(MONEY).alias("revenue"))
    )
    return days.select(
        "date", "currency", "total_orders", "revenue", round_ratio("revenue", "total_orders").alias("avg_order_value")
    )


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Paid orders per calendar month ``yyyy-MM`` (UTC): order count, revenue
    and average order value. Unknown creation times form a NULL month."""
    months = (
        paid_orders(orders)
        .groupBy(F.date_format(utc_date("created_at"), "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("total").cast(MONEY).alias("revenue"))
    )
    return months.select(
        "month", "total_orders", "revenue", round_ratio("revenue", "total_orders").alias("avg_order_value")
    )


def orders_by_status(orders: DataFrame) -> DataFrame:
    """Count and value of all orders per exact payment status; NULL is a group."""
    return orders.groupBy("payment_status").agg(
        F.count(F.lit(1)).alias("orders"), F.round(F.sum("total"), 2).cast(MONEY).alias("value")
    )


def payment_status_share(by_status: DataFrame) -> DataFrame:
    """Each payment status's share of all orders, from ``orders_by_status``.

    The total is a window over the already aggregated status rows (a handful),
    never over orders.
    """
    everything = Window.partitionBy()
    return by_status.select(
        "payment_status", "orders", "value", share_of("orders", F.sum("orders").over(everything)).alias("share")
    )


def filter_period(df: DataFrame, preset: str, as_of: str | datetime | None = None, column: str = "date") -> DataFrame:
    """Rows whose date lies inside a period preset, bounds inclusive."""
    return df.where(in_period(F.col(column), preset, as_of))


def months_in_period(monthly: DataFrame, preset: str, as_of: str | datetime | None = None) -> DataFrame:
    """Monthly rows whose first day lies inside the period; months are shown
    whole or not at all."""
    first_day = F.to_date(F.concat(F.col("month"), F.lit("-01")), "yyyy-MM-dd")
    return monthly.where(in_period(first_day, preset, as_of))


def revenue_kpis(daily_in_period: DataFrame) -> DataFrame:
    """Headline figures over daily rows: revenue, orders and discounts (0 when
    empty) and the unweighted mean of daily average order values (NULL when
    empty), one vote per day."""
    return daily_in_period.agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("total_discounts"), F.lit(0)).cast(MONEY).alias("discounts"),
        mean_as_double("avg_order_value").alias("avg_order_value"),
    )


def mean_as_double(column: str, condition=None):
    """Unweighted mean of a decimal column as a double, from its exact sum."""
    c = F.col(column)
    if condition is not None:
        c = F.when(condition, c)
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def month_period(date: Column, as_of: str | datetime | None = None) -> Column:
    """``current`` from the first of today's month on (no end), ``previous``
    for the whole previous month, else NULL."""
    today = today_of(as_of)
    prev_start, prev_end = previous_month(today)
    return F.when(date >= F.lit(month_start(today)), F.lit("current")).when(
        date.between(F.lit(prev_start), F.lit(prev_end)), F.lit("previous")
    )


def month_split(daily: DataFrame, as_of: str | datetime | None = None) -> DataFrame:
    """Daily rows tagged ``current`` (from the first of today's month, with no
    end) or ``previous`` (the whole previous month); other rows are dropped."""
    period = month_period(F.col("date"), as_of)
    return daily.select(period.alias("period"), *daily.columns).where(F.col("period").isNotNull())


def month_over_month_columns() -> list:
    """Aggregate columns comparing the two periods of ``month_split`` rows."""
    cur = F.col("period") == F.lit("current")
    prev = F.col("period") == F.lit("previous")

    def total(c, cond, dtype):
        return F.coalesce(F.sum(F.when(cond, F.col(c))), F.lit(0)).cast(dtype)

    return [
        total("revenue", cur, MONEY).alias("revenue_current"),
        total("revenue", prev, MONEY).alias("revenue_previous"),
        total("total_orders", cur, "bigint").alias("orders_current"),
        total("total_orders", prev, "bigint").alias("orders_previous"),
        F.coalesce(mean_as_double("avg_order_value", cur), F.lit(0.0)).alias("aov_current"),
        F.coalesce(mean_as_double("avg_order_value", prev), F.lit(0.0)).alias("aov_previous"),
    ]


def with_changes(totals: DataFrame, *extra: str) -> DataFrame:
    """Add the three percentage changes and order the month-over-month
    columns, followed by any ``extra`` columns of ``totals``."""
    return totals.select(
        "revenue_current",
        "revenue_previous",
        pct_change("revenue_current", "revenue_previous").alias("revenue_change_pct"),
        "orders_current",
        "orders_previous",
        pct_change("orders_current", "orders_previous").alias("orders_change_pct"),
        "aov_current",
        "aov_previous",
        pct_change("aov_current", "aov_previous").alias("aov_change_pct"),
        *extra,
    )


def month_over_month(split: DataFrame) -> DataFrame:
    """This month against last month: revenue, orders and mean daily order
    value (0 when a period has no days), each with its percentage change
    (NULL when the previous value is 0)."""
    return with_changes(split.agg(*month_over_month_columns()))


def cumulative_revenue(split: DataFrame) -> DataFrame:
    """Running total of the current period's daily revenue.

    The window runs over at most one row per day of the period, already
    aggregated, so a single ordered partition stays small.
    """
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    current = split.where(F.col("period") == F.lit("current"))
    return current.select("date", "revenue", F.sum("revenue").over(running).cast(MONEY).alias("cumulative_revenue"))


def monthly_history(daily: DataFrame) -> DataFrame:
    """Monthly revenue and orders rolled up from daily rows (NULL date left out)."""
    return (
        daily.where(F.col("date").isNotNull())
        .groupBy(F.date_format("date", "yyyy-MM").alias("month"))
        .agg(F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("total_orders").cast("bigint").alias("orders"))
    )


def pending_amount(orders: DataFrame) -> DataFrame:
    """Value of the orders whose payment status is exactly ``pending`` (0 if none)."""
    pending = F.when(F.col("payment_status") == F.lit("pending"), F.col("total"))
    return orders.agg(F.coalesce(F.round(F.sum(pending), 2), F.lit(0)).cast(MONEY).alias("pending_value"))


def period_bounds_row(daily: DataFrame, preset: str, as_of: str | datetime | None = None) -> DataFrame:
    """One row with a preset's inclusive bounds. For ``all`` the start is the
    earliest day with paid revenue, or the first of today's month when none."""
    from storelens.functions.periods import period_bounds

    start, end = period_bounds(preset, as_of)
    if start is None:
        start_col = F.coalesce(F.min("date"), F.lit(month_start(today_of(as_of))))
    else:
        start_col = F.lit(start)
    return daily.agg(start_col.alias("start_date")).select(
        F.lit(preset).alias("preset"), "start_date", F.lit(end).alias("end_date")
    )
