"""Report queries over a landing zone.

Each function takes ``(spark, landing_dir)`` plus optional parameters and
returns a lazy DataFrame: raw landed records are typed and reduced to their
current versions, then the report runs on top, all in one plan. Callers with
loaded warehouse tables use ``storelens.operators`` on those tables instead.

``as_of`` replaces every clock read (default 2024-06-20T12:00:00Z); periods
are presets of ``storelens.functions.periods``.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.parsing import as_of_instant, ts_literal
from storelens.operators import ads as ads_ops
from storelens.operators import checkouts as checkout_ops
from storelens.operators import contacts as contact_ops
from storelens.operators import customers as cust_ops
from storelens.operators import events as event_ops
from storelens.operators import inventory as inv_ops
from storelens.operators import overview as overview_ops
from storelens.operators import revenue as rev_ops
from storelens.operators.loads import (
    landed_variants,
    load_abandoned_carts,
    load_ad_insights,
    load_checkouts,
    load_customers,
    load_orders,
    load_products,
    type_checkouts,
    type_customers,
    type_orders,
)
from storelens.operators.revenue_page import days_by_status
from storelens.operators.revenue_page import revenue_page as page_of_revenue
from storelens.operators.versions import order_versions as order_versions_op
from storelens.operators.versions import versions_at
from storelens.plans.workspace import settle
from storelens.sources.landing import read_landed, read_landed_or_empty

AsOf = str | datetime | None

# ---------------------------------------------------------------- tables


def orders_table(spark: SparkSession, landing_dir: str, as_of: AsOf = None, columns: list[str] | None = None) -> DataFrame:
    """Typed orders: current versions within the 365-day lookback."""
    return load_orders(read_landed(spark, landing_dir, "shop_orders"), as_of, columns=columns)


def customers_table(spark: SparkSession, landing_dir: str, columns: list[str] | None = None) -> DataFrame:
    return load_customers(read_landed(spark, landing_dir, "shop_customers"), columns=columns)


def carts_table(spark: SparkSession, landing_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Abandoned carts; empty when no checkouts were ever landed."""
    return load_abandoned_carts(read_landed_or_empty(spark, landing_dir, "store_checkouts"), columns)


def products_table(spark: SparkSession, landing_dir: str, columns: list[str] | None = None) -> DataFrame:
    return load_products(read_landed(spark, landing_dir, "catalog_products"), columns)


def ads_table(spark: SparkSession, landing_dir: str, as_of: AsOf = None, columns: list[str] | None = None) -> DataFrame:
    return load_ad_insights(read_landed_or_empty(spark, landing_dir, "ad_insights"), as_of, columns=columns)


REVENUE_COLUMNS = ["created_at", "payment_status", "total", "discount"]

# ---------------------------------------------------------------- revenue


def paid_orders(spark: SparkSession, landing_dir: str, as_of: AsOf = None) -> DataFrame:
    """Current orders whose payment status is exactly ``paid``."""
    return rev_ops.paid_orders(orders_table(spark, landing_dir, as_of))


def daily_revenue(spark: SparkSession, landing_dir: str, as_of: AsOf = None) -> DataFrame:
    """Paid revenue per UTC day, oldest first."""
    orders = orders_table(spark, landing_dir, as_of, REVENUE_COLUMNS)
    return rev_ops.daily_revenue(orders).orderBy(F.col("date").asc_nulls_first())


def daily_revenue_by_currency(spark: SparkSession, landing_dir: str, as_of: AsOf = None) -> DataFrame:
    """Paid revenue per UTC day and currency, oldest first."""
    orders = orders_table(spark, landing_dir, as_of, ["created_at", "payment_status", "total", "currency"])
    result = rev_ops.daily_revenue_by_currency(orders)
    return result.orderBy(F.col("date").asc_nulls_first(), F.col("currency").asc_nulls_first())


def monthly_revenue(spark: SparkSession, landing_dir: str, as_of: AsOf = None) -> DataFrame:
    """Paid revenue per calendar month, oldest first."""
    orders = orders_table(spark, landing_dir, as_of, REVENUE_COLUMNS)
    return rev_ops.monthly_revenue(orders).orderBy(F.col("month").asc_nulls_first())


def orders_by_status(spark: SparkSession, landing_dir: str, as_of: AsOf = None) -> DataFrame:
    """Count and value of all current orders per payment status."""
    orders = orders_table(spark, landing_dir, as_of, ["payment_status", "total"])
    return rev_ops.orders_by_status(orders)


def payment_status_share(spark: SparkSession, landing_dir: str, as_of: AsOf = None) -> DataFrame:
    """Each payment status's share of all current orders."""
    return rev_ops.payment_status_share(orders_by_status(spark, landing_dir, as_of))


def _daily(spark: SparkSession, landing_dir: str, as_of: AsOf) -> DataFrame:
    return rev_ops.daily_revenue(orders_table(spark, landing_dir, as_of, REVENUE_COLUMNS))


def daily_revenue_in_period(
    spark: SparkSession, landing_dir: str, as_of: AsOf = None, preset: str = "this_month"
) -> DataFrame:
    """Daily revenue rows inside a period preset, newest first."""
    rows = rev_ops.filter_period(_daily(spark, landing_dir, as_of), preset, as_of)
    return rows.orderBy(F.col("date").desc())


def months_in_period(spark: SparkSession, landing_dir: str, as_of: AsOf = None, preset: str = "this_month") -> DataFrame:
    """Whole months whose first day lies inside a period preset."""
    monthly = rev_ops.monthly_revenue(orders_table(spark, landing_dir, as_of, REVENUE_COLUMNS))
    return rev_ops.months_in_period(monthly, preset, as_of).orderBy("month")


def revenue_kpis(spark: SparkSession, landing_dir: str, as_of: AsOf = None, preset: str = "this_month") -> DataFrame:
    """Revenue headline for a period preset."""
    return rev_ops.revenue_kpis(rev_ops.filter_period(_daily(spark, landing_dir, as_of), preset, as_of))


def revenue_page(spark: SparkSession, landing_dir: str, as_of: AsOf = None, preset: str = "this_month") -> DataFrame:
    """Everything the revenue page shows for a period, under the page's headings."""
    days = settle(days_by_status(orders_table(spark, landing_dir, as_of, REVENUE_COLUMNS)))
    return page_of_revenue(days, preset, as_of)


def month_split(spark: SparkSession, landing_dir: str, as_of: AsOf = None) -> DataFrame:
    """Daily revenue rows of this month so far and of the whole previous month."""
    return rev_ops.month_split(_daily(spark, landing_dir, as_of), as_of).orderBy("date")


def month_over_month(spark: SparkSession, landing_dir: str, as_of: AsOf = None) -> DataFrame:
    """This month against last month, with percentage changes."""
    return rev_ops.month_over_month(rev_ops.month_split(_daily(spark, landing_dir, as_of), as_of))


def cumulative_revenue(spark: SparkSession, landing_dir: str, as_of: AsOf = None) -> DataFrame:
    """Running total of this month's daily revenue."""
    split = rev_ops.month_split(_daily(spark, landing_dir, as_of), as_of)
    return rev_ops.cumulative_revenue(split).orderBy("date")


def monthly_history(spark: SparkSession, landing_dir: str, as_of: AsOf = None) -> DataFrame:
    """Monthly revenue and orders rolled up from daily rows, oldest first."""
    return rev_ops.monthly_history(_daily(spark, landing_dir, as_of)).orderBy("month")


def pending_amount(spark: SparkSession, landing_dir: str, as_of: AsOf = None) -> DataFrame:
    """Total value of orders still pending payment."""
    return rev_ops.pending_amount(orders_table(spark, landing_dir, as_of, ["payment_status", "total"]))


def daily_sales(spark: SparkSession, landing_dir: str, as_of: AsOf = None) -> DataFrame:
    """Unrounded paid revenue and order count per UTC day."""
    orders = orders_table(spark, landing_dir, as_of, ["created_at", "payment_status", "total"])
    return rev_ops.daily_sales(orders).orderBy(F.col("date").asc_nulls_first())


def period_bounds(spark: SparkSession, landing_dir: str, as_of: AsOf = None, preset: str = "this_month") -> DataFrame:
    """A preset's first and last date (``all`` starts at the first paid day)."""
    from storelens.functions.periods import period_bounds as resolve

    resolve(preset, as_of)  # rejects unknown presets before any job runs
    return rev_ops.period_bounds_row(_daily(spark, landing_dir, as_of), preset, as_of)


def refund_activity(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders refunded after being paid, per UTC day of the refund landing."""
    from storelens.operators.loads import type_orders
    from storelens.operators.versions import refund_activity as refunds

    typed = type_orders(read_landed(spark, landing_dir, "shop_orders"), ["order_id", "payment_status", "total"], keep_landed_at=True)
    return refunds(typed).orderBy("date")


def order_versions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per order id: landings, distinct versions and payment status changes."""
    return order_versions_op(read_landed(spark, landing_dir, "shop_orders"))


# ---------------------------------------------------------------- customers


SEGMENT_COLUMNS = ["total_spent"]
CONTACT_COLUMNS = ["customer_id", "name", "email", "created_at", "total_spent"]


def customer_segments(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customers, revenue and average spend per spend tier."""
    return cust_ops.customer_segments(customers_table(spark, landing_dir, SEGMENT_COLUMNS))


def segment_share(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each spend tier's share of all customers."""
    return cust_ops.segment_share(customer_segments(spark, landing_dir))


def top_customers(spark: SparkSession, landing_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` customers with the highest reported lifetime spend."""
    customers = customers_table(spark, landing_dir, ["customer_id", "name", "email", "total_spent"])
    return cust_ops.top_customers(customers, k).orderBy("rank")


def _unconverted(spark: SparkSession, landing_dir: str) -> DataFrame:
    return cust_ops.unconverted_customers(customers_table(spark, landing_dir, CONTACT_COLUMNS))


def _cart_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    return cust_ops.cart_report(carts_table(spark, landing_dir))


def unconverted_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customers who never bought and have an e-mail, newest first."""
    return cust_ops.newest_first(_unconverted(spark, landing_dir), "customer_id")


def cart_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every stored abandoned cart, newest first."""
    return cust_ops.newest_first(_cart_report(spark, landing_dir), "checkout_id")


def lead_candidates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Never-buying customers and abandoned carts in one list."""
    return cust_ops.lead_candidates(_unconverted(spark, landing_dir), _cart_report(spark, landing_dir))


def campaign_leads(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One campaign lead per exact e-mail address."""
    return cust_ops.campaign_leads(lead_candidates(spark, landing_dir))


def _lead_contacts(spark: SparkSession, landing_dir: str) -> DataFrame:
    customers = customers_table(spark, landing_dir, ["email", "total_spent"])
    return cust_ops.lead_contacts(customers, carts_table(spark, landing_dir, ["email", "total"]))


def lead_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Unique contacts, never-buying customers, carts and cart value."""
    return cust_ops.lead_summary(_lead_contacts(spark, landing_dir))


def unique_contacts_approx(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate distinct contact e-mails among lead candidates."""
    return cust_ops.unique_contacts_approx(_lead_contacts(spark, landing_dir))


def customer_kpis(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customer count, reported revenue, mean of tier averages, opportunities."""
    customers = customers_table(spark, landing_dir, ["email", "total_spent"])
    return cust_ops.customer_kpis(customers, carts_table(spark, landing_dir, ["checkout_id"]))


def customer_spend_reconciliation(spark: SparkSession, landing_dir: str, as_of: AsOf = None) -> DataFrame:
    """Reported lifetime spend against loaded paid order totals per customer."""
    customers = customers_table(spark, landing_dir, ["customer_id", "total_spent"])
    orders = orders_table(spark, landing_dir, as_of, ["customer_id", "payment_status", "total"])
    return cust_ops.customer_spend_reconciliation(customers, rev_ops.paid_orders(orders))


def customer_cohorts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customers per registration month across spend tiers, oldest first."""
    customers = customers_table(spark, landing_dir, ["created_at", "total_spent"])
    return cust_ops.customer_cohorts(customers).orderBy(F.col("cohort").asc_nulls_first())


def repeat_purchase_distribution(spark: SparkSession, landing_dir: str, as_of: AsOf = None) -> DataFrame:
    """Buyers by number of paid orders (1, 2, 3-5, 6+), fewest first."""
    orders = orders_table(spark, landing_dir, as_of, ["customer_id", "payment_status", "total"])
    result = cust_ops.repeat_purchase_distribution(rev_ops.paid_orders(orders))
    order = F.array_position(F.array(*[F.lit(b) for b in cust_ops.ORDER_COUNT_BUCKETS]), F.col("bucket"))
    return result.orderBy(order)


def checkout_conversion_daily(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Checkout funnel per UTC day: started, completed, abandoned, unreachable."""
    checkouts = load_checkouts(read_landed_or_empty(spark, landing_dir, "store_checkouts"))
    return checkout_ops.checkout_conversion_daily(checkouts).orderBy(F.col("date").asc_nulls_first())


# ---------------------------------------------------------------- inventory


def _inventory(spark: SparkSession, landing_dir: str) -> DataFrame:
    return inv_ops.inventory_status(products_table(spark, landing_dir))


def _stock_figures(spark: SparkSession, landing_dir: str) -> DataFrame:
    """``_inventory`` without the columns that name the variant."""
    return inv_ops.inventory_status(products_table(spark, landing_dir, ["published", "price", "stock"]))


def inventory_status(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Published variants with stock status and value, by name then stock."""
    return inv_ops.by_name_then_stock(_inventory(spark, landing_dir))


def inventory_by_status(spark: SparkSession, landing_dir: str, statuses: list[str] | None = None) -> DataFrame:
    """Variants in the chosen stock statuses with a badge, lowest stock first."""
    return inv_ops.lowest_stock_first(inv_ops.inventory_by_status(_inventory(spark, landing_dir), statuses))


def inventory_kpis(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Published variant count, out-of-stock and critical counts, value."""
    return inv_ops.inventory_kpis(_stock_figures(spark, landing_dir))


# ---------------------------------------------------------------- ads

AD_DETAIL_COLUMNS = ["campaign_id", "date", "campaign_name", "impressions", "clicks", "spend", "ctr", "cpc"]


def _detail(spark: SparkSession, landing_dir: str, as_of: AsOf) -> DataFrame:
    return ads_ops.ads_detail(ads_table(spark, landing_dir, as_of, AD_DETAIL_COLUMNS))


def _spend(spark: SparkSession, landing_dir: str, as_of: AsOf) -> DataFrame:
    return ads_ops.daily_spend(ads_table(spark, landing_dir, as_of, ["campaign_id", "date", "spend"]))


def _sales(spark: SparkSession, landing_dir: str, as_of: AsOf) -> DataFrame:
    return rev_ops.daily_sales(orders_table(spark, landing_dir, as_of, ["created_at", "payment_status", "total"]))


def ads_detail(spark: SparkSession, landing_dir: str, as_of: AsOf = None) -> DataFrame:
    """Campaign-day ad detail, newest first."""
    return ads_ops.newest_day_first(_detail(spark, landing_dir, as_of))


def ads_in_period(spark: SparkSession, landing_dir: str, as_of: AsOf = None, preset: str = "this_month") -> DataFrame:
    """Ad detail rows inside a period preset, newest first."""
    rows = rev_ops.filter_period(_detail(spark, landing_dir, as_of), preset, as_of)
    return ads_ops.newest_day_first(rows)


def daily_spend(spark: SparkSession, landing_dir: str, as_of: AsOf = None) -> DataFrame:
    """Total ad spend per day."""
    return _spend(spark, landing_dir, as_of).orderBy("date")


def daily_roas(spark: SparkSession, landing_dir: str, as_of: AsOf = None) -> DataFrame:
    """Return on ad spend per ad day, oldest first."""
    return ads_ops.daily_roas(_spend(spark, landing_dir, as_of), _sales(spark, landing_dir, as_of)).orderBy("date")


def roas_in_period(spark: SparkSession, landing_dir: str, as_of: AsOf = None, preset: str = "this_month") -> DataFrame:
    """Daily ROAS rows inside a period preset."""
    rows = ads_ops.roas_in_period(_spend(spark, landing_dir, as_of), _sales(spark, landing_dir, as_of), preset, as_of)
    return rows.orderBy("date")


def ads_kpis(spark: SparkSession, landing_dir: str, as_of: AsOf = None, preset: str = "this_month") -> DataFrame:
    """Ads headline for a period preset, with a verdict on mean ROAS."""
    detail = rev_ops.filter_period(_detail(spark, landing_dir, as_of), preset, as_of)
    sales = rev_ops.filter_period(_sales(spark, landing_dir, as_of), preset, as_of)
    return ads_ops.ads_kpis(detail, sales)


def campaign_summary(spark: SparkSession, landing_dir: str, as_of: AsOf = None, preset: str = "this_month") -> DataFrame:
    """Per campaign name in a period: totals and mean rates, highest spend first."""
    detail = rev_ops.filter_period(_detail(spark, landing_dir, as_of), preset, as_of)
    return ads_ops.highest_spend_first(ads_ops.campaign_summary(detail))


def campaign_roas_attribution(
    spark: SparkSession, landing_dir: str, as_of: AsOf = None, preset: str = "this_month"
) -> DataFrame:
    """Per campaign name in a period: spend, revenue attributed by spend
    share of each day, and return on ad spend, highest spend first."""
    detail = rev_ops.filter_period(_detail(spark, landing_dir, as_of), preset, as_of)
    sales = rev_ops.filter_period(_sales(spark, landing_dir, as_of), preset, as_of)
    return ads_ops.highest_spend_first(ads_ops.campaign_roas_attribution(detail, sales))


# ---------------------------------------------------------------- contacts


def cart_recovery(spark: SparkSession, landing_dir: str, as_of: AsOf = None) -> DataFrame:
    """Abandoned carts with the contact's first paid order after each: which
    were recovered, and which still deserve a reminder."""
    raw = read_landed_or_empty(spark, landing_dir, "store_checkouts")
    carts = load_abandoned_carts(raw, ["checkout_id", "created_at", "email", "total"])
    columns = ["order_id", "created_at", "payment_status", "total", "customer_email"]
    return contact_ops.cart_recovery(carts, rev_ops.paid_orders(orders_table(spark, landing_dir, as_of, columns)), as_of)


def contact_groups(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customer records grouped by contact: duplicates share an e-mail or phone."""
    return contact_ops.contact_groups(customers_table(spark, landing_dir, ["customer_id", "email", "phone"]))


def audience_sync(
    spark: SparkSession, landing_dir: str, as_of: AsOf = None, last_sync: AsOf = "2024-06-13T12:00:00Z"
) -> DataFrame:
    """Changes to the ad platform's campaign audience since ``last_sync``: the
    leads of that time and of ``as_of``, without those who had bought by then."""
    instants = {"before": as_of_instant(last_sync), "now": as_of_instant(as_of)}
    times = {name: ts_literal(instant) for name, instant in instants.items()}

    def at_both(rows: DataFrame, key: str, email: str, holds: dict[str, Column]) -> DataFrame:
        """One row per record and e-mail it had, with whether ``holds`` was true then."""
        both = versions_at(rows, [key], times)
        return both.select(F.inline(F.array(*[
            F.struct(F.col(f"{t}.{email}").alias("email"), *[(F.lit(t == other) & holds[t]).alias(other) for other in times])
            for t in times
        ]))).where("before OR now")

    customers = type_customers(read_landed(spark, landing_dir, "shop_customers"), ["customer_id", "email", "total_spent"], True)
    unconverted = at_both(customers, "customer_id", "email", {t: F.col(f"{t}.total_spent") == 0 for t in times})
    checkouts = type_checkouts(read_landed_or_empty(spark, landing_dir, "store_checkouts"), True)
    checkouts = checkouts.select("checkout_id", "email", "abandoned", "landed_at")
    carts = at_both(checkouts, "checkout_id", "email", {t: F.col(f"{t}.abandoned") for t in times})
    columns = ["order_id", "created_at", "payment_status", "customer_email"]
    orders = type_orders(read_landed(spark, landing_dir, "shop_orders"), columns, True)

    def paid(t: str) -> Column:
        created = F.col(f"{t}.created_at")
        recent = created.isNull() | (created >= ts_literal(instants[t] - timedelta(days=365)))
        return (F.col(f"{t}.payment_status") == F.lit(rev_ops.PAID)) & recent

    buyers = at_both(orders, "order_id", "customer_email", {t: paid(t) for t in times})
    return contact_ops.audience_changes(unconverted.unionByName(carts), buyers)


def purchase_retention(spark: SparkSession, landing_dir: str, as_of: AsOf = None) -> DataFrame:
    """Buyers, orders and revenue of each month's new customers in every month since."""
    columns = ["created_at", "payment_status", "total", "customer_id"]
    orders = load_orders(read_landed(spark, landing_dir, "shop_orders"), lookback_days=None, columns=columns)
    return cust_ops.purchase_retention(rev_ops.paid_orders(orders), as_of)


# ---------------------------------------------------------------- stock over time


def stock_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stock of every variant at every landing run, with the start of each outage."""
    return inv_ops.stock_history(landed_variants(read_landed(spark, landing_dir, "catalog_products")))


# ---------------------------------------------------------------- overview


def _overview(spark: SparkSession, landing_dir: str, as_of: AsOf) -> DataFrame:
    orders = orders_table(spark, landing_dir, as_of, ["created_at", "payment_status", "total"])
    unconverted = customers_table(spark, landing_dir, ["email", "total_spent"]).where(cust_ops.is_unconverted())
    return overview_ops.overview_figures(orders, _stock_figures(spark, landing_dir), unconverted, as_of)


def overview_report(spark: SparkSession, landing_dir: str, as_of: AsOf = None) -> DataFrame:
    """The overview page in one row."""
    return _overview(spark, landing_dir, as_of)


def overview_alerts(spark: SparkSession, landing_dir: str, as_of: AsOf = None) -> DataFrame:
    """Alerts on stock, pending payments and unconverted customers."""
    return overview_ops.overview_alerts(_overview(spark, landing_dir, as_of))


# ---------------------------------------------------------------- events


def purchase_events(
    spark: SparkSession,
    landing_dir: str,
    as_of: AsOf = None,
    source_url: str = event_ops.DEFAULT_SOURCE_URL,
    default_currency: str = event_ops.DEFAULT_CURRENCY,
) -> DataFrame:
    """Purchase events with hashed e-mail for paid orders of the last 7 days."""
    orders = orders_table(spark, landing_dir, as_of)
    return event_ops.purchase_events(orders, as_of, source_url, default_currency)
