"""Customer segments, top customers, unconverted customers, cart reports and
campaign leads.

Segments use the lifetime spend the store reports, not a sum of orders.
Leads are deduplicated per exact e-mail with a hash aggregate over an
ordering struct (``min``), so a hot address is collapsed map-side instead
of being sorted in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.labels import SPEND_TIERS, spend_tier
from storelens.functions.metrics import round_ratio, share_of
from storelens.functions.parsing import MONEY, as_of_instant, ts_literal, utc_date

NEVER_BOUGHT = "Sin compras"
ABANDONED_CART = "Carrito abandonado"


def customer_segments(customers: DataFrame, low: int = 50_000, high: int = 200_000) -> DataFrame:
    """Customers, revenue and average spend per spend tier; empty tiers have
    no row."""
    tiers = customers.groupBy(spend_tier("total_spent", low, high).alias("segment")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("total_spent").cast(MONEY).alias("revenue")
    )
    return tiers.select("segment", "customers", "revenue", round_ratio("revenue", "customers").alias("avg_spent"))


def segment_share(segments: DataFrame) -> DataFrame:
    """Each tier's share of all customers (a window over the few tier rows)."""
    everything = Window.partitionBy()
    return segments.select(
        "segment", "customers", share_of("customers", F.sum("customers").over(everything)).alias("share")
    )


def top_customers(customers: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the highest positive reported spend, ties
    broken by the numeric customer id; ``rank`` is 1-based.

    Sort-and-limit plans as a per-partition top-k merged into one k-row
    result, and the rank window runs on those k rows only.
    """
    ordering = [F.col("total_spent").desc(), F.col("customer_id").cast("decimal(38,0)").asc()]
    top = customers.where(F.col("total_spent") > 0).orderBy(*ordering).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*ordering)).cast("int").alias("rank"),
        "customer_id",
        "name",
        "email",
        "total_spent",
    )


def unconverted_customers(customers: DataFrame) -> DataFrame:
    """Registered customers with no reported spend and an e-mail (not trimmed:
    an address of blanks is kept), with their registration date."""
    return customers.where(is_unconverted()).select(
        "customer_id", "name", "email", utc_date("created_at").alias("fecha_registro"), "created_at"
    )


def cart_report(carts: DataFrame) -> DataFrame:
    """Stored abandoned carts with contact, value and date."""
    return carts.select(
        "checkout_id",
        "name",
        "email",
        F.round("total", 2).cast(MONEY).alias("total"),
        utc_date("created_at").alias("fecha"),
        "created_at",
    )


def newest_first(df: DataFrame, key: str) -> DataFrame:
    """Order a report by ``created_at`` descending, then by its key."""
    return df.orderBy(F.col("created_at").desc_nulls_last(), F.col(key).cast("decimal(38,0)").asc())


def lead_candidates(unconverted: DataFrame, carts: DataFrame) -> DataFrame:
    """Never-buying customers and abandoned carts in one list, repeats kept."""
    people = unconverted.select(
        "name",
        "email",
        F.lit(NEVER_BOUGHT).alias("origen"),
        F.lit(0).cast(MONEY).alias("monto"),
        F.col("customer_id").alias("source_id"),
        "created_at",
    )
    abandoned = carts.select(
        "name",
        "email",
        F.lit(ABANDONED_CART).alias("origen"),
        F.col("total").cast(MONEY).alias("monto"),
        F.col("checkout_id").alias("source_id"),
        "created_at",
    )
    return people.unionByName(abandoned)


def lead_contacts(customers: DataFrame, carts: DataFrame) -> DataFrame:
    """``lead_candidates`` reduced to e-mail, origin and cart value, for counting."""
    people = customers.where(is_unconverted()).select("email", F.lit(NEVER_BOUGHT).alias("origen"), F.lit(0).cast(MONEY).alias("monto"))
    return people.unionByName(carts.select("email", F.lit(ABANDONED_CART).alias("origen"), F.col("total").alias("monto")))


def campaign_leads(candidates: DataFrame) -> DataFrame:
    """One lead per exact e-mail: a cart beats a never-buying customer, then
    the newest ``created_at`` (unknown last), then the smallest numeric id."""
    preference = F.struct(
        F.when(F.col("origen") == F.lit(ABANDONED_CART), 0).otherwise(1).alias("origin_rank"),
        F.col("created_at").isNull().alias("unknown_time"),
        (-F.unix_micros("created_at")).alias("newest"),
        F.col("source_id").cast("decimal(38,0)").alias("id_number"),
        F.col("source_id").alias("id_text"),
    )
    best = candidates.groupBy("email").agg(
        F.min(F.struct(preference.alias("p"), F.struct("name", "origen", "monto", "source_id").alias("row"))).alias(
            "best"
        )
    )
    return best.select(
        F.col("best.row.name").alias("name"),
        "email",
        F.col("best.row.origen").alias("origen"),
        F.col("best.row.monto").alias("monto"),
        F.col("best.row.source_id").alias("source_id"),
    )


def lead_summary(candidates: DataFrame) -> DataFrame:
    """Unique contacts (distinct exact e-mails), never-buying customers, carts
    and cart value; the last three before deduplication."""
    is_cart = F.col("origen") == F.lit(ABANDONED_CART)
    return candidates.agg(
        F.count_distinct("email").alias("unique_contacts"),
        F.count_if(F.col("origen") == F.lit(NEVER_BOUGHT)).alias("never_bought"),
        F.count_if(is_cart).alias("carts"),
        F.coalesce(F.sum(F.when(is_cart, F.col("monto"))), F.lit(0)).cast(MONEY).alias("cart_value"),
    )


def unique_contacts_approx(candidates: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct e-mails among lead candidates (HyperLogLog++),
    for when an exact distinct count is too costly."""
    return candidates.agg(
        F.coalesce(F.approx_count_distinct("email", relative_error), F.lit(0)).cast("double").alias(
            "approx_unique_contacts"
        )
    )


def is_unconverted() -> Column:
    """No reported spend and an e-mail (blank e-mails of spaces included)."""
    return (F.col("total_spent") == 0) & (F.col("email") != F.lit(""))


def customer_kpis(customers: DataFrame, carts: DataFrame, low: int = 50_000, high: int = 200_000) -> DataFrame:
    """Customer count, reported revenue, the unweighted mean of tier averages,
    and campaign opportunities (unconverted customers plus carts, not
    deduplicated).

    Customers are reduced once, per spend tier, counting the unconverted ones
    on the way; the tier rows and the carts are stacked and reduced by one
    global aggregate (no join).
    """
    tiers = customers.groupBy(spend_tier("total_spent", low, high).alias("segment")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_spent").cast(MONEY).alias("revenue"),
        F.count_if(is_unconverted()).alias("opportunity"),
    )
    stacked = tiers.select(
        "customers", "revenue", round_ratio("revenue", "customers").alias("avg_spent"), "opportunity"
    ).unionByName(carts.select(F.lit(1).cast("bigint").alias("opportunity")), allowMissingColumns=True)
    return stacked.agg(
        F.coalesce(F.sum("customers"), F.lit(0)).cast("bigint").alias("total_customers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("total_revenue"),
        F.try_divide(F.sum("avg_spent").cast("double"), F.count("avg_spent").cast("double")).alias(
            "avg_of_tier_averages"
        ),
        F.coalesce(F.sum("opportunity"), F.lit(0)).cast("bigint").alias("opportunities"),
    )


def customer_spend_reconciliation(customers: DataFrame, paid: DataFrame) -> DataFrame:
    """Reported lifetime spend next to the paid orders loaded per customer.

    Paid orders are reduced to one row per customer id before the join, so a
    customer holding a large share of all orders (a walk-in account) costs
    one row on the join's shuffle.
    """
    per_customer = paid.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("paid_orders"), F.sum("total").cast(MONEY).alias("paid_revenue")
    )
    joined = customers.select("customer_id", F.col("total_spent").alias("reported_spent")).join(
        per_customer, "customer_id", "left"
    )
    paid_revenue = F.coalesce(F.col("paid_revenue"), F.lit(0)).cast(MONEY)
    return joined.select(
        "customer_id",
        "reported_spent",
        F.coalesce(F.col("paid_orders"), F.lit(0)).cast("bigint").alias("paid_orders"),
        paid_revenue.alias("paid_revenue"),
        (F.col("reported_spent") - paid_revenue).cast(MONEY).alias("difference"),
    )


def customer_cohorts(customers: DataFrame, low: int = 50_000, high: int = 200_000) -> DataFrame:
    """Customers per registration month (UTC ``yyyy-MM``; unknown dates form
    a NULL cohort) with the number in each spend tier, reported revenue and
    the share that has bought (spend other than 0)."""
    none, lower, middle, top = SPEND_TIERS
    tier = spend_tier("total_spent", low, high)
    cohorts = customers.groupBy(F.date_format(utc_date("created_at"), "yyyy-MM").alias("cohort")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(tier == F.lit(none)).alias("never_bought"),
        F.count_if(tier == F.lit(lower)).alias("low_spend"),
        F.count_if(tier == F.lit(middle)).alias("mid_spend"),
        F.count_if(tier == F.lit(top)).alias("high_spend"),
        F.sum("total_spent").cast(MONEY).alias("revenue"),
    )
    return cohorts.select("*", share_of(F.col("customers") - F.col("never_bought"), "customers").alias("buyer_share"))


# Buckets of paid orders per buyer, fewest first: one, two, three to five, six or more.
ORDER_COUNT_BUCKETS = ("1", "2", "3-5", "6+")


def repeat_purchase_distribution(paid: DataFrame) -> DataFrame:
    """Buyers grouped by how many paid orders they placed: customers, orders,
    revenue and each bucket's share of buyers. Orders without a customer id
    are left out.

    Orders are first reduced per customer (a partial aggregate, so a walk-in
    account with a large share of orders costs one row per task), then per
    bucket; the share is a window over the four bucket rows.
    """
    one, two, few, many = ORDER_COUNT_BUCKETS
    per_buyer = (
        paid.where(F.col("customer_id") != F.lit(""))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("revenue"))
    )
    n = F.col("n")
    bucket = F.when(n == 1, F.lit(one)).when(n == 2, F.lit(two)).when(n <= 5, F.lit(few)).otherwise(F.lit(many))
    buckets = per_buyer.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("n").cast("bigint").alias("orders"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
    )
    return buckets.select(
        "bucket", "customers", "orders", "revenue",
        share_of("customers", F.sum("customers").over(Window.partitionBy())).alias("share_of_buyers"),
    )


def purchase_retention(paid: DataFrame, as_of: str | datetime | None = None) -> DataFrame:
    """Of the customers who first bought in a month, how many bought in each
    later month, with their orders and revenue.

    ``paid`` are paid orders of all times. They are reduced per customer and
    month on the way to the shuffle, so the window that carries a customer's
    first month sorts one row per month, also for a walk-in account.
    """
    counted = paid.where(
        (F.col("customer_id") != F.lit("")) & (F.col("created_at") <= ts_literal(as_of_instant(as_of)))
    )
    day = utc_date("created_at")
    months = counted.groupBy("customer_id", (F.year(day) * 12 + F.month(day) - 1).alias("month")).agg(
        F.count("*").alias("orders"), F.sum("total").alias("revenue")
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cohorts = months.withColumn("first", first).groupBy("first", (F.col("month") - F.col("first")).alias("month_number")).agg(
        F.count("*").alias("buyers"), F.sum("orders").alias("orders"), F.sum("revenue").cast(MONEY).alias("revenue")
    )
    everyone = F.max("buyers").over(Window.partitionBy("first"))  # all of them bought in month 0
    return cohorts.select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12).cast("int"), (F.col("first") % 12 + 1)).alias("cohort"),
        F.col("month_number").cast("int").alias("month_number"),
        "buyers",
        F.col("orders").cast("bigint").alias("orders"),
        "revenue",
        share_of("buyers", everyone).alias("share"),
    )
