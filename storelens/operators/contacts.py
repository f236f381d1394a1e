"""Following a contact across carts, orders and duplicate registrations.

Contacts are compared by their e-mail, stripped and lower-cased. One address or
phone (a walk-in account, a shop's own number) may hold a large share of all
rows, so nothing here gathers or sorts all rows of one contact.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.parsing import as_of_instant, ts_literal
from storelens.functions.text import contact_email
from storelens.operators.components import connected_components
from storelens.operators.skew import join_counted
from storelens.plans.workspace import settle

HOUR = 3600


def cart_recovery(carts: DataFrame, paid: DataFrame, as_of: str | datetime | None = None) -> DataFrame:
    """Each abandoned cart with the contact's first paid order at or after it
    (of several, the smallest id), created no later than ``as_of``.

    Carts and orders meet in windows of one contact and one hour. Orders are
    first reduced to one per contact and second, so such a window stays small
    for any contact. A cart without an order in its hour takes the first order
    of the contact's next hour that has one. No cart is paired with all orders
    of its contact.
    """
    order = F.struct(
        "created_at",
        F.col("order_id").cast("decimal(38,0)").alias("number"),
        "order_id",
        "total",
    )
    firsts = (
        paid.select(contact_email("customer_email").alias("contact"), F.unix_seconds("created_at").alias("time"), order.alias("order"))
        .where(F.col("contact").isNotNull() & (F.col("order.created_at") <= ts_literal(as_of_instant(as_of))))
        .groupBy("contact", "time")
        .agg(F.min("order").alias("order"))
    )
    cart = F.struct("checkout_id", F.col("created_at").alias("cart_created_at"), F.col("total").alias("cart_total"))
    rows = carts.select(contact_email("email").alias("contact"), F.unix_seconds("created_at").alias("time"), cart.alias("cart"))
    both = rows.unionByName(firsts, allowMissingColumns=True).withColumn("hour", F.floor(F.col("time") / HOUR))

    to_hour_end = Window.partitionBy("contact", "hour").orderBy(F.col("time").desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    matchable = F.col("contact").isNotNull() & F.col("time").isNotNull()
    found = both.where(matchable).withColumn("next", F.min("order").over(to_hour_end)).where("cart IS NOT NULL")

    later = Window.partitionBy("contact").orderBy(F.col("hour").desc()).rowsBetween(Window.unboundedPreceding, -1)
    hours = both.where(matchable).groupBy("contact", "hour").agg(
        F.min("order").alias("first"), F.count("cart").alias("carts")
    )
    onward = hours.withColumn("onward", F.min("first").over(later)).where("carts > 0").select("contact", "hour", "onward")
    matched = found.join(onward, ["contact", "hour"]).select("cart", F.coalesce("next", "onward").alias("order"))
    unmatchable = rows.where(~matchable).select("cart", F.lit(None).cast(firsts.schema["order"].dataType).alias("order"))
    return matched.unionByName(unmatchable).select(
        "cart.*",
        "order.order_id",
        F.col("order.created_at").alias("order_created_at"),
        F.col("order.total").alias("order_total"),
    )


def contact_groups(customers: DataFrame) -> DataFrame:
    """Per customer, the group of records that belong to the same contact: those
    that share an e-mail or a phone (its digits), directly or through others.

    Each record links to the smallest id with its e-mail or phone, so a phone
    that millions share gives millions of links and not their square.
    """
    digits = F.nullif(F.regexp_replace("phone", "[^0-9]", ""), F.lit(""))
    people = settle(customers.select(
        F.col("customer_id").cast("long").alias("id"), contact_email("email").alias("email"), digits.alias("phone")
    ))
    links = None
    for key in ("email", "phone"):
        rows = people.where(F.col(key).isNotNull()).select("id", key)
        shared = rows.groupBy(key).agg(F.min("id").alias("low"), F.count("*").alias("n")).where("n > 1")
        found = join_counted(rows, shared, key).select(F.col("id").alias("a"), F.col("low").alias("b"))
        links = found if links is None else links.union(found)
    groups = settle(connected_components(links, hubs=True))
    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    grouped = join_counted(groups, sizes, "component").select(F.col("node").alias("id"), "component", "n")
    return people.join(grouped, "id", "left").select(
        F.col("id").cast("string").alias("customer_id"),
        F.coalesce("component", "id").cast("string").alias("contact_id"),
        F.coalesce("n", F.lit(1)).cast("bigint").alias("group_size"),
    )


def audience_changes(leads: DataFrame, buyers: DataFrame) -> DataFrame:
    """Hashed e-mails to add to and remove from an ad audience of leads who
    have not bought.

    Both inputs hold ``email`` and whether it was there ``before`` and is there
    ``now``. Rows are reduced to flags per e-mail on the way to the shuffle.
    """
    def flags(rows: DataFrame, kind: str) -> DataFrame:
        return rows.select(contact_email("email").alias("email"), *[F.col(t).alias(f"{kind}_{t}") for t in ("before", "now")])

    def any_of(name: str) -> Column:
        return F.coalesce(F.bool_or(name), F.lit(False))

    both = flags(leads, "lead").unionByName(flags(buyers, "buyer"), allowMissingColumns=True)
    audiences = both.where(F.col("email").isNotNull()).groupBy("email").agg(
        *[(any_of(f"lead_{t}") & ~any_of(f"buyer_{t}")).alias(t) for t in ("before", "now")]
    )
    return audiences.where("before <> now").select(
        F.sha2("email", 256).alias("email_hash"), F.when(F.col("now"), F.lit("add")).otherwise(F.lit("remove")).alias("action")
    )
