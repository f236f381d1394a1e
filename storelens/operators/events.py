"""Purchase conversion events and their delivery batches.

An event is built per recent paid order, with the buyer's e-mail hashed the
way ad platforms match it; ``event_id`` is the order id, so a platform
deduplicates redelivered events. Batches are formed without a global row
number: events are split into hash buckets of their id, numbered inside each
bucket, and cut into batches of at most ``batch_size`` there. The bucket
count grows with the number of events, so no task numbers more than about
half a million events, and hashing the unique id keeps buckets even.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.parsing import as_of_instant, ts_literal
from storelens.functions.text import email_hash
from storelens.operators.revenue import paid_orders

DEFAULT_SOURCE_URL = "https://store.example/checkout"
DEFAULT_CURRENCY = "ARS"


def to_events(orders: DataFrame, source_url: str = DEFAULT_SOURCE_URL, default_currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """The purchase event of each order row (no filtering)."""
    return orders.select(
        F.lit("Purchase").alias("event_name"),
        F.unix_seconds("created_at").alias("event_time"),
        F.col("order_id").alias("event_id"),
        F.lit(source_url).alias("event_source_url"),
        F.struct(
            email_hash("customer_email").alias("email"),
            F.lit(None).cast("string").alias("client_ip_address"),
            F.lit(None).cast("string").alias("client_user_agent"),
        ).alias("user_data"),
        F.struct(
            F.col("total").alias("value"),
            F.coalesce(F.col("currency"), F.lit(default_currency)).alias("currency"),
            F.col("order_id").alias("order_id"),
        ).alias("custom_data"),
    )


def recent_paid(orders: DataFrame, as_of: str | datetime | None = None, lookback_days: int = 7) -> DataFrame:
    """Paid orders created at or after ``as_of - lookback_days`` (no upper
    bound; unknown creation times excluded)."""
    since = ts_literal(as_of_instant(as_of) - timedelta(days=lookback_days))
    return paid_orders(orders).where(F.col("created_at") >= since)


def purchase_events(
    orders: DataFrame,
    as_of: str | datetime | None = None,
    source_url: str = DEFAULT_SOURCE_URL,
    default_currency: str = DEFAULT_CURRENCY,
    lookback_days: int = 7,
) -> DataFrame:
    """Purchase events for paid orders created in the last ``lookback_days``."""
    return to_events(recent_paid(orders, as_of, lookback_days), source_url, default_currency)


def shard_count(events: DataFrame, events_per_shard: int = 500_000) -> int:
    """Number of shards so that each holds about ``events_per_shard`` events
    (one count; at least 1)."""
    n = events.count()
    return max(1, -(-n // events_per_shard))


def event_batches(events: DataFrame, batch_size: int = 1000, shards: int = 1) -> DataFrame:
    """Delivery batches of at most ``batch_size`` events: one row per batch
    with ``batch_id``, ``event_count``, ``event_ids`` and the JSON ``payload``
    (the batch's events, in ``event_ids`` order).

    Events are spread over ``shards`` hash buckets of their id (uniform,
    whatever the days or customers involved) and numbered by time and id
    within each bucket; batches are cut there. Every bucket ends in at most
    one short batch. ``batch_id`` is ``<bucket>-<n>``, stable for a given
    set of events and shard count, so a rerun rewrites the same batches.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    bucket = F.pmod(F.xxhash64("event_id"), F.lit(shards))
    sharded = events.select(bucket.alias("_bucket"), F.struct(*events.columns).alias("event"))
    order_in_shard = Window.partitionBy("_bucket").orderBy(
        F.col("event.event_time").asc_nulls_last(), F.col("event.event_id")
    )
    position = F.row_number().over(order_in_shard)
    numbered = sharded.select("*", position.alias("_pos")).select(
        "*", F.floor((F.col("_pos") - 1) / F.lit(batch_size)).cast("bigint").alias("_batch")
    )
    grouped = numbered.groupBy("_bucket", "_batch").agg(
        F.sort_array(F.collect_list(F.struct("_pos", "event"))).alias("_items")
    )
    items = F.col("_items")
    return grouped.select(
        F.format_string("%04d-%06d", F.col("_bucket").cast("bigint"), "_batch").alias("batch_id"),
        F.size(items).cast("int").alias("event_count"),
        F.transform(items, lambda x: x["event"]["event_id"]).alias("event_ids"),
        F.to_json(F.transform(items, lambda x: x["event"])).alias("payload"),
    )
