"""Choosing the current version of re-landed records, and auditing versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.parsing import MONEY, utc_date


def latest_version(df: DataFrame, keys: list[str], order_col: str = "landed_at") -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Written as an aggregate, ``max_by`` over a struct of the other columns.
    Spark plans it sort-based (a struct buffer does not fit its hash map),
    with a partial step in every map task, so each task collapses its own
    repeats before the shuffle: a key holding a large share of all rows costs
    one row per task, and no task receives all of that key's rows. Rows tied
    on ``order_col`` must be identical, as landing runs promise, so the choice
    among them does not matter. Built as SQL text, one expression for the
    whole struct.
    """
    payload = [c for c in df.columns if c not in keys]
    fields = ", ".join(f"`{c}`" for c in payload)
    packed = df.groupBy(*keys).agg(F.expr(f"max_by(struct({fields}), `{order_col}`)").alias("_latest"))
    return packed.selectExpr(*[f"`{k}`" for k in keys], *[f"_latest.`{c}` AS `{c}`" for c in payload])


def versions_at(df: DataFrame, keys: list[str], times: dict[str, Column], order_col: str = "landed_at") -> DataFrame:
    """Each key's current row as it stood at several times: per entry of
    ``times``, a struct column of that name with the latest row landed by then,
    NULL where there was none. All are chosen in one shuffle."""
    payload = F.struct(*[c for c in df.columns if c not in keys])
    landed = F.col(order_col)
    return df.groupBy(*keys).agg(
        *[F.max_by(payload, F.when(landed <= time, landed)).alias(name) for name, time in times.items()]
    )


def order_versions(raw_orders: DataFrame) -> DataFrame:
    """Audit of landed order records: per order id, how often it landed, how
    many distinct versions it had, its first and last landing, and its payment
    status at both ends.

    Repeated rows (those equal in id and ``landed_at``) are collapsed first
    (map-side), so the per-order step sees one row per distinct version.
    """
    rows = raw_orders.where(F.col("id").isNotNull())
    distinct_rows = rows.groupBy("id", "landed_at").agg(
        F.count(F.lit(1)).alias("_copies"), F.max("payment_status").alias("payment_status")
    )
    per_order = distinct_rows.groupBy("id").agg(
        F.sum("_copies").cast("bigint").alias("landings"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.min_by("payment_status", "landed_at").alias("first_payment_status"),
        F.max_by("payment_status", "landed_at").alias("last_payment_status"),
    )
    return per_order.select(
        F.col("id").cast("string").alias("order_id"),
        "landings",
        "versions",
        "first_landed_at",
        "last_landed_at",
        "first_payment_status",
        "last_payment_status",
        (~F.col("first_payment_status").eqNullSafe(F.col("last_payment_status"))).alias("changed"),
    )


def refund_activity(typed_orders: DataFrame) -> DataFrame:
    """Refunds as the landing runs recorded them: per UTC day of the first
    landing that shows an order as ``refunded`` after an earlier landing
    showed it ``paid``, the number of such orders and the refunded value
    (the order's total on that refund landing).

    ``typed_orders`` are typed order rows with ``landed_at`` (every landing,
    no version choice). An order may have been refunded before it was first
    paid; only the first refund landing after that counts. Its first paid
    landing is joined back to its refund landings, which are few.
    """
    status, landed = F.col("payment_status"), F.col("landed_at")
    refunded = typed_orders.where(status == "refunded").select("order_id", landed.alias("refunded_at"), "total")
    paid = typed_orders.where(status == "paid").groupBy("order_id").agg(F.min(landed).alias("paid_at"))
    refunds = (
        refunded.join(paid, "order_id")
        .where("paid_at < refunded_at")
        .groupBy("order_id")
        .agg(F.min("refunded_at").alias("refunded_at"), F.min_by("total", "refunded_at").alias("refunded_total"))
    )
    return refunds.groupBy(utc_date("refunded_at").alias("date")).agg(
        F.count(F.lit(1)).alias("refunds"), F.sum("refunded_total").cast(MONEY).alias("refunded_value")
    )
