"""Batch jobs that write: warehouse loads, the full refresh, the raw order
history, the quarantine list, the leads CSV and the purchase event outbox.

Every job takes the landing zone and an output folder; when the folder is
omitted, a fresh one is made under the cluster's shared checkpoint folder.
Tables are replaced only after their new version is completely written
(``storelens.sources.tables``). Each function returns what it wrote, read
back from storage.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators.events import (
    DEFAULT_CURRENCY,
    DEFAULT_SOURCE_URL,
    event_batches,
    purchase_events,
    shard_count,
)
from storelens.operators.loads import (
    ORDER_COLUMNS,
    load_abandoned_carts,
    load_ad_insights,
    load_customers,
    load_orders,
    load_products,
    type_orders,
)
from storelens.operators.quarantine import quarantine
from storelens.plans.reports import campaign_leads as campaign_leads_query
from storelens.plans.workspace import new_workspace, run_stages
from storelens.sources import fs
from storelens.sources.csv import read_csv_text, write_csv
from storelens.sources.landing import read_landed, read_landed_optional, read_landed_or_empty
from storelens.sources.schemas import OUTBOX, RAW_SCHEMAS, WAREHOUSE
from storelens.sources.tables import VersionedTable, read_table, replace_table

AsOf = str | datetime | None


def _out(spark: SparkSession, folder: str | None, name: str) -> str:
    return folder if folder else new_workspace(spark, name)


# ------------------------------------------------------------ single-table loads


def _load_and_read(spark: SparkSession, warehouse_dir: str, table: str, df: DataFrame, skip_empty: bool) -> DataFrame:
    path = fs.join(warehouse_dir, table)
    replace_table(spark, path, df, skip_empty=skip_empty)
    return read_table(spark, path, WAREHOUSE[table])


def orders_load(spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None, as_of: AsOf = None) -> DataFrame:
    """Load the typed orders table (current versions, 365-day lookback) into
    ``<warehouse>/orders``; an empty result keeps the old table."""
    wh = _out(spark, warehouse_dir, "warehouse")
    df = load_orders(read_landed(spark, landing_dir, "shop_orders"), as_of)
    return _load_and_read(spark, wh, "orders", df, skip_empty=True)


def products_load(spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load one row per variant of each product's current version."""
    wh = _out(spark, warehouse_dir, "warehouse")
    df = load_products(read_landed(spark, landing_dir, "catalog_products"))
    return _load_and_read(spark, wh, "products", df, skip_empty=True)


def customers_load(spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load one row per customer, its current version."""
    wh = _out(spark, warehouse_dir, "warehouse")
    df = load_customers(read_landed(spark, landing_dir, "shop_customers"))
    return _load_and_read(spark, wh, "customers", df, skip_empty=True)


def abandoned_carts_load(spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the abandoned carts; with no landed checkouts the table is empty."""
    wh = _out(spark, warehouse_dir, "warehouse")
    df = load_abandoned_carts(read_landed_or_empty(spark, landing_dir, "store_checkouts"))
    return _load_and_read(spark, wh, "abandoned_carts", df, skip_empty=False)


def ad_insights_load(spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None, as_of: AsOf = None) -> DataFrame:
    """Load the campaign-day table for the last 90 days; when no export was
    landed the stage is skipped and the table left as it was."""
    wh = _out(spark, warehouse_dir, "warehouse")
    path = fs.join(wh, "campaign_insights")
    raw = read_landed_optional(spark, landing_dir, "ad_insights")
    if raw is not None:
        replace_table(spark, path, load_ad_insights(raw, as_of), skip_empty=True)
    return read_table(spark, path, WAREHOUSE["campaign_insights"])


# ------------------------------------------------------------ events and outbox


def write_outbox(spark: SparkSession, events: DataFrame, outbox_dir: str, batch_size: int = 1000) -> int:
    """Replace the outbox with one row per delivery batch of ``events``;
    returns the number of events placed in batches (0 when none)."""
    table = VersionedTable(spark, outbox_dir)
    events = events.persist()
    try:
        table.commit({"data": event_batches(events, batch_size, shard_count(events))})
    finally:
        events.unpersist()
    placed = table.read("data", OUTBOX).agg(F.coalesce(F.sum("event_count"), F.lit(0)).alias("n"))
    return int(placed.first()["n"])


def send_batches(outbox: DataFrame, send) -> None:
    """Deliver outbox batches with ``send(batch_id, payload)``, called on the
    executors, one partition at a time (the caller's client is created per
    partition inside ``send`` or captured as a picklable factory).

    A retried task sends its batches again; receivers deduplicate on the
    events' ids, which stay stable.
    """

    def deliver(rows) -> None:
        for row in rows:
            send(row["batch_id"], row["payload"])

    outbox.select("batch_id", "payload").foreachPartition(deliver)


def purchase_event_outbox(
    spark: SparkSession,
    landing_dir: str,
    outbox_dir: str | None = None,
    as_of: AsOf = None,
    batch_size: int = 1000,
    source_url: str = DEFAULT_SOURCE_URL,
    default_currency: str = DEFAULT_CURRENCY,
) -> DataFrame:
    """Write the purchase events of recent paid orders as delivery batches of
    at most ``batch_size`` and return the outbox rows."""
    out = _out(spark, outbox_dir, "outbox")
    orders = load_orders(read_landed(spark, landing_dir, "shop_orders"), as_of)
    write_outbox(spark, purchase_events(orders, as_of, source_url, default_currency), out, batch_size)
    return VersionedTable(spark, out).read("data", OUTBOX)


# ------------------------------------------------------------ full refresh


@dataclass
class RefreshResult:
    """Rows written per table by one refresh; ``None`` marks a skipped write
    (empty result, old table kept)."""

    rows: dict[str, int | None] = field(default_factory=dict)


def refresh(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    as_of: AsOf = None,
    with_ads: bool = True,
    with_events: bool = True,
    batch_size: int = 1000,
    parallel: int = 4,
) -> RefreshResult:
    """Load orders, products, customers, carts and (optionally) ads, then
    (optionally) write the purchase event outbox from the new orders table.

    Each table is replaced only after its new version is complete, so a
    failing stage leaves that table as it was; a stage with no rows keeps the
    old table (carts excepted: no carts is a valid state). The table loads are
    independent, so up to ``parallel`` of them are submitted at once from
    separate threads and Spark runs their jobs side by side; the first
    failure is raised after the others finish.
    """
    stages = {
        "orders": (lambda: load_orders(read_landed(spark, landing_dir, "shop_orders"), as_of), True),
        "products": (lambda: load_products(read_landed(spark, landing_dir, "catalog_products")), True),
        "customers": (lambda: load_customers(read_landed(spark, landing_dir, "shop_customers")), True),
        "abandoned_carts": (lambda: load_abandoned_carts(read_landed_or_empty(spark, landing_dir, "store_checkouts")), False),
    }
    if with_ads:
        raw_ads = read_landed_optional(spark, landing_dir, "ad_insights")
        if raw_ads is not None:
            stages["campaign_insights"] = (lambda: load_ad_insights(raw_ads, as_of), True)

    def write(table: str, build: Callable[[], DataFrame], skip_empty: bool) -> int:
        return replace_table(spark, fs.join(warehouse_dir, table), build(), skip_empty=skip_empty) or 0

    outcomes = run_stages({table: partial(write, table, *stage) for table, stage in stages.items()}, parallel)
    result = RefreshResult(rows=dict(outcomes))
    if with_events and not result.rows.get("orders"):
        result.rows["purchase_events"] = 0  # the kept table's events were emitted before
    elif with_events:
        orders = read_table(spark, fs.join(warehouse_dir, "orders"), WAREHOUSE["orders"])
        events = purchase_events(orders, as_of)
        result.rows["purchase_events"] = write_outbox(spark, events, fs.join(warehouse_dir, "purchase_event_outbox"), batch_size)
    return result


def warehouse_refresh(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    as_of: AsOf = None,
    with_ads: bool = True,
    with_events: bool = True,
) -> DataFrame:
    """Run the full refresh and report the rows written per table."""
    wh = _out(spark, warehouse_dir, "warehouse")
    result = refresh(spark, landing_dir, wh, as_of, with_ads, with_events)
    return spark.createDataFrame(list(result.rows.items()), "table string, rows bigint")


# ------------------------------------------------------------ append-only history


def append_new_runs(spark: SparkSession, raw_orders: DataFrame, table_dir: str) -> int:
    """Append every landing run not yet in the table, typed as the orders
    table plus ``landed_at``, without deduplication. Returns the rows added.

    A run already present (its ``landed_at`` is in the table) is not
    appended again, so rerunning on the same landing zone adds nothing. A run
    that lands after later ones were appended is added too. Runs are written in ``landed_at``
    order within one append job.
    """
    rows = raw_orders.where(F.col("id").isNotNull())
    have = None
    if fs.exists(spark, table_dir):
        have = spark.read.parquet(table_dir).select("landed_at").distinct()
        missing = rows.select("landed_at").distinct().join(have, "landed_at", "left_anti")
        oldest = missing.agg(F.min("landed_at")).first()[0]
        if oldest is None:
            return 0
        # The range filter lets the scan skip files before the oldest missing run.
        rows = rows.where(F.col("landed_at") >= F.lit(oldest))
    typed = type_orders(rows, ORDER_COLUMNS, keep_landed_at=True)
    if have is not None:
        typed = typed.join(have, "landed_at", "left_anti").select(*ORDER_COLUMNS, "landed_at")
    before = spark.read.parquet(table_dir).count() if fs.exists(spark, table_dir) else 0
    typed.sortWithinPartitions("landed_at").write.mode("append").parquet(table_dir)
    return spark.read.parquet(table_dir).count() - before


def orders_append(spark: SparkSession, landing_dir: str, table_dir: str | None = None) -> DataFrame:
    """Append landed order records to an order history table, created on
    first use, and return the table."""
    path = table_dir or fs.join(new_workspace(spark, "order_history"), "orders_history")
    append_new_runs(spark, read_landed(spark, landing_dir, "shop_orders"), path)
    return spark.read.parquet(path).select(*ORDER_COLUMNS, "landed_at")


# ------------------------------------------------------------ quarantine


def quarantined(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rejected raw records of every landed table, with the reason."""
    landed = {t: read_landed_optional(spark, landing_dir, t) for t in RAW_SCHEMAS}
    frames = [quarantine(raw, t) for t, raw in landed.items() if raw is not None]
    if not frames:
        return spark.createDataFrame([], "source string, record_id string, landed_at timestamp, reason string")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def raw_quarantine(spark: SparkSession, landing_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Write the rejected records to a quarantine folder (one folder per
    source table) and return them."""
    path = quarantine_dir or fs.join(new_workspace(spark, "quarantine"), "rejected")
    quarantined(spark, landing_dir).write.mode("overwrite").partitionBy("source").parquet(path)
    return spark.read.schema("record_id string, landed_at timestamp, reason string, source string").parquet(path).select(
        "source", "record_id", "landed_at", "reason"
    )


# ------------------------------------------------------------ CSV export

LEAD_CSV_COLUMNS = ["name", "email", "origen", "monto"]


def export_leads(spark: SparkSession, leads: DataFrame, path: str) -> None:
    """Write campaign leads as CSV: name, email, origen, monto (2 decimals)."""
    write_csv(leads.select(*LEAD_CSV_COLUMNS), path)


def leads_csv_export(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the deduplicated campaign leads as UTF-8 CSV and return the
    file's lines read back as text columns."""
    path = out_dir or fs.join(new_workspace(spark, "leads_export"), "leads_csv")
    export_leads(spark, campaign_leads_query(spark, landing_dir), path)
    return read_csv_text(spark, path, LEAD_CSV_COLUMNS)


INVENTORY_CSV_COLUMNS = ["Producto", "Talle/Color", "SKU", "Stock", "Estado", "Precio"]


def export_inventory(spark: SparkSession, inventory: DataFrame, path: str) -> None:
    """Write the inventory list for spreadsheets: product, size/colour, SKU,
    stock, status and price, lowest stock first within each file."""
    from storelens.operators.inventory import inventory_export

    write_csv(inventory_export(inventory.sortWithinPartitions("stock", "product_id", "variant_id")), path)


def inventory_csv_export(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the published inventory with stock statuses as UTF-8 CSV and
    return the file's lines read back as text columns."""
    from storelens.plans.reports import _inventory

    path = out_dir or fs.join(new_workspace(spark, "inventory_export"), "inventory_csv")
    export_inventory(spark, _inventory(spark, landing_dir), path)
    return read_csv_text(spark, path, INVENTORY_CSV_COLUMNS)


__all__ = [
    "abandoned_carts_load",
    "ad_insights_load",
    "append_new_runs",
    "customers_load",
    "export_inventory",
    "export_leads",
    "inventory_csv_export",
    "leads_csv_export",
    "orders_append",
    "orders_load",
    "products_load",
    "purchase_event_outbox",
    "quarantined",
    "raw_quarantine",
    "refresh",
    "send_batches",
    "warehouse_refresh",
    "write_outbox",
]
