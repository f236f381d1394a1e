"""Inventory reports over the typed products (variant) table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.labels import STOCK_STATUSES, stock_badge, stock_status
from storelens.functions.parsing import MONEY


def inventory_status(products: DataFrame, critical: int = 2, low: int = 4) -> DataFrame:
    """Published variants with price, stock, stock status and inventory value
    (price times stock, negative when stock is). Of the columns that name the
    variant, those present are kept."""
    price = F.round("price", 2).cast(MONEY)
    names = ("product_id", "variant_id", "product_name", "variant_name", "sku")
    return products.where(F.col("published")).select(
        *[c for c in names if c in products.columns],
        price.alias("price"),
        "stock",
        stock_status("stock", critical, low).alias("stock_status"),
        F.round(price * F.col("stock"), 2).cast(MONEY).alias("inventory_value"),
    )


def stock_history(variants: DataFrame) -> DataFrame:
    """Stock of each variant at every landing that holds it, and since when it
    has been out: the first landing of the unbroken series of landings with
    stock 0 that ends here.

    ``variants`` holds a row per product, variant and landing; of repeated rows
    the smallest stock counts. They are reduced before the shuffle. The windows
    sort one variant's landings, which grow with time and not with the catalog.
    """
    landings = variants.groupBy("product_id", "variant_id", "landed_at").agg(F.min("stock").alias("stock"))
    series = Window.partitionBy("product_id", "variant_id").orderBy("landed_at")
    starts = (F.col("stock") == 0) & F.coalesce(F.lag("stock").over(series) != 0, F.lit(True))
    marked = landings.withColumn("start", F.when(starts, F.col("landed_at")))
    since = F.last("start", ignorenulls=True).over(series)
    return marked.select(
        "product_id", "variant_id", "landed_at", "stock", F.when(F.col("stock") == 0, since).alias("out_since")
    )


def by_name_then_stock(inventory: DataFrame) -> DataFrame:
    return inventory.orderBy("product_name", "stock", "product_id", "variant_id")


def inventory_by_status(inventory: DataFrame, statuses: Iterable[str] | None = None) -> DataFrame:
    """Variants in the chosen stock statuses with a coloured status badge.

    ``None`` selects all four statuses; an empty list selects nothing.
    """
    chosen = list(STOCK_STATUSES if statuses is None else statuses)
    keep = F.col("stock_status").isin(chosen) if chosen else F.lit(False)
    return inventory.where(keep).select("*", stock_badge("stock_status").alias("estado"))


def lowest_stock_first(inventory: DataFrame) -> DataFrame:
    return inventory.orderBy("stock", "product_id", "variant_id")


def inventory_kpis(inventory: DataFrame) -> DataFrame:
    """Published variant count, out-of-stock and critical counts, and total
    inventory value (0 when there are no rows)."""
    out, crit = STOCK_STATUSES[0], STOCK_STATUSES[1]
    return inventory.agg(
        F.count(F.lit(1)).alias("variants"),
        F.count_if(F.col("stock_status") == F.lit(out)).alias("out_of_stock"),
        F.count_if(F.col("stock_status") == F.lit(crit)).alias("critical"),
        F.coalesce(F.sum("inventory_value"), F.lit(0)).cast(MONEY).alias("inventory_value"),
    )


def inventory_export(inventory: DataFrame) -> DataFrame:
    """Spreadsheet columns of the inventory list: product, size/colour, SKU,
    stock, status and price (no inventory value)."""
    return inventory.select(
        F.col("product_name").alias("Producto"),
        F.col("variant_name").alias("Talle/Color"),
        F.col("sku").alias("SKU"),
        F.col("stock").alias("Stock"),
        F.col("stock_status").alias("Estado"),
        F.col("price").alias("Precio"),
    )
