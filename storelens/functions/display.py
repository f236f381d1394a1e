"""Display labels for report figures.

Reports return numbers; these helpers add the text a page shows next to
them: money as ``$1,234``, percentages as ``+12.3%`` or ``1.23%``, ratios as
``1.23x`` and dates as ``dd/mm/yyyy``. NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_label(c: str | Column, decimals: int = 0) -> Column:
    """``$1,234`` (thousands separated, exact halves to the even number, as the
    pages round them); below zero ``$-1,234``."""
    return F.concat(F.lit("$"), F.format_number(_col(c).cast("double"), decimals))


def change_label(c: str | Column) -> Column:
    """A signed percentage change with one decimal, ``+12.3%``; the value is
    rounded half away from zero on its decimal form first."""
    value = F.round(_col(c).cast("decimal(38,6)"), 1)
    return F.when(value.isNull(), F.lit(None)).otherwise(F.format_string("%+.1f%%", value.cast("double")))


def pct_label(c: str | Column, decimals: int = 2) -> Column:
    """``1.23%`` for a value already expressed in percent (such as ctr)."""
    value = F.round(_col(c).cast("decimal(38,6)"), decimals)
    return F.when(value.isNull(), F.lit(None)).otherwise(F.concat(F.format_number(value, decimals), F.lit("%")))


def ratio_label(c: str | Column, decimals: int = 2) -> Column:
    """``1.23x`` for a multiple such as return on ad spend."""
    value = F.round(_col(c).cast("decimal(38,6)"), decimals)
    return F.when(value.isNull(), F.lit(None)).otherwise(F.concat(F.format_number(value, decimals), F.lit("x")))


def date_label(c: str | Column) -> Column:
    """``dd/mm/yyyy``."""
    return F.date_format(_col(c), "dd/MM/yyyy")


# Column headings the report pages show, by report (report column -> heading).
DISPLAY_NAMES = {
    "daily_revenue": {
        "date": "Fecha",
        "total_orders": "Ordenes",
        "revenue": "Ingresos",
        "avg_order_value": "Ticket Promedio",
        "total_discounts": "Descuentos",
    },
    "top_customers": {"name": "Cliente", "email": "Email", "total_spent": "Total Gastado ($)"},
    "campaign_leads": {"name": "Nombre", "email": "Email", "origen": "Origen", "monto": "Monto carrito ($)"},
    "inventory_by_status": {
        "product_name": "Producto",
        "variant_name": "Talle/Color",
        "sku": "SKU",
        "stock": "Stock",
        "estado": "Estado",
        "price": "Precio",
        "inventory_value": "Valor Inventario",
    },
    "ads_detail": {
        "date": "Fecha",
        "campaign_name": "Campaña",
        "impressions": "Impresiones",
        "clicks": "Clicks",
        "spend": "Gasto",
        "ctr": "CTR %",
        "cpc": "CPC",
    },
}


def relabel(df: DataFrame, report: str | dict[str, str]) -> DataFrame:
    """Rename a report's columns to their display headings; columns without
    a heading keep their names."""
    mapping = DISPLAY_NAMES[report] if isinstance(report, str) else report
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def with_change_labels(mom: DataFrame) -> DataFrame:
    """Month-over-month figures plus their display labels."""
    return mom.select(
        "*",
        money_label("revenue_current").alias("revenue_current_label"),
        change_label("revenue_change_pct").alias("revenue_change_label"),
        change_label("orders_change_pct").alias("orders_change_label"),
        change_label("aov_change_pct").alias("aov_change_label"),
    )
