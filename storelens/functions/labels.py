"""Business labels: spend tiers, stock statuses and status badges.

Labels are the Spanish texts the store's reports use; thresholds are
parameters with the store's defaults.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Spend tier labels, lowest first: never bought, under 50k, 50k-200k, over 200k.
SPEND_TIERS = ("Sin compras", "Bajo (< $50k)", "Medio ($50k-$200k)", "Alto (> $200k)")

# Stock status labels: out of stock, critical, low, fine.
STOCK_STATUSES = ("Sin Stock", "Stock Critico", "Stock Bajo", "OK")

# Coloured badges shown before each stock status: red, orange, yellow, green.
STOCK_BADGES = {
    "Sin Stock": "🔴 Sin Stock",
    "Stock Critico": "🟠 Stock Critico",
    "Stock Bajo": "🟡 Stock Bajo",
    "OK": "🟢 OK",
}


def spend_tier(total_spent: str | Column, low: int = 50_000, high: int = 200_000) -> Column:
    """Tier of a lifetime spend, first match: = 0, < low, < high, otherwise.

    Negative spend falls in the low tier and exactly ``high`` in the top one.
    """
    s = _col(total_spent)
    none, lower, middle, top = SPEND_TIERS
    return (
        F.when(s == 0, F.lit(none))
        .when(s < low, F.lit(lower))
        .when(s < high, F.lit(middle))
        .otherwise(F.lit(top))
    )


def stock_status(stock: str | Column, critical: int = 2, low: int = 4) -> Column:
    """Stock status, first match: = 0, <= critical (negatives too), <= low, OK."""
    s = _col(stock)
    out, crit, lo, ok = STOCK_STATUSES
    return (
        F.when(s == 0, F.lit(out))
        .when(s <= critical, F.lit(crit))
        .when(s <= low, F.lit(lo))
        .otherwise(F.lit(ok))
    )


def stock_badge(status: str | Column) -> Column:
    """The coloured badge text for a stock status; NULL for other values."""
    pairs = [F.lit(x) for kv in STOCK_BADGES.items() for x in kv]
    return F.try_element_at(F.create_map(*pairs), _col(status))
