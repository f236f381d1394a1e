"""Rules that reject raw records the loads cannot type.

A record is rejected when it has no id, or (ad exports) an invalid day, or
when an amount, count or rate is neither missing nor a plain decimal number.
Unparseable times and empty fields are not rejected: they load as NULL or 0.
Loads drop rejected records; ``raw_quarantine`` lists them with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.parsing import is_plain_number_sql

# Numeric text fields checked per landed table.
NUMBER_FIELDS = {
    "shop_orders": ("total", "subtotal", "discount"),
    "shop_customers": ("total_spent", "orders_count"),
    "store_checkouts": ("total",),
    "ad_insights": ("impressions", "clicks", "spend", "reach", "cpc", "cpm", "ctr"),
}
ID_FIELD = {
    "shop_orders": "id",
    "shop_customers": "id",
    "store_checkouts": "id",
    "catalog_products": "id",
    "ad_insights": "campaign_id",
}


def _bad_number_sql(c: str) -> str:
    return f"NOT coalesce({c} IS NULL OR {c} = '' OR {is_plain_number_sql(c)}, false)"


def bad_number_sql(table: str) -> str:
    """SQL: true when any numeric text of the record is malformed."""
    if table == "catalog_products":
        check = f"v -> {_bad_number_sql('v.price')} OR {_bad_number_sql('v.stock')}"
        return f"coalesce(exists(coalesce(variants, array()), {check}), false)"
    return " OR ".join(f"({_bad_number_sql(c)})" for c in NUMBER_FIELDS[table])


BAD_DATE_SQL = (
    "NOT coalesce(date_start RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}\\\\z' "
    "AND try_to_date(date_start, 'yyyy-MM-dd') IS NOT NULL, false)"
)


def rejection_reason_sql(table: str) -> str:
    """SQL: the first failing rule for a raw record of ``table``, or NULL."""
    whens = [f"WHEN {ID_FIELD[table]} IS NULL THEN 'missing_id'"]
    if table == "ad_insights":
        whens.append(f"WHEN {BAD_DATE_SQL} THEN 'bad_date'")
    whens.append(f"WHEN {bad_number_sql(table)} THEN 'bad_number'")
    return "CASE " + " ".join(whens) + " END"


def loadable_sql(table: str) -> str:
    return f"({rejection_reason_sql(table)}) IS NULL"


def rejection_reason(table: str) -> Column:
    return F.expr(rejection_reason_sql(table))


def loadable(table: str) -> Column:
    """Predicate keeping the raw records that the loads can type."""
    return F.expr(loadable_sql(table))


def quarantine(raw: DataFrame, table: str) -> DataFrame:
    """Rejected records of one landed table: source, record_id, landed_at, reason.

    One output row per rejected raw row, repeats included.
    """
    return raw.selectExpr(
        f"'{table}' AS source",
        f"CAST({ID_FIELD[table]} AS STRING) AS record_id",
        "landed_at",
        f"{rejection_reason_sql(table)} AS reason",
    ).where("reason IS NOT NULL")
