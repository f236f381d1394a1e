"""From landed raw records to typed warehouse rows.

Each ``load_*`` function takes the raw landed DataFrame (every landing run,
repeats included) and returns the typed table as a lazy plan: rejected
records are dropped, each key's current version (greatest ``landed_at``) is
chosen, and fields are typed by the rules in ``storelens.functions``.

Typing happens before the version choice, so the shuffle carries compact
typed values and only the columns a caller asks for: loaders take a ``columns``
list, and Parquet scans read just the raw fields those need.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.parsing import (
    as_of_instant,
    count_value_sql,
    money_value_sql,
    parse_time_sql,
    rate_value_sql,
    text_or_empty_sql,
    ts_literal,
)
from storelens.functions.periods import today_of
from storelens.functions.text import variant_label_sql
from storelens.operators.quarantine import loadable_sql
from storelens.operators.versions import latest_version
from storelens.sources.schemas import ABANDONED_CARTS, CAMPAIGN_INSIGHTS, CUSTOMERS, ORDERS, PRODUCTS

ORDER_COLUMNS = ORDERS.fieldNames()
CUSTOMER_COLUMNS = CUSTOMERS.fieldNames()
CART_COLUMNS = ABANDONED_CARTS.fieldNames()
PRODUCT_COLUMNS = PRODUCTS.fieldNames()
AD_COLUMNS = CAMPAIGN_INSIGHTS.fieldNames()


# Typed order columns as SQL over a raw order record.
ORDER_FIELDS = {
    "order_id": "CAST(id AS STRING)",
    "created_at": parse_time_sql("created_at"),
    "status": "status",
    "payment_status": "payment_status",
    "shipping_status": "shipping_status",
    "total": money_value_sql("total"),
    "subtotal": money_value_sql("subtotal"),
    "discount": money_value_sql("discount"),
    "currency": "currency",
    "customer_id": text_or_empty_sql("customer.id"),
    "customer_name": text_or_empty_sql("customer.name"),
    "customer_email": text_or_empty_sql("customer.email"),
}


def _typed(raw: DataFrame, table: str, fields: dict[str, str], columns: list[str], extra: tuple[str, ...] = ()) -> DataFrame:
    """Loadable raw records projected to typed columns in one ``selectExpr``."""
    exprs = [*extra, *[f"{fields[c]} AS {c}" for c in columns]]
    return raw.where(loadable_sql(table)).selectExpr(*exprs)


def type_orders(raw: DataFrame, columns: list[str] | None = None, keep_landed_at: bool = False) -> DataFrame:
    """Row-wise typing of raw order records (no version choice, no lookback)."""
    extra = ("landed_at",) if keep_landed_at else ()
    typed = _typed(raw, "shop_orders", ORDER_FIELDS, list(columns or ORDER_COLUMNS), extra)
    return typed.select(*(columns or ORDER_COLUMNS), *extra)


def load_orders(
    raw: DataFrame,
    as_of: str | datetime | None = None,
    lookback_days: int | None = 365,
    columns: list[str] | None = None,
) -> DataFrame:
    """The typed orders table: current version per order id, created within
    ``lookback_days`` before ``as_of`` or with an unknown creation time (no
    upper bound). Without ``lookback_days``, all orders."""
    columns = list(columns or ORDER_COLUMNS)
    needed = list(dict.fromkeys([*columns, "created_at"]))
    typed = _typed(raw, "shop_orders", ORDER_FIELDS, needed, ("id AS _id", "landed_at AS _landed_at"))
    current = latest_version(typed, ["_id"], "_landed_at")
    if lookback_days is None:
        return current.select(*columns)
    since = ts_literal(as_of_instant(as_of) - timedelta(days=lookback_days))
    kept = current.where((F.col("created_at") >= since) | F.col("created_at").isNull())
    return kept.select(*columns)


CUSTOMER_FIELDS = {
    "customer_id": "CAST(id AS STRING)",
    "name": text_or_empty_sql("name"),
    "email": text_or_empty_sql("email"),
    "phone": text_or_empty_sql("phone"),
    "created_at": parse_time_sql("created_at"),
    "last_order_id": text_or_empty_sql("last_order_id"),
    "orders_count": count_value_sql("orders_count"),
    "total_spent": money_value_sql("total_spent"),
}


def type_customers(raw: DataFrame, columns: list[str] | None = None, keep_landed_at: bool = False) -> DataFrame:
    extra = ("landed_at",) if keep_landed_at else ()
    return _typed(raw, "shop_customers", CUSTOMER_FIELDS, list(columns or CUSTOMER_COLUMNS), extra)


def load_customers(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The typed customers table: one row per customer id, its current version.

    Lifetime spend is taken as the store reports it, never derived from orders.
    """
    columns = list(columns or CUSTOMER_COLUMNS)
    typed = _typed(raw, "shop_customers", CUSTOMER_FIELDS, columns, ("id AS _id", "landed_at AS _landed_at"))
    return latest_version(typed, ["_id"], "_landed_at").select(*columns)


CART_FIELDS = {
    "checkout_id": "CAST(id AS STRING)",
    "created_at": parse_time_sql("created_at"),
    "completed_at": parse_time_sql("completed_at"),
    "email": "coalesce(nullif(contact_email, ''), customer.email, '')",
    "name": "coalesce(nullif(customer.name, ''), contact_name, '')",
    "total": money_value_sql("total"),
    "currency": text_or_empty_sql("currency"),
    # The version's fate, judged on the raw completion text: empty or
    # unparseable text counts as completed; a blank e-mail still counts.
    "abandoned": "completed_at IS NULL AND coalesce(nullif(contact_email, ''), customer.email, '') <> ''",
}


def type_checkouts(raw: DataFrame, keep_landed_at: bool = False) -> DataFrame:
    """Row-wise typing of checkouts, with ``abandoned`` telling whether the
    version qualifies as an abandoned cart."""
    extra = ("landed_at",) if keep_landed_at else ()
    typed = _typed(raw, "store_checkouts", CART_FIELDS, [*CART_COLUMNS, "abandoned"], extra)
    return typed.select(*CART_COLUMNS, "abandoned", *extra)


def load_abandoned_carts(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The typed abandoned carts table: checkouts whose current version is
    unfinished and has a contact e-mail."""
    columns = list(columns or CART_COLUMNS)
    payload = [c for c in columns if c != "checkout_id"]
    typed = _typed(raw, "store_checkouts", CART_FIELDS, [*payload, "abandoned"], ("id AS _id", "landed_at"))
    current = latest_version(typed, ["_id"], "landed_at").where("abandoned")
    return current.selectExpr("CAST(_id AS STRING) AS checkout_id", *payload).select(*columns)


def _explode_variants(current: DataFrame) -> DataFrame:
    """One row per variant; an empty list gives no row, a NULL list one row
    whose variant fields are all absent."""
    absent = F.array(F.lit(None).cast(current.schema["variants"].dataType.elementType))
    return current.select("*", F.explode(F.coalesce(F.col("variants"), absent)).alias("_v"))


# Typed variant columns as SQL over a product record exploded to ``_v``.
PRODUCT_FIELDS = {
    "product_id": "CAST(id AS STRING)",
    "variant_id": text_or_empty_sql("_v.id"),
    "product_name": text_or_empty_sql("try_element_at(name, 'es')"),
    "sku": text_or_empty_sql("_v.sku"),
    "variant_name": variant_label_sql("_v.`values`"),
    "price": money_value_sql("_v.price"),
    "stock": count_value_sql("_v.stock"),
    "published": "published",
    "created_at": parse_time_sql("created_at"),
    "updated_at": parse_time_sql("updated_at"),
}


# What typed product columns need beside the raw column of their own name.
PRODUCT_SOURCES = {"product_id": "id", "product_name": "name"}
VARIANT_SOURCES = {"variant_id": "id", "sku": "sku", "variant_name": "values", "price": "price", "stock": "stock"}


def type_products(current: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Variant rows of product records (one version per product expected)."""
    return _explode_variants(current).selectExpr(*[f"{PRODUCT_FIELDS[c]} AS {c}" for c in columns or PRODUCT_COLUMNS])


def load_checkouts(raw: DataFrame) -> DataFrame:
    """Every checkout's current version, typed, with the raw completion text
    kept as ``completed_text`` (its presence, not its parse, marks a
    completed checkout)."""
    fields = {**CART_FIELDS, "completed_text": "completed_at"}
    columns = [*CART_COLUMNS[1:], "completed_text"]
    typed = _typed(raw, "store_checkouts", fields, columns, ("id AS _id", "landed_at"))
    current = latest_version(typed, ["_id"], "landed_at")
    return current.selectExpr("CAST(_id AS STRING) AS checkout_id", *columns)


def landed_variants(raw: DataFrame) -> DataFrame:
    """The stock of every variant in every landed product record, all versions
    included; variants without an id are left out."""
    rows = raw.where(loadable_sql("catalog_products")).selectExpr("id", "landed_at", "explode(variants) AS _v")
    fields = [f"{PRODUCT_FIELDS[c]} AS {c}" for c in ("product_id", "variant_id", "stock")]
    return rows.where("_v.id IS NOT NULL").selectExpr(*fields, "landed_at")


def load_products(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The typed products table: one row per variant of each product's current
    version. Records and their variants are cut to what ``columns`` need before
    the version choice."""
    rows = raw.where(loadable_sql("catalog_products"))
    if columns:
        fields = [VARIANT_SOURCES[c] for c in columns if c in VARIANT_SOURCES] or ["id"]
        slim = ", ".join(f"'{f}', v.`{f}`" for f in fields)
        own = {PRODUCT_SOURCES.get(c, c) for c in columns if c not in VARIANT_SOURCES} - {"id"}
        rows = rows.selectExpr("id", "landed_at", *sorted(own), f"transform(variants, v -> named_struct({slim})) AS variants")
    return type_products(latest_version(rows, ["id"], "landed_at"), columns)


AD_FIELDS = {
    "campaign_id": "campaign_id",
    "campaign_name": text_or_empty_sql("campaign_name"),
    "adset_name": text_or_empty_sql("adset_name"),
    "date": "try_to_date(date_start, 'yyyy-MM-dd')",
    "impressions": count_value_sql("impressions"),
    "clicks": count_value_sql("clicks"),
    "spend": money_value_sql("spend"),
    "reach": count_value_sql("reach"),
    "cpc": rate_value_sql("cpc"),
    "cpm": rate_value_sql("cpm"),
    "ctr": rate_value_sql("ctr"),
}


def type_ad_insights(raw: DataFrame, keep_landed_at: bool = False) -> DataFrame:
    extra = ("landed_at",) if keep_landed_at else ()
    typed = _typed(raw, "ad_insights", AD_FIELDS, AD_COLUMNS, extra)
    return typed.select(*AD_COLUMNS, *extra)


def ad_window(as_of: str | datetime | None = None, window_days: int = 90) -> tuple:
    today = today_of(as_of)
    return today - timedelta(days=window_days), today


def load_ad_insights(
    raw: DataFrame,
    as_of: str | datetime | None = None,
    window_days: int = 90,
    columns: list[str] | None = None,
) -> DataFrame:
    """The typed campaign-day table: for each campaign and day within
    ``window_days`` before today (inclusive, so window_days + 1 dates), the
    latest restatement. Rates are copied from the platform, not recomputed.

    The day window is on the key, so it is applied before the version choice.
    """
    columns = list(columns or AD_COLUMNS)
    start, end = ad_window(as_of, window_days)
    needed = list(dict.fromkeys(["campaign_id", "date", *columns]))
    typed = _typed(raw, "ad_insights", AD_FIELDS, needed, ("landed_at AS _landed_at",)).where(
        F.col("date").between(F.lit(start), F.lit(end))
    )
    return latest_version(typed, ["campaign_id", "date"], "_landed_at").select(*columns)
