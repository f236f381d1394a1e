"""Declared schemas: raw landed records and the typed warehouse tables.

Raw numbers and times are declared as text and typed by ``functions``;
declaring them numeric would turn ``"12.50"`` into NULL in a JSON read.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from storelens.functions.parsing import MONEY, RATE

S, L, T = StringType(), LongType(), TimestampType()


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_CUSTOMER_REF = _struct(("id", L), ("name", S), ("email", S))

RAW_ORDERS = _struct(
    ("id", L),
    ("created_at", S),
    ("updated_at", S),
    ("status", S),
    ("payment_status", S),
    ("shipping_status", S),
    ("total", S),
    ("subtotal", S),
    ("discount", S),
    ("currency", S),
    ("customer", RAW_CUSTOMER_REF),
    ("landed_at", T),
)

RAW_CUSTOMERS = _struct(
    ("id", L),
    ("name", S),
    ("email", S),
    ("phone", S),
    ("created_at", S),
    ("last_order_id", L),
    ("orders_count", S),
    ("total_spent", S),
    ("landed_at", T),
)

RAW_CHECKOUTS = _struct(
    ("id", L),
    ("created_at", S),
    ("completed_at", S),
    ("contact_email", S),
    ("contact_name", S),
    ("total", S),
    ("currency", S),
    ("customer", RAW_CUSTOMER_REF),
    ("landed_at", T),
)

RAW_VARIANT = _struct(
    ("id", L),
    ("sku", S),
    ("price", S),
    ("stock", S),
    ("values", ArrayType(MapType(S, S))),
)

RAW_PRODUCTS = _struct(
    ("id", L),
    ("name", MapType(S, S)),
    ("published", BooleanType()),
    ("created_at", S),
    ("updated_at", S),
    ("variants", ArrayType(RAW_VARIANT)),
    ("landed_at", T),
)

RAW_AD_INSIGHTS = _struct(
    ("campaign_id", S),
    ("campaign_name", S),
    ("adset_name", S),
    ("date_start", S),
    ("date_stop", S),
    ("impressions", S),
    ("clicks", S),
    ("reach", S),
    ("spend", S),
    ("cpc", S),
    ("cpm", S),
    ("ctr", S),
    ("landed_at", T),
)

# Landed table name -> declared raw schema.
RAW_SCHEMAS = {
    "shop_orders": RAW_ORDERS,
    "shop_customers": RAW_CUSTOMERS,
    "store_checkouts": RAW_CHECKOUTS,
    "catalog_products": RAW_PRODUCTS,
    "ad_insights": RAW_AD_INSIGHTS,
}

ORDERS = _struct(
    ("order_id", S),
    ("created_at", T),
    ("status", S),
    ("payment_status", S),
    ("shipping_status", S),
    ("total", MONEY),
    ("subtotal", MONEY),
    ("discount", MONEY),
    ("currency", S),
    ("customer_id", S),
    ("customer_name", S),
    ("customer_email", S),
)

PRODUCTS = _struct(
    ("product_id", S),
    ("variant_id", S),
    ("product_name", S),
    ("sku", S),
    ("variant_name", S),
    ("price", MONEY),
    ("stock", L),
    ("published", BooleanType()),
    ("created_at", T),
    ("updated_at", T),
)

CUSTOMERS = _struct(
    ("customer_id", S),
    ("name", S),
    ("email", S),
    ("phone", S),
    ("created_at", T),
    ("last_order_id", S),
    ("orders_count", L),
    ("total_spent", MONEY),
)

ABANDONED_CARTS = _struct(
    ("checkout_id", S),
    ("created_at", T),
    ("completed_at", T),
    ("email", S),
    ("name", S),
    ("total", MONEY),
    ("currency", S),
)

CAMPAIGN_INSIGHTS = _struct(
    ("campaign_id", S),
    ("campaign_name", S),
    ("adset_name", S),
    ("date", DateType()),
    ("impressions", L),
    ("clicks", L),
    ("spend", MONEY),
    ("reach", L),
    ("cpc", RATE),
    ("cpm", RATE),
    ("ctr", RATE),
)

USER_DATA = _struct(("email", S), ("client_ip_address", S), ("client_user_agent", S))
CUSTOM_DATA = _struct(("value", MONEY), ("currency", S), ("order_id", S))

PURCHASE_EVENTS = _struct(
    ("event_name", S),
    ("event_time", L),
    ("event_id", S),
    ("event_source_url", S),
    ("user_data", USER_DATA),
    ("custom_data", CUSTOM_DATA),
)

# One row per delivery batch of purchase events.
OUTBOX = _struct(("batch_id", S), ("event_count", IntegerType()), ("event_ids", ArrayType(S)), ("payload", S))

# Warehouse table name -> schema.
WAREHOUSE = {
    "orders": ORDERS,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "abandoned_carts": ABANDONED_CARTS,
    "campaign_insights": CAMPAIGN_INSIGHTS,
}
