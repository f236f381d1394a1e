"""Reference SQL for the report queries, written independently of the
DataFrame code, for DuckDB over the landed tables registered as views under
their names (``shop_orders``, ``shop_customers``, ``store_checkouts``,
``catalog_products``, ``ad_insights``).

Each constant states what one query returns at its default parameters
(``as_of`` 2024-06-20T12:00:00Z, preset ``this_month``). The tests run both
and compare rows. Rounded ratios use integer arithmetic on cents, half away
from zero, so both engines agree to the cent.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2024-06-20 12:00:00'"
TODAY = "DATE '2024-06-20'"
MONTH_START = "DATE '2024-06-01'"
PREV_START = "DATE '2024-05-01'"
PREV_END = "DATE '2024-05-31'"

_STAMP = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]T[0-9][0-9]:[0-9][0-9]:[0-9][0-9]"
_PLAIN = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"
# Leading or trailing Unicode white space, as RE2 spells it.
_SPACE = "^[\\s\\p{Z}\\x{0B}\\x{85}\\x{1C}-\\x{1F}]+|[\\s\\p{Z}\\x{0B}\\x{85}\\x{1C}-\\x{1F}]+$"


def _ts(c: str) -> str:
    """Time text (Z or +-HHMM offset) to a UTC timestamp, else NULL."""
    local = f"try_strptime(substr({c}, 1, 19), '%Y-%m-%dT%H:%M:%S')"
    offset = (
        f"(CASE WHEN substr({c}, 20, 1) = '-' THEN -1 ELSE 1 END)"
        f" * (CAST(substr({c}, 21, 2) AS BIGINT) * 60 + CAST(substr({c}, 23, 2) AS BIGINT))"
    )
    return (
        f"(CASE WHEN regexp_full_match({c}, '{_STAMP}Z') THEN {local}"
        f" WHEN regexp_full_match({c}, '{_STAMP}[+-][0-9][0-9][0-9][0-9]') THEN {local} - to_minutes({offset})"
        f" END)"
    )


def _money(c: str) -> str:
    return f"CAST(CASE WHEN {c} IS NULL OR {c} = '' THEN 0 ELSE TRY_CAST({c} AS DECIMAL(18,2)) END AS DECIMAL(18,2))"


def _rate(c: str) -> str:
    return f"CAST(CASE WHEN {c} IS NULL OR {c} = '' THEN 0 ELSE TRY_CAST({c} AS DECIMAL(18,6)) END AS DECIMAL(18,6))"


def _count(c: str) -> str:
    return f"CAST(CASE WHEN {c} IS NULL OR {c} = '' THEN 0 ELSE trunc(TRY_CAST({c} AS DECIMAL(38,10))) END AS BIGINT)"


def _ok(c: str) -> str:
    return f"({c} IS NULL OR {c} = '' OR regexp_full_match({c}, '{_PLAIN}'))"


def _ratio(num_units: str, den_units: str) -> str:
    """round(num / den, 2) half away from zero, from whole units (HUGEINT)."""
    n, d = f"CAST({num_units} AS HUGEINT)", f"CAST({den_units} AS HUGEINT)"
    q = f"((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) AND {n} <> 0 THEN -{q} ELSE {q} END)"
    return f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST(CAST({signed} AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END)"


def _avg_money(total: str, count: str) -> str:
    return _ratio(f"{total} * 100", count)


def _mean(c: str) -> str:
    return f"(CAST(sum({c}) AS DOUBLE) / CAST(count({c}) AS DOUBLE))"


def _pct(cur: str, prev: str) -> str:
    return f"(CASE WHEN CAST({prev} AS DOUBLE) = 0 THEN NULL ELSE (CAST({cur} AS DOUBLE) - CAST({prev} AS DOUBLE)) * 100.0 / CAST({prev} AS DOUBLE) END)"


def _hash(c: str) -> str:
    return f"(CASE WHEN {c} IS NULL OR {c} = '' THEN NULL ELSE sha256(lower(regexp_replace({c}, '{_SPACE}', '', 'g'))) END)"


ORDERS_TYPED = f"""
    SELECT id, landed_at,
           CAST(id AS VARCHAR) AS order_id, {_ts('created_at')} AS created_at,
           status, payment_status, shipping_status,
           {_money('total')} AS total, {_money('subtotal')} AS subtotal, {_money('discount')} AS discount,
           currency,
           coalesce(CAST(customer.id AS VARCHAR), '') AS customer_id,
           coalesce(customer.name, '') AS customer_name,
           coalesce(customer.email, '') AS customer_email
    FROM shop_orders
    WHERE id IS NOT NULL AND {_ok('total')} AND {_ok('subtotal')} AND {_ok('discount')}"""

ORDER_COLS = (
    "order_id, created_at, status, payment_status, shipping_status, total, subtotal, discount, "
    "currency, customer_id, customer_name, customer_email"
)

ORDERS_CTE = f"""orders AS (
    SELECT {ORDER_COLS} FROM ({ORDERS_TYPED}) t
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1
),
current_orders AS (
    SELECT * FROM orders WHERE created_at >= {AS_OF} - INTERVAL 365 DAY OR created_at IS NULL
),
paid AS (SELECT * FROM current_orders WHERE payment_status = 'paid'),
daily AS (
    SELECT CAST(created_at AS DATE) AS date, count(*) AS total_orders,
           CAST(sum(total) AS DECIMAL(18,2)) AS revenue,
           {_avg_money('sum(total)', 'count(*)')} AS avg_order_value,
           CAST(sum(discount) AS DECIMAL(18,2)) AS total_discounts
    FROM paid GROUP BY 1
),
monthly AS (
    SELECT strftime(CAST(created_at AS DATE), '%Y-%m') AS month, count(*) AS total_orders,
           CAST(sum(total) AS DECIMAL(18,2)) AS revenue,
           {_avg_money('sum(total)', 'count(*)')} AS avg_order_value
    FROM paid GROUP BY 1
),
split AS (
    SELECT CASE WHEN date >= {MONTH_START} THEN 'current' ELSE 'previous' END AS period, *
    FROM daily WHERE date >= {MONTH_START} OR date BETWEEN {PREV_START} AND {PREV_END}
)"""

CUSTOMERS_CTE = f"""customers AS (
    SELECT CAST(id AS VARCHAR) AS customer_id, coalesce(name, '') AS name, coalesce(email, '') AS email,
           coalesce(phone, '') AS phone, {_ts('created_at')} AS created_at,
           coalesce(CAST(last_order_id AS VARCHAR), '') AS last_order_id,
           {_count('orders_count')} AS orders_count, {_money('total_spent')} AS total_spent
    FROM shop_customers
    WHERE id IS NOT NULL AND {_ok('total_spent')} AND {_ok('orders_count')}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1
),
segments AS (
    SELECT CASE WHEN total_spent = 0 THEN 'Sin compras' WHEN total_spent < 50000 THEN 'Bajo (< $50k)'
                WHEN total_spent < 200000 THEN 'Medio ($50k-$200k)' ELSE 'Alto (> $200k)' END AS segment,
           count(*) AS customers, CAST(sum(total_spent) AS DECIMAL(18,2)) AS revenue,
           {_avg_money('sum(total_spent)', 'count(*)')} AS avg_spent
    FROM customers GROUP BY 1
),
unconverted AS (
    SELECT customer_id, name, email, CAST(created_at AS DATE) AS fecha_registro, created_at
    FROM customers WHERE total_spent = 0 AND email <> ''
)"""

CARTS_CTE = f"""carts AS (
    SELECT checkout_id, created_at, completed_at, email, name, total, currency FROM (
        SELECT CAST(id AS VARCHAR) AS checkout_id, {_ts('created_at')} AS created_at,
               CAST(NULL AS TIMESTAMP) AS completed_at,
               coalesce(nullif(contact_email, ''), customer.email, '') AS email,
               coalesce(nullif(customer.name, ''), contact_name, '') AS name,
               {_money('total')} AS total, coalesce(currency, '') AS currency,
               completed_at AS raw_completed_at
        FROM store_checkouts
        WHERE id IS NOT NULL AND {_ok('total')}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1
    ) c WHERE raw_completed_at IS NULL AND email <> ''
),
cart_rows AS (
    SELECT checkout_id, name, email, CAST(round(total, 2) AS DECIMAL(18,2)) AS total,
           CAST(created_at AS DATE) AS fecha, created_at
    FROM carts
)"""

LEADS_CTE = f"""{CUSTOMERS_CTE},
{CARTS_CTE},
candidates AS (
    SELECT name, email, 'Sin compras' AS origen, CAST(0 AS DECIMAL(18,2)) AS monto,
           customer_id AS source_id, created_at FROM unconverted
    UNION ALL
    SELECT name, email, 'Carrito abandonado', total, checkout_id, created_at FROM cart_rows
),
leads AS (
    SELECT name, email, origen, monto, source_id FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY email
        ORDER BY CASE WHEN origen = 'Carrito abandonado' THEN 0 ELSE 1 END,
                 created_at DESC NULLS LAST, CAST(source_id AS DECIMAL(38,0))) = 1
)"""

PRODUCTS_CTE = f"""product_current AS (
    SELECT * FROM catalog_products
    WHERE id IS NOT NULL AND NOT coalesce(list_bool_or(list_transform(coalesce(variants, []),
          lambda v: NOT ({_ok('v.price')} AND {_ok('v.stock')}))), false)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1
),
variant_rows AS (
    SELECT p.id, p.name, p.published, p.created_at, p.updated_at, u.v
    FROM product_current p, unnest(p.variants) AS u(v)
    UNION ALL
    SELECT id, name, published, created_at, updated_at, NULL FROM product_current WHERE variants IS NULL
),
products AS (
    SELECT CAST(id AS VARCHAR) AS product_id,
           coalesce(CAST(v.id AS VARCHAR), '') AS variant_id,
           coalesce(name['es'], '') AS product_name,
           coalesce(v.sku, '') AS sku,
           coalesce(array_to_string(list_transform(v."values",
               lambda x: coalesce(nullif(x['es'], ''), nullif(x['en'], ''), '')), ', '), '') AS variant_name,
           {_money('v.price')} AS price,
           {_count('v.stock')} AS stock,
           published, {_ts('created_at')} AS created_at, {_ts('updated_at')} AS updated_at
    FROM variant_rows
),
inventory AS (
    SELECT product_id, variant_id, product_name, variant_name, sku,
           CAST(round(price, 2) AS DECIMAL(18,2)) AS price, stock,
           CASE WHEN stock = 0 THEN 'Sin Stock' WHEN stock <= 2 THEN 'Stock Critico'
                WHEN stock <= 4 THEN 'Stock Bajo' ELSE 'OK' END AS stock_status,
           CAST(round(price * stock, 2) AS DECIMAL(18,2)) AS inventory_value
    FROM products WHERE published
)"""

ADS_CTE = f"""ads AS (
    SELECT campaign_id, coalesce(campaign_name, '') AS campaign_name, coalesce(adset_name, '') AS adset_name,
           CAST(date_start AS DATE) AS date,
           {_count('impressions')} AS impressions, {_count('clicks')} AS clicks,
           {_money('spend')} AS spend, {_count('reach')} AS reach,
           {_rate('cpc')} AS cpc, {_rate('cpm')} AS cpm, {_rate('ctr')} AS ctr
    FROM ad_insights
    WHERE campaign_id IS NOT NULL AND regexp_full_match(date_start, '[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]')
      AND try_strptime(date_start, '%Y-%m-%d') IS NOT NULL
      AND {_ok('impressions')} AND {_ok('clicks')} AND {_ok('spend')} AND {_ok('reach')}
      AND {_ok('cpc')} AND {_ok('cpm')} AND {_ok('ctr')}
      AND CAST(date_start AS DATE) BETWEEN {TODAY} - INTERVAL 90 DAY AND {TODAY}
    QUALIFY row_number() OVER (PARTITION BY campaign_id, date_start ORDER BY landed_at DESC) = 1
),
detail AS (
    SELECT campaign_id, date, campaign_name, impressions, clicks,
           CAST(round(spend, 2) AS DECIMAL(18,2)) AS spend,
           CAST(round(ctr, 2) AS DECIMAL(18,2)) AS ctr,
           CAST(round(cpc, 2) AS DECIMAL(18,2)) AS cpc
    FROM ads
),
spend_by_day AS (SELECT date, CAST(sum(spend) AS DECIMAL(18,2)) AS spend FROM ads GROUP BY date),
sales AS (
    SELECT CAST(created_at AS DATE) AS date, CAST(sum(total) AS DECIMAL(18,2)) AS revenue, count(*) AS orders
    FROM paid GROUP BY 1
),
roas AS (
    SELECT s.date, s.spend AS ad_spend, coalesce(x.revenue, 0)::DECIMAL(18,2) AS revenue,
           {_ratio('CAST(coalesce(x.revenue, 0) AS DECIMAL(38,2)) * 10000', 'CAST(s.spend AS DECIMAL(38,2)) * 100')} AS roas,
           coalesce(x.orders, 0)::BIGINT AS orders
    FROM spend_by_day s LEFT JOIN sales x ON s.date = x.date
)"""

# ---------------------------------------------------------------- orders

ORDERS_LOAD = f"WITH {ORDERS_CTE} SELECT * FROM current_orders"
PAID_ORDERS = f"WITH {ORDERS_CTE} SELECT * FROM paid"
DAILY_REVENUE = f"WITH {ORDERS_CTE} SELECT * FROM daily"
MONTHLY_REVENUE = f"WITH {ORDERS_CTE} SELECT * FROM monthly"
ORDERS_BY_STATUS = f"""WITH {ORDERS_CTE}
SELECT payment_status, count(*) AS orders, CAST(round(sum(total), 2) AS DECIMAL(18,2)) AS value
FROM current_orders GROUP BY payment_status"""
PAYMENT_STATUS_SHARE = f"""WITH {ORDERS_CTE},
s AS (SELECT payment_status, count(*) AS orders, CAST(round(sum(total), 2) AS DECIMAL(18,2)) AS value
      FROM current_orders GROUP BY payment_status)
SELECT payment_status, orders, value, CAST(orders AS DOUBLE) / CAST(sum(orders) OVER () AS DOUBLE) AS share FROM s"""
DAILY_REVENUE_IN_PERIOD = f"WITH {ORDERS_CTE} SELECT * FROM daily WHERE date BETWEEN {MONTH_START} AND {TODAY}"
MONTHS_IN_PERIOD = f"""WITH {ORDERS_CTE} SELECT * FROM monthly
WHERE CAST(month || '-01' AS DATE) BETWEEN {MONTH_START} AND {TODAY}"""
REVENUE_KPIS = f"""WITH {ORDERS_CTE}
SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(coalesce(sum(total_orders), 0) AS BIGINT) AS orders,
       CAST(coalesce(sum(total_discounts), 0) AS DECIMAL(18,2)) AS discounts,
       {_mean('avg_order_value')} AS avg_order_value
FROM daily WHERE date BETWEEN {MONTH_START} AND {TODAY}"""
MONTH_SPLIT = f"WITH {ORDERS_CTE} SELECT * FROM split"
_MOM_TOTALS = """
    CAST(coalesce(sum(revenue) FILTER (WHERE period = 'current'), 0) AS DECIMAL(18,2)) AS revenue_current,
    CAST(coalesce(sum(revenue) FILTER (WHERE period = 'previous'), 0) AS DECIMAL(18,2)) AS revenue_previous,
    CAST(coalesce(sum(total_orders) FILTER (WHERE period = 'current'), 0) AS BIGINT) AS orders_current,
    CAST(coalesce(sum(total_orders) FILTER (WHERE period = 'previous'), 0) AS BIGINT) AS orders_previous,
    coalesce(CAST(sum(avg_order_value) FILTER (WHERE period = 'current') AS DOUBLE)
             / CAST(count(avg_order_value) FILTER (WHERE period = 'current') AS DOUBLE), 0.0) AS aov_current,
    coalesce(CAST(sum(avg_order_value) FILTER (WHERE period = 'previous') AS DOUBLE)
             / CAST(count(avg_order_value) FILTER (WHERE period = 'previous') AS DOUBLE), 0.0) AS aov_previous"""
_MOM_SELECT = f"""revenue_current, revenue_previous, {_pct('revenue_current', 'revenue_previous')} AS revenue_change_pct,
       orders_current, orders_previous, {_pct('orders_current', 'orders_previous')} AS orders_change_pct,
       aov_current, aov_previous, {_pct('aov_current', 'aov_previous')} AS aov_change_pct"""
MONTH_OVER_MONTH = f"""WITH {ORDERS_CTE}, t AS (SELECT {_MOM_TOTALS} FROM split)
SELECT {_MOM_SELECT} FROM t"""
PERIOD_BOUNDS = f"SELECT 'this_month' AS preset, {MONTH_START} AS start_date, {TODAY} AS end_date"
CUMULATIVE_REVENUE = f"""WITH {ORDERS_CTE}
SELECT date, revenue, CAST(sum(revenue) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       AS DECIMAL(18,2)) AS cumulative_revenue
FROM split WHERE period = 'current'"""
MONTHLY_HISTORY = f"""WITH {ORDERS_CTE}
SELECT strftime(date, '%Y-%m') AS month, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(total_orders) AS BIGINT) AS orders
FROM daily WHERE date IS NOT NULL GROUP BY 1"""
PENDING_AMOUNT = f"""WITH {ORDERS_CTE}
SELECT CAST(coalesce(round(sum(total) FILTER (WHERE payment_status = 'pending'), 2), 0) AS DECIMAL(18,2)) AS pending_value
FROM current_orders"""
DAILY_SALES = f"""WITH {ORDERS_CTE}
SELECT CAST(created_at AS DATE) AS date, CAST(sum(total) AS DECIMAL(18,2)) AS revenue, count(*) AS orders
FROM paid GROUP BY 1"""
ORDER_VERSIONS = """WITH r AS (SELECT * FROM shop_orders WHERE id IS NOT NULL),
d AS (SELECT DISTINCT * FROM r)
SELECT CAST(a.id AS VARCHAR) AS order_id, a.landings, b.versions, a.first_landed_at, a.last_landed_at,
       a.first_payment_status, a.last_payment_status,
       a.first_payment_status IS DISTINCT FROM a.last_payment_status AS changed
FROM (SELECT id, count(*) AS landings, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
             arg_min_null(payment_status, landed_at) AS first_payment_status,
             arg_max_null(payment_status, landed_at) AS last_payment_status
      FROM r GROUP BY id) a
JOIN (SELECT id, count(*) AS versions FROM d GROUP BY id) b ON a.id = b.id"""

# ---------------------------------------------------------------- customers

CUSTOMERS_LOAD = f"WITH {CUSTOMERS_CTE} SELECT * FROM customers"
CUSTOMER_SEGMENTS = f"WITH {CUSTOMERS_CTE} SELECT * FROM segments"
SEGMENT_SHARE = f"""WITH {CUSTOMERS_CTE}
SELECT segment, customers, CAST(customers AS DOUBLE) / CAST(sum(customers) OVER () AS DOUBLE) AS share FROM segments"""
TOP_CUSTOMERS = f"""WITH {CUSTOMERS_CTE}
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, CAST(customer_id AS DECIMAL(38,0))) AS INTEGER) AS rank,
       customer_id, name, email, total_spent
FROM customers WHERE total_spent > 0
ORDER BY total_spent DESC, CAST(customer_id AS DECIMAL(38,0)) LIMIT 20"""
UNCONVERTED_CUSTOMERS = f"WITH {CUSTOMERS_CTE} SELECT * FROM unconverted"
ABANDONED_CARTS_LOAD = f"WITH {CARTS_CTE} SELECT * FROM carts"
CART_REPORT = f"WITH {CARTS_CTE} SELECT * FROM cart_rows"
LEAD_CANDIDATES = f"WITH {LEADS_CTE} SELECT * FROM candidates"
CAMPAIGN_LEADS = f"WITH {LEADS_CTE} SELECT * FROM leads"
LEADS_CSV_EXPORT = f"""WITH {LEADS_CTE}
SELECT name, email, origen, CAST(monto AS VARCHAR) AS monto FROM leads"""
LEAD_SUMMARY = f"""WITH {LEADS_CTE}
SELECT (SELECT count(*) FROM leads) AS unique_contacts,
       (SELECT count(*) FROM unconverted) AS never_bought,
       (SELECT count(*) FROM cart_rows) AS carts,
       (SELECT CAST(coalesce(sum(total), 0) AS DECIMAL(18,2)) FROM cart_rows) AS cart_value"""
CUSTOMER_KPIS = f"""WITH {CUSTOMERS_CTE}, {CARTS_CTE}
SELECT (SELECT CAST(coalesce(sum(customers), 0) AS BIGINT) FROM segments) AS total_customers,
       (SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) FROM segments) AS total_revenue,
       (SELECT {_mean('avg_spent')} FROM segments) AS avg_of_tier_averages,
       (SELECT count(*) FROM unconverted) + (SELECT count(*) FROM cart_rows) AS opportunities"""
CUSTOMER_SPEND_RECONCILIATION = f"""WITH {ORDERS_CTE}, {CUSTOMERS_CTE},
per AS (SELECT customer_id, count(*) AS n, sum(total) AS revenue FROM paid GROUP BY customer_id)
SELECT c.customer_id, c.total_spent AS reported_spent, CAST(coalesce(p.n, 0) AS BIGINT) AS paid_orders,
       CAST(coalesce(p.revenue, 0) AS DECIMAL(18,2)) AS paid_revenue,
       CAST(c.total_spent - coalesce(p.revenue, 0) AS DECIMAL(18,2)) AS difference
FROM customers c LEFT JOIN per p ON c.customer_id = p.customer_id"""

# ---------------------------------------------------------------- inventory

PRODUCTS_LOAD = f"WITH {PRODUCTS_CTE} SELECT * FROM products"
INVENTORY_STATUS = f"WITH {PRODUCTS_CTE} SELECT * FROM inventory"
INVENTORY_BY_STATUS = f"""WITH {PRODUCTS_CTE}
SELECT *, CASE stock_status WHEN 'Sin Stock' THEN '🔴 Sin Stock' WHEN 'Stock Critico' THEN '🟠 Stock Critico'
                            WHEN 'Stock Bajo' THEN '🟡 Stock Bajo' WHEN 'OK' THEN '🟢 OK' END AS estado
FROM inventory"""
_INVENTORY_TOTALS = """count(*) AS variants, count(*) FILTER (WHERE stock_status = 'Sin Stock') AS out_of_stock,
       count(*) FILTER (WHERE stock_status = 'Stock Critico') AS critical,
       CAST(coalesce(sum(inventory_value), 0) AS DECIMAL(18,2)) AS inventory_value"""
INVENTORY_KPIS = f"WITH {PRODUCTS_CTE} SELECT {_INVENTORY_TOTALS} FROM inventory"
INVENTORY_CSV_EXPORT = f"""WITH {PRODUCTS_CTE}
SELECT product_name AS "Producto", variant_name AS "Talle/Color", sku AS "SKU", CAST(stock AS VARCHAR) AS "Stock",
       stock_status AS "Estado", CAST(price AS VARCHAR) AS "Precio"
FROM inventory"""

# ---------------------------------------------------------------- ads

AD_INSIGHTS_LOAD = f"WITH {ORDERS_CTE}, {ADS_CTE} SELECT * FROM ads"
ADS_DETAIL = f"WITH {ORDERS_CTE}, {ADS_CTE} SELECT * FROM detail"
ADS_IN_PERIOD = f"WITH {ORDERS_CTE}, {ADS_CTE} SELECT * FROM detail WHERE date BETWEEN {MONTH_START} AND {TODAY}"
DAILY_SPEND = f"WITH {ORDERS_CTE}, {ADS_CTE} SELECT * FROM spend_by_day"
DAILY_ROAS = f"WITH {ORDERS_CTE}, {ADS_CTE} SELECT * FROM roas"
ROAS_IN_PERIOD = f"WITH {ORDERS_CTE}, {ADS_CTE} SELECT * FROM roas WHERE date BETWEEN {MONTH_START} AND {TODAY}"
ADS_KPIS = f"""WITH {ORDERS_CTE}, {ADS_CTE},
d AS (SELECT * FROM detail WHERE date BETWEEN {MONTH_START} AND {TODAY}),
r AS (SELECT * FROM roas WHERE date BETWEEN {MONTH_START} AND {TODAY}),
k AS (SELECT (SELECT CAST(coalesce(sum(spend), 0) AS DECIMAL(18,2)) FROM d) AS total_spend,
             (SELECT CAST(coalesce(sum(impressions), 0) AS BIGINT) FROM d) AS impressions,
             (SELECT CAST(coalesce(sum(clicks), 0) AS BIGINT) FROM d) AS clicks,
             (SELECT {_mean('ctr')} FROM d) AS avg_ctr,
             (SELECT {_mean('cpc')} FROM d) AS avg_cpc,
             (SELECT {_mean('roas')} FROM r) AS avg_roas)
SELECT *, CASE WHEN avg_roas >= 3 THEN 'Bueno' ELSE 'Bajo' END AS verdict FROM k"""
CAMPAIGN_SUMMARY = f"""WITH {ORDERS_CTE}, {ADS_CTE}
SELECT campaign_name, CAST(sum(spend) AS DECIMAL(18,2)) AS spend, CAST(sum(impressions) AS BIGINT) AS impressions,
       CAST(sum(clicks) AS BIGINT) AS clicks, {_mean('ctr')} AS ctr, {_mean('cpc')} AS cpc
FROM detail WHERE date BETWEEN {MONTH_START} AND {TODAY} GROUP BY campaign_name"""

# ---------------------------------------------------------------- overview

_OVERVIEW = f"""WITH {ORDERS_CTE}, {CUSTOMERS_CTE}, {PRODUCTS_CTE},
m AS (SELECT {_MOM_TOTALS} FROM split),
i AS (SELECT {_INVENTORY_TOTALS} FROM inventory),
p AS (SELECT CAST(coalesce(round(sum(total) FILTER (WHERE payment_status = 'pending'), 2), 0) AS DECIMAL(18,2))
             AS pending_value FROM current_orders),
u AS (SELECT count(*) AS unconverted_customers FROM unconverted),
o AS (SELECT {_MOM_SELECT}, variants, out_of_stock, critical, inventory_value, pending_value, unconverted_customers
      FROM m, i, p, u)"""
OVERVIEW_REPORT = f"{_OVERVIEW} SELECT * FROM o"
OVERVIEW_ALERTS = f"""{_OVERVIEW}
SELECT 'out_of_stock' AS alert, 'error' AS severity, CAST(out_of_stock AS DECIMAL(18,2)) AS value FROM o WHERE out_of_stock > 0
UNION ALL SELECT 'critical_stock', 'warning', CAST(critical AS DECIMAL(18,2)) FROM o WHERE critical > 0
UNION ALL SELECT 'pending_payments', 'warning', pending_value FROM o WHERE pending_value > 0
UNION ALL SELECT 'unconverted_customers', 'info', CAST(unconverted_customers AS DECIMAL(18,2)) FROM o
          WHERE unconverted_customers > 0
UNION ALL SELECT 'all_clear', 'success', CAST(0 AS DECIMAL(18,2)) FROM o
          WHERE out_of_stock = 0 AND critical = 0 AND pending_value = 0"""

# ---------------------------------------------------------------- events

PURCHASE_EVENTS = f"""WITH {ORDERS_CTE}
SELECT 'Purchase' AS event_name, CAST(epoch(created_at) AS BIGINT) AS event_time, order_id AS event_id,
       'https://store.example/checkout' AS event_source_url,
       struct_pack(email := {_hash('customer_email')}, client_ip_address := CAST(NULL AS VARCHAR),
                   client_user_agent := CAST(NULL AS VARCHAR)) AS user_data,
       struct_pack(value := total, currency := coalesce(currency, 'ARS'), order_id := order_id) AS custom_data
FROM paid WHERE created_at >= {AS_OF} - INTERVAL 7 DAY"""

PURCHASE_EVENT_STREAM = f"""WITH t AS ({ORDERS_TYPED}),
q AS (SELECT * FROM t WHERE payment_status = 'paid' AND created_at IS NOT NULL
        AND landed_at >= created_at AND landed_at <= created_at + INTERVAL 7 DAY
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at) = 1)
SELECT 'Purchase' AS event_name, CAST(epoch(created_at) AS BIGINT) AS event_time, order_id AS event_id,
       'https://store.example/checkout' AS event_source_url,
       struct_pack(email := {_hash('customer_email')}, client_ip_address := CAST(NULL AS VARCHAR),
                   client_user_agent := CAST(NULL AS VARCHAR)) AS user_data,
       struct_pack(value := total, currency := coalesce(currency, 'ARS'), order_id := order_id) AS custom_data
FROM q"""

ORDERS_APPEND = f"SELECT {ORDER_COLS}, landed_at FROM ({ORDERS_TYPED}) t"

RAW_QUARANTINE = f"""
SELECT 'shop_orders' AS source, CAST(id AS VARCHAR) AS record_id, landed_at,
       CASE WHEN id IS NULL THEN 'missing_id' ELSE 'bad_number' END AS reason
FROM shop_orders WHERE id IS NULL OR NOT ({_ok('total')} AND {_ok('subtotal')} AND {_ok('discount')})
UNION ALL
SELECT 'shop_customers', CAST(id AS VARCHAR), landed_at, CASE WHEN id IS NULL THEN 'missing_id' ELSE 'bad_number' END
FROM shop_customers WHERE id IS NULL OR NOT ({_ok('total_spent')} AND {_ok('orders_count')})
UNION ALL
SELECT 'store_checkouts', CAST(id AS VARCHAR), landed_at, CASE WHEN id IS NULL THEN 'missing_id' ELSE 'bad_number' END
FROM store_checkouts WHERE id IS NULL OR NOT {_ok('total')}
UNION ALL
SELECT 'catalog_products', CAST(id AS VARCHAR), landed_at, CASE WHEN id IS NULL THEN 'missing_id' ELSE 'bad_number' END
FROM catalog_products WHERE id IS NULL OR coalesce(list_bool_or(list_transform(coalesce(variants, []),
     lambda v: NOT ({_ok('v.price')} AND {_ok('v.stock')}))), false)
UNION ALL
SELECT 'ad_insights', campaign_id, landed_at,
       CASE WHEN campaign_id IS NULL THEN 'missing_id'
            WHEN NOT coalesce(regexp_full_match(date_start, '[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]')
                              AND try_strptime(date_start, '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date'
            ELSE 'bad_number' END
FROM ad_insights
WHERE campaign_id IS NULL
   OR NOT coalesce(regexp_full_match(date_start, '[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]')
                   AND try_strptime(date_start, '%Y-%m-%d') IS NOT NULL, false)
   OR NOT ({_ok('impressions')} AND {_ok('clicks')} AND {_ok('spend')} AND {_ok('reach')}
           AND {_ok('cpc')} AND {_ok('cpm')} AND {_ok('ctr')})"""

WAREHOUSE_REFRESH = f"""WITH {ORDERS_CTE}, {CUSTOMERS_CTE}, {CARTS_CTE}, {PRODUCTS_CTE}, {ADS_CTE}
SELECT 'orders' AS "table", (SELECT count(*) FROM current_orders) AS rows
UNION ALL SELECT 'products', (SELECT count(*) FROM products)
UNION ALL SELECT 'customers', (SELECT count(*) FROM customers)
UNION ALL SELECT 'abandoned_carts', (SELECT count(*) FROM carts)
UNION ALL SELECT 'campaign_insights', (SELECT count(*) FROM ads)
UNION ALL SELECT 'purchase_events', (SELECT count(*) FROM paid WHERE created_at >= {AS_OF} - INTERVAL 7 DAY)"""

CUSTOMER_COHORTS = f"""WITH {CUSTOMERS_CTE}
SELECT strftime(CAST(created_at AS DATE), '%Y-%m') AS cohort, count(*) AS customers,
       count(*) FILTER (WHERE total_spent = 0) AS never_bought,
       count(*) FILTER (WHERE total_spent <> 0 AND total_spent < 50000) AS low_spend,
       count(*) FILTER (WHERE total_spent >= 50000 AND total_spent < 200000) AS mid_spend,
       count(*) FILTER (WHERE total_spent >= 200000) AS high_spend,
       CAST(sum(total_spent) AS DECIMAL(18,2)) AS revenue,
       CAST(count(*) - count(*) FILTER (WHERE total_spent = 0) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS buyer_share
FROM customers GROUP BY 1"""

CHECKOUT_CONVERSION_DAILY = f"""WITH c AS (
    SELECT {_ts('created_at')} AS created_at, completed_at AS completed_text,
           coalesce(nullif(contact_email, ''), customer.email, '') AS email, {_money('total')} AS total
    FROM store_checkouts
    WHERE id IS NOT NULL AND {_ok('total')}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1
)
SELECT CAST(created_at AS DATE) AS date, count(*) AS started,
       count(*) FILTER (WHERE completed_text IS NOT NULL) AS completed,
       count(*) FILTER (WHERE completed_text IS NULL AND email <> '') AS abandoned,
       count(*) FILTER (WHERE completed_text IS NULL AND email = '') AS unreachable,
       CAST(count(*) FILTER (WHERE completed_text IS NOT NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS completion_rate,
       CAST(coalesce(sum(total) FILTER (WHERE completed_text IS NULL AND email <> ''), 0) AS DECIMAL(18,2)) AS abandoned_value
FROM c GROUP BY 1"""

CAMPAIGN_ROAS_ATTRIBUTION = f"""WITH {ORDERS_CTE}, {ADS_CTE},
d AS (SELECT * FROM detail WHERE date BETWEEN {MONTH_START} AND {TODAY}),
s AS (SELECT * FROM sales WHERE date BETWEEN {MONTH_START} AND {TODAY}),
t AS (SELECT date, sum(spend) AS day_spend FROM d GROUP BY date),
r AS (SELECT d.campaign_name, d.spend,
             coalesce({_ratio('CAST(coalesce(s.revenue, 0) AS DECIMAL(38,2)) * CAST(d.spend AS DECIMAL(38,2)) * 10000', 't.day_spend * 100')}, 0) AS credited
      FROM d JOIN t ON d.date = t.date LEFT JOIN s ON d.date = s.date),
g AS (SELECT campaign_name, CAST(sum(spend) AS DECIMAL(18,2)) AS spend,
             CAST(sum(credited) AS DECIMAL(18,2)) AS attributed_revenue FROM r GROUP BY campaign_name)
SELECT campaign_name, spend, attributed_revenue,
       {_ratio('CAST(attributed_revenue AS DECIMAL(38,2)) * 10000', 'CAST(spend AS DECIMAL(38,2)) * 100')} AS roas FROM g"""

REPEAT_PURCHASE_DISTRIBUTION = f"""WITH {ORDERS_CTE},
b AS (SELECT customer_id, count(*) AS n, sum(total) AS revenue FROM paid WHERE customer_id <> '' GROUP BY customer_id),
g AS (SELECT CASE WHEN n = 1 THEN '1' WHEN n = 2 THEN '2' WHEN n <= 5 THEN '3-5' ELSE '6+' END AS bucket,
             count(*) AS customers, CAST(sum(n) AS BIGINT) AS orders, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
      FROM b GROUP BY 1)
SELECT bucket, customers, orders, revenue,
       CAST(customers AS DOUBLE) / CAST(sum(customers) OVER () AS DOUBLE) AS share_of_buyers FROM g"""

DAILY_REVENUE_BY_CURRENCY = f"""WITH {ORDERS_CTE}
SELECT CAST(created_at AS DATE) AS date, currency, count(*) AS total_orders,
       CAST(sum(total) AS DECIMAL(18,2)) AS revenue, {_avg_money('sum(total)', 'count(*)')} AS avg_order_value
FROM paid GROUP BY 1, 2"""

REFUND_ACTIVITY = f"""WITH t AS ({ORDERS_TYPED}),
o AS (SELECT order_id,
             min(landed_at) FILTER (WHERE payment_status = 'paid') AS paid_at,
             min(landed_at) FILTER (WHERE payment_status = 'refunded') AS refunded_at
      FROM t GROUP BY order_id),
r AS (SELECT o.order_id, o.refunded_at,
             (SELECT any_value(t.total) FROM t WHERE t.order_id = o.order_id AND t.payment_status = 'refunded'
                AND t.landed_at = o.refunded_at) AS total
      FROM o WHERE o.paid_at < o.refunded_at)
SELECT CAST(refunded_at AS DATE) AS date, count(*) AS refunds, CAST(sum(total) AS DECIMAL(18,2)) AS refunded_value
FROM r GROUP BY 1"""



def _contact(c: str) -> str:
    return f"nullif(lower(regexp_replace({c}, '{_SPACE}', '', 'g')), '')"


CART_RECOVERY = f"""WITH {ORDERS_CTE}, {CARTS_CTE},
matches AS (
    SELECT c.checkout_id, o.order_id, o.created_at, o.total FROM carts c JOIN paid o
      ON {_contact('c.email')} = {_contact('o.customer_email')}
     AND o.created_at >= c.created_at AND o.created_at <= {AS_OF}
    QUALIFY row_number() OVER (PARTITION BY c.checkout_id ORDER BY o.created_at, CAST(o.order_id AS HUGEINT)) = 1
)
SELECT c.checkout_id, c.created_at AS cart_created_at, c.total AS cart_total,
       m.order_id, m.created_at AS order_created_at, m.total AS order_total
FROM carts c LEFT JOIN matches m USING (checkout_id)"""

STOCK_HISTORY = f"""WITH landings AS (
    SELECT CAST(p.id AS VARCHAR) AS product_id, CAST(u.v.id AS VARCHAR) AS variant_id, landed_at,
           min({_count('u.v.stock')}) AS stock
    FROM catalog_products p, unnest(p.variants) AS u(v)
    WHERE p.id IS NOT NULL AND u.v.id IS NOT NULL AND NOT coalesce(list_bool_or(list_transform(coalesce(variants, []),
          lambda v: NOT ({_ok('v.price')} AND {_ok('v.stock')}))), false)
    GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN stock = 0 THEN (
    SELECT min(b.landed_at) FROM landings b
    WHERE b.product_id = a.product_id AND b.variant_id = a.variant_id AND b.landed_at <= a.landed_at
      AND b.landed_at > coalesce((
          SELECT max(c.landed_at) FROM landings c WHERE c.product_id = a.product_id AND c.variant_id = a.variant_id
             AND c.landed_at < a.landed_at AND c.stock <> 0), TIMESTAMPTZ '1900-01-01 00:00:00+00')) END AS out_since
FROM landings a"""


def _audience(name: str, at: str) -> str:
    """CTE with the e-mails of leads who had not bought at a time."""
    def landed(table: str) -> str:
        return f"(SELECT * FROM {table} WHERE landed_at <= {at}::TIMESTAMP AT TIME ZONE 'UTC')"

    orders = ORDERS_CTE.replace(AS_OF, at).replace("FROM shop_orders", f"FROM {landed('shop_orders')}").split("daily AS (")[0]
    leads = LEADS_CTE.replace("FROM shop_customers", f"FROM {landed('shop_customers')}")
    leads = leads.replace("FROM store_checkouts", f"FROM {landed('store_checkouts')}")
    return f"""{name} AS (WITH {orders} {leads}
        SELECT DISTINCT {_contact('email')} AS email FROM candidates WHERE {_contact('email')} IS NOT NULL
        EXCEPT SELECT {_contact('customer_email')} FROM paid)"""


AUDIENCE_SYNC = f"""WITH {_audience('was', "TIMESTAMP '2024-06-13 12:00:00'")}, {_audience('is_now', AS_OF)}
SELECT sha256(coalesce(n.email, w.email)) AS email_hash, CASE WHEN w.email IS NULL THEN 'add' ELSE 'remove' END AS action
FROM is_now n FULL JOIN was w ON n.email = w.email WHERE n.email IS NULL OR w.email IS NULL"""

PURCHASE_RETENTION = f"""WITH {ORDERS_CTE},
bought AS (
    SELECT customer_id, total, date_trunc('month', created_at) AS month,
           min(date_trunc('month', created_at)) OVER (PARTITION BY customer_id) AS first
    FROM orders WHERE payment_status = 'paid' AND customer_id <> '' AND created_at <= {AS_OF}
),
cohorts AS (
    SELECT first, date_diff('month', first, month) AS month_number, count(DISTINCT customer_id) AS buyers,
           count(*) AS orders, CAST(sum(total) AS DECIMAL(18,2)) AS revenue FROM bought GROUP BY 1, 2
)
SELECT strftime(c.first, '%Y-%m') AS cohort, c.month_number, c.buyers, c.orders, c.revenue,
       CAST(c.buyers AS DOUBLE) / z.buyers AS share
FROM cohorts c JOIN cohorts z ON c.first = z.first AND z.month_number = 0"""

# Query name -> reference SQL, for the queries that a SQL statement can state.
REFERENCE_SQL = {
    "orders_load": ORDERS_LOAD,
    "paid_orders": PAID_ORDERS,
    "daily_revenue": DAILY_REVENUE,
    "monthly_revenue": MONTHLY_REVENUE,
    "orders_by_status": ORDERS_BY_STATUS,
    "payment_status_share": PAYMENT_STATUS_SHARE,
    "daily_revenue_in_period": DAILY_REVENUE_IN_PERIOD,
    "months_in_period": MONTHS_IN_PERIOD,
    "revenue_kpis": REVENUE_KPIS,
    "month_split": MONTH_SPLIT,
    "month_over_month": MONTH_OVER_MONTH,
    "period_bounds": PERIOD_BOUNDS,
    "cumulative_revenue": CUMULATIVE_REVENUE,
    "monthly_history": MONTHLY_HISTORY,
    "pending_amount": PENDING_AMOUNT,
    "daily_sales": DAILY_SALES,
    "order_versions": ORDER_VERSIONS,
    "customers_load": CUSTOMERS_LOAD,
    "customer_segments": CUSTOMER_SEGMENTS,
    "segment_share": SEGMENT_SHARE,
    "top_customers": TOP_CUSTOMERS,
    "unconverted_customers": UNCONVERTED_CUSTOMERS,
    "abandoned_carts_load": ABANDONED_CARTS_LOAD,
    "cart_report": CART_REPORT,
    "lead_candidates": LEAD_CANDIDATES,
    "campaign_leads": CAMPAIGN_LEADS,
    "leads_csv_export": LEADS_CSV_EXPORT,
    "lead_summary": LEAD_SUMMARY,
    "customer_kpis": CUSTOMER_KPIS,
    "customer_spend_reconciliation": CUSTOMER_SPEND_RECONCILIATION,
    "products_load": PRODUCTS_LOAD,
    "inventory_status": INVENTORY_STATUS,
    "inventory_by_status": INVENTORY_BY_STATUS,
    "inventory_kpis": INVENTORY_KPIS,
    "inventory_csv_export": INVENTORY_CSV_EXPORT,
    "ad_insights_load": AD_INSIGHTS_LOAD,
    "ads_detail": ADS_DETAIL,
    "ads_in_period": ADS_IN_PERIOD,
    "daily_spend": DAILY_SPEND,
    "daily_roas": DAILY_ROAS,
    "roas_in_period": ROAS_IN_PERIOD,
    "ads_kpis": ADS_KPIS,
    "campaign_summary": CAMPAIGN_SUMMARY,
    "overview_report": OVERVIEW_REPORT,
    "overview_alerts": OVERVIEW_ALERTS,
    "purchase_events": PURCHASE_EVENTS,
    "orders_append": ORDERS_APPEND,
    "raw_quarantine": RAW_QUARANTINE,
    "warehouse_refresh": WAREHOUSE_REFRESH,
    "customer_cohorts": CUSTOMER_COHORTS,
    "checkout_conversion_daily": CHECKOUT_CONVERSION_DAILY,
    "campaign_roas_attribution": CAMPAIGN_ROAS_ATTRIBUTION,
    "repeat_purchase_distribution": REPEAT_PURCHASE_DISTRIBUTION,
    "daily_revenue_by_currency": DAILY_REVENUE_BY_CURRENCY,
    "refund_activity": REFUND_ACTIVITY,
    "cart_recovery": CART_RECOVERY,
    "stock_history": STOCK_HISTORY,
    "audience_sync": AUDIENCE_SYNC,
    "purchase_retention": PURCHASE_RETENTION,
}
