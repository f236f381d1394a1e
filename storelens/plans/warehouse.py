"""SQL over the warehouse tables, for analysts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from storelens.plans.jobs import refresh
from storelens.plans.workspace import new_workspace
from storelens.sources.tables import register_tables

#: What happened in each month, across all tables.
MONTHLY_SUMMARY = """
SELECT month,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(coalesce(sum(cart_value), 0) AS DECIMAL(18,2)) AS cart_value,
       CAST(coalesce(sum(ad_spend), 0) AS DECIMAL(18,2)) AS ad_spend,
       coalesce(sum(new_customers), 0) AS new_customers,
       coalesce(sum(new_products), 0) AS new_products
FROM (
    SELECT date_format(created_at, 'yyyy-MM') AS month, sum(total) AS revenue, NULL AS cart_value, NULL AS ad_spend,
           NULL AS new_customers, NULL AS new_products
    FROM orders WHERE payment_status = 'paid' GROUP BY 1
    UNION ALL SELECT date_format(created_at, 'yyyy-MM'), NULL, sum(total), NULL, NULL, NULL FROM abandoned_carts GROUP BY 1
    UNION ALL SELECT date_format(date, 'yyyy-MM'), NULL, NULL, sum(spend), NULL, NULL FROM campaign_insights GROUP BY 1
    UNION ALL SELECT date_format(created_at, 'yyyy-MM'), NULL, NULL, NULL, count(*), NULL FROM customers GROUP BY 1
    UNION ALL SELECT date_format(created_at, 'yyyy-MM'), NULL, NULL, NULL, NULL, count(DISTINCT product_id) FROM products GROUP BY 1
)
WHERE month IS NOT NULL
GROUP BY month
ORDER BY month
"""


def query_tables(spark: SparkSession, warehouse_dir: str, sql: str) -> DataFrame:
    """The result of one reading statement over the stored warehouse tables.

    The tables are views named ``orders``, ``products``, ``customers``,
    ``abandoned_carts`` and ``campaign_insights``. They exist in a session of their
    own with times in UTC, so views of the caller are neither seen nor replaced.
    A statement that writes or defines something is a syntax error.
    """
    session = spark.newSession()
    for name, value in dict(spark.conf.getAll).items():
        if name.startswith("spark.sql.") and spark.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.session.timeZone", "UTC")
    register_tables(session, warehouse_dir)
    return session.sql(f"SELECT * FROM (\n{sql.strip().rstrip(';')}\n)")


def warehouse_sql(
    spark: SparkSession, landing_dir: str, as_of: str | datetime | None = None, sql: str = MONTHLY_SUMMARY, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the warehouse tables from the landing zone and run a statement over
    them; by default, a monthly summary of the whole business."""
    warehouse = warehouse_dir or new_workspace(spark, "warehouse")
    refresh(spark, landing_dir, warehouse, as_of, with_events=False)
    return query_tables(spark, warehouse, sql)
