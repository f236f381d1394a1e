"""Plan checks: reports stay inside the JVM, never pair rows up, filter both
sides of the return-on-ad-spend join, and run single-partition windows only
over aggregated rows."""

from __future__ import annotations

import re

import pytest

from storelens.plans import reports

REPORTS = [
    "paid_orders", "daily_revenue", "daily_revenue_by_currency", "monthly_revenue", "orders_by_status", "payment_status_share",
    "daily_revenue_in_period", "months_in_period", "revenue_kpis", "month_split", "month_over_month",
    "cumulative_revenue", "monthly_history", "pending_amount", "daily_sales", "period_bounds", "order_versions", "refund_activity",
    "customer_segments", "segment_share", "top_customers", "unconverted_customers", "cart_report",
    "lead_candidates", "campaign_leads", "lead_summary", "unique_contacts_approx", "customer_kpis",
    "customer_spend_reconciliation", "customer_cohorts", "repeat_purchase_distribution", "checkout_conversion_daily", "inventory_status",
    "inventory_by_status", "inventory_kpis", "ads_detail", "ads_in_period", "daily_spend", "daily_roas",
    "roas_in_period", "ads_kpis", "campaign_summary", "campaign_roas_attribution", "overview_report",
    "overview_alerts", "purchase_events", "cart_recovery", "stock_history", "audience_sync", "purchase_retention",
]


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_and_no_pairing(spark, sample_dir, name):
    plan = _physical(getattr(reports, name)(spark, sample_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_period_filter_reaches_both_roas_inputs(spark, sample_dir):
    optimized = reports.roas_in_period(spark, sample_dir)._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.index("Join LeftOuter")
    below = optimized[join_at:]
    assert len(re.findall(r"Filter .*date.*>=", below)) >= 2


@pytest.mark.parametrize("name", ["payment_status_share", "segment_share", "cumulative_revenue", "top_customers"])
def test_unpartitioned_windows_sit_on_aggregates(spark, sample_dir, name):
    plan = _physical(getattr(reports, name)(spark, sample_dir))
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Window [" in line:
            below = "\n".join(lines[i + 1 : i + 6])
            assert "Aggregate" in below or "TakeOrderedAndProject" in below


def test_version_choice_aggregates_before_the_shuffle(spark, sample_dir):
    plan = _physical(reports.daily_revenue(spark, sample_dir))
    exchange = plan.index("Exchange hashpartitioning(_id")
    assert "partial_max_by" in plan[exchange:]


@pytest.mark.parametrize("name, tables", [("overview_report", 3), ("customer_kpis", 2), ("ads_kpis", 2)])
def test_one_version_choice_per_table_per_page(spark, sample_dir, name, tables):
    plan = _physical(getattr(reports, name)(spark, sample_dir))
    assert plan.count("partial_max_by") == tables


@pytest.mark.parametrize("name, unused", [
    ("lead_summary", ["contact_name", "created_at", "orders_count AS"]), ("customer_kpis", ["contact_name", "currency"]),
    ("inventory_kpis", ["name", "sku", "updated_at"]), ("overview_report", ["sku", "updated_at", "phone"]),
])
def test_only_used_columns_reach_the_version_shuffle(spark, sample_dir, name, unused):
    plan = getattr(reports, name)(spark, sample_dir)._jdf.queryExecution().optimizedPlan().toString()
    choices = re.findall(r"max_by\((.*?)\) AS _latest", plan)
    assert choices and not [c for c in unused for choice in choices if re.search(rf"\b{c}\b", choice)]


def _keys(rows, *columns):
    return [tuple(row[c] for c in columns) for row in rows]


def test_reports_come_in_their_order(spark, small_dir):
    daily = _keys(reports.daily_revenue(spark, small_dir).collect(), "date")
    assert daily == sorted(daily, key=lambda key: (key[0] is not None, key[0] or 0)) and len(daily) > 300
    for name in ("ads_detail", "ads_in_period", "daily_revenue_in_period"):
        days = _keys(getattr(reports, name)(spark, small_dir).collect(), "date")
        assert days == sorted(days, reverse=True) and len(set(days)) > 5
    stock = _keys(reports.inventory_by_status(spark, small_dir).collect(), "stock")
    names = _keys(reports.inventory_status(spark, small_dir).collect(), "product_name", "stock")
    assert stock == sorted(stock) and names == sorted(names) and len(stock) > 100
    spend = _keys(reports.campaign_summary(spark, small_dir, preset="all").collect(), "spend")
    assert spend == sorted(spend, reverse=True) and len(spend) > 1
