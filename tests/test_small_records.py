"""Known answers on small invented records (every name, e-mail and amount
here is made up for the test), covering the edge rules: unparseable times,
offsets crossing midnight, the lookback, exact payment status, e-mail
priority and hashing, variant explosion, spend tiers and stock states."""

from __future__ import annotations

from decimal import Decimal

import pytest

from landing import write_zone
from storelens.plans import reports as R

AS_OF = "2024-03-15T12:00:00Z"

ORDERS = [
    {"id": 1, "created_at": "2024-02-10T10:00:00+0000", "payment_status": "paid", "total": "100.00", "discount": "10.00"},
    {"id": 2, "created_at": "2024-02-29T22:30:00-0300", "payment_status": "paid", "total": 200},
    {"id": 3, "created_at": "2024-03-10T09:00:00Z", "payment_status": "paid", "total": "100.00", "discount": "5.00",
     "currency": "ARS", "customer": {"id": 9, "name": "Ana", "email": " Ana@Example.com\t"}},
    {"id": 4, "created_at": "2024-03-10T12:00:00Z", "status": "cancelled", "payment_status": "paid", "total": "500.01"},
    {"id": 5, "created_at": "2024-03-11T12:00:00Z", "payment_status": "pending", "total": "50.00"},
    {"id": 6, "created_at": "not a date", "payment_status": "paid", "total": "7.00"},
    {"id": 7, "created_at": "2023-01-01T00:00:00Z", "payment_status": "paid", "total": "999.00"},
    {"id": 8, "created_at": "2024-03-08T12:00:00Z", "payment_status": "paid", "total": "40.00", "customer": None},
]

PRODUCTS = [
    {"id": 1, "name": {"es": "Remera"}, "published": True, "variants": [
        {"id": 11, "sku": "R-M", "price": "10.50", "stock": 0, "values": [{"es": "M"}, {"es": "Rojo", "en": "Red"}]},
        {"id": 12, "price": "10.50", "stock": None, "values": []},
        {"id": 13, "price": "10.50", "stock": 2, "values": [{"es": "", "en": "Blue"}, {}]},
        {"id": 14, "price": "10.50", "stock": 4},
        {"id": 15, "price": "10.50", "stock": 5},
        {"id": 16, "price": "10.50", "stock": -1}]},
    {"id": 2, "name": {"es": "Falda"}, "published": True, "variants": []},
    {"id": 3, "name": {"en": "Hat"}, "published": True},
    {"id": 4, "name": {"es": "Bolso"}, "published": False, "variants": [{"id": 41, "price": "99.00", "stock": 9}]},
]

CUSTOMERS = [
    {"id": 1, "name": "Ana", "email": "ana@example.com", "created_at": "2024-01-01T00:00:00Z", "total_spent": "0.00"},
    {"id": 2, "name": "Bo", "email": "bo@example.com", "created_at": "2024-01-02T00:00:00Z", "total_spent": None},
    {"id": 3, "name": "Cy", "email": "", "total_spent": ""},
    {"id": 4, "name": "Di", "email": "di@example.com", "total_spent": "49999.99"},
    {"id": 5, "name": "Ed", "email": "ed@example.com", "total_spent": "50000.00"},
    {"id": 6, "name": "Flo", "email": "flo@example.com", "total_spent": "200000.00"},
    {"id": 7, "name": "Gil", "email": "gil@example.com", "total_spent": "-5.00"},
]

CHECKOUTS = [
    {"id": 1, "created_at": "2024-03-12T00:00:00Z", "contact_email": "ana@example.com", "contact_name": "A.", "total": "30.00"},
    {"id": 2, "created_at": "2024-03-14T00:00:00Z", "contact_email": "", "contact_name": "A.", "total": "80.00",
     "customer": {"name": "Ana", "email": "ana@example.com"}},
    {"id": 3, "completed_at": "2024-03-13T00:00:00Z", "contact_email": "di@example.com", "total": "10.00"},
    {"id": 4, "customer": None, "total": "10.00"},
    {"id": 5, "created_at": "2024-03-13T00:00:00Z", "contact_email": "ANA@example.com", "total": None},
    {"id": 6, "completed_at": "not a date", "contact_email": "ed@example.com", "total": "10.00"},
]

ADS = [
    {"campaign_id": "1", "campaign_name": "A", "date_start": "2024-03-08", "spend": "0", "cpc": None},
    {"campaign_id": "1", "campaign_name": "A", "date_start": "2024-03-10", "impressions": "1000", "clicks": "10",
     "spend": "100", "cpc": "10", "ctr": "1"},
    {"campaign_id": "2", "campaign_name": "B", "date_start": "2024-03-10", "impressions": "100", "clicks": "5",
     "spend": "50", "cpc": "10", "ctr": "5"},
    {"campaign_id": "3", "campaign_name": "A", "date_start": "2024-03-11", "impressions": "100", "clicks": "4",
     "spend": "20", "cpc": "5", "ctr": "4"},
]


@pytest.fixture(scope="module")
def zone(tmp_path_factory):
    return write_zone(
        str(tmp_path_factory.mktemp("zone")),
        {
            "shop_orders": ORDERS,
            "catalog_products": PRODUCTS,
            "shop_customers": CUSTOMERS,
            "store_checkouts": CHECKOUTS,
            "ad_insights": ADS,
        },
    )


def D(x: str) -> Decimal:
    return Decimal(x)


def test_daily_revenue_keeps_unknown_day_and_drops_old_orders(spark, zone):
    rows = {r["date"].isoformat() if r["date"] else None: r for r in R.daily_revenue(spark, zone, AS_OF).collect()}
    assert set(rows) == {None, "2024-02-10", "2024-03-01", "2024-03-08", "2024-03-10"}
    assert rows[None]["revenue"] == D("7.00")
    assert rows["2024-03-01"]["revenue"] == D("200.00")  # -0300 offset crosses midnight
    day = rows["2024-03-10"]
    assert (day["total_orders"], day["revenue"], day["avg_order_value"], day["total_discounts"]) == (
        2, D("600.01"), D("300.01"), D("5.00"))


def test_monthly_and_status_breakdown(spark, zone):
    months = {r["month"]: r for r in R.monthly_revenue(spark, zone, AS_OF).collect()}
    assert months["2024-03"]["total_orders"] == 4
    assert months["2024-03"]["revenue"] == D("840.01")
    assert months["2024-03"]["avg_order_value"] == D("210.00")
    status = {r["payment_status"]: (r["orders"], r["value"]) for r in R.orders_by_status(spark, zone, AS_OF).collect()}
    assert status == {"paid": (6, D("947.01")), "pending": (1, D("50.00"))}


def test_month_over_month_and_cumulative(spark, zone):
    m = R.month_over_month(spark, zone, AS_OF).first()
    assert m["revenue_current"] == D("840.01") and m["revenue_previous"] == D("100.00")
    assert m["revenue_change_pct"] == pytest.approx(740.01)
    assert m["orders_change_pct"] == pytest.approx(300.0)
    assert m["aov_current"] == pytest.approx((200 + 40 + 300.01) / 3)
    cum = [r["cumulative_revenue"] for r in R.cumulative_revenue(spark, zone, AS_OF).collect()]
    assert cum == [D("200.00"), D("240.00"), D("840.01")]
    kpis = R.revenue_kpis(spark, zone, AS_OF, "this_month").first()
    assert kpis["avg_order_value"] == pytest.approx((200 + 40 + 300.01) / 3)


def test_last_7_days_has_eight_dates_and_no_month(spark, zone):
    days = [r["date"].isoformat() for r in R.daily_revenue_in_period(spark, zone, AS_OF, "last_7_days").collect()]
    assert sorted(days) == ["2024-03-08", "2024-03-10"]
    assert R.months_in_period(spark, zone, AS_OF, "last_7_days").count() == 0
    bounds = R.period_bounds(spark, zone, AS_OF, "all").first()
    assert bounds["start_date"].isoformat() == "2024-02-10"


def test_purchase_events_hash_and_cutoff(spark, zone):
    events = {r["event_id"]: r for r in R.purchase_events(spark, zone, AS_OF).collect()}
    assert set(events) == {"3", "4", "8"}  # order 8 lies exactly on the cutoff
    assert events["3"]["user_data"]["email"] == "8e43ca37701228e74983efdbd0cff5c16b3b1e5d4e29a7c05626d4d25a018e11"
    assert events["4"]["user_data"]["email"] is None
    assert events["3"]["custom_data"]["currency"] == "ARS"
    assert events["3"]["event_time"] == 1710061200


def test_products_explode_and_inventory(spark, zone):
    from storelens.plans.reports import products_table

    variants = products_table(spark, zone).collect()
    assert len(variants) == 8
    assert not [v for v in variants if v["product_id"] == "2"]
    hat = [v for v in variants if v["product_id"] == "3"]
    assert len(hat) == 1 and hat[0]["product_name"] == "" and hat[0]["variant_id"] == ""
    names = {v["variant_id"]: v["variant_name"] for v in variants}
    assert names["11"] == "M, Rojo" and names["13"] == "Blue, " and names["12"] == ""
    k = R.inventory_kpis(spark, zone).first()
    assert (k["variants"], k["out_of_stock"], k["critical"], k["inventory_value"]) == (7, 3, 2, D("105.00"))
    badges = {r["variant_id"]: r["estado"] for r in R.inventory_by_status(spark, zone, ["Stock Critico"]).collect()}
    assert badges == {"13": "🟠 Stock Critico", "16": "🟠 Stock Critico"}
    assert R.inventory_by_status(spark, zone, []).count() == 0


def test_customer_tiers_top_and_unconverted(spark, zone):
    seg = {r["segment"]: (r["customers"], r["avg_spent"]) for r in R.customer_segments(spark, zone).collect()}
    assert seg == {
        "Sin compras": (3, D("0.00")),
        "Bajo (< $50k)": (2, D("24997.50")),
        "Medio ($50k-$200k)": (1, D("50000.00")),
        "Alto (> $200k)": (1, D("200000.00")),
    }
    assert [r["name"] for r in R.top_customers(spark, zone).collect()] == ["Flo", "Ed", "Di"]
    assert [r["name"] for r in R.unconverted_customers(spark, zone).collect()] == ["Bo", "Ana"]
    k = R.customer_kpis(spark, zone).first()
    assert (k["total_customers"], k["total_revenue"], k["opportunities"]) == (7, D("299994.99"), 5)
    assert k["avg_of_tier_averages"] == pytest.approx(68749.375)


def test_carts_and_leads(spark, zone):
    carts = {r["checkout_id"] for r in R.cart_report(spark, zone).collect()}
    assert carts == {"1", "2", "5"}
    leads = {r["email"]: (r["origen"], r["monto"], r["source_id"]) for r in R.campaign_leads(spark, zone).collect()}
    assert leads == {
        "ana@example.com": ("Carrito abandonado", D("80.00"), "2"),
        "ANA@example.com": ("Carrito abandonado", D("0.00"), "5"),
        "bo@example.com": ("Sin compras", D("0.00"), "2"),
    }
    s = R.lead_summary(spark, zone).first()
    assert (s["unique_contacts"], s["never_bought"], s["carts"], s["cart_value"]) == (3, 2, 3, D("110.00"))


def test_roas_kpis_and_campaigns(spark, zone):
    roas = {r["date"].isoformat(): r["roas"] for r in R.daily_roas(spark, zone, AS_OF).collect()}
    assert roas == {"2024-03-08": None, "2024-03-10": D("4.00"), "2024-03-11": D("0.00")}
    k = R.ads_kpis(spark, zone, AS_OF, "this_month").first()
    assert k["total_spend"] == D("170.00")
    assert (k["avg_ctr"], k["avg_cpc"], k["avg_roas"], k["verdict"]) == (2.5, 6.25, 2.0, "Bajo")
    camp = {r["campaign_name"]: r for r in R.campaign_summary(spark, zone, AS_OF, "this_month").collect()}
    a = camp["A"]
    assert (a["spend"], a["impressions"], a["clicks"]) == (D("120.00"), 1100, 14)
    assert a["ctr"] == pytest.approx(5 / 3) and a["cpc"] == pytest.approx(5.0)


def test_overview_alerts(spark, zone):
    alerts = {r["alert"]: (r["severity"], r["value"]) for r in R.overview_alerts(spark, zone, AS_OF).collect()}
    assert alerts == {
        "out_of_stock": ("error", D("3.00")),
        "critical_stock": ("warning", D("2.00")),
        "pending_payments": ("warning", D("50.00")),
        "unconverted_customers": ("info", D("2.00")),
    }


def test_campaign_roas_attribution_by_spend_share(spark, zone):
    rows = {r["campaign_name"]: r for r in R.campaign_roas_attribution(spark, zone, AS_OF, "this_month").collect()}
    # 10 March: revenue 600.01 split 100:50 between A and B; other days earn nothing.
    assert (rows["A"]["spend"], rows["A"]["attributed_revenue"], rows["A"]["roas"]) == (D("120.00"), D("400.01"), D("3.33"))
    assert (rows["B"]["spend"], rows["B"]["attributed_revenue"], rows["B"]["roas"]) == (D("50.00"), D("200.00"), D("4.00"))


def test_checkout_conversion_daily(spark, zone):
    days = {r["date"].isoformat() if r["date"] else None: r for r in R.checkout_conversion_daily(spark, zone).collect()}
    unknown = days[None]
    assert (unknown["started"], unknown["completed"], unknown["abandoned"], unknown["unreachable"]) == (3, 2, 0, 1)
    assert (days["2024-03-12"]["abandoned"], days["2024-03-12"]["abandoned_value"]) == (1, D("30.00"))
    assert days["2024-03-13"]["abandoned_value"] == D("0.00")
    assert unknown["completion_rate"] == pytest.approx(2 / 3)


def test_customer_cohorts(spark, zone):
    cohorts = {r["cohort"]: r for r in R.customer_cohorts(spark, zone).collect()}
    assert (cohorts["2024-01"]["customers"], cohorts["2024-01"]["never_bought"], cohorts["2024-01"]["buyer_share"]) == (2, 2, 0.0)
    unknown = cohorts[None]
    assert (unknown["never_bought"], unknown["low_spend"], unknown["mid_spend"], unknown["high_spend"]) == (1, 2, 1, 1)
    assert unknown["buyer_share"] == pytest.approx(0.8)


def test_empty_period_gives_zero_totals_and_null_means(spark, zone):
    later = "2030-01-15T00:00:00Z"
    kpis = R.revenue_kpis(spark, zone, later, "last_7_days").collect()
    assert len(kpis) == 1
    assert (kpis[0]["revenue"], kpis[0]["orders"], kpis[0]["discounts"], kpis[0]["avg_order_value"]) == (
        D("0.00"), 0, D("0.00"), None)
    ads = R.ads_kpis(spark, zone, later, "last_7_days").first()
    assert (ads["total_spend"], ads["clicks"], ads["avg_ctr"], ads["avg_roas"], ads["verdict"]) == (
        D("0.00"), 0, None, None, "Bajo")
    mom = R.month_over_month(spark, zone, later).first()
    assert (mom["revenue_current"], mom["aov_previous"], mom["revenue_change_pct"]) == (D("0.00"), 0.0, None)


def test_blank_email_hashes_the_empty_string_and_null_ids_are_skipped(spark, tmp_path):
    # made-up orders: one buyer typed only white space as e-mail, one record lost its id
    zone = write_zone(str(tmp_path), {"shop_orders": [
        {"id": 1, "created_at": "2024-03-14T00:00:00Z", "payment_status": "paid", "total": "1",
         "customer": {"id": 5, "email": " \t "}},
        {"id": None, "created_at": "2024-03-14T00:00:00Z", "payment_status": "paid", "total": "9"},
    ]})
    events = R.purchase_events(spark, zone, AS_OF).collect()
    assert [e["event_id"] for e in events] == ["1"]
    assert events[0]["user_data"]["email"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert events[0]["custom_data"]["currency"] == "ARS"


def test_repeat_purchase_distribution(spark, tmp_path):
    # made-up orders: buyer 1 paid three times, buyer 2 once, one order has no buyer
    orders = [
        {"id": i, "created_at": "2024-03-10T00:00:00Z", "payment_status": "paid", "total": "10",
         "customer": {"id": 1}} for i in (1, 2, 3)
    ] + [
        {"id": 4, "created_at": "2024-03-10T00:00:00Z", "payment_status": "paid", "total": "5", "customer": {"id": 2}},
        {"id": 5, "created_at": "2024-03-10T00:00:00Z", "payment_status": "paid", "total": "7"},
        {"id": 6, "created_at": "2024-03-10T00:00:00Z", "payment_status": "pending", "total": "9", "customer": {"id": 2}},
    ]
    zone = write_zone(str(tmp_path), {"shop_orders": orders})
    rows = [tuple(r) for r in R.repeat_purchase_distribution(spark, zone, AS_OF).collect()]
    assert rows == [("1", 1, 1, D("5.00"), 0.5), ("3-5", 1, 3, D("30.00"), 0.5)]


def test_daily_revenue_by_currency_keeps_currencies_apart(spark, zone):
    rows = {(r["date"].isoformat() if r["date"] else None, r["currency"]): (r["total_orders"], r["revenue"])
            for r in R.daily_revenue_by_currency(spark, zone, AS_OF).collect()}
    assert rows[("2024-03-10", "ARS")] == (1, D("100.00"))
    assert rows[("2024-03-10", None)] == (1, D("500.01"))
    assert sum(n for n, _ in rows.values()) == 6
