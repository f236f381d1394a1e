"""Contacts followed across carts, orders and registrations, also when one of
them holds most rows. All records are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest

from landing import write_runs, write_zone
from storelens.functions.text import contact_email
from storelens.operators.components import connected_components
from storelens.operators.contacts import contact_groups as group_contacts
from storelens.plans import reports


def groups_of(people: list[tuple]) -> dict[str, tuple[str, int]]:
    """Contact id and group size per customer, by merging sets one by one."""
    parent = {person[0]: person[0] for person in people}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    seen = {}
    for person, email, phone in people:
        for kind, key in (("e", (email or "").strip().lower()), ("p", re.sub("[^0-9]", "", phone or ""))):
            if key:
                a, b = root(person), root(seen.setdefault((kind, key), person))
                parent[max(a, b, key=int)] = min(a, b, key=int)
    sizes = Counter(root(person) for person in parent)
    return {person: (root(person), sizes[root(person)]) for person in parent}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_contact_groups_equal_merged_sets(spark, request, folder):
    zone = request.getfixturevalue(folder)
    people = [tuple(row) for row in reports.customers_table(spark, zone, ["customer_id", "email", "phone"]).collect()]
    got = {row[0]: (row[1], row[2]) for row in reports.contact_groups(spark, zone).collect()}
    assert got == groups_of(people) and max(size for _, size in got.values()) > 1


def test_contact_groups_with_a_phone_that_most_share(spark):
    rng = random.Random(5)
    people = []
    for i in range(3000):
        phone = "+54 (11) 5555" if i % 3 else f"{rng.randrange(10**9)}-1"
        people.append((str(9000 - i), f" C{rng.randrange(4000)}@Example.com\t" if i % 5 else " ", phone))
    people += [("1", None, None), ("2", "", "none")]
    got = group_contacts(spark.createDataFrame(people, "customer_id string, email string, phone string"))
    assert {row[0]: (row[1], row[2]) for row in got.collect()} == groups_of(people)


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(7, i) for i in range(1000, 3000)] + [(2999, 3000), (5, 3000)]
    links = spark.createDataFrame([*chain, *hub, (None, 3), (4, 4)], "a long, b long")
    expected = {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in (5, 7, *range(1000, 3001))}}
    for hubs in (False, True):
        assert dict(map(tuple, connected_components(links, hubs).collect())) == expected


def test_recovered_carts_of_one_busy_contact(spark, scratch):
    rng = random.Random(6)
    moment = lambda: f"2024-06-{rng.randrange(1, 4):02d}T{rng.randrange(24):02d}:{rng.randrange(60):02d}:00Z"
    carts = [{"id": i, "created_at": moment(), "contact_email": " Shop@Example.com", "total": "5"} for i in range(200)]
    carts += [{"id": 900, "created_at": None, "contact_email": "shop@example.com"}, {"id": 901, "created_at": moment(), "contact_email": " "}]
    carts.append({"id": 902, "created_at": "2024-06-19T00:00:00Z", "contact_email": "shop@example.com"})
    orders = [
        {"id": i, "created_at": moment(), "payment_status": rng.choice(("paid", "pending")), "total": f"{i}",
         "customer": {"email": "shop@example.com\n"}} for i in range(1, 120)
    ]
    orders.append({**orders[0], "id": 999, "created_at": "2024-06-21T00:00:00Z", "payment_status": "paid"})  # after as_of
    zone = write_zone(scratch, {"store_checkouts": carts, "shop_orders": orders})
    paid = [(o["created_at"], o["id"]) for o in orders[:-1] if o["payment_status"] == "paid"]
    expected = {}
    for cart in carts:
        known = cart["created_at"] and cart["contact_email"].strip()
        after = [order for order in paid if known and order[0] >= cart["created_at"]]
        expected[str(cart["id"])] = str(min(after)[1]) if after else None
    got = {row["checkout_id"]: row["order_id"] for row in reports.cart_recovery(spark, zone).collect()}
    assert got == expected and None in got.values()


def test_audience_changes_follow_purchases_and_new_carts(spark, scratch):
    write_runs(scratch, "shop_customers", [("2024-06-01T00:00:00Z", [
        {"id": 1, "email": "Buys@Example.com ", "total_spent": "0"}, {"id": 2, "email": "stays@example.com", "total_spent": ""},
    ])])
    write_runs(scratch, "store_checkouts", [("2024-06-15T00:00:00Z", [
        {"id": 5, "contact_email": "\tnew@example.com"}, {"id": 6, "contact_email": "STAYS@example.com"},
    ])])
    write_runs(scratch, "shop_orders", [("2024-06-16T00:00:00Z", [
        {"id": 8, "created_at": "2024-06-15T00:00:00Z", "payment_status": "paid", "customer": {"email": "buys@example.com"}},
    ])])
    hashed = lambda email: spark.range(1).selectExpr(f"sha2('{email}', 256)").first()[0]
    got = dict(map(tuple, reports.audience_sync(spark, scratch).collect()))
    assert got == {hashed("buys@example.com"): "remove", hashed("new@example.com"): "add"}
    back = dict(map(tuple, reports.audience_sync(spark, scratch, "2024-06-13T12:00:00Z", "2024-06-20T12:00:00Z").collect()))
    assert {key: {"add": "remove", "remove": "add"}[action] for key, action in back.items()} == got
    assert reports.audience_sync(spark, scratch, "2024-06-13T12:00:00Z").count() == 0


def test_retention_laws(spark, small_dir):
    from pyspark.sql import functions as F

    rows = reports.purchase_retention(spark, small_dir).collect()
    assert all(row["share"] <= 1 and (row["month_number"] > 0 or row["share"] == 1) for row in rows)
    orders = reports.load_orders(reports.read_landed(spark, small_dir, "shop_orders"), lookback_days=None)
    counted = orders.where("payment_status = 'paid' AND customer_id <> ''").where(
        F.col("created_at") <= F.lit("2024-06-20T12:00:00Z").cast("timestamp")
    )
    assert sum(row["orders"] for row in rows) == counted.count()


def test_outages_start_with_their_first_landing(spark, scratch):
    stocks = {"2024-06-01": "1", "2024-06-02": "0", "2024-06-03": "", "2024-06-05": "-1", "2024-06-06": None}
    runs = [(f"{day}T00:00:00Z", 2 * [{"id": 1, "variants": [{"id": 11, "stock": stock}, {"id": None}]}]) for day, stock in stocks.items()]
    runs.insert(0, ("2024-06-04T00:00:00Z", [{"id": 1, "variants": [{"id": 12, "stock": "3"}, {"id": 12, "stock": "0"}]}]))
    write_runs(scratch, "catalog_products", runs)
    day = lambda time: time and time.day
    got = {(r["variant_id"], day(r["landed_at"])): (r["stock"], day(r["out_since"])) for r in reports.stock_history(spark, scratch).collect()}
    assert got == {("11", 1): (1, None), ("11", 2): (0, 2), ("11", 3): (0, 2), ("12", 4): (0, 4), ("11", 5): (-1, None), ("11", 6): (0, 6)}


def test_contact_email_strips_any_space(spark):
    frame = spark.createDataFrame([("  A@B.c \n",), (" \t",), (None,)], "e string")
    assert [row[0] for row in frame.select(contact_email("e")).collect()] == ["a@b.c", None, None]
