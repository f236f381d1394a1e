"""Laws that hold for any landed records, checked on generated ones.

Generated orders and customers are random, made-up records; each example
runs the Spark plans on a small in-memory landing of them.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from storelens.operators import customers as cust_ops
from storelens.operators import events as event_ops
from storelens.operators import revenue as rev_ops
from storelens.operators.loads import load_customers, load_orders
from storelens.sources.schemas import RAW_CUSTOMERS, RAW_ORDERS

AS_OF = "2024-06-20T12:00:00Z"
BASE = dt.datetime(2024, 6, 20, 12, tzinfo=dt.timezone.utc)

stamps = st.one_of(
    st.integers(min_value=-400 * 24, max_value=30 * 24).map(
        lambda h: (BASE + dt.timedelta(hours=h)).strftime("%Y-%m-%dT%H:%M:%SZ")
    ),
    st.sampled_from(["", "not a date", None, "2024-06-01T10:00:00-0300"]),
)
amounts = st.one_of(st.none(), st.just(""), st.decimals(min_value=0, max_value=99999, places=3).map(str))
statuses = st.sampled_from(["paid", "pending", "refunded", "PAID", " paid", None])

# One record per (order, landing run), as landing runs promise.
orders = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=30),
        stamps,
        statuses,
        amounts,
        amounts,
        st.integers(min_value=0, max_value=5),
    ),
    max_size=40,
    unique_by=lambda rec: (rec[0], rec[5]),
)

customers = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=25),
        st.sampled_from(["a@x.test", "A@x.test", "b@x.test", "", " c@x.test", None]),
        amounts,
        st.integers(min_value=0, max_value=3),
    ),
    max_size=30,
    unique_by=lambda rec: (rec[0], rec[3]),
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _raw_orders(spark, rows):
    data = [
        (oid, created, None, None, status, None, total, None, discount, "ARS", None,
         BASE - dt.timedelta(days=10) + dt.timedelta(hours=run))
        for oid, created, status, total, discount, run in rows
    ]
    return spark.createDataFrame(data, RAW_ORDERS)


@SETTINGS
@given(rows=orders)
def test_daily_and_monthly_totals_agree(spark, rows):
    current = load_orders(_raw_orders(spark, rows), AS_OF)
    daily = rev_ops.daily_revenue(current).collect()
    monthly = {r["month"]: r for r in rev_ops.monthly_revenue(current).collect()}
    rollup = Counter()
    counts = Counter()
    for r in daily:
        key = r["date"].strftime("%Y-%m") if r["date"] else None
        rollup[key] += r["revenue"]
        counts[key] += r["total_orders"]
    assert set(rollup) == set(monthly)
    for key, m in monthly.items():
        assert (m["revenue"], m["total_orders"]) == (rollup[key], counts[key])
    assert sum(r["orders"] for r in rev_ops.orders_by_status(current).collect()) == current.count()


@SETTINGS
@given(rows=orders)
def test_repartitioning_changes_nothing(spark, rows):
    raw = _raw_orders(spark, rows)
    one = sorted(map(tuple, rev_ops.daily_revenue(load_orders(raw.coalesce(1), AS_OF)).collect()), key=str)
    many = sorted(map(tuple, rev_ops.daily_revenue(load_orders(raw.repartition(7), AS_OF)).collect()), key=str)
    assert one == many


@SETTINGS
@given(rows=customers)
def test_tiers_partition_customers_and_leads_are_unique(spark, rows):
    data = [
        (cid, f"n{cid}", email, None, "2024-01-01T00:00:00Z", None, None, spent,
         BASE + dt.timedelta(hours=run))
        for cid, email, spent, run in rows
    ]
    table = load_customers(spark.createDataFrame(data, RAW_CUSTOMERS))
    segments = cust_ops.customer_segments(table).collect()
    assert sum(s["customers"] for s in segments) == table.count()
    assert sum((s["revenue"] for s in segments), Decimal(0)) == sum((r["total_spent"] for r in table.collect()), Decimal(0))
    unconverted = cust_ops.unconverted_customers(table)
    empty_carts = spark.createDataFrame([], "checkout_id string, name string, email string, total decimal(18,2), created_at timestamp")
    leads = cust_ops.campaign_leads(cust_ops.lead_candidates(unconverted, empty_carts)).collect()
    emails = [lead["email"] for lead in leads]
    assert len(emails) == len(set(emails)) == len({r["email"] for r in unconverted.collect()})


@SETTINGS
@given(n=st.integers(min_value=0, max_value=60), size=st.integers(min_value=1, max_value=7), shards=st.integers(min_value=1, max_value=4))
def test_every_event_is_in_exactly_one_batch(spark, n, size, shards):
    events = spark.createDataFrame(
        [("Purchase", 1_700_000_000 + i % 5, str(i), "u", None, None) for i in range(n)],
        "event_name string, event_time bigint, event_id string, event_source_url string, "
        "user_data struct<email:string>, custom_data struct<value:decimal(18,2)>",
    )
    batches = event_ops.event_batches(events, size, shards).collect()
    ids = [i for b in batches for i in b["event_ids"]]
    assert sorted(ids) == sorted(str(i) for i in range(n))
    assert all(1 <= b["event_count"] <= size for b in batches)
    assert len({b["batch_id"] for b in batches}) == len(batches)


# Within one landing run an order appears at most once with a given content,
# as landing runs promise; repeats across runs are the point of the test.
run_orders = st.lists(
    st.lists(
        st.tuples(st.integers(min_value=1, max_value=8), statuses, amounts, stamps),
        min_size=1,
        max_size=6,
        unique_by=lambda rec: rec[0],
    ),
    min_size=1,
    max_size=4,
)
