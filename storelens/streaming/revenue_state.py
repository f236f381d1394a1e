"""Daily paid revenue kept current with Structured Streaming state.

Each order's current contribution to daily revenue (its landing time, its
creation time, whether it is paid, its total and discount) lives in the
streaming state store, keyed by order id. ``applyInPandasWithState`` compares
every micro-batch's newest landing of an order with the stored one and emits
only the change: the old contribution subtracted and the new one added. The
state store updates incrementally and is checkpointed with the stream (use the
RocksDB provider for large state, see ``storelens.session``), so a micro-batch
costs in proportion to its own size, not to the number of orders ever seen.

Typing and the revenue rule run in the JVM before the stateful step; the
Python function only compares landing times and writes the changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from storelens.functions.parsing import MONEY
from storelens.operators import merge as M

CONTRIBUTION = "landed long, created long, paid boolean, total decimal(18,2), discount decimal(18,2)"
CHANGE = "created long, orders long, revenue decimal(18,2), discounts decimal(18,2)"
CHANGE_COLUMNS = ["created", "orders", "revenue", "discounts"]


def contribution_rows(raw: DataFrame) -> DataFrame:
    """Typed order rows reduced to what daily revenue needs; times are epoch
    microseconds."""
    return M.order_rows(raw).select(
        "order_id",
        F.unix_micros(M.LANDED).alias("landed"),
        F.unix_micros("created_at").alias("created"),
        F.coalesce(F.col("payment_status") == F.lit("paid"), F.lit(False)).alias("paid"),
        F.col("total").cast(MONEY).alias("total"),
        F.col("discount").cast(MONEY).alias("discount"),
    )


def contribution_changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """For one order: if this micro-batch brings a newer landing than the
    stored one, emit its old contribution negated and its new one, and store
    the new one. Older or equal landings change nothing."""
    rows = pd.concat(list(batches), ignore_index=True)
    newest = rows.loc[rows["landed"].idxmax()]
    changes = []
    if state.exists:
        landed, created, paid, total, discount = state.get
        if int(newest["landed"]) <= landed:
            return
        if paid:
            changes.append((created, -1, -total, -discount))
    created = None if pd.isna(newest["created"]) else int(newest["created"])
    if bool(newest["paid"]):
        changes.append((created, 1, newest["total"], newest["discount"]))
    state.update((int(newest["landed"]), created, bool(newest["paid"]), newest["total"], newest["discount"]))
    if changes:
        yield pd.DataFrame(changes, columns=CHANGE_COLUMNS).astype({"created": "Int64"})


def revenue_changes(raw_stream: DataFrame) -> DataFrame:
    """Changes in daily revenue (creation time, order count, revenue and
    discounts) from a stream of landed order records."""
    changes = (
        contribution_rows(raw_stream)
        .groupBy("order_id")
        .applyInPandasWithState(contribution_changes, CHANGE, CONTRIBUTION, "append", GroupStateTimeout.NoTimeout)
    )
    return changes.select(F.timestamp_micros("created").alias("created_at"), *M.FIGURES)
