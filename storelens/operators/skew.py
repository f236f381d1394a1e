"""Joins whose keys may hold any share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with at least one row in this many counts as frequent, so there are
#: at most this many frequent keys, however large the tables.
FREQUENT_ONE_IN = 1000


def join_counted(rows: DataFrame, facts: DataFrame, key: str | list[str], count: str = "n") -> DataFrame:
    """Inner join of ``rows`` with ``facts``, which holds each key once with the
    number of ``rows`` that have it as ``count``.

    The few frequent keys are broadcast, so that their rows stay where they
    are. All other rows are joined by a shuffle in which no key is large.
    ``rows`` is read several times: store it first if it is costly to compute.
    """
    is_frequent = F.col(count) * FREQUENT_ONE_IN >= F.lit(rows.count())
    frequent = F.broadcast(facts.where(is_frequent))
    keys = [key] if isinstance(key, str) else key
    near = rows.join(frequent, keys)
    far = rows.join(frequent.select(*keys), keys, "left_anti").join(facts.where(~is_frequent), keys)
    return near.unionByName(far)
