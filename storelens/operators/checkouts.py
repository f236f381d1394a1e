"""Checkout funnel reports over current checkout versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.metrics import share_of
from storelens.functions.parsing import MONEY, utc_date


def checkout_conversion_daily(checkouts: DataFrame) -> DataFrame:
    """Per UTC day of checkout creation (unknown times form a NULL day):
    checkouts started, completed (any completion text, even unparseable),
    abandoned with a contact e-mail, abandoned without one, the completion
    rate, and the value of the abandoned carts that can be contacted.

    ``checkouts`` are typed current versions with the raw completion text in
    ``completed_text`` and the resolved contact ``email``.
    """
    open_cart = F.col("completed_text").isNull()
    reachable = open_cart & (F.col("email") != F.lit(""))
    days = checkouts.groupBy(utc_date("created_at").alias("date")).agg(
        F.count(F.lit(1)).alias("started"),
        F.count_if(~open_cart).alias("completed"),
        F.count_if(reachable).alias("abandoned"),
        F.count_if(open_cart & (F.col("email") == F.lit(""))).alias("unreachable"),
        F.coalesce(F.sum(F.when(reachable, F.col("total"))), F.lit(0)).cast(MONEY).alias("abandoned_value"),
    )
    return days.select(
        "date",
        "started",
        "completed",
        "abandoned",
        "unreachable",
        share_of("completed", "started").alias("completion_rate"),
        "abandoned_value",
    )
