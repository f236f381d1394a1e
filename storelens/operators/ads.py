"""Advertising reports over the typed campaign-day table, and return on ad
spend against daily sales."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.metrics import round_ratio
from storelens.functions.parsing import MONEY
from storelens.functions.periods import in_period

GOOD_ROAS = 3.0


def ads_detail(insights: DataFrame) -> DataFrame:
    """Campaign-day rows with spend, click-through rate (a percentage) and
    cost per click at 2 places."""
    return insights.select(
        "campaign_id",
        "date",
        "campaign_name",
        "impressions",
        "clicks",
        F.round("spend", 2).cast(MONEY).alias("spend"),
        F.round("ctr", 2).cast(MONEY).alias("ctr"),
        F.round("cpc", 2).cast(MONEY).alias("cpc"),
    )


def newest_day_first(detail: DataFrame) -> DataFrame:
    return detail.orderBy(F.col("date").desc(), "campaign_id")


def daily_spend(insights: DataFrame) -> DataFrame:
    """Total spend per day across campaigns (a zero-spend row still makes
    the day present)."""
    return insights.groupBy("date").agg(F.sum("spend").cast(MONEY).alias("spend"))


def daily_roas(spend: DataFrame, sales: DataFrame) -> DataFrame:
    """Each ad day's total spend against that day's paid revenue and orders.

    Both inputs are one row per day; days with sales but no ads have no row.
    All the day's revenue is credited to its spend (no attribution). roas is
    NULL when the day's spend is 0.
    """
    joined = spend.select("date", F.col("spend").alias("ad_spend")).join(sales, "date", "left")
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY)
    return joined.select(
        "date",
        "ad_spend",
        revenue.alias("revenue"),
        round_ratio("coalesce(revenue, 0)", "ad_spend", numerator_scale=2, denominator_scale=2).alias("roas"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
    )


def roas_in_period(
    spend: DataFrame, sales: DataFrame, preset: str, as_of: str | datetime | None = None
) -> DataFrame:
    """Daily ROAS rows inside a period; the bounds are applied to both join
    inputs so each side's scan and aggregate shrink before the join."""
    return daily_roas(
        spend.where(in_period(F.col("date"), preset, as_of)),
        sales.where(in_period(F.col("date"), preset, as_of)),
    )


def ads_kpis(detail_in_period: DataFrame, sales_in_period: DataFrame, good_roas: float = GOOD_ROAS) -> DataFrame:
    """Ads headline for a period: spend, impressions and clicks (0 when
    empty), the unweighted means of the rows' rounded ctr and cpc, the mean
    of non-NULL daily roas, and the verdict ``Bueno`` (mean roas at least
    ``good_roas``) or ``Bajo``.

    The campaign-day rows are reduced once, per day: the day rows carry the
    sums and counts behind the period totals and means, and their spend is
    the daily spend that the roas join needs.
    """
    per_day = detail_in_period.groupBy("date").agg(
        F.sum("spend").cast(MONEY).alias("spend"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("ctr").alias("ctr_sum"),
        F.count("ctr").alias("ctr_n"),
        F.sum("cpc").alias("cpc_sum"),
        F.count("cpc").alias("cpc_n"),
    )
    days = per_day.join(sales_in_period.select("date", "revenue"), "date", "left")
    roas = round_ratio("coalesce(revenue, 0)", "spend", numerator_scale=2, denominator_scale=2)

    def mean_of(total, count):
        return F.try_divide(F.sum(total).cast("double"), F.sum(count).cast("double"))

    totals = days.agg(
        F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY).alias("total_spend"),
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
        mean_of("ctr_sum", "ctr_n").alias("avg_ctr"),
        mean_of("cpc_sum", "cpc_n").alias("avg_cpc"),
        F.try_divide(F.sum(roas).cast("double"), F.count(roas).cast("double")).alias("avg_roas"),
    )
    verdict = F.when(F.col("avg_roas") >= F.lit(good_roas), F.lit("Bueno")).otherwise(F.lit("Bajo"))
    return totals.select("*", verdict.alias("verdict"))


def campaign_summary(detail_in_period: DataFrame) -> DataFrame:
    """Per campaign name (ids sharing a name merge; '' is a group): summed
    spend, impressions and clicks, and unweighted means of rounded ctr and cpc."""

    def mean(c):
        return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))

    return detail_in_period.groupBy("campaign_name").agg(
        F.sum("spend").cast(MONEY).alias("spend"),
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        mean("ctr").alias("ctr"),
        mean("cpc").alias("cpc"),
    )


def highest_spend_first(summary: DataFrame) -> DataFrame:
    return summary.orderBy(F.col("spend").desc(), "campaign_name")


def campaign_roas_attribution(detail_in_period: DataFrame, sales_in_period: DataFrame) -> DataFrame:
    """Per campaign name in a period: spend, paid revenue attributed in
    proportion to each campaign's share of its day's spend, and the
    resulting return on ad spend.

    Each campaign-day gets ``day revenue × campaign spend / day spend``,
    rounded half away from zero to the cent on exact integers (nothing when
    the day's spend is 0). Day totals come from a per-day aggregate joined
    back on the date, so the join input is one row per day.
    """
    day_totals = detail_in_period.groupBy("date").agg(F.sum("spend").cast(MONEY).alias("day_spend"))
    days = day_totals.join(sales_in_period.select("date", "revenue"), "date", "left")
    rows = detail_in_period.select("date", "campaign_name", "spend").join(days, "date", "inner")
    credited = round_ratio("coalesce(revenue, 0) * spend", "day_spend", numerator_scale=4, denominator_scale=2)
    per_row = rows.select("campaign_name", "spend", F.coalesce(credited, F.lit(0)).cast(MONEY).alias("credited"))
    summary = per_row.groupBy("campaign_name").agg(
        F.sum("spend").cast(MONEY).alias("spend"), F.sum("credited").cast(MONEY).alias("attributed_revenue")
    )
    return summary.select(
        "campaign_name",
        "spend",
        "attributed_revenue",
        round_ratio("attributed_revenue", "spend", numerator_scale=2, denominator_scale=2).alias("roas"),
    )
