"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.skew import join_counted
from storelens.plans.workspace import settle


def connected_components(links: DataFrame, hubs: bool = False) -> DataFrame:
    """Rows ``(node, component)`` for every node of ``links (a, b)``.

    ``component`` is the smallest node that links reach. Each round points
    every node's larger neighbours, then its smaller ones, at the smallest
    node around it; the number of rounds grows with the logarithm of the
    number of nodes. A node's neighbours are only ever aggregated or joined,
    never gathered. Set ``hubs`` where one node may hold a large share of the
    links: such nodes are then joined without shuffling their links, at the
    price of one more pass over the links. Null and self links are ignored;
    an empty table gives an empty result.
    """
    links = links.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b"))
    stars = settle(
        links.where("a is not null and b is not null and a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    while not _settled(stars):
        larger = _large_star(stars, hubs)
        stars = settle(_small_star(settle(larger) if hubs else larger, hubs))
    nodes = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return nodes.union(roots)


def _settled(stars: DataFrame) -> bool:
    """Whether every node points at one other, which points at none."""
    ends = stars.selectExpr("a as node", "1 as out", "0 as in").union(stars.selectExpr("b", "0", "1"))
    nodes = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("in").alias("in"))
    return nodes.where(F.col("out") + F.col("in") > 1).isEmpty()


def _join_least(links: DataFrame, least: DataFrame, hubs: bool) -> DataFrame:
    """Each of the links ``(node, other)`` with its node's ``low``."""
    if not hubs:
        return links.join(least, "node")
    return join_counted(links, least.join(links.groupBy("node").count(), "node"), "node", "count")


def _large_star(stars: DataFrame, hubs: bool) -> DataFrame:
    """Each node's larger neighbours point at its smallest neighbour or itself."""
    both = stars.union(stars.select("b", "a"))
    least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    least = least.select("node", F.least("node", "low").alias("low"))
    larger = stars.select(F.col("b").alias("node"), F.col("a").alias("other"))
    return _join_least(larger, least, hubs).select(F.col("other").alias("a"), F.col("low").alias("b"))


def _small_star(stars: DataFrame, hubs: bool) -> DataFrame:
    """Each node and its smaller neighbours point at the smallest of them."""
    least = stars.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    smaller = stars.select(F.col("a").alias("node"), F.col("b").alias("other"))
    moved = _join_least(smaller, least, hubs).where("other <> low")
    return moved.select(F.col("other").alias("a"), F.col("low").alias("b")).union(least.select("node", "low")).distinct()
