"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.batches import settle


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(node, component)`` for every node of ``links (a, b)``.

    ``component`` is the smallest node that links reach. Each round points
    every node's larger neighbours, then its smaller ones, at the smallest
    node around it; the number of rounds grows with the logarithm of the
    number of nodes. A node's neighbours are only ever aggregated or joined,
    never gathered, so one node may hold any share of the links. Null and
    self links are ignored; an empty table gives an empty result.
    """
    links = links.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b"))
    stars = settle(
        links.where("a is not null and b is not null and a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    while not _settled(stars):
        stars = settle(_small_star(_large_star(stars)))
    nodes = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return nodes.union(roots)


def _settled(stars: DataFrame) -> bool:
    """Whether every node points at one other, which points at none."""
    ends = stars.selectExpr("a as node", "1 as out", "0 as in").union(stars.selectExpr("b", "0", "1"))
    nodes = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("in").alias("in"))
    return nodes.where(F.col("out") + F.col("in") > 1).isEmpty()


def _large_star(stars: DataFrame) -> DataFrame:
    """Each node's larger neighbours point at its smallest neighbour or itself."""
    both = stars.union(stars.select("b", "a"))
    least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    least = least.select("node", F.least("node", "low").alias("low"))
    larger = stars.select(F.col("b").alias("node"), F.col("a").alias("other"))
    return larger.join(least, "node").select(F.col("other").alias("a"), F.col("low").alias("b"))


def _small_star(stars: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours point at the smallest of them."""
    least = stars.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    smaller = stars.select(F.col("a").alias("node"), F.col("b").alias("other"))
    moved = smaller.join(least, "node").where("other <> low").select(F.col("other").alias("a"), F.col("low").alias("b"))
    return moved.union(least.select("node", "low")).distinct()
