"""Near-duplicate vectors by quantised tile products with exact error bounds.

Vectors of one label are dealt to tiles, and each task compares two tiles by
one matrix product of their components rounded to 8 bits. Every vector carries
the length of its rounding error, so each product has a rigorous upper and
lower bound for the cosine. Only pairs whose bounds enclose the threshold are
computed again in double precision. Equal vectors are compared once.

Pairs never leave a task. It returns how many others each vector links with,
and enough links to connect those that belong together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.batches import read_table, settle, store
from storelens.llm.components import connected_components

THRESHOLD = 0.98
#: Vectors in a tile, on average.
TILE = 1024
#: Allowance for rounding in the bounds themselves.
_SLACK = 1e-6


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit components of unit vectors, their scales, and the lengths of the errors."""
    scale = np.abs(unit).max(axis=1) / 127
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    error = np.linalg.norm(unit - small * scale[:, None], axis=1)
    return small, scale, error


def linked(one: np.ndarray, two: np.ndarray, threshold: float = THRESHOLD) -> np.ndarray:
    """Which rows of ``one`` and ``two`` have a cosine of at least the threshold."""
    length_one, length_two = np.linalg.norm(one, axis=1), np.linalg.norm(two, axis=1)
    (q1, s1, e1), (q2, s2, e2) = quantise(one / length_one[:, None]), quantise(two / length_two[:, None])
    # Sums of 8-bit products are exact in single precision up to 1,040 components.
    kind = np.float32 if one.shape[1] <= 1040 else np.float64
    about = (q1.astype(kind) @ q2.astype(kind).T) * s1[:, None] * s2
    # x·y differs from the rounded product by at most |dx| |y'| + |x| |dy|, with |x| = 1 and |y'| <= 1 + |dy|.
    bound = e1[:, None] * (1 + e2) + e2 + _SLACK
    found = about - bound >= threshold
    i, j = np.nonzero(~found & (about + bound >= threshold))
    for part in range(0, len(i), 65536):
        a, b = i[part : part + 65536], j[part : part + 65536]
        found[a, b] = np.einsum("ij,ij->i", one[a], two[b]) / (length_one[a] * length_two[b]) >= threshold
    return found


def _spanning(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest row that links reach."""
    names = np.arange(len(links))
    while True:
        lower = np.minimum(names, np.where(links, names, len(links)).min(axis=1))
        lower = lower[lower]
        if (lower == names).all():
            return names
        names = lower


def _compare(tiles: pd.DataFrame) -> pd.DataFrame:
    """Link counts and connecting links of one pair of tiles."""
    vectors = np.array(tiles["embedding"].tolist(), np.float64)
    ids, copies, chunk = (tiles[name].to_numpy() for name in ("vec_id", "copies", "chunk"))
    links = np.zeros((len(ids), len(ids)), bool)
    if tiles["one"][0] == tiles["two"][0]:
        links = linked(vectors, vectors)
        np.fill_diagonal(links, False)
        links |= links.T
    else:
        first, second = np.flatnonzero(chunk == tiles["one"][0]), np.flatnonzero(chunk == tiles["two"][0])
        if len(first) and len(second):
            links[np.ix_(first, second)] = linked(vectors[first], vectors[second])
            links |= links.T
    some = links.any(axis=1)
    return pd.DataFrame({"vec_id": ids[some], "n": (links[some] @ copies), "near": ids[_spanning(links)][some]})


def link_vectors(embeddings: DataFrame) -> DataFrame:
    """Links between vectors of equal label with a cosine of at least 0.98.

    Returns for every row ``vec_id``, ``n_links`` (other vectors linked with
    it), ``component_id`` (the smallest ``vec_id`` that links reach) and
    ``kept`` (whether that is its own). Vectors that are null, empty, zero or
    hold null or non-finite components link with nothing, and so do rows
    without a label or id and vectors of different lengths. Other columns are
    ignored.
    """
    rows = embeddings.select(
        F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>")
    )
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    some = F.exists("embedding", lambda x: x != 0)
    usable = rows.where("vec_id is not null and label is not null").where(finite & some)
    usable = usable.withColumn("size", F.size("embedding"))
    unique = store(
        usable.groupBy("label", "size", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors"
    )
    chunks = unique.groupBy("label", "size").agg(F.ceil(F.count("*") / TILE).cast("int").alias("chunks"))
    dealt = (
        unique.join(chunks, ["label", "size"])
        .withColumn("chunk", F.pmod(F.xxhash64("vec_id"), "chunks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .withColumns({"one": F.least("chunk", "other"), "two": F.greatest("chunk", "other")})
    )
    found = settle(dealt.groupBy("label", "size", "one", "two").applyInPandas(_compare, "vec_id long, n long, near long"))

    copies = usable.join(unique.withColumnsRenamed({"vec_id": "first"}), ["label", "size", "embedding"])
    copies = settle(copies.select("vec_id", "first", "copies"))
    groups = connected_components(
        found.select(F.col("vec_id").alias("a"), F.col("near").alias("b"))
        .union(copies.select(F.col("vec_id").alias("a"), F.col("first").alias("b")))
    )
    others = found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("n").alias("n"))
    counted = copies.join(others, "first", "left").select(
        "vec_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    counted = counted.groupBy("vec_id").agg(F.max("n_links").alias("n_links"))
    result = rows.select("vec_id").join(counted, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return result.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links of every vector in the folder's ``embeddings``."""
    return link_vectors(read_table(spark, folder, "embeddings"))
