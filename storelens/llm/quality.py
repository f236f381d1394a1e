"""Text quality by naive Bayes support vectors.

A text's features are the short sequences of bytes and of kinds of characters
that it contains, each present or absent, and how often it repeats a word. Every feature is scaled by the logarithm of the ratio of its shares in
the good and the bad labelled texts, and a linear model with hinge loss is
fitted to these values by dual coordinate descent. A logistic curve, fitted on
labelled texts left out of the descent, turns margins into scores.

The model is fitted on at most ``SAMPLE`` labelled documents, in one task;
scoring needs only its weights, one megabyte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.batches import map_slices, read_table

#: Labelled documents that the model is fitted on, at most, chosen by a hash of their id.
SAMPLE = 12_000
#: Scores from which a text counts as good.
THRESHOLD = 0.7
FEATURES = 1 << 18
_PASSES = 8
_COST = 1.0


def _kinds() -> np.ndarray:
    """Each byte's kind: letters and non-ASCII bytes as a or A, digits as 0, others as they are."""
    kinds = np.arange(256, dtype=np.uint64)
    for first, last, kind in ((97, 122, 97), (65, 90, 65), (48, 57, 48), (128, 255, 97)):
        kinds[first : last + 1] = kind
    return kinds


_KIND = _kinds()


def _grams(data: np.ndarray, size: int) -> np.ndarray:
    """Hashed features of the sequences of ``size`` values."""
    count = max(0, len(data) - size + 1)
    found = np.full(count, size, np.uint64)
    for offset in range(size):
        found = found << np.uint64(8) | data[offset : offset + count]
    return (found * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)


def features(text: str | None) -> np.ndarray:
    """Distinct features of a text, as positions in the model.

    They are its three-byte sequences, its sequences of five kinds of
    characters, and the share of words equal to the one before, in tenths.
    """
    data = np.frombuffer((text or "").encode(), np.uint8)
    words = (text or "").split()
    present = np.zeros(FEATURES, bool)
    present[_grams(data.astype(np.uint64), 3)] = True
    present[_grams(_KIND[data], 5)] = True
    present[10 * sum(map(eq, words, words[1:])) // max(1, len(words))] = True
    return np.flatnonzero(present)


@dataclass(frozen=True)
class QualityModel:
    """Weights per feature, and the slope and offset of the logistic curve."""

    weights: np.ndarray
    slope: float
    offset: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """A score from 0 to 1 for each text; higher means that label 1 is likelier."""
        margins = np.array([_margin(self.weights, features(text)) for text in texts])
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))


def _margin(weights: np.ndarray, present: np.ndarray) -> float:
    return float(weights[present].sum()) / len(present) ** 0.5


def fit(texts: list[str | None], labels: list[int]) -> QualityModel:
    """Fit the model. With texts of one class only, every score is that class."""
    good = np.array(labels) == 1
    if good.all() or not good.any():
        return QualityModel(np.zeros(FEATURES, np.float32), 0.0, 30.0 if good.all() else -30.0)
    rows = [features(text).astype(np.int32) for text in texts]
    shares = []
    for label in (True, False):
        counts = np.ones(FEATURES)
        for row in (row for row, own in zip(rows, good, strict=True) if own == label):
            counts[row] += 1
        shares.append(counts / counts.sum())
    ratio = np.log(shares[0] / shares[1])

    held_out = np.arange(len(rows)) % 5 == 4
    weights = _descend([r for r, out in zip(rows, held_out, strict=True) if not out], good[~held_out], ratio)
    margins = np.array([_margin(weights, row) for row, out in zip(rows, held_out, strict=True) if out])
    return QualityModel(weights, *_logistic(margins, good[held_out]))


def _descend(rows: list[np.ndarray], good: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """Weights of the hinge-loss model over scaled features, times their scale."""
    model, alphas = np.zeros(FEATURES), np.zeros(len(rows))
    signs = np.where(good, 1.0, -1.0)
    order = np.random.default_rng(7)
    scaled = [(ratio[row] / len(row) ** 0.5).astype(np.float32) for row in rows]
    norms = [float(values @ values) + 1e-9 for values in scaled]
    for _ in range(_PASSES):
        for i in order.permutation(len(rows)).tolist():
            slope = signs[i] * float(model[rows[i]] @ scaled[i]) - 1
            alpha = min(max(alphas[i] - slope / norms[i], 0.0), _COST)
            if alpha != alphas[i]:
                model[rows[i]] += (alpha - alphas[i]) * signs[i] * scaled[i]
                alphas[i] = alpha
    return (model * ratio).astype(np.float32)


def _logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the margins, by Newton's method."""
    wanted = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    inputs, found = np.c_[margins, np.ones(len(margins))], np.array([1.0, 0.0])
    for _ in range(50):
        share = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        bend = (inputs * (share * (1 - share))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        found = found - np.linalg.solve(bend, inputs.T @ (share - wanted) + 1e-3 * (found - [1.0, 0.0]))
    return float(found[0]), float(found[1])


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def train(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the model on labelled documents that are not held out.

    A document labelled more than once counts as bad if any label says so.
    Null ids and labels are left out. Without any label every text is good.
    """
    usable = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    usable = usable.where("doc_id is not null and quality in (0, 1)").where(~held_out(F.col("doc_id")))
    chosen = usable.groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sample = texts.join(chosen, "doc_id").dropDuplicates(["doc_id"])

    def run(slices: Iterator[list[list]]) -> Iterator[tuple]:
        rows = sorted((row for columns in slices for row in zip(*columns, strict=True)), key=lambda row: row[0])
        if rows:
            model = fit([text for _, text, _ in rows], [label for _, _, label in rows])
            yield [model.weights.tobytes()], [model.slope], [model.offset]

    found = map_slices(sample.select("doc_id", "text", "quality").coalesce(1), run, "weights binary, slope double, offset double")
    row = found.first()
    return QualityModel(np.frombuffer(row[0], np.float32), row[1], row[2]) if row else fit([], [])


def quality_score(model: QualityModel) -> Column:
    """The score of the column ``text`` under a model; null texts count as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.tolist()), dtype="float64")

    return score(F.col("text").cast("string"))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score reaches the threshold, with all their columns."""
    return documents.where(quality_score(train(documents, labels)) >= THRESHOLD)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score and prediction for every document in the folder's ``documents``."""
    documents = read_table(spark, folder, "documents")
    model = train(documents, read_table(spark, folder, "labels"))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
