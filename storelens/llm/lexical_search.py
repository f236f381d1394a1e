"""Ranked lexical search by a K2-treap over the grid of terms and documents.

Documents are scored for an item by the terms they share, where rare terms weigh
more and repeats count less the longer the document is. All of it is integer
arithmetic, so every cluster gives the same ranks:

- A term's weight is ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``, for ``N``
  documents with terms, ``df`` of them with this term.
- A document's score adds, per term of the item (repeats included), the weight
  times the term's impact ``10**9 * tf div (1000 * tf + 12 * m)``. There ``tf`` is
  how often the document has the term, and ``m`` is 100 for a document of average
  length: ``75 + 25 * n * N div L``, for ``n`` of all ``L`` terms.

Each task indexes ranges of documents. A range is a grid with a row per term and
a column per document, cut into a quadtree whose cells know the largest impact
inside; empty cells are not stored. A search follows the rows of all terms of an
item at once, from the whole range down to single documents, always the most
promising documents first. It ends when no range can beat the results so far,
which the task carries from one range to the next.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.batches import map_slices, read_table, store

#: Items are searched together until they have this many different terms.
BLOCK_TERMS = 500_000
#: Ranges of documents that one step of a search opens at most.
STEP = 512
ROW = np.int64(1 << 32)

# Letters and digits, with A-Z in lower case; all other ASCII becomes a space.
# Bytes of other scripts are kept, so terms can be cut from UTF-8 as it is.
_TERM_BYTES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in bytes(range(256)).lower())


def terms_of(text: bytes | None) -> list[bytes]:
    """All terms of a UTF-8 text, in order."""
    return text.translate(_TERM_BYTES).split() if text else []


class TermGrid:
    """The quadtree over one range of documents, as a table of cells per level."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        while True:
            cells = rows * ROW + columns
            order = np.argsort(cells, kind="stable")
            keys, starts = np.unique(cells[order], return_index=True)
            impacts = np.maximum.reduceat(impacts[order], starts)
            self.levels.append((keys, impacts))
            if len(keys) == 1 and keys[0] == 0:
                return
            rows, columns = keys // ROW >> 1, keys % ROW >> 1

    def bounds(self, level: int, terms: np.ndarray, weights: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """The highest score that a document below each column may have; on level 0, its score."""
        keys, impacts = self.levels[level]
        wanted = (terms >> level)[:, None] * ROW + columns
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return weights @ np.where(keys[at] == wanted, impacts[at], 0)

    def search(self, terms: np.ndarray, weights: np.ndarray, ids: np.ndarray, best: "Best") -> None:
        """Add the documents of this range that belong to the best ones."""
        top = len(self.levels) - 1
        root = np.zeros(1, np.int64)
        waiting = {top: (self.bounds(top, terms, weights, root), root)}
        while waiting:
            level = max(waiting, key=lambda l: waiting[l][0].max())
            bounds, columns = waiting.pop(level)
            hopeful = (bounds >= best.least) & (bounds > 0)
            bounds, columns = bounds[hopeful], columns[hopeful]
            if not len(columns):
                continue
            if level == 0:
                best.add(bounds, ids[columns])
                continue
            if len(columns) > STEP:
                order = np.argpartition(-bounds, STEP)
                waiting[level] = bounds[order[STEP:]], columns[order[STEP:]]
                columns = columns[order[:STEP]]
            below = np.concatenate([columns * 2, columns * 2 + 1])
            found = self.bounds(level - 1, terms, weights, below), below
            if level - 1 in waiting:
                found = tuple(np.concatenate(pair) for pair in zip(waiting[level - 1], found))
            waiting[level - 1] = found


class Best:
    """The highest scores so far, equal ones by ascending document."""

    def __init__(self, size: int) -> None:
        self.size, self.least = size, 1
        self.scores = self.ids = np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[: self.size]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.size:
            self.least = int(self.scores[-1])


def _blocks(items: DataFrame) -> Iterator[tuple[list[tuple], dict[bytes, int]]]:
    """The items as ``(id, {term: repeats})``, in blocks with the numbers of their terms."""
    block, numbers = [], {}
    for item_id, text in items.select("item_id", F.col("text").cast("binary")).distinct().toLocalIterator():
        terms = Counter(terms_of(text))
        for term in terms:
            numbers.setdefault(term, len(numbers))
        block.append((item_id, terms))
        if len(numbers) >= BLOCK_TERMS:
            yield block, numbers
            block, numbers = [], {}
    if numbers:
        yield block, numbers


def _postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document with terms, how many it has, and which of the numbered ones how often."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def task(slices: Iterator[list[list]]) -> Iterator[tuple]:
        known = shared.value
        for ids, texts in slices:
            made = []
            for doc_id, text in zip(ids, texts):
                terms = terms_of(text)
                if terms:
                    counts = Counter(terms)
                    found = [(known[term], times) for term, times in counts.items() if term in known]
                    made.append((doc_id, len(terms), [n for n, _ in found], [times for _, times in found]))
            if made:
                yield tuple(zip(*made))

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return map_slices(texts, task, "doc_id long, n long, terms array<int>, times array<long>")


def _search(postings: DataFrame, queries: list[tuple], documents: int, length: int, size: int) -> DataFrame:
    """The best documents of each task for every query ``(terms, weights)``, by its place in the list."""
    shared = postings.sparkSession.sparkContext.broadcast(queries)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(size) for _ in shared.value]
        for batch in batches:
            ids, n, terms, times = batch.columns
            columns = np.repeat(np.arange(len(ids)), np.diff(terms.offsets))
            if not len(columns):
                continue
            m = 75 + 25 * n.to_numpy() * documents // length
            tf = times.flatten().to_numpy()
            impacts = 10**9 * tf // (1000 * tf + 12 * m[columns])
            grid = TermGrid(terms.flatten().to_numpy().astype(np.int64), columns, impacts)
            for (rows, weights), found in zip(shared.value, best):
                grid.search(rows, weights, ids.to_numpy(), found)
        places = np.repeat(np.arange(len(best)), [len(found.ids) for found in best])
        made = [places, np.concatenate([f.ids for f in best]), np.concatenate([f.scores for f in best])]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in made], ["place", "doc_id", "score"])

    return postings.mapInArrow(task, "place long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, size: int = 20) -> DataFrame:
    """The ``size`` highest-scoring documents of every item with a score above 0.

    ``docs (doc_id, text)`` has each id once. Returns ``item_id``, ``rank`` from 1,
    ``doc_id`` and ``score``; equal scores rank by ascending ``doc_id``. Null and
    empty texts have no terms, and such items give no rows. Equal rows of ``items``
    count once; rows that share an id but not the text are ranked each by itself.
    Further columns are ignored. Documents are read once per block of items.
    """
    spark = docs.sparkSession
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long"
    ranked = spark.createDataFrame([], schema)
    for block, numbers in _blocks(items):
        postings = store(_postings(docs, numbers), "postings")
        documents, length = postings.agg(F.count("*"), F.sum("n")).first()
        frequencies = dict(postings.select(F.explode("terms").alias("t")).groupBy("t").count().toLocalIterator())
        if not frequencies:
            continue
        queries = []
        for _, terms in block:
            held = [(numbers[t], times) for t, times in terms.items() if numbers[t] in frequencies]
            weights = [times * math.floor(1000 * math.log((2 * documents + 2) / (2 * frequencies[t] + 1))) for t, times in held]
            queries.append((np.array([t for t, _ in held], np.int64), np.array(weights, np.int64)))
        names = spark.createDataFrame([(place, item[0]) for place, item in enumerate(block)], f"place long, {schema.split(',')[0]}")
        order = Window.partitionBy("place").orderBy(F.desc("score"), "doc_id")
        found = _search(postings, queries, documents, length, size).withColumn("rank", F.row_number().over(order))
        ranked = ranked.union(found.where(F.col("rank") <= size).join(names, "place").select("item_id", "rank", "doc_id", "score"))
    return ranked


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """For every benchmark item, the documents that it most likely comes from."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
