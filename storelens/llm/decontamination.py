"""Benchmark decontamination by spaced-seed hashing.

A seed is a mask over consecutive words, of which it hashes some and ignores
the others, so a passage still matches where words were replaced. The seeds of
the benchmark items are joined with those of the documents. Each hit fixes an
alignment of a document with an item, and the words around it are compared one
by one: an overlap counts from ``MIN_WORDS`` equal words on, of which at most
one in five is replaced. Items too short for that need four fifths of their words.
Where the seeds could miss such an item, it gets masks over its whole length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from storelens.llm.batches import map_slices, read_table, store

#: Word positions that each seed hashes.
SEEDS = ((0, 1, 2, 4, 6, 7), (0, 1, 3, 4, 5, 7))
_SPAN = 8
#: Equal words that make an overlap, or four fifths of a shorter item's words.
MIN_WORDS = 13
#: Slots of the filters that every task holds, a byte each: 4 megabytes.
FILTER_BITS = 1 << 22
_PROBES = 3
#: Words kept on either side of a document's hits.
_MARGIN = 32
_ODD = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's words: letters, digits and underscores, in lower case."""
    words = re.findall(r"\w+", (text or "").lower())
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def needed(length: int) -> int:
    """Equal words that an overlap with an item of so many words needs."""
    return min(MIN_WORDS, -(-4 * length // 5))


@cache
def whole_masks(length: int) -> tuple[tuple[int, ...], ...]:
    """Masks over all words of a short item, none where the seeds find every overlap.

    Where ``n`` words may be replaced, the words are dealt into ``n + 2`` groups,
    of which two always stay whole. Each mask hashes two groups.
    """
    spare = length - needed(length)
    if length == 0 or needed(length) == MIN_WORDS:
        return ()
    seeds = [{at + offset for offset in seed} for at in range(length - _SPAN + 1) for seed in SEEDS]
    if all(any(seed.isdisjoint(lost) for seed in seeds) for lost in combinations(range(length), spare)):
        return ()
    pairs = combinations(range(spare + 2), 2)
    return tuple(tuple(i for i in range(length) if i % (spare + 2) in pair) for pair in pairs)


def _masked(words: np.ndarray, number: int, mask: tuple[int, ...], places: np.ndarray | slice) -> np.ndarray:
    value = np.full(1, number, np.uint64)
    for offset in mask:
        value = (value ^ (value >> np.uint64(31))) * _ODD + words[offset:][places]
    return (value ^ (value >> np.uint64(32))) * _ODD


def seed_hashes(words: np.ndarray) -> list[np.ndarray]:
    """For each seed, its hash at every position of the words."""
    every = slice(max(0, len(words) - _SPAN + 1))
    return [_masked(words, number, seed, every) for number, seed in enumerate(SEEDS, 1)]


def whole_hashes(words: np.ndarray, length: int, places: np.ndarray) -> list[np.ndarray]:
    """For each mask of items of that length, its hash at the given positions of the words."""
    return [_masked(words, 100 * length + number, mask, places) for number, mask in enumerate(whole_masks(length))]


def likely_places(words: np.ndarray, known: np.ndarray, lengths: list[int]) -> dict[int, np.ndarray]:
    """Per length, where so many words in a row hold enough ``known`` ones for
    an overlap with an item of that length. No other place can have one."""
    counts = np.concatenate([[0], np.cumsum(known[_word_slots(words)])])
    return {length: np.flatnonzero(counts[length:] - counts[:-length] >= needed(length)) for length in lengths}


def _word_slots(words: np.ndarray) -> np.ndarray:
    return (words & np.uint64(FILTER_BITS - 1)).astype(np.int64)


def _slots(hashes: np.ndarray) -> list[np.ndarray]:
    return [((hashes >> np.uint64(21 * i)) & np.uint64(FILTER_BITS - 1)).astype(np.int64) for i in range(_PROBES)]


def best_overlap(document: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """``(equal words, start, end)`` in the item of the best overlap, where item
    word ``i`` lies on document word ``i + shift`` and at most one word in five differs.

    The best is the one with most equal words after taking off four for each
    other word or, where that has too few, the one with most equal words."""
    low, high = max(0, -shift), min(len(item), len(document) - shift)
    best, start, score, top = (0, low, low), low, 0, 0
    equal = document[low + shift : high + shift] == item[low:high]
    before = np.r_[0, np.cumsum(equal)]
    for i, same in enumerate(equal.tolist(), low):
        score += 1 if same else -4
        if score < 0:
            start, score = i + 1, 0
        elif score > top:
            top, best = score, (int(before[i + 1 - low] - before[start - low]), start, i + 1)
    if best[0] >= needed(len(item)) or before[-1] < needed(len(item)):
        return best
    sums = 5 * before - np.arange(len(before))  # no lower at the end of an overlap than at its start
    starts = np.searchsorted(-np.minimum.accumulate(sums), -sums)
    end = int((before - before[starts]).argmax())
    start = int(starts[end])
    return int(before[end] - before[start]), low + start + int(equal[start:].argmax()), low + end


def _items(benchmark: DataFrame) -> DataFrame:
    def run(slices: Iterator[list[list]]) -> Iterator[tuple]:
        for ids, texts in slices:
            words = [word_hashes(text) for text in texts]
            hashes = [seed_hashes(own) + whole_hashes(own, len(own), np.zeros(1, np.int64)) for own in words]
            seeds = [np.concatenate(own).view(np.int64) for own in hashes]
            places = [np.concatenate([np.arange(len(part)) for part in own]) for own in hashes]
            yield ids, [own.view(np.int64) for own in words], seeds, places

    rows = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    return map_slices(rows, run, "item_id long, item array<long>, seeds array<long>, places array<long>")


def _regions(documents: DataFrame, held: np.ndarray, known: np.ndarray, lengths: list[int]) -> DataFrame:
    """Stretches of documents with seeds, or masks of items of the given lengths,
    that the filter may hold. ``known`` is a filter of those items' words."""
    edge = np.zeros(3, np.uint64)  # an item's replaced words may lie beyond the document's ends

    def run(slices: Iterator[list[list]]) -> Iterator[tuple]:
        for ids, texts in slices:
            rows = []
            for doc_id, text in zip(ids, texts, strict=True):
                words = word_hashes(text)
                places, seeds = [], []
                around = np.concatenate([edge, words, edge]) if len(words) else words
                found = [(hashes, None) for hashes in seed_hashes(words)]
                for length, likely in (likely_places(around, known, lengths) if lengths and len(words) else {}).items():
                    if len(likely):
                        found += [(hashes, likely - len(edge)) for hashes in whole_hashes(around, length, likely)]
                for hashes, at in found:
                    hit = np.ones(len(hashes), bool)
                    for slot in _slots(hashes):
                        hit &= held[slot]
                    places.append(np.flatnonzero(hit) if at is None else at[hit])
                    seeds.append(hashes[hit])
                place, seed = np.concatenate(places), np.concatenate(seeds)
                order = np.argsort(place, kind="stable")
                place, seed = place[order], seed[order]
                for part in np.split(np.arange(len(place)), np.flatnonzero(np.diff(place) > _MARGIN) + 1):
                    if len(part):
                        first = max(0, int(place[part[0]]) - _MARGIN)
                        own = words[first : int(place[part[-1]]) + _SPAN + _MARGIN].view(np.int64)
                        rows.append((doc_id, first, own, place[part] - first, seed[part].view(np.int64)))
            yield tuple(zip(*rows, strict=True)) if rows else ([], [], [], [], [])

    schema = "doc_id long, first long, words array<long>, places array<long>, seeds array<long>"
    return map_slices(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run, schema)


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows ``(doc_id, item_id, n_words, doc_start, doc_end)``: the longest overlap
    of each document with each benchmark item that it contains.

    ``n_words`` counts the equal words; the others give the overlap's place in
    the document, in words. Null and empty texts overlap with nothing. Rows that repeat an id count as one, and
    documents without an id are reported under a null one.
    """
    items = store(_items(benchmark), "benchmark-items")
    seeds = items.select("item_id", F.explode(F.arrays_zip("seeds", "places")).alias("at"))
    seeds = seeds.select("item_id", F.col("at.seeds").alias("seed"), F.col("at.places").alias("item_place")).distinct()
    # At most one row for each length under MIN_WORDS * 5 / 4 comes back.
    short = items.select(F.size("item").alias("n")).where(F.col("n") * 4 <= 5 * MIN_WORDS).distinct().collect()
    lengths = sorted(row["n"] for row in short if whole_masks(row["n"]))

    def slots(slices: Iterator[list[list]]) -> Iterator[tuple]:
        for (hashes,) in slices:
            yield (np.concatenate(_slots(np.array(hashes, np.int64).view(np.uint64))),)

    held = np.zeros(FILTER_BITS, bool)
    held[map_slices(seeds.select("seed"), slots, "slot long").distinct().toPandas()["slot"].to_numpy(np.int64)] = True

    words = items.where(F.size("item").isin(lengths)).select(F.explode("item").alias("word"))
    known = np.zeros(FILTER_BITS, bool)
    slots_of_words = words.select(F.col("word").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("slot")).distinct()
    known[slots_of_words.toPandas()["slot"].to_numpy(np.int64)] = True

    regions = store(_regions(documents, held, known, lengths), "benchmark-regions")
    hits = regions.select("doc_id", "first", F.explode(F.arrays_zip("places", "seeds")).alias("hit"))
    hits = hits.select("doc_id", "first", F.col("hit.places").alias("place"), F.col("hit.seeds").alias("seed"))
    aligned = hits.join(seeds, "seed").select("doc_id", "first", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
    same = aligned.distinct().alias("x").join(
        regions.select("doc_id", "first", "words").alias("y"),
        F.expr("x.doc_id <=> y.doc_id and x.first = y.first"),
    )
    compared = same.select("x.doc_id", "x.first", "x.item_id", "x.shift", "y.words").join(items.select("item_id", "item"), "item_id")

    def run(slices: Iterator[list[list]]) -> Iterator[tuple]:
        for columns in slices:
            rows = []
            for doc_id, first, item_id, shift, words, item in zip(*columns, strict=True):
                count, start, end = best_overlap(np.array(words), np.array(item), shift)
                if count >= needed(len(item)):
                    rows.append((doc_id, item_id, count, first + shift + start, first + shift + end))
            yield tuple(zip(*rows, strict=True)) if rows else ([], [], [], [], [])

    columns = ["doc_id", "first", "item_id", "shift", "words", "item"]
    found = map_slices(compared.select(columns), run, "doc_id long, item_id long, n_words long, doc_start long, doc_end long")
    best = found.groupBy("doc_id", "item_id").agg(F.max(F.struct("n_words", "doc_start", "doc_end")).alias("best"))
    return best.select("doc_id", "item_id", "best.*")


def decontaminate(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that overlap with no benchmark item, with all their columns.

    Documents without an id cannot be told apart and stay.
    """
    found = store(benchmark_overlaps(documents, benchmark).select("doc_id").distinct(), "contaminated")
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every overlap of the folder's ``documents`` with its ``benchmark`` items."""
    return benchmark_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
