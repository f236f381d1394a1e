"""Near-duplicate documents: an exact Jaccard join on word shingles.

A document is the set of its distinct five-word shingles. Two sets A and B
whose similarity is at least 0.8 differ in at most ``(|A| + |B|) / 9``
shingles, and the join rests on that bound:

* **Parity blocks.** A document's shingles are dealt to blocks by their hash,
  and each block is the XOR of the 64-bit hashes that fall into it. One
  differing shingle changes one block, so similar documents differ in at most
  as many blocks as shingles. By the pigeonhole principle they share a block
  among any ``bound + 1`` of their occupied blocks, taken in one common order.
* **Size bands.** The number of blocks depends on a set's size, rounded up to
  a power of two; a set near the top of its band also joins the next band.
* **Order.** Blocks made of rare shingles come first, so passages that many
  documents share seldom bring documents together. Rarity comes from a
  fixed-size table of hashed shingle counts over all documents. It affects
  speed only: any common order finds every pair.
* **Bit sketches.** Every shingle also flips one bit of a sketch. The Hamming
  distance of two sketches is a lower bound of the sets' difference, which
  discards most unlike pairs before their shingles are compared.

Blocks that hold more than two documents are not expanded into all pairs. One
document of a block, its centre, is compared with the others first. Members that
this leaves in other components are compared with their nearest neighbour in the
block, and only those that are still apart then are all compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from storelens.llm.batches import map_slices, read_table, settle, store
from storelens.llm.components import connected_components

SHINGLE_WORDS = 5
#: Counters in the table of hashed shingle counts: one megabyte.
COUNTERS = 1 << 17
#: Orders of the documents from which blocks take their centres.
CENTRES = 8
#: Members of a large block whose sketches are compared at a time.
CHUNK = 1024
_SMALLEST_BAND = 6
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _ODD
    return values ^ (values >> np.uint64(29))


def shingle_hashes(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles.

    Words are separated by ASCII white space and A-Z count as a-z. A text of
    fewer than five words is one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    count = len(words) - size + 1
    rolled = np.full(count, size, np.uint64)
    for offset in range(size):
        rolled = _mix(rolled + hashes[offset : offset + count])
    return np.unique(rolled)


def _slot(shingles: np.ndarray) -> np.ndarray:
    return ((shingles >> np.uint64(20)) & np.uint64(COUNTERS - 1)).astype(np.int64)


def difference_bound(size: int) -> int:
    """The most shingles by which a set of ``size`` can differ from a similar one."""
    return (size + size * 5 // 4) // 9


def bands(size: int) -> list[int]:
    """The bands a set joins: its own and, if a larger partner may lie there, the next."""
    own = max(_SMALLEST_BAND, (size - 1).bit_length())
    return [own, own + 1] if size * 5 // 4 > 1 << own else [own]


def block_keys(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Join keys of a set: in each band, its first ``bound + 1`` parity blocks."""
    keys = []
    need = difference_bound(len(shingles)) + 1
    rarity = counts[_slot(shingles)]
    for band in bands(len(shingles)):
        # The hashes are sorted, so the top bits deal them to consecutive blocks.
        block = (shingles >> np.uint64(64 - band + 1)).astype(np.int64)
        starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
        parity = np.bitwise_xor.reduceat(_mix(shingles), starts)
        names = _mix(parity + _mix(block[starts].astype(np.uint64) * np.uint64(64) + np.uint64(band)))
        if len(starts) < need:
            # Too few occupied blocks to be sure of a common one. A partner
            # that shares none has too few as well, so such sets meet here.
            keys.append(np.r_[names, np.uint64(band)])
        elif len(starts) == need:
            keys.append(names)
        else:
            rare = np.minimum.reduceat(rarity, starts)
            keys.append(names[np.lexsort((names, rare))[:need]])
    return np.concatenate(keys)


def bit_sketch(shingles: np.ndarray) -> np.ndarray:
    """Bits that each shingle hash flips one of; two to four times as many as shingles."""
    bits = 2 << max(_SMALLEST_BAND, (len(shingles) - 1).bit_length())
    flips = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((flips & 1).astype(np.uint8))


def fold(sketch: bytes, width: int) -> np.ndarray:
    """The sketch in ``width`` bytes: each bit the parity of those folded onto it."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint8).reshape(-1, width), axis=0)


def sketch_distance(a: bytes, b: bytes) -> int:
    """Hamming distance, at the shorter sketch's width."""
    width = min(len(a), len(b))
    return int(np.bitwise_count(fold(a, width) ^ fold(b, width)).sum())


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether 100 times the common shingles reach 80 times all shingles."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common > 0 and 100 * common >= 80 * (len(a) + len(b) - common)


def _profiles(docs: DataFrame) -> DataFrame:
    """Per document row, its set's size, digest and sketch; and, as further
    rows, each task's hashed shingle counts (``slot``, ``tally``)."""

    def run(slices: Iterator[list[list]]) -> Iterator[tuple]:
        counts = np.zeros(COUNTERS, np.int64)
        for ids, texts in slices:
            sets = [shingle_hashes(text) for text in texts]
            every = np.concatenate(sets)
            counts += np.bincount(_slot(every), minlength=COUNTERS)
            digests = [xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            sketches = [bit_sketch(s).tobytes() if len(s) else None for s in sets]
            none = [None] * len(ids)
            yield ids, [len(s) for s in sets], digests, sketches, none, none
        slots = np.flatnonzero(counts)
        none = [None] * len(slots)
        yield none, none, none, none, slots.astype(np.int32), counts[slots]

    schema = "doc_id long, n_shingles long, digest binary, sketch binary, slot int, tally long"
    return map_slices(docs, run, schema)


def _keys(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """The join keys of every set; exact copies within a task are keyed once."""

    def run(slices: Iterator[list[list]]) -> Iterator[tuple]:
        seen = set()
        for ids, texts in slices:
            found, owners = [], []
            for doc_id, text in zip(ids, texts, strict=True):
                shingles = shingle_hashes(text)
                digest = xxh3_128_digest(shingles.tobytes())
                if len(shingles) and digest not in seen:
                    seen.add(digest)
                    found.append(block_keys(shingles, counts))
                    owners.append(np.full(len(found[-1]), doc_id, np.int64))
            if found:
                yield np.concatenate(found).view(np.int64), np.concatenate(owners)

    return map_slices(docs, run, "key long, doc_id long")


def _near(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Pairs whose sketches and sizes allow a similarity of 0.8."""
    sides = profiles.select("doc_id", "n_shingles", "digest", "sketch").distinct()
    one = sides.toDF("a", "size_a", "digest_a", "sketch_a")
    two = sides.toDF("b", "size_b", "digest_b", "sketch_b")
    joined = pairs.join(one, "a").join(two, "b").where("digest_a <> digest_b")
    joined = joined.where("100 * least(size_a, size_b) >= 80 * greatest(size_a, size_b)")

    def run(slices: Iterator[list[list]]) -> Iterator[tuple]:
        for a, b, size_a, size_b, sketch_a, sketch_b in slices:
            rows = zip(a, b, size_a, size_b, sketch_a, sketch_b, strict=True)
            kept = [(i, j) for i, j, n, m, x, y in rows if sketch_distance(x, y) <= (n + m) // 9]
            yield [i for i, _ in kept], [j for _, j in kept]

    return map_slices(joined.select("a", "b", "size_a", "size_b", "sketch_a", "sketch_b"), run, "a long, b long").distinct()


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs whose shingle sets are similar, compared in full."""
    # As a stored table the ids have a known size, so Spark can send a small one
    # to the texts instead of shuffling all texts.
    wanted = store(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "candidates")

    def shingled(slices: Iterator[list[list]]) -> Iterator[tuple]:
        for ids, texts in slices:
            yield ids, [shingle_hashes(text).tobytes() for text in texts]

    def compared(slices: Iterator[list[list]]) -> Iterator[tuple]:
        for a, b, set_a, set_b in slices:
            kept = [
                (i, j)
                for i, j, x, y in zip(a, b, set_a, set_b, strict=True)
                if similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64))
            ]
            yield [i for i, _ in kept], [j for _, j in kept]

    sets = store(map_slices(docs.join(wanted, "doc_id", "left_semi"), shingled, "doc_id long, shingles binary"), "shingles")
    joined = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return settle(map_slices(joined.select("a", "b", "set_a", "set_b"), compared, "a long, b long").distinct())


def duplicate_groups(documents: DataFrame) -> DataFrame:
    """Rows ``(doc_id, n_shingles, component_id)``, one per document row.

    Documents link when their shingle sets have a similarity of at least 0.8;
    ``component_id`` is the smallest ``doc_id`` that links reach. A null or
    empty text, or one of white space, has no shingles and links with nothing.
    Rows that repeat a ``doc_id`` count as texts of one document. A row
    without a ``doc_id`` links with nothing and has a null component. Other
    columns are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = docs.where("doc_id is not null")
    table = store(_profiles(docs), "profiles")
    profiles = table.where("slot is null")
    usable = profiles.where("doc_id is not null and n_shingles > 0")
    counts = np.zeros(COUNTERS, np.int64)
    tallies = table.where("slot is not null").groupBy("slot").agg(F.sum("tally").alias("tally")).toPandas()
    counts[tallies["slot"].to_numpy(np.int64)] = tallies["tally"]

    firsts = usable.groupBy("digest").agg(F.min("doc_id").alias("b"))
    copies = usable.join(firsts, "digest").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b")

    by_key = Window.partitionBy("key")
    shared = store(
        _keys(known, counts)
        .withColumn("first", F.min("doc_id").over(by_key))
        .withColumn("last", F.max("doc_id").over(by_key))
        .where("first <> last")
        .select("key", "doc_id"),
        "blocks",
    )
    links = _verified(settle(_near(_stars(shared), usable)), known).union(copies)
    groups = connected_components(links)

    for nearest in (True, False):
        pairs = settle(_apart(shared, groups, usable, nearest))
        if pairs.isEmpty():
            break
        more = _verified(pairs, known)
        if not more.isEmpty():
            groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    named = profiles.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return named.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _stars(shared: DataFrame) -> DataFrame:
    """Each block's members paired with one of them, its centre.

    Centres follow one of ``CENTRES`` orders of the documents, chosen by key.
    So a document of a large group meets several others, and one that is too
    far from one centre usually links with the next.
    """
    order = F.xxhash64("doc_id", F.pmod("key", F.lit(CENTRES)))
    centred = shared.withColumn("centre", F.min(F.struct(order, "doc_id")).over(Window.partitionBy("key"))["doc_id"])
    ends = F.least("centre", "doc_id").alias("a"), F.greatest("centre", "doc_id").alias("b")
    return centred.where("doc_id <> centre").select(*ends).distinct()


def _apart(shared: DataFrame, groups: DataFrame, profiles: DataFrame, nearest: bool) -> DataFrame:
    """Near pairs that share a block but are still in different components.

    With ``nearest``, only the nearest such partner of each member outside the
    block's lowest component. Most of these pairs are similar and join their
    components, which spares the pairs between them.

    The members of a block are split into chunks of about ``CHUNK`` documents,
    and each task compares the sketches of two chunks, so no block is gathered
    in one place and only pairs worth verifying leave the task. Blocks of two
    are left out: one of them was the other's centre.
    """
    by_key = Window.partitionBy("key")
    split = (
        shared.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
        .withColumn("low", F.min("component").over(by_key))
        .withColumn("high", F.max("component").over(by_key))
        .withColumn("members", F.count("*").over(by_key))
        .where("low <> high and members > 2")
        .withColumn("chunks", F.ceil(F.col("members") / CHUNK).cast("int"))
        .withColumn("chunk", F.pmod(F.xxhash64("doc_id"), "chunks").cast("int"))
    )
    sides = profiles.select("doc_id", "n_shingles", "sketch").distinct()
    dealt = (
        split.join(sides, "doc_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .select(
            "key",
            F.least("chunk", "other").alias("one"),
            F.greatest("chunk", "other").alias("two"),
            "chunk", "doc_id", "component", (F.col("component") == F.col("low")).alias("lowest"), "n_shingles", "sketch",
        )
        .repartition("key", "one", "two")
        .sortWithinPartitions("key", "one", "two")
    )

    def run(slices: Iterator[list[list]]) -> Iterator[tuple]:
        rows = (row for columns in slices for row in zip(*columns, strict=True))
        for (_, one, two), members in groupby(rows, key=lambda row: row[:3]):
            chunk, ids, component, lowest, size, sketches = list(zip(*members, strict=True))[3:]
            seekers = np.flatnonzero(~np.array(lowest)) if nearest else None
            yield _near_members(one != two, *map(np.array, (chunk, ids, component, size)), sketches, seekers)

    return map_slices(dealt, run, "a long, b long").distinct()


def _near_members(
    across: bool,
    chunk: np.ndarray,
    ids: np.ndarray,
    component: np.ndarray,
    size: np.ndarray,
    sketches: tuple,
    seekers: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of members, of different chunks if ``across``, that may be similar.

    With ``seekers``, each of these members is paired with its nearest partner only.
    """
    width = min(map(len, sketches))
    folded = np.stack([fold(sketch, width) for sketch in sketches]).view(np.uint64)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for i in range(len(ids) - 1) if seekers is None else seekers:
        rest = slice(i + 1 if seekers is None else 0, None)
        apart = np.bitwise_count(folded[rest] ^ folded[i]).sum(axis=1, dtype=np.int64)
        near = (apart <= (size[rest] + size[i]) // 9) & (component[rest] != component[i])
        near &= 100 * np.minimum(size[rest], size[i]) >= 80 * np.maximum(size[rest], size[i])
        if across:
            near &= chunk[rest] != chunk[i]
        others = ids[rest][near]
        if seekers is not None and len(others):
            others = others[np.lexsort((others, apart[near]))[:1]]
        found.append((np.minimum(others, ids[i]), np.maximum(others, ids[i])))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The duplicate group of every document in the folder's ``documents``."""
    return duplicate_groups(read_table(spark, folder, "documents"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents without their near copies, with all their columns.

    The smallest ``doc_id`` of each group stays; documents without one stay too.
    """
    groups = duplicate_groups(documents)
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)
