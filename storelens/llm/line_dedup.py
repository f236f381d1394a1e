"""Line deduplication that can be updated and undone.

A line's key is the line without ASCII white space at either end and with A-Z
in lower case. Keys of at least 20 characters that occur in at least three
documents are repeated; their lines stay only in the largest ``doc_id`` that
holds them.

``LineIndex`` keeps two exact tables, the references (which document holds
which key) and each key's reference count, and one cuckoo filter per shard of
keys. A filter holds the keys that are repeated now. Most lines occur once, and
the filters settle those without a look-up in the counts. Adding or removing
documents changes the counts of the keys they hold, and adds or deletes the
fingerprints of keys whose state has changed; nothing is rebuilt.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from storelens.llm.batches import map_slices, read_table, store
from storelens.llm.cuckoo import CuckooFilter

MIN_CHARS = 20
MIN_DOCUMENTS = 3
#: Repeated keys that one filter shard holds on average.
SHARD_KEYS = 4096
#: Groups that the references of one shard are dealt to, for frequent lines.
SALTS = 8
_SPACE = " \t\n\x0b\x0c\r"


def line_keys(text: str | None) -> list[bytes | None]:
    """A 16-byte key for each line of a text; None for lines that are too short."""
    keys = []
    for line in (text or "").split("\n"):
        line = line.strip(_SPACE)
        keys.append(xxh3_128_digest(line.encode().lower()) if len(line) >= MIN_CHARS else None)
    return keys


def _references(documents: DataFrame) -> DataFrame:
    """Rows ``(doc_id, key)``: the distinct keys of each document row."""

    def run(slices: Iterator[list[list]]) -> Iterator[tuple]:
        for ids, texts in slices:
            rows = [(i, key) for i, text in zip(ids, texts, strict=True) for key in set(line_keys(text)) - {None}]
            yield [i for i, _ in rows], [key for _, key in rows]

    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    return map_slices(docs, run, "doc_id long, key binary")


def _counts(references: DataFrame) -> DataFrame:
    return references.groupBy("key").agg(F.countDistinct("doc_id").alias("n_docs"), F.max("doc_id").alias("last_doc"))


@dataclass(frozen=True)
class LineIndex:
    """The lines of a collection of documents; see the module's description.

    ``references (doc_id, key)`` and ``counts (key, n_docs, last_doc)`` are
    exact; ``filters (shard, filter)`` hold the keys with ``n_docs`` of at
    least three.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int

    @classmethod
    def build(cls, documents: DataFrame) -> LineIndex:
        """An index of the documents. Rows without a ``doc_id`` are left out."""
        references = store(_references(documents), "line-references")
        counts = store(_counts(references), "line-counts")
        repeated = counts.where(F.col("n_docs") >= MIN_DOCUMENTS)
        shards = max(16, repeated.count() // SHARD_KEYS)
        none = documents.sparkSession.createDataFrame([], "shard int, filter binary")
        index = cls(references, counts, none, shards)
        return replace(index, filters=index._changed(repeated.select("key", F.lit(True).alias("repeated"))))

    def add(self, documents: DataFrame) -> LineIndex:
        """The index with more documents; their ids must be new to it."""
        new = store(_references(documents), "line-references")
        return self._updated(self.references.union(new), new.select("key").distinct())

    def remove(self, doc_ids: DataFrame) -> LineIndex:
        """The index as if the documents in ``doc_ids (doc_id)`` had never been added."""
        ids = doc_ids.select("doc_id").distinct()
        gone = self.references.join(ids, "doc_id", "left_semi").select("key").distinct()
        return self._updated(self.references.join(ids, "doc_id", "left_anti"), gone)

    def _updated(self, references: DataFrame, touched: DataFrame) -> LineIndex:
        fresh = store(_counts(references.join(touched, "key", "left_semi")), "line-counts")
        old = self.counts.join(touched, "key", "left_semi").select("key", (F.col("n_docs") >= MIN_DOCUMENTS).alias("was"))
        now = fresh.select("key", (F.col("n_docs") >= MIN_DOCUMENTS).alias("is"))
        both = old.join(now, "key", "full").fillna(False, ["was", "is"])
        changes = both.where("was <> is").select("key", F.col("is").alias("repeated"))
        counts = self.counts.join(touched, "key", "left_anti").union(fresh)
        return replace(self, references=references, counts=counts, filters=self._changed(changes))

    def _shard(self) -> Column:
        return F.pmod(F.xxhash64("key"), F.lit(self.shards)).cast("int").alias("shard")

    def _changed(self, changes: DataFrame) -> DataFrame:
        """The filters after adding and deleting the keys in ``changes (key, repeated)``."""

        def apply(filters: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
            held = CuckooFilter.from_bytes(filters["filter"][0]) if len(filters) else CuckooFilter(2 * SHARD_KEYS)
            held.remove(keys["key"][~keys["repeated"]].tolist())
            held.add(keys["key"][keys["repeated"]].tolist())
            shard = filters["shard"][0] if len(filters) else keys["shard"][0]
            return pd.DataFrame({"shard": [shard], "filter": [held.to_bytes()]})

        sharded = changes.select(self._shard(), "key", "repeated")
        both = self.filters.groupBy("shard").cogroup(sharded.groupBy("shard"))
        return store(both.applyInPandas(apply, "shard int, filter binary"), "line-filters")

    def repeats(self) -> DataFrame:
        """Rows ``(doc_id, key)``: the repeated lines that each document loses."""
        filters = self.filters.select(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"), "filter",
            F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("binary").alias("key"),
        )
        lines = self.references.select(
            self._shard(), F.pmod("doc_id", F.lit(SALTS)).cast("int").alias("salt"),
            F.lit(None).cast("binary").alias("filter"), "doc_id", "key",
        )
        # Null ids sort first, so a task meets a shard's filter before its lines.
        dealt = filters.union(lines).repartition("shard", "salt").sortWithinPartitions("shard", "salt", "doc_id")

        def run(slices: Iterator[list[list]]) -> Iterator[tuple]:
            held, place = None, None
            for shards, salts, filters, ids, keys in slices:
                starts = [i for i, data in enumerate(filters) if data is not None]
                for start, end in zip([0, *starts], [*starts, len(ids)], strict=True):
                    if start < end and filters[start] is not None:
                        held, place = CuckooFilter.from_bytes(filters[start]), (shards[start], salts[start])
                        start += 1
                    # Lines of shards without a filter follow the last shard that has one.
                    part = [i for i in range(start, end) if (shards[i], salts[i]) == place]
                    if part:
                        hits = held.contains([keys[i] for i in part])
                        part = [i for i, hit in zip(part, hits, strict=True) if hit]
                        yield [ids[i] for i in part], [keys[i] for i in part]

        maybe = map_slices(dealt, run, "doc_id long, key binary", rows=4096)
        repeated = self.counts.where(F.col("n_docs") >= MIN_DOCUMENTS)
        return maybe.join(repeated, "key").where("doc_id <> last_doc").select("doc_id", "key").distinct()


def _kept(text: str | None, dropped: set[bytes]) -> tuple[str | None, int, int]:
    lines = (text or "").split("\n")
    if not dropped:
        return text, len(lines), 0
    kept = [line for line, key in zip(lines, line_keys(text), strict=True) if key not in dropped]
    return "\n".join(kept), len(lines), len(lines) - len(kept)


def dedup_lines(documents: DataFrame) -> DataFrame:
    """The documents without their repeated lines.

    Returns every row and column of ``documents``, with the new ``text``, in a
    struct ``document``, beside ``n_lines`` (before dropping) and
    ``n_dropped``. A null or empty text is one empty line and stays as it is. A
    text whose lines all go becomes empty. Rows that repeat a ``doc_id`` count
    as one document; rows without one keep their lines and count for none.
    """
    drops = LineIndex.build(documents).repeats().groupBy("doc_id").agg(F.collect_list("key").alias("keys"))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def rewrite(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        rows = [_kept(text, set(own) if own is not None else set()) for text, own in zip(texts, keys, strict=True)]
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    packed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("document"))
    done = packed.join(drops, "doc_id", "left").select(
        "document", rewrite(F.col("document.text").cast("string"), "keys").alias("done")
    )
    return done.select(F.col("document").withField("text", F.col("done.text")).alias("document"), "done.n_lines", "done.n_dropped")


def kept_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of lines, how many go as repeats, and a digest of the rest."""
    done = dedup_lines(read_table(spark, folder, "documents"))
    digest = F.sha2(F.coalesce("document.text", F.lit("")).cast("binary"), 256)
    return done.select("document.doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))
