"""Byte-level BPE encoding and decoding of whole documents.

Most words of a collection are among a few thousand frequent ones. Spark counts
the words, and the frequent ones are encoded once and compiled into a lexicon
that every executor maps into memory. Other words are merged pair by pair, in
the vocabulary's order, which gives the same ids.

Vocabularies are files of the ``tokenizers`` library: byte-level BPE without
normaliser, as used by GPT-2 and its successors.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.batches import map_slices, read_table
from storelens.llm.lexicon import Lexicon, compile_lexicon

#: Words in the lexicon, at most; a few megabytes.
LEXICON_WORDS = 1 << 16
#: Words that a task remembers before it forgets those not met since the last time.
_REMEMBERED = 1 << 17
_NEVER = 1 << 62
_NO_ID = (1 << 30) - 1


def _word_pattern(letter: str, number: str, space: str) -> str:
    """The split of a text into words, as byte-level vocabularies define it."""
    return (
        rf" ?[{letter}]+|'(?:s|t|re|ve|m|ll|d)| ?[{number}]+| ?[^{space}{letter}{number}]+"
        rf"|[{space}]+(?![^{space}])|[{space}]+"
    )


_WORD = regex.compile(_word_pattern(r"\p{L}", r"\p{N}", r"\p{White_Space}"))
#: The same for texts of Latin-1 characters, which are most, at twice the speed.
_LATIN_WORD = re.compile(_word_pattern("A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"))


def split_words(text: str) -> list[str]:
    """The words of a text; together they are the text."""
    latin = len(text.encode("latin-1", "ignore")) == len(text)
    return (_LATIN_WORD if latin else _WORD).findall(text)


def _byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in vocabulary files.

    Printable Latin-1 characters stand for themselves, and the other bytes
    take the characters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary's tokens as bytes, its merges, its tokens of one byte, and its special tokens.

    ``merges`` maps a pair of ids to the merge's rank in the upper half of an
    integer and the merged id in its lower half.
    """

    tokens: dict[int, bytes]
    merges: dict[tuple[int, int], int]
    letters: list[int]
    special: dict[str, int]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        byte_of = _byte_characters()
        ids, added = content["model"]["vocab"], {t["content"]: t["id"] for t in content["added_tokens"]}
        tokens = {i: bytes(map(byte_of.__getitem__, token)) for token, i in ids.items() if token not in added}
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in content["model"]["merges"]]
        merges = {(ids[a], ids[b]): rank << 32 | ids[a + b] for rank, (a, b) in enumerate(pairs)}
        letters = [ids[character] for character, _ in sorted(byte_of.items(), key=lambda item: item[1])]
        return cls(tokens | {i: text.encode() for text, i in added.items()}, merges, letters, added)

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word: the earliest merge applies first, from the left."""
        ids = [self.letters[byte] for byte in word]
        rank = self.merges.get
        ranks = [rank(pair, _NEVER) for pair in zip(ids, ids[1:], strict=False)]
        while ranks and (best := min(ranks)) != _NEVER:
            i = ranks.index(best)
            ids[i : i + 2] = [best & 0xFFFFFFFF]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), _NEVER)
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), _NEVER)
        return ids


class Merger:
    """Merges many words side by side, a step at a time, as ``Vocabulary.merge``
    does one by one. Longer words than ``WIDTH`` are left to that."""

    WIDTH = 24

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._merge, self._letters = vocabulary.merge, np.array(vocabulary.letters, np.int64)
        pairs = sorted((a << 32 | b, merge) for (a, b), merge in vocabulary.merges.items())
        self._pairs, self._merges = np.array([*pairs, (_NEVER, _NEVER)], np.int64).T.copy()
        letters = np.repeat(self._letters, 256) << 32 | np.tile(self._letters, 256)
        self._first = self._found(letters)  # for every two bytes

    def _found(self, pairs: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[at] == pairs, self._merges[at], _NEVER)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Each word's ids as little-endian 32-bit integers."""
        short = [word for word in words if len(word) <= self.WIDTH]
        # A word takes about a kilobyte on the way.
        done = (ids for start in range(0, len(short), 1 << 14) for ids in self._side_by_side(short[start : start + (1 << 14)]))
        return [next(done) if len(word) <= self.WIDTH else np.array(self._merge(word), "<u4").tobytes() for word in words]

    def _side_by_side(self, words: list[bytes]) -> list[bytes]:
        # A row per word. Column 0 and the last two stay empty, so that every
        # position has neighbours; merged positions are unlinked.
        width = self.WIDTH + 3
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        columns = np.arange(width)
        inside = (columns > 0) & (columns <= sizes[:, None])
        letters = np.zeros(inside.shape, np.int64)
        letters[inside] = np.frombuffer(b"".join(words), np.uint8)
        ids = np.where(inside, self._letters[letters], _NO_ID)
        ranks = np.full(inside.shape, _NEVER)
        ranks[:, :-1] = np.where(inside[:, :-1] & inside[:, 1:], self._first[letters[:, :-1] << 8 | letters[:, 1:]], _NEVER)
        after, before = np.tile(columns + 1, (len(words), 1)), np.tile(columns - 1, (len(words), 1))
        rows = np.arange(len(words))
        while len(rows):
            at = ranks[rows].argmin(axis=1)  # of equal ranks the leftmost
            best = ranks[rows, at]
            more = best != _NEVER
            rows, at, best = rows[more], at[more], best[more]
            gone = after[rows, at]
            right, left = after[rows, gone], before[rows, at]
            merged = best & 0xFFFFFFFF
            ids[rows, at], ids[rows, gone] = merged, _NO_ID
            after[rows, at], before[rows, right] = right, at
            ranks[rows, gone] = _NEVER
            ranks[rows, at] = self._found(merged << 32 | ids[rows, right])
            ranks[rows, left] = self._found(ids[rows, left] << 32 | merged)
        kept = ids != _NO_ID
        packed = ids[kept].astype("<u4").tobytes()
        ends = (4 * np.cumsum(kept.sum(axis=1))).tolist()
        return [packed[start:end] for start, end in zip([0, *ends], ends, strict=False)]


class Encoder:
    """Encodes texts, remembering the words that it has met."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon | None = None) -> None:
        self._vocabulary, self._lexicon, self._merger = vocabulary, lexicon, Merger(vocabulary)
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        special = sorted(vocabulary.special, key=len, reverse=True)
        self._special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def _learn(self, words: set[str]) -> None:
        """Make sure that all of the words are known."""
        if len(self._known) >= _REMEMBERED:
            self._older, self._known = self._known, {}
        new = words.difference(self._known)
        known = new.intersection(self._older)
        self._known.update(zip(known, map(self._older.__getitem__, known)))
        new = list(new.difference(known))
        coded = [word.encode() for word in new]
        found = self._lexicon.find(coded) if self._lexicon and new else [None] * len(new)
        merged = iter(self._merger.merge([code for code, ids in zip(coded, found, strict=True) if ids is None]))
        self._known.update((word, next(merged) if ids is None else ids) for word, ids in zip(new, found, strict=True))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        parts = [self._special.split(text or "") if self._special else [text or ""] for text in texts]
        words = [[part if i % 2 else split_words(part) for i, part in enumerate(own)] for own in parts]
        self._learn(set().union(*(part for own in words for part in own[::2])))
        known, special = self._known.__getitem__, self._vocabulary.special
        return [
            b"".join(special[part].to_bytes(4, "little") if i % 2 else b"".join(map(known, part)) for i, part in enumerate(own))
            for own in words
        ]


def frequent_words(documents: DataFrame) -> list[str]:
    """The most frequent words of all texts, at most ``LEXICON_WORDS``."""

    def run(slices: Iterator[list[list]]) -> Iterator[tuple]:
        counts = Counter()
        for (texts,) in slices:
            for text in texts:
                counts.update(split_words(text or ""))
            if len(counts) >= _REMEMBERED:
                yield list(counts), list(counts.values())
                counts.clear()
        yield list(counts), list(counts.values())

    counted = map_slices(documents.select(F.col("text").cast("string")), run, "word string, n long")
    totals = counted.groupBy("word").agg(F.sum("n").alias("n"))
    return [row.word for row in totals.orderBy(F.desc("n"), "word").limit(LEXICON_WORDS).select("word").toLocalIterator()]


def _publish(spark: SparkSession, vocabulary_path: str, words: list[str]) -> tuple[str, str]:
    """Send the vocabulary and the compiled lexicon to every executor; returns the files' names."""
    vocabulary = Vocabulary.read(vocabulary_path)
    lexicon = compile_lexicon({word.encode(): vocabulary.merge(word.encode()) for word in words})
    folder, run = tempfile.mkdtemp(prefix="lexicon-"), uuid.uuid4().hex
    names = f"vocabulary-{run}.json", f"lexicon-{run}"
    for name, data in zip(names, (Path(vocabulary_path).read_bytes(), lexicon), strict=True):
        Path(folder, name).write_bytes(data)
        spark.sparkContext.addFile(os.path.join(folder, name))
    return names


@lru_cache(maxsize=1)
def _received(vocabulary: str, lexicon: str) -> Encoder:
    """The encoder over published files; a Python worker keeps it for its next tasks."""
    return Encoder(Vocabulary.read(SparkFiles.get(vocabulary)), Lexicon(SparkFiles.get(lexicon)))


def encode_documents(documents: DataFrame, vocabulary_path: str, keep_text: bool = False) -> DataFrame:
    """Rows ``(doc_id, ids)``, one per document row, and the ``text`` if asked for.

    ``ids`` holds the text's token ids as little-endian unsigned 32-bit
    integers. Special tokens that occur in a text become their own ids. Null
    and empty texts have no ids. Other columns are ignored.
    """
    files = _publish(documents.sparkSession, vocabulary_path, frequent_words(documents))

    def run(slices: Iterator[list[list]]) -> Iterator[tuple]:
        encoder = _received(*files)
        for doc_ids, texts in slices:
            packed = encoder.encode(texts)
            yield (doc_ids, packed, texts) if keep_text else (doc_ids, packed)

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_slices(rows, run, "doc_id long, ids binary" + ", text string" * keep_text)


def decode_documents(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """``encoded (doc_id, ids)`` with the decoded ``text``. Bytes that are not
    UTF-8 become replacement characters; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary.read(vocabulary_path).tokens)

    def run(slices: Iterator[list[list]]) -> Iterator[tuple]:
        token = shared.value.__getitem__
        for doc_ids, packed in slices:
            ids = [np.frombuffer(own or b"", "<u4").tolist() for own in packed]
            yield doc_ids, packed, [b"".join(map(token, own)).decode("utf-8", "replace") for own in ids]

    return map_slices(encoded.select("doc_id", "ids"), run, "doc_id long, ids binary, text string")


def token_round_trip(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of the decoded text.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names, unless given.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = decode_documents(encode_documents(read_table(spark, folder, "documents"), path), path)
    return decoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
