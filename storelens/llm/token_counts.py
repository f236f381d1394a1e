"""Token counts per section of a document, from one encoding of the whole text.

Encoding sections one by one gives other tokens than encoding the document,
because tokens may cross their boundaries. Here every document is encoded once,
the tokens' places in the text are derived from their lengths, and the sections
are joined with them as intervals. A token that crosses a boundary belongs to
the section that holds more than half of its bytes, or, if two hold one half
each, to the one in which it begins. So no token counts twice, unless sections
overlap.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from storelens.llm.batches import map_slices, read_table
from storelens.llm.bpe import Vocabulary, encode_documents


def tokens_in(sections: list[tuple[int, int]], lengths: np.ndarray) -> list[int]:
    """The number of tokens that belong to each section ``(start, end)``.

    ``lengths`` are the tokens' lengths in text order, in the sections' unit.
    """
    ends = np.cumsum(lengths)
    starts = ends - lengths
    counts = []
    for start, end in sections:
        first, last = np.searchsorted(ends, start, "right"), np.searchsorted(starts, end, "left")
        inside = np.minimum(ends[first:last], end) - np.maximum(starts[first:last], start)
        half = 2 * inside - lengths[first:last]
        counts.append(int(((half > 0) | (half == 0) & (starts[first:last] >= start)).sum()))
    return counts


def line_sections(text: str) -> list[tuple[str, int, int]]:
    """A text's first line as ``heading`` and what follows as ``body``, each with its line break."""
    end = text.find("\n") + 1 or len(text)
    return [("heading", 0, end), ("body", end, len(text))]


def count_section_tokens(documents: DataFrame, vocabulary_path: str, sections=line_sections) -> DataFrame:
    """Rows ``(doc_id, section, start, end, n_tokens)`` for the sections of every document row.

    ``sections(text)`` names a text's sections and their first and following
    characters; they may leave gaps. Null texts count as empty: their sections
    have no tokens. Other columns of ``documents`` are ignored.
    """
    tokens = Vocabulary.read(vocabulary_path).tokens
    sizes = np.zeros(max(tokens) + 1, np.int64)
    sizes[list(tokens)] = [len(token) for token in tokens.values()]

    def run(slices: Iterator[list[list]]) -> Iterator[tuple]:
        for ids, packed, texts in slices:
            rows = []
            for doc_id, own, text in zip(ids, packed, texts, strict=True):
                text = text or ""
                found = sections(text)
                places = [(len(text[:start].encode()), len(text[:end].encode())) for _, start, end in found]
                counts = tokens_in(places, sizes[np.frombuffer(own, "<u4")])
                rows += [(doc_id, *section, count) for section, count in zip(found, counts, strict=True)]
            yield tuple(zip(*rows, strict=True)) if rows else ([], [], [], [], [])

    encoded = encode_documents(documents, vocabulary_path, keep_text=True)
    return map_slices(encoded, run, "doc_id long, section string, start long, end long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Tokens in the heading and the body of every document in the folder's ``documents``.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names, unless given.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_section_tokens(read_table(spark, folder, "documents"), path)
