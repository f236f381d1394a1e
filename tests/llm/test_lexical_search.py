"""Ranked search against scoring every document. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from storelens.llm import lexical_search
from storelens.llm.lexical_search import best_documents, terms_of

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


def ranked(docs: list[tuple], items: list[tuple], size: int) -> set[tuple]:
    counted = [(doc_id, Counter(terms(text)), len(terms(text))) for doc_id, text, *_ in docs if terms(text)]
    total, length = len(counted), sum(n for *_, n in counted)
    found = set()
    for item_id, text, *_ in set(items):
        scores = []
        for doc_id, counts, n in counted:
            m, score = 75 + 25 * n * total // length, 0
            for term in terms(text):
                df = sum(term in other for _, other, _ in counted)
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1)))
                score += weight * (10**9 * counts[term] // (1000 * counts[term] + 12 * m))
            if score > 0:
                scores.append((-score, doc_id))
        found |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:size], 1)}
    return found


def test_ranks_equal_scoring_every_document(spark, monkeypatch):
    rng = random.Random(3)
    words = ["Ärger", "ärger", "x1", "日本", "Don't", "A-b", "İ", *(f"w{i}" for i in range(60))]
    text = lambda n: " ".join(rng.choice(words[: rng.randrange(5, 67)]) for _ in range(n))
    docs = [(i * 3, text(rng.choice((1, 5, 40))), i, "x") for i in range(400)]
    docs += [(2000 + i, docs[7][1], 0, "copy") for i in range(30)] + [(5000, None, 0, ""), (5001, " -- ", 0, ""), (5002, text(30_000), 0, "")]
    items = [(i, text(rng.choice((1, 3, 12))), i) for i in range(25)] + [(90, None, 0), (91, "...", 0), (92, "unheard of", 0), (3, "x1 X1 w2", 0)]
    items.append(items[0])
    frames = (
        spark.createDataFrame(docs, "doc_id long, text string, n int, score string").repartition(5),
        spark.createDataFrame(items, "item_id long, text string, rank int"),
    )
    expected = ranked(docs, items, 7)
    monkeypatch.setattr(lexical_search, "STEP", 4)
    for block in (10**6, 20):  # all items at once, and in blocks
        monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block)
        assert {tuple(row) for row in best_documents(*frames, 7).collect()} == expected
    assert best_documents(frames[0].limit(0), frames[1]).count() == best_documents(frames[0], frames[1].limit(0)).count() == 0


def test_terms_are_cut_as_by_the_pattern():
    text = "".join(map(chr, range(1, 400))) + " AbÇ d_e f"
    assert [term.decode() for term in terms_of(text.encode())] == terms(text)
