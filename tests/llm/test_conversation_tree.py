"""The conversation tree against one built turn by turn. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from storelens.llm import conversation_tree
from storelens.llm.conversation_tree import prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, f0 int, n string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def rows_of(conversations: dict[int, list[str]]) -> list[tuple]:
    return [(c, i, "user", text, 1, "x") for c, texts in conversations.items() for i, text in enumerate(texts)]


def tree_of(rows: list[tuple], head) -> set[tuple]:
    """All nodes, from the rebuilt texts themselves."""
    turns = defaultdict(list)
    for c, turn, role, text, *_ in rows:
        turns[c].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [turn[2:] for turn in sorted(own)] for c, own in turns.items()}
    rebuilt = {c: turns.get(c - c % 5, [])[: head(c)] + own[head(c) :] for c, own in turns.items()}
    members, children = defaultdict(list), defaultdict(set)
    for c in sorted(rebuilt):
        for depth in range(len(rebuilt[c]) + 1):
            members[tuple(rebuilt[c][:depth])].append(c)
            if depth:
                children[tuple(rebuilt[c][: depth - 1])].add(tuple(rebuilt[c][:depth]))
    found = set()
    for path, convs in members.items():
        below = [other for other in members if other[: len(path)] == path]
        found.add((
            convs[0], len(path), members[path[:-1]][0] if path else None, len(convs), len(children[path]),
            sum(not children[other] for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other),
            hashlib.sha256(",".join(str(c) for c in convs if len(rebuilt[c]) == len(path)).encode()).hexdigest(),
        ))
    return found


def spark_tree(spark, rows: list[tuple], head=lambda c: zlib.crc32(str(c).encode()) % 9) -> set[tuple]:
    sizes = F.expr("crc32(cast(conv_id as string)) % 9") if head(0) == zlib.crc32(b"0") % 9 else F.lit(head(0))
    nodes = prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(3), sizes, F.expr("conv_id - conv_id % 5"))
    return {tuple(row) for row in nodes.select(*COLUMNS).collect()}


@pytest.fixture(scope="module")
def mixed() -> list[tuple]:
    """Copies, common starts, nested and missing bases, and odd rows."""
    rng = random.Random(8)
    texts = {c: [rng.choice("aabé") * rng.randrange(3) for _ in range(rng.randrange(1, 7))] for c in range(3, 60)}
    texts |= {c: ["hello", "hi", "bye"] for c in range(60, 90)}
    rows = rows_of(texts)
    return rows + rows[:3] + [(7, None, None, None, 1, ""), (7, None, "user", "x", 1, ""), (8, 2, "user", "b", 1, "")]


def test_tree_equals_one_built_turn_by_turn(spark, mixed):
    assert spark_tree(spark, mixed) == tree_of(mixed, lambda c: zlib.crc32(str(c).encode()) % 9)
    assert spark_tree(spark, []) == set()
    assert spark_tree(spark, [(1, 0, None, None, 1, "")]) == tree_of([(1, 0, None, None)], lambda c: zlib.crc32(b"1") % 9)


def test_conversations_in_many_blocks(spark, mixed, monkeypatch):
    monkeypatch.setattr(conversation_tree, "BLOCK", 2)
    monkeypatch.setattr(conversation_tree, "CHUNK", 10)
    assert spark_tree(spark, mixed, lambda c: 3) == tree_of(mixed, lambda c: 3)


def test_equal_fingerprints_of_unlike_turns_are_noticed(spark, mixed, monkeypatch):
    """With tiny primes unlike prefixes often meet; the tree is right all the same."""
    rows = rows_of({5 * c: [f"t{c}"] for c in range(8)})
    monkeypatch.setattr(conversation_tree, "PRIMES", (7, 11, 1_000_003))
    tries = []
    real = conversation_tree._base
    # The first attempt sees nothing of a turn but its number.
    monkeypatch.setattr(conversation_tree, "_base", lambda attempt, k: tries.append(attempt) or (0 if attempt == 0 else real(attempt, k) % 5 + 2))
    monkeypatch.setattr(conversation_tree, "MAX_HEAD", 0)
    assert spark_tree(spark, rows, lambda c: 0) == tree_of(rows, lambda c: 0) and max(tries) >= 1
