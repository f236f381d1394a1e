"""The training-data operators against brute force, round trips and known answers.

All documents, addresses, vectors and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.llm import (
    bpe,
    components,
    decontamination,
    embedding_links,
    licenses,
    line_dedup,
    ngram_join,
    quality,
    secrets,
    token_counts,
)
from storelens.llm.cuckoo import CuckooFilter

DOCS = "doc_id long, text string, key string, n int"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "se", "ta") for b in ("n", "rt", "sk", "vel", "dor", "ppi", "zu")]


def sentence(rng: random.Random, length: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(length))


def edited(rng: random.Random, text: str, changes: int) -> str:
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Unlike texts, groups of copies and near copies, and odd rows."""
    rng = random.Random(4)
    rows = [sentence(rng, rng.choice((3, 30, 90, 400))) for _ in range(60)]
    for changes in (0, 1, 2, 4):
        rows += [edited(rng, rows[i], changes) for i in range(0, 60, 3)]
    popular = sentence(rng, 120)
    rows += [edited(rng, popular, 3) for _ in range(40)]
    rows += [None, "", " \n\t", "One", "one", "ONE two", sentence(rng, 20_000)]
    return [(i * 7 % 1000, text, "x", i) for i, text in enumerate(rows)] + [(None, popular, None, None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def grouped(links: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    root = {node: node for node in nodes}

    def find(node: int) -> int:
        while root[node] != node:
            node = root[node]
        return node

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {node: find(node) for node in nodes}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(300, 200), (5, 5), (None, 3)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = grouped([pair for pair in links if None not in pair], [*range(41), *range(100, 120), 200, 300])
    assert len(found) == len(expected) and {row.node: row.component for row in found} == expected


def test_duplicate_groups_equal_brute_force(docs, texts):
    sets = {}
    for doc_id, text, *_ in texts:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    known = [doc_id for doc_id in sets if doc_id is not None]
    links = [(a, b) for a in known for b in known if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = {(i, len(sets[i]), group) for i, group in grouped(links, known).items()} | {(None, len(sets[None]), None)}
    rows = ngram_join.duplicate_groups(docs).collect()
    assert len(rows) == len(texts) and set(map(tuple, rows)) == expected
    kept = ngram_join.one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len({group for _, _, group in expected})


def test_sketches_and_blocks_keep_their_bounds():
    rng = random.Random(9)
    for length in (6, 40, 300, 2000):
        text = sentence(rng, length)
        a, b = ngram_join.shingle_hashes(text), ngram_join.shingle_hashes(edited(rng, text, length // 80 + 1))
        distance = ngram_join.sketch_distance(ngram_join.bit_sketch(a).tobytes(), ngram_join.bit_sketch(b).tobytes())
        assert distance <= len(np.setxor1d(a, b))
        if ngram_join.similar(a, b):
            counts = np.zeros(ngram_join.COUNTERS, np.int64)
            assert set(ngram_join.block_keys(a, counts)) & set(ngram_join.block_keys(b, counts))


def lines_without_repeats(rows: list[tuple]) -> dict:
    holders: dict[str, set] = {}
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(line.strip(" \t\r").lower(), set()).add(doc_id)
    last = {key: max(ids) for key, ids in holders.items() if len(key) >= 20 and len(ids) >= 3}
    return {
        i: "\n".join(line for line in (text or "").split("\n") if last.get(line.strip(" \t\r").lower(), i) == i)
        for i, text, *_ in rows
    }


def line_rows() -> list[tuple]:
    rng = random.Random(2)
    common = [sentence(rng, 6) for _ in range(12)]
    made = [[rng.choice(common), f"  {rng.choice(common).upper()}\t", sentence(rng, 5), "short", ""] for _ in range(50)]
    return [(i, "\n".join(lines), "x", 1) for i, lines in enumerate(made)] + [(90, None, None, None), (91, "", "", 0)]


def test_line_dedup_equals_brute_force(spark):
    rows = line_rows()
    done = line_dedup.dedup_lines(spark.createDataFrame(rows, DOCS)).select("document.*", "n_lines", "n_dropped").collect()
    assert {row.doc_id: row.text or "" for row in done} == lines_without_repeats(rows)
    assert {row.doc_id: row.n_lines for row in done}[90] == 1


def test_line_index_is_reversible(spark):
    rows = line_rows()
    first, rest = (spark.createDataFrame(part, DOCS) for part in (rows[:30], rows[30:]))

    def repeats(index: line_dedup.LineIndex) -> set:
        return {(row.doc_id, bytes(row.key)) for row in index.repeats().collect()}

    small = line_dedup.LineIndex.build(first)
    grown = small.add(rest)
    assert repeats(grown) == repeats(line_dedup.LineIndex.build(first.union(rest))) != repeats(small)
    assert repeats(grown.remove(rest)) == repeats(small)


def test_cuckoo_filter_adds_and_removes():
    keys = [hashlib.md5(str(i).encode()).digest() for i in range(3000)]
    held = CuckooFilter(500)  # too small, so some keys go to the list beside the table
    held.add(keys[:2000])
    held = CuckooFilter.from_bytes(held.to_bytes())
    assert len(held.spare) and held.contains(keys[:2000]).all()
    held.remove(keys[:1900])
    assert held.contains(keys[1900:2000]).all() and held.contains(keys[:1900]).mean() < 0.1


def test_benchmark_overlaps_tolerate_replaced_words(spark):
    rng = random.Random(6)
    items = [(i, sentence(rng, 40)) for i in range(5)] + [(8, None), (9, "too short")]
    inside = [f"{sentence(rng, 50)} {items[i][1]}. {sentence(rng, 9)}" for i in range(5)]
    words = items[2][1].split()
    words[7], words[20] = "other", "words"
    rows = [*enumerate(inside), (10, " ".join(words)), (11, sentence(rng, 3000)), (12, None), (13, items[0][1][:30])]
    docs = spark.createDataFrame([(i, text, "x", 0) for i, text in rows], DOCS)
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {(row.doc_id, row.item_id): row.n_words for row in decontamination.benchmark_overlaps(docs, bench).collect()}
    assert found == {(i, i): 40 for i in range(5)} | {(10, 2): 38}
    assert {row.doc_id for row in decontamination.decontaminate(docs, bench).collect()} == {11, 12, 13}


def test_short_benchmark_items(spark):
    rng = random.Random(7)
    items = {length: [f"w{length}x{i}" for i in range(length)] for length in (2, 5, 7, 8, 10, 13, 15)}
    rows, expected = [], set()
    for length, words in items.items():
        for lost in range(length // 5 + 2):
            for _ in range(4):
                gone = rng.sample(range(length), lost)
                text = " ".join("other" if i in gone else word for i, word in enumerate(words))
                rows.append((len(rows), text if len(rows) % 2 else f"ka lo {text} mi", "x", 0))
                if lost <= length // 5:
                    expected.add((len(rows) - 1, length))
    bench = spark.createDataFrame([(length, " ".join(words)) for length, words in items.items()], "item_id long, text string")
    found = decontamination.benchmark_overlaps(spark.createDataFrame(rows, DOCS), bench).collect()
    assert {(row.doc_id, row.item_id) for row in found} == expected


def test_quality_on_held_out_texts(spark):
    rng = random.Random(1)
    good = [(i, sentence(rng, 60), "x", 1) for i in range(300)]
    bad = [(i, " | ".join(sentence(rng, 60).upper().split()), "x", 0) for i in range(300, 400)]
    docs = spark.createDataFrame(good + bad + [(900, None, None, None)], DOCS)
    labels = docs.select("doc_id", F.col("n").alias("quality"))
    scored = docs.select("doc_id", "n", quality.held_out(F.col("doc_id")).alias("out"), quality.quality_score(quality.train(docs, labels)).alias("s"))
    rows = scored.where("out and n is not null").collect()
    assert rows and all((row.s >= quality.THRESHOLD) == (row.n == 1) for row in rows)
    assert quality.keep_good(docs, labels.limit(0)).count() == docs.count()


def test_encoding_equals_the_library(docs, texts, vocabulary):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(vocabulary)
    odd = docs.limit(0).union(docs.sparkSession.createDataFrame([(1, "It's 3½ <|endoftext|>\n\n été  字\x00", "", 0)], DOCS))
    for frame in (docs, odd):
        rows = bpe.decode_documents(bpe.encode_documents(frame, vocabulary), vocabulary).collect()
        own = sorted((row.doc_id or -1, np.frombuffer(row.ids, "<u4").tolist(), row.text) for row in rows)
        given = [(row.doc_id or -1, row.text or "") for row in frame.collect()]
        assert own == sorted((i, library.encode(text, add_special_tokens=False).ids, text) for i, text in given)


def test_section_tokens_add_up(docs, vocabulary):
    counted = token_counts.count_section_tokens(docs, vocabulary).groupBy("doc_id").agg(F.sum("n_tokens").alias("n"))
    whole = bpe.encode_documents(docs, vocabulary).select("doc_id", (F.length("ids") / 4).cast("long").alias("n"))
    assert sorted(map(str, counted.collect())) == sorted(map(str, whole.collect()))


def test_crossing_tokens_follow_the_rule():
    lengths = np.array([4, 4, 3])
    assert token_counts.tokens_in([(0, 6), (6, 11)], lengths) == [2, 1]  # halves: where the token begins
    assert token_counts.tokens_in([(0, 5), (5, 11)], lengths) == [1, 2]  # most of the second lies after 5


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    vectors = np.vstack([base, base + rng.normal(scale=0.14, size=base.shape), base[:9], base[:9] * 3])
    rows = [(i, i % 3 % 2, vector.tolist()) for i, vector in enumerate(vectors)]
    odd = [(200, 1, None), (201, 1, [0.0] * 16), (202, 1, [float("nan")] * 16), (203, None, rows[0][2]), (204, 1, [])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = [(a, b) for a, la, _ in rows for b, lb, _ in rows if a < b and la == lb and unit[a] @ unit[b] >= 0.98]
    groups = grouped(links, [row[0] for row in rows + odd])
    expected = {(i, sum(i in pair for pair in links), group, i == group) for i, group in groups.items()}
    assert len(links) > 20 and set(map(tuple, embedding_links.link_vectors(frame).collect())) == expected


def test_secret_patterns_and_field(spark):
    rng = random.Random(8)
    hexes = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(80)]
    rows = [(i, f'{sentence(rng, 9)} token = "{value}" {sentence(rng, 9)} 2024-05-{i % 28 + 1:02} x', "", 0) for i, value in enumerate(hexes)]
    rows += [(101, None, None, None), (102, f"AKIA{'A1' * 8} on 2024-05-01", "", 0)]
    found = {row.doc_id: row.spans for row in secrets.scan_secrets(spark.createDataFrame(rows, DOCS)).collect()}
    assert [span.kind for span in found[0]] == ["assign", "hex"] and found[101] == []
    assert [span.kind for span in found[102]] == ["access"]
    field = secrets.fit([text for _, text, *_ in rows[:80]])
    unseen = "-".join(hexes[0][i : i + 8] for i in range(0, 40, 8))  # no pattern matches it
    assert secrets.find_secrets(f"ka token = <{unseen}> lo", field) == [("model", 11, 57)]


def test_secret_field_sees_every_token():
    rng = random.Random(8)
    letters, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789abcdef"
    keys = ["".join(rng.choice(digits) for _ in range(40)) for _ in range(80)]
    texts = [f'{sentence(rng, 9)} token = "{key}" {sentence(rng, 9)} 2024-05-{i % 28 + 1:02} x' for i, key in enumerate(keys)]
    field = secrets.fit(texts)
    no_digit = "".join(rng.choice(letters) for _ in range(40))  # made up, as all keys here
    assert secrets.find_secrets(f"ka token = <{no_digit}> lo", field) == [("model", 11, 53)]
    split = "-".join(keys[0][i : i + 8] for i in range(0, 40, 8))
    compact = f'{{"accessKeyId":"AKIA{"A1" * 8}","secretAccessKey":"{split}"}}'
    start = compact.index(split)
    assert secrets.find_secrets(compact, field) == [("access", 16, 36), ("model", start, start + len(split))]
    for text in (*texts[:20], compact):
        field.learn(set(secrets._TOKEN.findall(text)))
        scores = field.scores(text, secrets._TOKEN.findall(text))
        assert field.decode(scores) == {at: tag for at, tag in enumerate(field.best_tags(scores)) if tag}


def test_secret_field_tags_many_texts_together(monkeypatch):
    """Runs of tokens get the best of all possible tags, and texts tagged in one go the same spans as alone."""
    rng, draw = random.Random(10), np.random.default_rng(10)
    field = secrets.RandomField(np.zeros((1, 3), np.float32), draw.normal(size=(3, 3)))
    scores, runs = draw.normal(size=(40, 3)), [(0, 1), (2, 5), (7, 1), (9, 6), (15, 3), (30, 2)]
    expected = [0] * 40
    for start, length in runs:
        worth = lambda tags: sum(scores[start + i, tag] for i, tag in enumerate(tags)) + sum(field.moves[step] for step in zip((0, *tags), (*tags, 0)))
        expected[start : start + length] = max(itertools.product(range(3), repeat=length), key=worth)
    assert field.tag_runs(scores, *np.array(runs).T).tolist() == expected and len(set(expected)) == 3

    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))  # made up
    field = secrets.fit([f'{sentence(rng, 9)} token = "{key()}" {sentence(rng, 9)}' for _ in range(80)])
    split = lambda: "-".join(key()[:8] for _ in range(5))
    texts = [text for _ in range(20) for text in (f"token = <{split()}>", f"<{split()}> {sentence(rng, 9)} token =", "", sentence(rng, 3))]
    alone = [secrets.find_secrets(text, field) for text in texts]
    decode, calls = field.decode, []
    monkeypatch.setattr(field, "decode", lambda scores: calls.append(len(scores)) or decode(scores))
    assert secrets.find_all(texts, field) == alone and sum(map(bool, alone)) >= 20
    assert len(calls) == 1


def test_secret_field_finds_altered_secrets():
    """Secrets under names, and cut in ways, that the field was not fitted to. All are made up."""
    rng = random.Random(9)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    texts = [f'{sentence(rng, 30)} token = "{key()}" {sentence(rng, 30)} on 2024-05-{i % 28 + 1:02}, https://example.com/{sentence(rng, 1)}/{i}' for i in range(150)]
    field = secrets.fit(texts[:100])
    found = 0
    for i, text in enumerate(texts[100:]):
        value = "+".join(text.split('"')[1][at : at + 5] for at in range(0, 40, 5))
        other = text.split(" token")[0] + f" db_passphrase: <{value}> {sentence(rng, 20)}"
        assert secrets.known_secrets(other) == []
        found += [other[start:end].strip("<>") for _, start, end in secrets.find_secrets(other, field)] == [value]
        plain = sentence(rng, 60) + f" https://example.com/{sentence(rng, 1)}/{i} 2024-05-01"
        assert secrets.find_secrets(plain, field) == []
    assert found >= 45


def test_license_scan(spark):
    rows = [
        (1, "x The MIT\nLicense, and the MIT license.", "", 0), (2, "Redistribution and use in source and binary forms, with or without modification, are permitted", "", 0),
        (3, None, "", 0), (4, "permit licenses", "", 0), (5, "mit", "", 0), (5, "CC-BY é", "", 0),
    ]
    found = sorted(map(tuple, licenses.scan_licenses(spark.createDataFrame(rows, DOCS)).drop("score").collect()))
    assert found == [
        (1, 8, 2, 2, 6, "mit", "mit"), (2, 14, 0, None, None, "", "bsd"), (3, 0, 0, None, None, "", ""),
        (4, 2, 0, None, None, "", ""), (5, 1, 0, None, None, "", ""), (5, 3, 1, 0, 0, "cc-by", "cc-by"),
    ]


def test_license_notices_need_their_naming_words(spark):
    lines = [
        "Licensed under CC BY-NC 4.0.", "Licensed under CC BY-SA 4.0.", "Released under the Apache License",
        "Licensed under the Mozilla Public License, version 2.0", "Released under the MIT.",
    ]
    docs = spark.createDataFrame([(i, line, "", 0) for i, line in enumerate(lines)], DOCS)
    found = {row.doc_id: row.labels for row in licenses.scan_licenses(docs).collect()}
    assert found == {0: "cc-by,cc-by-nc", 1: "cc-by,cc-by-sa", 2: "apache", 3: "", 4: "mit"}


def test_license_notices_across_lines(spark):
    header = "Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that"
    narrow = "/* Permission is\n * hereby granted,\n *\n * free of charge, to\n * any person obtaining\n * a copy of this\n * software */"
    far = f"Redistribution and use in source and binary\n{'other words ' * 20}\nforms with or without modification are permitted"
    rows = [(i, f"one line\n{text}\nand one more", "", 0) for i, text in enumerate((header, narrow, far))]
    found = {row.doc_id: row.labels for row in licenses.scan_licenses(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {0: "bsd", 1: "mit", 2: ""}
