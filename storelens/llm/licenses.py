"""License scan: an exact set-similarity join of text passages with notice templates.

Passages are the lines of a text and, for notices that are wrapped, all runs of
words across line breaks that are long enough for a template with one word in
five that is not its own. A passage matches a template when it holds at least ``CONTAINMENT`` of the
template's distinct words, among them those that name the license: short notices
of different licenses share nearly all other words. Template words are ordered by how many documents
hold them, rarest first, and three filters find every match without comparing
all passages with all templates:

* **Prefix.** A passage that misses none of a template's rarest words but few
  must hold one of the first ``words - needed + 1``.
* **Length.** A passage needs at least as many words as the match does.
* **Position.** A passage whose first common word stands at some place in the
  template's order can share only the words from there on.

Everything runs as built-in SQL functions. Named phrases, such as ``mit
license``, are found beside the templates, wherever their words stand together.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.batches import read_table

#: Phrases and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Labels, the words of a notice that no match may lack, and the notices.
TEMPLATES = (
    ("gpl", "gnu general", "licensed under the gnu general public license version"),
    ("gpl", "gnu general", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("apache", "apache", "licensed under the apache license version 2 0"),
    ("mit", "mit", "released under the mit license"),
    ("mit", "", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc", "nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "sa", "licensed under cc by sa 4 0"),
)
CONTAINMENT = 0.8
#: Characters between words: ASCII other than digits and small letters.
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _plain(text: Column) -> Column:
    """The text's words in lower case, with single spaces between them.

    ``lower`` also changes letters outside ASCII. They are part of words either
    way, and no phrase or template holds a letter that they could turn into.
    """
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text.cast("string"), F.lit(""))), _GAP, " "))


def _places(words: Column, phrase: str) -> Column:
    """Where the phrase's words stand together, counted in words from 0."""
    parts = phrase.split(" ")
    at = F.transform(words, lambda word, i: F.when(word == parts[0], i))
    found = F.filter(at, lambda i: i.isNotNull() & (F.slice(words, i + 1, len(parts)) == F.array(*map(F.lit, parts))))
    return F.coalesce(found, F.array().cast("array<int>"))


def _ordered_templates(documents: DataFrame) -> list[tuple[str, list[str], int, list[str], int]]:
    """Each template's label, naming words, longest run of words across line breaks,
    words from the rarest on, and the number of them that a match needs."""
    known = sorted({word for *_, text in TEMPLATES for word in text.split()})
    words = documents.select(F.explode(F.split(_plain(F.col("text")), " ")).alias("word")).where(F.col("word").isin(known))
    # At most one row for each word of the templates comes back.
    counts = {row["word"]: row["n"] for row in words.groupBy("word").agg(F.count("*").alias("n")).collect()}
    found = []
    for label, names, text in TEMPLATES:
        ordered = sorted(set(text.split()), key=lambda word: (counts.get(word, 0), word))
        found.append((label, names.split(), _run_words(text), ordered, ceil(CONTAINMENT * len(ordered))))
    return found


def _run_words(text: str) -> int:
    """Words in the longest run across line breaks that is compared with the template."""
    return int(len(text.split()) / CONTAINMENT)


def _passages(text: Column) -> Column:
    """The text's lines, and the words around each line break as far as a template reaches."""
    reach = max(_run_words(template) for *_, template in TEMPLATES)
    lines = F.filter(F.transform(F.split(text, "\n"), _plain), lambda line: line != "")
    starts = F.transform(lines, lambda line: F.substring_index(line, " ", reach))

    def around(line: Column, i: Column) -> Column:
        after = F.substring_index(F.array_join(F.slice(starts, i + 2, reach), " "), " ", reach)
        return F.struct(F.lit(True).alias("wrapped"), F.concat_ws(" ", F.substring_index(line, " ", -reach), after).alias("words"))

    whole = F.transform(lines, lambda line: F.struct(F.lit(False).alias("wrapped"), line.alias("words")))
    return F.concat(whole, F.slice(F.transform(lines, around), 1, F.greatest(F.size(lines) - 1, F.lit(0))))


def template_matches(documents: DataFrame) -> DataFrame:
    """Rows ``(doc_id, text_key, label, containment)``: each document's best match per label.

    ``text_key`` is a hash of the text, which tells apart rows that share a ``doc_id``.
    """
    prefixes = [
        (label, names, run, words, need, place, word)
        for label, names, run, words, need in _ordered_templates(documents)
        for place, word in enumerate(words[: len(words) - need + 1])
    ]
    schema = "label string, names array<string>, run int, template array<string>, need int, place int, word string"
    templates = documents.sparkSession.createDataFrame(prefixes, schema)
    starts = F.array(*map(F.lit, sorted({word for *_, word in prefixes})))
    text = F.col("text").cast("string")
    passages = (
        documents.select("doc_id", text.alias("text"))
        .where(F.arrays_overlap(F.split(_plain(F.col("text")), " "), starts))
        .select("doc_id", F.xxhash64("text").alias("text_key"), F.explode(_passages(F.col("text"))).alias("passage"))
        .select("doc_id", "text_key", "passage.wrapped", F.split("passage.words", " ").alias("words"))
    )
    keyed = passages.withColumn("word", F.explode(F.array_intersect("words", starts)))

    def common(words: Column) -> Column:
        """Template words among the words, or 0 where a naming word is missing."""
        return F.when(F.size(F.array_except("names", words)) == 0, F.size(F.array_intersect("template", words))).otherwise(0)

    near = keyed.join(templates, "word").where("size(words) >= need and size(template) - place >= need")
    near = near.where(common(F.col("words")) >= F.col("need"))
    run = F.when(F.col("wrapped"), F.col("run")).otherwise(F.size("words"))
    places = F.sequence(F.lit(1), F.greatest(F.size("words") - run + 1, F.lit(1)))
    most = F.array_max(F.transform(places, lambda at: common(F.slice("words", at, run))))
    matched = near.withColumn("most", most).where("most >= need").withColumn("containment", F.col("most") / F.size("template"))
    return matched.groupBy("doc_id", "text_key", "label").agg(F.max("containment").alias("containment"))


def scan_licenses(documents: DataFrame) -> DataFrame:
    """License phrases and notices of every document row.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of phrases),
    ``first_word`` and ``last_word`` (the smallest and largest of them),
    ``base_labels`` (of the phrases), ``labels`` (of phrases and templates) and
    ``score``: 1 where a phrase stands, else the best containment of a
    template, else 0. Null texts count as empty. Other columns are ignored.
    """
    docs = documents.select("doc_id", F.xxhash64(F.col("text").cast("string")).alias("text_key"), _plain(F.col("text")).alias("plain"))
    any_phrase = " or ".join(f"contains(plain, '{phrase}')" for phrase in PHRASES)
    spaces = F.length("plain") - F.length(F.replace("plain", F.lit(" "), F.lit("")))
    counted = docs.select(
        "doc_id",
        "text_key",
        F.when(F.col("plain") == "", 0).otherwise(spaces + 1).cast("long").alias("n_words"),
        F.when(F.expr(any_phrase), F.split("plain", " ")).alias("words"),
    )
    places = (_places(F.col("words"), phrase).alias(f"places_{i}") for i, phrase in enumerate(PHRASES))
    based = counted.select("doc_id", "text_key", "n_words", *places)
    each = [F.col(f"places_{i}") for i in range(len(PHRASES))]
    base = F.array_compact(F.array(*(F.when(F.size(p) > 0, label) for p, label in zip(each, PHRASES.values(), strict=True))))
    based = based.select("doc_id", "text_key", "n_words", F.concat(*each).alias("places"), F.array_sort(F.array_distinct(base)).alias("base"))
    found = template_matches(documents).groupBy("doc_id", "text_key").agg(
        F.collect_set("label").alias("found"), F.max("containment").alias("best")
    )
    found = found.toDF("found_id", "found_key", "found", "best")
    joined = based.join(found, F.expr("doc_id <=> found_id and text_key = found_key"), "left")
    return joined.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("found", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License findings for every document in the folder's ``documents``."""
    return scan_licenses(read_table(spark, folder, "documents"))
