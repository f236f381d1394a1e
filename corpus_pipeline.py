"""Prepare a folder's ``documents`` for language-model training, stage by stage.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame. It works on
all that the stage before it kept, and its result is written as Parquet and read
again before the next stage starts, so a lost executor costs one stage at most.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.batches import read_table, store
from storelens.llm.bpe import encode_documents
from storelens.llm.decontamination import decontaminate
from storelens.llm.line_dedup import dedup_lines
from storelens.llm.ngram_join import one_of_each_group
from storelens.llm.quality import keep_good


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents of low quality, as learnt from the folder's ``labels``."""
    return keep_good(docs, read_table(spark, folder, "labels"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that repeat across documents, and update ``n_chars`` where there is one."""
    done = dedup_lines(docs).select("document.*")
    return done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else done


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_group(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain passages of the folder's ``benchmark``."""
    return decontaminate(docs, read_table(spark, folder, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents: ``doc_id``, ``ids`` and ``n_tokens``.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    encoded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encoded.withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


STAGES = [
    ("quality", good_documents),
    ("line dedup", without_repeated_lines),
    ("near copies", without_near_copies),
    ("decontamination", without_benchmark_passages),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
