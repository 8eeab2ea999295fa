"""Corpus preparation: rules, near copies, repeated passages, benchmark leaks, token ids.

Each stage takes (spark, docs, source_dir), works on every row it is given and returns
the columns of ``documents``; the last returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, decontamination, jaccard, substrings
from tessera.llm.queries import judged_documents, read
from tessera.llm.text import staged


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return judged_documents(docs, docs, read(spark, source_dir, "labels")).where("kept").select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document of smallest id in each group of near copies; rows without an id stay."""
    copies = jaccard.similar_documents(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages that occurred earlier; all text around them stays exactly as it is."""
    cut = substrings.remove_repeats(docs).where("n_removed = 0 OR n_removed < n_words")
    return cut.withColumn("text", F.col("cut_text")).withColumn(
        "n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    leaks = decontamination.find_leaks(docs, read(spark, source_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = bpe.decode(bpe.encode(docs.select("doc_id", "text"), path), path)
    return coded.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_one_copy),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("token ids", to_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next one reads it."""
    docs = read(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = staged(spark, stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
