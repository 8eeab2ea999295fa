"""The training-data operators applied to whole tables, with their production parameters."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    bpe,
    byte_ranks,
    chat,
    decontamination,
    filter_audit,
    jaccard,
    language_model,
    quality_model,
    quality_rules,
    sharding,
    substrings,
    toxicity,
    turn_repair,
)
from tessera.llm.text import fold, labelled_sample
from tessera.sources.tables import table_path

EMPTY_SHA256 = sha256(b"").hexdigest()
TOXIC_SAMPLE = 12_000  # labelled rows that the toxicity model learns from, at most


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard and slot of every document."""
    rows = read(spark, source_dir, "documents").select("doc_id", "text")
    return sharding.assign_shards(rows, "doc_id", "text").select("doc_id", "slot", "shard")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from learning."""
    documents, labels = read(spark, source_dir, "documents"), read(spark, source_dir, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    sample = labelled_sample(documents, labels.where(~held_out), "toxic", TOXIC_SAMPLE)
    model = toxicity.fit(sample.select(toxicity.terms(F.col("text")).alias("terms"), "label"), TOXIC_SAMPLE)
    scored = toxicity.score(documents.select("doc_id", toxicity.terms(F.col("text")).alias("terms")), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents linked by a shingle similarity of 0.8 or more."""
    return jaccard.similar_documents(read(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words that occurred earlier."""
    return substrings.remove_repeats(read(spark, source_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document; a tenth of the ids is held out from counting."""
    documents = read(spark, source_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 10) == 0
    model = language_model.train(documents.where(~held_out))
    return language_model.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the ids is held out from learning."""
    measured = quality_model.statistics(read(spark, source_dir, "documents"))
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = read(spark, source_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    model = quality_model.fit(measured.join(labels, "doc_id"))
    return measured.select("doc_id", held_out.alias("held_out"), quality_model.score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def token_ids(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = bpe.decode(bpe.encode(read(spark, source_dir, "documents").select("doc_id", "text"), path), path)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items and the number of shared windows."""
    return decontamination.find_leaks(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))


def judged_documents(documents: DataFrame, source: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality rules over ``documents``; every text of ``source`` labelled good is trusted.

    The labels grow with the documents, so both sides are shuffled at every size.
    """
    good = labels.where("quality = 1").select("doc_id").hint("merge")
    trusted = source.select("doc_id", "text").join(good, "doc_id", "left_semi")
    ratios = quality_rules.log_ratios(quality_rules.bucket_counts(trusted), quality_rules.bucket_counts(documents))
    return quality_rules.judge(documents, ratios)


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule figures and verdict of every document."""
    documents = read(spark, source_dir, "documents").select("doc_id", "text")
    return judged_documents(documents, documents, read(spark, source_dir, "labels")).drop("text")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and digest what is read back from the windows."""
    back = chat.read_windows(chat.format_windows(conversations))
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t, F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"))


def repair_digests(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired turns for each of ``ids``, also those without rows."""
    found, turns = turn_repair.repair(conversations)
    ordered = F.array_sort(F.collect_list(F.struct("block", "line", "role", "text")))
    digests = turns.groupBy("conv_id").agg(F.sha2(F.array_join(F.transform(
        ordered, lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])), "\n"), 256).alias("repaired_sha256"))
    out = ids.select("conv_id").distinct()
    for part in (found, digests):
        part = part.withColumnRenamed("conv_id", "key")
        out = out.join(part, F.col("conv_id").eqNullSafe(F.col("key")), "left").drop("key")
    return out.fillna(0).fillna("", ["audit"]).fillna(EMPTY_SHA256, ["repaired_sha256"])


def filter_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five filters remove from each source, at every step of every order."""
    return filter_audit.audit(read(spark, source_dir, "documents"), read(spark, source_dir, "labels"))


def ranked_token_ids(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids by a rank file, and of the bytes decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = byte_ranks.decode(byte_ranks.encode(read(spark, source_dir, "documents").select("doc_id", "text"), path), path)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
