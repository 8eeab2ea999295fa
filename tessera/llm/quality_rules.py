"""Rule figures of documents, and a likelihood ratio between a trusted set and the whole corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import covered, mix, small_batches, windows, word_hashes, words

BUCKETS = 1 << 16
BLANKS = " \t\n\x0b\x0c\r"


def _buckets(hashes: np.ndarray) -> np.ndarray:
    """Buckets of the single words and word pairs of a text."""
    both = np.concatenate([windows(hashes, 1), windows(hashes, 2)])
    return (mix(both) % np.uint64(BUCKETS)).astype(np.int64)


def bucket_counts(documents: DataFrame) -> np.ndarray:
    """Occurrences per bucket over all texts; each task adds up its rows before anything is moved."""
    small_batches(documents.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for hashes in batch["hashes"]:
                counts += np.bincount(_buckets(hashes), minlength=BUCKETS) if len(hashes) > 5000 else 0
            short = [_buckets(h) for h in batch["hashes"] if 0 < len(h) <= 5000]
            if short:
                counts += np.bincount(np.concatenate(short), minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": used, "count": counts[used]})

    rows = (documents.select(word_hashes(F.col("text")).alias("hashes"))
            .mapInPandas(run, "bucket long, count long").groupBy("bucket").agg(F.sum("count").alias("count")).toPandas())
    out = np.zeros(BUCKETS)
    out[rows["bucket"].to_numpy(np.int64)] = rows["count"].to_numpy(float)
    return out


def log_ratios(trusted: np.ndarray, raw: np.ndarray, prior: float = 2.0) -> np.ndarray:
    """Log of trusted over raw share per bucket; ``prior`` raw-like occurrences smooth each bucket."""
    share = (raw + 1) / (raw + 1).sum()
    return np.log((trusted + prior * share * BUCKETS) / (trusted.sum() + prior * BUCKETS) / share)


def judge(documents: DataFrame, ratios: np.ndarray, threshold: float = -0.15) -> DataFrame:
    """Every row with its figures, ``log_ratio`` (mean over words and pairs) and ``kept``.

    A document fails outright with fewer than 50 words or when more than half of its
    words lie in repeated three-word windows.  Any other is kept if its log ratio is at
    least ``threshold``.  NULL and blank texts have no words and fail.  Input columns
    with the names of the figures are replaced.
    """
    small_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(ratios)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for hashes in batch:
                _, same, count = np.unique(windows(hashes, 3), return_inverse=True, return_counts=True)
                repeated = covered(np.flatnonzero(count[same] > 1), 3, len(hashes)).sum() if len(same) else 0
                found.append((int(repeated), float(shared.value[_buckets(hashes)].mean()) if len(hashes) else 0.0))
            yield pd.DataFrame(found, columns=["n_repeat_words", "log_ratio"])

    figures = F.pandas_udf(run, "n_repeat_words long, log_ratio double")
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANKS, "") != "")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_ratio", "base_failed", "kept"]
    return (documents.drop(*names, "_figures")
            .withColumn("_figures", figures(word_hashes(F.col("text"))))
            .withColumns({
                "n_words": F.size(words(F.col("text"))).cast("long"),
                "word_chars": F.length(F.translate(text, BLANKS, "")).cast("long"),
                "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
                "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
                "n_repeat_words": F.col("_figures.n_repeat_words"),
                "log_ratio": F.col("_figures.log_ratio")})
            .withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= threshold))
            .drop("_figures"))
