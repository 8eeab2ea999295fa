"""Word splitting, window hashes and staged tables shared by the training-data operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import stored

SPACE = r"[\x20\x09-\x0D]+"
BASE = 0x9E3779B97F4A7C15  # odd multiplier of the window hashes


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, so that the result does not depend on a locale."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for NULL or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda word: F.xxhash64(word))


def lower_word_hashes(text: Column) -> Column:
    """``word_hashes`` of the text with A-Z in lower case.

    One pass changes the letters and turns all white space into spaces, which are quicker to split at than a pattern.
    """
    plain = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase + "\t\n\v\f\r", ascii_lowercase + " " * 5)
    return F.transform(F.array_remove(F.split(plain, " "), ""), lambda word: F.xxhash64(word))


def fold(key: Column, folds: int) -> Column:
    """Stable fold of a row: crc32 of the key as text, modulo ``folds`` (NULL keys: fold 1)."""
    return F.coalesce(F.crc32(key.cast("string")) % folds, F.lit(1))


def double_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """From the hash of every ``size``-word window, the hash of every window twice as long."""
    if len(hashes) <= size:
        return hashes[:0]
    return hashes[:-size] * np.uint64(pow(BASE, size, 1 << 64)) + hashes[size:]


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` consecutive words, from the hashes of the words."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    hashes, out = hashes.view(np.uint64), np.zeros(count, np.uint64)
    for at in range(size):
        out = out * np.uint64(BASE) + hashes[at:at + count]
    return out


def mix(hashes: np.ndarray) -> np.ndarray:
    """Scramble window hashes so that their order and low bits are as good as random."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of ``length`` words lie in a window of ``size`` words that begins at one of ``starts``."""
    edges = np.zeros(length + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    return np.cumsum(edges[:-1]) > 0


def stacked(names: list[str], rows: list[tuple]) -> pd.DataFrame:
    """One frame from many documents' values: arrays are joined, single values repeat for each item of the first array."""
    sizes = [len(row[0]) for row in rows]
    return pd.DataFrame({
        name: np.concatenate(column) if isinstance(column[0], np.ndarray) else np.repeat(np.array(column), sizes)
        for name, column in zip(names, zip(*rows, strict=True), strict=True)})


def small_batches(spark: SparkSession) -> None:
    """Bound the memory of Python workers: texts may be very long, so few rows go in one batch."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "512")


def staged(spark: SparkSession, frame: DataFrame, job: str) -> DataFrame:
    """Write ``frame`` to the shared folder and read it back: later steps never recompute it."""
    return stored(frame, job)


def labelled_sample(documents: DataFrame, labels: DataFrame, column: str, sample: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``sample`` labelled rows, first by hash of the id.

    The labels are bounded before the join, so they are broadcast and no text is shuffled.
    """
    chosen = (labels.where(F.col(column).isin(0, 1)).select("doc_id", F.col(column).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
