"""Removal of passages that occurred earlier in the corpus."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import (
    covered,
    double_windows,
    mix,
    small_batches,
    stacked,
    staged,
    windows,
    word_hashes,
    words,
)
from tessera.session import scratch_schema, stored_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PARTS = 4  # shares of the window hashes that are compared one after the other
RESULTS = ["n_words", "n_removed", "kept_text", "cut_text"]


def _anchors(halves: np.ndarray, size: int) -> np.ndarray:
    """For each full window, the place of the half-length window in it with the lowest hash."""
    if len(halves) <= size:
        return np.empty(0, np.int64)
    spans = np.lib.stride_tricks.sliding_window_view(halves, size + 1)
    return spans.argmin(1) + np.arange(len(spans))


def remove_repeats(documents: DataFrame, size: int = 20) -> DataFrame:
    """Every row with ``n_words``, ``n_removed``, ``kept_text`` and ``cut_text``.

    ``kept_text`` is the kept words joined by one space; ``cut_text`` is the text itself
    without the removed passages, so that line breaks and indentation around them stay.
    A word goes if a window of ``size`` words (an even number) over it also starts
    earlier: in a document of smaller doc_id, or before it in the same one.  Windows are
    found level by level.  At half the length, each full window is stood for by one half
    chosen by its content; only where that half occurs twice is it doubled to the full
    length and compared.  Rows of equal id and text are one document to this rule and get
    the same result; a NULL id counts as the largest.  NULL texts have no words.  Input
    columns with the names of the results are replaced.
    """
    spark, half = documents.sparkSession, size // 2
    small_batches(spark)
    rows = documents.drop(*RESULTS, "_at", "_key", "_starts", "_same").withColumns({
        "_at": F.coalesce("doc_id", F.lit((1 << 63) - 1)), "_key": F.xxhash64("doc_id", "text")})

    def first_level(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, hashes in zip(batch["_key"], batch["hashes"], strict=True):
                halves = mix(windows(hashes, half))
                found, count = np.unique(halves[np.unique(_anchors(halves, half))], return_counts=True)
                out.append((found.view(np.int64), key, count))
            if out:
                yield stacked(["h", "_key", "n"], out)

    hashes = word_hashes(F.col("text")).alias("hashes")

    def second_level(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, at, hashes, known in zip(*(batch[c] for c in ("_key", "_at", "hashes", "halves")), strict=True):
                plain = windows(hashes, half)
                halves = mix(plain)
                starts = np.flatnonzero(np.isin(halves[_anchors(halves, half)], known.view(np.uint64)))
                full = mix(double_windows(plain, half))[starts]
                out.append((full.view(np.int64), key, at, starts))
            if out:
                yield stacked(["h", "_key", "_at", "start"], out)

    later = None
    with scratch_schema(spark, "repeats") as schema:
        anchors = stored_table(rows.select("_key", hashes).mapInPandas(
            first_level, "h long, _key long, n long"), f"{schema}.anchors")
        repeated = anchors.groupBy("h").agg(F.sum("n").alias("n")).where("n > 1").select("h")
        survivors = anchors.select("h", "_key").join(repeated, "h").groupBy("_key").agg(F.collect_set("h").alias("halves"))
        # The texts are moved rather than their hashes, which do not compress.
        found = rows.select("_key", "_at", "text").join(survivors, "_key").select("_key", "_at", hashes, "halves")
        full = stored_table(found.mapInPandas(second_level, "h long, _key long, _at long, start int"), f"{schema}.windows")
        spark.sql(f"DROP TABLE {schema}.anchors")
        for part in range(PARTS):  # each part's shuffle files are gone before the next one begins
            some = full.where(F.pmod("h", F.lit(PARTS)) == part)
            first = some.groupBy("h").agg(F.min(F.struct("_at", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
            found = staged(spark, some.join(first, "h").where("struct(_at, start) > first").select("_key", "start"), "repeat-starts")
            later = found if later is None else later.union(found)
    later = later.groupBy("_key").agg(F.collect_set("start").alias("_starts"))

    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, starts in batches:
            out = []
            for text, at in zip(texts, starts, strict=True):
                if at is None:
                    out.append((0, None))
                    continue
                places = [word.span() for word in WORD.finditer(text)]
                gone = covered(np.asarray(at, np.int64), size, len(places))
                kept, end = [], 0
                for first, after in np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2):
                    kept.append(text[end:places[first][0]])
                    end = places[after - 1][1]
                out.append((int(gone.sum()), "".join(kept) + text[end:]))
            yield pd.DataFrame(out, columns=["n_removed", "cut_text"])

    result = F.pandas_udf(cut, "n_removed long, cut_text string")
    repeats = F.col("_starts").isNotNull()
    return (rows.join(later, "_key", "left")
            .withColumn("_same", result(F.when(repeats, F.col("text")), F.col("_starts")))
            .withColumn("cut_text", F.when(repeats, F.col("_same.cut_text")).otherwise(F.col("text")))
            .select(*documents.drop(*RESULTS).columns, F.size(words(F.col("text"))).cast("long").alias("n_words"),
                    "_same.n_removed", F.array_join(words(F.col("cut_text")), " ").alias("kept_text"), "cut_text"))
