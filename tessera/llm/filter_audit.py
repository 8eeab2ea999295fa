"""How document filters interact: what each one removes, in every order they can be applied.

Every document gets a mask of the filters it fails.  The figures of all orders are sums over
the 32 masks, so no document is looked at again for another order.

Repeated texts are found in two steps.  A counting Bloom filter over text hashes clears the
texts that certainly occur once; only the others are shuffled whole, to find their smallest id.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tessera.llm.text import staged

FILTERS = "ABCDE"  # short, repetitive, upper-case, odd signs, repeated text; bit k of a mask is filter k
REPEATED = 1 << FILTERS.index("E")
CAPITALS, SIGNS, CONTINUATION = bytes(range(65, 91)), b"#$%&*|", bytes(range(0x80, 0xC0))
MOST_COUNTERS = 1 << 30  # bounds the broadcast filter to 128 MB
BITMAP = 32_768  # bits in one row of Spark's bitmap functions


@F.pandas_udf(IntegerType())
def own_failures(texts: pd.Series) -> pd.Series:
    """Mask of the filters that each text (as UTF-8 bytes) fails by itself."""

    def judge(data: bytes) -> int:
        words = data.split()  # bytes are split at ASCII white space only
        points, capitals = len(data.translate(None, CONTINUATION)), len(data) - len(data.translate(None, CAPITALS))
        return ((len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1
                | (100 * capitals > 2 * points) << 2 | (len(data.translate(None, SIGNS)) < len(data)) << 3)

    return texts.map(judge)


def counters(text_hash: Column, size: int) -> list[Column]:
    """The two counters, from 1 to ``size`` (a power of two), that a text adds to."""
    return [F.shiftrightunsigned(text_hash, 32 * probe).bitwiseAND(F.lit(size - 1)) + 1 for probe in range(2)]


def shared_counters(hashes: DataFrame, size: int) -> bytes:
    """Bitmap of the counters above one, after the counts of all tasks are added up.

    Counts are added per task before the shuffle, so a text with very many copies sends one
    row per task.  What reaches the driver is one bit per counter.
    """
    counted = hashes.select(F.explode(F.array_distinct(F.array(*counters(F.col("hash"), size)))).alias("counter"))
    above = counted.groupBy("counter").count().where("count > 1")
    rows = above.groupBy(F.bitmap_bucket_number("counter").alias("at")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("counter")).alias("bits"))
    out = np.zeros(max(size, BITMAP) // 8, np.uint8)
    for at, bits in rows.toLocalIterator():
        out[(at - 1) * BITMAP // 8:at * BITMAP // 8] = np.frombuffer(bits, np.uint8)
    return out.tobytes()


def may_repeat(spark: SparkSession, hashes: DataFrame):
    """Function of a hash column: false only for texts that occur once.

    There are about 16 counters per row, up to a fixed bound.  Beyond that more texts than
    needed are compared in full; the result stays exact.
    """
    size = min(MOST_COUNTERS, 1 << (16 * hashes.count()).bit_length())
    shared = spark.sparkContext.broadcast(shared_counters(hashes, size))

    @F.pandas_udf("boolean")
    def found(first: pd.Series, second: pd.Series) -> pd.Series:
        bits = np.frombuffer(shared.value, np.uint8)
        hits = [bits[at >> 3] >> (at & 7) & 1 for at in (first.to_numpy() - 1, second.to_numpy() - 1)]
        return pd.Series((hits[0] & hits[1]).astype(bool))

    return lambda text_hash: found(*counters(text_hash, size))


def failures(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` and ``mask`` of the filters failed, for every row of ``documents``.

    The last filter fails a text that is equal to that of any smaller ``doc_id``.  A NULL text
    is empty, a NULL source is the empty part, and a row without an id has no smaller one.
    Equal rows count separately and do not make each other fail.
    """
    spark, text = documents.sparkSession, F.coalesce("text", F.lit(""))
    flags = staged(spark, documents.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), own_failures(text.cast("binary")).alias("own"),
        F.xxhash64(text).alias("hash")), "filter-flags")
    repeats = may_repeat(spark, flags.select("hash"))
    groups = documents.select("doc_id", text.alias("text")).where(repeats(F.xxhash64("text"))).groupBy("text").agg(
        F.min("doc_id").alias("doc_id"))
    firsts = groups.select("doc_id", F.xxhash64("text").alias("hash")).groupBy("doc_id").agg(
        F.collect_set("hash").alias("first_of"))
    late = repeats(F.col("hash")) & F.col("doc_id").isNotNull() & ~F.coalesce(F.array_contains("first_of", F.col("hash")), F.lit(False))
    return flags.join(firsts, "doc_id", "left").select(
        "doc_id", "part", (F.col("own") + F.when(late, REPEATED).otherwise(0)).alias("mask"))


def order_effects(spark: SparkSession) -> DataFrame:
    """For every order, step and mask: whether that step keeps or removes such a document."""
    rows = []
    for order in map("".join, permutations(FILTERS)):
        before = 0
        for step, letter in enumerate(order, 1):
            bit = 1 << FILTERS.index(letter)
            for mask in range(1 << len(FILTERS)):
                fails, gone = bool(mask & bit), bool(mask & before)
                rows.append((order, step, mask, int(not fails and not gone), int(fails and not gone), int(fails and gone),
                             int(mask == bit), 120 // mask.bit_count() if fails else 0))
            before |= bit
    return spark.createDataFrame(rows, "filter_order string, step int, mask int, kept int, removed int, redundant int, "
                                       "only int, share int")


def audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Effect of every filter at every step of all 120 orders, for each source.

    ``removed`` are documents that the step's filter takes out, ``redundant`` those it would
    have taken out had an earlier one not done so, ``unique_fails`` those that fail no other
    filter.  ``good_lost`` and ``toxic_lost`` count removed documents by their label.
    ``shapley`` adds up what the filter removes over all orders: of the filters that a document
    fails, each comes first equally often.  Repeated rows of ``labels`` count once, an empty
    table gives no rows, and other columns are ignored.
    """
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    counts = failures(documents).join(marks, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    effects = counts.join(F.broadcast(order_effects(documents.sparkSession)), "mask")
    return effects.groupBy("part", "filter_order", "step").agg(
        F.sum(F.expr("n * kept")).alias("kept"), F.sum(F.expr("n * removed")).alias("removed"),
        F.sum(F.expr("n * redundant")).alias("redundant"), F.sum(F.expr("n * only")).alias("unique_fails"),
        F.sum(F.expr("good * removed")).alias("good_lost"), F.sum(F.expr("toxic * removed")).alias("toxic_lost"),
        F.sum(F.expr("n * share")).alias("shapley"))
