"""Exact Jaccard self-join of documents on their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.text import BASE, lower_ascii, mix, small_batches, stacked, staged, windows, word_hashes
from tessera.session import scratch_schema, stored_table

BUCKETS = 1 << 20


def _sets(hashes: pd.Series, size: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of ``size``-word shingles; a shorter text is one shingle, a blank one none."""
    return [np.unique(mix(windows(h, min(size, len(h)) or 1))) for h in hashes]


def _name(s: np.ndarray) -> int:
    """The same number for equal sets only."""
    return int((mix(s * np.uint64(BASE)).sum(dtype=np.uint64) + np.uint64(len(s))).view(np.int64))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's set as ``id`` and size ``n``, then how many shingles of the task fell in each bucket."""
    counts = np.zeros(BUCKETS, np.int64)

    def rows(doc_id: pa.Array, t: pa.Array, keys: list | np.ndarray, n: list | np.ndarray, bucket: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([doc_id, t, pa.array(keys, pa.int64()), pa.array(n, pa.int64()),
                                           pa.repeat(bucket, len(keys))], ["doc_id", "t", "id", "n", "bucket"])

    for batch in batches:
        sets = _sets(batch["hashes"].to_pandas())
        if sets:
            counts += np.bincount((np.concatenate(sets) % np.uint64(BUCKETS)).view(np.int64), minlength=BUCKETS)
            yield rows(batch["doc_id"], batch["t"], [_name(s) for s in sets], [len(s) for s in sets], False)
    used = np.flatnonzero(counts)
    none = pa.nulls(len(used), pa.int64())
    yield rows(none, none, used, counts[used], True)


def _postings(rows: DataFrame, counts: np.ndarray, percent: int) -> DataFrame:
    """Index entries (shingle, set, its size, position) of the rarest shingles of each set.

    Two sets that link must share one of the first ``n - ceil(n * percent / 100) + 1``
    shingles in any common order.  Rare ones come first, by counts over a fixed number of
    buckets, so that passages shared by many documents stay out of the index.  A task
    passes on equal sets once.
    """
    shared = rows.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()
        for batch in batches:
            out = []
            for s in _sets(batch["hashes"]):
                key = _name(s)
                if not len(s) or key in seen:
                    continue
                seen.add(key)
                first = len(s) - -(-len(s) * percent // 100) + 1
                chosen = s[np.argsort(shared.value[s % np.uint64(BUCKETS)], kind="stable")[:first]]
                out.append((chosen.view(np.int64), key, len(s), np.arange(first)))
            if out:
                yield stacked(["h", "id", "n", "p"], out)

    return rows.select("hashes").mapInPandas(run, "h long, id long, n int, p int")


def _may_link(n: str, p: str, m: str, q: str, percent: int) -> str:
    """Condition that sets of sizes n and m can link if places p and q hold their first common shingle."""
    return (f"100L * least({n}, {m}) >= {percent}L * greatest({n}, {m}) AND "
            f"{100 + percent}L * least({n} - {p}, {m} - {q}) >= {percent}L * ({n} + {m})")


def _index(postings: DataFrame, percent: int) -> DataFrame:
    """The entries of shingles in which sets can link, each with the ``hub`` of its list.

    Rare shingles come first in a set, so the changes of an edited copy push the shingles of
    its group back.  The entry of lowest position thus belongs to the text nearest to all
    others, which is the hub.  Entries too far back to link with any place in the list go.
    """
    same = Window.partitionBy("h")
    several = F.min("id").over(same) != F.max("id").over(same)
    near = postings.withColumns({"several": several, "low": F.min("p").over(same)}).where(
        f"several AND 100L * (n - p) >= {percent}L * (n + low)").drop("low")
    return near.withColumns({"several": several, "hub": F.min(F.struct("p", "id", "n")).over(same)}).where(
        "several").drop("several").distinct()


def _open_sets(documents: DataFrame, members: DataFrame, index: DataFrame, schema: str) -> DataFrame:
    """``id``, shingles ``s`` and their ``spread`` for every set in the index, built from one text of each.

    ``spread`` counts the shingles in each of 64 equal ranges of the hashes.  Texts cross the
    network instead of hashes, which do not compress; copies of a text are joined before that.
    """
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = _sets(batch)
            yield pd.DataFrame({"s": [s.view(np.int64) for s in sets], "spread": [
                np.bincount((s >> np.uint64(58)).view(np.int64), minlength=64).astype(np.int32) for s in sets]})

    chosen = members.join(index.select("id").distinct(), "id").groupBy("id").agg(F.min("t").alias("t"))
    texts = documents.select(F.xxhash64("text").alias("t"), "text").groupBy("t").agg(F.first("text").alias("text"))
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashes = word_hashes(lower_ascii(F.col("text")))
    texts = stored_table(texts.join(chosen, "t").select("id", "text"), f"{schema}.texts")
    built = F.pandas_udf(run, "s array<long>, spread array<int>")(hashes)
    sets = stored_table(texts.repartition(parts, "id").select("id", built.alias("built")).select("id", "built.*"),
                        f"{schema}.sets", bucket="id")
    documents.sparkSession.sql(f"DROP TABLE {schema}.texts")
    return sets


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, by exact counts."""
    left = pairs.join(sets.select(F.col("id").alias("a"), F.col("s").alias("s_a")), "a")
    both = left.join(sets.select(F.col("id").alias("b"), F.col("s").alias("s_b")), "b")
    shared = both.select("a", "b", (F.size("s_a") + F.size("s_b")).alias("total"),
                         F.size(F.array_intersect("s_a", "s_b")).alias("shared"))
    return shared.where(F.expr(f"100L * shared >= {percent}L * (total - shared)")).select("a", "b")


def similar_documents(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``documents``.

    Documents link when their shingle sets have a Jaccard similarity of ``percent`` or
    more; a component is named by its smallest doc_id.  Equal sets are joined as one.
    Each index list has one hub, its most typical set.  Each set is first compared with the hub of most of its
    lists, which settles groups of near copies with one comparison a set.  Their answers
    then serve for the whole group: only sets whose components still differ are compared.
    Pairs are skipped if their sizes, their positions in the lists, or the numbers of their
    shingles in each range of the hashes leave too few in common.  Texts without words link with nothing; rows
    with a NULL doc_id keep NULL as component unless they link with another.
    """
    spark = documents.sparkSession
    small_batches(spark)
    rows = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("t"), word_hashes(lower_ascii(F.col("text"))).alias("hashes"))
    found = staged(spark, rows.mapInArrow(_summaries, "doc_id long, t long, id long, n long, bucket boolean"), "jaccard-rows")
    members = found.where("NOT bucket").drop("bucket")
    used = found.where("bucket").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[used["id"].to_numpy()] = used["n"].to_numpy()

    with scratch_schema(spark, "jaccard") as schema:
        # Most shingles occur in one set only; those entries end here, after one shuffle.
        index = stored_table(_index(_postings(rows, counts, percent), percent), f"{schema}.entries")
        sets = _open_sets(documents, members, index, schema)
        near = index.where("id != hub.id AND " + _may_link("n", "p", "hub.n", "hub.p", percent))
        hubs = near.groupBy("id", F.col("hub.id").alias("hub")).count().groupBy(F.col("id").alias("a")).agg(
            F.max_by("hub", F.struct("count", "hub")).alias("b"))
        links = stored_table(_verify(hubs, sets, percent), f"{schema}.links")
        roots = connected_components(spark, links)

        known = index.join(roots, "id", "left").select("h", "id", "n", "p", F.coalesce("root", "id").alias("root"))
        per_list = known.groupBy("h", "root").count().groupBy("h").agg(
            F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("roots")).where("roots > 1")
        known = known.join(per_list.select("h", "main"), "h").join(sets.select("id", "spread"), "id")
        known = stored_table(known, f"{schema}.open")
        a, b = known.alias("a"), known.where("root != main").alias("b")
        fits = F.expr("a.h = b.h AND a.root != b.root AND (a.root = a.main OR a.id < b.id) AND "
                      + _may_link("a.n", "a.p", "b.n", "b.p", percent) + f""" AND {100 + percent}L * aggregate(
                          zip_with(a.spread, b.spread, (x, y) -> least(x, y)), 0L, (sum, x) -> sum + x) >= {percent}L * (a.n + b.n)""")
        more = a.join(b, fits).select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()
        links = links.union(_verify(more, sets, percent))
        roots = connected_components(spark, links)

    keepers = members.where("n > 0").groupBy("id").agg(F.min("doc_id").alias("doc_id"))
    classes = keepers.join(roots, "id", "left").select("id", "doc_id", F.coalesce("root", "id").alias("root"))
    names = classes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = classes.join(names, "root").select("id", "component_id")
    return members.join(named, "id", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
