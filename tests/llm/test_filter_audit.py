"""Filter effects against applying every order of the filters.  All texts are made up for the test."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

from tessera.llm import filter_audit


def failed(doc_id, text, smallest):
    words, text = (text or "").split(), text or ""
    return "".join(letter for letter, fails in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), "D": any(c in "#$%&*|" for c in text),
        "E": doc_id is not None and smallest[text] < doc_id}.items() if fails)


def test_effects_equal_applying_the_filters(spark):
    draw = random.Random(4)
    words = [f"é{k}" for k in range(500)]
    texts = [" ".join(draw.choices(words[:draw.choice([60, 500])], k=draw.choice([150, 250])))
             + draw.choice(["", " #", " ABC DEF GHI JKL MNO PQR STU"]) for _ in range(40)]
    rows = [(k, draw.choice([*texts, None, ""]), draw.choice(["web", "books", None])) for k in range(300)]
    rows += [rows[5], rows[5], (None, texts[0], "web")]
    labels = [(k, draw.choice([0, 1, None]), draw.choice([0, 1])) for k in range(0, 300, 2)]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, source string, n long, part string")
    marks = spark.createDataFrame([*labels, labels[0]], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): r for r in filter_audit.audit(docs, marks).collect()}

    smallest, labelled = {}, {k: (quality, toxic) for k, quality, toxic in labels}
    for k, text, _ in rows:
        if k is not None:
            smallest[text or ""] = min(k, smallest.get(text or "", k))
    judged = [(part or "", failed(k, text, smallest), *labelled.get(k, (0, 0))) for k, text, part in rows]
    assert len(got) == 3 * 120 * 5
    removed_in_all = Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in ("web", "books", ""):
            left = [row for row in judged if row[0] == part]
            gone = []
            for step, letter in enumerate(order, 1):
                out = [row for row in left if letter in row[1]]
                left = [row for row in left if letter not in row[1]]
                row = got[part, order, step]
                assert (row.kept, row.removed, row.good_lost, row.toxic_lost) == (
                    len(left), len(out), sum(r[2] == 1 for r in out), sum(r[3] == 1 for r in out))
                assert row.redundant == sum(letter in r[1] for r in gone)
                assert row.unique_fails == sum(r[0] == part and r[1] == letter for r in judged)
                removed_in_all[part, letter] += len(out)
                gone += out
    assert all(row.shapley == removed_in_all[part, order[step - 1]] for (part, order, step), row in got.items())


def test_bloom_filter_clears_only_texts_that_occur_once(spark):
    hashes = spark.range(4000).selectExpr("xxhash64(id % 3900) AS hash")
    flagged = filter_audit.may_repeat(spark, hashes)
    counts = hashes.select("hash", flagged(hashes.hash).alias("flagged")).groupBy("hash", "flagged").count().collect()
    assert all(row.flagged for row in counts if row["count"] > 1)
    assert sum(row.flagged for row in counts if row["count"] == 1) < 200


def test_an_empty_table_has_no_effects(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_audit.audit(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
