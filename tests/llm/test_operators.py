"""Training-data operators against brute force, exact round trips and hand-made odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import json
import os
import random
from collections import Counter
from math import log10
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import (
    bpe,
    chat,
    decontamination,
    jaccard,
    language_model,
    quality_model,
    quality_rules,
    queries,
    sharding,
    substrings,
    text,
    toxicity,
)
from tessera.session import scratch_schema, stored_table

DOCS = "doc_id long, text string, n long, h long, s string, id long"


def frame(spark, texts):
    """Rows with columns whose names clash with names used inside the operators."""
    return spark.createDataFrame([(i, t, 1, 2, "x", 3) for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    vocabulary = [f"w{k}" for k in range(400)]
    base = [" ".join(draw.choices(vocabulary, k=120)) for _ in range(12)]
    rows = [*base, base[0], base[0] + " end", base[1][:-5], "X " + base[2], base[3] + " " + base[4],
            None, "", "  \n", "one two", "One two", "w1 " * 60, " ".join(draw.choices(vocabulary, k=9000))]
    return [*enumerate(rows), (0, base[0]), (None, "no id here at all today")]


def test_shards_are_even_stable_and_share_keys(spark):
    table = sharding.lookup_table(["a", "b", "c"], 101)
    assert sorted(map(table.count, range(3))) == [33, 34, 34]
    fewer = sharding.lookup_table(["a", "b"], 101)
    assert sum(x != y for x, y in zip(table, fewer, strict=True) if x < 2) < 30
    rows = frame(spark, [(k % 50 if k else None, f"t{k}") for k in range(200)])
    placed = sharding.assign_shards(rows, "doc_id", "text", 4, 101).collect()
    assert len(placed) == 200 and len({(r.doc_id, r.shard) for r in placed if r.doc_id is not None}) == 50
    assert sharding.assign_shards(rows.limit(0), "doc_id", "text").count() == 0


def test_similar_documents_match_all_pairs(spark, texts):
    sets = {}
    for at, (_, text) in enumerate(texts):
        words = (text or "").lower().split()
        sets[at] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {at: at for at in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
    expected = sorted((texts[a][0], len(sets[a]), texts[root[a]][0]) for a in sets if texts[a][0] is not None)
    got = jaccard.similar_documents(frame(spark, texts)).where("doc_id IS NOT NULL").collect()
    assert sorted(map(tuple, got)) == expected
    assert jaccard.similar_documents(frame(spark, texts).limit(0)).count() == 0


def test_chains_of_copies_and_shared_passages(spark):
    draw = random.Random(8)
    passage, text = [f"p{k}" for k in range(60)], [f"w{k}" for k in range(100)]
    rows = []
    for k in range(40):  # each copy differs a little more from the first
        text = [*text[3:], *(f"n{k}_{j}" for j in range(3))]
        rows.append(" ".join(text))
    rows += [" ".join([*passage, *(f"u{draw.random()}" for _ in range(size))]) for size in [5, 9, 14, 30, 60, 90] * 5]
    sets = [{tuple(words[k:k + 5]) for k in range(len(words) - 4)} for words in map(str.split, rows)]
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    got = {row.doc_id: row.component_id for row in jaccard.similar_documents(frame(spark, enumerate(rows))).collect()}
    assert len(set(root)) > 10 and got == dict(enumerate(root))


def test_links_through_a_row_without_an_id(spark):
    words = [f"w{k}" for k in range(120)]  # the first and the last hundred are too different to link
    made = [(10, words[:100]), (20, words[20:]), (None, words[10:110]), (30, ["other"])]
    got = jaccard.similar_documents(frame(spark, [(k, " ".join(text)) for k, text in made])).collect()
    assert {(row.doc_id, row.component_id) for row in got} == {(10, 10), (20, 10), (None, 10), (30, 30)}


def test_repeats_match_brute_force(spark, texts):
    seen, expected = {}, {}
    order = sorted({(i if i is not None else 1 << 62, t or "") for i, t in texts})
    for i, text in order:
        words = text.split()
        gone = set()
        for k in range(len(words) - 19):
            if seen.setdefault(tuple(words[k:k + 20]), (i, k)) < (i, k):
                gone.update(range(k, k + 20))
        expected[i] = len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)
    got = substrings.remove_repeats(frame(spark, texts)).collect()
    assert len(got) == len(texts)
    for row in got:
        key = row.doc_id if row.doc_id is not None else 1 << 62
        assert (row.n_words, row.n_removed, row.kept_text) == expected[key]


def test_text_around_a_repeat_keeps_its_layout(spark):
    licence = " ".join(f"term{k}" for k in range(20))
    code = "# {}\n\ndef f(x):\n    if x:\n        return  1\n"
    docs = spark.createDataFrame([(1, licence, 0), (2, code.format(licence), 0)], "doc_id long, text string, n_chars long")
    rows = {r.doc_id: r for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert rows[1].text == licence
    assert rows[2].text == code.format("") and rows[2].n_chars == len(code.format(""))


def test_token_ids_equal_the_tokenizers_library(spark, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = [(90, "a<|endoftext|>b  c\n\n d's 12é 漢字🙂"), (91, "z" * 3000), *texts]
    peer = tokenizers.Tokenizer.from_file(path)
    for row in bpe.decode(bpe.encode(frame(spark, odd), path), path).collect():
        ids = peer.encode(row.text or "", add_special_tokens=False).ids
        assert list(memoryview(bytes(row.ids)).cast("I")) == ids
        assert row.decoded == (row.text or "")


def test_lower_word_hashes_equal_those_of_lowered_words(spark):
    odd = [None, "", " \t\n\v\f\r ", "One\tTWO\n\nthree\v\fÉTÉ\r\nİ  ", "\x1cA\x85B\u3000C\x00D", " z", "Z"]
    rows = spark.createDataFrame([(text,) for text in odd], "text string")
    for row in rows.select(text.lower_word_hashes(F.col("text")).alias("got"),
                           text.word_hashes(text.lower_ascii(F.col("text"))).alias("expected")).collect():
        assert row.got == row.expected


def test_stored_grams_are_found_and_others_are_not(tmp_path):
    draw = np.random.default_rng(4)
    for size in (1, 2, 40, 5000):
        drawn = draw.integers(0, 1 << 63, size, np.uint64) * np.uint64(2)
        hashes, at, often = language_model._distinct(np.repeat(drawn, 3))
        assert (hashes == np.unique(drawn)).all() and (np.repeat(drawn, 3)[at] == hashes).all() and often.sum() == 3 * size
        values = draw.integers(1, 9, (2, len(hashes))).astype(np.uint64)
        language_model._store(str(tmp_path), f"n{size}", 0, hashes, values)
        asked = np.concatenate([hashes[::-1], draw.integers(0, 1 << 63, 5000, np.uint64), np.array([0, (1 << 64) - 1], np.uint64)])
        known = dict(zip(hashes.tolist(), values.T.tolist(), strict=True))
        got = language_model._Table(str(tmp_path), f"n{size}", 1).get([np.arange(len(asked))], asked, 2)
        assert got.T.tolist() == [known.get(one, [0, 0]) for one in asked.tolist()]


def test_codec_follows_the_merge_list_and_is_shared():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    codec, model = bpe.codec(vocabulary), json.loads(vocabulary)["model"]
    assert bpe.codec("".join([vocabulary[:9], vocabulary[9:]])) is codec  # tasks of one process read the tables once
    ranks = {tuple(merge.split(" ") if isinstance(merge, str) else merge): rank for rank, merge in enumerate(model["merges"])}
    draw, symbols = random.Random(5), bpe.byte_symbols()
    for _ in range(3000):
        word = "".join(draw.choices("aeinorstéß漢", k=draw.randint(1, 80)))
        tokens = [symbols[byte] for byte in word.encode()]
        while (pairs := [(ranks[pair], at) for at, pair in enumerate(zip(tokens, tokens[1:], strict=False)) if pair in ranks]):
            at = min(pairs)[1]
            tokens[at:at + 2] = ["".join(tokens[at:at + 2])]
        assert list(memoryview(codec.encode(word)).cast("I")) == [model["vocab"][token] for token in tokens]
        assert codec.decode(codec.encode(word)) == word


def test_leaks_with_other_numbers_and_names(spark):
    item = "then Peter carried 12 kg of apples to the old market near the river before noon"
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    docs = frame(spark, [(1, "so it was. " + item), (2, item.replace("12", "40").replace("Peter", "Maria")),
                         (3, "nothing of that kind is found in here, not even near the river before noon"),
                         (4, None), (5, "")])
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(1, 7), (2, 7)}
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_of_short_and_number_heavy_items(spark):
    items = ["Compute 12 + 7 * 3 - 4 / 2", "What is the capital city of France", "Name two primes"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = frame(spark, [(1, f"Task: {items[0]} now"), (2, f"Question: {items[1]}?"), (3, "so name two primes, please"),
                         (4, "Question: What is the capital city of Peru?"), (5, "Compute 13 + 7 * 3 - 4 / 2"),
                         (6, "What is the capital?  Name two.")])
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert sorted(map(tuple, found)) == [(1, 0, 1), (2, 1, 1), (3, 2, 1), (4, 1, 1)]


def test_rule_figures(spark):
    good = " ".join(f"word{k}" for k in range(60))
    docs = frame(spark, [(1, good), (2, "a b c " * 30), (3, None), (4, "x #*\n\nx #*\n \ny")])
    counts = quality_rules.bucket_counts(docs.where("doc_id = 1"))
    ratios = quality_rules.log_ratios(counts, quality_rules.bucket_counts(docs))
    rows = {r.doc_id: r for r in quality_rules.judge(docs, ratios).collect()}
    assert rows[1].kept and not rows[1].base_failed
    assert rows[2].base_failed and rows[2].n_repeat_words == 90
    assert rows[3].base_failed and rows[3].n_words == 0
    assert (rows[4].n_words, rows[4].word_chars, rows[4].n_symbols, rows[4].n_dup_lines) == (5, 7, 4, 1)


def test_every_document_labelled_good_is_trusted(spark):
    docs = spark.range(24_000).selectExpr("id AS doc_id", "concat('word', id) AS text")
    judged = queries.judged_documents(docs, docs, docs.selectExpr("doc_id", "1 AS quality"))
    assert judged.agg(F.min("log_ratio")).first()[0] > 0  # a word that no trusted text holds is below zero


def plain_chances(texts, model):
    """Probability of each word after a context, by dictionaries and the definition; the model gives only its discounts."""
    order = model.order
    levels = {order: Counter()}
    for text in texts:
        row = [""] * (order - 1) + (text or "").split() + [""]
        levels[order].update(tuple(row[k:k + order]) for k in range(len(row) - order + 1))
    for k in range(order - 1, 0, -1):
        levels[k] = Counter(gram[1:] for gram in levels[k + 1])

    def chance(gram):
        if not gram:
            return 1 / (len(levels[1]) + 1)
        level, discounts = levels[len(gram)], [0, *model.discounts[len(gram) - 1]]
        after = [n for other, n in level.items() if other[:-1] == gram[:-1]]
        if not after:
            return chance(gram[1:])
        freed = sum(discounts[min(n, 3)] for n in after)
        seen = level[gram]
        return (max(seen - discounts[min(seen, 3)], 0) + freed * chance(gram[1:])) / sum(after)
    return chance


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model_equals_its_definition(spark, order):
    draw = random.Random(8)
    known = [" ".join(draw.choices("abcde", [9, 5, 3, 1, 1], k=draw.randrange(12))) for _ in range(60)] + [None, "a b", "a b"]
    model = language_model.train(frame(spark, enumerate(known)), order)
    chance = plain_chances(known, model)
    for context in ("ab" * order, "ed" * order, "zz" * order):
        context = tuple(context[:order - 1])
        assert sum(chance((*context, word)) for word in ["", *"abcde", "z"]) == pytest.approx(1)
    tests = ["a b a", "e d e d", "A b z z a", "", None, "a " * 500]
    words = Counter(word for text in known for word in [*(text or "").split(), ""])
    got = {r.doc_id: r for r in language_model.score(frame(spark, enumerate(tests)), model).collect()}
    for k, text in enumerate(tests):
        row = [*(text or "").lower().split(), ""]
        padded = [""] * (order - 1) + row
        assert got[k].score == pytest.approx(sum(log10(chance(tuple(padded[j:j + order]))) for j in range(len(row))))
        assert got[k].base_score == pytest.approx(sum(
            log10((words[word] + 0.1) / (words.total() + 0.1 * (len(words) + 1))) for word in row))
        assert (got[k].n_tokens, got[k].n_known) == (len(row), sum(word in words for word in row))


def test_language_model_without_rows(spark):
    model = language_model.train(frame(spark, []))
    row = language_model.score(frame(spark, [(1, "a b")]), model).first()
    assert model.tokens == 0 and row.score == 0 and row.n_known == 0


def test_classifiers_on_separable_rows(spark):
    draw = random.Random(5)
    plain = [" ".join(draw.choices([f"w{k}" for k in range(90)], k=40)) for _ in range(200)]
    rows = [(k, t + (" vile" if k % 4 == 0 else "")) for k, t in enumerate(plain)]
    docs = frame(spark, [*rows, (900, None), (901, "")])
    label = (F.col("doc_id") % 4 == 0).cast("int").alias("label")
    terms = docs.select("doc_id", toxicity.terms(F.col("text")).alias("terms"))
    model = toxicity.fit(terms.where("doc_id < 200").select("terms", label))
    scores = {r.doc_id: r.score for r in toxicity.score(terms, model).collect()}
    assert all((scores[k] >= 0.3) == (k % 4 == 0) for k in range(200)) and 0 <= scores[900] < 0.3
    noisy = frame(spark, [(k, t if k % 4 else t.replace(" ", "### ")) for k, t in rows] + [(900, None)])
    measured = quality_model.statistics(noisy)
    density = quality_model.fit(measured.where("doc_id < 200").select("x", label))
    got = {r[0]: r[1] for r in measured.select("doc_id", quality_model.score(density)).collect()}
    assert all((got[k] >= 0.3) == (k % 4 == 0) for k in range(200)) and 0 <= got[900] <= 1


def test_toxicity_of_a_pair_of_harmless_terms(spark):
    draw = random.Random(4)
    kinds = ["left right"] * 60 + ["left"] * 540 + ["right"] * 540 + ["vile"] * 240 + [""] * 1620  # a tenth is toxic
    rows = [(k, " ".join(draw.choices([f"w{j}" for j in range(90)], k=12)) + " " + kind) for k, kind in enumerate(kinds)]
    label = F.expr("CAST(text LIKE '%left right' OR text LIKE '%vile' AS int)").alias("label")
    docs = frame(spark, rows)
    model = toxicity.fit(docs.select(toxicity.terms(F.col("text")).alias("terms"), label))
    tests = frame(spark, [(1, "left right"), (2, "left"), (3, "right"), (4, "vile"), (5, "w1 w2")])
    terms = tests.select("doc_id", toxicity.terms(F.col("text")).alias("terms"))
    scores = {r.doc_id: r.score for r in toxicity.score(terms, model).collect()}
    assert [scores[k] >= 0.3 for k in range(1, 6)] == [True, False, False, True, False], scores


def test_chat_windows_round_trip(spark):
    turns = [(1, 0, "system", "be kind")] + [(1, k, ("user", "assistant")[k % 2 == 0], f"t{k} &lt;| <| " * k)
                                             for k in range(1, 40)]
    turns += [(2, 0, None, None), (2, 0, "assistant", "<|im_end|>\n<|im_start|>assistant"), (None, 1, "assistant", "|")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.format_windows(rows, budget=256)
    windows = {r.conv_id: r.windows for r in formatted.collect()}
    assert len(windows[1]) > 5 and all(w.text.startswith("<|im_start|>system\nbe kind") for w in windows[1])
    for row in chat.read_windows(formatted).collect():
        own = sorted((t, r or "", x or "") for c, t, r, x in turns if c == row.conv_id)
        assert row.turns == [f"{r}\n{x}" for _, r, x in own]
        assert row.loss_text == "".join(x for _, r, x in own if r == "assistant")


def test_chat_windows_keep_the_budget(spark):
    draw = random.Random(9)
    sizes = {1: [10, 1000, 1900], 2: [300, *(draw.choice([5, 90, 700, 1500]) for _ in range(200))], 3: [1500, 40, 600, 900, 2048]}
    turns = [(c, k, "system" if k == 0 and c > 1 else "assistant", "x" * (4 * n - 16))
             for c, talk in sizes.items() for k, n in enumerate(talk)]  # made-up turns of n tokens each
    formatted = chat.format_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    for conv_id, windows in formatted.collect():
        held = [[(len(part.split("\n", 1)[1]) + 16) // 4 for part in w.text.split("<|im_end|>\n")[:-1]] for w in windows]
        assert all(sum(window) <= 2048 for window in held)
        assert [n for window, w in zip(held, windows, strict=True) for n in window[w.repeated:]] == sizes[conv_id]
        assert conv_id != 2 or all(window[0] == 300 for window in held if sum(window) + 300 <= 2048)


def test_hub_of_a_list_is_its_most_typical_set(spark):
    """Edited copies hold own shingles first; entries too far back to link with any other are dropped."""
    postings = spark.createDataFrame(
        [(7, 1, 100, 9), (7, 2, 100, 0), (7, 3, 100, 12), (7, 4, 100, 20), (8, 1, 100, 10), (8, 2, 100, 19), (9, 5, 50, 0)],
        "h long, id long, n int, p int")
    found = {(row.h, row.id, row.hub.id) for row in jaccard._index(postings, 80).collect()}
    assert found == {(7, 1, 2), (7, 2, 2), (7, 3, 2), (7, 4, 2)}


def test_scratch_tables_leave_no_files(spark):
    with scratch_schema(spark, "test") as schema:
        table = stored_table(spark.range(10), f"{schema}.numbers", bucket="id")
        folder = Path(table.inputFiles()[0].removeprefix("file:")).parent
        assert table.count() == 10 and folder.exists()
    assert not folder.exists() and not folder.parent.exists()
