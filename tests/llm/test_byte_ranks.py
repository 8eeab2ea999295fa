"""Token ids by a rank file against the library on the uncut text.  All texts are made up for the test."""

from __future__ import annotations

import os
import random

import pytest

from tessera.llm import byte_ranks


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_cut_texts_get_the_ids_of_the_whole_text(rank_file):
    with open(rank_file, "rb") as file:
        codec = byte_ranks.RankCodec(file.read(), chunk=6)
    draw = random.Random(2)
    parts = ["a", "Word", "'s", "'ll", " ", "  ", "\n", "　", "\x1c", "12", "é", "漢字", "🙂", "#!", "_", " " * 9, "\t" * 7]
    for _ in range(4000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 25)))
        ids = codec.encode(text)
        assert ids.tolist() == codec.texts.encode_ordinary(text), repr(text)
        assert codec.decode(ids) == text.encode()


def test_odd_rows_round_trip(spark, rank_file):
    texts = [None, "", "<|endoftext|> is plain text", "z" * 3000, "x" + " " * 1_000_000 + "y", "one two\n" * 40_000, "one", "one"]
    rows = spark.createDataFrame([(k, text, 1) for k, text in enumerate(texts)], "doc_id long, text string, ids int")
    got = byte_ranks.decode(byte_ranks.encode(rows, rank_file), rank_file).collect()
    assert [bytes(row.decoded).decode() for row in got] == [text or "" for text in texts]
    assert got[0].ids == got[1].ids == [] and got[6].ids == got[7].ids
    assert byte_ranks.encode(rows.limit(0), rank_file).count() == 0
