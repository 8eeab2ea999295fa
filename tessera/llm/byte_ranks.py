"""Byte-level BPE encoding and decoding by a local rank file, with the tiktoken library.

The library matches its split pattern with a backtracking engine that overflows its stack on
white space of several hundred thousand characters, and it returns a text's ids as one list.
Long texts are therefore cut first, only where no match of the pattern can cross the cut, so
the ids are those of the whole text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CHUNK = 50_000  # characters after which a text is cut at the next safe boundary


class RankCodec:
    """Encodes and decodes single texts by the ranks in the content of a rank file."""

    def __init__(self, ranks: bytes, chunk: int = CHUNK):
        self.table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.texts = tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=self.table, special_tokens={})
        self.chunk = chunk
        self.long_space, self.boundary = regex.compile(r"\s{%d,}" % max(2, chunk)), regex.compile(r"\S(?=\s)")

    @cached_property
    def spaces(self) -> tiktoken.Encoding:
        """Takes any run of white space as one match, without backtracking."""
        return tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=self.table, special_tokens={})

    def parts(self, text: str) -> Iterator[tuple[tiktoken.Encoding, str]]:
        """The text in pieces that can be encoded one by one.

        Letters, digits and signs never match together with white space after them, so the
        end of a word is a safe boundary.  The pattern takes a run of white space as one
        match, except for its last character when a word follows.
        """
        at = 0
        for run in self.long_space.finditer(text):
            yield from self.chunks(text, at, run.start())
            at = run.end() - (run.end() < len(text))
            yield self.spaces, text[run.start():at]
        yield from self.chunks(text, at, len(text))

    def chunks(self, text: str, start: int, end: int) -> Iterator[tuple[tiktoken.Encoding, str]]:
        while end - start > self.chunk:
            found = self.boundary.search(text, start + self.chunk - 1, end)
            if not found:
                break
            yield self.texts, text[start:found.end()]
            start = found.end()
        yield self.texts, text[start:end]

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= self.chunk:
            return np.array(self.texts.encode_ordinary(text), np.int32)
        return np.concatenate([np.array(by.encode_ordinary(part), np.int32) for by, part in self.parts(text)])

    def decode(self, ids: np.ndarray) -> bytes:
        return self.texts.decode_bytes(ids.tolist())


@lru_cache(maxsize=2)
def codec(ranks: bytes) -> RankCodec:
    """One codec for all tasks of a worker process."""
    return RankCodec(ranks)


def _shared(rows: DataFrame, rank_file: str):
    with open(rank_file, "rb") as file:
        return rows.sparkSession.sparkContext.broadcast(file.read())


def encode(documents: DataFrame, rank_file: str) -> DataFrame:
    """Add ``ids`` (array of int) to every row: the tokens of its whole ``text``.

    ``rank_file`` is read on the machine that plans the job, and its content, of fixed size,
    is broadcast.  No string counts as a special token.  NULL and empty texts get an empty
    array, repeated rows get equal ids, an empty table stays empty, and texts of any length
    are encoded whole.  Other columns are kept, but an input column called ``ids`` is replaced.
    """
    ranks = _shared(documents, rank_file)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:  # one text at a time is turned into a Python string
            found = [codec(ranks.value).encode(text.as_py()) for text in texts]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *found]))

    return documents.withColumn("ids", F.arrow_udf(run, "array<int>")(F.coalesce("text", F.lit(""))))


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded`` (binary): the bytes that the ``ids`` of each row stand for.

    Tokens may end inside a character, so bytes are returned and not text.  NULL ids give no
    bytes.  An input column called ``decoded`` is replaced.
    """
    ranks = _shared(encoded, rank_file)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            yield pa.array((codec(ranks.value).decode(ids.values.to_numpy()) for ids in rows), pa.binary(), size=len(rows))

    return encoded.withColumn("decoded", F.arrow_udf(run, "binary")(F.coalesce("ids", F.array().cast("array<int>"))))
