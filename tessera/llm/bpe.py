"""Byte-level BPE encoding and decoding with the vocabulary file of a public tokenizer."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.text import small_batches

PIECES = r" ?\p{L}+| ?\p{N}+|'s|'t|'re|'ve|'m|'ll|'d| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in plain else next(others)) for byte in range(256)]


class BytePairCodec(dict):
    """Encodes and decodes single texts; as a dictionary, it keeps the ids of up to ``cache`` pieces."""

    def __init__(self, vocabulary: str, cache: int = 200_000):
        super().__init__()
        spec, symbols = json.loads(vocabulary), byte_symbols()
        self.model, self.symbols = Tokenizer.from_str(vocabulary).model, dict(enumerate(symbols))
        back = {symbol: byte for byte, symbol in enumerate(symbols)}
        self.strings = {i: bytes(map(back.__getitem__, token)) for token, i in spec["model"]["vocab"].items()}
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.strings |= {i: content.encode() for content, i in self.special.items()}
        longest = sorted(self.special, key=len, reverse=True)
        self.split = regex.compile("(" + "|".join(map(regex.escape, longest)) + ")") if longest else None
        self.pieces, self.cache = regex.compile(PIECES), cache

    def __missing__(self, piece: str) -> bytes:
        """Ids of a piece that is not kept yet, merged by the library: many words of a corpus occur only once."""
        tokens = self.model.tokenize(piece.encode().decode("latin-1").translate(self.symbols))
        ids = b"".join([token.id.to_bytes(4, "little") for token in tokens])
        if len(piece) <= 64:
            if len(self) >= self.cache:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers; special tokens count as such."""
        out = []
        for part in self.split.split(text) if self.split else [text]:
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
            else:
                out.extend(map(self.__getitem__, self.pieces.findall(part)))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.strings.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(vocabulary: str) -> BytePairCodec:
    """One codec for all tasks of a worker process."""
    return BytePairCodec(vocabulary)


def _vocabulary(documents: DataFrame, path: str):
    with open(path, encoding="utf-8") as file:
        return documents.sparkSession.sparkContext.broadcast(file.read())


def encode(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``ids`` (binary, four bytes a token) to every row; NULL and empty texts get no tokens.

    ``vocabulary`` is the path of a tokenizer's JSON file on the machine that plans the
    job; its text, of fixed size, is broadcast.  Other columns are kept, but an input
    column called ``ids`` is replaced.
    """
    small_batches(documents.sparkSession)
    shared, rows = _vocabulary(documents, vocabulary), documents.drop("ids")

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(codec(shared.value).encode)

    return rows.withColumn("ids", F.pandas_udf(run, "binary")(F.coalesce("text", F.lit(""))))


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``decoded``, the text that the ``ids`` of each row stand for; NULL ids give an empty text."""
    small_batches(encoded.sparkSession)
    shared, rows = _vocabulary(encoded, vocabulary), encoded.drop("decoded")

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            yield ids.map(codec(shared.value).decode)

    return rows.withColumn("decoded", F.pandas_udf(run, "string")(F.coalesce("ids", F.lit(b""))))
