"""Interpolated modified Kneser-Ney model of word grams, counted in Spark and read from memory-mapped files.

Words are numbered first, in the order of their hashes.  Grams then cross the network as packed
blocks of numbers, longest grams first; each level gives the next shorter one its counts, which are
the numbers of different words seen before a gram.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import lower_word_hashes, mix, small_batches, staged
from tessera.session import work_dir

EDGE = np.int64(-7046029254386353131)  # the end of a text, and what stands before its first word
BLOCK = 1 << 20  # words that a task counts or scores at a time
PART = 1 << 21  # words of the corpus for each part of the model
BLOCKS = "part int, grams binary, often array<long>"


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and word hashes of whole texts, about ``BLOCK`` words at a time."""
    ids, rows, size = [], [], 0
    for batch in batches:
        for doc_id, hashes in zip(batch["doc_id"], batch["hashes"], strict=True):
            ids.append(doc_id)
            rows.append(hashes)
            size += len(hashes) + 1
            if size >= BLOCK:
                yield ids, rows
                ids, rows, size = [], [], 0
    if rows:
        yield ids, rows


def _grams(rows: list[np.ndarray], words: np.ndarray, order: int) -> np.ndarray:
    """Numbers of every word and text end, in the last row, with those of the words before it in the rows above."""
    before = np.full(order - 1, EDGE)
    stream = np.concatenate([piece for row in rows for piece in (before, row, [EDGE])]).astype(np.int64)
    starts = np.cumsum([0, *[len(row) + order for row in rows[:-1]]])
    real = np.ones(len(stream), bool)
    for at in range(order - 1):
        real[starts + at] = False
    used, back = np.unique(stream, return_inverse=True)
    at = np.minimum(np.searchsorted(words, used), len(words) - 1)
    numbers = np.where(words[at] == used, at, len(words)).astype(np.uint64)[back]  # unknown words share the last number
    ends = np.flatnonzero(real)
    return np.stack([numbers[ends - distance] for distance in range(order - 1, -1, -1)])


def _hash(grams: np.ndarray) -> np.ndarray:
    out = np.zeros(grams.shape[1], np.uint64)
    for row in grams:
        out = mix((out + row + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))
    return out


def _distinct(hashes: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct hashes, a position of each, and how often it occurs or the sum of its ``counts``.

    Equal hashes stand for equal grams, so any of their positions will do and the sort need not be stable.
    """
    order = np.argsort(hashes)
    ordered, first = hashes[order], np.ones(len(hashes), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    starts = np.flatnonzero(first)
    sizes = np.diff(starts, append=len(hashes)) if counts is None else np.add.reduceat(counts[order], starts)
    return ordered[starts], order[starts], sizes


def _split(part: np.ndarray, parts: int) -> list[np.ndarray]:
    """The positions that belong to each part."""
    order = np.argsort(part.astype(np.min_scalar_type(parts)), kind="stable")
    return np.split(order, np.cumsum(np.bincount(part, minlength=parts))[:-1])


def _packed(part: np.ndarray, parts: int, table: np.ndarray) -> pd.DataFrame:
    """The columns of ``table`` as one compressed block for each part.

    Columns are sorted by their first number and equal bytes of all numbers lie together, so the blocks stay small.
    """
    press, found, blocks = zstandard.ZstdCompressor(level=1), [], []
    for k, mine in enumerate(_split(part, parts)):
        if len(mine):
            piece = np.ascontiguousarray(table[:, mine[np.argsort(table[0, mine])]])
            found.append(k)
            blocks.append(press.compress(np.ascontiguousarray(piece.view(np.uint8).reshape(len(table), -1, 8).transpose(0, 2, 1))))
    return pd.DataFrame({"part": np.array(found, np.int32), "grams": blocks, "often": None})


def _unpacked(blocks: pd.Series, height: int) -> np.ndarray:
    press = zstandard.ZstdDecompressor()
    planes = [np.frombuffer(press.decompress(block), np.uint8).reshape(height, 8, -1) for block in blocks]
    return np.ascontiguousarray(np.concatenate(planes, axis=2).transpose(0, 2, 1)).view(np.uint64)[:, :, 0]


def _sums(group: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Per group the sum of its counts, and how many of them are one, two, and more."""
    return np.stack([np.bincount(group, weights, size) for weights in (counts, counts == 1, counts == 2, counts > 2)]).astype(np.uint64)


def _store(folder: str, name: str, part: int, hashes: np.ndarray, values: np.ndarray) -> None:
    """Write sorted hashes and their columns of values.

    The first bits of a hash select a short run of the array, which holds the next 32 bits; equal
    columns of values are stored once.
    """
    bits = np.uint64(max(len(hashes).bit_length() - 5, 1))
    runs = np.searchsorted(hashes >> (np.uint64(64) - bits), np.arange((1 << int(bits)) + 1, dtype=np.uint64))
    _, first, code = np.unique(_hash(values), return_index=True, return_inverse=True)
    arrays = {"runs": runs.astype(np.uint32), "keys": ((hashes << bits) >> np.uint64(32)).astype(np.uint32),
              "codes": code.astype(np.min_scalar_type(len(first))), "values": values[:, first].astype(np.float64)}
    for kind, array in arrays.items():
        unfinished = f"{folder}/{uuid.uuid4().hex}.tmp"  # a repeated task replaces the file as a whole
        with open(unfinished, "wb") as file:
            np.save(file, array)
        os.replace(unfinished, f"{folder}/{name}-{kind}-{part}.npy")


class _Table:
    """Look-up of many hashes in the memory-mapped arrays of all parts."""

    def __init__(self, folder: str, name: str, parts: int):
        self.files = {}
        for part in range(parts):
            if os.path.exists(f"{folder}/{name}-values-{part}.npy"):
                self.files[part] = [np.load(f"{folder}/{name}-{kind}-{part}.npy", mmap_mode="r").view(np.ndarray)
                                    for kind in ("runs", "keys", "codes", "values")]

    def get(self, places: list[np.ndarray], hashes: np.ndarray, height: int) -> np.ndarray:
        """One column of values for each hash, zeros for unknown ones; ``places`` are the positions of each part."""
        out = np.zeros((height, len(hashes)))
        for k, mine in enumerate(places):
            if k not in self.files or not len(mine):
                continue
            runs, keys, codes, values = self.files[k]
            bits, sought = np.uint64((len(runs) - 1).bit_length() - 1), hashes[mine]
            run, wanted = (sought >> (np.uint64(64) - bits)).astype(np.int64), ((sought << bits) >> np.uint64(32)).astype(np.uint32)
            at, end = runs.take(run).astype(np.int64), runs.take(run + 1).astype(np.int64)
            for power in reversed(range(int((end - at).max()).bit_length())):  # pass smaller keys in ever shorter steps
                last = at + ((1 << power) - 1)
                smaller = (keys.take(last, mode="clip") < wanted) & (last < end)
                at += smaller.astype(np.int64) << power
            hit = np.flatnonzero((keys.take(at, mode="clip") == wanted) & (at < end))
            out[:, mine[hit]] = values.take(codes.take(at[hit]), axis=1)
        return out


@dataclass(frozen=True)
class GramModel:
    """Where the arrays lie, the totals, and the discounts of each length from single words on."""

    folder: str
    order: int
    parts: int
    tokens: int
    words: int
    discounts: tuple[tuple[float, float, float], ...]
    pairs: int
    spare: float  # share of single words' probability that their discounts free for all words alike


def _discounts(often: list[int]) -> tuple[float, float, float]:
    """Discounts for counts of one, two, and three or more, from how many grams have counts 1 to 4."""
    n = [max(k, 1) for k in often]
    share = n[0] / (n[0] + 2 * n[1])
    return tuple(min(max(k - (k + 1) * share * n[k] / n[k - 1], 0.1), k - 0.05) for k in (1, 2, 3))


def _often(counts: np.ndarray) -> list[int]:
    return [int((counts == k).sum()) for k in range(1, 5)]


def _part(grams: np.ndarray, parts: int) -> np.ndarray:
    """The part of a gram follows from its first two words: one very frequent word spreads over all parts."""
    return (_hash(grams[:2]) % np.uint64(parts)).astype(np.int64)


def _slice(folder: str, name: str, start: int, values: np.ndarray) -> None:
    """Fill one task's own range of an array that all tasks write; repeating it changes nothing."""
    whole = np.load(f"{folder}/{name}.npy", mmap_mode="r+")
    whole[..., start:start + values.shape[-1]] = values
    whole.flush()


def _hashed(documents: DataFrame) -> DataFrame:
    return documents.select(F.lit(0).alias("doc_id"), lower_word_hashes(F.col("text")).alias("hashes"))


def _number_words(documents: DataFrame, folder: str) -> tuple[int, int]:
    """Store the sorted hashes and the counts of all words and text ends; return how many words and tokens there are."""
    spark = documents.sparkSession
    parts = max(32, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, rows in _blocks(batches):
            word, n = np.unique(np.concatenate([*rows, np.full(len(rows), EDGE)]).astype(np.int64), return_counts=True)
            yield pd.DataFrame({"word": word, "n": n})

    words = staged(spark, _hashed(documents).mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    words = words.withColumn("part", F.shiftright((F.shiftright("word", 48) + 32768) * parts, 16).cast("int"))
    sizes = {row["part"]: (row["size"], row["n"]) for row in words.groupBy("part").agg(F.count("*").alias("size"), F.sum("n").alias("n")).collect()}
    starts, total = {}, 0
    for part in sorted(sizes):
        starts[part], total = total, total + sizes[part][0]
    for name in ("words", "counts"):
        np.lib.format.open_memmap(f"{folder}/{name}.npy", "w+", np.int64, (max(total, 1),)).flush()

    def write(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("word")
        for name, column in (("words", "word"), ("counts", "n")):
            _slice(folder, name, starts[int(group["part"].iloc[0])], group[column].to_numpy(np.int64))
        return pd.DataFrame({"written": [len(group)]})

    words.groupBy("part").applyInPandas(write, "written long").agg(F.sum("written")).collect()
    return total, sum(n for _, n in sizes.values())


def train(documents: DataFrame, order: int = 3) -> GramModel:
    """Count the grams of up to ``order`` words (two or more) of all rows' texts and store the model's arrays.

    NULL texts are empty; repeated rows count each time; other columns are ignored.  Without rows the
    model gives every word the same chance.  The arrays grow with the corpus.  They lie in the folder
    of ``spark.checkpoint.dir``, which must be a file system that every executor has mounted.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    spark = documents.sparkSession
    small_batches(spark)
    place = urlparse(work_dir(spark, "language-model"))
    if place.scheme not in ("", "file"):
        raise ValueError("the language model needs a shared folder that executors have mounted")
    folder = place.path
    os.makedirs(folder)
    words, tokens = _number_words(documents, folder)
    parts = 1 << max(5, (tokens // PART).bit_length())
    span = -(-max(words, 1) // parts)  # words whose figures one task adds up
    np.lib.format.open_memmap(f"{folder}/figures.npy", "w+", np.float64, (5, max(words, 1))).flush()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = np.load(f"{folder}/words.npy", mmap_mode="r")
        for _, rows in _blocks(batches):
            grams = _grams(rows, known, order)
            _, at, n = _distinct(_hash(grams))
            yield _packed(_part(grams[:, at], parts), parts, np.vstack([grams[:, at], n.astype(np.uint64)]))

    def level(length: int):
        def run(group: pd.DataFrame) -> pd.DataFrame:
            part, table = int(group["part"].iloc[0]), _unpacked(group["grams"], length + 1)
            hashes, at, n = _distinct(_hash(table[:-1]), table[-1])
            grams = table[:-1, at]
            _store(folder, f"grams{length}", part, hashes, n[None])
            if length > 2:
                contexts, group_of = np.unique(_hash(grams[:-1]), return_inverse=True)
                _store(folder, f"contexts{length}", part, contexts, _sums(group_of, n, len(contexts)))
                _, at, before = _distinct(_hash(grams[1:]))
                shorter = grams[1:, at]
                out = _packed(_part(shorter, parts), parts, np.vstack([shorter, before.astype(np.uint64)]))
            else:
                used, where = np.unique(grams, return_inverse=True)
                left, right = where.reshape(2, -1)
                before = np.bincount(right, minlength=len(used)).astype(np.uint64)
                out = _packed((used // np.uint64(span)).astype(np.int64), parts, np.vstack([used, before, _sums(left, n, len(used))]))
            out["often"] = [_often(n), *[None] * (len(out) - 1)]
            return out
        return run

    def add_up(group: pd.DataFrame) -> pd.DataFrame:
        start, table = int(group["part"].iloc[0]) * span, _unpacked(group["grams"], 6)
        at = (table[0] - np.uint64(start)).astype(np.int64)
        figures = np.stack([np.bincount(at, row) for row in table[1:]])
        _slice(folder, "figures", start, figures)
        return pd.DataFrame({"often": [[*_often(figures[0]), int((figures[0] > 2).sum()), int(figures[0].sum())]]})

    def total(frame: DataFrame, size: int) -> list[int]:
        return [value or 0 for value in frame.agg(*[F.sum(F.col("often")[k]) for k in range(size)]).first()]

    blocks = _hashed(documents).mapInPandas(count, BLOCKS)
    discounts = []
    for length in range(order, 1, -1):
        blocks = staged(spark, blocks.groupBy("part").applyInPandas(level(length), BLOCKS), "grams")
        discounts.insert(0, _discounts(total(blocks, 4)))
    *often, more, pairs = total(blocks.groupBy("part").applyInPandas(add_up, "often array<long>"), 6)
    single = _discounts(often)
    spare = (single[0] * often[0] + single[1] * often[1] + single[2] * more) / max(pairs, 1)
    return GramModel(folder, order, parts, tokens, words, (single, *discounts), pairs, spare or 1.0)


def _discounted(counts: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    return np.maximum(counts - np.array([0, *discounts])[np.minimum(counts, 3).astype(int)], 0)


def score(documents: DataFrame, model: GramModel) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every row.

    Scores are log10 probabilities of the whole text and its end: ``base_score`` from
    single words with 0.1 added to each count, ``score`` from the model.
    """
    small_batches(documents.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, counts, figures = [np.load(f"{model.folder}/{name}.npy", mmap_mode="r") for name in ("words", "counts", "figures")]
        lengths = range(2, model.order + 1)
        grams_of = {k: _Table(model.folder, f"grams{k}", model.parts) for k in lengths}
        contexts_of = {k: _Table(model.folder, f"contexts{k}", model.parts) for k in lengths[1:]}

        def look_up(array: np.ndarray, numbers: np.ndarray) -> np.ndarray:
            return np.where(numbers < model.words, array[..., np.minimum(numbers, len(words) - 1).astype(np.int64)], 0)

        for ids, rows in _blocks(batches):
            grams = _grams(rows, words, model.order)
            ends = np.cumsum([0, *[len(row) + 1 for row in rows[:-1]]])
            count = look_up(counts, grams[-1])
            chance = _discounted(look_up(figures[0], grams[-1]), model.discounts[0]) / max(model.pairs, 1) + model.spare / (model.words + 1)
            for k in lengths:
                gram = grams[-k:]
                places = _split(_part(gram, model.parts), model.parts)
                seen = grams_of[k].get(places, _hash(gram), 1)[0]
                whole, *often = look_up(figures[1:], gram[0]) if k == 2 else contexts_of[k].get(places, _hash(gram[:-1]), 4)
                freed = sum(d * n for d, n in zip(model.discounts[k - 1], often, strict=True))
                chance = np.where(whole > 0, (_discounted(seen, model.discounts[k - 1]) + freed * chance) / np.maximum(whole, 1), chance)
            base = np.log10((count + 0.1) / (model.tokens + 0.1 * (model.words + 1)))
            yield pd.DataFrame({
                "doc_id": ids, "n_tokens": [len(row) + 1 for row in rows],
                "n_known": np.add.reduceat((count > 0).astype(np.int64), ends),
                "base_score": np.add.reduceat(base, ends), "score": np.add.reduceat(np.log10(chance), ends)})

    return documents.select("doc_id", lower_word_hashes(F.col("text")).alias("hashes")).mapInPandas(
        run, "doc_id long, n_tokens long, n_known long, base_score double, score double")
