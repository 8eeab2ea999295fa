"""Benchmark passages in documents, also with other numbers, names and units."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import mix, small_batches, windows

TOKEN = re.compile(r"\d+(?:[.,]\d+)*|[^\W\d_]+|[.!?\n]")
# Units of measure that become a placeholder when they follow a number.
UNITS = {"mm", "cm", "m", "km", "g", "kg", "t", "ml", "l", "s", "min", "h", "days", "weeks", "years", "percent",
         "dollars", "euros", "miles", "feet", "inches", "pounds", "hours", "minutes", "seconds", "metres", "meters"}
NUMBER, NAME, UNIT = 11, 22, 33  # below all hashes of words
CAPITAL, MEASURE, STOP, FIGURE = 1, 2, 4, 8


class _Codes(dict):
    """Hash of each token, whatever its case; the four lowest bits say what it may stand for."""

    def __missing__(self, token: str) -> int:
        if token in ".!?\n":
            return STOP
        code = int.from_bytes(blake2b(token.lower().encode(), digest_size=7).digest(), "big") << 4
        code |= FIGURE if token[0].isdigit() else 0
        code |= (CAPITAL if token[0].isupper() else 0) | (MEASURE if token.lower() in UNITS else 0)
        if len(self) < 500_000:
            self[token] = code
        return code


def template(text: str, codes: _Codes) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Token hashes with placeholders, the hashes without them, and the tokens.

    A name is a capitalised word inside a sentence; at its start, case says nothing.
    """
    tokens = TOKEN.findall(text)
    if not tokens:
        return np.empty(0, np.int64), np.empty(0, np.int64), []
    code = np.array([codes[token] for token in tokens], np.int64)
    flag, plain = code & 15, code >> 4
    last = np.concatenate([[STOP], flag[:-1]])
    figure = flag & FIGURE > 0
    name, unit = (flag & CAPITAL > 0) & (last != STOP), (flag & MEASURE > 0) & (last & FIGURE > 0)
    hashes = np.where(unit, UNIT, np.where(name, NAME, np.where(figure, NUMBER, plain)))
    keep = flag != STOP
    return hashes[keep], plain[keep], [t for t, k in zip(tokens, keep, strict=True) if k]


def _consistent(places: set[tuple[int, int]], size: int, ours: tuple, theirs: list[str]) -> bool:
    """Whether each value in the benchmark's slots meets one value only in the document's."""
    meets: dict[str, str] = {}
    return all(meets.setdefault(theirs[j + k], ours[2][i + k]) == ours[2][i + k]
               for i, j in places for k in range(size) if ours[0][i + k] <= UNIT)


def find_leaks(documents: DataFrame, benchmark: DataFrame, window: int = 10, block: int = 20_000) -> DataFrame:
    """Pairs ``doc_id``, ``item_id`` with ``n_windows``, the number of shared windows.

    Windows are shared as they are, whatever their case, or as templates.  An item shorter
    than ``window`` tokens is one window.  Templates need five tokens, and no more
    placeholders than words.  An item's first word may be a name or a plain word, as the
    text before its copy decides.  The benchmark is taken in blocks
    of about ``block`` items, each broadcast on its own, so a larger benchmark costs more
    passes but no more memory.  NULL texts hold nothing and are part of no pair; a
    repeated document row gives its pairs again.
    """
    small_batches(documents.sparkSession)
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    blocks = max(1, -(-items.count() // block))
    return reduce(DataFrame.unionByName, [
        _find(documents, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect(), window)
        for k in range(blocks)])


def _find(documents: DataFrame, items: list, window: int) -> DataFrame:
    codes, forms, index = _Codes(), [], defaultdict(lambda: defaultdict(list))
    for at, item in enumerate(items):
        hashes, plain, tokens = template(item["text"], codes)
        forms.append((item["item_id"], tokens))
        if not tokens:
            continue
        size = min(window, len(tokens))
        for start, key in enumerate(mix(windows(plain, size)).tolist()):
            index[size, True][key].append((at, start))
        if size < 5:
            continue
        first = mix(windows(np.concatenate([[NAME], hashes[1:size]]), size)).tolist() if tokens[0][0].isupper() else []
        slots = hashes <= UNIT
        for start, key in [*enumerate(mix(windows(hashes, size)).tolist()), *((0, key) for key in first)]:
            if 2 * slots[start:start + size].sum() <= size:
                index[size, False][key].append((at, start))
    index = {kind: dict(keys) for kind, keys in index.items()}
    shared = documents.sparkSession.sparkContext.broadcast((forms, index))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forms, index = shared.value
        keys = {kind: np.sort(np.fromiter(found, np.uint64, len(found))) for kind, found in index.items()}
        codes = _Codes()
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ours, places = template(text, codes), defaultdict(lambda: (set(), set()))
                for (size, exact), known in keys.items():
                    hashes = mix(windows(ours[exact], size))
                    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                    for start in np.flatnonzero(known[at] == hashes):
                        for item, begin in index[size, exact][int(hashes[start])]:
                            places[item, size, int(start) - begin][exact].add((int(start), begin))
                shares = defaultdict(int)  # each copy in the text is aligned, and judged, on its own
                for (item, size, _), (alike, same) in places.items():
                    item_id, tokens = forms[item]
                    if found := alike | same if _consistent(alike, size, ours, tokens) else same:
                        shares[item_id] += len(found)
                out += [(doc_id, item_id, count) for item_id, count in shares.items()]
            yield pd.DataFrame(out, columns=["doc_id", "item_id", "n_windows"])

    rows = documents.select("doc_id", "text").where("text IS NOT NULL AND doc_id IS NOT NULL")
    return rows.mapInPandas(run, "doc_id long, item_id long, n_windows long")
