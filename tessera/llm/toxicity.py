"""Toxicity by a factorization machine over hashed terms."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18


def terms(text: Column) -> Column:
    """Distinct buckets of the lower-cased letter runs of a text; none for NULL."""
    runs = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"), "")
    return F.array_distinct(F.transform(runs, lambda run: F.pmod(F.xxhash64(run), F.lit(BUCKETS)).cast("int")))


@dataclass(frozen=True)
class FactorizationMachine:
    """Bias, one weight per term, and one vector per term whose products weigh pairs of terms."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margin(self, rows: list[np.ndarray]) -> np.ndarray:
        out = np.full(len(rows), self.bias)
        for at, row in enumerate(rows):
            v = self.vectors[row]
            out[at] += self.weights[row].sum() + 0.5 * ((v.sum(0) ** 2).sum() - (v ** 2).sum())
        return out


def _evidence(hits: np.ndarray, seen: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of ``hits`` among ``seen`` rows against an expected ``share``; zero where hits are fewer."""
    misses, expected = seen - hits, np.maximum(seen * share, 1e-9)
    ratio = 2 * (hits * np.log(np.maximum(hits, 1e-9) / expected)
                 + misses * np.log(np.maximum(misses, 1e-9) / np.maximum(seen - expected, 1e-9)))
    return np.where(hits > expected, ratio, 0)


def _paired(rows: list[np.ndarray], label: np.ndarray, seen: np.ndarray, hits: np.ndarray, relevance: float) -> np.ndarray:
    """Terms of pairs that relate to the label beyond what either term does alone.

    All pairs are counted, in blocks of fixed size, but for terms with too few labelled
    rows to reach the bar, which rises with the number of pairs.
    """
    share = label.mean()
    if not 0 < share < 1:
        return np.empty(0, np.int64)
    terms = np.flatnonzero(-2 * hits * np.log(share) >= relevance)
    bar = relevance + 2 * np.log(max(len(terms), 1) ** 2)
    terms = terms[-2 * hits[terms] * np.log(share) >= bar]
    place = np.full(BUCKETS, -1)
    place[terms] = np.arange(len(terms))
    alone = np.maximum(hits[terms] / np.maximum(seen[terms], 1), share)
    related = np.zeros(len(terms), bool)
    for start in range(0, len(terms), 1024):
        block = slice(start, start + 1024)
        both, toxic = np.zeros((2, len(terms[block]), len(terms)), np.float32)
        for at in range(0, len(rows), 1000):
            found = [place[row][place[row] >= 0] for row in rows[at:at + 1000]]
            holds = np.zeros((len(found), len(terms)), np.float32)
            holds[np.repeat(np.arange(len(found)), [len(f) for f in found]), np.concatenate(found)] = 1
            both += holds[:, block].T @ holds
            holds = holds[label[at:at + 1000] == 1]
            toxic += holds[:, block].T @ holds
        for k in range(len(both)):
            strong = _evidence(toxic[k], both[k], np.minimum(np.maximum(alone[start + k], alone), 1 - 1e-6)) >= bar
            strong[start + k] = False
            related |= strong
            related[start + k] |= strong.any()
    return terms[related]


def fit(examples: DataFrame, sample: int = 12_000, rank: int = 4, epochs: int = 30,
        min_rows: int = 3, relevance: float = 10.83, rate: float = 0.05, decay: float = 1e-4) -> FactorizationMachine:
    """Fit on rows of ``terms`` and ``label``.

    At most ``sample`` rows are used, those first in an order by hash, so the driver's
    memory is bounded whatever the number of labels.  Terms in fewer than ``min_rows``
    of them keep a weight of zero, as do those that relate to the label neither alone
    (chi-square of ``relevance`` or more, one in a thousand by chance) nor in a pair with
    any other term: on a few thousand rows, unrelated terms drown the others.  Adaptive gradient steps run over small batches.
    """
    rows = (examples.where("label IN (0, 1)").select("terms", "label")
            .orderBy(F.xxhash64("terms"), "label").limit(sample).toPandas())
    weights, vectors = np.zeros(BUCKETS), np.zeros((BUCKETS, rank))
    if rows.empty:
        return FactorizationMachine(0.0, weights, vectors)
    label = rows["label"].to_numpy(float)
    seen = np.bincount(np.concatenate([np.asarray(r, np.int64) for r in rows["terms"]]), minlength=BUCKETS)
    hits = np.bincount(np.concatenate([np.asarray(r, np.int64) for r in rows.loc[label == 1, "terms"]] or [[]])
                       .astype(np.int64), minlength=BUCKETS)
    share, count = label.mean(), len(label)
    expected = seen * share
    spread = np.maximum(expected * (1 - share) * (1 - seen / count), 1e-9)
    useful = (seen >= min_rows) & ((hits - expected) ** 2 / spread >= relevance)
    useful[_paired([np.asarray(r, np.int64) for r in rows["terms"]], label, seen, hits, relevance)] = True
    known = [np.asarray(r, np.int64)[useful[np.asarray(r, np.int64)]] for r in rows["terms"]]
    random = np.random.default_rng(7)
    active = np.flatnonzero(useful)
    vectors[active] = random.normal(0, 0.01, (len(active), rank))
    share = (label.sum() + 1) / (len(label) + 2)
    bias, grown_w, grown_v = float(np.log(share / (1 - share))), np.full(BUCKETS, 1e-6), np.full((BUCKETS, rank), 1e-6)
    for _ in range(epochs):
        order = random.permutation(len(label))
        for at in range(0, len(order), 64):
            batch = order[at:at + 64]
            sizes = np.array([len(known[k]) for k in batch])
            flat, row = np.concatenate([known[k] for k in batch]), np.repeat(np.arange(len(batch)), sizes)
            v, total = vectors[flat], np.zeros((len(batch), rank))
            for k in range(rank):
                total[:, k] = np.bincount(row, v[:, k], len(batch))
            margin = bias + np.bincount(row, weights[flat], len(batch)) + 0.5 * (
                (total ** 2).sum(1) - np.bincount(row, (v ** 2).sum(1), len(batch)))
            error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label[batch]
            bias -= rate * error.mean()
            used, where = np.unique(flat, return_inverse=True)
            step_w = np.bincount(where, error[row], len(used)) + decay * weights[used]
            step_v = decay * vectors[used]
            pull = error[row, None] * (total[row] - v)
            for k in range(rank):
                step_v[:, k] += np.bincount(where, pull[:, k], len(used))
            grown_w[used] += step_w ** 2
            grown_v[used] += step_v ** 2
            weights[used] -= rate * step_w / np.sqrt(grown_w[used])
            vectors[used] -= 0.2 * rate * step_v / np.sqrt(grown_v[used])
    return FactorizationMachine(bias, weights, vectors)


def score(rows: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of rows of ``doc_id`` and ``terms``; the model has a fixed size."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            margin = np.clip(shared.value.margin([np.asarray(r, np.int64) for r in batch["terms"]]), -30, 30)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-margin))})

    return rows.select("doc_id", "terms").mapInPandas(run, "doc_id long, score double")
