"""Document quality by regularised quadratic discriminant analysis."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import words


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``x``: transformed statistics of each whole text (NULL counts as empty)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    parts = documents.select("doc_id", text.alias("text"), words(text).alias("words"),
                             F.split(text, "\n").alias("lines"))
    text, chars = F.col("text"), F.length("text") + F.lit(1.0)
    count, lines = F.size("words") + F.lit(1.0), F.size("lines") + F.lit(0.0)

    def share(part: Column, whole: Column) -> Column:
        return F.log(part / whole + F.lit(0.003))

    return parts.select("doc_id", F.array(
        F.log(count),
        chars / (count + F.lit(5.0)),
        share(_count(text, "#*$%&|<>"), count),
        share(_count(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), chars),
        share(_count(text, "0123456789"), chars),
        share(_count(text, ".,;:"), count),
        share(_count(text, "!?"), count),
        F.log(count / lines),
        F.size(F.array_distinct("words")) / count,
        F.size(F.array_distinct("lines")) / lines,
    ).alias("x"))


@dataclass(frozen=True)
class ClassDensity:
    """Gaussian of one class: mean, inverse Cholesky factor and log density at the mean."""

    mean: np.ndarray
    whiten: np.ndarray
    log_peak: float


def fit(examples: DataFrame, shrinkage: float = 0.1) -> tuple[ClassDensity, ClassDensity]:
    """Class densities from rows of ``x`` and ``label`` (0 or 1).

    One aggregation sums each class's values and products, over all rows.  Covariances
    are shrunk towards the diagonal of the pooled one; a class without rows takes the
    pooled figures, so that every document still gets a score.
    """
    size = 10
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    x = [F.get("x", F.lit(i)) for i in range(size)]
    rows = examples.where("label IN (0, 1)").groupBy("label").agg(
        F.count("*"), *[F.sum(v) for v in x], *[F.sum(x[i] * x[j]) for i, j in pairs]).collect()
    sums = {row[0]: np.array(row[1:], float) for row in rows}
    total = sum(sums.values(), np.zeros(1 + size + len(pairs)))

    def moments(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count = max(values[0], 1.0)
        mean, square = values[1:size + 1] / count, np.zeros((size, size))
        for (i, j), value in zip(pairs, values[size + 1:] / count, strict=True):
            square[i, j] = square[j, i] = value
        return mean, square - np.outer(mean, mean)

    pooled = np.diag(np.maximum(np.diag(moments(total)[1]), 1e-4))
    densities = []
    for label in (0, 1):
        own = sums.get(label, total)
        mean, covariance = moments(own)
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * pooled + 1e-6 * np.eye(size))
        prior = np.log((own[0] + 1) / (total[0] + 2))
        densities.append(ClassDensity(mean, np.linalg.inv(factor), prior - np.log(np.diag(factor)).sum()))
    return densities[0], densities[1]


def score(model: tuple[ClassDensity, ClassDensity]) -> Column:
    """Score of ``x`` from 0 to 1: the difference of the two log densities, squashed."""
    def log_density(of: ClassDensity) -> Column:
        centred = [F.get("x", F.lit(i)) - F.lit(float(m)) for i, m in enumerate(of.mean)]
        squares = [F.pow(reduce(add, [F.lit(float(w)) * c for w, c in zip(row[:i + 1], centred, strict=False)]), 2)
                   for i, row in enumerate(of.whiten)]
        return F.lit(float(of.log_peak)) - reduce(add, squares) / 2

    gap = (log_density(model[1]) - log_density(model[0])) / F.lit(4.0)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-gap))
