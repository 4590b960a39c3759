"""Document quality by a regularised quadratic discriminant.

Each class of labelled documents is a Gaussian over transformed text statistics. Its
covariance is shrunk towards its diagonal and a small floor, so that it can be inverted
even for few or uniform documents. A document's score compares the two log densities:
Mahalanobis distances by the Cholesky factors, which are computed once and become
constants of one Spark projection. The class moments are aggregated over all labelled
documents; nothing is sampled.

Defined results: NULL and blank texts are scored like any other, from zero counts. If one
class has no labelled document, all scores are the share of the other.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlance.llm.quality_rules import measures

SHRINKAGE = 0.1
VARIANCE_FLOOR = 0.01


def statistics() -> list[Column]:
    """Transformed statistics of a document, from its measures."""
    words, lines = F.col("n_words") + 1, F.col("n_lines") + 1
    rare = lambda count, per: F.log10(1 + 100 * F.col(count) / per)
    return [
        F.log10(words),
        F.sqrt(F.col("word_chars") / words),
        rare("n_symbols", words),
        rare("n_exclamations", words),
        F.sqrt(F.col("n_stop_words") / words),
        rare("n_dup_lines", lines),
        rare("n_repeat_words", words),
    ]


class Gaussian(NamedTuple):
    """A class: its mean, the inverse Cholesky factor of its covariance, and its log density at the mean with prior."""

    mean: np.ndarray
    whitening: np.ndarray
    log_peak: float


def described(docs: DataFrame, text: str, *kept: Column) -> DataFrame:
    """The kept columns and the ``statistics`` of every text."""
    frame = docs.select(*kept, F.col(f"`{text}`").alias("__text"))
    names = frame.columns[:-1]
    return measures(frame, "__text").select(*names, F.array(*statistics()).alias("statistics"))


def fit(labelled: DataFrame) -> dict[int, Gaussian]:
    """Classes 0 and 1 from the columns ``label`` and ``statistics``; a class without rows is missing."""
    size = len(statistics())
    x = [F.get("statistics", F.lit(i)) for i in range(size)]
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    rows = (
        labelled.where(F.col("label").isin(0, 1))
        .groupBy("label")
        .agg(F.count("*"), F.array(*[F.avg(c) for c in x]), F.array(*[F.avg(x[i] * x[j]) for i, j in pairs]))
        .collect()
    )
    total, classes = sum(r[1] for r in rows), {}
    for label, n, mean, products in rows:
        mean, second = np.array(mean), np.zeros((size, size))
        for (i, j), value in zip(pairs, products, strict=True):
            second[i, j] = second[j, i] = value
        cov = second - np.outer(mean, mean)
        cov = (1 - SHRINKAGE) * cov + SHRINKAGE * np.diag(np.diag(cov)) + VARIANCE_FLOOR * np.eye(size)
        factor = np.linalg.cholesky(cov)
        peak = np.log(n / total) - np.log(np.diag(factor)).sum()
        classes[label] = Gaussian(mean, np.linalg.inv(factor), float(peak))
    return classes


def score(classes: dict[int, Gaussian]) -> Column:
    """Probability of class 1, from the column ``statistics``."""
    if len(classes) < 2:
        return F.lit(float(next(iter(classes), 0.5)))

    def log_density(of: Gaussian) -> Column:
        centred = [F.get("statistics", F.lit(i)) - float(m) for i, m in enumerate(of.mean)]
        distance = F.lit(0.0)
        for i, row in enumerate(of.whitening):
            part = sum((centred[j] * float(row[j]) for j in range(i + 1)), F.lit(0.0))
            distance = distance + part * part
        return F.lit(of.log_peak) - distance / 2

    against = log_density(classes[0]) - log_density(classes[1])
    return 1 / (1 + F.exp(F.least(against, F.lit(700.0))))
