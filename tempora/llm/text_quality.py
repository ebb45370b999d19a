"""Quality of documents by regularised quadratic discriminant analysis.

Each class of labelled documents is a normal distribution of transformed
document statistics. Its covariance is shrunk towards that of all classes and
towards a multiple of the identity, so it can be inverted however few documents
a class has. A score is the difference of two log densities, each by the
Mahalanobis distance from a Cholesky factor computed once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATISTICS = (
    "words", "letters a word", "symbols a word", "stops a word", "shouts a word", "digits a word",
    "capitals a letter", "repeats a word", "different words", "words a line",
)
SYMBOLS = b"#*$%&|<>@^_=+~\\/"
STOPS = b".,;:?"
# Shares of the covariance that come from all classes, and from the identity.
POOLED, IDENTITY = 0.1, 0.02
BLOCK_BYTES = 1 << 20


def statistics(text: str) -> np.ndarray:
    """Logarithms of the STATISTICS of a whole text; defined for an empty one too."""
    raw = text.encode()
    counts = np.zeros(256, np.int64)
    for start in range(0, len(raw), BLOCK_BYTES):
        counts += np.bincount(np.frombuffer(raw, np.uint8, min(BLOCK_BYTES, len(raw) - start), start), minlength=256)
    words = raw.split()
    n, capitals = len(words), counts[65:91].sum()
    # Continuation bytes belong to the character before them.
    letters = capitals + counts[97:123].sum() + counts[192:].sum()
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    lines = counts[10] + 1

    def share(part: int, whole: int) -> float:
        return np.log((part + 0.1) / (whole + 1))

    return np.array([
        np.log(n + 1), share(letters, n), share(counts[list(SYMBOLS)].sum(), n), share(counts[list(STOPS)].sum(), n),
        share(counts[33], n), share(counts[48:58].sum(), n), share(capitals, letters), share(repeats, n),
        np.log(len(set(words)) + 1) / np.log(n + 2), share(n, lines),
    ])


def with_statistics(documents: DataFrame, text: str = "text", result: str = "statistics") -> DataFrame:
    """``documents`` with the statistics of each text as an array; a null text counts as empty."""

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(text) for text in texts])

    return documents.withColumn(result, measure.asNondeterministic()(F.coalesce(F.col(text), F.lit(""))))


@dataclass(frozen=True)
class Discriminant:
    """Per class 0 and 1: log prior less half the log determinant, mean, and inverse Cholesky factor."""

    offsets: np.ndarray
    means: np.ndarray
    whiteners: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for rows of statistics."""
        logs = [o - ((rows - m) @ w.T) ** 2 @ np.full(len(m), 0.5) for o, m, w in zip(self.offsets, self.means, self.whiteners, strict=True)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit(labelled: DataFrame, label: str = "quality", values: str = "statistics") -> Discriminant:
    """Fit to all rows whose label is 0 or 1; others are passed over.

    Each task sums up its rows, so a few numbers per class and task leave it. A
    class without rows takes the other's shape and weighs as half a document;
    without any labels every score is 0.5.
    """
    size = len(STATISTICS)

    def summed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, size + 1, size + 1))
        for batch in batches:
            for kind in (0, 1):
                rows = batch.loc[batch["label"] == kind, "values"]
                if len(rows):
                    ones = np.column_stack([np.ones(len(rows)), np.stack(rows.to_list())])
                    sums[kind] += ones.T @ ones
        yield pd.DataFrame({"place": np.arange(sums.size), "total": sums.ravel()})

    rows = labelled.select(F.col(label).cast("int").alias("label"), F.col(values).alias("values")).where("label IN (0, 1)")
    totals = rows.mapInPandas(summed, "place int, total double").groupBy("place").agg(F.sum("total")).collect()
    sums = np.zeros(2 * (size + 1) ** 2)
    for place, total in totals:
        sums[place] = total
    return discriminant(sums.reshape(2, size + 1, size + 1))


def discriminant(sums: np.ndarray) -> Discriminant:
    """The model from each class's sums of products of (1, statistics)."""
    counts = sums[:, 0, 0]
    both = sums.sum(axis=0)
    mean = both[0, 1:] / max(both[0, 0], 1)
    means = np.stack([s[0, 1:] / s[0, 0] if s[0, 0] else mean for s in sums])
    scatters = np.stack([s[1:, 1:] - s[0, 0] * np.outer(m, m) for s, m in zip(sums, means, strict=True)])
    pooled = scatters.sum(axis=0) / max(counts.sum(), 1)
    offsets, whiteners = [], []
    for count, scatter in zip(counts, scatters, strict=True):
        covariance = (1 - POOLED) * (scatter / count if count else pooled) + POOLED * pooled
        spread = np.trace(covariance) / len(mean) or 1.0
        factor = np.linalg.cholesky((1 - IDENTITY) * covariance + IDENTITY * spread * np.eye(len(mean)))
        whiteners.append(np.linalg.inv(factor))
        offsets.append(np.log((count + 0.5) / (counts.sum() + 1)) - np.log(np.diag(factor)).sum())
    return Discriminant(np.array(offsets), means, np.stack(whiteners))


def score(model: Discriminant, values: str = "statistics") -> Column:
    """Probability of label 1 from a column of statistics."""

    @F.pandas_udf("double")
    def probability(rows: pd.Series) -> pd.Series:
        return pd.Series(model.probability(np.stack(rows.to_list())) if len(rows) else [], dtype=float)

    return probability(F.col(values))
