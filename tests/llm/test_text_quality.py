"""The quality classifier: its densities, odd texts and documents held out of training."""

import numpy as np
from pyspark.sql import functions as F

from tempora.llm import queries, text_quality


def test_scores_are_differences_of_log_densities():
    rng = np.random.default_rng(2)
    size = len(text_quality.STATISTICS)
    rows = [rng.normal(kind, 1 + kind, (300 + 500 * kind, size)) @ rng.normal(size=(size, size)) for kind in (0, 1)]
    sums = np.stack([np.column_stack([np.ones(len(r)), r]).T @ np.column_stack([np.ones(len(r)), r]) for r in rows])
    model = text_quality.discriminant(sums)
    pooled = sum(len(r) * np.cov(r.T, bias=True) for r in rows) / 1100
    logs = []
    for r in rows:
        shrunk = 0.9 * np.cov(r.T, bias=True) + 0.1 * pooled
        shrunk = 0.98 * shrunk + 0.02 * np.trace(shrunk) / size * np.eye(size)
        away = rows[0][:50] - r.mean(axis=0)
        logs.append(np.log((len(r) + 0.5) / 1101) - np.linalg.slogdet(shrunk)[1] / 2 - np.einsum("ij,jk,ik->i", away, np.linalg.inv(shrunk), away) / 2)
    assert np.allclose(model.probability(rows[0][:50]), 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500))))


def test_odd_texts_and_missing_labels(spark):
    rows = [(1, None, 1), (2, "", 0), (3, "word " * 100_000, None), (4, "Ä\x00\n\n", 7), (4, "Ä\x00\n\n", 1), (5, "$$$", 1)]
    # A column of the caller's own.
    documents = spark.createDataFrame(rows, "doc_id long, text string, quality int").withColumn("values", F.lit("own"))
    measured = text_quality.with_statistics(documents)
    for labelled in (measured, measured.where("quality = 1"), measured.where("quality = 7")):
        scores = [r[0] for r in measured.select(text_quality.score(text_quality.fit(labelled))).collect()]
        assert len(scores) == 6 and all(0 <= s <= 1 for s in scores)
    assert scores == [0.5] * 6


def test_documents_held_out_are_told_apart(spark, sf001):
    scored = queries.document_scores(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held = scored.where("held_out").join(labels, "doc_id")
    right = held.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert held.count() > 50 and right >= 0.95
    assert scored.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
