"""Properties of the window steps and reshaping, checked against brute force."""

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tempora.plans import industry


def random_series(seed: int, n: int = 400):
    rnd = random.Random(seed)
    entities = ["a", "b", "c", "dd", None, "e"]
    rows = []
    for i in range(n):
        batch = rnd.choice(["b1", "b2"])
        ent = rnd.choice(entities)
        # Some entities have a single row, some values are missing.
        value = None if rnd.random() < 0.25 else rnd.randint(-5, 50)
        rows.append((batch, ent, i, value))
    return rows


def brute_force(rows, carry: bool):
    df = pd.DataFrame(rows, columns=["batch", "ent", "pos", "v"])
    df["ent_key"] = df["ent"].fillna("￿")
    df = df.sort_values(["batch", "ent_key", "pos"]) if carry else df.sort_values(["batch", "ent_key", "pos"])
    out = {}
    groups = df.groupby("batch") if carry else df.groupby(["batch", "ent_key"])
    for _, g in groups:
        vals = list(g["v"])
        filled, last = [], None
        for i, v in enumerate(vals):
            prev = vals[i - 1] if i > 0 else None
            if not pd.isna(v):
                last = v
            zeroed = [0 if pd.isna(x) else x for x in vals[max(0, i - 6): i + 1]]
            mean = sum(zeroed) / 7 if i >= 6 else None
            filled.append((None if pd.isna(prev) else prev, mean, last))
        for pos, res in zip(g["pos"], filled):
            out[pos] = res
    return out


def test_normalised_rows_have_unit_length(spark, sf001):
    from tempora.sources.tables import read_table

    norm = industry.normalized_rows(industry.cleaned_series(read_table(spark, sf001, "sheet_cells")))
    sums = norm.groupBy("file_path", "date").agg(F.sum(F.col("norm_value") ** 2).alias("s")).collect()
    assert sums
    for r in sums:
        assert r.s == 0 or math.isclose(r.s, 1.0, rel_tol=1e-9)
