"""Indicators that move ahead of economic series, by correlation at several lags.

The panel has few months but many indicators, and the result a row for every pair.
So each indicator travels as one array of its months, in blocks of indicators:
a task gets a block of targets and one of candidates and compares them all at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.plans import pandemic, panel
from tempora.session import kept_rows

TARGET_PREFIX = "econ_"
MAX_LAG = 12
LEAST_MONTHS = 12
BLOCK = 200
SCHEMA = "target string, indicator string, lag int, months long, correlation double"


def _grid(series: pd.DataFrame, first: int, size: int) -> np.ndarray:
    """A row per series and a column per month, NaN where there is no value; each scaled to 1 at most."""
    grid = np.full((len(series), size), np.nan)
    for row, months, values in zip(grid, series["months"], series["series_values"], strict=True):
        values = np.asarray(values, float)
        row[np.asarray(months) - first] = values / (np.abs(values).max() or 1.0)
    return grid


def correlations(target: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Months in common and Pearson's coefficient of one row with each of ``others``; NaN if one side is constant."""
    both = ~np.isnan(target) & ~np.isnan(others)
    count = both.sum(axis=1)
    sides = []
    for side in (np.broadcast_to(target, others.shape), others):
        held = np.where(both, side, 0.0)
        away = np.where(both, side - (held.sum(axis=1) / np.maximum(count, 1))[:, None], 0.0)
        equal = np.where(both, side, np.inf).min(axis=1) >= np.where(both, side, -np.inf).max(axis=1)
        # Small differences would vanish when squared.
        away /= np.where(equal, 1.0, np.maximum(np.abs(away).max(axis=1), np.finfo(float).tiny))[:, None]
        length = np.sqrt((away**2).sum(axis=1))
        sides.append(away / np.where(equal, np.nan, length)[:, None])
    return count, np.clip((sides[0] * sides[1]).sum(axis=1), -1, 1)


def leading(rows: DataFrame) -> DataFrame:
    """Correlation of every economic series with every other indicator of a panel, at lags of 0 to 12 months.

    ``rows`` has ``date``, ``indicator`` and ``value``, one row per month and
    indicator. A pair is the indicator's value in a month and the target's
    ``lag`` months later; values that are null or not finite are left out, and
    so are lags with under 12 pairs. ``correlation`` is null if one side is constant.
    """
    month = (F.year("date") * 12 + F.month("date")).cast("int")
    finite = F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != float("inf"))
    months = rows.where(finite & F.col("indicator").isNotNull()).groupBy("indicator").agg(F.collect_list(F.struct(month.alias("month"), "value")).alias("cells"))
    series = months.select("indicator", F.col("cells.month").alias("months"), F.col("cells.value").alias("series_values"))
    series = series.withColumn("target", F.col("indicator").startswith(TARGET_PREFIX))
    counts = series.agg(F.count(F.lit(1)), F.count_if("target")).first()
    blocks = [max(1, -(-n // BLOCK)) for n in counts]

    def side(rows: DataFrame, own: str, other: str, own_blocks: int, other_blocks: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        return rows.select("indicator", "months", "series_values", F.pmod(F.hash("indicator"), F.lit(own_blocks)).alias(own), every.alias(other))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = list(_pairs(rows[rows["later"]], rows[~rows["later"]]))
        return pd.concat(found) if found else pd.DataFrame(columns=["target", "indicator", "lag", "months", "correlation"])

    keys = ["target_block", "other_block"]
    targets = side(series.where("target"), "target_block", "other_block", blocks[1], blocks[0]).withColumn("later", F.lit(True))
    others = side(series, "other_block", "target_block", blocks[0], blocks[1]).withColumn("later", F.lit(False))
    return targets.unionByName(others).groupBy(*keys).applyInPandas(compare, SCHEMA)


def _pairs(targets: pd.DataFrame, others: pd.DataFrame) -> Iterator[pd.DataFrame]:
    if targets.empty or others.empty:
        return
    edges = [month for months in [*targets["months"], *others["months"]] for month in (min(months), max(months))]
    first, size = min(edges), max(edges) - min(edges) + 1
    names = others["indicator"].to_numpy()
    later, earlier = _grid(targets, first, size), _grid(others, first, size)
    for name, values in zip(targets["indicator"], later, strict=True):
        for lag in range(min(MAX_LAG, size - 1) + 1):
            count, found = correlations(values[lag:], earlier[:, : size - lag])
            keep = (count >= LEAST_MONTHS) & (names != name)
            yield pd.DataFrame({"target": name, "indicator": names[keep], "lag": lag, "months": count[keep], "correlation": pd.Series(found[keep], dtype=object).where(~np.isnan(found[keep]), None)})


def leading_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Screen the monthly panel of all feeds."""
    with kept_rows() as keep:
        rows = panel.monthly_indicator_panel(spark, root, {"pandemic": pandemic.national_months(spark, root, keep)})
    return leading(rows)
