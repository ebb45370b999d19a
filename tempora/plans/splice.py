"""One long history per economic series, joined from overlapping batches.

Index series are given a new base from time to time, and each batch reaches back
only so far. Where two batches share dates, the ratio of their sums brings the
earlier one to the base of the later.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.sources.tables import read_table


def _owners(totals: pd.DataFrame) -> pd.DataFrame:
    """The batch that gives each pattern of one series its values, and that batch's factor."""
    history: dict[str, float] = {}
    owners = []
    for batch, own in totals.sort_values("batch", ascending=False).groupby("batch", sort=False):
        factor = 1.0
        if history:
            shared = own[own["pattern"].isin(history.keys())]
            before, here = shared["pattern"].map(history).sum(), shared["total"].sum()
            if not (before > 0 and here > 0):
                continue
            factor = before / here
        new = own[~own["pattern"].isin(history.keys())]
        history.update(zip(new["pattern"], new["total"] * factor))
        owners.append(new[["series_id", "pattern"]].assign(batch=batch, factor=factor))
    return pd.concat(owners)


def spliced_history(obs: DataFrame) -> DataFrame:
    """One row per series and date, on the base of the series' latest batch.

    Earlier batches join latest first. Each adds the dates that are still missing,
    times the sum of the history over the sum of the batch on the dates that both
    have. A batch without such dates, or with a sum not above 0, is left out. Null,
    NaN and infinite values don't count; a repeated cell has its largest value.

    All dates that occur in the same batches (a pattern) get their values from the
    same one. So the factors of a series follow from one sum per pattern and
    batch, and its dates never meet in one task.
    """
    finite = F.abs("value") < float("inf")
    cells = obs.where(finite).groupBy("series_id", "obs_date", "batch").agg(F.max("value").alias("value"))
    given = F.map_from_entries(F.array_sort(F.collect_list(F.struct("batch", "value"))))
    dates = cells.groupBy("series_id", "obs_date").agg(given.alias("given"))
    dates = dates.withColumn("pattern", F.sha2(F.to_json(F.map_keys("given")), 256))
    totals = dates.select("series_id", "pattern", F.explode("given").alias("batch", "value"))
    totals = totals.groupBy("series_id", "pattern", "batch").agg(F.sum("value").alias("total"))
    owners = totals.groupBy("series_id").applyInPandas(_owners, "series_id string, pattern string, batch string, factor double")
    value = F.col("given")[F.col("batch")] * F.col("factor")
    return dates.join(owners, ["series_id", "pattern"]).select("series_id", "obs_date", value.alias("value"), "batch", "factor")


def econ_spliced_history(spark: SparkSession, root: str) -> DataFrame:
    return spliced_history(read_table(spark, root, "econ_observations"))
