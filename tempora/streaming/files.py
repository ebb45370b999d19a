"""Continuous loads of the feeds that come file by file: industry sheets and forecasts.

Uploads land as Parquet parts under a raw folder. A file's rows may lie in several
parts that come apart, so each micro-batch loads the files it touches from all of
their landed parts, by the same code as the batch jobs. The store's manifest names
the parts a file was made from: a replayed micro-batch finds its files done, and only
a file with further parts is loaded again, in place of its old output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.plans import forecast, loads
from tempora.sources.layers import LayerStore, file_marks
from tempora.streaming.jobs import drain


def load_files_stream(
    spark: SparkSession, raw_dir: str, schema: T.StructType, feed: str, labels: DataFrame, store: LayerStore, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Load every file of ``sheet_cells`` or ``forecast_values`` landed so far, then stop."""
    load: Callable = {
        "sheet_cells": lambda rows, files: loads.load_industry_rows(rows, labels, store, files=files),
        "forecast_values": lambda rows, files: loads.load_forecast_rows(rows, labels, store, files),
    }[feed]

    def handle(micro: DataFrame, _: int) -> None:
        touched = [row[0] for row in micro.select("file_path").distinct().collect()]
        landed = spark.read.schema(schema).parquet(raw_dir)
        parts = landed.select("file_path", F.col("_metadata.file_path").alias("part")).where(F.col("file_path").isin(touched))
        if feed == "forecast_values":
            parts = parts.where(forecast.is_monthly_file() | forecast.is_quarterly_file())
        # Also without any files due: a stop may have left the dictionary behind them.
        load(landed, store.due(feed, file_marks(parts, "file_path", "part")))

    drain(spark, raw_dir, schema, checkpoint, handle, max_files_per_trigger)


def loaded_files(store: LayerStore) -> DataFrame:
    """One row per loaded file: ``feed``, ``file_path``, its rows in both layers and whether it is quarantined."""
    path, counts = F.col("unit").alias("file_path"), F.col("counts")
    sheets = store.latest("sheet_cells").select(
        F.lit("industry").alias("feed"), path, counts["cleaned_rows"].alias("cleaned_rows"),
        counts["transformed_rows"].alias("transformed_rows"), "quarantined",
    )
    kind = F.when(forecast.is_quarterly_file("unit"), "forecast_quarterly").otherwise("forecast_monthly")
    forecasts = store.latest("forecast_values").select(
        kind.alias("feed"), path, counts["rows"].alias("cleaned_rows"), counts["rows"].alias("transformed_rows"), "quarantined"
    )
    return sheets.unionByName(forecasts)
