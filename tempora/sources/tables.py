"""Access to the raw feed tables.

Each raw table is one Parquet dataset under a root folder, named after the
feed (``<root>/<name>.parquet``). Batched feeds carry a ``batch`` column that
names the raw upload; per-file feeds also carry ``file_path``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Raw feed tables and the unit of incremental work of each: a batch, or a
# file for the feeds whose jobs run file by file.
BATCHED_FEEDS = {
    "case_reports": "batch",
    "vaccine_reports": "batch",
    "econ_observations": "batch",
    "sheet_cells": "file_path",
    "weather_readings": "batch",
    "price_quotes": "batch",
    "forecast_values": "file_path",
    "web_metrics": "batch",
}

SIDE_TABLES = ("risk_metrics", "code_labels", "weather_stations", "search_interest")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, with_position: bool = False) -> DataFrame:
    """Read one raw table.

    ``with_position`` adds ``_src_file`` and ``_src_row``: the file and the
    row's index in it, which stand for the upload's line order where a job
    depends on it (keep-first, last-wins).
    """
    df = spark.read.parquet(table_path(root, name))
    if with_position:
        df = df.withColumn("_src_file", F.col("_metadata.file_path")).withColumn(
            "_src_row", F.col("_metadata.row_index")
        )
    return df
