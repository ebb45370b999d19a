"""Raw uploads: folders of CSV files, one folder per batch and one file per series.

Every file has a header of its own, whose second field names the series. Folder
names are batch names; characters that a path can't hold are percent-encoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE_HEADER = "DATE"
SERIES_SCHEMA = T.StructType([
    T.StructField("batch", T.StringType()), T.StructField("series_id", T.StringType()),
    T.StructField("obs_date", T.DateType()), T.StructField("value", T.DoubleType()),
])


def _decoded(name: Column) -> Column:
    """Percent-encoding undone, if there is any; a plus sign stands for itself."""
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


def _folder(path: str) -> Column:
    """The name of the folder a file lies in, from the file's address."""
    return _decoded(_decoded(F.element_at(F.split(path, "/"), -2)))


def uploaded_files(spark: SparkSession, root: str, suffix: str = ".csv") -> DataFrame:
    """``batch``, ``path`` and ``length`` of the files ending in ``suffix``, found by listing the folders below ``root``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}").load(f"{root}/*")
    # The contents are not among the columns, so they are not read.
    return files.select(_folder("_metadata.file_path").alias("batch"), "path", "length")


def read_series_files(spark: SparkSession, root: str, batches: list[str] | None = None) -> DataFrame:
    """One typed row per line of the series files below ``root``, of all batches or those named.

    Columns: ``batch`` (the folder), ``series_id`` (from the file's header),
    ``obs_date`` and ``value``. Repeated lines stay, in any number. An empty field or
    NaN is a null value. A value or date that can't be read stops the job, as it
    would be lost. Files without a line after the header give no rows.
    """
    lines = (
        spark.read.schema("first string, second string").option("pathGlobFilter", "*.csv")
        .options(header="false", quote='"', escape='"', mode="FAILFAST").csv(f"{root}/*")
        .select("first", "second", F.col("_metadata.file_path").alias("path"), _folder("_metadata.file_path").alias("batch"))
    )
    if batches is not None:
        lines = lines.where(F.col("batch").isin(batches))
    # A long file is read by many tasks, of which only one sees its header.
    headers = lines.where(F.col("first") == DATE_HEADER).select("path", F.coalesce("second", F.lit("")).alias("series_id"))
    number = F.col("second").cast("double")
    rows = lines.where(F.col("first") != DATE_HEADER).join(headers, "path")
    return rows.select("batch", "series_id", F.col("first").cast("date").alias("obs_date"), F.when(~F.isnan(number), number).alias("value"))
