"""Structured Streaming jobs that keep current tables up to date.

Raw uploads land under a folder partitioned by ``batch``
(``<raw>/batch=<name>/part-*.parquet``). Each job reads that folder as a
file stream, and every micro-batch updates a target table with
``foreachBatch``:

* results that belong to one batch (daily mid-prices) are recomputed for the
  batches a micro-batch touched, from all of their landed files, and those
  batch partitions are overwritten;
* results keyed across batches (current readings, pooled case counts, latest
  traffic totals) are kept as one folder per micro-batch with the rows that it
  adds, already reduced to one per key and batch. The current table is reduced
  from those when it is read, so no earlier result is ever rewritten.

Every update is idempotent (latest batch by name wins, with a fixed tie rule),
and a micro-batch replayed after a failure replaces its own folder. So a stop at
any point loses nothing, and a batch whose files arrive over several
micro-batches gives the same table. Progress is kept in the stream's checkpoint
folder; a restarted job only reads files it has not seen.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.functions.dates import YMD, parse_date
from tempora.plans import market, weather, web
from tempora.session import checkpoint_root

def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def _final(
    spark: SparkSession, target: str, schema: str, pick: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> DataFrame:
    """``pick`` of the target table's rows, or an empty table when nothing has been written yet."""
    df = _read_or_none(spark, target)
    if df is None:
        return spark.createDataFrame([], schema)
    return pick(df).select(*[f.split()[0] for f in schema.split(",")])


def _keep(rows: DataFrame, target: str, epoch: int) -> None:
    """Store what a micro-batch adds to the target in a folder of its own."""
    rows.write.mode("overwrite").parquet(f"{target}/epoch={epoch}")


def drain(
    spark: SparkSession,
    raw_dir: str,
    schema: T.StructType,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None],
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every file landed so far under ``raw_dir``, then stop."""
    checkpoint_root(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(raw_dir)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _touched(micro: DataFrame, col: str) -> list:
    return sorted(r[0] for r in micro.select(col).distinct().collect())


# Daily mid-prices, one result per batch.


def mid_prices_stream(
    spark: SparkSession, raw_dir: str, schema: T.StructType, labels: DataFrame, target: str, checkpoint: str
) -> DataFrame:
    """Keep ``target`` equal to the daily mid-price job over all landed batches."""
    quarantine = f"{target}_quarantined"

    def handle(micro: DataFrame, epoch: int) -> None:
        touched = _touched(micro, "batch")
        if not touched:
            return
        full = spark.read.schema(schema).parquet(raw_dir).where(F.col("batch").isin(touched))
        cells = market.quote_cells(full)
        status = (
            full.select("batch").distinct()
            .join(market.conflicting_batches(cells).withColumn("quarantined", F.lit(True)), "batch", "left")
            .select("batch", F.coalesce("quarantined", F.lit(False)).alias("quarantined"), F.lit(epoch).alias("epoch"))
        )
        status.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(
            quarantine
        )
        (
            market.cleaned_daily(full, labels)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(target)
        )

    drain(spark, raw_dir, schema, checkpoint, handle)
    return current_mid_prices(spark, target)


def current_mid_prices(spark: SparkSession, target: str) -> DataFrame:
    rows = _final(
        spark, target, "batch string, quote_date date, ticker string, ticker_name string, mid double"
    )
    status = _read_or_none(spark, f"{target}_quarantined")
    if status is not None:
        rows = rows.join(status.where("quarantined").select("batch"), "batch", "left_anti")
    return rows.select(*market.KEY, "ticker_name", "mid")


# Pooled case counts and their daily increments.


def case_increments_stream(
    spark: SparkSession, raw_dir: str, schema: T.StructType, target: str, checkpoint: str
) -> DataFrame:
    """Keep ``target`` equal to daily new cases over all landed batches pooled.

    A day's count comes from the latest batch holding it, so a late revision
    in a new batch replaces the earlier value and the increments after it.
    """
    key = ["country_region", "province_state", "date"]

    def pick(rows: DataFrame) -> DataFrame:
        best = rows.groupBy(*key).agg(F.max_by("confirmed", F.struct("batch", "confirmed")).alias("confirmed"))
        w = Window.partitionBy("country_region", "province_state").orderBy("date")
        new = F.coalesce(F.col("confirmed") - F.lag("confirmed").over(w), F.lit(0)).cast("bigint")
        return best.withColumn("new_cases", new)

    def handle(micro: DataFrame, epoch: int) -> None:
        rows = micro.withColumn("date", parse_date("report_date", YMD))
        rows = rows.where(F.col("date").isNotNull() & F.col("province_state").isNotNull())
        _keep(rows.groupBy(*key, "batch").agg(F.max("confirmed").alias("confirmed")), target, epoch)

    drain(spark, raw_dir, schema, checkpoint, handle)
    return _final(
        spark, target,
        "country_region string, province_state string, date date, confirmed bigint, new_cases bigint", pick,
    )


# Current weather readings.


def current_readings_stream(
    spark: SparkSession, raw_dir: str, schema: T.StructType, target: str, checkpoint: str
) -> DataFrame:
    """Upsert snapshots into one current reading per station and month."""
    cols = weather.READING_COLUMNS

    def handle(micro: DataFrame, epoch: int) -> None:
        _keep(weather.current_readings(micro), target, epoch)

    drain(spark, raw_dir, schema, checkpoint, handle)
    return _final(
        spark, target, "station_id string, time date, batch string, " + ", ".join(f"{c} double" for c in cols),
        weather.current_readings,
    )


# Latest traffic totals per period and domain.


def traffic_totals_stream(
    spark: SparkSession, raw_dir: str, schema: T.StructType, target: str, checkpoint: str
) -> DataFrame:
    """Keep the total of the latest batch covering each (period, domain)."""
    key = ["time_period", "domain"]

    def pick(rows: DataFrame) -> DataFrame:
        # A batch whose files arrived over several micro-batches is complete in the last one.
        latest = F.max(F.struct("batch", "epoch", "total")).alias("latest")
        return rows.groupBy(*key).agg(latest).select(*key, "latest.batch", "latest.total")

    def handle(micro: DataFrame, epoch: int) -> None:
        touched = _touched(micro, "batch")
        if not touched:
            return
        full = spark.read.schema(schema).parquet(raw_dir).where(F.col("batch").isin(touched))
        _keep(web.traffic_totals(web.traffic_cleaned(full)).select(*key, "batch", "total"), target, epoch)

    drain(spark, raw_dir, schema, checkpoint, handle)
    return _final(spark, target, "time_period string, domain string, batch string, total double", pick)
