"""Landing raw data: economic series from uploaded files, weather snapshots from their service.

What is landed goes to the raw layer of a store, by batch, and from there through
the same loads as any other batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.dates import format_date, month_start, months_before
from tempora.plans import loads, weather
from tempora.session import work_dir
from tempora.sources.layers import LayerStore
from tempora.sources.tables import read_table
from tempora.sources.uploads import SERIES_SCHEMA, read_series_files, uploaded_files


def ingest_series(spark: SparkSession, uploads: str, store: LayerStore) -> DataFrame:
    """Land the economic series of every upload folder not landed before; returns all that is landed.

    Folders are found by listing them. The result has the columns of the raw
    observations, so ``loads.load_economic`` takes it as ``observations``.
    """
    feed, store = "econ_observations", store.new_run()
    todo = store.pending(f"raw/{feed}", uploaded_files(spark, uploads), "batch")
    if todo:
        store.land(read_series_files(spark, uploads, todo), feed, todo)
    return store.landed(feed, SERIES_SCHEMA)


def weather_windows(spark: SparkSession, runs: list[dt.date], landed: list[dt.date]) -> DataFrame:
    """``run_date`` and ``window_start`` of extract runs, given the runs that have landed a snapshot.

    A run with no snapshot from before it reaches back five years, others three months.
    """
    first = min([*runs, *landed], default=None)
    rows = spark.createDataFrame([(run,) for run in sorted(runs)], "run_date date")
    months = F.when(F.col("run_date") == F.lit(first).cast("date"), weather.FIRST_RUN_MONTHS).otherwise(weather.LATER_RUN_MONTHS)
    return rows.withColumn("window_start", F.add_months("run_date", -months))


def extract_weather(
    spark: SparkSession, readings: DataFrame, stations: DataFrame, labels: DataFrame, runs: list[dt.date], store: LayerStore,
    earlier: dt.date | None = None,
) -> DataFrame:
    """Land the snapshots of ``runs`` and load them into the cleaned and transformed layers.

    Each snapshot holds the listed stations' readings in the run's window (see
    ``weather_windows``), its ends included, as the newest batch gives them. All are
    taken in one pass. A run that landed before gets its snapshot replaced and
    loaded again. ``earlier`` is the date of a snapshot from before the store was
    kept. Returns a row per run with the rows landed and loaded.
    """
    feed, store = "weather_readings", store.new_run()
    known = [dt.date.fromisoformat(row.unit) for row in store.committed(f"raw/{feed}").collect()]
    windows = weather_windows(spark, runs, [*known, earlier] if earlier else known)
    names = [run.isoformat() for run in sorted(runs)]

    listed = stations.select("station_id").distinct()
    current = weather.current_readings(readings).drop("batch").join(listed, "station_id", "left_semi")
    # Runs meet the readings of their months, so no reading meets them all.
    months = F.explode(F.sequence(month_start("window_start"), month_start("run_date"), F.expr("interval 1 month")))
    inside = current.withColumn("month", month_start("time")).join(windows.withColumn("month", months), "month")
    snapshots = inside.where("time BETWEEN window_start AND run_date")
    snapshots = snapshots.select(format_date("run_date").alias("batch"), "station_id", "time", *weather.READING_COLUMNS)
    store.land(snapshots, feed, names)

    rows = store.landed(feed, snapshots.schema).where(F.col("batch").isin(names))
    loaded = loads.load_weather_rows(rows, stations, labels, store, again=names)
    counts = store.latest(f"raw/{feed}").select(F.col("unit").alias("batch"), F.col("counts")["rows"].alias("extracted_rows"))
    report = windows.withColumn("batch", format_date("run_date")).join(counts, "batch").join(loaded, "batch", "left")
    return report.select("run_date", "window_start", "extracted_rows", "cleaned_rows", "monthly_rows").fillna(0)


# Jobs over a folder of raw tables, whose readings stand for the weather service.


def _extract(spark: SparkSession, root: str, store: LayerStore, last_only: bool = False) -> DataFrame:
    tables = [read_table(spark, root, name) for name in ("weather_readings", "weather_stations", "code_labels")]
    runs = sorted(row.run for row in tables[0].select(weather.run_date().alias("run")).distinct().collect() if row.run)
    return extract_weather(spark, *tables, runs[-1:] if last_only else runs, store, runs[0] if last_only and runs else None)


def weather_extract_runs(spark: SparkSession, root: str) -> DataFrame:
    """Replay all runs in a new store. The run dates are those that batch names start with."""
    return _extract(spark, root, LayerStore(spark, work_dir(spark, "weather-runs")))


def weather_extract_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The latest run's snapshot, landed in a new store and loaded; the first run's was landed before."""
    store = LayerStore(spark, work_dir(spark, "weather-snapshot"))
    _extract(spark, root, store, last_only=True)
    readings = read_table(spark, root, "weather_readings").select("batch", "station_id", "time", *weather.READING_COLUMNS)
    return store.landed("weather_readings", readings.schema)


# The counts of the replay stated in SQL over the raw tables, used to test it.

EXTRACT_RUNS_SQL = f"""
WITH runs AS (
  SELECT DISTINCT TRY_CAST(regexp_extract(batch, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})_', 1) AS DATE) AS run_date FROM weather_readings),
w AS (
  SELECT run_date, CAST(run_date - to_months(CASE WHEN run_date = (SELECT min(run_date) FROM runs) THEN 60 ELSE 3 END) AS DATE) AS window_start
  FROM runs WHERE run_date IS NOT NULL),
snap AS (
  SELECT w.run_date, r.* FROM ({weather.CURRENT_READINGS_SQL}) r JOIN w ON r.time BETWEEN w.window_start AND w.run_date
  WHERE r.station_id IN (SELECT station_id FROM weather_stations)),
copies AS (SELECT station_id, count(*) AS n FROM (SELECT DISTINCT station_id, region_name, state FROM ({weather.STATION_INFO_SQL})) GROUP BY ALL),
cells AS (UNPIVOT snap ON tavg, tmin, tmax, prcp, wspd, pres, tsun INTO NAME indicator VALUE value)
SELECT run_date, window_start,
       (SELECT count(*) FROM snap s WHERE s.run_date = w.run_date) AS extracted_rows,
       CAST((SELECT coalesce(sum(n), 0) FROM snap s JOIN copies USING (station_id) WHERE s.run_date = w.run_date) AS BIGINT) AS cleaned_rows,
       (SELECT count(DISTINCT (time, indicator)) FROM cells c WHERE c.run_date = w.run_date) AS monthly_rows
FROM w
"""
