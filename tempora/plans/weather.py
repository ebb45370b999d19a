"""Weather: station readings, their regions, and monthly statistics.

Readings arrive as snapshots (one batch per extract run) of monthly station
values. Work happens in long form, one row per (batch, station, month,
indicator), so the station x month matrix never exists; the transformed
layer is widened to ``Avg_/Min_/Max_<indicator>`` columns only when written.
Station ids are text on both sides of every join, so leading zeros matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.functions.dates import months_before
from tempora.operators.joins import label_lookup
from tempora.sources.tables import read_table

# Indicators summarised across stations, in the feed's column order.
STAT_INDICATORS = ["tavg", "tmin", "tmax", "prcp", "wspd", "pres", "tsun"]
# Every reading column, including gusts, which pass through the statistics.
READING_COLUMNS = ["tavg", "tmin", "tmax", "prcp", "wspd", "pres", "tsun", "wpgt"]

# Lookback of an extract: the first run takes five years, later runs the
# last three months.
FIRST_RUN_MONTHS = 60
LATER_RUN_MONTHS = 3


def to_long(readings: DataFrame, indicators: list[str] = READING_COLUMNS) -> DataFrame:
    """One row per reading and indicator; NULL cells stay as rows."""
    return readings.unpivot(
        ["batch", "station_id", "time"], indicators, "indicator", "value"
    )


def station_means(readings: DataFrame) -> DataFrame:
    """Repeated readings collapse to their mean per station, month, indicator.

    All indicators of a station and month are grouped as one row and parted
    afterwards, so a task holds a seventh of the groups.
    """
    cells = [F.struct(F.lit(i).alias("indicator"), F.avg(i).alias("value"), F.count(i).alias("n")) for i in STAT_INDICATORS]
    means = readings.groupBy("batch", "station_id", "time").agg(F.array(*cells).alias("cells"))
    return means.select("batch", "station_id", "time", F.inline("cells")).where("n > 0")


def monthly_stats(readings: DataFrame) -> DataFrame:
    """Average, minimum and maximum across stations per batch, month, indicator."""
    return (
        station_means(readings)
        .groupBy("batch", F.col("time").alias("date"), "indicator")
        .agg(
            F.avg("value").alias("avg_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def station_info(stations: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct (station, region code) with state and region names, exact codes."""
    states = label_lookup(labels, "state").select(F.col("code").alias("__s_code"), F.col("label").alias("state"))
    regions = label_lookup(labels, "region").select(
        F.col("code").alias("__r_code"), F.col("label").alias("region_name")
    )
    pairs = stations.select("station_id", "region").distinct()
    return (
        pairs.join(states, F.col("region") == F.col("__s_code"), "left")
        .join(regions, F.col("region") == F.col("__r_code"), "left")
        .select("station_id", "region", "state", "region_name")
    )


def cleaned(readings: DataFrame, stations: DataFrame, labels: DataFrame) -> DataFrame:
    """Every reading (repeats kept) with its station's region and state names."""
    info = (
        station_info(stations, labels)
        .select(
            F.col("station_id").alias("__sid"),
            F.col("region_name").alias("region"),
            "state",
        )
        .distinct()
    )
    return readings.join(info, F.col("station_id") == F.col("__sid"), "left").select(
        "batch", "station_id", "time", *READING_COLUMNS, "region", "state"
    )


def region_stats(cleaned_rows: DataFrame) -> DataFrame:
    """Mean, minimum and maximum per batch, region, month and reading column."""
    return (
        cleaned_rows.where(F.col("region").isNotNull())
        .unpivot(["batch", "region", "time"], READING_COLUMNS, "indicator", "value")
        .where(F.col("value").isNotNull())
        .groupBy("batch", "region", "time", "indicator")
        .agg(
            F.avg("value").alias("avg_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def indicator_coverage(readings: DataFrame) -> DataFrame:
    """Stations reporting each indicator per batch and month, against those listed."""
    return (
        to_long(readings)
        .groupBy("batch", "time", "indicator")
        .agg(
            F.count_distinct(F.when(F.col("value").isNotNull(), F.col("station_id"))).alias("stations"),
            F.count_distinct("station_id").alias("listed"),
        )
    )


def unlisted_stations(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations with readings but no entry in the station list."""
    listed = stations.select("station_id").distinct()
    return (
        readings.join(listed, "station_id", "left_anti")
        .groupBy("batch", "station_id")
        .agg(F.count(F.lit(1)).alias("readings"))
    )


def listed_twice(stations: DataFrame) -> DataFrame:
    """Station ids listed more than once, and how many distinct listings they have."""
    return (
        stations.groupBy("station_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct("station_name", "region", "elevation")).alias("listings"),
        )
        .where(F.col("copies") > 1)
    )


def run_date(batch: Column | str = "batch") -> Column:
    """The run date a batch name starts with, before a ``_``; null for a name without one."""
    b = F.col(batch) if isinstance(batch, str) else batch
    return F.when(b.contains("_"), F.try_to_timestamp(F.substring_index(b, "_", 1), F.lit("yyyy-MM-dd")).cast("date"))


def lookback_start(runs: DataFrame, readings: DataFrame) -> DataFrame:
    """Extract window start for each ``as_of``: 60 months back on a first run, else 3."""
    earliest = readings.select(F.min(run_date()).alias("m")).scalar()
    first = F.coalesce(~(earliest < F.col("as_of")), F.lit(True))
    return runs.select(
        "as_of",
        F.when(first, months_before("as_of", FIRST_RUN_MONTHS))
        .otherwise(months_before("as_of", LATER_RUN_MONTHS))
        .alias("start"),
        first.alias("first_run"),
    )


def current_readings(readings: DataFrame) -> DataFrame:
    """One reading per (station, month): the row of the latest batch.

    Should a batch hold two different readings for one station and month,
    the greatest one (compared column by column) is kept, so the choice does
    not depend on how the batch was split into files.
    """
    best = readings.groupBy("station_id", "time").agg(
        F.max(F.struct("batch", *READING_COLUMNS)).alias("__best")
    )
    return best.select("station_id", "time", *[F.col(f"__best.{c}").alias(c) for c in ["batch", *READING_COLUMNS]])


def anomalies(readings: DataFrame, stations: DataFrame, labels: DataFrame) -> DataFrame:
    """How far each region's weather departed from normal for the time of year.

    A station's normal is its mean over all years of a calendar month; values of
    a single year give none. A region's value and normal are means over the
    stations that have both, so a station that comes or goes shifts neither
    against the other.
    """
    season = Window.partitionBy("station_id", F.month("time"))
    year = F.year("time")
    cells = []
    for name in STAT_INDICATORS:
        value = F.when(~F.isnan(name) & (F.abs(name) != float("inf")), F.col(name))
        present = F.when(value.isNotNull(), year)
        normal = F.when(F.min(present).over(season) < F.max(present).over(season), F.avg(value).over(season))
        cells.append(F.struct(F.lit(name).alias("indicator"), value.alias("value"), normal.alias("normal")))
    seasonal = current_readings(readings).select("station_id", F.col("time").alias("date"), F.array(*cells).alias("cells"))
    by_station = seasonal.select("station_id", "date", F.inline("cells"))
    regions = station_info(stations, labels).where(F.col("region_name").isNotNull())
    regions = regions.select("station_id", F.col("region_name").alias("region")).distinct()
    means = (
        by_station.where(F.col("value").isNotNull() & F.col("normal").isNotNull())
        .join(regions, "station_id")
        .groupBy("region", "date", "indicator")
        .agg(F.count(F.lit(1)).alias("stations"), F.avg("value").alias("value"), F.avg("normal").alias("normal"))
    )
    # Means of one-decimal readings often end in an exact half, which the order of summing must not decide.
    return means.withColumn("anomaly", F.round(F.round(F.col("value") - F.col("normal"), 10), 6))


# Jobs over a folder of raw tables.


def weather_long_readings(spark: SparkSession, root: str) -> DataFrame:
    return to_long(read_table(spark, root, "weather_readings"))


def weather_station_duplicates_mean(spark: SparkSession, root: str) -> DataFrame:
    return station_means(read_table(spark, root, "weather_readings"))


def weather_monthly_stats(spark: SparkSession, root: str) -> DataFrame:
    return monthly_stats(read_table(spark, root, "weather_readings"))


def station_region_lookup(spark: SparkSession, root: str) -> DataFrame:
    return station_info(read_table(spark, root, "weather_stations"), read_table(spark, root, "code_labels"))


def weather_cleaned(spark: SparkSession, root: str) -> DataFrame:
    return cleaned(
        read_table(spark, root, "weather_readings"),
        read_table(spark, root, "weather_stations"),
        read_table(spark, root, "code_labels"),
    )


def weather_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return anomalies(
        read_table(spark, root, "weather_readings"),
        read_table(spark, root, "weather_stations"),
        read_table(spark, root, "code_labels"),
    )


def weather_region_stats(spark: SparkSession, root: str) -> DataFrame:
    return region_stats(weather_cleaned(spark, root))


def weather_indicator_coverage(spark: SparkSession, root: str) -> DataFrame:
    return indicator_coverage(read_table(spark, root, "weather_readings"))


def weather_unlisted_stations(spark: SparkSession, root: str) -> DataFrame:
    return unlisted_stations(read_table(spark, root, "weather_readings"), read_table(spark, root, "weather_stations"))


def stations_listed_twice(spark: SparkSession, root: str) -> DataFrame:
    return listed_twice(read_table(spark, root, "weather_stations"))


def weather_lookback_start(spark: SparkSession, root: str) -> DataFrame:
    """Window starts for a run list made of the run dates of the given snapshots."""
    readings = read_table(spark, root, "weather_readings")
    runs = readings.select(run_date().alias("as_of")).where("as_of IS NOT NULL").distinct()
    return lookback_start(runs, readings)


def weather_current_readings(spark: SparkSession, root: str) -> DataFrame:
    return current_readings(read_table(spark, root, "weather_readings"))


def wide_monthly_stats(stats: DataFrame, indicators: list[str] | None = None) -> DataFrame:
    """``Date`` plus ``Avg_/Min_/Max_<indicator>`` columns, for the written layer.

    An indicator without any value has no columns. ``indicators`` lists the
    ones present when the caller already knows them.
    """
    if indicators is None:
        indicators = [r[0] for r in stats.select("indicator").distinct().collect()]
    order = [i for i in STAT_INDICATORS if i in indicators]
    index = [c for c in ("batch", "date") if c in stats.columns]
    wide = stats.groupBy(*index).pivot("indicator", order).agg(
        F.first("avg_value").alias("Avg"), F.first("min_value").alias("Min"), F.first("max_value").alias("Max")
    )
    cols = [F.col(c) for c in index if c != "date"] + [F.col("date").alias("Date")]
    for stat in ("Avg", "Min", "Max"):
        cols += [F.col(f"{i}_{stat}").alias(f"{stat}_{i}") for i in order]
    return wide.select(*cols)


def monthly_stats_cells(stats: DataFrame) -> DataFrame:
    """``batch``, ``Date``, ``column`` and ``value``: the cells of the wide table."""
    wide = wide_monthly_stats(stats, STAT_INDICATORS)
    return wide.unpivot(["batch", "Date"], wide.columns[2:], "column", "value")


def monthly_stats_columns(indicators: list[str]) -> list[tuple[str, str]]:
    """The wide table's columns for these indicators, each with itself as its key."""
    names = [f"{stat}_{i}" for stat in ("Avg", "Min", "Max") for i in STAT_INDICATORS if i in indicators]
    return list(zip(names, names, strict=True))


# The same results stated in SQL over the raw tables, used to test the jobs.

_LONG8 = "SELECT * FROM weather_readings UNPIVOT INCLUDE NULLS (value FOR indicator IN (tavg, tmin, tmax, prcp, wspd, pres, tsun, wpgt))"
_LONG7 = "UNPIVOT weather_readings ON tavg, tmin, tmax, prcp, wspd, pres, tsun INTO NAME indicator VALUE value"

LONG_READINGS_SQL = f"SELECT batch, station_id, time, indicator, value FROM ({_LONG8})"

STATION_MEANS_SQL = f"""
SELECT batch, station_id, time, indicator, avg(value) AS value, count(value) AS n
FROM ({_LONG7}) WHERE value IS NOT NULL GROUP BY ALL
"""

MONTHLY_STATS_SQL = f"""
SELECT batch, time AS date, indicator, avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM ({STATION_MEANS_SQL}) GROUP BY ALL
"""

STATION_INFO_SQL = """
SELECT p.station_id, p.region, s.label AS state, r.label AS region_name
FROM (SELECT DISTINCT station_id, region FROM weather_stations) p
LEFT JOIN (SELECT code, label FROM code_labels WHERE namespace = 'state') s ON s.code = p.region
LEFT JOIN (SELECT code, label FROM code_labels WHERE namespace = 'region') r ON r.code = p.region
"""

CLEANED_READINGS_SQL = f"""
SELECT w.batch, w.station_id, w.time, w.tavg, w.tmin, w.tmax, w.prcp, w.wspd, w.pres, w.tsun, w.wpgt,
       i.region_name AS region, i.state
FROM weather_readings w
LEFT JOIN (SELECT DISTINCT station_id, region_name, state FROM ({STATION_INFO_SQL})) i USING (station_id)
"""

REGION_STATS_SQL = f"""
SELECT batch, region, time, indicator, avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM (UNPIVOT (SELECT * FROM ({CLEANED_READINGS_SQL}) WHERE region IS NOT NULL)
      ON tavg, tmin, tmax, prcp, wspd, pres, tsun, wpgt INTO NAME indicator VALUE value)
GROUP BY ALL
"""

INDICATOR_COVERAGE_SQL = f"""
SELECT batch, time, indicator,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN station_id END) AS stations,
       count(DISTINCT station_id) AS listed
FROM ({_LONG8}) GROUP BY ALL
"""

UNLISTED_STATIONS_SQL = """
SELECT batch, station_id, count(*) AS readings FROM weather_readings
WHERE station_id NOT IN (SELECT station_id FROM weather_stations) GROUP BY ALL
"""

LISTED_TWICE_SQL = """
SELECT station_id, count(*) AS copies, count(DISTINCT (station_name, region, elevation)) AS listings
FROM weather_stations GROUP BY station_id HAVING count(*) > 1
"""

LOOKBACK_START_SQL = """
WITH runs AS (SELECT DISTINCT CAST(split_part(batch, '_', 1) AS DATE) AS as_of FROM weather_readings),
e AS (SELECT min(CAST(split_part(batch, '_', 1) AS DATE)) AS m FROM weather_readings)
SELECT as_of,
       CAST(CASE WHEN e.m < as_of THEN as_of - INTERVAL 3 MONTH ELSE as_of - INTERVAL 60 MONTH END AS DATE) AS start,
       NOT coalesce(e.m < as_of, false) AS first_run
FROM runs, e
"""

CURRENT_READINGS_SQL = """
SELECT station_id, time, batch, tavg, tmin, tmax, prcp, wspd, pres, tsun, wpgt FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, time
                               ORDER BY batch DESC NULLS LAST, tavg DESC NULLS LAST, tmin DESC NULLS LAST,
                                        tmax DESC NULLS LAST, prcp DESC NULLS LAST, wspd DESC NULLS LAST,
                                        pres DESC NULLS LAST, tsun DESC NULLS LAST, wpgt DESC NULLS LAST) AS rn
  FROM weather_readings)
WHERE rn = 1
"""

EXTRACT_SNAPSHOT_SQL = f"""
WITH p AS (SELECT max(CAST(split_part(batch, '_', 1) AS DATE)) AS as_of,
                  min(CAST(split_part(batch, '_', 1) AS DATE)) AS first_run_date FROM weather_readings),
w AS (SELECT CAST(CASE WHEN first_run_date < as_of THEN as_of - INTERVAL 3 MONTH
                       ELSE as_of - INTERVAL 60 MONTH END AS DATE) AS lo, as_of AS hi FROM p)
SELECT strftime(w.hi, '%Y-%m-%d') AS batch, r.* EXCLUDE (batch)
FROM ({CURRENT_READINGS_SQL}) r JOIN w ON r.time BETWEEN w.lo AND w.hi
WHERE r.station_id IN (SELECT station_id FROM weather_stations)
"""

# NaN and infinite readings are no values, so they are taken out before any mean.
ANOMALIES_SQL = f"""
WITH cells AS (
  SELECT * FROM (UNPIVOT (SELECT station_id, time AS date, {", ".join(STAT_INDICATORS)} FROM ({CURRENT_READINGS_SQL}))
                 ON {", ".join(STAT_INDICATORS)} INTO NAME indicator VALUE value) WHERE isfinite(value)),
normals AS (
  SELECT station_id, indicator, month(date) AS month, avg(value) AS normal FROM cells
  GROUP BY ALL HAVING count(DISTINCT year(date)) > 1),
regions AS (SELECT DISTINCT station_id, region_name AS region FROM ({STATION_INFO_SQL}) WHERE region_name IS NOT NULL)
SELECT r.region, c.date, c.indicator, count(*) AS stations, avg(c.value) AS value, avg(n.normal) AS normal,
       round(round(avg(c.value) - avg(n.normal), 10), 6) AS anomaly
FROM cells c JOIN normals n ON n.station_id = c.station_id AND n.indicator = c.indicator AND n.month = month(c.date)
JOIN regions r ON r.station_id = c.station_id
GROUP BY r.region, c.date, c.indicator
"""
