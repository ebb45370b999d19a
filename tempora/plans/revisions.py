"""How feeds change from batch to batch, and how regular their series are.

Backtests need the values that were known at the time, and wide tables change
their columns whenever a series comes or goes. Both follow from comparing each
batch with the one before it. Every window here runs over the batches or the
distinct dates of one series, never over repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.functions.dates import YMD, parse_date
from tempora.functions.values import nan_to_null
from tempora.plans import forecast
from tempora.sources.tables import read_table

ROLLING_DAYS = 7


def value_history(obs: DataFrame) -> DataFrame:
    """One row per cell and unbroken run of batches that give it the same value."""
    cell = ["series_id", "obs_date"]
    versions = obs.groupBy(*cell, "batch").agg(F.max(nan_to_null("value")).alias("value"))
    by_batch = Window.partitionBy(*cell).orderBy("batch")
    place = F.row_number().over(by_batch)
    runs = versions.select(
        "*",
        place.alias("place"),
        F.count(F.lit(1)).over(Window.partitionBy(*cell)).alias("batches"),
        ((place == 1) | ~F.col("value").eqNullSafe(F.lag("value").over(by_batch))).alias("changed"),
    ).where("changed")
    after = F.coalesce(F.lead("place").over(by_batch), F.col("batches") + 1)
    return runs.select(
        *cell, F.col("batch").alias("from_batch"), F.lead("batch").over(by_batch).alias("to_batch"), "value",
        (after - F.col("place")).cast("bigint").alias("versions"),
    )


def frequency_profile(obs: DataFrame) -> DataFrame:
    """Observation frequency per batch and series, from the median gap between its dates."""
    series = ["batch", "series_id"]
    dates = obs.select(*series, "obs_date").distinct()
    before = F.lag("obs_date").over(Window.partitionBy(*series).orderBy("obs_date"))
    profile = dates.withColumn("gap", F.date_diff("obs_date", before)).groupBy(*series).agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY gap)").cast("int").alias("median_gap"),
        F.max("gap").alias("max_gap"),
    )
    gap = F.col("median_gap")
    return profile.withColumn(
        "frequency",
        F.when(gap == 1, "daily").when(gap == 7, "weekly").when(gap.between(28, 31), "monthly")
        .when(gap.between(89, 92), "quarterly").when(gap.isNotNull(), "irregular"),
    )


def series_changes(obs: DataFrame, quotes: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Series found in only one of two neighbouring batches of a feed."""
    feeds = [
        ("economic", obs, "series_id"),
        ("market", quotes, "ticker"),
        ("forecast_monthly", forecasts.where(forecast.is_monthly_file()), "variable"),
        ("forecast_quarterly", forecasts.where(forecast.is_quarterly_file()), "variable"),
    ]
    present = None
    for feed, rows, series in feeds:
        part = rows.select(F.lit(feed).alias("feed"), "batch", F.col(series).alias("series")).distinct()
        present = part if present is None else present.unionByName(part)
    in_feed = Window.partitionBy("feed").orderBy("batch")
    batches = present.select("feed", "batch").distinct().select(
        "feed", "batch", F.lag("batch").over(in_feed).alias("before"), F.lead("batch").over(in_feed).alias("after")
    )
    of_series = Window.partitionBy("feed", "series").orderBy("batch")
    added = ~F.col("before").eqNullSafe(F.lag("batch").over(of_series))
    removed = ~F.col("after").eqNullSafe(F.lead("batch").over(of_series))

    def change(found, batch: str, previous: str, name: str):
        entry = F.struct(F.col(batch).alias("batch"), F.col(previous).alias("previous_batch"), F.lit(name).alias("change"))
        return F.when(found & F.col(batch).isNotNull() & F.col(previous).isNotNull(), entry)

    changes = F.array(change(added, "batch", "before", "added"), change(removed, "after", "batch", "removed"))
    rows = present.join(batches, ["feed", "batch"]).select("feed", "series", changes.alias("changes"))
    rows = rows.select("feed", "series", F.explode("changes").alias("c")).where("c IS NOT NULL")
    return rows.select("feed", "c.batch", "c.previous_batch", "series", "c.change")


def vintage_changes(forecasts: DataFrame) -> DataFrame:
    """Change of each forecast (kind, variable, month) from one batch to the next that has it."""
    cell = ["kind", "variable", "date"]

    def rows(kind: str, values: DataFrame) -> DataFrame:
        return values.select(F.lit(kind).alias("kind"), "variable", "date", "batch", "value")

    both = rows("monthly", forecast.monthly(forecasts)).unionByName(rows("quarterly", forecast.quarterly(forecasts)))
    vintages = both.groupBy(*cell, "batch").agg(F.avg(nan_to_null("value")).alias("value"))
    by_batch = Window.partitionBy(*cell).orderBy("batch")
    paired = vintages.select(
        *cell, "batch", F.lag("batch").over(by_batch).alias("previous_batch"), "value",
        F.lag("value").over(by_batch).alias("previous_value"),
    )
    change = F.round(F.col("value") - F.col("previous_value"), 6)
    return paired.where(F.col("previous_batch").isNotNull()).withColumn("change", change)


def report_gaps(cases: DataFrame) -> DataFrame:
    """Days without a case report per batch and province.

    ``stretched_means`` counts the reported days whose mean over seven reports
    spans more than seven days.
    """
    province = ["batch", "country_region", "province_state"]
    days = cases.select(*province, parse_date("report_date", YMD).alias("date"))
    days = days.where("province_state IS NOT NULL AND date IS NOT NULL").distinct()
    in_order = Window.partitionBy(*province).orderBy("date")
    days = days.select(
        *province, "date",
        (F.date_diff("date", F.lag("date").over(in_order)) - 1).alias("missing"),
        F.date_diff("date", F.lag("date", ROLLING_DAYS - 1).over(in_order)).alias("span"),
    )
    return days.groupBy(*province).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("reported_days"),
        F.coalesce(F.sum("missing"), F.lit(0)).alias("missing_days"),
        F.coalesce(F.max("missing"), F.lit(0)).cast("bigint").alias("longest_gap"),
        F.count_if(F.coalesce(F.col("span") > ROLLING_DAYS - 1, F.lit(False))).alias("stretched_means"),
    )


# Jobs over a folder of raw tables.


def econ_value_history(spark: SparkSession, root: str) -> DataFrame:
    return value_history(read_table(spark, root, "econ_observations"))


def econ_frequency_profile(spark: SparkSession, root: str) -> DataFrame:
    return frequency_profile(read_table(spark, root, "econ_observations"))


def feed_series_changes(spark: SparkSession, root: str) -> DataFrame:
    return series_changes(*(read_table(spark, root, name) for name in ("econ_observations", "price_quotes", "forecast_values")))


def forecast_vintage_diff(spark: SparkSession, root: str) -> DataFrame:
    return vintage_changes(read_table(spark, root, "forecast_values"))


def pandemic_state_gaps(spark: SparkSession, root: str) -> DataFrame:
    return report_gaps(read_table(spark, root, "case_reports"))


# The same results stated in SQL over the raw tables, used to test the jobs.

VALUE_HISTORY_SQL = """
WITH v AS (
  SELECT series_id, obs_date, batch, max(value) FILTER (WHERE NOT isnan(value)) AS value
  FROM econ_observations GROUP BY ALL),
marked AS (
  SELECT *, row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w AS changed
  FROM v WINDOW w AS (PARTITION BY series_id, obs_date ORDER BY batch)),
numbered AS (
  SELECT *, sum(changed::INT) OVER (PARTITION BY series_id, obs_date ORDER BY batch) AS run FROM marked),
runs AS (
  SELECT series_id, obs_date, run, min(batch) AS from_batch, any_value(value) AS value, count(*) AS versions
  FROM numbered GROUP BY series_id, obs_date, run)
SELECT series_id, obs_date, from_batch, value, versions,
       lead(from_batch) OVER (PARTITION BY series_id, obs_date ORDER BY run) AS to_batch
FROM runs
"""

FREQUENCY_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT batch, series_id, obs_date FROM econ_observations),
g AS (
  SELECT *, obs_date - lag(obs_date) OVER w AS gap, row_number() OVER w AS place
  FROM d WINDOW w AS (PARTITION BY batch, series_id ORDER BY obs_date)),
s AS (
  SELECT batch, series_id, count(*) AS observations, min(obs_date) AS first_date, max(obs_date) AS last_date,
         list_sort(list(gap) FILTER (WHERE gap IS NOT NULL)) AS gaps
  FROM g GROUP BY ALL),
m AS (SELECT * EXCLUDE (gaps), gaps[(len(gaps) + 1) // 2] AS median_gap, gaps[-1] AS max_gap FROM s)
SELECT *, CASE WHEN median_gap = 1 THEN 'daily' WHEN median_gap = 7 THEN 'weekly'
               WHEN median_gap BETWEEN 28 AND 31 THEN 'monthly' WHEN median_gap BETWEEN 89 AND 92 THEN 'quarterly'
               WHEN median_gap IS NOT NULL THEN 'irregular' END AS frequency
FROM m
"""

SERIES_CHANGES_SQL = """
WITH p AS (
  SELECT DISTINCT 'economic' AS feed, batch, series_id AS series FROM econ_observations
  UNION SELECT 'market', batch, ticker FROM price_quotes
  UNION SELECT 'forecast_monthly', batch, variable FROM forecast_values
        WHERE contains(file_path, 'forecast/') AND NOT contains(file_path, 'forecast_quarterly')
  UNION SELECT 'forecast_quarterly', batch, variable FROM forecast_values WHERE contains(file_path, 'forecast_quarterly')),
b AS (
  SELECT feed, batch, lag(batch) OVER (PARTITION BY feed ORDER BY batch) AS previous_batch
  FROM (SELECT DISTINCT feed, batch FROM p))
SELECT b.feed, b.batch, b.previous_batch, p.series, 'added' AS change
FROM b JOIN p USING (feed, batch)
WHERE previous_batch IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM p q WHERE q.feed = b.feed AND q.batch = b.previous_batch AND q.series = p.series)
UNION ALL
SELECT b.feed, b.batch, b.previous_batch, p.series, 'removed'
FROM b JOIN p ON p.feed = b.feed AND p.batch = b.previous_batch
WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.feed = b.feed AND q.batch = b.batch AND q.series = p.series)
"""

VINTAGE_CHANGES_SQL = f"""
WITH r AS (
  SELECT 'monthly' AS kind, variable, date, batch, value FROM ({forecast.MONTHLY_FORECAST_SQL})
  UNION ALL SELECT 'quarterly', variable, date, batch, value FROM ({forecast.QUARTERLY_FORECAST_SQL})),
v AS (SELECT kind, variable, date, batch, avg(value) FILTER (WHERE NOT isnan(value)) AS value FROM r GROUP BY ALL),
p AS (
  SELECT *, lag(batch) OVER w AS previous_batch, lag(value) OVER w AS previous_value
  FROM v WINDOW w AS (PARTITION BY kind, variable, date ORDER BY batch))
SELECT *, round(value - previous_value, 6) AS change FROM p WHERE previous_batch IS NOT NULL
"""

REPORT_GAPS_SQL = """
WITH d AS (
  SELECT DISTINCT batch, country_region, province_state, CAST(try_strptime(report_date, '%Y-%m-%d') AS DATE) AS date
  FROM case_reports WHERE province_state IS NOT NULL),
n AS (
  SELECT *, date - lag(date) OVER w - 1 AS missing, date - lag(date, 6) OVER w AS span
  FROM d WHERE date IS NOT NULL WINDOW w AS (PARTITION BY batch, country_region, province_state ORDER BY date))
SELECT batch, country_region, province_state, min(date) AS first_date, max(date) AS last_date,
       count(*) AS reported_days, max(date) - min(date) + 1 - count(*) AS missing_days,
       coalesce(max(missing), 0) AS longest_gap, count(*) FILTER (WHERE span > 6) AS stretched_means
FROM n GROUP BY ALL
"""
