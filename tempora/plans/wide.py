"""Each feed's whole history as one wide table: a row per unit and date, a column per series.

Batches hold different series, and a series can go by a label that another one
has too. A table's list of columns is therefore kept beside it: publishing again
leaves every column where it was, with nulls if its series is gone, and adds new
series at the end, so readers of the table never lose or mix up a column.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.operators.reshape import column_names, conform, to_long, to_wide
from tempora.plans import economic, industry, market
from tempora.plans.catalog import create_table
from tempora.session import work_dir
from tempora.sources.layers import LayerStore

DATABASE = "wide_feeds"
LISTING = "series string, column_name string, position int"


class Feed(NamedTuple):
    """A job with one row per unit, date and series, and what its columns are called."""

    job: Callable[[SparkSession, str], DataFrame]
    unit: str
    date: str
    series: str
    name: str
    value: str


FEEDS = {
    "economic": Feed(economic.economic_series_labelled, "batch", "obs_date", "series_id", "series_name", "value"),
    "market": Feed(market.market_monthly_first, "batch", "date", "ticker", "ticker_name", "mid"),
    "industry": Feed(industry.industry_series_transformed, "file_path", "date", "series", "series", "value"),
}


def publish_wide(store: LayerStore, name: str, feed: Feed, rows: DataFrame, database: str = DATABASE) -> tuple[DataFrame, DataFrame]:
    """Write ``rows`` as the feed's wide table; returns the table and its list of columns.

    NaN becomes null. The list of series, which is as long as the table is wide,
    passes through the driver; rows don't. The table and its list get new
    folders and count once both are committed, so a stop leaves those before.
    """
    spark, store, key = store.spark, store.new_run(), f"wide/{name}"
    before = store.latest(key).orderBy(F.desc("committed_at"), "unit").first()
    listed = f"{store.root}/wide_columns/{name}"
    known = [] if before is None else [(r.series, r.column_name) for r in spark.read.schema(LISTING).parquet(f"{listed}/{before.unit}").orderBy("position").collect()]

    # Read twice, for its series and for its cells, so it is computed once.
    path = f"{work_dir(spark, 'wide')}/{name}"
    value = F.when(~F.isnan(feed.value), F.col(feed.value)).alias("value")
    cells = rows.select(F.col(feed.unit).alias("unit"), F.col(feed.date).alias("day"), F.col(feed.series).alias("series"), F.col(feed.name).alias("name"), value)
    cells.write.parquet(path)
    cells = spark.read.schema(cells.schema).parquet(path)
    found = sorted(tuple(r) for r in cells.where("series IS NOT NULL").groupBy("series").agg(F.min("name")).collect())

    index, old = [feed.unit, feed.date], {series for series, _ in known}
    new = [pair for pair in found if pair[0] not in old]
    columns = known + [(series, column) for (series, _), column in zip(new, column_names(new, [*index, *(c for _, c in known)]), strict=True)]
    names = dict(columns)
    wide = to_wide(cells, ["unit", "day"], "series", "value", [series for series, _ in found]).toDF(*index, *(names[series] for series, _ in found))
    fields = [T.StructField(feed.unit, T.StringType()), T.StructField(feed.date, T.DateType())]
    schema = T.StructType(fields + [T.StructField(column, T.DoubleType()) for _, column in columns])
    table = f"{store.root}/wide/{name}/{store.run_id}"
    conform(wide, schema).write.parquet(table)
    listing = spark.createDataFrame([(*pair, n) for n, pair in enumerate(columns)], LISTING)
    listing.coalesce(1).write.parquet(f"{listed}/{store.run_id}")
    store.commit(key, [{"unit": store.run_id, "columns": len(columns)}])

    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    create_table(spark, f"{database}.{name}", schema, table)
    return spark.read.schema(schema).parquet(table), spark.read.schema(LISTING).parquet(f"{listed}/{store.run_id}")


def column_stock(table: DataFrame, columns: DataFrame, date: str) -> DataFrame:
    """Values and their first and last date for each column of a wide table."""
    names = table.columns[2:]
    if not names:
        return columns.select("series", "column_name", F.lit(0).cast("long").alias("value_count"), *(F.lit(None).cast("date").alias(c) for c in ("first_date", "last_date")))
    quoted = ["`" + name.replace("`", "``") + "`" for name in names]
    cells = to_long(table, [date], quoted, "column_name", "cell").where("cell IS NOT NULL")
    stock = cells.groupBy("column_name").agg(F.count(F.lit(1)).alias("values"), F.min(date).alias("first_date"), F.max(date).alias("last_date"))
    value_count = F.coalesce("values", F.lit(0)).alias("value_count")
    return columns.join(stock, "column_name", "left").select("series", "column_name", value_count, "first_date", "last_date")


def wide_feed_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publish the wide tables of all feeds in a new store and describe their columns."""
    store = LayerStore(spark, work_dir(spark, "wide-tables"))
    parts = []
    for name, feed in FEEDS.items():
        table, columns = publish_wide(store, name, feed, feed.job(spark, root))
        parts.append(column_stock(table, columns, feed.date).select(F.lit(name).alias("feed"), "*"))
    return reduce(DataFrame.unionByName, parts)


# The description of the columns stated in SQL over the raw tables, used to test it.

COLUMN_STOCK_SQL = f"""
WITH cells AS (
  SELECT 'economic' AS feed, series_id AS series, series_name AS name, obs_date AS date, value FROM ({economic.LABELLED_SERIES_SQL})
  UNION ALL SELECT 'market', ticker, ticker_name, date, mid FROM ({market.MONTHLY_FIRST_SQL})
  UNION ALL SELECT 'industry', series, series, date, value FROM ({industry.TRANSFORMED_SERIES_SQL})),
stock AS (
  SELECT feed, series, min(name) AS name, count(value) FILTER (NOT isnan(value)) AS value_count,
         min(date) FILTER (value IS NOT NULL AND NOT isnan(value)) AS first_date,
         max(date) FILTER (value IS NOT NULL AND NOT isnan(value)) AS last_date
  FROM cells WHERE series IS NOT NULL GROUP BY feed, series)
SELECT feed, series,
       CASE WHEN count(*) OVER (PARTITION BY feed, lower(name)) = 1 AND lower(name) NOT IN ('batch', 'file_path', 'date', 'obs_date')
            THEN name ELSE name || ' (' || series || ')' END AS column_name,
       value_count, CAST(first_date AS DATE) AS first_date, CAST(last_date AS DATE) AS last_date
FROM stock
"""
