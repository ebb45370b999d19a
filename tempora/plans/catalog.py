"""Publishing of every feed's output as a named table of the session's catalog.

Tables point at the files of a store. With a persistent catalog (such as a Hive
metastore) later sessions read them by name. A layer is published as a view of the
rows that its committed units have in their newest load, so readers never see half a
unit, and see new ones at once; publishing again adds columns that came since.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.plans import economic, forecast, industry, loads, market, pandemic, panel, search, weather, web
from tempora.session import work_dir
from tempora.sources.layers import LayerStore

DATABASE = "indicators"


class Layer(NamedTuple):
    """Where an output lies: its layer and feed, the column that names its units, and whose manifest entries count."""

    layer: str
    feed: str
    unit: str = "batch"
    committed_as: str | None = None


# The job that states each output, and the layer that holds it.
OUTPUTS: dict[str, tuple[Callable[[SparkSession, str], DataFrame], Layer]] = {
    "pandemic_cleaned_daily": (pandemic.pandemic_cleaned_daily, Layer("cleaned", "pandemic")),
    "pandemic_monthly_national": (pandemic.pandemic_monthly_national, Layer("transformed", "pandemic")),
    "economic_series_cleaned": (economic.economic_series_cleaned, Layer("cleaned_long", "econ_observations")),
    "economic_series_labelled": (economic.economic_series_labelled, Layer("transformed_long", "econ_observations")),
    "industry_series_cleaned": (industry.industry_series_cleaned, Layer("cleaned_long", "sheet_cells", "file_path")),
    "industry_series_transformed": (industry.industry_series_transformed, Layer("transformed_long", "sheet_cells", "file_path")),
    "weather_cleaned": (weather.weather_cleaned, Layer("cleaned", "weather_readings")),
    "weather_monthly_stats": (weather.weather_monthly_stats, Layer("transformed_long", "weather_readings")),
    "market_cleaned_daily": (market.market_cleaned_daily, Layer("cleaned_long", "price_quotes")),
    "market_monthly_first": (market.market_monthly_first, Layer("transformed_long", "price_quotes")),
    "forecast_monthly": (forecast.forecast_monthly, Layer("transformed", "forecast_monthly", "file_path", "forecast_values")),
    "forecast_quarterly": (forecast.forecast_quarterly, Layer("transformed", "forecast_quarterly", "file_path", "forecast_values")),
    "web_conversion_cleaned": (web.web_conversion_cleaned, Layer("cleaned", "web_conversion", committed_as="web_metrics")),
    "web_traffic_cleaned": (web.web_traffic_cleaned, Layer("cleaned", "web_traffic", committed_as="web_metrics")),
    "web_traffic_panel": (web.web_traffic_panel, Layer("transformed_long", "web_metrics")),
}


def create_table(spark: SparkSession, table: str, schema: T.StructType, path: str) -> None:
    """Point ``table`` at a folder; an existing table stays if it has the same columns and folder."""
    if spark.catalog.tableExists(table):
        place = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()
        same = [(f.name, f.dataType) for f in spark.table(table).schema] == [(f.name, f.dataType) for f in schema]
        if same and place and place.data_type.split(":")[-1].strip("/") == path.split(":")[-1].strip("/"):
            return
        # The table is external: its files stay.
        spark.sql(f"DROP TABLE {table}")
    columns = ", ".join(f"{_quoted(field.name)} {field.dataType.simpleString()}" for field in schema)
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION {_text(path)}")


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_layer(store: LayerStore, table: str, place: Layer, empty: Callable[[], T.StructType]) -> None:
    """Publish the committed units of a layer; without any, a table without rows of the schema that ``empty`` gives."""
    files = f"{store.layer_path(place.layer, place.feed)}/*"
    rows = store.read_path(files, fmt="parquet")
    if rows is None:
        columns = ", ".join(f"CAST(NULL AS {field.dataType.simpleString()}) AS {_quoted(field.name)}" for field in empty())
        query = f"SELECT {columns} WHERE false"
    else:
        query = f"""
            SELECT {", ".join(_quoted(name) for name in rows.columns if name != "run_id")} FROM parquet.{_quoted(files)} AS written
            LEFT SEMI JOIN (
              SELECT unit, max_by(run_id, struct(committed_at, run_id)) AS run_id FROM parquet.{_quoted(f"{store.manifest_path}/*")}
              WHERE feed = {_text(place.committed_as or place.feed)} GROUP BY unit) AS newest
            ON written.{_quoted(place.unit)} = newest.unit AND written.run_id = newest.run_id"""
    if store.spark.catalog.tableExists(table) and store.spark.catalog.getTable(table).tableType != "VIEW":
        # The table is external: its files stay.
        store.spark.sql(f"DROP TABLE {table}")
    store.spark.sql(f"CREATE OR REPLACE VIEW {table} AS {query}")


def publish_tables(spark: SparkSession, raw_root: str, store: LayerStore, database: str = DATABASE) -> list[str]:
    """Publish all outputs of a store in ``database``; returns their names."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, (job, place) in OUTPUTS.items():
        publish_layer(store, f"{database}.{name}", place, lambda job=job: job(spark, raw_root).schema)
    pooled = {"search_trends_cleaned": "cleaned", "search_trends_monthly": "transformed"}
    newest = store.latest("search_interest").orderBy(F.desc("committed_at")).first()
    for name, layer in pooled.items():
        path = f"{store.layer_path(layer, 'search_interest')}/{newest.run_id}"
        create_table(spark, f"{database}.{name}", store.read_path(path, fmt="parquet").schema, path)
    current = store.current_version("indicator_panel")
    create_table(spark, f"{database}.monthly_indicator_panel", current.schema, store.version_path("indicator_panel"))
    return [*OUTPUTS, *pooled, "monthly_indicator_panel"]


def published_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load all feeds into a new store, publish them and count the rows of every table."""
    store = LayerStore(spark, work_dir(spark, "published"))
    loads.refresh_all(spark, root, store)
    names = publish_tables(spark, root, store)
    counts = [spark.table(f"{DATABASE}.{name}").agg(F.lit(name).alias("output"), F.count(F.lit(1)).alias("rows")) for name in names]
    return reduce(DataFrame.unionByName, counts)
