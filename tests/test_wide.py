"""Wide tables with a fixed list of columns."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from oracle import assert_same
from tempora.plans import wide
from tempora.session import work_dir
from tempora.sources.layers import LayerStore


def test_columns_stay_when_series_come_and_go(spark):
    """Made up for the test: labels that clash, NaN, and names with marks of their own."""
    store, feed, day = LayerStore(spark, work_dir(spark, "test-wide")), wide.FEEDS["economic"], dt.date(2021, 1, 1)

    def publish(cells):
        rows = spark.createDataFrame([("u", day, *cell) for cell in cells], "batch string, obs_date date, series_id string, series_name string, value double")
        table, columns = wide.publish_wide(store, "economic", feed, rows, "test_wide")
        assert spark.table("test_wide.economic").columns == table.columns
        stock = {r.series: (r.column_name, r.value_count) for r in wide.column_stock(table, columns, "obs_date").collect()}
        return table.columns, [tuple(r) for r in table.collect()], stock

    columns, rows, stock = publish([("m", "Rate, `x`.y", 1.0), ("n", "Batch", float("nan")), ("o", "Gone", 3.0)])
    assert columns == ["batch", "obs_date", "Rate, `x`.y", "Batch (n)", "Gone"] and rows == [("u", day, 1.0, None, 3.0)]
    assert stock == {"m": ("Rate, `x`.y", 1), "n": ("Batch (n)", 0), "o": ("Gone", 1)}
    columns, rows, stock = publish([("a", "gone", 7.0), ("m", "Renamed", 2.0)])
    assert columns == ["batch", "obs_date", "Rate, `x`.y", "Batch (n)", "Gone", "gone (a)"] and rows == [("u", day, 2.0, None, None, 7.0)]
    assert stock["o"] == ("Gone", 0) and publish([])[1] == []


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_column_stock_equals_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert assert_same(wide.wide_feed_tables(spark, root), root, wide.COLUMN_STOCK_SQL)
