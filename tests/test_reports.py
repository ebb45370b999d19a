"""Leading indicators, released batches and published tables."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tempora.plans import catalog, leads, loads
from tempora.session import work_dir
from tempora.sources.layers import LayerStore


def slow_leads(rows):
    values = {}
    for date, name, value in rows:
        if value is not None and math.isfinite(value):
            values.setdefault(name, {})[date.year * 12 + date.month] = value
    out = {}
    for target in (n for n in values if n.startswith("econ_")):
        for other in values.keys() - {target}:
            for lag in range(13):
                pairs = [(v, values[target][m + lag]) for m, v in values[other].items() if m + lag in values[target]]
                if len(pairs) >= 12:
                    a, b = np.array(pairs).T
                    flat = (a == a[0]).all() or (b == b[0]).all()
                    out[target, other, lag] = (len(pairs), None if flat else float(np.corrcoef(a, b)[0, 1]))
    return out


@pytest.mark.parametrize("block", [leads.BLOCK, 2])
def test_leading_indicators_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(leads, "BLOCK", block)
    rng = random.Random(4)
    months = [dt.date(y, m, 1) for y in range(2018, 2021) for m in range(1, 13)]
    names = ["econ_a", "econ_b", "econ_flat", "price_x", "web_y", "web_big", "web_short", "trends_z"]
    scale = {"web_big": 1e100, "econ_b": 1e-9}
    rows = [(d, n, 5.0 if n == "econ_flat" else rng.gauss(10, 1) * scale.get(n, 1)) for n in names for d in months if rng.random() < 0.8]
    rows = [r for r in rows if r[1] != "web_short" or r[0].year == 2018] + [(months[0], "price_nan", float("nan")), (months[1], "web_inf", math.inf), (months[1], "econ_null", None)]
    got = leads.leading(spark.createDataFrame(rows, "date date, indicator string, value double")).collect()
    found = {(r.target, r.indicator, r.lag): (r.months, r.correlation) for r in got}
    want = slow_leads(rows)
    assert found.keys() == want.keys() and len(got) == len(found) > 200
    for key, (count, value) in want.items():
        assert found[key][0] == count and (found[key][1] == value is None or math.isclose(found[key][1], value, abs_tol=1e-9)), key


def test_leading_indicators_of_an_empty_panel(spark):
    assert leads.leading(spark.createDataFrame([], "date date, indicator string, value double")).count() == 0


def test_published_tables_hold_every_output_and_stay_the_same(spark, odd):
    store = LayerStore(spark, work_dir(spark, "test-published"))
    loads.refresh_all(spark, odd, store)
    names = catalog.publish_tables(spark, odd, store, "test_published")
    counts = {name: spark.table(f"test_published.{name}").count() for name in names}
    complete = store.latest("web_metrics").select("unit")
    for name, (job, _) in catalog.OUTPUTS.items():
        want = job(spark, odd)
        if name.startswith("web_"):
            want = want.join(complete, F.col("batch") == F.col("unit"), "left_semi")
        assert counts[name] == want.count(), name
        assert set(want.columns) <= set(spark.table(f"test_published.{name}").columns), name
    assert len(names) == 18 and min(counts.values()) > 0
    catalog.publish_tables(spark, odd, store, "test_published")
    other = spark.newSession()
    assert {name: other.table(f"test_published.{name}").count() for name in names} == counts


def test_published_layers_show_units_committed_since(spark):
    """Made up for the test: two batches of one row, of which the second comes after the layer was published."""
    store = LayerStore(spark, work_dir(spark, "test-since"))
    spark.sql("CREATE DATABASE IF NOT EXISTS test_published")
    for n in (1, 2):
        run = store.new_run()
        run.write_partitioned(spark.createDataFrame([(f"b{n}", n)], "batch string, value long"), "cleaned", "feed")
        if n == 2:
            assert spark.table("test_published.since").count() == 1
        run.commit("feed", [{"unit": f"b{n}"}])
        if n == 1:
            catalog.publish_layer(store, "test_published.since", catalog.Layer("cleaned", "feed"), lambda: None)
    assert spark.table("test_published.since").count() == 2
