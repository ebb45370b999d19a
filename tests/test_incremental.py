"""Incremental loads: reruns do nothing, stops resume, committed units stay."""

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tempora.plans import industry, loads
from tempora.session import work_dir
from tempora.sources import wide_files
from tempora.sources.layers import LayerStore
from tempora.sources.tables import read_table


def test_pending_units_from_manifest(spark):
    store = LayerStore(spark, work_dir(spark, "test-pending"))
    units = spark.createDataFrame([("b1", "x"), ("b1", "y"), ("b2", "x")], "batch string, file string")
    store.commit("feed", [{"unit": "b1", "rows": 2}])
    assert store.pending("feed", units, "batch") == ["b2"]


def test_economic_load_rerun_and_resume(spark):
    """Made up for the test: 30 batches, of which every third lacks one of the series."""
    root, day = work_dir(spark, "test-econ"), dt.date(2021, 3, 1)
    rows = [(f"b{n:02}", series, day, float(n)) for n in range(30) for series in "ABC"[: 3 - (n % 3 == 0)]]
    spark.createDataFrame(rows, "batch string, series_id string, obs_date date, value double").write.parquet(f"{root}/econ_observations.parquet")
    spark.createDataFrame([("series", "A", "Alpha")], "namespace string, code string, label string").write.parquet(f"{root}/code_labels.parquet")
    first = LayerStore(spark, f"{root}/store")
    calls, original = [], LayerStore.write_wide

    def failing_write(self, df, layer, *args):
        calls.append(layer)
        if len(calls) > 3:
            raise RuntimeError("stopped")
        return original(self, df, layer, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(LayerStore, "write_wide", failing_write)
        loads.load_economic(spark, root, first, parallelism=1)
    done_before = {r.unit for r in first.committed("econ_observations").collect()}
    assert done_before == {f"b{n:02}" for n in range(0, 30, 3)}

    second = LayerStore(spark, first.root)
    report = {r.batch for r in loads.load_economic(spark, root, second).collect()}
    assert report == {f"b{n:02}" for n in range(30)} - done_before
    assert second.manifest().count() == 30 and loads.load_economic(spark, root, second).count() == 0
    assert second.read_unit("transformed", "econ_observations", "b03").collect() == [(day, 3.0, 3.0)]
    assert second.read_unit("transformed", "econ_observations", "b04").columns == ["obs_date", "Alpha", "B", "C"]


def test_batches_with_columns_of_their_own_share_a_few_jobs(spark, monkeypatch):
    """Made up for the test: 20 batches, each with one series more than the one before and a gap on the second day."""
    root, days = work_dir(spark, "test-columns"), [dt.date(2021, 3, 1), dt.date(2021, 3, 2)]
    rows = [(f"b{n:02}", f"s{k:02}", day, float(k)) for n in range(20) for k in range(n + 1) for day in days[: 1 + (k == 0)]]
    spark.createDataFrame(rows, "batch string, series_id string, obs_date date, value double").write.parquet(f"{root}/econ_observations.parquet")
    spark.createDataFrame([], "namespace string, code string, label string").write.parquet(f"{root}/code_labels.parquet")
    calls, original = [], LayerStore.write_wide
    monkeypatch.setattr(LayerStore, "write_wide", lambda *a: calls.append(a) or original(*a))
    monkeypatch.setattr("tempora.sources.wide_files.CELLS", 7)
    store = LayerStore(spark, f"{root}/store")
    assert loads.load_economic(spark, root, store).count() == 20 and len(calls) <= 2 * loads.PARTS
    for n in (0, 7, 19):
        wide = store.read_unit("cleaned", "econ_observations", f"b{n:02}")
        assert wide.columns == ["obs_date", *(f"s{k:02}" for k in range(n + 1))]
        assert sorted(map(tuple, wide.collect())) == [(days[0], *map(float, range(n + 1))), (days[1], 0.0, *[None] * n)]


@pytest.mark.parametrize("load", [loads.load_web, loads.load_market, loads.load_economic, loads.load_industry])
def test_later_layers_do_not_read_raw_rows_again(spark, sf0001, monkeypatch, load):
    read, original = {}, LayerStore.write_partitioned

    def write(self, rows, layer, *args):
        read[layer] = [path for path in rows.inputFiles() if path.startswith(f"file://{sf0001}/") and "code_labels" not in path]
        return original(self, rows, layer, *args)

    monkeypatch.setattr(LayerStore, "write_partitioned", write)
    assert load(spark, sf0001, LayerStore(spark, work_dir(spark, "test-layers"))).count() > 0
    assert read["transformed_long"] == []


@pytest.mark.parametrize("load", [loads.load_pandemic, loads.load_market, loads.load_economic])
def test_checks_and_layers_share_one_reading_of_raw_rows(spark, sf0001, monkeypatch, load):
    read = []

    def noting(original):
        def write(self, rows, *args):
            read.append([path for path in rows.inputFiles() if path.startswith(f"file://{sf0001}/") and "code_labels" not in path])
            return original(self, rows, *args)
        return write

    for name in ("write_partitioned", "write_quarantine"):
        monkeypatch.setattr(LayerStore, name, noting(getattr(LayerStore, name)))
    assert load(spark, sf0001, LayerStore(spark, work_dir(spark, "test-readings"))).count() > 0
    assert len(read) > 1
    assert not any(read)


def test_files_of_a_layer_do_not_grow_with_its_units(spark):
    """Made up for the test: 60 units of one row, of which the first is loaded again."""
    store = LayerStore(spark, work_dir(spark, "test-units"))
    rows = spark.range(60).selectExpr("concat('u', id) AS unit", "id AS value")
    written = store.write_partitioned(rows, "cleaned", "feed", "unit")
    assert written.count() == 60 and len(written.inputFiles()) <= 8
    store.commit("feed", [{"unit": f"u{n}"} for n in range(60)])

    def first() -> list[int]:
        return [row.value for row in store.read_committed("cleaned", "feed", "unit").where("unit = 'u0'").collect()]

    again = store.new_run()
    again.write_partitioned(rows.where("value = 0").selectExpr("unit", "value + 100 AS value"), "cleaned", "feed", "unit")
    assert first() == [0]
    again.commit("feed", [{"unit": "u0"}])
    assert first() == [100] and store.read_committed("cleaned", "feed", "unit").count() == 60


def test_two_values_for_a_cell_of_a_wide_file_are_refused():
    cells = pa.table({"day": [1, 1], "name": ["a", "a"], "value": [1.0, 2.0]})
    with pytest.raises(ValueError, match="more than one value for column Alpha"):
        list(wide_files.widened(cells, [("a", "Alpha")]))


def test_pandemic_load_leaves_committed_batches(spark, sf001):
    store = LayerStore(spark, work_dir(spark, "test-pandemic"))
    first = loads.load_pandemic(spark, sf001, store).collect()
    assert first
    before = store.read_committed("cleaned", "pandemic").count()
    again = LayerStore(spark, store.root)
    assert loads.load_pandemic(spark, sf001, again).count() == 0
    assert again.read_committed("cleaned", "pandemic").count() == before
    assert sum(r.cleaned_rows for r in first) == before


def test_industry_dictionary_covers_all_committed_sheets(spark, sf001):
    store = LayerStore(spark, work_dir(spark, "test-industry"))
    loads.load_industry(spark, sf001, store).count()
    got = {r.mnemonic: r.description for r in loads.current_industry_dictionary(store).collect()}
    want = {r.mnemonic: r.description for r in industry.industry_dictionary_upsert(spark, sf001).collect()}
    assert got == want


def test_refresh_all_covers_every_unit_once_and_rerun_is_empty(spark, odd):
    root = work_dir(spark, "test-refresh")
    report = loads.refresh_all(spark, odd, LayerStore(spark, root)).collect()
    keys = [(r.feed, r.unit) for r in report]
    assert len(keys) == len(set(keys))
    econ = {r.unit for r in report if r.feed == "econ_observations"}
    assert econ == {r[0] for r in read_table(spark, odd, "econ_observations").select("batch").distinct().collect()}
    sheets = {r.unit for r in report if r.feed == "sheet_cells"}
    assert sheets == {r[0] for r in read_table(spark, odd, "sheet_cells").select("file_path").distinct().collect()}
    assert loads.refresh_all(spark, odd, LayerStore(spark, root)).count() == 0


def economic_tables(spark, root, batches, conflict=()):
    """Made up for the test: two series per batch; batches in ``conflict`` give one cell two values."""
    day = dt.date(2021, 3, 1)
    rows = [(b, s, day, 1.0) for b in batches for s in ("A", "B")] + [(b, "A", day, 2.0) for b in conflict]
    spark.createDataFrame(rows, "batch string, series_id string, obs_date date, value double").write.mode("overwrite").parquet(f"{root}/econ_observations.parquet")
    spark.createDataFrame([("series", "A", "Alpha")], "namespace string, code string, label string").write.mode("overwrite").parquet(f"{root}/code_labels.parquet")


def test_batches_named_by_a_date_keep_their_rows(spark):
    root = work_dir(spark, "test-dates")
    economic_tables(spark, root, ["2021-03-01", "007"])
    store = LayerStore(spark, work_dir(spark, "test-dates-store"))
    report = {r.batch: (r.cleaned_rows, r.labelled_rows) for r in loads.load_economic(spark, root, store).collect()}
    assert report == {"2021-03-01": (2, 2), "007": (2, 2)}
    assert {r.batch for r in spark.table("economic_cleaned").collect()} == set(report)
    assert loads.load_economic(spark, root, store).count() == 0


def test_a_load_with_nothing_but_quarantined_batches(spark):
    root = work_dir(spark, "test-bad")
    economic_tables(spark, root, ["b1"], conflict=["b1"])
    rows = loads.load_economic(spark, root, LayerStore(spark, work_dir(spark, "test-bad-store"))).collect()
    assert [tuple(r) for r in rows] == [("b1", 0, 0, True)]


@pytest.mark.parametrize("feed", ["economic", "market"])
def test_series_with_clashing_names_keep_columns_of_their_own(spark, feed):
    """Made up for the test: a shared label, codes that differ in case, and one named like the date column."""
    root, day = work_dir(spark, "test-clash"), dt.date(2021, 3, 1)
    codes = {"A": "Same", "B": "Same", "x": None, "X": None, "C": "obs_date", "D": "quote_date"}
    space, column = {"economic": ("series", "obs_date"), "market": ("ticker", "quote_date")}[feed]
    spark.createDataFrame([(space, c, n) for c, n in codes.items() if n], "namespace string, code string, label string").write.parquet(f"{root}/code_labels.parquet")
    rows = [("b", code, day, float(n), None) for n, code in enumerate(codes)]
    table, schema = {
        "economic": ("econ_observations", "batch string, series_id string, obs_date date, value double, other double"),
        "market": ("price_quotes", "batch string, ticker string, quote_date date, open double, close double"),
    }[feed]
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/{table}.parquet")
    store = LayerStore(spark, work_dir(spark, "test-clash-store"))
    load = {"economic": loads.load_economic, "market": loads.load_market}[feed]
    report = [tuple(r) for r in load(spark, root, store).collect()]
    assert report == [("b", 6, 6, False)]
    wide = store.read_unit({"economic": "transformed", "market": "cleaned"}[feed], table, "b")
    assert {"Same (A)", "Same (B)", column} <= set(wide.columns) and len({c.lower() for c in wide.columns}) == 7
    assert sorted(v for v in wide.first() if v != day) == [0.0, 1.0, 2.0, 3.0, 4.0, 5.0]


def test_dictionary_follows_a_stop_before_it_was_published(spark, odd):
    store = LayerStore(spark, work_dir(spark, "test-stop"))
    stopped = store.new_run()
    stopped.publish_version = lambda *a: (_ for _ in ()).throw(RuntimeError("stopped"))
    with pytest.raises(RuntimeError):
        loads.load_industry(spark, odd, stopped)
    assert loads.current_industry_dictionary(store) is None
    assert loads.load_industry(spark, odd, store).count() == 0
    want = {tuple(r) for r in industry.industry_dictionary_upsert(spark, odd).collect()}
    assert {tuple(r) for r in loads.current_industry_dictionary(store).collect()} == want
