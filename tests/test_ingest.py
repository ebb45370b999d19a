"""Landing of uploaded series and weather snapshots."""

import datetime as dt

import pytest

from oracle import assert_same
from tempora.plans import ingest, loads, weather
from tempora.session import work_dir
from tempora.sources.layers import LayerStore
from tempora.sources.uploads import read_series_files, uploaded_files


def upload(folder, files):
    folder.mkdir(parents=True)
    for name, text in files.items():
        (folder / name).write_text(text, encoding="utf-8")


def test_series_files_are_read_by_their_own_headers(spark, tmp_path):
    """Made up for the test: odd names, repeated lines, missing values and a file of another kind."""
    upload(tmp_path / "2021-03-01_a", {"one.csv": 'DATE,"A, ""b"" é "\n2021-01-01,0.1\n2021-01-01,0.1\n2021-01-02,\n', "two.csv": "DATE,x\n2021-01-01,NaN\n", "notes.txt": "DATE,no\n2021-01-01,1\n"})
    upload(tmp_path / "Batch 2+%2F ü", {"one.csv": "DATE,X\n1999-12-31,12345678901.234567\n", "none.csv": "DATE,empty\n"})
    day = dt.date(2021, 1, 1)
    want = [("2021-03-01_a", 'A, "b" é ', day, 0.1)] * 2 + [("2021-03-01_a", 'A, "b" é ', dt.date(2021, 1, 2), None), ("2021-03-01_a", "x", day, None)]
    want.append(("Batch 2+/ ü", "X", dt.date(1999, 12, 31), 12345678901.234567))
    assert sorted(map(tuple, read_series_files(spark, str(tmp_path)).collect()), key=str) == sorted(want, key=str)
    assert uploaded_files(spark, str(tmp_path)).groupBy("batch").count().count() == 2

    store = LayerStore(spark, work_dir(spark, "test-uploads"))
    assert ingest.ingest_series(spark, str(tmp_path), store).count() == 5
    upload(tmp_path / "2022", {"one.csv": "DATE,X\n1999-12-31,1\n"})
    observations = ingest.ingest_series(spark, str(tmp_path), store)
    assert observations.count() == 6
    spark.createDataFrame([("series", "X", "Ex")], "namespace string, code string, label string").write.parquet(f"{tmp_path}/raw/code_labels.parquet")
    report = loads.load_economic(spark, f"{tmp_path}/raw", store, observations=observations)
    assert {r.batch: r.cleaned_rows for r in report.collect()} == {"2021-03-01_a": 4, "Batch 2+/ ü": 1, "2022": 1}


def test_latest_snapshot_equals_sql(spark, sf001):
    assert assert_same(ingest.weather_extract_snapshot(spark, sf001), sf001, weather.EXTRACT_SNAPSHOT_SQL)


def weather_tables(spark, batches):
    """Made up for the test: one listed and one unlisted station with a reading a month."""
    months = [dt.date(y, m, 1) for y in range(2015, 2021) for m in range(1, 13)]
    rows = [(b, s, month, float(n + 100 * i), *[None] * 7) for i, b in enumerate(batches) for s in ("01", "99") for n, month in enumerate(months)]
    schema = "batch string, station_id string, time date, " + ", ".join(f"{c} double" for c in weather.READING_COLUMNS)
    stations = spark.createDataFrame([("01", "One", "XX", 1.0)] * 2, "station_id string, station_name string, region string, elevation double")
    return spark.createDataFrame(rows, schema), stations, spark.createDataFrame([], "namespace string, code string, label string")


def test_extract_runs_land_load_and_replace_snapshots(spark):
    tables = weather_tables(spark, ["2020-05-31_b", "2020-02-29_a", "no date"])
    store = LayerStore(spark, work_dir(spark, "test-weather"))
    runs = [dt.date(2020, 2, 29), dt.date(2020, 5, 31), dt.date(2031, 1, 1)]
    got = ingest.extract_weather(spark, *tables, runs, store).orderBy("run_date").collect()
    # Five years back to 28 February 2015, then three months, then nothing left to find.
    assert [tuple(r) for r in got] == [
        (runs[0], dt.date(2015, 2, 28), 60, 60, 60), (runs[1], dt.date(2020, 2, 29), 3, 3, 3), (runs[2], dt.date(2030, 10, 1), 0, 0, 0),
    ]
    landed = store.landed("weather_readings", tables[0].schema)
    assert {r.batch: r["count"] for r in landed.groupBy("batch").count().collect()} == {"2020-02-29": 60, "2020-05-31": 3}
    # The newest batch by name supplies the readings, whatever the run.
    assert landed.where("batch = '2020-05-31'").agg({"tavg": "max"}).first()[0] == 264.0

    none = tables[0].where("time < '2020-04-01'")
    again = ingest.extract_weather(spark, none, *tables[1:], runs[1:2], store).collect()
    assert [tuple(r)[2:] for r in again] == [(1, 1, 1)]
    assert store.landed("weather_readings", tables[0].schema).count() == 61
    assert store.read_committed("cleaned", "weather_readings").count() == 61


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_replayed_runs_equal_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert assert_same(ingest.weather_extract_runs(spark, root), root, ingest.EXTRACT_RUNS_SQL) > 10
