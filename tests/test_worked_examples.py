"""Small hand-worked inputs for each feed, with their expected outputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tempora.plans import  industry, pandemic, weather

D = dt.date


def jan(day):
    return f"2021-01-{day:02d}"


@pytest.fixture(scope="module")
def pandemic_inputs(spark):
    confirmed = {
        "Alpha": [100, 110, 120, 115, 130, 140, 150, 160],
        "Beta": [5, 8, 12],
    }
    case_rows = [
        ("b1", "US", state, jan(i + 1), c, 1)
        for state, values in confirmed.items()
        for i, c in enumerate(values)
    ]
    cases = spark.createDataFrame(
        case_rows, "batch string, country_region string, province_state string, report_date string, "
        "confirmed bigint, deaths bigint"
    )
    vaccines = spark.createDataFrame(
        [("b1", "US", "Alpha", jan(8), 50.0, 20.0), ("b1", "US", "Beta", jan(3), 30.0, None)],
        "batch string, country_region string, province_state string, report_date string, "
        "people_at_least_one_dose double, people_fully_vaccinated double",
    )
    risk = spark.createDataFrame(
        [
            ("UNITED STATES", "ALPHA", D(2021, 1, 1), 1000.0, 0.5),
            ("UNITED STATES", "BETA", D(2021, 1, 3), 200.0, 0.9),
        ],
        "country string, province_state_ string, metric_date date, population double, "
        "inverse_risk_metric double",
    )
    return cases, vaccines, risk


def test_pandemic_daily_table(pandemic_inputs):
    daily = pandemic.cleaned_daily(*pandemic_inputs)
    rows = {(r.province_state, r.date.day): r for r in daily.collect()}
    assert len(rows) == 9
    assert (("ALPHA", 4) not in rows) and (("BETA", 1) not in rows)
    assert rows[("ALPHA", 1)].new_cases == 0
    assert rows[("ALPHA", 7)].new_cases_7day_avg == pytest.approx(55 / 7)
    assert rows[("ALPHA", 6)].new_cases_7day_avg is None
    assert rows[("BETA", 2)].new_cases == 0
    assert rows[("BETA", 2)].new_cases_7day_avg == pytest.approx(45 / 7)
    assert rows[("BETA", 3)].new_cases_7day_avg == pytest.approx(7)
    # The risk metric carries over from the state before (the classic rule).
    assert rows[("BETA", 2)].inverse_risk_metric == 0.5
    assert rows[("BETA", 3)].inverse_risk_metric == 0.9


def test_pandemic_national_month(pandemic_inputs):
    national = pandemic.monthly_national(pandemic.monthly_state(pandemic.cleaned_daily(*pandemic_inputs)))
    (row,) = national.collect()
    assert row.date == D(2021, 1, 1)
    assert row.people_fully_vaccinated == 20
    assert row.people_partially_vaccinated == 60
    assert row.population == 7400
    assert row.total_cases == 172
    assert row.total_deaths == 2
    assert row.total_vaccinations == 80
    assert row.total_vaccinations_per_hundred == pytest.approx(10)
    assert row.people_vaccinated_per_hundred == pytest.approx(9)
    assert row.new_cases_7day_avg == pytest.approx(114 / 7)


def test_pandemic_corrected_keeps_rows_and_last_population(pandemic_inputs):
    (row,) = pandemic.corrected_monthly(*pandemic_inputs).collect()
    assert row.population == 1200
    assert row.total_cases == 172


SHEET = [
    ("A", "a", "Label A", [1, 2, 3, None]),
    ("B", "b", "Label B", [2, 3, 4, None]),
    ("C", "c", "Label C", [3, None, 5, None]),
    ("D", "d", "Label D", [4, 5, None, None]),
    ("A", "a2", "Label A2", [9, 9, 9, None]),
    ("E", "e", "Label E", [5, 7, 9, None]),
]
PERIODS = ["2022-01-01", "2022-02-01", "2022-03-01", "2022-04-01"]


def sheet_cells(spark, path):
    rows = [
        ("b1", path, pos, name, mnemonic, label, period, None if v is None else float(v))
        for pos, (name, mnemonic, label, values) in enumerate(SHEET)
        for period, v in zip(PERIODS, values)
    ]
    return spark.createDataFrame(
        rows, "batch string, file_path string, row_pos int, new_mnemonic string, mnemonic string, "
        "short_label string, period string, value double"
    )


def test_industry_sheet(spark):
    cells = sheet_cells(spark, "raw/industry/b1/Output.csv")
    cleaned = industry.cleaned_series(cells)
    assert cleaned.select("date").distinct().count() == 3
    assert {r.value for r in cleaned.where("series = 'A'").collect()} == {1.0, 2.0, 3.0}
    got = sorted((r.date.month, r.series, r.value) for r in industry.transformed_series(cleaned).collect())
    assert got == [(1, "D", 4.0), (1, "E", 5.0), (2, "D", 5.0), (2, "E", 7.0)]
    labels = spark.createDataFrame([], "namespace string, code string, label string")
    dictionary = {r.mnemonic: r.description for r in industry.upsert_dictionary(cells, labels).collect()}
    assert dictionary["A"] == "Label A2"


def test_industry_pricing_sheet_keeps_first_series(spark):
    cells = sheet_cells(spark, "raw/industry/b1/Pricing and Purchasing.csv")
    series = {r.series for r in industry.transformed_series(industry.cleaned_series(cells)).collect()}
    assert series == {"A", "B", "D", "E"}


def test_variance_buckets_for_five_series(spark):
    ranked = spark.createDataFrame([("f", f"s{i}", i) for i in range(1, 6)], "file_path string, series string, rank int")
    assert [r.bucket for r in industry.variance_buckets(ranked).orderBy("rank").collect()] == [0, 24, 49, 74, 99]
    one = spark.createDataFrame([("f", "s", 1)], "file_path string, series string, rank int")
    assert industry.variance_buckets(one).first().bucket == 0


def test_weather_statistics(spark):
    readings = spark.createDataFrame(
        [("b", s, D(2021, 1, 1), t) for s, t in [("s1", 10.0), ("s1", 20.0), ("s2", 30.0), ("s3", None)]],
        "batch string, station_id string, time date, tavg double",
    )
    for c in weather.READING_COLUMNS[1:]:
        readings = readings.withColumn(c, F.lit(None).cast("double"))
    (row,) = weather.monthly_stats(readings).collect()
    assert (row.indicator, row.avg_value, row.min_value, row.max_value) == ("tavg", 22.5, 15.0, 30.0)
    wide = weather.wide_monthly_stats(weather.monthly_stats(readings))
    assert wide.columns == ["batch", "Date", "Avg_tavg", "Min_tavg", "Max_tavg"]


def forecast_rows(spark, path, labels):
    return spark.createDataFrame(
        [("b", path, label, "V", 1.0) for label in labels],
        "batch string, file_path string, date_label string, variable string, value double",
    )


def test_weather_lookback(spark):
    readings = spark.createDataFrame([("2023-01-10_w1", "s", D(2022, 1, 1))], "batch string, station_id string, time date")
    runs = spark.createDataFrame([(D(2023, 1, 10),), (D(2023, 5, 31),)], "as_of date")
    got = {r.as_of: (r.start, r.first_run) for r in weather.lookback_start(runs, readings).collect()}
    assert got[D(2023, 1, 10)] == (D(2018, 1, 10), True)
    assert got[D(2023, 5, 31)] == (D(2023, 2, 28), False)


def test_station_means_group_a_month_of_readings_once(spark):
    rows = [("b", "1", 1.0, None), ("b", "1", 3.0, None), ("b", "2", None, 5.0)]
    readings = spark.createDataFrame(rows, "batch string, station_id string, tavg double, prcp double").select(
        "*", F.lit("2021-03-01").cast("date").alias("time"), *(F.lit(None).cast("double").alias(c) for c in ("tmin", "tmax", "wspd", "pres", "tsun")))
    means = weather.station_means(readings)
    assert sorted((r.station_id, r.indicator, r.value, r.n) for r in means.collect()) == [("1", "tavg", 2.0, 2), ("2", "prcp", 5.0, 1)]
    # Indicators are parted after the shuffle, which stands further down in the plan.
    plan = means._jdf.queryExecution().toString().split("Physical Plan")[-1]
    assert 0 < plan.index("Generate") < plan.index("Exchange")
