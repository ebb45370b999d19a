"""Spliced histories equal a date-by-date version of the same rule."""

import datetime as dt
import math
import random

import pytest

from tempora.plans.splice import spliced_history
from tempora.sources.tables import read_table

SCHEMA = "batch string, series_id string, obs_date date, value double"


def by_date(rows):
    """The history of every series, joined batch after batch and date after date."""
    cells = {}
    for batch, series, date, value in rows:
        if value is not None and math.isfinite(value):
            own = cells.setdefault(series, {}).setdefault(batch, {})
            own[date] = max(value, own.get(date, -math.inf))
    out = {}
    for series, batches in cells.items():
        history = {}
        for batch in sorted(batches, reverse=True):
            own, factor = batches[batch], 1.0
            if history:
                shared = own.keys() & history.keys()
                before, here = sum(history[d][0] for d in shared), sum(own[d] for d in shared)
                if before <= 0 or here <= 0:
                    continue
                factor = before / here
            history = {d: (v * factor, batch, factor) for d, v in own.items()} | history
        out |= {(series, date): found for date, found in history.items()}
    return out


def check(df, rows):
    got = {(r.series_id, r.obs_date): (r.value, r.batch, r.factor) for r in df.collect()}
    want = by_date(rows)
    assert got.keys() == want.keys() and df.count() == len(want)
    for key, (value, batch, factor) in want.items():
        assert got[key][1] == batch
        assert got[key][::2] == pytest.approx((value, factor), rel=1e-9)


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_given_series(spark, request, root_name):
    obs = read_table(spark, request.getfixturevalue(root_name), "econ_observations").select("batch", "series_id", "obs_date", "value")
    check(spliced_history(obs), [tuple(r) for r in obs.collect()])


def test_gaps_negative_sums_and_odd_values(spark):
    """Made up for the test: short batches of few dates, many of which can't be joined."""
    rng, day = random.Random(5), dt.date(2020, 1, 1)
    values = [None, math.nan, math.inf, -math.inf, -8.0, -1.0, 0.0, 1.0, 2.0, 5.0, 7.0, 9.0]
    rows = []
    for series in range(60):
        for batch in rng.sample(range(12), 7):
            first = rng.randrange(20)
            rows += [(f"b{batch}", f"s{series}", day + dt.timedelta(first + rng.randrange(8)), rng.choice(values)) for _ in range(6)]
    history = spliced_history(spark.createDataFrame(rows, SCHEMA))
    check(history, rows)
    assert history.where("factor != 1").count() > 50


def test_a_new_base_and_an_empty_table(spark):
    days = [dt.date(2020, month, 1) for month in range(1, 5)]
    old = [("a", "x", day, 10.0 * n) for n, day in enumerate(days[:3], 1)]
    new = [("b", "x", day, 1.0 * n) for n, day in enumerate(days[1:], 2)]
    got = {r.obs_date: (r.value, r.batch) for r in spliced_history(spark.createDataFrame(old + new, SCHEMA)).collect()}
    assert got == {days[0]: (pytest.approx(1.0), "a"), days[1]: (2.0, "b"), days[2]: (3.0, "b"), days[3]: (4.0, "b")}
    assert spliced_history(spark.createDataFrame([], SCHEMA)).count() == 0
