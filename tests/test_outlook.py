"""Neighbours on the globe and the forecast back-test. Places and case numbers are made up for the tests."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

import pytest
from fixtures import write_inputs

from epiforge.operators.geography import places_within
from epiforge.plans.analytics import forecast_weekly_cases
from epiforge.plans.outlook import forecast_accuracy


def _distance(a, b) -> float:
    """By the angle between two directions from the centre of the globe."""
    point = lambda p: [math.cos(math.radians(p[1])) * math.cos(math.radians(p[2])), math.cos(math.radians(p[1])) * math.sin(math.radians(p[2])), math.sin(math.radians(p[1]))]
    u, v = point(a), point(b)
    return 6371 * 2 * math.asin(min(1, math.dist(u, v) / 2))


@pytest.mark.parametrize("radius", [0, 300, 2000, 9000, 30_000])
def test_neighbours_equal_all_pairs_compared(spark, radius):
    pick = random.Random(3)
    places = [(i, pick.uniform(-90, 90), pick.uniform(-180, 180)) for i in range(150)]
    places += [(200, 90.0, 10.0), (201, 90.0, -120.0), (202, 5.0, 180.0), (203, 5.0, -180.0), (204, 5.0, 180.0)]  # poles, date line, same position
    astray = [(300, 91.0, 0.0), (301, 0.0, 180.5), (302, None, 1.0), (303, float("nan"), 1.0)]
    near = places_within(spark.createDataFrame(places + astray, "id int, latitude double, longitude double"), "id", radius)
    expected = {(a[0], b[0]) for a in places for b in places if a[0] != b[0] and _distance(a, b) <= radius + 1e-6}
    rows = [tuple(row) for row in near.collect()]
    got = set(rows)
    assert len(rows) == len(got) and got == {(b, a) for a, b in got}
    assert got == expected or radius == 0 and got <= expected and {(202, 204), (204, 202)} <= got


def test_accuracy_repeats_the_forecasts_of_the_past(spark, tmp_path):
    """Each week is forecast by the forecasting job itself, from files that end before that week."""
    totals = [10, 25, 60, 50, 90, 200]
    mondays = [date(2021, 3, 1) + timedelta(weeks=i) for i in range(len(totals))]
    feed = [(None, "Aland", None, None, day.isoformat(), str(total), "0", "0", "0", None, "feed/daily.csv") for day, total in zip(mondays, totals)]
    new = [b - a for a, b in zip(totals, totals[1:])]
    forecasts = []
    for weeks in range(3, len(totals)):
        folder = write_inputs(spark, str(tmp_path / str(weeks)), covid_daily=feed[:weeks])
        row = forecast_weekly_cases(spark, folder).where("id_disease = 1").first()
        assert row.forecast_week_start == mondays[weeks]
        forecasts.append((row.forecast_new_confirmed, max(new[weeks - 2], 0), new[weeks - 1]))
    got = forecast_accuracy(spark, write_inputs(spark, str(tmp_path / "all"), covid_daily=feed)).where("id_disease = 1").first()
    mean = lambda errors: sum(errors) / len(forecasts)
    assert got.tests == len(forecasts) == 3
    assert got.forecast_error == pytest.approx(mean(abs(f - a) for f, _, a in forecasts))
    assert got.repeat_error == pytest.approx(mean(abs(r - a) for _, r, a in forecasts))
    assert got.bias == pytest.approx(mean(f - a for f, _, a in forecasts))
