"""Models built from monthly moments, and load during heatwaves, against NumPy and loops over the same rows."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.conftest import data_dir, same_rows
from thermoload import jobs
from thermoload.operators import heatwaves, moments, regression


def by_month(rows):
    found = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if r["temp"] is not None and r["load_mwh"] is not None and math.isfinite(r["temp"]) and math.isfinite(r["load_mwh"]):
            found[r["location"]][r["hour_utc"].date().replace(day=1)].append((r["temp"], r["load_mwh"]))
    return found


def fit(rows):
    x, y = np.array(rows).T
    return tuple(np.polynomial.Polynomial.fit(x, y, 2).convert().coef) if len(set(x)) > 2 else (None,) * 3


def months_back(month, n):
    number = month.year * 12 + month.month - 1 - n
    return date(number // 12, number % 12 + 1, 1)


@pytest.fixture(scope="module", params=["made up", "sf0.01", "odd"])
def combined(request, spark):
    if request.param != "made up":
        return jobs._combined(spark, data_dir(request.param)).cache()
    r, rows = np.random.default_rng(3), []
    temps = {"A": [[1, 1], [1, 2], [2, 2], [7], [9, 9]], "B": [[1.5] * 3], "C": [[30.1, 30.2, 30.3]] * 3, "D": [[1], [2], [1, 2, 3]]}
    for location, series in temps.items():
        for k, values in enumerate(series):
            start = datetime(2023, 11 + k, 1) if k < 2 else datetime(2024, 2 * k - 3, 1)
            rows += [(start + timedelta(hours=h), location, float(t), float(50_000 + r.normal())) for h, t in enumerate(values)]
    rows += [(datetime(2024, 6, 1), "A", None, 5.0), (datetime(2024, 6, 1), "A", float("nan"), 5.0)]
    return spark.createDataFrame(rows, "hour_utc timestamp_ntz, location string, temp double, load_mwh double")


@pytest.fixture(scope="module")
def monthly(combined):
    return moments.moments(combined.selectExpr("*", "trunc(date(hour_utc), 'month') AS month"), ["location", "month"]).cache()


def close(got, want, rel=1e-6):
    return [got] == [want] or want is not None and got is not None and math.isclose(got, want, rel_tol=rel, abs_tol=1e-6)


@pytest.mark.parametrize("months", [1, 12])
def test_trailing_fits(combined, monthly, months):
    groups, seen = by_month(combined.collect()), 0
    for r in moments.trailing_fits(monthly, months).collect():
        rows = [row for k in range(months) for row in groups[r["location"]].get(months_back(r["month"], k), [])]
        assert r["n"] == len(rows)
        want, seen = fit(rows), seen + 1
        assert (r["const"] is None) == (want[0] is None)
        for x, _ in rows[:3] if want[0] is not None else []:
            curve = want[0] + want[1] * x + want[2] * x * x
            assert close(r["const"] + r["temp"] * x + r["temp2"] * x * x, curve)
    assert seen == sum(map(len, groups.values()))


def test_held_out_skill(combined, monthly):
    want = {}
    for location, months in by_month(combined.collect()).items():
        for month, rows in months.items():
            others = [row for other, values in months.items() if other != month for row in values]
            if len({x for x, _ in others}) > 2:
                curve, (x, y) = np.polynomial.Polynomial.fit(*np.array(others).T, 2), np.array(rows).T
                rmse, plain = (math.sqrt(np.mean((y - p) ** 2)) for p in (curve(x), np.mean([v for _, v in others])))
                want[location, month] = (len(rows), rmse, plain, 1 - (rmse / plain) ** 2 if plain else None)
    got = {(r["location"], r["month"]): tuple(r)[2:] for r in moments.held_out_skill(monthly).collect()}
    assert got.keys() == want.keys()
    for key, numbers in want.items():
        assert all(close(a, b, 1e-5) for a, b in zip(got[key], numbers)), (key, got[key], numbers)


def test_change_drivers(spark):
    jan, feb, april = (datetime(2024, m, 3) for m in (1, 2, 4))
    rows = [(jan, 100.0, 90.0), (jan, 200.0, 110.0), (feb, 180.0, 130.0), (feb, None, 7.0), (feb, 9.0, None), (april, 5.0, 5.0)]
    table = spark.createDataFrame([("A", *r) for r in rows], "location string, hour_utc timestamp_ntz, load_mwh double, predicted_mwh double")
    same_rows(regression.change_drivers(table).collect(), [("A", date(2024, 2, 1), 1, 180.0, 30.0, 30.0, 0.0)])
    same_rows(regression.change_drivers(table, 3).collect(), [("A", date(2024, 4, 1), 1, 5.0, -145.0, -95.0, -50.0)])


def test_load_buildup(spark):
    day = lambda k: date(2024, 6, 29) + timedelta(days=k)
    events = [("A", day(1), day(3)), ("A", day(6), day(9)), ("A", day(20), day(22)), ("B", day(1), day(3))]
    load = [("A", day(0), 100.0), ("A", day(1), 110.0), ("A", day(2), None), ("A", day(3), 130.0), ("A", day(5), 200.0), ("A", day(6), 200.0)]
    load += [("A", day(7), 220.0), ("A", day(9), 240.0), ("B", day(0), None), ("B", day(1), 5.0), ("A", day(20), 5.0)]
    got = heatwaves.load_buildup(
        spark.createDataFrame(events, "location string, start_day date, end_day date"),
        spark.createDataFrame(load, "location string, day_utc date, mean_load_mwh double"),
    )
    same_rows(got.collect(), [("A", 1, 2, 155.0, 1.05), ("A", 2, 1, 220.0, 1.1), ("A", 3, 1, 130.0, 1.3), ("A", 4, 1, 240.0, 1.2)])
