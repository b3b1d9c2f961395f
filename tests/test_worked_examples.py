"""Small made-up tables with their results written out."""

from __future__ import annotations

from datetime import date

import pytest

from tests.conftest import same_rows
from thermoload.operators import analysis, daily, heatwaves, regression


def test_heatwave_days(spark):
    # (location, day, daily maximum, hot, heatwave)
    days = [
        ("IAD", date(2024, 6, 29), 32.22, 1, 1),  # the threshold itself is hot
        ("IAD", date(2024, 6, 30), 35.0, 1, 1),
        ("IAD", date(2024, 7, 1), 33.0, 1, 1),  # three days, across a month's end
        ("IAD", date(2024, 7, 2), 32.2, 0, 0),
        ("IAD", date(2024, 7, 3), 34.0, 1, 0),
        ("IAD", date(2024, 7, 4), 34.0, 1, 0),
        ("IAD", date(2024, 7, 6), 34.0, 1, 0),  # an absent day ends a run
        ("IAD", date(2024, 7, 7), None, 0, 0),  # and so does a day without a temperature
        ("IAD", date(2024, 7, 8), 34.0, 1, 0),
        ("BOS", date(2024, 7, 5), 36.0, 1, 0),
    ]
    daily = spark.createDataFrame([(*d[:3], 20.0) for d in days], "location string, day_utc date, daily_max_temp_c double, avg_temp_c double")
    flags = heatwaves.flag_heatwaves(daily).select("location", "day_utc", "daily_max_temp_c", "is_hot_day", "is_heatwave_day")
    same_rows(flags.collect(), days)


def test_mean_load_by_band(spark):
    pairs = [(-0.1, 100.0), (0.0, 200.0), (32.0, 300.0), (32.1, 400.0), (None, 700.0), (float("nan"), None)]
    rows = spark.createDataFrame([("A", *p) for p in pairs], "location string, temp double, load_mwh double")
    means = {r["temp_category"].split()[0].lower(): r["mean_load_mwh"] for r in analysis.band_mean_load(rows).collect()}
    assert means == {"cold": 100.0, "normal": 400.0, "hot": 400.0}


def test_quadratic_fits(spark):
    groups = {
        "exact": ([-10, 0, 10, 20, 30], [1400, 1000, 1000, 1400, 2200]),
        "noisy": ([-2, -1, 0, 1, 2], [5, 1, 2, 3, 9]),
        "single": ([1, 1], [3, 9]),
    }
    rows = [(name, float(x), float(y)) for name, (xs, ys) in groups.items() for x, y in zip(xs, ys)]
    fits = regression.quadratic_fit(spark.createDataFrame(rows, "location string, temp double, load_mwh double"))
    got = {r["location"]: tuple(r[c] for c in regression.COEFS) for r in fits.collect()}
    assert got["exact"] == pytest.approx((1000, -20, 2), rel=1e-9)
    assert got["noisy"] == pytest.approx((8 / 7, 1, 10 / 7), rel=1e-9)
    assert got["single"] == (None, None, None)


def test_daily_join_under_the_two_region_rule(spark):
    """Location AAA takes region RA's load and all others that of RB; only AAA and BBB are given a region."""
    first, second = date(2024, 7, 1), date(2024, 7, 2)
    flags = [(location, day, 33.0, 25.0, 1, 0) for location in ("AAA", "BBB", "CCC") for day in (first, second)]
    flags = spark.createDataFrame(flags, "location string, day_utc date, daily_max_temp_c double, avg_temp_c double, is_hot_day int, is_heatwave_day int")
    load = [("RA", first, 100.0, 10.0), ("RB", first, 200.0, 20.0), ("PJM", second, 1.0, 1.0), ("ISNE", second, 1.0, 1.0)]
    load = spark.createDataFrame(load, "region string, day_utc date, daily_total_mwh double, daily_peak_mwh double")
    got = daily.join_daily_legacy(flags, load, label_a="AAA", region_a="RA", label_b="BBB", region_b="RB")
    assert got.columns == daily.DAILY_COLUMNS
    want = [("AAA", "RA", 100.0, 10.0), ("BBB", "RB", 200.0, 20.0), ("CCC", None, 200.0, 20.0)]
    rows = [(name, region, first, 33.0, 25.0, 1, 0, total, peak) for name, region, total, peak in want]
    rows += [(name, region, second, 33.0, 25.0, 1, 0, None, None) for name, region, _, _ in want]
    same_rows(got.collect(), rows)
