"""Refreshing by change against tables built anew from the refreshed files and loads."""

from __future__ import annotations

import tempfile
from datetime import date

import pytest

from tests.conftest import same_rows
from thermoload.operators import combine, daily, heatwaves, load, regression, weather
from thermoload.plans import changed_days as plan
from thermoload.plans.hourly import listed_lines


def built(lines, files, stations, region_load):
    """Daily, hourly and fitted tables from everything."""
    temps = weather.hourly_temp(weather.readings(listed_lines(lines, files), stations))
    flags = heatwaves.flag_heatwaves(daily.daily_temp(temps))
    combined = combine.join_hourly(temps, region_load, stations)
    return daily.join_daily(flags, load.daily_load(region_load), stations), combined, regression.quadratic_fit(combined)


def test_changes_of_single_days(spark):
    """Made-up days: one the same within rounding, one warmer, one new, one gone, one whose load is no longer known."""
    day = lambda k: date(2024, 7, k)
    row = lambda k, t, total=5.0: ("A", "R", day(k), t, 20.0, 0, 0, total, 1.0, None)
    old = spark.createDataFrame([row(1, 30.0), row(2, 30.0), row(4, 30.0), row(5, 30.0)], plan.DAILY_BOTH)
    new = spark.createDataFrame([row(1, 30.0000001), row(2, 31.0), row(3, 30.0), row(5, 30.0, None)], plan.DAILY_BOTH)
    got = plan.changed_rows(old, new, ["location", "day_utc"])
    assert got.columns == ["location", "day_utc", "change", "region", *plan.FIGURES]
    want = [("A", day(2), "changed", "R", 31.0, 20.0, 0, 0, 5.0, 1.0), ("A", day(3), "new", "R", 30.0, 20.0, 0, 0, 5.0, 1.0)]
    want += [("A", day(4), "gone", *[None] * 7), ("A", day(5), "changed", "R", 30.0, 20.0, 0, 0, None, 1.0)]
    same_rows(got.collect(), want)
