"""Plan checks: the jobs stay JVM-side, windows are partitioned, and raw scans are pruned."""

from __future__ import annotations

import re

import pytest

from tests.conftest import data_dir
from thermoload import jobs

# Jobs that return a lazy plan over the raw tables (the others store tables while they are built).
LAZY_JOBS = [
    "plan_weather_downloads", "unparsable_weather_lines", "temp_decode_quality", "duplicate_weather_lines",
    "late_weather_lines", "weather_file_headers", "weather_file_inventory_check", "unmapped_station_lines",
    "station_hour_coverage", "station_region_map", "region_hourly_temp", "approx_temp_percentiles",
    "approx_reporting_stations_per_day", "load_value_quality", "load_listing_completeness",
    "resume_load_fetch_plan", "missing_load_hours", "subarea_load_share", "region_daily_peak_hour",
    "approx_load_quantiles_by_region", "region_weather_load_hourly", "unmatched_weather_load_hours",
    "heatwave_flag_counts", "heatwave_events", "hot_day_runs", "hot_days_by_year", "join_daily_heat_load_legacy",
    "heatwave_load_uplift", "degree_days_by_month", "peak_load_days", "location_counts", "list_locations",
    "location_series", "daily_location_series", "band_mean_load", "band_mean_load_entry", "band_pivot",
    "band_hour_counts", "daily_mean_load", "temp_range_by_location", "load_by_hour_of_day",
    "monthly_weather_load_summary", "hottest_hours", "quadratic_load_fit", "fit_by_location_year",
    "load_curve_points", "curvature_labels", "balance_point_temperature", "predict_load_from_fit",
    "load_anomaly_hours", "hourly_load_temp_correlation", "weather_sensitivity_by_season",
    "changepoint_balance_temperature", "table_row_counts",
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonMapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _nodes(node):
    """Every node of a physical plan, looking inside adaptive query plans."""
    if node.nodeName() == "AdaptiveSparkPlan":
        node = node.initialPlan()
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def unpartitioned_windows(df) -> int:
    """Number of window operators without a partition key (they run in a single task)."""
    root = df._jdf.queryExecution().executedPlan()
    return sum(1 for n in _nodes(root) if n.nodeName() == "Window" and n.partitionSpec().isEmpty())


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_is_jvm_side_and_windows_are_partitioned(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = _plan(df)
    for node in PYTHON_NODES:
        assert node not in plan, f"{name} evaluates Python: {node}"
    assert unpartitioned_windows(df) == 0, f"{name} has a window without a partition key"


def test_unpartitioned_window_is_detected(spark):
    df = spark.range(5).selectExpr("id", "sum(id) over (order by id) s")
    assert unpartitioned_windows(df) == 1
    keyed = spark.range(5).selectExpr("id", "sum(id) over (partition by id % 2 order by id) s")
    assert unpartitioned_windows(keyed) == 0


def test_raw_line_scan_reads_only_used_columns(spark):
    plan = _plan(jobs.band_mean_load_entry(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    line_scans = [s for s in schemas if "TMP" in s]
    # Of the many columns of an observation line, only STATION, DATE and TMP are read.
    assert line_scans, schemas
    assert all(sorted(re.findall(r"(\w+):", s[len("struct<"):])) == ["DATE", "STATION", "TMP"] for s in line_scans)
