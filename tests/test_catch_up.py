"""Catching up with the load service from a few made-up pages."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from thermoload.plans.catch_up import catch_up_load, resume_points
from thermoload.sources.load_service import pages_of_table
from thermoload.sources.tables import read_table

PAGES = (
    "page_id long, parent string, subba string, start_period string, end_period string, offset_rows long, "
    "page_length long, requested_at timestamp_ntz, status int, body string"
)


def page(number, subba, offset, values, status=200, length=2):
    """A made-up page whose records start at the hour of their position."""
    data = [{"parent": "R", "subba": subba or "A", "period": f"2023-01-01T{offset + k:02d}", "value": v} for k, v in enumerate(values)]
    at = datetime(2023, 2, 1, 0, number)
    return number, "R", subba, "2023-01-01T00", "2023-01-01T09", offset, length, at, status, json.dumps({"response": {"data": data}})


@pytest.fixture
def stored(spark):
    rows = [
        page(1, "A", 0, ["1", "2"]),
        page(2, "A", 2, ["3", "4"]),
        page(3, "A", 2, ["30", None]),  # requested again: counts instead of page 2
        page(4, "A", 4, ["5"]),  # short, so it may have grown
        page(5, "B", 2, ["7", "7"]),  # the page before it is missing
        page(6, None, 0, [], status=429),
    ]
    return spark.createDataFrame(rows, PAGES)


@pytest.fixture
def service(spark):
    rows = [(10 * s + k, "R", "AB"[s], f"2023-01-01T{k:02d}", str(100 * (s + 1)), "Region", "Area") for s in (0, 1) for k in range(7)]
    return spark.createDataFrame(rows, "record_id long, parent string, subba string, period string, value string, parent_name string, subba_name string")


def test_resume_points(stored):
    got = {(r["parent"], r["subba"]): r["next_offset"] for r in resume_points(stored).collect()}
    assert got == {("R", "A"): 4, ("R", "B"): 0, ("R", None): 0}
    assert resume_points(stored.limit(0)).count() == 0


def test_only_missing_hours_are_fetched(spark, stored, service):
    root = tempfile.mkdtemp(prefix="run-catch-up-", dir="/tmp")
    areas = stored.where("subba IS NOT NULL")
    result = catch_up_load(areas, lambda listings: pages_of_table(listings, service, page_size=2), root)
    fetched = sorted((r["subba"], r["offset_rows"]) for r in result.tables["fetched_pages"].collect())
    assert fetched == [("A", 4), ("A", 6), ("B", 0), ("B", 2), ("B", 4), ("B", 6)]
    got = {r["hour_utc"].hour: r["load_mwh"] for r in result.tables["region_hourly_load"].collect()}
    assert got == {0: 201, 1: 202, 2: 230, 3: 200, 4: 300, 5: 300, 6: 300}
    # The next run starts at the last page, which was short.
    again = resume_points(read_table(spark, root, "load_pages"))
    assert {r["subba"]: r["next_offset"] for r in again.collect()} == {"A": 6, "B": 6}


def test_an_error_leaves_the_stored_load(spark, stored, service):
    root = tempfile.mkdtemp(prefix="run-catch-up-", dir="/tmp")
    before = catch_up_load(stored, lambda listings: pages_of_table(listings, service), root).tables["region_hourly_load"].collect()

    def failing(listings):
        return pages_of_table(listings, service).withColumn("status", F.lit(500))

    with pytest.raises(OSError, match="with an error"):
        catch_up_load(stored, failing, root)
    assert sorted(read_table(spark, root, "region_hourly_load").collect()) == sorted(before)
