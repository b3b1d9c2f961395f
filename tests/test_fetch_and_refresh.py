"""Fetching pages, landing archive files and the full refresh, without a network.

The load service is a made-up in-process stand-in, and the archive is a
folder of made-up CSV files reached through ``file://`` URLs.
"""

from __future__ import annotations

import json
import os
import tempfile
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import same_rows
from thermoload.operators import load, quality
from thermoload.plans.hourly import hourly_run
from thermoload.plans.refresh import full_refresh
from thermoload.sources import archive, load_service
from thermoload.sources.tables import read_table

# Made-up load records per (parent, subba) listing, ascending by period.
RECORDS = {
    ("RA", "S1"): [("2023-07-01T0%d" % h, "RA", "Region A", "S1", "Sub one", 100.0 + h) for h in range(7)],
    ("RA", "S2"): [("2023-07-01T0%d" % h, "RA", "Region A", "S2", "Sub two", 50.0) for h in range(3)],
    ("RB", "S3"): [("2023-07-01T00", "RB", "Region B", "S3", "Sub three", None)],
}
PAGE = 3


def fake_service(folder):
    """Serves RECORDS in pages; the first request for RA/S1 at offset 3 is throttled, once for each ``folder``."""

    def fetch(url, params, timeout):
        key = (params["facets[parent][0]"], params.get("facets[subba][0]"))
        off, n = int(params["offset"]), int(params["length"])
        mark = os.path.join(folder, "throttled")
        if key == ("RA", "S1") and off == 3 and not os.path.exists(mark):
            open(mark, "w").close()
            return 429, '{"error": "too many requests"}'
        recs = [r for r in RECORDS.get(key, []) if r[0] <= params["end"]]
        data = [
            {"period": p, "parent": a, "parent-name": an, "subba": s, "subba-name": sn, "value": v}
            for p, a, an, s, sn, v in recs[off : off + n]
        ]
        if not data and off > 0:
            return 200, "{}"
        return 200, json.dumps({"response": {"total": str(len(recs)), "data": data}})

    return fetch


@pytest.fixture(scope="module")
def subareas(spark):
    rows = [(s, p, f"{s} name", f"{p} name", "megawatthours") for p, s in RECORDS]
    return spark.createDataFrame(rows, "subba string, parent string, subba_name string, parent_name string, units string")


def test_listings_cover_each_subarea(spark, subareas):
    got = load_service.listing_requests(subareas, "2023-01-01T00", "2023-12-31T23").collect()
    same_rows(got, [(p, s, "2023-01-01T00", "2023-12-31T23") for p, s in RECORDS])
    whole = load_service.listing_requests(subareas, whole_regions=True).select("parent", "subba").collect()
    same_rows(whole, [("RA", None), ("RB", None)])


def test_fetched_pages_round_trip(spark, subareas):
    listings = load_service.listing_requests(subareas, "2023-07-01T00", "2023-07-01T23")
    pages = load_service.fetch_pages(
        listings, "made-up-key", "https://service.invalid/data", PAGE, throttle_pause=0.0, fetch=fake_service(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    ).cache()
    got = load.load_records(pages).collect()
    want = [r for recs in RECORDS.values() for r in recs]
    same_rows(got, want)
    assert pages.where(F.col("status") == 429).count() == 1
    # RA/S1 has 7 records: pages at 0, 3 and 6 (short), plus one throttled retry.
    s1 = pages.where((F.col("subba") == "S1") & (F.col("status") == 200)).select("offset_rows").collect()
    assert sorted(r[0] for r in s1) == [0, 3, 6]
    complete = quality.listing_completeness(pages).select("parent", "subba", "complete").collect()
    assert all(r["complete"] for r in complete)
    # Nothing is left to fetch once every listing has ended.
    assert load_service.resumed_listings(listings, pages).count() == 0
    # A fetch stopped after the first RA/S1 page resumes there; the others have ended.
    stopped = pages.where(~((F.col("subba") == "S1") & (F.col("offset_rows") > 0)))
    todo = load_service.resumed_listings(listings, stopped).select("parent", "subba", "next_offset").collect()
    same_rows(todo, [("RA", "S1", 3)])
    pages.unpersist()


def test_later_end_fetches_the_new_hours_from_the_last_page(spark, subareas):
    fetch = fake_service(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first = load_service.listing_requests(subareas, "2023-07-01T00", "2023-07-01T04")
    get = lambda todo: load_service.fetch_pages(todo, "made-up-key", "https://service.invalid", PAGE, throttle_pause=0.0, fetch=fetch)
    pages = get(first).checkpoint()
    todo = load_service.resumed_listings(load_service.listing_requests(subareas, "2023-07-01T00", "2023-07-01T23"), pages)
    same_rows(todo.select("parent", "subba", "next_offset").collect(), [("RA", "S1", 3), ("RA", "S2", 3), ("RB", "S3", 0)])
    got = load.load_records(pages.unionByName(get(todo).checkpoint())).collect()
    same_rows(got, [r for recs in RECORDS.values() for r in recs])


@pytest.mark.parametrize("status", [500, 429])
def test_an_error_fails_the_fetch(spark, subareas, status):
    listings = load_service.listing_requests(subareas, "2023-07-01T00", "2023-07-01T23")
    pages = load_service.fetch_pages(listings, "made-up-key", throttle_pause=0.0, fetch=lambda *a: (status, "{}"))
    with pytest.raises(Exception, match=f"answered {status}"):
        pages.collect()
    with pytest.raises(ValueError, match="API key"):
        load_service.fetch_pages(listings, "")


def test_resume_starts_unseen_listings_at_zero(spark, subareas):
    listings = load_service.listing_requests(subareas, "2023-07-01T00", "2023-07-01T23")
    none = spark.createDataFrame([], load_service.PAGE_ROW_SCHEMA.replace("timestamp_ntz", "timestamp")).withColumn(
        "page_id", F.lit(0).cast("long")
    )
    todo = load_service.resumed_listings(listings, none).select("parent", "subba", "next_offset").collect()
    same_rows(todo, [(p, s, 0) for p, s in RECORDS])


# Two made-up station files with different column orders; one line repeats,
# one has the missing-temperature marker and one an unreadable date.
NEW_HEADER = ["STATION", "DATE", "SOURCE", "NAME", "TMP", "DEW", "file_extra"]
OLD_HEADER = ["DATE", "STATION", "NAME", "TMP"]
FILES = {
    ("00000000001", 2023): (
        NEW_HEADER,
        [
            ["00000000001", "2023-07-01T00:10:00", "4", "FIELD ONE", "+0300,1", "+0100,1", "x"],
            ["00000000001", "2023-07-01T00:40:00", "4", "FIELD ONE", "+0320,1", "+0100,1", "x"],
            ["00000000001", "2023-07-01T00:40:00", "4", "FIELD ONE", "+0320,1", "+0100,1", "x"],
            ["00000000001", "2023-07-01T01:10:00", "4", "FIELD ONE", "+9999,9", "+0100,1", "x"],
            ["00000000001", "2023-07-01T02:10:00", "4", "FIELD ONE", "+0350,1", "+0100,1", "x"],
        ],
    ),
    ("00000000002", 2023): (
        OLD_HEADER,
        [
            ["2023-07-01T00:20:00", "00000000002", "FIELD TWO", "-0015,1"],
            ["2023-02-30T00:20:00", "00000000002", "FIELD TWO", "+0100,1"],
            ["2023-07-01T01:05:00", "00000000002", "FIELD TWO", "+0010,1"],
        ],
    ),
}


@pytest.fixture(scope="module")
def archive_dir():
    root = tempfile.mkdtemp(prefix="run-archive-", dir="/tmp")
    for (station, year), (header, rows) in FILES.items():
        os.makedirs(os.path.join(root, str(year)), exist_ok=True)
        with open(os.path.join(root, str(year), f"{station}.csv"), "w") as f:
            f.write(",".join(f'"{h}"' for h in header) + "\n")
            for r in rows:
                f.write(",".join(f'"{v}"' for v in r) + "\n")
    return root


@pytest.fixture(scope="module")
def stations(spark):
    rows = [
        ("00000000001", "ONE", "RA", "FIELD ONE", 1.0, 2.0, None, date(2000, 1, 1), None),
        ("00000000002", "TWO", "RB", "FIELD TWO", 3.0, 4.0, 5.0, date(2000, 1, 1), None),
    ]
    return spark.createDataFrame(
        rows,
        "station string, label string, region string, name string, latitude double, longitude double, "
        "elevation_m double, begin_date date, end_date date",
    )


def _empty_inventory(spark):
    return spark.createDataFrame(
        [], "file_name string, station string, year int, landed_at timestamp, header string, byte_size long, "
        "complete boolean"
    )


def test_land_and_read_back(spark, stations, archive_dir, scratch):
    root = tempfile.mkdtemp(prefix="run-landing-", dir=scratch)
    plan = archive.plan_downloads(stations, _empty_inventory(spark), [2023, 2024])
    landed = archive.land_files(archive.fetched_files(plan, "file://" + archive_dir + "/{year}/{station}.csv"), root)
    by_status = {r["file_name"]: r["status"] for r in landed.collect()}
    assert by_status == {"ONE_2023.csv": "landed", "TWO_2023.csv": "landed", "ONE_2024.csv": "failed", "TWO_2024.csv": "failed"}
    lines = archive.landed_lines(landed)
    for (station, _), (header, rows) in FILES.items():
        label, known = "ONE" if station.endswith("1") else "TWO", [c for c in header if c in lines.columns]
        got = lines.where(F.col("file_name") == f"{label}_2023.csv").select(*known).collect()
        same_rows(got, [tuple(v for c, v in zip(header, r) if c in known) for r in rows])
    # Nothing is planned again for the files that landed.
    left = archive.plan_downloads(stations, archive.landed_inventory(landed), [2023, 2024]).collect()
    assert sorted(r["file_name"] for r in left) == ["ONE_2024.csv", "TWO_2024.csv"]


def test_a_failed_fetch_lands_nothing(spark, scratch):
    root = tempfile.mkdtemp(prefix="run-landing-", dir=scratch)
    plan = spark.createDataFrame([("1", 2023, "ONE_2023.csv"), ("2", 2023, "TWO_2023.csv"), ("3", 2023, "SIX_2023.csv")], "station string, year int, file_name string")
    served = spark.createDataFrame([("2023/1.csv", None, "TMP\n1\n"), ("2023/2.csv", 99, "TMP\n1\n")], "path string, byte_size long, body string")
    files = archive.files_of_table(plan, served)
    with pytest.raises(Exception, match="made up"):
        archive.land_files(files.withColumn("body", F.when(F.col("station") == "2", F.raise_error(F.lit("made up"))).otherwise(F.col("body"))), root)
    with pytest.raises(FileNotFoundError):
        read_table(spark, root, "landed_files")
    landed = archive.land_files(files, root)
    same_rows(landed.select("file_name", "status", "body").collect(), [("ONE_2023.csv", "landed", "TMP\n1\n"), ("TWO_2023.csv", "cut off", None), ("SIX_2023.csv", "failed", None)])


def test_full_refresh_equals_direct_build(spark, stations, subareas, archive_dir, scratch):
    root = tempfile.mkdtemp(prefix="run-tables-", dir=scratch)
    empty_lines = spark.createDataFrame([], "STATION string, DATE string, TMP string, file_name string")
    empty_pages = spark.createDataFrame(
        [], "page_id long, parent string, subba string, start_period string, end_period string, offset_rows long, "
        "page_length long, requested_at timestamp, status int, body string"
    )
    fetch = fake_service(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    result = full_refresh(
        stations, root, inventory=_empty_inventory(spark), lines=empty_lines, subareas=subareas, stored_pages=empty_pages,
        files_of=lambda plan: archive.fetched_files(plan, "file://" + archive_dir + "/{year}/{station}.csv"),
        pages_of=lambda todo: load_service.fetch_pages(todo, "made-up-key", "https://service.invalid", PAGE, throttle_pause=0.0, fetch=fetch),
        years=[2023], start="2023-07-01T00", end="2023-07-01T23",
    )
    combined = result.tables["hourly_weather_load"]
    # The same tables built directly from the refreshed raw tables.
    direct = hourly_run(
        result.tables["weather_obs"], result.tables["weather_files"], stations, result.tables["load_pages"],
        tempfile.mkdtemp(prefix="run-direct-", dir=scratch),
    ).tables["hourly_weather_load"]
    same_rows(combined.collect(), direct.select(*combined.columns).collect())
    # Brute force: ONE averages 30.0, 32.0, 32.0 in hour 0; hour 1 has only the missing marker.
    got = {(r["location"], r["hour_utc"]): (r["temp"], r["load_mwh"]) for r in combined.collect()}
    assert got[("ONE", datetime(2023, 7, 1, 0))] == pytest.approx((94.0 / 3, 150.0))
    assert got[("ONE", datetime(2023, 7, 1, 1))][0] is None
    assert got[("TWO", datetime(2023, 7, 1, 0))][0] == pytest.approx(-1.5)
    assert result.counts["weather_obs"] == 8
    assert result.counts["fetched_pages"] == 7
    assert "curvature_labels" in result.tables and "daily_heat_load" in result.tables


def test_row_of_a_line_holds_no_other_line_of_its_file(spark):
    files = spark.createDataFrame([("2023/a.csv", None, "DATE,TMP\n2023-01-01T00:00:00,+0010\n\n2023-01-01T01:00:00,")], "path string, byte_size long, body string")
    lines = archive.lines_of_files(files)
    assert [tuple(r) for r in lines.select("path", "DATE", "TMP").orderBy("DATE").collect()] == [
        ("2023/a.csv", "2023-01-01T00:00:00", "+0010"), ("2023/a.csv", "2023-01-01T01:00:00", None)
    ]
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    exploded = plan[plan.index("Generate"):].split(", false, ")[0]
    assert exploded.endswith("[1]"), "the text of the file must be dropped as its lines are made"


def test_landed_files_are_stored_so_that_few_are_read_at_once(spark, scratch):
    """Made-up texts in one task: a row group, which a reader may take whole, holds only some of them."""
    texts = [("s", 2023, f"f{k}.csv", None, f"STATION\n{k}\n" * 1000, None) for k in range(20)]
    root = tempfile.mkdtemp(prefix="run-landed-", dir=scratch)
    landed = archive.land_files(spark.createDataFrame(texts, archive.FETCHED).coalesce(1), root)
    [stored] = [pq.ParquetFile(path.removeprefix("file://")).metadata for path in landed.inputFiles()]
    assert [stored.row_group(k).num_rows for k in range(stored.num_row_groups)] == [8, 8, 4]
    assert landed.where("status = 'landed'").count() == 20
    assert spark.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "4096"
