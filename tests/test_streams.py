"""Streams whose inputs come late, again or on one side only. All rows are made up."""

from __future__ import annotations

import itertools
import json
import tempfile
from datetime import datetime

from tests.conftest import same_rows
from thermoload.streaming import load as lstream

PAGE = "page_id long, parent string, subba string, offset_rows long, requested_at timestamp, status int, body string"
LINE = "STATION string, DATE string, TMP string"


def _page(number, requested, *values):
    """A page of region R, one value an hour from midnight on."""
    data = [{"period": f"2023-07-01T{h:02d}", "parent": "R", "subba": "S", "value": v} for h, v in enumerate(values)]
    return (number, "R", "S", 0, datetime(2023, 8, requested), 200, json.dumps({"response": {"data": data}}))


def _land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_the_latest_copy_of_a_page_counts(spark, scratch):
    landing, root, checkpoint = (tempfile.mkdtemp(prefix="run-pages-", dir=scratch) for _ in range(3))
    schema = spark.createDataFrame([], PAGE).schema
    seen = []
    # A short page, then the same page grown and revised, then a copy older than that.
    for page in (_page(1, 2, "10"), _page(3, 4, "11", "20"), _page(2, 3, "12")):
        _land(spark, landing, [page], PAGE)
        lstream.start_region_hourly_load(spark, landing, schema, root, checkpoint).awaitTermination()
        rows = spark.read.parquet(f"{root}/{lstream.LOAD_TABLE}").orderBy("hour_utc").collect()
        seen.append([r["load_mwh"] for r in rows])
    assert seen == [[10.0], [11.0, 20.0], [11.0, 20.0]]


def test_either_side_of_the_combined_stream_can_come_first(spark, scratch):
    stations = spark.createDataFrame([("1", "AAA", "R")], "station string, label string, region string")
    lines, pages = [("1", "2023-07-01T00:10:00", "+0250,1")], [_page(1, 2, "10")]
    for first in ("lines", "pages"):
        l_dir, p_dir, root, checkpoint = (tempfile.mkdtemp(prefix=f"run-{first}-", dir=scratch) for _ in range(4))
        sides = [(l_dir, lines, LINE), (p_dir, pages, PAGE)]
        counts = []
        for side in sides if first == "lines" else sides[::-1]:
            _land(spark, *side)
            lstream.start_hourly_weather_load(
                spark, l_dir, spark.createDataFrame([], LINE).schema, p_dir, spark.createDataFrame([], PAGE).schema,
                stations, root, checkpoint,
            ).awaitTermination()
            live = spark.read.parquet(f"{root}/{lstream.COMBINED_TABLE}").where("live")
            counts.append(live.count())
        assert counts == [0, 1]
        same_rows(live.select("location", "temp", "load_mwh").collect(), [("AAA", 25.0, 10.0)])
