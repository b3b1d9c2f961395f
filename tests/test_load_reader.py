"""The load service read as a data source, with a made-up service that answers every hour asked for."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest

from thermoload.sources.load_reader import HOUR_LABEL, LoadServiceSource, register_load_reader

AREAS = [["RA", "S1"], ["RA", "S2"], ["RB", "S1"]]


def answer(url, params, timeout):
    """Records of the hours asked for; each names the request that brought it."""
    at, last = (datetime.strptime(params[k], HOUR_LABEL) for k in ("start", "end"))
    hours = [at + timedelta(hours=i) for i in range(int((last - at) / timedelta(hours=1)) + 1)]
    request = f"{params['start']}..{params['end']}"
    data = [
        {
            "period": hour.strftime(HOUR_LABEL),
            "parent": params["facets[parent][0]"],
            "subba": params["facets[subba][0]"],
            "parent-name": request,
            "value": None if hour.hour == 5 else hour.hour,
        }
        for hour in hours[params["offset"] : params["offset"] + params["length"]]
    ]
    return 200, json.dumps({"response": {"total": str(len(hours)), "data": data}})


class MadeUpService(LoadServiceSource):
    fetch = staticmethod(answer)


@pytest.fixture
def load(spark):
    register_load_reader(spark, MadeUpService)
    options = {"accessKey": "made-up", "subareas": json.dumps(AREAS), "start": "2024-01-01T00", "end": "2024-01-04T23", "pageSize": "10"}
    return lambda **more: spark.read.format("load_service").options(**options, **more).load()


@pytest.mark.parametrize("slice_hours", [9, 10, 1000])
def test_all_hours_come_once(load, slice_hours):
    rows = load(sliceHours=slice_hours, maxTasks=4).collect()
    assert len(rows) == len({(r.parent, r.subba, r.period) for r in rows}) == 3 * 96
    assert {r.value for r in rows if r.period.endswith("T05")} == {None}
    assert {r.value for r in rows if r.period.endswith("T23")} == {"23"}


@pytest.mark.parametrize(
    ("condition", "first", "last", "rows"),
    [
        ("period >= '2024-01-02T03' AND period < '2024-01-02T06'", "2024-01-02T03", "2024-01-02T05", 9),
        ("period > '2024-01-04' AND subba = 'S1'", "2024-01-04T00", "2024-01-04T23", 48),
        ("period = '2024-01-03T07' AND parent IN ('RB', 'RC')", "2024-01-03T07", "2024-01-03T07", 1),
        ("period <= '2024-01-01T01' AND value = '1'", "2024-01-01T00", "2024-01-01T01", 3),
    ],
)
def test_only_the_hours_of_a_condition_are_requested(load, condition, first, last, rows):
    got = load(sliceHours=1000).where(condition).collect()
    assert {r.parent_name for r in got} == {f"{first}..{last}"}
    assert len(got) == rows


def test_nothing_left_to_request(load):
    assert load().where("period > '2025'").count() == 0
    assert load().where("parent = 'RC'").count() == 0


def test_an_access_key_is_needed(load, spark):
    with pytest.raises(Exception, match="access key"):
        spark.read.format("load_service").option("subareas", "[]").load().collect()
