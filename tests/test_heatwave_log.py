"""The log of heatwaves against lists made anew for every landing date."""

from __future__ import annotations

import tempfile
from datetime import date, datetime, timedelta

import duckdb
import pytest

from tests.conftest import data_dir, same_rows
from thermoload import jobs, sql
from thermoload.plans.heatwave_log import CURRENT, heatwave_log
from thermoload.sources.tables import read_table


def logged(lists):
    """Rows of the log from (landing date, list of heatwaves) in order of dates."""
    rows, before = [], set()
    for day, now in lists:
        rows += [(day, *wave, "added") for wave in now - before] + [(day, *wave, "removed") for wave in before - now]
        before = now
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_log_equals_a_list_for_every_date(spark, scratch, folder):
    d, con, lists = data_dir(folder), duckdb.connect(), []
    con.execute(f"CREATE VIEW stations AS SELECT * FROM read_parquet('{d}/stations.parquet')")
    con.execute(f"CREATE VIEW files AS SELECT * FROM read_parquet('{d}/weather_files.parquet')")
    con.execute(f"CREATE TABLE every_line AS SELECT STATION, DATE, TMP, file_name FROM read_parquet('{d}/weather_obs.parquet')")
    for (day,) in con.execute("SELECT DISTINCT CAST(landed_at AS DATE) FROM files ORDER BY 1").fetchall():
        con.execute("CREATE OR REPLACE VIEW weather_obs AS SELECT * FROM every_line WHERE file_name IN "
                    f"(SELECT file_name FROM files WHERE CAST(landed_at AS DATE) <= DATE '{day}')")
        lists.append((day, {tuple(r[:3]) for r in con.execute(sql.for_job("heatwave_events")).fetchall()}))
    root = tempfile.mkdtemp(prefix="run-waves-", dir=scratch)
    inputs = jobs.lines(spark, d), jobs.weather_files(spark, d), jobs.stations(spark, d)
    assert any(lists[-1][1])
    same_rows(heatwave_log(*inputs, root).collect(), logged(lists))
    same_rows(read_table(spark, root, CURRENT).collect(), list(lists[-1][1]))
    # Half of the files first, and the others by a second call.
    root, middle = tempfile.mkdtemp(prefix="run-waves-", dir=scratch), lists[len(lists) // 2][0]
    heatwave_log(inputs[0], inputs[1].where(f"landed_at < '{middle}'"), inputs[2], root)
    same_rows(heatwave_log(*inputs, root).collect(), logged(lists))


def test_growing_merging_and_withdrawn_heatwaves(spark, scratch):
    """Made-up files: each holds hot days of June 2024 at one station."""
    root, stations = tempfile.mkdtemp(prefix="run-waves-", dir=scratch), spark.createDataFrame([], "station string, label string, region string")
    day = lambda k: date(2024, 6, 1) + timedelta(days=k)

    def log(files):
        lines = [("S", f"{day(k)}T12:00:00", f"{t:+05d},1", name) for name, _, temps in files for k, t in temps.items()]
        table = spark.createDataFrame(lines, "STATION string, DATE string, TMP string, file_name string")
        landed = spark.createDataFrame([(name, datetime(2025, 1, on)) for name, on, _ in files], "file_name string, landed_at timestamp_ntz")
        return heatwave_log(table, landed, stations, root).collect()

    hot, files = 350, [("a", 1, {0: 350, 1: 350, 2: 350, 5: 350, 6: 350, 7: 350})]
    want = [(date(2025, 1, 1), "S", day(0), day(2), "added"), (date(2025, 1, 1), "S", day(5), day(7), "added")]
    same_rows(log(files), want)
    files.append(("b", 2, {3: hot, 4: hot}))  # the gap fills: two heatwaves become one
    want += [(date(2025, 1, 2), *w) for w in [("S", day(0), day(2), "removed"), ("S", day(5), day(7), "removed"), ("S", day(0), day(7), "added")]]
    same_rows(log(files), want)
    files[1] = ("b", 3, {3: hot, 4: 100})  # it lands again, with a cool day
    want += [(date(2025, 1, 3), *w) for w in [("S", day(0), day(7), "removed"), ("S", day(0), day(3), "added"), ("S", day(5), day(7), "added")]]
    same_rows(log(files), want)
    same_rows(log(files), want)
    same_rows(read_table(spark, root, CURRENT).collect(), [("S", day(0), day(3)), ("S", day(5), day(7))])
