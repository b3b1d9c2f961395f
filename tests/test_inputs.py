"""Values and files as they arrive: numbers, archive text, repeated and revised records. All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import same_rows
from thermoload.functions import load_value
from thermoload.operators import quality
from thermoload.sources import archive, tables


@pytest.mark.parametrize("text", ["NaN", "Infinity", "12d", "1e999", "", "abc"])
def test_values_that_are_no_numbers_fail(spark, text):
    with pytest.raises(Exception, match="not a number"):
        spark.createDataFrame([(text,)], "v string").select(load_value(F.col("v"))).collect()


def test_numbers_pass(spark):
    rows = spark.createDataFrame([("12",), ("-1.5",), ("1e3",), (None,)], "v string").select(load_value(F.col("v"))).collect()
    assert [r[0] for r in rows] == [12.0, -1.5, 1000.0, None]


def test_lines_of_archive_files(spark):
    body = '"STATION","REM","TMP","OTHER"\n"01","he said ""hot"", then left","+0250,1","x"\n\n"02",""\n'
    files = [("2023/1.csv", len(body), body), ("2023/2.csv", len(body) + 1, body), ("2023/3.csv", None, '"TMP"\n'), ("2023/4.csv", None, "")]
    got = archive.lines_of_files(spark.createDataFrame(files, "path string, byte_size long, body string"))
    assert got.columns == ["path", *archive.OBSERVATION_COLUMNS]
    want = [("2023/1.csv", "01", "he said \"hot\", then left", "+0250,1", None), ("2023/1.csv", "02", None, None, None)]
    same_rows(got.select("path", "STATION", "REM", "TMP", "DEW").collect(), want)


def test_a_long_quoted_field(spark):
    remark = 'a, ""b"" ' * 12_000
    files = [("2023/1.csv", None, f'"REM","TMP"\n"{remark}","+0250,1"\n')]
    got = archive.lines_of_files(spark.createDataFrame(files, "path string, byte_size long, body string")).select("REM", "TMP").collect()
    same_rows(got, [(remark.replace('""', '"'), "+0250,1")])


RECORD = "parent string, subba string, period string, value_mwh double"


def test_revised_hours(spark):
    stored = [("R", "A", "2023-01-01T00", 1.0), ("R", "A", "2023-01-01T00", 2.0), ("R", "A", "2023-01-01T01", None), ("R", "A", "2023-01-01T02", 5.0)]
    current = [("R", "A", "2023-01-01T00", 3.0), ("R", "A", "2023-01-01T01", 4.0), ("R", "A", "2023-01-01T03", 5.0)]
    got = quality.revised_hours(spark.createDataFrame(stored, RECORD), spark.createDataFrame(current, RECORD)).collect()
    assert [(r["subba"], r["hour_utc"].hour, r["stored_mwh"], r["current_mwh"]) for r in got] == [("A", 1, None, 4.0)]


def test_inherited_load(spark):
    rows = [("R", s, f"2023-01-01T0{h}", float(v)) for s, vs in {"A": [1, 2, 3], "B": [1, 2, 4], "C": [9]}.items() for h, v in enumerate(vs)]
    got = quality.inherited_load(spark.createDataFrame(rows + rows[:1], RECORD)).collect()
    same_rows(got, [("R", "A", "B", 3, 2, 2 / 3), ("R", "A", "C", 1, 0, 0.0), ("R", "B", "C", 1, 0, 0.0)])


def test_a_failed_write_leaves_the_table(spark, scratch):
    root = f"{scratch}/versions"
    tables.write_table(spark.range(3), root, "t")
    with pytest.raises(ZeroDivisionError):
        tables.write_table(spark.range(5), root, "t", validate=lambda: 1 // 0)
    assert tables.read_table(spark, root, "t").count() == 3
    tables.write_table(spark.range(4), root, "t")
    assert tables.read_table(spark, root, "t").count() == 4
    assert [r[0] for r in tables.list_tables(spark, root).collect()] == ["t"]


def test_loads_do_not_depend_on_the_order_of_adding(spark):
    values = [0.1, 0.2, 0.3, 1e6, 0.7]
    one = [("R", "A", "2024-01-01T00", v) for v in values]
    frames = [spark.createDataFrame(rows, RECORD).coalesce(1) for rows in (one, one[::-1])]
    assert quality.revised_hours(*frames).count() == 0
    # Values beyond the decimals' range are still added, and small differences still tell.
    large = spark.createDataFrame([("R", "A", "2024-01-01T00", 1e200), ("R", "A", "2024-01-01T01", 1e-12)], RECORD)
    small = spark.createDataFrame([("R", "A", "2024-01-01T00", 1e200), ("R", "A", "2024-01-01T01", 2e-12)], RECORD)
    got = [(r["hour_utc"].hour, r["stored_mwh"], r["current_mwh"]) for r in quality.revised_hours(large, small).collect()]
    assert got == [(1, 1e-12, 2e-12)]
