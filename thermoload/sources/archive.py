"""Planning and landing of yearly station observation files.

The archive serves one CSV file per station and year. Planning compares the
wanted files with the inventory of landed files. Planned files are fetched on
executors, or taken from a table of what the archive serves, and land together
as one stored table of whole texts, from which their lines are read.
"""

from __future__ import annotations

import urllib.request
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoload import config
from thermoload.sources.tables import WHOLE_TEXTS, few_rows_at_once, write_table

def wanted_files(stations: DataFrame, years: Sequence[int] = config.ARCHIVE_YEARS) -> DataFrame:
    """One wanted file ``LABEL_YEAR.csv`` per station and year (LABEL falls back to the id).

    The years are expanded on each station row with ``explode``, not with a
    join, so the plan stays a narrow projection of the station dimension.
    """
    yrs = F.array(*[F.lit(int(y)) for y in years])
    name = F.coalesce(F.col("label"), F.col("station"))
    return stations.select("station", name.alias("_name"), F.explode(yrs).alias("year")).select(
        "station",
        "year",
        F.concat(F.col("_name"), F.lit("_"), F.col("year").cast("string"), F.lit(".csv")).alias("file_name"),
    )


def plan_downloads(
    stations: DataFrame, files: DataFrame, years: Sequence[int] = config.ARCHIVE_YEARS
) -> DataFrame:
    """Wanted files that are absent from the inventory or only landed incomplete."""
    state = files.groupBy("file_name").agg(F.max(F.col("complete").cast("int")).alias("_complete"))
    return (
        wanted_files(stations, years)
        .dropDuplicates(["station", "year"])
        .join(state, "file_name", "left")
        .where(F.coalesce(F.col("_complete"), F.lit(0)) == 0)
        .select(
            "station",
            "year",
            "file_name",
            F.when(F.col("_complete").isNull(), F.lit("absent")).otherwise(F.lit("incomplete")).alias("reason"),
        )
    )


#: A planned file and the text that was received for it: none when it could not be had, with the reason in ``error``.
FETCHED = "station string, year int, file_name string, byte_size long, body string, error string"


def fetched_files(
    plan: DataFrame, url_template: str = config.ARCHIVE_URL_TEMPLATE, timeout: float = 60.0, max_tasks: int = 8
) -> DataFrame:
    """Request each planned file from its URL; one row per file with its text or the error.

    The plan is spread over at most ``max_tasks`` tasks, which bounds the
    number of requests at a time. A task has no side effects, so one that is
    lost with its executor is simply run again.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                size = body = error = None
                try:
                    with urllib.request.urlopen(url_template.format(year=row.year, station=row.station), timeout=timeout) as answer:
                        announced, data = answer.headers.get("Content-Length"), answer.read()
                    size, body = None if announced is None else int(announced), data.decode("utf-8", "replace")
                except Exception as e:
                    error = f"{type(e).__name__}: {e}"
                yield pd.DataFrame([(row.station, row.year, row.file_name, size, body, error)], columns=[c.split()[0] for c in FETCHED.split(", ")])

    return plan.select("station", "year", "file_name").repartition(max_tasks, "file_name").mapInPandas(fetch, FETCHED)


def files_of_table(plan: DataFrame, archive: DataFrame) -> DataFrame:
    """The planned files from a table (``path``, ``byte_size``, ``body``) of what the archive serves, as ``fetched_files`` returns them."""
    path = F.concat(F.col("year").cast("string"), F.lit("/"), F.col("station"), F.lit(".csv"))
    found = plan.select("station", "year", "file_name", path.alias("path")).join(archive, "path", "left")
    error = F.when(F.col("body").isNull(), F.lit("the archive has no such file"))
    return found.select("station", "year", "file_name", "byte_size", "body", error.alias("error"))


def land_files(files: DataFrame, root: str) -> DataFrame:
    """Land fetched files whole, as one stored table; returns a scan of it.

    The table ``landed_files`` under ``root`` has a row for each planned file:
    ``status`` is 'landed', 'cut off' (shorter than announced) or 'failed',
    and only landed files keep their text in ``body``. Spark publishes the
    table when all tasks are done, on any file system that it can write, so
    neither a failed task nor a stopped run leaves part of a file behind.
    """
    size = F.octet_length("body").cast("long")
    status = F.when(F.col("body").isNull(), "failed").when(size < F.col("byte_size"), "cut off").otherwise("landed")
    now = F.to_timestamp_ntz(F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss"))
    header = F.replace(F.regexp_substr("body", F.lit(r"^[^\r\n]*+")), F.lit('"'), F.lit(""))
    landed = files.select("station", "year", "file_name", status.alias("status"), size.alias("bytes"), "error", header.alias("header"), now.alias("landed_at"), "body")
    landed = landed.withColumn("body", F.when(F.col("status") == "landed", F.col("body")))
    with few_rows_at_once(files.sparkSession):
        return write_table(landed, root, "landed_files", options=WHOLE_TEXTS)


def landed_inventory(landed: DataFrame) -> DataFrame:
    """Inventory rows (the columns of ``weather_files``) for the files that landed."""
    return landed.where("status = 'landed'").select(
        "file_name", "station", "year", "landed_at", "header", F.col("bytes").alias("byte_size"), F.lit(True).alias("complete")
    )


def merge_inventory(old: DataFrame, new: DataFrame) -> DataFrame:
    """The old inventory with every file of ``new`` replacing its old row."""
    cols = ["file_name", "station", "year", "landed_at", "header", "byte_size", "complete"]
    kept = old.select(*cols).join(new.select("file_name"), "file_name", "left_anti")
    typed = new.select(*[F.col(c).cast(old.schema[c].dataType).alias(c) for c in cols])
    return kept.unionByName(typed)


def landed_lines(landed: DataFrame) -> DataFrame:
    """The lines of landed files as ``weather_obs`` rows, each under the columns that its file's own header names."""
    bodies = landed.where("status = 'landed'").select(F.col("file_name").alias("path"), F.lit(None).cast("long").alias("byte_size"), "body")
    return lines_of_files(bodies).withColumnRenamed("path", "file_name")


def merge_lines(old: DataFrame, landed: DataFrame) -> DataFrame:
    """Stored observation lines, with those of landed files in place of the lines that the files had before."""
    names = landed.where("status = 'landed'").select("file_name")
    return old.join(names, "file_name", "left_anti").unionByName(landed_lines(landed), allowMissingColumns=True)


#: Text columns of an observation line, in the order of the raw table.
OBSERVATION_COLUMNS = (
    "STATION DATE SOURCE LATITUDE LONGITUDE ELEVATION NAME REPORT_TYPE CALL_SIGN QUALITY_CONTROL "
    "WND CIG VIS TMP DEW SLP REM"
).split()


def _fields(line: F.Column) -> F.Column:
    """The fields of a comma-separated line, without their quotes; an empty field is empty text."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("(?:[^"]++|"")*+"|[^,]*+)'), F.lit(1))
    return F.transform(
        raw, lambda f: F.when(f.startswith('"'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)
    )


def lines_of_files(files: DataFrame) -> DataFrame:
    """Observation lines of whole archive files: ``path`` and the observation columns, all text.

    ``files`` holds ``path``, ``byte_size`` (announced, may be NULL) and
    ``body``. A body shorter than announced is left out. Fields go to columns
    by the names in the file's own header; absent and empty ones are NULL.

    The header is taken from the body before the lines are, so that a line's
    row holds nothing else of its file. Files are dealt out anew, since a
    single row group can hold very many of them.
    """
    whole = files.where(F.col("byte_size").isNull() | (F.col("byte_size") == F.octet_length("body"))).select("path", "body")
    headed = whole.repartition("path").select("path", "body", _fields(F.split("body", "\r?\n", 2)[0]).alias("names"))
    rows = headed.select("path", "names", F.posexplode(F.split("body", "\r?\n")).alias("place", "line")).where("place > 0")
    fields = rows.where("line != ''").select("path", "names", _fields(F.col("line")).alias("fields"))

    def column(name: str) -> F.Column:
        place = F.array_position("names", F.lit(name))
        return F.nullif(F.when(place > 0, F.get("fields", (place - 1).cast("int"))), F.lit("")).alias(name)

    return fields.select("path", *map(column, OBSERVATION_COLUMNS))
