"""Load-service pages to records, hourly regional load and daily load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoload.functions import day_of, load_value, parse_hour_label

# The response envelope: response.total (text) and response.data (records).
# Records are read as text maps so that absent fields can be told from NULLs
# and quoted and bare numbers both arrive as text.
PAGE_SCHEMA = T.StructType(
    [
        T.StructField(
            "response",
            T.StructType(
                [
                    T.StructField("total", T.StringType()),
                    T.StructField("data", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
                ]
            ),
        )
    ]
)

# Fields every batch of records must carry somewhere.
REQUIRED_FIELDS = ("period", "parent", "subba", "value")

SERVED = 200
THROTTLED = 429


def latest_served_pages(pages: DataFrame) -> DataFrame:
    """Served pages (status 200), one per (parent, subba, offset_rows).

    A restarted fetch repeats whole pages; the latest request wins (page_id
    breaks ties). Only the page keys are aggregated, and the full pages are
    kept with a semi join on page_id, so page bodies are never shuffled by
    the deduplication itself.
    """
    served = pages.where(F.col("status") == SERVED)
    winners = served.groupBy("parent", "subba", "offset_rows").agg(
        F.max_by("page_id", F.struct("requested_at", "page_id")).alias("page_id")
    )
    return served.join(winners.select("page_id"), "page_id", "left_semi")


def page_payload(pages: DataFrame) -> DataFrame:
    """Add ``total`` (announced record count, text) and ``records`` (array of maps)."""
    parsed = F.from_json(F.col("body"), PAGE_SCHEMA)
    return pages.withColumns(
        {"total": parsed["response"]["total"], "records": parsed["response"]["data"]}
    )


def _field(rec: Column, name: str) -> Column:
    return rec.getItem(name)


def record_maps(pages: DataFrame) -> DataFrame:
    """One row per record of the latest served pages: page key columns and ``rec``."""
    return (
        page_payload(latest_served_pages(pages).select("page_id", "parent", "subba", "offset_rows", "body"))
        .select(
            "page_id",
            F.col("parent").alias("page_parent"),
            F.col("subba").alias("page_subba"),
            "offset_rows",
            F.explode("records").alias("rec"),
        )
    )


def typed_records(recs: DataFrame) -> DataFrame:
    """Typed record columns from ``rec`` maps; a non-number value fails the job."""
    rec = F.col("rec")
    return recs.select(
        _field(rec, "period").alias("period"),
        _field(rec, "parent").alias("parent"),
        _field(rec, "parent-name").alias("parent_name"),
        _field(rec, "subba").alias("subba"),
        _field(rec, "subba-name").alias("subba_name"),
        load_value(_field(rec, "value")).alias("value_mwh"),
    )


def load_records(pages: DataFrame) -> DataFrame:
    """Flatten stored pages into typed records (no field validation)."""
    return typed_records(record_maps(pages))


def field_presence_metrics(recs: DataFrame) -> list[Column]:
    """Aggregates telling whether any record carries each required field."""
    rec = F.col("rec")
    out = [F.count(F.lit(1)).alias("records")]
    for name in REQUIRED_FIELDS:
        out.append(
            F.coalesce(F.max(F.map_contains_key(rec, name).cast("int")), F.lit(0)).alias(name)
        )
    return out


def check_field_presence(values: dict) -> None:
    """Fail on an empty batch or on a required field absent from every record."""
    if not values or int(values.get("records") or 0) == 0:
        raise ValueError("no load records found")
    missing = [n for n in REQUIRED_FIELDS if not int(values.get(n) or 0)]
    if missing:
        raise ValueError(f"load records lack required fields: {', '.join(missing)}")


def hourly_load(records: DataFrame) -> DataFrame:
    """Sum of record values per region (record parent) and hour.

    Repeats inside a page add twice, NULL values are skipped and an all-NULL
    hour stays NULL. Nothing is cleaned here. Partial aggregation runs before
    the shuffle, so a region with many records does not skew it.
    """
    return records.groupBy(
        F.col("parent").alias("region"), parse_hour_label(F.col("period")).alias("hour_utc")
    ).agg(F.sum("value_mwh").alias("load_mwh"))


def distinct_load(hourly: DataFrame) -> DataFrame:
    """Rows equal in region, hour and load taken once."""
    return hourly.select("region", "hour_utc", "load_mwh").distinct()


def daily_load(hourly: DataFrame) -> DataFrame:
    """Daily total and peak of the (uncleaned, de-duplicated) hourly load."""
    return (
        distinct_load(hourly)
        .groupBy("region", day_of(F.col("hour_utc")).alias("day_utc"))
        .agg(F.sum("load_mwh").alias("daily_total_mwh"), F.max("load_mwh").alias("daily_peak_mwh"))
    )
