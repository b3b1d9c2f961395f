"""Observation lines to decoded readings and hourly mean temperatures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoload import config
from thermoload.functions import floor_hour, obs_time, temp_tenths


def station_labels(stations: DataFrame) -> DataFrame:
    """(station, label) for stations that have a label."""
    return stations.where(F.col("label").isNotNull()).select("station", "label")


def label_stations(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``location``: the station's label, else the STATION text unchanged.

    The match is on the exact STATION text, so an id with a stray blank is an
    unknown station. The planner broadcasts the labels while their
    size allows it, and adaptive execution splits a skewed join otherwise.
    """
    labels = (
        station_labels(stations).select(F.col("station").alias("_sid"), F.col("label").alias("_label"))
    )
    return (
        lines.join(labels, F.col("STATION") == F.col("_sid"), "left")
        .withColumn("location", F.coalesce(F.col("_label"), F.col("STATION")))
        .drop("_sid", "_label")
    )


def with_obs_fields(lines: DataFrame, missing: str = config.MISSING_TEMP) -> DataFrame:
    """Add ``ts_utc`` (NULL when DATE is unreadable) and ``tenths``."""
    return lines.withColumns(
        {"ts_utc": obs_time(F.col("DATE")), "tenths": temp_tenths(F.col("TMP"), missing)}
    )


def readings(
    lines: DataFrame,
    stations: DataFrame,
    missing: str = config.MISSING_TEMP,
    scale: float = config.TEMP_SCALE,
) -> DataFrame:
    """Decoded readings: one row per line with a readable DATE.

    Columns ``location, ts_utc, temp_c`` plus ``tenths``, the exact integer
    reading that hourly means are summed from. Repeated lines stay repeated.
    """
    decoded = with_obs_fields(lines.select("STATION", "DATE", "TMP"), missing)
    return (
        label_stations(decoded, stations)
        .where(F.col("ts_utc").isNotNull())
        .select(
            "location",
            "ts_utc",
            (F.col("tenths") / F.lit(scale)).alias("temp_c"),
            "tenths",
        )
    )


def unparsable_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: lines whose DATE is empty, malformed or impossible."""
    return lines.where(obs_time(F.col("DATE")).isNull()).select(
        "file_name", "STATION", "DATE", "TMP"
    )


def hourly_temp(readings_df: DataFrame, scale: float = config.TEMP_SCALE) -> DataFrame:
    """Mean temperature per location and UTC hour.

    The mean is the exact integer sum of tenths over the reading count, divided
    once, so it does not depend on summation order or partitioning. An hour
    whose readings are all missing keeps its row with a NULL mean. Spark runs
    this as a partial (map-side) plus final aggregation, so a station holding a
    large share of the lines is combined before the shuffle.
    """
    return (
        readings_df.groupBy("location", floor_hour(F.col("ts_utc")).alias("hour_utc"))
        .agg(F.sum("tenths").alias("_sum"), F.count("tenths").alias("_n"))
        .select(
            "location",
            "hour_utc",
            F.try_divide(F.col("_sum"), F.col("_n") * F.lit(scale)).alias("temp_c"),
        )
    )
