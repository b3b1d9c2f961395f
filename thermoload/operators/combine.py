"""Station-to-region mapping and the hourly weather-load join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoload import config


def station_region_map(stations: DataFrame) -> DataFrame:
    """(station, location, region) for stations with a region.

    ``location`` is the station's label, or its id when it has none, which is
    the same name its readings carry after labelling.
    """
    return stations.where(F.col("region").isNotNull()).select(
        "station",
        F.coalesce(F.col("label"), F.col("station")).alias("location"),
        "region",
    )


def location_regions(stations: DataFrame) -> DataFrame:
    """(location, region) for mapped stations."""
    return station_region_map(stations).select("location", "region")


def attach_region(by_location: DataFrame, stations: DataFrame, how: str = "inner") -> DataFrame:
    """Add each location's ``region``; unmapped locations drop out (inner) or get NULL (left)."""
    return by_location.join(location_regions(stations), "location", how)


def drop_impossible_load(
    df: DataFrame, low: float = config.LOAD_LOW, high: float = config.LOAD_HIGH, col: str = "load_mwh"
) -> DataFrame:
    """Remove loads ``<= low`` or ``> high``; NULL loads stay.

    NaN and infinities are removed too (NaN compares above every number).
    """
    c = F.col(col)
    return df.where(c.isNull() | ((c > F.lit(low)) & (c <= F.lit(high))))


def join_hourly(hourly_temp: DataFrame, region_load: DataFrame, stations: DataFrame) -> DataFrame:
    """Combined hourly table: location-hours with their region's load, cleaned.

    Inner joins on the station's region and the exact hour; impossible loads
    are dropped after the regional sum, NULL loads and temperatures stay.
    Columns ``hour_utc, location, temp, load_mwh``.
    """
    weather = attach_region(hourly_temp, stations)
    joined = weather.join(region_load, ["region", "hour_utc"], "inner").select(
        "hour_utc", "location", F.col("temp_c").alias("temp"), "load_mwh"
    )
    return drop_impossible_load(joined)


def region_hourly_temp(hourly_temp: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean hourly temperature per region across its mapped locations.

    Each location-hour weighs once; ``stations`` counts location-hours with a
    temperature.
    """
    return (
        attach_region(hourly_temp, stations)
        .groupBy("region", "hour_utc")
        .agg(F.count("temp_c").alias("stations"), F.avg("temp_c").alias("temp_c"))
    )


def region_weather_load(region_temp: DataFrame, region_load: DataFrame) -> DataFrame:
    """Regional load joined to the region's mean temperature, impossible loads dropped."""
    joined = region_temp.join(region_load, ["region", "hour_utc"], "inner").select(
        "region", "hour_utc", "temp_c", "load_mwh"
    )
    return drop_impossible_load(joined)
