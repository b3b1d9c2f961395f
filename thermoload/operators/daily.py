"""Daily temperature rollup and the daily weather-load join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoload import config
from thermoload.functions import day_of
from thermoload.operators.combine import location_regions

DAILY_COLUMNS = [
    "location",
    "region",
    "day_utc",
    "daily_max_temp_c",
    "avg_temp_c",
    "is_hot_day",
    "is_heatwave_day",
    "daily_total_mwh",
    "daily_peak_mwh",
]


def daily_temp(hourly_temp: DataFrame) -> DataFrame:
    """Daily maximum and mean of the hourly means per location and UTC day."""
    return hourly_temp.groupBy("location", day_of(F.col("hour_utc")).alias("day_utc")).agg(
        F.max("temp_c").alias("daily_max_temp_c"), F.avg("temp_c").alias("avg_temp_c")
    )


def join_daily(flags: DataFrame, daily_load_df: DataFrame, stations: DataFrame) -> DataFrame:
    """Every location-day with its region's daily load (NULL when none).

    The region comes from the station dimension; unknown or unmapped
    locations keep a NULL region and NULL load.
    """
    with_region = flags.join(location_regions(stations), "location", "left")
    return with_region.join(daily_load_df, ["region", "day_utc"], "left").select(*DAILY_COLUMNS)


def join_daily_legacy(
    flags: DataFrame,
    daily_load_df: DataFrame,
    label_a: str = config.LEGACY_LABEL_A,
    region_a: str = config.LEGACY_REGION_A,
    label_b: str = config.LEGACY_LABEL_B,
    region_b: str = config.LEGACY_REGION_B,
) -> DataFrame:
    """The original two-region daily join.

    Location ``label_a`` joins ``region_a``; every other location joins
    ``region_b``. The reported region is ``region_a`` for ``label_a``,
    ``region_b`` for ``label_b`` and NULL otherwise, although such rows carry
    ``region_b``'s load.
    """
    loc = F.col("location")
    keyed = flags.withColumns(
        {
            "_join_region": F.when(loc == F.lit(label_a), F.lit(region_a)).otherwise(F.lit(region_b)),
            "region": F.when(loc == F.lit(label_a), F.lit(region_a)).when(
                loc == F.lit(label_b), F.lit(region_b)
            ),
        }
    )
    load = daily_load_df.withColumnRenamed("region", "_join_region")
    return keyed.join(load, ["_join_region", "day_utc"], "left").select(*DAILY_COLUMNS)
