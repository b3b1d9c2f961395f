"""Analyses of the combined hourly table (hour_utc, location, temp, load_mwh)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoload import config
from thermoload.functions import day_of, nan_to_null, temp_band

BAND_COLUMNS = {"cold": config.BAND_COLD, "hot": config.BAND_HOT, "normal": config.BAND_NORMAL}


def with_band(combined: DataFrame, cold_edge: float = config.COLD_EDGE_C, hot_edge: float = config.HOT_EDGE_C) -> DataFrame:
    """Add ``temp_category`` (cold, normal or hot band label)."""
    return combined.withColumn("temp_category", temp_band(F.col("temp"), cold_edge, hot_edge))


def band_mean_load(combined: DataFrame, cold_edge: float = config.COLD_EDGE_C, hot_edge: float = config.HOT_EDGE_C) -> DataFrame:
    """Mean load per location and band present; NaN and NULL loads skipped."""
    return (
        with_band(combined, cold_edge, hot_edge)
        .groupBy("location", "temp_category")
        .agg(F.avg(nan_to_null(F.col("load_mwh"))).alias("mean_load_mwh"))
    )


def band_pivot(band_means: DataFrame) -> DataFrame:
    """One row per location with a column per band (``cold, hot, normal``).

    Pivoting on the fixed list of labels avoids the extra job that discovers
    pivot values; an absent band is NULL.
    """
    labels = list(BAND_COLUMNS.values())
    pivoted = band_means.groupBy("location").pivot("temp_category", labels).agg(
        F.first("mean_load_mwh")
    )
    return pivoted.select(
        "location", *[F.col(f"`{label}`").alias(name) for name, label in BAND_COLUMNS.items()]
    )


def band_hour_counts(combined: DataFrame) -> DataFrame:
    """Hours per location and band, with how many lack a load or a temperature."""
    return (
        with_band(combined)
        .groupBy("location", "temp_category")
        .agg(
            F.count(F.lit(1)).alias("hours"),
            F.count_if(F.col("load_mwh").isNull()).alias("null_load"),
            F.count_if(F.col("temp").isNull()).alias("null_temp"),
        )
    )


def location_counts(combined: DataFrame) -> DataFrame:
    """Rows per location, largest first (ties by location)."""
    return (
        combined.groupBy("location")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.desc("rows"), F.asc("location"))
    )


def locations(combined: DataFrame) -> DataFrame:
    """Distinct locations."""
    return combined.select("location").distinct()


def location_series(combined: DataFrame, location: str) -> DataFrame:
    """One location's hourly (temperature, load) points in hour order."""
    return (
        combined.where(F.col("location") == F.lit(location))
        .select("hour_utc", "temp", "load_mwh")
        .orderBy("hour_utc")
    )


def daily_mean_load(combined: DataFrame) -> DataFrame:
    """Mean of the cleaned hourly load per location and UTC date."""
    return combined.groupBy("location", day_of(F.col("hour_utc")).alias("day_utc")).agg(
        F.avg(nan_to_null(F.col("load_mwh"))).alias("mean_load_mwh")
    )


def daily_location_series(combined: DataFrame, location: str) -> DataFrame:
    """One location's daily mean load in date order."""
    return (
        daily_mean_load(combined.where(F.col("location") == F.lit(location)))
        .select("day_utc", "mean_load_mwh")
        .orderBy("day_utc")
    )


def temp_range(combined: DataFrame) -> DataFrame:
    """Lowest and highest temperature per location, rows with NULL load included."""
    t = nan_to_null(F.col("temp"))
    return combined.groupBy("location").agg(F.min(t).alias("min_temp"), F.max(t).alias("max_temp"))


def load_by_hour_of_day(combined: DataFrame) -> DataFrame:
    """Average daily profile: mean temperature and load per UTC hour of day."""
    return combined.groupBy("location", F.hour("hour_utc").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg(nan_to_null(F.col("temp"))).alias("mean_temp"),
        F.avg(nan_to_null(F.col("load_mwh"))).alias("mean_load_mwh"),
    )


def monthly_summary(combined: DataFrame) -> DataFrame:
    """Per location and calendar month: hours, temperature and load summary."""
    t = nan_to_null(F.col("temp"))
    load = nan_to_null(F.col("load_mwh"))
    month = F.trunc(day_of(F.col("hour_utc")), "month")
    return combined.groupBy("location", month.alias("month")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg(t).alias("mean_temp"),
        F.max(t).alias("max_temp"),
        F.avg(load).alias("mean_load_mwh"),
        F.max(load).alias("peak_load_mwh"),
    )


def hottest_hours(combined: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hottest hours per location (earlier hour first on ties).

    ``row_number() <= k`` lets Spark insert a partial per-group limit before
    the shuffle, so only ``k`` rows per location and partition move.
    """
    w = Window.partitionBy("location").orderBy(F.desc("temp"), F.asc("hour_utc"))
    return (
        combined.where(F.col("temp").isNotNull() & ~F.isnan("temp"))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(k))
        .select("location", "rank", "hour_utc", "temp", "load_mwh")
    )


def approx_percentiles(
    df: DataFrame, key: str, value: str, probs: list[float], names: list[str], accuracy: int = 10000
) -> DataFrame:
    """Exact count and approximate percentiles of ``value`` per ``key``.

    ``percentile_approx`` keeps a bounded sketch per group and returns actual
    values; ``accuracy`` 10000 bounds the rank error at 0.01% of n.
    """
    v = F.col(value)
    ps = F.percentile_approx(v, probs, accuracy)
    return (
        df.where(v.isNotNull() & ~F.isnan(v))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"), ps.alias("_p"))
        .select(key, "n", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])
    )


def peak_load_days(daily_load_df: DataFrame, flags: DataFrame, stations_map: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` days by total load per region, with a heatwave marker.

    ``any_heatwave`` is true when a location mapped to the region had a
    heatwave day that date.
    """
    w = Window.partitionBy("region").orderBy(F.desc("daily_total_mwh"), F.asc("day_utc"))
    top = (
        daily_load_df.where(F.col("daily_total_mwh").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(k))
    )
    hw = (
        flags.where(F.col("is_heatwave_day") == 1)
        .join(stations_map, "location", "inner")
        .select("region", "day_utc")
        .distinct()
        .withColumn("any_heatwave", F.lit(True))
    )
    return top.join(hw, ["region", "day_utc"], "left").select(
        "region",
        "rank",
        "day_utc",
        "daily_total_mwh",
        "daily_peak_mwh",
        F.coalesce(F.col("any_heatwave"), F.lit(False)).alias("any_heatwave"),
    )


def region_daily_peak_hour(region_load: DataFrame) -> DataFrame:
    """Per region and day: the largest hourly load and the earliest hour reaching it."""
    load = F.col("load_mwh")
    return (
        region_load.where(load.isNotNull())
        .groupBy("region", day_of(F.col("hour_utc")).alias("day_utc"))
        .agg(
            F.min_by("hour_utc", F.struct((-load).alias("l"), F.col("hour_utc").alias("h"))).alias("peak_hour"),
            F.max(load).alias("peak_mwh"),
        )
    )


def heatwave_load_uplift(daily_joined: DataFrame) -> DataFrame:
    """Mean daily regional load on heatwave days versus other days, per location."""
    hw = F.col("is_heatwave_day") == 1
    total = F.col("daily_total_mwh")
    agg = (
        daily_joined.where(total.isNotNull())
        .groupBy("location")
        .agg(
            F.count_if(hw).alias("heatwave_days"),
            F.count_if(~hw).alias("other_days"),
            F.avg(F.when(hw, total)).alias("heatwave_mean_mwh"),
            F.avg(F.when(~hw, total)).alias("other_mean_mwh"),
        )
    )
    return agg.withColumn(
        "uplift",
        F.when(F.col("other_mean_mwh") != 0, F.col("heatwave_mean_mwh") / F.col("other_mean_mwh")),
    )


def degree_days_by_month(daily_joined: DataFrame, base_c: float = config.DEGREE_DAY_BASE_C) -> DataFrame:
    """Heating and cooling degree days per location and UTC calendar month.

    A day's heating degrees are how far its mean temperature lies below
    ``base_c`` and its cooling degrees how far above; both are summed over
    the month's days that have a mean temperature. The month's total
    regional load (sum of the daily totals, NULL days skipped) sits beside
    them, so demand can be read against heating and cooling need.
    """
    t = F.col("avg_temp_c")
    return daily_joined.groupBy("location", F.trunc("day_utc", "month").alias("month")).agg(
        F.count(t).alias("days_with_temp"),
        F.sum(F.greatest(F.lit(float(base_c)) - t, F.lit(0.0))).alias("heating_degree_days"),
        F.sum(F.greatest(t - F.lit(float(base_c)), F.lit(0.0))).alias("cooling_degree_days"),
        F.sum("daily_total_mwh").alias("total_load_mwh"),
    )


def station_hour_coverage(hourly_temp_df: DataFrame) -> DataFrame:
    """Hourly rows and hours with a temperature per location and UTC day."""
    return hourly_temp_df.groupBy("location", day_of(F.col("hour_utc")).alias("day_utc")).agg(
        F.count(F.lit(1)).alias("hours"), F.count("temp_c").alias("valid_hours")
    )
