"""Hot days, runs of consecutive hot days, and heatwaves.

A run is a maximal set of hot days of one location on consecutive dates; a
cool day, a NULL maximum or a missing date ends it. Runs are found with the
gaps-and-islands rule: numbering a location's hot days by date and
subtracting that number from the day number gives a value that is constant
exactly within a run. Windows are partitioned by location only (never by
year or month, so runs cross those edges). A location's daily rows are
bounded by its calendar span, not by the volume of readings, so a window
partition stays small however many readings a station has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoload import config

FLAG_COLUMNS = [
    "location",
    "day_utc",
    "daily_max_temp_c",
    "avg_temp_c",
    "is_hot_day",
    "is_heatwave_day",
]


def flag_hot_days(daily: DataFrame, threshold: float = config.HOT_DAY_C) -> DataFrame:
    """``is_hot_day`` 1 when the daily maximum reaches ``threshold``, else 0 (NULL gives 0)."""
    return daily.withColumn(
        "is_hot_day",
        F.when(F.col("daily_max_temp_c") >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0)),
    )


def _run_id(partition_cols: list[str]) -> F.Column:
    w = Window.partitionBy(*partition_cols).orderBy("day_utc")
    return F.unix_date(F.col("day_utc")).cast("long") - F.row_number().over(w)


def flag_heatwaves(
    daily: DataFrame,
    threshold: float = config.HOT_DAY_C,
    min_days: int = config.HEATWAVE_MIN_DAYS,
) -> DataFrame:
    """Add ``is_hot_day`` and ``is_heatwave_day`` to each location-day.

    Input must be unique per location and day. Numbering within (location,
    is_hot_day) makes the run id of hot days constant over consecutive dates;
    a day is a heatwave day when it is hot and its run has at least
    ``min_days`` days. Both windows share one shuffle by location.
    """
    hot = flag_hot_days(daily, threshold).withColumn(
        "_run", _run_id(["location", "is_hot_day"])
    )
    run_len = F.count(F.lit(1)).over(Window.partitionBy("location", "is_hot_day", "_run"))
    return hot.withColumn(
        "is_heatwave_day",
        F.when((F.col("is_hot_day") == 1) & (run_len >= F.lit(min_days)), F.lit(1)).otherwise(F.lit(0)),
    ).select(*FLAG_COLUMNS)


def hot_runs(flags: DataFrame, min_days: int = config.HEATWAVE_MIN_DAYS) -> DataFrame:
    """Every run of consecutive hot days: extent, length, peak and mean maximum."""
    hot = flags.where(F.col("is_hot_day") == 1).withColumn("_run", _run_id(["location"]))
    return (
        hot.groupBy("location", "_run")
        .agg(
            F.min("day_utc").alias("start_day"),
            F.max("day_utc").alias("end_day"),
            F.count(F.lit(1)).alias("days"),
            F.max("daily_max_temp_c").alias("peak_temp_c"),
            F.avg("daily_max_temp_c").alias("mean_max_temp_c"),
        )
        .withColumn("is_heatwave", (F.col("days") >= F.lit(min_days)).cast("int"))
        .drop("_run")
    )


def _with_neighbours(runs: DataFrame, reach: int) -> DataFrame:
    """One row per day of each run, and of the ``reach`` days before and after it."""
    days = F.sequence(F.date_sub("start_day", reach), F.date_add("end_day", reach))
    return runs.select("location", "start_day", "end_day", F.explode(days).alias("day_utc"))


def revised_runs(runs: DataFrame, turned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The runs that days which became or ceased to be hot touch: as they were, and as they are now.

    ``runs`` are the runs so far (``location, start_day, end_day``) and
    ``turned`` the days in question with their new ``is_hot_day``. A day
    touches the runs that hold it or end right beside it, so it can lengthen,
    join, split or end them; no other run is looked at.
    """
    key = ["location", "day_utc"]
    touched = _with_neighbours(runs, 1).join(turned.select(*key), key, "left_semi").select("location", "start_day", "end_day").distinct()
    hot = turned.where("is_hot_day = 1").select(*key)
    days = _with_neighbours(touched, 0).select(*key).join(turned.select(*key), key, "left_anti").unionByName(hot)
    now = days.withColumn("_run", _run_id(["location"])).groupBy("location", "_run")
    return touched, now.agg(F.min("day_utc").alias("start_day"), F.max("day_utc").alias("end_day")).drop("_run")


def heatwave_events(flags: DataFrame, min_days: int = config.HEATWAVE_MIN_DAYS) -> DataFrame:
    """Runs of at least ``min_days`` hot days, one row per heatwave."""
    return hot_runs(flags, min_days).where(F.col("is_heatwave") == 1).select(
        "location", "start_day", "end_day", "days", "peak_temp_c", "mean_max_temp_c"
    )


def load_buildup(events: DataFrame, daily_load: DataFrame) -> DataFrame:
    """Mean load of each day of heatwaves, from the first day on, and its mean ratio to the day before they began.

    ``daily_load`` has a ``mean_load_mwh`` for each ``location`` and
    ``day_utc``. Heatwaves without a load on the day before are left out, and
    so are their days without one.
    """
    load = daily_load.select("location", "day_utc", "mean_load_mwh").where(F.col("mean_load_mwh").isNotNull())
    base = load.select("location", F.date_add("day_utc", 1).alias("start_day"), F.col("mean_load_mwh").alias("_base"))
    days = (
        events.join(base, ["location", "start_day"])
        .withColumn("day_utc", F.explode(F.sequence("start_day", "end_day")))
        .join(load, ["location", "day_utc"])
    )
    number = (F.datediff("day_utc", "start_day") + 1).alias("day_number")
    return days.groupBy("location", number).agg(
        F.count("*").alias("heatwaves"),
        F.avg("mean_load_mwh").alias("mean_load_mwh"),
        F.avg(F.try_divide("mean_load_mwh", "_base")).alias("mean_ratio"),
    )


def flag_counts(flags: DataFrame) -> DataFrame:
    """Days per location and (is_hot_day, is_heatwave_day) pair."""
    return flags.groupBy("location", "is_hot_day", "is_heatwave_day").agg(
        F.count(F.lit(1)).alias("days")
    )


def hot_days_by_year(flags: DataFrame, min_days: int = config.HEATWAVE_MIN_DAYS) -> DataFrame:
    """Per location and year: days, hot days, heatwave days and heatwaves started."""
    per_year = flags.groupBy("location", F.year("day_utc").alias("year")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("is_hot_day").cast("long").alias("hot_days"),
        F.sum("is_heatwave_day").cast("long").alias("heatwave_days"),
    )
    starts = (
        heatwave_events(flags, min_days)
        .groupBy("location", F.year("start_day").alias("year"))
        .agg(F.count(F.lit(1)).alias("heatwaves"))
    )
    return per_year.join(starts, ["location", "year"], "left").select(
        "location",
        "year",
        "days",
        "hot_days",
        "heatwave_days",
        F.coalesce(F.col("heatwaves"), F.lit(0)).cast("long").alias("heatwaves"),
    )
