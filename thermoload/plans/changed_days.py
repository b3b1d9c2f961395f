"""Refresh by change: stored tables brought up to date by rewriting only what new files and loads touch.

Changed keys are handed on from table to table: hours of new files and of
revised loads, the days and months that those hours lie in, the runs of hot days
beside them, and the locations whose load curve has to be fitted again. Each
table then equals one that is built anew from all files and loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoload.operators import combine, daily, load
from thermoload.operators.moments import merged, moments, solved
from thermoload.plans.incremental import HOURLY_TEMP, apply_files
from thermoload.sources.tables import list_dir
from thermoload.streaming.hot_days import FLAGS, apply_days
from thermoload.streaming.page_hours import HOURLY_LOAD
from thermoload.streaming.sink import bucket_of, keyed_table, kept_once, month_of, upsert

TEMPS, LOADS, COMBINED = "current_hourly_temp", "current_hourly_load", "current_hourly_weather_load"
DAY_FLAGS, DAYS = "current_heatwave_flags", "current_daily_heat_load"
MONTHS, FITS, LOG = "current_monthly_moments", "current_load_fits", "refreshed_files"

HOURLY_BOTH = "hour_utc timestamp_ntz, location string, temp double, load_mwh double, month date"
DAILY_BOTH = (
    "location string, region string, day_utc date, daily_max_temp_c double, avg_temp_c double, is_hot_day int, "
    "is_heatwave_day int, daily_total_mwh double, daily_peak_mwh double, month date"
)
FIGURES = ["daily_max_temp_c", "avg_temp_c", "is_hot_day", "is_heatwave_day", "daily_total_mwh", "daily_peak_mwh"]


def _differs(a: Column, b: Column, tolerance: float) -> Column:
    """Whether two numbers are further apart than ``tolerance``; NULL equals NULL only."""
    return ~a.eqNullSafe(b) & F.coalesce(F.abs(a - b) > tolerance, F.lit(True))


def changed_rows(old: DataFrame, new: DataFrame, key: list[str], tolerance: float = 1e-6) -> DataFrame:
    """Rows of daily tables that differ: ``key``, ``change`` ('new', 'gone' or 'changed'), ``region`` and the figures of the new row."""
    before = old.select(*key, F.struct("region", *FIGURES).alias("before"))
    both = new.select(*key, F.struct("region", *FIGURES).alias("now")).join(before, key, "full")
    other = ~F.col("now.region").eqNullSafe(F.col("before.region"))
    for name in FIGURES:
        other |= _differs(F.col(f"now.{name}"), F.col(f"before.{name}"), tolerance)
    change = F.when(F.col("before").isNull(), "new").when(F.col("now").isNull(), "gone").when(other, "changed")
    return both.select(*key, change.alias("change"), "now.*").where("change IS NOT NULL")


def refresh_days(lines: DataFrame, files: DataFrame, stations: DataFrame, region_load: DataFrame, root: str) -> DataFrame:
    """Bring the tables under ``root`` up to date; returns the location-days that changed (see ``changed_rows``).

    ``files`` is the inventory; of ``lines``, only those of files that landed
    since the last refresh are read, and they replace what those files had
    before. ``region_load`` is the hourly load of all regions as it is now.
    The first call builds all tables. A refresh that stopped is finished by
    calling it again with the same input.
    """
    spark, day, hour = lines.sparkSession, ["location", "day_utc"], ["location", "hour_utc"]
    log = [n for n in list_dir(spark, f"{root}/{LOG}") if n.isdigit()]
    work = f"{root}/refresh-{len(log)}"
    done = spark.read.parquet(*[f"{root}/{LOG}/{n}" for n in log]) if log else None
    names = files.select("file_name", "landed_at").dropDuplicates(["file_name"])
    if done is not None:
        names = names.join(done, ["file_name", "landed_at"], "left_anti")
    names = kept_once(spark, f"{work}/files", names)

    hours = apply_files(lines, names, stations, root, TEMPS, work)
    temps = keyed_table(spark, root, TEMPS, HOURLY_TEMP)

    stored = keyed_table(spark, root, LOADS, HOURLY_LOAD).select("region", "hour_utc", F.struct("load_mwh").alias("before"))
    loads = region_load.select("region", "hour_utc", F.struct("load_mwh").alias("now")).join(stored, ["region", "hour_utc"], "full")
    other = F.col("now").isNull() | F.col("before").isNull() | _differs(F.col("now.load_mwh"), F.col("before.load_mwh"), 1e-9)
    revised = loads.where(other).select("region", "hour_utc", F.col("now").isNotNull().alias("held"), "now.load_mwh", month_of("hour_utc").alias("month"))
    revised = kept_once(spark, f"{work}/loads", revised)
    loads = revised.where("held").select("region", "hour_utc", "load_mwh", "month")
    upsert(loads, root, LOADS, ["region", "hour_utc"], "month", touched=revised, work=work)
    loads = keyed_table(spark, root, LOADS, HOURLY_LOAD)

    regions = combine.location_regions(stations)
    days_of = lambda rows, name="location": rows.select(name, F.col("hour_utc").cast("date").alias("day_utc")).distinct()

    # Hours with both sides, and the fits that follow from them. A revised load matters here only where there is a temperature.
    by_load = temps.join(regions, "location").join(revised.select("region", "hour_utc"), ["region", "hour_utc"], "left_semi")
    touched = hours.select(*hour).unionByName(by_load.select(*hour)).distinct().withColumn("month", month_of("hour_utc"))
    touched = kept_once(spark, f"{work}/both", touched)
    both = combine.join_hourly(temps.join(touched, hour, "left_semi"), loads, stations).withColumn("month", month_of("hour_utc"))
    upsert(both, root, COMBINED, hour, "month", touched=touched, work=work)
    months = touched.select("location", "month").distinct()
    combined = keyed_table(spark, root, COMBINED, HOURLY_BOTH).join(months, ["location", "month"], "left_semi")
    keyed = [rows.withColumn("bucket", bucket_of("location")) for rows in (moments(combined, ["location", "month"]), months)]
    upsert(keyed[0], root, MONTHS, ["location", "month"], "bucket", touched=keyed[1], work=work)
    places = months.select("location", bucket_of("location").alias("bucket")).distinct()
    monthly = keyed_table(spark, root, MONTHS, keyed[0].schema).join(places, "location", "left_semi")
    fits = solved(merged(monthly, ["location"]), ["location"]).withColumn("bucket", bucket_of("location"))
    upsert(fits, root, FITS, ["location"], "bucket", touched=places, work=work)

    # Days, and those whose heatwave turned because a day beside them did.
    days = days_of(hours)
    rows = temps.withColumn("day_utc", F.col("hour_utc").cast("date")).join(days, day, "left_semi").drop("day_utc")
    flagged = apply_days(daily.daily_temp(rows), days, root, DAY_FLAGS, work)
    by_load = days_of(revised, "region").join(regions, "region")
    candidates = flagged.select(*day).unionByName(by_load.select(*day)).distinct()
    flags = keyed_table(spark, root, DAY_FLAGS, FLAGS).join(candidates, day, "left_semi")
    load_days = candidates.join(regions, "location").select("region", "day_utc").distinct()
    some_load = loads.withColumn("day_utc", F.col("hour_utc").cast("date")).join(load_days, ["region", "day_utc"], "left_semi")
    now = daily.join_daily(flags, load.daily_load(some_load), stations)
    old = keyed_table(spark, root, DAYS, DAILY_BOTH).join(candidates, day, "left_semi")
    changes = kept_once(spark, f"{work}/days", changed_rows(old, now, day))
    keyed = changes.withColumn("month", month_of("day_utc"))
    upsert(keyed.where("change != 'gone'").select(*daily.DAILY_COLUMNS, "month"), root, DAYS, day, "month", touched=keyed, work=work)
    names.write.mode("overwrite").parquet(f"{root}/{LOG}/{len(log):08d}")
    return changes
