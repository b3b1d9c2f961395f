"""Heatwave flags by location and day, kept up to date from the days that changed.

Next to the flags stands the list of runs of hot days. A day that turns hot or
cool is compared with the runs beside it alone, so a late reading rewrites the
days of those runs and not a location's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoload import config
from thermoload.operators.heatwaves import FLAG_COLUMNS, flag_hot_days, revised_runs
from thermoload.streaming.sink import keyed_table, kept_once, month_of, upsert

FLAGS = (
    "location string, day_utc date, daily_max_temp_c double, avg_temp_c double, is_hot_day int, is_heatwave_day int, month date"
)
RUNS = "location string, start_day date, end_day date, month date"


def apply_days(
    days: DataFrame,
    touched: DataFrame,
    root: str,
    table: str,
    work: str,
    threshold: float = config.HOT_DAY_C,
    min_days: int = config.HEATWAVE_MIN_DAYS,
) -> DataFrame:
    """Apply new daily temperatures to the flags in ``root/table``; returns the (location, day_utc, month) that it wrote.

    ``touched`` names the days to replace (``location``, ``day_utc``), and
    ``days`` has their new rows as ``daily.daily_temp`` gives them; a day
    without one is removed. Runs are kept in ``<table>_runs``. ``work`` is a
    folder of this batch alone, the same when the batch runs again.
    """
    spark, key = days.sparkSession, ["location", "day_utc"]
    touched = touched.select(*key).distinct()
    now = flag_hot_days(days, threshold)
    old = keyed_table(spark, root, table, FLAGS)
    was = old.select(*key, F.col("is_hot_day").alias("was"))
    hot = touched.join(now.select(*key, "is_hot_day"), key, "left").join(was, key, "left").na.fill(0, ["is_hot_day", "was"])
    turned = kept_once(spark, f"{work}/turned", hot.where("is_hot_day != was").select(*key, "is_hot_day"))

    before, after = revised_runs(keyed_table(spark, root, f"{table}_runs", RUNS), turned)
    both = before.withColumn("now", F.lit(False)).unionByName(after.withColumn("now", F.lit(True)))
    runs = kept_once(spark, f"{work}/runs", both.withColumn("month", month_of("start_day")))
    run_key = ["location", "start_day", "end_day"]
    upsert(runs.where("now").drop("now"), root, f"{table}_runs", run_key, "month", touched=runs.drop("now"), work=work)

    # Days of the runs that changed are written too; their temperatures stay.
    in_run = runs.select("location", "now", "start_day", "end_day", F.explode(F.sequence("start_day", "end_day")).alias("day_utc"))
    written = touched.unionByName(in_run.select(*key)).distinct()
    rest = old.join(written, key, "left_semi").join(touched, key, "left_anti").select(*key, "daily_max_temp_c", "avg_temp_c", "is_hot_day")
    long = F.datediff("end_day", "start_day") + 1 >= min_days
    waves = in_run.where("now").select(*key, long.cast("int").alias("wave"))
    # A hot day outside of the changed runs is as it was.
    kept = old.join(touched, key, "left_semi").select(*key, F.col("is_heatwave_day").alias("before"))
    rows = now.select(*rest.columns).unionByName(rest).join(waves, key, "left").join(kept, key, "left")
    wave = F.when(F.col("is_hot_day") == 1, F.coalesce("wave", "before", F.lit(0))).otherwise(0)
    flags = rows.withColumn("is_heatwave_day", wave).select(*FLAG_COLUMNS, month_of("day_utc").alias("month"))
    flags = kept_once(spark, f"{work}/flags", flags)
    changed = written.withColumn("month", month_of("day_utc"))
    upsert(flags, root, table, key, "month", touched=changed, work=work)
    return changed
