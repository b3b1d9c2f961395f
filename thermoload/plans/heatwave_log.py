"""The published list of heatwaves as files land, and a log of its revisions.

Every file adds sums of readings to the hours that it covers. Summed up by
landing date, these give each hour's mean, each day's maximum and so each hot
day for exactly the span of dates in which it holds. All pending landing dates
are worked through in one plan, however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoload import config
from thermoload.functions import floor_hour
from thermoload.operators import weather
from thermoload.sources.tables import list_dir, read_table, write_table

HOURS, LOG, CURRENT = "heatwave_file_hours", "heatwave_log", "current_heatwaves"


def hot_spans(sums: DataFrame, threshold: float = config.HOT_DAY_C, scale: float = config.TEMP_SCALE) -> DataFrame:
    """Hot days and the landing dates from which (``since``) and up to which (``until``, NULL: still) they are hot.

    ``sums`` has (location, hour_utc, landed_on, tenths, readings): what each
    landing date adds to an hour.
    """
    one = sums.groupBy("location", "hour_utc", "landed_on").agg(F.sum("tenths").alias("tenths"), F.sum("readings").alias("readings"))
    hour = Window.partitionBy("location", "hour_utc").orderBy("landed_on")
    mean = F.try_divide(F.sum("tenths").over(hour), F.sum("readings").over(hour) * F.lit(scale))
    hours = one.select("location", F.col("hour_utc").cast("date").alias("day_utc"), "landed_on", F.lead("landed_on").over(hour).alias("until"), mean.alias("temp_c"))
    # The dates on which something of the day changes are as many as the files that hold readings of it.
    dates = F.collect_set("landed_on").over(Window.partitionBy("location", "day_utc"))
    valid = lambda d: (d >= F.col("landed_on")) & F.coalesce(d < F.col("until"), F.lit(True))
    days = (
        hours.withColumn("dates", dates)
        .withColumn("since", F.explode(F.filter("dates", valid)))
        .groupBy("location", "day_utc", "since")
        .agg(F.coalesce(F.max("temp_c") >= threshold, F.lit(False)).alias("hot"))
    )
    day = Window.partitionBy("location", "day_utc").orderBy("since")
    turns = days.withColumn("was", F.lag("hot", 1, False).over(day)).where("hot != was")
    return turns.withColumn("until", F.lead("since").over(day)).where("hot").select("location", "day_utc", "since", "until")


def revisions(spans: DataFrame, min_days: int = config.HEATWAVE_MIN_DAYS) -> DataFrame:
    """Heatwaves that enter or leave the list: ``landed_on, location, start_day, end_day, change``.

    A location's hot days are cut into runs for each date on which one of them
    turns; a heatwave that stands on neighbouring dates is one entry.
    """
    turns = spans.select("location", F.explode(F.array_compact(F.array("since", "until"))).alias("date"))
    dates = turns.groupBy("location").agg(F.sort_array(F.collect_set("date")).alias("dates"))
    valid = lambda d: (d >= F.col("since")) & F.coalesce(d < F.col("until"), F.lit(True))
    listed = spans.join(dates, "location").select(
        "location", "dates", "day_utc", F.explode(F.filter(F.transform("dates", lambda d, k: F.struct(d.alias("date"), k.alias("k"))), lambda x: valid(x["date"]))).alias("at")
    )
    number = F.row_number().over(Window.partitionBy("location", "at").orderBy("day_utc"))
    runs = (
        listed.withColumn("run", F.unix_date("day_utc") - number)
        .groupBy("location", "at", "run")
        .agg(F.min("day_utc").alias("start_day"), F.max("day_utc").alias("end_day"), F.count("*").alias("days"), F.first("dates").alias("dates"))
        .where(F.col("days") >= min_days)
    )
    same = Window.partitionBy("location", "start_day", "end_day").orderBy("at.k")
    place = F.col("at.k")
    entered = F.when(F.coalesce(F.lag(place).over(same) < place - 1, F.lit(True)), F.struct(F.col("at.date").alias("landed_on"), F.lit("added").alias("change")))
    gone = F.coalesce(F.lead(place).over(same) > place + 1, F.lit(True)) & (place + 1 < F.size("dates"))
    left = F.when(gone, F.struct(F.get("dates", place + 1).alias("landed_on"), F.lit("removed").alias("change")))
    ends = runs.select("location", "start_day", "end_day", entered.alias("entered"), left.alias("left"))
    log = ends.select("location", "start_day", "end_day", F.explode(F.array_compact(F.array("entered", "left"))).alias("entry"))
    return log.select("entry.landed_on", "location", "start_day", "end_day", "entry.change")


def heatwave_log(lines: DataFrame, files: DataFrame, stations: DataFrame, root: str) -> DataFrame:
    """Bring the stored list of heatwaves up to date with the landed files; returns the whole log of its revisions.

    Files count from the calendar date on which they landed, and lines of
    files that ``files`` does not list never do. A later call reads only the
    files that landed after the last date it knows; a file that landed again
    takes back what it had added before. Stored under ``root``:
    ``current_heatwaves``, ``heatwave_log`` and, last, what each file adds to
    each hour, so that a stopped call is simply made again.
    """
    spark = lines.sparkSession
    landed = files.select("file_name", F.col("landed_at").cast("date").alias("landed_on")).dropDuplicates(["file_name"])
    held = read_table(spark, root, HOURS) if list_dir(spark, f"{root}/{HOURS}") else None
    last = held.agg(F.max("landed_on")).first()[0] if held is not None else None
    new = landed if last is None else landed.where(F.col("landed_on") > F.lit(last))
    decoded = weather.with_obs_fields(lines.select("file_name", "STATION", "DATE", "TMP").join(new, "file_name")).where("ts_utc IS NOT NULL")
    added = (
        weather.label_stations(decoded, stations)
        .groupBy("file_name", "landed_on", "location", floor_hour(F.col("ts_utc")).alias("hour_utc"))
        .agg(F.sum("tenths").alias("tenths"), F.count("tenths").alias("readings"))
    )
    sums, kept = added, added
    if last is not None:
        again = held.drop("landed_on").join(new, "file_name").withColumns({"tenths": -F.col("tenths"), "readings": -F.col("readings")})
        sums = added.unionByName(again).unionByName(held.withColumn("landed_on", F.lit(last)))
        kept = added.unionByName(held.join(new, "file_name", "left_anti"))
    spans = hot_spans(sums)
    log = revisions(spans)
    if last is not None:
        old = read_table(spark, root, LOG).where(F.col("landed_on") <= F.lit(last))
        log = old.unionByName(log.where(F.col("landed_on") > F.lit(last)))
    log = write_table(log, root, LOG)
    change = F.sum(F.when(F.col("change") == "added", 1).otherwise(-1))
    write_table(log.groupBy("location", "start_day", "end_day").agg(change.alias("n")).where("n = 1").drop("n"), root, CURRENT)
    write_table(kept, root, HOURS)
    return log
