"""Streaming hourly temperatures (and the heatwave flags that follow from them)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermoload import config
from thermoload.functions import floor_hour
from thermoload.operators import daily, weather
from thermoload.streaming.hot_days import apply_days
from thermoload.streaming.sink import keyed_table, month_of, stored_batch, upsert

HOURLY_TABLE = "stream_station_hourly_temp"


def line_stream(spark: SparkSession, lines_dir: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Observation-line files of ``lines_dir`` (Parquet) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(lines_dir)


def labelled_readings(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """``location, hour_utc, tenths`` of lines with a readable DATE (stream-static join)."""
    decoded = weather.with_obs_fields(lines.select("STATION", "DATE", "TMP"))
    labelled = weather.label_stations(decoded, stations).where(F.col("ts_utc").isNotNull())
    return labelled.select("location", floor_hour(F.col("ts_utc")).alias("hour_utc"), "tenths")


def hourly_state(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Running per (location, hour) sums of tenths and counts of readings."""
    return labelled_readings(lines, stations).groupBy("location", "hour_utc").agg(
        F.sum("tenths").alias("tenths_sum"), F.count("tenths").alias("readings")
    )


def hourly_rows(state_rows: DataFrame, scale: float = config.TEMP_SCALE) -> DataFrame:
    """Stored rows of the hourly table from state rows (partitioned by month)."""
    return state_rows.select(
        "location",
        "hour_utc",
        F.try_divide(F.col("tenths_sum"), F.col("readings") * F.lit(scale)).alias("temp_c"),
        month_of("hour_utc").alias("month"),
    )


def quarantine_query(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append lines with an unreadable DATE to ``out_dir`` (exactly once, file sink)."""
    w = weather.unparsable_lines(lines).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start(out_dir)


def start_station_hourly_temp(
    spark: SparkSession,
    lines_dir: str,
    schema,
    stations: DataFrame,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Keep ``stream_station_hourly_temp`` up to date from line files; also quarantines bad dates."""
    lines = line_stream(spark, lines_dir, schema, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        work = f"{checkpoint}/hourly-work/{batch_id}"
        rows = stored_batch(spark, hourly_rows(batch), f"{work}/rows")
        upsert(rows, root, HOURLY_TABLE, ["location", "hour_utc"], "month", work=work)

    w = (
        hourly_state(lines, stations)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/hourly")
        .foreachBatch(sink)
    )
    w = w.trigger(availableNow=True) if available_now else w
    q1 = w.start()
    q2 = quarantine_query(lines, f"{root}/stream_quarantined_weather_lines", f"{checkpoint}/quarantine", available_now)
    return [q1, q2]


FLAG_TABLE = "stream_heatwave_flags"


def start_heatwave_flags(
    spark: SparkSession,
    lines_dir: str,
    schema,
    stations: DataFrame,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    threshold: float = config.HOT_DAY_C,
    min_days: int = config.HEATWAVE_MIN_DAYS,
) -> StreamingQuery:
    """Keep hourly, daily and heatwave-flag tables up to date from line files.

    Each micro-batch upserts the changed location-hours, recomputes the days
    they fall in from the stored hourly table, and re-flags those days and the
    runs of hot days beside them, which a new hot day can join or lengthen
    into a heatwave.
    """
    lines = line_stream(spark, lines_dir, schema, max_files_per_trigger)
    hourly_name = f"{FLAG_TABLE}_hourly"

    def sink(batch: DataFrame, batch_id: int) -> None:
        work = f"{checkpoint}/flags-work/{batch_id}"
        rows = stored_batch(spark, hourly_rows(batch), f"{work}/rows")
        upsert(rows, root, hourly_name, ["location", "hour_utc"], "month", work=work)
        days = rows.select("location", F.col("hour_utc").cast("date").alias("day_utc")).distinct()
        hourly = keyed_table(spark, root, hourly_name, rows.schema)
        touched_hours = hourly.withColumn("day_utc", F.col("hour_utc").cast("date")).join(
            days, ["location", "day_utc"], "left_semi"
        )
        apply_days(daily.daily_temp(touched_hours.drop("day_utc")), days, root, FLAG_TABLE, work, threshold, min_days)

    w = (
        hourly_state(lines, stations)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/flags")
        .foreachBatch(sink)
    )
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()
