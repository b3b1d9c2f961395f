"""Streaming hourly regional load, and the combined hourly table from both streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermoload.operators import combine, load
from thermoload.sources.tables import WHOLE_TEXTS
from thermoload.streaming import weather as wstream
from thermoload.streaming.page_hours import HOURLY_LOAD, apply_pages
from thermoload.streaming.sink import keyed_table, month_of, stored_batch, upsert

LOAD_TABLE = "stream_region_hourly_load"
COMBINED_TABLE = "stream_hourly_weather_load"


def page_stream(spark: SparkSession, pages_dir: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Served load pages from the files of ``pages_dir`` (Parquet) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pages_dir).where(F.col("status") == load.SERVED)


def start_region_hourly_load(
    spark: SparkSession,
    pages_dir: str,
    schema,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``stream_region_hourly_load`` up to date from page files.

    The latest request of a page counts, in whatever order its copies arrive.
    A value that is not a number fails the query.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        apply_pages(batch, root, LOAD_TABLE, f"{checkpoint}/load-work/{batch_id}")
        batch.unpersist()

    w = (
        page_stream(spark, pages_dir, schema, max_files_per_trigger)
        .writeStream.option("checkpointLocation", f"{checkpoint}/load")
        .foreachBatch(sink)
    )
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def start_hourly_weather_load(
    spark: SparkSession,
    lines_dir: str,
    lines_schema,
    pages_dir: str,
    pages_schema,
    stations: DataFrame,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain the combined hourly table from the line and page streams.

    Both streams feed one query (a union of running temperature sums and of
    pages), so one sink owns the combined table. Each micro-batch upserts the
    changed location-hours and region-hours into their tables, then recomputes
    the combined rows of every location-hour they touch from those tables: a
    row appears once both sides exist, and disappears (is stored with ``live``
    false) when its load sum leaves the valid range, and comes back when it
    returns.
    """
    pages = page_stream(spark, pages_dir, pages_schema, max_files_per_trigger).select(F.struct("*").alias("page"))
    readings = wstream.labelled_readings(wstream.line_stream(spark, lines_dir, lines_schema, max_files_per_trigger), stations)
    sums = readings.groupBy("location", "hour_utc").agg(F.sum("tenths").alias("tenths_sum"), F.count("tenths").alias("readings"))
    changes = sums.select(F.struct("*").alias("sums")).unionByName(pages, allowMissingColumns=True)
    regions = combine.station_region_map(stations).select("location", "region")
    temp_name, load_name = f"{COMBINED_TABLE}_temp", f"{COMBINED_TABLE}_load"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        work = f"{checkpoint}/combined-work/{batch_id}"
        temp_rows = wstream.hourly_rows(batch.where(F.col("sums").isNotNull()).select("sums.*"))
        temp_rows = stored_batch(spark, temp_rows, f"{work}/rows")
        new_pages = stored_batch(spark, batch.where(F.col("page").isNotNull()).select("page.*"), f"{work}/pages", WHOLE_TEXTS)
        batch.unpersist()
        upsert(temp_rows, root, temp_name, ["location", "hour_utc"], "month", work=work)
        load_hours = apply_pages(new_pages, root, load_name, work)
        touched = (
            temp_rows.select("location", "hour_utc")
            .unionByName(load_hours.join(regions, "region").select("location", "hour_utc"))
            .distinct()
            .withColumn("month", month_of("hour_utc"))
        )
        temps = keyed_table(spark, root, temp_name, temp_rows.schema)
        loads = keyed_table(spark, root, load_name, HOURLY_LOAD)
        temp_tab = temps.join(touched, ["location", "hour_utc", "month"], "left_semi")
        load_tab = loads.join(touched.select("month").distinct(), "month", "left_semi").drop("month")
        joined = combine.join_hourly(temp_tab.drop("month"), load_tab, stations)
        live = joined.withColumns({"live": F.lit(True), "month": month_of("hour_utc")})
        # Touched keys without a valid row are kept as tombstones, so every
        # touched partition is rewritten even when all its rows disappear.
        gone = touched.join(live.select("location", "hour_utc"), ["location", "hour_utc"], "left_anti").select(
            "hour_utc",
            "location",
            F.lit(None).cast("double").alias("temp"),
            F.lit(None).cast("double").alias("load_mwh"),
            F.lit(False).alias("live"),
            "month",
        )
        upsert(live.unionByName(gone), root, COMBINED_TABLE, ["location", "hour_utc"], "month", touched=touched, work=work)

    w = (
        changes.writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/combined")
        .foreachBatch(sink)
    )
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()
