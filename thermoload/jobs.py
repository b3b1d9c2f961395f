"""Named jobs over a folder of raw tables.

Each job takes ``(spark, data_dir)``: ``data_dir`` holds the raw tables as
``<name>.parquet`` (``weather_obs``, ``weather_files``, ``stations``,
``subareas``, ``load_pages``). Jobs that build a table store it under the
session's tables root (see ``sources.tables.tables_root``), replacing the
previous version atomically, and return a scan of what they stored. The other
jobs return a lazy DataFrame.

Every job reads whole tables; plans are lazy, so Catalyst prunes columns and
pushes filters down to the Parquet scans.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from thermoload import config
from thermoload.functions import load_value
from thermoload.operators import analysis, combine, daily, heatwaves, load, moments, quality, regression, weather
from thermoload.sources import archive, load_service
from thermoload.sources.tables import few_rows_at_once, raw_table, tables_root, write_table


# ---------------------------------------------------------------- inputs


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_table(spark, data_dir, "weather_obs")


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_table(spark, data_dir, "stations")


def weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_table(spark, data_dir, "weather_files")


def load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_table(spark, data_dir, "load_pages")


def subareas(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_table(spark, data_dir, "subareas")


def _readings(spark, data_dir):
    return weather.readings(lines(spark, data_dir), stations(spark, data_dir))


def _hourly_temp(spark, data_dir):
    return weather.hourly_temp(_readings(spark, data_dir))


def _records(spark, data_dir):
    return load.load_records(load_pages(spark, data_dir))


def _region_load(spark, data_dir):
    return load.hourly_load(_records(spark, data_dir))


def _combined(spark, data_dir):
    return combine.join_hourly(_hourly_temp(spark, data_dir), _region_load(spark, data_dir), stations(spark, data_dir))


def _daily_temp(spark, data_dir):
    return daily.daily_temp(_hourly_temp(spark, data_dir))


def _flags(spark, data_dir):
    return heatwaves.flag_heatwaves(_daily_temp(spark, data_dir))


def _daily_load(spark, data_dir):
    return load.daily_load(_region_load(spark, data_dir))


def _daily_joined(spark, data_dir):
    return daily.join_daily(_flags(spark, data_dir), _daily_load(spark, data_dir), stations(spark, data_dir))


def _fit(spark, data_dir):
    return regression.quadratic_fit(_combined(spark, data_dir))


def _store(spark: SparkSession, df: DataFrame, name: str, **kw) -> DataFrame:
    return write_table(df, tables_root(spark), name, **kw)


# ---------------------------------------------------------------- weather ingest


def plan_weather_downloads(spark: SparkSession, data_dir: str, years: Sequence[int] = config.ARCHIVE_YEARS) -> DataFrame:
    """Station-year files still to fetch: absent from the inventory or cut off."""
    return archive.plan_downloads(stations(spark, data_dir), weather_files(spark, data_dir), years)


def land_weather_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every planned file whole from the table of what the archive serves; one status row per file."""
    plan, served = plan_weather_downloads(spark, data_dir), raw_table(spark, data_dir, "archive_files")
    return archive.land_files(archive.files_of_table(plan, served), tables_root(spark)).drop("body")


def ingest_weather_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded readings (location, ts_utc, temp_c) of every line with a readable DATE.

    Stores the readings table and quarantines lines with an unreadable DATE.
    """
    _store(spark, weather.unparsable_lines(lines(spark, data_dir)), "quarantined_weather_lines")
    stored = _store(spark, _readings(spark, data_dir), "decoded_readings")
    return stored.select("location", "ts_utc", "temp_c")


def build_station_hourly_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per location and UTC hour, stored as ``station_hourly_temp``."""
    return _store(spark, _hourly_temp(spark, data_dir), "station_hourly_temp")


def unparsable_weather_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose DATE is empty or not a valid timestamp."""
    return weather.unparsable_lines(lines(spark, data_dir))


def temp_decode_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per STATION text: usable, missing and unreadable temperatures, and bad dates."""
    return quality.temp_decode_quality(lines(spark, data_dir))


def duplicate_weather_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines that exactly repeat another line of the same file."""
    return quality.duplicate_lines(lines(spark, data_dir))


def late_weather_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed file: lines whose reading year is not the file's year."""
    return quality.late_lines(lines(spark, data_dir), weather_files(spark, data_dir))


def weather_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct header layouts with files, lines and missing columns."""
    return quality.header_drift(weather_files(spark, data_dir), lines(spark, data_dir))


def weather_file_inventory_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files listed without lines, and line file names missing from the inventory."""
    return quality.inventory_check(weather_files(spark, data_dir), lines(spark, data_dir))


def unmapped_station_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """STATION texts that get no region, with their line counts."""
    return quality.unmapped_station_lines(lines(spark, data_dir), stations(spark, data_dir))


def station_hour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours and hours with a temperature per location and UTC day."""
    return analysis.station_hour_coverage(_hourly_temp(spark, data_dir))


def station_region_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station-to-region relation the joins use."""
    return combine.station_region_map(stations(spark, data_dir))


def region_hourly_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly temperature per region across its mapped locations."""
    return combine.region_hourly_temp(_hourly_temp(spark, data_dir), stations(spark, data_dir))


def approx_temp_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hourly temperature per location."""
    return analysis.approx_percentiles(
        _hourly_temp(spark, data_dir), "location", "temp_c", [0.5, 0.9, 0.99], ["p50", "p90", "p99"]
    )


def approx_reporting_stations_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct STATION texts with a usable temperature per UTC day (HyperLogLog++)."""
    decoded = weather.with_obs_fields(lines(spark, data_dir).select("STATION", "DATE", "TMP"))
    return (
        decoded.where(F.col("ts_utc").isNotNull() & F.col("tenths").isNotNull())
        .groupBy(F.col("ts_utc").cast("date").alias("day_utc"))
        .agg(F.approx_count_distinct("STATION", rsd).alias("stations"))
    )


# ---------------------------------------------------------------- load ingest


def parse_load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed load records of the latest served pages, stored as ``raw_load``.

    Fails when there is no record, when a required field is absent from every
    record, or when a value is not a number; the stored table is then left
    as it was. Field presence is observed while the table is written.
    """
    obs = Observation("load_record_fields")
    recs = load.record_maps(load_pages(spark, data_dir))
    recs = recs.observe(obs, *load.field_presence_metrics(recs))
    return _store(
        spark,
        load.typed_records(recs),
        "raw_load",
        validate=lambda: load.check_field_presence(obs.get),
    )


def build_region_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly load per region, stored as ``region_hourly_load``."""
    return _store(spark, _region_load(spark, data_dir), "region_hourly_load")


def load_value_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: null, non-positive, too-high and plausible record values."""
    return quality.load_value_quality(_records(spark, data_dir))


def load_listing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested listing: announced versus received records."""
    return quality.listing_completeness(load_pages(spark, data_dir))


def resume_load_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next offset for each listing that has not reached its end."""
    return quality.resume_plan(load_pages(spark, data_dir))


def missing_load_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours missing inside each sub-area's load series."""
    return quality.missing_load_hours(_records(spark, data_dir))


def subarea_load_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sub-area's share of its region's total load."""
    return quality.subarea_share(_records(spark, data_dir))


def region_daily_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and day, the hour of the largest uncleaned load."""
    return analysis.region_daily_peak_hour(_region_load(spark, data_dir))


def approx_load_quantiles_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of hourly regional load."""
    return analysis.approx_percentiles(
        _region_load(spark, data_dir), "region", "load_mwh", [0.5, 0.95, 0.99], ["p50", "p95", "p99"]
    )


# ---------------------------------------------------------------- hourly join


def build_hourly_weather_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined hourly table (hour_utc, location, temp, load_mwh), stored as ``hourly_weather_load``."""
    return _store(spark, _combined(spark, data_dir), "hourly_weather_load")


def region_weather_load_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional load joined to the region's mean hourly temperature, cleaned."""
    return combine.region_weather_load(region_hourly_temp(spark, data_dir), _region_load(spark, data_dir))


def unmatched_weather_load_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped location-hours lacking load, and region load hours lacking temperature."""
    return quality.unmatched_hours(
        _hourly_temp(spark, data_dir),
        _region_load(spark, data_dir),
        combine.location_regions(stations(spark, data_dir)),
    )


# ---------------------------------------------------------------- daily


def build_daily_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily maximum and mean of hourly means, stored as ``daily_temp``."""
    return _store(spark, _daily_temp(spark, data_dir), "daily_temp")


def flag_heatwave_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot-day and heatwave flags per location-day, stored as ``heatwave_flags``."""
    return _store(spark, _flags(spark, data_dir), "heatwave_flags")


def heatwave_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days per location and flag pair."""
    return heatwaves.flag_counts(_flags(spark, data_dir))


def heatwave_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per heatwave."""
    return heatwaves.heatwave_events(_flags(spark, data_dir))


def heatwave_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every heatwave that entered or left the published list as files landed; stores the current list."""
    from thermoload.plans.heatwave_log import heatwave_log

    root = _incremental_root(spark, data_dir)
    return heatwave_log(lines(spark, data_dir), weather_files(spark, data_dir), stations(spark, data_dir), root)


def hot_day_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of consecutive hot days."""
    return heatwaves.hot_runs(_flags(spark, data_dir)).select(
        "location", "start_day", "end_day", "days", "is_heatwave"
    )


def hot_days_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot days, heatwave days and heatwaves per location and year."""
    return heatwaves.hot_days_by_year(_flags(spark, data_dir))


def build_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily total and peak load per region, stored as ``daily_load``."""
    return _store(spark, _daily_load(spark, data_dir), "daily_load")


def join_daily_heat_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every location-day with flags and its region's daily load, stored as ``daily_heat_load``."""
    return _store(spark, _daily_joined(spark, data_dir), "daily_heat_load")


def join_daily_heat_load_legacy(
    spark: SparkSession,
    data_dir: str,
    label_a: str = config.LEGACY_LABEL_A,
    region_a: str = config.LEGACY_REGION_A,
    label_b: str = config.LEGACY_LABEL_B,
    region_b: str = config.LEGACY_REGION_B,
) -> DataFrame:
    """The daily join under the original fixed two-region rule."""
    return daily.join_daily_legacy(
        _flags(spark, data_dir), _daily_load(spark, data_dir), label_a, region_a, label_b, region_b
    )


def heatwave_load_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily load on heatwave days versus other days, per location."""
    return analysis.heatwave_load_uplift(_daily_joined(spark, data_dir))


def degree_days_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heating and cooling degree days and total regional load per location and month."""
    return analysis.degree_days_by_month(_daily_joined(spark, data_dir))


def peak_load_days(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top-k days by total load per region, with a heatwave marker."""
    return analysis.peak_load_days(
        _daily_load(spark, data_dir),
        _flags(spark, data_dir),
        combine.location_regions(stations(spark, data_dir)),
        k,
    )


# ---------------------------------------------------------------- analysis


def location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined hourly rows per location, largest first."""
    return analysis.location_counts(_combined(spark, data_dir))


def list_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct locations of the combined hourly table."""
    return analysis.locations(_combined(spark, data_dir))


def _busiest_location(combined: DataFrame) -> DataFrame:
    """The location with the most combined rows (first by name on ties), as a one-row frame."""
    counts = combined.groupBy("location").agg(F.count(F.lit(1)).alias("rows"))
    return counts.agg(
        F.min_by("location", F.struct((-F.col("rows")).alias("r"), F.col("location").alias("l"))).alias("location")
    )


def location_series(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """One location's hourly points; by default the location with the most rows."""
    combined = _combined(spark, data_dir)
    if location is not None:
        return analysis.location_series(combined, location)
    return (
        combined.join(_busiest_location(combined), "location", "left_semi")
        .select("hour_utc", "temp", "load_mwh")
        .orderBy("hour_utc")
    )


def daily_location_series(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """One location's daily mean cleaned load; by default the location with the most rows."""
    combined = _combined(spark, data_dir)
    if location is not None:
        return analysis.daily_location_series(combined, location)
    one = combined.join(_busiest_location(combined), "location", "left_semi")
    return analysis.daily_mean_load(one).select("day_utc", "mean_load_mwh").orderBy("day_utc")


def band_mean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean load per location in cold, normal and hot hours."""
    return analysis.band_mean_load(_combined(spark, data_dir))


def band_mean_load_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines and pages to band means in one plan: decode, hourly means,
    regional sums, join, clean, band and average."""
    return analysis.band_mean_load(_combined(spark, data_dir))


def band_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band means as one row per location."""
    return analysis.band_pivot(analysis.band_mean_load(_combined(spark, data_dir)))


def band_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per location and band, with missing loads and temperatures."""
    return analysis.band_hour_counts(_combined(spark, data_dir))


def daily_mean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cleaned load per location and UTC date."""
    return analysis.daily_mean_load(_combined(spark, data_dir))


def temp_range_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest hourly temperature per location."""
    return analysis.temp_range(_combined(spark, data_dir))


def load_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature and load per location and UTC hour of day."""
    return analysis.load_by_hour_of_day(_combined(spark, data_dir))


def monthly_weather_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature and load summary per location and month."""
    return analysis.monthly_summary(_combined(spark, data_dir))


def hottest_hours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k hottest hours per location with their load."""
    return analysis.hottest_hours(_combined(spark, data_dir), k)


def quadratic_load_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares quadratic load-temperature fit per location."""
    return _fit(spark, data_dir)


def fit_by_location_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quadratic fit per location and calendar year."""
    combined = _combined(spark, data_dir).withColumn("year", F.year("hour_utc"))
    return regression.quadratic_fit(combined, ["location", "year"])


def _monthly_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments of temperature and load by location and month, stored as ``monthly_moments``."""
    monthly = _combined(spark, data_dir).withColumn("month", F.trunc(F.col("hour_utc").cast("date"), "month"))
    return _store(spark, moments.moments(monthly, ["location", "month"]), "monthly_moments")


def sensitivity_trend(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """The quadratic fit over the twelve months up to each month, from stored monthly moments."""
    return moments.trailing_fits(_monthly_moments(spark, data_dir), months)


def load_curve_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a location's curve predicts months that it was not fitted on."""
    return moments.held_out_skill(_monthly_moments(spark, data_dir))


def load_change_drivers(spark: SparkSession, data_dir: str, lag: int = 1) -> DataFrame:
    """Each month's change in load, split into what temperature explains and the rest."""
    return regression.change_drivers(predict_load_from_fit(spark, data_dir), lag)


def heatwave_buildup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load on the first, second and each later day of heatwaves, against the day before them."""
    return heatwaves.load_buildup(heatwave_events(spark, data_dir), daily_mean_load(spark, data_dir))


def load_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """200-point fitted load curve per location over its temperature range."""
    combined = _combined(spark, data_dir)
    return regression.curve_points(regression.quadratic_fit(combined), analysis.temp_range(combined))


def curvature_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather sensitivity (squared coefficient), label point and label text per location."""
    combined = _combined(spark, data_dir)
    fit = regression.quadratic_fit(combined)
    curve = regression.curve_points(fit, analysis.temp_range(combined))
    return regression.curvature_labels(curve, fit)


def balance_point_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature of lowest fitted load per location."""
    return regression.balance_point(_fit(spark, data_dir))


def predict_load_from_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted load and residual for every combined hour."""
    combined = _combined(spark, data_dir)
    return regression.predict(combined, regression.quadratic_fit(combined))


def load_anomaly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours whose load is more than three residual standard deviations off the curve."""
    return regression.anomalies(predict_load_from_fit(spark, data_dir))


def hourly_load_temp_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of hourly temperature and load per location."""
    return regression.correlation(_combined(spark, data_dir))


def weather_sensitivity_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heating and cooling slopes and breakpoint of the hinge model per location and season."""
    return regression.seasonal_sensitivity(_combined(spark, data_dir))


def changepoint_balance_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breakpoint of a two-sided heating/cooling hinge model per location."""
    return regression.changepoint_fit(_combined(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each table the hourly and daily flows build, in one job."""
    tables = {
        "decoded_readings": _readings(spark, data_dir),
        "station_hourly_temp": _hourly_temp(spark, data_dir),
        "raw_load": _records(spark, data_dir),
        "region_hourly_load": _region_load(spark, data_dir),
        "hourly_weather_load": _combined(spark, data_dir),
        "daily_temp": _daily_temp(spark, data_dir),
        "heatwave_flags": _flags(spark, data_dir),
        "daily_load": _daily_load(spark, data_dir),
        "daily_heat_load": _daily_joined(spark, data_dir),
    }
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def revised_load_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sub-area hours whose load the service has since revised."""
    current = raw_table(spark, data_dir, "load_service")
    current = current.select("parent", "subba", "period", load_value(F.col("value")).alias("value_mwh"))
    return quality.revised_hours(_records(spark, data_dir), current)


def fetch_load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages of every sub-area's listing, made from the service's bulk table and stored as ``fetched_pages``."""
    listings = load_service.listing_requests(subareas(spark, data_dir))
    pages = load_service.pages_of_table(listings, raw_table(spark, data_dir, "load_service"))
    return _store(spark, pages, "fetched_pages")


def catch_up_load_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly regional load after fetching only what the stored pages lack."""
    from thermoload.plans.catch_up import catch_up_load

    def fetch(listings: DataFrame) -> DataFrame:
        return load_service.pages_of_table(listings, raw_table(spark, data_dir, "load_service"))

    return catch_up_load(load_pages(spark, data_dir), fetch, tables_root(spark)).tables["region_hourly_load"]


def inherited_subarea_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sub-areas of one region that report the same hourly load."""
    return quality.inherited_load(_records(spark, data_dir))


def read_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of all whole archive files, stored as ``archive_lines``."""
    with few_rows_at_once(spark):
        return _store(spark, archive.lines_of_files(raw_table(spark, data_dir, "archive_files")), "archive_lines")


# ---------------------------------------------------------------- flows


def _new_inputs(spark: SparkSession, data_dir: str) -> dict:
    """What a refresh starts from, with the tables ``archive_files`` and ``load_service`` in place of the services."""
    return {
        "inventory": weather_files(spark, data_dir),
        "lines": lines(spark, data_dir),
        "subareas": subareas(spark, data_dir),
        "stored_pages": load_pages(spark, data_dir),
        "files_of": lambda plan: archive.files_of_table(plan, raw_table(spark, data_dir, "archive_files")),
        "pages_of": lambda listings: load_service.pages_of_table(listings, raw_table(spark, data_dir, "load_service")),
    }


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land files, fetch load and rebuild every table; returns the tables that it stored with their row counts."""
    from thermoload.plans.refresh import full_refresh

    return full_refresh(stations(spark, data_dir), root=tables_root(spark), **_new_inputs(spark, data_dir)).counts_frame(spark)


def refresh_changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily tables from the stored files and pages, then refresh them by change; returns the days that changed."""
    from thermoload.plans.changed_days import refresh_days

    root, inputs, places = f"{tables_root(spark)}/refreshed/{uuid.uuid4().hex}", _new_inputs(spark, data_dir), stations(spark, data_dir)
    refresh_days(inputs["lines"], inputs["inventory"], places, _region_load(spark, data_dir), root)
    landed = archive.land_files(inputs["files_of"](plan_weather_downloads(spark, data_dir)), root)
    files = archive.merge_inventory(inputs["inventory"], archive.landed_inventory(landed))
    load_now = catch_up_load_fetch(spark, data_dir)
    return refresh_days(archive.landed_lines(landed), files, places, load_now, root)


def hourly_weather_load_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly flow over listed files: stores every hourly table and returns the combined one."""
    from thermoload.plans.hourly import hourly_run

    result = hourly_run(
        lines(spark, data_dir), weather_files(spark, data_dir), stations(spark, data_dir), load_pages(spark, data_dir),
        tables_root(spark),
    )
    return result.tables["hourly_weather_load"]


def daily_heat_load_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily flow: stores the daily tables, prints their row counts and returns the joined daily table."""
    from thermoload.plans.daily import daily_run

    result = daily_run(
        _hourly_temp(spark, data_dir), _region_load(spark, data_dir), stations(spark, data_dir), tables_root(spark)
    )
    for name, count in result.counts.items():
        print(f"{name}: {count} rows")
    return result.tables["daily_heat_load"]


def analysis_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the figure tables from a freshly stored combined table; returns all their points in one table."""
    from thermoload.plans.analysis import analysis_run, figure_points

    combined = _store(spark, _combined(spark, data_dir), "hourly_weather_load")
    return figure_points(analysis_run(combined, tables_root(spark)).tables)


def incremental_weather_ingest(spark: SparkSession, data_dir: str, batch_files: int = 4) -> DataFrame:
    """Folds the inventory's files into the stored hourly table in landing order, a few files per batch."""
    from thermoload.plans import incremental

    root = _incremental_root(spark, data_dir)
    return incremental.incremental_weather_ingest(
        lines(spark, data_dir), weather_files(spark, data_dir), stations(spark, data_dir), root, batch_files
    )


def upsert_region_hourly_load(spark: SparkSession, data_dir: str, batch_pages: int = 16) -> DataFrame:
    """Applies the stored pages to the hourly regional load table in page_id order, in batches."""
    from thermoload.plans import incremental

    root = _incremental_root(spark, data_dir)
    return incremental.upsert_region_hourly_load(load_pages(spark, data_dir), root, batch_pages)


def _incremental_root(spark: SparkSession, data_dir: str) -> str:
    """The folder in which incremental tables over ``data_dir`` go on from call to call."""
    return f"{tables_root(spark)}/incremental/{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"
