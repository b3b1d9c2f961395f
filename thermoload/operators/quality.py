"""Data-quality reports over the raw lines, the file inventory and the load pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoload import config
from thermoload.functions import obs_time, parse_hour_label, temp_status
from thermoload.operators.load import SERVED, THROTTLED, page_payload


def temp_decode_quality(lines: DataFrame, missing: str = config.MISSING_TEMP) -> DataFrame:
    """Per exact STATION text: lines with a usable, missing or unreadable temperature, and bad dates."""
    status = temp_status(F.col("TMP"), missing)
    return lines.groupBy(F.col("STATION").alias("station")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(status == "valid").alias("valid"),
        F.count_if(status == "missing").alias("missing"),
        F.count_if(status == "unreadable").alias("unreadable"),
        F.count_if(obs_time(F.col("DATE")).isNull()).alias("bad_dates"),
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Per file with repeats: lines, distinct lines and repeated lines.

    Lines are grouped by a digest of all their columns first (NULL differs
    from empty text), which spreads a large file over many tasks and keeps
    remarks out of the shuffle, then folded per file.
    """
    line = F.sha2(F.to_json(F.struct(*[c for c in lines.columns if c != "file_name"]), {"ignoreNullFields": "false"}), 256)
    per_line = lines.groupBy("file_name", line.alias("_line")).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_line.groupBy("file_name")
        .agg(F.sum("_copies").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"))
        .withColumn("repeated", F.col("lines") - F.col("distinct_lines"))
        .where(F.col("repeated") > 0)
    )


def late_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per listed file, lines whose reading year differs from the file's archive year."""
    inventory = files.select("file_name", "year").dropDuplicates(["file_name"])
    ts = obs_time(F.col("DATE"))
    return (
        lines.select("file_name", ts.alias("ts"))
        .where(F.col("ts").isNotNull())
        .join(inventory, "file_name")
        .where(F.year("ts") != F.col("year"))
        .groupBy("file_name", "year")
        .agg(
            F.count(F.lit(1)).alias("late_lines"),
            F.min("ts").alias("earliest"),
            F.max("ts").alias("latest"),
        )
    )


def header_drift(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct header layouts with their file and line counts and missing columns.

    ``missing_columns`` lists, sorted, the column names found in some other
    header but not in this one. All column names together are one row, which
    a scalar subquery hands to every header.
    """
    cols = F.split(F.col("header"), ",")
    names = files.select(F.explode(cols).alias("name")).agg(F.coalesce(F.collect_set("name"), F.array().cast("array<string>")))
    all_cols = names.scalar()
    line_counts = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("_lines"))
    per_file = files.select("file_name", "header").join(line_counts, "file_name", "left")
    return per_file.groupBy("header").agg(
        F.count_distinct("file_name").alias("files"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("lines"),
    ).withColumn("missing_columns", F.sort_array(F.array_except(all_cols, cols)))


def inventory_check(files: DataFrame, lines: DataFrame) -> DataFrame:
    """File names listed without lines ('no_lines') or with lines but unlisted ('not_listed')."""
    listed = files.select("file_name").distinct().withColumn("_listed", F.lit(True))
    counted = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("_lines"))
    both = listed.join(counted, "file_name", "full_outer")
    return both.where(F.col("_listed").isNull() | F.col("_lines").isNull()).select(
        "file_name",
        F.when(F.col("_listed").isNull(), F.lit("not_listed")).otherwise(F.lit("no_lines")).alias("issue"),
        F.coalesce(F.col("_lines"), F.lit(0)).cast("long").alias("lines"),
    )


def unmapped_station_lines(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """STATION texts that get no region, with line counts and whether the id is known."""
    per_station = lines.groupBy(F.col("STATION").alias("station")).agg(F.count(F.lit(1)).alias("lines"))
    dim = stations.select("station", "region").withColumn("_known", F.lit(True))
    return (
        per_station.join(dim, "station", "left")
        .where(F.col("region").isNull())
        .select("station", F.coalesce(F.col("_known"), F.lit(False)).alias("known"), "lines")
    )


def load_value_quality(records: DataFrame, low: float = config.LOAD_LOW, high: float = config.LOAD_HIGH) -> DataFrame:
    """Per record parent: null, non-positive, too-high and plausible values."""
    v = F.col("value_mwh")
    return records.groupBy(F.col("parent").alias("region")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(v.isNull()).alias("null_values"),
        F.count_if(v <= F.lit(low)).alias("non_positive"),
        F.count_if(v > F.lit(high)).alias("too_high"),
        F.count_if((v > F.lit(low)) & (v <= F.lit(high))).alias("plausible"),
    )


def listing_completeness(pages: DataFrame) -> DataFrame:
    """Per (parent, subba) listing: announced and received records, pages, throttling.

    Only served pages count, and for a repeated offset only the latest
    request. Page bodies are parsed once; only their record counts and
    announced totals travel through the shuffle.
    """
    status = F.col("status")
    parsed = page_payload(pages.select("parent", "subba", "offset_rows", "requested_at", "page_id", "status", "body"))
    per_page = parsed.select(
        "parent",
        "subba",
        "offset_rows",
        "requested_at",
        "page_id",
        "status",
        F.col("total").try_cast("double").cast("long").alias("_total"),
        F.coalesce(F.array_size("records"), F.lit(0)).alias("_records"),
    )
    latest = per_page.where(status == SERVED).groupBy("parent", "subba", "offset_rows").agg(
        F.max_by("_records", F.struct("requested_at", "page_id")).alias("_records"),
        F.max("_total").alias("_total"),
    )
    served = latest.groupBy(F.col("parent").alias("_p"), F.col("subba").alias("_s")).agg(
        F.max("_total").alias("announced"),
        F.sum("_records").cast("long").alias("received"),
        F.count(F.lit(1)).alias("pages"),
    )
    throttled = pages.groupBy("parent", "subba").agg(
        F.count_if(F.col("status") == THROTTLED).alias("throttled")
    )
    # A whole-region listing has a NULL subba, so the keys match NULL-safely.
    cond = F.col("parent").eqNullSafe(F.col("_p")) & F.col("subba").eqNullSafe(F.col("_s"))
    return throttled.join(served, cond, "left").select(
        "parent",
        "subba",
        "announced",
        F.coalesce(F.col("received"), F.lit(0)).cast("long").alias("received"),
        F.coalesce(F.col("pages"), F.lit(0)).cast("long").alias("pages"),
        "throttled",
        F.coalesce(F.col("received") == F.col("announced"), F.lit(False)).alias("complete"),
    )


def resume_plan(pages: DataFrame) -> DataFrame:
    """Next offset to request for each listing that has not reached its end.

    A listing ended when a served page held fewer records than its page length.
    """
    status = F.col("status")
    parsed = page_payload(pages.select("parent", "subba", "offset_rows", "page_length", "requested_at", "page_id", "status", "body"))
    n_records = F.coalesce(F.array_size("records"), F.lit(0))
    per_listing = parsed.groupBy("parent", "subba").agg(
        F.max(F.when(status == SERVED, (n_records < F.col("page_length")).cast("int"))).alias("_ended"),
        F.max_by(
            F.when(status == SERVED, F.col("offset_rows") + F.col("page_length")),
            F.when(status == SERVED, F.struct("offset_rows", "requested_at", "page_id")),
        ).alias("_next"),
        F.max_by("page_length", F.struct("requested_at", "page_id")).alias("page_length"),
    )
    return per_listing.where(F.coalesce(F.col("_ended"), F.lit(0)) == 0).select(
        "parent",
        "subba",
        F.coalesce(F.col("_next"), F.lit(0)).cast("long").alias("next_offset"),
        F.col("page_length").cast("long").alias("page_length"),
    )


def missing_load_hours(records: DataFrame) -> DataFrame:
    """Whole hours with no record between each sub-area's first and last hour.

    Each sub-area's span is expanded with ``sequence`` on its own row (the
    work spreads over sub-areas) and the present hours are removed with an
    anti join on (parent, subba, hour), NULL keys matching NULL.
    """
    hours = records.select(
        F.col("parent").alias("region"), "subba", parse_hour_label(F.col("period")).alias("hour_utc")
    ).where(F.col("hour_utc").isNotNull())
    present = hours.distinct()
    spans = hours.groupBy("region", "subba").agg(F.min("hour_utc").alias("_lo"), F.max("hour_utc").alias("_hi"))
    expected = spans.select(
        "region", "subba", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_utc")
    )
    cond = (
        expected["region"].eqNullSafe(present["region"])
        & expected["subba"].eqNullSafe(present["subba"])
        & (expected["hour_utc"] == present["hour_utc"])
    )
    return expected.join(present, cond, "left_anti")


def subarea_share(records: DataFrame) -> DataFrame:
    """Each sub-area's record count, total load and share of its region's total."""
    per = records.groupBy(F.col("parent").alias("region"), "subba").agg(
        F.count(F.lit(1)).alias("records"), F.sum("value_mwh").alias("total_mwh")
    )
    region_total = per.groupBy(F.col("region").alias("_r")).agg(F.sum("total_mwh").alias("_region_total"))
    return per.join(region_total, F.col("region").eqNullSafe(F.col("_r")), "left").select(
        "region",
        "subba",
        "records",
        "total_mwh",
        F.when(F.col("_region_total") != 0, F.col("total_mwh") / F.col("_region_total")).alias("share"),
    )


def unmatched_hours(hourly_temp_df: DataFrame, region_load: DataFrame, stations_map: DataFrame) -> DataFrame:
    """Mapped location-hours with temperature but no regional load, and the reverse.

    'no_load': a location-hour whose region has no load row that hour.
    'no_temp': a load hour of the location's region, within the location's
    first and last hourly row, for which the location has no hourly row.
    """
    mapped = hourly_temp_df.select("location", "hour_utc").join(stations_map, "location")
    load_hours = region_load.select("region", "hour_utc")
    no_load = mapped.join(load_hours, ["region", "hour_utc"], "left_anti").withColumn("side", F.lit("no_load"))
    spans = mapped.groupBy("location", "region").agg(F.min("hour_utc").alias("_lo"), F.max("hour_utc").alias("_hi"))
    candidates = load_hours.join(spans, "region").where(
        (F.col("hour_utc") >= F.col("_lo")) & (F.col("hour_utc") <= F.col("_hi"))
    )
    no_temp = candidates.join(mapped.select("location", "hour_utc"), ["location", "hour_utc"], "left_anti").withColumn(
        "side", F.lit("no_temp")
    )
    cols = ["location", "region", "hour_utc", "side"]
    return no_load.select(*cols).unionByName(no_temp.select(*cols))


def _subarea_hours(records: DataFrame) -> DataFrame:
    """Load of each parent, sub-area and hour: the sum of its non-NULL values.

    Values are added as decimals, so that equal records give equal loads in
    whatever order they come. Where a value has over 9 decimal places or is
    too large for that, the hour's values are added as doubles.
    """
    value = F.col("value_mwh")
    exact = value.try_cast("decimal(28,9)")
    exact = F.when(exact.cast("double") == value, exact)
    total = F.when(F.count(exact) == F.count(value), F.try_sum(exact).cast("double"))
    return records.groupBy(
        F.col("parent").alias("region"), "subba", parse_hour_label(F.col("period")).alias("hour_utc")
    ).agg(F.coalesce(total, F.sum(value)).alias("load_mwh"))


def revised_hours(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Sub-area hours that both sides have with different loads; NULL differs from every number.

    Both sides hold records (``parent, subba, period, value_mwh``).
    """
    keys = ["region", "subba", "hour_utc"]
    both = _subarea_hours(stored).withColumnRenamed("load_mwh", "stored_mwh").join(
        _subarea_hours(current).withColumnRenamed("load_mwh", "current_mwh"), keys
    )
    return both.where(~F.col("stored_mwh").eqNullSafe(F.col("current_mwh")))


def inherited_load(records: DataFrame) -> DataFrame:
    """Pairs of sub-areas of a region with their common hours and those of equal load.

    Equal loads throughout are a sign that the service gave the region's load
    for each. Exact repeats of a record count once. Sub-areas meet by region
    and hour, so a region's long history is spread over its hours.
    """
    once = records.select("parent", "subba", "period", "value_mwh").distinct()
    hours = _subarea_hours(once).where("load_mwh IS NOT NULL AND subba IS NOT NULL")
    other = hours.withColumnsRenamed({"subba": "subba_b", "load_mwh": "load_b"})
    return (
        hours.join(other, ["region", "hour_utc"])
        .where("subba < subba_b")
        .groupBy("region", F.col("subba").alias("subba_a"), "subba_b")
        .agg(F.count("*").alias("hours"), F.count_if(F.col("load_mwh") == F.col("load_b")).alias("equal_hours"))
        .withColumn("equal_share", F.col("equal_hours") / F.col("hours"))
    )
