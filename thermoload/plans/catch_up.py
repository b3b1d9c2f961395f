"""Bringing the stored regional load up to date without fetching it all again."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from thermoload.operators import load
from thermoload.plans.hourly import RunResult
from thermoload.sources.tables import write_table


def full_pages(pages: DataFrame) -> DataFrame:
    """Served pages with at least ``page_length`` records. Only these are certain to stay as they are."""
    parsed = load.page_payload(pages.where(F.col("status") == load.SERVED))
    return parsed.where(F.coalesce(F.array_size("records"), F.lit(0)) >= F.col("page_length"))


def resume_points(pages: DataFrame) -> DataFrame:
    """``next_offset`` for each listing (parent, subba): the first position that no full page holds."""
    held = full_pages(pages).select("parent", "subba", "offset_rows", (F.col("offset_rows") + F.array_size("records")).alias("end"))
    every = held.unionByName(pages.select("parent", "subba", F.lit(0).alias("offset_rows"), F.lit(0).alias("end")))
    spans = every.groupBy("parent", "subba", "offset_rows").agg(F.max("end").alias("end"))
    before = Window.partitionBy("parent", "subba").orderBy("offset_rows").rowsBetween(Window.unboundedPreceding, -1)
    reached = spans.withColumn("reached", F.coalesce(F.max("end").over(before), F.lit(0)))
    first_gap = F.min(F.when(F.col("offset_rows") > F.col("reached"), F.col("reached")))
    return reached.groupBy("parent", "subba").agg(F.coalesce(first_gap, F.max("end")).cast("long").alias("next_offset"))


def new_listings(pages: DataFrame, subareas: DataFrame) -> DataFrame:
    """Resume points, all 0, for sub-areas of which no page is stored, neither their own nor of their whole region."""
    known = pages.select(F.col("parent").alias("_parent"), F.col("subba").alias("_subba")).distinct()
    same = (F.col("parent") == F.col("_parent")) & (F.col("_subba").isNull() | (F.col("subba") == F.col("_subba")))
    asked = subareas.select("parent", "subba").distinct().join(known, same, "left_anti")
    return asked.withColumn("next_offset", F.lit(0).cast("long"))


def records_before(pages: DataFrame, points: DataFrame) -> DataFrame:
    """Stored records before each listing's resume point; a position stored twice counts as last requested."""
    places = full_pages(pages).select("parent", "subba", "offset_rows", "requested_at", "page_id", F.posexplode("records").alias("i", "rec"))
    rec = F.struct(*[F.col("rec")[name].alias(name) for name in ("parent", "period", "value")])
    latest = places.groupBy("parent", "subba", (F.col("offset_rows") + F.col("i")).alias("place")).agg(
        F.max_by(rec, F.struct("requested_at", "page_id")).alias("rec")
    )
    points = points.withColumnsRenamed({"parent": "_parent", "subba": "_subba"})
    same = latest["parent"].eqNullSafe(points["_parent"]) & latest["subba"].eqNullSafe(points["_subba"])
    kept = latest.join(points, same).where("place < next_offset")
    return kept.select("rec.parent", "rec.period", load.load_value(F.col("rec.value")).alias("value_mwh"))


def catch_up_load(
    stored_pages: DataFrame,
    fetch: Callable[[DataFrame], DataFrame],
    root: str,
    start: str | None = None,
    end: str | None = None,
    subareas: DataFrame | None = None,
) -> RunResult:
    """Fetch what the stored pages lack and rebuild ``region_hourly_load``.

    ``fetch`` takes listings (parent, subba, start_period, end_period,
    next_offset) and returns the pages from ``next_offset`` on, as
    ``load_service.fetch_pages`` does. Nothing before a listing's resume point
    is requested. Stored under ``root``: ``load_resume_points``,
    ``fetched_pages`` (this run's), ``load_pages`` (old and new pages, the
    input of the next run) and ``region_hourly_load``. An answer other than
    served or throttled fails the run before the last three are replaced.
    With ``subareas``, those that no stored listing covers are fetched too.
    """
    out = RunResult()
    points = resume_points(stored_pages)
    if subareas is not None:
        points = points.unionByName(new_listings(stored_pages, subareas))
    points = out.add("load_resume_points", write_table(points, root, "load_resume_points"))
    listings = points.select("parent", "subba", F.lit(start).alias("start_period"), F.lit(end).alias("end_period"), "next_offset")

    answers, pages = Observation("load_answers"), fetch(listings)
    known = F.coalesce(F.col("status").isin(load.SERVED, load.THROTTLED), F.lit(False))
    pages = pages.observe(answers, F.count_if(~known).alias("errors"))

    def check() -> None:
        if answers.get.get("errors"):
            raise OSError(f"the load service answered {answers.get['errors']} requests with an error")

    fetched = out.add("fetched_pages", write_table(pages, root, "fetched_pages", validate=check))
    same_types = fetched.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in stored_pages.schema])
    out.add("load_pages", write_table(stored_pages.unionByName(same_types), root, "load_pages"))

    served = load.page_payload(fetched.where(F.col("status") == load.SERVED))
    new = load.typed_records(served.select(F.explode("records").alias("rec"))).select("parent", "period", "value_mwh")
    records = records_before(stored_pages, points).unionByName(new)
    out.add("region_hourly_load", write_table(load.hourly_load(records), root, "region_hourly_load"))
    return out
