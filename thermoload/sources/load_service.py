"""Fetching hourly sub-area load from the paged load service.

The service answers one listing (region and sub-area over a period range) a
page at a time: ``offset`` and ``length`` select the records, ascending by
period, and a page shorter than ``length`` (or empty) is the last one. Each
listing is an independent sequential walk, so listings are spread over Spark
tasks and every task walks its listings' pages with a plain HTTP client.

The fetched pages come back with the columns of the stored ``load_pages``
table (``page_id``, ``parent``, ``subba``, ``start_period``, ``end_period``,
``offset_rows``, ``page_length``, ``requested_at``, ``status``, ``body``), so the
page parser reads fetched and stored pages alike. Throttled answers (429) are
kept as rows, retried after a pause, and ignored by the parser. A service that
stays throttled, or gives any other answer than 200, fails the job: a listing
cut short would look like one that ended.

A task has no side effects besides its requests, so a task lost with its
executor is simply rerun.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from thermoload import config
from thermoload.operators.load import SERVED, THROTTLED
from thermoload.operators.quality import resume_plan

PAGE_ROW_SCHEMA = (
    "parent string, subba string, start_period string, end_period string, offset_rows long, "
    "page_length long, requested_at timestamp_ntz, status int, body string"
)

# A fetcher takes (url, query parameters, timeout in seconds) and returns (HTTP status, body text).
Fetcher = Callable[[str, dict, float], "tuple[int, str]"]


def http_fetch(url: str, params: dict, timeout: float) -> tuple[int, str]:
    """GET ``url`` with ``params``; HTTP errors come back as their status and body."""
    full = f"{url}?{urllib.parse.urlencode(params)}"
    try:
        with urllib.request.urlopen(full, timeout=timeout) as r:
            return int(r.status), r.read().decode("utf-8")
    except urllib.error.HTTPError as e:
        return int(e.code), e.read().decode("utf-8", errors="replace")


def listing_requests(
    subareas: DataFrame,
    start: str = config.LOAD_START,
    end: str = config.LOAD_END,
    whole_regions: bool = False,
) -> DataFrame:
    """One listing per sub-area (or per region with ``whole_regions``) over ``start``..``end``.

    ``start`` and ``end`` are inclusive hour labels ``yyyy-MM-ddTHH``. A
    whole-region listing has a NULL ``subba`` and asks for all the region's
    sub-areas at once. Listing keys match those of the stored pages, where a
    listing is one (parent, subba) pair paged by offset.
    """
    if whole_regions:
        keys = subareas.select("parent").distinct().withColumn("subba", F.lit(None).cast("string"))
    else:
        keys = subareas.select("parent", "subba").distinct()
    return keys.select("parent", "subba", F.lit(start).alias("start_period"), F.lit(end).alias("end_period"))


def resumed_listings(listings: DataFrame, stored_pages: DataFrame) -> DataFrame:
    """Listings still to fetch after a stopped run, each with the offset to start at.

    A listing that stopped midway starts at its resume offset, one without
    stored pages at 0. A listing that ended is dropped, unless it is now asked
    for up to a later hour than any stored request: then it starts again at
    its last page, which was short. Keys match NULL-safely, since a
    whole-region listing has a NULL sub-area.
    """
    last = F.max(F.when(F.col("status") == SERVED, F.col("offset_rows")))
    state = stored_pages.groupBy("parent", "subba").agg(last.alias("_last"), F.max("end_period").alias("_end"))
    plan = resume_plan(stored_pages).select(F.col("parent").alias("_p"), F.col("subba").alias("_s"), "next_offset")
    state = state.withColumnsRenamed({"parent": "_sp", "subba": "_ss"})
    seen = listings["parent"].eqNullSafe(state["_sp"]) & listings["subba"].eqNullSafe(state["_ss"])
    open_ = listings["parent"].eqNullSafe(plan["_p"]) & listings["subba"].eqNullSafe(plan["_s"])
    joined = listings.join(state, seen, "left").join(plan, open_, "left")
    later = F.when(F.col("end_period") > F.col("_end"), F.coalesce("_last", F.lit(0)))
    start = F.when(F.col("_end").isNull(), F.lit(0)).otherwise(F.coalesce("next_offset", later)).cast("long")
    return joined.withColumn("next_offset", start).where("next_offset IS NOT NULL").select(
        "parent", "subba", "start_period", "end_period", "next_offset"
    )


def _record_count(body: str) -> int:
    try:
        data = (json.loads(body).get("response") or {}).get("data") or []
    except (ValueError, AttributeError):
        return 0
    return len(data) if isinstance(data, list) else 0


def walk_listing(
    get: Fetcher,
    url: str,
    api_key: str,
    listing: tuple[str, str | None, str, str],
    offset: int = 0,
    page_size: int = config.LOAD_PAGE_SIZE,
    timeout: float = 30.0,
    retries: int = 5,
    pause: float = 2.0,
) -> Iterator[tuple[int, datetime, int, str]]:
    """Every answer of one listing (parent, subba, start, end) from ``offset`` on: (offset, time, status, body)."""
    parent, subba, start, end = listing
    throttled = 0
    while True:
        params = {
            "api_key": api_key,
            "frequency": "hourly",
            "data[0]": "value",
            "start": start,
            "end": end,
            "sort[0][column]": "period",
            "sort[0][direction]": "asc",
            "offset": offset,
            "length": page_size,
            "facets[parent][0]": parent,
        }
        if subba is not None:
            params["facets[subba][0]"] = subba
        at = datetime.now(timezone.utc).replace(tzinfo=None)
        status, body = get(url, params, timeout)
        yield offset, at, status, body
        if status == THROTTLED and throttled < retries:
            throttled += 1
            time.sleep(pause * throttled)
            continue
        if status != SERVED:
            raise OSError(f"the load service answered {status} for {parent}/{subba} at offset {offset}")
        if _record_count(body) < page_size:
            return
        offset += page_size
        throttled = 0


def fetch_pages(
    listings: DataFrame,
    api_key: str,
    url: str = config.LOAD_SERVICE_URL,
    page_size: int = config.LOAD_PAGE_SIZE,
    timeout: float = 30.0,
    max_tasks: int = 16,
    throttle_retries: int = 5,
    throttle_pause: float = 2.0,
    fetch: Fetcher | None = None,
) -> DataFrame:
    """Walk the pages of every listing; one row per answered request.

    A listing with a ``next_offset`` column starts there (see
    ``resumed_listings``), otherwise at offset 0.
    ``max_tasks`` bounds the number of concurrent clients, which is what the
    service's rate limit cares about. ``fetch`` replaces the HTTP client (for
    another transport, or a test double).
    """
    if not api_key:
        raise ValueError("the load service needs an API key")
    get = fetch or http_fetch
    cols = ["parent", "subba", "start_period", "end_period"]
    if "next_offset" in listings.columns:
        cols.append("next_offset")

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for lst in pdf.itertuples(index=False):
                subba = None if pd.isna(lst.subba) else lst.subba
                start_at = getattr(lst, "next_offset", None)
                offset = 0 if start_at is None or pd.isna(start_at) else int(start_at)
                listing = (lst.parent, subba, lst.start_period, lst.end_period)
                answers = walk_listing(get, url, api_key, listing, offset, page_size, timeout, throttle_retries, throttle_pause)
                for at_offset, at, status, body in answers:
                    row = (*listing, at_offset, page_size, at, status, body)
                    yield pd.DataFrame([row], columns=[c.split()[0] for c in PAGE_ROW_SCHEMA.split(", ")])

    pages = (
        listings.select(*cols)
        .repartition(max_tasks, "parent", "subba")
        .mapInPandas(walk, PAGE_ROW_SCHEMA)
    )
    page_id = F.xxhash64("parent", "subba", "start_period", "end_period", "offset_rows", "requested_at")
    return pages.select(page_id.alias("page_id"), *[c.split()[0] for c in PAGE_ROW_SCHEMA.split(", ")])


def pages_of_table(listings: DataFrame, records: DataFrame, page_size: int = config.LOAD_PAGE_SIZE) -> DataFrame:
    """Answer listing requests from a table of the service's records, without HTTP.

    For services that also publish their records in bulk. ``records`` holds
    ``record_id``, ``parent``, ``subba``, ``period``, ``value``, ``parent_name``
    and ``subba_name``. The result equals what ``fetch_pages`` would store,
    without the empty page that can end a listing. A NULL start or end leaves
    the period open on that side. A listing's records are numbered in one
    window: their number is bounded by a region's hours and sub-areas.
    """
    start_at = F.col("next_offset") if "next_offset" in listings.columns else F.lit(0)
    asked = listings.select(
        F.struct("parent", "subba", "start_period", "end_period", F.coalesce(start_at, F.lit(0)).alias("first")).alias("listing")
    )
    areas = asked.where("listing.subba IS NOT NULL")
    one = areas.join(records, (records["parent"] == areas["listing.parent"]) & (records["subba"] == areas["listing.subba"]))
    regions = asked.where("listing.subba IS NULL")
    whole = regions.join(records, records["parent"] == regions["listing.parent"])
    within = F.coalesce(F.col("period") >= F.col("listing.start_period"), F.lit(True)) & F.coalesce(
        F.col("period") <= F.col("listing.end_period"), F.lit(True)
    )
    record = F.struct(
        "period", "subba", F.col("subba_name").alias("subba-name"), "parent", F.col("parent_name").alias("parent-name"), "value"
    )
    listing = Window.partitionBy("listing")
    placed = one.unionByName(whole).where(within).select(
        "listing",
        record.alias("record"),
        (F.row_number().over(listing.orderBy("period", "record_id")) - 1).alias("place"),
        F.count("*").over(listing).cast("string").alias("total"),
    )
    page = F.floor((F.col("place") - F.col("listing.first")) / page_size)
    pages = placed.where("place >= listing.first").groupBy("listing", "total", page.alias("page")).agg(
        F.sort_array(F.collect_list(F.struct("place", "record"))).alias("rows")
    )
    response = F.struct(F.struct("total", F.transform("rows", lambda x: x["record"]).alias("data")).alias("response"))
    answered = pages.select(
        "listing.parent",
        "listing.subba",
        "listing.start_period",
        "listing.end_period",
        (F.col("listing.first") + F.col("page") * page_size).cast("long").alias("offset_rows"),
        F.lit(page_size).cast("long").alias("page_length"),
        F.to_timestamp_ntz(F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss")).alias("requested_at"),
        F.lit(SERVED).alias("status"),
        F.to_json(response, {"ignoreNullFields": "false"}).alias("body"),
    )
    page_id = F.xxhash64("parent", "subba", "start_period", "end_period", "offset_rows", "requested_at")
    return answered.select(page_id.alias("page_id"), "*")
