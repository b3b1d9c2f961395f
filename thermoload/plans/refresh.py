"""The scheduled end-to-end refresh.

Lands the archive files that are missing, fetches the load that the stored
pages lack, then rebuilds the hourly, daily and analysis tables from everything
landed and fetched so far. Where files and pages come from is the caller's
choice: the services themselves, or tables of what they hold.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from thermoload import config
from thermoload.operators import combine
from thermoload.plans.analysis import analysis_run
from thermoload.plans.catch_up import catch_up_load
from thermoload.plans.daily import daily_run
from thermoload.plans.hourly import RunResult, weather_run
from thermoload.sources import archive
from thermoload.sources.tables import write_table


def fetch_new(
    stations: DataFrame,
    inventory: DataFrame,
    lines: DataFrame,
    subareas: DataFrame,
    stored_pages: DataFrame,
    root: str,
    files_of: Callable[[DataFrame], DataFrame],
    pages_of: Callable[[DataFrame], DataFrame],
    years: Sequence[int] = config.ARCHIVE_YEARS,
    start: str | None = None,
    end: str | None = None,
) -> RunResult:
    """Land missing files and fetch missing load; store both together with what earlier runs brought.

    ``files_of`` takes a download plan and returns its files as
    ``archive.fetched_files`` does; ``pages_of`` takes listings and returns
    their pages as ``load_service.fetch_pages`` does. Stored tables:
    ``landed_files`` (one row per planned file), ``weather_files`` and
    ``weather_obs`` (old and new files together) and those of
    ``catch_up_load``.
    """
    out = RunResult()
    landed = out.add("landed_files", archive.land_files(files_of(archive.plan_downloads(stations, inventory, years)), root))
    files = archive.merge_inventory(inventory, archive.landed_inventory(landed))
    out.add("weather_files", write_table(files, root, "weather_files"))
    out.add("weather_obs", write_table(archive.merge_lines(lines, landed), root, "weather_obs"))
    return out.include(catch_up_load(stored_pages, pages_of, root, start, end, subareas))


def full_refresh(stations: DataFrame, root: str, **inputs) -> RunResult:
    """``fetch_new`` with the given inputs, and then every table that follows from it, rebuilt."""
    out = fetch_new(stations, root=root, **inputs)
    out.include(weather_run(out.tables["weather_obs"], out.tables["weather_files"], stations, root))
    temps, load = out.tables["station_hourly_temp"], out.tables["region_hourly_load"]
    combined = out.add("hourly_weather_load", write_table(combine.join_hourly(temps, load, stations), root, "hourly_weather_load"))
    return out.include(daily_run(temps, load, stations, root)).include(analysis_run(combined, root))
