"""The daily flow: hourly tables to daily temperature, heatwave flags, daily load and their join."""

from __future__ import annotations

from pyspark.sql import DataFrame

from thermoload.operators import daily, heatwaves, load
from thermoload.plans.hourly import RunResult
from thermoload.sources.tables import write_table


def daily_run(hourly_temp: DataFrame, region_load: DataFrame, stations: DataFrame, root: str) -> RunResult:
    """Build and store ``daily_temp``, ``heatwave_flags``, ``daily_load`` and ``daily_heat_load``.

    The inputs may be the stored hourly tables or lazy plans over the raw
    tables; both give the same rows.
    """
    out = RunResult()
    dt = out.add("daily_temp", write_table(daily.daily_temp(hourly_temp), root, "daily_temp"))
    flags = out.add("heatwave_flags", write_table(heatwaves.flag_heatwaves(dt), root, "heatwave_flags"))
    dl = out.add("daily_load", write_table(load.daily_load(region_load), root, "daily_load"))
    out.add("daily_heat_load", write_table(daily.join_daily(flags, dl, stations), root, "daily_heat_load"))
    return out
