"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each ``<name>.sql`` file is one SELECT over the raw tables (``weather_obs``,
``weather_files``, ``stations``, ``subareas``, ``load_pages``, ``load_service``) or over other
files of this folder, referenced by file name. ``statement(name)`` inlines the
referenced files as common table expressions, giving one self-contained query.
These queries restate what each job returns in a second engine; the tests
compare the two.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

# Job name -> the SQL file computing the same rows, where the names differ.
JOB_SQL = {
    "build_station_hourly_temp": "station_hourly_temp",
    "build_region_hourly_load": "region_hourly_load",
    "build_hourly_weather_load": "hourly_weather_load",
    "hourly_weather_load_run": "hourly_weather_load",
    "build_daily_temp": "daily_temp",
    "flag_heatwave_days": "heatwave_flags",
    "build_daily_load": "daily_load",
    "join_daily_heat_load": "daily_heat_load",
    "daily_heat_load_run": "daily_heat_load",
    "parse_load_records": "raw_load",
    "band_mean_load_entry": "band_mean_load",
}


@cache
def _files() -> dict[str, str]:
    root = resources.files(__package__)
    return {
        p.name[:-4]: p.read_text(encoding="utf-8")
        for p in root.iterdir()
        if p.name.endswith(".sql")
    }


def _body(name: str) -> str:
    text = _files()[name]
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def _deps(name: str) -> list[str]:
    body = _body(name)
    return [n for n in _files() if n != name and re.search(rf"\b{re.escape(n)}\b", body)]


def names() -> list[str]:
    """All SQL file names."""
    return sorted(_files())


def statement(name: str) -> str:
    """Self-contained query for ``name``: its dependencies inlined as CTEs."""
    order: list[str] = []

    def visit(n: str, stack: tuple[str, ...] = ()) -> None:
        if n in order:
            return
        if n in stack:
            raise ValueError(f"cyclic SQL reference through {n}")
        for d in _deps(n):
            visit(d, stack + (n,))
        order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_body(n)}\n)" for n in order[:-1]]
    head = ("WITH " + ",\n".join(ctes) + "\n") if ctes else ""
    return head + _body(name)


def for_job(job: str) -> str:
    """Reference SQL of a job (by job name)."""
    return statement(JOB_SQL.get(job, job))
