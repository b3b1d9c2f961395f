"""The hourly flow: raw observation lines and load pages to the combined hourly table."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation

from thermoload.operators import combine, load, weather
from thermoload.sources.tables import write_table


@dataclass
class RunResult:
    """Tables a flow stored (as scans of the stored data) and their row counts."""

    tables: dict[str, DataFrame] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)

    def add(self, name: str, df: DataFrame) -> DataFrame:
        self.tables[name] = df
        self.counts[name] = df.count()
        return df

    def include(self, other: RunResult) -> RunResult:
        """Take over the tables of another flow."""
        self.tables.update(other.tables)
        self.counts.update(other.counts)
        return self

    def counts_frame(self, spark) -> DataFrame:
        return spark.createDataFrame(list(self.counts.items()), "table_name string, row_count long")


def listed_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of files that appear in the landed-file inventory."""
    names = files.select("file_name").distinct()
    return lines.join(names, "file_name", "left_semi")


def weather_run(lines: DataFrame, files: DataFrame, stations: DataFrame, root: str) -> RunResult:
    """Store ``quarantined_weather_lines``, ``decoded_readings`` and ``station_hourly_temp`` of the listed files."""
    out = RunResult()
    listed = listed_lines(lines, files)
    out.add("quarantined_weather_lines", write_table(weather.unparsable_lines(listed), root, "quarantined_weather_lines"))
    readings = out.add("decoded_readings", write_table(weather.readings(listed, stations), root, "decoded_readings"))
    out.add("station_hourly_temp", write_table(weather.hourly_temp(readings), root, "station_hourly_temp"))
    return out


def hourly_run(
    lines: DataFrame,
    files: DataFrame,
    stations: DataFrame,
    pages: DataFrame,
    root: str,
) -> RunResult:
    """Build and store the hourly tables, in dependency order.

    Stored tables: ``quarantined_weather_lines`` (lines with an unreadable
    DATE), ``decoded_readings``, ``station_hourly_temp``, ``raw_load``,
    ``region_hourly_load`` and ``hourly_weather_load``. Load records are
    validated while ``raw_load`` is written; a failed check raises and leaves
    the stored tables as they were.
    """
    out = weather_run(lines, files, stations, root)
    hourly = out.tables["station_hourly_temp"]

    obs = Observation("load_record_fields")
    recs = load.record_maps(pages)
    recs = recs.observe(obs, *load.field_presence_metrics(recs))
    raw = out.add(
        "raw_load",
        write_table(load.typed_records(recs), root, "raw_load", validate=lambda: load.check_field_presence(obs.get)),
    )
    region = out.add("region_hourly_load", write_table(load.hourly_load(raw), root, "region_hourly_load"))
    out.add(
        "hourly_weather_load",
        write_table(combine.join_hourly(hourly, region, stations), root, "hourly_weather_load"),
    )
    return out
