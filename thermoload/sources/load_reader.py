"""The load service as a Spark data source.

Reads single records straight from the service, for a look at some hours or
sub-areas without storing pages first::

    register_load_reader(spark)
    load = spark.read.format("load_service").options(accessKey=key, subareas='[["PJM", "AP"]]').load()
    load.where("period >= '2024-07-01T00' AND period < '2024-07-02T00'")

Conditions on ``parent``, ``subba`` and ``period`` reach the service, so only
the hours and sub-areas they leave are requested. The rest is cut into slices
of one sub-area and a stretch of hours each, dealt to a bounded number of tasks.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)

from thermoload import config
from thermoload.operators.load import SERVED
from thermoload.sources.load_service import Fetcher, http_fetch, walk_listing

HOUR_LABEL = "%Y-%m-%dT%H"


@dataclass
class Slices(InputPartition):
    """Listings (parent, subba, first hour, last hour) that one task requests."""

    listings: list[tuple[str, str, str, str]]


class LoadReader(DataSourceReader):
    """Plans and reads the slices that the pushed conditions leave."""

    def __init__(self, options: dict, fetch: Fetcher):
        if not options.get("accessKey"):
            raise ValueError("the load service needs an access key")
        self.key, self.fetch = options["accessKey"], fetch
        self.url = options.get("url", config.LOAD_SERVICE_URL)
        self.page_size = int(options.get("pageSize", config.LOAD_PAGE_SIZE))
        self.slice_hours = int(options.get("sliceHours", self.page_size - 1))
        self.tasks = int(options.get("maxTasks", 16))
        if min(self.page_size, self.slice_hours, self.tasks) < 1:
            raise ValueError("pageSize, sliceHours and maxTasks must be positive")
        self.areas = sorted({(parent, subba) for parent, subba in json.loads(options["subareas"])})
        first = datetime.strptime(options.get("start", config.LOAD_START), HOUR_LABEL)
        last = datetime.strptime(options.get("end", config.LOAD_END), HOUR_LABEL)
        count = int((last - first) / timedelta(hours=1)) + 1
        self.hours = [(first + timedelta(hours=i)).strftime(HOUR_LABEL) for i in range(count)]

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Narrow the requests. Hour labels sort as text, so any text bounds them."""
        for condition in filters:
            column, value = condition.attribute, getattr(condition, "value", None)
            if column == ("period",) and isinstance(value, str):
                from_, to = bisect_left(self.hours, value), bisect_right(self.hours, value)
                match condition:
                    case EqualTo():
                        self.hours = self.hours[from_:to]
                    case GreaterThan():
                        self.hours = self.hours[to:]
                    case GreaterThanOrEqual():
                        self.hours = self.hours[from_:]
                    case LessThan():
                        self.hours = self.hours[:from_]
                    case LessThanOrEqual():
                        self.hours = self.hours[:to]
            elif column in (("parent",), ("subba",)) and isinstance(condition, (EqualTo, In)):
                wanted = {value} if isinstance(condition, EqualTo) else set(value)
                self.areas = [area for area in self.areas if area[column == ("subba",)] in wanted]
            # Spark checks every row again, whatever the service returns.
            yield condition

    def partitions(self) -> list[Slices]:
        cuts = range(0, len(self.hours), self.slice_hours)
        slices = [
            (*area, self.hours[at], self.hours[min(at + self.slice_hours, len(self.hours)) - 1]) for at in cuts for area in self.areas
        ]
        return [Slices(slices[task :: self.tasks]) for task in range(min(self.tasks, len(slices)))] or [Slices([])]

    def read(self, partition: Slices) -> Iterator[tuple]:
        for listing in partition.listings:
            for _, _, status, body in walk_listing(self.fetch, self.url, self.key, listing, page_size=self.page_size):
                if status == SERVED:
                    for rec in json.loads(body)["response"]["data"]:
                        value = rec.get("value")
                        names = ("parent", "subba", "period", "parent-name", "subba-name")
                        yield (*(rec.get(name) for name in names), None if value is None else str(value))


class LoadServiceSource(DataSource):
    """Format ``load_service``: hourly records of sub-areas, with the value as the service wrote it.

    Options: ``accessKey``; ``subareas``, a JSON list of [parent, subba] pairs;
    ``start`` and ``end``, inclusive hour labels; ``pageSize``; ``sliceHours``,
    the hours in one listing (by default so many that one page holds them);
    ``maxTasks``, the number of clients at a time; ``url``. A subclass can set
    ``fetch`` to another transport.
    """

    fetch = staticmethod(http_fetch)

    @classmethod
    def name(cls) -> str:
        return "load_service"

    def schema(self) -> str:
        return "parent string, subba string, period string, parent_name string, subba_name string, value string"

    def reader(self, schema) -> LoadReader:
        return LoadReader(self.options, self.fetch)


def register_load_reader(spark: SparkSession, source: type[DataSource] = LoadServiceSource) -> None:
    """Make the format known to the session and let conditions reach Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(source)
