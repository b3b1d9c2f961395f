"""Time helpers that are independent of the session time zone.

All timestamps are ``timestamp_ntz``: UTC by convention, never converted.
``date_trunc`` would turn them into zoned timestamps, so hours are rebuilt
from their fields instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An hour label of the load service: yyyy-MM-ddTHH.
HOUR_LABEL_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}$"


def floor_hour(ts: Column) -> Column:
    """Floor a ``timestamp_ntz`` to its whole hour."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def day_of(ts: Column) -> Column:
    """Calendar date of a ``timestamp_ntz``."""
    return ts.cast("date")


def parse_hour_label(label: Column) -> Column:
    """Strictly parse ``yyyy-MM-ddTHH``; a malformed label fails the job.

    NULL stays NULL. The check does not depend on ANSI mode.
    """
    parsed = F.when(
        label.rlike(HOUR_LABEL_PATTERN),
        F.concat(label, F.lit(":00:00")).try_cast("timestamp_ntz"),
    )
    return F.when(label.isNull(), F.lit(None).cast("timestamp_ntz")).when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit("unparsable load period: "), label)),
    ).otherwise(parsed)


def season_of(ts: Column) -> Column:
    """Meteorological season of a ``timestamp_ntz`` by its UTC month.

    December to February is winter, March to May spring, June to August
    summer and September to November autumn.
    """
    m = F.month(ts)
    return (
        F.when(m.isin(12, 1, 2), F.lit("winter"))
        .when(m.isin(3, 4, 5), F.lit("spring"))
        .when(m.isin(6, 7, 8), F.lit("summer"))
        .when(m.isin(9, 10, 11), F.lit("autumn"))
    )
