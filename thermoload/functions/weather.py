"""Decoders for weather observation lines.

An observation's DATE is ``yyyy-MM-ddTHH:mm:ss`` (a blank instead of the T is
accepted). TMP packs signed tenths of a degree Celsius, a comma and a quality
code, e.g. ``+0250,1`` is 25.0 C; ``+9999`` marks a missing reading.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermoload import config

# Observation times: date, T or blank, time with seconds.
OBS_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}$"
# A signed (or unsigned) whole number.
WHOLE_NUMBER_PATTERN = r"^[+-]?\d+$"


def obs_time(date: Column) -> Column:
    """Parse DATE into a ``timestamp_ntz``; NULL when malformed or impossible."""
    return F.when(date.rlike(OBS_TIME_PATTERN), date.try_cast("timestamp_ntz"))


def temp_text(tmp: Column) -> Column:
    """The temperature part of TMP: text before the first comma, trimmed."""
    return F.trim(F.split_part(tmp, F.lit(","), F.lit(1)))


def temp_tenths(tmp: Column, missing: str = config.MISSING_TEMP) -> Column:
    """Temperature in whole tenths as a long; NULL for missing or unreadable."""
    t = temp_text(tmp)
    return F.when(t == F.lit(missing), F.lit(None).cast("long")).when(
        t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast("long")
    )


def temp_status(tmp: Column, missing: str = config.MISSING_TEMP) -> Column:
    """'missing', 'unreadable' or 'valid' for one TMP field."""
    t = temp_text(tmp)
    return (
        F.when(t == F.lit(missing), F.lit("missing"))
        .when(F.coalesce(t.rlike(WHOLE_NUMBER_PATTERN), F.lit(False)), F.lit("valid"))
        .otherwise(F.lit("unreadable"))
    )
