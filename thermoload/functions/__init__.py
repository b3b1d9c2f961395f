"""Column expressions shared by the operators.

Everything here builds plain ``pyspark.sql.Column`` expressions from built-in
functions, so they stay inside whole-stage code generation and never depend on
the session time zone.
"""

from thermoload.functions.numeric import is_finite, nan_to_null
from thermoload.functions.time import day_of, floor_hour, parse_hour_label, season_of
from thermoload.functions.weather import (
    obs_time,
    temp_status,
    temp_tenths,
    temp_text,
)
from thermoload.functions.load import load_value
from thermoload.functions.bands import temp_band

__all__ = [
    "day_of",
    "floor_hour",
    "is_finite",
    "load_value",
    "nan_to_null",
    "obs_time",
    "parse_hour_label",
    "temp_band",
    "temp_status",
    "temp_tenths",
    "temp_text",
]
