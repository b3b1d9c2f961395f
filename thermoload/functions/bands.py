"""Hourly temperature bands."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermoload import config


def temp_band(
    temp: Column,
    cold_edge: float = config.COLD_EDGE_C,
    hot_edge: float = config.HOT_EDGE_C,
) -> Column:
    """Cold below ``cold_edge``, hot above ``hot_edge``, else normal.

    Both edges, NULL and NaN fall into the normal band. Spark orders NaN above
    every number, so the hot test excludes it explicitly.
    """
    return (
        F.when(temp < F.lit(cold_edge), F.lit(config.BAND_COLD))
        .when((temp > F.lit(hot_edge)) & ~F.isnan(temp), F.lit(config.BAND_HOT))
        .otherwise(F.lit(config.BAND_NORMAL))
    )
