"""thermoload: temperature and electricity-load analytics on Spark DataFrames.

The package turns raw weather-station observation lines and paged hourly
load-service responses into hourly and daily tables, flags heatwaves, and
relates load to temperature (bands, quadratic fits, correlations), all as
composable DataFrame functions that Catalyst can plan end to end.

Layout:

* ``functions``  column expressions (decoders, time floors, bands)
* ``sources``    readers and writers (raw tables, CSV landing, load pages,
                 archive landing, the paged-service data source)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end flows that write their tables
* ``streaming``  Structured Streaming versions of the hourly and daily flows
* ``jobs``       one callable per named job, taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
