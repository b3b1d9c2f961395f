"""The data behind the four analysis figures, from the combined hourly table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoload.operators import analysis, regression
from thermoload.plans.hourly import RunResult
from thermoload.sources.tables import write_table


def analysis_run(combined: DataFrame, root: str) -> RunResult:
    """Store ``band_pivot``, ``quadratic_load_fit``, ``load_curve_points``,
    ``curvature_labels`` and ``daily_mean_load``.

    ``combined`` should be a stored table (it is scanned once per figure).
    The fit is stored first and the curve and labels read it back, so the
    moments are computed once.
    """
    out = RunResult()
    out.add("band_pivot", write_table(analysis.band_pivot(analysis.band_mean_load(combined)), root, "band_pivot"))
    fit = out.add("quadratic_load_fit", write_table(regression.quadratic_fit(combined), root, "quadratic_load_fit"))
    curve = out.add(
        "load_curve_points",
        write_table(regression.curve_points(fit, analysis.temp_range(combined)), root, "load_curve_points"),
    )
    out.add("curvature_labels", write_table(regression.curvature_labels(curve, fit), root, "curvature_labels"))
    out.add("daily_mean_load", write_table(analysis.daily_mean_load(combined), root, "daily_mean_load"))
    return out


def figure_points(tables: dict[str, DataFrame]) -> DataFrame:
    """All points of the analysis figures: ``figure, location, series, temp, day_utc, load_mwh``.

    ``bands`` has the mean load of each temperature band (``series``),
    ``curve`` the fitted load at each temperature, ``label`` the text of each
    curve (``series``) and where it stands, and ``daily`` the mean load of
    each day. Columns that a figure has no use for are NULL.
    """

    def points(figure: str, df: DataFrame, load: str, series=None, temp=None, day=None) -> DataFrame:
        return df.select(
            F.lit(figure).alias("figure"),
            "location",
            (F.col(series) if series else F.lit(None).cast("string")).alias("series"),
            (F.col(temp) if temp else F.lit(None).cast("double")).alias("temp"),
            (F.col(day) if day else F.lit(None).cast("date")).alias("day_utc"),
            F.col(load).alias("load_mwh"),
        )

    bands = tables["band_pivot"]
    bands = bands.unpivot("location", [c for c in bands.columns if c != "location"], "band", "mean_load")
    return reduce(
        DataFrame.unionByName,
        [
            points("bands", bands, "mean_load", series="band"),
            points("curve", tables["load_curve_points"], "predicted_load_mwh", temp="temp"),
            points("label", tables["curvature_labels"], "label_load", series="label", temp="label_temp"),
            points("daily", tables["daily_mean_load"], "mean_load_mwh", day="day_utc"),
        ],
    )
