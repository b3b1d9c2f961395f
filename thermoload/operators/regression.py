"""Load-temperature models fitted per group with built-in aggregates.

Nothing here loops over groups or collects a group into one task: every fit
is a grouped aggregation of moments followed by closed-form column
arithmetic, so it scales with the number of groups and rows alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoload import config
from thermoload.functions import is_finite, nan_to_null, season_of
from thermoload.operators.moments import moments, solved

COEFS = ["const", "temp", "temp2"]


def finite_rows(df: DataFrame, x: str = "temp", y: str = "load_mwh") -> DataFrame:
    """Rows whose ``x`` and ``y`` are both non-NULL and finite."""
    return df.where(is_finite(F.col(x)) & is_finite(F.col(y)))


def quadratic_fit(
    df: DataFrame, by: list[str] | None = None, x: str = "temp", y: str = "load_mwh"
) -> DataFrame:
    """Least-squares ``y = const + temp*x + temp2*x^2`` per group (default: location).

    Columns: the group's, ``n`` (rows used), ``const``, ``temp`` and ``temp2``.
    A group with fewer than three different x has NULL coefficients. See
    ``operators.moments``.
    """
    by = by or ["location"]
    return solved(moments(df, by, x, y), by)


def polynomial(t: Column, b0: Column, b1: Column, b2: Column) -> Column:
    """``b0 + b1*t + b2*t^2``."""
    return b0 + b1 * t + b2 * t * t


def curve_points(
    fit: DataFrame, ranges: DataFrame, points: int = config.CURVE_POINTS
) -> DataFrame:
    """``points`` evenly spaced temperatures per location over its range, with predictions.

    ``ranges`` holds ``location, min_temp, max_temp``. Point ``i`` is
    ``lo + i*(hi - lo)/(points - 1)`` and the last point is exactly ``hi``.
    Each location's grid is generated from its own row with ``sequence``, so
    the work is spread over locations.
    """
    lo, hi = F.col("min_temp"), F.col("max_temp")
    step = (hi - lo) / F.lit(points - 1)
    i = F.col("i")
    grid = (
        fit.where(F.col("const").isNotNull())
        .join(ranges, "location")
        .where(lo.isNotNull())
        .withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
        .withColumn("_t", F.when(i == F.lit(points - 1), hi).otherwise(i * step + lo))
    )
    return grid.select(
        "location",
        "i",
        F.col("_t").alias("temp"),
        polynomial(F.col("_t"), F.col("const"), F.col("temp"), F.col("temp2")).alias(
            "predicted_load_mwh"
        ),
    )


def curvature_labels(
    curve: DataFrame,
    fit: DataFrame,
    points: int = config.CURVE_POINTS,
    position: float = config.LABEL_POSITION,
) -> DataFrame:
    """Per location: the squared-temperature coefficient and its label point and text."""
    at = int(position * points)
    pt = curve.where(F.col("i") == F.lit(at)).select(
        "location", F.col("temp").alias("label_temp"), F.col("predicted_load_mwh").alias("label_load")
    )
    return pt.join(fit.select("location", F.col("temp2").alias("sensitivity")), "location").select(
        "location",
        "sensitivity",
        "label_temp",
        "label_load",
        F.format_string("%s: %.1f", F.col("location"), F.col("sensitivity")).alias("label"),
    )


def balance_point(fit: DataFrame) -> DataFrame:
    """Temperature of the fitted curve's minimum and the load there (convex fits only)."""
    b0, b1, b2 = F.col("const"), F.col("temp"), F.col("temp2")
    t = F.when(b2 > 0, -b1 / (F.lit(2.0) * b2))
    return fit.select(
        "location", t.alias("balance_temp"), F.when(b2 > 0, polynomial(t, b0, b1, b2)).alias("min_load_mwh")
    )


def predict(combined: DataFrame, fit: DataFrame) -> DataFrame:
    """Predicted load and residual for every hourly row of a fitted location."""
    coefs = fit.where(F.col("const").isNotNull()).select(
        "location", F.col("const").alias("_b0"), F.col("temp").alias("_b1"), F.col("temp2").alias("_b2")
    )
    t = nan_to_null(F.col("temp"))
    pred = polynomial(t, F.col("_b0"), F.col("_b1"), F.col("_b2"))
    return (
        combined.join(coefs, "location")
        .withColumn("predicted_mwh", pred)
        .select(
            "location",
            "hour_utc",
            "temp",
            "load_mwh",
            "predicted_mwh",
            (F.col("load_mwh") - F.col("predicted_mwh")).alias("residual_mwh"),
        )
    )


def anomalies(predicted: DataFrame, k: float = 3.0) -> DataFrame:
    """Hours whose residual exceeds ``k`` population standard deviations of the location's residuals."""
    res = F.col("residual_mwh")
    spread = predicted.where(res.isNotNull()).groupBy("location").agg(F.stddev_pop(res).alias("_s"))
    s = F.col("_s")
    return (
        predicted.where(res.isNotNull())
        .join(spread, "location")
        .where((s > 0) & (F.abs(res) > F.lit(k) * s))
        .select("location", "hour_utc", "temp", "load_mwh", "residual_mwh", (res / s).alias("z"))
    )


def change_drivers(predicted: DataFrame, lag: int = 1) -> DataFrame:
    """Each month's change in mean load since ``lag`` months before, split into what temperature explains and the rest.

    ``predicted`` is the result of ``predict``. Hours without a finite load
    and prediction count for neither month.
    """
    rows = finite_rows(predicted, "load_mwh", "predicted_mwh")
    monthly = rows.groupBy("location", F.trunc(F.col("hour_utc").cast("date"), "month").alias("month")).agg(
        F.count("*").alias("hours"), F.avg("load_mwh").alias("mean_load_mwh"), F.avg("predicted_mwh").alias("_weather")
    )
    earlier = monthly.select(
        "location", F.add_months("month", lag).alias("month"), F.col("mean_load_mwh").alias("_load"), F.col("_weather").alias("_before")
    )
    change, weather = F.col("mean_load_mwh") - F.col("_load"), F.col("_weather") - F.col("_before")
    return monthly.join(earlier, ["location", "month"]).select(
        "location", "month", "hours", "mean_load_mwh",
        change.alias("change_mwh"), weather.alias("weather_mwh"), (change - weather).alias("other_mwh"),
    )


def correlation(combined: DataFrame, x: str = "temp", y: str = "load_mwh") -> DataFrame:
    """Pearson correlation per location over finite rows (NULL without variance)."""
    rows = finite_rows(combined, x, y)
    agg = rows.groupBy("location").agg(
        F.count(F.lit(1)).alias("n"),
        F.corr(x, y).alias("_r"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
    )
    r = F.when((F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0), F.col("_r"))
    return agg.select("location", "n", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)).alias("r"))


def changepoint_candidates(
    combined: DataFrame,
    step: float = 0.5,
    min_rows: int = 4,
    x: str = "temp",
    y: str = "load_mwh",
    by: list[str] | None = None,
) -> DataFrame:
    """Two-sided hinge model ``y = a + h*max(0, b - x) + c*max(0, x - b)`` per location.

    Candidate breakpoints ``b_j = b_0 + j*step`` run from the location's minimum
    rounded up to its maximum rounded down (to a multiple of ``step``). Returns
    every candidate with its least-squares fit: the ``by`` columns, then ``b, a, h, c, sse``.

    The model is a continuous broken line with its knot at ``b``: the rows at
    or below ``b`` (left side) follow ``a - h*(x - b)``, the rows above it
    follow ``a + c*(x - b)``. Its residual sum of squares is the sum of the two
    sides' own least-squares line fits plus the cost of making both lines
    meet at the knot::

        sse = SSE_left + SSE_right + wl*wr/(wl + wr) * (fl - fr)^2

    where ``f`` is a side's line evaluated at ``b`` and ``w = n*v/(v + m^2)``
    with ``v`` the side's variance of x and ``m`` its mean distance to ``b``.
    A side with a single temperature away from ``b`` has ``w = 0``, so its fit
    does not depend on ``b`` (those candidates tie exactly and the lowest wins).
    One whose rows all lie at ``b`` has no slope to give way: ``w = n``.

    Each row goes to the grid cell ``ceil(x/step)``; one aggregation, the only
    pass over the rows, gives each cell's count, means and within-cell
    (co)variances. A side's
    statistics are prefix (left) or suffix (right) sums over cells, taken by
    one window per location over at most a few hundred cells and candidates.
    Cell means are split into the grid index (summed exactly as integers) and
    a small offset, so nothing cancels when ``b`` lies far from the data.

    A hinge that is zero on every row gets coefficient 0; when both sides hold
    a single temperature (the hinges and the intercept are collinear) the
    cooling hinge is dropped. Locations with fewer than ``min_rows`` rows are
    skipped.
    """
    by = list(by or ["location"])
    rows = finite_rows(combined, x, y).select(*by, F.col(x).alias("_t"), F.col(y).alias("_y"))
    inv = 1.0 / step
    # One pass over the rows: each goes to its cell g of the absolute grid,
    # holding temperatures in ((g - 1)*step, g*step], with its offset from the
    # cell's top edge. Partial aggregation runs before the shuffle, so a
    # location holding most rows adds to map-side partial sums, not to one task.
    g = F.ceil(F.col("_t") * F.lit(inv)).cast("long")
    on_grid = rows.select(*by, g.alias("g"), "_t", (F.col("_t") - g / F.lit(inv)).alias("_d"), "_y")
    grid_cells = on_grid.groupBy(*by, "g").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("_t").alias("_tmax"),
        F.avg("_d").alias("_dm"),
        F.avg("_y").alias("_yr"),
        F.var_pop("_d").alias("_vd"),
        F.var_pop("_y").alias("_vy"),
        F.covar_pop("_d", "_y").alias("_cdy"),
    )
    # Per-location statistics come from the cells (a few hundred per location).
    # The lowest candidate b_0 is the top edge of the lowest occupied cell.
    stats = (
        grid_cells.groupBy(*by)
        .agg(
            F.sum("n").alias("_n"),
            F.min("g").alias("_g0"),
            F.max("_tmax").alias("_hi"),
            (F.sum(F.col("n") * F.col("_yr")) / F.sum("n")).alias("_my"),
        )
        .where(F.col("_n") >= F.lit(min_rows))
        .withColumns(
            {
                "_b0": F.col("_g0") / F.lit(inv),
                "_k": (F.floor(F.col("_hi") * inv) - F.col("_g0") + 1).cast("int"),
            }
        )
        .select(*by, "_g0", "_b0", "_k", "_my")
    )
    n = F.col("n")
    cells = grid_cells.join(stats, list(by)).select(
        *by,
        (F.col("g") - F.col("_g0")).alias("j"),
        "n",
        "_dm",
        (F.col("_yr") - F.col("_my")).alias("_ym"),
        "_vd",
        "_vy",
        "_cdy",
    )
    dec = "decimal(38,0)"
    j = F.col("j")
    contrib = cells.select(
        *by,
        "j",
        F.lit(False).alias("cand"),
        F.lit(None).cast("double").alias("_b0"),
        n.alias("sn"),
        (n * j).alias("sc"),
        (n.cast(dec) * j.cast(dec) * j.cast(dec)).alias("scc"),
        (n * F.col("_dm")).alias("sd"),
        (n * F.col("_dm") * F.col("_dm")).alias("sdd"),
        (n * j * F.col("_dm")).alias("scd"),
        (n * F.col("_ym")).alias("sy"),
        (n * F.col("_ym") * F.col("_ym")).alias("syy"),
        (n * j * F.col("_ym")).alias("scy"),
        (n * F.col("_dm") * F.col("_ym")).alias("sdy"),
        (n * F.col("_vd")).alias("wt"),
        (n * F.col("_vy")).alias("wy"),
        (n * F.col("_cdy")).alias("wty"),
    )
    sums = ["sn", "sc", "scc", "sd", "sdd", "scd", "sy", "syy", "scy", "sdy", "wt", "wy", "wty"]
    cand = stats.where(F.col("_k") >= 1).select(
        *by,
        F.explode(F.sequence(F.lit(0).cast("long"), (F.col("_k") - 1).cast("long"))).alias("j"),
        F.lit(True).alias("cand"),
        "_b0",
        *[F.lit(0).cast(contrib.schema[c].dataType).alias(c) for c in sums],
    )
    # Prefix sums over cells j' <= j, and suffix sums over j' > j. Both are
    # growing frames (unbounded preceding), which Spark evaluates in one pass;
    # a frame ending at unbounded following would be recomputed for every row.
    by_group = Window.partitionBy(*by)
    left_w = by_group.orderBy("j").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    right_w = by_group.orderBy(F.desc("j")).rangeBetween(Window.unboundedPreceding, -1)
    grid = (
        contrib.unionByName(cand)
        .select(
            *by,
            "j",
            "cand",
            "_b0",
            *[F.sum(c).over(left_w).alias(f"L_{c}") for c in sums],
            *[F.sum(c).over(right_w).alias(f"R_{c}") for c in sums],
        )
        .where(F.col("cand"))
    )

    # The closed-form fit is computed in stages of plain columns: every
    # formula refers only to columns of the stage before, which keeps each
    # expression small (no repeated inlining of shared subterms) and inside
    # whole-stage code generation.
    zero = F.lit(0.0)
    sides = ("L", "R")
    grid = grid.select(
        *by,
        "j",
        "_b0",
        *[F.coalesce(F.col(f"{p}_{k}"), F.lit(0)).alias(f"{p}_{k}") for p in sides for k in sums],
    )

    def moments(p: str) -> list[Column]:
        """Count, variance of x, covariance, variance of y, mean y and mean distance to the knot."""
        c = {k: F.col(f"{p}_{k}") for k in sums}
        cnt = c["sn"].cast("double")
        safe = F.when(cnt > 0, cnt)
        # Between-cell spread of the grid index, exact in decimal arithmetic.
        grid_ss = ((c["sn"].cast(dec) * c["scc"] - c["sc"].cast(dec) * c["sc"].cast(dec)).cast("double")) / safe
        vt = (
            c["wt"]
            + F.lit(step * step) * grid_ss
            + F.lit(2.0 * step) * (c["scd"] - c["sc"] * c["sd"] / safe)
            + (c["sdd"] - c["sd"] * c["sd"] / safe)
        ) / safe
        cty = (c["wty"] + F.lit(step) * (c["scy"] - c["sc"] * c["sy"] / safe) + (c["sdy"] - c["sd"] * c["sy"] / safe)) / safe
        vy = (c["wy"] + c["syy"] - c["sy"] * c["sy"] / safe) / safe
        return [
            cnt.alias(f"{p}n"),
            F.when(vt > F.lit(1e-12 * step * step), vt).otherwise(zero).alias(f"{p}vt"),
            cty.alias(f"{p}cty"),
            vy.alias(f"{p}vy"),
            (c["sy"] / safe).alias(f"{p}ybar"),
            (F.lit(step) * (c["sc"] / safe - F.col("j")) + c["sd"] / safe).alias(f"{p}m"),
        ]

    def line(p: str) -> list[Column]:
        """The side's own line fit: its SSE, its value at the knot and its knot weight."""
        cnt, vt, cty, m = (F.col(f"{p}{k}") for k in ("n", "vt", "cty", "m"))
        slope = F.when(vt > 0, cty / vt).otherwise(zero)
        return [
            F.when(cnt > 0, cnt * F.greatest(zero, F.col(f"{p}vy") - slope * cty)).otherwise(zero).alias(f"{p}sse"),
            F.when(cnt > 0, F.col(f"{p}ybar") - slope * m).otherwise(zero).alias(f"{p}f"),
            F.when((cnt > 0) & (vt > 0), cnt * vt / (vt + m * m))
            .when((cnt > 0) & (F.abs(m) < F.lit(1e-9 * step)), cnt)
            .otherwise(zero)
            .alias(f"{p}w"),
        ]

    staged = grid.select(*by, "j", "_b0", *moments("L"), *moments("R"))
    staged = staged.select("*", *line("L"), *line("R"))
    lw, rw, lf, rf = F.col("Lw"), F.col("Rw"), F.col("Lf"), F.col("Rf")
    wsum = lw + rw
    staged = staged.select(
        "*",
        F.when(wsum > 0, (lw * lf + rw * rf) / wsum)
        .when(F.col("Rn") > 0, F.col("Rybar"))
        .otherwise(F.col("Lybar"))
        .alias("_a"),
        F.when(wsum > 0, lw * rw / wsum * (lf - rf) * (lf - rf)).otherwise(zero).alias("_penalty"),
    )

    def slope_at(p: str) -> Column:
        """Least-squares slope of one side's hinge with the intercept fixed at ``_a``."""
        vt, m = F.col(f"{p}vt"), F.col(f"{p}m")
        den = vt + m * m
        num = F.col(f"{p}cty") + m * (F.col(f"{p}ybar") - F.col("_a"))
        return F.when((F.col(f"{p}n") > 0) & (den > 0), num / den).otherwise(zero)

    fitted = staged.select(
        *by,
        (F.col("_b0") + F.col("j") / F.lit(inv)).alias("b"),
        F.col("_a").alias("_ac"),
        (-slope_at("L")).alias("h"),
        slope_at("R").alias("c"),
        (F.col("Lsse") + F.col("Rsse") + F.col("_penalty")).alias("sse"),
    )
    my = stats.select(*by, "_my")
    return fitted.join(my, list(by)).select(
        *by, "b", (F.col("_ac") + F.col("_my")).alias("a"), "h", "c", "sse"
    )


def changepoint_fit(
    combined: DataFrame,
    step: float = 0.5,
    min_rows: int = 4,
    x: str = "temp",
    y: str = "load_mwh",
    tie_tolerance: float = 1e-9,
    by: list[str] | None = None,
) -> DataFrame:
    """Best breakpoint per group (``by``, default location) of the hinge model (see ``changepoint_candidates``).

    Residual sums within ``tie_tolerance`` (relative) of the best count as
    ties, since equal fits differ only by rounding; the lowest breakpoint
    among them wins.
    """
    by = list(by or ["location"])
    fitted = changepoint_candidates(combined, step, min_rows, x, y, by)
    whole = Window.partitionBy(*by)
    # Candidates whose SSE equals the minimum up to rounding are ties; the
    # lowest breakpoint among them wins. The window reuses the location
    # partitioning of the prefix sums, so it adds no shuffle.
    min_sse = F.col("_min_sse")
    tied = fitted.withColumn("_min_sse", F.min("sse").over(whole)).where(
        F.col("sse") <= min_sse + F.lit(tie_tolerance) * F.greatest(min_sse, F.lit(1.0))
    )
    best = tied.groupBy(*by).agg(F.min_by(F.struct("b", "a", "h", "c", "sse"), F.col("b")).alias("_best"))
    return best.select(
        *by,
        F.col("_best.b").alias("breakpoint"),
        F.col("_best.a").alias("a"),
        F.col("_best.h").alias("h"),
        F.col("_best.c").alias("c"),
        F.col("_best.sse").alias("sse"),
    )


def seasonal_sensitivity(combined: DataFrame, step: float = 0.5, min_rows: int = 4) -> DataFrame:
    """The hinge model fitted per location and meteorological season of ``hour_utc``.

    ``h`` is the heating slope (load added per degree below the breakpoint)
    and ``c`` the cooling slope (per degree above it), so comparing seasons
    shows how heating and cooling response shift through the year.
    """
    seasonal = combined.withColumn("season", season_of(F.col("hour_utc")))
    return changepoint_fit(seasonal, step, min_rows, by=["location", "season"])
