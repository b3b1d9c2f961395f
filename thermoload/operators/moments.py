"""Quadratic fits from stored moments that can be merged.

``moments`` sums up the rows of a group in a dozen numbers, and ``merged``
gives those of a larger group from the numbers of its parts, without the rows.
So a fit over any run of months reads one row for each of them. Moments are
taken around the means of their group and moved to the common means before they
are added, which keeps sums of like size together and loses no digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoload.functions import is_finite

#: Count, means, least and largest x and one x between them, then the central moments: of x, of x with y, and of y.
MOMENTS = ["n", "mean_x", "mean_y", "least_x", "most_x", "other_x", "m2", "m3", "m4", "c1", "c2", "v2"]
_CENTRAL = MOMENTS[6:]


def moments(df: DataFrame, by: list[str], x: str = "temp", y: str = "load_mwh") -> DataFrame:
    """Moments of the rows of each group whose ``x`` and ``y`` are both finite.

    The first pass takes the means, the second the moments around them. The
    join between them is left to adaptive execution, which broadcasts the
    means when they are few.
    """
    rows = df.where(is_finite(F.col(x)) & is_finite(F.col(y))).select(*by, F.col(x).alias("_x"), F.col(y).alias("_y"))
    means = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("_x").alias("mean_x"),
        F.avg("_y").alias("mean_y"),
        F.min("_x").alias("least_x"),
        F.max("_x").alias("most_x"),
    )
    u, v = F.col("_x") - F.col("mean_x"), F.col("_y") - F.col("mean_y")
    between = (F.col("_x") > F.col("least_x")) & (F.col("_x") < F.col("most_x"))
    central = {"m2": u * u, "m3": u * u * u, "m4": u * u * u * u, "c1": u * v, "c2": u * u * v, "v2": v * v}
    return (
        rows.join(means, by)
        .groupBy(*by, *MOMENTS[:5])
        .agg(F.min(F.when(between, F.col("_x"))).alias("other_x"), *[F.avg(value).alias(name) for name, value in central.items()])
        .select(*by, *MOMENTS)
    )


def _moved(d: Column, e: Column) -> dict[str, Column]:
    """Central moments of a part around means that lie ``d`` below its own in x, and ``e`` in y."""
    m2, m3, m4, c1, c2, v2 = (F.col(c) for c in _CENTRAL)
    return {
        "m2": m2 + d * d,
        "m3": m3 + 3 * d * m2 + d * d * d,
        "m4": m4 + 4 * d * m3 + 6 * d * d * m2 + d * d * d * d,
        "c1": c1 + d * e,
        "c2": c2 + e * m2 + 2 * d * c1 + d * d * e,
        "v2": v2 + e * e,
    }


def merged(parts: DataFrame, by: list[str]) -> DataFrame:
    """Moments of each group of ``by`` from those of its parts."""
    n = F.col("n")
    whole = parts.groupBy(*by).agg(
        F.sum("n").alias("_n"),
        (F.sum(n * F.col("mean_x")) / F.sum("n")).alias("_x"),
        (F.sum(n * F.col("mean_y")) / F.sum("n")).alias("_y"),
        F.min("least_x").alias("_least"),
        F.max("most_x").alias("_most"),
    )
    moved = _moved(F.col("mean_x") - F.col("_x"), F.col("mean_y") - F.col("_y"))
    inner = [F.when((F.col(c) > F.col("_least")) & (F.col(c) < F.col("_most")), F.col(c)) for c in ("least_x", "most_x", "other_x")]
    return (
        parts.join(whole, by)
        .groupBy(*by, "_n", "_x", "_y", "_least", "_most")
        .agg(
            F.min(F.coalesce(*inner)).alias("other_x"),
            *[(F.sum(n * value) / F.col("_n")).alias(name) for name, value in moved.items()],
        )
        .select(*by, *[F.col(c).alias(name) for c, name in zip(("_n", "_x", "_y", "_least", "_most"), MOMENTS)], *MOMENTS[5:])
    )


def solved(groups: DataFrame, by: list[str], enough: Column | None = None) -> DataFrame:
    """Least-squares ``y = const + temp*x + temp2*x^2`` of each group: ``by``, ``n`` and the three coefficients.

    With ``D = m2*(m4 - m2^2) - m3^2``::

        a1 = (c1*(m4 - m2^2) - c2*m3) / D        a2 = (c2*m2 - c1*m3) / D
        temp2 = a2   temp = a1 - 2*a2*mx   const = my - a2*m2 - a1*mx + a2*mx^2

    They are NULL unless the group has three different x, which ``enough``
    tells (by default, some x lies between the least and the largest).
    """
    m2, m3, m4, c1, c2, mx, my = (F.col(c) for c in ("m2", "m3", "m4", "c1", "c2", "mean_x", "mean_y"))
    s4 = m4 - m2 * m2
    d = m2 * s4 - m3 * m3
    ok = (F.col("other_x").isNotNull() if enough is None else enough) & (d > 0)
    a1, a2 = F.when(ok, (c1 * s4 - c2 * m3) / d), F.when(ok, (c2 * m2 - c1 * m3) / d)
    return groups.select(
        *by,
        "n",
        (my - a2 * m2 - a1 * mx + a2 * mx * mx).alias("const"),
        (a1 - F.lit(2.0) * a2 * mx).alias("temp"),
        a2.alias("temp2"),
    )


def trailing_fits(monthly: DataFrame, months: int = 12) -> DataFrame:
    """The fit of each location over the last ``months`` calendar months up to each month that it has rows in.

    ``monthly`` holds moments by ``location`` and ``month`` (a first day).
    """
    later = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    served = monthly.withColumn("_later", later).withColumn("month", F.add_months("month", F.col("_later"))).drop("_later")
    asked = served.join(monthly.select("location", "month"), ["location", "month"], "left_semi")
    return solved(merged(asked, ["location", "month"]), ["location", "month"])


def held_out_skill(monthly: DataFrame) -> DataFrame:
    """How well the curve of all other months predicts each month's load, against their mean load.

    Returns ``location, month, n, rmse_mwh, mean_rmse_mwh, skill``; months
    whose others have fewer than three different temperatures are left out.
    The others are those before and those after: two running sums over a
    location's months, so nothing is subtracted, and no rows are read.
    """
    key = ["location", "month"]
    place = Window.partitionBy("location")
    n = F.col("n")
    centre = [(F.sum(n * F.col(c)).over(place) / F.sum("n").over(place)).alias(a) for c, a in (("mean_x", "_x"), ("mean_y", "_y"))]
    centred = monthly.select("*", *centre)
    moved = _moved(F.col("mean_x") - F.col("_x"), F.col("mean_y") - F.col("_y"))
    sums = {"_n": n, "_sx": n * (F.col("mean_x") - F.col("_x")), "_sy": n * (F.col("mean_y") - F.col("_y"))}
    sums |= {f"_{name}": n * value for name, value in moved.items()}
    before = place.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    after = place.orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    totals = centred.select("*", *[value.alias(name) for name, value in sums.items()])
    rest = totals.select(
        *monthly.columns, "_x", "_y", *[(F.coalesce(F.sum(c).over(before), zero) + F.coalesce(F.sum(c).over(after), zero)).alias(c) for c in sums]
    ).where("_n > 0")

    # A month's least, largest and one other temperature stand for all of them when it comes to telling three apart.
    values = monthly.select(*key, F.explode(F.array("least_x", "most_x", "other_x")).alias("x")).dropna().distinct()
    owners = values.groupBy("location", "x").agg(F.count("*").alias("months"), F.min("month").alias("month"))
    all_values = owners.groupBy("location").agg(F.count("*").alias("_values"))
    own = owners.where("months = 1").groupBy(*key).agg(F.count("*").alias("_own"))
    rest = rest.join(all_values, "location").join(own, key, "left")

    # Moments of the others around their own means, which lie d and e above the location's.
    d, e = F.col("_sx") / F.col("_n"), F.col("_sy") / F.col("_n")
    around = rest.select(
        *key, F.struct(*[F.col(c) for c in MOMENTS]).alias("month_moments"), (F.col("_values") - F.coalesce("_own", zero) >= 3).alias("_enough"),
        F.col("_n").alias("n"), (F.col("_x") + d).alias("mean_x"), (F.col("_y") + e).alias("mean_y"), (-d).alias("_d"), (-e).alias("_e"),
        *[(F.col(f"_{c}") / F.col("_n")).alias(c) for c in _CENTRAL],
    )
    d, e = F.col("_d"), F.col("_e")
    m2, m3, m4, c1, c2 = (F.col(c) for c in _CENTRAL[:5])
    # The means around the first centre are -d and -e.
    back = around.select(
        *key, "month_moments", "_enough", "n", "mean_x", "mean_y",
        (m2 - d * d).alias("m2"),
        (m3 + 3 * d * m2 - 2 * d * d * d).alias("m3"),
        (m4 + 4 * d * m3 + 6 * d * d * m2 - 3 * d * d * d * d).alias("m4"),
        (c1 - d * e).alias("c1"),
        (c2 + 2 * d * c1 + e * m2 - 2 * d * d * e).alias("c2"),
    )
    fit = solved(back, [*key, "month_moments", "mean_y"], F.col("_enough")).where(F.col("const").isNotNull())

    own_x, own_y = F.col("month_moments.mean_x"), F.col("month_moments.mean_y")
    m2, m3, m4, c1, c2, v2 = (F.col(f"month_moments.{c}") for c in _CENTRAL)
    b0, b1, b2 = F.col("const"), F.col("temp"), F.col("temp2")
    off = own_y - (b0 + b1 * own_x + b2 * own_x * own_x)
    slope = b1 + 2 * b2 * own_x
    square = v2 + off * off + slope * slope * m2 + b2 * b2 * m4 - 2 * slope * c1 - 2 * b2 * c2 - 2 * off * b2 * m2 + 2 * slope * b2 * m3
    gap = own_y - F.col("mean_y")
    found = fit.select(
        *key, F.col("month_moments.n").alias("n"), F.sqrt(F.greatest(F.lit(0.0), square)).alias("rmse_mwh"), F.sqrt(v2 + gap * gap).alias("mean_rmse_mwh")
    )
    ratio = F.col("rmse_mwh") / F.col("mean_rmse_mwh")
    return found.withColumn("skill", F.when(F.col("mean_rmse_mwh") > 0, 1 - ratio * ratio))
