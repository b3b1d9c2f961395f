"""Fits against NumPy least squares and brute-force searches."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.conftest import data_dir
from thermoload import jobs
from thermoload.operators import analysis, regression

COMBINED = "hour_utc timestamp_ntz, location string, temp double, load_mwh double"


def combined_rows(spark, rows):
    from datetime import datetime, timedelta

    t0 = datetime(2024, 7, 1)
    return spark.createDataFrame(
        [(t0 + timedelta(hours=i), loc, t, y) for i, (loc, t, y) in enumerate(rows)], COMBINED
    )


def test_quadratic_fit_known_curves(spark):
    rows = [("A", t, y) for t, y in zip([-10, 0, 10, 20, 30], [1400, 1000, 1000, 1400, 2200])]
    rows += [("B", t, y) for t, y in zip([-2, -1, 0, 1, 2], [5, 1, 2, 3, 9])]
    rows += [("C", 1.0, 3.0), ("C", 1.0, 9.0)]
    rows += [("A", 40.0, None), ("B", float("nan"), 4.0), ("B", None, 7.0)]
    df = combined_rows(spark, [(l, None if t is None else float(t), None if y is None else float(y)) for l, t, y in rows])
    fit = {r["location"]: r for r in regression.quadratic_fit(df).collect()}
    assert fit["A"]["n"] == 5
    for got, want in zip((fit["A"]["const"], fit["A"]["temp"], fit["A"]["temp2"]), (1000, -20, 2)):
        assert math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    for got, want in zip((fit["B"]["const"], fit["B"]["temp"], fit["B"]["temp2"]), (8 / 7, 1, 10 / 7)):
        assert math.isclose(got, want, rel_tol=1e-9)
    assert fit["C"]["const"] is None and fit["C"]["temp2"] is None and fit["C"]["n"] == 2

    curve = regression.curve_points(regression.quadratic_fit(df), analysis.temp_range(df))
    pts = {r["i"]: r for r in curve.where("location = 'A'").collect()}
    assert len(pts) == 200 and pts[0]["temp"] == -10 and pts[199]["temp"] == 40
    labels = {r["location"]: r for r in regression.curvature_labels(curve, regression.quadratic_fit(df)).collect()}
    assert labels["A"]["label"] == "A: 2.0"
    assert math.isclose(labels["A"]["label_temp"], -10 + 170 * 50 / 199, rel_tol=1e-12)


def test_quadratic_fit_matches_numpy_on_tables(spark):
    combined = jobs._combined(spark, data_dir("sf0.01"))
    groups = defaultdict(list)
    for r in combined.collect():
        if r["temp"] is not None and r["load_mwh"] is not None and math.isfinite(r["temp"]) and math.isfinite(r["load_mwh"]):
            groups[r["location"]].append((r["temp"], r["load_mwh"]))
    fit = {r["location"]: r for r in regression.quadratic_fit(combined).collect()}
    assert set(fit) == set(groups)
    for loc, pts in groups.items():
        x, y = np.array(pts).T
        if len(set(x)) < 3:
            assert fit[loc]["temp2"] is None
            continue
        b2, b1, b0 = np.polyfit(x, y, 2)
        assert fit[loc]["n"] == len(x)
        for got, want in zip((fit[loc]["const"], fit[loc]["temp"], fit[loc]["temp2"]), (b0, b1, b2)):
            assert math.isclose(got, want, rel_tol=1e-6, abs_tol=1e-6 * max(1.0, abs(b0)))


def brute_changepoint(pts, step=0.5):
    x, y = np.array(pts).T
    lo, hi = math.ceil(x.min() / step) * step, math.floor(x.max() / step) * step
    best = None
    for j in range(int(round((hi - lo) / step)) + 1):
        b = lo + j * step
        hcol, ccol = np.maximum(0, b - x), np.maximum(0, x - b)
        cols = [np.ones_like(x)]
        if hcol.any():
            cols.append(hcol)
        if ccol.any():
            cols.append(ccol)
        a_mat = np.column_stack(cols)
        coef, *_ = np.linalg.lstsq(a_mat, y, rcond=None)
        sse = float(((y - a_mat @ coef) ** 2).sum())
        if best is None or sse < best[0] - 1e-9 * max(1.0, abs(best[0])):
            best = (sse, b)
    return best


def test_changepoint_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = []
    for loc, bp in (("P", 15.0), ("Q", 22.5)):
        for t in rng.uniform(-5, 35, 300).round(1):
            rows.append((loc, float(t), float(1000 + 30 * max(0, bp - t) + 55 * max(0, t - bp) + rng.normal(0, 5))))
    rows += [("R", 1.0, 1.0), ("R", 2.0, 2.0), ("R", 3.0, 1.0)]  # too few rows
    df = combined_rows(spark, rows)
    got = {r["location"]: r for r in regression.changepoint_fit(df).collect()}
    assert set(got) == {"P", "Q"}
    for loc in ("P", "Q"):
        pts = [(t, y) for l, t, y in rows if l == loc]
        sse, b = brute_changepoint(pts)
        assert got[loc]["breakpoint"] == pytest.approx(b)
        assert got[loc]["sse"] == pytest.approx(sse, rel=1e-6)


def test_changepoint_on_cell_edges(spark):
    # Temperatures on the 0.5 C grid (negative ones included) sit exactly on
    # candidate breakpoints and must count on the heating side of their own knot.
    rows = []
    for i, t in enumerate([-3.0, -2.5, -1.0, -0.5, 0.0, 0.5, 2.0, 2.5, 4.0, 6.5, 7.0]):
        rows.append(("E", t, 500.0 + 12 * max(0.0, 1.0 - t) + 9 * max(0.0, t - 1.0) + (i % 3)))
    rows += [("F", 5.0, 10.0), ("F", 5.0, 12.0), ("F", 5.0, 11.0), ("F", 5.0, 13.0)]  # one temperature only
    df = combined_rows(spark, rows)
    got = {r["location"]: r for r in regression.changepoint_fit(df).collect()}
    for loc in ("E", "F"):
        pts = [(t, y) for l, t, y in rows if l == loc]
        sse, b = brute_changepoint(pts)
        assert got[loc]["breakpoint"] == pytest.approx(b), loc
        assert got[loc]["sse"] == pytest.approx(sse, rel=1e-6, abs=1e-6), loc


@pytest.mark.parametrize("lowest", [0.0, -0.3])
def test_every_breakpoint_has_the_least_squares_fit(spark, lowest):
    """Also where one side holds nothing but rows at the breakpoint itself."""
    pts = [(lowest, 100.0), (lowest, 190.0), (0.5, 40.0), (1.1, 70.0), (1.5, 20.0), (2.0, 90.0), (2.0, 60.0)]
    x, y = np.array(pts).T
    got = regression.changepoint_candidates(combined_rows(spark, [("K", *p) for p in pts])).collect()
    assert [r["b"] for r in sorted(got)] == [k / 2 for k in range(math.ceil(2 * lowest), 5)]
    for r in got:
        cols = [np.ones_like(x), np.maximum(0, r["b"] - x), np.maximum(0, x - r["b"])]
        a_mat = np.column_stack([c for c in cols if c.any()])
        coef, *_ = np.linalg.lstsq(a_mat, y, rcond=None)
        assert r["sse"] == pytest.approx(((y - a_mat @ coef) ** 2).sum(), rel=1e-9, abs=1e-9), r["b"]
        mine = r["a"] + r["h"] * cols[1] + r["c"] * cols[2]
        assert ((y - mine) ** 2).sum() == pytest.approx(r["sse"], rel=1e-9, abs=1e-9), r["b"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changepoint_matches_brute_force_on_tables(spark, folder):
    combined = jobs._combined(spark, data_dir(folder))
    groups = defaultdict(list)
    for r in combined.collect():
        if r["temp"] is not None and r["load_mwh"] is not None and math.isfinite(r["temp"]) and math.isfinite(r["load_mwh"]):
            groups[r["location"]].append((r["temp"], r["load_mwh"]))
    got = {r["location"]: r for r in regression.changepoint_fit(combined).collect()}
    for loc, pts in groups.items():
        if len(pts) < 4:
            continue
        sse, b = brute_changepoint(pts)
        assert got[loc]["breakpoint"] == pytest.approx(b), loc
        assert got[loc]["sse"] == pytest.approx(sse, rel=1e-6), loc


def test_correlation_matches_numpy(spark):
    combined = jobs._combined(spark, data_dir("sf0.01"))
    groups = defaultdict(list)
    for r in combined.collect():
        if r["temp"] is not None and r["load_mwh"] is not None:
            groups[r["location"]].append((r["temp"], r["load_mwh"]))
    got = {r["location"]: r for r in regression.correlation(combined).collect()}
    for loc, pts in groups.items():
        x, y = np.array(pts).T
        assert got[loc]["n"] == len(x)
        assert got[loc]["r"] == pytest.approx(np.corrcoef(x, y)[0, 1], rel=1e-9)


def test_seasonal_sensitivity_matches_brute_force(spark):
    combined = jobs._combined(spark, data_dir("sf0.01"))
    season = {12: "winter", 1: "winter", 2: "winter", 3: "spring", 4: "spring", 5: "spring",
              6: "summer", 7: "summer", 8: "summer", 9: "autumn", 10: "autumn", 11: "autumn"}
    groups = defaultdict(list)
    for r in combined.collect():
        if r["temp"] is not None and r["load_mwh"] is not None and math.isfinite(r["temp"]) and math.isfinite(r["load_mwh"]):
            groups[(r["location"], season[r["hour_utc"].month])].append((r["temp"], r["load_mwh"]))
    got = {(r["location"], r["season"]): r for r in regression.seasonal_sensitivity(combined).collect()}
    want = {k for k, pts in groups.items() if len(pts) >= 4}
    assert set(got) == want
    for key in want:
        sse, b = brute_changepoint(groups[key])
        assert got[key]["breakpoint"] == pytest.approx(b), key
        assert got[key]["sse"] == pytest.approx(sse, rel=1e-6), key
