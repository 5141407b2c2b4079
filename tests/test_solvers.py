"""Solvers without a SQL statement, checked against brute force on small inputs built here."""

from __future__ import annotations

import itertools
import math
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import Row

from blockstats.functions.names import clean_name, clean_names, panel_name
from blockstats.operators.loess import kd_vertices, loess_grid
from blockstats.operators.numbering import row_numbers
from blockstats.operators.spatial import reproject
from blockstats.operators.spline import cyclic_basis, fit_cyclic


def _profiles(spark, rows):
    return spark.createDataFrame(
        [Row(marker_year=f"m{i:02d}", profile=[int(v) for v in r]) for i, r in enumerate(rows)],
        "marker_year string, profile array<int>")


def test_cyclic_basis_is_periodic():
    xs = np.array([0.0, 168.0, 3.5, 171.5])
    b = cyclic_basis(xs, 10, 168.0)
    assert np.allclose(b[0], b[1]) and np.allclose(b[2], b[3])


def test_cyclic_fit_from_grouped_statistics_equals_row_fit():
    rng = np.random.default_rng(1)
    hours = rng.integers(0, 168, size=600).astype(float)
    y = 5 + 3 * np.sin(2 * np.pi * hours / 168) + rng.normal(0, 1, size=600)
    ux, inv = np.unique(hours, return_inverse=True)
    cnt = np.bincount(inv).astype(float)
    sy = np.bincount(inv, weights=y)
    sy2 = np.bincount(inv, weights=y * y)
    fit = fit_cyclic(ux, cnt, sy, sy2, 10, 168.0)
    # The same penalised least squares on the raw rows at the chosen lambda.
    from blockstats.operators.spline import cyclic_matrices
    X = cyclic_basis(hours, 10, 168.0)
    _, _, S = cyclic_matrices(10, 168.0)
    beta = np.linalg.solve(X.T @ X + fit.lam * S, X.T @ y)
    assert np.allclose(beta, fit.coefficients, atol=1e-8)
    pred, se = fit.predict(np.array([0.0, 42.0, 168.0]))
    assert abs(pred[0] - pred[2]) < 1e-9
    assert np.all(se > 0)
    truth = 5 + 3 * np.sin(2 * np.pi * 42.0 / 168)
    assert abs(pred[1] - truth) < 0.6


def _loess_brute(x, y, g, span):
    n = len(x)
    q = int(math.floor(span * n))
    d = np.abs(x - g)
    r = np.sort(d)[q - 1]
    w = np.where(d < r, (1 - (d / r) ** 3) ** 3, 0.0)
    if len(np.unique(x[w > 0])) < 3:
        return None
    t = x - g
    A = np.vstack([np.ones(n), t, t * t]).T
    coef = np.linalg.solve(A.T @ (w[:, None] * A), A.T @ (w * y))
    return coef[0]


def test_loess_grid_matches_brute_force(spark):
    # Repeated x values, and one row with a missing y that must be ignored.
    xs = [2013, 2013, 2014, 2015, 2015, 2015, 2016, 2017, 2018, 2018, 2019, 2019, 2016]
    ys = [0.5, 0.7, 0.4, 1.1, 0.9, 0.3, 0.6, 0.2, 0.8, 0.1, 0.45, 0.55, None]
    df = spark.createDataFrame([(x, y) for x, y in zip(xs, ys)], "year int, ppd double")
    got = {r["grid_index"]: r for r in loess_grid(df, "year", "ppd", span=0.75, points=12).collect()}
    x = np.array(xs[:-1], dtype=float)
    y = np.array(ys[:-1], dtype=float)
    grid = np.linspace(x.min(), x.max(), 12)
    assert sorted(got) == list(range(1, 13))
    for i, g in enumerate(grid, start=1):
        want = _loess_brute(x, y, g, 0.75)
        assert got[i]["year"] == pytest.approx(g)
        if want is None:
            assert got[i]["fit"] is None
        else:
            assert got[i]["fit"] == pytest.approx(want, rel=1e-9, abs=1e-9)


def test_kd_vertices_cover_the_range():
    counts = [(2013.0, 10), (2014.0, 3), (2015.0, 30), (2016.0, 2), (2019.0, 9)]
    v = kd_vertices(counts, span=0.75, cell=0.2)
    assert v[0] == 2013.0 and v[-1] == 2019.0
    assert v == sorted(set(v))


def test_row_numbers_are_consecutive_in_order(spark):
    rows = [(i % 7, (i * 37) % 11, f"r{i}") for i in range(200)] + [(None, 1, "null-key")]
    df = spark.createDataFrame(rows, "a int, b int, tag string").repartition(9)
    got = row_numbers(df, ["a", "b", "tag"]).collect()
    assert [r["row_number"] for r in sorted(got, key=lambda r: r["row_number"])] == list(range(1, len(rows) + 1))
    ordered = [r["tag"] for r in sorted(got, key=lambda r: r["row_number"])]
    want = [t for _, _, t in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1], r[2]))]
    assert ordered == want


def test_web_mercator_vertices(spark):
    lon, lat = 144.9631, -37.8136
    layer = spark.createDataFrame(
        [Row(id=1, srid=4326, geometry=Row(x=lon, y=lat))], "id int, srid int, geometry struct<x:double,y:double>")
    out = reproject(layer, 3857).collect()[0]
    r = 6378137.0
    assert out["geometry"]["x"] == pytest.approx(r * math.radians(lon))
    assert out["geometry"]["y"] == pytest.approx(r * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2)))
    assert out["srid"] == 3857


def test_clean_names():
    assert clean_name("Total establishments in block") == "total_establishments_in_block"
    assert clean_name("2 Bdrm (dwe)") == "x2_bdrm_dwe"
    assert clean_names(["A b", "a-b", "a_b", "A.B"]) == ["a_b", "a_b_2", "a_b_3", "a_b_4"]
    assert panel_name("establishments", "other_services") == "services_other"
    # Only the first occurrence of the suffix goes.
    assert panel_name("establishments", "a_services_b_services") == "services_a_b_services"
    assert panel_name("floor_space", "retail") == "m2_retail"
