"""The parking model, the block audit and the stability of usage types against plain versions."""

from __future__ import annotations

import os

import numpy as np

from blockstats.plans.block_audit import project_block_audit
from blockstats.plans.parking_model import least_squares


def test_least_squares_equals_a_direct_fit(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.normal(50, 9, 300), rng.integers(0, 2, 300)]).astype(float)
    y = 3 + x @ [0.25, -2] + rng.normal(0, 1, 300)
    rows = spark.createDataFrame([tuple(map(float, r)) for r in np.column_stack([x, y])], "a double, b double, y double")
    got = least_squares(rows, "y", ["a", "b"]).toPandas()
    design = np.column_stack([np.ones(300), x])
    want, residual, _, _ = np.linalg.lstsq(design, y)
    assert np.allclose(got["estimate"], want)
    assert np.allclose(got["std_error"], np.sqrt(residual[0] / 297 * np.diag(np.linalg.inv(design.T @ design))))
    assert np.allclose(got["r_squared"], 1 - residual[0] / ((y - y.mean()) ** 2).sum())
    dependent = least_squares(rows.selectExpr("a", "100 - a AS b", "y"), "y", ["a", "b"]).collect()
    few = least_squares(rows.limit(3), "y", ["a", "b"]).collect()
    assert [r[1:] for r in dependent] == [(None, None, 300, None)] * 3 and few[0][1:] == (None, None, 3, None)


def test_projects_are_located_in_blocks(spark):
    def ring(x0, y0, x1, y1):
        return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]

    blocks = spark.createDataFrame(
        [("007", [[ring(0., 0., 10., 10.), ring(4., 4., 6., 6.)]]), ("12A", [[ring(10., 0., 11., 1.)], [ring(4., 4., 5., 5.)[::-1]]]),
         ("9", [[ring(10., 0., 30., 10.)]]), ("8", None)],
        "block_id string, geometry array<array<array<struct<x:double,y:double>>>>")
    cases = [(7, 1., 1., "007", "match"), (9, 1., 1., "007", "mismatch"), (9, 10., 5., "9", "match"), (7, 10., 5., "007", "match"),
             (None, 10., .5, "007", "mismatch"), (7, 5.5, 5.5, None, "outside"), (7, 4., 5.5, "007", "match"),
             (12, 4.5, 4.5, "12A", "mismatch"), (7, 31., 1., None, "outside"), (7, None, 1., None, "no_coordinates"),
             (7, 1., 1., "007", "match")]
    rows = spark.createDataFrame([(i, "p", c[0], c[1], c[2]) for i, c in enumerate(cases)],
                                 "source_row bigint, development_key string, clue_block bigint, longitude double, latitude double")
    got = project_block_audit(rows, blocks).orderBy("source_row").collect()
    assert [(r.clue_block, r.located_block, r.outcome) for r in got] == [(c[0], c[3], c[4]) for c in cases]
