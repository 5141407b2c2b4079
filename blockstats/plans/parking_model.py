"""Linear model of parking per dwelling on zone, dwelling mix and bike parking."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockstats.plans.developments import parking_analysis, projects_from_tables

OUTCOME = "dv_parking_per_dwelling"
# The share of single bedrooms is left out: the four shares sum to 100.
SHARES = ["ev_percent_two_bedrooms", "ev_percent_three_bedrooms", "ev_percent_student_accommodation", "ev_bike_per_dwelling"]
MODEL_SCHEMA = "term string, estimate double, std_error double, n_rows bigint, r_squared double"
# Smallest eigenvalue of the terms' correlations below which they count as linearly dependent.
DEPENDENT = 1e-10


def least_squares(rows: DataFrame, outcome: str, terms: list[str]) -> DataFrame:
    """Ordinary least squares with an intercept: coefficient and classical standard error of every term.

    Spark sums the centred products, so the driver sees one row however many there are. With linearly
    dependent terms, or no degree of freedom left, all but the term and ``n_rows`` are null; R squared is
    also null for a constant outcome. The columns may not hold nulls.
    """
    columns = [*terms, outcome]
    size = rows.agg(F.count(F.lit(1)), *[F.avg(c) for c in columns]).first()
    n, mean = size[0], np.array([m or 0.0 for m in size[1:]], dtype=float)
    names = ["intercept", *terms]
    unknown = [(name, None, None, n, None) for name in names]
    if n <= len(names):
        return rows.sparkSession.createDataFrame(unknown, MODEL_SCHEMA)
    centred = [F.col(c) - F.lit(float(m)) for c, m in zip(columns, mean)]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    products = np.zeros((len(columns), len(columns)))
    for (i, j), total in zip(pairs, rows.agg(*[F.sum(centred[i] * centred[j]) for i, j in pairs]).first()):
        products[i, j] = products[j, i] = total
    spread = np.sqrt(np.diag(products))
    constant = spread <= 1e-12 * np.sqrt(n) * np.abs(mean)
    scale = spread[:-1]
    if constant[:-1].any() or np.linalg.eigvalsh(products[:-1, :-1] / np.outer(scale, scale))[0] < DEPENDENT:
        return rows.sparkSession.createDataFrame(unknown, MODEL_SCHEMA)
    inverse = np.linalg.inv(products[:-1, :-1] / np.outer(scale, scale)) / np.outer(scale, scale)
    slopes = inverse @ products[:-1, -1]
    residual = max(products[-1, -1] - slopes @ products[:-1, -1], 0.0)
    variance = residual / (n - len(names))
    centre = mean[:-1]
    estimates = [mean[-1] - centre @ slopes, *slopes]
    errors = np.sqrt(variance * np.array([1 / n + centre @ inverse @ centre, *np.diag(inverse)]))
    r_squared = None if constant[-1] else float(1 - residual / products[-1, -1])
    return rows.sparkSession.createDataFrame(
        [(name, float(b), float(e), n, r_squared) for name, b, e in zip(names, estimates, errors)], MODEL_SCHEMA)


def parking_model(analysis: DataFrame) -> DataFrame:
    """The model over the block-years of the parking analysis; zones are compared with the rest of the city."""
    zone = {"zone_cbd": "CBD", "zone_docklands": "Docklands"}
    rows = analysis.select(OUTCOME, *SHARES, *[F.col("ev_clue_small_area").eqNullSafe(F.lit(name)).cast("double").alias(term)
                                               for term, name in zone.items()])
    return least_squares(rows, OUTCOME, [*zone, *SHARES])


def parking_model_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parking_model(parking_analysis(projects_from_tables(spark, tables_dir)))
