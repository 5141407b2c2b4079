"""Report data: the two project maps and the parking-per-dwelling trend figure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockstats.operators.loess import hermite_interpolate, kd_vertices, loess_at, loess_grid
from blockstats.plans.developments import (
    parking_analysis,
    parking_series,
    points_by_year,
    points_by_zone,
    projects_from_tables,
)
from blockstats.session import product_path
from blockstats.sources.store import table_store

# The figure's y-axis limits; ratios outside are dropped before the smoother runs.
TREND_LOW, TREND_HIGH = 0.0, 2.0
TREND_SPAN, TREND_POINTS = 0.75, 80


def trend_input(series: DataFrame, low: float = TREND_LOW, high: float = TREND_HIGH) -> DataFrame:
    return series.where(F.col("dv_parking_per_dwelling").between(low, high))


def parking_trend(series: DataFrame, low: float = TREND_LOW, high: float = TREND_HIGH,
                  span: float = TREND_SPAN, points: int = TREND_POINTS) -> DataFrame:
    """One LOESS curve of parking per dwelling on completion year, pooled over zones."""
    fit = loess_grid(trend_input(series, low, high), "year_completed", "dv_parking_per_dwelling", span, points)
    return fit.select("grid_index", F.col("year_completed").alias("year"), "fit")


def zone_parking_trend(series: DataFrame, low: float = TREND_LOW, high: float = TREND_HIGH,
                       span: float = TREND_SPAN, points: int = TREND_POINTS) -> DataFrame:
    """A separate LOESS curve per zone (each zone's own year range and span)."""
    rows = trend_input(series, low, high).withColumnRenamed("ev_clue_small_area", "zone")
    fit = loess_grid(rows, "year_completed", "dv_parking_per_dwelling", span, points, by=["zone"])
    return fit.select("zone", "grid_index", F.col("year_completed").alias("year"), "fit")


def parking_trend_interpolated(series: DataFrame, low: float = TREND_LOW, high: float = TREND_HIGH,
                               span: float = TREND_SPAN, points: int = TREND_POINTS, cell: float = 0.2) -> DataFrame:
    """The pooled trend drawn the fast way: exact local fits (value and slope) at the vertices
    of a k-d tree over the years, cubic Hermite interpolation between them.

    Only the per-year row counts (one row per distinct year) and the vertex fits (one row per
    vertex) reach the driver; the vertex fits run on Spark like the grid fits.
    """
    spark = series.sparkSession
    rows = trend_input(series, low, high)
    counts = rows.groupBy(F.col("year_completed").cast("double").alias("x")).count().collect()
    vx = kd_vertices([(r["x"], r["count"]) for r in counts], span, cell)
    fits = {r["point_index"]: r for r in loess_at(rows, "year_completed", "dv_parking_per_dwelling", vx, span).collect()}
    vf = [fits[i]["fit"] if i in fits else None for i in range(len(vx))]
    vs = [fits[i]["slope"] if i in fits else None for i in range(len(vx))]
    lo, hi = vx[0], vx[-1]
    grid = spark.range(1, points + 1).select(F.col("id").cast("int").alias("grid_index"))
    g = F.lit(lo) + (F.col("grid_index") - 1).cast("double") * F.lit((hi - lo) / (points - 1))
    return grid.select("grid_index", g.alias("year")).select(
        "grid_index", "year", hermite_interpolate(F.col("year"), vx, vf, vs).alias("fit"))


# --- jobs over a folder of tables ---------------------------------------------------------

def _series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parking_series(parking_analysis(projects_from_tables(spark, tables_dir)))


def parking_trend_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parking_trend(_series(spark, tables_dir))


def zone_parking_trend_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_parking_trend(_series(spark, tables_dir))


def parking_trend_interpolated_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parking_trend_interpolated(_series(spark, tables_dir))


def report_figures_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The data behind the year map, the zone map and the trend figure, stored; returns the trend."""
    out = out_dir or product_path(spark, tables_dir, "report")
    projects = table_store(projects_from_tables(spark, tables_dir), f"{out}/projects")
    table_store(points_by_year(projects), f"{out}/points_by_year")
    table_store(points_by_zone(projects), f"{out}/points_by_zone")
    series = table_store(parking_series(parking_analysis(projects)), f"{out}/parking_series")
    return table_store(parking_trend(series), f"{out}/parking_trend")


# --- reference SQL (DuckDB) ---------------------------------------------------------------

def _loess_sql(series_sql: str, by: str | None) -> str:
    part = f"{by}, " if by else ""
    on = f"USING ({by})" if by else "ON TRUE"
    return f"""
WITH f AS (SELECT {part}CAST(year_completed AS DOUBLE) AS x, dv_parking_per_dwelling AS y
           FROM ({series_sql}) s WHERE dv_parking_per_dwelling >= 0 AND dv_parking_per_dwelling <= 2),
st AS (SELECT {part}x, count(*) AS cnt, sum(y) AS sy FROM f GROUP BY {part}x),
b AS (SELECT {part}min(x) AS lo, max(x) AS hi, sum(cnt) AS n FROM st {"GROUP BY " + by if by else ""}),
gi AS (SELECT CAST(range AS INTEGER) AS gi FROM range(1, 81)),
e AS (SELECT st.*, gi.gi, b.lo + CAST(gi.gi - 1 AS DOUBLE) * ((b.hi - b.lo) / 79.0) AS g, floor(0.75 * b.n) AS q
      FROM st JOIN b {on} CROSS JOIN gi),
d AS (SELECT *, abs(x - g) AS dd FROM e),
c AS (SELECT *, sum(cnt) OVER (PARTITION BY {part}gi ORDER BY dd
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM d),
r AS (SELECT *, min(CASE WHEN cum >= q THEN dd END) OVER (PARTITION BY {part}gi) AS rr FROM c),
w AS (SELECT *, CASE WHEN dd < rr THEN (1.0 - (dd / rr) * (dd / rr) * (dd / rr)) * (1.0 - (dd / rr) * (dd / rr) * (dd / rr))
                                       * (1.0 - (dd / rr) * (dd / rr) * (dd / rr)) ELSE 0.0 END AS w,
             x - g AS t FROM r),
m AS (SELECT {part}gi, g, sum(cnt * w) AS s0, sum(cnt * w * t) AS s1, sum(cnt * w * t * t) AS s2,
             sum(cnt * w * t * t * t) AS s3, sum(cnt * w * t * t * t * t) AS s4,
             sum(sy * w) AS t0, sum(sy * w * t) AS t1, sum(sy * w * t * t) AS t2,
             sum(CASE WHEN w > 0 THEN 1 ELSE 0 END) AS nx
      FROM w GROUP BY {part}gi, g),
z AS (SELECT *, s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2) AS det,
             t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2) AS det_a FROM m)
SELECT {part}gi AS grid_index, g AS year, CASE WHEN nx >= 3 AND det <> 0 THEN det_a / det END AS fit FROM z
"""


def _zone_series_sql() -> str:
    from blockstats.plans.developments import PARKING_SERIES_SQL
    return f"SELECT *, ev_clue_small_area AS zone FROM ({PARKING_SERIES_SQL}) q"


def _series_sql() -> str:
    from blockstats.plans.developments import PARKING_SERIES_SQL
    return PARKING_SERIES_SQL


PARKING_TREND_SQL = _loess_sql(_series_sql(), None)
ZONE_PARKING_TREND_SQL = _loess_sql(_zone_series_sql(), "zone")
