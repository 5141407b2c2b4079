"""Local quadratic regression (LOESS) with tricube weights, as a Spark plan.

At an evaluation point g, with n rows and q = floor(span * n): the bandwidth r is the
distance from g to the q-th nearest x, counting repeats; row weights are
(1 - (|x - g| / r)^3)^3 for |x - g| < r and 0 otherwise; the fit is the intercept (and the
slope, for interpolation) of the weighted least-squares quadratic in (x - g). The fit is null
when fewer than three distinct x carry weight.

Rows sharing an x share their weight, so the data reduce exactly to (x, row count, sum of y)
before anything else (one partial aggregate). Evaluation points are exploded onto each
distinct x (no join), a cumulative count over distance per point gives r, and the weighted
moments are summed per point and solved in closed form (Cramer's rule on the centred 3x3
normal equations), all JVM-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cube(c: Column) -> Column:
    return c * c * c


def _solve(by: Sequence[str]) -> list[Column]:
    s0, s1, s2, s3, s4 = (F.col(f"_s{i}") for i in range(5))
    t0, t1, t2 = (F.col(f"_t{i}") for i in range(3))
    det = s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2)
    det_a = t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2)
    det_b = s0 * (t1 * s4 - s3 * t2) - t0 * (s1 * s4 - s3 * s2) + s2 * (s1 * t2 - t1 * s2)
    ok = (F.col("_nx") >= 3) & (det != 0)
    return [F.when(ok, det_a / det).alias("fit"), F.when(ok, det_b / det).alias("slope")]


def _fit_points(expanded: DataFrame, by: Sequence[str]) -> DataFrame:
    """expanded: (by..., _x, _cnt, _sy, _pi, _g, _q) -> (by..., _pi, _g, fit, slope)."""
    keys = [*by, "_pi"]
    dist = F.abs(F.col("_x") - F.col("_g"))
    ordered = Window.partitionBy(*keys).orderBy("_d").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    staged = (
        expanded.withColumn("_d", dist)
        .withColumn("_cum", F.sum("_cnt").over(ordered))
        .withColumn("_r", F.min(F.when(F.col("_cum") >= F.col("_q"), F.col("_d"))).over(whole))
    )
    u = F.col("_d") / F.col("_r")
    inner = F.lit(1.0) - _cube(u)
    w = F.when(F.col("_d") < F.col("_r"), _cube(inner)).otherwise(F.lit(0.0))
    t = F.col("_x") - F.col("_g")
    weighted = staged.withColumn("_w", w).withColumn("_t", t)
    cw = F.col("_cnt") * F.col("_w")
    sw = F.col("_sy") * F.col("_w")
    tt = F.col("_t")
    moments = weighted.groupBy(*keys, "_g").agg(
        F.sum(cw).alias("_s0"), F.sum(cw * tt).alias("_s1"), F.sum(cw * tt * tt).alias("_s2"),
        F.sum(cw * tt * tt * tt).alias("_s3"), F.sum(cw * tt * tt * tt * tt).alias("_s4"),
        F.sum(sw).alias("_t0"), F.sum(sw * tt).alias("_t1"), F.sum(sw * tt * tt).alias("_t2"),
        F.sum(F.when(F.col("_w") > 0, 1).otherwise(0)).alias("_nx"),
    )
    return moments.select(*by, "_pi", "_g", *_solve(by))


def _xy_stats(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    clean = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    return clean.groupBy(*by, F.col(x).cast("double").alias("_x")).agg(
        F.count(F.lit(1)).alias("_cnt"), F.sum(F.col(y).cast("double")).alias("_sy"))


def loess_grid(df: DataFrame, x: str, y: str, span: float = 0.75, points: int = 80,
               by: Sequence[str] = ()) -> DataFrame:
    """LOESS fits at ``points`` even grid points from min x to max x (per ``by`` group).

    Returns (by..., grid_index, x, fit): grid_index 1..points, x the grid point.
    """
    stats = _xy_stats(df, x, y, by)
    if by:
        bounds = stats.groupBy(*by).agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"),
                                        F.sum("_cnt").alias("_n"))
        base = stats.join(bounds, list(by))
    else:
        base = stats.select(
            "*", stats.select(F.min("_x")).scalar().alias("_lo"), stats.select(F.max("_x")).scalar().alias("_hi"),
            stats.select(F.sum("_cnt")).scalar().alias("_n"))
    step = (F.col("_hi") - F.col("_lo")) / F.lit(float(points - 1))
    expanded = (
        base.withColumn("_pi", F.explode(F.sequence(F.lit(1), F.lit(points))))
        .withColumn("_g", F.col("_lo") + (F.col("_pi") - 1).cast("double") * step)
        .withColumn("_q", F.floor(F.lit(span) * F.col("_n")))
    )
    fitted = _fit_points(expanded, by)
    return fitted.select(*by, F.col("_pi").cast("int").alias("grid_index"), F.col("_g").alias(x), "fit")


def loess_at(df: DataFrame, x: str, y: str, at: Sequence[float], span: float = 0.75) -> DataFrame:
    """Pooled LOESS value and slope at the given points: (point_index 0.., point, fit, slope)."""
    stats = _xy_stats(df, x, y, ())
    n = stats.select(F.sum("_cnt")).scalar()
    pts = F.array(*[F.lit(float(v)) for v in at])
    expanded = (
        stats.select("*", F.posexplode(pts).alias("_pi", "_g"))
        .withColumn("_q", F.floor(F.lit(span) * n))
    )
    fitted = _fit_points(expanded, ())
    return fitted.select(F.col("_pi").alias("point_index"), F.col("_g").alias("point"), "fit", "slope")


def kd_vertices(counts: Sequence[tuple[float, int]], span: float = 0.75, cell: float = 0.2) -> list[float]:
    """Vertices of the 1-d k-d tree the interpolating smoother uses.

    ``counts`` are (distinct x, rows) pairs. A cell is split at the median of its rows until it
    holds at most floor(n * span * cell) rows or all its rows share one x; vertices are the
    range ends and every split value.
    """
    pts = sorted((float(v), int(c)) for v, c in counts)
    n = sum(c for _, c in pts)
    limit = max(1, int(n * span * cell))
    verts = {pts[0][0], pts[-1][0]} if pts else set()

    def split(cell_pts):
        total = sum(c for _, c in cell_pts)
        if total <= limit or len(cell_pts) < 2:
            return
        half, acc, cut = total / 2.0, 0, None
        for i, (v, c) in enumerate(cell_pts):
            acc += c
            if acc >= half:
                cut = i
                break
        median = cell_pts[cut][0]
        left = [p for p in cell_pts if p[0] <= median]
        right = [p for p in cell_pts if p[0] >= median]
        if len(left) == len(cell_pts) or len(right) == len(cell_pts):
            # The median is an end value: split just inside it so both sides shrink.
            if cut == len(cell_pts) - 1:
                cut -= 1
            median = cell_pts[cut][0]
            left = cell_pts[:cut + 1]
            right = cell_pts[cut:]
            if len(left) == len(cell_pts) or len(right) == len(cell_pts):
                return
        verts.add(median)
        split(left)
        split(right)

    split(pts)
    return sorted(verts)


def hermite_interpolate(g: Column, vx: Sequence[float], vf: Sequence[float | None],
                        vs: Sequence[float | None]) -> Column:
    """Cubic Hermite interpolation of vertex values and slopes at ``g``, as a JVM expression."""
    if len(vx) == 1:
        return F.lit(vf[0]).cast("double")
    xs = F.array(*[F.lit(float(v)) for v in vx])
    fs = F.array(*[F.lit(v).cast("double") for v in vf])
    ss = F.array(*[F.lit(v).cast("double") for v in vs])
    idx = F.least(F.greatest(F.size(F.filter(xs, lambda v: v <= g)), F.lit(1)), F.lit(len(vx) - 1))
    x0, x1 = F.element_at(xs, idx), F.element_at(xs, idx + 1)
    f0, f1 = F.element_at(fs, idx), F.element_at(fs, idx + 1)
    d0, d1 = F.element_at(ss, idx), F.element_at(ss, idx + 1)
    h = x1 - x0
    s = (g - x0) / h
    h00 = 2 * s * s * s - 3 * s * s + 1
    h10 = s * s * s - 2 * s * s + s
    h01 = -2 * s * s * s + 3 * s * s
    h11 = s * s * s - s * s
    return h00 * f0 + h10 * h * d0 + h01 * f1 + h11 * h * d1
