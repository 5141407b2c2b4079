"""Coordinate transforms for point and multipolygon columns, as JVM expressions.

Geometry is either a point ``struct<x,y>`` or a multipolygon
``array<array<array<struct<x,y>>>>`` (polygon, ring, vertex). A transform maps every vertex
with nested ``transform`` calls, so polygons, rings and vertex order are kept and no row
leaves the JVM.

Supported coordinate systems (EPSG codes):

- 4326 (WGS84) and 4283 (GDA94) longitude/latitude degrees, related by a zero shift (the
  datums differ by under two metres);
- 3857 Web Mercator, both directions in closed form;
- UTM zones 32601-32660 / 32701-32760 (WGS84) and MGA zones 28349-28356 (GDA94), forward
  only, by the 4th-order Krüger series.

Any other pair raises an error before the job runs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

GEOGRAPHIC = {4326, 4283}
WEB_MERCATOR = 3857
EARTH_RADIUS = 6378137.0
# Ellipsoid flattening: WGS84 and GRS80 (GDA94).
FLATTENING = {"wgs84": 1.0 / 298.257223563, "grs80": 1.0 / 298.257222101}


def _tm_zone(srid: int) -> tuple[float, float, str] | None:
    """(central meridian, false northing, ellipsoid) of a UTM or MGA zone code."""
    if 32601 <= srid <= 32660:
        return (srid - 32600) * 6.0 - 183.0, 0.0, "wgs84"
    if 32701 <= srid <= 32760:
        return (srid - 32700) * 6.0 - 183.0, 10_000_000.0, "wgs84"
    if 28349 <= srid <= 28356:
        return (srid - 28300) * 6.0 - 183.0, 10_000_000.0, "grs80"
    return None


def supported(srid: int) -> bool:
    return srid in GEOGRAPHIC or srid == WEB_MERCATOR or _tm_zone(srid) is not None


def _mercator_forward(x: Column, y: Column) -> tuple[Column, Column]:
    lon = x * F.lit(math.pi) / F.lit(180.0)
    lat = y * F.lit(math.pi) / F.lit(180.0)
    return F.lit(EARTH_RADIUS) * lon, F.lit(EARTH_RADIUS) * F.ln(F.tan(F.lit(math.pi / 4.0) + lat / F.lit(2.0)))


def _mercator_inverse(x: Column, y: Column) -> tuple[Column, Column]:
    lon = x / F.lit(EARTH_RADIUS) * F.lit(180.0) / F.lit(math.pi)
    lat = (F.lit(2.0) * F.atan(F.exp(y / F.lit(EARTH_RADIUS))) - F.lit(math.pi / 2.0)) * F.lit(180.0) / F.lit(math.pi)
    return lon, lat


def _tm_forward(x: Column, y: Column, zone: tuple[float, float, str]) -> tuple[Column, Column]:
    central, false_northing, ellipsoid = zone
    f = FLATTENING[ellipsoid]
    n = f / (2.0 - f)
    big_a = EARTH_RADIUS / (1.0 + n) * (1.0 + n ** 2 / 4.0 + n ** 4 / 64.0)
    alpha = [
        n / 2.0 - 2.0 * n ** 2 / 3.0 + 5.0 * n ** 3 / 16.0 + 41.0 * n ** 4 / 180.0,
        13.0 * n ** 2 / 48.0 - 3.0 * n ** 3 / 5.0 + 557.0 * n ** 4 / 1440.0,
        61.0 * n ** 3 / 240.0 - 103.0 * n ** 4 / 140.0,
        49561.0 * n ** 4 / 161280.0,
    ]
    k0, false_easting = 0.9996, 500_000.0
    e = 2.0 * math.sqrt(n) / (1.0 + n)
    phi = y * F.lit(math.pi / 180.0)
    dlam = (x - F.lit(central)) * F.lit(math.pi / 180.0)
    t = F.sinh(F.atanh(F.sin(phi)) - F.lit(e) * F.atanh(F.lit(e) * F.sin(phi)))
    xi = F.atan(t / F.cos(dlam))
    eta = F.atanh(F.sin(dlam) / F.sqrt(F.lit(1.0) + t * t))
    east, north = eta, xi
    for j, a_j in enumerate(alpha, start=1):
        east = east + F.lit(a_j) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
        north = north + F.lit(a_j) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
    return (F.lit(false_easting) + F.lit(k0 * big_a) * east,
            F.lit(false_northing) + F.lit(k0 * big_a) * north)


def vertex_transform(from_srid: int, to_srid: int):
    """A function (x, y) -> (x', y') between two supported systems."""
    for s in (from_srid, to_srid):
        if not supported(s):
            raise ValueError(f"unsupported coordinate system EPSG:{s}")
    if from_srid == to_srid or (from_srid in GEOGRAPHIC and to_srid in GEOGRAPHIC):
        return lambda x, y: (x, y)
    if from_srid == WEB_MERCATOR:
        to_geo = _mercator_inverse
    elif from_srid in GEOGRAPHIC:
        to_geo = lambda x, y: (x, y)
    else:
        raise ValueError(f"EPSG:{from_srid} is supported as a target only")
    if to_srid in GEOGRAPHIC:
        return to_geo
    if to_srid == WEB_MERCATOR:
        return lambda x, y: _mercator_forward(*to_geo(x, y))
    zone = _tm_zone(to_srid)
    return lambda x, y: _tm_forward(*to_geo(x, y), zone)


def _vertex(fn):
    def apply(v: Column) -> Column:
        nx, ny = fn(v["x"], v["y"])
        return F.struct(nx.alias("x"), ny.alias("y"))
    return apply


def transform_point(geometry: Column, from_srid: int, to_srid: int) -> Column:
    return _vertex(vertex_transform(from_srid, to_srid))(geometry)


def transform_multipolygon(geometry: Column, from_srid: int, to_srid: int) -> Column:
    vertex = _vertex(vertex_transform(from_srid, to_srid))
    return F.transform(geometry, lambda poly: F.transform(poly, lambda ring: F.transform(ring, vertex)))


def reproject(layer, to_srid: int, source_srids: list[int] | None = None, geometry: str = "geometry"):
    """Transforms a layer's geometry into ``to_srid``, dispatching on each row's ``srid``.

    ``source_srids`` lists the systems present (found with one distinct aggregate when not
    given); a row in an unlisted system fails the job rather than passing through untransformed.
    """
    if source_srids is None:
        source_srids = [r[0] for r in layer.select("srid").distinct().collect() if r[0] is not None]
    is_point = dict(layer.dtypes)[geometry].startswith("struct")
    fn = transform_point if is_point else transform_multipolygon
    out = None
    for s in sorted(source_srids):
        expr = fn(F.col(geometry), int(s), to_srid)
        cond = F.col("srid") == F.lit(int(s))
        out = F.when(cond, expr) if out is None else out.when(cond, expr)
    if out is None:
        return layer.withColumn("srid", F.lit(to_srid).cast("int"))
    out = out.otherwise(F.raise_error(F.concat(F.lit("unsupported srid "), F.col("srid").cast("string"))))
    return layer.withColumn(geometry, out).withColumn("srid", F.lit(to_srid).cast("int"))
