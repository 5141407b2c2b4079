"""Shapefile sets in a folder ingested into one feature table.

A set is the ``.shp`` (geometry), ``.dbf`` (attributes, paired with shapes by position) and
``.prj`` (coordinate system) files sharing a stem. Files are listed and read with the
``binaryFile`` source, grouped by stem (one group per set, at most four files), and each set
is decoded by a grouped pandas function, following the public ESRI Shapefile Technical
Description: headers mix big- and little-endian integers, polygon outer rings run
clockwise and holes counter-clockwise. Each file of a set must fit in one task's memory.
"""

from __future__ import annotations

import posixpath
import re
import struct

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockstats.session import ship_package

FEATURE_SCHEMA = ("dataset string, record int, shape_type string, attributes map<string,string>, "
                  "geometry array<array<array<struct<x:double,y:double>>>>, srid int")
SHAPE_NAMES = {0: "null", 1: "point", 3: "polyline", 5: "polygon", 8: "multipoint",
               11: "point", 13: "polyline", 15: "polygon", 18: "multipoint",
               21: "point", 23: "polyline", 25: "polygon", 28: "multipoint"}


def srid_from_prj(text: str | None) -> int | None:
    """EPSG code of a projection file's WKT for the systems the package supports, else None."""
    if not text:
        return None
    t = text.upper().replace(" ", "_")
    zone = re.search(r"(MGA|UTM)_ZONE_(\d+)([NS]?)", t)
    if "PROJCS" in t:
        if "MERCATOR_AUXILIARY_SPHERE" in t or "PSEUDO" in t or "WEB_MERCATOR" in t:
            return 3857
        if zone:
            z = int(zone.group(2))
            if zone.group(1) == "MGA":
                return 28300 + z
            return (32600 if zone.group(3) != "S" else 32700) + z
        return None
    if "GDA94" in t or "GDA_1994" in t:
        return 4283
    if "WGS_1984" in t or "WGS_84" in t or "WGS84" in t:
        return 4326
    return None


def _signed_area(ring: np.ndarray) -> float:
    x, y = ring[:, 0], ring[:, 1]
    return 0.5 * float(np.sum(x[:-1] * y[1:] - x[1:] * y[:-1]))


def _inside(point, ring: np.ndarray) -> bool:
    x, y = point
    xs, ys = ring[:, 0], ring[:, 1]
    x1, y1, x2, y2 = xs[:-1], ys[:-1], xs[1:], ys[1:]
    crosses = ((y1 > y) != (y2 > y)) & (x < (x2 - x1) * (y - y1) / np.where(y2 == y1, 1e-300, y2 - y1) + x1)
    return bool(np.count_nonzero(crosses) % 2)


def _polygons(rings: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Rings to polygons: clockwise rings are outers, each hole joins the outer that contains it."""
    outers: list[list[np.ndarray]] = []
    holes = []
    for ring in rings:
        (outers.append([ring]) if _signed_area(ring) <= 0 else holes.append(ring))
    for hole in holes:
        home = next((p for p in outers if _inside(hole[0], p[0])), None)
        if home is None:
            outers.append([hole])
        else:
            home.append(hole)
    return outers


def read_shp(data: bytes) -> list[tuple[str, list]]:
    """(shape type name, polygons as nested [x, y] lists) per record."""
    out = []
    pos = 100
    while pos + 8 <= len(data):
        _num, words = struct.unpack(">ii", data[pos:pos + 8])
        body = data[pos + 8:pos + 8 + 2 * words]
        pos += 8 + 2 * words
        shape = struct.unpack("<i", body[:4])[0]
        name = SHAPE_NAMES.get(shape, f"type_{shape}")
        if shape == 0:
            out.append((name, []))
        elif shape in (1, 11, 21):
            x, y = struct.unpack("<2d", body[4:20])
            out.append((name, [[[(x, y)]]]))
        elif shape in (8, 18, 28):
            n = struct.unpack("<i", body[36:40])[0]
            pts = np.frombuffer(body[40:40 + 16 * n], dtype="<f8").reshape(n, 2)
            out.append((name, [[[tuple(p)]] for p in pts.tolist()]))
        else:
            n_parts, n_points = struct.unpack("<2i", body[36:44])
            parts = list(struct.unpack(f"<{n_parts}i", body[44:44 + 4 * n_parts]))
            start = 44 + 4 * n_parts
            pts = np.frombuffer(body[start:start + 16 * n_points], dtype="<f8").reshape(n_points, 2)
            bounds = parts + [n_points]
            rings = [pts[bounds[i]:bounds[i + 1]] for i in range(n_parts)]
            if shape in (5, 15, 25):
                polys = _polygons(rings)
                out.append((name, [[[tuple(v) for v in r.tolist()] for r in p] for p in polys]))
            else:
                out.append((name, [[[tuple(v) for v in r.tolist()]] for r in rings]))
    return out


def read_dbf(data: bytes, encoding: str = "utf-8") -> list[dict[str, str | None] | None]:
    """Attribute rows of a dBase III table, values as trimmed text (null when blank); None for a deleted row."""
    n_records, header_len, record_len = struct.unpack("<IHH", data[4:12])
    fields = []
    pos = 32
    while data[pos] != 0x0D:
        raw = data[pos:pos + 32]
        name = raw[:11].split(b"\x00")[0].decode("ascii", "replace")
        fields.append((name, chr(raw[11]), raw[16]))
        pos += 32
    rows = []
    for i in range(n_records):
        rec = data[header_len + i * record_len: header_len + (i + 1) * record_len]
        if rec[:1] == b"*":
            rows.append(None)
            continue
        off = 1
        row = {}
        for name, _kind, length in fields:
            text = rec[off:off + length].decode(encoding, "replace").strip()
            row[name] = text if text else None
            off += length
        rows.append(row)
    return rows


def decode_set(pdf: pd.DataFrame) -> pd.DataFrame:
    files = {ext: content for ext, content in zip(pdf["ext"], pdf["content"])}
    stem = pdf["stem"].iloc[0]
    shapes = read_shp(files["shp"]) if "shp" in files else []
    attrs = read_dbf(files["dbf"]) if "dbf" in files else [{} for _ in shapes]
    prj = files.get("prj")
    srid = srid_from_prj(prj.decode("utf-8", "replace") if prj is not None else None)
    rows = []
    for i, (name, geom) in enumerate(shapes):
        a = attrs[i] if i < len(attrs) else {}
        if a is None:
            continue
        rows.append((posixpath.basename(stem), i + 1, name, a,
                     [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in poly] for poly in geom], srid))
    return pd.DataFrame(rows, columns=["dataset", "record", "shape_type", "attributes", "geometry", "srid"])


def shapefile_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every shapefile set of ``folder`` as one feature table (attributes as a text map)."""
    ship_package(spark)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.{shp,dbf,prj,SHP,DBF,PRJ}")
             .option("recursiveFileLookup", "false").load(folder).select("path", "content"))
    tagged = files.select(
        F.regexp_replace("path", r"\.[^./]*$", "").alias("stem"),
        F.lower(F.regexp_extract("path", r"\.([^./]*)$", 1)).alias("ext"), "content")
    return tagged.groupBy("stem").applyInPandas(decode_set, FEATURE_SCHEMA)
