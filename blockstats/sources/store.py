"""Typed intermediate tables and spatial layers, stored as Parquet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockstats.streaming.versioned import VersionedTable


def table_store(df: DataFrame, path: str) -> DataFrame:
    """Stores ``df`` under ``path`` as a new Parquet copy, makes it the current one, and returns it.

    Earlier copies stay as they are, so results that still read them remain valid; ``stored_table``
    reads the current copy. Parquet keeps column names, types and nulls, so later stages read exactly
    what was written, and reading the stored copy cuts the lineage of the plan that produced it.
    """
    return VersionedTable(df.sparkSession, path).add(df)


def stored_table(spark: SparkSession, path: str) -> DataFrame:
    """The current copy of the table that ``table_store`` or ``layer_sink`` keeps under ``path``."""
    table = VersionedTable(spark, path).latest()
    if table is None:
        raise FileNotFoundError(f"no stored table under {path}")
    return table


def _number(c: Column) -> Column:
    # Spark's double-to-text conversion round-trips exactly.
    return c.cast("string")


def vertex_text(v: Column) -> Column:
    return F.concat_ws(" ", _number(v["x"]), _number(v["y"]))


def multipolygon_wkt(geometry: Column) -> Column:
    """Well-known text of a (polygon, ring, vertex) array: ``MULTIPOLYGON (((x y, ...), (...)), ...)``."""
    ring = lambda r: F.concat(F.lit("("), F.array_join(F.transform(r, vertex_text), ", "), F.lit(")"))
    polygon = lambda p: F.concat(F.lit("("), F.array_join(F.transform(p, ring), ", "), F.lit(")"))
    return F.concat(F.lit("MULTIPOLYGON ("), F.array_join(F.transform(geometry, polygon), ", "), F.lit(")"))


def point_wkt(geometry: Column) -> Column:
    return F.concat(F.lit("POINT ("), vertex_text(geometry), F.lit(")"))


def layer_sink(layer: DataFrame, path: str, with_wkt: bool = False) -> DataFrame:
    """Stores a layer (attributes, ``geometry``, ``srid``) under ``path`` as ``table_store`` does.

    With ``with_wkt`` a ``wkt`` text column is added, built JVM-side with nested ``transform``.
    """
    if "geometry" not in layer.columns or "srid" not in layer.columns:
        raise ValueError("a layer needs geometry and srid columns")
    out = layer
    if with_wkt:
        geom_type = dict(layer.dtypes)["geometry"]
        wkt = point_wkt(F.col("geometry")) if geom_type.startswith("struct") else multipolygon_wkt(F.col("geometry"))
        out = layer.withColumn("wkt", wkt)
    return table_store(out, path)
