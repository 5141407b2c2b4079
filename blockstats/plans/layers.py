"""Layers of the study: the study-area boundary, block polygons and project points.

All layers carry ``geometry`` and ``srid``. The study works in GDA94 longitude/latitude
(EPSG:4283); blocks delivered in WGS84 are taken across with a zero shift.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockstats.operators.spatial import WEB_MERCATOR, reproject
from blockstats.plans.developments import STUDY_SRID, development_points, projects_from_tables
from blockstats.session import product_path
from blockstats.sources.store import layer_sink
from blockstats.sources.tables import read_table

# The study's local government area and its label.
STUDY_LGA = "Melbourne (C)"
STUDY_CITY = "City of Melbourne"


def study_area(lga: DataFrame, name: str = STUDY_LGA, label: str = STUDY_CITY) -> DataFrame:
    """The study's government area (exact name match), labelled with the city name."""
    return lga.where(F.col("lga_name16") == F.lit(name)).select(
        "lga_name16", F.lit(label).alias("city"), "geometry", "srid")


DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def block_number(block_id: Column) -> Column:
    """A block's id as a number; null when it is not decimal text."""
    return F.when(block_id.rlike(DECIMAL), block_id.try_cast("double"))


def block_layer(blocks: DataFrame, srid: int = STUDY_SRID) -> DataFrame:
    """Block polygons in the study system with the id read as a number (null when not numeric)."""
    moved = reproject(blocks, srid)
    return moved.select(F.col("block_id").alias("source_block_id"),
                        block_number(F.col("block_id")).alias("block_id"), "geometry", "srid")


def reproject_blocks(blocks: DataFrame, to_srid: int = WEB_MERCATOR) -> DataFrame:
    """Every vertex of the block layer transformed into ``to_srid`` (Web Mercator metres by default)."""
    return reproject(blocks, to_srid).select("block_id", "geometry", "srid")


# --- jobs over a folder of tables ---------------------------------------------------------

def study_area_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The study-area layer, stored as its current copy."""
    return layer_sink(study_area(read_table(spark, tables_dir, "lga_areas")), product_path(spark, tables_dir, "layers", "study_area"))


def block_layer_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The block layer, stored as its current copy."""
    return layer_sink(block_layer(read_table(spark, tables_dir, "clue_blocks")), product_path(spark, tables_dir, "layers", "blocks"))


def reproject_blocks_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reproject_blocks(read_table(spark, tables_dir, "clue_blocks"))


def layer_store_wkt_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The block layer stored with a WKT rendering, read back."""
    layer = block_layer(read_table(spark, tables_dir, "clue_blocks"))
    return layer_sink(layer, product_path(spark, tables_dir, "layers", "blocks_wkt"), with_wkt=True)


def study_layers_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole layer job: study area, blocks and project points stored in EPSG:4283.

    Each store replaces its earlier copy whole. Returns the stored block layer.
    """
    out = out_dir or product_path(spark, tables_dir, "layers_run")
    layer_sink(reproject(study_area(read_table(spark, tables_dir, "lga_areas")), STUDY_SRID), f"{out}/study_area")
    blocks = layer_sink(block_layer(read_table(spark, tables_dir, "clue_blocks")), f"{out}/blocks")
    layer_sink(development_points(projects_from_tables(spark, tables_dir)), f"{out}/development_points")
    return blocks


# --- reference SQL (DuckDB) ---------------------------------------------------------------

STUDY_AREA_SQL = """
SELECT lga_name16, 'City of Melbourne' AS city, geometry, srid FROM lga_areas WHERE lga_name16 = 'Melbourne (C)'
"""

BLOCK_LAYER_SQL = """
SELECT block_id AS source_block_id, TRY_CAST(block_id AS DOUBLE) AS block_id, geometry, CAST(4283 AS INTEGER) AS srid
FROM clue_blocks
"""

REPROJECT_BLOCKS_SQL = """
SELECT block_id,
       list_transform(geometry, lambda p: list_transform(p, lambda r: list_transform(r, lambda v: {
           'x': 6378137.0 * (v.x * pi() / 180.0),
           'y': 6378137.0 * ln(tan(pi() / 4.0 + (v.y * pi() / 180.0) / 2.0))}))) AS geometry,
       CAST(3857 AS INTEGER) AS srid
FROM clue_blocks
"""
