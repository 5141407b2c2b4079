"""Whole development jobs and their stored and exported outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockstats.plans import census
from blockstats.plans.developments import (
    ANALYSIS_COLUMNS,
    DEFAULT_SNAPSHOT,
    development_points,
    non_residential_bays,
    parking_analysis,
    projects_from_tables,
    residential_bays,
)
from blockstats.session import product_path
from blockstats.sources.csv import csv_sink, read_numbered_csv
from blockstats.sources.store import layer_sink, table_store

BAYS_ORDER = ["year_completed", "block_id"]


def development_metrics_run(spark: SparkSession, tables_dir: str, snapshot: str = DEFAULT_SNAPSHOT,
                            out_dir: str | None = None) -> DataFrame:
    """The whole development job for one snapshot.

    Reads the monitor with its declared columns checked (a missing column stops the job
    before any write), stores the cleaned projects and reads them back once, so every later
    output reuses those stored rows instead of re-running the scan and clean. Writes the point
    layer, both bays tables as numbered CSV, and the analysis table stored and as numbered CSV;
    every output is replaced whole on a rerun. Returns the stored analysis table.
    """
    out = out_dir or product_path(spark, tables_dir, "development_run")
    projects = table_store(projects_from_tables(spark, tables_dir, snapshot), f"{out}/projects")
    layer_sink(development_points(projects), f"{out}/development_points")
    csv_sink(non_residential_bays(projects), f"{out}/non_residential_bays_csv", order_by=BAYS_ORDER)
    csv_sink(residential_bays(projects), f"{out}/residential_bays_csv", order_by=BAYS_ORDER)
    analysis = table_store(parking_analysis(projects), f"{out}/analysis_data")
    csv_sink(analysis, f"{out}/analysis_data_csv", order_by=BAYS_ORDER)
    return analysis


def table_store_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned projects stored as a typed Parquet table and read back."""
    return table_store(projects_from_tables(spark, tables_dir), product_path(spark, tables_dir, "stores", "projects"))


def csv_export_numbered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The residential bays as one numbered CSV file, read back."""
    path = product_path(spark, tables_dir, "exports", "residential_bays_csv")
    csv_sink(residential_bays(projects_from_tables(spark, tables_dir)), path, order_by=BAYS_ORDER,
             single_file=True)
    return read_numbered_csv(spark, path,
                             "row_number bigint, block_id bigint, year_completed bigint, ev_residential_bays bigint")


def regression_frame(analysis: DataFrame, panel: DataFrame) -> DataFrame:
    """Each block-year's parking outcome beside the census measures of the same block and year.

    A left join on (block_id, year): a panel block-year given twice gives two rows; an
    unmatched outcome keeps null measures and ``has_census`` false.
    """
    measures = [c for c in panel.columns if c not in ("block_id", "census_year", "block_year")]
    right = panel.select(F.col("block_id").alias("_b"), F.col("census_year").alias("_y"), *measures,
                         F.lit(True).alias("_m"))
    joined = analysis.join(right, (analysis["block_id"] == right["_b"]) & (analysis["year_completed"] == right["_y"]),
                           "left")
    return joined.select(*[analysis[c] for c in ANALYSIS_COLUMNS], *measures,
                         F.coalesce(F.col("_m"), F.lit(False)).alias("has_census"))


def regression_frame_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    analysis = parking_analysis(projects_from_tables(spark, tables_dir))
    panel = census.census_panel(census.census_tables(spark, tables_dir))
    return regression_frame(analysis, panel)


# --- reference SQL (DuckDB) ---------------------------------------------------------------

def _csv_export_sql() -> str:
    from blockstats.plans.developments import RESIDENTIAL_BAYS_SQL
    return (f"SELECT row_number() OVER (ORDER BY year_completed, block_id) AS row_number, block_id, year_completed, "
            f"ev_residential_bays FROM ({RESIDENTIAL_BAYS_SQL}) r")


def _regression_sql() -> str:
    from blockstats.plans.developments import PARKING_ANALYSIS_SQL
    measures = ", ".join(f"p.{m}" for m in census.PANEL_MEASURES)
    cols = ", ".join(f"a.{c}" for c in ANALYSIS_COLUMNS)
    return (f"SELECT {cols}, {measures}, p.block_year IS NOT NULL AS has_census "
            f"FROM ({PARKING_ANALYSIS_SQL}) a LEFT JOIN ({census.CENSUS_PANEL_SQL}) p "
            f"ON a.block_id = p.block_id AND a.year_completed = p.census_year")


CSV_EXPORT_NUMBERED_SQL = _csv_export_sql()
REGRESSION_FRAME_SQL = _regression_sql()
