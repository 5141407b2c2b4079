"""Development metrics: building projects to parking and dwelling-mix measures per block-year.

The monitor lists one row per project per dated snapshot. A snapshot's complete rows are
cleaned once (``clean_developments``); every metric below is one filter and one grouped
aggregate over them, so each product is a single scan and at most one shuffle, with
partial (map-side) aggregation absorbing hot block-years.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockstats.functions import composite_key, ratio, recode_zone
from blockstats.session import product_path
from blockstats.sources.csv import csv_sink
from blockstats.sources.store import layer_sink, table_store
from blockstats.sources.tables import read_table

DEFAULT_SNAPSHOT = "221209"
# Completion years the study reports: 2013 to 2019, an open interval.
YEAR_AFTER, YEAR_BEFORE = 2012, 2020
# Coordinate system the study works in: GDA94 longitude/latitude.
STUDY_SRID = 4283
# Planning maximums of parking per dwelling in the two capped zones.
PARKING_MAXIMUM = {"CBD": 1.0, "Docklands": 1.5}
# Ratios at or above this are left out of the trend figure's lines.
SERIES_RATIO_BELOW = 5.0

DWELLING_COUNTS = ["studio_dwe", "one_bdrm_dwe", "two_bdrm_dwe", "three_bdrm_dwe", "student_apartments", "student_beds"]
# A project row is complete when none of these is missing.
REQUIRED_FIELDS = ["clue_block", "clue_small_area", "year_completed", *DWELLING_COUNTS,
                   "car_spaces", "bike_spaces", "longitude", "latitude"]
PROJECT_COLUMNS = ["source_row", "block_year", "clue_small_area", "block_id", "development_key", "year_completed",
                   "street_address", *DWELLING_COUNTS, "total_dwellings", "car_spaces", "bike_spaces",
                   "longitude", "latitude"]
ANALYSIS_COLUMNS = ["year_completed", "block_id", "ev_clue_small_area", "dv_parking_per_dwelling",
                    "ev_percent_single_bedroom", "ev_percent_two_bedrooms", "ev_percent_three_bedrooms",
                    "ev_percent_student_accommodation", "ev_bike_per_dwelling"]


def snapshot_rows(developments: DataFrame, snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """The rows of one dated copy of the monitor (pushed down to the scan)."""
    return developments.where(F.col("snapshot") == F.lit(snapshot))


def clean_developments(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Complete project rows with the zone recoded and the dwellings totalled.

    A row is kept only when none of ``REQUIRED_FIELDS`` is missing; an empty address is not
    missing. No year filter is applied here. ``keep`` carries extra input columns (such as
    ``snapshot``) through, first.
    """
    complete = rows.dropna(how="any", subset=REQUIRED_FIELDS)
    total = sum((F.col(c) for c in DWELLING_COUNTS[1:]), F.col(DWELLING_COUNTS[0]))
    return complete.select(
        *keep,
        "source_row",
        composite_key("clue_block", "year_completed").alias("block_year"),
        recode_zone("clue_small_area").alias("clue_small_area"),
        F.col("clue_block").alias("block_id"),
        "development_key", "year_completed", "street_address",
        *DWELLING_COUNTS,
        total.alias("total_dwellings"),
        "car_spaces", "bike_spaces", "longitude", "latitude",
    )


def _in_study_years(c: str = "year_completed"):
    return (F.col(c) > YEAR_AFTER) & (F.col(c) < YEAR_BEFORE)


def _mix_sums() -> list:
    return [
        F.sum("total_dwellings").alias("_t"),
        F.sum("car_spaces").alias("_c"),
        F.sum("bike_spaces").alias("_b"),
        F.sum(F.col("studio_dwe") + F.col("one_bdrm_dwe")).alias("_s1"),
        F.sum("two_bdrm_dwe").alias("_s2"),
        F.sum("three_bdrm_dwe").alias("_s3"),
        F.sum(F.col("student_apartments") + F.col("student_beds")).alias("_st"),
    ]


def _mix_ratios() -> list:
    return [
        ratio("_c", "_t").alias("dv_parking_per_dwelling"),
        ratio("_s1", "_t", 100.0).alias("ev_percent_single_bedroom"),
        ratio("_s2", "_t", 100.0).alias("ev_percent_two_bedrooms"),
        ratio("_s3", "_t", 100.0).alias("ev_percent_three_bedrooms"),
        ratio("_st", "_t", 100.0).alias("ev_percent_student_accommodation"),
        ratio("_b", "_t").alias("ev_bike_per_dwelling"),
    ]


def parking_analysis(projects: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The flagship table: per block and completion year (2013-2019) of residential projects,
    parking and bikes per dwelling and the dwelling-mix percentages.

    Ratios are of group sums. The zone is that of the group's first project in source order
    (smallest ``source_row``). ``by`` adds leading group keys, such as ``snapshot``.
    """
    residential = projects.where((F.col("total_dwellings") > 0) & _in_study_years())
    grouped = residential.groupBy(*by, "year_completed", "block_id").agg(
        F.min_by("clue_small_area", "source_row").alias("ev_clue_small_area"), *_mix_sums()
    )
    return grouped.select(*by, "year_completed", "block_id", "ev_clue_small_area", *_mix_ratios())


def _bays(projects: DataFrame, residential: bool, name: str) -> DataFrame:
    cls = F.col("total_dwellings") > 0 if residential else F.col("total_dwellings") < 1
    return (
        projects.where(cls & _in_study_years())
        .groupBy("block_id", "year_completed")
        .agg(F.sum("car_spaces").alias(name))
        .where(F.col(name) != 0)
    )


def residential_bays(projects: DataFrame) -> DataFrame:
    """Car bays per block-year built by projects with dwellings; non-zero sums, 2013-2019."""
    return _bays(projects, True, "ev_residential_bays")


def non_residential_bays(projects: DataFrame) -> DataFrame:
    """Car bays per block-year built by projects without dwellings; non-zero sums, 2013-2019."""
    return _bays(projects, False, "ev_non_residential_bays")


def bays_balance(projects: DataFrame) -> DataFrame:
    """Residential and non-residential bays side by side per block-year, 2013-2019.

    Both classes come from one grouped pass (one shuffle) rather than a join of the two bays
    tables; a block-year is kept when either class has a non-zero sum, which is exactly the
    union of the two tables' keys.
    """
    res = F.col("total_dwellings") > 0
    non = F.col("total_dwellings") < 1
    g = (
        projects.where(_in_study_years())
        .groupBy("block_id", "year_completed")
        .agg(F.sum(F.when(res, F.col("car_spaces"))).alias("_r"), F.sum(F.when(non, F.col("car_spaces"))).alias("_n"))
    )
    r = F.when(F.col("_r") != 0, F.col("_r")).otherwise(F.lit(0).cast("bigint"))
    n = F.when(F.col("_n") != 0, F.col("_n")).otherwise(F.lit(0).cast("bigint"))
    return (
        g.where((F.coalesce(F.col("_r"), F.lit(0)) != 0) | (F.coalesce(F.col("_n"), F.lit(0)) != 0))
        .select("block_id", "year_completed", r.alias("residential_bays"), n.alias("non_residential_bays"))
        .withColumn("total_bays", F.col("residential_bays") + F.col("non_residential_bays"))
        .withColumn("residential_share", ratio("residential_bays", "total_bays"))
    )


def point_geometry(x: str = "longitude", y: str = "latitude"):
    """A point from two coordinate columns, assigned (not transformed)."""
    return F.struct(F.col(x).alias("x"), F.col(y).alias("y"))


def development_points(projects: DataFrame, srid: int = STUDY_SRID) -> DataFrame:
    """Cleaned projects as a point layer: coordinates become ``geometry`` with the study's srid."""
    others = [c for c in projects.columns if c not in ("longitude", "latitude")]
    return projects.select(*others, point_geometry().alias("geometry"), F.lit(srid).cast("int").alias("srid"))


def points_by_year(projects: DataFrame, after: int = YEAR_AFTER, srid: int = STUDY_SRID) -> DataFrame:
    """Map data: points with the completion year as a category, for years after ``after``."""
    return projects.where(F.col("year_completed") > after).select(
        "source_row", F.col("year_completed").cast("string").alias("year_completed"),
        point_geometry().alias("geometry"), F.lit(srid).cast("int").alias("srid"))


def points_by_zone(projects: DataFrame, after: int = YEAR_AFTER, srid: int = STUDY_SRID) -> DataFrame:
    """Map data: points with their recoded zone, for years after ``after``."""
    return projects.where(F.col("year_completed") > after).select(
        "source_row", "clue_small_area", point_geometry().alias("geometry"), F.lit(srid).cast("int").alias("srid"))


def _maximum(zone_col: str = "ev_clue_small_area"):
    out = None
    for zone, cap in PARKING_MAXIMUM.items():
        cond = F.col(zone_col) == F.lit(zone)
        out = F.when(cond, F.lit(cap)) if out is None else out.when(cond, F.lit(cap))
    return out


def parking_series(analysis: DataFrame, after: int = YEAR_AFTER, below: float = SERIES_RATIO_BELOW) -> DataFrame:
    """Per-block yearly ratios drawn as lines, with the zone's planning maximum (null elsewhere)."""
    return analysis.where((F.col("year_completed") > after) & (F.col("dv_parking_per_dwelling") < below)).select(
        "year_completed", "dv_parking_per_dwelling", "block_id", "ev_clue_small_area",
        _maximum().alias("parking_maximum"))


def parking_maximum_exceedance(analysis: DataFrame) -> DataFrame:
    """Block-years of the capped zones whose parking per dwelling is above the maximum, and by how much."""
    return (
        analysis.withColumn("parking_maximum", _maximum())
        .where(F.col("dv_parking_per_dwelling") > F.col("parking_maximum"))
        .select("year_completed", "block_id", "ev_clue_small_area", "dv_parking_per_dwelling", "parking_maximum",
                (F.col("dv_parking_per_dwelling") - F.col("parking_maximum")).alias("excess"))
    )


def dwelling_mix_by_zone_year(projects: DataFrame) -> DataFrame:
    """Zone-level parking per dwelling and dwelling mix by completion year (residential, 2013-2019)."""
    residential = projects.where((F.col("total_dwellings") > 0) & _in_study_years())
    g = residential.groupBy("year_completed", F.col("clue_small_area").alias("zone")).agg(
        F.count(F.lit(1)).alias("projects"), *_mix_sums())
    return g.select("year_completed", "zone", "projects", F.col("_t").alias("total_dwellings"), *_mix_ratios())


def zone_bays_share(projects: DataFrame) -> DataFrame:
    """Car bays built per zone and completion year (2013-2019), split residential against
    non-residential, with the zone's share of all bays built that year.

    One grouped pass over the projects (partial aggregation, one shuffle); the year totals are a
    window over the grouped rows, which number zones x years.
    """
    res = F.col("total_dwellings") > 0
    g = (
        projects.where(_in_study_years())
        .groupBy("year_completed", F.col("clue_small_area").alias("zone"))
        .agg(F.coalesce(F.sum(F.when(res, F.col("car_spaces"))), F.lit(0).cast("bigint")).alias("residential_bays"),
             F.coalesce(F.sum(F.when(~res, F.col("car_spaces"))), F.lit(0).cast("bigint")).alias("non_residential_bays"))
        .withColumn("total_bays", F.col("residential_bays") + F.col("non_residential_bays"))
    )
    year_total = F.sum("total_bays").over(Window.partitionBy("year_completed"))
    return g.select("year_completed", "zone", "residential_bays", "non_residential_bays", "total_bays",
                    ratio("residential_bays", "total_bays").alias("residential_share"),
                    ratio(F.col("total_bays"), year_total).alias("share_of_year"))


# --- jobs over a folder of tables ---------------------------------------------------------

def projects_from_tables(spark: SparkSession, tables_dir: str, snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    return clean_developments(snapshot_rows(read_table(spark, tables_dir, "developments"), snapshot))


def clean_developments_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return projects_from_tables(spark, tables_dir)


def zone_bays_share_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_bays_share(projects_from_tables(spark, tables_dir))


def _stored_and_exported(table: DataFrame, tables_dir: str, name: str) -> DataFrame:
    """Stores a block-year table, exports the stored rows as CSV numbered by year and block, and returns them."""
    path = product_path(table.sparkSession, tables_dir, "developments", name)
    stored = table_store(table, path)
    csv_sink(stored, f"{path}_csv", order_by=["year_completed", "block_id"])
    return stored


def parking_analysis_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_and_exported(parking_analysis(projects_from_tables(spark, tables_dir)), tables_dir, "analysis_data")


def residential_bays_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_and_exported(residential_bays(projects_from_tables(spark, tables_dir)), tables_dir, "residential_bays")


def non_residential_bays_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_and_exported(non_residential_bays(projects_from_tables(spark, tables_dir)), tables_dir,
                                "non_residential_bays")


def bays_balance_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bays_balance(projects_from_tables(spark, tables_dir))


def development_points_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layer_sink(development_points(projects_from_tables(spark, tables_dir)),
                      product_path(spark, tables_dir, "layers", "development_points"))


def points_by_year_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return points_by_year(projects_from_tables(spark, tables_dir))


def points_by_zone_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return points_by_zone(projects_from_tables(spark, tables_dir))


def parking_series_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parking_series(parking_analysis(projects_from_tables(spark, tables_dir)))


def parking_maximum_exceedance_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parking_maximum_exceedance(parking_analysis(projects_from_tables(spark, tables_dir)))


def dwelling_mix_by_zone_year_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dwelling_mix_by_zone_year(projects_from_tables(spark, tables_dir))


def parking_analysis_by_snapshot_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship table recomputed for every dated copy at once: ``snapshot`` is one more group key."""
    projects = clean_developments(read_table(spark, tables_dir, "developments"), keep=["snapshot"])
    return parking_analysis(projects, by=["snapshot"])


# --- reference SQL (DuckDB, over the raw tables as views) --------------------------------

CLEAN_DEVELOPMENTS_SQL = """
SELECT source_row,
       CAST(clue_block AS VARCHAR) || '_' || CAST(year_completed AS VARCHAR) AS block_year,
       CASE WHEN clue_small_area = 'Melbourne (CBD)' THEN 'CBD'
            WHEN clue_small_area = 'Docklands' THEN 'Docklands' ELSE 'Elsewhere' END AS clue_small_area,
       clue_block AS block_id, development_key, year_completed, street_address,
       studio_dwe, one_bdrm_dwe, two_bdrm_dwe, three_bdrm_dwe, student_apartments, student_beds,
       studio_dwe + one_bdrm_dwe + two_bdrm_dwe + three_bdrm_dwe + student_apartments + student_beds
           AS total_dwellings,
       car_spaces, bike_spaces, longitude, latitude
FROM developments
WHERE snapshot = '221209'
  AND clue_block IS NOT NULL AND clue_small_area IS NOT NULL AND year_completed IS NOT NULL
  AND studio_dwe IS NOT NULL AND one_bdrm_dwe IS NOT NULL AND two_bdrm_dwe IS NOT NULL
  AND three_bdrm_dwe IS NOT NULL AND student_apartments IS NOT NULL AND student_beds IS NOT NULL
  AND car_spaces IS NOT NULL AND bike_spaces IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
"""

PARKING_ANALYSIS_SQL = f"""
WITH projects AS ({CLEAN_DEVELOPMENTS_SQL}),
g AS (
  SELECT year_completed, block_id, arg_min(clue_small_area, source_row) AS ev_clue_small_area,
         sum(total_dwellings) AS t, sum(car_spaces) AS c, sum(bike_spaces) AS b,
         sum(studio_dwe + one_bdrm_dwe) AS s1, sum(two_bdrm_dwe) AS s2, sum(three_bdrm_dwe) AS s3,
         sum(student_apartments + student_beds) AS st
  FROM projects WHERE total_dwellings > 0 AND year_completed > 2012 AND year_completed < 2020
  GROUP BY year_completed, block_id)
SELECT year_completed, block_id, ev_clue_small_area,
       CAST(c AS DOUBLE) / CAST(t AS DOUBLE) AS dv_parking_per_dwelling,
       CAST(s1 AS DOUBLE) / CAST(t AS DOUBLE) * 100 AS ev_percent_single_bedroom,
       CAST(s2 AS DOUBLE) / CAST(t AS DOUBLE) * 100 AS ev_percent_two_bedrooms,
       CAST(s3 AS DOUBLE) / CAST(t AS DOUBLE) * 100 AS ev_percent_three_bedrooms,
       CAST(st AS DOUBLE) / CAST(t AS DOUBLE) * 100 AS ev_percent_student_accommodation,
       CAST(b AS DOUBLE) / CAST(t AS DOUBLE) AS ev_bike_per_dwelling
FROM g
"""

RESIDENTIAL_BAYS_SQL = f"""
WITH projects AS ({CLEAN_DEVELOPMENTS_SQL})
SELECT block_id, year_completed, CAST(sum(car_spaces) AS BIGINT) AS ev_residential_bays
FROM projects WHERE total_dwellings > 0 AND year_completed > 2012 AND year_completed < 2020
GROUP BY block_id, year_completed HAVING sum(car_spaces) <> 0
"""

NON_RESIDENTIAL_BAYS_SQL = f"""
WITH projects AS ({CLEAN_DEVELOPMENTS_SQL})
SELECT block_id, year_completed, CAST(sum(car_spaces) AS BIGINT) AS ev_non_residential_bays
FROM projects WHERE total_dwellings < 1 AND year_completed > 2012 AND year_completed < 2020
GROUP BY block_id, year_completed HAVING sum(car_spaces) <> 0
"""

BAYS_BALANCE_SQL = f"""
WITH r AS ({RESIDENTIAL_BAYS_SQL}), n AS ({NON_RESIDENTIAL_BAYS_SQL}),
j AS (
  SELECT coalesce(r.block_id, n.block_id) AS block_id, coalesce(r.year_completed, n.year_completed) AS year_completed,
         coalesce(r.ev_residential_bays, 0) AS residential_bays, coalesce(n.ev_non_residential_bays, 0) AS non_residential_bays
  FROM r FULL OUTER JOIN n ON r.block_id = n.block_id AND r.year_completed = n.year_completed)
SELECT block_id, year_completed, CAST(residential_bays AS BIGINT) AS residential_bays,
       CAST(non_residential_bays AS BIGINT) AS non_residential_bays,
       CAST(residential_bays + non_residential_bays AS BIGINT) AS total_bays,
       CASE WHEN residential_bays + non_residential_bays <> 0
            THEN CAST(residential_bays AS DOUBLE) / CAST(residential_bays + non_residential_bays AS DOUBLE) END
           AS residential_share
FROM j
"""

DEVELOPMENT_POINTS_SQL = f"""
SELECT source_row, block_year, clue_small_area, block_id, development_key, year_completed, street_address,
       studio_dwe, one_bdrm_dwe, two_bdrm_dwe, three_bdrm_dwe, student_apartments, student_beds, total_dwellings,
       car_spaces, bike_spaces, {{'x': longitude, 'y': latitude}} AS geometry, CAST(4283 AS INTEGER) AS srid
FROM ({CLEAN_DEVELOPMENTS_SQL}) p
"""

POINTS_BY_YEAR_SQL = f"""
SELECT source_row, CAST(year_completed AS VARCHAR) AS year_completed,
       {{'x': longitude, 'y': latitude}} AS geometry, CAST(4283 AS INTEGER) AS srid
FROM ({CLEAN_DEVELOPMENTS_SQL}) p WHERE year_completed > 2012
"""

POINTS_BY_ZONE_SQL = f"""
SELECT source_row, clue_small_area, {{'x': longitude, 'y': latitude}} AS geometry, CAST(4283 AS INTEGER) AS srid
FROM ({CLEAN_DEVELOPMENTS_SQL}) p WHERE year_completed > 2012
"""

PARKING_SERIES_SQL = f"""
SELECT year_completed, dv_parking_per_dwelling, block_id, ev_clue_small_area,
       CASE ev_clue_small_area WHEN 'CBD' THEN 1.0::DOUBLE WHEN 'Docklands' THEN 1.5::DOUBLE END AS parking_maximum
FROM ({PARKING_ANALYSIS_SQL}) a
WHERE year_completed > 2012 AND dv_parking_per_dwelling < 5
"""

PARKING_MAXIMUM_EXCEEDANCE_SQL = f"""
WITH a AS (
  SELECT *, CASE ev_clue_small_area WHEN 'CBD' THEN 1.0::DOUBLE WHEN 'Docklands' THEN 1.5::DOUBLE END AS parking_maximum
  FROM ({PARKING_ANALYSIS_SQL}) x)
SELECT year_completed, block_id, ev_clue_small_area, dv_parking_per_dwelling, parking_maximum,
       dv_parking_per_dwelling - parking_maximum AS excess
FROM a WHERE dv_parking_per_dwelling > parking_maximum
"""

DWELLING_MIX_BY_ZONE_YEAR_SQL = f"""
WITH projects AS ({CLEAN_DEVELOPMENTS_SQL}),
g AS (
  SELECT year_completed, clue_small_area AS zone, count(*) AS projects,
         sum(total_dwellings) AS t, sum(car_spaces) AS c, sum(bike_spaces) AS b,
         sum(studio_dwe + one_bdrm_dwe) AS s1, sum(two_bdrm_dwe) AS s2, sum(three_bdrm_dwe) AS s3,
         sum(student_apartments + student_beds) AS st
  FROM projects WHERE total_dwellings > 0 AND year_completed > 2012 AND year_completed < 2020
  GROUP BY year_completed, clue_small_area)
SELECT year_completed, zone, projects, CAST(t AS BIGINT) AS total_dwellings,
       CAST(c AS DOUBLE) / CAST(t AS DOUBLE) AS dv_parking_per_dwelling,
       CAST(s1 AS DOUBLE) / CAST(t AS DOUBLE) * 100 AS ev_percent_single_bedroom,
       CAST(s2 AS DOUBLE) / CAST(t AS DOUBLE) * 100 AS ev_percent_two_bedrooms,
       CAST(s3 AS DOUBLE) / CAST(t AS DOUBLE) * 100 AS ev_percent_three_bedrooms,
       CAST(st AS DOUBLE) / CAST(t AS DOUBLE) * 100 AS ev_percent_student_accommodation,
       CAST(b AS DOUBLE) / CAST(t AS DOUBLE) AS ev_bike_per_dwelling
FROM g
"""

PARKING_ANALYSIS_BY_SNAPSHOT_SQL = """
WITH projects AS (
  SELECT snapshot, source_row, clue_block AS block_id, year_completed,
         CASE WHEN clue_small_area = 'Melbourne (CBD)' THEN 'CBD'
              WHEN clue_small_area = 'Docklands' THEN 'Docklands' ELSE 'Elsewhere' END AS zone,
         studio_dwe + one_bdrm_dwe + two_bdrm_dwe + three_bdrm_dwe + student_apartments + student_beds AS t,
         car_spaces, bike_spaces, studio_dwe + one_bdrm_dwe AS s1, two_bdrm_dwe, three_bdrm_dwe,
         student_apartments + student_beds AS st
  FROM developments
  WHERE clue_block IS NOT NULL AND clue_small_area IS NOT NULL AND year_completed IS NOT NULL
    AND studio_dwe IS NOT NULL AND one_bdrm_dwe IS NOT NULL AND two_bdrm_dwe IS NOT NULL
    AND three_bdrm_dwe IS NOT NULL AND student_apartments IS NOT NULL AND student_beds IS NOT NULL
    AND car_spaces IS NOT NULL AND bike_spaces IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL),
g AS (
  SELECT snapshot, year_completed, block_id, arg_min(zone, source_row) AS ev_clue_small_area,
         sum(t) AS t, sum(car_spaces) AS c, sum(bike_spaces) AS b, sum(s1) AS s1, sum(two_bdrm_dwe) AS s2,
         sum(three_bdrm_dwe) AS s3, sum(st) AS st
  FROM projects WHERE t > 0 AND year_completed > 2012 AND year_completed < 2020
  GROUP BY snapshot, year_completed, block_id)
SELECT snapshot, year_completed, block_id, ev_clue_small_area,
       CAST(c AS DOUBLE) / CAST(t AS DOUBLE) AS dv_parking_per_dwelling,
       CAST(s1 AS DOUBLE) / CAST(t AS DOUBLE) * 100 AS ev_percent_single_bedroom,
       CAST(s2 AS DOUBLE) / CAST(t AS DOUBLE) * 100 AS ev_percent_two_bedrooms,
       CAST(s3 AS DOUBLE) / CAST(t AS DOUBLE) * 100 AS ev_percent_three_bedrooms,
       CAST(st AS DOUBLE) / CAST(t AS DOUBLE) * 100 AS ev_percent_student_accommodation,
       CAST(b AS DOUBLE) / CAST(t AS DOUBLE) AS ev_bike_per_dwelling
FROM g
"""

ZONE_BAYS_SHARE_SQL = f"""
WITH g AS (
  SELECT year_completed, clue_small_area AS zone,
         CAST(coalesce(sum(CASE WHEN total_dwellings > 0 THEN car_spaces END), 0) AS BIGINT) AS residential_bays,
         CAST(coalesce(sum(CASE WHEN total_dwellings <= 0 THEN car_spaces END), 0) AS BIGINT) AS non_residential_bays
  FROM ({CLEAN_DEVELOPMENTS_SQL}) p
  WHERE year_completed > 2012 AND year_completed < 2020
  GROUP BY 1, 2)
SELECT year_completed, zone, residential_bays, non_residential_bays,
       residential_bays + non_residential_bays AS total_bays,
       CASE WHEN residential_bays + non_residential_bays <> 0
            THEN CAST(residential_bays AS DOUBLE) / (residential_bays + non_residential_bays) END AS residential_share,
       CASE WHEN sum(residential_bays + non_residential_bays) OVER (PARTITION BY year_completed) <> 0
            THEN CAST(residential_bays + non_residential_bays AS DOUBLE)
                 / sum(residential_bays + non_residential_bays) OVER (PARTITION BY year_completed) END AS share_of_year
FROM g
"""
