"""Estimates for the counts and floor areas that the two wide census tables suppress."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockstats.session import product_path
from blockstats.sources.store import table_store
from blockstats.sources.tables import read_table

# The column of each table that still counts what is suppressed elsewhere in its row.
TOTALS = {"establishments": "total_establishments_in_block", "floor_space": "total_space_in_block"}
ROW_LABELS = ["block_id", "census_year", "clue_small_area"]


def fill_suppressed(table: DataFrame, total: str) -> DataFrame:
    """``table`` with its null measures estimated, and a column ``estimates`` that lists them.

    What a row's total leaves over is split among its null measures in proportion to each one's sum over
    the table's rows of that census year, or equally where those sums are all zero. A measure stays null if
    the total is missing or less than the measures that are given. An estimate is exact if it is the row's
    only one. Measures become doubles.
    """
    measures = [c for c in table.columns if c not in (*ROW_LABELS, total)]
    column = {c: F.col(f"row.`{c}`") for c in table.columns}
    # one row for each census year
    weights = table.groupBy(F.col("census_year").alias("year")).agg(F.array(*[
        F.greatest(F.coalesce(F.sum(f"`{m}`"), F.lit(0)), F.lit(0)).cast("double") for m in measures]).alias("weights"))
    rows = table.select(F.struct("*").alias("row")).join(weights, column["census_year"].eqNullSafe(F.col("year")), "left")
    given = sum((F.coalesce(column[m], F.lit(0)) for m in measures), F.lit(0))
    missing = F.filter(F.array(*[
        F.struct(F.lit(m).alias("measure"), column[m].isNull().alias("missing"), F.get("weights", F.lit(k)).alias("weight"))
        for k, m in enumerate(measures)]), lambda m: m["missing"])
    rows = rows.select("row", (column[total] - given).cast("bigint").alias("remainder"), missing.alias("missing"))
    rows = rows.withColumn("weight", F.aggregate("missing", F.lit(0.0), lambda a, m: a + m["weight"]))
    part = lambda m: F.when(F.col("weight") > 0, m["weight"] / F.col("weight")).otherwise(1 / F.size("missing"))
    rows = rows.withColumn("estimates", F.transform("missing", lambda m: F.struct(
        m["measure"].alias("measure"), F.col("remainder").alias("remainder"),
        F.when(F.col("remainder") >= 0, F.col("remainder") * part(m)).alias("estimate"),
        F.coalesce((F.size("missing") == 1) & (F.col("remainder") >= 0), F.lit(False)).alias("is_exact"))))
    estimate = F.map_from_arrays("estimates.measure", "estimates.estimate")
    return rows.withColumn("estimate", estimate).select(*[
        F.coalesce(column[c].cast("double"), F.col("estimate")[c]).alias(c) if c in measures else column[c].alias(c)
        for c in table.columns], "estimates")


def census_suppression_repair_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stores both wide census tables with suppressed values filled in; returns a row for each of those values."""
    out = out_dir or product_path(spark, tables_dir, "census", "repaired")
    parts = []
    for name, total in TOTALS.items():
        repaired = table_store(fill_suppressed(read_table(spark, tables_dir, name), total), f"{out}/{name}")
        parts.append(repaired.select(F.lit(name).alias("table_name"), "block_id", "census_year", F.inline("estimates")))
    return reduce(DataFrame.unionByName, parts)


# --- reference SQL (DuckDB) ---------------------------------------------------------------

CENSUS_SUPPRESSION_REPAIR_SQL = """
WITH e AS (SELECT row_number() OVER () AS r, total_establishments_in_block AS total,
                  * EXCLUDE (clue_small_area, total_establishments_in_block) FROM establishments),
f AS (SELECT row_number() OVER () AS r, total_space_in_block AS total,
             * EXCLUDE (clue_small_area, total_space_in_block) FROM floor_space),
u AS (SELECT 'establishments' AS table_name, r, total, block_id, census_year, measure, v
      FROM e UNPIVOT INCLUDE NULLS (v FOR measure IN (COLUMNS(* EXCLUDE (r, total, block_id, census_year))))
      UNION ALL
      SELECT 'floor_space', r, total, block_id, census_year, measure, v
      FROM f UNPIVOT INCLUDE NULLS (v FOR measure IN (COLUMNS(* EXCLUDE (r, total, block_id, census_year))))),
w AS (SELECT *, greatest(coalesce(sum(v) OVER (PARTITION BY table_name, census_year, measure), 0), 0) AS weight,
             CAST(total - coalesce(sum(v) OVER (PARTITION BY table_name, r), 0) AS BIGINT) AS remainder FROM u),
n AS (SELECT *, count(*) OVER (PARTITION BY table_name, r) AS nulls, sum(weight) OVER (PARTITION BY table_name, r) AS weights
      FROM w WHERE v IS NULL)
SELECT table_name, block_id, census_year, measure, remainder,
       CASE WHEN remainder >= 0 THEN CASE WHEN weights > 0 THEN remainder * (weight / weights) ELSE remainder / nulls END END AS estimate,
       coalesce(nulls = 1 AND remainder >= 0, false) AS is_exact
FROM n
"""
