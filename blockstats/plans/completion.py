"""How long building projects take to complete, from the monitor's dated copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockstats.functions import recode_zone
from blockstats.sources.tables import read_table


def completion_times(developments: DataFrame) -> DataFrame:
    """(development_key, zone, days, completed) of every project whose application the monitor saw.

    Such a project is missing from the earliest copy and starts as ``APPLIED``. ``days`` run from its first
    copy to the first that has it completed, or else to the last that has it at all. Of rows that repeat
    a project within a copy, the one with the smallest ``source_row`` counts.
    """
    copies = developments.groupBy("development_key", "snapshot").agg(
        F.min_by(F.struct("status", "clue_small_area"), "source_row").alias("row"))
    projects = copies.groupBy("development_key").agg(
        F.min("snapshot").alias("first"), F.max("snapshot").alias("last"), F.min_by("row", "snapshot").alias("row"),
        F.min(F.when(F.col("row.status") == "COMPLETED", F.col("snapshot"))).alias("done"))
    earliest = developments.agg(F.min("snapshot")).scalar()
    day = lambda c: F.to_date(c, "yyMMdd")
    return projects.where((F.col("first") > earliest) & (F.col("row.status") == "APPLIED")).select(
        "development_key", recode_zone("row.clue_small_area").alias("zone"),
        F.date_diff(day(F.coalesce("done", "last")), day("first")).alias("days"),
        F.col("done").isNotNull().alias("completed")).where("zone is not null")


def completion_time_curve(developments: DataFrame) -> DataFrame:
    """Per zone, the share of projects still open after each length of time at which some complete.

    A product-limit estimate: projects that were withdrawn or are unfinished count as at risk for as long
    as they were seen. The windows run over one row for each zone and length of time.
    """
    lengths = completion_times(developments).groupBy("zone", "days").agg(
        F.count(F.lit(1)).alias("ended"), F.count_if("completed").alias("completed"))
    by_days = Window.partitionBy("zone").orderBy("days")
    at_risk = lengths.select("zone", "days", F.sum("ended").over(
        by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("at_risk"), "completed")
    still_open = F.product(1 - F.col("completed") / F.col("at_risk")).over(
        by_days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return at_risk.where("completed > 0").withColumn("share_open", still_open)


def completion_time_curve_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return completion_time_curve(read_table(spark, tables_dir, "developments"))


# --- reference SQL (DuckDB) ---------------------------------------------------------------

COMPLETION_TIME_CURVE_SQL = """
WITH r AS (SELECT * FROM developments
           QUALIFY row_number() OVER (PARTITION BY snapshot, development_key ORDER BY source_row) = 1),
p AS (SELECT development_key, min(snapshot) AS first, max(snapshot) AS last,
             min(snapshot) FILTER (WHERE status = 'COMPLETED') AS done FROM r GROUP BY development_key),
t AS (SELECT CASE clue_small_area WHEN 'Melbourne (CBD)' THEN 'CBD' WHEN 'Docklands' THEN 'Docklands' ELSE 'Elsewhere' END AS zone,
             CAST(date_diff('day', strptime(first, '%y%m%d'), strptime(coalesce(done, last), '%y%m%d')) AS INTEGER) AS days,
             done IS NOT NULL AS completed
      FROM p JOIN r ON r.development_key IS NOT DISTINCT FROM p.development_key AND r.snapshot = p.first
      WHERE status = 'APPLIED' AND clue_small_area IS NOT NULL AND first > (SELECT min(snapshot) FROM developments)),
d AS (SELECT DISTINCT zone, days FROM t WHERE completed),
c AS (SELECT d.zone, d.days, count(*) AS at_risk, count(*) FILTER (WHERE t.days = d.days AND completed) AS completed
      FROM d JOIN t ON t.zone = d.zone AND t.days >= d.days GROUP BY d.zone, d.days)
SELECT *, product(1 - completed / at_risk) OVER (PARTITION BY zone ORDER BY days) AS share_open FROM c
"""
