"""Audit of recorded blocks: is a project in the census block that the monitor names for it?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockstats.operators.containment import containing_areas
from blockstats.plans.developments import DEFAULT_SNAPSHOT, snapshot_rows
from blockstats.plans.layers import block_number
from blockstats.sources.tables import read_table


def project_block_audit(developments: DataFrame, blocks: DataFrame) -> DataFrame:
    """Locates every project in the block polygons and compares that block with the recorded one.

    Coordinates are compared as stored. Where several blocks hold a point, the recorded one is taken if it
    is among them, else the first by id. The outcome is ``match``, ``mismatch`` (also if either number is
    missing), ``outside`` or ``no_coordinates``.
    """
    points = developments.select(F.col("longitude").alias("x"), F.col("latitude").alias("y"))
    located = containing_areas(points, blocks, "block_id")
    joined = developments.join(located, (F.col("longitude") == F.col("x")) & (F.col("latitude") == F.col("y")), "left")

    def recorded(block):
        return F.coalesce(block_number(block) == F.col("clue_block"), F.lit(False))

    found = F.coalesce(F.get(F.filter("areas", recorded), F.lit(0)), F.get("areas", F.lit(0)))
    outcome = F.when(F.col("longitude").isNull() | F.col("latitude").isNull(), "no_coordinates") \
        .when(F.col("located_block").isNull(), "outside") \
        .when(recorded(F.col("located_block")), "match").otherwise("mismatch")
    return joined.withColumn("located_block", found).select(
        "source_row", "development_key", "clue_block", "located_block", outcome.alias("outcome"))


def project_block_audit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    developments = snapshot_rows(read_table(spark, tables_dir, "developments"), DEFAULT_SNAPSHOT)
    return project_block_audit(developments, read_table(spark, tables_dir, "clue_blocks"))
