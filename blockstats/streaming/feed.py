"""Streaming products of the parking sensor feed.

Repeated deliveries are dropped with streaming deduplication on ``event_id``. No watermark is
set, because a copy may arrive any time later; the state is kept in the RocksDB state store,
off the JVM heap, and grows with the number of distinct events. Aggregates run in update mode:
each micro-batch emits the new totals of the groups it touched, which a ``foreachBatch`` sink
merges into a versioned table (see ``versioned``), so restarts are exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockstats.operators.profiles import HOURS_PER_WEEK, cells_to_matrix
from blockstats.plans.profiles import cluster_count, default_medoids, feed_problems
from blockstats.session import product_path
from blockstats.sources.tables import TURNOVER_COLUMNS
from blockstats.streaming.versioned import (
    VersionedTable,
    file_stream,
    replace_by_key,
    run_to_completion,
    schema_of,
    stored_once,
)

FEED = "parking_turnover"
# Lateness after which a week's count is marked final (the feed's stated delivery delay).
WEEK_FINAL_AFTER_DAYS = 30


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return file_stream(spark, folder, FEED, schema_of(spark, folder, FEED))


def _paths(spark: SparkSession, folder: str, name: str, out_dir: str | None) -> tuple[str, str]:
    base = out_dir or product_path(spark, folder, "streams", name)
    return f"{base}/output", f"{base}/checkpoint"


def stream_event_dedup(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each event once, appended to a Parquet sink whose commit log makes restarts exactly-once."""
    out, ck = _paths(spark, folder, "event_dedup", out_dir)
    events = _feed(spark, folder).select(*TURNOVER_COLUMNS).dropDuplicates(["event_id"])
    run_to_completion(events.writeStream.format("parquet").option("path", out).outputMode("append"), ck)
    return spark.read.parquet(out).select(*TURNOVER_COLUMNS)


def stream_sensor_feed_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each event once, validated as it arrives: one sink partitioned into valid and quarantine."""
    out, ck = _paths(spark, folder, "sensor_feed_ingest", out_dir)
    events = _feed(spark, folder).select(*TURNOVER_COLUMNS).dropDuplicates(["event_id"])
    tagged = events.withColumn("problems", feed_problems()).withColumn(
        "status", F.when(F.size("problems") == 0, F.lit("valid")).otherwise(F.lit("quarantine")))
    run_to_completion(tagged.writeStream.format("parquet").option("path", out).partitionBy("status")
                      .outputMode("append"), ck)
    return spark.read.parquet(out).where(F.col("status") == "valid").select(*TURNOVER_COLUMNS)


def _cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    events = _feed(spark, folder).select("event_id", "marker_year", "whour")
    valid = events.where(F.col("marker_year").isNotNull() & F.col("whour").between(0, HOURS_PER_WEEK - 1)) \
        .dropDuplicates(["event_id"])
    return valid.groupBy("marker_year", "whour").agg(F.count(F.lit(1)).alias("n"))


def _maintain_cells(spark: SparkSession, folder: str, name: str, out_dir: str | None, after=None) -> VersionedTable:
    out, ck = _paths(spark, folder, name, out_dir)
    cells = VersionedTable(spark, f"{out}/cells")

    def merge(batch: DataFrame, batch_id: int) -> None:
        cells.apply(batch_id, lambda cur: replace_by_key(cur, batch, ["marker_year", "whour"]))
        if after is not None:
            after(cells, batch_id)

    run_to_completion(_cell_counts(spark, folder).writeStream.outputMode("update").foreachBatch(stored_once(merge)), ck)
    return cells


def stream_count_matrix(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Hour-of-week profiles kept current: cell counts upserted per micro-batch."""
    cells = _maintain_cells(spark, folder, "count_matrix", out_dir)
    latest = cells.latest()
    return cells_to_matrix(latest) if latest is not None else spark.createDataFrame([], "marker_year string, profile array<bigint>")


def stream_cluster_count(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per-type hourly means kept current with the default medoids (the six smallest marker-years).

    After each batch's cells are merged, memberships follow the profiles' current counts and
    the per-type table is rewritten as its own version.
    """
    out, _ = _paths(spark, folder, "cluster_count", out_dir)
    summary = VersionedTable(spark, f"{out}/cluster_count")

    def refresh(cells: VersionedTable, batch_id: int) -> None:
        profiles = cells_to_matrix(cells.latest())
        medoids = default_medoids(profiles)
        summary.commit(batch_id, cluster_count(profiles, medoids))

    _maintain_cells(spark, folder, "cluster_count", out_dir, after=refresh)
    latest = summary.latest()
    if latest is None:
        return spark.createDataFrame([], "whour int, cluster int, cluster_number string, prob double, n_members bigint")
    return latest


def stream_weekly_marker_counts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Distinct valid events per marker-year and calendar week (Monday start), late events included.

    No watermark drops anything; each stored row carries ``final``, true once the newest event
    seen is more than ``WEEK_FINAL_AFTER_DAYS`` past the week's end.
    """
    out, ck = _paths(spark, folder, "weekly_marker_counts", out_dir)
    table = VersionedTable(spark, f"{out}/weeks")
    events = _feed(spark, folder).select("event_id", "marker_year", "whour", "arrival_time")
    valid = events.where(F.col("marker_year").isNotNull() & F.col("whour").between(0, HOURS_PER_WEEK - 1)) \
        .dropDuplicates(["event_id"])
    week = F.date_sub(F.to_date("arrival_time"), F.weekday("arrival_time"))
    counts = valid.groupBy("marker_year", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("events"), F.max("arrival_time").alias("_newest"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        def update(cur):
            merged = replace_by_key(cur.drop("final") if cur is not None else None, batch, ["marker_year", "week_start"])
            newest = merged.select(F.max("_newest")).scalar()
            cutoff = F.date_add(F.col("week_start"), 7 + WEEK_FINAL_AFTER_DAYS)
            return merged.withColumn("final", F.to_date(newest) > cutoff)
        table.apply(batch_id, update)

    run_to_completion(counts.writeStream.outputMode("update").foreachBatch(stored_once(merge)), ck)
    latest = table.latest()
    if latest is None:
        return spark.createDataFrame([], "marker_year string, week_start date, events bigint")
    return latest.select("marker_year", "week_start", "events")


# --- reference SQL (DuckDB) ---------------------------------------------------------------

STREAM_WEEKLY_MARKER_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT event_id, marker_year, whour, arrival_time FROM parking_turnover
           WHERE marker_year IS NOT NULL AND whour BETWEEN 0 AND 167)
SELECT marker_year, CAST(CAST(arrival_time AS DATE) - CAST(isodow(arrival_time) - 1 AS INTEGER) AS DATE) AS week_start,
       count(*) AS events
FROM e GROUP BY 1, 2
"""
