"""Pressure on kerbside parking by sensor area: overstays by month, and the busiest moment of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockstats.functions import ratio
from blockstats.plans.profiles import area_key, distinct_events
from blockstats.sources.tables import TURNOVER_COLUMNS, read_table

# What one task counts at a time, so that its memory stays the same however many events there are.
EVENTS_OF_A_TASK = 200_000


def area_overstay_trend(events: DataFrame) -> DataFrame:
    """Events, overstays and their shares per area and month; ``month_share`` is of all areas' overstays.

    Events without a verdict on their stay are left out. The month totals are a window over grouped rows.
    """
    judged = distinct_events(events.where(F.col("in_violation").isNotNull()), ["area", "arrival_time", "in_violation"])
    monthly = judged.groupBy(area_key().alias("area"), F.trunc("arrival_time", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if("in_violation").alias("overstays"))
    return monthly.select("*", ratio("overstays", "events").alias("overstay_share"),
                          ratio(F.col("overstays"), F.nullif(F.sum("overstays").over(Window.partitionBy("month")), F.lit(0)))
                          .alias("month_share"))


def area_peak_occupancy(events: DataFrame) -> DataFrame:
    """The most vehicles parked at once in each area and day, at the earliest arrival that reaches it.

    Arrivals and departures become steps of a count. Each day's steps are summed on their own, on top of
    what the days before left parked, so no task sorts more than one area's day at a time. The events are
    dealt out to more tasks as they grow in number, first by event and then by area and day.
    """
    tasks = max(events.sparkSession.sparkContext.defaultParallelism, events.count() // EVENTS_OF_A_TASK + 1)
    known = events.where(F.col("departure_time") > F.col("arrival_time")).select("event_id", "area", "arrival_time", "departure_time")
    stays = distinct_events(known.repartition(tasks, "event_id"), ["area", "arrival_time", "departure_time"]) \
        .withColumn("area", area_key())
    steps = stays.select("area", F.explode(F.array(
        F.struct(F.col("arrival_time").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("departure_time").alias("at"), F.lit(-1).alias("step")))).alias("s")) \
        .select("area", F.to_date("s.at").alias("date"), "s.*") \
        .where("area is not null and date is not null").repartition(tasks, "area", "date")
    moments = steps.groupBy("area", "date", "at").agg(
        F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("arrivals"))
    days = moments.groupBy("area", "date").agg(F.sum("step").alias("change"))
    earlier = F.sum("change").over(Window.partitionBy("area").orderBy("date").rowsBetween(Window.unboundedPreceding, -1))
    left_parked = days.select("area", "date", F.coalesce(earlier, F.lit(0)).alias("before"))
    parked = F.col("before") + F.sum("step").over(Window.partitionBy("area", "date").orderBy("at"))
    return moments.join(left_parked, ["area", "date"]).withColumn("parked", parked).where("arrivals > 0") \
        .groupBy("area", "date").agg(F.max("parked").alias("peak_parked"), F.min_by("at", F.struct(-F.col("parked"), "at")).alias("peak_time"))


def area_overstay_trend_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_overstay_trend(read_table(spark, tables_dir, "parking_turnover", TURNOVER_COLUMNS))


def area_peak_occupancy_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_peak_occupancy(read_table(spark, tables_dir, "parking_turnover", TURNOVER_COLUMNS))


# --- reference SQL (DuckDB) ---------------------------------------------------------------

AREA_OVERSTAY_TREND_SQL = r"""
WITH e AS (SELECT DISTINCT event_id, lower(regexp_replace(trim(area), ' +', ' ', 'g')) AS area, arrival_time, in_violation
           FROM parking_turnover WHERE in_violation IS NOT NULL),
m AS (SELECT area, CAST(date_trunc('month', arrival_time) AS DATE) AS month, count(*) AS events,
             count(*) FILTER (WHERE in_violation) AS overstays FROM e GROUP BY 1, 2)
SELECT *, overstays / events AS overstay_share,
       overstays / nullif(sum(overstays) OVER (PARTITION BY month), 0) AS month_share FROM m
"""

AREA_PEAK_OCCUPANCY_SQL = r"""
WITH e AS (SELECT DISTINCT event_id, lower(regexp_replace(trim(area), ' +', ' ', 'g')) AS area, arrival_time, departure_time
           FROM parking_turnover WHERE departure_time > arrival_time),
s AS (SELECT area, arrival_time AS moment, 1 AS step FROM e UNION ALL SELECT area, departure_time, -1 FROM e),
r AS (SELECT DISTINCT area, moment, CAST(sum(step) OVER (PARTITION BY area ORDER BY moment) AS BIGINT) AS parked FROM s)
SELECT area, CAST(moment AS DATE) AS date, max(parked) AS peak_parked, arg_min(moment, (-parked, moment)) AS peak_time
FROM r WHERE (area, moment) IN (SELECT area, arrival_time FROM e) GROUP BY 1, 2
"""
