"""Weekly usage profiles: sensor events to hour-of-week profiles, usage types and smoothed intensity.

Events are deduplicated on ``event_id`` (one shuffle), reduced to per-(marker-year, hour)
cells with partial aggregation, and folded into one 168-count profile per marker-year.
Profiles are clustered with k-medoids under Manhattan distance; the per-type hourly means
and a penalised cyclic spline per type summarise them. The spline is fitted from per-(type,
hour) sufficient statistics, so each type's solve sees at most 168 rows however many events
there are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockstats.functions import cluster_label, error_band, ratio
from blockstats.operators.kmedoids import KMedoidsResult, kmedoids_fit, sampled_candidates
from blockstats.operators.profiles import (
    HOURS_PER_WEEK,
    assign_to_medoids,
    count_matrix,
    distinct_events,
    matrix_to_long,
    nearest_medoid,
)
from blockstats.operators.spline import fit_cyclic
from blockstats.session import materialize, ship_package, product_path
from blockstats.sources.store import table_store
from blockstats.sources.tables import TURNOVER_COLUMNS, read_table

K_TYPES = 6
# Knot intervals of the weekly spline: knots every 16.8 hours.
SPLINE_INTERVALS = 10
# Candidate cap of the sampled clustering.
SAMPLED_CANDIDATES = 256


# --- feed validation -----------------------------------------------------------------------

def feed_problems():
    """Array of the reasons an event is invalid (empty when valid), in ascending order."""
    hour_of_week = F.weekday("arrival_time") * 24 + F.hour("arrival_time")
    checks = [
        ("bad_hour", F.col("whour").isNull() | ~F.col("whour").between(0, HOURS_PER_WEEK - 1)),
        ("departure_before_arrival", F.col("departure_time") < F.col("arrival_time")),
        ("hour_mismatch", F.col("whour").isNotNull() & (F.col("whour") != hour_of_week)),
        ("missing_marker", F.col("marker_year").isNull()),
    ]
    return F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
                    lambda x: x.isNotNull())


def sensor_feed_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deduplicates and validates the feed in one pass and stores it split by status.

    The stored table is partitioned by ``status`` (``valid`` or ``quarantine``); quarantined
    events keep their reasons. Returns the valid events with their source columns.
    """
    events = read_table(spark, tables_dir, "parking_turnover")
    tagged = events.select(*TURNOVER_COLUMNS).distinct()
    tagged = tagged.withColumn("problems", feed_problems()).withColumn(
        "status", F.when(F.size("problems") == 0, F.lit("valid")).otherwise(F.lit("quarantine")))
    out = out_dir or product_path(spark, tables_dir, "sensor_feed")
    tagged.write.mode("overwrite").partitionBy("status").parquet(out)
    stored = spark.read.parquet(out)
    return stored.where(F.col("status") == "valid").select(*TURNOVER_COLUMNS)


# --- profiles and medoids --------------------------------------------------------------------

def turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "parking_turnover", ["event_id", "marker_year", "whour", "count"])


def profiles_from_tables(spark: SparkSession, tables_dir: str, weight: str | None = None) -> DataFrame:
    return count_matrix(turnover(spark, tables_dir), weight=weight)


def default_medoids(profiles: DataFrame, k: int = K_TYPES) -> list[tuple[str, list[int]]]:
    """The ``k`` profiles with the smallest marker_year (code-point order), numbered in that order."""
    rows = profiles.orderBy("marker_year").limit(k).collect()
    return [(r["marker_year"], list(r["profile"])) for r in rows]


def medoid_table(spark: SparkSession, medoids: Sequence[tuple[str, list[int]]]) -> DataFrame:
    return spark.createDataFrame(
        [(i, mid) for i, (mid, _) in enumerate(medoids, start=1)], "cluster_number int, medoid_marker_year string")


def kmedoids_assign(profiles: DataFrame, medoids: Sequence[tuple[str, list[int]]]) -> DataFrame:
    """Membership: each profile's nearest medoid (ties to the smaller number) and its distance."""
    return assign_to_medoids(profiles, [m for _, m in medoids])


def kmedoids_cost(profiles: DataFrame, medoids: Sequence[tuple[str, list[int]]]) -> DataFrame:
    """Members and summed distance per cluster, with the total on every row."""
    spark = profiles.sparkSession
    assigned = kmedoids_assign(profiles, medoids)
    per = assigned.groupBy("cluster_number").agg(F.count(F.lit(1)).alias("members"),
                                                  F.sum("distance").alias("cost"))
    total = assigned.select(F.coalesce(F.sum("distance"), F.lit(0).cast("bigint"))).scalar()
    return medoid_table(spark, medoids).join(per, "cluster_number", "left").select(
        "cluster_number", "medoid_marker_year",
        F.coalesce("members", F.lit(0).cast("bigint")).alias("members"),
        F.coalesce("cost", F.lit(0).cast("bigint")).alias("cost"),
        total.alias("total_cost"))


Medoids = Sequence[tuple[str, list[int]]]


def labelled_hours(profiles: DataFrame, medoids: Medoids) -> DataFrame:
    """(cluster, whour, n): every profile's hours under the number of its nearest medoid."""
    nearest = nearest_medoid(F.col("profile"), [m for _, m in medoids])["number"]
    return profiles.select(nearest.cast("int").alias("cluster"), "profile") \
        .select("cluster", F.posexplode("profile").alias("whour", "n"))


def cluster_count(profiles: DataFrame, medoids: Medoids) -> DataFrame:
    """Mean count per hour of week and cluster, with the cluster size and a legend label."""
    g = labelled_hours(profiles, medoids).groupBy("whour", "cluster").agg(
        F.avg("n").alias("prob"), F.count(F.lit(1)).alias("n_members"))
    return g.select("whour", "cluster", cluster_label("cluster", "n_members").alias("cluster_number"),
                    "prob", "n_members")


def marker_cluster_transitions(labels: DataFrame) -> DataFrame:
    """Whether a bay marker's usage type changes from one year to the next."""
    split = labels.select(
        F.regexp_extract("marker_year", r"^(.*)_([^_]*)$", 1).alias("street_marker"),
        F.regexp_extract("marker_year", r"^(.*)_([^_]*)$", 2).try_cast("int").alias("year"),
        "cluster_number",
    ).where(F.col("year").isNotNull())
    a = split.alias("a")
    b = split.alias("b")
    joined = a.join(b, (F.col("a.street_marker") == F.col("b.street_marker")) &
                    (F.col("b.year") == F.col("a.year") + 1), "inner")
    return joined.select(
        F.col("a.street_marker").alias("street_marker"), F.col("a.year").alias("year"),
        F.col("a.cluster_number").alias("cluster_from"), F.col("b.cluster_number").alias("cluster_to"),
        (F.col("a.cluster_number") != F.col("b.cluster_number")).alias("changed"))


def fitted_medoids(result: KMedoidsResult) -> list[tuple[str, list[int]]]:
    return list(zip(result.medoid_ids, result.medoid_profiles))


def kmedoids_summary(profiles: DataFrame, medoids: Sequence[tuple[str, list[int]]]) -> DataFrame:
    """(cluster_number, medoid_marker_year, members, total_cost) for fitted medoids."""
    return kmedoids_cost(profiles, medoids).select("cluster_number", "medoid_marker_year", "members", "total_cost")


# --- area-level usage ------------------------------------------------------------------------

def area_key(c: str = "area"):
    """Sensor area name compared without case or spacing variants."""
    return F.lower(F.regexp_replace(F.trim(F.col(c)), r"\s+", " "))


def area_hourly_occupancy(events: DataFrame, period: int = HOURS_PER_WEEK) -> DataFrame:
    """Weekly usage profile of each sensor area: for every hour of the week, the distinct valid
    events, their mean per marker-year of the area, the mean dwell in minutes (events with a
    departure not before the arrival) and the share of events flagged as overstays.

    Valid events are those a marker profile counts (marker-year present, hour in range) with an
    area. Cells are partial aggregates on (area, hour), so a hot marker or area is combined
    map-side before the shuffle; every area gets all ``period`` hours, zeros included, from a
    generated hour list joined to the cells (both sides are areas x hours).
    """
    valid = distinct_events(
        events.where(F.col("marker_year").isNotNull() & F.col("whour").between(0, period - 1)
                     & F.col("area").isNotNull()),
        ["marker_year", "whour", "arrival_time", "departure_time", "in_violation", "area"],
    ).select(area_key().alias("area"), "marker_year", "whour", "arrival_time", "departure_time", "in_violation")
    dwell = F.timestamp_diff("MICROSECOND", F.col("arrival_time"), F.col("departure_time")) / F.lit(60_000_000.0)
    cells = valid.groupBy("area", "whour").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg(F.when(F.col("departure_time") >= F.col("arrival_time"), dwell)).alias("mean_dwell_minutes"),
        F.avg(F.col("in_violation").cast("double")).alias("violation_share"))
    areas = valid.groupBy("area").agg(F.count_distinct("marker_year").alias("markers"))
    hours = areas.select("area", "markers", F.explode(F.sequence(F.lit(0), F.lit(period - 1))).alias("whour"))
    return hours.join(cells, ["area", "whour"], "left").select(
        "area", F.col("whour").cast("int").alias("whour"), "markers",
        F.coalesce("events", F.lit(0).cast("bigint")).alias("events"),
        ratio(F.coalesce("events", F.lit(0).cast("bigint")), "markers").alias("mean_events_per_marker"),
        "mean_dwell_minutes", "violation_share")


def area_hourly_occupancy_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_hourly_occupancy(read_table(spark, tables_dir, "parking_turnover", TURNOVER_COLUMNS))


# --- cyclic smoothing ------------------------------------------------------------------------

def hour_statistics(profiles: DataFrame, medoids: Medoids) -> DataFrame:
    """(cluster, whour, rows, sum_y, sum_y2) over every member profile's hours, zeros included."""
    return labelled_hours(profiles, medoids).groupBy("cluster", "whour").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("n").cast("double").alias("sum_y"),
        F.sum(F.col("n") * F.col("n")).cast("double").alias("sum_y2"))


FIT_SCHEMA = ("cluster int, n double, lambda double, edf double, rss double, gcv double, "
              "coefficients array<double>")
INTENSITY_SCHEMA = ("whour int, intensity double, se double, cluster_number string, hi double, lo double, "
                    "zero double, cluster int")


def _fit_group(pdf: pd.DataFrame, n_intervals: int) -> tuple:
    return fit_cyclic(pdf["whour"].to_numpy(float), pdf["rows"].to_numpy(float), pdf["sum_y"].to_numpy(float),
                      pdf["sum_y2"].to_numpy(float), n_intervals=n_intervals, period=float(HOURS_PER_WEEK))


def cyclic_smooth_fit(stats: DataFrame, n_intervals: int = SPLINE_INTERVALS) -> DataFrame:
    """One fitted spline per cluster: smoothing parameter, effective degrees of freedom, coefficients."""
    ship_package(stats.sparkSession)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        m = _fit_group(pdf, n_intervals)
        return pd.DataFrame({"cluster": [int(pdf["cluster"].iloc[0])], "n": [m.n], "lambda": [m.lam],
                             "edf": [m.edf], "rss": [m.rss], "gcv": [m.gcv],
                             "coefficients": [m.coefficients.tolist()]})

    return stats.groupBy("cluster").applyInPandas(fit, FIT_SCHEMA)


def cyclic_smooth_predict(stats: DataFrame, n_intervals: int = SPLINE_INTERVALS,
                          hours: int = HOURS_PER_WEEK) -> DataFrame:
    """Smoothed intensity with standard errors at hours ``0..hours-1`` for each cluster."""
    ship_package(stats.sparkSession)

    def predict(pdf: pd.DataFrame) -> pd.DataFrame:
        m = _fit_group(pdf, n_intervals)
        grid = np.arange(hours, dtype=float)
        fit, se = m.predict(grid)
        c = int(pdf["cluster"].iloc[0])
        return pd.DataFrame({"cluster": np.full(hours, c, dtype=np.int32), "whour": grid.astype(np.int32),
                             "intensity": fit, "se": se})

    return stats.groupBy("cluster").applyInPandas(predict, "cluster int, whour int, intensity double, se double")


def cluster_intensity(stats: DataFrame, n_intervals: int = SPLINE_INTERVALS) -> DataFrame:
    """The figure's smoothed weekly intensity per cluster with a two-standard-error band."""
    pred = cyclic_smooth_predict(stats, n_intervals)
    hi, lo = error_band("intensity", "se", 2.0)
    return pred.select("whour", "intensity", "se", cluster_label("cluster").alias("cluster_number"),
                       hi.alias("hi"), lo.alias("lo"), F.lit(0.0).alias("zero"), "cluster")


# --- jobs over a folder of tables ---------------------------------------------------------

def count_matrix_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles_from_tables(spark, tables_dir)


def weighted_count_matrix_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles_from_tables(spark, tables_dir, weight="count")


def matrix_to_long_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matrix_to_long(profiles_from_tables(spark, tables_dir))


def _profiles_and_medoids(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, Medoids]:
    profiles = materialize(profiles_from_tables(spark, tables_dir))
    return profiles, default_medoids(profiles)


def kmedoids_assign_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership under the default medoids, stored as a typed table."""
    profiles, medoids = _profiles_and_medoids(spark, tables_dir)
    return table_store(kmedoids_assign(profiles, medoids), product_path(spark, tables_dir, "profiles", "cluster_marker"))


def kmedoids_cost_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    profiles, medoids = _profiles_and_medoids(spark, tables_dir)
    return kmedoids_cost(profiles, medoids)


def cluster_count_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    profiles, medoids = _profiles_and_medoids(spark, tables_dir)
    return table_store(cluster_count(profiles, medoids), product_path(spark, tables_dir, "profiles", "cluster_count"))


def marker_cluster_transitions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marker_cluster_transitions(kmedoids_assign(*_profiles_and_medoids(spark, tables_dir)))


def cyclic_smooth_fit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    profiles, medoids = _profiles_and_medoids(spark, tables_dir)
    return cyclic_smooth_fit(hour_statistics(profiles, medoids))


def cluster_intensity_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    profiles, medoids = _profiles_and_medoids(spark, tables_dir)
    return table_store(cluster_intensity(hour_statistics(profiles, medoids)),
                       product_path(spark, tables_dir, "profiles", "cluster_intensity"))


def kmedoids_fit_from_tables(spark: SparkSession, tables_dir: str, k: int = K_TYPES) -> DataFrame:
    """Six medoids by exact PAM; profiles and medoids stored as typed tables."""
    profiles = table_store(profiles_from_tables(spark, tables_dir), product_path(spark, tables_dir, "profiles", "profiles"))
    result = kmedoids_fit(profiles, k)
    medoids = fitted_medoids(result)
    table_store(spark.createDataFrame([(i, mid, prof) for i, (mid, prof) in enumerate(medoids, start=1)],
                                      "cluster_number int, medoid_marker_year string, profile array<bigint>"),
                product_path(spark, tables_dir, "profiles", "medoids"))
    return kmedoids_summary(profiles, medoids)


def kmedoids_fit_sampled_from_tables(spark: SparkSession, tables_dir: str, k: int = K_TYPES,
                                     limit: int = SAMPLED_CANDIDATES) -> DataFrame:
    """Six medoids searched among a bounded hash-sampled candidate set; costs over every profile."""
    profiles = materialize(profiles_from_tables(spark, tables_dir))
    result = kmedoids_fit(profiles, k, candidates=sampled_candidates(profiles, limit))
    return kmedoids_summary(profiles, fitted_medoids(result))


def profile_cluster_predict_from_tables(spark: SparkSession, tables_dir: str, k: int = K_TYPES) -> DataFrame:
    """Learns the types from the earlier years' profiles and assigns the last year's to them.

    Medoids are searched in a bounded sample of candidates, at costs over every earlier profile. A
    profile whose year cannot be read is not learned from, and is assigned like the last year's.
    """
    profiles = materialize(profiles_from_tables(spark, tables_dir).withColumn(
        "year", F.regexp_extract("marker_year", r"_([^_]*)$", 1).try_cast("int")))
    last = profiles.select(F.max("year")).first()[0]
    train = profiles.where(F.col("year") < last)
    train = train.select("marker_year", "profile")
    result = kmedoids_fit(train, k, candidates=sampled_candidates(train, SAMPLED_CANDIDATES))
    medoids = fitted_medoids(result)
    later = profiles.where((F.col("year") == last) | F.col("year").isNull())
    assigned = kmedoids_assign(later.select("marker_year", "profile"), medoids)
    return assigned.join(medoid_table(spark, medoids), "cluster_number").select(
        "marker_year", "cluster_number", "medoid_marker_year", "distance")


def profile_clustering_run(spark: SparkSession, tables_dir: str, k: int = K_TYPES,
                           out_dir: str | None = None) -> DataFrame:
    """The whole profile job: profiles, fitted medoids, membership, hourly means and intensity, all stored."""
    out = out_dir or product_path(spark, tables_dir, "profile_run")
    profiles = table_store(profiles_from_tables(spark, tables_dir), f"{out}/profiles")
    medoids = fitted_medoids(kmedoids_fit(profiles, k, candidates=sampled_candidates(profiles, SAMPLED_CANDIDATES)))
    table_store(spark.createDataFrame([(i, mid, prof) for i, (mid, prof) in enumerate(medoids, start=1)],
                                      "cluster_number int, medoid_marker_year string, profile array<bigint>"),
                f"{out}/medoids")
    table_store(kmedoids_assign(profiles, medoids), f"{out}/cluster_marker")
    table_store(cluster_count(profiles, medoids), f"{out}/cluster_count")
    return table_store(cluster_intensity(hour_statistics(profiles, medoids)), f"{out}/cluster_intensity")


# --- reference SQL (DuckDB) ---------------------------------------------------------------

def _cells_sql(weighted: bool) -> str:
    value = "CAST(sum(coalesce(count, 0)) AS BIGINT)" if weighted else "CAST(count(*) AS BIGINT)"
    return f"""
    e AS (SELECT DISTINCT event_id, marker_year, whour, count FROM parking_turnover
          WHERE marker_year IS NOT NULL AND whour BETWEEN 0 AND 167),
    c AS (SELECT marker_year, whour, {value} AS n FROM e GROUP BY marker_year, whour),
    k AS (SELECT DISTINCT marker_year FROM c),
    h AS (SELECT CAST(range AS INTEGER) AS whour FROM range(168)),
    cells AS (SELECT k.marker_year, h.whour, CAST(coalesce(c.n, 0) AS BIGINT) AS n
              FROM k CROSS JOIN h LEFT JOIN c ON c.marker_year = k.marker_year AND c.whour = h.whour)"""


COUNT_MATRIX_SQL = f"""WITH {_cells_sql(False)}
SELECT marker_year, list(n ORDER BY whour) AS profile FROM cells GROUP BY marker_year"""

WEIGHTED_COUNT_MATRIX_SQL = f"""WITH {_cells_sql(True)}
SELECT marker_year, list(n ORDER BY whour) AS profile FROM cells GROUP BY marker_year"""

MATRIX_TO_LONG_SQL = f"""WITH {_cells_sql(False)}
SELECT marker_year, whour, n FROM cells"""

_ASSIGN_CTES = f"""{_cells_sql(False)},
    m AS (SELECT marker_year AS medoid, CAST(row_number() OVER (ORDER BY marker_year) AS INTEGER) AS number
          FROM k ORDER BY marker_year LIMIT 6),
    mp AS (SELECT m.number, cells.whour, cells.n FROM m JOIN cells ON cells.marker_year = m.medoid),
    d AS (SELECT cells.marker_year, mp.number, CAST(sum(abs(cells.n - mp.n)) AS BIGINT) AS distance
          FROM cells JOIN mp ON cells.whour = mp.whour GROUP BY cells.marker_year, mp.number),
    a AS (SELECT marker_year, number AS cluster_number, distance FROM (
            SELECT *, row_number() OVER (PARTITION BY marker_year ORDER BY distance, number) AS rn FROM d) r
          WHERE rn = 1)"""

KMEDOIDS_ASSIGN_SQL = f"""WITH {_ASSIGN_CTES}
SELECT marker_year, cluster_number, distance FROM a"""

KMEDOIDS_COST_SQL = f"""WITH {_ASSIGN_CTES},
    per AS (SELECT cluster_number, count(*) AS members, CAST(sum(distance) AS BIGINT) AS cost FROM a
            GROUP BY cluster_number)
SELECT m.number AS cluster_number, m.medoid AS medoid_marker_year,
       CAST(coalesce(per.members, 0) AS BIGINT) AS members, CAST(coalesce(per.cost, 0) AS BIGINT) AS cost,
       CAST((SELECT sum(distance) FROM a) AS BIGINT) AS total_cost
FROM m LEFT JOIN per ON per.cluster_number = m.number"""

CLUSTER_COUNT_SQL = f"""WITH {_ASSIGN_CTES},
    g AS (SELECT cells.whour, a.cluster_number AS cluster, avg(cells.n) AS prob, count(*) AS n_members
          FROM cells JOIN a ON a.marker_year = cells.marker_year GROUP BY cells.whour, a.cluster_number)
SELECT whour, cluster, 'Type ' || CAST(cluster AS VARCHAR) || ' (' || CAST(n_members AS VARCHAR) || ')'
           AS cluster_number, prob, n_members
FROM g"""

MARKER_CLUSTER_TRANSITIONS_SQL = f"""WITH {_ASSIGN_CTES},
    s AS (SELECT regexp_extract(marker_year, '^(.*)_([^_]*)$', 1) AS street_marker,
                 TRY_CAST(regexp_extract(marker_year, '^(.*)_([^_]*)$', 2) AS INTEGER) AS year, cluster_number
          FROM a)
SELECT x.street_marker, x.year, x.cluster_number AS cluster_from, y.cluster_number AS cluster_to,
       x.cluster_number <> y.cluster_number AS changed
FROM s x JOIN s y ON x.street_marker = y.street_marker AND y.year = x.year + 1
WHERE x.year IS NOT NULL"""

SENSOR_FEED_INGEST_SQL = """
SELECT DISTINCT event_id, street_marker, marker_year, whour, count, arrival_time, departure_time, in_violation,
       area, sign
FROM parking_turnover
WHERE marker_year IS NOT NULL AND whour BETWEEN 0 AND 167
  AND whour = (isodow(arrival_time) - 1) * 24 + hour(arrival_time)
  AND (departure_time IS NULL OR departure_time >= arrival_time)
"""

STREAM_EVENT_DEDUP_SQL = """
SELECT DISTINCT event_id, street_marker, marker_year, whour, count, arrival_time, departure_time, in_violation,
       area, sign
FROM parking_turnover
"""

AREA_HOURLY_OCCUPANCY_SQL = r"""
WITH v AS (
  SELECT DISTINCT event_id, lower(regexp_replace(trim(area), '\s+', ' ', 'g')) AS area, marker_year, whour,
         arrival_time, departure_time, in_violation
  FROM (SELECT DISTINCT event_id, marker_year, whour, arrival_time, departure_time, in_violation, area
        FROM parking_turnover
        WHERE marker_year IS NOT NULL AND whour BETWEEN 0 AND 167 AND area IS NOT NULL) e),
a AS (SELECT area, count(DISTINCT marker_year) AS markers FROM v GROUP BY area),
c AS (SELECT area, whour, count(*) AS events,
             avg(CASE WHEN departure_time >= arrival_time
                      THEN (epoch_us(departure_time) - epoch_us(arrival_time)) / 60000000.0 END) AS mean_dwell_minutes,
             avg(CAST(in_violation AS DOUBLE)) AS violation_share
      FROM v GROUP BY area, whour),
h AS (SELECT a.area, a.markers, CAST(r.range AS INTEGER) AS whour FROM a, range(168) r)
SELECT h.area, h.whour, h.markers, coalesce(c.events, 0) AS events,
       CAST(coalesce(c.events, 0) AS DOUBLE) / h.markers AS mean_events_per_marker,
       c.mean_dwell_minutes, c.violation_share
FROM h LEFT JOIN c ON h.area = c.area AND h.whour = c.whour
"""
