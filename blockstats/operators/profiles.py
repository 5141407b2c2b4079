"""Hour-of-week usage profiles and Manhattan distances to medoids.

A profile is one row per entity (a marker-year) with a fixed-length ``array<bigint>`` of
counts, one per hour of the week. Building it takes one shuffle on ``event_id`` to drop
repeated deliveries, then a partial aggregate per (entity, hour): map-side combining turns
even a marker-year holding a large share of all events into at most ``period`` cells per
task before the shuffle, and the final per-entity collect is bounded by ``period`` entries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOURS_PER_WEEK = 168


def valid_slots(events: DataFrame, entity: str = "marker_year", slot: str = "whour",
                period: int = HOURS_PER_WEEK) -> DataFrame:
    """Events with an entity and an hour in ``0..period-1``."""
    return events.where(F.col(entity).isNotNull() & F.col(slot).between(0, period - 1))


def distinct_events(events: DataFrame, columns: Sequence[str], key: str = "event_id") -> DataFrame:
    """One row per ``key``, keeping ``columns``.

    Repeated deliveries of an event are exact copies, so distinct whole rows are distinct keys.
    Grouping on every kept column runs as a hash aggregate with map-side combining; a
    keep-one-per-key deduplication would sort every row to pick a first value.
    """
    return events.select(key, *[c for c in columns if c != key]).distinct()


def hour_cells(events: DataFrame, entity: str = "marker_year", slot: str = "whour", weight: str | None = None,
               period: int = HOURS_PER_WEEK, key: str = "event_id") -> DataFrame:
    """(entity, slot, n): distinct events, or the sum of ``weight`` (null adds 0), per cell."""
    cols = [entity, slot] + ([weight] if weight else [])
    rows = distinct_events(valid_slots(events, entity, slot, period), cols, key) if key else \
        valid_slots(events, entity, slot, period).select(*cols)
    n = F.count(F.lit(1)) if weight is None else F.sum(F.coalesce(F.col(weight), F.lit(0).cast("bigint")))
    return rows.groupBy(entity, slot).agg(n.cast("bigint").alias("n"))


def cells_to_matrix(cells: DataFrame, entity: str = "marker_year", slot: str = "whour",
                    period: int = HOURS_PER_WEEK) -> DataFrame:
    """(entity, profile): the cells of each entity as a zero-filled array of ``period`` counts."""
    cell_map = F.map_from_entries(F.collect_list(F.struct(F.col(slot).cast("int"), F.col("n"))))
    g = cells.groupBy(entity).agg(cell_map.alias("_m"))
    profile = F.transform(
        F.sequence(F.lit(0), F.lit(period - 1)),
        lambda i: F.coalesce(F.try_element_at(F.col("_m"), i), F.lit(0).cast("bigint")))
    return g.select(entity, profile.alias("profile"))


def count_matrix(events: DataFrame, entity: str = "marker_year", slot: str = "whour", weight: str | None = None,
                 period: int = HOURS_PER_WEEK, key: str = "event_id") -> DataFrame:
    """Profile per entity: distinct events (or summed ``weight``) per hour of the week, zero-filled."""
    return cells_to_matrix(hour_cells(events, entity, slot, weight, period, key), entity, slot, period)


def matrix_to_long(profiles: DataFrame, entity: str = "marker_year") -> DataFrame:
    """(entity, whour, n) for every hour, zeros included."""
    return profiles.select(entity, F.posexplode("profile").alias("whour", "n"))


def l1_to(profile: Column, medoid: Sequence[int]) -> Column:
    """Manhattan distance from each profile to one fixed medoid, as a JVM expression."""
    # one expression text, as a call for each of the numbers would take longer than the query
    m = F.expr(f"cast(array({', '.join(str(int(v)) for v in medoid)}) AS array<bigint>)")
    diffs = F.zip_with(profile, m, lambda a, b: F.abs(a - b))
    return F.aggregate(diffs, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def nearest_medoid(profile: Column, medoids: Sequence[Sequence[int]]) -> Column:
    """struct(distance, number) of the nearest medoid (numbered from 1); ties to the smaller number.

    The medoids are a bounded list (k rows of ``period`` counts) embedded as literals, so the
    assignment is a per-row expression with no join.
    """
    pairs = [F.struct(l1_to(profile, m).alias("distance"), F.lit(i).alias("number"))
             for i, m in enumerate(medoids, start=1)]
    return F.array_min(F.array(*pairs))


def assign_to_medoids(profiles: DataFrame, medoids: Sequence[Sequence[int]], entity: str = "marker_year") -> DataFrame:
    """(entity, cluster_number, distance) for every profile."""
    near = nearest_medoid(F.col("profile"), medoids)
    return profiles.select(entity, near["number"].cast("int").alias("cluster_number"),
                           near["distance"].alias("distance"))
