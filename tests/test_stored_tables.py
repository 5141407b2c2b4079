"""Tables stored as folders of part files, outputs that outlive later calls, and work that resumes."""

from __future__ import annotations

import os
import struct

import pytest
from pyspark.sql import functions as F

from blockstats.plans import census, layers, monitor
from blockstats.plans import developments as dev
from blockstats.sources import catalog
from blockstats.sources.csv import read_numbered_csv
from blockstats.sources.shapefile import read_dbf
from blockstats.sources.store import stored_table, table_store
from blockstats.streaming import feed
from blockstats.streaming import monitor as stream_monitor
from oracle import assert_same_rows


def read(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def layouts(spark, tables_root, tmp_path_factory):
    """The same tables once as single files and once as folders of several parts."""
    single = os.path.join(tables_root, "sf0.001")
    parts = str(tmp_path_factory.mktemp("parts"))
    for name in ("developments", "parking_turnover", "cafes"):
        read(spark, single, name).repartition(4).write.parquet(os.path.join(parts, f"{name}.parquet"))
    read(spark, single, "cafes").limit(1).write.parquet(os.path.join(parts, "cafes_closed.parquet"))
    return single, parts


@pytest.mark.parametrize("query", [
    feed.stream_event_dedup, feed.stream_count_matrix, feed.stream_weekly_marker_counts,
    stream_monitor.stream_developments_upsert, stream_monitor.stream_cafe_seats])
def test_streams_read_folders_of_parts(spark, layouts, query):
    single, parts = layouts
    expected = query(spark, single).toPandas()
    assert len(expected) > 0
    assert_same_rows(query(spark, parts), expected)


def test_catalog_lists_files_and_folders(spark, layouts):
    _, parts = layouts
    tables = catalog.catalog_scan(spark, parts, register=False)
    assert set(tables) == {"raw_developments", "raw_parking_turnover", "raw_cafes", "raw_cafes_closed"}
    assert tables["raw_cafes"].count() > 1


def test_stored_output_survives_a_call_on_other_tables(spark, tables_root):
    first = census.census_panel_from_tables(spark, os.path.join(tables_root, "sf0.001"))
    rows = first.count()
    census.census_panel_from_tables(spark, os.path.join(tables_root, "odd"))
    assert first.count() == rows > 0


def test_stream_resumes_with_new_files(spark, layouts, tmp_path):
    single, _ = layouts
    events = read(spark, single, "parking_turnover").orderBy("arrival_time")
    half = events.select(F.percentile_approx("event_id", 0.5)).first()[0]
    folder = str(tmp_path / "feed")
    events.where(F.col("event_id") <= half).coalesce(1).write.parquet(f"{folder}/parking_turnover.parquet")
    feed.stream_count_matrix(spark, folder)
    events.where(F.col("event_id") > half).coalesce(1).write.mode("append").parquet(f"{folder}/parking_turnover.parquet")
    assert_same_rows(feed.stream_count_matrix(spark, folder), feed.stream_count_matrix(spark, single).toPandas())


def test_latest_state_takes_a_back_filled_copy(spark, layouts, tmp_path):
    single, _ = layouts
    rows = read(spark, single, "developments")
    days = sorted(r[0] for r in rows.select("snapshot").distinct().collect())
    late = rows.where(F.col("snapshot") != days[2])
    monitor.latest_upsert_by_snapshot(spark, late, str(tmp_path / "late"))
    assert_same_rows(monitor.latest_upsert_by_snapshot(spark, rows, str(tmp_path / "late")),
                     monitor.latest_upsert_by_snapshot(spark, rows, str(tmp_path / "whole")).toPandas())


def test_analysis_is_exported_as_stored(spark, layouts):
    from blockstats.session import product_path

    single, _ = layouts
    result = dev.residential_bays_from_tables(spark, single)
    exported = read_numbered_csv(spark, product_path(spark, single, "developments", "residential_bays_csv"),
                                 "row_number bigint, block_id bigint, year_completed bigint, ev_residential_bays bigint")
    rows = exported.orderBy("row_number").collect()
    assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
    assert [(r[2], r[1]) for r in rows] == sorted((r[2], r[1]) for r in rows)
    assert_same_rows(exported.drop("row_number"), result.toPandas())


def test_only_decimal_text_is_a_block_number(spark):
    point = [[[(0.0, 0.0)]]]
    ids = {"12": 12.0, "00042": 42.0, "1203A": None, "1203D": None, "1203F": None, "NaN": None, "": None}
    blocks = spark.createDataFrame([(i, point, 4283) for i in ids],
                                   "block_id string, geometry array<array<array<struct<x:double,y:double>>>>, srid int")
    assert {r[0]: r[1] for r in layers.block_layer(blocks).collect()} == ids


def test_deleted_attribute_rows_keep_their_place():
    field = b"name".ljust(11, b"\0") + b"C" + bytes(4) + bytes([3]) + bytes(15)
    head = bytes([3, 0, 0, 0]) + struct.pack("<IHH", 3, 32 + 32 + 1, 4) + bytes(20)
    assert read_dbf(head + field + b"\r" + b" one" + b"*two" + b" six") == [{"name": "one"}, None, {"name": "six"}]


def same_state(got, table):
    """The state holds each project's row of its latest copy."""
    expected = monitor.merge_latest(None, table).select(got.columns).toPandas()
    assert_same_rows(got, expected)


def test_monitor_jobs_apply_replaced_copies_and_skip_others(spark, layouts, tmp_path, monkeypatch):
    single, _ = layouts
    tables, latest, refresh = str(tmp_path), str(tmp_path / "latest"), str(tmp_path / "refresh")
    path = os.path.join(tables, "developments.parquet")
    whole = read(spark, single, "developments")
    whole.write.parquet(path)
    first = monitor.developments_latest_upsert_from_tables(spark, tables, latest)
    same_state(first, whole)
    monitor.snapshot_refresh_run(spark, tables, refresh)

    applied = []
    merge = monitor.merge_latest
    monkeypatch.setattr(monitor, "merge_latest", lambda *a: applied.append(1) or merge(*a))
    monitor.developments_latest_upsert_from_tables(spark, tables, latest)
    assert applied == []

    # the copies come again with other values, one day is withdrawn and one is new
    changed = whole.where("snapshot <> '190614'").withColumn("car_spaces", F.lit(7).cast("bigint"))
    changed = changed.union(changed.where("snapshot = '221209'").withColumn("snapshot", F.lit("230601"))).checkpoint()
    changed.write.mode("overwrite").parquet(path)
    spark.catalog.refreshByPath(path)
    monkeypatch.setattr(monitor, "merge_latest", merge)
    same_state(monitor.developments_latest_upsert_from_tables(spark, tables, latest), changed)
    assert first.count() > 0
    monitor.snapshot_refresh_run(spark, tables, refresh)
    assert {r[0] for r in monitor.snapshot_scan(spark, f"{refresh}/data", "221209").select("car_spaces").distinct().collect()} == {7}


def test_monitor_jobs_take_an_empty_table(spark, layouts, tmp_path):
    single, _ = layouts
    read(spark, single, "developments").limit(0).write.parquet(str(tmp_path / "developments.parquet"))
    for n in range(2):
        assert monitor.developments_latest_upsert_from_tables(spark, str(tmp_path), str(tmp_path / "latest")).count() == 0
        assert monitor.snapshot_refresh_run(spark, str(tmp_path), str(tmp_path / "refresh")).count() == 0


def test_a_new_copy_leaves_earlier_ones_readable(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        stored_table(spark, path)
    first = table_store(spark.range(3), path)
    second = table_store(first.selectExpr("id + 10 AS id"), path)
    assert [sorted(r.id for r in t.collect()) for t in (first, second, stored_table(spark, path))] \
        == [[0, 1, 2], [10, 11, 12], [10, 11, 12]]
