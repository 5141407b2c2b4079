"""Every query that has reference SQL gives the same rows as DuckDB running that SQL.

Runs at two scales and on the odd tables (nulls, repeated rows and keys).
"""

from __future__ import annotations

import os

import pytest

from blockstats.plans import census, completion, development_jobs, layers, monitor, occupancy, profiles, quality, report, \
    suppression
from blockstats.plans import developments as dev
from blockstats.streaming import feed, monitor as stream_monitor
from oracle import assert_same_rows, duck

CASES = {
    "clean_developments": (dev.clean_developments_from_tables, dev.CLEAN_DEVELOPMENTS_SQL),
    "parking_analysis": (dev.parking_analysis_from_tables, dev.PARKING_ANALYSIS_SQL),
    "residential_bays": (dev.residential_bays_from_tables, dev.RESIDENTIAL_BAYS_SQL),
    "non_residential_bays": (dev.non_residential_bays_from_tables, dev.NON_RESIDENTIAL_BAYS_SQL),
    "bays_balance": (dev.bays_balance_from_tables, dev.BAYS_BALANCE_SQL),
    "zone_bays_share": (dev.zone_bays_share_from_tables, dev.ZONE_BAYS_SHARE_SQL),
    "development_points": (dev.development_points_from_tables, dev.DEVELOPMENT_POINTS_SQL),
    "points_by_year": (dev.points_by_year_from_tables, dev.POINTS_BY_YEAR_SQL),
    "points_by_zone": (dev.points_by_zone_from_tables, dev.POINTS_BY_ZONE_SQL),
    "parking_series": (dev.parking_series_from_tables, dev.PARKING_SERIES_SQL),
    "parking_maximum_exceedance": (dev.parking_maximum_exceedance_from_tables, dev.PARKING_MAXIMUM_EXCEEDANCE_SQL),
    "dwelling_mix_by_zone_year": (dev.dwelling_mix_by_zone_year_from_tables, dev.DWELLING_MIX_BY_ZONE_YEAR_SQL),
    "parking_analysis_by_snapshot": (dev.parking_analysis_by_snapshot_from_tables, dev.PARKING_ANALYSIS_BY_SNAPSHOT_SQL),
    "cafe_seats": (census.cafe_seats_from_tables, census.CAFE_SEATS_SQL),
    "bar_capacity": (census.bar_capacity_from_tables, census.BAR_CAPACITY_SQL),
    "dwelling_stock": (census.dwelling_stock_from_tables, census.DWELLING_STOCK_SQL),
    "parking_stock": (census.parking_stock_from_tables, census.PARKING_STOCK_SQL),
    "business_mix": (census.business_mix_from_tables, census.BUSINESS_MIX_SQL),
    "floor_space_mix": (census.floor_space_mix_from_tables, census.FLOOR_SPACE_MIX_SQL),
    "census_panel": (census.census_panel_from_tables, census.CENSUS_PANEL_SQL),
    "census_panel_unanchored": (census.census_panel_unanchored_from_tables, census.CENSUS_PANEL_UNANCHORED_SQL),
    "census_extract": (census.census_extract_from_tables, census.CENSUS_EXTRACT_SQL),
    "block_year_change": (census.block_year_change_from_tables, census.BLOCK_YEAR_CHANGE_SQL),
    "census_panel_run": (census.census_panel_run, census.CENSUS_PANEL_SQL),
    "sensor_feed_ingest": (profiles.sensor_feed_ingest, profiles.SENSOR_FEED_INGEST_SQL),
    "count_matrix": (profiles.count_matrix_from_tables, profiles.COUNT_MATRIX_SQL),
    "weighted_count_matrix": (profiles.weighted_count_matrix_from_tables, profiles.WEIGHTED_COUNT_MATRIX_SQL),
    "matrix_to_long": (profiles.matrix_to_long_from_tables, profiles.MATRIX_TO_LONG_SQL),
    "area_hourly_occupancy": (profiles.area_hourly_occupancy_from_tables, profiles.AREA_HOURLY_OCCUPANCY_SQL),
    "kmedoids_assign": (profiles.kmedoids_assign_from_tables, profiles.KMEDOIDS_ASSIGN_SQL),
    "kmedoids_cost": (profiles.kmedoids_cost_from_tables, profiles.KMEDOIDS_COST_SQL),
    "cluster_count": (profiles.cluster_count_from_tables, profiles.CLUSTER_COUNT_SQL),
    "marker_cluster_transitions": (profiles.marker_cluster_transitions_from_tables,
                                   profiles.MARKER_CLUSTER_TRANSITIONS_SQL),
    "parking_trend": (report.parking_trend_from_tables, report.PARKING_TREND_SQL),
    "zone_parking_trend": (report.zone_parking_trend_from_tables, report.ZONE_PARKING_TREND_SQL),
    "report_figures_run": (report.report_figures_run, report.PARKING_TREND_SQL),
    "area_overstay_trend": (occupancy.area_overstay_trend_from_tables, occupancy.AREA_OVERSTAY_TREND_SQL),
    "area_peak_occupancy": (occupancy.area_peak_occupancy_from_tables, occupancy.AREA_PEAK_OCCUPANCY_SQL),
    "completion_time_curve": (completion.completion_time_curve_from_tables, completion.COMPLETION_TIME_CURVE_SQL),
    "census_suppression_repair_run": (suppression.census_suppression_repair_run,
                                      suppression.CENSUS_SUPPRESSION_REPAIR_SQL),
    "study_area": (layers.study_area_from_tables, layers.STUDY_AREA_SQL),
    "block_layer": (layers.block_layer_from_tables, layers.BLOCK_LAYER_SQL),
    "reproject_blocks": (layers.reproject_blocks_from_tables, layers.REPROJECT_BLOCKS_SQL),
    "study_layers_run": (layers.study_layers_run, layers.BLOCK_LAYER_SQL),
    "snapshot_scan": (monitor.snapshot_scan_from_tables, monitor.SNAPSHOT_SCAN_SQL),
    "snapshot_refresh_run": (monitor.snapshot_refresh_run, monitor.SNAPSHOT_REFRESH_RUN_SQL),
    "developments_latest_upsert": (monitor.developments_latest_upsert_from_tables,
                                   monitor.DEVELOPMENTS_LATEST_UPSERT_SQL),
    "snapshot_changes": (monitor.snapshot_changes_from_tables, monitor.SNAPSHOT_CHANGES_SQL),
    "developments_quality_check": (quality.developments_quality_check, quality.DEVELOPMENTS_QUALITY_CHECK_SQL),
    "census_quality_check": (quality.census_quality_check_from_tables, quality.CENSUS_QUALITY_CHECK_SQL),
    "development_metrics_run": (development_jobs.development_metrics_run, dev.PARKING_ANALYSIS_SQL),
    "table_store_round_trip": (development_jobs.table_store_round_trip, dev.CLEAN_DEVELOPMENTS_SQL),
    "csv_export_numbered": (development_jobs.csv_export_numbered, development_jobs.CSV_EXPORT_NUMBERED_SQL),
    "regression_frame": (development_jobs.regression_frame_from_tables, development_jobs.REGRESSION_FRAME_SQL),
    "stream_event_dedup": (feed.stream_event_dedup, profiles.STREAM_EVENT_DEDUP_SQL),
    "stream_sensor_feed_ingest": (feed.stream_sensor_feed_ingest, profiles.SENSOR_FEED_INGEST_SQL),
    "stream_count_matrix": (feed.stream_count_matrix, profiles.COUNT_MATRIX_SQL),
    "stream_cluster_count": (feed.stream_cluster_count, profiles.CLUSTER_COUNT_SQL),
    "stream_weekly_marker_counts": (feed.stream_weekly_marker_counts, feed.STREAM_WEEKLY_MARKER_COUNTS_SQL),
    "stream_developments_upsert": (stream_monitor.stream_developments_upsert, monitor.DEVELOPMENTS_LATEST_UPSERT_SQL),
    "stream_latest_residential_bays": (stream_monitor.stream_latest_residential_bays,
                                       stream_monitor.STREAM_LATEST_RESIDENTIAL_BAYS_SQL),
    "stream_latest_parking_analysis": (stream_monitor.stream_latest_parking_analysis,
                                       stream_monitor.STREAM_LATEST_PARKING_ANALYSIS_SQL),
    "stream_cafe_seats": (stream_monitor.stream_cafe_seats, census.CAFE_SEATS_SQL),
}

# Queries whose reference SQL names the columns of the given tables: the odd copy carries the same.
FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables_root, folder, name):
    tables = os.path.join(tables_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"{folder} not present")
    query, sql = CASES[name]
    assert_same_rows(query(spark, tables), duck(tables, sql))
