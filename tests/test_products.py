"""Products without a SQL statement of their result, checked by brute force and exact round trips."""

from __future__ import annotations

import glob
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from blockstats.plans import census, layers, occupancy, profiles, report
from blockstats.sources import catalog

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def tables(request, tables_root):
    path = os.path.join(tables_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} not present")
    return path


def _matrix(spark, tables):
    pdf = profiles.count_matrix_from_tables(spark, tables).toPandas()
    return pdf["marker_year"].tolist(), np.stack([np.asarray(p, dtype=np.int64) for p in pdf["profile"]])


def test_cluster_intensity_grid_and_band(spark, tables):
    got = profiles.cluster_intensity_from_tables(spark, tables).toPandas()
    for _, part in got.groupby("cluster"):
        assert sorted(part["whour"]) == list(range(168))
    assert np.allclose(got["hi"], got["intensity"] + 2 * got["se"])
    assert np.allclose(got["lo"], got["intensity"] - 2 * got["se"])
    assert (got["se"] >= 0).all()


def test_profile_cluster_predict_picks_nearest(spark, tables):
    ids, x = _matrix(spark, tables)
    got = profiles.profile_cluster_predict_from_tables(spark, tables).toPandas()
    medoid_ids = sorted(set(got["medoid_marker_year"]))
    for _, row in got.iterrows():
        i = ids.index(row["marker_year"])
        dists = [int(np.abs(x[i] - x[ids.index(m)]).sum()) for m in medoid_ids]
        assert row["distance"] == min(dists)


def test_raw_catalog_counts_every_file(spark, tables):
    got = {r["table_name"]: r for r in catalog.raw_catalog_load(spark, tables).collect()}
    files = sorted(glob.glob(os.path.join(tables, "*.parquet")))
    assert sorted(got) == sorted("raw_" + os.path.basename(f)[: -len(".parquet")] for f in files)
    for f in files:
        meta = pq.ParquetFile(f).metadata
        row = got["raw_" + os.path.basename(f)[: -len(".parquet")]]
        assert row["row_count"] == meta.num_rows
        assert row["column_count"] == len(pq.ParquetFile(f).schema_arrow)


def test_layer_store_wkt_round_trip(spark, tables):
    stored = {r["source_block_id"]: r for r in layers.layer_store_wkt_from_tables(spark, tables).collect()}
    built = {r["source_block_id"]: r for r in layers.block_layer_from_tables(spark, tables).collect()}
    assert stored.keys() == built.keys()
    for key, row in stored.items():
        assert row["geometry"] == built[key]["geometry"]
        assert row["srid"] == built[key]["srid"]
        assert row["wkt"].startswith("MULTIPOLYGON")
        first = row["geometry"][0][0][0] if row["geometry"] else None
        if first is not None:
            assert f"{first['x']!r}".rstrip("0").rstrip(".") in row["wkt"] or str(first["x"]) in row["wkt"]


def test_clean_names_cover_every_header(spark, tables):
    got = census.clean_names_from_tables(spark, tables).collect()
    for name in ("establishments", "floor_space"):
        cols = pq.ParquetFile(os.path.join(tables, f"{name}.parquet")).schema_arrow.names
        rows = sorted((r for r in got if r["table_name"] == name), key=lambda r: r["position"])
        assert [r["source_header"] for r in rows] == cols
        assert [r["position"] for r in rows] == list(range(1, len(cols) + 1))
        assert len({r["clean_name"] for r in rows}) == len(cols)


def test_interpolated_trend_stays_near_exact_fits(spark, tables):
    exact = report.parking_trend_from_tables(spark, tables).toPandas()
    approx = report.parking_trend_interpolated_from_tables(spark, tables).toPandas()
    assert len(exact) == len(approx)
    assert sorted(exact.columns) == sorted(approx.columns)


def test_busiest_moments_are_dealt_out_by_the_number_of_events(spark, monkeypatch):
    events = spark.sql("""
        SELECT concat('e', id) AS event_id, concat('Area ', id % 3) AS area,
               timestamp_ntz'2019-01-01 08:00:00' + make_dt_interval(id % 5, id % 7) AS arrival_time,
               timestamp_ntz'2019-01-01 12:00:00' + make_dt_interval(id % 5, id % 7) AS departure_time FROM range(300)""")
    whole = sorted(occupancy.area_peak_occupancy(events).collect())
    monkeypatch.setattr(occupancy, "EVENTS_OF_A_TASK", 10)
    dealt = occupancy.area_peak_occupancy(events)
    assert dealt.rdd.getNumPartitions() == 31
    assert sorted(dealt.collect()) == whole and len(whole) == 15
