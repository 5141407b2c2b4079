"""Streaming products of the development monitor and the cafe census.

Monitor copies arrive as files; each micro-batch is merged into the latest-state table with
the same upsert as the batch job (``merge_latest``), stored as a new version. Products derived
from the latest state are rewritten as versions of their own after each merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockstats.plans.census import CAFE_PREFIX, CAFE_SEPARATORS, KEYS
from blockstats.plans.developments import clean_developments, parking_analysis, residential_bays
from blockstats.plans.monitor import LATEST_COLUMNS, merge_latest
from blockstats.functions import category_slug, strict_sum_where
from blockstats.session import product_path
from blockstats.sources.tables import DEVELOPMENT_COLUMNS
from blockstats.streaming.versioned import VersionedTable, file_stream, replace_by_key, run_to_completion, schema_of, stored_once

MONITOR = "developments"
# Seating columns a stream fixes in advance (new types count in no column).
STREAM_CAFE_COLUMNS = ["cafe_restaurant_seats_indoor", "cafe_restaurant_seats_outdoor",
                       "cafe_restaurant_seats_outdoor_covered"]


def _paths(spark: SparkSession, folder: str, name: str, out_dir: str | None) -> tuple[str, str]:
    base = out_dir or product_path(spark, folder, "streams", name)
    return f"{base}/output", f"{base}/checkpoint"


def _upsert_stream(spark: SparkSession, folder: str, name: str, out_dir: str | None, derived=None) -> VersionedTable:
    out, ck = _paths(spark, folder, name, out_dir)
    state = VersionedTable(spark, f"{out}/latest")
    rows = file_stream(spark, folder, MONITOR, schema_of(spark, folder, MONITOR)).select(*DEVELOPMENT_COLUMNS)

    def merge(batch: DataFrame, batch_id: int) -> None:
        state.apply(batch_id, lambda cur: merge_latest(cur, batch))
        if derived is not None:
            derived(state.latest(), batch_id)

    run_to_completion(rows.writeStream.foreachBatch(stored_once(merge)), ck)
    return state


def stream_developments_upsert(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    state = _upsert_stream(spark, folder, "developments_upsert", out_dir)
    return state.latest().select(*LATEST_COLUMNS)


def current_projects(latest: DataFrame) -> DataFrame:
    """Cleaned project rows of the latest state, withdrawn projects left out."""
    return clean_developments(latest.where(~F.col("withdrawn")))


def _derived_stream(spark, folder, name, out_dir, product) -> DataFrame:
    out, _ = _paths(spark, folder, name, out_dir)
    table = VersionedTable(spark, f"{out}/{name}")
    _upsert_stream(spark, folder, name, out_dir,
                   derived=lambda latest, batch_id: table.commit(batch_id, product(current_projects(latest))))
    return table.latest()


def stream_latest_residential_bays(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return _derived_stream(spark, folder, "latest_residential_bays", out_dir, residential_bays)


def stream_latest_parking_analysis(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return _derived_stream(spark, folder, "latest_parking_analysis", out_dir, parking_analysis)


def stream_cafe_seats(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Seats per block-year for three fixed seating columns, strict sums kept by streaming state."""
    out, ck = _paths(spark, folder, "cafe_seats", out_dir)
    table = VersionedTable(spark, f"{out}/cafe_seats")
    cafes = file_stream(spark, folder, "cafes", schema_of(spark, folder, "cafes"))
    slug = category_slug("seating_type", CAFE_PREFIX, CAFE_SEPARATORS)
    shaped = cafes.groupBy(*KEYS).agg(*[strict_sum_where(slug == F.lit(n), "number_of_seats").alias(n)
                                        for n in STREAM_CAFE_COLUMNS])

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch_id, lambda cur: replace_by_key(cur, batch, KEYS))

    run_to_completion(shaped.writeStream.outputMode("update").foreachBatch(stored_once(merge)), ck)
    return table.latest()


# --- reference SQL (DuckDB) ---------------------------------------------------------------

def _latest_projects_sql() -> str:
    from blockstats.plans.monitor import DEVELOPMENTS_LATEST_UPSERT_SQL
    return DEVELOPMENTS_LATEST_UPSERT_SQL


def _current_sql(product_sql: str) -> str:
    return product_sql.replace(
        "FROM developments\nWHERE snapshot = '221209'",
        f"FROM ({_latest_projects_sql()}) latest\nWHERE NOT withdrawn")


def _bays_sql() -> str:
    from blockstats.plans.developments import RESIDENTIAL_BAYS_SQL
    return _current_sql(RESIDENTIAL_BAYS_SQL)


def _analysis_sql() -> str:
    from blockstats.plans.developments import PARKING_ANALYSIS_SQL
    return _current_sql(PARKING_ANALYSIS_SQL)


STREAM_LATEST_RESIDENTIAL_BAYS_SQL = _bays_sql()
STREAM_LATEST_PARKING_ANALYSIS_SQL = _analysis_sql()
