"""Data-quality checks run before the products are built.

Each check is a column predicate evaluated in one scan; failing rows are quarantined with the
names of the checks they fail, and per-table failure counts come from one aggregate per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockstats.functions import category_slug
from blockstats.functions.names import clean_names
from blockstats.plans import census
from blockstats.plans.developments import DEFAULT_SNAPSHOT, DWELLING_COUNTS, snapshot_rows
from blockstats.session import product_path
from blockstats.sources.tables import DEVELOPMENT_COLUMNS, read_table

# Plausible completion years: from 1950 to the snapshot's own year.
EARLIEST_YEAR = 1950
NULL_CHECKED = ["clue_block", "clue_small_area", *DWELLING_COUNTS, "car_spaces", "bike_spaces", "longitude", "latitude"]


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def development_checks() -> list[tuple[str, Column]]:
    """(name, predicate) of each snapshot-row check; a null predicate counts as passing."""
    latest_year = F.lit(2000) + F.substring("snapshot", 1, 2).try_cast("int")
    completed = F.col("status") == F.lit("COMPLETED")
    first_row = F.min("source_row").over(Window.partitionBy("development_key"))
    return [
        ("bad_coordinates", ((F.col("longitude") == 0) & (F.col("latitude") == 0))
         | ~F.col("latitude").between(-90, 90) | ~F.col("longitude").between(-180, 180)),
        ("bad_year", ~F.col("year_completed").between(F.lit(EARLIEST_YEAR), latest_year)),
        ("block_zero", F.col("clue_block") == 0),
        ("duplicate", F.col("source_row") > first_row),
        ("null_field", _any([F.col(c).isNull() for c in NULL_CHECKED])),
        ("status_year", (completed & F.col("year_completed").isNull()) | (~completed & F.col("year_completed").isNotNull())),
    ]


def check_developments(rows: DataFrame) -> DataFrame:
    """Snapshot rows with ``checks`` = names of failed checks, ascending (empty when clean)."""
    names = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in development_checks()])
    return rows.withColumn("checks", F.array_sort(F.filter(names, lambda x: x.isNotNull())))


def developments_quality_check(spark: SparkSession, tables_dir: str, snapshot: str = DEFAULT_SNAPSHOT,
                               out_dir: str | None = None) -> DataFrame:
    """Validates one snapshot; stores validated and quarantined rows (partitioned by ``outcome``).

    Returns the quarantined rows: source_row, development_key and the checks they fail.
    """
    rows = snapshot_rows(read_table(spark, tables_dir, "developments"), snapshot)
    checked = check_developments(rows).withColumn(
        "outcome", F.when(F.size("checks") == 0, F.lit("validated")).otherwise(F.lit("quarantine")))
    out = out_dir or product_path(spark, tables_dir, "quality", "developments")
    checked.select(*DEVELOPMENT_COLUMNS, "checks", "outcome").write.mode("overwrite").partitionBy("outcome").parquet(out)
    stored = spark.read.parquet(out)
    return stored.where(F.col("outcome") == "quarantine").select("source_row", "development_key", "checks")


# --- census ------------------------------------------------------------------------------

_LONG_MEASURE = {"cafes": "number_of_seats", "bars": "number_of_patrons", "dwellings": "dwelling_number",
                 "car_parks": "parking_spaces"}
_TYPED = {"dwellings": ("dwelling_type", census.DWELLING_PREFIX, census.KEPT_DWELLINGS),
          "car_parks": ("parking_type", census.PARKING_PREFIX, census.KEPT_PARKING)}


def _counts(df: DataFrame, table: str, checks: list[tuple[str, Column]]) -> DataFrame:
    agg = df.agg(*[F.count(F.when(F.coalesce(c, F.lit(False)), F.lit(1))).alias(n) for n, c in checks])
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).alias("failing_rows")) for n, _ in checks]))
    return agg.select(F.lit(table).alias("table_name"), stacked.alias("_c")).select(
        "table_name", "_c.check", "_c.failing_rows")


def census_quality_check(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, check, failing_rows) for every census check that some row fails."""
    parts = []
    for table, measure in _LONG_MEASURE.items():
        df = tables[table]
        checks = [("block_zero", F.col("block_id") == 0), ("null_measure", F.col(measure).isNull())]
        if table in _TYPED:
            col, prefix, kept = _TYPED[table]
            slug = category_slug(col, prefix, census.TYPE_SEPARATORS)
            checks.append(("unknown_type", ~slug.isin(*kept)))
        parts.append(_counts(df, table, checks))
    for table in ("establishments", "floor_space"):
        df = tables[table]
        keyed = dict(zip(clean_names(df.columns), df.columns))
        block, year = F.col(f"`{keyed['block_id']}`"), F.col(f"`{keyed['census_year']}`")
        measures = [src for src, _ in census.wide_measure_names(df.columns, table)]
        checks = [("block_zero", block == 0), ("null_measure", _any([F.col(f"`{m}`").isNull() for m in measures]))]
        parts.append(_counts(df, table, checks))
        repeated = (df.groupBy(block.alias("b"), year.alias("y")).agg(F.count(F.lit(1)).alias("n"))
                    .where(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0).cast("bigint")).alias("failing_rows")))
        parts.append(repeated.select(F.lit(table).alias("table_name"), F.lit("repeated_block_year").alias("check"),
                                     "failing_rows"))
    out = reduce(DataFrame.unionByName, parts)
    return out.where(F.col("failing_rows") > 0)


def census_quality_check_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census_quality_check(census.census_tables(spark, tables_dir))


# --- reference SQL (DuckDB) ---------------------------------------------------------------

DEVELOPMENTS_QUALITY_CHECK_SQL = """
WITH r AS (
  SELECT *, min(source_row) OVER (PARTITION BY development_key) AS first_row FROM developments WHERE snapshot = '221209'),
c AS (
  SELECT source_row, development_key, list_sort(list_filter([
    CASE WHEN (longitude = 0 AND latitude = 0) OR NOT (latitude BETWEEN -90 AND 90)
              OR NOT (longitude BETWEEN -180 AND 180) THEN 'bad_coordinates' END,
    CASE WHEN NOT (year_completed BETWEEN 1950 AND 2000 + CAST(substr(snapshot, 1, 2) AS INTEGER)) THEN 'bad_year' END,
    CASE WHEN clue_block = 0 THEN 'block_zero' END,
    CASE WHEN source_row > first_row THEN 'duplicate' END,
    CASE WHEN clue_block IS NULL OR clue_small_area IS NULL OR studio_dwe IS NULL OR one_bdrm_dwe IS NULL
              OR two_bdrm_dwe IS NULL OR three_bdrm_dwe IS NULL OR student_apartments IS NULL OR student_beds IS NULL
              OR car_spaces IS NULL OR bike_spaces IS NULL OR longitude IS NULL OR latitude IS NULL
         THEN 'null_field' END,
    CASE WHEN (status = 'COMPLETED' AND year_completed IS NULL) OR (status <> 'COMPLETED' AND year_completed IS NOT NULL)
         THEN 'status_year' END], lambda v: v IS NOT NULL)) AS checks
  FROM r)
SELECT * FROM c WHERE len(checks) > 0
"""


def _census_quality_sql() -> str:
    long_parts = []
    for table, measure in _LONG_MEASURE.items():
        long_parts.append(f"SELECT '{table}' AS table_name, 'block_zero' AS \"check\", count(*) FILTER (WHERE block_id = 0) AS failing_rows FROM {table}")
        long_parts.append(f"SELECT '{table}', 'null_measure', count(*) FILTER (WHERE {measure} IS NULL) FROM {table}")
    long_parts.append("SELECT 'dwellings', 'unknown_type', count(*) FILTER (WHERE 'dwelling_' || replace(replace(lower(dwelling_type), ' ', '_'), '/', '_') NOT IN ("
                      + ", ".join(f"'{k}'" for k in census.KEPT_DWELLINGS) + ")) FROM dwellings")
    long_parts.append("SELECT 'car_parks', 'unknown_type', count(*) FILTER (WHERE 'parking_n_' || replace(replace(lower(parking_type), ' ', '_'), '/', '_') NOT IN ("
                      + ", ".join(f"'{k}'" for k in census.KEPT_PARKING) + ")) FROM car_parks")
    for table, cols in (("establishments", census.INDUSTRY_COLUMNS), ("floor_space", census.FLOOR_USE_COLUMNS)):
        anynull = " OR ".join(f"{c} IS NULL" for c in cols)
        long_parts.append(f"SELECT '{table}', 'block_zero', count(*) FILTER (WHERE block_id = 0) FROM {table}")
        long_parts.append(f"SELECT '{table}', 'null_measure', count(*) FILTER (WHERE {anynull}) FROM {table}")
        long_parts.append(f"SELECT '{table}', 'repeated_block_year', CAST(coalesce(sum(n), 0) AS BIGINT) FROM "
                          f"(SELECT count(*) AS n FROM {table} GROUP BY block_id, census_year HAVING count(*) > 1) r")
    body = "\nUNION ALL\n".join(long_parts)
    return f"SELECT table_name, \"check\", CAST(failing_rows AS BIGINT) AS failing_rows FROM (\n{body}\n) q WHERE failing_rows > 0"


CENSUS_QUALITY_CHECK_SQL = _census_quality_sql()
