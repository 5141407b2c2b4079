"""The study's raw tables: declared columns and a checked reader."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GEOMETRY = "array<array<array<struct<x:double,y:double>>>>"

# Columns each raw table must carry, with their Spark types. Wide census tables also carry
# any number of measure columns beyond these.
DECLARED_COLUMNS: dict[str, dict[str, str]] = {
    "developments": {
        "source_row": "bigint", "snapshot": "string", "development_key": "string", "status": "string",
        "clue_block": "bigint", "clue_small_area": "string", "year_completed": "bigint",
        "street_address": "string", "studio_dwe": "bigint", "one_bdrm_dwe": "bigint",
        "two_bdrm_dwe": "bigint", "three_bdrm_dwe": "bigint", "student_apartments": "bigint",
        "student_beds": "bigint", "car_spaces": "bigint", "bike_spaces": "bigint",
        "longitude": "double", "latitude": "double",
    },
    "parking_turnover": {
        "event_id": "bigint", "street_marker": "string", "marker_year": "string", "whour": "int",
        "count": "bigint", "arrival_time": "timestamp_ntz", "departure_time": "timestamp_ntz",
        "in_violation": "boolean", "area": "string", "sign": "string",
    },
    "cafes": {"census_year": "bigint", "block_id": "bigint", "seating_type": "string", "number_of_seats": "bigint"},
    "bars": {"census_year": "bigint", "block_id": "bigint", "number_of_patrons": "bigint"},
    "dwellings": {"census_year": "bigint", "block_id": "bigint", "dwelling_type": "string", "dwelling_number": "bigint"},
    "car_parks": {"census_year": "bigint", "block_id": "bigint", "parking_type": "string", "parking_spaces": "bigint"},
    "establishments": {"census_year": "bigint", "block_id": "bigint"},
    "floor_space": {"census_year": "bigint", "block_id": "bigint"},
    "clue_blocks": {"block_id": "string", "geometry": GEOMETRY, "srid": "int"},
    "lga_areas": {"lga_name16": "string", "geometry": GEOMETRY, "srid": "int"},
}

# Column order of a developments row.
DEVELOPMENT_COLUMNS = list(DECLARED_COLUMNS["developments"])
TURNOVER_COLUMNS = list(DECLARED_COLUMNS["parking_turnover"])


_POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(), "double": T.DoubleType(),
    "boolean": T.BooleanType(), "timestamp_ntz": T.TimestampNTZType(),
    GEOMETRY: T.ArrayType(T.ArrayType(T.ArrayType(_POINT))),
}


def declared_schema(name: str) -> T.StructType:
    """The declared columns of a raw table as a Spark schema (no session needed)."""
    return T.StructType([T.StructField(c, _TYPES[t]) for c, t in DECLARED_COLUMNS[name].items()])


class MissingColumnsError(ValueError):
    """A table lacks columns that its declaration requires."""


def check_columns(df: DataFrame, required: Iterable[str], table: str = "table") -> DataFrame:
    """Raises before any job runs if ``df`` lacks a required column."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{table} is missing declared columns: {', '.join(missing)}")
    return df


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, required: Iterable[str] | None = None) -> DataFrame:
    """Reads ``<tables_dir>/<name>.parquet`` and checks its declared columns.

    The check runs on the file schema only, so a missing column stops the job before any
    output is written.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    cols = list(required) if required is not None else list(DECLARED_COLUMNS.get(name, {}))
    return check_columns(df, cols, name)
