"""A folder of raw table files loaded as a catalog of named tables."""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockstats.sources.csv import csv_table
from blockstats.sources.store import table_store
from blockstats.sources.tables import DECLARED_COLUMNS, check_columns


def list_files(spark: SparkSession, folder: str, glob: str) -> list[str]:
    """Paths in ``folder`` whose names match ``glob`` (anchored, so ``*.parquet`` skips ``x.parquet.bak``).

    A table may be one file or a folder of part files. Only the folder's listing is read."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{glob}")
    system = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(str(status.getPath()) for status in system.globStatus(pattern) or [])


def catalog_scan(spark: SparkSession, folder: str, prefix: str = "raw_", suffix: str = ".parquet",
                 declared: dict[str, dict[str, str]] | None = None, register: bool = True) -> dict[str, DataFrame]:
    """Loads each ``*<suffix>`` file of ``folder`` as a table named ``prefix + stem``.

    Tables with a declaration are checked against it on read; a missing declared column raises
    instead of loading the table silently. With ``register`` each table also becomes a temp view.
    """
    declared = DECLARED_COLUMNS if declared is None else declared
    tables: dict[str, DataFrame] = {}
    for path in list_files(spark, folder, f"*{suffix}"):
        stem = posixpath.basename(path)[: -len(suffix)]
        df = spark.read.parquet(path) if suffix == ".parquet" else spark.read.load(path)
        if stem in declared:
            check_columns(df, declared[stem], stem)
        name = prefix + stem
        tables[name] = df
        if register:
            df.createOrReplaceTempView(name)
    return tables


def catalog_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count, column_count): one lazy plan, counted in a single job."""
    parts = [df.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count"))
        for name, df in sorted(tables.items())]
    return reduce(DataFrame.unionByName, parts)


def raw_catalog_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_summary(catalog_scan(spark, tables_dir))


def load_csv_catalog(spark: SparkSession, folder: str, out: str, prefix: str = "raw_") -> dict[str, DataFrame]:
    """Stores every ``*.csv`` of ``folder`` as a typed table ``prefix + stem`` under ``out``, types inferred."""
    stems = {path: posixpath.basename(path)[: -len(".csv")] for path in list_files(spark, folder, "*.csv")}
    return {prefix + stem: table_store(csv_table(spark, path), f"{out}/{prefix}{stem}") for path, stem in stems.items()}


def column_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: position from 1, type, rows of the table and nulls of the column."""
    parts = []
    for name, df in sorted(tables.items()):
        counts = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count(f"`{c}`").alias(f"n{i}") for i, c in enumerate(df.columns)])
        rows = [F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.lit(kind).alias("data_type"),
                         F.col("rows").alias("row_count"), (F.col("rows") - F.col(f"n{i}")).alias("null_count"))
                for i, (c, kind) in enumerate(df.dtypes)]
        parts.append(counts.select(F.lit(name).alias("table_name"), F.inline(F.array(*rows))))
    return reduce(DataFrame.unionByName, parts)
