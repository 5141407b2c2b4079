"""An updatable Parquet table for streaming sinks, and helpers to run a stream to completion.

Plain Parquet has no MERGE, so each micro-batch writes a complete new version of the table
(``v=<batch id>``) from the previous committed version and the batch's updates, then records
the commit. A batch replayed after a failure rewrites its own version from the same previous
version, so a stop and restart at any point neither loses nor double-counts input: the
stream's checkpoint decides which batches are replayed, and every version is a pure function
of the previous one and its batch.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._commits = f"{self.path}/_commits"

    def _committed(self) -> list[int]:
        try:
            rows = self.spark.read.schema("version bigint").parquet(self._commits).collect()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        return sorted({int(r["version"]) for r in rows})

    def _version_path(self, version: int) -> str:
        return f"{self.path}/v={version:012d}"

    def latest(self, before: int | None = None) -> DataFrame | None:
        """The newest committed version (older than ``before`` when given), or None."""
        versions = [v for v in self._committed() if before is None or v < before]
        return self.spark.read.parquet(self._version_path(versions[-1])) if versions else None

    def commit(self, version: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self._version_path(version))
        self.spark.createDataFrame([(version,)], "version bigint").write.mode("append").parquet(self._commits)

    def add(self, df: DataFrame) -> DataFrame:
        """Commits ``df`` as a version of its own, numbered by the time, and returns it as stored."""
        version = time.time_ns()
        self.commit(version, df)
        return self.spark.read.schema(df.schema).parquet(self._version_path(version))

    def apply(self, version: int, update: Callable[[DataFrame | None], DataFrame]) -> None:
        """Writes version ``version`` = ``update(previous committed version)``."""
        self.commit(version, update(self.latest(before=version)))


def replace_by_key(current: DataFrame | None, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``updates`` replace the rows of ``current`` with the same key; others are kept."""
    if current is None:
        return updates
    kept = current.join(updates.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(updates.select(*current.columns))


def table_files(folder: str, name: str) -> str:
    """Path pattern of a table: the file or folder ``<name>.parquet``, and numbered parts ``<name>-0001.parquet``.

    A part's number follows ``-``, ``_`` or ``.``, so other tables whose names begin alike do not match.
    """
    return f"{folder.rstrip('/')}/{{{name}.parquet,{name}[-_.][0-9]*.parquet}}"


def file_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                max_files: int | None = None) -> DataFrame:
    """A stream of a table's Parquet files as they land, whether in ``folder`` or in a folder of their own.

    All files that wait are taken in one micro-batch, unless ``max_files`` bounds it.
    """
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(table_files(folder, name))


def stored_once(merge: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that computes its micro-batch once, however often ``merge`` reads it."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            merge(batch, batch_id)
        finally:
            batch.unpersist()

    return run


def run_to_completion(writer: DataStreamWriter, checkpoint: str) -> None:
    """Processes everything available now (then stops), checkpointing progress."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def schema_of(spark: SparkSession, folder: str, name: str) -> T.StructType:
    return spark.read.parquet(table_files(folder, name)).schema
