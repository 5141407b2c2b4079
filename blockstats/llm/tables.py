"""Stored intermediate tables and Arrow tasks for the corpus operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from blockstats.session import fresh_path, ship_package


DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new table in the shared folder and reads it back, which cuts its lineage.

    What was shuffled for it is removed once the table is written. Otherwise it would stay on disk until
    the driver happens to collect garbage, and add up over the tables of a job.
    """
    path, conf = fresh_path(df.sparkSession, "llm", name), df.sparkSession.conf
    before = conf.get(DROP_SHUFFLES, "false")
    conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(DROP_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Gives back to the system what a finished task has freed: workers live on and would keep it for the next stage."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def map_arrow(df: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """``mapInArrow`` with this package available to the workers, which release their memory after each task."""
    ship_package(df.sparkSession)

    def run(batches):
        yield from task(batches)
        release_memory()

    return df.mapInArrow(run, schema)
