"""Session helpers: building a session, the shared work folder, lineage cuts."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "blockstats",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the package relies on.

    AQE is on (runtime coalescing and skew-join splitting), the session time zone is UTC and the
    streaming state store is RocksDB, which keeps large deduplication state off the JVM heap.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written intermediate tables.

    Reads ``spark.checkpoint.dir`` (or a directory set with ``setCheckpointDir``). Only a local
    session with neither gets a fresh private folder of its own; a cluster session without one is
    an error, since a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="blockstats-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for the outputs of the ``*_from_tables`` jobs."""
    return "/".join([shared_dir(spark), "blockstats", *parts])


def product_path(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """The stored output of a job over ``tables_dir``: the same on every call, and apart from other inputs'."""
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, source, *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared folder (for per-run scratch tables)."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder.

    Used before iterative algorithms so that every pass reads stored rows instead of
    recomputing the plan, and so that a lost executor recomputes only from the checkpoint.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Zips the package into the shared folder and registers it with ``addPyFile``; Spark
    then distributes it to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    target_dir = work_path(spark, "pyfiles", app)
    local_target = target_dir[len("file:"):] if target_dir.startswith("file:") else target_dir
    if "://" in local_target:
        local_target = tempfile.mkdtemp(prefix="blockstats-pyfiles-")
    os.makedirs(local_target, exist_ok=True)
    archive = os.path.join(local_target, "blockstats.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _dirs, files in os.walk(package_dir):
            if "__pycache__" in dirpath:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
