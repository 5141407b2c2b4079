"""The development monitor's dated copies: a partitioned snapshot store, a resumable refresh,
a latest-state table upserted snapshot by snapshot, and the changes between copies.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockstats.session import product_path
from blockstats.sources.tables import DEVELOPMENT_COLUMNS, declared_schema, read_table

DEVELOPMENT_SCHEMA = declared_schema("developments")
# Columns a revision is detected on: everything but the row position and the copy's date.
COMPARED_COLUMNS = [c for c in DEVELOPMENT_COLUMNS if c not in ("source_row", "snapshot")]
LATEST_COLUMNS = [*DEVELOPMENT_COLUMNS, "first_snapshot", "withdrawn"]


# --- snapshot store ------------------------------------------------------------------------

def snapshot_store(developments: DataFrame, path: str, dynamic: bool = True) -> None:
    """Writes rows partitioned by ``snapshot``; with ``dynamic`` only the days present are replaced."""
    (developments.select(*DEVELOPMENT_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
     .partitionBy("snapshot").parquet(path))


def snapshot_scan(spark: SparkSession, path: str, day: str) -> DataFrame:
    """The copy of one day. The partition filter prunes every other day's folder, and the declared
    schema keeps ``snapshot`` as text (no type inference on folder names)."""
    return (spark.read.schema(DEVELOPMENT_SCHEMA).parquet(path)
            .where(F.col("snapshot") == F.lit(day)).select(*DEVELOPMENT_COLUMNS))


def copy_marks(developments: DataFrame) -> dict[str, int]:
    """A mark for each day's copy that changes when the copy does.

    It is made of the path, size and time of change of the files that hold the day, so only the column
    ``snapshot`` is read. Rows that come from no file are marked by their content instead.
    """
    dated = developments.where("snapshot is not null")
    file = [f"_metadata.{c}" for c in ("file_path", "file_size", "file_modification_time")]
    try:
        parts = dated.select("snapshot", F.xxhash64(*file).alias("part")).distinct()
    except AnalysisException:
        parts = dated.select("snapshot", F.xxhash64(*DEVELOPMENT_COLUMNS).alias("part"))
    marks = parts.groupBy("snapshot").agg(F.sum(F.col("part").cast("decimal(38,0)")).cast("string").alias("mark"))
    return {r["snapshot"]: r["mark"] for r in marks.collect()}


class _Progress:
    """What a job has finished, in the order of its steps; a later entry for a day replaces an earlier one."""

    _SCHEMA = "day string, mark string, step bigint, start bigint"

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        try:
            rows = spark.read.schema(self._SCHEMA).parquet(path).collect()
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = []
        self.entries = sorted(rows, key=lambda r: r["step"] or 0)

    def marks(self, start: int = 0) -> dict[str, str]:
        """The last mark of each day, among entries made since the given start."""
        return {r["day"]: r["mark"] for r in self.entries if (r["start"] or 0) >= start}

    def record(self, day: str, mark: str, start: int = 0) -> None:
        step = 1 + max((r["step"] or 0 for r in self.entries), default=0)
        entry = self._spark.createDataFrame([(day, mark, step, start)], self._SCHEMA)
        entry.write.mode("append").parquet(self._path)
        self.entries += entry.collect()


def snapshot_refresh(spark: SparkSession, developments: DataFrame, store: str) -> DataFrame:
    """Stores each dated copy in its own partition, one day at a time in date order.

    A day is written with dynamic partition overwrite (only its folder is replaced, and the new files
    appear when the write commits), then recorded with the mark of its copy. A restart skips days whose
    copy is stored already; one that has been replaced since, or was interrupted before its record, is
    written again. Returns per-day row and project counts of the store, none for an empty input.
    """
    data_path, progress = f"{store}/data", _Progress(spark, f"{store}/progress")
    done = progress.marks()
    for day, mark in sorted(copy_marks(developments).items()):
        if done.get(day) != mark:
            snapshot_store(developments.where(F.col("snapshot") == F.lit(day)), data_path)
            progress.record(day, mark)
    stored = spark.read.schema(DEVELOPMENT_SCHEMA).parquet(data_path) if progress.entries else developments
    return stored.groupBy("snapshot").agg(F.count(F.lit(1)).alias("row_count"),
                                          F.countDistinct("development_key").alias("project_count"))


# --- latest state ----------------------------------------------------------------------------

def merge_latest(state: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Upserts monitor rows (one or more snapshots) into the latest-state table.

    Per project: the row of the latest snapshot that has it (smallest ``source_row`` within
    it), the earliest snapshot seen, and whether it is absent from the latest snapshot seen.
    Merging the same rows again changes nothing. One aggregation on ``development_key``.
    """
    incoming = rows.select(*DEVELOPMENT_COLUMNS, F.col("snapshot").alias("first_snapshot"))
    both = incoming if state is None else state.select(*DEVELOPMENT_COLUMNS, "first_snapshot").unionByName(incoming)
    others = [c for c in DEVELOPMENT_COLUMNS if c != "development_key"]
    order = F.struct(F.col("snapshot"), (-F.col("source_row")).alias("r"))
    g = both.groupBy("development_key").agg(
        F.max_by(F.struct(*others), order).alias("_row"), F.min("first_snapshot").alias("first_snapshot"))
    latest = both.select(F.max("snapshot")).scalar()
    return g.select(*[F.col(f"_row.{c}").alias(c) if c != "development_key" else F.col(c) for c in DEVELOPMENT_COLUMNS],
                    "first_snapshot", (F.col("_row.snapshot") != latest).alias("withdrawn"))


def latest_upsert_by_snapshot(spark: SparkSession, developments: DataFrame, store: str) -> DataFrame:
    """Applies the dated copies not yet applied, in ascending order, each upsert stored as a new version.

    Versions are numbered in the order in which they are committed. Each is written from the one
    before it and one copy, then recorded with its day in a progress table; a restart resumes after
    the last recorded version (an unrecorded, interrupted version is rewritten whole). A back-filled
    copy, older than some already applied, is merged like any other.

    If a copy that was applied has been replaced or withdrawn since, its old rows cannot be taken out of
    the state, so all copies are applied again from the first. Without any copy the result is empty.
    """
    marks = copy_marks(developments)
    progress = _Progress(spark, f"{store}/progress")
    last = progress.entries[-1] if progress.entries else None
    start = last["start"] or 0 if last else 0
    done = progress.marks(start)
    if any(marks.get(day) != mark for day, mark in done.items()):
        start, done = last["step"] or 0, {}
    version = lambda step: f"{store}/v{step:05d}"
    state = spark.read.parquet(version(last["step"])) if done else None
    for day, mark in sorted(marks.items()):
        if day not in done:
            path = version(1 + max((r["step"] or 0 for r in progress.entries), default=0))
            merge_latest(state, developments.where(F.col("snapshot") == F.lit(day))).write.mode("overwrite").parquet(path)
            progress.record(day, mark, start)
            state = spark.read.parquet(path)
    return (merge_latest(None, developments) if state is None else state).select(*LATEST_COLUMNS)


# --- changes between copies -----------------------------------------------------------------

def snapshot_changes(developments: DataFrame) -> DataFrame:
    """Projects added, removed or revised between each copy and the one before it.

    Each (copy, project) is reduced to its first row. A project's rows, one a copy at most, then come
    together in one group, where every copy is compared with the one before it.
    """
    others = [c for c in DEVELOPMENT_COLUMNS if c not in ("snapshot", "development_key")]
    dated = developments.where("snapshot is not null and development_key is not null")
    firsts = dated.groupBy("snapshot", "development_key").agg(
        F.min_by(F.struct(*others), F.col("source_row")).alias("_row"))
    projects = firsts.groupBy("development_key").agg(
        F.map_from_entries(F.collect_list(F.struct("snapshot", "_row"))).alias("_copies"))
    days = sorted(r[0] for r in dated.select("snapshot").distinct().collect())
    pairs = F.array(*[F.struct(F.lit(day).alias("snapshot"), F.lit(before).alias("previous_snapshot"))
                      for before, day in zip(days, days[1:])]).cast("array<struct<snapshot:string,previous_snapshot:string>>")
    joined = projects.select("development_key", "_copies", F.inline(pairs)).select(
        "snapshot", "previous_snapshot", "development_key",
        F.try_element_at("_copies", F.col("snapshot")).alias("_cur"),
        F.try_element_at("_copies", F.col("previous_snapshot")).alias("_prev")) \
        .where(F.col("_cur").isNotNull() | F.col("_prev").isNotNull())
    compared = [c for c in COMPARED_COLUMNS if c != "development_key"]
    diffs = F.filter(F.array(*[F.when(~F.col(f"_cur.{c}").eqNullSafe(F.col(f"_prev.{c}")), F.lit(c))
                               for c in compared]), lambda x: x.isNotNull())
    change = (F.when(F.col("_prev").isNull(), F.lit("added"))
              .when(F.col("_cur").isNull(), F.lit("removed"))
              .otherwise(F.lit("changed")))
    empty = F.array().cast("array<string>")
    out = joined.select(
        "snapshot", "previous_snapshot", "development_key", change.alias("change_type"),
        F.when(F.col("_prev").isNotNull() & F.col("_cur").isNotNull(), F.array_sort(diffs)).otherwise(empty)
        .alias("changed_columns"))
    return out.where((F.col("change_type") != "changed") | (F.size("changed_columns") > 0))


# --- jobs over a folder of tables ---------------------------------------------------------

def developments_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "developments")


def snapshot_scan_from_tables(spark: SparkSession, tables_dir: str, day: str = "221209") -> DataFrame:
    """Stores every copy partitioned by day, then reads the given day's partition only."""
    store = product_path(spark, tables_dir, "monitor", "snapshots")
    snapshot_store(developments_table(spark, tables_dir), store, dynamic=False)
    return snapshot_scan(spark, store, day)


def snapshot_refresh_run(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    return snapshot_refresh(spark, developments_table(spark, tables_dir),
                            store or product_path(spark, tables_dir, "monitor", "refresh"))


def developments_latest_upsert_from_tables(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    return latest_upsert_by_snapshot(spark, developments_table(spark, tables_dir),
                                     store or product_path(spark, tables_dir, "monitor", "latest"))


def snapshot_changes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_changes(developments_table(spark, tables_dir))


# --- reference SQL (DuckDB) ---------------------------------------------------------------

_COLS = ", ".join(DEVELOPMENT_COLUMNS)

DEVELOPMENTS_LATEST_UPSERT_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY development_key ORDER BY snapshot DESC, source_row) AS rn,
         min(snapshot) OVER (PARTITION BY development_key) AS first_snapshot
  FROM developments)
SELECT {_COLS}, first_snapshot, snapshot <> (SELECT max(snapshot) FROM developments) AS withdrawn
FROM r WHERE rn = 1
"""

SNAPSHOT_SCAN_SQL = f"SELECT {_COLS} FROM developments WHERE snapshot = '221209'"

SNAPSHOT_REFRESH_RUN_SQL = """
SELECT snapshot, count(*) AS row_count, count(DISTINCT development_key) AS project_count
FROM developments GROUP BY snapshot
"""

_DIFFS = ", ".join(f"CASE WHEN c.{x} IS DISTINCT FROM p.{x} THEN '{x}' END"
                   for x in COMPARED_COLUMNS if x != "development_key")

SNAPSHOT_CHANGES_SQL = f"""
WITH f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY snapshot, development_key ORDER BY source_row) AS rn
                 FROM developments) x WHERE rn = 1),
d AS (SELECT snapshot, lag(snapshot) OVER (ORDER BY snapshot) AS previous_snapshot
      FROM (SELECT DISTINCT snapshot FROM developments) s),
pairs AS (SELECT * FROM d WHERE previous_snapshot IS NOT NULL),
cur AS (SELECT pairs.snapshot, pairs.previous_snapshot, f.* EXCLUDE (snapshot) FROM f JOIN pairs USING (snapshot)),
prv AS (SELECT pairs.snapshot, pairs.previous_snapshot, f.* EXCLUDE (snapshot)
        FROM f JOIN pairs ON f.snapshot = pairs.previous_snapshot),
j AS (
  SELECT coalesce(c.snapshot, p.snapshot) AS snapshot, coalesce(c.previous_snapshot, p.previous_snapshot) AS previous_snapshot,
         coalesce(c.development_key, p.development_key) AS development_key,
         CASE WHEN p.development_key IS NULL THEN 'added' WHEN c.development_key IS NULL THEN 'removed'
              ELSE 'changed' END AS change_type,
         CASE WHEN p.development_key IS NOT NULL AND c.development_key IS NOT NULL
              THEN list_sort(list_filter([{_DIFFS}], lambda v: v IS NOT NULL)) ELSE []::VARCHAR[] END AS changed_columns
  FROM cur c FULL OUTER JOIN prv p
    ON c.snapshot = p.snapshot AND c.development_key = p.development_key)
SELECT * FROM j WHERE change_type <> 'changed' OR len(changed_columns) > 0
"""
