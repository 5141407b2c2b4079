"""ZIP archives in a folder expanded into a table of members, in parallel over archives."""

from __future__ import annotations

import io
import posixpath
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockstats.session import ship_package

MEMBER_SCHEMA = "archive string, member string, size bigint, content binary"


def expand_archives(batches):
    """(path, content) batches of archive files -> one row per member, bytes included."""
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            name = posixpath.basename(path)
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                for info in zf.infolist():
                    if info.is_dir():
                        continue
                    data = zf.read(info)
                    rows.append((name, info.filename, len(data), data))
        yield pd.DataFrame(rows, columns=["archive", "member", "size", "content"])


def archive_scan(spark: SparkSession, folder: str, glob: str = "*.zip") -> DataFrame:
    """One row per (archive, member) of every archive in ``folder``.

    Only names matching ``glob`` (anchored, so ``notes.zip.txt`` is not an archive) are read.
    Each archive is read whole into one task (an archive must fit in a task's memory); archives
    are spread over tasks, one per archive, and a member name found in two archives gives two
    rows, keyed by archive.
    """
    ship_package(spark)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "false").load(folder).select("path", "content"))
    spread = files.repartition(F.col("path"))
    return spread.mapInPandas(expand_archives, MEMBER_SCHEMA)
