"""A persistent index of text digests against which new deliveries are deduplicated.

The index is a Parquet table with one row for each distinct text: its SHA-256 digest and the id of the
document that stays. It is bucketed and sorted by digest, so a delivery meets it in a sort-merge
anti-join without shuffling what is already stored; what is new is appended. Digests from earlier
deliveries win, so a document once accepted stays accepted.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockstats.llm.tables import stored
from blockstats.session import fresh_path


def text_digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, digest): SHA-256 of each whole text in UTF-8; a null text counts as empty."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(F.col(id_column).alias("id"), F.unhex(F.sha2(text, 256)).alias("digest"))


class DigestIndex:
    """Opens the index stored at ``path``, or creates it there with ``buckets`` buckets.

    The number of buckets is stored beside the index, and one that exists keeps its own.
    ``id_type`` is the type of the document ids. Every delivery may hold repeats of its own. Adding a
    delivery again, as after a crash, changes nothing: its digests are found and their ids are the same.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int, id_type: str = "bigint"):
        self._spark = spark
        self._buckets = self._layout(f"{path.rstrip('/')}-layout", int(buckets))
        self.table = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id {id_type}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self._buckets} BUCKETS LOCATION '{path}'")

    def _layout(self, path: str, buckets: int) -> int:
        try:
            return self._spark.read.schema("buckets int").parquet(path).first()[0]
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
        self._spark.createDataFrame([(buckets,)], "buckets int").write.parquet(path)
        return buckets

    def entries(self) -> DataFrame:
        return self._spark.table(self.table)

    def add(self, digests: DataFrame) -> None:
        """Appends the texts of (id, digest) rows that the index lacks; of equal new texts the largest id stays.

        The delivery is reduced to one row for each text before it meets the index, so thousands of
        copies cost no more than one. Null ids lose to any other.
        """
        texts = digests.groupBy("digest").agg(F.max("id").alias("keep_id"))
        new = stored(texts.join(self.entries().hint("merge"), "digest", "left_anti"), "new-digests")
        new.repartition(self._buckets, "digest").write.mode("append").format("parquet") \
            .bucketBy(self._buckets, "digest").sortBy("digest").saveAsTable(self.table)

    def decisions(self, digests: DataFrame) -> DataFrame:
        """For every (id, digest) row: the id that stays, the number of rows with this text, and whether it is kept.

        Rows that share both id and text are the same document and share its fate.
        """
        sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
        groups = stored(sizes.join(self.entries(), "digest"), "digest-groups")
        return digests.join(groups, "digest").select(
            "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among the ``documents``: the largest id of each text stays.

    The table is taken in as two deliveries into a new index, the half with the larger ids first.
    """
    digests = stored(text_digests(spark.read.parquet(f"{folder}/documents.parquet")), "digests")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = DigestIndex(spark, fresh_path(spark, "llm", "digest-index"), buckets, digests.schema["id"].dataType.simpleString())
    middle = digests.agg(F.floor((F.min("id") + F.max("id")) / 2)).first()[0] or 0
    later = F.coalesce(F.col("id") > middle, F.lit(False))
    for delivery in (later, ~later):
        index.add(digests.filter(delivery))
    return index.decisions(digests).withColumnRenamed("id", "doc_id")
