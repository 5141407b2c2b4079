"""Consecutive 1-based row numbers in a global order, without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockstats.session import materialize

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def row_numbers(df: DataFrame, order_by: Sequence[str], name: str = "row_number") -> DataFrame:
    """Adds ``name`` = 1..n in ascending ``order_by`` order (missing values last), as the first column.

    The rows are range-partitioned on the order and sorted within each partition, then stored
    with a reliable checkpoint so both passes below see the same rows. Each row's position in
    its partition comes from ``monotonically_increasing_id`` (partition index in the high bits);
    per-partition counts (one row per partition) give the offsets, which are joined back with
    a broadcast of that partition-sized table. No step gathers the data into one task.
    """
    keys = [F.col(c).asc_nulls_last() for c in order_by]
    ordered = materialize(df.repartitionByRange(*keys).sortWithinPartitions(*keys))
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK)) + F.lit(1))
    return numbered.select(name, *df.columns)
