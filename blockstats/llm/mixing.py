"""Mixing of sources to target weights, in DataFrame operations only.

Each source gets a share of the word budget by its weight, but never more than a maximum number of
epochs. What a capped source cannot take is shared out again among the rest by weight, until no source
is above its cap (water-filling). A source's target is then met with whole repetitions of all its
documents and one seeded partial repetition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockstats.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
_BIN_SHIFT = 52


def word_count(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def cycled_weights(sizes: DataFrame, weights: list[float]) -> DataFrame:
    """Gives the sources, in code-point order with null last, the weights in turn."""
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))


def fill_targets(sizes: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Adds ``target`` to (source, source_size, weight): the capped water-filling of ``budget`` words.

    Sources are taken in the order in which they reach their caps. A source is capped when the level
    (words for each unit of weight) left after all earlier caps would still lift it to its own cap. The
    level at the first source that stays below holds for all the rest. ``sizes`` has a row for each
    source, so its global windows do not grow with the documents.
    """
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    earlier = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = F.when(rest > 0, (F.lit(float(budget)) - earlier) / rest).otherwise(0.0)
    everything = Window.partitionBy(F.lit(1))
    below = F.min(F.when(~F.col("capped"), F.struct("full_at", F.col("source").isNull(), "source", "level"))).over(everything)
    return (sizes.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
            .withColumn("full_at", F.when(F.col("weight") > 0, F.col("cap") / F.col("weight")).otherwise(float("inf")))
            .withColumn("level", level).withColumn("capped", F.col("full_at") <= F.col("level"))
            .withColumn("below", below["level"])
            .withColumn("target", F.when(F.col("capped"), F.col("cap"))
                        .otherwise(F.least("cap", F.col("weight") * F.greatest("below", F.lit(0.0)))))
            .drop("cap", "full_at", "level", "capped", "below"))


def _fitting(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """(of, last_key, used) for each source in ``limits`` (of, limit): how far its rows fit, in the order of their keys.

    ``used`` is the size of all rows with keys up to ``last_key``, the most that ``limit`` allows. The keys
    are counted in bins first, so only one bin of a source is ever put in order.
    """
    same = F.col("source").eqNullSafe(F.col("of"))
    key_bin = F.shiftright("key", _BIN_SHIFT).alias("bin")
    bins = rows.groupBy("source", key_bin).agg(F.sum("size").alias("size"))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("bin"))
    first_over = bins.withColumn("before", running - F.col("size")).join(limits, same) \
        .groupBy("of", "limit").agg(
            F.min(F.when(F.col("before") + F.col("size") > F.col("limit"), F.struct("bin", "before"))).alias("edge"),
            F.sum("size").alias("all"))
    edges = stored(first_over.select("of", "limit", F.col("edge.bin").alias("edge_bin"), "edge.before", "all"), "edges")
    inside = rows.join(edges, same & (F.shiftright("key", _BIN_SHIFT) == F.col("edge_bin"))) \
        .groupBy("of", "limit", "before", "key").agg(F.sum("size").alias("size"))
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("of").orderBy("key"))
    last = inside.withColumn("reached", reached).filter("reached <= limit") \
        .groupBy(F.col("of").alias("cut_of")).agg(F.max(F.struct("reached", "key")).alias("cut"))
    before_bin = F.try_subtract(F.shiftleft("edge_bin", _BIN_SHIFT), F.lit(1))  # null before the first bin
    whole = F.col("edge_bin").isNull()
    return edges.join(last, F.col("of").eqNullSafe(F.col("cut_of")), "left").select(
        "of", F.when(whole, F.lit((1 << 63) - 1)).otherwise(F.coalesce("cut.key", before_bin)).alias("last_key"),
        F.when(whole, F.col("all")).otherwise(F.coalesce("cut.reached", "before")).alias("used"))


class Mix:
    """The plan of a mix: how often each document of each source is taken.

    ``docs`` needs an id, a text and a source column; a null source is a source like any other. Documents
    of a source are ordered by a seeded hash of id and text. The partial repetition takes them in this
    order as far as the target allows, without those that are longer than all of it, and fills what is
    left with the shortest others. So a source misses its target by less than its shortest unused document.
    Reruns agree. Rows that are equal in id and text are taken alike. Texts without words weigh nothing
    and follow the same rule.
    """

    def __init__(self, docs: DataFrame, weights: list[float], share: float = 1.5, max_epochs: float = 2.0,
                 seed: int = 17, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source"):
        self._source = source_column
        self._text = text_column
        self._key = F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column))
        self.sized = stored(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                                        word_count(F.col(text_column)).alias("size"), self._key.alias("key")), "sized")
        self.plan = self._plan(weights, share, max_epochs)

    def _plan(self, weights, share, max_epochs) -> DataFrame:
        sizes = stored(self.sized.groupBy("source").agg(F.sum("size").alias("source_size")), "sizes")
        budget = share * (sizes.agg(F.sum("source_size")).first()[0] or 0)
        repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
        targets = stored(fill_targets(cycled_weights(sizes, weights), budget, max_epochs)
                         .withColumn("repeats", repeats.cast("bigint"))
                         .withColumn("partial", F.col("target") - F.col("repeats") * F.col("source_size")), "targets")
        same = F.col("source").eqNullSafe(F.col("of"))

        limits = targets.select(F.col("source").alias("of"), F.col("partial").alias("limit"))
        short = self.sized.join(limits, same).filter("size <= limit").select("source", "key", "size")
        cut = _fitting(short, limits.filter("limit > 0"))
        targets = stored(targets.join(cut, same, "left").drop("of")
                         .withColumn("gap", F.col("partial") - F.coalesce("used", F.lit(0))).drop("used"), "targets")

        # the shortest of the others: all up to some size, and of the next size as many as fit
        rest = self.sized.join(targets.select(F.col("source").alias("of"), "gap", "partial", "last_key"), same) \
            .filter((F.col("size") <= F.col("gap")) & ~self._in_order())
        by_size = rest.groupBy("of", "gap", "size").agg(F.count("*").alias("n"))
        running = F.sum(F.col("n") * F.col("size")).over(Window.partitionBy("of").orderBy("size"))
        over = F.when(F.col("running") > F.col("gap"), F.struct("size", (F.col("running") - F.col("n") * F.col("size")).alias("before")))
        filled = stored(by_size.withColumn("running", running).groupBy("of", "gap").agg(F.min(over).alias("next"))
                        .select("of", F.coalesce("next.size", F.floor("gap") + 1).alias("next_size"),
                                (F.col("gap") - F.coalesce("next.before", "gap")).alias("limit")), "filled")
        next_size = rest.select("source", "key", "size").join(filled, same & (F.col("size") == F.col("next_size"))) \
            .select("source", "key", "size")
        last = _fitting(next_size, filled.select("of", "limit")).select(F.col("of").alias("last_of"), F.col("last_key").alias("fill_key"))
        filled = filled.join(last, F.col("of").eqNullSafe(F.col("last_of")), "left").drop("last_of", "limit")
        return stored(targets.join(filled, same, "left").select(
            F.col("source").alias("mixed_source"), "source_size", "target", "repeats", "partial", "last_key", "next_size", "fill_key"), "mix")

    @staticmethod
    def _in_order(key: str = "key", size: str = "size") -> Column:
        """Whether the partial repetition takes a document in the order of the keys."""
        return F.coalesce((F.col(key) <= F.col("last_key")) & (F.col(size) <= F.col("partial")), F.lit(False))

    def _copies(self, key: str, size: str) -> Column:
        fills = (F.col(size) < F.col("next_size")) | ((F.col(size) == F.col("next_size")) & (F.col(key) <= F.col("fill_key")))
        return F.col("repeats") + F.when(self._in_order(key, size) | F.coalesce(fills, F.lit(False)), 1).otherwise(0)

    def shares(self) -> DataFrame:
        """A row for each document: id, size, source_size, target (its source's) and taken words."""
        return self.sized.join(self.plan, F.col("source").eqNullSafe(F.col("mixed_source"))) \
            .select("id", "size", "source_size", "target", (F.col("size") * self._copies("key", "size")).alias("taken"))

    def repeated(self, docs: DataFrame) -> DataFrame:
        """``docs`` with each row as often as the mix takes it, all columns kept."""
        planned = docs.select(F.struct("*").alias("_document"), self._key.alias("_key"), word_count(F.col(self._text)).alias("_size")) \
            .join(self.plan, F.col(f"_document.`{self._source}`").eqNullSafe(F.col("mixed_source"))) \
            .select("_document", self._copies("_key", "_size").alias("_copies"))
        return planned.filter("_copies > 0") \
            .select("_document", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("_document.*")


def document_shares(spark, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes: weights 5, 2, 1 in turn, 150% of all words."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return Mix(docs, [5, 2, 1]).shares().withColumnRenamed("id", "doc_id")
