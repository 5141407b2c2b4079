"""Removal of lines that repeat, or nearly repeat, an earlier line anywhere in the corpus.

An exact set-similarity self-join over lines. A line's tokens are its runs of five words, ordered by
rarity; the prefix filter proposes partners, the length and positional filters thin them out, and what
is left is compared by exact Jaccard similarity. A line is removed if any earlier line is similar
enough, whether or not that line is itself removed, so the result does not depend on processing order.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockstats.llm import similar_sets as sim
from blockstats.llm.tables import map_arrow, stored
from blockstats.llm.text_sets import distinct_sets, shingles, split_lines, split_words, text_blocks


def find_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5,
                        similarity: Fraction = Fraction(4, 5)) -> DataFrame:
    """The lines to remove: (id, line, first_id, first_line), lines counted from 0 in ``\\n``-split texts.

    Lines are ranked by id, then position. (first_id, first_line) is the smallest-ranked line whose set
    of ``words``-word runs (A-Z folded to lower case; a shorter line is one run) has a Jaccard similarity
    of at least ``similarity``; the row's line ranks after it.

    Lines without a word, null texts and empty texts are never listed. Documents with a null id rank
    first. Rows that share an id count as one document, so a repeated row removes nothing from its
    like. Other columns are ignored.
    """
    return _repeated_lines(docs, id_column, text_column, words, similarity) \
        .select(F.col("id").alias(id_column), "line", "first_id", "first_line")


def _repeated_lines(docs: DataFrame, id_column: str, text_column: str, words: int, similarity: Fraction) -> DataFrame:
    """(id, text_hash, line, first_id, first_line): the hash tells different texts under one id apart."""
    kind = docs.schema[id_column].dataType.simpleString()
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def line_shingles(block):
        begins = split_lines(block)
        found = split_words(block.data, begins)
        return begins, shingles(found, len(begins) - 1, words)

    def lines_in_texts(block, begins):
        row = np.searchsorted(block.offsets, begins[:-1], side="right") - 1
        return row, np.arange(len(row)) - np.searchsorted(begins, block.offsets[row])

    def hashes_of(batch):
        for block in text_blocks(batch.column(0)):
            yield line_shingles(block)[1][1]

    classes = sim.rarity_classes(sim.count_rarity(source.select("text"), hashes_of))

    def lines_of(batches):
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                begins, (unit, hashes) = line_shingles(block)
                sets = sim.rarity_sorted_sets(unit, hashes, len(begins) - 1, classes)
                row, line = lines_in_texts(block, begins)
                used = pa.array(np.flatnonzero(sets.sizes))
                of_text = pa.array(row + block.first_row)
                yield pa.record_batch([
                    batch.column(0).take(of_text), batch.column(1).take(of_text), pa.array(line.astype(np.int32)),
                    pa.array(sets.sizes.astype(np.int32)), pa.array(sets.digests()), sim.prefixes(sets, similarity)],
                    names=["id", "text_hash", "line", "n", "digest", "prefix"]).take(used)

    lines = stored(map_arrow(
        source.select("id", F.xxhash64("text"), "text"), lines_of,
        f"id {kind}, text_hash bigint, line int, n int, digest bigint, prefix array<bigint>"), "lines")
    distinct = stored(lines.groupBy("digest").agg(
        F.min(F.struct("id", "line")).alias("first"), F.count("*").alias("copies"), F.first("n").alias("n"),
        F.first("prefix").alias("prefix")), "distinct-lines")

    postings = distinct.select(F.col("digest").alias("item"), F.col("n").alias("size"),
                               F.posexplode("prefix").alias("position", "token"))
    members = stored(sim.components(sim.candidate_links(postings, similarity)), "candidates")
    candidates = distinct.join(members, distinct.digest == members.item).select("item", "root", "first")
    wanted = sim.hashed_filter(candidates, F.col("first.id"))

    def candidate_sets(batches):
        for batch in batches:
            batch = batch.filter(pa.array(sim.has_bit(wanted, batch.column(0).to_numpy() & (32 * len(wanted) - 1))))
            for block in text_blocks(batch.column(1)):
                begins, (unit, hashes) = line_shingles(block)
                row, line = lines_in_texts(block, begins)
                sets = distinct_sets(unit, hashes, hashes, len(begins) - 1)
                keys = pa.ListArray.from_arrays(pa.array(sets.starts.astype(np.int32)), pa.array(sets.keys.view(np.int64)))
                yield pa.record_batch([
                    pa.array(sets.digests()), batch.column(0).take(pa.array(row + block.first_row)),
                    pa.array(line.astype(np.int32)), keys], names=["item", "document", "line", "keys"]) \
                    .filter(pa.array(sets.sizes > 0))

    sets = map_arrow(source.select(F.xxhash64("id").alias("document"), "text"), candidate_sets,
                     "item bigint, document bigint, line int, keys array<bigint>")
    groups = sim.comparison_groups(members).join(candidates.select(
        "item", F.col("first.id").alias("id"), F.xxhash64("first.id").alias("document"), "first.line"), "item")

    def compare(table: pa.Table) -> pa.Table:
        return _earlier_lines(table, similarity)

    similar = sim.sets_to_compare(sets, groups, ["document", "line"]) \
        .select("item", "keys", "id", "line", "group", "i", "j") \
        .groupBy("group", "i", "j").applyInArrow(compare, f"item bigint, id {kind}, line int") \
        .groupBy("item").agg(F.min(F.struct("id", "line")).alias("near"))
    first = F.coalesce("near", "first")
    repeated = distinct.select("digest", "first", "copies").join(similar, distinct.digest == similar.item, "left") \
        .filter("copies > 1 or near is not null") \
        .select("digest", first["id"].alias("first_id"), first["line"].alias("first_line"))
    repeated = stored(repeated, "repeated-lines")
    return lines.select("id", "text_hash", "line", "digest").join(repeated, "digest") \
        .filter(~(F.col("id").eqNullSafe(F.col("first_id")) & (F.col("line") == F.col("first_line")))) \
        .select("id", "text_hash", "line", "first_id", "first_line")


def _earlier_lines(table: pa.Table, similarity: Fraction) -> pa.Table:
    """For each set of one group that has one, its first similar line that ranks before its own."""
    order = pc.sort_indices(table.select(["id", "line", "item"]), [("id", "ascending"), ("line", "ascending")],
                            null_placement="at_start")
    ranked = table.take(order)
    items, rows = np.unique(ranked.column("item").to_numpy(), return_index=True)
    rows = np.sort(rows)
    ranked = ranked.take(pa.array(rows))
    index = sim.OverlapIndex(sim.list_arrays(ranked.column("keys")))
    p, q = similarity.numerator, similarity.denominator
    item, first = [], []
    for k in range(1, len(rows)):
        overlap = index.count(index.members(k))[:k]
        near = overlap * (p + q) >= p * (index.sizes[k] + index.sizes[:k])
        earliest = int(np.argmax(near))
        if near[earliest]:
            item.append(k)
            first.append(earliest)
    return pa.table({"item": ranked.column("item").take(pa.array(item, pa.int64())),
                     "id": ranked.column("id").take(pa.array(first, pa.int64())),
                     "line": ranked.column("line").take(pa.array(first, pa.int64()))})


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          words: int = 5, similarity: Fraction = Fraction(4, 5)) -> DataFrame:
    """``docs`` without the lines that :func:`find_repeated_lines` lists; all columns are kept.

    A document whose every worded line repeats earlier ones is dropped. Documents that had no words to
    begin with stay as they are. Where different texts share an id, each loses only its own repeated lines.
    """
    repeated = _repeated_lines(docs, id_column, text_column, words, similarity) \
        .groupBy(F.col("id").alias("repeated_in"), "text_hash").agg(F.collect_set("line").alias("repeated_lines"))
    text = F.col(f"document.`{text_column}`")
    kept = F.array_join(F.filter(F.split(text, "\n", -1), lambda _, k: ~F.array_contains("repeated_lines", k)), "\n")
    touched = F.col("repeated_lines").isNotNull()
    joined = docs.select(F.struct("*").alias("document")) \
        .join(repeated, F.col(f"document.`{id_column}`").eqNullSafe(F.col("repeated_in"))
              & (F.xxhash64(text) == F.col("text_hash")), "left") \
        .select("document", F.when(touched, kept).otherwise(text).alias("left"), touched.alias("touched"))
    return joined.filter(~F.col("touched") | F.col("left").rlike(r"[^\x20\x09-\x0D]")) \
        .select(*[F.col("left").alias(c) if c == text_column else F.col(f"document.`{c}`") for c in docs.columns])


def repeated_lines(spark, folder: str) -> DataFrame:
    """Lines of the ``documents`` table that repeat an earlier line, with that line's place."""
    return find_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
