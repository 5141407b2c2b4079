"""Removal of passages that repeat across documents, wherever in a line they begin or end.

A passage repeats if its words do, A-Z folded to lower case and white space aside. Every run of
``min_words`` words is looked at, but only few are compared one by one. Each run is represented by the
smallest hash of the shorter runs in it, so equal runs have equal representatives, and neighbouring runs
mostly share theirs. What has a representative of its own is passed over; stretches that are alike
wherever their representative occurs are compared whole. Lines with fewer words are compared as they are.
The first occurrence by id and position stays. Places in the original text are kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockstats.llm.similar_sets import bit_vector, has_bit
from blockstats.llm.tables import map_arrow, stored
from blockstats.llm.text_sets import TextBlock, Words, mix, range_hashes, split_lines, split_words, text_blocks

LEAST_BITS, MOST_BITS = 1 << 20, 1 << 28


def _stretches(words: Words, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring runs of ``size`` words with the same representative: (representative, first run, runs).

    ``text`` tells the text of each word; a run is known by its first word and lies in one text.
    """
    n, part = len(text), max(1, size // 2)
    if n < size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    begin = np.arange(n - part + 1)
    least, width, span = range_hashes(words.hashes, begin, begin + part), size - part + 1, 1
    while span < width:
        step = min(span, width - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    runs = np.flatnonzero(text[:n - size + 1] == text[size - 1:])
    least = least[runs]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (text[runs[1:]] != text[runs[:-1]])
    first = np.flatnonzero(new)
    return mix(least[first]).view(np.int64), runs[first], np.diff(np.append(first, len(runs)))


def _words_of(block: TextBlock) -> tuple[np.ndarray, Words, np.ndarray]:
    """Where the block's lines begin, its words by line, and the text of each word."""
    begins = split_lines(block)
    words = split_words(block.data, begins)
    return begins, words, np.searchsorted(block.offsets, words.starts, side="right") - 1


def _shared_stretches(texts: DataFrame, size: int) -> DataFrame:
    """(representative, mixed): those that occur more than once; mixed if their stretches differ."""

    def stretches(batches):
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                _, words, text = _words_of(block)
                representative, first, runs = _stretches(words, text, size)
                # in a stretch longer than a run, as in "ha ha ha ...", runs can repeat each other
                yield pa.record_batch([
                    pa.array(representative), pa.array(range_hashes(words.hashes, first, first + runs + size - 1).view(np.int64)),
                    pa.array(runs > size - max(1, size // 2) + 1)], names=["representative", "digest", "long"])

    return map_arrow(texts, stretches, "representative bigint, digest bigint, long boolean").groupBy("representative") \
        .agg(F.count("*").alias("copies"), F.min("digest").alias("a"), F.max("digest").alias("b"), F.max("long").alias("long")) \
        .filter("copies > 1 or long").select("representative", F.expr("long or a <> b").alias("mixed"))


def _pieces(docs: DataFrame, size: int) -> DataFrame:
    """The word sequences to compare: (id, at, n, start, end, line, last_line, high, low).

    ``at`` and ``n`` are the first word and the number of words, ``start`` and ``end`` their place in
    characters; lines are counted without those that have no words.
    """
    shared = stored(_shared_stretches(docs.select("text"), size), "shared-stretches")
    bits = min(MOST_BITS, max(LEAST_BITS, 1 << (16 * shared.count()).bit_length()))
    known = bit_vector(shared.select(F.col("representative").bitwiseAND(F.lit(bits - 1)).alias("bit")), bits)
    mixed = bit_vector(shared.filter("mixed").select(
        F.shiftrightunsigned("representative", 32).bitwiseAND(F.lit(bits - 1)).alias("bit")), bits)

    def pieces(batches):
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                begins, words, text = _words_of(block)
                if not len(text):
                    continue
                representative, first, runs = _stretches(words, text, size)
                found = has_bit(known, representative & (bits - 1))
                single = found & has_bit(mixed, (representative.view(np.uint64) >> np.uint64(32)).view(np.int64) & (bits - 1))
                whole = found & ~single
                count = np.bincount(words.unit, minlength=len(begins) - 1)
                line_first = np.cumsum(count) - count
                short = np.flatnonzero((count > 0) & (count < size))
                each = np.repeat(first[single] - np.cumsum(runs[single]) + runs[single], runs[single])
                at = np.concatenate([line_first[short], first[whole], each + np.arange(len(each))])
                n = np.concatenate([count[short], runs[whole] + size - 1, np.full(len(each), size)])
                last = at + n - 1

                characters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
                origin = characters[block.offsets[text[at]]]
                opens, closes = at == line_first[words.unit[at]], last == (line_first + count - 1)[words.unit[last]]
                line_ends = begins[1:] - (block.data[begins[1:] - 1] == 10)
                start = np.where(opens, begins[words.unit[at]], words.starts[at])
                end = np.where(closes, line_ends[words.unit[last]], words.ends[last])
                line = np.cumsum(count > 0)[words.unit]
                text_first = np.searchsorted(text, text[at])
                again = mix(words.hashes + np.uint64(1))
                ints = [at - text_first, n, characters[start] - origin, characters[end] - origin, line[at], line[last]]
                yield pa.record_batch([
                    batch.column(0).take(pa.array(text[at] + block.first_row)), *[pa.array(x.astype(np.int32)) for x in ints],
                    pa.array(range_hashes(words.hashes, at, at + n).view(np.int64)),
                    pa.array(range_hashes(again, at, at + n).astype(np.uint32).view(np.int32))],
                    names=["id", "at", "n", "start", "end", "line", "last_line", "high", "low"])

    kind = docs.schema["id"].dataType.simpleString()
    return map_arrow(docs, pieces, f"id {kind}, at int, n int, start int, end int, line int, last_line int, high bigint, low int")


def find_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           min_words: int = 50) -> DataFrame:
    """The passages to remove: (id, start, end, n_lines, n_words, first_ids).

    ``start`` and ``end`` are character offsets into the original text, ``end`` exclusive; ``first_ids``
    are the documents that have the passage's words first; ``n_lines`` counts the lines it touches. A
    word repeats if it lies in a run of ``min_words`` words, or in a line, that occurred before. A passage
    is a longest run of such words (lines without words do not part it) with ``min_words`` words or more.

    What repeats within its own document counts too, unless it overlaps its first occurrence. Null and
    empty texts have no words. A null id ranks first. Rows with the same id count as one document, and a
    repeated row repeats nothing. Other columns are ignored.
    """
    pieces = _pieces(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), min_words)
    first = pieces.groupBy("high", "low").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("copies")) \
        .filter("copies > 1").select("high", "low", F.col("first.id").alias("first_id"), F.col("first.at").alias("first_at"))
    first = stored(first, "repeated-pieces")
    overlaps = F.col("id").eqNullSafe(F.col("first_id")) & \
        (F.col("at") - F.col("first_at") < F.least(F.col("n"), F.lit(min_words)))
    repeated = pieces.join(first, ["high", "low"]).filter(~overlaps).drop("high", "low", "first_at")

    in_order = Window.partitionBy("id").orderBy("at")
    reached = F.max(F.col("at") + F.col("n")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("at") <= reached, 0).otherwise(1)
    return repeated.withColumn("opens", opens) \
        .withColumn("run", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).groupBy("id", "run").agg(
            F.min("start").cast("bigint").alias("start"), F.max("end").cast("bigint").alias("end"),
            (F.max("last_line") - F.min("line") + 1).cast("bigint").alias("n_lines"),
            (F.max(F.col("at") + F.col("n")) - F.min("at")).cast("bigint").alias("n_words"),
            F.sort_array(F.collect_set("first_id")).alias("first_ids")) \
        .filter(F.col("n_words") >= min_words).drop("run").withColumnRenamed("id", id_column)


def cut_passages(docs: DataFrame, passages: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the given passages, and with their original places in ``removed`` (null where none is).

    A column of ``docs`` called ``removed`` is replaced.
    """
    spans = passages.groupBy(F.col(id_column).alias("cut_id")) \
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    text, columns = F.col(f"document.`{text_column}`"), [c for c in docs.columns if c != "removed"]
    ends = F.concat(F.array(F.lit(0).cast("bigint")), F.col("spans.end"))
    starts = F.concat(F.col("spans.start"), F.array(F.length(text).cast("bigint")))
    pieces = F.zip_with(ends, starts, lambda a, b: F.substring(text, (a + 1).cast("int"), (b - a).cast("int")))
    left = F.when(F.col("spans").isNull(), text).otherwise(F.array_join(pieces, ""))
    return docs.select(F.struct(*columns).alias("document")) \
        .join(spans, F.col(f"document.`{id_column}`").eqNullSafe(F.col("cut_id")), "left") \
        .select(*[left.alias(c) if c == text_column else F.col(f"document.`{c}`") for c in columns], F.col("spans").alias("removed"))


def repeated_passages(spark, folder: str) -> DataFrame:
    """Passages of at least 50 words in the ``documents`` table that an earlier document has already."""
    return find_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
