"""Words of text columns with their exact spelling, corpus-wide counts, and the table of frequent words.

A few words make up most of any corpus. Operators that look words up therefore treat the two kinds apart:
frequent words come from a small table that every task holds, and only occurrences of the others, none of
which is a hot key, are joined across the cluster.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockstats.llm.tables import map_arrow, stored

FREQUENT_WORDS = 1 << 18
FREQUENT_LENGTH = 64
SLICE_BYTES = 1 << 23


@dataclass
class WordColumn:
    """Words of consecutive texts: ``codes[starts[r]:starts[r + 1]]`` index ``distinct`` for text ``r``."""

    codes: np.ndarray
    starts: np.ndarray
    distinct: pa.Array


def text_slices(batch: pa.RecordBatch, text: int) -> list[pa.RecordBatch]:
    """The batch in slices of about 8 MB of text; a longer text has a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    slices, row, done = [], 0, 0
    while row < len(ends):
        stop = max(row + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right")))
        slices.append(batch.slice(row, stop - row))
        row, done = stop, ends[stop - 1]
    return slices


def read_words(texts: pa.Array, lower: bool = False) -> WordColumn:
    """Splits texts at ASCII white space. ``lower`` folds A-Z and no other letters; a null text has no words."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat, bounds = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
    worded = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(worded.to_numpy(zero_copy_only=False))]).astype(np.int64)
    encoded = flat.filter(worded).dictionary_encode()
    return WordColumn(encoded.indices.to_numpy(), before[bounds], encoded.dictionary)


def count_units(texts: DataFrame, units_of: Callable[[pa.Array], tuple[np.ndarray, pa.Array]]) -> DataFrame:
    """(word, n): how often each word occurs in the first column of ``texts``.

    ``units_of`` gives the codes and distinct words of a text column. Each task counts its own words
    first, so a word costs the shuffle a row for each few thousand texts.
    """

    def count(batches):
        for batch in batches:
            for part in text_slices(batch, 0):
                codes, distinct = units_of(part.column(0))
                yield pa.record_batch([distinct, pa.array(np.bincount(codes, minlength=len(distinct)), pa.int64())],
                                      names=["word", "n"])

    return map_arrow(texts, count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def count_words(texts: DataFrame, lower: bool = False) -> DataFrame:
    """(word, n) for the words of the first column of ``texts``."""

    def units_of(column):
        words = read_words(column, lower)
        return words.codes, words.distinct

    return count_units(texts, units_of)


def frequent_words(counts: DataFrame, most: int = FREQUENT_WORDS) -> DataFrame:
    """The most frequent words of ``counts``, at most ``most`` of them and none longer than 64 characters.

    A cut between two counts is taken from a histogram of fixed size, so ties stay together and nothing
    is sorted. The result is small enough for every task, whatever the size of the corpus.
    """
    short = counts.filter(F.length("word") <= FREQUENT_LENGTH)
    step = F.floor(F.log2("n") * 8)
    sizes = sorted(short.groupBy(step.alias("step")).count().collect(), reverse=True)
    total, least = 0, None
    for size in sizes:
        total += size["count"]
        if total > most:
            break
        least = size["step"]
    return short.filter(F.lit(False) if least is None else step >= least)


def stored_counts(texts: DataFrame, lower: bool = False) -> DataFrame:
    """:func:`count_words`, written to the shared folder."""
    return stored(count_words(texts, lower), "word-counts")
