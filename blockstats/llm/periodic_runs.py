"""Periodic runs: stretches of words that repeat with a fixed period, as in text that got stuck.

Periods are searched at dyadic scales. At scale B the words are cut into blocks of B, and a run with a
period from B to 2B - 1 holds whole blocks that come back at exactly that distance. The sum of squared
differences between a block and every place in the window after it is a convolution, computed exactly in
integers by a number-theoretic transform; where it is zero, the block recurs. Neighbouring blocks that
recur at one distance are then extended, word by word, to the full run.

Every text is searched whole, inside the task that reads it, and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from blockstats.llm.tables import map_arrow
from blockstats.llm.word_counts import read_words, text_slices

PRIME, GENERATOR = 3 * 2 ** 30 + 1, 5
MIN_LENGTH, MIN_REPEATS = 6, 4
TRANSFORM_NUMBERS = 1 << 18


@cache
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size`` modulo ``PRIME``."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, _modulo(powers * np.uint64(pow(root, len(powers), PRIME)))])
    return powers


def _modulo(x: np.ndarray) -> np.ndarray:
    return x - x // np.uint64(PRIME) * np.uint64(PRIME)


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row, a power of two of numbers below ``PRIME``; the inverse is not scaled."""
    count, size = rows.shape
    prime = np.uint64(PRIME)
    x = rows.astype(np.uint64).reshape(count, size, 1)
    while x.shape[1] > 1:
        half = x.shape[1] // 2
        low, high = x[:, :half], x[:, half:]
        total, change = low + high, low + (prime - high)
        # numbers below the prime wrap around to large ones, so the minimum is the remainder
        total, change = np.minimum(total, total - prime), np.minimum(change, change - prime)
        x = np.concatenate([total, _modulo(change * _roots(2 * half, inverse)[:, None])], axis=2)
    return x.reshape(count, size)


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """For each block of B numbers, its squared distance from the window's places 0 to B - 1 (windows have 2 B numbers).

    Exact while B times the largest number squared stays below ``PRIME``.
    """
    count, size = blocks.shape
    padded = np.concatenate([blocks, np.zeros_like(blocks)], axis=1)
    products = transform(_modulo(transform(padded, inverse=True) * transform(windows)), inverse=True)[:, :size]
    products = _modulo(products * np.uint64(pow(2 * size, -1, PRIME))).astype(np.int64)
    sums = np.concatenate([np.zeros((count, 1), np.int64), np.cumsum(windows * windows, axis=1)], axis=1)
    return (blocks * blocks).sum(axis=1, keepdims=True) + sums[:, size:2 * size] - sums[:, :size] - 2 * products


def _return_distances(codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How far on each word comes again in its text; beyond the end of all words if it does not."""
    n = len(codes)
    order = np.argsort(text * (int(codes.max(initial=0)) + 1) + codes, kind="stable")
    again = (codes[order[1:]] == codes[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    distance = np.full(n, 2 * n, np.int64)
    distance[order[:-1][again]] = (order[1:] - order[:-1])[again]
    return distance


def _recurrences(codes: np.ndarray, size: int, blocks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(block, distance) where a block of ``size`` words recurs, for distances from ``size`` to twice that less one."""
    bound = int(((PRIME - 1) // size) ** 0.5)
    small = np.concatenate([codes % bound, np.zeros(3 * size, codes.dtype)])
    step = max(1, TRANSFORM_NUMBERS // (2 * size))
    for first in range(0, len(blocks), step):
        some = blocks[first:first + step]
        places = some[:, None] * size
        differences = squared_differences(small[places + np.arange(size)], small[places + np.arange(size, 3 * size)])
        row, place = np.nonzero(differences == 0)
        yield some[row], size + place


def _extended(codes, text, size, block, distance) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs (start, length, period) around neighbouring blocks that recur at the same distance."""
    order = np.lexsort((block, distance))
    block, distance = block[order], distance[order]
    new = np.ones(len(block), dtype=bool)
    new[1:] = (distance[1:] != distance[:-1]) | (block[1:] != block[:-1] + 1)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(block)))
    # on either side less than a block more belongs to the run, or the next block would recur too; what
    # cannot reach the least length that way is dropped, and so no place is left with many distances
    long = (count + 2) * size - 2 >= np.maximum(MIN_LENGTH, MIN_REPEATS * distance[first]) - distance[first]
    first, count = first[long], count[long]
    low = np.maximum(block[first] * size - size, 0)
    high = np.minimum((block[first] + count + 1) * size, len(codes) - distance[first])
    spans = np.maximum(high - low, 0)
    group = np.repeat(np.arange(len(first)), spans)
    at = np.arange(len(group)) + np.repeat(low - np.cumsum(spans) + spans, spans)
    ahead = at + distance[first][group]
    same = (codes[at] == codes[ahead]) & (text[at] == text[ahead])
    edge = np.ones(len(at) + 1, dtype=bool)
    edge[1:-1] = (same[1:] != same[:-1]) | (group[1:] != group[:-1])
    edges = np.flatnonzero(edge)
    begin, length = edges[:-1], np.diff(edges)
    begin, length = begin[same[begin]], length[same[begin]]
    period = distance[first][group[begin]]
    length = length + period
    long = length >= np.maximum(MIN_LENGTH, MIN_REPEATS * period)
    return at[begin[long]], length[long], period[long]


def find_runs(codes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs (start, length, smallest period) in consecutive texts, by start and period.

    ``codes`` are the words as whole numbers, equal for equal words, and ``text`` the text of each. A run
    has at least 6 words and 4 periods, and no neighbouring word extends it.
    """
    codes = codes.astype(np.int64)
    found = [np.zeros((3, 0), np.int64)]
    reach = _return_distances(codes, text)
    begins, ends = np.zeros(0, np.int64), np.zeros(0, np.int64)
    size = 1
    while len(reach) > 1:
        # a block recurs only if each of its words does, and a run holds two neighbouring blocks that do
        able = reach < 2 * size
        beside = np.zeros(len(able), dtype=bool)
        beside[1:] |= able[:-1]
        beside[:-1] |= able[1:]
        blocks = np.flatnonzero(able & beside)
        blocks = blocks[_covered_to(begins, ends, blocks * size) < blocks * size + 3 * size]
        pairs = list(_recurrences(codes, size, blocks))
        if pairs:
            block, distance = (np.concatenate(x) for x in zip(*pairs))
            # inside a run of a smaller period only that period's multiples recur
            end = block * size + size + distance
            fresh = _covered_to(begins, ends, block * size) < end
            fresh &= text[block * size] == np.append(text, -1)[np.minimum(end, len(text) + 1) - 1]
            runs = np.stack(_extended(codes, text, size, block[fresh], distance[fresh]))
            found.append(runs)
            order = np.argsort(np.concatenate([begins, runs[0]]), kind="stable")
            begins = np.concatenate([begins, runs[0]])[order]
            ends = np.maximum.accumulate(np.concatenate([ends, runs[0] + runs[1]])[order])
        reach = np.append(reach, 2 * len(codes)) if len(reach) % 2 else reach
        reach = reach.reshape(-1, 2).max(axis=1)
        size *= 2
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _covered_to(begins: np.ndarray, ends: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The furthest end of the runs that begin at or before each place; ``ends`` never falls."""
    return np.append(0, ends)[np.searchsorted(begins, at, side="right")]


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_words, runs, collapsed) for every row of ``docs``.

    ``runs`` lists (start, length, period) in words, by start and period. ``collapsed`` is the text with
    one period left of each run, its words joined by single spaces: a word goes if any run has it after
    that run's first period.

    Words are parted by ASCII white space and compared as they are written. Null and empty texts have no
    words, no runs and an empty ``collapsed``. Null ids and repeated rows are treated like any other;
    other columns are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def collapse(batches):
        for whole in batches:
            for batch in text_slices(whole, 1):
                words = read_words(batch.column(1))
                text = np.repeat(np.arange(len(batch)), np.diff(words.starts))
                start, length, period = find_runs(words.codes, text)
                n = len(text)
                inside = np.bincount(start + period, minlength=n + 1) - np.bincount(start + length, minlength=n + 1)
                kept = np.cumsum(inside)[:n] == 0
                bounds = np.concatenate([[0], np.cumsum(kept)])[words.starts]
                left = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), words.distinct.take(pa.array(words.codes[kept])))
                origin = words.starts[text[start]]
                each = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (start - origin, length, period)],
                                                  names=["start", "length", "period"])
                runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, words.starts).astype(np.int32)), each)
                yield pa.record_batch([batch.column(0), pa.array(np.diff(words.starts)), runs, pc.binary_join(left, " ")],
                                      names=["id", "n_words", "runs", "collapsed"])

    return map_arrow(docs.select(id_column, text_column), collapse,
                     f"id {kind}, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")         .withColumnRenamed("id", id_column)
