"""Words, lines and word shingles of Arrow text columns, as arrays of 64-bit hashes.

A word is a run of bytes other than ASCII white space (space, tab, line feed, vertical tab, form
feed, carriage return). Everything here works on whole texts inside one task; a batch is cut into
blocks of about 128 KB of text, so memory depends on the longest text and not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 17

_RADIX = 0x9E3779B97F4A7C15
_RADIX_INVERSE = pow(_RADIX, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    powers = []
    for base in (_RADIX, _RADIX_INVERSE):
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        powers.append(np.multiply.accumulate(steps))
    return powers[0], powers[1]


_usual_powers = cache(lambda: _powers_up_to(2 * BLOCK_BYTES))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the radix and of its inverse; those that only a very long text needs are not kept."""
    return _usual_powers() if n <= 2 * BLOCK_BYTES else _powers_up_to(n)


@dataclass
class TextBlock:
    """Texts ``first_row`` … of a batch: their bytes, and where each begins (and the last one ends)."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array | pa.ChunkedArray) -> Iterator[TextBlock]:
    """The texts of a column in blocks of about 128 KB; a longer text has a block of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    n = len(column)
    if n == 0:
        return
    column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], dtype=width)[column.offset:column.offset + n + 1].astype(np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1
        end = min(n, max(end, row + 1))
        yield TextBlock(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


@dataclass
class Words:
    """The words of a block: the unit (text or line) each lies in, its hash, and its byte range."""

    unit: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_lines(block: TextBlock) -> np.ndarray:
    """Byte positions at which the block's lines begin, with the end of the block last.

    Every text has at least one line; a line feed ends a line, and what follows it is another.
    """
    begins = np.union1d(block.offsets[:-1], np.flatnonzero(block.data == 10) + 1)
    # an empty text shares its start with the next text, and a final line feed opens an empty line
    # at the next text's start: neither holds a word, so one entry for the position is enough
    return np.append(begins[begins < len(block.data)], len(block.data))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hashes of byte ranges; equal bytes hash alike wherever they lie."""
    n = len(data)
    powers, inverses = _powers(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    folded = data + ((data - np.uint8(65)) < 26) * np.uint8(32) if lower else data
    # no byte counts as 0, or a range would hash like one with NUL characters after it
    np.cumsum((folded + np.uint64(1)) * powers[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def split_words(data: np.ndarray, unit_offsets: np.ndarray, lower: bool = True) -> Words:
    """The words of consecutive units. ``lower`` folds A-Z (and no other letters) before hashing."""
    n = len(data)
    none = np.zeros(0, np.int64)
    if n == 0:
        return Words(none, none.astype(np.uint64), none, none)
    space = (data == 32) | ((data - np.uint8(9)) < 5)
    cut = np.zeros(n + 1, dtype=bool)
    cut[unit_offsets] = True
    before = np.empty(n, dtype=bool)
    before[0] = True
    before[1:] = space[:-1]
    starts = np.flatnonzero(~space & (before | cut[:-1]))
    after = np.empty(n, dtype=bool)
    after[-1] = True
    after[:-1] = space[1:]
    ends = np.flatnonzero(~space & (after | cut[1:])) + 1
    hashes = range_hashes(data, starts, ends, lower)
    unit = np.searchsorted(unit_offsets, starts, side="right") - 1
    return Words(unit, hashes, starts, ends)


def shingles(words: Words, units: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(unit, hash) of every run of ``size`` words; a unit with fewer words has one, its whole sequence."""
    count = np.bincount(words.unit, minlength=units)
    first = np.cumsum(count) - count
    w, n = words.hashes, len(words.hashes)
    multiplier = np.uint64(0xD6E8FEB86659FD93)
    full = np.arange(max(0, n - size + 1))
    full = full[words.unit[full] == words.unit[full + size - 1]] if n >= size else full[:0]
    value = np.full(len(full), size, dtype=np.uint64)
    for k in range(size):
        value = value * multiplier + w[full + k]
    short = np.flatnonzero((count > 0) & (count < size))
    rest = count[short].astype(np.uint64)
    for k in range(size - 1):
        more = count[short] > k
        rest[more] = rest[more] * multiplier + w[first[short[more]] + k]
    return np.concatenate([words.unit[full], short]), mix(np.concatenate([value, rest]))


@dataclass
class Sets:
    """Distinct sorted keys of each unit: ``keys[starts[u]:starts[u + 1]]``, with their raw hashes."""

    keys: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.starts)

    def digests(self) -> np.ndarray:
        """A 64-bit digest of each set that does not depend on the order of its members."""
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.hashes ^ np.uint64(_RADIX)))])
        return mix(sums[self.starts[1:]] - sums[self.starts[:-1]] + self.sizes.astype(np.uint64)).view(np.int64)


def distinct_sets(unit: np.ndarray, hashes: np.ndarray, keys: np.ndarray, units: int) -> Sets:
    """Groups (unit, key) pairs into one sorted set for each unit, repeats removed."""
    order = np.argsort(keys)
    grouped = unit[order]
    order = order[np.argsort(grouped.astype(np.uint16) if units <= 1 << 16 else grouped, kind="stable")]
    unit, keys = unit[order], keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (unit[1:] != unit[:-1])
    starts = np.concatenate([[0], np.cumsum(np.bincount(unit[new], minlength=units))])
    return Sets(keys[new], hashes[order][new], starts)
