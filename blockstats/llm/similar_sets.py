"""Shared steps of the exact set-similarity joins: rarity, prefixes, candidates, clusters.

Two sets with Jaccard similarity of at least t share a member among the first
``size - ceil(t * size) + 1`` members of each, in any fixed order of all members. Ordering by rarity
keeps those prefixes clear of passages that many texts share. The order need not be exact, so rarity
comes from a hashed count vector of fixed size, the only thing that is sent to every task.

Candidates are kept as links that connect them, not as all pairs: a list of thousands of near copies
costs a link for each member. What the links connect is a cluster, and each cluster's sets are then
compared exactly where they meet, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockstats.llm.tables import map_arrow, stored
from blockstats.llm.text_sets import Sets, distinct_sets

RARITY_BUCKETS = 1 << 18
LIST_PAIRS = 400
BLOCK_SETS = 1000
LEAST_FILTER_BITS, MOST_FILTER_BITS = 1 << 24, 1 << 28
PART_BYTES = 1 << 16


def needed_overlap(a, b, similarity: Fraction):
    """The least common members of sets of sizes ``a`` and ``b`` that are similar enough (exact integers)."""
    p, q = similarity.numerator, similarity.denominator
    return -((-p * (a + b)) // (p + q))


def count_rarity(df: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """How often the members of each hash bucket occur in the whole table, as a vector of fixed size."""

    def count(batches):
        total = np.zeros(RARITY_BUCKETS, dtype=np.int64)
        for batch in batches:
            for hashes in hashes_of(batch):
                total += np.bincount(hashes & np.uint64(RARITY_BUCKETS - 1), minlength=RARITY_BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used.astype(np.int32)), pa.array(total[used])], names=["bucket", "n"])

    rows = map_arrow(df, count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    vector = np.zeros(RARITY_BUCKETS, dtype=np.int64)
    vector[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return vector


def rarity_classes(counts: np.ndarray) -> np.ndarray:
    """Six-bit classes of the counts, the rarest lowest, eight to each doubling from the median upward."""
    median = max(1.0, float(np.median(counts[counts > 0]))) if counts.any() else 1.0
    steps = 8 * np.log2(np.maximum(counts, 1) / median)
    return np.clip(np.ceil(steps), 0, 63).astype(np.uint64)


def rarity_sorted_sets(unit: np.ndarray, hashes: np.ndarray, units: int, classes: np.ndarray) -> Sets:
    """Each unit's distinct members, rarest first. A key holds the member's class and 58 bits of its hash."""
    keys = (classes[hashes & np.uint64(RARITY_BUCKETS - 1)] << np.uint64(58)) | (hashes >> np.uint64(6))
    return distinct_sets(unit, hashes, keys, units)


def prefixes(sets: Sets, similarity: Fraction) -> pa.ListArray:
    """The prefix of every set that a similar set must meet."""
    sizes = sets.sizes
    length = np.where(sizes > 0, sizes - needed_part(sizes, similarity) + 1, 0)
    offsets = np.concatenate([[0], np.cumsum(length)])
    take = np.arange(offsets[-1]) + np.repeat(sets.starts[:-1] - offsets[:-1], length)
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(sets.keys[take].view(np.int64)))


def needed_part(sizes: np.ndarray, similarity: Fraction) -> np.ndarray:
    return -((-similarity.numerator * sizes) // similarity.denominator)


def candidate_links(postings: DataFrame, similarity: Fraction) -> DataFrame:
    """Links (a, b) that connect all sets which may be similar.

    ``postings`` has a row for each set and prefix member: token, size, position, item. A token's list
    is read in the order of size and position, and three exact filters apply. Length: partners that are
    too large end the search. Position: members before the token and after it bound the overlap, so once
    a partner lies too deep, the rest of its block (same token and size, greater positions) is skipped.
    Count: two similar sets share more than one member of their prefixes, by how much follows from their
    sizes; pairs that share fewer are dropped. A list of more than ``LIST_PAIRS`` sets links each of them
    to the first instead, unconditionally, which connects at least as much with one link for each set.
    """

    def links(batches):
        open_run = None
        for batch in batches:
            cols = [batch.column(k).to_numpy() for k in range(4)]
            if open_run is not None:
                cols = [np.concatenate([a, b]) for a, b in zip(open_run, cols)]
            token = cols[0]
            if not len(token):
                continue
            last = int(np.searchsorted(token, token[-1]))
            if len(token) - last > LIST_PAIRS:
                # what follows in this long list needs only its first set; the repeats keep the list long
                yield _pairs_of_lists(*cols, similarity)
                open_run = [np.repeat(c[last:last + 1], LIST_PAIRS + 1) for c in cols]
            else:
                yield _pairs_of_lists(*[c[:last] for c in cols], similarity)
                open_run = [c[last:].copy() for c in cols]
        if open_run is not None:
            yield _pairs_of_lists(*open_run, similarity)

    ordered = postings.select("token", "size", "position", "item").repartition("token") \
        .sortWithinPartitions("token", "size", "position", "item")
    return map_arrow(ordered, links, "a bigint, b bigint, common int").groupBy("a", "b") \
        .agg(F.count("*").alias("found"), F.min("common").alias("common")).filter("found >= common").select("a", "b")


def _pairs_of_lists(token, size, position, item, similarity) -> pa.RecordBatch:
    n = len(token)
    size, position = size.astype(np.int64), position.astype(np.int64)
    new_list = np.ones(n + 1, dtype=bool)
    new_list[1:n] = token[1:] != token[:-1]
    new_block = new_list.copy()
    new_block[1:n] |= size[1:] != size[:-1]
    lists, blocks = np.flatnonzero(new_list), np.flatnonzero(new_block)
    which = np.cumsum(new_list[:n]) - 1
    list_start, list_end = lists[which], lists[which + 1] if n else lists[:0]
    block_end = blocks[np.cumsum(new_block[:n])] if n else blocks[:0]
    long = list_end - list_start > LIST_PAIRS
    found = [(item[long], item[list_start[long]], np.zeros(long.sum(), np.int64))]
    a = np.flatnonzero(~long & (list_end - np.arange(n) > 1))
    b = a + 1
    while len(a):
        need = needed_overlap(size[a], size[b], similarity)
        before = np.minimum(position[a], position[b])
        fits = before + np.minimum(size[a] - position[a], size[b] - position[b]) >= need
        least = needed_part(size[b], similarity)
        near = least <= size[a]
        take = fits & near
        # with c members in common, the c-th lies in both prefixes if what the sets do not share leaves room
        common = np.maximum(1, need - np.maximum(least, needed_part(size[a], similarity)) + 1)
        found.append((item[a[take]], item[b[take]], common[take]))
        b = np.where(fits | (position[b] < position[a]), b + 1, block_end[b])
        go = near & (b < list_end[a])
        a, b = a[go], b[go]
    left, right, common = (np.concatenate([f[k] for f in found]) for k in range(3))
    other = left != right
    low, high = np.minimum(left, right)[other], np.maximum(left, right)[other]
    return pa.record_batch([pa.array(low, pa.int64()), pa.array(high, pa.int64()), pa.array(common[other], pa.int32())],
                           names=["a", "b", "common"])


def components(links: DataFrame) -> DataFrame:
    """(item, root) for every linked item; the root is the smallest item that links reach.

    Alternates two steps until every item is linked to its root alone: each item passes its smallest
    neighbour first to its larger neighbours, then to its smaller ones. Every step is a join and a grouped
    minimum, and the links of each pass are a stored table. The number of passes grows with the logarithm
    of a component's size. Each shuffle costs the driver a record for every task, so a pass has few of them.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .filter("u <> v").distinct(), "links")
    while not _lead_to_roots(edges):
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        up = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = stored(down.filter("u <> v").distinct(), "links")
    roots = edges.select(F.col("u").alias("item"), F.col("v").alias("root"))
    return roots.union(edges.select(F.col("v"), F.col("v")).distinct())


def _lead_to_roots(edges: DataFrame) -> bool:
    """Whether every item with a smaller neighbour has no other neighbour."""
    ends = edges.select("u", F.lit(True).alias("larger")).union(edges.select("v", F.lit(False)))
    return ends.groupBy("u").agg(F.max("larger").alias("larger"), F.count("*").alias("n")).filter("larger and n > 1").count() == 0


def comparison_groups(members: DataFrame) -> DataFrame:
    """Deals clusters (item, root) out to groups of bounded size in which all their pairs meet.

    Small clusters share a group. A cluster of more than ``BLOCK_SETS`` sets is cut into blocks, and
    each pair of its blocks is a group of its own.
    """
    sizes = members.groupBy("root").agg(F.count("*").alias("n"))
    sizes = stored(sizes, "clusters")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    shared = max(1, total // BLOCK_SETS)
    blocks = F.ceil(F.col("n") / BLOCK_SETS).cast("int")
    block = F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int")
    dealt = members.join(sizes.withColumn("blocks", blocks), "root").withColumn("block", block)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return dealt.withColumn("other", other).select(
        "item",
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(shared))).otherwise(F.col("root")).alias("group"),
        F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), F.col("blocks"))


def hashed_filter(df: DataFrame, key: Column) -> np.ndarray:
    """A bit vector that holds the ``xxhash64`` of every key of ``df``, and some others by chance.

    Lets a scan skip most rows that a later exact join would drop. It has 16 bits or more for each row
    of ``df``, up to a size that every task can hold.
    """
    size = min(MOST_FILTER_BITS, max(LEAST_FILTER_BITS, 1 << (16 * df.count()).bit_length()))
    return bit_vector(df.select(F.xxhash64(key).bitwiseAND(F.lit(size - 1)).alias("bit")), size)


def bit_vector(bits: DataFrame, size: int) -> np.ndarray:
    """A vector of ``size`` bits in which those listed in the column ``bit`` are set."""
    vector = np.zeros(size >> 3, dtype=np.uint8)
    for part, data in zip(*packed_bits(bits, size).toArrow().to_pydict().values()):
        vector[part * PART_BYTES:part * PART_BYTES + len(data)] = np.frombuffer(data, np.uint8)
    return vector.view(np.uint32)


def packed_bits(bits: DataFrame, size: int) -> DataFrame:
    """(part, data): the same vector in parts that the tasks have packed, so no more than its own size is collected."""
    length = min(PART_BYTES, size >> 3)

    def pack(table: pa.Table) -> pa.Table:
        bit = table.column("bit").to_numpy()
        flags = np.zeros(8 * length, dtype=bool)
        flags[bit % len(flags)] = True
        return pa.table({"part": pa.array([bit[0] // len(flags)], pa.int32()),
                         "data": pa.array([np.packbits(flags, bitorder="little").tobytes()], pa.binary())})

    return bits.select("bit").groupBy(F.expr(f"bit div {8 * length}")).applyInArrow(pack, "part int, data binary")


def has_bit(vector: np.ndarray, bit: np.ndarray) -> np.ndarray:
    """Which of the given bits are set."""
    return (vector[bit >> 5] >> (bit & 31).astype(np.uint32)) & 1 == 1


def sets_to_compare(sets: DataFrame, groups: DataFrame, place: list[str]) -> DataFrame:
    """``groups`` with the ``keys`` of their items, each taken from one copy only.

    ``sets`` has a row for every copy of an item that was read. ``place`` names the columns, none of them
    null, that tell where a copy lies, and in ``groups`` where the item's first copy lies. Rows that share
    a place are copies too, so one of them is kept.
    """
    on = ["item", *place]
    once = sets.join(groups.select(on).distinct(), on).groupBy(on).agg(F.first("keys").alias("keys"))
    return once.join(groups, on)


def list_arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The rows of a list column as views of one array."""
    flat = column.combine_chunks()
    flat = pa.concat_arrays(flat.chunks) if isinstance(flat, pa.ChunkedArray) else flat
    offsets = flat.offsets.to_numpy()
    return np.split(flat.flatten().to_numpy(), offsets[1:-1] - offsets[0]) if len(flat) else []


class OverlapIndex:
    """Members of a group's sets with the list of sets that hold each; counts common members."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        flat = np.concatenate(sets) if sets else np.zeros(0, np.int64)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(flat, kind="stable")
        ordered = flat[order]
        new = np.ones(len(flat), dtype=bool)
        new[1:] = ordered[1:] != ordered[:-1]
        ids = np.empty(len(flat), dtype=np.int64)
        ids[order] = np.cumsum(new) - 1
        self._begins = np.append(np.flatnonzero(new), len(flat))
        self._owners = owner[order]
        self._members = np.split(ids, np.cumsum(self.sizes)[:-1]) if sets else []

    def members(self, k: int) -> np.ndarray:
        return self._members[k]

    def work(self, ids: np.ndarray) -> int:
        """How many list entries ``count`` would read for these members."""
        return int((self._begins[ids + 1] - self._begins[ids]).sum())

    def count(self, ids: np.ndarray) -> np.ndarray:
        """For every set, how many of the given members it holds."""
        begins, lengths = self._begins[ids], self._begins[ids + 1] - self._begins[ids]
        ends = np.cumsum(lengths)
        take = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + lengths, lengths)
        return np.bincount(self._owners[take], minlength=len(self.sizes))
