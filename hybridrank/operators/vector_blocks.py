"""Inner products of very many sparse vectors, block by block.

Synopses share common words, so nearly every pair of titles has a positive cosine.  A table of all these pairs
grows with the square of the catalogue, and so does whatever is sorted or shuffled of it.  Here vectors are stored in
blocks of bounded size.  A task multiplies one block with a bounded number of others and hands on only what is
asked for: the nearest vectors of each, or the pairs that are close enough.  No product is left out, and none is stored.

The blocks lie in the shared folder, which all workers have mounted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrank.operators.groups import sized, stored
from hybridrank.session import is_local, local_path, new_run_folder, ship_package

#: Vectors of a block, and blocks that one task compares its own with.
BLOCK_VECTORS, SPAN_BLOCKS = 2_048, 128
#: A term that more than this share of a block's pairs have in common is multiplied as a column of a matrix.
DENSE_SHARE, DENSE_TERMS = 0.001, 256
#: Products formed at once, and rows handed on at once.
PRODUCTS, BATCH_ROWS = 1 << 21, 1 << 16
#: Similarities that are equal after so many decimals tie.
ROUND = 9
_PAIRS = "seed_id long, item_id long, similarity double"


@dataclass
class StoredVectors:
    path: str
    #: The numbers of the blocks of each group.
    blocks: dict[object, range]


def store_vectors(spark: SparkSession, owners: DataFrame, weights: DataFrame) -> StoredVectors:
    """Store the vectors (``item_id``, ``term``, ``weight``) of ``owners`` (``item_id``, ``kind``) in blocks of one kind each.

    Owners without terms have an empty vector.  There are few kinds, such as genre clusters.
    """
    path = new_run_folder(spark, "vectors")
    if not is_local(path):
        raise ValueError(f"blocks of vectors need a mounted shared folder, not {path}")
    owners = owners.where("kind is not null")
    blocks, first = {}, 0
    for kind, n in sorted(owners.groupBy("kind").count().collect()):
        blocks[kind] = range(first, first := first + -(-n // BLOCK_VECTORS))
    if blocks:
        numbered = spark.createDataFrame([(k, r.start, len(r)) for k, r in blocks.items()], owners.select("kind").schema.add("first", "integer").add("n", "integer"))
        block = (F.col("first") + F.pmod(F.xxhash64("item_id"), F.col("n"))).cast("int")
        placed = stored(spark, owners.join(F.broadcast(numbered), "kind").select("item_id", block.alias("block")), "placed-vectors")
        terms = weights.select("item_id", F.xxhash64("term").alias("term"), "weight").join(sized(placed), "item_id")
        # A row without a term stands for each vector, so that empty ones are there too.
        rows = terms.unionByName(placed, allowMissingColumns=True).select("block", F.col("item_id").cast("long"), "term", "weight")
        rows.repartition("block").sortWithinPartitions("block", "term").write.partitionBy("block").parquet(path)
    return StoredVectors(local_path(path), blocks)


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from each ``starts[i]``."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


class Block:
    """Vectors in the order of their ids, with their entries in the order of terms."""

    def __init__(self, table: pa.Table, number: int = 0):
        self.number = number
        ids = table["item_id"].combine_chunks()
        self.ids = np.sort(pc.unique(ids).to_numpy())
        table = table.filter(pc.is_valid(table["term"]))
        terms = table["term"].to_numpy()
        order = np.argsort(terms, kind="stable")
        self.row = np.searchsorted(self.ids, table["item_id"].to_numpy()[order])
        self.weight = table["weight"].to_numpy()[order]
        self.terms, self.start, self.count = np.unique(terms[order], return_index=True, return_counts=True)

    @classmethod
    def read(cls, path: str, number: int) -> "Block":
        return cls(pq.read_table(f"{path}/block={number}", partitioning=None, use_threads=False), number)

    def _matrix(self, terms: np.ndarray) -> np.ndarray:
        made = np.zeros((len(self.ids), len(terms)))
        at = _ranges(self.start[terms], self.count[terms])
        made[self.row[at], np.repeat(np.arange(len(terms)), self.count[terms])] = self.weight[at]
        return made

    def products(self, other: "Block") -> np.ndarray:
        """The inner product of each vector with each of ``other``."""
        _, x, y = np.intersect1d(self.terms, other.terms, assume_unique=True, return_indices=True)
        pairs = self.count[x] * other.count[y]
        shape = len(self.ids), len(other.ids)
        dense = pairs > DENSE_SHARE * shape[0] * shape[1]
        sums = np.zeros(shape)
        for i in range(0, dense.sum(), DENSE_TERMS):
            sums += self._matrix(x[dense][i: i + DENSE_TERMS]) @ other._matrix(y[dense][i: i + DENSE_TERMS]).T
        x, y, pairs = x[~dense], y[~dense], pairs[~dense]
        part = np.cumsum(pairs) // PRODUCTS
        for p in np.unique(part):
            a, b = x[part == p], y[part == p]
            mine = _ranges(self.start[a], self.count[a])
            met = np.repeat(other.count[b], self.count[a])
            theirs = _ranges(np.repeat(other.start[b], self.count[a]), met)
            mine = np.repeat(mine, met)
            cell = self.row[mine] * shape[1] + other.row[theirs]
            sums += np.bincount(cell, self.weight[mine] * other.weight[theirs], sums.size).reshape(shape)
        return sums

    def some_products(self, other: "Block", mine: np.ndarray, theirs: np.ndarray) -> np.ndarray:
        """The inner products of given pairs: vector ``mine[i]`` of this block, in ascending order, with ``theirs[i]`` of ``other``."""
        _, x, y = np.intersect1d(self.terms, other.terms, assume_unique=True, return_indices=True)
        at = _ranges(other.start[y], other.count[y])
        order = np.argsort(other.row[at], kind="stable")
        term, weight = np.repeat(np.arange(len(y)), other.count[y])[order], other.weight[at][order]
        count = np.bincount(other.row[at], minlength=len(other.ids))
        start = np.cumsum(count) - count
        own = _ranges(self.start[x], self.count[x])
        own_row, own_term, own_weight = self.row[own], np.repeat(np.arange(len(x)), self.count[x]), self.weight[own]
        sums = np.zeros(len(mine))
        for low in range(0, len(self.ids), DENSE_TERMS):
            here = (own_row >= low) & (own_row < low + DENSE_TERMS)
            rows = np.zeros((DENSE_TERMS, len(x)))
            rows[own_row[here] - low, own_term[here]] = own_weight[here]
            first, last = np.searchsorted(mine, (low, low + DENSE_TERMS))
            part = np.cumsum(count[theirs[first:last]]) // PRODUCTS
            for p in np.unique(part):
                pair = first + np.flatnonzero(part == p)
                met = count[theirs[pair]]
                entry = _ranges(start[theirs[pair]], met)
                products = rows[np.repeat(mine[pair] - low, met), term[entry]] * weight[entry]
                sums[pair] = np.bincount(np.repeat(np.arange(len(pair)), met), products, len(pair))
        return sums


class Nearest:
    """The ``m`` nearest vectors met so far of each vector of a block; ties go to the smaller id."""

    def __init__(self, vectors: int, m: int):
        self.vectors, self.m = vectors, m
        self.least = np.full(vectors, -np.inf)
        self.held = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        self.waiting = 0

    def add(self, ids: np.ndarray, sums: np.ndarray) -> None:
        """Take in the products with vectors of ascending ``ids``; a negative one is no candidate."""
        half = 0.5 * 10.0 ** -ROUND
        least = np.maximum(self.least, half)
        if sums.shape[1] > self.m:
            # A vector below the m-th of this block alone cannot be among the nearest.
            open_rows = np.flatnonzero(self.least < half)
            if len(open_rows):
                best = np.partition(sums[open_rows], -self.m, axis=1)[:, -self.m]
                least[open_rows] = np.maximum(best - 2 * half, half)
        row, at = np.nonzero(sums >= least[:, None])
        self._hold(row, ids[at], sums[row, at])
        # Vectors with nothing in common tie, so the first of them are enough.
        few = np.flatnonzero(self.least < half)
        if len(few):
            apart = (sums[few] < half) & (sums[few] >= 0)
            row, at = np.nonzero(apart & (np.cumsum(apart, axis=1) <= self.m))
            self._hold(few[row], ids[at], sums[few[row], at])
        if self.waiting > 2 * self.vectors * self.m or np.isneginf(self.least).any():
            self.settle()

    def _hold(self, row: np.ndarray, ids: np.ndarray, sums: np.ndarray) -> None:
        self.held.append((row, ids, sums))
        self.waiting += len(row)

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row, ids, sums = (np.concatenate(c) for c in zip(*self.held))
        rounded = np.rint(sums * 10.0 ** ROUND)
        order = np.lexsort((ids, -rounded, row))
        row = row[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        order, row = order[place < self.m], row[place < self.m]
        last = row[place[place < self.m] == self.m - 1]
        self.least[last] = (rounded[order[place[place < self.m] == self.m - 1]] - 0.5) * 10.0 ** -ROUND - 1e-15
        self.held, self.waiting = [(row, ids[order], sums[order])], 0
        return self.held[0]


def _compare(spark: SparkSession, left: StoredVectors, right: StoredVectors, found) -> DataFrame:
    """What ``found`` yields for each block of ``left`` and the blocks of its kind in ``right``, a bounded number at a time."""
    work = [(i, others[k: k + SPAN_BLOCKS]) for kind, own in left.blocks.items() for others in [right.blocks.get(kind, range(0))]
            for i in own for k in range(0, len(others), SPAN_BLOCKS)]
    work = sorted(((i, o.start, o.stop) for i, o in work), key=lambda w: w[1] - w[2])
    parts = max(1, min(len(work), 4 * spark.sparkContext.defaultParallelism + len(work) // 8))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.column(0).to_pylist():
                for i, start, stop in work[part::parts]:
                    mine = Block.read(left.path, i)
                    others = (Block.read(right.path, j) for j in range(start, stop))
                    for seeds, ids, sums in found(mine, others):
                        for k in range(0, len(seeds), BATCH_ROWS):
                            yield pa.RecordBatch.from_arrays([pa.array(c[k: k + BATCH_ROWS]) for c in (seeds, ids, sums)], ["seed_id", "item_id", "similarity"])

    ship_package(spark)
    return spark.range(0, parts if work else 0, 1, parts).mapInArrow(run, _PAIRS)


def _without_self(mine: Block, other: Block, same: bool) -> np.ndarray:
    sums = mine.products(other)
    if same:
        _, x, y = np.intersect1d(mine.ids, other.ids, assume_unique=True, return_indices=True)
        sums[x, y] = -1.0
    return sums


def nearest_vectors(spark: SparkSession, left: StoredVectors, right: StoredVectors, m: int, same: bool = True) -> DataFrame:
    """seed_id, item_id, similarity: at least the ``m`` nearest vectors in ``right`` of each one in ``left``.

    Weights are not negative.  Vectors with nothing in common come last, those of smallest id first.  With ``same``, equal ids are one vector, which is
    not its own neighbour.  Where a task's span does not hold all of ``right``, each span adds its ``m`` nearest.
    """
    def found(mine: Block, others: Iterator[Block]):
        best = Nearest(len(mine.ids), m)
        for other in others:
            best.add(other.ids, _without_self(mine, other, same))
        row, ids, sums = best.settle()
        yield mine.ids[row], ids, sums

    return _compare(spark, left, right, found)


def nearest_by_index(spark: SparkSession, index: StoredVectors, whole: StoredVectors, m: int, candidates: int) -> DataFrame:
    """seed_id, item_id, similarity: the ``m`` nearest, by ``whole``, of the ``candidates`` vectors that are nearest to each one by ``index``.

    Both hold the same owners, and ``index`` a part of their vectors.  Only vectors that meet in ``index`` are candidates.
    """
    def found(mine: Block, others: Iterator[Block]):
        best, numbers = Nearest(len(mine.ids), candidates), []
        for other in others:
            best.add(other.ids, _without_self(mine, other, True))
            numbers.append(other.number)
        held = best.settle()
        row, ids, sums = (c[held[2] > 0] for c in held)
        mine = Block.read(whole.path, mine.number)
        for number in numbers:
            other = Block.read(whole.path, number)
            at = np.flatnonzero(np.isin(ids, other.ids))
            sums[at] = mine.some_products(other, row[at], np.searchsorted(other.ids, ids[at]))
        order = np.lexsort((ids, -np.rint(sums * 10.0 ** ROUND), row))
        order = order[np.arange(len(row)) - np.searchsorted(row, row) < m]
        yield mine.ids[row[order]], ids[order], sums[order]

    return _compare(spark, index, index, found)


def close_vectors(spark: SparkSession, left: StoredVectors, right: StoredVectors, least: float = 0.0) -> DataFrame:
    """seed_id, item_id, similarity: all pairs of different ids whose product is positive and at least ``least``."""
    def found(mine: Block, others: Iterator[Block]):
        for other in others:
            sums = _without_self(mine, other, True)
            row, at = np.nonzero((sums > 0) & (sums >= least))
            yield mine.ids[row], other.ids[at], sums[row, at]

    return _compare(spark, left, right, found)
