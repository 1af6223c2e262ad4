"""Exact inner-product search with a bit-sliced index.

Vectors are quantised to whole numbers and stored in blocks, one bitmap per component and binary digit.
A query's scores for a whole block come from adding those bitmaps with carry-save arithmetic, which
leaves the scores themselves as bitmaps, one per digit.  The best rows are then chosen from the most
significant digit downward; rows that tie with the last place are resolved exactly, by id.

Queries travel to the index in blocks, so neither side is ever held whole.  Null vectors and those with
a null or non-finite component take no part, nor do rows with a null id.  Equal rows count once.  A
vector shorter than the longest of its block counts as filled up with zeros.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hybridrank.llm import batches as B
from hybridrank.session import new_run_folder

#: Whole numbers per unit of a component.
SCALE = 256
BLOCK_ROWS = 1 << 14
QUERY_ROWS = 64


def _add_up(bitmaps: dict[int, list[np.ndarray]]) -> list[np.ndarray]:
    """The binary digits, lowest first, of the sum of bitmaps given by the power of two they stand for."""
    digits, power = [], 0
    while bitmaps:
        stack = np.concatenate(bitmaps.pop(power, [])) if power in bitmaps else None
        while stack is not None and len(stack) > 1:
            # Three bitmaps of one power make one of that power and one of the next.
            n = len(stack) // 3
            if n:
                a, b, c = stack[:n], stack[n: 2 * n], stack[2 * n: 3 * n]
                half = a ^ b
                carry, total = (a & b) | (half & c), half ^ c
            else:
                carry, total = (stack[:1] & stack[1:2]), stack[:1] ^ stack[1:2]
            bitmaps.setdefault(power + 1, []).append(carry)
            stack = np.concatenate([total, stack[3 * n:]]) if n else total
        digits.append(stack[0] if stack is not None else None)
        power += 1
    return digits


class SlicedBlock:
    """One block of the index: bitmaps of each component's digits above the component's least value."""

    def __init__(self, ids: np.ndarray, low: np.ndarray, slices: np.ndarray):
        self.ids, self.low, self.slices = ids, low, slices
        self.all = np.packbits(np.ones(len(ids), np.uint8), bitorder="little")
        self.all = np.pad(self.all, (0, -len(self.all) % 8)).view(np.uint64)

    @classmethod
    def build(cls, ids: np.ndarray, values: np.ndarray) -> SlicedBlock:
        order = np.argsort(ids, kind="stable")
        ids, values = ids[order], values[order]
        low = values.min(0)
        above = (values - low).astype(np.uint64)
        digits = max(1, int(above.max(initial=0)).bit_length())
        bits = np.stack([np.packbits((above >> np.uint64(d) & np.uint64(1)).astype(np.uint8).T, axis=1, bitorder="little") for d in range(digits)], 1)
        return cls(ids, low, np.pad(bits, ((0, 0), (0, 0), (0, -bits.shape[2] % 8))).view(np.uint64))

    def best(self, query: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
        """The ``k`` best (id, score), without rows of the query's own id."""
        query = np.pad(query, (0, max(0, len(self.low) - len(query))))[: len(self.low)]
        digits = self.slices.shape[1]
        bitmaps: dict[int, list[np.ndarray]] = {}
        # A negative factor adds the complement instead, which moves every score by the same amount.
        base = int(query @ self.low) + int(np.minimum(query, 0).sum()) * ((1 << digits) - 1)
        size = np.abs(query)
        for power in range(int(size.max(initial=0)).bit_length()):
            chosen = size >> power & 1 == 1
            if chosen.any():
                flip = np.where(query[chosen] < 0, self.all[None, :].T * 0 + ~np.uint64(0), np.uint64(0)).T[:, None, :]
                part = (self.slices[chosen] ^ flip) & self.all
                for d in range(digits):
                    bitmaps.setdefault(power + d, []).append(part[:, d])
        sums = _add_up(bitmaps)

        open_rows = self.all.copy()
        a, b = np.searchsorted(self.ids, [own, own + 1])
        for row in range(a, b):
            open_rows[row >> 6] &= ~(np.uint64(1) << np.uint64(row & 63))
        sure = np.zeros_like(open_rows)
        need = k
        for digit in reversed(sums):
            if digit is None:
                continue
            ones = open_rows & digit
            n = int(np.bitwise_count(ones).sum())
            if n > need:
                open_rows = ones
            else:
                sure |= ones
                need -= n
                open_rows = open_rows & ~digit
            if need == 0:
                break
        chosen = self._rows(sure)
        if need:
            chosen = np.concatenate([chosen, self._rows(open_rows)[:need]])
        scores = np.full(len(chosen), base, np.int64)
        for power, digit in enumerate(sums):
            if digit is not None:
                scores += (digit[chosen >> 6] >> (chosen & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64) << power
        return list(zip(self.ids[chosen].tolist(), scores.tolist()))

    @staticmethod
    def _rows(bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Quantised components, one row per vector, filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return out


def _blocks(rows: int, kind: str):
    """Gathers (id, vector) rows of a partition into blocks and writes each as one row."""

    def run(batches):
        part, number, held = TaskContext.get().partitionId(), 0, []

        def flush(table):
            ids, values = table.column(0).to_numpy(), _matrix(table.column(1).combine_chunks())
            if kind == "index":
                block = SlicedBlock.build(ids, values)
                ids, low, body = block.ids, block.low, block.slices
            else:
                low, body = np.array([values.shape[1]]), values
            return pa.RecordBatch.from_arrays(
                [pa.array([(part << 32) + number]), *(pa.array([np.ascontiguousarray(x).tobytes()], pa.binary()) for x in (ids, low, body))],
                ["block", "ids", "low", "body"])

        for batch in batches:
            held.append(batch)
            while sum(b.num_rows for b in held) >= rows:
                table = pa.Table.from_batches(held)
                yield flush(table.slice(0, rows))
                number, held = number + 1, table.slice(rows).to_batches()
        if sum(b.num_rows for b in held):
            yield flush(pa.Table.from_batches(held))

    return run


def nearest_rows(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each of ``queries``.

    Both have ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.
    """
    schema = "block long, ids binary, low binary, body binary"

    def usable(df: DataFrame) -> DataFrame:
        wide = df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
        bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return wide.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad).distinct()

    path = new_run_folder(spark, "bit-sliced-index")
    B.map_batches(usable(vectors), _blocks(BLOCK_ROWS, "index"), schema).write.parquet(path)
    index = spark.read.parquet(path)
    blocks = [r[0] for r in index.select("block").collect()]
    asked = B.map_batches(usable(queries), _blocks(QUERY_ROWS, "queries"), schema)
    asked = asked.select(F.explode(F.lit(blocks).cast("array<long>")).alias("block"), F.col("ids").alias("q_ids"), F.col("low").alias("q_width"), F.col("body").alias("q_body"))

    def search(batches):
        for batch in batches:
            rows = []
            for _, ids, low, body, q_ids, q_width, q_body in zip(*(c.to_pylist() for c in batch.columns)):
                ids, low = np.frombuffer(ids, np.int64), np.frombuffer(low, np.int64)
                words = -(-len(ids) // 64)
                block = SlicedBlock(ids, low, np.frombuffer(body, np.uint64).reshape(len(low), -1, words))
                width = int(np.frombuffer(q_width, np.int64)[0])
                for own, query in zip(np.frombuffer(q_ids, np.int64).tolist(), np.frombuffer(q_body, np.int64).reshape(-1, width)):
                    rows += [(own, i, s) for i, s in block.best(query, own, k)]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], ["query_id", "vec_id", "score"])

    found = B.map_batches(index.join(asked, "block"), search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
