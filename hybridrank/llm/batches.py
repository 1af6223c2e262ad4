"""Helpers for operators that work on Arrow batches of texts.

Words are maximal runs of characters other than the six ASCII white-space characters.  Word and
line hashes are computed over a whole batch at once: a span's hash is a polynomial in its bytes,
taken as the difference of two prefix sums, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hybridrank.session import ship_package

#: Bytes of text handled at once; bounds the working arrays, not the length of a text.
SLICE_BYTES = 1 << 19
#: Bytes hashed at once, small enough for the working arrays to stay in the processor's cache.
_BLOCK = 1 << 16

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 & ~7 | 5
_rng = np.random.default_rng(20200105)
_BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS: dict[str, np.ndarray] = {}


def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, one per byte of a block."""
    if not _POWERS:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            p = np.full(_BLOCK + 1, base, np.uint64)
            p[0] = 1
            _POWERS[name] = np.multiply.accumulate(p)
    return _POWERS["up"], _POWERS["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and the n + 1 offsets that part them; a null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``limit`` bytes together; a longer text is a range of its own."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    start, total = 0, 0
    for i, n in enumerate(sizes):
        if total and total + n > limit:
            yield start, i
            start, total = i, 0
        total += int(n)
    if start < len(sizes):
        yield start, len(sizes)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word (n + 1 values)."""
    word = ~SPACE[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = word[edges]
    last[edges - 1] = word[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes.  Spans are in order and do not overlap."""
    out = np.zeros(len(starts), np.uint64)
    up, down = _powers()
    i = 0
    while i < len(starts):
        a = starts[i]
        j = int(np.searchsorted(ends, a + _BLOCK, "right"))
        if j <= i:  # one span longer than a block
            out[i] = xxhash.xxh64_intdigest(data[a: ends[i]].tobytes())
            i += 1
            continue
        sums = np.zeros(ends[j - 1] - a + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[a: ends[j - 1]]] * up[: len(sums) - 1], out=sums[1:])
        s, e = starts[i:j] - a, ends[i:j] - a
        out[i:j] = (sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64)
        i = j
    return mix(out)


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, the index of each run's first word, and its text."""
    counts = np.diff(first)
    n = np.maximum(counts - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), n)
    at = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[:-1], n)
    h = hashes[at]
    for k in range(1, size):
        h = h * np.uint64(0x9FB21C651E98DF25) + hashes[at + k]
    return mix(h), at, text


def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``values``, or the count of true ones, between consecutive offsets; 0 for an empty text."""
    if values.dtype == bool:
        return np.diff(np.searchsorted(np.flatnonzero(values), offsets))
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def append_columns(df: DataFrame, inputs: list[str], new: list[T.StructField],
                   compute: Callable[..., list[pa.Array]]) -> DataFrame:
    """``df`` with columns that ``compute`` derives from the ``inputs`` columns of each Arrow batch.

    A column of ``df`` that has the name of a new one is replaced.
    """
    taken = {f.name.lower() for f in new}
    names = [c.lower() for c in df.columns]
    at = [names.index(c.lower()) for c in inputs]
    kept = [i for i, c in enumerate(names) if c not in taken]
    schema = T.StructType([*(df.schema.fields[i] for i in kept), *new])
    labels = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = compute(*(batch.column(i) for i in at))
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *made], labels)

    return map_batches(df, run, schema)


def map_batches(df: DataFrame, run: Callable, schema: T.StructType | str) -> DataFrame:
    """``df.mapInArrow`` with this package importable on the executors."""
    ship_package(df.sparkSession)

    def run_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        # A worker process lives on after its task, beside others that need the memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run_and_release, schema)


def map_groups(df: DataFrame, keys: list[str], run: Callable, schema: T.StructType | str) -> DataFrame:
    """``applyInArrow`` on the groups of ``keys``, with this package importable on the executors."""
    ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(run, schema)


def column(name: str, kind: T.DataType) -> T.StructField:
    return T.StructField(name, kind)
