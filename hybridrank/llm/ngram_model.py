"""An interpolated modified Kneser-Ney bigram model, counted by Spark and memory-mapped by its workers.

Tokens are the words of a text with A-Z in lower case, then one end mark.  The model lies in a folder
that all workers have mounted, as sorted arrays of 64-bit keys with their counts, parted by key range.
Workers map the files into memory, so a model of any size costs them only the pages they touch.

Texts are counted whole.  A null text is empty: it has only its end mark.  Repeated rows count as often
as they occur.  With nothing to learn from, every token gets the probability of an unseen one.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hybridrank.llm import batches as B
from hybridrank.session import is_local, local_path, new_run_folder

#: Bytes of text whose counts make one part of a table, on average; bounds the memory of one task.
PART_BYTES = 12 << 20
#: Tokens counted before a task hands its counts on.
FLUSH_TOKENS = 1 << 21
#: Bytes of text scored at once; many lookups together read the mapped arrays in order.
SCORE_BYTES = 4 << 20
END = np.uint64(0x5E11D0FACE0FF1CE)

#: Files that a worker keeps mapped; each takes a file handle, of which a process often has 1,024.
OPEN_FILES = 400


def _save(folder: str, name: str, part: int, values: np.ndarray) -> None:
    """Write one array in full or not at all, so that a task can be repeated."""
    os.makedirs(folder, exist_ok=True)
    draft = f"{folder}/{name}-{part}.{uuid.uuid4().hex}.draft"
    with open(draft, "wb") as f:
        np.save(f, values)
    os.replace(draft, f"{folder}/{name}-{part}.npy")


@lru_cache(OPEN_FILES)
def _mapped(folder: str, name: str, part: int) -> np.ndarray:
    return np.load(f"{folder}/{name}-{part}.npy", mmap_mode="r")


def _part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """Parts are ranges of equal width; keys are hashes, so they fill them evenly."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


class Table:
    """Sorted keys in parts; a key's place is its rank among all keys."""

    def __init__(self, folder: str, name: str, sizes: list[int]):
        self.folder, self.name, self.sizes = folder, name, sizes
        self.starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each key (-1: absent) and its count (0: absent)."""
        order = np.argsort(keys)
        wanted = keys[order]
        edges = np.searchsorted(_part_of(wanted, len(self.sizes)), np.arange(len(self.sizes) + 1))
        places, counts = np.full(len(keys), -1, np.int64), np.zeros(len(keys), np.int64)
        for part, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
            if a == b or not self.sizes[part]:
                continue
            held = _mapped(self.folder, f"{self.name}-keys", part)
            at = np.minimum(np.searchsorted(held, wanted[a:b]), len(held) - 1)
            hit = held[at] == wanted[a:b]
            places[order[a:b][hit]] = at[hit] + self.starts[part]
            counts[order[a:b][hit]] = _mapped(self.folder, f"{self.name}-counts", part)[at[hit]]
        return places, counts


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, and for each text the index of its first one (n + 1 values)."""
    data, offsets = B.text_bytes(texts)
    data = B.LOWER[data]
    starts, ends, first = B.word_spans(data, offsets)
    return np.insert(B.span_hashes(data, starts, ends), first[1:], END), first + np.arange(len(first))


def count_table(texts: DataFrame, folder: str, name: str, parts: int, keys_of: Callable[[pa.Array], np.ndarray],
                extra: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, ...]] | None, out: str, least: int = 1) -> DataFrame:
    """Counts keys over all ``texts`` into a ``Table``; ``extra`` sums up each part's keys and counts as rows (id, a, b, c, d).

    Keys counted fewer than ``least`` times are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            edges = np.searchsorted(_part_of(keys, parts), np.arange(parts + 1))
            rows = [(p, keys[a:b].tobytes(), counts[a:b].astype(np.uint32).tobytes()) for p, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if a < b]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary()))], ["part", "keys", "counts"])

        for batch in batches:
            for i, j in B.slices(batch.column(0)):
                held.append(keys_of(batch.column(0)[i:j]))
                if sum(map(len, held)) >= FLUSH_TOKENS:
                    yield flush()
        if sum(map(len, held)):
            yield flush()

    def merge(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        keys = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table["keys"]])
        times = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table["counts"]])
        order = np.argsort(keys)
        keys, times = keys[order], times[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        keys, times = keys[first], np.add.reduceat(times.astype(np.int64), first)
        keys, times = keys[times >= least], times[times >= least]
        _save(folder, f"{name}-keys", part, keys)
        _save(folder, f"{name}-counts", part, times.astype(np.uint32 if times.max(initial=0) < 1 << 32 else np.int64))
        rows = [np.array([-1 - part]), np.array([len(keys)]), np.array([times.sum()]), np.zeros(1, np.int64), np.zeros(1, np.int64)]
        if extra:
            rows = [np.concatenate([a, b]) for a, b in zip(rows, extra(keys, times))]
        return pa.Table.from_arrays([pa.array(r.astype(np.int64)) for r in rows], ["id", "a", "b", "c", "d"])

    spark = texts.sparkSession
    blobs = B.map_batches(texts, count, "part long, keys binary, counts binary")
    B.map_groups(blobs, ["part"], merge, "id long, a long, b long, c long, d long").write.parquet(out)
    return spark.read.parquet(out)


def read_table(folder: str, name: str, parts: int, made: DataFrame) -> tuple[Table, int]:
    rows = {-1 - r["id"]: r for r in made.where("id < 0").collect()}
    return Table(folder, name, [rows[p]["a"] if p in rows else 0 for p in range(parts)]), sum(r["b"] for r in rows.values())


def _unmix(h: np.ndarray) -> np.ndarray:
    """The inverse of ``batches.mix``."""
    for factor in (0xC4CEB9FE1A85EC53, 0xFF51AFD7ED558CCD):
        h = (h ^ (h >> np.uint64(33))) * np.uint64(pow(factor, -1, 1 << 64))
    return h ^ (h >> np.uint64(33))


def _discounts(n: list[int]) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and 3 or more, from the numbers of keys seen 1, 2, 3 and 4 times."""
    y = n[0] / max(1, n[0] + 2 * n[1])
    return np.array([0.0] + [min(k, max(0.1, k - (k + 1) * y * n[k] / n[k - 1])) if n[k - 1] else 0.5 for k in (1, 2, 3)])


class BigramModel:
    """Everything a worker needs to score tokens; the large arrays stay in files."""

    def __init__(self, words: Table, tokens: int, pairs: Table, documents: int, pair_discounts: np.ndarray, word_discounts: np.ndarray, kinds: int, free: float, parts: int):
        self.words, self.tokens, self.pairs, self.documents = words, tokens, pairs, documents
        self.pair_discounts, self.word_discounts, self.kinds, self.free, self.parts = pair_discounts, word_discounts, kinds, free, parts
        self.size = int(words.starts[-1])

    def _follow(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word: how many different words precede it, and the share its followers leave to unseen ones."""
        before, left = np.zeros(len(places)), np.ones(len(places))
        per = -(-(self.size + 1) // self.parts)
        for part in np.unique(places[places >= 0] // per):
            mine = np.flatnonzero((places >= 0) & (places // per == part))
            at = places[mine] - part * per
            before[mine] = _mapped(self.words.folder, "before", part)[at]
            left[mine] = _mapped(self.words.folder, "left", part)[at]
        return before, left

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        """For each text: tokens, known tokens, add-one unigram score and model score (sums of log10)."""
        hashes, first = _tokens(texts)
        different, of = np.unique(hashes, return_inverse=True)
        place, count = self.words.find(different)
        before, left = self._follow(place)
        total = self.tokens + self.size + 1
        base = np.log10((count + 1) / total)
        unseen = 1 / (self.size + 1)
        alone = np.maximum(before - self.word_discounts[np.minimum(before, 3).astype(int)], 0) / max(1, self.kinds) + self.free * unseen

        starts = np.zeros(len(hashes), bool)
        starts[first[:-1]] = True
        previous = np.where(starts, self.size, place[np.roll(of, 1)])
        opening = self._follow(np.array([self.size]))[1][0] if self.documents else 1.0
        share = np.where(starts, opening, left[np.roll(of, 1)])
        times = np.where(starts, self.documents, count[np.roll(of, 1)])
        known = (previous >= 0) & (place[of] >= 0)
        seen = np.zeros(len(hashes))
        seen[known] = self.pairs.find(_pair_keys(previous[known], place[of][known]))[1]
        kept = np.maximum(seen - self.pair_discounts[np.minimum(seen, 3).astype(int)], 0) / np.maximum(times, 1)
        return [np.diff(first), B.per_text(count[of] > 0, first), B.per_text(base[of], first), B.per_text(np.log10(kept + share * alone[of]), first)]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return B.mix(left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64))


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the shared one that workers can open as files."""
    path = new_run_folder(spark, name)
    if not is_local(path):
        raise ValueError(f"memory-mapped models need a mounted shared folder, not {path}")
    return local_path(path)


def learn_bigrams(spark: SparkSession, texts: DataFrame, folder: str | None = None) -> BigramModel:
    """Count ``texts`` (column ``text``) into a model whose files lie in ``folder``, which all workers have mounted."""
    folder = folder or shared_folder(spark, "bigrams")
    texts = texts.select("text")
    size = texts.agg(F.sum(F.octet_length("text")), F.count(F.lit(1))).first()
    parts, documents = 1 + (size[0] or 0) // PART_BYTES, size[1]

    made = count_table(texts, folder, "words", parts, lambda t: _tokens(t)[0], None, new_run_folder(spark, "word-counts"))
    words, tokens = read_table(folder, "words", parts, made)
    start = int(words.starts[-1])
    if start >= 1 << 32:
        raise ValueError("more than 2**32 different words")

    def pair_keys(texts: pa.Array) -> np.ndarray:
        hashes, first = _tokens(texts)
        different, of = np.unique(hashes, return_inverse=True)
        place = words.find(different)[0][of]
        left = np.roll(place, 1)
        left[first[:-1]] = start
        return _pair_keys(left, place)

    def totals(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, ...]:
        """(word, words before it, followers seen once, twice, more often), and (-2**40 - k, pairs seen k times)."""
        pair = _unmix(keys)
        right, before = np.unique(pair & np.uint64(0xFFFFFFFF), return_counts=True)
        left, of = np.unique(pair >> np.uint64(32), return_inverse=True)
        after = [np.bincount(of[np.minimum(times, 3) == k], minlength=len(left)) for k in (1, 2, 3)]
        often = [np.count_nonzero(times == k) for k in (1, 2, 3, 4)]
        zero = np.zeros
        return (np.concatenate([right, left, [start + 1 + k for k in range(4)]]).astype(np.int64),
                np.concatenate([before, zero(len(left)), often]),
                *(np.concatenate([zero(len(right)), a, zero(4)]) for a in after))

    made = count_table(texts, folder, "pairs", parts, pair_keys, totals, new_run_folder(spark, "pair-counts"))
    pairs, _ = read_table(folder, "pairs", parts, made)
    summed = made.where("id >= 0").groupBy("id").agg(*(F.sum(c).alias(c) for c in "abcd"))
    path = new_run_folder(spark, "word-contexts")
    summed.write.parquet(path)
    summed = spark.read.parquet(path)
    often = {r["id"] - start: r["a"] for r in summed.where(F.col("id") > start).collect()}
    pair_discounts = _discounts([often.get(k, 0) for k in (1, 2, 3, 4)])
    kinds = {r["k"]: (r["n"], r["a"]) for r in summed.where((F.col("id") < start) & (F.col("a") > 0)).groupBy(F.least("a", F.lit(5)).alias("k")).agg(F.count("*").alias("n"), F.sum("a").alias("a")).collect()}
    word_discounts = _discounts([kinds.get(k, (0, 0))[0] for k in (1, 2, 3, 4)])
    total = sum(a for _, a in kinds.values())
    free = sum(n * word_discounts[min(k, 3)] for k, (n, _) in kinds.items()) / total if total else 1.0

    per = -(-(start + 1) // parts)

    def contexts(table: pa.Table) -> pa.Table:
        """Dense arrays for one range of words."""
        ids = table["id"].to_numpy()
        part = int(ids[0] // per)
        a, b, c, d = (table[x].to_numpy().astype(float) for x in "abcd")
        before, left = np.zeros(per, np.float32), np.ones(per, np.float32)
        before[ids - part * per] = a
        # A word is followed as often as it occurs; only the end mark is followed by nothing.
        follows = table["n"].to_numpy()
        left[ids - part * per] = np.where(b + c + d > 0, (pair_discounts[1] * b + pair_discounts[2] * c + pair_discounts[3] * d) / np.maximum(follows, 1), 1)
        _save(folder, "before", part, before)
        _save(folder, "left", part, left)
        return pa.table({"id": pa.array([part], pa.int64())})

    def with_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            n = np.full(len(ids), documents)
            part = np.searchsorted(words.starts, ids, "right") - 1
            for p in np.unique(part[ids < start]):
                mine = (part == p) & (ids < start)
                n[mine] = _mapped(folder, "words-counts", p)[ids[mine] - words.starts[p]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(n.astype(np.int64))], ["id", "a", "b", "c", "d", "n"])

    counted = B.map_batches(summed.where(F.col("id") <= start), with_counts, "id long, a long, b long, c long, d long, n long")
    B.map_groups(counted.withColumn("part", F.floor(F.col("id") / per)), ["part"], contexts, "id long").count()
    return BigramModel(words, tokens, pairs, documents, pair_discounts, word_discounts, total, free, parts)


def score_texts(spark: SparkSession, docs: DataFrame, model: BigramModel) -> DataFrame:
    """``docs`` with ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of each whole text."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        parts = [model.score(texts[i:j]) for i, j in B.slices(texts, SCORE_BYTES)]
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
        return [pa.array(np.concatenate([p[k] for p in parts]) if parts else [], kind) for k, kind in enumerate(kinds)]

    names = {"n_tokens": T.LongType(), "n_known": T.LongType(), "base_score": T.DoubleType(), "score": T.DoubleType()}
    return B.append_columns(docs, ["text"], [B.column(n, t) for n, t in names.items()], compute)
