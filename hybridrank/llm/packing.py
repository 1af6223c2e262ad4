"""Packing documents into training windows beside documents that read alike.

Documents are ordered by their most telling tokens and cut into shards of even size, so documents that
share those tokens meet in a shard however many shards there are; a group too large for one shard is
parted by the next token, and equal documents by a salt.  Each shard has a BM25 inverted index over its
tokens, with document frequencies and the mean length taken over all documents.  A window starts with the next unused document; the index returns the seed's nearest unused neighbours,
which fill the window in that order.  A document that does not fit is cut, and its rest opens the next
window and is the next seed.  So every window but a shard's last is full, and each token lies in
exactly one piece.

A null text has no tokens but its end mark.  Rows with null or repeated ids are packed like any other.
An empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hybridrank.llm import batches as B
from hybridrank.llm.bpe import codec, load_tokenizer
from hybridrank.llm.grouping import stored

WINDOW_TOKENS = 2048
#: The id that ends every document.
END_ID = 1
#: Characters of text in a shard, on average; bounds the memory of one task.
SHARD_CHARS = 8_000_000
#: Tokens after which a shard is closed, should one task get far more text than others.
SHARD_TOKENS = 6_000_000
#: Most telling tokens that place a document.
PLACE_TERMS = 3
#: Neighbours asked for at once; few windows take more.
ASKED = 64
#: Tokens in more than one of so many documents are kept as a dense matrix, which is faster to sum.
COMMON = 8
K1, BM25_B = 1.2, 0.75

PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("doc_tokens", T.LongType()),
    T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ids", T.BinaryType()),
])


class Statistics:
    """The number of documents, their mean length and each token's document frequency, over the whole corpus."""

    def __init__(self, documents: int, tokens: int, frequency: np.ndarray):
        self.mean = tokens / max(1, documents)
        self.frequency = frequency
        self.idf = np.log1p((documents - frequency + 0.5) / (frequency + 0.5))

    def weigh(self, documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, token and BM25 weight of every distinct token of each document, in this order."""
        doc, term, count = _distinct(documents)
        lengths = np.array([len(d) for d in documents])
        return doc, term, self.idf[term] * count * (K1 + 1) / (count + K1 * (1 - BM25_B + BM25_B * lengths[doc] / self.mean))


def _distinct(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, token and number of occurrences of every distinct token of each document."""
    # One integer per token, document first, so that sorting brings equal tokens of a document together.
    keys = np.concatenate(documents).astype(np.int64) | np.repeat(np.arange(len(documents)), [len(d) for d in documents]) << 32
    keys.sort()
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first] >> 32, keys[first] & 0xFFFFFFFF, np.diff(np.append(first, len(keys)))


class Bm25Index:
    """An inverted index over the token ids of one shard's documents."""

    def __init__(self, documents: list[np.ndarray], statistics: Statistics):
        self._n = n = len(documents)
        doc, term, weight = statistics.weigh(documents)
        df = np.bincount(term)
        self._terms, self._terms_at = term, np.searchsorted(doc, np.arange(n + 1))

        common = df * COMMON > n
        self._column = np.where(common, np.cumsum(common) - 1, -1)
        dense = common[term]
        self._dense = np.zeros((n, np.count_nonzero(common)), np.float32)
        self._dense[doc[dense], self._column[term[dense]]] = weight[dense]

        by_term = np.argsort(term.astype(np.min_scalar_type(len(df))), kind="stable")
        self._docs, self._weights = doc[by_term], weight[by_term]
        self._at = np.searchsorted(term[by_term], np.arange(len(df) + 1))
        self._df = df

    def neighbours(self, seed: int, unused: np.ndarray, most: int) -> np.ndarray:
        """The ``most`` unused documents of highest score for all tokens of ``seed``, best first."""
        terms = self._terms[self._terms_at[seed]: self._terms_at[seed + 1]]
        column = self._column[terms]
        asked = np.zeros(self._dense.shape[1], np.float32)
        asked[column[column >= 0]] = 1
        score = (self._dense @ asked).astype(np.float64)
        rare = terms[(column < 0) & (self._df[terms] > 1)]
        if len(rare):
            spans = [slice(a, b) for a, b in zip(self._at[rare].tolist(), self._at[rare + 1].tolist())]
            score += np.bincount(np.concatenate([self._docs[s] for s in spans]),
                                 np.concatenate([self._weights[s] for s in spans]), self._n)
        found = np.flatnonzero(unused & (score > 0))
        if len(found) > most:
            found = np.sort(found[np.argpartition(-score[found], most - 1)[:most]])
        return found[np.argsort(-score[found], kind="stable")]


def _nearest(index: Bm25Index, seed: int, unused: np.ndarray) -> Iterator[int]:
    """All unused neighbours of ``seed``, best first; each is used before the next one is taken."""
    while len(found := index.neighbours(seed, unused, ASKED)):
        yield from found.tolist()


def pack_shard(documents: list[np.ndarray], statistics: Statistics, window: int = WINDOW_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that cover the documents' tokens."""
    index = Bm25Index(documents, statistics)
    unused = np.ones(len(documents), bool)
    pieces, sequence, filled, following = [], 0, 0, 0
    near: Iterator[int] = iter(())
    while True:
        doc = next((d for d in near if unused[d]), None)
        if doc is None:
            while following < len(documents) and not unused[following]:
                following += 1
            if following == len(documents):
                return pieces
            doc = following
        unused[doc] = False
        start, size = 0, len(documents[doc])
        opened = filled == 0
        while start < size:
            n = min(size - start, window - filled)
            pieces.append((doc, start, n, sequence, filled))
            start, filled = start + n, filled + n
            if filled == window:
                sequence, filled = sequence + 1, 0
                opened = start < size
        if opened:  # this document is the first in the open window: it is the new seed
            near = _nearest(index, doc, unused)


def _documents(ids: pa.Array, kind: np.dtype) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), kind) for x in ids]


def encode_and_count(docs: DataFrame, vocabulary: Broadcast, kind: np.dtype) -> DataFrame:
    """``doc_id`` and ``ids`` of each of ``docs``, and after them what each task has counted (``at``, ``n``).

    ``n`` is in how many documents the token ``at`` occurs; at -1 stands the number of documents, at -2 that of tokens.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = codec(vocabulary.value).encode_whole
        frequency, documents, tokens = np.zeros(1, np.int64), 0, 0
        for batch in batches:
            for i, j in B.slices(batch.column(1)):
                held = [np.append(whole(t.as_py() or ""), END_ID).astype(kind) for t in batch.column(1)[i:j]]
                found = np.bincount(_distinct(held)[1], minlength=len(frequency))
                found[: len(frequency)] += frequency
                frequency, documents, tokens = found, documents + len(held), tokens + sum(map(len, held))
                yield rows(batch.column(0)[i:j], [d.tobytes() for d in held], [None] * len(held), [None] * len(held))
        at = np.flatnonzero(frequency)
        yield rows([None], [None], [np.append(at, [-1, -2])], [np.append(frequency[at], [documents, tokens])])

    def rows(*columns) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "ids", "at", "n"])

    return B.map_batches(docs, encode, "doc_id long, ids binary, at array<long>, n array<long>")


def corpus_statistics(encoded: DataFrame) -> Statistics:
    """The statistics of all documents, summed over what the tasks of ``encode_and_count`` have counted."""
    counted = encoded.where("at is not null").select(F.explode(F.arrays_zip("at", "n")).alias("c")).select("c.at", "c.n")
    table = counted.groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    n = dict(zip(table["at"].to_pylist(), table["n"].to_pylist()))
    frequency = np.zeros(max([0, *n]) + 1, np.int64)
    for at, times in n.items():
        if at >= 0:
            frequency[at] = times
    return Statistics(n.get(-1, 0), n.get(-2, 0), frequency)


def telling_tokens(documents: list[np.ndarray], statistics: Statistics) -> np.ndarray:
    """The ``PLACE_TERMS`` tokens of highest weight of each document that others have too, or -1."""
    doc, term, weight = statistics.weigh(documents)
    shared = statistics.frequency[term] > 1
    doc, term, weight = doc[shared], term[shared], weight[shared]
    order = np.lexsort((term, -weight, doc))
    rank = np.arange(len(order)) - np.searchsorted(doc, np.arange(len(documents)))[doc[order]]
    chosen = rank < PLACE_TERMS
    out = np.full((len(documents), PLACE_TERMS), -1, np.int64)
    out[doc[order][chosen], rank[chosen]] = term[order][chosen]
    return out


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str, window: int = WINDOW_TOKENS) -> DataFrame:
    """The pieces of all ``docs`` (``doc_id``, ``text``), each with its token ids as little-endian 32-bit numbers."""
    vocabulary = load_tokenizer(spark, tokenizer_path)
    kind = np.dtype(np.uint16 if codec(vocabulary.value).size <= 1 << 16 else np.uint32)

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    chars = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    encoded = stored(spark, encode_and_count(docs, vocabulary, kind), "tokens")
    statistics = spark.sparkContext.broadcast(corpus_statistics(encoded))

    def place(ids: pa.Array) -> list[pa.Array]:
        found = [telling_tokens(_documents(ids[i:j], kind), statistics.value) for i, j in B.slices(ids)]
        return [pa.array(c) for c in np.concatenate([np.zeros((0, PLACE_TERMS), np.int64), *found]).T]

    def pack(ids: list[int | None], documents: list[np.ndarray], sequence: int) -> pa.RecordBatch:
        rows = pack_shard(documents, statistics.value, window)
        return pa.RecordBatch.from_arrays([
            pa.array([ids[d] for d, *_ in rows], pa.int64()),
            pa.array([r[1] for r in rows], pa.int64()),
            pa.array([r[2] for r in rows], pa.int64()),
            pa.array([len(documents[r[0]]) for r in rows], pa.int64()),
            pa.array([sequence + r[3] for r in rows], pa.int64()),
            pa.array([r[4] for r in rows], pa.int64()),
            pa.array([documents[d][s: s + n].astype(np.uint32).tobytes() for d, s, n, *_ in rows], pa.binary()),
        ], names=PIECES.names)

    def pack_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        ids, documents, size = [], [], 0
        for batch in batches:
            for doc_id, document in zip(batch.column(0).to_pylist(), _documents(batch.column(1), kind)):
                if documents and size + len(document) > SHARD_TOKENS:
                    yield pack(ids, documents, sequence)
                    sequence += -(-size // window)
                    ids, documents, size = [], [], 0
                ids.append(doc_id)
                documents.append(document)
                size += len(document)
        if documents:
            yield pack(ids, documents, sequence)

    names = [f"place_{k}" for k in range(PLACE_TERMS)]
    tokens = encoded.where("ids is not null").select("doc_id", "ids")
    placed = B.append_columns(tokens, ["ids"], [B.column(n, T.LongType()) for n in names], place)
    order = [*names, "salt"]
    # Cutting the order into ranges reads its input twice; placing again costs less than a second copy of the ids.
    placed = placed.withColumn("salt", F.xxhash64(F.monotonically_increasing_id()))
    shards = placed.repartitionByRange(1 + chars // SHARD_CHARS, *order).sortWithinPartitions(*order)
    return B.map_batches(shards.select("doc_id", "ids"), pack_all, PIECES)
