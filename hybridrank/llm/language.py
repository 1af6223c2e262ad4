"""Language identification by prediction with partial matching.

Each language has a tree of byte contexts of up to ``ORDER`` bytes.  A context gives the bytes seen
after it their share, and an escape share to all others, which the next shorter context then codes.
The counts come from a bounded sample of labelled texts and are then frozen, so the exact code length
of any text is a sum over its bytes.  The language that codes a text in the fewest bits is its
prediction.

Trees are stored as sorted arrays of contexts with the code lengths already resolved through every
escape, so a byte usually takes one search for all languages together.

A null text, or one without a letter, is ``und`` with score 0; so is every text if there is nothing to
learn from.  Rows with a null language or id are never learnt from.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hybridrank.llm import batches as B

ORDER = 3
#: Texts learnt from, per language: those with the lowest hash of their id.
SAMPLE_TEXTS = 400
UNKNOWN = "und"


def _grams(data: np.ndarray, size: int) -> np.ndarray:
    """For each byte, the integer made of it and the ``size - 1`` bytes before it."""
    keys = np.zeros(len(data) - ORDER, np.uint32)
    for k in range(size):
        keys = keys << np.uint32(8) | data[ORDER - size + 1 + k: len(data) - size + 1 + k]
    return keys


def _padded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased bytes with ``ORDER`` line breaks before each text, so that no context spans two texts."""
    n = len(offsets) - 1
    out = np.full(len(data) + n * ORDER, 10, np.uint8)
    out[np.arange(len(data)) + np.repeat(np.arange(1, n + 1) * ORDER, np.diff(offsets))] = B.LOWER[data]
    return out, offsets + np.arange(n + 1) * ORDER


class ByteContexts:
    """Frozen context trees of several languages.  ``counts``: for each language, {gram: count} arrays at full order."""

    def __init__(self, languages: list[str], counts: list[tuple[np.ndarray, np.ndarray]]):
        self.languages = languages
        n = len(languages)
        lower = np.full((1, n), 8.0)
        self.grams, self.bits, self.contexts, self.escapes = [], [], [], []
        for size in range(1, ORDER + 2):
            mask = np.uint32((1 << 8 * size) - 1)
            grams = np.unique(np.concatenate([k & mask for k, _ in counts]))
            contexts = np.unique(grams >> np.uint32(8))
            seen = np.zeros((len(grams), n))
            for i, (keys, times) in enumerate(counts):
                seen[:, i] = np.bincount(np.searchsorted(grams, keys & mask), times, len(grams))
            of = np.searchsorted(contexts, grams >> np.uint32(8))
            total, kinds = np.zeros((len(contexts), n)), np.zeros((len(contexts), n))
            np.add.at(total, of, seen)
            np.add.at(kinds, of, seen > 0)
            escape = np.where(total > 0, np.log2(np.maximum(total + kinds, 1)) - np.log2(np.maximum(kinds, 1)), 0)
            if size > 1:
                below = lower[np.searchsorted(self.grams[-1], grams & (mask >> np.uint32(8)))]
            else:
                below = np.repeat(lower, len(grams), 0)
            bits = np.where(seen > 0, np.log2(np.maximum(total + kinds, 1))[of] - np.log2(np.maximum(seen, 1)), escape[of] + below)
            self.grams.append(grams)
            self.bits.append(bits.astype(np.float32))
            self.contexts.append(contexts)
            self.escapes.append(escape.astype(np.float32))
            lower = bits

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each language needs for each text."""
        data, offsets = _padded(data, offsets)
        bits = np.zeros((len(data) - ORDER, len(self.languages)), np.float32)
        left = None
        for size in range(ORDER + 1, 0, -1):
            keys = _grams(data, size) if left is None else _grams(data, size)[left]
            at = np.minimum(np.searchsorted(self.grams[size - 1], keys), len(self.grams[size - 1]) - 1)
            hit = self.grams[size - 1][at] == keys
            if left is None:
                bits[hit] = self.bits[size - 1][at[hit]]
                left = np.flatnonzero(~hit)
            else:
                bits[left[hit]] += self.bits[size - 1][at[hit]]
                left = left[~hit]
            context = keys[~hit] >> np.uint32(8)
            at = np.minimum(np.searchsorted(self.contexts[size - 1], context), len(self.contexts[size - 1]) - 1)
            known = self.contexts[size - 1][at] == context
            bits[left[known]] += self.escapes[size - 1][at[known]]
            if not len(left):
                break
        bits[left] += 8
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        filled = np.flatnonzero(np.diff(offsets) > ORDER)
        if len(filled):
            # Every second sum covers the padding between two texts.
            ends = np.stack([offsets[filled], offsets[filled + 1] - ORDER], 1).ravel()
            sums = np.add.reduceat(np.vstack([bits, np.zeros((1, bits.shape[1]), np.float32)]).astype(np.float64), ends, 0)
            out[filled] = sums[::2]
        return out


def learn_contexts(spark: SparkSession, labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> ByteContexts | None:
    """Trees from ``labelled`` (``doc_id``, ``text``, ``lang``), using ``sample_texts`` whole texts per language."""
    known = labelled.where("lang is not null and doc_id is not null and text is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample_texts)
    sample = known.join(F.broadcast(chosen.select("doc_id", "lang").distinct()), ["doc_id", "lang"]).select("lang", "text")

    def count(batches):
        for batch in batches:
            languages = np.array(batch.column(0).to_pylist(), object)
            for language in dict.fromkeys(languages):
                data, _ = _padded(*B.text_bytes(batch.column(1).filter(pa.array(languages == language))))
                keys, times = np.unique(_grams(data, ORDER + 1), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(keys), pa.string()), pa.array(keys.astype(np.int64)), pa.array(times)], ["lang", "gram", "n"])

    table = B.map_batches(sample, count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    if not languages:
        return None
    names, grams, times = (table[c].to_numpy() for c in ("lang", "gram", "n"))
    return ByteContexts(languages, [(grams[names == x].astype(np.uint32), times[names == x]) for x in languages])


def identify_language(spark: SparkSession, docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with ``lang_pred`` and its ``score``, the posterior probability under equal priors."""
    trees = learn_contexts(spark, labelled)
    model = spark.sparkContext.broadcast(trees)

    def compute(texts: pa.Array) -> list[pa.Array]:
        trees = model.value
        names, scores = [], []
        for i, j in B.slices(texts):
            part = texts[i:j]
            lettered = np.array([any(map(str.isalpha, t or "")) for t in part.to_pylist()], bool)
            if trees is None:
                lettered[:] = False
                bits = np.zeros((j - i, 1))
            else:
                bits = trees.code_lengths(*B.text_bytes(part))
            best = bits.argmin(1)
            share = 1 / np.exp2(-np.minimum(bits - bits.min(1, keepdims=True), 1000)).sum(1)
            names += [trees.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)]
            scores.append(np.where(lettered, share, 0.0))
        return [pa.array(names, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())]

    new = [B.column("lang_pred", T.StringType()), B.column("score", T.DoubleType())]
    return B.append_columns(docs, ["text"], new, compute)
