"""Near-duplicate documents by consistent weighted sampling.

A document is the weighted set of its runs of five words (lower case).  A run weighs its number of
occurrences times its inverse document frequency, scaled to lie between 1 and 2 so that common passages
count less but never vanish.  Document frequencies are exact: those of repeated runs lie in sorted files
that workers map into memory, and any other run occurs once.

A signature draws consistent weighted samples: two documents draw the same sample with a probability
that follows their weighted Jaccard similarity.  Every run takes part in a few of the signature's
places only, and an empty place borrows from another one, so a long text costs a few draws per run
rather than one per run and place.  Signatures are cut into bands.  Documents are compared exactly with the
first one that shares a band, and those of similarity 0.8 or more are linked.  Where a band still holds
several groups, its documents meet through the rarest runs they share, which finds every similar pair
among them but few others.  Connected documents form a group.

Texts with equal words are copies whatever their length.  Texts without a word, and null texts, are
never copies of anything.  Rows that share an id are one document.  Rows with a null id stay alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hybridrank.llm import batches as B
from hybridrank.llm.grouping import held_buckets, similar_groups, sized, stored
from hybridrank.llm.ngram_model import PART_BYTES, Table, count_table, read_table, shared_folder
from hybridrank.session import new_run_folder

RUN_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS, BAND_ROWS = 24, 5
PLACES = BANDS * BAND_ROWS
#: Places of the signature that each run takes part in.
DRAWS = 8
_LOGS = -np.log((np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float32)
_SEEDS = B.mix(np.arange(1, DRAWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BORROW = np.random.default_rng(3).integers(0, PLACES, (64, PLACES))


def _runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs with their text and count, and a hash of each text's words (0 without a word).

    A text of fewer than five words has one run: all of them.
    """
    data, offsets = B.text_bytes(texts)
    data = B.LOWER[data]
    starts, ends, first = B.word_spans(data, offsets)
    words = B.span_hashes(data, starts, ends)
    runs, _, text = B.windows(words, first, RUN_WORDS)
    place = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
    with np.errstate(over="ignore"):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(B.mix(words + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))])
    whole = B.mix(sums[first[1:]] - sums[first[:-1]]) | np.uint64(1)
    counts = np.diff(first)
    whole[counts == 0] = 0
    short = np.flatnonzero((counts > 0) & (counts < RUN_WORDS))
    runs, text = np.concatenate([runs, whole[short]]), np.concatenate([text, short])
    order = np.lexsort((runs, text))
    runs, text = runs[order], text[order]
    new = np.flatnonzero(np.append(True, (runs[1:] != runs[:-1]) | (text[1:] != text[:-1]))) if len(runs) else np.zeros(0, np.int64)
    return runs[new], text[new], np.diff(np.append(new, len(runs))), whole


class RunWeights:
    """The weight of one occurrence of a run, by the number of texts that have it."""

    def __init__(self, repeated: Table, texts: int):
        self.repeated, self.texts = repeated, max(2, texts)

    def frequency(self, runs: np.ndarray) -> np.ndarray:
        return np.maximum(self.repeated.find(runs)[1], 1)

    def weigh(self, runs: np.ndarray, counts: np.ndarray, frequency: np.ndarray | None = None) -> np.ndarray:
        frequency = self.frequency(runs) if frequency is None else frequency
        return counts * (1 + np.clip(np.log(self.texts / frequency) / np.log(self.texts), 0, 1)).astype(np.float32)


def run_weights(spark: SparkSession, docs: DataFrame) -> RunWeights:
    """Count in how many of the texts of ``docs`` each run occurs."""
    size, texts = docs.agg(F.sum(F.octet_length("text")), F.count(F.lit(1))).first()
    parts, folder = 1 + (size or 0) // PART_BYTES, shared_folder(spark, "runs")
    made = count_table(docs.select("text"), folder, "runs", parts, lambda t: _runs(t)[0], None, new_run_folder(spark, "run-counts"), least=2)
    return RunWeights(read_table(folder, "runs", parts, made)[0], texts)


def signatures(weights: RunWeights, runs: np.ndarray, text: np.ndarray, counts: np.ndarray, texts: int) -> np.ndarray:
    """One row of samples for each text; a text without runs has zeros."""
    best = np.full(texts * PLACES, ~np.uint64(0))
    log_weight = np.log(weights.weigh(runs, counts)).astype(np.float32)
    low = np.uint64(0xFFFF)
    for seed in _SEEDS:
        h = B.mix(runs ^ seed)
        r = _LOGS[h & low] + _LOGS[h >> np.uint64(16) & low]
        c = _LOGS[h >> np.uint64(32) & low] + _LOGS[h >> np.uint64(48)]
        h = h * np.uint64(0x9FB21C651E98DF25)
        shift = (h >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24)
        step = np.floor(log_weight / r + shift)
        rank = np.log(c) - r * (step - shift + 1)
        key = (np.clip(rank + 200, 0, 255) * (1 << 24)).astype(np.uint64) << np.uint64(32)
        key |= B.mix(h + step.astype(np.int64).astype(np.uint64)) >> np.uint64(32)
        np.minimum.at(best, text * PLACES + (h >> np.uint64(8) & np.uint64(0xFFFFFF)).astype(np.int64) % PLACES, key)
    best = best.reshape(texts, PLACES)
    empty = best == ~np.uint64(0)
    has = ~empty.all(1)
    out = best.copy()
    for turn in _BORROW:
        rows, places = np.nonzero(empty & has[:, None])
        if not len(rows):
            break
        out[rows, places] = best[rows, turn[places]]
        empty = out == ~np.uint64(0)
    out[~has] = 0
    return out & np.uint64(0xFFFFFFFF)


def telling_runs(weights: RunWeights, runs: np.ndarray, text: np.ndarray, counts: np.ndarray, min_similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's rarest runs, with their text, and two weights for each: that of its whole text, and that without all rarer runs.

    A text lists runs, the rarest first, until the others weigh too little to make it similar to anything.
    So two similar texts both list the rarest run they share.  Runs of one text only are left out.
    """
    frequency = weights.frequency(runs)
    order = np.lexsort((runs, frequency, text))
    runs, text, frequency = runs[order], text[order], frequency[order]
    weight = weights.weigh(runs, counts[order], frequency).astype(np.float64)
    total = np.bincount(text, weight)[text]
    sums = np.cumsum(weight) - weight
    before = sums - sums[np.searchsorted(text, text)]
    listed = (before <= (1 - min_similarity + 1e-5) * total) & (frequency > 1)
    return runs[listed], text[listed], np.stack([total, total - before])[:, listed]


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """(``doc_id``, ``group_id``) for every non-null id; the group is named by its smallest id."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    weights = run_weights(spark, docs)

    def sketch(batches):
        for batch in batches:
            for i, j in B.slices(batch.column(1)):
                runs, text, counts, whole = _runs(batch.column(1)[i:j])
                samples = signatures(weights, runs, text, counts, j - i).reshape(j - i, BANDS, BAND_ROWS)
                bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (j - i, BANDS))
                for k in range(BAND_ROWS):
                    bands = B.mix(bands * np.uint64(0x9FB21C651E98DF25) + samples[:, :, k])
                bands = np.ascontiguousarray(bands).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i:j], pa.array(whole.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.arange(j - i + 1) * BANDS, pa.int32()), pa.array(bands.ravel()))], ["doc_id", "words", "bands"])

    sketched = stored(spark, B.map_batches(docs, sketch, "doc_id long, words long, bands array<long>"), "signatures")
    # Texts with equal words are one item, named by its smallest document.
    copies = sketched.where("words != 0").groupBy("words").agg(F.min("doc_id").alias("item"))
    copies = stored(spark, copies, "texts")
    items = sketched.join(copies, (sketched["doc_id"] == copies["item"]) & (sketched["words"] == copies["words"])).select("item", "bands")
    buckets = items.select(F.explode("bands").alias("bucket"), "item")

    def compare(batches):
        for batch in batches:
            keep = []
            for i in range(0, batch.num_rows, 256):
                sets = []
                for c in (2, 3):
                    runs, text, counts, _ = _runs(batch.column(c)[i: i + 256])
                    sets.append((runs ^ B.mix(text.astype(np.uint64)), text, weights.weigh(runs, counts)))
                n = min(256, batch.num_rows - i)
                total = sum(np.bincount(t, w, n) for _, t, w in sets)
                _, x, y = np.intersect1d(sets[0][0], sets[1][0], assume_unique=True, return_indices=True)
                common = np.bincount(sets[0][1][x], np.minimum(sets[0][2][x], sets[1][2][y]), n)
                keep.append(common >= min_similarity * (total - common) - 1e-6)
            chosen = pa.array(np.concatenate(keep) if keep else np.zeros(0, bool))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(chosen)

    def comparer(compared: DataFrame):
        wanted = stored(spark, compared.withColumnRenamed("item", "doc_id"), "compared")
        texts = stored(spark, docs.join(sized(wanted), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text")), "compared-texts")
        left, right = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")

        def verify(pairs: DataFrame) -> DataFrame:
            both = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
            return B.map_batches(both, compare, "a long, b long")

        return verify, texts.withColumnRenamed("doc_id", "item")

    def list_runs(batches):
        for batch in batches:
            for i, j in B.slices(batch.column(2)):
                runs, text, counts, _ = _runs(batch.column(2)[i:j])
                runs, text, (total, rest) = telling_runs(weights, runs, text, counts, min_similarity)
                at = pa.array(text + i)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs.view(np.int64)), batch.column(0).take(at), batch.column(1).take(at), pa.array(total), pa.array(rest)], ["bucket", "item", "leader", "size", "rest"])

    def finer(unsettled: DataFrame) -> DataFrame:
        return B.map_batches(unsettled.select("item", "leader", "text"), list_runs, "bucket long, item long, leader long, size double, rest double")

    groups = similar_groups(spark, held_buckets(spark, buckets), comparer, finer=finer, common=min_similarity / (1 + min_similarity) - 1e-5)
    named = copies.join(sized(groups), "item", "left").select("words", F.coalesce("leader", "item").alias("group_id"))
    joined = sketched.select("doc_id", "words").join(named, "words", "left")
    return joined.groupBy("doc_id").agg(F.min(F.coalesce("group_id", "doc_id")).alias("group_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.  Rows with a null id all stay."""
    groups = stored(spark, near_duplicate_groups(spark, docs).where("doc_id != group_id").select("doc_id"), "dropped")
    return docs.join(sized(groups), "doc_id", "left_anti").select(*docs.columns)
