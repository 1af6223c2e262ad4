"""Scoring toxicity, with disguised words spelled out first.

Writers disguise words with look-alike symbols (``1d10t``), repeated letters and letters set apart.  This is
treated as a noisy channel.  For each disguised place, a lattice holds the letters that every symbol can stand for,
and Viterbi decoding finds the most likely spelling under a character model, which is counted over all texts.
The restored texts are then scored by a logistic model of the words, and beginnings of words, that are
significantly more common in toxic texts.

The logistic model learns from at most ``SAMPLE_TEXTS`` labelled texts, those with the lowest hash of their id.
Without a toxic and a harmless text to learn from, the score is the share of toxic ones, or 0.  A null text is
empty.  Rows with a null id or label are not learnt from; rows with one id are scored each on its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hybridrank.llm import batches as B
from hybridrank.llm.grouping import stored

SAMPLE_TEXTS = 20_000
#: Letters that a symbol can stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i"}
#: Symbols that can set letters apart.
APART = " .-_*"
#: What each kind of disguise costs, in natural log units.
SWAPPED, REPEATED, KEPT_SYMBOL = 1.0, 0.5, 4.0
#: Lengths in bytes of the beginnings of words that count as features.
BEGINNINGS = (4, 6)
#: How surprising a feature's share of toxic texts must be beyond the number of features (natural log).
MARGIN = 2.0
FLUSH = 1 << 21

#: Character classes of the model: 0 for anything between words, 1 to 26 for a to z, 27 for other letters.
_KINDS = 28
_CLASS = np.zeros(256, np.int64)
_CLASS[97:123] = np.arange(1, 27)
_CLASS[192:] = 27
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True
_LOOKS = np.zeros(256, bool)
_LOOKS[[ord(c) for c in LOOKALIKES]] = True
_AFTER = _LOOKS.copy()
_AFTER[ord("!")] = False  # after a word it is a mark, not a letter
_SPLIT = np.zeros(256, bool)
_SPLIT[[ord(c) for c in APART]] = True
_WORDS = B.LOWER.copy()
_WORDS[~(_LETTER[_WORDS] | (np.arange(256) >= 128))] = 32


class CharacterModel:
    """The log probability of a character after two others, smoothed by that after one."""

    def __init__(self, counts: np.ndarray):
        counts = counts.reshape(_KINDS, _KINDS, _KINDS).astype(float)
        one = (counts.sum((0, 1)) + 1) / (counts.sum() + _KINDS)
        two = counts.sum(0)
        two = (two + 5 * one) / (two.sum(1, keepdims=True) + 5)
        self.bits = np.log((counts + 5 * two) / (counts.sum(2, keepdims=True) + 5)).ravel().tolist()
        self._known: dict[bytes, bytes] = {}

    def spell(self, disguised: bytes) -> bytes:
        """The most likely spelling of a lower-case string."""
        if disguised not in self._known:
            if len(self._known) > 100_000:
                self._known.clear()
            self._known[disguised] = viterbi(lattice(disguised.decode("utf-8", "replace")), self.bits).encode()
        return self._known[disguised]


def lattice(string: str) -> list[list[tuple[str, float]]]:
    """For each run of equal characters, the spellings it can stand for and their costs."""
    out, i = [], 0
    while i < len(string):
        c, j = string[i], i + 1
        while j < len(string) and string[j] == c:
            j += 1
        if c.isalpha():
            out.append([(c, REPEATED if j - i > 1 else 0.0)] + ([(c + c, REPEATED if j - i > 2 else 0.0)] if j - i > 1 else []))
        elif c in LOOKALIKES:
            out.append([(string[i:j], KEPT_SYMBOL)] + [(x * n, SWAPPED + (REPEATED if j - i > n else 0.0)) for x in LOOKALIKES[c] for n in range(1, min(j - i, 2) + 1)])
        else:
            out.append([(string[i:j], 0.0)] + ([("", 0.0)] if c in APART and j - i == 1 else []))
        i = j
    return out


def viterbi(places: list[list[tuple[str, float]]], bits: list[float]) -> str:
    """The spelling of least cost, from a space to a space; of equally good ones, the first in order."""
    states: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
    for choices in [*places, [(" ", 0.0)]]:
        following: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (cost, path) in states.items():
            for letters, more in choices:
                x, y, total = a, b, cost + more
                for letter in letters:
                    z = ord(letter) - 96 if "a" <= letter <= "z" else 27 if letter.isalpha() else 0
                    if y or z:  # any number of symbols is one gap
                        total -= bits[(x * _KINDS + y) * _KINDS + z]
                        x, y = y, z
                if (x, y) not in following or total < following[x, y][0]:
                    following[x, y] = total, (path, letters)
        states = following
    path, out = min(states.values(), key=lambda s: s[0])[1], []
    while path:
        path, letters = path
        out.append(letters)
    return "".join(reversed(out))[:-1]


def count_characters(docs: DataFrame) -> CharacterModel:
    """The model of all texts of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_KINDS ** 3, np.int64)
        for batch in batches:
            for i, j in B.slices(batch.column(0)):
                data, _ = B.text_bytes(batch.column(0)[i:j])
                # Later bytes of a character do not count, and any number of symbols is one gap.
                kinds = _CLASS[B.LOWER[data[(data < 128) | (data >= 192)]]]
                kinds = np.concatenate([[0, 0], kinds[np.append(True, (kinds[1:] > 0) | (kinds[:-1] > 0))[: len(kinds)]], [0]])
                counts += np.bincount((kinds[:-2] * _KINDS + kinds[1:-1]) * _KINDS + kinds[2:], minlength=len(counts))
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["at", "n"])

    table = B.map_batches(docs.select("text"), count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_KINDS ** 3, np.int64)
    counts[table["at"].to_numpy()] = table["n"].to_numpy()
    return CharacterModel(counts)


def disguised_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every stretch of lower-case ``data`` that may hold a disguised word."""
    starts, ends, first = B.word_spans(data, offsets)
    if not len(starts):
        return starts, ends
    letter, looks, after, apart = _LETTER[data], _LOOKS[data], _AFTER[data], _SPLIT[data]
    signs = {2: looks[:-1] & letter[1:] | letter[:-1] & after[1:],
             3: letter[2:] & (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]),
             5: letter[:-4] & apart[1:-3] & letter[2:-2] & apart[3:-1] & letter[4:]}
    flagged = np.zeros(len(starts), bool)
    for size, found in signs.items():
        at = np.flatnonzero(found)
        word = np.maximum(np.searchsorted(starts, at, "right") - 1, 0)
        flagged[word[at + size <= ends[word]]] = True

    # Three or more single characters with one space between them are one stretch.
    single = (ends - starts == 1) & (letter | looks)[starts]
    chained = np.zeros(len(starts) + 1, bool)
    chained[1:-1] = single[1:] & single[:-1] & (starts[1:] - ends[:-1] == 1)
    chained[first] = False
    opening = np.flatnonzero(single & ~chained[:-1])
    closing = np.flatnonzero(single & ~chained[1:])
    long = closing - opening >= 2
    flagged[single] = False
    left = np.concatenate([np.flatnonzero(flagged), opening[long]])
    right = np.concatenate([np.flatnonzero(flagged), closing[long]])
    order = np.argsort(left)
    return starts[left[order]], ends[right[order]]


def restored(texts: pa.Array, model: CharacterModel) -> pa.Array:
    """The texts with their disguised places spelled out; a null is empty."""
    data, offsets = B.text_bytes(texts)
    lowered = B.LOWER[data]
    pieces, last, grown, ends = [], 0, [0], disguised_places(lowered, offsets)
    for s, e in zip(*(x.tolist() for x in ends)):
        new = model.spell(lowered[s:e].tobytes())
        pieces += [data[last:s].tobytes(), new]
        grown.append(grown[-1] + len(new) - (e - s))
        last = e
    moved = offsets + np.array(grown)[np.searchsorted(ends[1], offsets, "right")]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(moved.astype(np.int64)), pa.py_buffer(b"".join([*pieces, data[last:].tobytes()])))


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every word and of its beginnings."""
    data, offsets = B.text_bytes(texts)
    data = _WORDS[data]
    starts, ends, first = B.word_spans(data, offsets)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    found = [B.span_hashes(data, starts, ends)]
    of = [text]
    for size in BEGINNINGS:
        long = ends - starts > size
        found.append(B.span_hashes(data, starts[long], starts[long] + size) ^ np.uint64(size))
        of.append(text[long])
    return np.concatenate(of), np.concatenate(found)


def _distinct(text: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((features, text))
    text, features = text[order], features[order]
    new = np.append(True, (text[1:] != text[:-1]) | (features[1:] != features[:-1]))[: len(text)]
    return text[new], features[new]


class ToxicityModel:
    """Spelling and weights: everything a worker needs to score texts."""

    def __init__(self, characters: CharacterModel, features: np.ndarray, weights: np.ndarray, bias: float):
        self.characters, self.features, self.weights, self.bias = characters, features, weights, bias

    def found(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Text and place of each of the model's features in the restored ``texts``."""
        text, hashes = word_features(texts)
        if not len(self.features):
            return text[:0], text[:0]
        at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
        hit = self.features[at] == hashes
        text, at = _distinct(text[hit], at[hit])
        return text, at

    def score(self, texts: pa.Array) -> np.ndarray:
        text, at = self.found(texts)
        total = self.bias + np.bincount(text, self.weights[at], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def _telling_features(spark: SparkSession, sample: DataFrame, toxic: int, texts: int) -> np.ndarray:
    """Hashes of the features whose share of toxic texts can hardly be chance.

    With ``n`` texts of which ``t`` are toxic, chance gives such a share with a probability below ``exp(-n * D)``,
    where ``D`` is the divergence of ``t / n`` from the share of toxic texts overall.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            # The lowest bit tells whether the text was toxic.
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array((keys >> np.uint64(1)).view(np.int64)), pa.array(np.where(keys & np.uint64(1), n, 0)), pa.array(n)], ["feature", "toxic", "n"])

        for batch in batches:
            for i, j in B.slices(batch.column(0)):
                text, features = _distinct(*word_features(batch.column(0)[i:j]))
                labels = batch.column(1)[i:j].to_numpy(zero_copy_only=False).astype(np.uint64)
                held.append(features & ~np.uint64(1) | labels[text])
                if sum(map(len, held)) >= FLUSH:
                    yield flush()
        if held:
            yield flush()

    counted = B.map_batches(sample, count, "feature long, toxic long, n long").groupBy("feature").agg(F.sum("toxic").alias("t"), F.sum("n").alias("n"))
    counted = stored(spark, counted.where("n > 2 and t > 0"), "word-labels")
    base, share = toxic / texts, F.col("t") / F.col("n")
    divergence = share * F.log(share / base) + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - base))).otherwise(0.0)
    telling = counted.where((share > base) & (F.col("n") * divergence > math.log(max(1, counted.count())) + MARGIN))
    return telling.select("feature").toArrow()["feature"].to_numpy().astype(np.uint64) << np.uint64(1)


def learn_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> ToxicityModel:
    """Count the characters of all ``docs`` (``doc_id``, ``text``) and fit the logistic model on those with ``labels`` (``doc_id``, ``toxic``)."""
    characters = count_characters(docs)
    held = spark.sparkContext.broadcast(characters)
    chosen = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_texts)
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    sample = stored(spark, B.append_columns(known, ["text"], [B.column("text", T.StringType())], lambda t: [restored(t, held.value).cast(pa.string())]).select("text", "toxic"), "labelled")
    texts, toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    nothing = np.zeros(0, np.uint64)
    if not 0 < toxic < texts:
        return ToxicityModel(characters, nothing, np.zeros(0), 50.0 if texts and toxic else -50.0)
    features = np.sort(_telling_features(spark, sample, toxic, texts))
    finder = ToxicityModel(characters, features, np.zeros(len(features)), math.log(toxic / (texts - toxic)))
    if not len(features):
        return finder

    def places(found: pa.Array) -> list[pa.Array]:
        rows = []
        for i, j in B.slices(found):
            text, at = finder.found(found[i:j])
            edges = np.searchsorted(text, np.arange(j - i + 1))
            rows += [[str(x) for x in at[a:b].tolist()] for a, b in zip(edges[:-1], edges[1:])]
        return [pa.array(rows, pa.list_(pa.string()))]

    words = B.append_columns(sample, ["text"], [B.column("words", T.ArrayType(T.StringType()))], places).select("toxic", "words")
    vectors = CountVectorizerModel.from_vocabulary([str(i) for i in range(len(features))], "words", "features").transform(words).select("toxic", "features")
    fitted = LogisticRegression(labelCol="toxic", regParam=1e-5, standardization=False).fit(stored(spark, vectors, "word-vectors"))
    return ToxicityModel(characters, features, fitted.coefficients.toArray(), float(fitted.intercept))


def score_toxicity(spark: SparkSession, docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``restored_text`` and the ``score`` of that text, the probability of being toxic."""
    held = spark.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        plain, scores = [], []
        for i, j in B.slices(texts):
            plain.append(restored(texts[i:j], held.value.characters))
            scores.append(held.value.score(plain[-1]))
        return [pa.chunked_array(plain, pa.large_string()).cast(pa.string()).combine_chunks(), pa.array(np.concatenate([*scores, np.zeros(0)]))]

    return B.append_columns(docs, ["text"], [B.column("restored_text", T.StringType()), B.column("score", T.DoubleType())], compute)
