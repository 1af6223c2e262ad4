"""Finding secrets in text: assignment, access-key and hexadecimal patterns, and strings that look random.

Patterns find secrets of known shape.  For the rest, two character Markov models, one of random strings
and one of ordinary identifiers, are compared on every long unbroken string: it is reported when the
log-likelihood ratio favours the random model clearly enough.  Both are trained on strings from a
bounded sample of texts: what the patterns matched counts as random, other words as ordinary.

Spans are in code points, with an exclusive end.  A null text has none.  Rows are independent, so null
or repeated ids do not matter; without any training text both models are uniform and find nothing.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hybridrank.llm import batches as B

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_MIN = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
#: Strings that the models judge.
LONG = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
#: Examples of ordinary strings; longer ones are left out, since they are the ones in question.
WORD = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{6,19}(?![A-Za-z0-9+/_=-])")

KINDS = ["assign", "access", "hex", "random"]
#: Different texts that the models learn from: those with the lowest hash of their content.
SAMPLE_TEXTS = 20_000
#: Least log-likelihood ratio (natural log) for each character of a string.
MIN_RATIO = 1.0
#: How many pairs' worth a character's overall share counts beside the pairs seen.
PRIOR_PAIRS = 20
REDACTED = "[secret]"

_SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
_SIZE = len(_SYMBOLS) + 1
_CODE = np.full(256, _SIZE - 1)
_CODE[np.frombuffer(_SYMBOLS.encode(), np.uint8)] = np.arange(len(_SYMBOLS))

SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every pattern match, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= ASSIGN_MIN]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _codes(string: str) -> np.ndarray:
    return _CODE[np.frombuffer(string.encode("ascii", "replace"), np.uint8)]


def _pair_counts(strings: list[str]) -> np.ndarray:
    """How often each character follows each other one; a string starts after the last symbol."""
    counts = np.zeros(_SIZE * _SIZE, np.int64)
    if strings:
        codes = _codes("\n".join(["", *strings]))
        counts += np.bincount(codes[:-1] * _SIZE + codes[1:], minlength=len(counts))
    return counts


def _training_strings(text: str) -> tuple[list[str], list[str]]:
    spans = pattern_spans(text)
    secret = [re.split(r"[:=\x20\"']+", text[s:e], maxsplit=1)[-1].strip("\"' ") if k == 0 else text[s:e] for s, k, e in spans]
    kept, last = [], 0
    for s, _, e in spans:
        kept.append(text[last:max(s, last)])
        last = max(e, last)
    return secret, WORD.findall("\n".join([*kept, text[last:]]))


def learn_strings(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> np.ndarray:
    """The log-likelihood ratio, random to ordinary, of each character after each other one."""
    texts = docs.where("text is not null").select("text", F.xxhash64("text").alias("h"))
    bound = texts.select("h").distinct().orderBy("h").limit(sample_texts).agg(F.max("h")).first()[0]
    sample = texts.where(F.col("h") <= F.lit(bound)).dropDuplicates(["h"]).select("text")

    def count(batches):
        for batch in batches:
            counts = np.zeros((2, _SIZE * _SIZE), np.int64)
            for text in batch.column(0).to_pylist():
                for i, strings in enumerate(_training_strings(text)):
                    counts[i] += _pair_counts(strings)
            at = np.flatnonzero(counts.any(0))
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[0][at]), pa.array(counts[1][at])], ["pair", "random", "ordinary"])

    rows = B.map_batches(sample, count, "pair long, random long, ordinary long").groupBy("pair").agg(F.sum("random"), F.sum("ordinary")).collect()
    counts = np.zeros((2, _SIZE * _SIZE))
    for pair, random, ordinary in rows:
        counts[:, pair] += random, ordinary
    counts = counts.reshape(2, _SIZE, _SIZE)
    # After a rarely seen character, the next one's overall share decides.
    alone = counts.sum(1, keepdims=True) + 1
    alone /= alone.sum(2, keepdims=True)
    share = np.log((counts + PRIOR_PAIRS * alone) / (counts.sum(2, keepdims=True) + PRIOR_PAIRS))
    return share[0] - share[1]


def random_ratio(ratios: np.ndarray, string: str) -> float:
    """Mean log-likelihood ratio of a string's characters."""
    codes = np.concatenate([[_SIZE - 1], _codes(string)])
    return float(ratios[codes[:-1], codes[1:]].mean())


def find_secrets(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with ``secret_spans``: (kind, start, end), ordered by start and then by kind as in ``KINDS``."""
    model = spark.sparkContext.broadcast(learn_strings(docs))

    def spans(text: str) -> list[tuple[int, int, int]]:
        found = pattern_spans(text)
        extra, i, reach = [], 0, 0
        for m in LONG.finditer(text):
            s, e = m.span()
            while i < len(found) and found[i][0] < e:
                reach = max(reach, found[i][2])
                i += 1
            if reach <= s and random_ratio(model.value, m[0]) >= MIN_RATIO:
                extra.append((s, 3, e))
        return sorted(found + extra) if extra else found

    def compute(texts: pa.Array) -> list[pa.Array]:
        rows = [spans(t.as_py() or "") for t in texts]
        flat = [x for row in rows for x in row]
        struct = pa.StructArray.from_arrays(
            [pa.array([KINDS[k] for _, k, _ in flat], pa.string()), pa.array([s for s, _, _ in flat], pa.int64()), pa.array([e for *_, e in flat], pa.int64())],
            ["kind", "start", "end"])
        return [pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), struct)]

    return B.append_columns(docs, ["text"], [B.column("secret_spans", T.ArrayType(SPAN))], compute)


def redact_secrets(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a marker, and ``n_chars`` brought up to date."""

    def compute(texts: pa.Array, spans: pa.Array) -> list[pa.Array]:
        out = []
        for text, found in zip(texts, spans):
            if not found.is_valid or not len(found.values):
                out.append(text.as_py())
                continue
            text, parts, last = text.as_py(), [], 0
            for span in found.as_py():
                if span["start"] >= last:
                    parts += [text[last:span["start"]], REDACTED]
                last = max(last, span["end"])
            out.append("".join([*parts, text[last:]]))
        return [pa.array(out, pa.string())]

    marked = find_secrets(spark, docs)
    clean = B.append_columns(marked, ["text", "secret_spans"], [B.column("text", T.StringType())], compute)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)
