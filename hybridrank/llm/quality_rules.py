"""Weakly supervised text quality.

Simple rules each vote good (1), bad (0) or abstain on a text.  No rule is trusted outright: a
latent-class model, fitted by expectation-maximisation, estimates from the votes alone how often each
rule votes either way on good and on bad texts.  Texts go bad in unrelated ways, so the rules on
markup and those on noise have a model each, and a text is good when it is good in both respects.  It
is kept when the posterior probability of that reaches ``min_quality``.  The models need only the
count of each vote pattern, of which there are at most 3 to the number of rules, so they cost the
same on any corpus.

A null text has no words.  Rows with a null or repeated ``doc_id`` are scored like any other, each on
its own.  An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hybridrank.llm import batches as B
from hybridrank.session import new_run_folder

#: Characters that mark tables, code and junk rather than prose.
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_QUALITY = 0.5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_letters", "n_lines"]

_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
#: ASCII letters, and the first byte of every character beyond ASCII.
_LETTER = _UPPER | np.isin(np.arange(256), np.arange(97, 123)) | (np.arange(256) >= 0xC0)
_STARTS_CHAR = (np.arange(256) & 0xC0) != 0x80


def _repeats(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: whether its text holds it more than once, and whether it came earlier there."""
    keys = B.mix(hashes ^ B.mix(text.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, again = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    again[order[1:][same]] = True
    return twice, again


def _measure(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = B.text_bytes(texts)
    starts, ends, first = B.word_spans(data, offsets)
    hashes = B.span_hashes(data, starts, ends)

    run, at, text = B.windows(hashes, first, 3)
    twice, _ = _repeats(run, text)
    covered = np.zeros(len(hashes), bool)
    for k in range(3):
        covered[at[twice] + k] = True

    breaks = np.flatnonzero(data == 10)
    line_starts = np.union1d(offsets[:-1][offsets[:-1] < offsets[1:]], breaks + 1)
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.minimum(np.append(line_starts[1:], len(data)), len(data))
    line_ends = line_ends - (data[line_ends - 1] == 10) if len(line_ends) else line_ends
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_text = np.searchsorted(offsets, line_starts, "right") - 1
    _, again = _repeats(B.span_hashes(data, line_starts, line_ends), line_text)
    n = len(offsets) - 1

    return [
        np.diff(first),
        B.per_text(_STARTS_CHAR[data] & ~B.SPACE[data], offsets),
        B.per_text(_SYMBOL[data], offsets),
        np.bincount(line_text[again], minlength=n),
        B.per_text(covered, first),
        B.per_text(_UPPER[data], offsets),
        B.per_text(_LETTER[data], offsets),
        np.bincount(line_text, minlength=n),
    ]


def measure_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts named in ``MEASURES``, taken over each whole ``text``."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        parts = [_measure(texts[i:j]) for i, j in B.slices(texts)]
        return [pa.array(np.concatenate([p[k] for p in parts] or [np.zeros(0)]).astype(np.int64)) for k in range(len(MEASURES))]

    return B.append_columns(docs, ["text"], [B.column(m, T.LongType()) for m in MEASURES], compute)


def base_failed() -> Column:
    """Too short to judge, or mostly repeated three-word runs."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def rules() -> dict[str, dict[str, Column]]:
    """The rules for each way a text can be bad.  A rule votes 1 (good), 0 (bad) or null (abstains)."""
    words, chars, letters = F.col("n_words"), F.col("word_chars"), F.col("n_letters")

    def vote(good: Column, bad: Column) -> Column:
        return F.when(bad, 0).when(good, 1)

    return {
        "markup": {
            "symbols_per_word": vote(50 * F.col("n_symbols") < words, 5 * F.col("n_symbols") > words),
            "symbol_share": vote(100 * F.col("n_symbols") < chars, 20 * F.col("n_symbols") > chars),
            "letter_share": vote(10 * letters > 8 * chars, 10 * letters < 7 * chars),
        },
        "noise": {
            "repeated_runs": vote(10 * F.col("n_repeat_words") < words, 3 * F.col("n_repeat_words") > words),
            "repeated_lines": vote(F.col("n_dup_lines") == 0, 3 * F.col("n_dup_lines") > F.col("n_lines")),
            "capitals": vote(10 * F.col("n_upper") < letters, 2 * F.col("n_upper") > letters),
            "length": vote(words >= 2 * MIN_WORDS, words < MIN_WORDS),
        },
    }


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200, tolerance: float = 1e-7) -> np.ndarray:
    """The posterior probability of 'good' for each vote pattern (one row each: 1, 0 or -1 for an abstention).

    Starts from the majority of the votes.  Add-one counts keep every estimate away from 0 and 1, and
    the classes keep their meaning because no rule is allowed to be worse than a coin on either class.
    """
    votes = np.stack([patterns == 1, patterns == 0], 2).astype(float)
    good = (1 + votes[:, :, 0].sum(1)) / (2 + votes.sum((1, 2)))
    for _ in range(rounds):
        weight = np.stack([good, 1 - good], 1) * counts[:, None]
        prior = (weight.sum(0) + 1) / (weight.sum() + 2)
        # Share of each class's votes that are 'good', by rule; abstentions carry no evidence.
        cast = np.einsum("pc,prv->crv", weight, votes) + 1
        right = cast / cast.sum(2, keepdims=True)
        right[0, :, 0] = np.maximum(right[0, :, 0], 0.5)
        right[1, :, 1] = np.maximum(right[1, :, 1], 0.5)
        right[0, :, 1], right[1, :, 0] = 1 - right[0, :, 0], 1 - right[1, :, 1]
        score = np.log(prior)[None] + np.einsum("prv,crv->pc", votes, np.log(right))
        new = 1 / (1 + np.exp(np.clip(score[:, 1] - score[:, 0], -700, 700)))
        moved, good = np.abs(new - good).max(initial=0), new
        if moved < tolerance:
            break
    return good


def rate_quality(spark: SparkSession, measured: DataFrame, min_quality: float = MIN_QUALITY) -> DataFrame:
    """The rows of ``measure_texts`` with ``base_failed``, the ``quality`` probability and the verdict ``kept``.

    They are written once to the shared folder, so the votes are counted and applied without reading
    the texts again.
    """
    sizes = [len(group) for group in rules().values()]
    votes = [rule for group in rules().values() for rule in group.values()]
    pattern = F.concat_ws("", *(F.coalesce(v.cast("string"), F.lit("-")) for v in votes))
    taken = {"votes", "base_failed", "quality", "kept"}
    measured = measured.select(*(F.col(f"`{c}`") for c in measured.columns if c.lower() not in taken))
    path = new_run_folder(spark, "quality")
    measured.withColumns({"base_failed": base_failed(), "votes": pattern}).write.parquet(path)
    rated = spark.read.parquet(path)

    found = rated.groupBy("votes").count().collect()
    patterns = np.array([[{"1": 1, "0": 0}.get(v, -1) for v in r["votes"]] for r in found], int).reshape(-1, len(votes))
    counts = np.array([r["count"] for r in found], float)
    good = np.prod([fit_label_model(group, counts) for group in np.split(patterns, np.cumsum(sizes)[:-1], axis=1)], axis=0)
    table = spark.createDataFrame([(r["votes"], float(g)) for r, g in zip(found, good)], "votes string, quality double")
    return (
        rated.join(F.broadcast(table), "votes", "left")
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= min_quality))
        .drop("votes")
    )


def keep_good(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is judged good, with their own columns only."""
    own = [F.col(f"`{c}`").alias(f"doc_{i}") for i, c in enumerate(docs.columns)]
    rated = rate_quality(spark, measure_texts(docs.select(*own, "text"))).where("kept")
    return rated.select(*(F.col(f"doc_{i}").alias(c) for i, c in enumerate(docs.columns)))
