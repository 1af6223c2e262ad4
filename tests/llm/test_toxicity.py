"""Toxicity: spelling against a search of all paths, and scores on texts not learnt from.  All texts are made up for the tests."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from hybridrank.llm import toxicity

# Made-up words: the first list plays the part of insults.
BAD = ["grumbit", "sloppick", "dratnose", "fumblore"]
GOOD = "the house stands near a river where people walk their dogs and talk about rain music bread and travel in every season".split()
SCHEMA = "doc_id long, text string, score string, restored_text long"


def sentence(rng, bad=None):
    words = rng.choices(GOOD, k=rng.randint(5, 40))
    if bad:
        words.insert(rng.randrange(len(words)), bad)
    return " ".join(words) + "."


def disguise(rng, word):
    kind = rng.randrange(3)
    if kind == 0:
        return "".join({"o": "0", "i": "1", "s": "$", "e": "3", "t": "7"}.get(c, c) for c in word)
    if kind == 1:
        at = rng.randrange(2, len(word) - 1)
        return word[:at] + word[at] * 4 + word[at + 1:]
    return rng.choice(" .-").join(word)


@pytest.fixture(scope="module")
def learnt(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, rng.choice(BAD) if i % 4 == 0 else None)) for i in range(800)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows] + [(900, None, None, None), (None, "grumbit", None, None)], SCHEMA).repartition(3)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)] + [(900, 0), (None, 1), (5, None)], "doc_id long, toxic long")
    return docs, labels, toxicity.learn_toxicity(spark, docs, labels)


def test_spelling_is_the_best_of_all_paths(learnt):
    bits = learnt[2].characters.bits

    def cost(string):
        kinds = [0] + [ord(c) - 96 if "a" <= c <= "z" else 27 if c.isalpha() else 0 for c in string] + [0]
        kinds = [0] + [k for k, before in zip(kinds[1:], kinds) if k or before]
        return -sum(bits[(a * 28 + b) * 28 + c] for a, b, c in zip([0, *kinds], kinds, kinds[1:]))

    for word in ("grumb1t", "$l0pp", "f u m b", "d.r.a.t", "ggrruum", "1!1", "é0é", "", "x" * 9):
        places = toxicity.lattice(word)
        best = min(sum(c for _, c in path) + cost("".join(s for s, _ in path)) for path in itertools.product(*places))
        got = toxicity.viterbi(places, bits)
        reached = [sum(c for _, c in path) for path in itertools.product(*places) if "".join(s for s, _ in path) == got]
        assert min(reached) + cost(got) == pytest.approx(best)


def test_disguised_words_are_spelled_out_and_the_rest_is_kept(learnt):
    texts = pa.array(["See the GRUMB1T, now.", "A s.l.o.p.p.i.c.k", None, "f u m b l o r e", "Plain text: é 漢字 1999 (12).", "dratnooooose", ""])
    assert toxicity.restored(texts, learnt[2].characters).to_pylist() == [
        "See the grumbit, now.", "A sloppick", "", "fumblore", "Plain text: é 漢字 1999 (12).", "dratnose", ""]


def test_unseen_texts_are_scored_right(spark, learnt):
    rng = random.Random(7)
    rows = []
    for i in range(300):
        word = rng.choice(BAD) if i % 3 else None
        rows.append((i, sentence(rng, disguise(rng, word) if word and i % 3 == 2 else word), "own", 7))
    table = spark.createDataFrame(rows + [(500, None, None, None), (501, "", "own", 7), (502, "rain " * 50_000, "own", 7)], SCHEMA)
    got = {r.doc_id: r for r in toxicity.score_toxicity(spark, table, learnt[2]).collect()}
    right = [(got[i].score >= 0.7) == (i % 3 > 0) for i in range(300)]
    assert np.mean(right) > 0.97
    assert all(got[i].score < 0.5 for i in (500, 501, 502)) and len(got) == 303
    assert got[500].restored_text == ""


def test_nothing_to_learn_from(spark, learnt):
    docs, labels, _ = learnt
    for some, least, most in ((labels.limit(0), 0, 0.01), (labels.where("toxic = 0"), 0, 0.01), (labels.where("toxic = 1"), 0.99, 1)):
        scores = [r.score for r in toxicity.score_toxicity(spark, docs, toxicity.learn_toxicity(spark, docs, some)).collect()]
        assert len(scores) == 802 and all(least <= s <= most for s in scores)
    empty = docs.limit(0)
    assert toxicity.score_toxicity(spark, empty, toxicity.learn_toxicity(spark, empty, labels)).count() == 0
