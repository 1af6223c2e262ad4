"""Collocations against a plain count of all phrases.  All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from hybridrank.llm import collocations

SCHEMA = "doc_id long, text string, lang string, word string, n long"


def plain(rows, least, longest, best):
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang, tuple(words[i:i + size])] += 1
    out = []
    candidates = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    inside = Counter()
    for (lang, words), a in candidates.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                key = lang, words[i:i + size]
                inside[key] = max(inside[key], a)
    for lang, n in totals.items():
        ranked = []
        for (own, words), a in candidates.items():
            if own != lang or 100 * inside[own, words] >= 100 * a:
                continue
            cuts = []
            for k in range(1, len(words)):
                left, right = counts[own, words[:k]], counts[own, words[k:]]
                cuts.append((1000 * a * n // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            ranked.append((-score, -a, " ".join(words).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = ["alpha", "Beta", "é", "漢", "x-y", "z" * 300, "#", "of", "the"]
    fixed = ["New york city hall", "as well as", "the the the the the the the"]
    texts = ["".join(rng.choice([*words, *fixed]) + rng.choice([" ", " ", " ", "\t ", ". ", "\n", ",", "! "]) for _ in range(rng.randint(0, 120))) for _ in range(120)]
    texts += [None, "", " \n ", "...", texts[3], texts[3], "far away " * 5000]
    return [(i, t, rng.choice(["en", "fr", "", None, "und"]), "w", 1) for i, t in enumerate(texts)] + [(None, "as well as", None, None, None)]


@pytest.mark.parametrize("least,longest,best", [(5, 5, 12), (20, 3, 2000), (2, 2, 40)])
def test_collocations_equal_a_plain_count(spark, rows, least, longest, best):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = sorted(map(tuple, collocations.collocations(spark, docs, least, longest, best).collect()))
    want = plain(rows, least, longest, best)
    assert len(want) > 20
    assert got == want


def test_small_buffers_and_a_full_bit_table_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(collocations, "FLUSH_ENTRIES", 50)
    monkeypatch.setattr(collocations, "PART_WORDS", 500)
    monkeypatch.setattr(collocations, "MOST_BITS", 1 << 12)
    monkeypatch.setattr(collocations, "BITS_EACH", 0)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert sorted(map(tuple, collocations.collocations(spark, docs, 5, 5, 100).collect())) == plain(rows, 5, 5, 100)


def test_large_products_stay_exact(spark):
    assert spark.sql("select (cast(1999999999999 as decimal(18,0)) * 1000 * cast(9999999999999999 as decimal(18,0))) div (cast(2999999999999 as decimal(18,0)) * cast(2000000000001 as decimal(18,0))) q").first().q \
        == 1999999999999 * 1000 * 9999999999999999 // (2999999999999 * 2000000000001)


def test_no_text_gives_no_phrase(spark, rows):
    empty = spark.createDataFrame([], SCHEMA)
    assert collocations.collocations(spark, empty).count() == 0
    assert collocations.collocations(spark, spark.createDataFrame(rows[:3], SCHEMA), 10_000).count() == 0
