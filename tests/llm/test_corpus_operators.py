"""Corpus operators against plain versions, on small tables with odd rows.  All texts are made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from hybridrank.llm import bpe, grouping, language, line_dedup, near_duplicates, ngram_model, packing, preferences, quality_rules, secrets, topk

WORD = "[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, score double, kept string"
ODD = [None, "", " \n\t ", "a", "one two", "É ü 漢字 \x1c x", "x" * 70_000, "the cat sat on the mat\n" * 400, "a  b   c \n\n d", "<|endoftext|> end <|endoftext|>"]


def sentence(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = ODD + [". ".join(sentence(rng, 12) for _ in range(8)) for _ in range(40)]
    texts += [texts[12], texts[13], texts[13]]
    return [(i, t, "en", 0.5, "x") for i, t in enumerate(texts)] + [(None, texts[14], None, None, None), (3, "a", "en", 0.5, "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_quality_counts_match_a_plain_count(spark, docs, rows, empty):
    got = Counter(tuple(r) for r in quality_rules.measure_texts(docs).select("doc_id", *quality_rules.MEASURES[:5]).collect())

    def plain(i, text):
        text = text or ""
        words = re.findall(WORD, text)
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        return i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)

    assert got == Counter(plain(r[0], r[1]) for r in rows)
    assert quality_rules.rate_quality(spark, quality_rules.measure_texts(empty)).count() == 0
    assert quality_rules.keep_good(spark, docs).columns == docs.columns


def test_label_model_finds_the_bad_cluster():
    rng = np.random.default_rng(0)
    bad = rng.random(4000) < 0.2
    votes = np.stack([np.where(rng.random(4000) < a, ~bad, bad) for a in (0.9, 0.85, 0.8, 0.9)], 1).astype(int)
    patterns, of, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    good = quality_rules.fit_label_model(patterns, counts.astype(float))[of.ravel()]
    assert ((good < 0.5) == bad).mean() > 0.93


def test_preferences_share_the_longest_prefix(spark):
    turns = [(1, "chosen", 0, "user", "hi"), (1, "chosen", 1, "assistant", "good"), (1, "rejected", 0, "user", "hi"), (1, "rejected", 1, "assistant", "bad"),
             (1, "rejected", 1, "assistant", "bad"), (2, "chosen", 0, None, None), (None, "chosen", 0, "user", "x"), (3, "other", 0, "user", "x")]
    got = {r.pair_id: r for r in preferences.format_preferences(spark.createDataFrame(turns, "pair_id long, side string, turn long, role string, text string")).collect()}
    assert set(got) == {1, 2}
    assert got[1].n_shared == 1 and got[1].prompt == "<|user|>\nhi<|end|>\n"
    span = got[1].rejected_learn[0]
    assert got[1].rejected[span.start:span.end] == "bad<|end|>\n"
    assert got[2].rejected == "" and got[2].n_shared == 0


def test_near_duplicates_are_found_and_others_left(spark, rows, empty):
    rng = random.Random(5)
    base = [sentence(rng, 150).split() for _ in range(30)]
    texts = [" ".join(w) for w in base]
    texts += [" ".join(w[:70] + ["changed"] + w[71:]) for w in base[:20]]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(100, None), (101, ""), (102, "a b"), (103, "A  b"), (None, texts[0])], "doc_id long, text string")
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(spark, table).collect()}
    assert groups == {i: i - 30 if i >= 30 else i for i in range(50)} | {100: 100, 101: 101, 102: 102, 103: 102}
    assert near_duplicates.drop_near_duplicates(spark, table).count() == table.count() - 21
    assert near_duplicates.drop_near_duplicates(spark, empty).count() == 0


def test_loosely_related_texts_make_few_pairs(spark, monkeypatch):
    # Made-up texts that share a long passage; the last ones also have a near copy each.
    rng = random.Random(8)
    passage = sentence(rng, 150)
    own = [sentence(rng, 60) for _ in range(300)]
    texts = [f"{passage} {t}" for t in own] + [f"{passage} {t} end" for t in own[-20:]]
    counted = []
    between = grouping.pairs_between_groups

    def count(*args):
        pairs = between(*args)
        counted.append(pairs.count())
        return pairs

    monkeypatch.setattr(grouping, "pairs_between_groups", count)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(spark, table).collect()}
    assert groups == {i: i - 20 if i >= 300 else i for i in range(320)}
    assert sum(counted) <= 320


def test_groups_meet_only_where_enough_of_both_is_left(spark):
    # Ten items share a bucket; in half of them, rarer runs before it weigh too much for any to be similar.
    known = spark.createDataFrame([(1, i, i, 10.0, 10.0 if i < 5 else 8.0) for i in range(10)], "bucket long, item long, leader long, size double, rest double")
    pairs = {(r.a, r.b) for r in grouping.pairs_between_groups(known, 0.8 / 1.8).collect()}
    assert pairs == {(a, b) for a in range(5) for b in range(a)}


def test_telling_runs_meet_for_every_similar_pair():
    rng = np.random.default_rng(3)

    class Weights(near_duplicates.RunWeights):
        def frequency(self, runs):
            return seen[runs.astype(int)]

    sets = [np.sort(rng.choice(40, rng.integers(5, 30), replace=False)) for _ in range(40)]
    sets += [np.delete(s, rng.integers(0, len(s))) for s in sets]
    seen = np.maximum(np.bincount(np.concatenate(sets), minlength=40), 1)
    weights = Weights(None, len(sets))
    runs, text = np.concatenate(sets).astype(np.uint64), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    listed, of, _ = near_duplicates.telling_runs(weights, runs, text, np.ones(len(runs), int), 0.8)
    similar = 0
    for a in range(len(sets)):
        for b in range(a):
            both, either = (f(sets[a], sets[b]).astype(np.uint64) for f in (np.intersect1d, np.union1d))
            if weights.weigh(both, np.ones(len(both))).sum() >= 0.8 * weights.weigh(either, np.ones(len(either))).sum():
                similar += 1
                assert set(listed[of == a]) & set(listed[of == b])
    assert similar >= 20


def test_rare_runs_keep_their_weight_among_millions(spark):
    # Made-up texts: all share one passage; 400 of them have 10,000 more words each that occur nowhere else.
    passage = " ".join(f"p{i}" for i in range(1004))
    own = "array_join(transform(sequence(1, {1}), i -> concat({0}, '-', i)), ' ')"
    long = spark.range(400).selectExpr("id doc_id", f"concat('{passage} ', {own.format('id', 10_000)}) text")
    # With the passage at weight 1 and their 133 own runs at weight 2, these two have similarity 0.79.
    two = spark.createDataFrame([(1000 + k, f"{passage} " + " ".join(f"{k}q{i}" for i in range(66 + k))) for k in (0, 1)], "doc_id long, text string")
    groups = near_duplicates.near_duplicate_groups(spark, long.union(two)).collect()
    assert len(groups) == 402 and all(r.doc_id == r.group_id for r in groups)


def test_bit_sliced_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in np.round(rng.normal(size=9), 1)]) for i in range(300)]
    vectors += [(300, vectors[7][1]), (301, None), (302, [float("nan")] * 9), (7, vectors[7][1]), (None, [1.0] * 9)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    usable = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors if i is not None and v and not math.isnan(v[0])}
    want = []
    for q in (i for i in usable if i % 50 == 0):
        best = sorted((-int(v @ usable[q]), i) for i, v in usable.items() if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, topk.nearest_rows(spark, table, table.where("vec_id % 50 = 0")).collect())) == sorted(want)
    assert topk.nearest_rows(spark, table.limit(0), table).count() == 0


def test_bigram_scores_match_a_plain_model(spark, docs, rows, empty):
    model = ngram_model.learn_bigrams(spark, docs.where("doc_id % 3 > 0"))

    def tokens(text):
        return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["</>"]

    train = [tokens(r[1]) for r in rows if r[0] is not None and r[0] % 3]
    count = Counter(w for t in train for w in t)
    pairs = Counter(p for t in train for p in zip(["<>", *t], t))
    before = Counter(w for _, w in pairs)
    off = ngram_model._discounts([sum(v == k for v in pairs.values()) for k in (1, 2, 3, 4)])
    low = ngram_model._discounts([sum(v == k for v in before.values()) for k in (1, 2, 3, 4)])
    free = sum(low[min(v, 3)] for v in before.values()) / len(pairs)
    left, total = defaultdict(float), count | {"<>": len(train)}
    for (u, _), v in pairs.items():
        left[u] += off[min(v, 3)]

    def probability(u, w):
        alone = max(before[w] - low[min(before[w], 3)], 0) / len(pairs) + free / (len(count) + 1)
        return alone if u not in total else (max(pairs[u, w] - off[min(pairs[u, w], 3)], 0) + left[u] * alone) / total[u]

    assert sum(probability("<>", w) for w in count) + probability("<>", "unseen!") == pytest.approx(1)
    for r in ngram_model.score_texts(spark, docs, model).collect():
        t = tokens(r.text)
        assert (r.n_tokens, r.n_known) == (len(t), sum(w in count for w in t))
        assert r.score == pytest.approx(sum(math.log10(probability(u, w)) for u, w in zip(["<>", *t], t)), rel=1e-5)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (sum(count.values()) + len(count) + 1)) for w in t))
    nothing = ngram_model.learn_bigrams(spark, empty)
    assert ngram_model.score_texts(spark, docs, nothing).where("n_known > 0 or isnan(score)").count() == 0


def test_packing_places_every_token_once(spark, docs, rows, empty, vocabulary):
    pieces = packing.pack_documents(spark, docs, vocabulary).collect()
    sequences, held = defaultdict(list), Counter()
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        held[p.doc_id] += p.length
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 2048
    assert sum(sum(n for _, n in p) < 2048 for p in sequences.values()) <= 1
    whole = bpe.TextCodec(open(vocabulary).read())
    want = Counter()
    for i, text, *_ in rows:
        want[i] += len(whole.encode_whole(text or "")) + 1
    assert held == want
    assert packing.pack_documents(spark, empty, vocabulary).count() == 0


def test_neighbours_are_ranked_by_all_tokens():
    # Made-up token ids: common ones and rare ones, up to 200 different ones a document.
    rng = np.random.default_rng(2)
    held = [np.append(rng.zipf(1.3, rng.integers(5, 400)) % 3000 + 2, 1).astype(np.uint32) for _ in range(80)]
    frequency = np.bincount(np.concatenate([np.unique(d) for d in held]), minlength=3002)
    mean = sum(map(len, held)) / 80
    index = packing.Bm25Index(held, packing.Statistics(80, sum(map(len, held)), frequency))
    unused = np.arange(80) % 7 > 0
    for seed in (0, 7, 14):
        score = {}
        for d in np.flatnonzero(unused):
            times = Counter(held[d].tolist())
            score[d] = sum(math.log1p((80 - frequency[t] + 0.5) / (frequency[t] + 0.5)) * times[t] * 2.2 / (times[t] + 1.2 * (0.25 + 0.75 * len(held[d]) / mean))
                           for t in set(held[seed].tolist()) if times[t])
        got = index.neighbours(seed, unused, 50)
        assert np.allclose([score[d] for d in got], sorted(score.values(), reverse=True)[:50], rtol=1e-5)


def test_related_documents_meet_whatever_the_number_of_shards(spark, vocabulary, monkeypatch):
    # Made-up texts on 30 subjects, each with a word of its own, in many small shards.
    monkeypatch.setattr(packing, "SHARD_CHARS", 8_000)
    subjects = "volcano guitar penguin bicycle cathedral mushroom satellite chess whale desert piano tiger castle vaccine glacier orchid submarine tennis honey marathon violin dragon lighthouse cactus telescope pirate cheese comet dolphin opera".split()
    rng = random.Random(4)
    texts = [(i, " ".join(rng.choices("the of and to in is was for on with as by at from".split(), k=60) + [f" {subjects[i % 30]}"] * 12)) for i in range(600)]
    pieces = packing.pack_documents(spark, spark.createDataFrame(texts, "doc_id long, text string").repartition(4), vocabulary, 256).collect()
    windows = defaultdict(set)
    for p in pieces:
        windows[p.sequence_id].add(p.doc_id % 30)
    assert len({p.sequence_id >> 32 for p in pieces}) > 10
    assert sum(map(len, windows.values())) < 1.5 * len(windows)


def test_language_is_found_on_unseen_texts(spark, empty):
    rng = random.Random(3)
    sounds = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ein", "ver"], "cc": ["tion", "eau", "ou", "é"]}
    made = [(i, " ".join("".join(rng.choices(s, k=3)) for _ in range(12)), lang) for i, (lang, s) in enumerate(list(sounds.items()) * 40)]
    table = spark.createDataFrame(made + [(900, None, "aa"), (901, "12 34!", "aa"), (None, "ka", None)], "doc_id long, text string, lang string")
    got = language.identify_language(spark, table, table.where("doc_id < 60")).collect()
    assert all(r.lang_pred == r.lang for r in got if r.doc_id is not None and r.doc_id < 900)
    assert {r.doc_id: (r.lang_pred, r.score) for r in got if r.doc_id in (900, 901)} == {900: ("und", 0.0), 901: ("und", 0.0)}
    assert language.identify_language(spark, table, empty).where("lang_pred != 'und'").count() == 0


def test_numbers_are_not_letters(spark):
    # Made-up texts without a letter, next to one that has one.
    learnt = spark.createDataFrame([(1, "plain words", "en")], "doc_id long, text string, lang string")
    table = spark.createDataFrame([(1, "\u00b2 \u00bd \u2460 7_"), (2, "\u00b2 a"), (3, None)], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.identify_language(spark, table, learnt).collect()} == {1: "und", 2: "en", 3: "und"}


def test_secrets_patterns_and_random_strings(spark, empty):
    # Made-up credentials among made-up words.
    rng = random.Random(4)
    symbols = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    key = "".join(rng.choices(symbols, k=32))
    known = [(i, f"{sentence(rng, 40)} é token = \"{''.join(rng.choices(symbols, k=60))}\" end") for i in range(40)]
    table = spark.createDataFrame(known + [(90, f"see {key} here"), (91, None), (92, "token: short"), (93, "AKIA" + "Q7" * 8)], "doc_id long, text string")
    got = {r.doc_id: r for r in secrets.find_secrets(spark, table).collect()}
    assert all([s.kind for s in got[i].secret_spans if s.kind == "assign"] == ["assign"] for i in range(40))
    assert [(s.kind, s.start, s.end) for s in got[90].secret_spans] == [("random", 4, 36)]
    assert not got[91].secret_spans and not got[92].secret_spans
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(spark, table).collect()}
    assert clean[90] == "see [secret] here" and clean[93] == "[secret]" and clean[91] is None
    assert secrets.find_secrets(spark, empty).count() == 0


def test_repeated_lines_keep_one_occurrence(spark, empty):
    rng = random.Random(6)
    own = [sentence(rng, 20) for _ in range(12)]
    shared = sentence(rng, 60)
    table = spark.createDataFrame(
        [(i, f"{own[i]}\n{shared}") for i in range(10)] + [(10, f"{own[10]}\n\n{shared.upper()}!\n{own[10]}"), (11, None), (12, ""), (13, "--\n--"), (14, own[0])], "doc_id long, text string")
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(spark, table).collect()}
    assert got[0].text == f"{own[0]}\n{shared}"
    assert all(got[i].text == own[i] for i in range(1, 10))
    assert got[10].text == f"{own[10]}\n" and got[13].text == "--\n--" and got[11].text is None and got[14].text == ""
    assert {r.doc_id for r in line_dedup.drop_repeated_lines(spark, table).collect()} == set(range(14))
    assert line_dedup.remove_repeated_lines(spark, empty).count() == 0


def test_line_removal_keeps_columns_of_any_name(spark):
    # Made-up rows whose own columns have the names that a join could clash with.
    line = "the same long line of words in every text of this table"
    schema = "doc_id long, text string, removed string, `a.b` long, text_key string, n_chars int"
    table = spark.createDataFrame([(i, f"{line}\nown {i} words «here» {i * 7}", "r", i, None, 1) for i in range(5)], schema)
    got = sorted(map(tuple, line_dedup.drop_repeated_lines(spark, table).collect()))
    assert got[0][1] == f"{line}\nown 0 words «here» 0"
    assert [r[1:5] for r in got[1:]] == [(f"own {i} words «here» {i * 7}", "r", i, None) for i in range(1, 5)]
    assert [r[5] for r in got] == [len(r[1]) for r in got]


def test_encoding_equals_the_tokenizers_library(spark, docs, rows, vocabulary):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(vocabulary)
    got = bpe.decode_ids(spark, bpe.encode_texts(spark, docs, vocabulary), vocabulary).collect()
    digest = lambda x: hashlib.sha256(repr(x).encode()).hexdigest()
    want = Counter(digest((r[0], plain.encode(r[1] or "", add_special_tokens=False).ids, r[1] or "")) for r in rows)
    assert Counter(digest((r.doc_id, r.token_ids, r.decoded_text)) for r in got) == want


def test_lines_alike_are_all_compared(spark):
    # Made-up lines of 4 to 100 words; each has copies with up to a fifth of the words edited, at random or side by side.
    rng = random.Random(11)
    words = [f"{'x' * rng.randint(0, 9)}{i}" for i in range(400)]
    lines = []
    for n in [*range(4, 31), 37, 44, 50, 63, 75, 88, 100]:
        line = rng.choices(words, k=n)
        lines.append(line)
        for turn in range(4):
            copy, start = list(line), rng.randrange(n)
            for e in range(1 if turn == 0 else n // 5):
                at = rng.randrange(len(copy)) if turn < 3 else (start + e) % len(copy)
                copy[at: at + rng.randint(0, 1)] = rng.choices(words, k=rng.randint(0, 1))
            lines.append(copy)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            before, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
        return row[-1]

    leader = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            most = max(len(a), len(b)) // 5
            if abs(len(a) - len(b)) <= most and distance(a, b) <= most:
                leader = [leader[j] if x == leader[i] else x for x in leader]
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lines)], "doc_id long, text string")
    kept = {r.doc_id for r in line_dedup.remove_repeated_lines(spark, table).where("n_removed = 0").collect()}
    first = {}
    for i, x in enumerate(leader):
        first.setdefault(x, i)
    assert len(first) < len(lines) / 2
    assert kept == set(first.values())
