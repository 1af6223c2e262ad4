"""The corpus jobs as users call them, against plain versions, on a small table with odd rows.

All texts and credentials are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from hybridrank.llm import ngram_model, queries

WORD = "[^\x20\x09-\x0D]+"
ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def in_fold(doc_id, count, fold):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % count == fold


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7))) for _ in range(500)]
    texts = [". ".join(" ".join(rng.choices(words, k=12)) for _ in range(rng.randint(2, 9))) for _ in range(40)]
    key = "".join(rng.choices("ABCDEFGHijklmnop0123456789", k=24))
    texts += [f"é Password = '{key}' and AKIA{'Z9' * 8} or {'0af3' * 5}", f"token:short api_key={key} AKIA12", "ha ha ha " * 60, "", None, " \n\t ", "12 ½", "<|endoftext|> x" * 3, "long " * 30_000]
    table = [(i, t, "en" if i % 2 else "de", "web") for i, t in enumerate(texts)]
    return table + [table[3], table[3], (None, texts[5], None, None), (4, "another text of the same id", "en", "web")]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(str(path / "documents.parquet"))
    return str(path)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_quality_verdicts(spark, folder, rows):
    def plain(doc_id, text):
        words = re.findall(WORD, text or "")
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for j in range(3)}
        return doc_id, len(words), len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words)

    got = queries.text_quality(spark, folder).collect()
    assert Counter((r.doc_id, r.n_words, r.n_repeat_words, r.base_failed) for r in got) == Counter(plain(r[0], r[1]) for r in rows)
    assert not any(r.kept for r in got if r.base_failed) and any(r.kept for r in got)


def test_pattern_secrets(spark, folder, rows):
    def plain(doc_id, text):
        text = text or ""
        found = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGN, text, re.I | re.A) if len(m[2]) >= 12]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        spans = ",".join(f"{['assign', 'access', 'hex'][k]}:{s}:{e}" for s, k, e in sorted(found))
        return doc_id, *(sum(k == kind for _, k, _ in found) for kind in range(3)), sha(spans)

    got = queries.secret_spans(spark, folder).collect()
    assert Counter((r.doc_id, r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in got) == Counter(plain(r[0], r[1]) for r in rows)


def test_token_digests(spark, folder, rows, plain_ids):
    want = Counter((i, len(plain_ids(t)), sha(",".join(map(str, plain_ids(t)))), sha(t or "")) for i, t, *_ in rows)
    assert Counter(map(tuple, queries.token_round_trip(spark, folder).collect())) == want


def test_packed_pieces_hold_the_ids_they_name(spark, folder, rows, plain_ids):
    texts, pieces, ends = defaultdict(list), queries.packed_pieces(spark, folder).collect(), defaultdict(int)
    for doc_id, text, *_ in rows:
        texts[doc_id].append(np.array([*plain_ids(text), 1], "<u4"))
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
        assert any(len(ids) == p.doc_tokens and zlib.crc32(ids[p.start: p.start + p.length].tobytes()) == p.ids_crc32 for ids in texts[p.doc_id])
    assert max(ends.values()) <= 2048
    assert sum(ends.values()) == sum(len(ids) for held in texts.values() for ids in held)


def test_held_out_documents_are_scored_but_not_learnt(spark, folder, rows):
    held = {r[0]: in_fold(r[0], 7, 2) for r in rows}
    tokens = sum(len(re.findall(WORD, t or "")) + 1 for i, t, *_ in rows if not held[i])
    got = queries.text_probability(spark, folder).collect()
    assert len(got) == len(rows) and all(r.held_out == held[r.doc_id] and r.train_tokens == tokens and r.score <= 0 for r in got)
    languages = queries.text_language(spark, folder).collect()
    assert len(languages) == len(rows)
    for r in languages:
        assert r.held_out == in_fold(r.doc_id, 4, 2) and 0 <= r.score <= 1
    assert {r.doc_id for r in languages if r.lang_pred == "und"} == {i for i, t, *_ in rows if not re.search("[^\\W\\d_½]", t or "")}


def test_tables_of_many_parts_keep_few_files_open(tmp_path):
    keys = np.sort(np.random.default_rng(1).integers(0, 1 << 63, 3000, dtype=np.uint64) * np.uint64(2))
    part = ngram_model._part_of(keys, 1500)
    for p in range(1500):
        ngram_model._save(str(tmp_path), "t-keys", p, keys[part == p])
        ngram_model._save(str(tmp_path), "t-counts", p, np.full((part == p).sum(), p + 1, np.uint32))
    table = ngram_model.Table(str(tmp_path), "t", np.bincount(part, minlength=1500).tolist())
    places, counts = table.find(keys[::-1])
    assert (places == np.arange(3000)[::-1]).all() and (counts == part[::-1] + 1).all()
    assert sum(os.path.realpath(f"/proc/self/fd/{f}").startswith(str(tmp_path)) for f in os.listdir("/proc/self/fd")) <= ngram_model.OPEN_FILES
