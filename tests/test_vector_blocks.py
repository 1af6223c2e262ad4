"""Shortlists and close pairs from blocks of vectors, against all pairs one by one."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from hybridrank.operators import similarity, vector_blocks


@pytest.fixture
def vectors(spark):
    rng = random.Random(5)
    made = {i: {f"t{int(rng.paretovariate(0.7)) % 40}": rng.choice((0.25, 0.5, 0.75)) for _ in range(rng.randrange(6))} for i in range(1, 90)}
    weights = spark.createDataFrame([(i, t, w) for i, v in made.items() for t, w in v.items()], "item_id long, term string, weight double")
    return made, spark.createDataFrame([(i, str(i % 3)) for i in made], "item_id long, cluster string"), weights


def _all_pairs(made):
    return {(a, b): sum(w * made[b].get(t, 0.0) for t, w in made[a].items()) for a in made for b in made if a != b}


@pytest.mark.parametrize("block, span", [(2_048, 128), (7, 2)])
def test_blocks_leave_nothing_out(monkeypatch, vectors, block, span):
    made, clusters, weights = vectors
    monkeypatch.setattr(vector_blocks, "BLOCK_VECTORS", block)
    monkeypatch.setattr(vector_blocks, "SPAN_BLOCKS", span)
    products = _all_pairs(made)

    def expected(m, same_cluster):
        lists = {}
        for (a, b), s in products.items():
            if not same_cluster or a % 3 == b % 3:
                lists.setdefault(a, []).append((-round(s, 9), b))
        return {(a, r + 1, b) for a, found in lists.items() for r, (_, b) in enumerate(sorted(found)[:m])}

    for m in (5, 100):
        assert {tuple(r)[:3] for r in similarity.similar_items(clusters, weights, m).collect()} == expected(m, False)
        assert {tuple(r)[:3] for r in similarity.similar_items_in_cluster(clusters, weights, m).collect()} == expected(m, True)
    close = {(r.seed_id, r.item_id): r.similarity for r in similarity.close_titles(weights, 0.5).collect()}
    assert close == pytest.approx({p: s for p, s in products.items() if s >= 0.5})


def test_pairs_are_never_shuffled(spark, vectors):
    """What is joined or sorted for a shortlist is the shortlist, not every pair of titles with a common word."""
    _, clusters, weights = vectors
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (similarity.similar_items(clusters, weights, 5), similarity.close_titles(weights))]
    assert not any("Join" in plan for plan in plans)


def test_products_of_given_pairs_are_those_of_all_pairs():
    rng = np.random.default_rng(3)
    blocks = []
    for first in (0, 1000):
        entries = {(int(i), int(t)): float(w) for i, t, w in zip(rng.integers(0, 600, 9000) + first, rng.zipf(1.3, 9000) % 500, rng.random(9000))}
        items, terms = zip(*entries)
        blocks.append(vector_blocks.Block(pa.table({"item_id": items, "term": terms, "weight": list(entries.values())})))
    a, b = blocks
    mine, theirs = np.sort(rng.integers(0, len(a.ids), 5000)), rng.integers(0, len(b.ids), 5000)
    assert np.allclose(a.some_products(b, mine, theirs), a.products(b)[mine, theirs], rtol=0, atol=1e-12)
