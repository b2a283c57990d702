"""Spelling variants, exact top-k search and whitening against plain versions, on small made-up rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from payguard.llm import spelling, top_matches, whitening
from payguard.llm.columns import fixed_point
from tests.llm import brute


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(texts):
    """(word, form, root, n, n_near, form_n) by comparing all pairs of words."""
    n = Counter(w.translate(brute.LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if len(w) >= 5 and k >= 3}
    near = {w: sorted((v for v in n if one_letter_apart(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: near[w][0] if near[w] and n[near[w][0]] >= 2 * n[w] else None for w in n}

    def root(word):
        return root(form[word]) if form[word] else word
    return sorted((w, form[w] or "", root(w), n[w], len(near[w]), n.get(form[w])) for w in n)


def test_spelling_variants_equal_all_pairs(spark):
    rng = random.Random(8)
    words = ["letter", "better", "aaaaaa", "aaaaa", "éàüöß", "École", "x" * 3_000, "x" * 2_999, "banana"]
    pool = []
    for word in words:
        pool += [word] * rng.choice((3, 8, 40))
        for _ in range(12):
            at, other = rng.randrange(len(word)), rng.choice("abÉÿ×")
            pool += [rng.choice((word[:at] + word[at + 1:], word[:at] + other + word[at:], word[:at] + other + word[at + 1:]))] * rng.choice((1, 3, 6, 20))
    rng.shuffle(pool)
    texts = [rng.choice((" ", ", ", "Ā", "1\n", "\U0001F600")).join(pool[i:i + 40]) for i in range(0, len(pool), 40)]
    texts += [None, "", " . ", texts[0], texts[0].upper(), "one two"]
    docs = spark.createDataFrame([(t, "w", 1, i % 3) for i, t in enumerate(texts)], "text string, word string, n int, id int")
    got = sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(docs).collect())
    assert got == variants(texts) and any(r[1] for r in got) and any(r[1] != r[2] for r in got if r[1])
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_top_matches_equal_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(top_matches, "SHARD_VECTORS", 120)
    monkeypatch.setattr(top_matches, "BLOCK_VECTORS", 16)
    rng = np.random.default_rng(6)
    centres = rng.integers(-90, 90, (8, 12))
    values = centres[rng.integers(0, 8, 400)] + rng.integers(-20, 20, (400, 12))
    values[:, 5] *= rng.random(400) < 0.1
    values[50:90], values[7], values[20] = values[49], 0, -values[60]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(values)]
    odd = [(900, None, "x"), (901, [None] * 12, "x"), (None, [1] * 12, "x"), (902, [1 << 40] * 12, "x"), (5, values[5].tolist(), "y")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, shard string")
    queries = [*range(0, 400, 10), 7, 55]
    got = top_matches.top_matches(vectors, vectors.filter(F.col("vec_id").isin(queries + [900]))).collect()
    want = []
    for query in queries:
        scores = values @ values[query]
        order = [int(i) for i in np.lexsort((np.arange(400), -scores)) if i != query][:5]
        want += [(query, rank, i, int(scores[i])) for rank, i in enumerate(order, 1)]
    assert sorted(map(tuple, got)) == sorted(want)
    few = vectors.filter("vec_id < 3")
    assert top_matches.top_matches(few, few).count() == 6
    assert top_matches.top_matches(few, few.limit(0)).count() == 0 == top_matches.top_matches(few.limit(0), few).count()
    assert top_matches.top_matches(few.limit(0), few.limit(0)).count() == 0


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(9)
    values = (rng.standard_normal((300, 20)) @ rng.standard_normal((20, 20)) * 9).astype(int) + 1_000_000_000
    values[100:150], values[:, 3] = values[99], 17
    rows = [(i, v.tolist(), 1) for i, v in enumerate(values)] + [(4, values[4].tolist(), 1), (900, None, 1), (901, [None] * 20, 1)]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>, n int")).collect()
    fit = np.unique(values, axis=0)
    centred = fit - fit.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    assert len(got) == 301 * 16 and {r.n for r in got} == {len(fit)} and {r.identity_error < 1e-9 for r in got} == {True}
    sums = [int(s) for s in fit.sum(axis=0)]
    for r in got:
        off, axis = values[r.vec_id] - fit.mean(axis=0), axes[:, -r.component]
        assert r.deviation == sum((len(fit) * int(x) - s) ** 2 for x, s in zip(values[r.vec_id], sums))
        assert abs(r.whitened) == pytest.approx(abs(off @ axis) / variances[-r.component] ** 0.5, abs=1e-6)
        assert r.explained == pytest.approx(variances[-r.component] / variances.sum())


def test_whitening_of_few_and_extreme_vectors(spark):
    whiten = lambda rows: whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>")).orderBy("vec_id", "component").collect()
    assert whiten([]) == [] == whiten([(1, None), (2, [])])
    assert [(r.component, r.n, r.deviation, r.whitened) for r in whiten([(1, [5, 6]), (2, [5, 6])])] == [(1, 1, 0, None), (2, 1, 0, None)] * 2
    wide = whiten([(1, [-(1 << 63), 0]), (2, [(1 << 63) - 1]), (None, [0, 0])])
    assert len(wide) == 6 and all(r.deviation is None or r.deviation >= 0 for r in wide) and wide[0].n == 3


def test_fixed_point_rounds_down_and_rejects_odd_components(spark):
    rows = [([0.5, -0.001],), ([float("nan"), 1.0],), ([float("inf")],), ([None],), (None,), ([],)]
    got = [r[0] for r in spark.createDataFrame(rows, "v array<float>").select(fixed_point(F.col("v"), 64)).collect()]
    assert got == [[32, -1], None, None, None, None, []]
