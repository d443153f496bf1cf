"""Source mixing, spelling variants and whitening against brute force on small made-up rows."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from lategame.llm import source_mix, spelling, whitening

DOCS = "doc_id long, text string, source string, size string, word string"


# ---------------------------------------------------------------- source mixing


@pytest.mark.parametrize("seed", range(30))
def test_budget_fit_equals_all_combinations(seed):
    rng = np.random.default_rng(seed)
    lengths = np.sort(rng.choice(np.arange(1, 60), size=4, replace=False))
    counts = rng.integers(0, 5, 4)
    budget = int(rng.integers(0, lengths @ counts + 2))
    taken = source_mix.fit_budget(lengths, counts, budget, seed)
    assert ((taken >= 0) & (taken <= counts)).all()
    nearest = min(abs(budget - int(np.dot(lengths, c))) for c in product(*(range(n + 1) for n in counts)))
    # Below a few document lengths the whole budget is fitted; above, most of it is dealt out first.
    if budget <= source_mix.FITTED * lengths.max():
        assert abs(budget - int(lengths @ taken)) == nearest
    assert abs(budget - int(lengths @ taken)) <= lengths.max()


def test_large_budgets_are_met_to_the_word():
    lengths, counts = np.arange(1, 400), np.full(399, 1000)
    taken = source_mix.fit_budget(lengths, counts, 12_345_678)
    assert int(lengths @ taken) == 12_345_678
    assert np.abs(taken / counts - 12_345_678 / int(lengths @ counts)).max() < 0.05


@pytest.fixture(scope="module")
def sourced(spark):
    """Sources of unequal size, one of them null; empty, null and repeated texts."""
    rng = random.Random(3)
    rows = []
    for k in range(3000):
        source = rng.choice(["a", "a", "a", "a", "b", "é", None, "tiny" if k < 40 else "a"])
        rows.append((k, " ".join(["w"] * rng.choice([0, 3, 7, 7, 7, rng.randint(1, 80)])), source, "x", "y"))
    return spark.createDataFrame([*rows, rows[5], (9000, None, "b", None, None), (None, "one two", "b", None, None)], DOCS)


def _by_source(rows, source_of):
    found = defaultdict(lambda: [0, 0, 0.0, 0])
    for r in rows:
        s = found[source_of.get(r["doc_id"])]
        s[0], s[1], s[2], s[3] = s[0] + r["size"], s[1] + r["taken"], r["target"], r["source_size"]
    return found


def test_mix_meets_targets_and_reruns_agree(sourced):
    rows = source_mix.mix_sources(sourced).collect()
    assert len(rows) == sourced.count()
    source_of = {r["doc_id"]: r["source"] for r in sourced.collect()}
    found = _by_source(rows, source_of)
    names = sorted(s for s in found if s is not None) + [None]
    total, weights = sum(s[0] for s in found.values()), dict(zip(names, [5, 2, 1, 5, 2, 1]))
    full, targets = set(), {}
    while True:
        rest = total - sum(3 * found[s][0] for s in full)
        share = {s: rest * weights[s] / sum(weights[t] for t in names if t not in full) for s in names if s not in full}
        more = {s for s, v in share.items() if v > 3 * found[s][0]}
        if not more:
            targets = share | {s: 3.0 * found[s][0] for s in full}
            break
        full |= more
    assert full  # the small source is worth less than its weight
    for name, (size, taken, target, source_size) in found.items():
        assert size == source_size
        assert target == pytest.approx(targets[name])
        assert abs(taken - target) <= 1
    assert all(r["taken"] in {k * r["size"] for k in range(4)} for r in rows)
    again = source_mix.mix_sources(sourced.repartition(7, F.rand(1))).collect()
    key = lambda r: tuple((v is None, v or 0) for v in r)
    assert sorted(map(key, again)) == sorted(map(key, rows))


def test_mix_of_nothing(sourced):
    assert source_mix.mix_sources(sourced.where("FALSE")).count() == 0
    rows = source_mix.mix_sources(sourced.where("size(split(text, 'w')) < 2 OR text IS NULL")).collect()
    assert rows and all(r["taken"] == r["target"] == 0 for r in rows)


# ---------------------------------------------------------------- spelling variants


def _apart(a: str, b: str) -> bool:
    """Whether two words differ by one letter replaced, inserted or left out."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def _variants(docs, slips):
    words = Counter()
    for doc, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc is None else doc}:{run}".encode())
            if h % slips == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            words[run] += 1
    words = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if _apart(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 2 * words[w]:
            form[w] = best
    rows = set()
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n, len(near[w]), words.get(form.get(w))))
    return rows


@pytest.mark.parametrize("block", [spelling.BLOCK, 16])
def test_variants_equal_brute_force(spark, monkeypatch, block):
    rng = random.Random(11)
    stems = ["".join(rng.choice("abÀé") for _ in range(rng.randint(4, 9))) for _ in range(40)]
    docs = []
    for k in range(400):
        words = []
        for _ in range(40):
            word = rng.choice(stems[: rng.choice([5, 40])])
            if rng.random() < 0.3:
                at = rng.randrange(len(word))
                word = word[:at] + rng.choice(["", "a", "b", word[at] * 2]) + word[at + 1 :]
            words.append(word.upper() if rng.random() < 0.1 else word)
        docs.append((k, " ".join(words)))
    docs += [(None, "aaaaa bbbbb"), (900, None), (901, ""), docs[3]]
    want = _variants(docs, 7)
    assert any(root not in (word, form) for word, form, root, *_ in want)  # chains longer than one step
    monkeypatch.setattr(spelling, "BLOCK", block)
    df = spark.createDataFrame([(i, t, None, "n", "w") for i, t in docs], DOCS)
    rows = spelling.spelling_variants(df, slips=7).collect()
    assert len(rows) == len(want) and set(map(tuple, rows)) == want


def test_variants_of_nothing(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], DOCS)).count() == 0


# ---------------------------------------------------------------- whitening


@pytest.fixture(scope="module")
def cloud(spark):
    """Correlated vectors with one constant dimension, far from zero, and unusable rows."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(700, 12)) @ rng.normal(size=(12, 12)) + 500
    x[:, 4] = 3.0
    rows = [(k, [float(v) for v in row], k) for k, row in enumerate(x)]
    odd = [(1000, None, 1), (1001, [float("nan")] * 12, 1), (1002, [1.0, None], 1), (1003, [float("inf")] * 12, 1)]
    return spark.createDataFrame([*rows, rows[7], *odd], "vec_id long, embedding array<double>, n long")


def test_whitening_equals_a_dense_solution(cloud):
    kept = [r for r in cloud.orderBy("vec_id").collect() if r["vec_id"] < 1000]
    x = np.floor(64 * np.array([r["embedding"] for r in kept]))
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1][:11], axes[:, ::-1][:, :11]
    want = (x - x.mean(axis=0)) @ axes / np.sqrt(values)
    rows = whitening.whiten(cloud).orderBy("vec_id", "component").collect()
    assert len(rows) == len(kept) * 11  # a constant dimension has no component
    got = np.array(sorted((r["vec_id"], r["component"], r["whitened"]) for r in rows))
    by_component = [got[got[:, 1] == k + 1, 2] for k in range(11)]
    for k, column in enumerate(by_component):
        sign = np.sign(column @ want[:, k])
        assert np.allclose(sign * column, want[:, k], atol=1e-7)
    whole = [[int(v) for v in row] for row in x]
    sums = [sum(column) for column in zip(*whole)]
    far = {r["vec_id"]: sum((len(kept) * v - s) ** 2 for v, s in zip(row, sums)) for r, row in zip(kept, whole)}
    assert all(r["deviation"] == far[r["vec_id"]] and r["n"] == len(kept) for r in rows)
    assert [r["explained"] for r in rows[:11]] == pytest.approx(list(values / np.cov(x.T, bias=True).trace()))
    assert {r["identity_error"] for r in rows if r["identity_error"] > 1e-9} == set()


def test_components_of_small_variance_keep_their_precision():
    rng = np.random.default_rng(2)
    q = np.linalg.qr(rng.normal(size=(9, 9)))[0]
    sizes = 10.0 ** -np.arange(9)
    values, axes = whitening.components((q * sizes) @ q.T)
    assert np.allclose(values / sizes, 1, atol=1e-6)
    assert np.allclose(np.abs(q.T @ axes), np.eye(9), atol=1e-6)
    assert np.allclose(axes.T @ axes, np.eye(9), atol=1e-13)


def test_whitening_without_variance_is_empty(cloud):
    assert whitening.whiten(cloud.where("FALSE")).count() == 0
    assert whitening.whiten(cloud.where("vec_id = 7")).count() == 0
    assert whitening.whiten(cloud.where("vec_id >= 1000")).count() == 0
