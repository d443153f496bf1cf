"""Vector operators against brute force on small made-up vectors, odd rows included."""

from __future__ import annotations

import numpy as np
import pytest

from lategame.llm import embedding_dedup, vector_search


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors, a crowd of near copies, exact copies and unusable rows."""
    rng = np.random.default_rng(8)
    x = rng.normal(size=(500, 16))
    x[100:200] = x[100] + rng.normal(0, 0.03, (100, 16))
    x[300:310] = x[300]
    rows = [(k, [float(v) for v in row], k) for k, row in enumerate(x)]
    odd = [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [float("nan")] * 16, 1), (1003, [], 1), (1004, [1.0, None], 1)]
    return spark.createDataFrame([*rows, rows[7], *odd], "vec_id long, embedding array<float>, id long")


def _valid(vectors):
    rows = {r["vec_id"]: r["embedding"] for r in vectors.collect()}
    ok = {i: v for i, v in rows.items() if v and None not in v and np.isfinite(v).all()}
    return np.array(sorted(ok)), np.array([ok[i] for i in sorted(ok)], dtype=np.float64), len(rows)


def test_links_and_groups_equal_brute_force(vectors):
    ids, x, total = _valid(vectors)
    usable = np.linalg.norm(x, axis=1) > 0
    ids, x = ids[usable], x[usable]
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= 0.9
    rows = {r["vec_id"]: r for r in embedding_dedup.near_vector_report(vectors).collect()}
    assert len(rows) == total
    assert [rows[i]["n_links"] for i in ids] == (near.sum(axis=1) - 1).tolist()
    assert {rows[i]["component_id"] for i in range(100, 200)} == {100}
    assert all(rows[i]["n_links"] == 0 and rows[i]["kept"] for i in range(1000, 1005))


def test_all_links_of_copies_and_of_wide_groups_are_counted(spark, monkeypatch):
    """Made-up vectors: 600 copies beside a smaller id, and 300 vectors 0.90 to 0.97 apart."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1500, 16))
    first, second = np.linalg.qr(rng.normal(size=(16, 2)))[0].T
    x[0], x[1:601] = first, 0.93 * first + np.sqrt(1 - 0.93**2) * second
    x[700:1000] = x[700] + rng.normal(0, 0.2, (300, 16))
    df = spark.createDataFrame([(k, [float(v) for v in row]) for k, row in enumerate(x)], "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    want = ((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()
    assert want[1] == 600
    monkeypatch.setattr(embedding_dedup, "BLOCK", 128)
    for plan in [(0, 1), (3, 24)]:
        monkeypatch.setattr(embedding_dedup, "plan_passes", lambda *_: plan)
        rows = sorted(embedding_dedup.near_vector_report(df).collect())
        assert [r["n_links"] for r in rows] == want
        assert {r["component_id"] for r in rows[:601]} == {0}


def test_larger_tables_get_more_passes():
    for count in (10**3, 10**5, 10**7, 10**9):
        signs, passes = embedding_dedup.plan_passes(count, 0.9)
        met = (1 - np.arccos(0.9) / np.pi) ** signs
        assert 1 - (1 - met) ** passes >= embedding_dedup.RECALL


def test_search_equals_brute_force_with_ties(vectors):
    ids, x, _ = _valid(vectors)
    whole, want = np.floor(1024 * x), []
    for q in np.flatnonzero(ids % 100 == 0):
        scores = whole @ whole[q]
        scores[q] = -np.inf
        best = np.lexsort((ids, -scores))[:10]
        want += [(int(ids[q]), k + 1, int(ids[p]), int(scores[p])) for k, p in enumerate(best)]
    assert sorted(map(tuple, vector_search.top_vectors_report(vectors).collect())) == sorted(want)


@pytest.mark.parametrize("pivots", [1, 4, 90])
def test_any_number_of_pivots_and_small_rings_give_the_same_answers(vectors, monkeypatch, pivots):
    want = sorted(map(tuple, vector_search.top_vectors_report(vectors).collect()))
    monkeypatch.setattr(vector_search.search, "__defaults__", (10, pivots, 16))
    assert sorted(map(tuple, vector_search.top_vectors_report(vectors).collect())) == want


def test_empty_tables_give_empty_results(vectors):
    assert embedding_dedup.near_vector_report(vectors.where("FALSE")).count() == 0
    assert vector_search.top_vectors_report(vectors.where("FALSE")).count() == 0
