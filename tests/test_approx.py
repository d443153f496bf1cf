"""Sketch-based jobs against the exact values they estimate."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tables_support import tables_dir
from lategame import jobs
from lategame.operators import approx, players


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_unique_players_by_era_within_five_percent(spark, scale):
    d = tables_dir(scale)
    exact = {r["era"]: r for r in jobs.era_bias_summary(spark, d).collect()}
    got = {r["era"]: r for r in jobs.approx_unique_players_by_era(spark, d).collect()}
    assert set(got) == set(exact)
    for era, row in got.items():
        for est, true in ((row["approx_players"], exact[era]["unique_players"]), (row["approx_games"], exact[era]["clutch_games"])):
            if true == 0:
                assert est == 0
            else:
                assert abs(est - true) <= 0.05 * true


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_player_games_played_within_bound_and_exact_when_small(spark, scale):
    d = tables_dir(scale)
    exact = {(r["player_id"], r["player_name"]): r["clutch_games_played"] for r in jobs.clutch_player_rankings(spark, d).collect()}
    got = {(r["player_id"], r["player_name"]): r["approx_games"] for r in jobs.approx_player_games_played(spark, d).collect()}
    assert set(got) == set(exact)
    for key, true in exact.items():
        if true <= 10:
            assert got[key] == true
        else:
            assert abs(got[key] - true) <= 0.05 * true


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_points_per_poss_quantiles_rank_bound(spark, scale):
    d = tables_dir(scale)
    values = sorted(
        r["points_per_poss"]
        for r in jobs.clutch_player_rankings(spark, d)
        .filter((F.col("clutch_possessions_used") >= 20) & F.col("points_per_poss").isNotNull())
        .collect()
    )
    n = len(values)
    rows = sorted(jobs.approx_points_per_poss_quantiles(spark, d).collect(), key=lambda r: r["q"])
    assert [r["q"] for r in rows] == list(approx.QUANTILES)
    last = None
    for r in rows:
        if n == 0:
            assert r["value"] is None
            continue
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert ranks, "value must be one of the inputs"
        assert any(abs(k - r["q"] * n) <= 0.01 * n + 1 for k in ranks)
        assert last is None or r["value"] >= last
        last = r["value"]


def test_quantiles_of_nothing_are_null(spark):
    empty = spark.createDataFrame([], "clutch_possessions_used bigint, points_per_poss double")
    rows = approx.approx_points_per_poss_quantiles(empty).collect()
    assert len(rows) == len(approx.QUANTILES) and all(r["value"] is None for r in rows)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_heavy_hitters_bounds(spark, scale):
    d = tables_dir(scale)
    clutch = jobs.clutch_engineering(spark, d).filter(F.col("player_id").isNotNull())
    per_id = {r["player_id"]: r["s"] for r in clutch.groupBy("player_id").agg(F.sum("points").alias("s")).collect()}
    total = sum(v for v in per_id.values() if v is not None)
    got = {r["player_id"]: r["approx_points"] for r in jobs.approx_clutch_heavy_hitters(spark, d).collect()}
    for pid, s in per_id.items():
        if s >= 0.01 * total:
            assert pid in got
        if s < 0.009 * total:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - per_id[pid]) <= 0.001 * total


def test_heavy_hitters_without_points_is_empty(spark):
    clutch = spark.createDataFrame([(1, 0), (2, 0)], "player_id bigint, points int")
    assert approx.heavy_hitters(clutch).count() == 0


def test_rankings_used_by_quantiles_are_named_players(spark):
    stats = spark.createDataFrame(
        [(1, None, 1, 30, 40)], "player_id bigint, player_name string, clutch_games_played bigint, "
        "clutch_possessions_used bigint, clutch_points bigint"
    )
    assert players.player_rankings(stats).count() == 0
