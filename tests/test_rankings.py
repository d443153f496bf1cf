"""Ranks and the impact rating against brute-force Python over small made-up tables."""

from __future__ import annotations

import pytest

from tables_support import tables_dir
from lategame import jobs
from lategame.operators import leaderboards


def _brute_rank(values):
    return [1 + sum(1 for w in values if w is not None and w > v) for v in values]


def test_competition_rank_shares_ties_and_skips(spark):
    rows = [(1, "a", 10), (2, "b", 10), (3, "c", 7), (4, "d", None), (5, None, 12)]
    df = spark.createDataFrame(rows, "player_id bigint, player_name string, clutch_points bigint")
    got = {r["player_id"]: r["scoring_rank"] for r in leaderboards.scorer_ranks(df).collect()}
    assert got == {5: 1, 1: 2, 2: 2, 3: 4}


def test_competition_rank_per_partition(spark):
    rows = [("x", 1, 5), ("x", 2, 5), ("x", 3, 1), ("y", 4, 1)]
    df = spark.createDataFrame(rows, "era string, player_id bigint, era_points bigint")
    got = {r["player_id"]: r["r"] for r in leaderboards.competition_rank(df, "era_points", "r", ("era",)).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 1}


@pytest.mark.parametrize("scale", ["odd"])
def test_impact_score_matches_a_python_computation(spark, scale):
    rankings = jobs.clutch_player_rankings(spark, tables_dir(scale)).collect()
    made = {r["player_id"]: r for r in jobs.player_block_credit(spark, tables_dir(scale)).collect()}
    want = {}
    for r in rankings:
        own = made[r["player_id"]] if r["player_id"] in made else {"steals": 0, "assists": 0, "blocks": 0}
        v = lambda c: 0.0 if r[c] is None else float(r[c])
        ft_miss = None if r["clutch_ft_attempts"] is None or r["clutch_ft_make"] is None else r["clutch_ft_attempts"] - r["clutch_ft_make"]
        total = (v("clutch_points") + 0.4 * v("clutch_fg_make") - 0.7 * v("clutch_fg_attempts")
                 - 0.4 * (0.0 if ft_miss is None else ft_miss) + 0.5 * v("clutch_rebounds") + own["steals"]
                 + 0.7 * (own["assists"] + own["blocks"]) - v("clutch_turnovers"))
        want[(r["player_id"], r["player_name"])] = round(total, 6) / r["clutch_games_played"]
    keys = list(want)
    ranks = dict(zip(keys, _brute_rank([want[k] for k in keys])))
    got = {(r["player_id"], r["player_name"]): r for r in jobs.impact_score(spark, tables_dir(scale)).collect()}
    assert set(got) == set(want)
    for k, row in got.items():
        assert row["impact_score"] == pytest.approx(want[k])
        assert row["impact_rank"] == ranks[k]
