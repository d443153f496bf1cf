"""A small hand-checked season, through the CSV reader and every stored stage.

All games, players and plays below are made up for the test. Expected values were
worked out by hand from the definitions.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from lategame.plans import stages
from lategame.sources import read_raw, read_table

GAMES = """game_id,season_id,game_date,team_id_home,team_id_away
0029600001,21996,1996-11-01,10,20
0029600001,21996,1996-11-01,10,20
0042000002,42020,2021-05-22,10,30
0028500003,21985,1985-11-01,20,30
"""

PLAYERS = """person_id,display_first_last
1,Ada Stone
1,Ada Stone
2,Bo Reed
3,Cy Vale
"""

PLAYS = """game_id,eventnum,eventmsgtype,eventmsgactiontype,period,pctimestring,scoreMargin,person1type,player1_id,player2_id,player3_id,homedescription,visitordescription
0029600001,1,1,0,4,5:00,5,4,1,3,0,Stone 3PT Jump Shot (Vale 1 AST),
0029600001,2,1,0,4,5:01,2,4,1,0,0,Stone Layup,
0029600001,3,1,0,4,4:00,-6,5,2,0,0,,Reed Dunk
0029600001,4,2,0,4,3:30,,5,2,0,1,Stone BLOCK,MISS Reed Layup
0029600001,5,3,0,4,2:01,TIE,4,1,0,0,Stone Free Throw 1 of 2,
0029600001,6,3,0,4,2:00,,4,1,0,0,MISS Stone Free Throw 2 of 2,
0029600001,7,4,0,4,1:58,,5,2,0,0,,Reed REBOUND
0029600001,8,5,0,4,1:00,,5,2,1,0,Stone STEAL,Reed Bad Pass Turnover
0029600001,9,1,0,5,0:30,1,4,1,0,0,Stone Layup,
0042000002,1,1,0,4,0:10,-5,5,1,0,0,,Stone Layup
0042000002,2,3,0,4,0:05,-4,4,2,0,0,Reed Free Throw 1 of 1,Lane violation waived
0042000002,3,3,0,4,0:04,-3,4,3,0,0,Vale Free Throw 1 of 1,
0042000002,4,9,0,4,0:03,,2,0,0,0,Timeout,
0042000002,5,13,0,4,0:00,,0,,0,0,,
0028500003,1,6,0,4,4:32,,4,9,0,0,Moss P.FOUL,
0029900009,1,1,0,4,1:00,1,4,1,0,0,Stone Layup,
"""

# player_id -> (name, games, possessions, points, fg_make, fg_miss, fg_pct, ft_make,
#               ft_miss, ft_pct, assists, rebounds, steals, turnovers)
EXPECTED_PLAYERS = {
    0: (None, 1, 0, 0, 0, 0, None, 0, 0, None, None, None, None, 0),
    1: ("Ada Stone", 2, 3, 5, 2, 0, 1.0, 0, 1, 0.0, 1, None, None, 0),
    2: ("Bo Reed", 2, 3, 1, 0, 1, 0.0, 1, 0, 1.0, 0, 1, 1, 1),
    3: ("Cy Vale", 1, None, 0, 0, 0, None, None, None, None, None, None, None, 0),
    9: (None, 1, 0, 0, 0, 0, None, 0, 0, None, None, None, None, 0),
}

EXPECTED_ERAS = {
    "1990s": (6, 1, 2, 3, 0.5, 0.0, 0.5, 3.0, 1.0),
    "2020s": (5, 1, 4, 3, 1.0, 1.0, 0.6, 3.0, 0.0),
    "Other/Unknown": (1, 1, 1, 0, None, None, 0.0, 0.0, 0.0),
}


@pytest.fixture(scope="module")
def run(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = os.path.join(root, "raw")
    for rel, text in (("game.csv", GAMES), ("players/common_player_info.csv", PLAYERS), ("feed/play_by_play.csv", PLAYS)):
        path = os.path.join(raw, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
    out = os.path.join(root, "out")
    result = stages.run_all(spark, read_raw(spark, raw), out)
    return out, result


def test_row_counts(run):
    _, result = run
    counts = {r["dataset"]: r["row_count"] for r in result.manifest.collect()}
    assert counts["plays_cleaned"] == 15
    assert counts["events_clean"] == 15
    assert counts["clutch_events"] == 12
    assert counts["player_clutch_stats"] == 5
    assert counts["clutch_player_rankings"] == 3
    assert counts["top20_clutch_scorers"] == 3
    assert counts["high_usage_low_eff"] == 0 and counts["low_usage_high_eff"] == 0
    assert counts["era_bias_summary"] == 3


def test_player_statistics(spark, run):
    out, _ = run
    got = {}
    for r in read_table(spark, out, "player_clutch_stats").collect():
        got[r["player_id"]] = (
            r["player_name"], r["clutch_games_played"], r["clutch_possessions_used"], r["clutch_points"],
            r["clutch_fg_make"], r["clutch_fg_miss"], r["clutch_fg_pct"], r["clutch_ft_make"], r["clutch_ft_miss"],
            r["clutch_ft_pct"], r["clutch_assists"], r["clutch_rebounds"], r["clutch_steals"], r["clutch_turnovers"],
        )
    assert got == EXPECTED_PLAYERS


def test_rankings_and_top_scorers(spark, run):
    out, _ = run
    rankings = {r["player_id"]: r for r in read_table(spark, out, "clutch_player_rankings").collect()}
    assert set(rankings) == {1, 2, 3}
    assert rankings[1]["points_per_poss"] == pytest.approx(5 / 3)
    assert rankings[2]["points_per_poss"] == pytest.approx(1 / 3)
    assert rankings[3]["points_per_poss"] is None
    assert rankings[1]["usage_per_game"] == 1.5 and rankings[2]["usage_per_game"] == 1.5
    assert rankings[3]["usage_per_game"] is None
    top = read_table(spark, out, "top20_clutch_scorers").collect()
    assert sorted(top, key=lambda r: (-r["clutch_points"], r["player_id"]))[0]["player_id"] == 1
    assert {r["player_id"] for r in top} == {1, 2, 3}


def test_era_report(spark, run):
    out, _ = run
    got = {
        r["era"]: (
            r["clutch_events"], r["clutch_games"], r["unique_players"], r["total_points"], r["fg_pct"], r["ft_pct"],
            r["points_per_event"], r["points_per_game"], r["turnovers_per_game"],
        )
        for r in read_table(spark, out, "era_bias_summary").collect()
    }
    assert got.keys() == EXPECTED_ERAS.keys()
    for era, row in EXPECTED_ERAS.items():
        for value, expected in zip(got[era], row):
            assert value is None if expected is None else value == pytest.approx(expected), era


def test_clock_split(run):
    _, result = run
    split = {r["ordinal"]: r["value"] for r in result.charts.collect() if r["chart"] == "clock_split"}
    assert split == {0: pytest.approx(0.75), 1: pytest.approx(0.375)}
