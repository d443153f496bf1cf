"""Line-ups, networks, intervals, win chances and name matching against direct computations."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tables_support import tables_dir
from lategame import jobs
from lategame.operators import flow, intervals, lineups, names, networks, possessions, scoring, win_added, win_probability
from lategame.sources.tables import read_input, read_table, work_dir


def _keep(df, name):
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@pytest.fixture(scope="module")
def feed(spark):
    return read_input(spark, tables_dir("sf0.001"), "play_by_play")


# ---------------------------------------------------------------- game flow


@pytest.mark.parametrize("chunk", [1, 7, 60])
def test_flow_is_the_same_for_any_chunk_size(feed, chunk):
    want = sorted(flow.game_flow_summary(feed).collect())
    assert sorted(flow.game_flow_summary(feed, chunk).collect()) == want


def test_flow_of_a_made_up_game(spark):
    """Home leads 2-0, falls behind by 5, ties, wins by 3; a repeat and a bad margin change nothing."""
    margins = [(1, 1, "2"), (1, 5, "-1"), (1, 5, "-1"), (1, 9, "-5"), (2, 10, "TIE"), (2, 11, "x"), (2, 12, "TIE"), (2, 20, "3")]
    rows = [("g", period, number, margin) for period, number, margin in margins] + [("h", 1, 1, "TIE"), ("i", None, 1, "4")]
    df = spark.createDataFrame(rows, "game_id string, period int, eventnum int, scoremargin string")
    for chunk in (2, 1024):
        assert sorted(map(tuple, flow.game_flow_summary(df, chunk).collect())) == [("g", 2, 1, 3, 5, 8, 5), ("h", 0, 0, 0, 0, 0, None)]


# ---------------------------------------------------------------- line-ups


def _plus_minus_row_by_row(rows):
    """Keeps a line-up per period and adds every play's points to who is on court."""
    found = defaultdict(lambda: [0, 0])
    periods = defaultdict(list)
    for r in rows:
        periods[r["game_id"], r["period"]].append(r)
    for (game, _), plays in periods.items():
        plays.sort(key=lambda r: r["eventnum"])
        named, first_move, moves = set(), {}, {}
        for r in plays:
            if r["person1type"] not in (4, 5):
                continue
            own, other = ("home", "away") if r["person1type"] == 4 else ("away", "home")
            kind, p1, p2, p3 = r["eventmsgtype"], r["player1_id"], r["player2_id"], r["player3_id"]
            named |= {(own, p1)} | ({(own, p2)} if kind in (1, 8) else set())
            named |= ({(other, p2)} if kind in (5, 6) else set()) | ({(other, p3)} if kind == 2 else set())
            if kind == 8 and p1 != p2:
                moves[r["eventnum"]] = [((own, p1), False), ((own, p2), True)]
                for who, on in moves[r["eventnum"]]:
                    first_move.setdefault(who, on)
        named = {who for who in named if who[1]}
        on_court = {who for who in named if not first_move.get(who, False)}
        for who in named:
            found[game, *who]
        for r in plays:
            for who, on in moves.get(r["eventnum"], ()):
                (on_court.add if on else on_court.discard)(who)
            for who in on_court & named if r["side"] else ():
                found[game, *who][who[0] != r["side"]] += r["points"]
    return {(*who, a, b, a - b) for who, (a, b) in found.items()}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_plus_minus_equals_a_line_up_kept_row_by_row(spark, scale):
    plays = read_input(spark, tables_dir(scale), "play_by_play")
    rows = scoring.scored_plays(plays).where("period IS NOT NULL").collect()
    want = _plus_minus_row_by_row(rows)
    assert want
    for chunk in (lineups.CHUNK, 40):
        assert set(map(tuple, lineups.on_court_plus_minus(plays, chunk).collect())) == want


# ---------------------------------------------------------------- networks


def test_influence_equals_a_dense_solution(feed):
    pairs = networks.passes(feed)
    rows = pairs.collect()
    ids = sorted({p for r in rows for p in (r["passer"], r["shooter"])})
    n, at = len(ids), {p: k for k, p in enumerate(ids)}
    shots = np.zeros((n, n))
    for r in rows:
        shots[at[r["passer"]], at[r["shooter"]]] = r["shots"]
    received = shots.sum(axis=0)
    moved = np.where(received > 0, shots / np.maximum(received, 1), 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * moved, np.full(n, 0.15 / n))
    got = {r["player_id"]: r for r in networks.passing_network_rank(pairs, _keep).collect()}
    assert sorted(got) == ids
    assert np.allclose([got[p]["influence"] for p in ids], want, rtol=1e-9, atol=0)
    assert [got[p]["assists"] for p in ids] == shots.sum(axis=1).tolist()
    assert [got[p]["assisted_shots"] for p in ids] == received.tolist()


def test_no_passes_no_influence(feed):
    assert networks.passing_network_rank(networks.passes(feed.where("FALSE")), _keep).count() == 0


def test_expected_wins_equal_actual_wins(spark):
    """A made-up league: one unbeaten team, conflicting and repeated register rows left out or counted once."""
    rng, rows = random.Random(1), []
    for k in range(300):
        a, b = rng.sample(range(1, 9), 2)
        rows.append((f"g{k}", f"2{2000 + k % 2}", a, b, "W" if a == 1 or (b != 1 and rng.random() < a / (a + b)) else "L"))
    rows += [rows[0], ("bad", "22000", 1, 2, "W"), ("bad", "22001", 1, 2, "W"), ("self", "22000", 3, 3, "W"), ("open", "22000", 1, 2, None)]
    df = spark.createDataFrame(rows, "game_id string, season_id string, team_id_home long, team_id_away long, wl_home string")
    teams = {(r["season_start_year"], r["team_id"]): r for r in networks.team_strength(df).collect()}
    expected = defaultdict(float)
    for game, season, home, away, result in {r for r in rows if r[0][1:].isdigit()}:
        year = int(season) % 10000
        h, a = teams[year, home]["strength"], teams[year, away]["strength"]
        expected[year, home] += h / (h + a)
        expected[year, away] += a / (h + a)
    assert sum(r["games"] for r in teams.values()) == 600
    for key, r in teams.items():
        assert r["wins"] + 1 == pytest.approx(expected[key] + 2 * r["strength"] / (r["strength"] + 1), rel=1e-9)
    swapped = df.select("game_id", "season_id", F.col("team_id_away").alias("team_id_home"), F.col("team_id_home").alias("team_id_away"),
                        F.when(F.col("wl_home") == "W", "L").when(F.col("wl_home") == "L", "W").alias("wl_home"))
    again = {(r["season_start_year"], r["team_id"]): r["strength"] for r in networks.team_strength(swapped).collect()}
    assert again == pytest.approx({k: r["strength"] for k, r in teams.items()})


# ---------------------------------------------------------------- intervals


def test_intervals_cover_the_true_rate():
    """Made-up players with a known rate of 0.4 over 60 games."""
    rng, hits = np.random.default_rng(3), 0
    for trial in range(200):
        shots = rng.integers(1, 6, 60)
        made = rng.binomial(shots, 0.4)
        low, high = intervals.resampled_interval(made, shots - made, np.ones(60, dtype=int), trial, resamples=1000)
        hits += low <= 0.4 <= high
    assert 0.88 <= hits / 200 <= 0.99


def test_interval_ends_lie_in_the_exact_distribution():
    """Two games have four equally likely resamples: both ends are their lowest and highest rate."""
    assert intervals.resampled_interval(np.array([1, 3]), np.array([3, 1]), np.array([1, 1]), 0) == (0.25, 0.75)
    assert intervals.resampled_interval(np.array([2]), np.array([1]), np.array([1]), 0) == (2 / 3, 2 / 3)


def test_interval_of_every_player_with_attempts(spark):
    folder = tables_dir("sf0.01")
    rows = {(r["player_id"], r["player_name"]): r for r in jobs.clutch_rate_intervals(spark, folder).collect()}
    ranked = {(r["player_id"], r["player_name"]): r for r in jobs.clutch_player_rankings(spark, folder).collect() if r["clutch_fg_attempts"]}
    assert rows.keys() == ranked.keys()
    for key, r in rows.items():
        assert 0 <= r["low"] <= r["high"] <= 1
        if ranked[key]["clutch_games_played"] == 1:
            assert r["low"] == r["high"] == r["clutch_fg_pct"]


# ---------------------------------------------------------------- win chances


def test_win_chances_beat_the_training_mean(spark):
    folder = tables_dir("sf0.1")
    error = jobs.clutch_win_probability_error(spark, folder).first()
    assert error["games"] >= 50 and error["model_error"] <= 0.95 * error["mean_error"]
    assert jobs.clutch_win_probability(spark, folder).where("home_win_probability BETWEEN 0 AND 1").count() == error["events"]


def test_win_chances_without_earlier_seasons_are_even(spark):
    events = spark.createDataFrame([("g", 1, 100, 3, True, 2020)], "game_id string, eventnum int, seconds_left int, score_margin int, home_won boolean, season_start_year int")
    predicted, error = win_probability.predict_late_seasons(events)
    assert predicted.first()["home_win_probability"] == 0.5 and error.first()["mean_error"] == 0.25


# ---------------------------------------------------------------- names


@pytest.mark.parametrize("misspelled", [False, True])
def test_vote_names_find_their_players(spark, misspelled):
    """With ``misspelled``, every name gets one letter replaced, left out or added."""
    folder, rng = tables_dir("sf0.01"), random.Random(2)
    register = read_table(spark, folder, "common_player_info")
    known, rows = {r["person_id"] for r in register.collect()}, defaultdict(set)
    for r in read_table(spark, folder, "mvp_votes").where("player_name IS NOT NULL AND player_id IS NOT NULL").collect():
        rows[r["season_start_year"], r["player_name"]].add(r["player_id"])
    want = {}
    for (season, name), ids in rows.items():
        if misspelled:
            k = rng.choice([k for k, c in enumerate(name) if c != " "])
            name = name[:k] + rng.choice(["", "q", "q" + name[k]]) + name[k + 1 :]
        want[season, name] = ids
    asked = spark.createDataFrame(list(want), "season_start_year int, player_name string")
    got = {(r["season_start_year"], r["player_name"]): r["player_id"] for r in names.vote_names_to_players(asked, register).collect()}
    assert got.keys() == want.keys()
    answered = [k for k, v in got.items() if v is not None]
    right = [k for k in answered if got[k] in want[k]]
    assert len(right) >= 0.95 * len(answered)
    assert len(right) >= 0.85 * sum(bool(ids & known) for ids in want.values())


def test_case_accents_and_spaces_do_not_matter(spark):
    register = spark.createDataFrame([(1, "Jö Késtïvö", 1990, 1999), (2, "Ba Ta", 1990, None)], "person_id long, display_first_last string, from_year int, to_year int")
    spellings = ["jo kestivo", " JÖ  KÉSTIVO ", "Kestivo, Jo", "Jo Kestiv", "Somebody Else", "", None]
    asked = spark.createDataFrame([(1995, a) for a in spellings], "season_start_year int, player_name string")
    got = {r["player_name"]: r["player_id"] for r in names.vote_names_to_players(asked, register).collect()}
    assert got == {**dict.fromkeys(spellings[:4], 1), "Somebody Else": None, "": None}


# ---------------------------------------------------------------- possessions and scoring credit


@pytest.mark.parametrize("chunk", [1, 7])
def test_possessions_and_credit_are_the_same_for_any_chunk_size(spark, feed, chunk):
    games = read_input(spark, tables_dir("sf0.001"), "game")
    for rate in (possessions.team_possession_ratings, win_added.late_plays):
        assert sorted(rate(feed, games, chunk).collect(), key=str) == sorted(rate(feed, games).collect(), key=str)


def test_both_sides_possessions_add_up_per_season(spark):
    totals = jobs.team_possession_ratings(spark, tables_dir("sf0.01")).groupBy("season_start_year")
    sums = totals.agg(F.sum("possessions").alias("own"), F.sum("opponent_possessions").alias("other"))
    assert sums.where("own <> other").count() == 0 and sums.where("own > 0").count() > 0
