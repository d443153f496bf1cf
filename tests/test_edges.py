"""Boundary cases of the definitions, on small made-up rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lategame.functions import era, game_kind, score_margin, season_start_year, seconds_left
from lategame.operators import features, leaderboards, players, situations
from lategame.operators.margins import carried_margins


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_clock_text(spark):
    texts = ["4:32", "12:00", "04:32", "0:07", "", " 4:32", "4:32.0", "272", "--:--", None, "4:32\n", "123:00"]
    got = [r[0] for r in _one_col(spark, texts).select(seconds_left("v")).collect()]
    assert got == [272, 720, 272, 7, None, None, None, None, None, None, None, None]


def test_margin_text(spark):
    texts = ["TIE", "5", "-5", "+5", "", "N/A", None, " 5", "5\n", "007", "99999999999"]
    got = [r[0] for r in _one_col(spark, texts).select(score_margin("v")).collect()]
    assert got == [0, 5, -5, 0, 0, 0, 0, 0, 0, 7, 0]


def test_decade_boundaries_and_codes(spark):
    codes = ["21989", "21990", "41999", "22000", "22029", "22030", None, "", "2x2014", "12014"]
    rows = _one_col(spark, codes).select(
        season_start_year("v").alias("y"), era(season_start_year("v")).alias("e"), game_kind("v").alias("k")
    ).collect()
    assert [r["y"] for r in rows] == [1989, 1990, 1999, 2000, 2029, 2030, None, None, None, 2014]
    assert [r["e"] for r in rows] == [
        "Other/Unknown", "1990s", "1990s", "2000s", "2020s", "Other/Unknown",
        "Other/Unknown", "Other/Unknown", "Other/Unknown", "2010s",
    ]
    assert [r["k"] for r in rows] == [
        "regular", "regular", "playoffs", "regular", "regular", "regular", "unknown", "unknown", "unknown", "preseason",
    ]


def test_text_flags_are_three_valued(spark):
    rows = [
        (3, "Stone Free Throw 1 of 2", None),
        (3, "MISS Stone Free Throw", None),
        (3, "Stone Free Throw", "Reed foul"),
        (1, None, "reed 3pt jumper (Ada 2 ast)"),
        (None, "Missel Layup", "x"),
    ]
    df = spark.createDataFrame(rows, "eventmsgtype int, homedescription string, visitordescription string")
    got = features.event_features(df).select("is_miss", "ft_make", "ft_miss", "points", "assist", "fg_make").collect()
    # A made free throw with an empty side has a NULL miss flag and scores nothing.
    assert tuple(got[0]) == (None, None, None, 0, None, 0)
    assert tuple(got[1]) == (True, 0, 1, 0, None, 0)
    assert tuple(got[2]) == (False, 1, 0, 1, 0, 0)
    assert tuple(got[3]) == (None, 0, 0, 3, 1, 1)
    # A surname containing a marker counts; a NULL type makes type flags NULL.
    assert tuple(got[4])[0] is True and got[4]["fg_make"] is None and got[4]["points"] == 0
    safe = features.event_features(df, null_safe=True).select("is_miss", "ft_make", "points").collect()
    assert tuple(safe[0]) == (False, 1, 1)


def test_clutch_bounds_are_inclusive(spark):
    rows = [
        (4, 5, "5:00"), (4, -5, "0:00"), (4, 6, "1:00"), (4, 0, "5:01"), (5, 0, "1:00"), (3, 0, "1:00"), (4, 0, None),
    ]
    df = spark.createDataFrame(rows, "period int, score_margin int, time_remaining string")
    kept = situations.clutch_plays(df).select("period", "score_margin", "time_remaining").collect()
    assert [tuple(r) for r in kept] == [(4, 5, "5:00"), (4, -5, "0:00")]
    with_ot = situations.ClutchRule(min_period=4)
    assert situations.with_seconds_left(df).filter(with_ot.test()).count() == 3


def _rankings(spark, rows):
    schema = (
        "player_id bigint, player_name string, clutch_games_played bigint, clutch_possessions_used bigint, "
        "clutch_points bigint, clutch_fg_attempts bigint, clutch_fg_make bigint, clutch_fg_miss bigint, "
        "clutch_fg_pct double, usage_per_game double, points_per_poss double"
    )
    return spark.createDataFrame(rows, schema)


def test_leaderboard_thresholds_hit_exactly(spark):
    # (id, name, games, poss, points, fga, fgm, fgmiss, fg_pct, usage, ppp)
    rows = [
        (1, "a", 20, 60, 54, 30, 10, 20, 0.33, 3.0, 0.9),   # on every high-usage bound
        (2, "b", 19, 60, 54, 30, 10, 20, 0.33, 3.0, 0.9),   # one game short
        (3, "c", 20, 20, 22, 10, 5, 5, 0.5, 1.0, 1.1),      # on every low-usage bound
        (4, "d", 20, 20, 22, 10, 5, 5, 0.5, 2.01, 1.1),     # usage just over
        (5, "e", 20, 60, 54, 50, 25, 25, 0.5, 3.0, None),   # NULL rate fails
    ]
    r = _rankings(spark, rows)
    assert [x["player_id"] for x in leaderboards.high_usage_low_efficiency(r).collect()] == [1]
    assert [x["player_id"] for x in leaderboards.low_usage_high_efficiency(r).collect()] == [3]
    assert [x["player_id"] for x in leaderboards.top_fg_pct(r).collect()] == [5]


def test_ties_at_the_cut_break_on_id_then_name(spark):
    rows = [(i, f"p{i}", 1, 1, 100 - (i if i < 19 else 19), 1, 1, 0, 1.0, 1.0, 1.0) for i in range(1, 26)]
    rows.append((19, "a twin", 1, 1, 81, 1, 1, 0, 1.0, 1.0, 1.0))
    top = leaderboards.top_scorers(_rankings(spark, rows)).collect()
    assert len(top) == 20
    assert [(r["player_id"], r["player_name"]) for r in top[-3:]] == [(18, "p18"), (19, "a twin"), (19, "p19")]


def test_possessions_and_rates_propagate_null(spark):
    clutch = spark.createDataFrame(
        [(1, "a", "g1", 2, 1, 0, None, None, None, None, None, 0), (1, "a", "g2", 0, 0, 1, 1, 0, 1, None, None, 1)],
        "player_id bigint, player_name string, game_id string, points int, fg_make int, fg_miss int, ft_make int, "
        "ft_miss int, assist int, rebound int, steal int, turnover int",
    )
    row = players.player_stats(clutch).first()
    assert row["clutch_games_played"] == 2 and row["clutch_possessions_used"] == 2 + 1 + 1
    assert row["clutch_rebounds"] is None and row["clutch_ft_pct"] == 1.0


def test_composite_join_multiplies_repeats(spark):
    left = spark.createDataFrame(
        [("g", "s", 1, 10, 0), ("g", "s", 1, 10, 0), ("g", "s", None, 10, 0)],
        "game_id string, season_id string, eventnum int, seconds_left int, score_margin int",
    )
    right = spark.createDataFrame(
        [("g", 1, 7, "x")] * 3 + [("g", None, 7, "x")],
        "game_id string, eventnum int, player1_id bigint, player_name_full string",
    )
    for c in ("points", "fg_make", "fg_miss", "ft_make", "ft_miss", "rebound", "assist", "steal", "turnover"):
        right = right.withColumn(c, F.lit(0))
    assert situations.clutch_events_joined(left, right).count() == 6


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_statistics_do_not_depend_on_partitioning(spark, partitions):
    rows = [(i % 4, f"n{i % 4}", f"g{i % 7}", i % 3, i % 2, (i + 1) % 2, 0, 0, 0, 0, 0, i % 5 == 0) for i in range(200)]
    clutch = spark.createDataFrame(
        rows,
        "player_id bigint, player_name string, game_id string, points int, fg_make int, fg_miss int, ft_make int, "
        "ft_miss int, assist int, rebound int, steal int, turnover boolean",
    ).withColumn("turnover", F.col("turnover").cast("int"))
    base = sorted(map(tuple, players.player_stats(clutch.coalesce(1)).collect()))
    assert sorted(map(tuple, players.player_stats(clutch.repartition(partitions)).collect())) == base


@pytest.mark.parametrize("chunk", [1, 2, 1024])
def test_carried_margin_crosses_chunks_and_periods(spark, chunk):
    rows = [
        ("g", 1, 1, "3"), ("g", 1, 2, None), ("g", 1, 3, None), ("g", 2, 1, None), ("g", 2, 2, "-2"),
        ("g", 2, 2, "4"), ("g", 2, 3, ""), ("g", 3, 9, None), ("h", 1, 1, None), ("g", None, 5, None),
    ]
    df = spark.createDataFrame(rows, "game_id string, period int, eventnum int, scoremargin string")
    got = {(r["game_id"], r["period"], r["eventnum"], r["scoremargin"]): r["score_margin"]
           for r in carried_margins(df, chunk=chunk).collect()}
    assert got == {
        ("g", 1, 1, "3"): 3, ("g", 1, 2, None): 3, ("g", 1, 3, None): 3, ("g", 2, 1, None): 3,
        ("g", 2, 2, "-2"): -2, ("g", 2, 2, "4"): 4, ("g", 2, 3, ""): 4, ("g", 3, 9, None): 4,
        ("h", 1, 1, None): 0, ("g", None, 5, None): 0,
    }
