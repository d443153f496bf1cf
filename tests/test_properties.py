"""Random small feeds: Spark's clutch player statistics equal a plain-Python computation.

The plays, games and players are generated for the test; the Python side applies the
definitions row by row (three-valued text flags, margin and clock rules, inclusive
clutch bounds, whole-row distinct registers, SQL sums that stay NULL when every part
is NULL).
"""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lategame.operators import cleaning, features, players, situations

TEXTS = [None, "", "MISS Layup", "Stone 3PT Jump Shot", "Reed REBOUND", "Free Throw 1 of 2", "x STEAL", "(Ada 2 AST)", "Missel Dunk"]
CLOCKS = [None, "", "5:00", "4:59", "0:07", "12:00", " 1:00", "1:00.0", "300", "5:01"]
MARGINS = [None, "", "TIE", "0", "5", "-5", "6", "-6", "N/A", "+3"]

play = st.tuples(
    st.sampled_from(["g1", "g2", "g3"]),            # game_id
    st.one_of(st.none(), st.integers(1, 6)),         # eventnum
    st.one_of(st.none(), st.sampled_from([1, 2, 3, 4, 5, 6])),  # eventmsgtype
    st.sampled_from([3, 4, 5]),                      # period
    st.sampled_from(CLOCKS),
    st.sampled_from(MARGINS),
    st.one_of(st.none(), st.sampled_from([0, 1, 2, 3, 9])),  # player1_id
    st.sampled_from(TEXTS),
    st.sampled_from(TEXTS),
)

PLAY_SCHEMA = (
    "game_id string, eventnum int, eventmsgtype int, period int, pctimestring string, scoremargin string, "
    "player1_id bigint, homedescription string, visitordescription string"
)
GAMES = [("g1", "21996"), ("g1", "21996"), ("g2", "42020"), ("g2", "22020")]
REGISTER = [(1, "Ada"), (1, "Ada"), (2, "Bo"), (2, "BO"), (3, None)]


def _has(text, marker):
    return None if text is None else marker in text.lower()


def _or(a, b):
    if a is True or b is True:
        return True
    if a is None or b is None:
        return None
    return False


def _and(a, b):
    if a is False or b is False:
        return False
    if a is None or b is None:
        return None
    return True


def _int(flag):
    return None if flag is None else int(flag)


def _python_stats(plays):
    games = sorted(set(GAMES))
    names = sorted(set(REGISTER), key=str)
    clutch = []
    for game_id, eventnum, kind, period, clock, margin, actor, home, visitor in plays:
        m = re.fullmatch(r"[0-9]{1,2}:[0-9]{2}", clock or "")
        seconds = int(clock.split(":")[0]) * 60 + int(clock.split(":")[1]) if clock and m else None
        if margin == "TIE":
            score = 0
        elif margin is not None and re.fullmatch(r"-?[0-9]+", margin):
            score = int(margin)
        else:
            score = 0
        for g, _season in games:
            if g != game_id:
                continue
            matches = [n for pid, n in names if actor is not None and pid == actor] or [None]
            for name in matches:
                if not (period == 4 and -5 <= score <= 5 and seconds is not None and seconds <= 300):
                    continue
                flag = lambda mk: _or(_has(home, mk), _has(visitor, mk))
                is_miss, is_three = flag("miss"), flag("3pt")
                fg_make = None if kind is None else int(kind == 1)
                fg_miss = None if kind is None else int(kind == 2)
                is_ft = None if kind is None else kind == 3
                ft_make = _int(_and(is_ft, None if is_miss is None else not is_miss))
                ft_miss = _int(_and(is_ft, is_miss))
                points = (3 if is_three is True else 2) if fg_make == 1 else (1 if ft_make == 1 else 0)
                clutch.append(
                    dict(player_id=actor, player_name=name, game_id=game_id, points=points, fg_make=fg_make,
                         fg_miss=fg_miss, ft_make=ft_make, ft_miss=ft_miss, assist=_int(flag(" ast")),
                         rebound=_int(flag("rebound")), steal=_int(flag("steal")),
                         turnover=None if kind is None else int(kind == 5))
                )
    out = {}
    for row in clutch:
        if row["player_id"] is None:
            continue
        out.setdefault((row["player_id"], row["player_name"]), []).append(row)

    def total(rows, c):
        vals = [r[c] for r in rows if r[c] is not None]
        return sum(vals) if vals else None

    def add(*xs):
        return None if any(x is None for x in xs) else sum(xs)

    result = {}
    for key, rows in out.items():
        fga = add(total(rows, "fg_make"), total(rows, "fg_miss"))
        fta = add(total(rows, "ft_make"), total(rows, "ft_miss"))
        result[key] = (
            len({r["game_id"] for r in rows}),
            add(fga, fta, total(rows, "turnover")),
            total(rows, "points"),
            fga,
            fta,
            total(rows, "assist"),
            total(rows, "rebound"),
        )
    return result


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(play, min_size=0, max_size=25))
def test_player_stats_match_a_row_by_row_computation(spark, plays):
    raw = spark.createDataFrame(plays, PLAY_SCHEMA)
    for c, t in (("eventmsgactiontype", "int"), ("person1type", "int"), ("player2_id", "bigint"), ("player3_id", "bigint")):
        raw = raw.withColumn(c, raw["period"].cast(t) * 0)
    games = spark.createDataFrame(
        [(g, s, None, 1, 2) for g, s in GAMES], "game_id string, season_id string, game_date date, team_id_home bigint, team_id_away bigint"
    )
    roster = spark.createDataFrame(REGISTER, "person_id bigint, display_first_last string")
    events = features.event_features(cleaning.plays_cleaned(raw, games, roster))
    got = {
        (r["player_id"], r["player_name"]): (
            r["clutch_games_played"], r["clutch_possessions_used"], r["clutch_points"], r["clutch_fg_attempts"],
            r["clutch_ft_attempts"], r["clutch_assists"], r["clutch_rebounds"],
        )
        for r in players.player_stats(situations.clutch_events(events)).collect()
    }
    assert got == _python_stats(plays)
