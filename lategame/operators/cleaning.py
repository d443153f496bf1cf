"""Cleaning of the three raw inputs and the two dimension joins.

* ``clean_games`` / ``clean_players`` keep the columns the jobs use and remove exact
  repeats (whole-row distinct, so conflicting rows for one key are all kept).
* ``clean_plays`` keeps thirteen play columns and normalises the score margin.
* ``attach_games`` is an inner join (plays of unregistered games are dropped);
  ``attach_players`` a left join on the primary actor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lategame.functions import score_margin
from lategame.operators.joins import maybe_broadcast

GAME_OUTPUT = ("game_id", "season_id", "game_date", "team_id_home", "team_id_away")

PLAY_OUTPUT = (
    "game_id",
    "eventnum",
    "eventmsgtype",
    "eventmsgactiontype",
    "period",
    "time_remaining",
    "score_margin",
    "person1type",
    "player1_id",
    "player2_id",
    "player3_id",
    "homedescription",
    "visitordescription",
)


def clean_games(games: DataFrame) -> DataFrame:
    """Distinct (game_id, season_id, game_date, team_id_home, team_id_away) rows."""
    return games.select(*GAME_OUTPUT).distinct()


def clean_players(players: DataFrame) -> DataFrame:
    """Distinct (person_id, player_name_full) pairs; names are kept exactly as registered."""
    return players.select("person_id", F.col("display_first_last").alias("player_name_full")).distinct()


def clean_plays(plays: DataFrame, keep=()) -> DataFrame:
    """The thirteen play columns the jobs use, then the raw columns in ``keep``.

    Repeats are kept. ``time_remaining`` is the clock text unchanged; ``score_margin``
    reads ``'TIE'`` as 0, a signed integer as its value and anything else (NULL
    included) as 0.
    """
    return plays.select(
        "game_id",
        "eventnum",
        "eventmsgtype",
        "eventmsgactiontype",
        "period",
        F.col("pctimestring").alias("time_remaining"),
        score_margin("scoremargin").alias("score_margin"),
        "person1type",
        "player1_id",
        "player2_id",
        "player3_id",
        "homedescription",
        "visitordescription",
        *keep,
    )


def attach_games(plays: DataFrame, games: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Inner join of cleaned plays to cleaned games on ``game_id``.

    A game with k cleaned rows yields k copies of each of its plays.
    """
    return plays.join(maybe_broadcast(games, broadcast), on="game_id", how="inner")


def attach_players(plays: DataFrame, players: DataFrame, broadcast: bool | None = True) -> DataFrame:
    """Left join of plays to cleaned players on ``player1_id = person_id``.

    Unmatched actors (NULL, 0, team ids, unregistered ids) get a NULL
    ``player_name_full``; an id with k registered names gives k rows.

    One id can hold a tenth of all plays, which a sort-merge join would sort in one task. The
    register is small and is broadcast, unless ``broadcast`` is None, which leaves the choice to Spark.
    """
    p = maybe_broadcast(players, broadcast)
    return plays.join(p, plays["player1_id"] == p["person_id"], "left").drop("person_id")


def plays_with_games(plays: DataFrame, games: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Cleaned plays with season, date and teams of their game."""
    return attach_games(clean_plays(plays), clean_games(games), broadcast)


def plays_cleaned(
    plays: DataFrame,
    games: DataFrame,
    players: DataFrame,
    broadcast_games: bool | None = None,
    broadcast_players: bool | None = True,
) -> DataFrame:
    """The cleaned play table: plays, game attributes and the actor's registered name."""
    return attach_players(
        plays_with_games(plays, games, broadcast_games), clean_players(players), broadcast_players
    )


# Reference SQL (DuckDB) over the raw tables, used to test the operators above.
CLEAN_GAMES_SQL = """
SELECT DISTINCT game_id, season_id, game_date, team_id_home, team_id_away FROM game
"""

CLEAN_PLAYERS_SQL = """
SELECT DISTINCT person_id, display_first_last AS player_name_full FROM common_player_info
"""


def clean_plays_sql(keep=(), where: str = "TRUE") -> str:
    """Reference SQL for ``clean_plays`` over the raw plays matching ``where``."""
    extra = "".join(f", {c}" for c in keep)
    return f"""
SELECT game_id, eventnum, eventmsgtype, eventmsgactiontype, period,
       pctimestring AS time_remaining,
       CAST(COALESCE(CASE WHEN scoremargin = 'TIE' THEN 0
                          WHEN regexp_full_match(scoremargin, '-?[0-9]+')
                          THEN TRY_CAST(scoremargin AS INTEGER) END, 0) AS INTEGER) AS score_margin,
       person1type, player1_id, player2_id, player3_id, homedescription, visitordescription{extra}
FROM play_by_play WHERE {where}
"""


CLEAN_PLAYS_SQL = clean_plays_sql()



def plays_with_games_sql(clean_sql: str) -> str:
    """Reference SQL joining the cleaned plays of ``clean_sql`` to the cleaned games."""
    return f"""
SELECT p.*, g.season_id, g.game_date, g.team_id_home, g.team_id_away
FROM ({clean_sql}) p JOIN ({CLEAN_GAMES_SQL}) g ON p.game_id = g.game_id
"""


def plays_cleaned_sql(clean_sql: str) -> str:
    """Reference SQL of the cleaned play table built from the cleaned plays of ``clean_sql``."""
    return f"""
SELECT w.*, c.player_name_full
FROM ({plays_with_games_sql(clean_sql)}) w LEFT JOIN ({CLEAN_PLAYERS_SQL}) c ON w.player1_id = c.person_id
"""


PLAYS_WITH_GAMES_SQL = plays_with_games_sql(CLEAN_PLAYS_SQL)
PLAYS_CLEANED_SQL = plays_cleaned_sql(CLEAN_PLAYS_SQL)
