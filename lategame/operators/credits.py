"""Clutch assists, steals and blocks credited to the players who made them.

The feed names up to three persons per play. The second one assisted a made shot or took
the ball at a turnover; the third one blocked a missed shot. The primary actor, whom all
other clutch statistics credit, is the shooter or the player who lost the ball.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lategame.operators.cleaning import PLAYS_WITH_GAMES_SQL
from lategame.operators.features import MADE_SHOT, MISSED_SHOT, TURNOVER, event_features, event_features_sql
from lategame.operators.situations import DEFAULT_RULE, ClutchRule, filter_clutch, seconds_left_sql, with_seconds_left

CREDITS = ("assists", "steals", "blocks", "actor_assists", "actor_steals", "actor_blocks")


def player_credits(plays_with_games: DataFrame, players: DataFrame, rule: ClutchRule = DEFAULT_RULE) -> DataFrame:
    """Per player: credited and primary-actor assists, steals and blocks in clutch plays.

    Players without any are left out. A player registered under several names appears once,
    under the first in binary order.
    """
    clutch = filter_clutch(with_seconds_left(event_features(plays_with_games)), rule)
    kind = F.col("eventmsgtype")
    counted = {
        "player1_id": {"actor_assists": F.col("assist"), "actor_steals": F.col("steal"), "actor_blocks": F.col("block")},
        "player2_id": {"assists": (kind == MADE_SHOT).cast("int"), "steals": (kind == TURNOVER).cast("int")},
        "player3_id": {"blocks": (kind == MISSED_SHOT).cast("int")},
    }
    persons = [
        F.struct(F.col(person).alias("player_id"), *[F.coalesce(own.get(c, F.lit(0)), F.lit(0)).alias(c) for c in CREDITS])
        for person, own in counted.items()
    ]
    totals = (
        clutch.select(F.explode(F.array(*persons)).alias("p"))
        .select("p.*")
        .where("player_id <> 0")
        .groupBy("player_id")
        .agg(*[F.sum(c).alias(c) for c in CREDITS])
        .where(F.greatest(*CREDITS) > 0)
    )
    names = players.groupBy(F.col("person_id").alias("player_id")).agg(F.min("display_first_last").alias("player_name"))
    return totals.join(names, "player_id", "left").select("player_id", "player_name", *CREDITS)


# Reference SQL (DuckDB) over the raw tables.
PLAYER_BLOCK_CREDIT_SQL = f"""
WITH clutch AS (
  SELECT * FROM (SELECT *, {seconds_left_sql()} AS seconds_left FROM ({event_features_sql(PLAYS_WITH_GAMES_SQL)}))
  WHERE {DEFAULT_RULE.test_sql()}),
persons AS (
  SELECT player2_id AS id, eventmsgtype = {MADE_SHOT} AS a, eventmsgtype = {TURNOVER} AS s, FALSE AS b,
         0 AS aa, 0 AS ast, 0 AS ab FROM clutch
  UNION ALL SELECT player3_id, FALSE, FALSE, eventmsgtype = {MISSED_SHOT}, 0, 0, 0 FROM clutch
  UNION ALL SELECT player1_id, FALSE, FALSE, FALSE, COALESCE(assist, 0), COALESCE(steal, 0), COALESCE(block, 0) FROM clutch)
SELECT id AS player_id,
       (SELECT MIN(display_first_last) FROM common_player_info WHERE person_id = id) AS player_name,
       COUNT(*) FILTER (a) AS assists, COUNT(*) FILTER (s) AS steals, COUNT(*) FILTER (b) AS blocks,
       CAST(SUM(aa) AS BIGINT) AS actor_assists, CAST(SUM(ast) AS BIGINT) AS actor_steals,
       CAST(SUM(ab) AS BIGINT) AS actor_blocks
FROM persons WHERE id <> 0 GROUP BY id
HAVING greatest(assists, steals, blocks, actor_assists, actor_steals, actor_blocks) > 0
"""
