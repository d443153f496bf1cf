"""How far players' late-game scoring moved their team's chance to win.

The chance is read off the games themselves: of those that had a margin in a minute, the share that the
home team won. Each scoring play is then worth the chance after it minus the chance before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lategame.functions import seconds_left
from lategame.operators.lineups import AWAY_PLAYER, CHUNK, HOME_PLAYER, running_scores
from lategame.operators.scoring import AWAY, HOME, SCORED_PLAYS_SQL, scored_plays, side_points
from lategame.operators.situations import seconds_left_sql
from lategame.operators.win_probability import home_results

LAST_PERIOD = 4
LAST_SECONDS = 300
CLOSE_MARGIN = 5


def late_plays(plays: DataFrame, games: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Plays of close games' last minutes, with the home lead ``before`` and ``after`` each and ``home_won``."""
    scored = scored_plays(plays)
    lead = F.sum(side_points(HOME) - side_points(AWAY))
    # Only the last period needs its plays in order; earlier ones add their total.
    earlier = scored.where(F.col("period") < LAST_PERIOD).groupBy("game_id").agg(lead.alias("earlier"))
    last = running_scores(scored.where(F.col("period") == LAST_PERIOD), chunk).withColumn("seconds_left", seconds_left())
    after = F.coalesce("earlier", F.lit(0)) + F.col(HOME) - F.col(AWAY)
    own = F.when(F.col("side") == HOME, F.col("points")).when(F.col("side") == AWAY, -F.col("points")).otherwise(0)
    return (
        last.where(F.col("seconds_left") <= LAST_SECONDS)
        .join(earlier, "game_id", "left")
        .join(home_results(games), "game_id")
        .withColumn("after", after)
        .withColumn("before", F.col("after") - own)
        .where(F.abs("before") <= CLOSE_MARGIN)
        .select("game_id", F.floor(F.col("seconds_left") / 60).alias("minute"), "before", "after", "points", "person1type", "player1_id", "home_won")
    )


def home_chances(late: DataFrame) -> DataFrame:
    """Per minute and margin: the share of home wins among the games that had it."""
    seen = late.select("game_id", "home_won", "minute", F.explode(F.array("before", "after")).alias("margin")).distinct()
    return seen.groupBy("minute", "margin").agg(F.avg(F.col("home_won").cast("double")).alias("chance"))


def win_probability_added(late: DataFrame) -> DataFrame:
    """Per player: late scoring plays and how much they added to the team's chance to win.

    ``late`` comes from :func:`late_plays` and is read twice, so store it first.
    """
    # A row per minute and margin: a few hundred at most, whatever the number of games.
    chances = F.broadcast(home_chances(late))
    scoring = late.where(
        (F.col("points") > 0) & F.col("person1type").isin(HOME_PLAYER, AWAY_PLAYER) & (F.col("player1_id") != 0)
    )
    for when in ("before", "after"):
        known = chances.select("minute", F.col("margin").alias(when), F.col("chance").alias(f"chance_{when}"))
        scoring = scoring.join(known, ["minute", when])
    moved = F.col("chance_after") - F.col("chance_before")
    return scoring.groupBy(F.col("player1_id").alias("player_id")).agg(
        F.count("*").alias("scoring_plays"), F.sum(F.when(F.col("person1type") == AWAY_PLAYER, -moved).otherwise(moved)).alias("win_added")
    )


# Reference SQL (DuckDB) over the raw tables.
WIN_PROBABILITY_ADDED_SQL = f"""
WITH results AS (SELECT game_id, MIN(wl_home) = 'W' AS home_won FROM game GROUP BY 1
                 HAVING COUNT(DISTINCT wl_home) = 1 AND MIN(wl_home) IN ('W', 'L')),
plays AS (SELECT *, CASE side WHEN 'home' THEN points WHEN 'away' THEN -points ELSE 0 END AS own, {seconds_left_sql()} AS seconds_left
          FROM ({SCORED_PLAYS_SQL}) WHERE period IS NOT NULL),
leads AS (SELECT *, SUM(own) OVER (PARTITION BY game_id ORDER BY period, eventnum) AS after FROM plays),
late AS (SELECT *, after - own AS before, seconds_left // 60 AS minute FROM leads JOIN results USING (game_id)
         WHERE period = {LAST_PERIOD} AND seconds_left <= {LAST_SECONDS} AND after - own BETWEEN -{CLOSE_MARGIN} AND {CLOSE_MARGIN}),
chances AS (SELECT minute, margin, AVG(home_won::INT) AS chance FROM (
              SELECT game_id, home_won, minute, before AS margin FROM late UNION SELECT game_id, home_won, minute, after FROM late)
            GROUP BY 1, 2)
SELECT player1_id AS player_id, COUNT(*) AS scoring_plays,
       SUM((a.chance - b.chance) * CASE person1type WHEN 5 THEN -1 ELSE 1 END) AS win_added
FROM late JOIN chances a ON a.minute = late.minute AND a.margin = after JOIN chances b ON b.minute = late.minute AND b.margin = before
WHERE points > 0 AND person1type IN (4, 5) AND player1_id <> 0
GROUP BY 1
"""
