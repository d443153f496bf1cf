"""Points scored and allowed per 100 possessions, with possessions rebuilt from the order of plays.

The feed does not state possessions. One is an unbroken run of a side's ball plays within a period. Runs
are counted in chunks of play numbers first; a run that goes on from one chunk to the next is then
counted once, so no period has to be ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lategame.functions import ratio
from lategame.operators.eras import season_start_year_sql
from lategame.operators.features import FREE_THROW, MADE_SHOT, MISSED_SHOT, TURNOVER
from lategame.operators.networks import decided_games
from lategame.operators.scoring import AWAY, HOME, SCORED_PLAYS_SQL, scored_plays, side_points

BALL_PLAYS = (MADE_SHOT, MISSED_SHOT, FREE_THROW, TURNOVER)
# Play numbers per chunk in which runs are counted.
CHUNK = 1024


def game_possessions(plays: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Per game: ``home_possessions``, ``away_possessions`` and both sides' points, from raw plays."""
    stretch = ["game_id", "period", "_chunk"]
    ball = F.col("eventmsgtype").isin(*BALL_PLAYS) & F.col("side").isNotNull()
    cut = scored_plays(plays).where("period IS NOT NULL").select(
        "game_id", "period", "eventnum", F.floor(F.col("eventnum") / chunk).alias("_chunk"),
        F.when(ball, F.col("side")).alias("ball"), *[side_points(s).alias(f"{s}_points") for s in (HOME, AWAY)],
    )
    before = Window.partitionBy(*stretch).orderBy("eventnum").rowsBetween(Window.unboundedPreceding, -1)
    starts = F.col("ball").isNotNull() & ~F.col("ball").eqNullSafe(F.last("ball", ignorenulls=True).over(before))
    at = F.when(F.col("ball").isNotNull(), F.col("eventnum"))
    chunks = cut.withColumn("starts", starts).groupBy(*stretch).agg(
        F.min_by("ball", at).alias("first"),
        F.max_by("ball", at).alias("last"),
        *[F.count_if(F.col("starts") & (F.col("ball") == s)).alias(s) for s in (HOME, AWAY)],
        *[F.sum(f"{s}_points").alias(f"{s}_points") for s in (HOME, AWAY)],
    )
    earlier = Window.partitionBy("game_id", "period").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    joined = chunks.withColumn("goes_on", F.last("last", ignorenulls=True).over(earlier))
    runs = {s: F.col(s) - F.when((F.col("first") == s) & (F.col("goes_on") == s), 1).otherwise(0) for s in (HOME, AWAY)}
    return joined.groupBy("game_id").agg(
        *[F.sum(n).alias(f"{s}_possessions") for s, n in runs.items()], *[F.sum(f"{s}_points").alias(f"{s}_points") for s in (HOME, AWAY)]
    )


def team_possession_ratings(plays: DataFrame, games: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Per season and team: possessions, points and what 100 possessions brought, for both sides.

    Games count if the register agrees on season, teams and winner. A team whose games have no plays
    keeps its row, with zeros and NULL rates.
    """
    counted = ("possessions", "points")

    def seen_by(own: str, other: str):
        sums = [F.coalesce(f"{s}_{c}", F.lit(0)).alias(f"{prefix}{c}") for s, prefix in ((own, ""), (other, "opponent_")) for c in counted]
        return F.struct(F.col(own).alias("team_id"), *sums)

    totals = [f"{prefix}{c}" for prefix in ("", "opponent_") for c in counted]
    return (
        decided_games(games)
        .join(game_possessions(plays, chunk), "game_id", "left")
        .select("season_start_year", F.explode(F.array(seen_by(HOME, AWAY), seen_by(AWAY, HOME))).alias("s"))
        .groupBy("season_start_year", "s.team_id")
        .agg(*[F.sum(f"s.{c}").alias(c) for c in totals])
        .withColumn("offense", ratio(100 * F.col("points"), "possessions"))
        .withColumn("defense", ratio(100 * F.col("opponent_points"), "opponent_possessions"))
    )


# Reference SQL (DuckDB) over the raw tables.
TEAM_POSSESSION_RATINGS_SQL = f"""
WITH decided AS (
  SELECT game_id, MIN(y) AS season_start_year, MIN(team_id_home) AS home, MIN(team_id_away) AS away
  FROM (SELECT *, {season_start_year_sql('season_id')} AS y FROM game) GROUP BY game_id
  HAVING COUNT(DISTINCT y) = 1 AND COUNT(DISTINCT team_id_home) = 1 AND COUNT(DISTINCT team_id_away) = 1
     AND COUNT(DISTINCT wl_home) = 1 AND MIN(wl_home) IN ('W', 'L') AND MIN(team_id_home) <> MIN(team_id_away)),
plays AS (SELECT * FROM ({SCORED_PLAYS_SQL}) WHERE period IS NOT NULL),
runs AS (SELECT game_id, side, COUNT(*) AS n FROM (
           SELECT game_id, side, LAG(side) OVER (PARTITION BY game_id, period ORDER BY eventnum) AS earlier
           FROM plays WHERE eventmsgtype IN (1, 2, 3, 5) AND side IS NOT NULL)
         WHERE earlier IS DISTINCT FROM side GROUP BY 1, 2),
scored AS (SELECT game_id, side, SUM(points) AS p FROM plays WHERE side IS NOT NULL GROUP BY 1, 2),
teams AS (SELECT game_id, season_start_year, home AS team_id, 'home' AS own, 'away' AS other FROM decided
          UNION ALL SELECT game_id, season_start_year, away, 'away', 'home' FROM decided),
sums AS (
  SELECT season_start_year, team_id, COALESCE(SUM(r.n), 0) AS possessions, COALESCE(SUM(s.p), 0) AS points,
         COALESCE(SUM(ro.n), 0) AS opponent_possessions, COALESCE(SUM(so.p), 0) AS opponent_points
  FROM teams t LEFT JOIN runs r ON r.game_id = t.game_id AND r.side = own LEFT JOIN runs ro ON ro.game_id = t.game_id AND ro.side = other
  LEFT JOIN scored s ON s.game_id = t.game_id AND s.side = own LEFT JOIN scored so ON so.game_id = t.game_id AND so.side = other
  GROUP BY 1, 2)
SELECT season_start_year, team_id, CAST(possessions AS BIGINT) AS possessions, CAST(points AS BIGINT) AS points,
       CAST(opponent_possessions AS BIGINT) AS opponent_possessions, CAST(opponent_points AS BIGINT) AS opponent_points,
       100.0::DOUBLE * points / NULLIF(possessions, 0) AS offense,
       100.0::DOUBLE * opponent_points / NULLIF(opponent_possessions, 0) AS defense
FROM sums
"""
