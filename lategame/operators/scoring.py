"""Points of each play by the side that scored them, and checks of registered final scores.

The feed re-sends plays, so scores add up over the latest version of each play. A missing
description counts as "no marker" here: otherwise most free throws would score nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lategame.operators.features import event_features, event_features_sql
from lategame.operators.versions import LATEST_PLAY_VERSIONS_SQL, latest_play_versions

HOME, AWAY = "home", "away"
# Kinds of primary actor per side: a team or one of its players.
SIDES = {HOME: (2, 4), AWAY: (3, 5)}


def scored_plays(plays: DataFrame) -> DataFrame:
    """The latest version of every raw play with its ``points`` and ``side`` (NULL for neither)."""
    side = F.when(F.col("person1type").isin(*SIDES[HOME]), HOME).when(F.col("person1type").isin(*SIDES[AWAY]), AWAY)
    return event_features(latest_play_versions(plays), null_safe=True).withColumn("side", side)


def side_points(side: str) -> F.Column:
    """The points that a play of :func:`scored_plays` adds for one side."""
    return F.when(F.col("side") == side, F.col("points")).otherwise(0)


def final_score_check(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Each registered final score beside the points that the game's plays add up to."""
    totals = scored_plays(plays).groupBy("game_id").agg(*[F.sum(side_points(s)).alias(f"play_points_{s}") for s in SIDES])
    summed = [F.coalesce(f"play_points_{s}", F.lit(0)).alias(f"play_points_{s}") for s in SIDES]
    agrees = (F.col("pts_home") == F.col("play_points_home")) & (F.col("pts_away") == F.col("play_points_away"))
    return (
        games.select("game_id", "pts_home", "pts_away")
        .distinct()
        .join(totals, "game_id", "left")
        .select("game_id", "pts_home", "pts_away", *summed)
        .withColumn("agrees", F.coalesce(agrees, F.lit(False)))
    )


# Reference SQL (DuckDB) over the raw tables.
SCORED_PLAYS_SQL = f"""
SELECT *, CASE WHEN person1type IN (2, 4) THEN 'home' WHEN person1type IN (3, 5) THEN 'away' END AS side
FROM ({event_features_sql(LATEST_PLAY_VERSIONS_SQL, null_safe=True)})
"""

FINAL_SCORE_CHECK_SQL = f"""
WITH totals AS (SELECT game_id, SUM(points) FILTER (side = 'home') AS h, SUM(points) FILTER (side = 'away') AS a
                FROM ({SCORED_PLAYS_SQL}) GROUP BY 1),
final AS (SELECT DISTINCT game_id, pts_home, pts_away FROM game)
SELECT game_id, pts_home, pts_away, CAST(COALESCE(h, 0) AS BIGINT) AS play_points_home,
       CAST(COALESCE(a, 0) AS BIGINT) AS play_points_away,
       COALESCE(pts_home = COALESCE(h, 0) AND pts_away = COALESCE(a, 0), FALSE) AS agrees
FROM final LEFT JOIN totals USING (game_id)
"""
