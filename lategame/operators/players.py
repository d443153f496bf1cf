"""Per-player late-game statistics and the rankings table.

Sums follow SQL rules (NULLs skipped, an all-NULL group sums to NULL) and derived
totals propagate NULL. Games played is an exact distinct count; Spark plans it as an
aggregation on (player, game) followed by one on player, both with map-side partial
aggregation, so a player who acts in a large share of all plays does not overload one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lategame.functions import ratio
from lategame.operators.features import NULL_SAFE_EVENT_FEATURES_SQL
from lategame.operators.situations import CLUTCH_EVENTS_SQL, clutch_events_sql

PLAYER_KEYS = ("player_id", "player_name")

STATS_COLUMNS = (
    "player_id",
    "player_name",
    "clutch_games_played",
    "clutch_possessions_used",
    "clutch_points",
    "clutch_fg_make",
    "clutch_fg_miss",
    "clutch_fg_attempts",
    "clutch_fg_pct",
    "clutch_ft_make",
    "clutch_ft_miss",
    "clutch_ft_attempts",
    "clutch_ft_pct",
    "clutch_assists",
    "clutch_rebounds",
    "clutch_steals",
    "clutch_turnovers",
)

RANKING_COLUMNS = STATS_COLUMNS + ("points_per_poss", "usage_per_game")

# Summed clutch-event column -> player total.
TOTALS = {
    "points": "clutch_points",
    "fg_make": "clutch_fg_make",
    "fg_miss": "clutch_fg_miss",
    "ft_make": "clutch_ft_make",
    "ft_miss": "clutch_ft_miss",
    "assist": "clutch_assists",
    "rebound": "clutch_rebounds",
    "steal": "clutch_steals",
    "turnover": "clutch_turnovers",
}


def player_totals(clutch: DataFrame) -> DataFrame:
    """Per (player_id, player_name): distinct games and the sums of the counters.

    Events without an actor id are dropped; a NULL name is its own group.
    """
    return (
        clutch.filter(F.col("player_id").isNotNull())
        .groupBy(*PLAYER_KEYS)
        .agg(
            F.count_distinct("game_id").alias("clutch_games_played"),
            *[F.sum(src).alias(dst) for src, dst in TOTALS.items()],
        )
    )


def with_rates(totals: DataFrame) -> DataFrame:
    """Attempts, shooting rates and possessions from player totals, in stored order.

    Possessions used = field-goal attempts + free-throw attempts + turnovers.
    """
    fga = F.col("clutch_fg_make") + F.col("clutch_fg_miss")
    fta = F.col("clutch_ft_make") + F.col("clutch_ft_miss")
    return totals.withColumns({"clutch_fg_attempts": fga, "clutch_ft_attempts": fta}).select(
        "player_id",
        "player_name",
        "clutch_games_played",
        (F.col("clutch_fg_attempts") + F.col("clutch_ft_attempts") + F.col("clutch_turnovers")).alias(
            "clutch_possessions_used"
        ),
        "clutch_points",
        "clutch_fg_make",
        "clutch_fg_miss",
        "clutch_fg_attempts",
        ratio("clutch_fg_make", "clutch_fg_attempts").alias("clutch_fg_pct"),
        "clutch_ft_make",
        "clutch_ft_miss",
        "clutch_ft_attempts",
        ratio("clutch_ft_make", "clutch_ft_attempts").alias("clutch_ft_pct"),
        "clutch_assists",
        "clutch_rebounds",
        "clutch_steals",
        "clutch_turnovers",
    )


def player_stats(clutch: DataFrame) -> DataFrame:
    """The stored per-player statistics table (seventeen columns)."""
    return with_rates(player_totals(clutch))


def player_rankings(stats: DataFrame) -> DataFrame:
    """Named players' statistics plus points per possession and possessions per game."""
    return stats.filter(F.col("player_name").isNotNull()).withColumns(
        {
            "points_per_poss": ratio("clutch_points", "clutch_possessions_used"),
            "usage_per_game": ratio("clutch_possessions_used", "clutch_games_played"),
        }
    )


def player_stats_sql(clutch_sql: str) -> str:
    """Reference SQL for ``player_stats`` over the rows of ``clutch_sql``."""
    sums = ", ".join(f"CAST(SUM({src}) AS BIGINT) AS {dst}" for src, dst in TOTALS.items())
    return f"""
SELECT player_id, player_name, clutch_games_played,
       clutch_fg_make + clutch_fg_miss + clutch_ft_make + clutch_ft_miss + clutch_turnovers
           AS clutch_possessions_used,
       clutch_points, clutch_fg_make, clutch_fg_miss,
       clutch_fg_make + clutch_fg_miss AS clutch_fg_attempts,
       CASE WHEN clutch_fg_make + clutch_fg_miss > 0
            THEN clutch_fg_make / CAST(clutch_fg_make + clutch_fg_miss AS DOUBLE) END AS clutch_fg_pct,
       clutch_ft_make, clutch_ft_miss,
       clutch_ft_make + clutch_ft_miss AS clutch_ft_attempts,
       CASE WHEN clutch_ft_make + clutch_ft_miss > 0
            THEN clutch_ft_make / CAST(clutch_ft_make + clutch_ft_miss AS DOUBLE) END AS clutch_ft_pct,
       clutch_assists, clutch_rebounds, clutch_steals, clutch_turnovers
FROM (SELECT player_id, player_name, COUNT(DISTINCT game_id) AS clutch_games_played, {sums}
      FROM ({clutch_sql}) WHERE player_id IS NOT NULL GROUP BY player_id, player_name)
"""


def player_rankings_sql(stats_sql: str) -> str:
    """Reference SQL for ``player_rankings`` over the rows of ``stats_sql``."""
    return f"""
SELECT *,
       CASE WHEN clutch_possessions_used > 0
            THEN clutch_points / CAST(clutch_possessions_used AS DOUBLE) END AS points_per_poss,
       CASE WHEN clutch_games_played > 0
            THEN clutch_possessions_used / CAST(clutch_games_played AS DOUBLE) END AS usage_per_game
FROM ({stats_sql}) WHERE player_name IS NOT NULL
"""


# Reference SQL (DuckDB) over the raw tables.
PLAYER_CLUTCH_STATS_SQL = player_stats_sql(CLUTCH_EVENTS_SQL)
CLUTCH_PLAYER_RANKINGS_SQL = player_rankings_sql(PLAYER_CLUTCH_STATS_SQL)
NULL_SAFE_PLAYER_STATS_SQL = player_stats_sql(clutch_events_sql(NULL_SAFE_EVENT_FEATURES_SQL))
