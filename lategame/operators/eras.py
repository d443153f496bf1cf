"""Decade summaries of clutch events, the chart series and per-decade leaders.

Every kind of game (regular season, playoffs, ...) is pooled into its season's
decade; seasons outside 1990-2029 and unreadable codes fall into ``Other/Unknown``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lategame.functions import era, era_order, ratio, season_start_year
from lategame.functions.seasons import UNKNOWN_ERA
from lategame.operators.leaderboards import competition_rank
from lategame.operators.situations import CLOCK_SPLIT_SERIES_SQL, CLUTCH_EVENTS_SQL

SUMMARY_COLUMNS = (
    "era",
    "clutch_events",
    "clutch_games",
    "unique_players",
    "total_points",
    "total_fg_make",
    "total_fg_miss",
    "total_ft_make",
    "total_ft_miss",
    "total_turnovers",
    "fg_attempts",
    "ft_attempts",
    "fg_pct",
    "ft_pct",
    "points_per_event",
    "points_per_game",
    "turnovers_per_game",
)

REPORT_COLUMNS = (
    "era",
    "clutch_events",
    "clutch_games",
    "unique_players",
    "total_points",
    "fg_pct",
    "ft_pct",
    "points_per_event",
    "points_per_game",
    "turnovers_per_game",
)

# Summed clutch-event column -> decade total.
ERA_TOTALS = {
    "points": "total_points",
    "fg_make": "total_fg_make",
    "fg_miss": "total_fg_miss",
    "ft_make": "total_ft_make",
    "ft_miss": "total_ft_miss",
    "turnover": "total_turnovers",
}


def era_buckets(games: DataFrame) -> DataFrame:
    """One row per distinct season code: its start year and decade label."""
    return (
        games.select("season_id")
        .distinct()
        .withColumn("season_start_year", season_start_year("season_id"))
        .withColumn("era", era("season_start_year"))
    )


def with_era(clutch: DataFrame) -> DataFrame:
    """Add ``season_start_year`` and ``era`` from ``season_id``."""
    return clutch.withColumn("season_start_year", season_start_year("season_id")).withColumn(
        "era", era("season_start_year")
    )


def era_totals(clutch: DataFrame) -> DataFrame:
    """Per decade: events, exact distinct games and actors, and counter sums."""
    return (
        with_era(clutch)
        .groupBy("era")
        .agg(
            F.count("*").alias("clutch_events"),
            F.count_distinct("game_id").alias("clutch_games"),
            F.count_distinct("player_id").alias("unique_players"),
            *[F.sum(src).alias(dst) for src, dst in ERA_TOTALS.items()],
        )
    )


def with_era_rates(totals: DataFrame) -> DataFrame:
    """Attempts and guarded rates from decade totals, in stored column order."""
    fga = F.col("total_fg_make") + F.col("total_fg_miss")
    fta = F.col("total_ft_make") + F.col("total_ft_miss")
    return totals.withColumns({"fg_attempts": fga, "ft_attempts": fta}).select(
        "era",
        "clutch_events",
        "clutch_games",
        "unique_players",
        "total_points",
        "total_fg_make",
        "total_fg_miss",
        "total_ft_make",
        "total_ft_miss",
        "total_turnovers",
        "fg_attempts",
        "ft_attempts",
        ratio("total_fg_make", "fg_attempts").alias("fg_pct"),
        ratio("total_ft_make", "ft_attempts").alias("ft_pct"),
        ratio("total_points", "clutch_events").alias("points_per_event"),
        ratio("total_points", "clutch_games").alias("points_per_game"),
        ratio("total_turnovers", "clutch_games").alias("turnovers_per_game"),
    )


def era_summary(clutch: DataFrame) -> DataFrame:
    """The stored per-decade summary. Decade labels sort chronologically, unknown last."""
    return with_era_rates(era_totals(clutch))


def chronological(summary: DataFrame) -> DataFrame:
    """Decade rows in time order, ``Other/Unknown`` last (a handful of rows)."""
    return summary.orderBy(era_order("era"))


def era_report(summary: DataFrame) -> DataFrame:
    """The headline columns of the decade summary, in time order."""
    return chronological(summary).select(*REPORT_COLUMNS)


def era_fg_series(summary: DataFrame) -> DataFrame:
    """Field-goal rate per decade with its chart position, in chart order."""
    return chronological(summary).select("era", "fg_pct", era_order("era").alias("era_order"))


def era_top_scorers(clutch: DataFrame, n: int = 10) -> DataFrame:
    """Per decade, named players whose competition rank by points is at most ``n``.

    Ties at the cut are all kept. The rank is 1 + the number of players of the decade
    with strictly more points, computed from the distinct (decade, total) pairs with a
    running sum per decade and joined back.
    """
    totals = (
        with_era(clutch)
        .filter(F.col("player_id").isNotNull() & F.col("player_name").isNotNull())
        .groupBy("era", "player_id", "player_name")
        .agg(F.sum("points").alias("era_points"))
    )
    ranked = competition_rank(totals, "era_points", "era_rank", partition=("era",))
    return ranked.filter(F.col("era_rank") <= n).select("era", "player_id", "player_name", "era_points", "era_rank")


def clutch_charts(split_series: DataFrame, fg_series: DataFrame) -> DataFrame:
    """Both chart series in one table: (chart, label, value, ordinal)."""
    clock = split_series.select(
        F.lit("clock_split").alias("chart"),
        "label",
        F.col("avg_points").alias("value"),
        F.col("final_two_minutes").alias("ordinal"),
    )
    fg = fg_series.select(
        F.lit("era_fg").alias("chart"),
        F.col("era").alias("label"),
        F.col("fg_pct").alias("value"),
        F.col("era_order").alias("ordinal"),
    )
    return clock.unionByName(fg)


def season_start_year_sql(col: str = "season_id") -> str:
    """Reference SQL for ``season_start_year``."""
    return f"CAST(CASE WHEN regexp_full_match({col}, '[0-9]+') THEN TRY_CAST({col} AS BIGINT) % 10000 END AS INTEGER)"


def era_sql(year: str) -> str:
    """Reference SQL for the decade label of ``year``."""
    return (
        f"CASE WHEN {year} BETWEEN 1990 AND 2029 THEN CAST(CAST(floor({year} / 10) * 10 AS INTEGER) AS VARCHAR) || 's' "
        f"ELSE '{UNKNOWN_ERA}' END"
    )


def era_order_sql(col: str = "era") -> str:
    return (
        f"CAST(CASE {col} WHEN '1990s' THEN 1 WHEN '2000s' THEN 2 WHEN '2010s' THEN 3 WHEN '2020s' THEN 4 "
        f"ELSE 99 END AS INTEGER)"
    )


def with_era_sql(clutch_sql: str) -> str:
    return f"""
SELECT *, {era_sql('season_start_year')} AS era
FROM (SELECT *, {season_start_year_sql()} AS season_start_year FROM ({clutch_sql}))
"""


def era_summary_sql(clutch_sql: str) -> str:
    """Reference SQL for ``era_summary`` over the rows of ``clutch_sql``."""
    sums = ", ".join(f"CAST(SUM({src}) AS BIGINT) AS {dst}" for src, dst in ERA_TOTALS.items())
    return f"""
SELECT era, clutch_events, clutch_games, unique_players, total_points, total_fg_make, total_fg_miss,
       total_ft_make, total_ft_miss, total_turnovers, fg_attempts, ft_attempts,
       CASE WHEN fg_attempts > 0 THEN total_fg_make / CAST(fg_attempts AS DOUBLE) END AS fg_pct,
       CASE WHEN ft_attempts > 0 THEN total_ft_make / CAST(ft_attempts AS DOUBLE) END AS ft_pct,
       CASE WHEN clutch_events > 0 THEN total_points / CAST(clutch_events AS DOUBLE) END AS points_per_event,
       CASE WHEN clutch_games > 0 THEN total_points / CAST(clutch_games AS DOUBLE) END AS points_per_game,
       CASE WHEN clutch_games > 0 THEN total_turnovers / CAST(clutch_games AS DOUBLE) END AS turnovers_per_game
FROM (SELECT *, total_fg_make + total_fg_miss AS fg_attempts, total_ft_make + total_ft_miss AS ft_attempts
      FROM (SELECT era, COUNT(*) AS clutch_events, COUNT(DISTINCT game_id) AS clutch_games,
                   COUNT(DISTINCT player_id) AS unique_players, {sums}
            FROM ({with_era_sql(clutch_sql)}) GROUP BY era))
"""


# Reference SQL (DuckDB) over the raw tables.
ERA_BUCKETS_SQL = f"""
SELECT season_id, season_start_year, {era_sql('season_start_year')} AS era
FROM (SELECT season_id, {season_start_year_sql()} AS season_start_year FROM (SELECT DISTINCT season_id FROM game))
"""
ERA_BIAS_SUMMARY_SQL = era_summary_sql(CLUTCH_EVENTS_SQL)
ERA_REPORT_SQL = f"SELECT {', '.join(REPORT_COLUMNS)} FROM ({ERA_BIAS_SUMMARY_SQL})"
ERA_FG_SERIES_SQL = f"SELECT era, fg_pct, {era_order_sql()} AS era_order FROM ({ERA_BIAS_SUMMARY_SQL})"
ERA_TOP_SCORERS_SQL = f"""
SELECT * FROM (
  SELECT era, player_id, player_name, era_points,
         CAST(RANK() OVER (PARTITION BY era ORDER BY era_points DESC) AS INTEGER) AS era_rank
  FROM (SELECT era, player_id, player_name, CAST(SUM(points) AS BIGINT) AS era_points
        FROM ({with_era_sql(CLUTCH_EVENTS_SQL)})
        WHERE player_id IS NOT NULL AND player_name IS NOT NULL
        GROUP BY era, player_id, player_name))
WHERE era_rank <= 10
"""
CLUTCH_CHARTS_SQL = f"""
SELECT 'clock_split' AS chart, label, avg_points AS value, final_two_minutes AS ordinal FROM ({CLOCK_SPLIT_SERIES_SQL})
UNION ALL
SELECT 'era_fg' AS chart, era AS label, fg_pct AS value, era_order AS ordinal FROM ({ERA_FG_SERIES_SQL})
"""
