"""Leaderboards and ranks over the player tables.

Each leaderboard is a filter, a total order and a limit. The order always ends with
``player_id, player_name`` so ties at the cut are broken the same way every run, and
keeping ``orderBy`` next to ``limit`` lets Spark plan a per-partition top-k followed by
a merge (``TakeOrderedAndProject``) instead of a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lategame.operators.players import CLUTCH_PLAYER_RANKINGS_SQL, PLAYER_CLUTCH_STATS_SQL, STATS_COLUMNS

def tie_break():
    """The closing sort keys of every leaderboard: player_id, then player_name (NULL first)."""
    return (F.col("player_id").asc(), F.col("player_name").asc_nulls_first())

SCORER_COLUMNS = (
    "player_id",
    "player_name",
    "clutch_points",
    "clutch_games_played",
    "clutch_possessions_used",
    "points_per_poss",
)
FG_PCT_COLUMNS = (
    "player_id",
    "player_name",
    "clutch_fg_attempts",
    "clutch_fg_make",
    "clutch_fg_miss",
    "clutch_fg_pct",
    "clutch_points",
    "points_per_poss",
)
USAGE_COLUMNS = (
    "player_id",
    "player_name",
    "clutch_games_played",
    "clutch_possessions_used",
    "usage_per_game",
    "clutch_points",
    "points_per_poss",
    "clutch_fg_attempts",
    "clutch_fg_pct",
)


def points_preview(stats: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` highest point totals among all player rows, named or not."""
    return stats.orderBy(F.col("clutch_points").desc_nulls_last(), *tie_break()).limit(n).select(*STATS_COLUMNS)


def top_scorers(rankings: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` named players with the most clutch points."""
    return rankings.orderBy(F.col("clutch_points").desc_nulls_last(), *tie_break()).limit(n).select(*SCORER_COLUMNS)


def top_fg_pct(rankings: DataFrame, n: int = 20, min_fga: int = 50) -> DataFrame:
    """The ``n`` best field-goal rates among players with at least ``min_fga`` attempts."""
    return (
        rankings.filter(F.col("clutch_fg_attempts") >= min_fga)
        .orderBy(F.col("clutch_fg_pct").desc_nulls_last(), *tie_break())
        .limit(n)
        .select(*FG_PCT_COLUMNS)
    )


def high_usage_low_efficiency(
    rankings: DataFrame,
    n: int = 20,
    min_games: int = 20,
    min_poss: int = 50,
    min_fga: int = 30,
    min_usage: float = 3.0,
    max_ppp: float = 0.9,
) -> DataFrame:
    """Players using many possessions per game but scoring few points per possession."""
    c = F.col
    return (
        rankings.filter(
            (c("clutch_games_played") >= min_games)
            & (c("clutch_possessions_used") >= min_poss)
            & (c("clutch_fg_attempts") >= min_fga)
            & (c("usage_per_game") >= min_usage)
            & (c("points_per_poss") <= max_ppp)
        )
        .orderBy(c("usage_per_game").desc_nulls_last(), c("points_per_poss").asc_nulls_first(), *tie_break())
        .limit(n)
        .select(*USAGE_COLUMNS)
    )


def low_usage_high_efficiency(
    rankings: DataFrame,
    n: int = 20,
    min_games: int = 20,
    min_poss: int = 20,
    min_fga: int = 10,
    max_usage: float = 2.0,
    min_ppp: float = 1.1,
) -> DataFrame:
    """Players using few possessions per game but scoring many points per possession."""
    c = F.col
    return (
        rankings.filter(
            (c("clutch_games_played") >= min_games)
            & (c("clutch_possessions_used") >= min_poss)
            & (c("clutch_fg_attempts") >= min_fga)
            & (c("usage_per_game") <= max_usage)
            & (c("points_per_poss") >= min_ppp)
        )
        .orderBy(c("points_per_poss").desc_nulls_last(), *tie_break())
        .limit(n)
        .select(*USAGE_COLUMNS)
    )


def competition_rank(df: DataFrame, value: str, name: str, partition: tuple[str, ...] = ()) -> DataFrame:
    """Add ``name`` = 1 + the number of rows (in the same ``partition``) with a larger ``value``.

    Equal values share a rank and the next rank skips accordingly. The rank is worked
    out over the distinct values with a running count, then joined back, so only the
    distinct values of one partition are ever ordered together. Rows whose value is
    NULL get no rank and are dropped.
    """
    keys = list(partition) + [value]
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(F.count("*").alias("_n"))
    window = Window.orderBy(F.col(value).desc())
    if partition:
        window = Window.partitionBy(*partition).orderBy(F.col(value).desc())
    above = window.rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(*keys, (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias(name))
    return df.join(ranks, on=keys)


def scorer_ranks(rankings: DataFrame) -> DataFrame:
    """Every named player's competition rank by clutch points (ties share a rank).

    Only named (registered) players are ranked, so the distinct totals are bounded by
    the size of the player register, not by the number of plays.
    """
    scored = rankings.select("player_id", "player_name", "clutch_points")
    return competition_rank(scored, "clutch_points", "scoring_rank").select(
        "player_id", "player_name", "clutch_points", "scoring_rank"
    )


# Weights of the clutch impact rating: a box-score linear rating in the manner of
# Game Score, over the counters the clutch statistics hold.
IMPACT_WEIGHTS = {
    "clutch_points": 1.0,
    "clutch_fg_make": 0.4,
    "clutch_fg_attempts": -0.7,
    "ft_misses": -0.4,
    "clutch_rebounds": 0.5,
    "steals": 1.0,
    "assists": 0.7,
    "blocks": 0.7,
    "clutch_turnovers": -1.0,
}


def impact_score(rankings: DataFrame, credits: DataFrame) -> DataFrame:
    """Each named player's clutch impact as one number, with its rank.

    ``impact_total`` weighs the clutch box line (``IMPACT_WEIGHTS``; a NULL counter
    counts as 0); ``impact_score`` is that per clutch game played, so players with
    few and many clutch games compare on one scale. Assists, steals and blocks come from
    ``credits``, so they help the player who made them. Ties share a rank.
    """
    rankings = rankings.join(credits.select("player_id", "assists", "steals", "blocks"), "player_id", "left")
    ft_misses = F.col("clutch_ft_attempts") - F.col("clutch_ft_make")
    terms = []
    for col, weight in IMPACT_WEIGHTS.items():
        c = ft_misses if col == "ft_misses" else F.col(col)
        terms.append(F.coalesce(c.cast("double"), F.lit(0.0)) * F.lit(weight))
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    scored = rankings.select(
        "player_id",
        "player_name",
        "clutch_games_played",
        # Rounded, so that equal box lines tie whatever the order of the terms.
        F.round(total, 6).alias("impact_total"),
    ).withColumn("impact_score", F.when(F.col("clutch_games_played") > 0, F.col("impact_total") / F.col("clutch_games_played")))
    return competition_rank(scored, "impact_score", "impact_rank").select(
        "player_id", "player_name", "clutch_games_played", "impact_total", "impact_score", "impact_rank"
    )


def top_n_sql(source_sql: str, columns, order: str, n: int = 20, where: str = "TRUE") -> str:
    """Reference SQL for a leaderboard over the rows of ``source_sql``."""
    return f"SELECT {', '.join(columns)} FROM ({source_sql}) WHERE {where} ORDER BY {order} LIMIT {n}"


TIE_BREAK_SQL = "player_id ASC, player_name ASC NULLS FIRST"


# Reference SQL (DuckDB) over the raw tables.
POINTS_PREVIEW_SQL = top_n_sql(PLAYER_CLUTCH_STATS_SQL, STATS_COLUMNS, f"clutch_points DESC NULLS LAST, {TIE_BREAK_SQL}")
TOP20_CLUTCH_SCORERS_SQL = top_n_sql(CLUTCH_PLAYER_RANKINGS_SQL, SCORER_COLUMNS, f"clutch_points DESC NULLS LAST, {TIE_BREAK_SQL}")
TOP20_CLUTCH_FG_PCT_SQL = top_n_sql(
    CLUTCH_PLAYER_RANKINGS_SQL, FG_PCT_COLUMNS, f"clutch_fg_pct DESC NULLS LAST, {TIE_BREAK_SQL}", where="clutch_fg_attempts >= 50"
)
HIGH_USAGE_LOW_EFF_SQL = top_n_sql(
    CLUTCH_PLAYER_RANKINGS_SQL,
    USAGE_COLUMNS,
    f"usage_per_game DESC NULLS LAST, points_per_poss ASC NULLS FIRST, {TIE_BREAK_SQL}",
    where="clutch_games_played >= 20 AND clutch_possessions_used >= 50 AND clutch_fg_attempts >= 30 "
    "AND usage_per_game >= 3.0 AND points_per_poss <= 0.9",
)
LOW_USAGE_HIGH_EFF_SQL = top_n_sql(
    CLUTCH_PLAYER_RANKINGS_SQL,
    USAGE_COLUMNS,
    f"points_per_poss DESC NULLS LAST, {TIE_BREAK_SQL}",
    where="clutch_games_played >= 20 AND clutch_possessions_used >= 20 AND clutch_fg_attempts >= 10 "
    "AND usage_per_game <= 2.0 AND points_per_poss >= 1.1",
)
SCORER_RANKS_SQL = f"""
SELECT player_id, player_name, clutch_points,
       CAST(RANK() OVER (ORDER BY clutch_points DESC) AS INTEGER) AS scoring_rank
FROM ({CLUTCH_PLAYER_RANKINGS_SQL}) WHERE clutch_points IS NOT NULL
"""
