"""Late-game ("clutch") situations and the clock split inside them.

A clutch situation is, by default, the fourth quarter with the score within five
points and at most five minutes left; all bounds are inclusive and overtime is
excluded. Every player statistic is credited to the play's primary actor.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lategame.functions import seconds_left
from lategame.operators.cleaning import PLAYS_CLEANED_SQL
from lategame.operators.features import EVENT_FEATURES_SQL

# The sixteen columns of a stored clutch event.
CLUTCH_EVENT_COLUMNS = (
    "game_id",
    "season_id",
    "eventnum",
    "seconds_left",
    "score_margin",
    "player_id",
    "player_name",
    "points",
    "fg_make",
    "fg_miss",
    "ft_make",
    "ft_miss",
    "rebound",
    "assist",
    "steal",
    "turnover",
)

# Labels of the two halves of the clutch window on the clock-split chart.
EARLIER_WINDOW, FINAL_TWO_MINUTES = "Earlier Clutch Window", "Final 2 Minutes"


@dataclass(frozen=True)
class ClutchRule:
    """Definition of a clutch situation.

    ``periods`` is the set of periods that qualify; ``min_period``, when set, admits
    every period from it on instead (e.g. 4 with overtimes). A play qualifies when its
    absolute margin is at most ``max_margin`` and at most ``max_seconds`` remain.
    """

    periods: tuple[int, ...] = (4,)
    max_margin: int = 5
    max_seconds: int = 300
    min_period: int | None = None

    def test(self) -> Column:
        """The rule as a predicate over ``period``, ``score_margin``, ``seconds_left``.

        ``between`` on the margin (rather than ``abs(...) <=``) keeps the test a simple
        range that Catalyst can push towards the scan.
        """
        period = F.col("period")
        in_period = period >= self.min_period if self.min_period is not None else period.isin(*self.periods)
        return (
            in_period
            & F.col("score_margin").between(-self.max_margin, self.max_margin)
            & (F.col("seconds_left") <= self.max_seconds)
        )

    def test_sql(self) -> str:
        """The same predicate as reference SQL."""
        if self.min_period is not None:
            period = f"period >= {self.min_period}"
        else:
            period = f"period IN ({', '.join(str(p) for p in self.periods)})"
        return (
            f"{period} AND score_margin BETWEEN {-self.max_margin} AND {self.max_margin} "
            f"AND seconds_left <= {self.max_seconds}"
        )


DEFAULT_RULE = ClutchRule()


def with_seconds_left(df: DataFrame, clock: str = "time_remaining") -> DataFrame:
    """Add ``seconds_left`` parsed from the clock text (NULL when malformed)."""
    return df.withColumn("seconds_left", seconds_left(clock))


def clock_seconds(plays: DataFrame) -> DataFrame:
    """Raw plays reduced to their key, clock text and parsed seconds left."""
    return plays.select(
        "game_id",
        "eventnum",
        F.col("pctimestring").alias("time_remaining"),
        seconds_left("pctimestring").alias("seconds_left"),
    )


def filter_clutch(df: DataFrame, rule: ClutchRule = DEFAULT_RULE) -> DataFrame:
    """Rows of ``df`` (with ``period``, ``score_margin``, ``seconds_left``) that pass ``rule``.

    A NULL in any of the three tests drops the row.
    """
    return df.filter(rule.test())


def clutch_plays(plays_cleaned: DataFrame, rule: ClutchRule = DEFAULT_RULE) -> DataFrame:
    """Cleaned plays in clutch situations, with ``seconds_left``; repeats are kept."""
    return filter_clutch(with_seconds_left(plays_cleaned), rule)


def clutch_events(events: DataFrame, rule: ClutchRule = DEFAULT_RULE) -> DataFrame:
    """Clutch plays of the feature table, projected to the sixteen stored columns.

    This filters the feature table directly instead of joining clutch plays back to it
    on (game_id, eventnum): the result is the same whenever that key is unique, costs
    no shuffle and never multiplies repeated plays.
    """
    return (
        filter_clutch(with_seconds_left(events), rule)
        .select(
            "game_id",
            "season_id",
            "eventnum",
            "seconds_left",
            "score_margin",
            F.col("player1_id").alias("player_id"),
            F.col("player_name_full").alias("player_name"),
            "points",
            "fg_make",
            "fg_miss",
            "ft_make",
            "ft_miss",
            "rebound",
            "assist",
            "steal",
            "turnover",
        )
    )


def clutch_events_joined(clutch: DataFrame, events: DataFrame) -> DataFrame:
    """The composite-key join of clutch plays back to the feature table.

    Season, clock and margin come from the clutch play, the actor and counters from
    the feature row. A key held by m clutch rows and n feature rows gives m * n rows;
    NULL keys match nothing. Both sides are shuffled on the key.
    """
    left = clutch.select("game_id", "season_id", "eventnum", "seconds_left", "score_margin")
    right = events.select(
        "game_id",
        "eventnum",
        F.col("player1_id").alias("player_id"),
        F.col("player_name_full").alias("player_name"),
        "points",
        "fg_make",
        "fg_miss",
        "ft_make",
        "ft_miss",
        "rebound",
        "assist",
        "steal",
        "turnover",
    )
    return left.join(right, on=["game_id", "eventnum"], how="inner").select(*CLUTCH_EVENT_COLUMNS)


def clock_split(clutch: DataFrame, cutoff: int = 120) -> DataFrame:
    """Mean points per clutch event with at most ``cutoff`` seconds left (flag 1) or more (0)."""
    return (
        clutch.groupBy(F.when(F.col("seconds_left") <= cutoff, 1).otherwise(0).cast("int").alias("final_two_minutes"))
        .agg(F.avg("points").alias("avg_points"))
    )


def clock_split_series(split: DataFrame) -> DataFrame:
    """The clock split with its chart labels."""
    return split.select(
        F.when(F.col("final_two_minutes") == 1, F.lit(FINAL_TWO_MINUTES)).otherwise(F.lit(EARLIER_WINDOW)).alias("label"),
        "final_two_minutes",
        "avg_points",
    )


def seconds_left_sql(clock: str = "time_remaining") -> str:
    """Reference SQL for ``seconds_left``."""
    return (
        f"CAST(CASE WHEN regexp_full_match({clock}, '[0-9]{{1,2}}:[0-9]{{2}}') "
        f"THEN CAST(split_part({clock}, ':', 1) AS INTEGER) * 60 + CAST(split_part({clock}, ':', 2) AS INTEGER) "
        f"END AS INTEGER)"
    )


def clutch_events_sql(events_sql: str, rule: ClutchRule = DEFAULT_RULE) -> str:
    """Reference SQL for ``clutch_events`` over the rows of ``events_sql``."""
    return f"""
SELECT game_id, season_id, eventnum, seconds_left, score_margin,
       player1_id AS player_id, player_name_full AS player_name,
       points, fg_make, fg_miss, ft_make, ft_miss, rebound, assist, steal, turnover
FROM (SELECT *, {seconds_left_sql()} AS seconds_left FROM ({events_sql}))
WHERE {rule.test_sql()}
"""


# Reference SQL (DuckDB) over the raw tables.
CLOCK_SECONDS_SQL = f"""
SELECT game_id, eventnum, pctimestring AS time_remaining, {seconds_left_sql('pctimestring')} AS seconds_left
FROM play_by_play
"""

CLUTCH_PLAYS_SQL = f"""
SELECT * FROM (SELECT *, {seconds_left_sql()} AS seconds_left FROM ({PLAYS_CLEANED_SQL}))
WHERE {DEFAULT_RULE.test_sql()}
"""

CLUTCH_EVENTS_SQL = clutch_events_sql(EVENT_FEATURES_SQL)

CLUTCH_EVENTS_JOINED_SQL = f"""
SELECT l.game_id, l.season_id, l.eventnum, l.seconds_left, l.score_margin,
       r.player1_id AS player_id, r.player_name_full AS player_name,
       r.points, r.fg_make, r.fg_miss, r.ft_make, r.ft_miss, r.rebound, r.assist, r.steal, r.turnover
FROM ({CLUTCH_PLAYS_SQL}) l JOIN ({EVENT_FEATURES_SQL}) r ON l.game_id = r.game_id AND l.eventnum = r.eventnum
"""

CLOCK_SPLIT_SQL = f"""
SELECT CAST(CASE WHEN seconds_left <= 120 THEN 1 ELSE 0 END AS INTEGER) AS final_two_minutes,
       AVG(points) AS avg_points
FROM ({CLUTCH_EVENTS_SQL}) GROUP BY 1
"""

CLOCK_SPLIT_SERIES_SQL = f"""
SELECT CASE WHEN final_two_minutes = 1 THEN '{FINAL_TWO_MINUTES}' ELSE '{EARLIER_WINDOW}' END AS label,
       final_two_minutes, avg_points
FROM ({CLOCK_SPLIT_SQL})
"""
