"""Carrying the last known score margin forward within a game.

The feed states a margin only on scoring plays; by default every other play reads as
a tie and so always passes the close-game test. ``carried_margins`` instead gives a
play without a stated margin the margin of the latest earlier position of its game,
positions ordered by (period, eventnum). The running "last known" value is computed
over the distinct positions of each game (repeated plays collapse to one position)
in two levels, and joined back to the plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lategame.functions import known_margin
from lategame.operators import cleaning, features, situations

POSITION = ("game_id", "period", "eventnum")


# Play numbers per chunk of the two-level running scan below.
CHUNK = 1024


def carried_margins(plays: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Raw plays with ``score_margin`` = stated margin, else the carried one, else 0.

    At a position whose rows state different margins, the largest is carried. Plays
    with a NULL period or eventnum have no position and keep 0 when they state none.

    The "last known margin before this position" is a running scan over each game's
    positions, done in two levels so that no game has to be ordered in one task: a
    running window inside chunks of ``chunk`` consecutive play numbers, then a running
    window over the per-chunk summaries (one row per chunk), combined by a join.
    """
    stated = plays.withColumn("_known", known_margin("scoremargin"))
    positions = (
        stated.filter(F.col("period").isNotNull() & F.col("eventnum").isNotNull())
        .groupBy(*POSITION)
        .agg(F.max("_known").alias("_pos_margin"))
        .withColumn("_chunk", F.floor(F.col("eventnum") / chunk))
    )
    in_chunk = (
        Window.partitionBy("game_id", "period", "_chunk")
        .orderBy("eventnum")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_last = positions.groupBy("game_id", "period", "_chunk").agg(
        F.max(F.when(F.col("_pos_margin").isNotNull(), F.struct("eventnum", "_pos_margin")))
        .getField("_pos_margin")
        .alias("_chunk_last")
    )
    earlier_chunks = (
        Window.partitionBy("game_id").orderBy("period", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_carry = chunk_last.select(
        "game_id", "period", "_chunk", F.last("_chunk_last", ignorenulls=True).over(earlier_chunks).alias("_before")
    )
    carried = (
        positions.withColumn("_within", F.last("_pos_margin", ignorenulls=True).over(in_chunk))
        .join(chunk_carry, on=["game_id", "period", "_chunk"])
        .select(*POSITION, F.coalesce("_within", "_before").alias("_carried"))
    )
    return (
        stated.join(carried, on=list(POSITION), how="left")
        .withColumn("score_margin", F.coalesce("_known", "_carried", F.lit(0)).cast("int"))
        .drop("_known", "_carried")
    )


def clean_plays_carried(plays: DataFrame) -> DataFrame:
    """``clean_plays`` with the carried margin in place of the stated-or-tied one."""
    return carried_margins(plays).select(
        "game_id",
        "eventnum",
        "eventmsgtype",
        "eventmsgactiontype",
        "period",
        F.col("pctimestring").alias("time_remaining"),
        "score_margin",
        "person1type",
        "player1_id",
        "player2_id",
        "player3_id",
        "homedescription",
        "visitordescription",
    )


# Reference SQL fragment (DuckDB): raw plays with the carried ``score_margin``.
CARRIED_MARGIN_PLAYS_SQL = """
WITH stated AS (
  SELECT *, CAST(CASE WHEN scoremargin = 'TIE' THEN 0
                      WHEN regexp_full_match(scoremargin, '-?[0-9]+') THEN TRY_CAST(scoremargin AS INTEGER)
                 END AS INTEGER) AS known
  FROM play_by_play),
positions AS (
  SELECT game_id, period, eventnum, MAX(known) AS pos_margin FROM stated
  WHERE period IS NOT NULL AND eventnum IS NOT NULL GROUP BY 1, 2, 3),
carried AS (
  SELECT game_id, period, eventnum,
         LAST(pos_margin IGNORE NULLS) OVER (PARTITION BY game_id ORDER BY period, eventnum
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS carried
  FROM positions)
SELECT s.* EXCLUDE (known), CAST(COALESCE(s.known, c.carried, 0) AS INTEGER) AS carried_margin
FROM stated s LEFT JOIN carried c
  ON s.game_id = c.game_id AND s.period = c.period AND s.eventnum = c.eventnum
"""

CARRY_MARGIN_CLUTCH_EVENTS_SQL = situations.clutch_events_sql(
    features.event_features_sql(
        cleaning.plays_cleaned_sql(
            f"""SELECT game_id, eventnum, eventmsgtype, eventmsgactiontype, period, pctimestring AS time_remaining,
                       carried_margin AS score_margin, person1type, player1_id, player2_id, player3_id,
                       homedescription, visitordescription FROM ({CARRIED_MARGIN_PLAYS_SQL})"""
        )
    )
)
