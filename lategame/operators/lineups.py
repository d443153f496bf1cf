"""Points scored and allowed while each player was on court.

The feed states no line-ups. They follow from substitutions: within a period a player is on until a
first substitution takes them off, on throughout if named but never substituted, and otherwise comes on
with the first substitution. Instead of keeping a line-up per play, each substitution takes the
running score of its side with it, so a player's points are differences of a few running scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lategame.operators.features import FOUL, MADE_SHOT, MISSED_SHOT, TURNOVER
from lategame.operators.scoring import AWAY, HOME, scored_plays, side_points

SUBSTITUTION = 8
HOME_PLAYER, AWAY_PLAYER = 4, 5
# Play numbers per chunk of the running score.
CHUNK = 1024


def running_scores(plays: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """``plays`` with both sides' points in the period so far, in ``home`` and ``away``.

    Summed up in chunks of play numbers first and then over the chunks, so that no period has to be
    ordered in one task.
    """
    period = ["game_id", "period"]
    cut = plays.withColumns({"_chunk": F.floor(F.col("eventnum") / chunk), HOME: side_points(HOME), AWAY: side_points(AWAY)})
    earlier = Window.partitionBy(*period).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = cut.groupBy(*period, "_chunk").agg(F.sum(HOME).alias("h"), F.sum(AWAY).alias("a")).select(
        *period, "_chunk", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in "ha"]
    )
    within = Window.partitionBy(*period, "_chunk").orderBy("eventnum").rowsBetween(Window.unboundedPreceding, 0)
    so_far = {HOME: F.col("_h") + F.sum(HOME).over(within), AWAY: F.col("_a") + F.sum(AWAY).over(within)}
    return cut.join(chunks, [*period, "_chunk"]).withColumns(so_far).drop("_chunk", "_h", "_a")


def _named(plays: DataFrame) -> DataFrame:
    """Every player that a play names, with ``comes_on`` where it is a substitution."""
    kind, home = F.col("eventmsgtype"), F.col("person1type") == HOME_PLAYER
    own, other = F.when(home, HOME).otherwise(AWAY), F.when(home, AWAY).otherwise(HOME)
    swap = (kind == SUBSTITUTION) & ~F.col("player1_id").eqNullSafe(F.col("player2_id"))

    def person(side: Column, number: int, when: Column, comes_on: Column) -> Column:
        player = F.when(when, F.col(f"player{number}_id"))
        return F.struct(side.alias("side"), player.alias("player_id"), comes_on.alias("comes_on"))

    never = F.lit(None).cast("boolean")
    persons = F.array(
        person(own, 1, F.lit(True), F.when(swap, False)),
        person(own, 2, kind.isin(MADE_SHOT, SUBSTITUTION), F.when(swap, True)),
        person(other, 2, kind.isin(TURNOVER, FOUL), never),
        person(other, 3, kind == MISSED_SHOT, never),
    )
    named = plays.where(F.col("person1type").isin(HOME_PLAYER, AWAY_PLAYER)).withColumn("p", F.explode(persons))
    return named.select("game_id", "period", "eventnum", HOME, AWAY, "p.*").where("player_id <> 0")


def on_court_plus_minus(plays: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Per game, side and named player: points of the own and the other side while on court."""
    scores = running_scores(scored_plays(plays).where("period IS NOT NULL"), chunk)
    ends = scores.groupBy("game_id", "period").agg(F.max(HOME).alias("home_end"), F.max(AWAY).alias("away_end"))

    stint = ["game_id", "period", "side", "player_id"]
    before = Window.partitionBy(*stint).orderBy("eventnum").rowsBetween(Window.unboundedPreceding, -1)
    was_on = F.last("comes_on", ignorenulls=True).over(before)
    # Coming on takes off the score until then, going off adds it. A repeated move changes nothing.
    sign = F.when(F.col("comes_on").eqNullSafe(was_on) | F.col("comes_on").isNull(), 0).when(F.col("comes_on"), -1).otherwise(1)
    moved = _named(scores).withColumn("sign", sign)
    last_move = F.max_by("comes_on", F.when(F.col("comes_on").isNotNull(), F.col("eventnum")))
    stints = moved.groupBy(*stint).agg(
        F.sum(F.col("sign") * F.col(HOME)).alias(HOME),
        F.sum(F.col("sign") * F.col(AWAY)).alias(AWAY),
        F.coalesce(last_move, F.lit(True)).cast("int").alias("on_at_end"),
    )
    home, away = (F.col(s) + F.col("on_at_end") * F.col(f"{s}_end") for s in (HOME, AWAY))
    is_home = F.col("side") == HOME
    points = stints.join(ends, ["game_id", "period"]).select(
        "game_id", "side", "player_id", F.when(is_home, home).otherwise(away).alias("own"), F.when(is_home, away).otherwise(home).alias("other")
    )
    return (
        points.groupBy("game_id", "side", "player_id")
        .agg(F.sum("own").alias("points_for"), F.sum("other").alias("points_against"))
        .withColumn("plus_minus", F.col("points_for") - F.col("points_against"))
    )
