"""Approximate aggregates for very large histories.

Distinct counts use mergeable sketches instead of exact distinct aggregation, which
needs a shuffle of every distinct (group, value) pair: HyperLogLog++
(``approx_count_distinct``) per decade, and DataSketches HLL sketches per player,
which stay exact for small counts (the sketch holds the items themselves until it
fills) and can be stored and unioned across loads. Quantiles use Spark's
Greenwald-Khanna summary (``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lategame.operators.eras import with_era

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_unique_players_by_era(clutch: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per decade: estimated distinct actors and games (relative error about ``rsd``)."""
    return with_era(clutch).groupBy("era").agg(
        F.approx_count_distinct("player_id", rsd).alias("approx_players"),
        F.approx_count_distinct("game_id", rsd).alias("approx_games"),
    )


def approx_player_games_played(clutch: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per named player: an HLL-sketch estimate of the number of games with a clutch play.

    ``lg_k = 12`` gives a relative standard error of about 1.6%; below the sketch's
    list-mode capacity the estimate equals the exact count.
    """
    return (
        clutch.filter(F.col("player_id").isNotNull() & F.col("player_name").isNotNull())
        .groupBy("player_id", "player_name")
        .agg(F.hll_sketch_agg("game_id", lg_k).alias("sketch"))
        .select("player_id", "player_name", F.hll_sketch_estimate("sketch").alias("approx_games"))
    )


def approx_points_per_poss_quantiles(
    rankings: DataFrame, min_possessions: int = 20, quantiles=QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of points per possession over qualifying named players.

    The rank error is at most ``n / accuracy``. Every quantile gets a row; its value is
    NULL when no player qualifies.
    """
    values = rankings.filter(
        (F.col("clutch_possessions_used") >= min_possessions) & F.col("points_per_poss").isNotNull()
    ).agg(F.percentile_approx("points_per_poss", list(quantiles), accuracy).alias("values"))
    return values.select(
        F.posexplode(F.array(*[F.lit(float(q)) for q in quantiles])).alias("i", "q"), "values"
    ).select("q", F.col("values")[F.col("i")].alias("value"))


def heavy_hitters(clutch: DataFrame, share: float = 0.01) -> DataFrame:
    """Actor ids holding at least ``share`` of all clutch points, with their points.

    The per-id totals are an ordinary partial aggregation (memory bounded by the ids
    seen per task, spilling beyond it); the grand total is a scalar subquery, so no
    table is joined to every row.
    """
    actors = clutch.filter(F.col("player_id").isNotNull())
    per_id = actors.groupBy("player_id").agg(F.sum("points").alias("approx_points"))
    total = actors.agg(F.sum("points")).scalar()
    return per_id.filter((total > 0) & (F.col("approx_points") >= F.lit(share) * total))
