"""Per-play shot, free-throw, points and counter flags.

Text flags match lower-cased markers in either description in three-valued logic
(see ``lategame.functions.mentions``); type flags test ``eventmsgtype``. The flags are
then summed per player or decade, so a NULL flag stays NULL rather than 0: a group of
only NULLs sums to NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lategame.functions import mentions
from lategame.operators.cleaning import PLAYS_CLEANED_SQL

# Event types that drive the flags.
MADE_SHOT, MISSED_SHOT, FREE_THROW, TURNOVER, FOUL = 1, 2, 3, 5, 6

# Lower-case markers searched in the play texts. The assist marker keeps its leading
# space so that it matches "(Name 3 AST)" but not words that merely end in "ast".
MISS, THREE, REBOUND, ASSIST, STEAL, BLOCK = "miss", "3pt", "rebound", " ast", "steal", "block"

FEATURE_COLUMNS = (
    "is_miss",
    "is_three",
    "fg_make",
    "fg_miss",
    "ft_make",
    "ft_miss",
    "points",
    "rebound",
    "assist",
    "steal",
    "block",
    "turnover",
    "foul",
)


def event_features(plays: DataFrame, null_safe: bool = False) -> DataFrame:
    """Add the thirteen feature columns to cleaned plays.

    ``null_safe=True`` reads a NULL description as "no marker", so every text flag is
    TRUE or FALSE and a made free throw with one empty side scores its point.
    """
    def has(marker):
        return mentions(marker, "homedescription", "visitordescription", null_safe=null_safe)

    kind = F.col("eventmsgtype")
    is_miss, is_three = F.col("is_miss"), F.col("is_three")
    stage1 = plays.withColumns({"is_miss": has(MISS), "is_three": has(THREE)})
    stage2 = stage1.withColumns(
        {
            "fg_make": (kind == MADE_SHOT).cast("int"),
            "fg_miss": (kind == MISSED_SHOT).cast("int"),
            "ft_make": ((kind == FREE_THROW) & ~is_miss).cast("int"),
            "ft_miss": ((kind == FREE_THROW) & is_miss).cast("int"),
        }
    )
    return stage2.withColumns(
        {
            "points": F.when(F.col("fg_make") == 1, F.when(is_three, 3).otherwise(2))
            .when(F.col("ft_make") == 1, 1)
            .otherwise(0)
            .cast("int"),
            "rebound": has(REBOUND).cast("int"),
            "assist": has(ASSIST).cast("int"),
            "steal": has(STEAL).cast("int"),
            "block": has(BLOCK).cast("int"),
            "turnover": (kind == TURNOVER).cast("int"),
            "foul": (kind == FOUL).cast("int"),
        }
    )


def _has_sql(marker: str, null_safe: bool = False) -> str:
    if null_safe:
        return (
            f"(COALESCE(contains(lower(homedescription), '{marker}'), FALSE) "
            f"OR COALESCE(contains(lower(visitordescription), '{marker}'), FALSE))"
        )
    return f"(contains(lower(homedescription), '{marker}') OR contains(lower(visitordescription), '{marker}'))"


def event_features_sql(source_sql: str, null_safe: bool = False) -> str:
    """Reference SQL (DuckDB) adding the feature columns to the rows of ``source_sql``."""
    return f"""
SELECT *,
       CAST(CASE WHEN fg_make = 1 THEN CASE WHEN is_three THEN 3 ELSE 2 END
                 WHEN ft_make = 1 THEN 1 ELSE 0 END AS INTEGER) AS points,
       CAST({_has_sql(REBOUND, null_safe)} AS INTEGER) AS rebound,
       CAST({_has_sql(ASSIST, null_safe)} AS INTEGER) AS assist,
       CAST({_has_sql(STEAL, null_safe)} AS INTEGER) AS steal,
       CAST({_has_sql(BLOCK, null_safe)} AS INTEGER) AS block,
       CAST(eventmsgtype = {TURNOVER} AS INTEGER) AS turnover,
       CAST(eventmsgtype = {FOUL} AS INTEGER) AS foul
FROM (
  SELECT *,
         CAST(eventmsgtype = {MADE_SHOT} AS INTEGER) AS fg_make,
         CAST(eventmsgtype = {MISSED_SHOT} AS INTEGER) AS fg_miss,
         CAST(eventmsgtype = {FREE_THROW} AND NOT is_miss AS INTEGER) AS ft_make,
         CAST(eventmsgtype = {FREE_THROW} AND is_miss AS INTEGER) AS ft_miss
  FROM (SELECT *, {_has_sql(MISS, null_safe)} AS is_miss, {_has_sql(THREE, null_safe)} AS is_three
        FROM ({source_sql}))
)
"""


# Reference SQL (DuckDB) of the feature table over the raw tables.
EVENT_FEATURES_SQL = event_features_sql(PLAYS_CLEANED_SQL)
NULL_SAFE_EVENT_FEATURES_SQL = event_features_sql(PLAYS_CLEANED_SQL, null_safe=True)
