"""Play versions: keep the most recently delivered row of each play key.

The feed re-sends plays: exact repeats, and corrections under the same
(game_id, eventnum) with a later ``ingested_at``. The latest version of a key is the
greatest struct (ingested_at, then every output column left to right, NULL lowest,
text in binary order); ``max`` over that struct is an ordinary partially-aggregated
group-by, so one key with many versions never gathers its rows in one place.
Because "greatest" is associative and commutative, merging batches in any order,
or applying one twice, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lategame.operators.cleaning import PLAY_OUTPUT, clean_plays, clean_plays_sql

KEY = ("game_id", "eventnum")
VERSION_COLUMNS = PLAY_OUTPUT + ("ingested_at",)
VALUE_COLUMNS = tuple(c for c in PLAY_OUTPUT if c not in KEY)


def to_versions(plays: DataFrame, keep=()) -> DataFrame:
    """Raw plays with a key, as cleaned columns plus ``ingested_at`` and the columns in ``keep``."""
    return clean_plays(plays.filter(F.col("eventnum").isNotNull()), keep=("ingested_at", *keep))


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per key of ``versions`` (columns ``VERSION_COLUMNS``): its latest version."""
    return _unpacked(versions.groupBy(*KEY).agg(F.max(_packed()).alias("v")))


def merge_in_order(stored: DataFrame, incoming: DataFrame, batch: str) -> DataFrame:
    """The keyed rows ``stored`` after merging the batches of ``incoming``, in order of its column ``batch``.

    Every key goes through its batches one after the other: a batch inserts a new key, and replaces the row
    held so far when it brings a later version. Keys do not depend on each other, so all of them advance at once.
    """
    brought = incoming.groupBy(*KEY, batch).agg(F.max(_packed()).alias("v"))
    held = stored.select(*KEY, F.lit(None).cast(incoming.schema[batch].dataType).alias(batch), _packed().alias("v"))
    # What is stored has no batch, so it sorts first.
    steps = held.unionByName(brought).groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct(batch, "v"))).alias("steps"))
    nothing = F.lit(None).cast(brought.schema["v"].dataType)
    return _unpacked(steps.select(*KEY, F.aggregate("steps", nothing, lambda row, step: F.greatest(row, step["v"])).alias("v")))


def _packed() -> Column:
    """A version as one value that orders by recency."""
    return F.struct("ingested_at", *VALUE_COLUMNS)


def _unpacked(packed: DataFrame) -> DataFrame:
    return packed.select(*KEY, *[F.col(f"v.{c}").alias(c) for c in VALUE_COLUMNS], F.col("v.ingested_at").alias("ingested_at"))


def latest_play_versions(plays: DataFrame) -> DataFrame:
    """The latest version of every keyed raw play, in cleaned form."""
    return latest_versions(to_versions(plays))


def latest_play_versions_sql(where: str = "TRUE") -> str:
    """Reference SQL for ``latest_play_versions`` over the raw plays matching ``where``."""
    return f"""
SELECT {', '.join(VERSION_COLUMNS)} FROM (
  SELECT *, ROW_NUMBER() OVER (
      PARTITION BY game_id, eventnum
      ORDER BY ingested_at DESC NULLS LAST,
               {', '.join(f'{c} DESC NULLS LAST' for c in VALUE_COLUMNS)}) AS rn
  FROM ({clean_plays_sql(keep=('ingested_at',), where=f'eventnum IS NOT NULL AND {where}')}))
WHERE rn = 1
"""


# Reference SQL (DuckDB) over the raw tables.
LATEST_PLAY_VERSIONS_SQL = latest_play_versions_sql()
