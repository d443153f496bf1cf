"""How the lead moved in each game: changes, ties, largest leads, runs and comebacks.

A stretch of margins is summed up in a small record, and the records of two stretches that follow
each other merge into that of both. So a game is worked off in chunks of play numbers, each in
its own task, and only the chunks' records are put in order per game. Leads, ties and runs that cross a
chunk border come out right, whatever the size of the chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lategame.functions import known_margin

# Play numbers per chunk.
CHUNK = 1024
POSITION = ("game_id", "period", "eventnum")


def _sign(number: Column) -> Column:
    return F.signum(number).cast("int")


def _record(margin: Column) -> Column:
    """A stretch of a single margin."""
    lead, none = _sign(margin), F.lit(0)
    still = F.struct(*[F.lit(0).cast("bigint").alias(c) for c in ("opening", "closing", "longest")], F.lit(False).alias("turned"))
    return F.struct(
        margin.alias("first"), margin.alias("last"), lead.alias("first_lead"), lead.alias("last_lead"),
        none.alias("changes"), none.alias("ties"), margin.alias("high"), margin.alias("low"), still.alias("runs"),
    )


def _joined_runs(a: Column, b: Column) -> Column:
    """Movements of two stretches in a row; ``opening`` and ``closing`` are the outer ones, signed."""
    on = F.signum(a["closing"]) * F.signum(b["opening"]) >= 0  # the margin moves on the same way, or stands
    through = a["closing"] + b["opening"]
    return F.struct(
        F.when(on & ~a["turned"], through).otherwise(a["opening"]).alias("opening"),
        F.when(on & ~b["turned"], through).otherwise(b["closing"]).alias("closing"),
        F.greatest(a["longest"], b["longest"], F.when(on, F.abs(through)).otherwise(0)).alias("longest"),
        (a["turned"] | b["turned"] | ~on).alias("turned"),
    )


def merge_records(a: Column, b: Column) -> Column:
    """The record of stretch ``a`` followed by stretch ``b``."""
    step = b["first"].cast("bigint") - a["last"]
    between = F.struct(step.alias("opening"), step.alias("closing"), F.abs(step).alias("longest"), F.lit(False).alias("turned"))
    # Bound to a name by ``transform``, so that the first half is not worked out again for each field.
    half = F.transform(F.array(_joined_runs(a["runs"], between)), lambda runs: _joined_runs(runs, b["runs"]))
    changed = (a["last_lead"] * b["first_lead"] < 0).cast("int")
    tied = ((b["first"] == 0) & (a["last"] != 0)).cast("int")
    return F.struct(
        a["first"].alias("first"),
        b["last"].alias("last"),
        F.when(a["first_lead"] == 0, b["first_lead"]).otherwise(a["first_lead"]).alias("first_lead"),
        F.when(b["last_lead"] == 0, a["last_lead"]).otherwise(b["last_lead"]).alias("last_lead"),
        (a["changes"] + b["changes"] + changed).alias("changes"),
        (a["ties"] + b["ties"] + tied).alias("ties"),
        F.greatest(a["high"], b["high"]).alias("high"),
        F.least(a["low"], b["low"]).alias("low"),
        half[0].alias("runs"),
    )


def game_flow_summary(plays: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """One row per game with a known margin; the margin is 0 before the first one.

    Positions are ordered by (period, eventnum). Where rows of one disagree, the largest margin
    counts, so neither repeats nor the order of arrival matter.
    """
    positions = (
        plays.select(*POSITION, known_margin("scoremargin").alias("margin"))
        .where("margin IS NOT NULL AND period IS NOT NULL AND eventnum IS NOT NULL")
        .groupBy(*POSITION)
        .agg(F.max("margin").alias("margin"))
        .withColumn("chunk", F.floor(F.col("eventnum") / chunk))
    )
    ordered = F.sort_array(F.collect_list(F.struct("eventnum", "margin")))
    stretches = positions.groupBy("game_id", "period", "chunk").agg(ordered.alias("at")).select(
        "game_id",
        "period",
        "chunk",
        F.reduce(
            F.slice("at", F.lit(2), F.size("at")), _record(F.col("at")[0]["margin"]), lambda done, p: merge_records(done, _record(p["margin"]))
        ).alias("record"),
    )
    start = _record(F.lit(0))
    games = stretches.groupBy("game_id").agg(F.sort_array(F.collect_list(F.struct("period", "chunk", "record"))).alias("parts"))
    whole = games.select("game_id", F.reduce("parts", start, lambda done, p: merge_records(done, p["record"])).alias("r"))
    behind = F.when(F.col("r.last") > 0, -F.col("r.low")).when(F.col("r.last") < 0, F.col("r.high"))
    return whole.select(
        "game_id",
        F.col("r.changes").cast("bigint").alias("lead_changes"),
        F.col("r.ties").cast("bigint").alias("ties"),
        F.col("r.high").alias("largest_home_lead"),
        (-F.col("r.low")).alias("largest_away_lead"),
        F.col("r.runs.longest").try_cast("int").alias("longest_run"),
        behind.alias("comeback"),
    )


# Reference SQL (DuckDB) over the raw tables: window functions over each whole game.
GAME_FLOW_SUMMARY_SQL = r"""
WITH known AS (
  SELECT game_id, period, eventnum,
         CASE WHEN scoremargin = 'TIE' THEN 0
              WHEN regexp_full_match(scoremargin, '-?[0-9]+') THEN TRY_CAST(scoremargin AS INTEGER) END AS m
  FROM play_by_play WHERE period IS NOT NULL AND eventnum IS NOT NULL),
places AS (SELECT game_id, period, eventnum, MAX(m) AS m FROM known WHERE m IS NOT NULL GROUP BY ALL),
steps AS (
  SELECT *, COALESCE(LAG(m) OVER w, 0) AS before,
         LAG(CASE WHEN m <> 0 THEN sign(m) END IGNORE NULLS) OVER w AS led
  FROM places WINDOW w AS (PARTITION BY game_id ORDER BY period, eventnum)),
moves AS (
  SELECT *, COALESCE(sign(m - before) <> LAG(sign(m - before)) OVER w, TRUE) AS turn
  FROM steps WHERE m <> before WINDOW w AS (PARTITION BY game_id ORDER BY period, eventnum)),
runs AS (SELECT *, SUM(CAST(turn AS INTEGER)) OVER (PARTITION BY game_id ORDER BY period, eventnum) AS run FROM moves),
longest AS (SELECT game_id, MAX(points) AS longest_run
            FROM (SELECT game_id, run, ABS(SUM(m - before)) AS points FROM runs GROUP BY ALL) GROUP BY 1),
games AS (
  SELECT game_id, COUNT(*) FILTER (m <> 0 AND sign(m) <> led) AS lead_changes,
         COUNT(*) FILTER (m = 0 AND before <> 0) AS ties,
         greatest(MAX(m), 0) AS high, greatest(MAX(-m), 0) AS low, arg_max(m, (period, eventnum)) AS last
  FROM steps GROUP BY 1)
SELECT game_id, lead_changes, ties, CAST(high AS INTEGER) AS largest_home_lead, CAST(low AS INTEGER) AS largest_away_lead,
       CAST(COALESCE(longest_run, 0) AS INTEGER) AS longest_run,
       CAST(CASE WHEN last > 0 THEN low WHEN last < 0 THEN high END AS INTEGER) AS comeback
FROM games LEFT JOIN longest USING (game_id)
"""
