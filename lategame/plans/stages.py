"""The five stored stages and the resumable end-to-end run.

Stage         reads (under ``out_root``)              stores
-----------   -------------------------------------   -------------------------------------
data_setup    raw inputs                              events_clean, plays_cleaned
clutch_eng.   events_clean                            clutch_events
player_stats  clutch_events                           player_clutch_stats
rankings_era  player_clutch_stats, clutch_events      clutch_player_rankings, four
                                                      leaderboards, era_bias_summary
charts        clutch_events, era_bias_summary         nothing (returns the chart series)

Each stage reads what the earlier ones stored, so a stage boundary is also a lineage
cut: a lost executor costs at most the current stage's tasks. After a stage has
written all its datasets it stores a completion marker; a restarted run skips the
stages whose markers are complete and redoes the first incomplete stage and every
stage after it, each from its start (datasets are replaced, never appended to).
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from lategame.operators import cleaning, eras, features, leaderboards, margins, players, situations
from lategame.sources.tables import Inputs, read_table, write_counted

PLAYS_CLEANED_COLUMNS = cleaning.PLAY_OUTPUT + (
    "season_id",
    "game_date",
    "team_id_home",
    "team_id_away",
    "player_name_full",
)

# Stage name -> datasets it stores, in run order.
STAGES = {
    "data_setup": ("plays_cleaned", "events_clean"),
    "clutch_engineering": ("clutch_events",),
    "player_clutch_stats": ("player_clutch_stats",),
    "rankings_era_analysis": (
        "clutch_player_rankings",
        "top20_clutch_scorers",
        "top20_clutch_fg_pct",
        "high_usage_low_eff",
        "low_usage_high_eff",
        "era_bias_summary",
    ),
    "clutch_charts": (),
}
STAGE_ORDER = tuple(STAGES)
DATASETS = tuple(d for ds in STAGES.values() for d in ds)

MARKER_SCHEMA = T.StructType(
    [
        T.StructField("stage", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("dataset", T.StringType(), True),
        T.StructField("row_count", T.LongType(), True),
    ]
)
STARTED, COMPLETE = "started", "complete"


def build_events(inputs: Inputs, null_safe: bool = False, carry_margin: bool = False, keep=()) -> DataFrame:
    """Clean the raw inputs, join them and derive the event features.

    The player register is broadcast; Spark broadcasts the game register when its size in bytes
    permits, at the latest when adaptive execution has measured it.
    ``null_safe`` reads NULL texts as "no marker"; ``carry_margin`` gives plays
    without a stated margin their game's last known margin instead of a tie; ``keep``
    names raw play columns to carry along after the thirteen cleaned ones.
    """
    games = cleaning.clean_games(inputs.games)
    roster = cleaning.clean_players(inputs.players)
    if carry_margin:
        plays = margins.clean_plays_carried(inputs.plays)
    else:
        plays = cleaning.clean_plays(inputs.plays, keep=keep)
    cleaned = cleaning.attach_players(
        cleaning.attach_games(plays, games), roster
    )
    return features.event_features(cleaned, null_safe=null_safe)


# ---------------------------------------------------------------- stages


def data_setup(spark: SparkSession, inputs: Inputs, out_root: str) -> dict:
    """Stage 1: store ``events_clean`` (31 columns) and ``plays_cleaned`` (its first 18).

    The feature table is computed once; the play table is a column projection of the
    stored features, read back column-pruned. Returns the stored row counts.
    """
    counts = {"events_clean": write_counted(build_events(inputs), out_root, "events_clean")}
    events = read_table(spark, out_root, "events_clean")
    counts["plays_cleaned"] = write_counted(events.select(*PLAYS_CLEANED_COLUMNS), out_root, "plays_cleaned")
    return counts


def clutch_engineering(spark: SparkSession, out_root: str, rule=situations.DEFAULT_RULE) -> dict:
    """Stage 2: store the clutch events of the stored feature table."""
    events = read_table(spark, out_root, "events_clean")
    return {"clutch_events": write_counted(situations.clutch_events(events, rule), out_root, "clutch_events")}


def player_clutch_stats(spark: SparkSession, out_root: str) -> dict:
    """Stage 3: store per-player clutch statistics."""
    clutch = read_table(spark, out_root, "clutch_events")
    return {"player_clutch_stats": write_counted(players.player_stats(clutch), out_root, "player_clutch_stats")}


def rankings_era_analysis(spark: SparkSession, out_root: str) -> dict:
    """Stage 4: store the rankings table, the four leaderboards and the decade summary."""
    stats = read_table(spark, out_root, "player_clutch_stats")
    counts = {"clutch_player_rankings": write_counted(players.player_rankings(stats), out_root, "clutch_player_rankings")}
    rankings = read_table(spark, out_root, "clutch_player_rankings")
    boards = {
        "top20_clutch_scorers": leaderboards.top_scorers(rankings),
        "top20_clutch_fg_pct": leaderboards.top_fg_pct(rankings),
        "high_usage_low_eff": leaderboards.high_usage_low_efficiency(rankings),
        "low_usage_high_eff": leaderboards.low_usage_high_efficiency(rankings),
    }
    for name, board in boards.items():
        counts[name] = write_counted(board, out_root, name)
    clutch = read_table(spark, out_root, "clutch_events")
    counts["era_bias_summary"] = write_counted(eras.era_summary(clutch), out_root, "era_bias_summary")
    return counts


def clutch_charts(spark: SparkSession, out_root: str) -> DataFrame:
    """Stage 5: the data of the two charts, from the stored clutch events and summary."""
    clutch = read_table(spark, out_root, "clutch_events")
    summary = read_table(spark, out_root, "era_bias_summary")
    return eras.clutch_charts(
        situations.clock_split_series(situations.clock_split(clutch)), eras.era_fg_series(summary)
    )


# ---------------------------------------------------------------- markers


def _marker_path(out_root: str) -> str:
    return posixpath.join(out_root.rstrip("/"), "_stages")


def _read_markers(spark: SparkSession, out_root: str) -> list:
    try:
        return spark.read.schema(MARKER_SCHEMA).json(_marker_path(out_root)).collect()
    except AnalysisException:
        return []


def write_markers(
    spark: SparkSession, out_root: str, updates: dict[str, tuple[str, dict | None]], current: list | None = None
) -> list:
    """Set the status (and dataset counts) of the stages in ``updates`` in one write.

    The marker table holds a few rows per stage; it is updated and rewritten whole
    (``current`` are its rows as last written, read from storage when not given).
    Should the rewrite fail, no stage reads as complete and a restart redoes every
    stage, which is always safe. Returns the rows written.
    """
    rows = _read_markers(spark, out_root) if current is None else current
    kept = [tuple(r) for r in rows if r[0] not in updates]
    for stage, (status, counts) in updates.items():
        kept += [(stage, status, d, n) for d, n in (counts or {}).items()] or [(stage, status, None, None)]
    spark.createDataFrame(kept, MARKER_SCHEMA).coalesce(1).write.mode("overwrite").json(_marker_path(out_root))
    return kept


def write_marker(spark: SparkSession, out_root: str, stage: str, status: str, counts=None) -> None:
    """Record one stage as started or complete (with its datasets' row counts)."""
    write_markers(spark, out_root, {stage: (status, counts)})


def read_marker(spark: SparkSession, out_root: str, stage: str, rows: list | None = None) -> dict | None:
    """The stored counts of a complete stage, or None when it is missing or unfinished."""
    mine = [r for r in (_read_markers(spark, out_root) if rows is None else rows) if r[0] == stage]
    if not mine or any(r[1] != COMPLETE for r in mine):
        return None
    return {r[2]: r[3] for r in mine if r[2] is not None}


# ---------------------------------------------------------------- runs


@dataclass
class RunResult:
    """Outcome of an end-to-end run: dataset row counts and the chart series."""

    manifest: DataFrame
    charts: DataFrame
    ran: tuple[str, ...]


def run_stage(spark: SparkSession, stage: str, inputs: Inputs, out_root: str) -> dict:
    """Run one stage; returns the row counts of the datasets it stored."""
    if stage == "data_setup":
        return data_setup(spark, inputs, out_root)
    if stage == "clutch_engineering":
        return clutch_engineering(spark, out_root)
    if stage == "player_clutch_stats":
        return player_clutch_stats(spark, out_root)
    if stage == "rankings_era_analysis":
        return rankings_era_analysis(spark, out_root)
    if stage == "clutch_charts":
        return {}
    raise ValueError(f"unknown stage {stage}")


def run_all(
    spark: SparkSession,
    inputs: Inputs,
    out_root: str,
    resume: bool = False,
    stop_after: str | None = None,
) -> RunResult:
    """Run the five stages in order, storing the ten datasets under ``out_root``.

    A failing stage raises, so no later stage starts. With ``resume=True`` the run
    starts at the first stage without a complete marker; that stage and all later ones
    are redone. ``stop_after`` ends the run after the named stage.
    """
    first = 0
    markers = [tuple(r) for r in _read_markers(spark, out_root)]
    if resume:
        while first < len(STAGE_ORDER) - 1 and read_marker(spark, out_root, STAGE_ORDER[first], markers) is not None:
            first += 1
    # Every stage that will be redone and still reads as complete is marked unfinished
    # before any data moves; a stage without a complete marker needs no such write.
    redo = {s: (STARTED, None) for s in STAGE_ORDER[first:] if read_marker(spark, out_root, s, markers) is not None}
    if redo:
        markers = write_markers(spark, out_root, redo, markers)
    ran = []
    counts: dict[str, int] = {}
    for stage in STAGE_ORDER[:first]:
        counts.update(read_marker(spark, out_root, stage, markers))
    for stage in STAGE_ORDER[first:]:
        stage_counts = run_stage(spark, stage, inputs, out_root)
        markers = write_markers(spark, out_root, {stage: (COMPLETE, stage_counts)}, markers)
        counts.update(stage_counts)
        ran.append(stage)
        if stage == stop_after:
            break
    manifest = spark.createDataFrame(
        [(d, counts.get(d)) for d in DATASETS if d in counts],
        "dataset string, row_count bigint",
    )
    charts = clutch_charts(spark, out_root) if "era_bias_summary" in counts else None
    return RunResult(manifest=manifest, charts=charts, ran=tuple(ran))


def run_through(spark: SparkSession, inputs: Inputs, out_root: str, last: str) -> None:
    """Run stages from the first through ``last`` (no markers: a plain batch run)."""
    for stage in STAGE_ORDER[: STAGE_ORDER.index(last) + 1]:
        run_stage(spark, stage, inputs, out_root)


# Reference SQL (DuckDB): the manifest of a complete run over the raw tables.
_MANIFEST_SOURCES = {
    "plays_cleaned": features.EVENT_FEATURES_SQL,
    "events_clean": features.EVENT_FEATURES_SQL,
    "clutch_events": situations.CLUTCH_EVENTS_SQL,
    "player_clutch_stats": players.PLAYER_CLUTCH_STATS_SQL,
    "clutch_player_rankings": players.CLUTCH_PLAYER_RANKINGS_SQL,
    "top20_clutch_scorers": leaderboards.TOP20_CLUTCH_SCORERS_SQL,
    "top20_clutch_fg_pct": leaderboards.TOP20_CLUTCH_FG_PCT_SQL,
    "high_usage_low_eff": leaderboards.HIGH_USAGE_LOW_EFF_SQL,
    "low_usage_high_eff": leaderboards.LOW_USAGE_HIGH_EFF_SQL,
    "era_bias_summary": eras.ERA_BIAS_SUMMARY_SQL,
}
MANIFEST_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS dataset, CAST(COUNT(*) AS BIGINT) AS row_count FROM ({sql})"
    for name, sql in _MANIFEST_SOURCES.items()
)
