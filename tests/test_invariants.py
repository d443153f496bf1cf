"""Relations that must hold between the jobs' results, and properties of their plans."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tables_support import normalise, tables_dir
from lategame import jobs
from lategame.operators import leaderboards, quality, situations
from lategame.plans import stages
from lategame.sources.tables import read_inputs

SCALES = ["odd", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
def test_decade_events_sum_to_clutch_events(spark, scale):
    d = tables_dir(scale)
    total = jobs.era_bias_summary(spark, d).agg(F.sum("clutch_events")).first()[0]
    assert total == jobs.clutch_engineering(spark, d).count()


@pytest.mark.parametrize("scale", SCALES)
def test_points_are_made_shots_threes_and_free_throws(spark, scale):
    events = jobs.event_features(spark, tables_dir(scale))
    bad = events.filter(
        F.col("points")
        != F.coalesce(F.col("fg_make") * 2, F.lit(0))
        + F.when((F.col("fg_make") == 1) & F.col("is_three"), 1).otherwise(0)
        + F.coalesce(F.col("ft_make"), F.lit(0))
    )
    assert bad.count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_composite_join_equals_direct_filter_on_unique_keys(spark, scale):
    d = tables_dir(scale)
    events = stages.build_events(read_inputs(spark, d))
    keys = events.groupBy("game_id", "eventnum").count().filter("count = 1").select("game_id", "eventnum")
    unique = events.join(keys, ["game_id", "eventnum"], "left_semi")
    joined = situations.clutch_events_joined(
        situations.clutch_plays(unique.select(*stages.PLAYS_CLEANED_COLUMNS)), unique
    )
    assert normalise(joined.collect()) == normalise(situations.clutch_events(unique).collect())


def test_rule_sweep_default_matches_decade_totals(spark):
    d = tables_dir("sf0.01")
    sweep = {r["rule"]: r for r in jobs.clutch_rule_sweep(spark, d).collect()}
    eras = jobs.era_bias_summary(spark, d).agg(F.sum("clutch_events"), F.sum("total_points")).first()
    assert (sweep["default"]["clutch_events"], sweep["default"]["total_points"]) == (eras[0], eras[1])


def test_season_points_sum_to_player_points(spark):
    d = tables_dir("odd")
    per_season = jobs.season_player_clutch_stats(spark, d).groupBy("player_id", "player_name").agg(
        F.sum("clutch_points").alias("p")
    )
    stats = jobs.player_clutch_stats(spark, d).select("player_id", "player_name", F.col("clutch_points").alias("p"))
    assert normalise(per_season.collect()) == normalise(stats.collect())


def test_game_log_rows_are_games_played(spark):
    d = tables_dir("odd")
    log = jobs.player_game_clutch_log(spark, d).groupBy("player_id", "player_name").agg(
        F.count("*").alias("g"), F.sum("points").alias("p")
    )
    stats = jobs.player_clutch_stats(spark, d).select(
        "player_id", "player_name", F.col("clutch_games_played").alias("g"), F.col("clutch_points").alias("p")
    )
    assert normalise(log.collect()) == normalise(stats.collect())


def test_quarantine_and_accepted_partition_the_input(spark):
    i = read_inputs(spark, tables_dir("odd"), full=True)
    tagged = quality.with_quarantine_reason(i.plays, i.games)
    assert tagged.count() == i.plays.count()
    assert set(r["reason"] for r in tagged.select("reason").distinct().collect()) <= set(quality.QUARANTINE_REASONS) | {None}


# ------------------------------------------------------------------ plans


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_the_batch_jobs(spark):
    d = tables_dir("sf0.001")
    for job in (jobs.event_features, jobs.player_clutch_share, jobs.era_bias_summary, jobs.clutch_rule_sweep):
        plan = _plan(job(spark, d))
        assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_registers_are_broadcast_and_the_period_filter_reaches_the_scan(spark):
    df = jobs.clutch_player_rankings(spark, tables_dir("sf0.001"))
    plan = _plan(df)
    assert plan.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in plan
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    scans = [line for line in text.getvalue().splitlines() if line.startswith("PushedFilters:")]
    assert any("EqualTo(period,4)" in line for line in scans)


def test_leaderboards_are_top_k_not_a_global_sort(spark):
    plan = _plan(leaderboards.top_scorers(jobs.clutch_player_rankings(spark, tables_dir("sf0.001"))))
    assert "TakeOrderedAndProject" in plan
