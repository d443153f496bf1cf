"""Incremental refreshes equal full recomputation, whatever the order of the loads."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tables_support import assert_same_rows, normalise, tables_dir
from lategame import jobs
from lategame.plans.refresh import CORRECTED_RANKINGS_SQL, KeyedPlayTable, NightlyRankings, PlayerStatsStore
from lategame.sources.tables import Inputs, read_inputs, read_partitioned, write_batch

SCALE = "odd"


def _root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_player_stats_refresh_equals_full_recomputation(spark):
    i = read_inputs(spark, tables_dir(SCALE), full=True)
    cut = i.plays.agg(F.median(F.unix_micros("ingested_at"))).first()[0]
    early = F.unix_micros("ingested_at") < F.lit(cut)
    store = PlayerStatsStore(spark, _root())
    store.load(Inputs(i.plays.filter(early), i.games, i.players), "first")
    refreshed = store.refresh(Inputs(i.plays.filter(~early), i.games, i.players), "second")
    assert normalise(refreshed.collect()) == normalise(jobs.player_clutch_stats(spark, tables_dir(SCALE)).collect())


def test_keyed_merge_in_any_order_and_twice_equals_latest_versions(spark):
    plays = read_inputs(spark, tables_dir(SCALE), full=True).plays.filter(F.col("eventnum").isNotNull())
    parts = plays.randomSplit([1.0, 1.0, 1.0], seed=3)
    root = _root()
    table = KeyedPlayTable(spark, root)
    for part in (parts[2], parts[0], parts[1], parts[0]):
        table.merge(part)
    want = normalise(jobs.latest_play_versions(spark, tables_dir(SCALE)).collect())
    assert normalise(table.table().collect()) == want
    # A new handle on the same folder finds the stored rows again.
    assert normalise(KeyedPlayTable(spark, root).table().collect()) == want


def test_waiting_batches_merge_at_once_as_one_after_the_other(spark):
    plays = read_inputs(spark, tables_dir(SCALE), full=True).plays.filter(F.col("eventnum").isNotNull())
    batches = plays.withColumn("part", F.pmod(F.xxhash64("ingested_at"), F.lit(40)))
    root = _root()
    table = KeyedPlayTable(spark, root)
    table.merge_batches(batches.where("part >= 20"), "part")
    table.merge_batches(batches.where("part < 30"), "part")  # ten of them again
    assert normalise(table.table().collect()) == normalise(jobs.latest_play_versions(spark, tables_dir(SCALE)).collect())


def _folders(root):
    """When the files of each stored partition were written."""
    return {d: max(os.path.getmtime(os.path.join(root, d, f)) for f in os.listdir(os.path.join(root, d))) for d in os.listdir(root) if "=" in d}


def test_keyed_merge_rewrites_only_touched_partitions(spark):
    plays = read_inputs(spark, tables_dir(SCALE), full=True).plays.filter(F.col("eventnum").isNotNull())
    one_game = plays.select("game_id").first()["game_id"]
    root = _root()
    table = KeyedPlayTable(spark, root)
    table.merge(plays)
    before = _folders(root)
    table.merge(plays.filter(F.col("game_id") == one_game))
    assert {d for d, at in _folders(root).items() if at != before.get(d)} == {f"games=g{one_game[:8]}"}


def test_a_reopened_store_continues_from_its_committed_state(spark):
    i = read_inputs(spark, tables_dir(SCALE), full=True)
    cut = i.plays.agg(F.median(F.unix_micros("ingested_at"))).first()[0]
    early = F.unix_micros("ingested_at") < F.lit(cut)
    root = _root()
    PlayerStatsStore(spark, root).load(Inputs(i.plays.filter(early), i.games, i.players), "first")
    refreshed = PlayerStatsStore(spark, root).refresh(Inputs(i.plays.filter(~early), i.games, i.players), "second")
    assert normalise(refreshed.collect()) == normalise(jobs.player_clutch_stats(spark, tables_dir(SCALE)).collect())


def test_applying_a_load_twice_changes_nothing(spark):
    i = read_inputs(spark, tables_dir(SCALE), full=True)
    cut = i.plays.agg(F.median(F.unix_micros("ingested_at"))).first()[0]
    early = F.unix_micros("ingested_at") < F.lit(cut)
    store = PlayerStatsStore(spark, _root())
    store.load(Inputs(i.plays.filter(early), i.games, i.players), load_id="a")
    store.refresh(Inputs(i.plays.filter(~early), i.games, i.players), load_id="b")
    again = store.refresh(Inputs(i.plays.filter(~early), i.games, i.players), load_id="b")
    assert normalise(again.collect()) == normalise(jobs.player_clutch_stats(spark, tables_dir(SCALE)).collect())


def test_three_increments_add_up_and_a_corrected_load_replaces_its_rows(spark):
    i = read_inputs(spark, tables_dir(SCALE), full=True)
    part = F.pmod(F.xxhash64("game_id", "eventnum"), F.lit(3))
    store = PlayerStatsStore(spark, _root())
    # The second load first arrives with everything, then corrected to its own third.
    loads = {"a": i.plays.filter(part == 0), "b": i.plays, "c": i.plays.filter(part == 2)}
    for name, plays in loads.items():
        store.refresh(Inputs(plays, i.games, i.players), name)
    corrected = store.refresh(Inputs(i.plays.filter(part == 1), i.games, i.players), "b")
    assert normalise(corrected.collect()) == normalise(jobs.player_clutch_stats(spark, tables_dir(SCALE)).collect())


def test_files_of_a_merge_follow_the_partitions_not_the_tasks(spark):
    plays = read_inputs(spark, tables_dir(SCALE), full=True).plays.filter(F.col("eventnum").isNotNull())
    root = _root()
    KeyedPlayTable(spark, root).merge(plays.repartition(32))
    files = [f for _, _, names in os.walk(root) for f in names if f.endswith(".parquet")]
    assert len(files) <= 2 * len(_folders(root))


def test_a_batch_stored_again_empty_leaves_nothing(spark):
    root = _root()
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "game_id string, n int")
    assert read_partitioned(spark, os.path.join(root, "missing"), rows.schema).count() == 0
    write_batch(rows, root, "2024-01-05 10:00/x=1")
    write_batch(rows.limit(1), root, 7)
    assert read_partitioned(spark, root, rows.schema).count() == 3
    write_batch(rows.limit(0), root, "2024-01-05 10:00/x=1")
    assert [tuple(r) for r in read_partitioned(spark, root, rows.schema).collect()] == [("a", 1, "7")]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_nightly_rankings_follow_corrections_in_any_order_and_twice(spark, scale):
    i = read_inputs(spark, tables_dir(scale), full=True)
    nightly = NightlyRankings(spark, _root())
    for k in (1, 0, 2, 0):
        part = i.plays.where(F.pmod(F.xxhash64("game_id", "eventnum", "ingested_at"), F.lit(3)) == k)
        rankings = nightly.run(Inputs(part, i.games, i.players), k)
    assert_same_rows(rankings, CORRECTED_RANKINGS_SQL, scale)
    rejected = read_partitioned(spark, nightly.rejected_path, jobs.quarantine_bad_plays(spark, tables_dir(scale)).schema)
    assert normalise(rejected.drop("batch").collect()) == normalise(jobs.quarantine_bad_plays(spark, tables_dir(scale)).collect())


def test_nightly_parts_follow_the_seasons_not_the_games(spark):
    i = read_inputs(spark, tables_dir("sf0.001"), full=True)
    # The same plays again under made-up game numbers, hundreds apart.
    numbers = F.explode(F.array(*[F.lit(f"{n:05d}") for n in (1, 201, 401)]))
    plays, games = (df.withColumn("n", numbers).withColumn("game_id", F.concat(F.substring("game_id", 1, 5), "n")).drop("n") for df in (i.plays, i.games))
    root = _root()
    NightlyRankings(spark, root).run(Inputs(plays, games, i.players), 1)
    seasons = {r[0] for r in plays.select(F.substring("game_id", 1, 5)).distinct().collect()}
    for table in ("plays", "player_games"):
        assert {d for d in _folders(os.path.join(root, table))} <= {f"games=g{s}" for s in seasons}


def test_a_correction_takes_a_players_only_late_play_back(spark):
    """Made up: one late basket, whose correction moves it to the first period."""
    i = read_inputs(spark, tables_dir("sf0.001"), full=True)
    game, player = i.games.first()["game_id"], i.players.where("display_first_last IS NOT NULL").first()["person_id"]

    def play(period, day):
        known = {"game_id": game, "eventnum": 7, "eventmsgtype": 1, "period": period, "pctimestring": "0:30", "scoremargin": "2",
                 "person1type": 4, "player1_id": player, "homedescription": "Layup", "visitordescription": "", "ingested_at": dt.datetime(2024, 1, day)}
        return Inputs(spark.createDataFrame([tuple(known.get(f.name) for f in i.plays.schema)], i.plays.schema), i.games, i.players)

    nightly = NightlyRankings(spark, _root())
    assert [r["clutch_points"] for r in nightly.run(play(4, 1), 1).collect()] == [2]
    assert nightly.run(play(1, 2), 2).count() == 0
    assert nightly.run(play(4, 1), 3).count() == 0
