"""Streaming jobs over a feed of arrival-ordered files equal the batch jobs.

Each test splits a table set's plays into files by arrival time, streams them one
file per micro-batch, and compares the final state with the batch result. The
restart tests stream part of the feed, add the rest, and run the same query again on
the same checkpoint.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tables_support import assert_same_rows, normalise, tables_dir
from lategame import jobs
from lategame.sources import schemas
from lategame.sources.tables import read_inputs, read_partitioned, table_path, write_batch
from lategame.streaming import running

SCALE = "odd"


def _feed(spark, files=4):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    plays = spark.read.parquet(table_path(tables_dir(SCALE), "play_by_play"))
    parts = plays.repartitionByRange(files, "ingested_at")
    stage = os.path.join(root, "all")
    parts.write.parquet(stage)
    return root, stage


def _split_feed(spark, files=4):
    """Two folders: the full feed, and a folder to receive it file by file."""
    root, stage = _feed(spark, files)
    names = sorted(n for n in os.listdir(stage) if n.endswith(".parquet"))
    return root, stage, names


def _out():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def feed(spark):
    return _feed(spark)[1]


@pytest.fixture(scope="module")
def registers(spark):
    i = read_inputs(spark, tables_dir(SCALE))
    return i.games, i.players


def _same(a, b):
    assert a.columns == b.columns
    assert normalise(a.collect()) == normalise(b.collect())


def test_clutch_events_stream_equals_batch(spark, feed, registers):
    got = running.run_clutch_events(spark, feed, *registers, _out(), max_files_per_trigger=1)
    _same(got, jobs.clutch_engineering(spark, tables_dir(SCALE)))


def test_player_totals_stream_equals_batch(spark, feed, registers):
    got = running.run_player_totals(spark, feed, *registers, _out(), max_files_per_trigger=1)
    _same(got, jobs.player_clutch_stats(spark, tables_dir(SCALE)))


def test_era_summary_stream_equals_batch(spark, feed, registers):
    got = running.run_era_summary(spark, feed, *registers, _out(), max_files_per_trigger=1)
    _same(got, jobs.era_bias_summary(spark, tables_dir(SCALE)))


def test_dedup_stream_equals_distinct_rows(spark, feed):
    got = running.run_dedup_plays(spark, feed, _out(), max_files_per_trigger=1)
    raw = spark.read.parquet(table_path(tables_dir(SCALE), "play_by_play"))
    assert got.count() == raw.distinct().count()
    _same(got, raw.distinct())


def test_dedup_stream_files_follow_the_plays_not_their_days(spark, feed):
    out = _out()
    days = running.run_dedup_plays(spark, feed, out, max_files_per_trigger=1).select(F.to_date("ingested_at")).distinct().count()
    folders = os.path.join(out, "plays_distinct")
    spans = [d for d in os.listdir(folders) if "=" in d]
    files = [f for d in spans for f in os.listdir(os.path.join(folders, d)) if f.endswith(".parquet")]
    # A span that two of the four batches share has a file of each.
    assert len(spans) <= days and len(files) <= len(spans) + 3


def test_hourly_counts_stream(spark, feed):
    got = running.run_ingest_hourly_counts(spark, feed, _out(), max_files_per_trigger=1)
    assert_same_rows(got, running.INGEST_HOURLY_COUNTS_SQL, SCALE)


def test_late_plays_stream(spark, feed):
    got = running.run_late_plays_by_game(spark, feed, _out(), max_files_per_trigger=1)
    assert_same_rows(got, running.LATE_PLAYS_BY_GAME_SQL, SCALE)


def test_game_last_margin_stream(spark, feed):
    got = running.run_game_last_margin(spark, feed, _out(), max_files_per_trigger=1)
    assert_same_rows(got, running.GAME_LAST_MARGIN_SQL, SCALE)


def test_outages_stream(spark, feed):
    got = running.run_feed_outages(spark, feed, _out(), max_files_per_trigger=1)
    assert_same_rows(got, running.FEED_OUTAGES_SQL, SCALE)


def _clock_feed(spark, batches):
    """Made-up plays of one game, a file per batch, written one after the other."""
    folder = _out()
    for wall_clocks in batches:
        plays = spark.createDataFrame([("g", clock) for clock in wall_clocks], "game_id string, wctimestring string")
        empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.PLAY_BY_PLAY if f.name not in plays.columns]
        plays.select("*", *empty).coalesce(1).write.mode("append").parquet(folder)
    return folder


def _window_counts(spark, folder):
    games = spark.createDataFrame([("g", "2020-01-05")], "game_id string, game_date string").withColumn("game_date", F.to_date("game_date"))
    rows = running.run_event_time_counts(spark, folder, games, _out(), max_files_per_trigger=1).collect()
    return {(r["window_start"].hour, r["plays"]) for r in rows}


def test_event_time_counts_every_play_that_is_not_late(spark):
    folder = _clock_feed(spark, [["7:05 PM", "7:50 PM"], ["7:55 PM", "8:10 PM", "9:30 PM"], ["10:15 PM"]])
    assert _window_counts(spark, folder) == _window_counts(spark, folder) == {(19, 3), (20, 1), (21, 1), (22, 1)}


def test_event_time_counts_leave_out_plays_of_closed_windows(spark):
    # A batch is held against the watermark that the one before it started with.
    folder = _clock_feed(spark, [["1:05 PM"], ["9:30 PM"], ["9:40 PM"], ["9:45 PM", "1:10 PM"]])
    assert _window_counts(spark, folder) == {(13, 1), (21, 3)}


def test_event_time_counts_keep_their_state_in_few_partitions(spark):
    folder = _clock_feed(spark, [["7:05 PM", "8:10 PM"]])
    games = spark.createDataFrame([("g", "2020-01-05")], "game_id string, game_date string").withColumn("game_date", F.to_date("game_date"))
    out, key = _out(), "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, "50")
    try:
        assert running.run_event_time_counts(spark, folder, games, out).count() == 2
        assert spark.conf.get(key) == "50"
    finally:
        spark.conf.set(key, before)
    state = os.listdir(os.path.join(out, "checkpoint", "state", "0"))
    assert 1 < sum(p.isdigit() for p in state) <= 32


def _restart(spark, run):
    """Stream half the feed, then the rest on the same output folder; return the result."""
    root, stage, names = _split_feed(spark)
    arriving = os.path.join(root, "arriving")
    os.makedirs(arriving)
    out = _out()
    for name in names[:2]:
        os.link(os.path.join(stage, name), os.path.join(arriving, name))
    run(arriving, out)
    for name in names[2:]:
        os.link(os.path.join(stage, name), os.path.join(arriving, name))
    return run(arriving, out)


def test_clutch_events_stream_restart_neither_loses_nor_repeats(spark, registers):
    got = _restart(spark, lambda src, out: running.run_clutch_events(spark, src, *registers, out, 1))
    _same(got, jobs.clutch_engineering(spark, tables_dir(SCALE)))


def test_player_totals_stream_restart(spark, registers):
    got = _restart(spark, lambda src, out: running.run_player_totals(spark, src, *registers, out, 1))
    _same(got, jobs.player_clutch_stats(spark, tables_dir(SCALE)))


def test_dedup_stream_restart(spark):
    got = _restart(spark, lambda src, out: running.run_dedup_plays(spark, src, out, 1))
    raw = spark.read.parquet(table_path(tables_dir(SCALE), "play_by_play"))
    assert got.count() == raw.distinct().count()


def test_event_time_rolls_past_midnight_to_the_next_day(spark):
    df = spark.createDataFrame(
        [("2020-01-05", "11:58 PM"), ("2020-01-05", "12:03 AM"), ("2020-01-05", " 7:30 pm"), ("2020-01-05", "bad")],
        "game_date string, wctimestring string",
    ).withColumn("game_date", F.to_date("game_date"))
    got = [r[0] for r in df.select(running.event_time().cast("string")).collect()]
    assert got == ["2020-01-05 23:58:00", "2020-01-06 00:03:00", "2020-01-05 19:30:00", None]


def test_outages_stream_restart_with_late_rows(spark):
    got = _restart(spark, lambda src, out: running.run_feed_outages(spark, src, out, 1))
    assert_same_rows(got, running.FEED_OUTAGES_SQL, SCALE)


def test_a_late_row_splits_or_ends_an_outage(spark):
    """Made-up arrivals at given minutes; the late ones fall into the silence between 0 and 60."""

    def outages(*batches):
        root = _out()
        for k, minutes in enumerate(batches):
            plays = spark.createDataFrame([("g", 60 * m) for m in minutes], "game_id string, s long")
            plays = plays.select("game_id", F.timestamp_seconds("s").alias("ingested_at"))
            write_batch(running.spell_partials(plays), root, k)
        found = running.outages_from_partials(read_partitioned(spark, root, running.SPELL_PARTIAL))
        start, end = F.unix_seconds("outage_start") / 60, F.unix_seconds("outage_end") / 60
        return sorted(tuple(r) for r in found.select(start, end, "outage_seconds", "plays_after").collect())

    assert outages([0, 60, 61]) == [(0, 60, 3600, 2)]
    assert outages([0, 60, 61], [30]) == [(0, 30, 1800, 1), (30, 60, 1800, 2)]
    assert outages([0, 60, 61], [20, 40]) == []
    assert outages([0, 60, 61], [20]) == [(20, 60, 2400, 2)]


def test_a_replayed_batch_replaces_its_own_attempt(spark):
    clutch = jobs.clutch_engineering(spark, tables_dir(SCALE))
    first, second = clutch.randomSplit([1.0, 1.0], seed=11)
    for partial, schema, merged, job in (
        (running.player_partials, running.PLAYER_PARTIAL, running.player_stats_from_partials, jobs.player_clutch_stats),
        (running.era_partials, running.ERA_PARTIAL, running.era_summary_from_partials, jobs.era_bias_summary),
    ):
        root = _out()
        # The second batch comes twice, as after a failure before the query recorded it.
        for k, batch in enumerate((first, second, second)):
            write_batch(partial(batch), root, min(k, 1))
        _same(merged(read_partitioned(spark, root, schema)), job(spark, tables_dir(SCALE)))
