"""The stored stages, the end-to-end run and its restart after a stop."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tables_support import assert_same_rows, normalise, tables_dir
from lategame.functions import season_start_year
from lategame.plans import stages
from lategame.sources.tables import read_inputs, read_table, table_path, write_table

SCALE = "odd"


def _out():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def inputs(spark):
    return read_inputs(spark, tables_dir(SCALE))


@pytest.fixture(scope="module")
def complete(spark, inputs):
    out = _out()
    result = stages.run_all(spark, inputs, out)
    return out, result


def _stored(spark, out):
    return {d: normalise(read_table(spark, out, d).collect()) for d in stages.DATASETS}


def test_manifest_counts_every_dataset(complete):
    _, result = complete
    assert result.ran == stages.STAGE_ORDER
    assert_same_rows(result.manifest, stages.MANIFEST_SQL, SCALE)


def test_charts_come_with_the_run(complete):
    _, result = complete
    charts = {r["chart"] for r in result.charts.collect()}
    assert charts == {"clock_split", "era_fg"}


def test_plays_cleaned_is_the_first_eighteen_columns_of_events(spark, complete):
    out, _ = complete
    plays = read_table(spark, out, "plays_cleaned")
    events = read_table(spark, out, "events_clean")
    assert plays.columns == events.columns[:18]
    assert normalise(plays.collect()) == normalise(events.select(*plays.columns).collect())


def test_resume_after_a_stop_equals_an_uninterrupted_run(spark, inputs, complete):
    full_out, full = complete
    out = _out()
    first = stages.run_all(spark, inputs, out, stop_after="clutch_engineering")
    assert first.ran == ("data_setup", "clutch_engineering")
    again = stages.run_all(spark, inputs, out, resume=True)
    assert again.ran == ("player_clutch_stats", "rankings_era_analysis", "clutch_charts")
    assert normalise(again.manifest.collect()) == normalise(full.manifest.collect())
    assert _stored(spark, out) == _stored(spark, full_out)


def test_a_stage_stopped_midway_is_redone_with_everything_after_it(spark, inputs):
    out = _out()
    stages.run_all(spark, inputs, out)
    # As if the run had died while writing player statistics.
    stages.write_marker(spark, out, "player_clutch_stats", stages.STARTED)
    again = stages.run_all(spark, inputs, out, resume=True)
    assert again.ran == ("player_clutch_stats", "rankings_era_analysis", "clutch_charts")


def test_a_failing_stage_stops_the_run(spark, inputs, monkeypatch):
    out = _out()
    real = stages.run_stage

    def failing(spark_, stage, inputs_, out_root):
        if stage == "player_clutch_stats":
            raise RuntimeError("stage failed")
        return real(spark_, stage, inputs_, out_root)

    monkeypatch.setattr(stages, "run_stage", failing)
    with pytest.raises(RuntimeError):
        stages.run_all(spark, inputs, out)
    assert stages.read_marker(spark, out, "clutch_engineering") is not None
    for later in ("player_clutch_stats", "rankings_era_analysis"):
        assert stages.read_marker(spark, out, later) is None


def test_one_season_partition_reads_back_alone(spark, inputs):
    out = _out()
    events = stages.build_events(inputs).withColumn("season_start_year", season_start_year("season_id"))
    write_table(events, out, "events_by_season", partition_by=["season_start_year"])
    year = events.filter(F.col("season_start_year").isNotNull()).select("season_start_year").first()[0]
    alone = spark.read.parquet(f"{table_path(out, 'events_by_season')}/season_start_year={year}")
    want = events.filter(F.col("season_start_year") == year).drop("season_start_year")
    assert normalise(alone.collect()) == normalise(want.collect())
