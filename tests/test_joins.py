"""The optional broadcast hint of dimension tables."""

from __future__ import annotations

from lategame.operators import cleaning
from lategame.operators.joins import maybe_broadcast


def test_the_hint_broadcasts_even_when_automatic_broadcasts_are_off(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(1000).withColumnRenamed("id", "k")
        dims = spark.range(10).withColumnRenamed("id", "k")
        hinted = facts.join(maybe_broadcast(dims, True), "k")
        plain = facts.join(maybe_broadcast(dims, None), "k")
        assert "BroadcastHashJoin" in hinted._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plain._jdf.queryExecution().executedPlan().toString()
        assert hinted.count() == plain.count() == 10
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_plays_of_one_player_are_not_sorted_in_one_task(spark):
    """Made-up plays: nine in ten are one player's, the others nobody's."""
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plays = spark.range(1000).selectExpr("id AS eventnum", "IF(id % 10 = 0, NULL, 7L) AS player1_id")
        roster = spark.createDataFrame([(7, "Ann"), (7, "Ann"), (8, "Bea")], "person_id long, display_first_last string")
        named = cleaning.attach_players(plays, cleaning.clean_players(roster))
        assert "SortMergeJoin" not in named._jdf.queryExecution().executedPlan().toString()
        counts = {row["player_name_full"]: row["count"] for row in named.groupBy("player_name_full").count().collect()}
        assert counts == {"Ann": 900, None: 100}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
