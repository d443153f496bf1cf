"""Incremental upkeep of stored results as new plays arrive.

``PlayerStatsStore`` keeps player clutch statistics current without reprocessing old
plays. Each load is reduced to sums per (player id, player name, game), stored as the load's own
partition; the player table is merged from all of them. Partial sums keep SQL semantics under
merging (a sum of sums skips NULLs and stays NULL only when every part is NULL), and the
distinct-game count counts distinct games over the partials, so the refreshed table equals a
full recomputation.

``KeyedPlayTable`` merges batches of arriving plays into a table keyed by (game_id, eventnum),
keeping each key's latest version. The table is partitioned by groups of consecutive games, and
Spark's dynamic partition overwrite replaces only those that a batch touches.

``NightlyRankings`` is the whole nightly run over both: bad plays are set aside, the others merged, and
the players' sums computed anew for the games that got plays, from the merged table. So a correction also
takes back what the replaced version had added.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lategame.operators import cleaning, features, players, quality, situations, versions
from lategame.plans.stages import build_events
from lategame.sources import schemas
from lategame.sources.tables import Inputs, read_partitioned, replace_partitions, write_batch
from lategame.streaming.running import PLAYER_PARTIAL, player_partials, player_stats_from_partials

# Leading characters of a game id (kind, season and hundreds of the game number) that games stored together share.
GAME_GROUP_CHARS = 8
# Those that games of one kind and season share.
SEASON_CHARS = 5


class PlayerStatsStore:
    """Stored player clutch statistics that can be refreshed with new plays."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.partials_path = posixpath.join(root.rstrip("/"), "partials")
        self.stats_path = posixpath.join(root.rstrip("/"), "player_clutch_stats")

    def load(self, inputs: Inputs, load_id: str) -> DataFrame:
        """Store the partials and statistics of a first load of plays."""
        return self.refresh(inputs, load_id)

    def refresh(self, increment: Inputs, load_id: str) -> DataFrame:
        """Add the partials of newly arrived plays and republish the statistics.

        Only the new plays are cleaned, joined and reduced. ``load_id`` names the load:
        a new id adds to what is stored, a known one replaces everything that load
        brought before, also in games that it no longer touches.
        """
        write_batch(player_partials(situations.clutch_events(build_events(increment))), self.partials_path, load_id)
        partials = read_partitioned(self.spark, self.partials_path, PLAYER_PARTIAL)
        player_stats_from_partials(partials).write.mode("overwrite").parquet(self.stats_path)
        return self.stats()

    def stats(self) -> DataFrame:
        return self.spark.read.parquet(self.stats_path)


def game_group(chars: int = GAME_GROUP_CHARS) -> Column:
    """The part of the keyed play table that a game is stored in: games share it if their ids start with the same ``chars``."""
    return F.concat(F.lit("g"), F.substring("game_id", 1, chars))


class KeyedPlayTable:
    """A play table keyed by (game_id, eventnum) holding each key's latest version."""

    def __init__(self, spark: SparkSession, root: str, group_chars: int = GAME_GROUP_CHARS):
        self.spark, self.root, self.group = spark, root.rstrip("/"), game_group(group_chars)
        self.schema = versions.to_versions(spark.createDataFrame([], schemas.PLAY_BY_PLAY)).schema

    def _stored(self) -> DataFrame:
        return read_partitioned(self.spark, self.root, self.schema, by="games")

    def merge(self, batch_plays: DataFrame) -> list[str]:
        """Insert new keys of a batch of raw plays and replace older versions.

        Returns the groups of games (see :func:`game_group`) that the batch touches.

        The merge keeps the greatest version per key, so applying a batch twice, or
        batches in any order, yields the same table.
        """
        incoming = versions.to_versions(batch_plays)
        return self._replace(incoming, lambda stored: versions.latest_versions(stored.unionByName(incoming)))

    def merge_batches(self, plays: DataFrame, batch: str) -> list[str]:
        """Merge all waiting batches of raw plays, in order of the column ``batch`` that tells them apart.

        As one :func:`merge` per batch, but each group of games is read and written once, however many
        batches touch it.
        """
        incoming = versions.to_versions(plays, keep=(batch,))
        return self._replace(incoming, lambda stored: versions.merge_in_order(stored, incoming, batch))

    def _replace(self, incoming: DataFrame, merged: Callable[[DataFrame], DataFrame]) -> list[str]:
        """Store ``merged(stored rows)`` in place of the groups of games that ``incoming`` touches; returns these."""
        # A value per group of games; named groups prune the stored partitions.
        touched = [r["games"] for r in incoming.select(self.group.alias("games")).distinct().collect()]
        if touched:
            replace_partitions(merged(self.table(touched)).withColumn("games", self.group), self.root, by="games")
        return touched

    def table(self, groups: list[str] | None = None) -> DataFrame:
        """The current keyed table, or only its plays in some groups of games."""
        stored = self._stored() if groups is None else self._stored().where(F.col("games").isin(groups))
        return stored.select(*versions.VERSION_COLUMNS)


class NightlyRankings:
    """Late-game player rankings that follow new plays and corrections, load by load.

    Under ``root`` lie the merged ``plays``, the ``rejected`` ones with their reason, sums per player and
    game, and the ``rankings``. A run that failed halfway or already went through can be repeated.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        paths = (posixpath.join(root.rstrip("/"), name) for name in ("plays", "rejected", "player_games", "rankings"))
        plays, self.rejected_path, self.sums_path, self.rankings_path = paths
        # By season: the parts to list and write stay few, however many games there are.
        self.plays = KeyedPlayTable(spark, plays, SEASON_CHARS)

    def run(self, load: Inputs, load_id: object) -> DataFrame:
        """Take in one load of raw plays and return the updated rankings."""
        judged = quality.with_quarantine_reason(load.plays, load.games)
        write_batch(judged.where("reason IS NOT NULL"), self.rejected_path, load_id)
        accepted = judged.where("reason IS NULL").drop("reason")
        groups = self.plays.merge(accepted)
        if groups:
            self._sum_up(accepted.select("game_id").distinct(), groups, load)
        sums = read_partitioned(self.spark, self.sums_path, PLAYER_PARTIAL, by="games").where("player_id IS NOT NULL")
        players.player_rankings(player_stats_from_partials(sums)).write.mode("overwrite").parquet(self.rankings_path)
        return self.spark.read.parquet(self.rankings_path)

    def _sum_up(self, changed: DataFrame, groups: list[str], registers: Inputs) -> None:
        """Replace the stored sums of the ``changed`` games, all of which lie in ``groups``."""
        plays = self.plays.table(groups).drop("ingested_at").join(changed, "game_id", "left_semi")
        joined = cleaning.attach_games(plays, cleaning.clean_games(registers.games))
        events = features.event_features(cleaning.attach_players(joined, cleaning.clean_players(registers.players)))
        stored = read_partitioned(self.spark, self.sums_path, PLAYER_PARTIAL, by="games").where(F.col("games").isin(groups))
        # Each game also has a row without a player: a group of games that loses its last player is still replaced.
        rows = (
            player_partials(situations.clutch_events(events))
            .unionByName(changed, allowMissingColumns=True)
            .unionByName(stored.drop("games").join(changed, "game_id", "left_anti"))
        )
        replace_partitions(rows.withColumn("games", self.plays.group), self.sums_path, by="games")


# Reference SQL (DuckDB) of the nightly rankings: those over the accepted plays' latest versions.
_MERGED_PLAYS_SQL = f"SELECT * EXCLUDE ingested_at FROM ({versions.latest_play_versions_sql(quality.ACCEPTED_PLAY_SQL)})"
_MERGED_EVENTS_SQL = features.event_features_sql(cleaning.plays_cleaned_sql(_MERGED_PLAYS_SQL))
CORRECTED_RANKINGS_SQL = players.player_rankings_sql(players.player_stats_sql(situations.clutch_events_sql(_MERGED_EVENTS_SQL)))
