"""Data-quality checks on the raw inputs: the defects that change late-game numbers.

Repeated plays and conflicting register rows multiply plays; malformed clocks and
margins move plays in or out of clutch situations; unregistered games drop plays;
unregistered players lose their names. Every check aggregates first (map-side) and
joins the much smaller aggregate to a register afterwards, so no check shuffles raw
plays more than once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lategame.functions.clock import CLOCK_PATTERN
from lategame.functions.scores import MARGIN_PATTERN, TIE
from lategame.operators.joins import maybe_broadcast

PLAYER_PERSON_TYPES = (4, 5)

CHECKS = (
    "play_row_repeated",
    "play_key_repeated",
    "play_eventnum_null",
    "play_clock_malformed",
    "play_margin_malformed",
    "play_game_missing",
    "play_player_unregistered",
    "game_id_conflicting",
    "player_id_conflicting",
)

QUARANTINE_REASONS = ("eventnum_null", "clock_malformed", "margin_malformed", "game_unknown")


def clock_malformed() -> F.Column:
    """The clock text is NULL or not ``m:ss`` / ``mm:ss``."""
    c = F.col("pctimestring")
    return c.isNull() | ~c.rlike(CLOCK_PATTERN)


def margin_malformed() -> F.Column:
    """The margin text is present but neither ``TIE`` nor a signed integer."""
    c = F.col("scoremargin")
    return c.isNotNull() & (c != TIE) & ~c.rlike(MARGIN_PATTERN)


def player_play() -> F.Column:
    """The play's primary actor is a player (not a team or nobody) with an id."""
    return F.col("person1type").isin(*PLAYER_PERSON_TYPES) & F.col("player1_id").isNotNull()


def _key_counts(plays: DataFrame) -> DataFrame:
    """Rows and distinct rows (all columns, NULL equal to NULL) under each play key.

    Rows under one key are told apart by 128 bits of hashes, so only the key and the
    hashes are shuffled. Hashes skip NULLs, so where they stand is hashed as well.
    """
    values = [F.col(c) for c in plays.columns] + [F.col(c).isNull() for c in plays.columns]
    hashes = [F.xxhash64(F.lit(k), *values).alias(f"hash{k}") for k in range(2)]
    return (
        plays.groupBy("game_id", "eventnum", *hashes)
        .agg(F.count("*").alias("n"))
        .groupBy("game_id", "eventnum")
        .agg(F.sum("n").alias("rows"), F.count("*").alias("versions"))
    )


def duplicate_play_keys(plays: DataFrame) -> DataFrame:
    """Play keys held by two or more rows: row count and number of distinct versions."""
    return _key_counts(plays.filter(F.col("eventnum").isNotNull())).filter(F.col("rows") >= 2)


def orphan_plays(plays: DataFrame, games: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Games with plays but no register row: play count and first/last arrival."""
    per_game = plays.groupBy("game_id").agg(
        F.count("*").alias("plays"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    known = maybe_broadcast(games.select("game_id").distinct(), broadcast)
    return per_game.join(known, on="game_id", how="left_anti")


def unknown_players(plays: DataFrame, players: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Player ids acting in plays but missing from the register."""
    per_player = (
        plays.filter(player_play())
        .groupBy(F.col("player1_id").alias("player_id"))
        .agg(
            F.count("*").alias("plays"),
            F.min("player1_name").alias("feed_name"),
            F.count_distinct("game_id").alias("games"),
        )
    )
    known = maybe_broadcast(players.select(F.col("person_id").alias("player_id")).distinct(), broadcast)
    return per_player.join(known, on="player_id", how="left_anti")


def conflicting_games(games: DataFrame) -> DataFrame:
    """Game ids registered with two or more distinct (season, date, teams) tuples."""
    return (
        games.select("game_id", "season_id", "game_date", "team_id_home", "team_id_away")
        .distinct()
        .groupBy("game_id")
        .agg(
            F.count("*").alias("versions"),
            F.count_distinct("season_id").alias("season_ids"),
            F.count_distinct("game_date").alias("dates"),
        )
        .filter(F.col("versions") >= 2)
    )


def player_name_mismatch(plays: DataFrame, players: DataFrame) -> DataFrame:
    """Registered players whose feed name matches none of their registered names.

    Names are compared exactly. Feed names are first reduced to distinct (id, name)
    pairs with counts, so the comparison joins pairs, not plays.
    """
    feed = (
        plays.filter(player_play() & F.col("player1_name").isNotNull())
        .groupBy(F.col("player1_id").alias("player_id"), F.col("player1_name").alias("name"))
        .agg(F.count("*").alias("n"))
    )
    register = players.select(F.col("person_id").alias("player_id"), F.col("display_first_last").alias("name"))
    ids = register.select("player_id").distinct()
    names = register.filter(F.col("name").isNotNull()).distinct()
    register_names = names.groupBy("player_id").agg(F.count("*").alias("register_names"))
    mismatched = (
        feed.join(ids, on="player_id", how="left_semi")
        .join(names, on=["player_id", "name"], how="left_anti")
        .groupBy("player_id")
        .agg(F.sum("n").alias("mismatched_plays"), F.count("*").alias("feed_names"))
    )
    return mismatched.join(register_names, on="player_id", how="left").select(
        "player_id",
        "mismatched_plays",
        "feed_names",
        F.coalesce(F.col("register_names"), F.lit(0)).cast("bigint").alias("register_names"),
    )


def _check(name: str, df: DataFrame, expr) -> DataFrame:
    return df.agg(F.coalesce(expr, F.lit(0)).cast("bigint").alias("failing")).select(
        F.lit(name).alias("check"), "failing"
    )


def data_integrity_report(
    plays: DataFrame, games: DataFrame, players: DataFrame, broadcast: bool | None = None
) -> DataFrame:
    """One row per named check with the number of failing rows (or ids).

    Checks of single plays are sums over one pass that shuffles nothing but the sums;
    repeated rows and keys come from a second pass over keys and row hashes.
    """
    game_ids = maybe_broadcast(games.select("game_id").distinct().withColumn("has_game", F.lit(True)), broadcast)
    player_ids = maybe_broadcast(
        players.select(F.col("person_id").alias("player1_id")).distinct().withColumn("registered", F.lit(True)),
        broadcast,
    )
    flagged = plays.join(game_ids, on="game_id", how="left").join(player_ids, on="player1_id", how="left")
    play_checks = flagged.agg(
        F.count_if(F.col("eventnum").isNull()).alias("play_eventnum_null"),
        F.count_if(clock_malformed()).alias("play_clock_malformed"),
        F.count_if(margin_malformed()).alias("play_margin_malformed"),
        F.count_if(F.col("has_game").isNull()).alias("play_game_missing"),
        F.count_if(player_play() & F.col("registered").isNull()).alias("play_player_unregistered"),
    )
    repeated_key = F.col("eventnum").isNotNull() & (F.col("rows") > 1)
    repeat_checks = _key_counts(plays).agg(
        F.sum(F.col("rows") - F.col("versions")).alias("play_row_repeated"),
        F.sum(F.when(repeated_key, F.col("rows"))).alias("play_key_repeated"),
    )
    game_versions = (
        games.select("game_id", "season_id", "game_date", "team_id_home", "team_id_away")
        .distinct()
        .groupBy("game_id")
        .agg(F.count("*").alias("v"))
    )
    player_versions = (
        players.select("person_id", "display_first_last").distinct().groupBy("person_id").agg(F.count("*").alias("v"))
    )

    def one_row_each(sums: DataFrame) -> DataFrame:
        counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in sums.columns]
        return sums.select(*counts).unpivot([], sums.columns, "check", "failing")

    parts = [
        one_row_each(play_checks),
        one_row_each(repeat_checks),
        _check("game_id_conflicting", game_versions, F.count(F.when(F.col("v") > 1, 1))),
        _check("player_id_conflicting", player_versions, F.count(F.when(F.col("v") > 1, 1))),
    ]
    return reduce(DataFrame.unionByName, parts)


def quarantine_reason(has_game: F.Column) -> F.Column:
    """The first defect of a raw play, or NULL for an accepted play."""
    return (
        F.when(F.col("eventnum").isNull(), F.lit("eventnum_null"))
        .when(clock_malformed(), F.lit("clock_malformed"))
        .when(margin_malformed(), F.lit("margin_malformed"))
        .when(has_game.isNull(), F.lit("game_unknown"))
    )


def with_quarantine_reason(plays: DataFrame, games: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Raw plays with a ``reason`` column (NULL when the play is accepted)."""
    game_ids = maybe_broadcast(games.select("game_id").distinct().withColumn("_has_game", F.lit(True)), broadcast)
    return (
        plays.join(game_ids, on="game_id", how="left")
        .withColumn("reason", quarantine_reason(F.col("_has_game")))
        .drop("_has_game")
    )


# Reference SQL (DuckDB) over the raw tables.
_CLOCK_BAD_SQL = "(pctimestring IS NULL OR NOT regexp_full_match(pctimestring, '[0-9]{1,2}:[0-9]{2}'))"
_MARGIN_BAD_SQL = "(scoremargin IS NOT NULL AND scoremargin <> 'TIE' AND NOT regexp_full_match(scoremargin, '-?[0-9]+'))"
_PLAYER_PLAY_SQL = "(person1type IN (4, 5) AND player1_id IS NOT NULL)"

DUPLICATE_PLAY_KEYS_SQL = """
SELECT game_id, eventnum, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS versions
FROM (SELECT *, COUNT(*) AS n FROM play_by_play WHERE eventnum IS NOT NULL GROUP BY ALL)
GROUP BY game_id, eventnum HAVING SUM(n) >= 2
"""

ORPHAN_PLAYS_SQL = """
SELECT game_id, COUNT(*) AS plays, MIN(ingested_at) AS first_ingested_at, MAX(ingested_at) AS last_ingested_at
FROM play_by_play WHERE game_id NOT IN (SELECT game_id FROM game WHERE game_id IS NOT NULL)
GROUP BY game_id
"""

UNKNOWN_PLAYERS_SQL = f"""
SELECT player1_id AS player_id, COUNT(*) AS plays, MIN(player1_name) AS feed_name, COUNT(DISTINCT game_id) AS games
FROM play_by_play
WHERE {_PLAYER_PLAY_SQL}
  AND player1_id NOT IN (SELECT person_id FROM common_player_info WHERE person_id IS NOT NULL)
GROUP BY player1_id
"""

CONFLICTING_GAMES_SQL = """
SELECT game_id, COUNT(*) AS versions, COUNT(DISTINCT season_id) AS season_ids, COUNT(DISTINCT game_date) AS dates
FROM (SELECT DISTINCT game_id, season_id, game_date, team_id_home, team_id_away FROM game)
GROUP BY game_id HAVING COUNT(*) >= 2
"""

PLAYER_NAME_MISMATCH_SQL = f"""
WITH reg AS (SELECT DISTINCT person_id, display_first_last FROM common_player_info),
     rows AS (
       SELECT p.player1_id, p.player1_name FROM play_by_play p
       WHERE {_PLAYER_PLAY_SQL} AND p.player1_name IS NOT NULL
         AND p.player1_id IN (SELECT person_id FROM reg)
         AND NOT EXISTS (SELECT 1 FROM reg r WHERE r.person_id = p.player1_id
                         AND r.display_first_last = p.player1_name))
SELECT player1_id AS player_id, COUNT(*) AS mismatched_plays, COUNT(DISTINCT player1_name) AS feed_names,
       (SELECT COUNT(DISTINCT display_first_last) FROM reg WHERE reg.person_id = rows.player1_id) AS register_names
FROM rows GROUP BY player1_id
"""

DATA_INTEGRITY_REPORT_SQL = f"""
SELECT 'play_row_repeated' AS "check",
       (SELECT COUNT(*) FROM play_by_play) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM play_by_play)) AS failing
UNION ALL SELECT 'play_key_repeated', COALESCE((SELECT SUM(c) FROM (
    SELECT COUNT(*) AS c FROM play_by_play WHERE eventnum IS NOT NULL GROUP BY game_id, eventnum HAVING COUNT(*) > 1)), 0)
UNION ALL SELECT 'play_eventnum_null', (SELECT COUNT(*) FROM play_by_play WHERE eventnum IS NULL)
UNION ALL SELECT 'play_clock_malformed', (SELECT COUNT(*) FROM play_by_play WHERE {_CLOCK_BAD_SQL})
UNION ALL SELECT 'play_margin_malformed', (SELECT COUNT(*) FROM play_by_play WHERE {_MARGIN_BAD_SQL})
UNION ALL SELECT 'play_game_missing', (SELECT COUNT(*) FROM play_by_play
    WHERE game_id NOT IN (SELECT game_id FROM game WHERE game_id IS NOT NULL))
UNION ALL SELECT 'play_player_unregistered', (SELECT COUNT(*) FROM play_by_play WHERE {_PLAYER_PLAY_SQL}
    AND player1_id NOT IN (SELECT person_id FROM common_player_info WHERE person_id IS NOT NULL))
UNION ALL SELECT 'game_id_conflicting', (SELECT COUNT(*) FROM (SELECT game_id FROM (
    SELECT DISTINCT game_id, season_id, game_date, team_id_home, team_id_away FROM game) GROUP BY game_id HAVING COUNT(*) > 1))
UNION ALL SELECT 'player_id_conflicting', (SELECT COUNT(*) FROM (SELECT person_id FROM (
    SELECT DISTINCT person_id, display_first_last FROM common_player_info) GROUP BY person_id HAVING COUNT(*) > 1))
"""

ACCEPTED_PLAY_SQL = f"""(eventnum IS NOT NULL AND NOT {_CLOCK_BAD_SQL} AND NOT {_MARGIN_BAD_SQL}
  AND game_id IN (SELECT game_id FROM game))"""

QUARANTINE_BAD_PLAYS_SQL = f"""
SELECT game_id, eventnum, ingested_at, reason FROM (
  SELECT game_id, eventnum, ingested_at,
         CASE WHEN eventnum IS NULL THEN 'eventnum_null'
              WHEN {_CLOCK_BAD_SQL} THEN 'clock_malformed'
              WHEN {_MARGIN_BAD_SQL} THEN 'margin_malformed'
              WHEN game_id NOT IN (SELECT game_id FROM game WHERE game_id IS NOT NULL) THEN 'game_unknown' END AS reason
  FROM play_by_play)
WHERE reason IS NOT NULL
"""
