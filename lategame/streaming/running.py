"""Late-game jobs kept current while plays arrive.

Each ``run_*`` function reads the play feed in ``feed_dir`` as a stream (registers
are static DataFrames), processes everything available (``availableNow``), and returns
the current result. Progress lives in ``out_root/checkpoint`` and results under
``out_root``, so calling the same function again after new files arrive, or after a
crash, resumes where the last committed micro-batch ended.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lategame.functions import known_margin
from lategame.operators import cleaning, eras, features, players, situations
from lategame.sources import schemas
from lategame.streaming.feed import play_stream, run_partials, run_to_end


def _paths(out_root: str, *names: str) -> list[str]:
    return [posixpath.join(out_root.rstrip("/"), n) for n in names]


def clutch_event_stream(plays: DataFrame, games: DataFrame, roster: DataFrame, rule=situations.DEFAULT_RULE) -> DataFrame:
    """Clutch events of a play stream, cleaned and joined exactly as in the batch job.

    The registers are cleaned once and joined to every micro-batch (stream-static
    joins). The player register is broadcast, the game register if Spark finds it small.
    """
    g = cleaning.clean_games(games)
    p = cleaning.clean_players(roster)
    cleaned = cleaning.attach_players(
        cleaning.attach_games(cleaning.clean_plays(plays), g), p
    )
    return situations.clutch_events(features.event_features(cleaned), rule)


def run_clutch_events(
    spark: SparkSession, feed_dir: str, games: DataFrame, roster: DataFrame, out_root: str, max_files_per_trigger=None
) -> DataFrame:
    """Append the clutch events of newly arrived plays to ``out_root/clutch_events``.

    The Parquet file sink commits each micro-batch once in its metadata log, so a
    restart neither loses nor repeats rows.
    """
    sink, checkpoint = _paths(out_root, "clutch_events", "checkpoint")
    stream = clutch_event_stream(play_stream(spark, feed_dir, max_files_per_trigger), games, roster)
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )
    run_to_end(query)
    return spark.read.parquet(sink)


# ---------------------------------------------------------------- running player totals

PLAYER_PARTIAL = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("player_name", T.StringType()),
        T.StructField("game_id", T.StringType()),
    ]
    + [T.StructField(src, T.LongType()) for src in players.TOTALS]
)


def player_partials(clutch: DataFrame) -> DataFrame:
    """Per (player id, player name, game): counter sums of one batch of clutch events."""
    return (
        clutch.filter(F.col("player_id").isNotNull())
        .groupBy("player_id", "player_name", "game_id")
        .agg(*[F.sum(src).alias(src) for src in players.TOTALS])
    )


def player_stats_from_partials(partials: DataFrame) -> DataFrame:
    """Merge logged player-game partials into the player statistics table."""
    totals = partials.groupBy("player_id", "player_name").agg(
        F.count_distinct("game_id").alias("clutch_games_played"),
        *[F.sum(src).alias(dst) for src, dst in players.TOTALS.items()],
    )
    return players.with_rates(totals)


def run_player_totals(
    spark: SparkSession, feed_dir: str, games: DataFrame, roster: DataFrame, out_root: str, max_files_per_trigger=None
) -> DataFrame:
    """Keep per-player clutch statistics current; publish the table after every batch."""
    root, checkpoint, published = _paths(out_root, "partials", "checkpoint", "player_clutch_stats")
    stream = clutch_event_stream(play_stream(spark, feed_dir, max_files_per_trigger), games, roster)

    def publish(partials: DataFrame) -> None:
        player_stats_from_partials(partials).write.mode("overwrite").parquet(published)

    partials = run_partials(stream, player_partials, root, PLAYER_PARTIAL, checkpoint, publish)
    return player_stats_from_partials(partials)


# ---------------------------------------------------------------- running decade summary

ERA_PARTIAL = T.StructType(
    [
        T.StructField("era", T.StringType()),
        T.StructField("game_id", T.StringType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("events", T.LongType()),
    ]
    + [T.StructField(src, T.LongType()) for src in eras.ERA_TOTALS]
)


def era_partials(clutch: DataFrame) -> DataFrame:
    """Per (decade, game, actor): events and counter sums of one batch of clutch events."""
    return (
        eras.with_era(clutch)
        .groupBy("era", "game_id", "player_id")
        .agg(F.count("*").alias("events"), *[F.sum(src).alias(src) for src in eras.ERA_TOTALS])
    )


def era_summary_from_partials(partials: DataFrame) -> DataFrame:
    """Merge the partials of all batches into the decade summary."""
    totals = partials.groupBy("era").agg(
        F.sum("events").alias("clutch_events"),
        F.count_distinct("game_id").alias("clutch_games"),
        F.count_distinct("player_id").alias("unique_players"),
        *[F.sum(src).alias(dst) for src, dst in eras.ERA_TOTALS.items()],
    )
    return eras.with_era_rates(totals)


def run_era_summary(
    spark: SparkSession, feed_dir: str, games: DataFrame, roster: DataFrame, out_root: str, max_files_per_trigger=None
) -> DataFrame:
    """Keep the per-decade clutch summary current while plays arrive."""
    root, checkpoint = _paths(out_root, "partials", "checkpoint")
    stream = clutch_event_stream(play_stream(spark, feed_dir, max_files_per_trigger), games, roster)
    return era_summary_from_partials(run_partials(stream, era_partials, root, ERA_PARTIAL, checkpoint))


# ---------------------------------------------------------------- feed monitors

HOURLY_PARTIAL = T.StructType(
    [T.StructField("window_start", T.TimestampType()), T.StructField("game_id", T.StringType()), T.StructField("n", T.LongType())]
)


def hourly_partials(plays: DataFrame) -> DataFrame:
    """Per (arrival hour, game): rows of one batch. Hour windows are whole UTC hours."""
    return plays.groupBy(F.window("ingested_at", "1 hour").start.alias("window_start"), "game_id").agg(
        F.count("*").alias("n")
    )


def run_ingest_hourly_counts(spark: SparkSession, feed_dir: str, out_root: str, max_files_per_trigger=None) -> DataFrame:
    """Plays and distinct games per hour of arrival."""
    root, checkpoint = _paths(out_root, "partials", "checkpoint")
    plays = play_stream(spark, feed_dir, max_files_per_trigger)
    return run_partials(plays, hourly_partials, root, HOURLY_PARTIAL, checkpoint).groupBy("window_start").agg(
        F.sum("n").alias("plays"), F.count_distinct("game_id").alias("games")
    )


ARRIVAL_PARTIAL = T.StructType(
    [T.StructField("game_id", T.StringType()), T.StructField("ingested_at", T.TimestampType()), T.StructField("n", T.LongType())]
)

LATE_AFTER_SECONDS = 24 * 3600


def arrival_partials(plays: DataFrame) -> DataFrame:
    """Per (game, arrival instant): rows of one batch."""
    return plays.groupBy("game_id", "ingested_at").agg(F.count("*").alias("n"))


def merge_arrivals(partials: DataFrame) -> DataFrame:
    return partials.groupBy("game_id", "ingested_at").agg(F.sum("n").alias("n"))


def late_plays_from_partials(merged: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per game: first arrival, plays, plays arriving over a day later, largest delay."""
    firsts = merged.groupBy("game_id").agg(
        F.min("ingested_at").alias("first_ingested_at"), F.max("ingested_at").alias("_last")
    )
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("first_ingested_at")
    return (
        merged.join(firsts, on="game_id")
        .groupBy("game_id", "first_ingested_at", "_last")
        .agg(
            F.sum("n").alias("plays"),
            F.coalesce(F.sum(F.when(delay_us > late_after_seconds * 1_000_000, F.col("n"))), F.lit(0)).alias("late_plays"),
        )
        .select(
            "game_id",
            "first_ingested_at",
            "plays",
            F.col("late_plays").cast("bigint").alias("late_plays"),
            F.floor((F.unix_micros("_last") - F.unix_micros("first_ingested_at")) / 1_000_000)
            .cast("bigint")
            .alias("max_delay_seconds"),
        )
    )


def run_late_plays_by_game(spark: SparkSession, feed_dir: str, out_root: str, max_files_per_trigger=None) -> DataFrame:
    """Per game, how many plays arrived more than a day after its first play."""
    root, checkpoint = _paths(out_root, "partials", "checkpoint")
    plays = play_stream(spark, feed_dir, max_files_per_trigger)
    return late_plays_from_partials(merge_arrivals(run_partials(plays, arrival_partials, root, ARRIVAL_PARTIAL, checkpoint)))


# ---------------------------------------------------------------- outages

OUTAGE_SECONDS = 20 * 60

SPELL_PARTIAL = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("slot", T.LongType()),
        T.StructField("first", T.TimestampType()),
        T.StructField("last", T.TimestampType()),
        T.StructField("n", T.LongType()),
    ]
)


def spell_partials(plays: DataFrame, silence: int = OUTAGE_SECONDS) -> DataFrame:
    """Per game and time slot as long as the shortest silence: first and last arrival, and rows.

    Arrivals within a slot are never an outage apart, so nothing else of them matters.
    """
    slot = F.floor(F.unix_micros("ingested_at") / (silence * 1_000_000)).alias("slot")
    return plays.groupBy("game_id", slot).agg(
        F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last"), F.count("*").alias("n")
    )


def outages_from_partials(partials: DataFrame, silence: int = OUTAGE_SECONDS) -> DataFrame:
    """Silences of over ``silence`` seconds within each game's arrivals, and the plays until the next one."""
    slots = partials.groupBy("game_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))
    in_order = Window.partitionBy("game_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros("before")
    spells = (
        slots.withColumn("before", F.lag("last").over(in_order))
        .withColumn("start", F.when(pause > silence * 1_000_000, F.struct("before", "first")))
        .withColumn("outage", F.last("start", ignorenulls=True).over(in_order))
    )
    seconds = F.floor((F.unix_micros("outage_end") - F.unix_micros("outage_start")) / 1_000_000)
    return (
        spells.where("outage IS NOT NULL")
        .groupBy("game_id", F.col("outage.before").alias("outage_start"), F.col("outage.first").alias("outage_end"))
        .agg(F.sum("n").alias("plays_after"))
        .select("game_id", "outage_start", "outage_end", seconds.cast("bigint").alias("outage_seconds"), "plays_after")
    )


def run_feed_outages(spark: SparkSession, feed_dir: str, out_root: str, max_files_per_trigger=None) -> DataFrame:
    """Silences of the feed within each game after which more plays came; published after every batch.

    A late row that falls into an outage splits, shortens or ends it.
    """
    root, checkpoint, published = _paths(out_root, "partials", "checkpoint", "outages")

    def publish(partials: DataFrame) -> None:
        outages_from_partials(partials).write.mode("overwrite").parquet(published)

    plays = play_stream(spark, feed_dir, max_files_per_trigger)
    return outages_from_partials(run_partials(plays, spell_partials, root, SPELL_PARTIAL, checkpoint, publish))


MARGIN_PARTIAL = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField(
            "latest",
            T.StructType(
                [
                    T.StructField("period", T.IntegerType()),
                    T.StructField("eventnum", T.IntegerType()),
                    T.StructField("score_margin", T.IntegerType()),
                ]
            ),
        ),
    ]
)


def margin_partials(plays: DataFrame) -> DataFrame:
    """Per game: the greatest (period, eventnum, margin) among the batch's stated margins."""
    stated = plays.withColumn("score_margin", known_margin("scoremargin")).filter(
        F.col("score_margin").isNotNull() & F.col("period").isNotNull() & F.col("eventnum").isNotNull()
    )
    return stated.groupBy("game_id").agg(F.max(F.struct("period", "eventnum", "score_margin")).alias("latest"))


def run_game_last_margin(spark: SparkSession, feed_dir: str, out_root: str, max_files_per_trigger=None) -> DataFrame:
    """Each game's latest stated margin by play position, whatever the arrival order.

    The greatest struct is an associative, commutative merge, so batches may arrive in
    any order and the result is the same.
    """
    root, checkpoint = _paths(out_root, "partials", "checkpoint")
    plays = play_stream(spark, feed_dir, max_files_per_trigger)
    partials = run_partials(plays, margin_partials, root, MARGIN_PARTIAL, checkpoint)
    return partials.groupBy("game_id").agg(F.max("latest").alias("latest")).select("game_id", "latest.period", "latest.eventnum", "latest.score_margin")


# ---------------------------------------------------------------- de-duplication


# Arrivals of so many days are stored together.
SPAN_DAYS = 30


def _arrival_span() -> F.Column:
    """Number of the span of UTC days that ``ingested_at`` lies in, independent of the session time zone."""
    return F.floor(F.unix_micros("ingested_at") / (SPAN_DAYS * 86_400 * 1_000_000)).cast("int")


def run_dedup_plays(spark: SparkSession, feed_dir: str, out_root: str, max_files_per_trigger=None) -> DataFrame:
    """Append each play row not seen before (all columns equal, NULL equal to NULL).

    A repeat carries the same ``ingested_at`` as its first delivery, so the output is
    partitioned by spans of arrival days and each batch is compared only with the spans it
    touches. Rows already present are skipped, so a replayed batch appends nothing.
    """
    sink, checkpoint = _paths(out_root, "plays_distinct", "checkpoint")
    columns = schemas.PLAY_BY_PLAY.fieldNames()

    def each(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        fresh = batch.distinct().withColumn("arrival_span", _arrival_span()).persist()
        spans = [r["arrival_span"] for r in fresh.select("arrival_span").distinct().collect()]
        try:
            # Named spans prune the stored partitions; an anti join alone reads them all.
            seen = session.read.parquet(sink).where(F.col("arrival_span").isin(spans))
        except AnalysisException:
            seen = None
        new = fresh
        if seen is not None:
            cond = [fresh["arrival_span"] == seen["arrival_span"]] + [fresh[c].eqNullSafe(seen[c]) for c in columns]
            new = fresh.join(seen, on=cond, how="left_anti")
        # Gathered by span first: files grow with the data, not with tasks times spans.
        new.hint("rebalance", "arrival_span").write.mode("append").partitionBy("arrival_span").parquet(sink)
        fresh.unpersist()

    query = (
        play_stream(spark, feed_dir, max_files_per_trigger)
        .writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    try:
        return spark.read.parquet(sink).select(*columns)
    except AnalysisException:
        return spark.createDataFrame([], schemas.PLAY_BY_PLAY)


# ---------------------------------------------------------------- event time


# Wall-clock hours before this belong to a game that started the evening before.
NEXT_DAY_BEFORE_HOUR = 6


def event_time() -> F.Column:
    """Local wall-clock time of a play: its game's date plus ``wctimestring`` (``9:41 PM``).

    Late games run past midnight, so a wall clock before 6 AM is read as the next day.
    """
    text = F.concat_ws(" ", F.date_format("game_date", "yyyy-MM-dd"), F.upper(F.trim("wctimestring")))
    stamp = F.try_to_timestamp(text, F.lit("yyyy-MM-dd h:mm a"))
    return F.when(F.hour(stamp) < NEXT_DAY_BEFORE_HOUR, stamp + F.expr("INTERVAL 1 DAY")).otherwise(stamp)


WINDOW_COUNTS = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("plays", T.LongType()),
    ]
)


def run_event_time_counts(
    spark: SparkSession,
    feed_dir: str,
    games: DataFrame,
    out_root: str,
    watermark: str = "2 hours",
    window: str = "1 hour",
    max_files_per_trigger=None,
) -> DataFrame:
    """Plays per (game, event-time hour), each window closed once the watermark passes it.

    Plays of a window that was closed when they arrived are dropped by the streaming aggregation, as a
    live dashboard would. Each micro-batch reports the windows that it changed with their counts so far, so
    windows still open when the feed pauses appear as well. Which plays are late depends on the order in
    which files arrive, that is, on their modification times.
    """
    root, checkpoint = _paths(out_root, "event_time_counts", "checkpoint")
    # A game registered under two dates counts once, at the earlier one.
    dates = games.groupBy("game_id").agg(F.min("game_date").alias("game_date"))
    plays = play_stream(spark, feed_dir, max_files_per_trigger).join(dates, "game_id")
    counts = (
        plays.withColumn("event_time", event_time())
        .filter(F.col("event_time").isNotNull())
        .withWatermark("event_time", watermark)
        .groupBy(F.window("event_time", window).alias("w"), "game_id")
        .agg(F.count("*").alias("plays"))
        .select("game_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "plays")
    )
    changed = run_partials(counts, lambda batch: batch, root, WINDOW_COUNTS, checkpoint, output_mode="update")
    # Counts only grow, so the largest is the latest.
    return changed.groupBy("game_id", "window_start", "window_end").agg(F.max("plays").alias("plays"))


# Reference SQL (DuckDB) of the final states over the whole play table.
INGEST_HOURLY_COUNTS_SQL = """
SELECT date_trunc('hour', ingested_at) AS window_start, COUNT(*) AS plays, COUNT(DISTINCT game_id) AS games
FROM play_by_play GROUP BY 1
"""

LATE_PLAYS_BY_GAME_SQL = """
WITH f AS (SELECT game_id, MIN(ingested_at) AS first_ingested_at, MAX(ingested_at) AS last
           FROM play_by_play GROUP BY 1)
SELECT p.game_id, f.first_ingested_at, COUNT(*) AS plays,
       COUNT(*) FILTER (WHERE epoch_us(p.ingested_at) - epoch_us(f.first_ingested_at) > 86400000000) AS late_plays,
       CAST(floor((epoch_us(f.last) - epoch_us(f.first_ingested_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM play_by_play p JOIN f USING (game_id) GROUP BY p.game_id, f.first_ingested_at, f.last
"""

FEED_OUTAGES_SQL = """
WITH arrivals AS (SELECT game_id, ingested_at, COUNT(*) AS n FROM play_by_play GROUP BY ALL),
marked AS (SELECT *, LAG(ingested_at) OVER w AS before FROM arrivals WINDOW w AS (PARTITION BY game_id ORDER BY ingested_at)),
spells AS (
  SELECT *, SUM(CAST(epoch_us(ingested_at) - epoch_us(before) > 1200000000 AS INTEGER))
              OVER (PARTITION BY game_id ORDER BY ingested_at) AS spell
  FROM marked)
SELECT game_id, arg_min(before, ingested_at) AS outage_start, MIN(ingested_at) AS outage_end,
       (epoch_us(MIN(ingested_at)) - epoch_us(arg_min(before, ingested_at))) // 1000000 AS outage_seconds,
       CAST(SUM(n) AS BIGINT) AS plays_after
FROM spells WHERE spell > 0 GROUP BY game_id, spell
"""

GAME_LAST_MARGIN_SQL = """
SELECT game_id, period, eventnum, score_margin FROM (
  SELECT game_id, period, eventnum, score_margin,
         ROW_NUMBER() OVER (PARTITION BY game_id ORDER BY period DESC, eventnum DESC, score_margin DESC) AS rn
  FROM (SELECT game_id, period, eventnum,
               CASE WHEN scoremargin = 'TIE' THEN 0
                    WHEN regexp_full_match(scoremargin, '-?[0-9]+') THEN TRY_CAST(scoremargin AS INTEGER) END
                   AS score_margin
        FROM play_by_play)
  WHERE score_margin IS NOT NULL AND period IS NOT NULL AND eventnum IS NOT NULL)
WHERE rn = 1
"""

STREAM_DEDUP_PLAYS_SQL = "SELECT DISTINCT * FROM play_by_play"
