"""Job entry points: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the raw inputs as Parquet (``play_by_play.parquet``,
``game.parquet``, ``common_player_info.parquet``). Jobs that store datasets write
them under a fresh folder inside the session's ``spark.checkpoint.dir`` and return
what they read back, so the returned frame's lineage starts at the stored files.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lategame.functions import season_start_year
from lategame.operators import approx, breakdowns, cleaning, credits, eras, features, flow, intervals, leaderboards
from lategame.operators import lineups, names, networks, players, possessions, quality, scoring, situations, versions
from lategame.operators import votes, win_added
from lategame.operators import win_probability as chances
from lategame.plans import stages
from lategame.sources import schemas
from lategame.sources.csv import read_raw
from lategame.sources.tables import Inputs, read_input, read_inputs, read_table, work_dir, write_table

logger = logging.getLogger(__name__)


def _events(spark: SparkSession, tables_dir: str, null_safe: bool = False) -> DataFrame:
    return stages.build_events(read_inputs(spark, tables_dir), null_safe=null_safe)


def _clutch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return situations.clutch_events(_events(spark, tables_dir))


def _stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.player_stats(_clutch(spark, tables_dir))


def _rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.player_rankings(_stats(spark, tables_dir))


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eras.era_summary(_clutch(spark, tables_dir))


def _published(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as dataset ``name`` and return what was stored."""
    out = work_dir(spark, name)
    write_table(df, out, name)
    return read_table(spark, out, name)


# ------------------------------------------------------------- cleaning


def clean_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The game register reduced to five columns, exact repeats removed."""
    return cleaning.clean_games(read_inputs(spark, tables_dir).games)


def clean_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The player register reduced to id and display name, exact repeats removed."""
    return cleaning.clean_players(read_inputs(spark, tables_dir).players)


def clean_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw plays projected to thirteen columns with a normalised margin."""
    return cleaning.clean_plays(read_inputs(spark, tables_dir).plays)


def plays_with_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned plays with their game's season, date and teams."""
    i = read_inputs(spark, tables_dir)
    games = cleaning.clean_games(i.games)
    return cleaning.attach_games(cleaning.clean_plays(i.plays), games)


def plays_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned play table: plays, game attributes and the actor's registered name."""
    return _events(spark, tables_dir).select(*stages.PLAYS_CLEANED_COLUMNS)


def event_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shot, free-throw, points and counter flags of every cleaned play."""
    return _events(spark, tables_dir)


# ------------------------------------------------------------- situations


def clock_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds left in the period parsed from each play's clock text."""
    return situations.clock_seconds(read_input(spark, tables_dir, "play_by_play", ("game_id", "eventnum", "pctimestring")))


def clutch_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned plays in clutch situations, before features are attached."""
    return situations.clutch_plays(plays_cleaned(spark, tables_dir))


def clutch_events_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clutch plays joined back to the feature table on (game_id, eventnum)."""
    events = _events(spark, tables_dir)
    clutch = situations.clutch_plays(events.select(*stages.PLAYS_CLEANED_COLUMNS))
    return situations.clutch_events_joined(clutch, events)


def clock_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean points per clutch event in the final two minutes versus earlier."""
    return situations.clock_split(_clutch(spark, tables_dir))


def clock_split_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clock split with chart labels."""
    return situations.clock_split_series(situations.clock_split(_clutch(spark, tables_dir)))


# ------------------------------------------------------------- players


def clutch_player_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named players' clutch statistics with points per possession and usage."""
    return _rankings(spark, tables_dir)


def points_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty highest clutch point totals, named players or not."""
    return leaderboards.points_preview(_stats(spark, tables_dir))


def top20_clutch_scorers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty named players with the most clutch points."""
    return _published(spark, leaderboards.top_scorers(_rankings(spark, tables_dir)), "top20_clutch_scorers")


def top20_clutch_fg_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty best clutch field-goal rates with at least fifty attempts."""
    return _published(spark, leaderboards.top_fg_pct(_rankings(spark, tables_dir)), "top20_clutch_fg_pct")


def high_usage_low_eff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players using many clutch possessions per game but scoring little per possession."""
    return _published(spark, leaderboards.high_usage_low_efficiency(_rankings(spark, tables_dir)), "high_usage_low_eff")


def low_usage_high_eff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players using few clutch possessions per game but scoring much per possession."""
    return _published(spark, leaderboards.low_usage_high_efficiency(_rankings(spark, tables_dir)), "low_usage_high_eff")


def scorer_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Competition rank of every named player by clutch points."""
    return leaderboards.scorer_ranks(_rankings(spark, tables_dir))


def impact_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clutch impact rating per named player, with its rank."""
    return leaderboards.impact_score(_rankings(spark, tables_dir), player_block_credit(spark, tables_dir))


def player_block_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clutch assists, steals and blocks of the players who made them."""
    plays = plays_with_games(spark, tables_dir)
    return credits.player_credits(plays, read_input(spark, tables_dir, "common_player_info", schemas.PLAYER_COLUMNS))


def votes_vs_clutch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season: players' clutch scoring rank beside their award-vote rank."""
    seasons = breakdowns.season_player_clutch_stats(_clutch(spark, tables_dir))
    players_known = read_input(spark, tables_dir, "common_player_info", ("person_id",))
    return votes.votes_vs_clutch(seasons, read_table(spark, tables_dir, "mvp_votes"), players_known)


# ------------------------------------------------------------- eras


def era_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start year and decade of every season code."""
    return eras.era_buckets(read_input(spark, tables_dir, "game", ("season_id",)))


def era_bias_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-decade clutch totals and rates."""
    return _published(spark, _summary(spark, tables_dir), "era_bias_summary")


def era_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline columns of the decade summary."""
    return eras.era_report(_summary(spark, tables_dir))


def era_fg_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clutch field-goal rate per decade in chart order."""
    return eras.era_fg_series(_summary(spark, tables_dir))


def era_top_scorers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decade, the named players ranked ten or better by clutch points."""
    return eras.era_top_scorers(_clutch(spark, tables_dir))


# ------------------------------------------------------------- stored stages


def _run_to(spark: SparkSession, tables_dir: str, name: str, last: str) -> str:
    out = work_dir(spark, name)
    stages.run_through(spark, read_inputs(spark, tables_dir), out, last)
    return out


def data_setup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage 1: clean and join the raw inputs; store plays_cleaned and events_clean."""
    out = _run_to(spark, tables_dir, "data_setup", "data_setup")
    return read_table(spark, out, "events_clean")


def clutch_engineering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages 1-2: store the clutch events."""
    out = _run_to(spark, tables_dir, "clutch_engineering", "clutch_engineering")
    return read_table(spark, out, "clutch_events")


def player_clutch_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages 1-3: store per-player clutch statistics."""
    out = _run_to(spark, tables_dir, "player_clutch_stats", "player_clutch_stats")
    return read_table(spark, out, "player_clutch_stats")


def rankings_era_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages 1-4: store rankings, leaderboards and the decade summary."""
    out = _run_to(spark, tables_dir, "rankings_era_analysis", "rankings_era_analysis")
    return read_table(spark, out, "clutch_player_rankings")


def clutch_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages 1-5: the two chart series."""
    out = _run_to(spark, tables_dir, "clutch_charts", "rankings_era_analysis")
    return stages.clutch_charts(spark, out)


def clutch_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All five stages from the raw inputs; one row per stored dataset with its count."""
    out = work_dir(spark, "clutch_end_to_end")
    return stages.run_all(spark, read_inputs(spark, tables_dir), out).manifest


def raw_folder_to_rankings(spark: SparkSession, csv_root: str) -> DataFrame:
    """All stages from a downloaded folder of CSV files; returns the stored player rankings.

    Files named exactly like an input are read at any depth, others are left alone.
    """
    out = work_dir(spark, "raw_folder_to_rankings")
    stages.run_all(spark, read_raw(spark, csv_root, exact=True), out)
    return read_table(spark, out, "clutch_player_rankings")


def resume_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A run stopped after the second stage, then restarted on the same output folder."""
    out = work_dir(spark, "resume_end_to_end")
    inputs = read_inputs(spark, tables_dir)
    stages.run_all(spark, inputs, out, stop_after="clutch_engineering")
    return stages.run_all(spark, inputs, out, resume=True).manifest


def parquet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-player statistics stored twice under one name and read back."""
    out = work_dir(spark, "parquet_roundtrip")
    stats = _stats(spark, tables_dir)
    write_table(stats, out, "player_clutch_stats")
    write_table(stats, out, "player_clutch_stats")
    return read_table(spark, out, "player_clutch_stats")


def season_partitioned_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table stored in one folder per season start year; rows per folder."""
    out = work_dir(spark, "season_partitioned_events")
    events = _events(spark, tables_dir).withColumn("season_start_year", season_start_year("season_id"))
    write_table(events, out, "events_by_season", partition_by=["season_start_year"])
    stored = read_table(spark, out, "events_by_season")
    return stored.groupBy(F.col("season_start_year").cast("int").alias("season_start_year")).agg(
        F.count("*").alias("row_count")
    )


# Reference SQL (DuckDB): rows per season start year of the feature table.
SEASON_PARTITIONED_EVENTS_SQL = f"""
SELECT {eras.season_start_year_sql()} AS season_start_year, COUNT(*) AS row_count
FROM ({features.EVENT_FEATURES_SQL}) GROUP BY 1
"""


# ------------------------------------------------------------- variants and breakdowns


def null_safe_player_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player statistics with a missing description read as "no marker"."""
    return players.player_stats(situations.clutch_events(_events(spark, tables_dir, null_safe=True)))


def carry_margin_clutch_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clutch events where a play without a margin takes its game's last known margin."""
    events = stages.build_events(read_inputs(spark, tables_dir), carry_margin=True)
    return situations.clutch_events(events)


def clutch_rule_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline clutch totals under four clutch definitions."""
    return breakdowns.clutch_rule_sweep(_events(spark, tables_dir))


def season_player_clutch_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season and player: clutch games, points, attempts and possessions."""
    return breakdowns.season_player_clutch_stats(_clutch(spark, tables_dir))


def season_type_clutch_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clutch totals per kind of game."""
    return breakdowns.season_type_clutch_split(_clutch(spark, tables_dir))


def clutch_vs_nonclutch_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per named player: scoring and shooting inside versus outside clutch situations."""
    return breakdowns.clutch_vs_nonclutch_players(_events(spark, tables_dir))


def game_clutch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game and season: clutch plays, points and distinct actors."""
    return breakdowns.game_clutch_summary(_clutch(spark, tables_dir))


def player_game_clutch_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player and game: the clutch box line."""
    return breakdowns.player_game_clutch_log(_clutch(spark, tables_dir))


def player_clutch_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per named player: the share of their points scored in clutch situations."""
    return breakdowns.player_clutch_share(_events(spark, tables_dir))


def clutch_shot_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decade: clutch shots split into threes and twos, with their rates."""
    return breakdowns.clutch_shot_profile(_events(spark, tables_dir))


def player_season_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per named player and season: clutch points and the change since the previous clutch season."""
    return breakdowns.player_season_trend(breakdowns.season_player_clutch_stats(_clutch(spark, tables_dir)))


def clutch_win_loss_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per named player: clutch scoring and shooting in games their team won and lost."""
    inputs = read_inputs(spark, tables_dir)
    plays = read_input(spark, tables_dir, "play_by_play", schemas.PLAY_COLUMNS + ("player1_team_id",))
    games = read_input(spark, tables_dir, "game", ("game_id", "team_id_home", "team_id_away", "wl_home"))
    events = stages.build_events(Inputs(plays, inputs.games, inputs.players), keep=("player1_team_id",))
    return breakdowns.clutch_win_loss_split(events, games)


# ------------------------------------------------------------- games, line-ups and ratings


def game_flow_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game: lead changes, ties, largest leads, longest run and the winner's comeback."""
    return flow.game_flow_summary(read_input(spark, tables_dir, "play_by_play", (*flow.POSITION, "scoremargin")))


def final_score_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered final scores beside the points that the plays add up to."""
    return scoring.final_score_check(
        _raw(spark, tables_dir).plays, read_input(spark, tables_dir, "game", ("game_id", "pts_home", "pts_away"))
    )


def _win_probability(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    results = read_input(spark, tables_dir, "game", ("game_id", "wl_home"))
    events = chances.events_with_results(carry_margin_clutch_events(spark, tables_dir), results)
    return chances.predict_late_seasons(_published(spark, events, "events_with_results"))


def clutch_win_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The home team's chance to win at each clutch event since 2015, learned from earlier seasons.

    The error on these seasons is logged beside that of always giving the training mean.
    """
    predicted, error = _win_probability(spark, tables_dir)
    logger.info("held-out error of the win probability: %s", error.first().asDict())
    return predicted


def clutch_win_probability_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean squared error of the win probability since 2015, beside that of the training mean."""
    return _win_probability(spark, tables_dir)[1]


def on_court_plus_minus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game and player: points scored and allowed while on court."""
    return lineups.on_court_plus_minus(_raw(spark, tables_dir).plays)


def passing_network_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passers ranked by how important those are whom they set up."""
    pairs = networks.passes(_raw(spark, tables_dir).plays)
    return networks.passing_network_rank(pairs, lambda df, name: _published(spark, df, name))


def team_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season: teams rated by whom they beat and lost to."""
    return networks.team_strength(
        read_input(spark, tables_dir, "game", ("game_id", "season_id", "team_id_home", "team_id_away", "wl_home"))
    )


def team_possession_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season and team: points scored and allowed per 100 possessions."""
    games = read_input(spark, tables_dir, "game", ("game_id", "season_id", "team_id_home", "team_id_away", "wl_home"))
    return possessions.team_possession_ratings(_raw(spark, tables_dir).plays, games)


def clutch_win_probability_added(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player: how far their late scoring moved their team's chance to win."""
    late = win_added.late_plays(_raw(spark, tables_dir).plays, read_input(spark, tables_dir, "game", ("game_id", "wl_home")))
    return win_added.win_probability_added(_published(spark, late, "late_plays"))


def clutch_rate_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named players' clutch field-goal rate with its 95 percent interval."""
    clutch = _published(spark, _clutch(spark, tables_dir), "clutch_events")
    return intervals.clutch_rate_intervals(
        players.player_rankings(players.player_stats(clutch)), breakdowns.player_game_clutch_log(clutch)
    )


def mvp_vote_share_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Award-vote shares since 2015 predicted from season statistics, learned from earlier seasons.

    The error on these seasons is logged beside that of always giving the earlier mean.
    """
    totals = _published(spark, votes.season_totals(_events(spark, tables_dir, null_safe=True)), "season_totals")
    predicted, error = votes.predict_vote_shares(totals, read_table(spark, tables_dir, "mvp_votes"))
    logger.info("held-out error of the vote shares: %s", error.first().asDict())
    return predicted


def vote_names_to_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registered player behind each name in the award votes."""
    register = read_input(spark, tables_dir, "common_player_info", ("person_id", "display_first_last", "from_year", "to_year"))
    return names.vote_names_to_players(read_table(spark, tables_dir, "mvp_votes"), register)


# ------------------------------------------------------------- data quality


def _raw(spark: SparkSession, tables_dir: str):
    return read_inputs(spark, tables_dir, full=True)


def data_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the raw-input defects that change the clutch numbers."""
    i = _raw(spark, tables_dir)
    return quality.data_integrity_report(i.plays, i.games, i.players)


def duplicate_play_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play keys delivered more than once, with their number of distinct versions."""
    return quality.duplicate_play_keys(_raw(spark, tables_dir).plays)


def orphan_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games with plays but no register row."""
    i = _raw(spark, tables_dir)
    return quality.orphan_plays(i.plays, i.games)


def unknown_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acting player ids missing from the player register."""
    i = _raw(spark, tables_dir)
    return quality.unknown_players(i.plays, i.players)


def conflicting_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Game ids registered with contradicting season, date or teams."""
    return quality.conflicting_games(_raw(spark, tables_dir).games)


def player_name_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered players whose feed name matches none of their registered names."""
    i = _raw(spark, tables_dir)
    return quality.player_name_mismatch(i.plays, i.players)


def quarantine_bad_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store accepted and quarantined raw plays; return the quarantined ones with a reason."""
    i = _raw(spark, tables_dir)
    out = work_dir(spark, "quarantine_bad_plays")
    tagged = quality.with_quarantine_reason(i.plays, i.games)
    write_table(tagged.filter(F.col("reason").isNull()).drop("reason"), out, "plays_accepted")
    write_table(tagged.filter(F.col("reason").isNotNull()), out, "plays_quarantined")
    return read_table(spark, out, "plays_quarantined").select("game_id", "eventnum", "ingested_at", "reason")


def latest_play_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per play key: the most recently delivered version."""
    return versions.latest_play_versions(_raw(spark, tables_dir).plays)


# ------------------------------------------------------------- approximations


def approx_unique_players_by_era(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decade: estimated distinct clutch actors and games."""
    return approx.approx_unique_players_by_era(_clutch(spark, tables_dir))


def approx_player_games_played(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per named player: estimated number of games with a clutch play."""
    return approx.approx_player_games_played(_clutch(spark, tables_dir))


def approx_points_per_poss_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of points per possession among regular clutch players."""
    return approx.approx_points_per_poss_quantiles(_rankings(spark, tables_dir))


def approx_clutch_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actor ids holding at least one percent of all clutch points."""
    return approx.heavy_hitters(_clutch(spark, tables_dir))
