"""Fixed schemas of the three raw inputs.

Inputs are read with these types and their columns are chosen by name, so a wider or
reordered source still lands on the same columns. Every column is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, TS, D = T.StringType(), T.IntegerType(), T.LongType(), T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# One row per play as the feed delivers it.
PLAY_BY_PLAY = _schema(
    ("game_id", S),
    ("eventnum", I),
    ("eventmsgtype", I),
    ("eventmsgactiontype", I),
    ("period", I),
    ("wctimestring", S),
    ("pctimestring", S),
    ("homedescription", S),
    ("neutraldescription", S),
    ("visitordescription", S),
    ("score", S),
    ("scoremargin", S),
    ("person1type", I),
    ("player1_id", L),
    ("player1_name", S),
    ("player1_team_id", L),
    ("person2type", I),
    ("player2_id", L),
    ("player2_name", S),
    ("player2_team_id", L),
    ("person3type", I),
    ("player3_id", L),
    ("player3_name", S),
    ("player3_team_id", L),
    ("video_available_flag", I),
    ("ingested_at", TS),
)

# The play columns the late-game jobs read.
PLAY_COLUMNS = (
    "game_id",
    "eventnum",
    "eventmsgtype",
    "eventmsgactiontype",
    "period",
    "pctimestring",
    "scoremargin",
    "person1type",
    "player1_id",
    "player2_id",
    "player3_id",
    "homedescription",
    "visitordescription",
)

GAME = _schema(
    ("game_id", S),
    ("season_id", S),
    ("game_date", D),
    ("season_type", S),
    ("team_id_home", L),
    ("team_abbreviation_home", S),
    ("team_name_home", S),
    ("team_id_away", L),
    ("team_abbreviation_away", S),
    ("team_name_away", S),
    ("matchup_home", S),
    ("wl_home", S),
    ("pts_home", I),
    ("pts_away", I),
    ("attendance", I),
)

GAME_COLUMNS = ("game_id", "season_id", "game_date", "team_id_home", "team_id_away")

COMMON_PLAYER_INFO = _schema(
    ("person_id", L),
    ("first_name", S),
    ("last_name", S),
    ("display_first_last", S),
    ("display_last_comma_first", S),
    ("birthdate", D),
    ("country", S),
    ("height", S),
    ("weight", I),
    ("position", S),
    ("team_id", L),
    ("from_year", I),
    ("to_year", I),
    ("draft_year", S),
)

PLAYER_COLUMNS = ("person_id", "display_first_last")

# Raw input name -> full schema.
INPUTS = {
    "play_by_play": PLAY_BY_PLAY,
    "game": GAME,
    "common_player_info": COMMON_PLAYER_INFO,
}


def project(schema: T.StructType, columns) -> T.StructType:
    """The sub-schema of ``columns``, in that order."""
    by_name = {f.name: f for f in schema.fields}
    return T.StructType([by_name[c] for c in columns])
