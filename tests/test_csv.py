"""Reading raw inputs from header CSV shards spread under one folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from lategame.operators import cleaning
from lategame.sources import schemas
from lategame.sources.csv import list_shards, read_csv, read_raw

PLAY_HEADER = ",".join(schemas.PLAY_COLUMNS)


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


@pytest.fixture()
def shards():
    """Made-up plays, games and players in three layouts at different depths."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(
        root,
        "play_by_play.csv",
        PLAY_HEADER + "\n"
        "0020000001,1,1,0,4,4:32,TIE,4,7,0,0,Stone 3PT Jump Shot,\n"
        "0020000001,2,3,0,4,,,4,7,0,0,,\"Stone Free Throw 1 of 2\"\n",
    )
    # Reordered, upper-cased names and an extra column, two folders down.
    cols = list(reversed(schemas.PLAY_COLUMNS))
    _write(
        root,
        "2021/late/play_by_play_b.csv",
        "NOTE," + ",".join(c.upper() for c in cols) + "\n"
        + "x," + ",".join({"game_id": "0020000002", "eventnum": "5", "eventmsgtype": "2", "eventmsgactiontype": "1",
                           "period": "4", "pctimestring": " 0:07", "scoremargin": "-3", "person1type": "5",
                           "player1_id": "8", "player2_id": "0", "player3_id": "0", "homedescription": "",
                           "visitordescription": "MISS Reed Layup"}[c] for c in cols) + "\n",
    )
    _write(root, "registers/game/part-0.csv", "game_id,season_id,game_date,team_id_home,team_id_away,extra\n"
           "0020000001,22000,2000-11-01,1,2,z\n0020000002,22000,2000-11-02,2,1,z\n")
    _write(root, "registers/common_player_info.csv", "display_first_last,person_id\nAda Stone,7\nBo Reed,8\n")
    return root


def test_shards_at_any_depth_are_assigned_to_their_input(spark, shards):
    found = list_shards(spark, shards)
    assert len(found["play_by_play"]) == 2 and len(found["game"]) == 1 and len(found["common_player_info"]) == 1


def test_columns_are_taken_by_name_and_empty_text_is_null(spark, shards):
    rows = {r["eventnum"]: r for r in cleaning.clean_plays(read_raw(spark, shards).plays).collect()}
    assert set(rows) == {1, 2, 5}
    assert rows[1]["score_margin"] == 0 and rows[1]["visitordescription"] is None
    assert rows[2]["time_remaining"] is None and rows[2]["score_margin"] == 0
    assert rows[2]["visitordescription"] == "Stone Free Throw 1 of 2"
    assert rows[5]["time_remaining"] == " 0:07" and rows[5]["score_margin"] == -3 and rows[5]["player1_id"] == 8
    assert rows[5]["homedescription"] is None


def test_registers_are_read_by_name(spark, shards):
    inputs = read_raw(spark, shards)
    assert sorted(r["person_id"] for r in inputs.players.collect()) == [7, 8]
    assert inputs.games.columns == list(schemas.GAME_COLUMNS)
    assert {str(r["game_date"]) for r in inputs.games.collect()} == {"2000-11-01", "2000-11-02"}


def test_shard_missing_a_column_fails(spark, shards):
    _write(shards, "more/play_by_play_c.csv", "game_id,eventnum\n0020000003,1\n")
    with pytest.raises(ValueError, match="lacks columns"):
        read_raw(spark, shards)


def test_no_file_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        read_csv(spark, {}, schemas.GAME)


def test_only_files_named_after_an_input_are_read(spark, shards):
    _write(shards, "game_info.csv", "game_id,attendance\n0020000001,100\n")
    _write(shards, "player_notes/common.csv", "a,b\n1,2\n")
    assert len(list_shards(spark, shards)["game"]) == 1


def test_other_files_in_a_folder_named_like_an_input_are_left_alone(spark, shards):
    _write(shards, "game/game_info.csv", "game_id,attendance\n0020000001,100\n")
    _write(shards, "play_by_play/notes.csv", "a,b\n1,2\n")
    found = list_shards(spark, shards)
    assert len(found["game"]) == 1 and len(found["play_by_play"]) == 2


def test_exact_names_only(spark, shards):
    _write(shards, "registers/game.csv", "game_id,season_id,game_date,team_id_home,team_id_away\n0020000001,22000,2000-11-01,1,2\n")
    found = list_shards(spark, shards, exact=True)
    assert {name: [path.split("/")[-1] for path in paths] for name, paths in found.items()} == {
        name: [f"{name}.csv"] for name in ("play_by_play", "game", "common_player_info")
    }
    with pytest.raises(FileNotFoundError):
        read_raw(spark, os.path.join(shards, "registers"), exact=True)


def test_doubled_quotes_whole_numbers_with_decimals_and_folders_with_spaces(spark, shards):
    _write(
        shards,
        "late games/play_by_play_2021_07.csv",
        PLAY_HEADER + "\n" + '0020000001,9.0,1.0,0,4,4:32,TIE,4,4.0,0,0,"Stone ""Ace"", 3PT Jump Shot",\n',
    )
    row = {r["eventnum"]: r for r in read_raw(spark, shards).plays.collect()}[9]
    assert row["player1_id"] == 4 and row["eventmsgtype"] == 1
    assert row["homedescription"] == 'Stone "Ace", 3PT Jump Shot' and row["visitordescription"] is None
