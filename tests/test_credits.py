"""Credit for assists, steals and blocks goes to the player who made them."""

from __future__ import annotations

from lategame.operators.credits import player_credits

PLAYS = (
    "game_id string, eventnum int, eventmsgtype int, period int, time_remaining string, score_margin int, "
    "player1_id long, player2_id long, player3_id long, homedescription string, visitordescription string"
)


def test_second_and_third_persons_are_credited(spark):
    # Made-up clutch plays: 7 loses the ball to 8, 9 blocks 7, 8 assists 7; the last one is too early.
    plays = spark.createDataFrame(
        [
            ("g", 1, 5, 4, "1:00", 0, 7, 8, 0, "Stone Turnover", "Reed STEAL (1 STL)"),
            ("g", 2, 2, 4, "0:50", 0, 7, 0, 9, "MISS Stone Layup", "Hill BLOCK (1 BLK)"),
            ("g", 3, 1, 4, "0:40", 0, 7, 8, 0, "Stone Layup (Reed 1 AST)", None),
            ("g", 4, 1, 3, "0:40", 0, 7, 8, 0, "Stone Layup (Reed 2 AST)", None),
        ],
        PLAYS,
    )
    names = spark.createDataFrame([(8, "Bo Reed"), (8, "BO REED"), (7, "Ada Stone")], "person_id long, display_first_last string")
    rows = {r["player_id"]: tuple(r)[1:] for r in player_credits(plays, names).collect()}
    assert rows[8] == ("BO REED", 1, 1, 0, 0, 0, 0)
    assert rows[9] == (None, 0, 0, 1, 0, 0, 0)
    assert rows[7][:4] == ("Ada Stone", 0, 0, 0) and rows[7][5] == 1
