"""Find the registered player behind a name that may be misspelled.

Names are compared without case, accents, white space and signs. Two names that differ by one letter
replaced, missing or added become equal when each leaves out the right letter. So every name is looked
up under itself and all its spellings with a letter missing, an ordinary join on text, and only what
meets there is compared.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Seasons before the first and after the last registered one in which a player may still get votes.
MARGIN_YEARS = 1


def _plain_letters() -> tuple[str, str]:
    """Accented letters and the letters they are based on, from Unicode's decompositions."""
    pairs = []
    for code in range(0xC0, 0x2000):
        letter = chr(code)
        base = unicodedata.normalize("NFKD", letter)[0]
        if base != letter and base.isascii() and base.isalpha():
            pairs.append((letter, base))
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


def bare_name(name: Column) -> Column:
    """Lower-case letters of a name, without accents; ``Last, First`` is turned round."""
    turned = F.regexp_replace(name, r"^\s*([^,]+),\s*([^,]+)$", "$2 $1")
    return F.regexp_replace(F.lower(F.translate(turned, *_plain_letters())), r"[^\p{L}]+", "")


def _lookups(name: Column) -> Column:
    """A name and its spellings with one letter missing."""
    without = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1))),
        lambda k: F.concat(F.substring(name, F.lit(1), k - 1), F.substring(name, k + 1, F.length(name))),
    )
    return F.array_distinct(F.array_append(without, name))


def vote_names_to_players(votes: DataFrame, players: DataFrame) -> DataFrame:
    """The registered player whom each (season, name) of the votes most likely means.

    Candidates played around that season. The closest spelling wins; among equally close ones there
    is no answer, unless only one of them played in the season itself.
    """
    names = votes.where("player_name IS NOT NULL").select("season_start_year", "player_name").distinct()
    asked = names.withColumn("asked", bare_name(F.col("player_name")))
    known = (
        players.select("person_id", bare_name(F.col("display_first_last")).alias("known"), "from_year", "to_year")
        .where("known <> ''")
        .distinct()
        .withColumn("key", F.explode(_lookups(F.col("known"))))
    )
    met = asked.where("asked <> ''").withColumn("key", F.explode(_lookups(F.col("asked")))).join(known, "key")
    year, first, last = F.col("season_start_year"), F.coalesce("from_year", F.lit(0)), F.coalesce("to_year", F.lit(9999))
    near = met.where(year.between(first - MARGIN_YEARS, last + MARGIN_YEARS)).withColumns(
        {"edits": F.levenshtein("asked", "known"), "outside": (~year.between(first, last)).cast("int")}
    )
    one = ["season_start_year", "player_name"]
    each = near.where("edits <= 1").groupBy(*one, "person_id").agg(F.min(F.struct("edits", "outside")).alias("fit"))
    best = each.withColumn("best", F.min("fit").over(Window.partitionBy(*one))).where("fit = best")
    single = best.groupBy(*one).agg(F.count("*").alias("n"), F.min("person_id").alias("player_id")).where("n = 1")
    return names.join(single.drop("n"), one, "left")
