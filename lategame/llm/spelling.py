"""Group spelling variants: words of a corpus that are one letter apart.

A bit-sliced index holds, for each position and letter, the set of words with that letter there,
one bit per word. A word is compared with all indexed words at once by going through its letters:
one set holds the words that agree so far, three others those with one letter replaced, inserted or
left out, whose positions are shifted accordingly.

Two words that are one edit apart agree in one half. So words meet in groups that share a half: of
a group's words, one edit apart can only be words of ``length`` and ``length + 1`` letters that share
the first ``length // 2`` letters or all letters after these. No pair of words is listed; each group
gives a word's number of near words and the most frequent one.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lategame.llm.storage import stored

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 5
MIN_COUNT = 3
#: One in this many words per document is read with a letter missing.
SLIPS = 97
#: Words of a group that are indexed together; larger groups are indexed in parts.
BLOCK = 16_384
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(docs: DataFrame, slips: int = SLIPS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words of at least ``MIN_LETTERS`` letters and how often they occur (``n``), ``MIN_COUNT`` times at least.

    Letters A to Z are lower-cased, others are left as they are. In every document a word may have a slip: if the
    checksum of id and word is a multiple of ``slips``, the letter that the checksum points at is left out.
    Null texts have no words; a null id counts as empty.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"([{LETTERS}]+)"), F.lit(1))
    found = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.explode(runs).alias("run"))
    found = found.where(F.length("run") >= MIN_LETTERS)
    lowered = found.select("id", F.when(F.col("run").rlike("[A-Z]"), F.translate("run", _UPPER, _LOWER)).otherwise(F.col("run")).alias("run"))
    mark = lowered.withColumn("mark", F.crc32(F.concat_ws(":", "id", "run").cast("binary")))
    gone = (F.col("mark") % F.length("run")).cast("int")
    short = F.concat(F.substring("run", F.lit(1), gone), F.substring("run", gone + 2, F.length("run")))
    words = mark.select(F.when(F.col("mark") % slips == 0, short).otherwise(F.col("run")).alias("word"))
    counted = words.where(F.length("word") >= MIN_LETTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= MIN_COUNT)


class PositionIndex:
    """Sets of words by position and letter, as the bits of whole numbers."""

    def __init__(self, words: list[str]):
        places: dict[tuple[int, str], bytearray] = defaultdict(lambda: bytearray(len(words) // 8 + 1))
        lengths: dict[int, bytearray] = defaultdict(lambda: bytearray(len(words) // 8 + 1))
        for k, word in enumerate(words):
            byte, bit = k >> 3, 1 << (k & 7)
            lengths[len(word)][byte] |= bit
            for place in enumerate(word):
                places[place][byte] |= bit
        self.at = {place: int.from_bytes(bits, "little") for place, bits in places.items()}
        self.length = {n: int.from_bytes(bits, "little") for n, bits in lengths.items()}
        self.all = (1 << len(words)) - 1

    def near(self, word: str, shared: int = 0) -> int:
        """The words exactly one edit away, but for those that share the first ``shared`` letters if given."""
        at, same, replaced, longer, shorter, begin = self.at.get, self.all, 0, 0, 0, 0
        for i, letter in enumerate(word):
            here = at((i, letter), 0)
            replaced = replaced & here | same & ~here
            longer = (longer | same) & at((i + 1, letter), 0)
            shorter = shorter & at((i - 1, letter), 0) | same
            same &= here
            if i + 1 == shared:
                begin = same
        size, n = self.length.get, len(word)
        found = replaced & size(n, 0) | (longer | same) & size(n + 1, 0) | shorter & size(n - 1, 0)
        return found & ~begin


def _members(bits: int) -> list[int]:
    found = []
    for byte, value in enumerate(bits.to_bytes(bits.bit_length() // 8 + 1, "little")) if bits else ():
        while value:
            found.append(8 * byte + (value & -value).bit_length() - 1)
            value &= value - 1
    return found


def _halves() -> Column:
    """The groups that a word takes part in: with words as long or longer, and with shorter ones."""
    size = F.length("word")
    groups = []
    for length in (size, size - 1):
        half = F.floor(length / 2).cast("int")
        for tail, text in ((False, F.substring("word", F.lit(1), half)), (True, F.substring("word", size - length + half + 1, size))):
            groups.append(F.struct(length.alias("length"), F.lit(tail).alias("tail"), text.alias("half")))
    return F.filter(F.array(*groups), lambda g: g["length"] >= MIN_LETTERS)


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words`` (``word``, ``n``) with words one edit away: how many, and the most frequent.

    Returns ``word``, ``n_near``, ``form`` and ``form_n``; ties go to the first form in code-point order.
    """

    key = ["length", "tail", "half"]

    def compared(group: pd.DataFrame) -> pd.DataFrame:
        out = []
        # In order of the words, so that the first of equally frequent ones comes first.
        rows = sorted(zip(*(group[c].tolist() for c in (*key, "word", "n", "indexed"))))
        for (length, tail, _), members in groupby(rows, key=itemgetter(0, 1, 2)):
            members = list(members)
            there = [(word, n) for *_, word, n, indexed in members if indexed]
            if len(members) < 2 or not there:
                continue
            index, shared = PositionIndex([word for word, _ in there]), length // 2 if tail else 0
            for word in (m[3] for m in members):
                found = index.near(word, shared)
                # Words of length + 1 meet each other in their own group.
                if len(word) > length:
                    found &= index.length.get(length, 0)
                if near := _members(found):
                    form, n = max((there[k] for k in near), key=itemgetter(1))
                    out.append((word, len(near), form, n))
        return pd.DataFrame(out, columns=["word", "n_near", "form", "form_n"])

    met = stored(words.select("word", "n", F.explode(_halves()).alias("g")).select("word", "n", "g.*"), "word_halves")
    large = met.groupBy(*key).count().where(F.col("count") > BLOCK)
    large = stored(large.select(*key, F.ceil(F.col("count") / BLOCK).cast("int").alias("parts")), "large_halves")
    tasks = max(1, met.count() // BLOCK)
    dealt = (
        met.join(large, key, "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("indexed", F.pmod(F.xxhash64("word"), "parts") == F.col("part"))
        .withColumn("task", F.pmod(F.xxhash64(*key, "part"), F.lit(tasks)))
        .select("task", *key, "word", "n", "indexed")
    )
    partial = dealt.groupBy("task").applyInPandas(compared, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    total = partial.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return total.select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """The end of each chain of forms; every turn doubles the part of the chain that is done."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        step = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(step, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = stored(moved, "word_roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, slips: int = SLIPS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every word of the corpus with the spelling it is a variant of.

    ``form`` is the most frequent word one edit away, if that is at least twice as frequent, and
    ``root`` the end of the chain of forms, or the word itself. ``n_near`` counts the words one edit
    away. An empty table gives an empty result.
    """
    words = stored(count_words(docs, slips, id_col, text_col), "words")
    near = stored(near_words(words), "near_words")
    fits = F.col("form_n") >= 2 * F.col("n")
    joined = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(fits, F.col("form")).alias("form"), F.when(fits, F.col("form_n")).alias("form_n")
    )
    joined = stored(joined, "word_forms")
    roots = _roots(joined.where("form IS NOT NULL"))
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
