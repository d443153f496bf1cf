"""Remove every stretch of text that occurs more than once, by names of half-length strings.

Whether the string of ``length`` bytes at a position is unique follows from ranks of
half-length strings: a position's rank is joined with the rank half a length further on,
Spark sorts the pairs, and equal neighbours get equal new ranks. Positions whose string is
already unique at the shorter length drop out. Ranks are 64-bit names computed from the
bytes themselves, so the same string gets the same rank in every task and needs no
numbering.

Sorting every position of a corpus would move many times its size. So positions are first
taken together. Among the half-length strings inside the string at a position, one has the
smallest rank; neighbouring positions nearly always share it, and equal strings have equal
ones at the same place. A stretch of positions that share it travels as one row:

1. Stretches whose smallest half is unique hold no repeated string and drop out.
2. The others are ranked by their whole text. Equal ones repeat at all their positions.
3. What is left lies at the ends of repeated passages. There each position is sorted by
   the rank pair of its two halves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lategame.llm.storage import stored

LENGTH = 200
#: Bytes ranked at a time; longer texts go in overlapping parts.
PART = 1 << 20
_MASK = np.uint64(PART - 1)
_BASE = 0x9E3779B97F4A7C15
_LETTER = np.random.default_rng(5).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int) -> np.ndarray:
    steps = np.full(PART + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Ranks:
    """Names of the substrings of up to ``PART`` bytes; equal strings have equal names."""

    def __init__(self, data: bytes):
        letters = _LETTER[np.frombuffer(data, dtype=np.uint8)] * _UP[: len(data)]
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(letters, dtype=np.uint64)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * _DOWN[start])

    def all(self, length: int) -> np.ndarray:
        return _mixed((self.sums[length:] - self.sums[:-length]) * _DOWN[: len(self.sums) - length])


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    k = 1
    while 2 * k <= width:
        x, k = np.minimum(x[:-k], x[k:]), 2 * k
    return np.minimum(x[: len(x) - (width - k)], x[width - k :])


def _parts(data: bytes, length: int) -> Iterator[tuple[int, bytes]]:
    """Parts of a text that together hold every string of ``length`` bytes once."""
    for at in range(0, max(len(data) - length + 1, 0), PART - length + 1):
        yield at, data[at : at + PART]


def _stretches(data: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Stretches of positions that share their smallest half: its rank, theirs, first and last."""
    half = length // 2
    for at, part in _parts(data, length):
        ranks = Ranks(part)
        halves = ranks.all(half)
        # Ties go to the leftmost, as the low bits hold the place.
        smallest = _sliding_min((halves & ~_MASK) | np.arange(len(halves), dtype=np.uint64), length - half + 1)
        first = np.concatenate([[0], np.flatnonzero(np.diff(smallest)) + 1])
        last = np.concatenate([first[1:] - 1, [len(smallest) - 1]])
        place = (smallest[first] & _MASK).astype(np.int64)
        whole = _mixed(ranks.of(first, last + length) + (place - first).astype(np.uint64))
        yield halves[place], whole, at + first, at + last


def _merged(rows: pd.DataFrame, key: list[str]) -> pd.DataFrame:
    """Settle rows with equal ``key`` in one task: they repeat, and one stays to meet other tasks.

    ``times`` becomes 2 for the row that stays and 0 for the settled ones. Settled stretches
    of a text that follow each other become one.
    """
    settled = rows.duplicated(key).to_numpy()
    rows["times"] = np.where(rows.duplicated(key, keep=False), 2, rows["times"]).astype(np.int32)
    done = rows[settled]
    apart = (np.diff(done["mark"], prepend=0) != 0) | (done["first"].to_numpy() != np.roll(done["last"], 1) + 1)
    apart[:1] = True
    whole = done[apart].assign(last=done["last"][np.append(apart[1:], True)[: len(done)]].to_numpy(), times=np.int32(0))
    return pd.concat([rows[~settled], whole])


def _table(parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pd.DataFrame:
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, dtype=np.int64)] * len(names)
    return pd.DataFrame({n: c.view(np.int64) if c.dtype == np.uint64 else c for n, c in zip(names, columns)})


def _range(first: Column, last: Column) -> Column:
    """A stretch as one number; lists of numbers reach Python as plain arrays."""
    return F.shiftleft(first.cast("long"), 32) + last


def _listed(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy("mark", "size").agg(F.collect_set(_range(F.col("first"), F.col("last"))).alias("ranges"))


def repeated_positions(texts: DataFrame, length: int, spare_first: bool = False) -> DataFrame:
    """Stretches of positions whose string of ``length`` bytes occurs elsewhere too.

    ``texts`` has ``mark`` (hash of the text), ``size`` (bytes) and ``text``, one row per
    occurrence. Returns ``mark``, ``size`` and ``ranges``. With ``spare_first``, the first place of each
    string, in order of ``mark`` and position, is left out, and equal texts count as one.
    """

    def sent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            parts, copied = [], b.duplicated(["mark", "size"], keep=False) & (not spare_first)
            once = b.assign(times=np.where(copied, 2, 1)).drop_duplicates(["mark", "size"]).sort_values("mark")
            for mark, size, text, times in once[["mark", "size", "text", "times"]].itertuples(index=False):
                for half, whole, first, last in _stretches(text.encode("utf-8", "surrogatepass"), length):
                    n = len(first)
                    parts.append((half, whole, np.full(n, mark), np.full(n, size), first, last, np.full(n, times)))
            yield _merged(_table(parts, ["half", "whole", "mark", "size", "first", "last", "times"]), ["half", "whole"])

    long_texts = texts.where(F.col("size") >= length)
    rows = long_texts.mapInPandas(
        sent, "half long, whole long, mark long, size int, first int, last int, times int"
    )
    # Rows settled in their task need no company; they are spread by their own place.
    settled = F.col("times") == 0
    rows = rows.withColumn("half", F.when(settled, F.xxhash64("mark", "first")).otherwise(F.col("half")))
    by_half, by_whole = Window.partitionBy("half"), Window.partitionBy("half", "whole")
    ranked = (
        rows.withColumn("equal", F.sum("times").over(by_whole))
        .withColumn("number", (F.dense_rank() if spare_first else F.row_number()).over(by_whole.orderBy("mark", "first")))
        .withColumn("met", F.sum("times").over(by_half))
        .withColumn("open", (F.min("whole").over(by_half) != F.max("whole").over(by_half)).cast("int") if spare_first else F.max((F.col("equal") == 1).cast("int")).over(by_half))
    )
    repeats = settled | (F.col("number" if spare_first else "equal") > 1)
    unclear = ~settled & (F.col("met") > 1) & (F.col("open") == 1) & (F.col("number") == 1)
    ranked = ranked.select("mark", "size", "first", "last", repeats.alias("repeats"), unclear.alias("unclear"))
    ranked = stored(ranked.where("repeats OR unclear"), "ranked_stretches")

    def paired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        half = length // 2
        for b in batches:
            parts, once = [], b.drop_duplicates(["mark", "size"]).sort_values("mark")
            for mark, size, text, ranges in once[["mark", "size", "text", "ranges"]].itertuples(index=False):
                first, last = np.sort(ranges) >> 32, np.sort(ranges) & 0xFFFFFFFF
                for at, part in _parts(text.encode("utf-8", "surrogatepass"), length):
                    ranks, end = Ranks(part), at + len(part) - length
                    inside = (first <= end) & (last >= at)
                    if inside.any():
                        spans = zip(np.maximum(first[inside], at), np.minimum(last[inside], end))
                        p = np.concatenate([np.arange(a, z + 1) for a, z in spans]) - at
                        pair = ranks.of(p, p + half), ranks.of(p + half, p + length)
                        rank, n = _mixed(pair[0] * np.uint64(3) + pair[1]), len(p)
                        parts.append((rank, np.full(n, mark), np.full(n, size), p + at, p + at, np.ones(n, dtype=np.int64)))
            yield _merged(_table(parts, ["pair", "mark", "size", "first", "last", "times"]), ["pair"])

    unclear_texts = long_texts.join(_listed(ranked.where("unclear")).hint("shuffle_hash"), ["mark", "size"])
    pairs = unclear_texts.mapInPandas(paired, "pair long, mark long, size int, first int, last int, times int")
    pairs = pairs.withColumn("pair", F.when(settled, F.xxhash64("mark", "first")).otherwise(F.col("pair")))
    by_pair = Window.partitionBy("pair")
    number = F.dense_rank().over(by_pair.orderBy("mark", "first")) if spare_first else F.sum("times").over(by_pair)
    equal = pairs.withColumn("equal", number).where(settled | (F.col("equal") > 1))
    return _listed(
        ranked.where("repeats").select("mark", "size", "first", "last").union(
            equal.select("mark", "size", "first", "last")
        )
    )


def _with_ranges(docs: DataFrame, length: int, text_col: str, spare_first: bool = False) -> DataFrame:
    """``row`` (all columns of an input row), its ``text`` (null: empty) and repeated ``ranges``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    marks = [F.xxhash64(text).alias("mark"), F.octet_length(text).alias("size"), text.alias("text")]
    found = repeated_positions(docs.select(*marks), length, spare_first)
    return docs.select(F.struct("*").alias("row"), *marks).join(found.hint("shuffle_hash"), ["mark", "size"], "left")


def _covered(size: int, ranges: np.ndarray, length: int) -> np.ndarray:
    """Which bytes of a text lie in a repeated string."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, ranges >> 32, 1)
    np.add.at(change, (ranges & 0xFFFFFFFF) + length, -1)
    return np.cumsum(change)[:-1] > 0


def remove_repeated_strings(
    docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document without the bytes of strings that occur more than once.

    A byte goes if it lies in a string of ``length`` (even) bytes that also starts at any
    other place of the corpus, the same document included; that is judged on the input.
    Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (stretches removed) and ``kept``
    (the other bytes, as binary: a cut can fall inside a character). One row per input row;
    null texts are empty; repeated rows are occurrences like any other.
    """

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def removed(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        out = []
        for text, ranges in zip(texts, repeated):
            data = text.encode("utf-8", "surrogatepass")
            if ranges is None:
                out.append((len(data), 0, 0, data))
                continue
            gone = _covered(len(data), ranges, length)
            spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            out.append((len(data), int(gone.sum()), spans, np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    left = _with_ranges(docs.select(id_col, text_col), length, text_col)
    return left.select(F.col("row")[id_col].alias(id_col), removed("text", "ranges").alias("left")).select(id_col, "left.*")


def cut_repeated_strings(
    docs: DataFrame, length: int = LENGTH, text_col: str = "text", spare_first: bool = True
) -> DataFrame:
    """``docs`` with repeated strings taken out of ``text_col``; all rows and columns stay.

    One place of each string keeps it, so no passage is lost to the corpus; of text that repeats itself
    over and over, one turn stays. Documents with equal texts count as one and lose nothing to each
    other. With ``spare_first=False`` every place is cut. What a cut leaves of a character goes too. Null
    texts stay null.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, repeated: pd.Series) -> pd.Series:
        out = []
        for text, ranges in zip(texts, repeated):
            if ranges is not None:
                data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
                text = data[~_covered(len(data), ranges, length)].tobytes().decode("utf-8", "ignore")
            out.append(text)
        return pd.Series(out, dtype=object)

    left = _with_ranges(docs, length, text_col, spare_first).select("row", cut("text", "ranges").alias("cut"))
    kept = F.when(F.col("row")[text_col].isNotNull(), F.col("cut"))
    return left.select(*[kept.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])


def repeated_string_report(docs: DataFrame) -> DataFrame:
    """Sizes and removed stretches per document, with a digest of the bytes that are left."""
    return remove_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
