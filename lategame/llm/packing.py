"""Pack tokenised documents into as few fixed-length sequences as possible.

Tokenising happens once, in parallel. The packing itself needs only how many pieces
there are of each length, which is at most ``capacity`` numbers whatever the size of the
corpus. The plan looks for pieces that complete each other: for the space left beside a
long piece it looks up one length, two or three lengths that add up to it exactly, and
uses the combination as often as the supply allows. Where no combination fits exactly,
the longest piece that fits goes in and the search goes on with the space that is left.
The plan then says, for the n-th piece of each length, its sequence and offset, and the
pieces find their place by a join.
"""

from __future__ import annotations

import json
import os
import re
import sys
import zlib
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lategame.llm.storage import stored

CAPACITY = 1024
END_OF_TEXT = 2
#: How the vocabulary splits texts before merging: contractions, words, numbers, signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words remembered per Python worker, about 150 MB.
REMEMBERED = 1_000_000
#: Token ids handed back to Spark at a time.
TOGETHER = 500_000


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class WordEncoder(dict):
    """Token ids (little-endian 32-bit) of texts under a byte-level vocabulary file.

    A space with text on one side always starts a new unit of the split pattern, so the
    ids of `` word`` are the same wherever it stands and are remembered.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        with open(vocabulary, encoding="utf-8") as f:
            spec = json.load(f)
        letters, special = _byte_letters(), {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.special = special
        self.model = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.enclosed = re.compile(r"\s \s").search

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self._ids(" " + word)
        return ids

    def _ids(self, text: str) -> bytes:
        ids = array("I", self.model.encode_ordinary(text))
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of the whole text; strings of special tokens become those tokens."""
        if len(self) > REMEMBERED:
            self.clear()
        if any(s in text for s in self.special):
            return np.array(self.model.encode(text, allowed_special="all"), dtype="<u4").tobytes()
        if self.enclosed(text):
            return self._ids(text)
        first, *rest = text.split(" ")
        return self._ids(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> WordEncoder:
    return WordEncoder(vocabulary)


def id_list(ids: bytes) -> np.ndarray:
    """The token ids themselves, to keep with each piece (``array<int>``)."""
    return np.frombuffer(ids, dtype="<u4").astype(np.int32)


def cut_pieces(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = CAPACITY,
    payload: tuple[Callable[[bytes], object], str] = (id_list, "array<int>"),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise documents, end each with an end-of-text id and cut those over ``capacity``.

    All pieces of a long document but its first are full. Null texts are empty and, like these, one piece with
    the end-of-text id alone. Repeated rows are packed each time. Returns the id, ``piece``,
    ``start``, ``length``, ``payload`` (what the given function makes of the piece's
    ids), and ``task`` and ``nth``: the piece is the ``nth`` of its length in that task.
    """
    keep, kind = payload
    end = np.array([END_OF_TEXT], dtype="<u4").tobytes()

    columns = ["id", "piece", "start", "length", "payload", "task", "nth"]

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, task, seen, rows, size = _encoder(vocabulary), TaskContext.get().partitionId(), Counter(), [], 0
        for batch in batches:
            for identity, text in zip(batch["id"], batch["text"]):
                ids = encoder.encode(text) + end
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n, capacity), n] if n > capacity else [0, n]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((identity, k, a, b - a, keep(ids[4 * a : 4 * b]), task, seen[b - a]))
                    seen[b - a] += 1
                    size += b - a
                    if size >= TOGETHER:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, size = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    schema = f"id {docs.schema[id_col].dataType.simpleString()}, piece int, start long, length long, payload {kind}, task int, nth long"
    read = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return read.mapInPandas(pieces, schema).withColumnRenamed("id", id_col)


def _exact(supply: np.ndarray, gap: int, most: int = 3) -> list[int] | None:
    """Up to ``most`` available lengths that add up to ``gap``, longest first."""
    if supply[gap] > 0:
        return [gap]
    if most < 2:
        return None
    there = supply > 0
    firsts = np.flatnonzero(there[1:gap] & there[gap - 1 : 0 : -1]) + 1
    for a in firsts[::-1]:
        if 2 * a != gap or supply[a] > 1:
            return [int(a), int(gap - a)]
    if most < 3:
        return None
    for a in np.flatnonzero(there[:gap])[::-1]:
        supply[a] -= 1
        pair = _exact(supply, gap - int(a), 2)
        supply[a] += 1
        if pair and len(pair) == 2:
            return [int(a), *pair]
    return None


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Where pieces go, given how many there are of each length.

    Returns rows (length, first, last, sequence, offset): the pieces of that length
    numbered ``first`` to ``last`` go to as many sequences from ``sequence`` on, at
    ``offset``. The number of rows depends on the number of lengths, not of pieces.
    """
    supply = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        supply[length] = n
    used, sequence, places = np.zeros_like(supply), 0, []
    for longest in range(capacity, 0, -1):
        while supply[longest] > 0:
            parts, gap = [longest], capacity - longest
            supply[longest] -= 1
            while gap:
                if found := _exact(supply, gap):
                    parts, gap = parts + found, 0
                else:
                    fitting = np.flatnonzero(supply[: gap + 1])
                    if not len(fitting):
                        break
                    found, gap = [int(fitting[-1])], gap - int(fitting[-1])
                    parts += found
                np.subtract.at(supply, found, 1)
            np.add.at(supply, parts, 1)
            times = min(int(supply[length]) // n for length, n in Counter(parts).items())
            offset = 0
            for length in parts:
                places.append((length, int(used[length]), int(used[length]) + times - 1, sequence, offset))
                used[length] += times
                supply[length] -= times
                offset += length
            sequence += times
    return places


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece of :func:`cut_pieces` a ``sequence_id`` and an ``offset`` in it.

    Sequences are filled from 0 without gaps. Every piece has one place, whatever its id and however
    often it is repeated. An empty table stays empty.
    """
    pieces = stored(pieces, "pieces")
    spark = pieces.sparkSession
    per_task = stored(pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n")), "piece_counts")
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.createDataFrame(
        plan_sequences(counts, capacity) or [(0, 0, 0, 0, 0)],
        "size long, first long, last long, sequence long, offset long",
    )
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    number = F.col("nth") + F.col("before")
    # The plan has a few thousand rows at most, as it grows with the lengths alone.
    placed = pieces.join(before, ["task", "length"]).join(
        F.broadcast(places), (F.col("length") == F.col("size")) & number.between(F.col("first"), F.col("last"))
    )
    own = [c for c in pieces.columns if c not in ("task", "nth")]
    return placed.select(*own, (F.col("sequence") + number - F.col("first")).alias("sequence_id"), "offset")


def packing_report(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Every piece of the packed corpus with its place and a checksum of its token ids."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack(cut_pieces(docs, vocabulary, payload=(zlib.crc32, "long")))
    return packed.select(
        "doc_id", "piece", "start", "length", F.col("payload").alias("ids_crc32"), "sequence_id", "offset"
    )
