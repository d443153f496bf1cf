"""Group documents whose SimHash fingerprints differ in few bits.

Two fingerprints at most ``2 r`` bits apart have a value between them that differs from
each in at most ``r`` bits. So every fingerprint stands for all values within ``r`` bits,
and fingerprints that share such a value are linked; no other pair is ever looked at.

The values are dealt out by their leading bits. All values of a fingerprint with the same
leading bits travel as one row and are listed only where they arrive, which keeps the
shuffle about a hundred times smaller than the values themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lategame.llm.components import connected_components, smallest_linked
from lategame.llm.storage import stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
#: Fingerprints per leading-bits group that the shuffle aims at.
GROUP_SIZE = 2048
#: Values listed at a time inside a group (about 100 MB).
LISTED = 4_000_000
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SEED = 42


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    last = max(len(words) - shingle, 0)
    ones, total = np.zeros(64, dtype=np.int64), last + 1
    for a in range(0, total, 65_536):  # long texts in parts
        part = words[a : min(a + 65_536, total) + shingle - 1]
        parts = map(b" ".join, zip(*(part[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(s, _SEED) for s in parts], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    packed = np.packbits(ones * 2 > total, bitorder="little")
    return int(packed.view("<i8")[0])


def _mark(shingle: int):
    """A function that gives the fingerprint of each text."""

    @F.pandas_udf("long")
    def marked(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return marked


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``fingerprint`` (long) of every document; null texts have fingerprint 0."""
    return docs.select(id_col, _mark(shingle)(text_col).alias("fingerprint"))


def _flips(bits: int, most: int) -> np.ndarray:
    """Masks of up to ``most`` of the lowest ``bits`` bits."""
    ones = [sum(1 << b for b in chosen) for n in range(most + 1) for chosen in combinations(range(bits), n)]
    return np.array(ones, dtype=np.uint64)


def _near(values: np.ndarray, left: np.ndarray, bits: int, radius: int) -> Iterator[np.ndarray]:
    """Pairs (index, index) of fingerprints that reach the same value.

    ``left`` says how many of the lowest ``bits`` bits each may still change. Too many
    values to list at once are split by their next bit.
    """
    listed = sum(int((left == n).sum()) * math.comb(bits, k) for n in range(radius + 1) for k in range(n + 1))
    if len(values) < 2:
        return
    if listed > LISTED and bits > 8:
        upper = (values["v"] >> np.uint64(bits - 1)) & np.uint64(1)
        for side in (0, 1):
            still = left - (upper != side)
            yield from _near(values[still >= 0], still[still >= 0], bits - 1, radius)
        return
    low = values["v"] & np.uint64((1 << bits) - 1)
    reached, owner = [], []
    for n in range(radius + 1):
        own, masks = np.flatnonzero(left == n), _flips(bits, n)
        reached.append((low[own][:, None] ^ masks).ravel())
        owner.append(np.repeat(values["i"][own], len(masks)))
    reached, owner = np.concatenate(reached), np.concatenate(owner)
    order = np.argsort(reached, kind="stable")
    reached, owner = reached[order], owner[order]
    same = reached[1:] == reached[:-1]
    yield np.unique(np.stack([owner[:-1][same], owner[1:][same]], axis=1), axis=0)


def near_links(marks: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links between distinct fingerprints at most ``max_distance`` (even) bits apart.

    ``marks`` has one long column without repeats. Fingerprints that are linked come out
    linked, directly or through others at most that far from their neighbours; so the
    number of links grows with the fingerprints, not with the pairs.
    """
    radius, name = max_distance // 2, marks.columns[0]
    lead = min(32, max(6, math.ceil(math.log2(max(marks.count(), 1) / GROUP_SIZE))))
    rest = 64 - lead
    masks = F.array(*[F.lit(int(m)) for m in _flips(lead, radius)])
    leading = F.shiftrightunsigned(F.col(name), rest)
    dealt = marks.select(F.explode(F.transform(masks, lambda m: leading.bitwiseXOR(m))).alias("lead"), F.col(name).alias("mark"))

    def linked(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        marks = np.sort(group["mark"].to_numpy())
        values = np.zeros(len(marks), dtype=[("v", np.uint64), ("i", np.int64)])
        values["v"], values["i"] = marks.view(np.uint64), np.arange(len(marks))
        left = radius - np.bitwise_count((values["v"] >> np.uint64(rest)) ^ np.uint64(key[0])).astype(np.int64)
        found = [*_near(values, left, rest, radius), np.zeros((0, 2), dtype=np.int64)]
        pairs = np.concatenate(found)
        apart = np.bitwise_count(values["v"][pairs[:, 0]] ^ values["v"][pairs[:, 1]])
        root = smallest_linked(len(marks), pairs[apart <= max_distance])
        moved = root != np.arange(len(marks))
        return pd.DataFrame({"a": marks[moved], "b": marks[root[moved]]})

    return dealt.groupBy("lead").applyInPandas(linked, "a long, b long")


def group_by_simhash(
    docs: DataFrame,
    shingle: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The ``fingerprint`` (long), ``component_id`` and ``root`` of every document.

    ``component_id`` is the smallest id reachable over fingerprints that differ in at most
    ``max_distance`` bits, and ``root`` the smallest such fingerprint. Groups can share a
    ``component_id`` where ids repeat, but never a ``root``. One row per input row; rows without an id take no part in
    choosing the smallest. Texts without words share fingerprint 0.
    """
    marked = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    classes = stored(marked.groupBy("fingerprint").agg(F.min(id_col).alias("first")), "fingerprint_classes")
    found = connected_components(near_links(classes.select("fingerprint"), max_distance))
    rooted = classes.join(found, classes["fingerprint"] == found["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = rooted.join(smallest, "root").select("fingerprint", "component_id", "root")
    return marked.join(labels, "fingerprint").select(id_col, "fingerprint", "component_id", "root")


def keep_one_per_group(
    docs: DataFrame,
    shingle: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with one document of each SimHash group, the one with the smallest id.

    Rows without an id all stay. Where several rows of a group share the smallest id, one of
    them stays.
    """
    groups = stored(group_by_simhash(docs, shingle, max_distance, id_col, text_col), "simhash_groups")
    groups = groups.select(F.col(id_col).alias("id"), "fingerprint", "component_id", "root").where("id IS NOT NULL")
    rows = groups.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.min("component_id").alias("lowest"))
    once = rows.where("n = 1 AND id = lowest")
    kept = docs.join(once, docs[id_col] == once["id"], "left_semi").union(docs.where(F.col(id_col).isNull()))
    shared = rows.where("n > 1")
    if shared.isEmpty():
        return kept
    # Rows under a shared id are told apart by their fingerprints.
    several = docs.join(shared, docs[id_col] == shared["id"], "left_semi").select(F.struct("*").alias("row"))
    marked = several.select("row", _mark(shingle)(F.col("row")[text_col]).alias("fingerprint"))
    first = groups.where("id = component_id").distinct().select("id", "fingerprint", "root")
    own = (marked["fingerprint"] == first["fingerprint"]) & (F.col("row")[id_col] == F.col("id"))
    return kept.union(marked.join(first, own).dropDuplicates(["root"]).select("row.*"))


def simhash_report(docs: DataFrame) -> DataFrame:
    """Fingerprint in hexadecimal and group of every document."""
    return group_by_simhash(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
