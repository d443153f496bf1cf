"""Remove passages that an earlier document already has.

A passage is a run of ``window`` words. Most runs occur once, so a first pass counts them
in count-min sketches: every task fills its own, and the merged sketch never estimates
less than the true count. A second pass sends on only runs estimated to repeat and groups
them exactly, so none is lost. The sketch has a fixed largest size; on inputs far beyond
it more runs are sent on, with the same result.

Before anything is grouped across tasks, each task settles the runs it sees in several
documents itself, so a passage that very many documents share travels once per batch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW_WORDS = 13
#: Each of the two rows of the sketch has at most 2**28 counters; a full one has 64 MB.
MOST_BITS = 28
SLICE = 1 << 20
_ODD = np.random.default_rng(3).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class RepeatSketch:
    """A count-min sketch of two rows whose counters stop at 2: none, one, or more."""

    def __init__(self, bits: int):
        self.bits = bits
        self.once = np.zeros((2, (1 << bits) // 8), dtype=np.uint8)
        self.more = np.zeros_like(self.once)

    def _cells(self, row: int, hashes: np.ndarray) -> np.ndarray:
        return (hashes * _ODD[row]) >> np.uint64(64 - self.bits)

    @staticmethod
    def _has(plane: np.ndarray, cells: np.ndarray) -> np.ndarray:
        return (plane[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1

    @staticmethod
    def _mark(plane: np.ndarray, cells: np.ndarray) -> None:
        np.bitwise_or.at(plane, cells >> np.uint64(3), np.uint8(1) << (cells & np.uint64(7)).astype(np.uint8))

    def add(self, hashes: np.ndarray) -> None:
        for row in range(2):
            cells = np.sort(self._cells(row, hashes))
            again = cells[1:] == cells[:-1]
            new = cells[np.concatenate([[True], ~again])] if len(cells) else cells
            self._mark(self.more[row], np.concatenate([cells[1:][again], new[self._has(self.once[row], new)]]))
            self._mark(self.once[row], new)

    def may_repeat(self, hashes: np.ndarray) -> np.ndarray:
        """True for every hash added more than once, and for a few others."""
        return self._has(self.more[0], self._cells(0, hashes)) & self._has(self.more[1], self._cells(1, hashes))


def _packed(plane: np.ndarray) -> bytes:
    """The set bits of a slice as distances, the four bytes of each apart: sparse slices stay small."""
    filled = np.flatnonzero(plane)
    bits = np.flatnonzero(np.unpackbits(plane[filled]))
    gaps = np.diff(filled[bits >> 3] * 8 + (bits & 7), prepend=-1).astype("<u4")
    return zstandard.ZstdCompressor(level=1).compress(gaps.view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpacked(data: bytes, size: int) -> np.ndarray:
    """The slice of ``size`` bytes that ``_packed`` was given."""
    gaps = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=np.uint8).reshape(4, -1).T
    at = np.cumsum(np.ascontiguousarray(gaps).view("<u4").ravel(), dtype=np.int64) - 1
    plane, first = np.zeros(size, dtype=np.uint8), np.flatnonzero(np.diff(at >> 3, prepend=-1))
    if len(at):
        plane[at[first] >> 3] = np.bitwise_or.reduceat(np.uint8(128) >> (at & 7).astype(np.uint8), first)
    return plane


def merged_sketch(hashes_of, texts: DataFrame, bits: int) -> np.ndarray:
    """The ``more`` counters of one sketch over the hashes of all rows, merged slice by slice."""

    size = min(SLICE, 2 * (1 << bits) // 8)

    def filled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sketch = RepeatSketch(bits)
        for b in batches:
            for part in hashes_of(b):
                sketch.add(part)
        once, more = sketch.once.ravel(), sketch.more.ravel()
        for k in range(0, len(once), size):
            row = (k // size, _packed(once[k : k + size]), _packed(more[k : k + size]))
            yield pd.DataFrame([row], columns=["slice", "once", "more"])

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = {}
        for b in batches:
            for part, *planes in b.itertuples(index=False):
                once, more = (_unpacked(p, size) for p in planes)
                if part in total:
                    had_once, had_more = total[part]
                    once, more = once | had_once, more | had_more | (once & had_once)
                total[part] = once, more
        yield pd.DataFrame([(k, _packed(more)) for k, (_, more) in total.items()], columns=["slice", "more"])

    slices = 2 * (1 << bits) // 8 // size
    parts = texts.mapInPandas(filled, "slice int, once binary, more binary").repartition(min(slices, 64), "slice")
    found = sorted(parts.mapInPandas(merged, "slice int, more binary").toLocalIterator(), key=lambda r: r["slice"])
    return np.concatenate([_unpacked(r["more"], size) for r in found]).reshape(2, -1) if found else RepeatSketch(bits).more


def words_of(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8: runs of anything but ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def run_hashes(words: list[bytes], window: int) -> np.ndarray:
    """A 64-bit hash of the ``window`` words that start at each word, where there are so many."""
    n = len(words) - window + 1
    if n < 1:
        return np.zeros(0, dtype=np.uint64)
    one = np.array([xxhash.xxh3_64_intdigest(w) for w in words], dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(window):
        total += one[k : k + n] * _ODD[k + 2]
    total ^= total >> np.uint64(32)
    return total * _ODD[-1]


def _spans(keep: np.ndarray, row: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of stretches of kept, consecutive positions of one row (sorted input)."""
    kept = np.flatnonzero(keep)
    if not len(kept):
        return kept, kept
    breaks = (np.diff(row[kept]) != 0) | (np.diff(at[kept]) != 1)
    return kept[np.concatenate([[True], breaks])], kept[np.concatenate([breaks, [True]])]


def repeated_runs(docs: DataFrame, window: int) -> DataFrame:
    """Stretches of runs that also start in a document with a smaller id.

    ``docs`` has ``id``, ``mark`` (tells apart texts under one id) and ``text``. Returns
    ``id``, ``mark`` and ``runs``: first and last word at which such runs start, as one number.
    """
    texts = docs.where("id IS NOT NULL")
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = min(MOST_BITS, max(17, math.ceil(math.log2(size / 3 + 1))))

    def hashes_of(b: pd.DataFrame) -> Iterator[np.ndarray]:
        for k in range(0, len(b), 1000):
            yield np.concatenate([run_hashes(words_of(t), window) for t in b["text"].iloc[k : k + 1000]])

    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(merged_sketch(hashes_of, texts.select("text"), bits))

    def sent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sketch = RepeatSketch(3)
        sketch.bits, sketch.more = bits, shared.value
        for b in batches:
            parts = []
            for k, text in enumerate(b["text"]):
                h = run_hashes(words_of(text), window)
                at = np.flatnonzero(sketch.may_repeat(h))
                parts.append((h[at], np.full(len(at), k), at))
            h, row, at = (np.concatenate(p) for p in zip(*parts))
            ids, marks = b["id"].to_numpy(), b["mark"].to_numpy()
            # Runs that a smaller id of this batch has are settled here.
            order = np.lexsort((ids[row], h))
            start = np.concatenate([[True], np.diff(h[order]) != 0]) if len(h) else np.zeros(0, dtype=bool)
            smallest = np.empty(len(h), dtype=np.int64)
            smallest[order] = ids[row[order[start]]][np.cumsum(start) - 1] if len(h) else 0
            settled = smallest < ids[row]
            a, z = _spans(settled, row, at)
            o = np.flatnonzero(~settled)
            # Settled stretches get a key of their own, or they would crowd the runs they belong to.
            own = marks[row[a]].view(np.uint64) + at[a].astype(np.uint64) * _ODD[0]
            # What differs from row to row comes first, so that the shuffled rows compress well.
            yield pd.DataFrame(
                {
                    "run": np.concatenate([own, h[o]]).view(np.int64),
                    "at": at[np.concatenate([a, o])].astype(np.int32),
                    "settled": np.concatenate([z - a + 1, np.zeros(len(o), dtype=np.int64)]).astype(np.int32),
                    "id": ids[row[np.concatenate([a, o])]],
                    "mark": marks[row[np.concatenate([a, o])]],
                }
            )

    # ``settled`` is the number of runs in a settled stretch, and 0 for a single run still open.
    runs = texts.mapInPandas(sent, "run long, at int, settled int, id long, mark long")
    smallest = F.min("id").over(Window.partitionBy("run").orderBy("id"))
    found = runs.withColumn("smallest", smallest).where("settled > 0 OR smallest < id")
    first = F.col("at").cast("long")
    last = first + F.greatest(F.col("settled") - 1, F.lit(0))
    return found.groupBy("id", "mark").agg(F.collect_set(F.shiftleft(first, 32).bitwiseOR(last)).alias("runs"))


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document without the words of passages that an earlier document has.

    A word goes if some ``window`` consecutive words around it also start in a document
    with a smaller id; that is judged on the input. Returns the id, ``n_words``,
    ``n_removed`` and ``kept_text`` (the other words joined by one space), one row per input row.
    Null texts have no words. Rows without an id lose nothing and remove nothing; texts
    under the same id do not affect each other.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("mark"), text.alias("text"))
    found = repeated_runs(rows, window)
    joined = rows.join(found.hint("shuffle_hash"), ["id", "mark"], "left")

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def removed(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        out = []
        for text, runs in zip(texts, repeated):
            words = words_of(text)
            gone = np.zeros(len(words) + 1, dtype=np.int64)
            if runs is not None:
                np.add.at(gone, runs >> 32, 1)
                np.add.at(gone, (runs & 0xFFFFFFFF) + window, -1)
            stay = np.cumsum(gone)[:-1] == 0
            kept = b" ".join([words[k] for k in np.flatnonzero(stay)] if runs is not None else words)
            out.append((len(words), len(words) - int(stay.sum()), kept.decode("utf-8", "surrogatepass")))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept_text"])

    return joined.select(F.col("id").alias(id_col), removed("text", "runs").alias("left")).select(id_col, "left.*")


def passage_report(docs: DataFrame) -> DataFrame:
    """Words and removed words per document, with a digest of the text that is left."""
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
