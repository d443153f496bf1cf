"""Exact token counts of texts of any length.

Ordinary texts go to the tokenizer as they are. A huge text is encoded in overlapping
chunks, so memory stays bounded. Where two chunks overlap, their token boundaries are
aligned and the counts are spliced at a boundary that both share and that is proven
stable: no vocabulary piece contains the two characters beside it, so no merge can cross
it in any context. When an overlap holds no such boundary it is widened, at the utmost
until the chunks are one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts above this many characters are encoded in chunks of this size.
CHUNK_CHARS = 50_000
OVERLAP_CHARS = 200
SPACE = "▁"


class ChunkedCounter:
    """Counts the pieces of a byte-pair SentencePiece model whose normaliser keeps texts unchanged."""

    def __init__(self, model_file: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.chunk, self.overlap = chunk, overlap
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        byte = [self.model.is_byte(i) for i in range(len(pieces))]
        # Characters that a token adds to the text; only the first byte of a character counts.
        self.width = np.array(
            [(int(p[3:5], 16) & 0xC0 != 0x80) if b else len(p) for p, b in zip(pieces, byte)], dtype=np.int64
        )
        self.width[self.model.unk_id()] = 1
        self.inner = {p[k : k + 2] for p, b in zip(pieces, byte) if not b for k in range(len(p) - 1)}

    def stable(self, text: str, at: int) -> bool:
        """Whether no merge can join the characters before and after position ``at``."""
        return text[at - 1 : at + 1].replace(" ", SPACE) not in self.inner

    def _ends(self, text: str, start: int, end: int) -> np.ndarray:
        """Where each token of ``text[start:end]`` ends; the encoder puts one space in front."""
        ids = self.model.encode(text[start:end])
        return start - 1 + np.cumsum(self.width[np.asarray(ids, dtype=np.int64)])

    def count(self, text: str) -> int:
        """The number of tokens of the whole text."""
        n = len(text)
        if n <= self.chunk:
            return len(self.model.encode(text))
        total, spliced, start, end = 0, 0, 0, self.chunk
        left = self._ends(text, start, end)
        while end < n:
            overlap, at = self.overlap, None
            while at is None and overlap < end - start:
                following = end - overlap
                right = self._ends(text, following, min(n, end + self.chunk))
                shared = np.intersect1d(left, right)
                shared = shared[(shared > max(following, spliced)) & (shared < end)]
                at = next((int(p) for p in shared[::-1] if self.stable(text, int(p))), None)
                overlap *= 2
            if at is None:  # no stable boundary in the whole chunk: take in more text
                end = min(n, end + (end - start))
                left = self._ends(text, start, end)
                continue
            total += self._between(left, spliced, at)
            spliced, start, end, left = at, following, min(n, end + self.chunk), right
        return total + len(left) - self._upto(left, spliced)

    def _upto(self, ends: np.ndarray, at: int) -> int:
        return int(np.searchsorted(ends, at, side="right")) if at else 0

    def _between(self, ends: np.ndarray, a: int, b: int) -> int:
        return self._upto(ends, b) - self._upto(ends, a)

    def count_all(self, texts: list[str]) -> list[int]:
        """Counts of many texts; short ones are encoded together."""
        short = [t if len(t) <= self.chunk else "" for t in texts]
        counts = [len(ids) for ids in self.model.encode(short, num_threads=1)]
        return [c if len(t) <= self.chunk else self.count(t) for t, c in zip(texts, counts)]


@lru_cache(maxsize=2)
def _counter(model_file: str) -> ChunkedCounter:
    return ChunkedCounter(model_file)


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document.

    ``model_file`` must be readable on every executor. Null texts count as empty; each
    repeated row is counted; other columns are ignored.
    """

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(model_file)
        for texts in batches:
            counts = [counter.count_all(texts.iloc[k : k + 500].tolist()) for k in range(0, len(texts), 500)]
            yield pd.Series([n for part in counts for n in part], dtype="int64")

    text = F.coalesce(text_col, F.lit(""))
    return docs.select(id_col, F.octet_length(text).cast("long").alias("n_bytes"), counted(text).alias("n_tokens"))


def token_report(docs: DataFrame, tokenizers: str | None = None, limit: int = 4096) -> DataFrame:
    """Token counts of all documents and whether each exceeds a context of ``limit`` tokens."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(docs, model).withColumn("over_limit", F.col("n_tokens") > limit)
