"""Sample segmentations of texts into SentencePiece pieces, and decode them without loss.

All ways to spell a text with pieces form a lattice. The forward pass adds up the
probability of everything that leads to each place; the backward pass then draws one piece
after another from the end, each in proportion to the paths that it completes. So
segmentations come out with exactly their probability. The random numbers depend on the
row's key and the place in the text alone, so the same row always gets the same
segmentation, wherever and with whatever others it is computed.

No piece continues past the end of a word, so the lattice of a text falls into those of its
words, and the forward pass runs once for each different word; later texts reuse it. Characters that the
vocabulary lacks are spelled with byte pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Stands for a literal "▁" in the text; no valid text holds this code point.
LITERAL = "\udc81"
_WORDS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
#: Characters sampled together, and characters of different words whose lattices are remembered.
TOGETHER = 400_000
REMEMBERED = 1_500_000


class _Codes(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = code = len(self)
        return code


def _uniform(key: np.ndarray, place: np.ndarray) -> np.ndarray:
    """A number in [0, 1) for each pair of key and place."""
    x = key + (place.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / float(1 << 53)


class PieceLattice:
    """The pieces of a model as a trie in arrays, with their log-probabilities.

    Byte-pair models rank their pieces instead of scoring them; a rank r then counts as
    probability proportional to 1 / (r + 1), as word frequencies do. ``sharpness`` above 1
    favours likely segmentations, below 1 it evens them out.
    """

    def __init__(self, model_file: str, sharpness: float = 1.0):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        n = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(n)]
        self.byte_ids = np.zeros(256, dtype=np.int32)
        self.spelled: list[bytes] = []
        nodes, self.piece_at, self.score_at = {"": 0}, [-1], [0.0]
        scores = {i: model.get_score(i) for i in range(n) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        ranked = all(s == int(s) for s in scores.values())
        order = {i: r for r, i in enumerate(sorted(scores, key=lambda i: (-scores[i], i)))}
        for i, piece in enumerate(self.pieces):
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.spelled.append(bytes([int(piece[3:5], 16)]))
                continue
            self.spelled.append(piece.replace(SPACE, " ").encode() if i in scores else b"")
            if i not in scores:
                continue
            for k in range(1, len(piece) + 1):
                if piece[:k] not in nodes:
                    nodes[piece[:k]] = len(self.piece_at)
                    self.piece_at.append(-1)
                    self.score_at.append(0.0)
            self.piece_at[nodes[piece]] = i
            self.score_at[nodes[piece]] = sharpness * (-np.log(order[i] + 1.0) if ranked else scores[i])
        self.piece_at, self.score_at = np.array(self.piece_at, dtype=np.int64), np.array(self.score_at)
        self.missing = float(self.score_at.min()) - 5.0
        links = sorted((nodes[p[:-1]] << 21 | ord(p[-1]), node) for p, node in nodes.items() if p)
        self.link, self.child = (np.array(c, dtype=np.int64) for c in zip(*links))
        self._forget()

    def _forget(self) -> None:
        """Start with no known words."""
        self.codes = _Codes()
        #: Where each known word ends, all of them end to end, and its length.
        self.ends = self.lengths = np.zeros(0, dtype=np.int64)
        #: Pieces in order of the place where they end; those of place p start at ``last[p]``.
        self.start, self.piece = np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int32)
        self.running, self.last = np.zeros(0), np.zeros(2, dtype=np.int32)

    def _learn(self, words: list[str]) -> None:
        """Add the lattices of new words to the known ones."""
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
        lengths = np.array([len(w) for w in words])
        ends, before, pieces = np.cumsum(lengths), len(self.last) - 2, len(self.start)
        start, end, piece, running = self._forward(chars, ends)
        last = np.searchsorted(end, np.arange(1, len(chars) + 2), side="left") + pieces
        self.ends, self.lengths = np.concatenate([self.ends, ends + before]), np.concatenate([self.lengths, lengths])
        self.start = np.concatenate([self.start, (start + before).astype(np.int32)])
        self.piece = np.concatenate([self.piece, piece.astype(np.int32)])
        self.running = np.concatenate([self.running, running])
        self.last = np.concatenate([self.last[:-1], last.astype(np.int32)])

    def _edges(self, chars: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, end, piece and score of all pieces in the words that ``chars`` holds end to end."""
        start = np.arange(len(chars))
        word_end, node, length, found = np.repeat(ends, np.diff(ends, prepend=0)), np.zeros(len(chars), dtype=np.int64), 0, []
        single = np.zeros(len(chars), dtype=bool)
        while len(start):
            key = node << 21 | chars[start + length]
            at = np.minimum(np.searchsorted(self.link, key), len(self.link) - 1)
            on = self.link[at] == key
            start, node, length = start[on], self.child[at[on]], length + 1
            whole = self.piece_at[node] >= 0
            found.append((start[whole], start[whole] + length, self.piece_at[node[whole]], self.score_at[node[whole]]))
            if length == 1:
                single[start[whole]] = True
            more = start + length < word_end[start]
            start, node = start[more], node[more]
        lone = np.flatnonzero(~single)  # spelled in bytes: the code point stands for them
        found.append((lone, lone + 1, len(self.pieces) + chars[lone], np.full(len(lone), self.missing)))
        return tuple(np.concatenate(c) for c in zip(*found))

    def _forward(self, chars: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Pieces by the place where they end, with their running share of all paths to it."""
        start, end, piece, score = self._edges(chars, ends)
        first = np.concatenate([[0], ends[:-1]])
        begins = np.repeat(first, np.diff(ends, prepend=0))
        step = end - begins[end - 1]  # places within a word, worked off in order
        order = np.lexsort((end, step))
        start, end, piece, score, step = start[order], end[order], piece[order], score[order], step[order]
        total, share = np.full(len(chars) + 1, -np.inf), np.empty(len(start))
        bounds = np.searchsorted(step, np.arange(1, (step.max() if len(step) else 0) + 2))
        for a, z in zip(bounds[:-1], bounds[1:]):
            before = np.where(start[a:z] == begins[end[a:z] - 1], 0.0, total[start[a:z]])
            path, groups = before + score[a:z], np.flatnonzero(np.diff(end[a:z], prepend=-1))
            high = np.maximum.reduceat(path, groups)
            size = np.diff(groups, append=z - a)
            weight = np.exp(path - np.repeat(high, size))
            sums = np.add.reduceat(weight, groups)
            total[end[a:z][groups]] = high + np.log(sums)
            share[a:z] = weight / np.repeat(sums, size)
        order = np.argsort(end, kind="stable")
        start, end, piece, share = start[order], end[order], piece[order], share[order]
        # Added up place by place, so that a word's sums do not depend on the words around it.
        place = np.flatnonzero(np.diff(end, prepend=-1))
        size, step = np.diff(place, append=len(end)), 1
        while len(place := place[size > step]):
            size = size[size > step]
            share[place + step] += share[place + step - 1]
            step += 1
        return start, end, piece, share

    def sample(self, texts: list[str], keys: np.ndarray) -> list[np.ndarray]:
        """One segmentation of each text, drawn with the random numbers of its key."""
        if len(self.last) > REMEMBERED:
            self._forget()
        known, words, counts, sizes = len(self.codes), [], [], []
        for text in texts:
            parts = _WORDS.findall(SPACE + text.replace(SPACE, LITERAL).replace(" ", SPACE)) if text else []
            words.extend(map(self.codes.__getitem__, parts))
            counts.append(len(parts))
            sizes.append(len(text) + 1 if text else 0)
        if not words:
            return [np.zeros(0, dtype=np.int32) for _ in texts]
        if len(self.codes) > known:
            self._learn(list(islice(self.codes, known, None)))
        start, piece, running, last = self.start, self.piece, self.running, self.last

        word = np.array(words)
        length, ends = self.lengths[word], self.ends[word]
        stop = np.cumsum(length)  # where each word ends among all texts
        first = np.cumsum([0, *sizes])
        row = np.repeat(np.arange(len(texts)), counts)
        # A word's places here and among the texts differ by ``shift``, those in its own text by ``own``.
        key, shift = keys[row], stop - ends
        own = shift - first[row]
        drawn = np.full(first[-1], -1, dtype=np.int64)
        at, begin = ends, ends - length
        while len(at):
            u = _uniform(key, at + own)
            edge, final = last[at], last[at + 1] - 1
            passed = np.flatnonzero((running[edge] <= u) & (edge < final))
            while len(passed):  # a few pieces end at each place
                edge[passed] += 1
                passed = passed[(running[edge[passed]] <= u[passed]) & (edge[passed] < final[passed])]
            at = start[edge]
            drawn[at + shift] = piece[edge]
            on = at > begin
            at, begin, key, shift, own = at[on], begin[on], key[on], shift[on], own[on]
        return [self._spell(drawn[a:z]) for a, z in zip(first[:-1], first[1:])]

    def _spell(self, drawn: np.ndarray) -> np.ndarray:
        """Piece ids in order, with byte pieces for characters that have none."""
        ids = drawn[drawn >= 0]
        lone = np.flatnonzero(ids >= len(self.pieces))
        if not len(lone):
            return ids.astype(np.int32)
        parts, done = [], 0
        for k in lone:
            letter = chr(int(ids[k]) - len(self.pieces)).replace(LITERAL, SPACE)
            parts += [ids[done:k], self.byte_ids[list(letter.encode("utf-8", "surrogatepass"))]]
            done = k + 1
        return np.concatenate([*parts, ids[done:]]).astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that the pieces spell, without the space put in front."""
        return b"".join(map(self.spelled.__getitem__, ids.tolist()))[1:].decode("utf-8", "surrogatepass")


@lru_cache(maxsize=2)
def _lattice(model_file: str, sharpness: float) -> PieceLattice:
    return PieceLattice(model_file, sharpness)


def sample_pieces(
    docs: DataFrame, model_file: str, sharpness: float = 1.0, seed: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """A sampled segmentation of each text, reproducible for its id and seed.

    Returns the id, ``piece_ids`` (``array<int>``) and ``lossless``: whether they decode to the same text.
    Null and empty texts have no pieces. Rows with equal text and id get equal pieces.
    """

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(model_file, sharpness)
        for batch in batches:
            # Handed back in small parts, so that neither side holds the pieces of a whole batch.
            part = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False)) // TOGETHER
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
            for a, z in zip(cuts, cuts[1:]):
                rows = batch.slice(a, z - a)
                texts = rows["text"].to_pylist()
                drawn = lattice.sample(texts, rows["key"].to_numpy().view(np.uint64))
                same = [lattice.decode(ids) == text for ids, text in zip(drawn, texts)]
                bounds = np.cumsum([0, *map(len, drawn)], dtype=np.int32)
                pieces = pa.ListArray.from_arrays(bounds, np.concatenate([np.zeros(0, dtype=np.int32), *drawn]))
                yield pa.RecordBatch.from_arrays([rows["id"], pieces, pa.array(same, pa.bool_())], ["id", "piece_ids", "lossless"])

    read = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), F.xxhash64(F.lit(seed), id_col).alias("key"))
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, piece_ids array<int>, lossless boolean"
    return read.mapInArrow(sampled, schema).withColumnRenamed("id", id_col)


def decode_pieces(ids: Column, model_file: str) -> Column:
    """The texts that lists of pieces spell."""

    @F.pandas_udf("string")
    def decoded(lists: pd.Series) -> pd.Series:
        lattice = _lattice(model_file, 1.0)
        return pd.Series([lattice.decode(ids) for ids in lists], dtype=object)

    return decoded(ids)


def sampled_pieces_report(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """A sampled segmentation of every document, and whether it decodes to the same text."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sample_pieces(docs, model).select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", "lossless")
