"""Identify the language of texts with a small convolutional network over bytes.

The network is trained here, on the labels of a bounded sample. A window of bytes is
embedded, filters of several widths slide over it, each keeps its highest response, and a
softmax over those gives the language. A text is judged by all of its windows.

To tell texts from junk made of letters, the network can also learn scrambled texts as one
more class. That class is never a result: it only takes probability from the languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes per window, and windows that go through the network together.
WINDOW = 192
TOGETHER = 256
WIDTHS = (2, 3, 4, 5)
FILTERS = 12
EMBEDDED = 6
#: Training sample: about so many texts per language, and so many characters of each.
TEXTS_PER_LANGUAGE = 1500
SAMPLE_CHARS = 1200
#: Texts in the sample over all languages; with very many languages each has fewer.
TEXTS = 300_000
#: Training steps for each language, where there are many.
STEPS_PER_LANGUAGE = 4
UNKNOWN = "und"


def windows(data: bytes, size: int = WINDOW) -> np.ndarray:
    """All windows of a text side by side, the last filled up with zeros."""
    rows = max(1, -(-len(data) // size))
    return np.frombuffer(data.ljust(rows * size, b"\0"), dtype=np.uint8).reshape(rows, size)


@dataclass
class ByteNetwork:
    """Embedding, filters (narrow ones are zero beyond their width) and output layer."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], rng: np.random.Generator, classes: int) -> ByteNetwork:
        n, small = len(WIDTHS) * FILTERS, lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        zeros = lambda k: np.zeros(k, dtype=np.float32)
        filters = small(max(WIDTHS) * EMBEDDED, n) * cls.reach()
        return cls(languages, small(256, EMBEDDED), filters, zeros(n), small(n, classes), zeros(classes))

    @staticmethod
    def reach() -> np.ndarray:
        """1 where a filter of its width has weights, else 0."""
        widths = np.repeat(WIDTHS, FILTERS)
        return (np.repeat(np.arange(max(WIDTHS)), EMBEDDED)[:, None] < widths).astype(np.float32)

    def patches(self, x: np.ndarray) -> np.ndarray:
        """The embedded bytes under the filters at every place of every window."""
        e = self.embedding[x].reshape(len(x), -1)
        places = x.shape[1] - max(WIDTHS) + 1
        view = np.lib.stride_tricks.sliding_window_view(e, max(WIDTHS) * EMBEDDED, axis=1)[:, ::EMBEDDED]
        return np.ascontiguousarray(view).reshape(len(x) * places, -1)

    def pooled(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        patches = self.patches(x)
        return patches, (patches @ self.filters).reshape(len(x), -1, self.filters.shape[1])

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        z = np.maximum(features + self.bias, 0) @ self.output + self.offset
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probabilities of the languages, and of junk if learned, for each window."""
        parts = [x[k : k + TOGETHER] for k in range(0, len(x), TOGETHER)]
        return np.concatenate([self.probabilities(self.pooled(p)[1].max(axis=1)) for p in parts])

    def gradients(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross entropy for embedding, filters, bias, output and offset."""
        patches, responses = self.pooled(x)
        place = responses.argmax(axis=1)
        best = np.take_along_axis(responses, place[:, None], axis=1)[:, 0]
        error = self.probabilities(best)
        error[np.arange(len(y)), y] -= 1
        error /= len(y)
        hidden = np.maximum(best + self.bias, 0)
        back = (error @ self.output.T) * (hidden > 0)
        # Only the place with the highest response of each filter learns.
        used = patches.reshape(len(x), -1, patches.shape[1])[np.arange(len(x))[:, None], place]
        filters = np.einsum("nf,nfd->df", back, used) * self.reach()
        to_bytes = (back[:, :, None] * self.filters.T).reshape(-1, EMBEDDED)
        under = x[np.arange(len(x))[:, None, None], place[:, :, None] + np.arange(max(WIDTHS))].ravel()
        embedding = np.zeros_like(self.embedding)
        np.add.at(embedding, under, to_bytes)
        return [embedding, filters, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]


def scrambled(texts: list[str], count: int) -> list[str]:
    """``count`` texts without sense: shuffled, with random letters, or of few letters."""
    rng, made = np.random.default_rng(12), []
    latin = np.array(list("abcdefghijklmnopqrstuvwxyz"))
    for k, place in enumerate(rng.integers(0, len(texts), count)):
        chars = np.array(list(texts[place]))
        if k % 4 == 0:
            chars = rng.permutation(chars)
        elif k % 4 == 1:
            chars = np.where(np.char.isalpha(chars), rng.choice(latin, len(chars)), chars)
        else:
            chars = rng.choice(latin if k % 4 == 2 else rng.choice(latin, rng.integers(1, 4)), len(chars))
        made.append("".join(chars))
    return made


def train(
    texts: list[str], labels: list[str], steps: int = 700, batch: int = 96, rate: float = 0.01, junk: bool = False
) -> ByteNetwork:
    """Fit the network to labelled texts with Adam; the same input gives the same network.

    With ``junk``, scrambled texts are learned as one more class after the languages.
    """
    rng, languages = np.random.default_rng(11), sorted(set(labels))
    code = {name: k for k, name in enumerate(languages)}
    codes, classes = [code[name] for name in labels], len(languages) + junk
    if junk:
        count = max(len(texts) // len(languages), 100)
        texts, codes = texts + scrambled(texts, count), codes + [len(languages)] * count
    steps = max(steps, STEPS_PER_LANGUAGE * classes)
    parts = [windows(t.encode("utf-8", "replace")) for t in texts]
    x = np.concatenate(parts)
    y = np.repeat(codes, [len(p) for p in parts])
    # Each language is drawn equally often.
    share = 1 / np.bincount(y, minlength=classes)[y]
    network = ByteNetwork.fresh(languages, rng, classes)
    weights = [network.embedding, network.filters, network.bias, network.output, network.offset]
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        chosen = rng.choice(len(x), batch, p=share / share.sum())
        for w, g, m, s in zip(weights, network.gradients(x[chosen], y[chosen]), mean, spread):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            pace = rate * (1 - step / (steps + 1))
            w -= (pace * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return network


def held_out(identity: Column) -> Column:
    """Whether a document is kept from training: the checksum of its id leaves 2 modulo 4."""
    return F.coalesce(F.crc32(identity.cast("string")) % 4 == 2, F.lit(False))


def fit(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang", junk: bool = False
) -> ByteNetwork | None:
    """Train on about ``TEXTS_PER_LANGUAGE`` labelled texts per language, none of them held out.

    Every label is learned that has a text with letters outside the held-out ones. The sample is drawn by a hash of the id, so it is the same every time. Returns None when no
    text with letters has a label.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("lang"))
    labelled = labelled.where(~held_out(F.col("id")) & F.col("id").isNotNull() & F.col("lang").isNotNull())
    counts = labelled.groupBy("lang").count().collect()
    if not counts:
        return None
    each = min(TEXTS_PER_LANGUAGE, max(TEXTS // len(counts), 20))
    shares = docs.sparkSession.createDataFrame([(r["lang"], each / r["count"]) for r in counts], "lang string, share double")
    draw = F.pmod(F.xxhash64(F.lit("draw"), "id"), F.lit(1 << 20)) / (1 << 20)
    start = F.pmod(F.xxhash64("id"), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1).cast("int") + 1
    sample = (
        labelled.join(F.broadcast(shares), "lang")
        .where((draw < F.col("share")) & F.col("text").rlike(r"\p{L}"))
        .select("id", "lang", F.substr("text", start, F.lit(SAMPLE_CHARS)).alias("text"))
        .limit(2 * each * len(counts))
        .toPandas()
        .sort_values(["id", "text"])
    )
    return train(sample["text"].tolist(), sample["lang"].tolist(), junk=junk) if len(sample) else None


def identify(docs: DataFrame, network: ByteNetwork | None, text_col: str = "text") -> Column:
    """A struct of ``lang``, ``score`` and ``known`` for the text in each row of ``docs``.

    The score is the mean probability over all windows of the text, and ``known`` that of all languages
    together; the rest is junk, if the network learned any. Null texts and texts without letters get
    ``und`` and 0, as does everything without a network.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(0.0).alias("known"))
    if network is None:
        return unknown
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("lang string, score double, known double")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        network = shared.value
        for texts in batches:
            scores = []
            for k in range(0, len(texts), 500):
                parts = [windows((t or "").encode("utf-8", "replace")) for t in texts.iloc[k : k + 500]]
                first = np.cumsum([0, *(len(p) for p in parts)])
                each = network.predict(np.concatenate(parts)).astype(np.float64)
                scores.append(np.add.reduceat(each, first[:-1]) / np.diff(first)[:, None])
            p = np.concatenate(scores)[:, : len(network.languages)]
            lang = np.array(network.languages, dtype=object)[p.argmax(axis=1)]
            yield pd.DataFrame({"lang": lang, "score": np.minimum(p.max(axis=1), 1.0), "known": np.minimum(p.sum(axis=1), 1.0)})

    text = F.col(text_col)
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), judged(text)).otherwise(unknown)


def language_report(docs: DataFrame) -> DataFrame:
    """Predicted language of every document, and whether it was kept from training."""
    found = docs.select("doc_id", identify(docs, fit(docs)).alias("found"))
    return found.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
    )
