"""Find near-duplicate embeddings by comparing all vectors that share a random hash.

Each pass hashes a vector to the signs of a few random projections and compares all vectors
with equal signs. A link is counted in the first pass in which its two ends meet. The number
of passes follows from the number of vectors, so that a link at the threshold is found with
probability ``RECALL`` in a table of any size, and a closer one with a higher one. Up to some
ten thousand vectors no signs are needed: all pairs are compared.

Equal vectors are compared once, with their number as weight. Links are summed up where they
are found and never listed, so a large group costs comparisons but no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lategame.llm.components import connected_components, smallest_linked
from lategame.llm.storage import stored
from lategame.llm.vectors import dimension, finite, matrix

#: Share of the links at the threshold that are found.
RECALL = 0.9999
#: Vectors that are compared with as many others at a time; larger sets are split.
BLOCK = 2048
#: Comparisons that take as long as moving one vector to where it is compared.
MOVED = 4000
_SEED = 7


def _unit(vector: Column) -> Column:
    norm = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda s, x: s + x * x))
    return F.when(norm > 0, F.transform(vector, lambda x: x / norm))


def plan_passes(count: int, threshold: float, recall: float = RECALL) -> tuple[int, int]:
    """Signs per pass and passes that find links with the least work among ``count`` vectors."""
    same = 1 - math.acos(max(-1.0, min(threshold, 1.0))) / math.pi

    def passes(signs: int) -> int:
        met = same**signs
        return 1 if met >= recall else math.ceil(math.log1p(-recall) / math.log1p(-met)) if met > 1e-12 else 1 << 60

    def work(signs: int) -> float:
        together = count / 2**signs
        return passes(signs) * (MOVED * math.ceil(together / BLOCK) + together)

    signs = min(range(31), key=work)
    return signs, passes(signs)


def near_links(vectors: DataFrame, threshold: float, signs: int, passes: int) -> DataFrame:
    """Links between unit vectors with a cosine of ``threshold`` or more, summed up.

    ``vectors`` has the columns ``id`` (long, unique), ``unit`` and ``weight`` (long). Returns
    ``id``, ``links`` (weight of vectors linked to it) and ``lowest`` (an id that it is linked
    with, directly or not, or its own). An id can have several rows; their ``links`` add up.
    """
    width = dimension(vectors, "unit")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes = np.random.default_rng(_SEED).standard_normal((passes, width, signs))
        places = 1 << np.arange(signs, dtype=np.int64)
        for b in batches:
            x = matrix(b["unit"], width)
            codes = np.stack([(x @ p > 0) @ places for p in planes], axis=1).astype(np.int32)
            yield b.assign(codes=list(codes))

    def linked(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        turn, _, one, other = key
        group = group.sort_values("id", ignore_index=True)
        x, weight, part = matrix(group["unit"], width), group["weight"].to_numpy(), group["part"].to_numpy()
        earlier = np.stack(group["codes"].to_numpy())[:, :turn]
        links, root = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
        left, right = np.flatnonzero(part == one), np.flatnonzero(part == other)
        for k in range(0, len(left), 256):
            rows = left[k : k + 256]
            near = x[rows] @ x[right].T >= threshold
            near &= rows[:, None] != right
            some = near.any(axis=1)
            rows, near = rows[some], near[some]
            for t in range(turn if len(rows) else 0):  # not those that met before
                near &= earlier[rows, t][:, None] != earlier[right, t]
            links[rows] += near @ weight[right]
            if one != other:
                links[right] += weight[rows] @ near
            a, b = np.nonzero(near)
            if len(a):
                pairs = np.stack([rows[a], right[b]], axis=1)
                root = smallest_linked(len(x), np.concatenate([pairs, np.stack([np.arange(len(x)), root], axis=1)]))
        found, ids = links > 0, group["id"].to_numpy()
        return pd.DataFrame({"id": ids[found], "links": links[found], "lowest": ids[root[found]]})

    fields = "id long, unit array<double>, weight long"
    coded = stored(vectors.select("id", "unit", "weight").mapInPandas(hashed, f"{fields}, codes array<int>"), "hashed_vectors")
    met = coded.select("id", F.posexplode("codes").alias("turn", "code"))
    large = met.groupBy("turn", "code").count().where(F.col("count") > BLOCK)
    large = stored(large.select("turn", "code", F.ceil(F.col("count") / BLOCK).cast("int").alias("parts")), "large_sets")
    dealt = (
        coded.select("*", F.posexplode("codes").alias("turn", "code"))
        .join(F.broadcast(large), ["turn", "code"], "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("id", "unit", "weight", "codes", "turn", "code", "part", F.least("part", "with").alias("one"), F.greatest("part", "with").alias("other"))
    )
    return dealt.groupBy("turn", "code", "one", "other").applyInPandas(linked, "id long, links long, lowest long")


def group_near_vectors(
    vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Links and groups of near-duplicate vectors by cosine similarity.

    Returns one row per id: the id, ``n_links`` (other vectors found linked), and
    ``component_id`` (smallest id reachable over links, itself included). Vectors that are
    null, empty, all zero or hold nulls or non-finite numbers link with nothing. Rows that
    repeat an id count as one vector, the smallest that is valid. Rows without an id come
    back as one row without links.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = F.when(finite(vector), vector)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), _unit(usable).alias("unit"))
    units = stored(rows.groupBy("id").agg(F.min("unit").alias("unit")), "unit_vectors")
    there = units.where("id IS NOT NULL AND unit IS NOT NULL")
    distinct = stored(there.groupBy("unit").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight")), "distinct_vectors")
    links = stored(near_links(distinct, threshold, *plan_passes(distinct.count(), threshold)), "near_links")
    groups = connected_components(links.select("id", "lowest")).withColumnRenamed("node", "id")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = (
        distinct.join(counts, "id", "left")
        .join(groups, "id", "left")
        .select(
            "unit",
            (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n"),
            F.coalesce("root", "id").alias("root"),
        )
    )
    known = F.col("id").isNotNull()
    return units.join(found.where("n > 0"), "unit", "left").select(
        F.col("id").alias(id_col),
        F.coalesce(F.when(known, F.col("n")), F.lit(0)).cast("long").alias("n_links"),
        F.coalesce(F.when(known, F.col("root")), "id").alias("component_id"),
    )


def near_vector_report(vectors: DataFrame) -> DataFrame:
    """Links, group and whether each vector is the one its group keeps."""
    kept = F.col("vec_id").eqNullSafe(F.col("component_id"))
    return group_near_vectors(vectors).withColumn("kept", kept)
