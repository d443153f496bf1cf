"""Mix document sources to target weights by fitting word budgets exactly.

Every source gets a share of the corpus by weight, at most ``MOST_COPIES`` times its own words.
A source first gives all its documents as often as its target allows in whole. The budget that is
left is a subset-sum problem over document lengths: documents are counted by exact length, most of
the budget is dealt out to all lengths in proportion, and bounded-knapsack dynamic programming
finds numbers of documents per length that fill the rest to the word. Which documents of a length
are taken follows from a seeded hash of the document, so reruns agree.

The dynamic programming runs once per source over its distinct lengths, whatever the number of
documents. No step orders or gathers the documents of one source or length in one task.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lategame.llm.storage import stored

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: No document is taken more often than this.
MOST_COPIES = 3
#: White space that separates words.
SPACES = r"\x20\x09-\x0D"
#: The budget left to the dynamic programming, in lengths of the source's longest document.
FITTED = 4
#: Bits of the draw that one counting step settles; two steps leave a millionth of a group to rank.
DIGIT = 10


def count_words(text: Column) -> Column:
    """Number of words between white space; null texts have none."""
    marks = F.regexp_replace(text, f"[^{SPACES}]+", ".")
    return F.coalesce(F.length(F.regexp_replace(marks, f"[{SPACES}]+", "")), F.lit(0)).cast("long")


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0) -> np.ndarray:
    """How many documents of each length to take so that their words come nearest to ``budget``.

    ``lengths`` are distinct and positive. Sums under the budget win over equally near ones above.
    """
    total = int(lengths @ counts)
    taken = np.zeros(len(lengths), dtype=np.int64)
    if budget <= 0 or not total:
        return taken
    longest = int(lengths.max())
    reserve = FITTED * longest
    share = counts * (max(budget - reserve, 0) / total)
    taken = np.minimum(np.floor(share).astype(np.int64), counts)
    left = budget - int(lengths @ taken)
    for k in np.argsort(taken - share, kind="stable"):  # largest remainders first
        if taken[k] < counts[k] and left - lengths[k] >= reserve:
            taken[k] += 1
            left -= int(lengths[k])

    # Parts of 1, 2, 4, ... documents of a length make up any number of them.
    top, parts = min(2 * left, left + longest), []
    for k in np.random.default_rng(seed).permutation(len(lengths)):
        spare, size = min(int(counts[k] - taken[k]), top // int(lengths[k])), 1
        while spare > 0:
            parts.append((min(size, spare), k))
            spare, size = spare - size, 2 * size
    parts.sort(key=lambda part: part[0])
    reached, last = np.zeros(top + 1, dtype=bool), np.zeros(top + 1, dtype=np.int32)
    reached[0] = True
    for i, (number, k) in enumerate(parts):
        if reached[left]:
            break
        words = number * int(lengths[k])
        fresh = np.flatnonzero(reached[: top + 1 - words] & ~reached[words:]) + words
        reached[fresh], last[fresh] = True, i
    sums = np.flatnonzero(reached)
    at = int(sums[np.argmin(np.abs(sums - left))])
    while at:
        number, k = parts[last[at]]
        taken[k] += number
        at -= number * int(lengths[k])
    return taken


def _numbered(sources: DataFrame) -> DataFrame:
    """Sources with their position by name, null last; ordered in ranges, not in one task."""
    by_name = F.col("source").asc_nulls_last()
    ranged = stored(sources.repartitionByRange(by_name).withColumn("range", F.spark_partition_id()), "sources")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("range").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(by_name)) - 1
    return ranged.join(before, "range").select("source", "source_size", (F.col("before") + place).alias("place"))


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """The ``target`` of each source (``source``, ``source_size``) in words.

    All words are shared by weight. A share above ``most`` times the source's size stops there,
    and the excess goes to the other sources by weight until no share is above.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    weighed = stored(_numbered(sources).withColumn("weight", weight.cast("long")), "weighed_sources")
    limit, size = most * F.col("source_size"), F.sum("source_size")
    total = weighed.agg(size).first()[0] or 0
    full, state = F.lit(False), None
    while True:  # each turn adds sources to the full ones; the driver sees their sums alone
        sums = weighed.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight"))), F.count_if(full)).first()
        words, rest = total - (sums[0] or 0), sums[1] or 1
        if sums[2] == state:
            return weighed.select("source", "source_size", F.when(full, limit.cast("double")).otherwise(share).alias("target"))
        state, share = sums[2], (F.lit(float(words)) * F.col("weight")) / F.lit(float(rest))
        full = share >= limit


def plan_mix(lengths: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """For each source and length (``n`` documents): ``copies`` of all, and ``extra`` taken once more."""

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size", ignore_index=True)
        whole, target = int(group["source_size"][0]), float(group["target"][0])
        copies = int(target // whole) if whole else 0
        some = group["size"].to_numpy() > 0
        group["copies"], group["extra"] = copies, 0
        extra = fit_budget(group["size"].to_numpy()[some], group["n"].to_numpy()[some], round(target - copies * whole), seed)
        group.loc[some, "extra"] = extra
        return group[["source", "source_size", "target", "size", "n", "copies", "extra"]]

    named = lengths.withColumnRenamed("source", "own")
    joined = named.join(targets, F.col("own").eqNullSafe(F.col("source"))).drop("own")
    schema = "source string, source_size long, target double, size long, n long, copies long, extra long"
    return joined.groupBy("source").applyInPandas(fit, schema)


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Documents with the plan of their source and length."""
    plan = plan.withColumnsRenamed({"source": "of", "size": "words"})
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("words"))).drop("of", "words")


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How many words of every document the mix takes.

    Returns one row per input row: the id, ``size`` in words, ``source_size``, the ``target`` of its
    source, and ``taken``: the size times the number of copies. A null source is a source of its own,
    the last one. Null and empty texts have size 0. Rows with equal id and text are interchangeable.
    An empty table gives an empty result.
    """
    draw = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), count_words(F.col(text_col)).alias("size"), draw.alias("draw")
    )
    rows = stored(rows, "sized_documents")
    lengths = stored(rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "document_lengths")
    sources = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    plan = stored(plan_mix(lengths, source_targets(sources, weights), seed), "mix_plan")

    # The ``extra`` smallest draws of a length are taken. Counts by the leading bits of the draw find
    # where they end; only documents that share those bits with the last one are ranked.
    some, settled = plan.where("extra > 0 AND extra < n").select("source", "size", "extra").withColumn("lead", F.lit(0)), 0
    for _ in range(2):
        settled += DIGIT
        lead = F.shiftrightunsigned("draw", 64 - settled).cast("long")
        near = _with_plan(rows, some.withColumnRenamed("lead", "above"))
        digits = near.where(F.shiftright(lead, DIGIT) == F.col("above")).groupBy("source", "size", "extra", lead.alias("lead"))
        running = Window.partitionBy("source", "size").orderBy("lead").rowsBetween(Window.unboundedPreceding, -1)
        counted = digits.agg(F.count(F.lit(1)).alias("n")).withColumn("before", F.coalesce(F.sum("n").over(running), F.lit(0)))
        last = (F.col("before") < F.col("extra")) & (F.col("before") + F.col("n") >= F.col("extra"))
        some = stored(counted.where(last).select("source", "size", (F.col("extra") - F.col("before")).alias("extra"), "lead"), "last_draws")

    ends = some.select("source", "size", F.col("extra").alias("ranked"), F.col("lead").alias("end"))
    ends = ends.withColumnsRenamed({"source": "of", "size": "words"})
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("words"))
    planned = _with_plan(rows, plan.join(ends, same, "left").drop("of", "words"))
    lead = F.shiftrightunsigned("draw", 64 - settled).cast("long")
    place = F.row_number().over(Window.partitionBy("source", "size").orderBy("draw"))
    tied = F.coalesce(lead == F.col("end"), F.lit(False))
    parts = [
        planned.where(tied).withColumn("more", place <= F.col("ranked")),
        planned.where(~tied).withColumn("more", F.coalesce(lead < F.col("end"), F.col("extra") > 0)),
    ]
    taken = F.col("size") * (F.col("copies") + F.col("more").cast("long"))
    return reduce(DataFrame.union, parts).select(F.col("id").alias(id_col), "size", "source_size", "target", taken.alias("taken"))
