"""Turn a table of raw documents into packed training sequences.

Five stages, each of which works on all that the one before kept: documents without a
recognisable language go, one document of each group of near copies stays, repeated strings
are cut out, secrets are redacted, and what is left is tokenised and packed. Every stage is
stored before the next one reads it, so a lost executor costs part of one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lategame.llm import language_id, packing, secret_scan, simhash_dedup, suffix_dedup
from lategame.llm.storage import documents, stored


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def recognised_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or without a recognisable language.

    The classifier learns from the labels in ``docs``, and junk from scrambled texts. A document goes if
    it is more likely junk than text in any of the languages. Without any labels the classifier cannot
    judge, so only documents without letters go.
    """
    network = language_id.fit(docs, junk=True)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = docs.select(F.struct("*").alias("row"), language_id.identify(docs, network).alias("found"))
    return judged.where(F.col("found.known") >= 0.5).select("row.*")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each SimHash group.

    Rows without an id all stay; texts without words are one group. Of repeated rows one stays.
    """
    return simhash_dedup.keep_one_per_group(docs)


def without_repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut strings of 200 bytes that occur more than once out of the texts, but for one place of each.

    Documents stay even if nothing is left of their text; null texts stay null.
    """
    return _counted(suffix_dedup.cut_repeated_strings(docs))


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Redact passwords, keys and random-looking strings; all rows stay, and null texts stay null."""
    return _counted(secret_scan.redact_secrets(docs))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the texts and pack them; each row is a piece with its ids and its place.

    Documents with a null or empty text have nothing to pack. Repeated rows are packed each time.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.cut_pieces(docs.where("text <> ''"), vocabulary)).withColumnRenamed("payload", "ids")


STAGES = [
    ("recognised_language", recognised_language),
    ("one_of_near_copies", one_of_near_copies),
    ("without_repeated_strings", without_repeated_strings),
    ("without_secrets", without_secrets),
    ("packed", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the document table under ``tables_dir``."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
