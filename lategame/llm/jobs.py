"""Entry points: each takes ``(spark, tables_dir)`` and runs one operator over a whole table.

``tables_dir`` holds ``documents.parquet`` (doc_id, text, lang, source, n_chars) and
``embeddings.parquet`` (vec_id, embedding, label). Vocabulary files are looked up in the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lategame.llm import embedding_dedup, language_id, packing, passage_dedup, piece_sampling, secret_scan
from lategame.llm import simhash_dedup, source_mix, spelling, suffix_dedup, token_count, vector_search, whitening
from lategame.llm.storage import documents, embeddings


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: passwords, keys and random-looking strings."""
    return secret_scan.secret_report(documents(spark, tables_dir))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings and the vector that each group keeps."""
    return embedding_dedup.near_vector_report(embeddings(spark, tables_dir))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact token counts and which documents exceed the context."""
    return token_count.token_report(documents(spark, tables_dir))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that an earlier one has."""
    return passage_dedup.passage_report(documents(spark, tables_dir))


def top_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best inner products for every hundredth vector."""
    return vector_search.top_vectors_report(embeddings(spark, tables_dir))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return language_id.language_report(documents(spark, tables_dir))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without byte strings that occur more than once."""
    return suffix_dedup.repeated_string_report(documents(spark, tables_dir))


def near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints and groups of near-duplicate documents."""
    return simhash_dedup.simhash_report(documents(spark, tables_dir))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every tokenised piece in sequences of 1024 tokens."""
    return packing.packing_report(documents(spark, tables_dir))


def sampled_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible sampled segmentation of every document."""
    return piece_sampling.sampled_pieces_report(documents(spark, tables_dir))


def source_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources at target weights takes."""
    return source_mix.mix_sources(documents(spark, tables_dir))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of all documents with the spelling that each is a variant of."""
    return spelling.spelling_variants(documents(spark, tables_dir))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding."""
    return whitening.whiten(embeddings(spark, tables_dir))
