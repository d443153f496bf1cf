"""Reading inputs and storing intermediate results where every executor can reach them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lategame.sources.tables import read_table, work_dir

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document table under ``tables_dir``."""
    return read_table(spark, tables_dir, "documents")


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embedding table under ``tables_dir``."""
    return read_table(spark, tables_dir, "embeddings")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    The result no longer depends on earlier shuffle files, so losing an executor later
    costs only the work done since.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
