"""Parquet datasets: the raw tables, stored stages and a shared work folder."""

from __future__ import annotations

import posixpath
import uuid
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lategame.sources import schemas


@dataclass(frozen=True)
class Inputs:
    """The three raw inputs of every late-game job."""

    plays: DataFrame
    games: DataFrame
    players: DataFrame


def table_path(root: str, name: str) -> str:
    """Location of dataset ``name`` under ``root``: ``root/name.parquet``."""
    return posixpath.join(root.rstrip("/"), f"{name}.parquet")


def conform(df: DataFrame, schema) -> DataFrame:
    """Select ``schema``'s columns by name (case-insensitively) and cast them to its types.

    Extra source columns are dropped; a missing column raises, so a narrower source
    can never turn into silent NULLs.
    """
    lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in lower]
    if missing:
        raise ValueError(f"input lacks columns {missing}; it has {df.columns}")
    cols = []
    for f in schema.fields:
        src = F.col(f"`{lower[f.name.lower()]}`")
        same = df.schema[lower[f.name.lower()]].dataType == f.dataType
        cols.append((src if same else src.try_cast(f.dataType)).alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read stored dataset ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_input(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """Read raw Parquet input ``name`` with its fixed schema, optionally only ``columns``.

    Selecting early lets the Parquet scan read only those columns.
    """
    schema = schemas.INPUTS[name]
    if columns is not None:
        schema = schemas.project(schema, columns)
    return conform(read_table(spark, root, name), schema)


def read_inputs(spark: SparkSession, root: str, full: bool = False) -> Inputs:
    """The three raw inputs under ``root``; by default only the columns the jobs use."""
    return Inputs(
        plays=read_input(spark, root, "play_by_play", None if full else schemas.PLAY_COLUMNS),
        games=read_input(spark, root, "game", None if full else schemas.GAME_COLUMNS),
        players=read_input(spark, root, "common_player_info", None if full else schemas.PLAYER_COLUMNS),
    )


def write_table(df: DataFrame, root: str, name: str, partition_by=None) -> str:
    """Store ``df`` as dataset ``name`` under ``root``, replacing an earlier one.

    Spark commits the files of an overwrite as one job, so readers never see a
    half-written dataset together with the job's ``_SUCCESS`` file.
    """
    path = table_path(root, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_counted(df: DataFrame, root: str, name: str) -> int:
    """``write_table`` that also returns the number of rows written.

    The count is observed inside the write job itself, so it costs no second pass.
    """
    observation = Observation(f"rows_of_{name}")
    write_table(df.observe(observation, F.count(F.lit(1)).alias("rows")), root, name)
    # A frame without partitions reports no metrics: it wrote no rows.
    return int(observation.get.get("rows", 0))


def write_batch(rows: DataFrame, root: str, batch: object) -> None:
    """Store ``rows`` as what ``batch`` adds to the table under ``root``.

    Each batch has a partition of its own, so storing one again replaces what it brought before.
    """
    rows.write.mode("overwrite").parquet(posixpath.join(root, f"batch={quote(str(batch), safe='')}"))


def replace_partitions(rows: DataFrame, root: str, by: str) -> None:
    """Store ``rows`` in the table under ``root``; only the partitions that they lie in are replaced."""
    # Gathered by partition first, large ones split: files grow with the data alone.
    gathered = rows.hint("rebalance", by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    gathered.partitionBy(by).parquet(root)


def read_partitioned(spark: SparkSession, root: str, schema: T.StructType, by: str = "batch") -> DataFrame:
    """The rows of all partitions under ``root``, with the column ``by``; none if nothing was stored yet."""
    schema = T.StructType([*schema.fields, T.StructField(by, T.StringType())])
    try:
        return spark.read.schema(schema).parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate data: ``spark.checkpoint.dir``.

    It must be set by whoever creates the session; a machine-local temporary folder
    would not survive the loss of an executor on a cluster.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    return d


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run of ``name``."""
    return posixpath.join(shared_dir(spark).rstrip("/"), f"{name}-{uuid.uuid4().hex[:12]}")
