"""Header CSV inputs spread as shards under one folder.

Shards may sit at any depth, order their columns differently and carry extra
columns. Spark's CSV reader binds a schema to columns by position, so the reader here
first learns each shard's header (the first line of every file), then reads each group of shards that share a header with that header's column
order, selects the needed columns by name and casts them to the fixed types.
"""

from __future__ import annotations

import csv as _csv
import re
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lategame.sources import schemas
from lategame.sources.tables import Inputs

INPUT_NAMES = ("play_by_play", "game", "common_player_info")

# A CSV file belongs to an input when its name without ``.csv`` is the input's name, optionally followed
# by shard marks: ``part``, a number or a single letter after ``_``, ``-`` or ``.`` (``game.csv``,
# ``play_by_play-part-b.csv``; not ``game_info.csv``). Files with a mark alone for a name, as Spark writes
# them, belong to the nearest folder above them that is named so (``game/part-00000.csv``).
_SHARD = re.compile(rf"({'|'.join(INPUT_NAMES)})(?:[-_.](?:part|\d+|[a-z]))*", re.IGNORECASE)
_PART = re.compile(r"part-.*|\d+", re.IGNORECASE)
HEADER_READERS = 16


def _csv_files(spark: SparkSession, root: str) -> list[str]:
    """CSV files at any depth under ``root``; only the listing is read, no content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
    return sorted(r["path"] for r in files.load(root).select("path").collect())


def _first_line(spark: SparkSession, path: str) -> str:
    """The header of one file; Spark stops reading after one row."""
    row = spark.read.text(path).first()
    return row["value"] if row else ""


def _owner(names: list[str], exact: bool) -> str | None:
    """The input that a file belongs to, given the folders below the root and the file's name."""
    *folders, name = names
    if exact:
        return name if name in INPUT_NAMES else None
    above = reversed(folders) if _PART.fullmatch(name) else ()
    match = next((m for m in map(_SHARD.fullmatch, (name, *above)) if m), None)
    return match and match[1].lower()


def list_shards(spark: SparkSession, root: str, exact: bool = False) -> dict[str, dict[str, tuple[str, ...]]]:
    """Input name -> {file path: header columns} for the CSV files under ``root``.

    With ``exact``, only files named ``play_by_play.csv``, ``game.csv`` or ``common_player_info.csv`` count.
    """
    base = root.rstrip("/").split("://")[-1].removeprefix("file:")
    owned = {}
    for path in _csv_files(spark, root):
        below = path[path.index(base) + len(base) :] if base in path else path
        if owner := _owner(below.removesuffix(".csv").split("/"), exact):
            owned[path] = owner
    found: dict[str, dict[str, tuple[str, ...]]] = {name: {} for name in INPUT_NAMES}
    with ThreadPool(HEADER_READERS) as pool:
        headers = pool.map(lambda path: _first_line(spark, path), owned)
    for (path, name), header in zip(owned.items(), headers):
        found[name][path] = tuple(_parse_header(header))
    return found


def _parse_header(line: str) -> list[str]:
    return next(_csv.reader([line.lstrip("\ufeff")]))


def _typed(text: F.Column, kind: T.DataType) -> F.Column:
    """``text`` as a value of ``kind``, NULL where it is none; whole numbers may be written ``4.0``."""
    if not isinstance(kind, T.IntegralType):
        return text.try_cast(kind)
    number = text.try_cast("decimal(38,6)")
    return F.when(number == F.floor(number), number).try_cast(kind)


def read_csv(spark: SparkSession, shards: dict[str, tuple[str, ...]], schema: T.StructType) -> DataFrame:
    """CSV files ``{path: header}`` conformed to ``schema``.

    Files sharing a header are read together with that header's column order; columns
    are matched by name, case-insensitively, and cast to the fixed types. A shard
    lacking a needed column raises ``ValueError``. An empty field reads as NULL.
    """
    if not shards:
        raise FileNotFoundError("no CSV shard to read")
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, header in shards.items():
        groups.setdefault(header, []).append(path)

    wanted = {f.name.lower(): f for f in schema.fields}
    parts = []
    for header, paths in groups.items():
        by_lower = {}
        for name in header:
            by_lower.setdefault(name.strip().lower(), name)
        missing = sorted(set(wanted) - set(by_lower))
        if missing:
            raise ValueError(f"CSV shard {sorted(paths)[0]} lacks columns {missing}")
        # Positional names avoid clashes between duplicate or odd header cells.
        raw = T.StructType([T.StructField(f"_c{i}", T.StringType(), True) for i in range(len(header))])
        position = {name: i for i, name in reversed(list(enumerate(header)))}
        df = spark.read.schema(raw).option("header", "true").option("escape", '"').csv(paths)
        cols = []
        for key, field in wanted.items():
            text = F.nullif(F.col(f"_c{position[by_lower[key]]}"), F.lit(""))
            value = text if isinstance(field.dataType, T.StringType) else _typed(text, field.dataType)
            cols.append(value.alias(field.name))
        parts.append(df.select(*cols))
    return reduce(DataFrame.unionByName, parts)


def read_raw(spark: SparkSession, root: str, full: bool = False, exact: bool = False) -> Inputs:
    """The three raw inputs from CSV shards anywhere under ``root``; a missing input is an error.

    By default only the columns the late-game jobs use are read. See :func:`list_shards` for ``exact``.
    """
    shards = list_shards(spark, root, exact)

    def one(name, columns):
        schema = schemas.INPUTS[name] if full else schemas.project(schemas.INPUTS[name], columns)
        return read_csv(spark, shards[name], schema)

    return Inputs(
        plays=one("play_by_play", schemas.PLAY_COLUMNS),
        games=one("game", schemas.GAME_COLUMNS),
        players=one("common_player_info", schemas.PLAYER_COLUMNS),
    )
