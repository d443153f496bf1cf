"""The play feed read as a stream, and partial results that every micro-batch adds.

Structured Streaming aggregations cannot count distinct values exactly. So each micro-batch is reduced
to partial aggregates at a grain that includes the distinct keys (e.g. hour x game), which are stored as
the batch's own partition of a Parquet table. A batch replayed after a restart replaces its partition,
so together with the query's checkpoint each batch counts exactly once. Results are merged from all
partitions by a group-by, whatever the order of the batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lategame.sources import schemas
from lategame.sources.tables import read_partitioned, write_batch

# State is dealt to so many partitions at most. Every task of a stateful micro-batch reports on all partitions,
# so what the driver gets grows with the square of their number, while state holds little: the open windows.
STATE_PARTITIONS = 32


def play_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw plays arriving as Parquet files in ``source_dir``, with the fixed play schema."""
    reader = spark.readStream.schema(schemas.PLAY_BY_PLAY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def start_stateful(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a query with ``STATE_PARTITIONS`` at most; the session's own setting stays as it is.

    A query takes the setting when it first starts, and keeps it in its checkpoint.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), STATE_PARTITIONS)))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, surfacing its failure if it had one."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_partials(
    stream: DataFrame,
    partial: Callable[[DataFrame], DataFrame],
    root: str,
    schema: T.StructType,
    checkpoint: str,
    publish: Callable[[DataFrame], None] | None = None,
    output_mode: str = "append",
) -> DataFrame:
    """Store ``partial(batch)`` of every waiting micro-batch under ``root`` and return all stored partials.

    ``publish``, if given, gets all partials stored so far after each batch.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(partial(batch).select(*schema.fieldNames()), root, batch_id)
        if publish:
            publish(read_partitioned(batch.sparkSession, root, schema))

    writer = stream.writeStream.foreachBatch(each).outputMode(output_mode)
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    # Only a streaming aggregation, which reports updates, keeps state.
    run_to_end(start_stateful(writer, stream.sparkSession) if output_mode == "update" else writer.start())
    return read_partitioned(stream.sparkSession, root, schema)
