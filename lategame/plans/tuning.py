"""Session settings for running the late-game jobs on a cluster.

The heaviest shuffles are the full-row de-duplication of the integrity report (all
play columns), the latest-version group-by (the cleaned play columns) and, when a
register is too big to broadcast, the dimension joins. Everything else shuffles
partial aggregates, which are small. ``cluster_conf`` sizes the shuffle for the
largest of these and leaves adaptive execution to coalesce small partitions, split
skewed ones and turn joins with a small side into broadcasts at run time.
"""

from __future__ import annotations

import math

MIB = 1024 * 1024

# Share of the raw play bytes that the widest shuffle carries (every column).
WIDEST_SHUFFLE_SHARE = 1.0
# Target size of one shuffle partition after adaptive coalescing.
TARGET_PARTITION_BYTES = 256 * MIB


def shuffle_partitions(shuffle_bytes: int, cores: int, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Initial shuffle partitions: enough for ``target_bytes`` each, at least 3 waves of tasks."""
    by_size = math.ceil(max(shuffle_bytes, 1) / target_bytes)
    return max(by_size, 3 * max(cores, 1))


def cluster_conf(input_bytes: int, executors: int, cores_per_executor: int) -> dict[str, str]:
    """Spark settings for a run over ``input_bytes`` of raw plays.

    Pass them to ``SparkSession.builder.config`` (or ``spark-submit --conf``); the
    checkpoint folder (``spark.checkpoint.dir``) must be set separately to a folder
    every executor can reach.
    """
    cores = executors * cores_per_executor
    partitions = shuffle_partitions(int(input_bytes * WIDEST_SHUFFLE_SHARE), cores)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        # Parquet splits by row group; larger splits mean fewer, fuller scan tasks.
        "spark.sql.files.maxPartitionBytes": str(512 * MIB),
        # Registers under this size are broadcast by the planner as well.
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MIB),
        "spark.sql.session.timeZone": "UTC",
    }
