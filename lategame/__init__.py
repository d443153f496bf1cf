"""Late-game ("clutch") basketball analytics on Spark.

The library turns play-by-play logs, a game register and a player register into
late-game player statistics, leaderboards and decade summaries. Every operator is a
lazy ``DataFrame -> DataFrame`` transformation built from native Spark expressions, so
Catalyst can prune columns, push filters into the Parquet scan and keep the work inside
whole-stage code generation.

Layout:

* ``lategame.functions``  column expressions (text flags, clock, margin, seasons, ratios)
* ``lategame.sources``    readers and writers for Parquet and CSV inputs and outputs,
                          and tables kept current by replacing partitions
* ``lategame.operators``  cleaning, features, situations, player and era aggregates,
                          leaderboards, data-quality checks, versioning, sketches
* ``lategame.plans``      the five stored stages, the resumable end-to-end run and the
                          incremental refreshes
* ``lategame.streaming``  Structured Streaming versions of the jobs over a play feed
* ``lategame.jobs``       one entry point per job, taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
