"""Idempotent micro-batch sinks and reading their results back.

``foreachBatch`` may run a batch again after a failure, with the same batch
id and the same rows. Every sink here writes each batch to a location named
by its batch id and replaces it on a re-run, so a batch is never counted
twice; the query checkpoint makes sure no batch is skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hydrofeed.sinks.storage import join_path


def batch_log_writer(target: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's rows under ``batch_id=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(join_path(target, f"batch_id={batch_id}"))

    return write


def latest_per_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the last batch for every key of an update-mode log."""
    columns = [c for c in log.columns if c != "batch_id"]
    last = log.groupBy(*keys).agg(F.max_by(F.struct(*columns), "batch_id").alias("last"))
    return last.select("last.*")


def read_batch_log(spark: SparkSession, target: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, batch_id long").parquet(target)


def start(df: DataFrame, checkpoint: str, foreach: Callable[[DataFrame, int], None] | None = None, *,
          mode: str = "update", trigger: dict | None = None, name: str | None = None,
          sink_path: str | None = None, partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Start a streaming query with a checkpoint; ``trigger`` defaults to every 30 minutes."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"processingTime": "30 minutes"}))
    if foreach is not None:
        return writer.foreachBatch(foreach).start()
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.format("parquet").start(sink_path)
