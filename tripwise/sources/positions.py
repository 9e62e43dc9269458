"""Consumer positions: deliver each record of a topic log once, over many runs.

How far the log was read is the checkpoint of a stream, so a run reads only what arrived since
the last one, new partitions included, and reads it once. Arrived records are stored before
anything looks at them.

A position maps each partition to its last consumed offset. Every run first stores the
records it delivers with the position they lead to. The caller commits the run once it has
handled them; until then, each new attempt delivers the same records again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.schemas import MESSAGES
from tripwise.streaming.runner import (
    committed_children,
    path_exists,
    read_through,
    run_available,
    write_batch_once,
)


def committed_position(spark: SparkSession, root: str) -> DataFrame | None:
    """``(partition, committed)``: the last consumed offset per partition, or None."""
    run = _runs(spark, root) - 1
    folder = f"{root}/fetched/batch={run}/_part=position"
    if run < 0 or not path_exists(spark, folder):
        return None
    return spark.read.schema(MESSAGES).parquet(folder).select("partition", F.col("offset").alias("committed"))


def _runs(spark: SparkSession, root: str) -> int:
    return len(committed_children(spark, f"{root}/committed", "batch="))


def new_records(log: DataFrame, position: DataFrame | None, new_partitions: bool = False) -> DataFrame:
    """Distinct records after the committed offset of their partition.

    Partitions without a committed offset, and every partition when there is no position,
    start at their end and deliver nothing; with ``new_partitions`` they deliver all they have.
    """
    records = log.dropDuplicates(["partition", "offset"])
    if position is None:
        return records if new_partitions else records.where(F.lit(False))
    known = records.join(position, "partition", "left" if new_partitions else "inner")
    return known.where(F.coalesce(F.col("offset") > F.col("committed"), F.lit(True))).drop("committed")


def _arrived(messages: DataFrame, root: str, run: int, starting: bool) -> DataFrame:
    """What the stream brought since the last committed run, stored below ``root``.

    A reader that is ``starting`` passes over the log's records and needs only the last of each partition.
    """
    spark, folder = messages.sparkSession, f"{root}/arrived/run={run}"

    def store(batch: DataFrame, batch_id: int) -> None:
        kept = batch.select(*MESSAGES.fieldNames())
        if starting:
            kept = kept.groupBy("partition").agg(F.max("offset").alias("offset"))
        if not write_batch_once(kept, folder, batch_id):
            read_through(batch)

    run_available(messages, f"{root}/checkpoint", store)
    stored = [f"{folder}/{name}" for name in committed_children(spark, folder, "batch=")]
    return spark.read.schema(MESSAGES).parquet(*stored) if stored else spark.createDataFrame([], MESSAGES)


def fetch(log: DataFrame, root: str, new_partitions: bool = False) -> tuple[DataFrame, int]:
    """The records not yet consumed, and the number of this run for ``commit``.

    ``log`` is a streaming read of the topic, or a table of the whole log. The first run starts
    at its end and delivers nothing. A stream of a broker that itself begins at the latest
    offsets needs ``new_partitions``: then all that it brings is new, also from partitions
    added later.

    Records are stored together with the position that they lead to. A run that stopped
    before its commit is repeated under the same number with the same records.
    """
    spark = log.sparkSession
    run = _runs(spark, root)
    folder = f"{root}/fetched/batch={run}"
    if not path_exists(spark, f"{folder}/_SUCCESS"):
        if log.isStreaming:
            log = _arrived(log, root, run, starting=run == 0 and not new_partitions)
        previous = committed_position(spark, root)
        ends = log.select("partition", "offset")
        if previous is not None:
            ends = ends.unionByName(previous.withColumnRenamed("committed", "offset"))
        ends = ends.groupBy("partition").agg(F.max("offset").alias("offset"))
        records = new_records(log, previous, new_partitions).select(F.lit("record").alias("_part"), *MESSAGES.fieldNames())
        position = ends.select(
            F.lit("position").alias("_part"),
            *[
                F.col(c) if c in ("partition", "offset") else F.lit(None).cast(MESSAGES[c].dataType).alias(c)
                for c in MESSAGES.fieldNames()
            ],
        )
        records.unionByName(position).write.mode("append").partitionBy("_part").parquet(folder)
    if not path_exists(spark, f"{folder}/_part=record"):
        return spark.createDataFrame([], MESSAGES), run
    return spark.read.schema(MESSAGES).parquet(f"{folder}/_part=record"), run


def commit(spark: SparkSession, root: str, run: int) -> None:
    """Mark the records of a run as consumed; committing a run twice changes nothing."""
    write_batch_once(spark.range(1), f"{root}/committed", run)


def deliver(log: DataFrame, root: str, new_partitions: bool = False) -> DataFrame:
    """Fetch the records not yet consumed and commit them at once; returns the records."""
    records, run = fetch(log, root, new_partitions)
    commit(log.sparkSession, root, run)
    return records
