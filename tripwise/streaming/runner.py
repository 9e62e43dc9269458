"""Running streaming queries to completion and writing micro-batches idempotently."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p)


def committed_children(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Names of sub-folders ``<prefix><value>`` of ``folder`` that hold a ``_SUCCESS`` marker."""
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and fs.exists(
            status.getPath().suffix("/_SUCCESS")
        ):
            names.append(name)
    return sorted(names)


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started within use the RocksDB state store, which keeps single entries on disk.

    A query copies the session's settings when it starts, so the session gets its own back.
    """
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, before)


def write_batch_once(df: DataFrame, folder: str, batch_id: int) -> bool:
    """Write one micro-batch to ``folder/batch=<id>`` unless that batch was already committed.

    Returns whether it wrote.

    A micro-batch replayed after a restart finds its committed output and writes
    nothing, so the folder holds every batch exactly once. An attempt that stopped
    before committing left only hidden temporary files, which readers skip.
    """
    target = f"{folder}/batch={batch_id}"
    if path_exists(df.sparkSession, f"{target}/_SUCCESS"):
        return False
    df.write.mode("append").parquet(target)
    return True


def read_through(batch: DataFrame) -> None:
    """Compute a micro-batch that needs no writing.

    Spark stores the state of a micro-batch when the batch is computed, and fails a batch that
    never was. Writers call this when a batch comes again whose results are all written.
    """
    batch.write.format("noop").mode("append").save()


def write_tables_once(batch: DataFrame, batch_id: int, tables: dict[str, DataFrame]) -> None:
    """Write tables derived from one micro-batch, by folder; those already committed are left out."""
    batch.persist()
    try:
        written = [write_batch_once(table, folder, batch_id) for folder, table in tables.items()]
        if not any(written):
            read_through(batch)
    finally:
        batch.unpersist()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder for a stream to watch before anything is written to it."""
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def start(query: DataFrame, checkpoint: str, sink: Callable | str, output_mode: str = "append",
          name: str | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Start a streaming query into ``sink``: a folder (Parquet) or a micro-batch function.

    With ``processing_time`` (such as ``"1 minute"``) the query keeps running and the
    handle is returned; without it, everything available now is processed and the
    query stops by itself.
    """
    writer = query.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if callable(sink):
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format("parquet").option("path", sink)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    with rocksdb_state(query.sparkSession):
        return writer.start()


def run_available(query: DataFrame, checkpoint: str, sink: Callable | str, output_mode: str = "append",
                  name: str | None = None) -> StreamingQuery:
    """Process everything available now, then stop. ``sink`` is a folder (Parquet) or a batch function."""
    handle = start(query, checkpoint, sink, output_mode, name)
    handle.awaitTermination()
    if handle.exception() is not None:
        raise handle.exception()
    return handle


def read_batches(spark: SparkSession, folder: str, schema=None) -> DataFrame:
    """All committed micro-batches of a ``write_batch_once`` folder (without the batch column)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.option("basePath", folder).parquet(f"{folder}/batch=*")
    return df.drop("batch")
