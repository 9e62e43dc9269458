"""Session helpers: a tuned local session for tools and tests, and the state root.

Jobs that keep state (checkpoints, written tables, committed positions) put it under
the session's ``spark.checkpoint.dir``, which on a cluster names a shared folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tripwise") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, Arrow, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def state_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Read from ``spark.checkpoint.dir``. Only a local session without that setting gets
    a fresh private folder, which is then registered on the session; a cluster session
    without it is an error, because a machine-local folder would not survive the loss
    of an executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(_CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"set {_CHECKPOINT_KEY} to a shared folder before running stateful jobs")
    root = tempfile.mkdtemp(prefix="tripwise-state-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """The path of a new folder below the state root for one run of a job; its writer creates it."""
    return f"{state_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
