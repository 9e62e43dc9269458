"""The click-history table, kept current by rewriting only the cells that new views touch.

Views are stored as sorted chunks, one per customer and hour. A cell holds the chunks of one
UTC month and one bucket of customers, in a folder of its own that never changes. A small
list says which folder is current for each cell; each merge writes new folders for its
cells, then a new list. A merge that stops half way leaves the old list in force, and
merging the same views again changes nothing, so a replayed micro-batch does no harm.
Folders that no list in use names stay until the table's owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.columns import utc_day
from tripwise.operators.clickstream import DEFAULT_BUCKET, bucket_of, history_from_chunks
from tripwise.plans.maintenance import commit_snapshot, current_snapshot

CUSTOMER_BUCKETS = 16
_CHUNKS = "customer_id string, _b timestamp, _views array<struct<ts: timestamp, seq: bigint, hotel_viewed: string>>"


def _chunks(views: DataFrame, buckets: int) -> DataFrame:
    """Merge views to one sorted chunk per customer and hour, with its cell; repeated views count once.

    Views are dealt by cell, so they travel once and each cell is written by few tasks.
    """
    days = F.coalesce(F.pmod(F.dayofyear("_b"), F.lit(DAY_GROUPS)), F.lit(0))
    dealt = views.withColumns({"cell": _cell(buckets), "_days": days}).repartition("cell", "_days")
    merged = dealt.groupBy("cell", "_days", "customer_id", "_b").agg(F.collect_set("_view").alias("_views"))
    return merged.select("customer_id", "_b", F.array_sort("_views").alias("_views"), "cell")


# A cell's days are dealt over this many tasks at most, so that no task gets a busy customer's whole month.
DAY_GROUPS = 8


def _cell(buckets: int) -> F.Column:
    month = F.coalesce(F.date_format(utc_day("_b"), "yyyy-MM"), F.lit("undated"))
    return F.concat_ws("-", month, F.pmod(F.xxhash64("customer_id"), F.lit(buckets)))


def _read_cells(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(_CHUNKS).parquet(*folders) if folders else spark.createDataFrame([], _CHUNKS)


def _current_cells(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of each cell, below ``root``: as many entries as months times buckets."""
    listed = current_snapshot(spark, f"{root}/list")
    return {} if listed is None else {r.cell: r.folder for r in listed.collect()}


def merge_views(spark: SparkSession, root: str, views: DataFrame, buckets: int = CUSTOMER_BUCKETS) -> int:
    """Merge views into the table at ``root``; returns how many cells were written.

    Views without a customer are left out, and a view already present is not added again. A
    table keeps the number of ``buckets`` it was started with.
    """
    view = F.struct("ts", "seq", "hotel_viewed").alias("_view")
    new = views.where(F.col("customer_id").isNotNull()).select("customer_id", bucket_of("ts", DEFAULT_BUCKET).alias("_b"), view)
    cells = _current_cells(spark, root)
    touched = sorted(r.cell for r in new.select(_cell(buckets).alias("cell")).distinct().collect())
    if not touched:
        return 0
    stored = _read_cells(spark, [f"{root}/{cells[c]}" for c in touched if c in cells])
    both = new.unionByName(stored.select("customer_id", "_b", F.explode("_views").alias("_view")))
    written = f"cells/{uuid.uuid4().hex}"
    _chunks(both, buckets).write.partitionBy("cell").parquet(f"{root}/{written}", compression="zstd")
    cells |= {c: f"{written}/cell={c}" for c in touched}
    commit_snapshot(spark, f"{root}/list", spark.createDataFrame(sorted(cells.items()), "cell string, folder string").coalesce(1))
    return len(touched)


def read_click_history(spark: SparkSession, root: str) -> DataFrame:
    """The table at ``root``: each customer's hotels in event order. Empty before the first merge."""
    return history_from_chunks(_read_cells(spark, [f"{root}/{folder}" for folder in _current_cells(spark, root).values()]))


def upsert_click_history(spark: SparkSession, root: str, views: DataFrame) -> DataFrame:
    """Merge an increment of views into the table at ``root``; returns the new history."""
    merge_views(spark, root, views)
    return read_click_history(spark, root)
