"""Delivering search responses to readers, from a committed position."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.operators import ingest as ing
from tripwise.sources import positions
from tripwise.streaming.runner import write_batch_once


def consume_search_responses(log: DataFrame, root: str, handle: Callable[[DataFrame], None] | None = None,
                             new_partitions: bool = False) -> DataFrame:
    """Parse the response records after the committed position, then commit the new one.

    Unparseable records are written to ``<root>/rejects``, once each, and left out of the
    rows. ``handle`` gets the rows before the commit, so if it fails or the run stops, the
    next run delivers them again. ``log`` and ``new_partitions`` are those of ``positions.fetch``.
    """
    delivered, run = positions.fetch(log, f"{root}/position", new_partitions)
    parsed = ing.classify_responses(delivered)
    write_batch_once(ing.response_rejects(parsed), f"{root}/rejects", run)
    rows = parsed.where(F.col("reason").isNull()).select(
        "partition",
        "offset",
        "request_id",
        "customer_id",
        F.size("hotels").cast("int").alias("n_hotels"),
        "itinerary",
        "error",
    )
    if handle is not None:
        handle(rows)
    positions.commit(log.sparkSession, f"{root}/position", run)
    return rows
