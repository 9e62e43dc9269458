"""Erase customers from every stored table and raw log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tripwise.functions import wire
from tripwise.functions.columns import utf8_text

# Tables whose rows belong to the customer named in them.
OWNED = ("searches", "hotel_views", "profiles", "preferences", "past_trips")
LOGS = ("topic_log", "response_log")


def _belongs(table: str, df: DataFrame, searches: DataFrame, ids: list[str]) -> tuple[DataFrame, Column, Column]:
    """The table, whether a row belongs to one of the customers, and whether that can't be told."""
    never = F.lit(False)
    if table in LOGS:
        text = utf8_text("value")
        payload = wire.parse_payload(text) if table == "topic_log" else wire.object_value(text)
        df = df.withColumn("_payload", payload)
        v = F.col("_payload")
        named = wire.is_integer_or_text(v, "customer_id") & wire.text_of(v, "customer_id").isin(ids)
        return df, utf8_text("key").isin(ids).eqNullSafe(True) | named.eqNullSafe(True), v.isNull()
    if table == "itinerary_feedback":
        asked = searches.where(F.col("customer_id").isin(ids)).select(F.col("request_id").alias("_asked")).distinct()
        return df.join(asked, F.col("request_id") == F.col("_asked"), "left"), F.col("_asked").isNotNull(), never
    return df, F.col("customer_id").isin(ids).eqNullSafe(True), never


def erase_customers(tables: dict[str, DataFrame], ids: list[str], out: str) -> DataFrame:
    """Write each table to ``out/<name>`` without the rows of the given customers; report what went.

    Feedback goes with the search it names. Log records go if their key or their payload names
    such a customer. All other rows stay as they are, repeats included. ``rows_unreadable``
    counts log records left whose payload can't be read and may still name someone. The counts
    are taken while the tables are written, so each is read once.
    """
    report = []
    for name, df in tables.items():
        marked, gone, unreadable = _belongs(name, df, tables["searches"], ids)
        marked = marked.select(*df.columns, gone.alias("_gone"), unreadable.alias("_unreadable"))
        counts = Observation(f"erase {name}")
        left = ~F.col("_gone")
        seen = marked.observe(counts, F.count_if("_gone").alias("gone"), F.count_if(left).alias("left"), F.count_if(left & F.col("_unreadable")).alias("unreadable"))
        seen.where(left).select(*df.columns).write.parquet(f"{out}/{name}")
        found = counts.get
        report.append((name, found["gone"], found["left"], found["unreadable"]))
    session = tables["searches"].sparkSession
    return session.createDataFrame(report, "table_name string, rows_erased bigint, rows_left bigint, rows_unreadable bigint")
