"""Hotel views: deduplication, click history, current last view and the as-of lookup.

Event order is ``(ts, kind, seq)`` with views (kind 0) before searches (kind 1) at the
same instant, so a search sees a view made at the same moment.

One customer can own a large share of all events. Every job here therefore splits a
customer's events into time buckets (an hour by default), does the order-dependent
work inside each ``(customer, bucket)`` group in parallel, and joins the buckets with
a per-customer summary whose size is bounded by the number of buckets, not by the
number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VIEW, SEARCH = 0, 1
DEFAULT_BUCKET = "hour"


def bucket_of(ts: str = "ts", unit: str = DEFAULT_BUCKET):
    return F.date_trunc(unit, F.col(ts))


def dedupe_hotel_views(views: DataFrame) -> DataFrame:
    """One row per seq; rows sharing a seq are redelivered copies of one view."""
    return views.dropDuplicates(["seq"])


def last_viewed_hotel(views: DataFrame) -> DataFrame:
    """Current state: each customer's view with the greatest ``(ts, seq)``.

    A partial (map-side) aggregation, so a hot customer is reduced before the shuffle.
    """
    latest = (
        views.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max_by(F.struct("hotel_viewed", "ts", "seq"), F.struct("ts", "seq")).alias("_v"))
    )
    return latest.select(
        "customer_id",
        F.col("_v.hotel_viewed").alias("hotel_viewed"),
        F.col("_v.ts").alias("viewed_at"),
        F.col("_v.seq").alias("seq"),
    )


def click_history(views: DataFrame, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Every hotel each customer viewed, in ``(ts, seq)`` order, repeats and nulls kept.

    Views are first gathered and sorted per ``(customer, bucket)`` in parallel, then
    the sorted chunks of a customer are concatenated in bucket order.
    """
    chunks = (
        views.where(F.col("customer_id").isNotNull())
        .withColumn("_b", bucket_of("ts", bucket))
        .groupBy("customer_id", "_b")
        .agg(F.collect_set(F.struct("ts", "seq", "hotel_viewed")).alias("_views"))
        .select("customer_id", "_b", F.array_sort("_views").alias("_views"))
    )
    return history_from_chunks(chunks)


def history_from_chunks(chunks: DataFrame) -> DataFrame:
    """Concatenate per-bucket sorted chunks ``(customer_id, _b, _views)`` per customer."""
    per_customer = chunks.groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("_b", "_views"))).alias("_chunks")
    )
    flat = F.flatten(F.transform("_chunks", lambda c: c["_views"]))
    return per_customer.select(
        "customer_id",
        F.transform(flat, lambda v: v["hotel_viewed"]).alias("hotels_viewed"),
    ).withColumn("n_views", F.size("hotels_viewed"))


def attach_last_viewed(searches: DataFrame, views: DataFrame, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """As-of join: add the hotel each search's customer last viewed at or before it.

    Returns one row per distinct request_id with the searches' columns plus
    ``session_data`` (the hotel), ``viewed_seq`` and ``viewed_at`` (the view's seq and
    time); all are null when the customer had no earlier view or the customer id is
    null. Views never expire and
    searches do not consume them; the location plays no part.

    Plan: views and searches are unioned and hash-partitioned once by
    ``(customer_id, hour)``; a running ``last`` over ``(ts, kind, seq)`` answers every
    search from the views of its own hour. Each customer's last view per hour is
    carried forward over the (bounded) list of hours to answer the rest.
    """
    search_cols = searches.columns
    keyed = searches.where(F.col("customer_id").isNotNull()).withColumn("_b", bucket_of("ts", bucket))
    seen = views.where(F.col("customer_id").isNotNull()).withColumn("_b", bucket_of("ts", bucket))

    view_rows = seen.select(
        "customer_id",
        "_b",
        "ts",
        F.lit(VIEW).alias("_k"),
        "seq",
        F.lit(None).cast("string").alias("_rid"),
        F.struct(F.col("seq").alias("seq"), F.col("hotel_viewed").alias("hotel"), F.col("ts").alias("ts")).alias(
            "_view"
        ),
        F.lit(None).cast(keyed.select(F.struct(*search_cols).alias("s")).schema["s"].dataType).alias("_search"),
    )
    search_rows = keyed.select(
        "customer_id",
        "_b",
        "ts",
        F.lit(SEARCH).alias("_k"),
        "seq",
        F.col("request_id").alias("_rid"),
        F.lit(None).cast("struct<seq:bigint,hotel:string,ts:timestamp>").alias("_view"),
        F.struct(*search_cols).alias("_search"),
    )
    unioned = view_rows.unionByName(search_rows)
    events = unioned.repartition("customer_id", "_b")
    # Ordered by (ts, kind, seq, request_id), redelivered copies of a search are
    # adjacent, so one sort serves both the running lookup and the deduplication.
    order = Window.partitionBy("customer_id", "_b").orderBy("ts", "_k", "seq", "_rid")
    answered = (
        events.withColumn(
            "_near", F.last("_view", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
        )
        .withColumn("_prev", F.lag(F.struct("_k", "_rid")).over(order))
        .where(
            (F.col("_k") == SEARCH)
            & ~((F.col("_prev._k") == SEARCH) & F.col("_prev._rid").eqNullSafe(F.col("_rid"))).eqNullSafe(True)
        )
        .select("customer_id", "_b", "_search", "_near")
    )

    carried = carry_forward(unioned)
    resolved = answered.join(carried, ["customer_id", "_b"], "left").select(
        "_search", F.coalesce("_near", "_far").alias("_last")
    )
    with_customer = resolved.select(
        *[F.col(f"_search.{c}").alias(c) for c in search_cols],
        F.col("_last.hotel").alias("session_data"),
        F.col("_last.seq").alias("viewed_seq"),
        F.col("_last.ts").alias("viewed_at"),
    )
    anonymous = (
        searches.where(F.col("customer_id").isNull())
        .dropDuplicates(["request_id"])
        .withColumn("session_data", F.lit(None).cast("string"))
        .withColumn("viewed_seq", F.lit(None).cast("bigint"))
        .withColumn("viewed_at", F.lit(None).cast("timestamp"))
    )
    return with_customer.unionByName(anonymous)


def carry_forward(events: DataFrame) -> DataFrame:
    """For each ``(customer_id, _b)`` holding searches, the last view of earlier buckets.

    ``events`` is the bucketed union of views and searches. The per-bucket summary is
    a partial aggregation, combined map-side before its shuffle; the per-customer
    window then runs over one row per bucket, however many events the customer has.
    """
    per_bucket = events.groupBy("customer_id", "_b").agg(
        F.max_by("_view", F.when(F.col("_k") == VIEW, F.struct("ts", "seq"))).alias("_v"),
        F.max(F.col("_k") == SEARCH).alias("_has_search"),
    )
    earlier = Window.partitionBy("customer_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    return (
        per_bucket.withColumn("_far", F.last("_v", ignorenulls=True).over(earlier))
        .where(F.col("_has_search"))
        .select("customer_id", "_b", "_far")
    )


DEDUPE_HOTEL_VIEWS_SQL = "SELECT DISTINCT seq, ts, customer_id, hotel_viewed FROM hotel_views"

LAST_VIEWED_HOTEL_SQL = """
SELECT customer_id, hotel_viewed, ts AS viewed_at, seq
FROM hotel_views WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ts DESC, seq DESC) = 1
"""

CLICK_HISTORY_SQL = """
SELECT customer_id,
       list(hotel_viewed ORDER BY ts, seq) AS hotels_viewed,
       CAST(count(*) AS INTEGER) AS n_views
FROM (SELECT DISTINCT seq, ts, customer_id, hotel_viewed FROM hotel_views WHERE customer_id IS NOT NULL)
GROUP BY customer_id
"""

# Independent formulation of the as-of lookup: one running window per customer over
# the union of views and searches (no time buckets).
ATTACH_LAST_VIEWED_SQL = """
WITH s AS (SELECT DISTINCT request_id, seq, ts, customer_id FROM searches),
v AS (SELECT DISTINCT seq, ts, customer_id, hotel_viewed FROM hotel_views WHERE customer_id IS NOT NULL),
ev AS (
  SELECT customer_id, ts, 0 AS k, seq, NULL AS request_id,
         struct_pack(seq := seq, hotel := hotel_viewed) AS view FROM v
  UNION ALL
  SELECT customer_id, ts, 1 AS k, seq, request_id, NULL AS view FROM s WHERE customer_id IS NOT NULL
),
w AS (
  SELECT request_id, customer_id, k,
         last_value(view IGNORE NULLS) OVER (PARTITION BY customer_id ORDER BY ts, k, seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lv
  FROM ev
)
SELECT request_id, customer_id, lv.hotel AS session_data, lv.seq AS viewed_seq FROM w WHERE k = 1
UNION ALL
SELECT request_id, customer_id, NULL, NULL FROM s WHERE customer_id IS NULL
"""
