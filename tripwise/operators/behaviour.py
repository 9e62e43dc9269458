"""How customers browse, travel and follow recommendations.

Events are in the order of the as-of lookup: by time, views before searches at the same
instant. One customer can own a large share of all events, so whatever depends on their order
is worked out within hours, in parallel, and only one row per hour (or per session in it) is
then put together for each customer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.functions.columns import BUSINESS, nights, trip_type
from tripwise.operators.clickstream import ATTACH_LAST_VIEWED_SQL, SEARCH, VIEW, bucket_of, dedupe_hotel_views
from tripwise.operators.searches import distinct_searches

MICROS_PER_MINUTE = 60_000_000


def _events(searches: DataFrame, views: DataFrame, *search_columns: str) -> DataFrame:
    """Distinct views and searches of known customers, with their hour ``_b`` and kind ``_k``."""
    seen = dedupe_hotel_views(views.where(F.col("customer_id").isNotNull()).select("customer_id", "ts", "seq", "hotel_viewed"))
    asked = distinct_searches(searches.where(F.col("customer_id").isNotNull()).select("request_id", "customer_id", "ts", *search_columns))
    both = seen.withColumn("_k", F.lit(VIEW)).unionByName(asked.drop("request_id").withColumn("_k", F.lit(SEARCH)), allowMissingColumns=True)
    return both.withColumn("_b", bucket_of("ts"))


def customer_sessions(searches: DataFrame, views: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """One row per browsing session: its time span, views, searches, distinct hotels, and the views
    up to its first search (null without one).

    A session ends where a customer does nothing for more than ``gap_minutes``. Each hour is cut
    into pieces first; pieces of one customer are then joined across hours.
    """
    gap = int(gap_minutes * MICROS_PER_MINUTE)
    in_hour = Window.partitionBy("customer_id", "_b").orderBy("ts", "_k")
    so_far = in_hour.rowsBetween(Window.unboundedPreceding, 0)
    pause = F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(in_hour))
    is_view = F.col("_k") == VIEW
    placed = (
        _events(searches, views)
        .withColumn("_first", F.when(pause.isNull() | (pause > gap), F.col("ts")))
        .withColumns({"_piece": F.last("_first", ignorenulls=True).over(so_far), "_asked": F.max(F.when(~is_view, F.col("ts"))).over(so_far)})
    )
    before = is_view & (F.col("_asked").isNull() | (F.col("_asked") < F.col("_piece")))
    pieces = placed.groupBy("customer_id", "_b", "_piece").agg(
        F.max("ts").alias("_end"),
        F.count_if(is_view).alias("views"),
        F.count_if(~is_view).alias("searches"),
        F.count_if(before).alias("_before"),
    )

    of_customer = Window.partitionBy("customer_id").orderBy("_piece")
    pause = F.unix_micros("_piece") - F.unix_micros(F.lag("_end").over(of_customer))
    joined = pieces.withColumn("_first", F.when(pause.isNull() | (pause > gap), F.col("_piece"))).withColumn(
        "session_start", F.last("_first", ignorenulls=True).over(of_customer.rowsBetween(Window.unboundedPreceding, 0))
    )
    earlier = Window.partitionBy("customer_id", "session_start").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    unasked = F.coalesce(F.sum("searches").over(earlier), F.lit(0)) == 0
    counted = joined.withColumn("_before", F.when(unasked, F.col("_before")).otherwise(0))
    session = ["customer_id", "session_start"]
    sums = counted.groupBy(*session).agg(
        F.max("_end").alias("session_end"), F.sum("views").alias("views"), F.sum("searches").alias("searches"), F.sum("_before").alias("_before"))

    # hotels find their session by the hour and piece, so that no task gets all hotels of a customer
    piece = ["customer_id", "_b", "_piece"]
    seen = placed.where(F.col("hotel_viewed").isNotNull()).select(*piece, "hotel_viewed").distinct()
    hotels = seen.join(joined.select(*piece, "session_start"), piece).groupBy(*session).agg(F.count_distinct("hotel_viewed").alias("hotels"))
    return sums.join(hotels, session, "left").select(
        *session,
        "session_end",
        "views",
        "searches",
        F.coalesce("hotels", F.lit(0)).cast("bigint").alias("hotels"),
        F.when(F.col("searches") > 0, F.col("_before")).alias("views_before_search"),
    )


def customer_travel_habits(searches: DataFrame, views: DataFrame) -> DataFrame:
    """Each customer's counts, share of business trips, median stay, favourite location and hotel, and last activity.

    Ties for a favourite go to the first text in code-point order.
    """
    asked = distinct_searches(searches.where(F.col("customer_id").isNotNull()))
    stay = nights()
    trips = asked.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("searches"),
        F.avg((trip_type() == BUSINESS).cast("int")).alias("business_share"),
        F.percentile(F.when(stay > 0, stay), 0.5).alias("median_nights"),
    )
    places = _favourite(asked, "location", "top_location")
    seen = _favourite(dedupe_hotel_views(views.where(F.col("customer_id").isNotNull())), "hotel_viewed", "top_hotel")
    searching = trips.join(places.drop("n"), "customer_id")
    joined = searching.join(seen.withColumnRenamed("last", "_viewed"), "customer_id", "full")
    return joined.select(
        "customer_id",
        F.coalesce("searches", F.lit(0)).cast("bigint").alias("searches"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("views"),
        "business_share",
        "median_nights",
        "top_location",
        "top_hotel",
        F.greatest("last", "_viewed").alias("last_active"),
    )


def _favourite(events: DataFrame, text: str, name: str) -> DataFrame:
    """Per customer the number ``n`` of events, the ``last`` time and the most frequent non-null ``text``."""
    counts = events.groupBy("customer_id", text).agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("last"))
    best = F.min(F.when(F.col(text).isNotNull(), F.struct((-F.col("n")).alias("order"), F.col(text).alias("text"))))
    return counts.groupBy("customer_id").agg(best["text"].alias(name), F.sum("n").alias("n"), F.max("last").alias("last"))


# Customers with more views and searches than this are worked on hour by hour, all others as a whole.
BUSY_CUSTOMER = 200_000


def evaluate_recommendations(searches: DataFrame, views: DataFrame, busy_customer: int = BUSY_CUSTOMER) -> DataFrame:
    """How often the next hotel a customer views is the one recommended: the last viewed or the most viewed.

    Every view is numbered among the customer's views of the same hotel. The greatest number so
    far then belongs to the most viewed hotel, and among equals to the one viewed latest, so both
    recommendations are running maxima, which add up over hours. Only customers with more than
    ``busy_customer`` events are split into hours: it takes several shuffles, and one is enough for the others.
    """
    known = F.col("customer_id").isNotNull()
    views, searches = views.where(known), searches.where(known)
    everyone = views.select("customer_id").unionAll(searches.select("customer_id"))
    busy = F.broadcast(everyone.groupBy("customer_id").count().where(F.col("count") > busy_customer).select("customer_id"))
    usual = _followed_at_once(searches.join(busy, "customer_id", "left_anti"), views.join(busy, "customer_id", "left_anti"))
    followed = usual.unionByName(_followed_by_hour(searches.join(busy, "customer_id", "left_semi"), views.join(busy, "customer_id", "left_semi")))

    advice = followed.select("trip_type", F.col("next.hotel").alias("outcome"), F.explode(F.array(
        F.struct(F.lit("last_viewed").alias("strategy"), F.col("last.hotel").alias("hotel")),
        F.struct(F.lit("most_viewed").alias("strategy"), F.col("most.hotel").alias("hotel")),
    )).alias("r")).where(F.col("outcome").isNotNull() & F.col("r.hotel").isNotNull())
    hits = F.count_if(F.col("r.hotel") == F.col("outcome"))
    return advice.groupBy(F.col("r.strategy").alias("strategy"), "trip_type").agg(
        F.count(F.lit(1)).alias("searches"), hits.alias("hits"), (hits / F.count(F.lit(1))).alias("hit_rate"))


def _marked(events: DataFrame, group: list[str], earlier: Column) -> DataFrame:
    """Add each view as ``_view``, and as ``_times`` with its number among views of its hotel, ``earlier`` ones included."""
    rank = F.row_number().over(Window.partitionBy(*group, "_k", "hotel_viewed").orderBy("ts", "seq"))
    is_view, hotel = F.col("_k") == VIEW, F.col("hotel_viewed").alias("hotel")
    times = F.when(is_view & F.col("hotel_viewed").isNotNull(), F.struct((earlier + F.col("_rank")).alias("n"), "ts", "seq", hotel))
    marked = events.withColumn("_rank", rank).withColumns({"_view": F.when(is_view, F.struct("ts", "seq", hotel)), "_times": times})
    return marked.select(*group, "ts", "_k", "guests", "_view", "_times")


def _near(marked: DataFrame, group: list[str]) -> DataFrame:
    """Searches with the last view, the most viewed hotel and the next view within their ``group``."""
    forward = Window.partitionBy(*group).orderBy("ts", "_k").rowsBetween(Window.unboundedPreceding, 0)
    backward = Window.partitionBy(*group).orderBy(F.desc("ts"), F.desc("_k")).rowsBetween(Window.unboundedPreceding, 0)
    near = marked.withColumns({"_last": F.max("_view").over(forward), "_most": F.max("_times").over(forward), "_next": F.min("_view").over(backward)})
    return near.where(F.col("_k") == SEARCH)


def _followed_at_once(searches: DataFrame, views: DataFrame) -> DataFrame:
    """Each search's trip type, ``last``, ``most`` and ``next`` view, all events of a customer in one group."""
    seen = views.select("customer_id", "ts", "seq", "hotel_viewed", F.lit(VIEW).alias("_k"))
    asked = searches.select("customer_id", "ts", "request_id", "guests", F.lit(SEARCH).alias("_k"))
    # copies have the same customer, so they are found without another shuffle
    events = seen.unionByName(asked, allowMissingColumns=True).repartition("customer_id").dropDuplicates(["customer_id", "_k", "seq", "request_id"])
    near = _near(_marked(events, ["customer_id"], F.lit(0).cast("bigint")), ["customer_id"])
    return near.select(trip_type().alias("trip_type"), F.col("_last").alias("last"), F.col("_most").alias("most"), F.col("_next").alias("next"))


def _followed_by_hour(searches: DataFrame, views: DataFrame) -> DataFrame:
    """The same, with each customer's hours worked on in parallel."""
    events = _events(searches, views, "guests")
    hour = ["customer_id", "_b"]
    of_hotel = Window.partitionBy("customer_id", "hotel_viewed").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    named = events.where((F.col("_k") == VIEW) & F.col("hotel_viewed").isNotNull())
    earlier = named.groupBy(*hour, "hotel_viewed").agg(F.count(F.lit(1)).alias("n")).select(
        *hour, "hotel_viewed", F.coalesce(F.sum("n").over(of_hotel), F.lit(0)).alias("_n"))
    marked = _marked(events.join(earlier, [*hour, "hotel_viewed"], "left"), hour, F.col("_n"))

    hours = marked.groupBy(*hour).agg(F.max("_view").alias("last"), F.max("_times").alias("most"), F.min("_view").alias("next"))
    before = Window.partitionBy("customer_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("customer_id").orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    far = hours.select(*hour, F.max("last").over(before).alias("last"), F.max("most").over(before).alias("most"), F.min("next").over(after).alias("next"))
    return _near(marked, hour).join(far, hour, "left").select(
        trip_type().alias("trip_type"), F.coalesce("_last", "last").alias("last"), F.greatest("_most", "most").alias("most"), F.coalesce("_next", "next").alias("next"))


# Last viewed hotels are dealt into this many groups; one task counts the shared viewers of a group.
HOTEL_GROUPS = 256


def _by_shared_viewers(wanted: DataFrame, seen: DataFrame, offers: DataFrame, k: int) -> DataFrame:
    """The best ``k`` offers of every ``wanted`` pair of location and last viewed hotel.

    Pairs of hotels that one customer saw grow with the square of what the customer saw, so they are
    never rows. Each group of last viewed hotels gets its viewers, each with all offered hotels
    they saw, and adds them up hotel by hotel.
    """
    group = F.pmod(F.xxhash64("hotel"), F.lit(HOTEL_GROUPS)).cast("int")
    offered = offers.select("hotel").distinct().withColumn("_g", group)
    place = F.row_number().over(Window.partitionBy("_g").orderBy("hotel")) - 1
    numbered = offered.select("hotel", (place * HOTEL_GROUPS + F.col("_g")).alias("id"))

    baskets = seen.join(numbered, "hotel").groupBy("customer_id").agg(F.collect_list("id").alias("basket"))
    last = wanted.select(F.col("session_data").alias("hotel")).distinct()
    viewers = seen.join(last, "hotel").groupBy("customer_id", group.alias("g")).agg(F.collect_list("hotel").alias("seen"))
    viewers = viewers.join(baskets, "customer_id").select("g", "seen", "basket")

    lists = offers.join(numbered, "hotel").groupBy("location").agg(F.sort_array(F.collect_list(F.struct("hotel", "id"))).alias("offers"))
    asked = wanted.withColumnRenamed("session_data", "hotel").groupBy("location", group.alias("g")).agg(F.collect_list("hotel").alias("last"))
    asked = asked.join(lists, "location").select("g", "location", "last", F.col("offers.hotel").alias("hotels"), F.col("offers.id").alias("ids"))

    def count(viewers: pa.Table, asked: pa.Table) -> pa.Table:
        return _best_offers(viewers, asked, k)

    return viewers.groupBy("g").cogroup(asked.groupBy("g")).applyInArrow(
        count, "location string, session_data string, rank int, hotel string, co_viewers long")


def _flat(lists: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """The values of a column of lists, and where each list begins and the last ends."""
    sizes = pc.list_value_length(lists).to_numpy()
    return pc.list_flatten(lists).combine_chunks(), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def _best_offers(viewers: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    """Rank the offers of every location and last viewed hotel of one group, ties by name."""
    found = {name: [] for name in ("location", "session_data", "rank", "hotel", "co_viewers")}
    offers = []
    places = {}  # last viewed hotel: the locations it was searched with
    for at, (last, ids) in enumerate(zip(asked["last"], asked["ids"])):
        offers.append(ids.values.to_numpy())
        for hotel in last.as_py():
            places.setdefault(hotel, []).append(at)
    size = max((ids.max() + 1 for ids in offers), default=0)

    baskets, begins = _flat(viewers["basket"])
    baskets = baskets.to_numpy()
    names, name_begins = _flat(viewers["seen"])
    whose = np.repeat(np.arange(len(viewers)), np.diff(name_begins))
    coded = names.dictionary_encode()
    codes = coded.indices.to_numpy()
    whose, ends = whose[np.argsort(codes, kind="stable")], np.cumsum(np.bincount(codes, minlength=len(coded.dictionary)))
    of_hotel = {name: whose[end - n:end] for name, end, n in zip(coded.dictionary.to_pylist(), ends, np.diff(ends, prepend=0))}

    for hotel, locations in places.items():
        shared = np.zeros(size, np.int64)
        parts, waiting = [], 0
        for viewer in of_hotel.get(hotel, ()):
            parts.append(baskets[begins[viewer]:begins[viewer + 1]])
            waiting += len(parts[-1])
            if waiting > 1_000_000:
                shared, parts, waiting = _added(shared, parts), [], 0
        shared = _added(shared, parts)
        for at in locations:
            ids = offers[at]
            order = shared[ids] * len(ids) + np.arange(len(ids))[::-1]  # offers come sorted by name
            best = np.argpartition(order, -k)[-k:] if len(ids) > k else np.arange(len(ids))
            best = best[np.argsort(-order[best])]
            row = asked["hotels"][at]
            found["location"] += [asked["location"][at].as_py()] * len(best)
            found["session_data"] += [hotel] * len(best)
            found["rank"] += range(1, len(best) + 1)
            found["hotel"] += [row[int(i)].as_py() for i in best]
            found["co_viewers"] += shared[ids[best]].tolist()
    return pa.table(found, schema=pa.schema([("location", pa.string()), ("session_data", pa.string()), ("rank", pa.int32()), ("hotel", pa.string()), ("co_viewers", pa.int64())]))


def _added(shared: np.ndarray, baskets: list[np.ndarray]) -> np.ndarray:
    if not baskets:
        return shared
    counts = np.bincount(np.concatenate(baskets), minlength=len(shared))
    return shared + counts[:len(shared)]


def suggest_destination_hotels(answered: DataFrame, views: DataFrame, hotels: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` hotels at each search's destination that most customers saw who also saw its last viewed hotel.

    ``answered`` comes from ``attach_last_viewed`` and carries ``location``. Without a last viewed
    hotel, all viewers of a candidate count. Suggestions are worked out once for each pair of
    location and last viewed hotel that was searched.
    """
    offers = hotels.where("Location IS NOT NULL AND Hotel IS NOT NULL").select(F.col("Location").alias("location"), F.col("Hotel").alias("hotel")).distinct()
    seen = views.where("customer_id IS NOT NULL AND hotel_viewed IS NOT NULL").select("customer_id", F.col("hotel_viewed").alias("hotel")).distinct()
    wanted = answered.where(F.col("location").isNotNull()).select("location", "session_data").distinct()

    alone = seen.groupBy("hotel").agg(F.count(F.lit(1)).alias("n"))
    unseen = wanted.where(F.col("session_data").isNull()).join(offers, "location").join(alone, "hotel", "left")
    place = F.row_number().over(Window.partitionBy("location").orderBy(F.desc("co_viewers"), "hotel"))
    popular = unseen.withColumn("co_viewers", F.coalesce("n", F.lit(0))).withColumn("rank", place).where(F.col("rank") <= k)
    columns = ["location", "session_data", "rank", "hotel", "co_viewers"]
    best = popular.select(*columns).unionByName(_by_shared_viewers(wanted.where(F.col("session_data").isNotNull()), seen, offers, k).select(*columns))
    lists = best.groupBy(F.col("location").alias("_loc"), F.col("session_data").alias("_last")).agg(
        F.collect_list(F.struct("rank", "hotel", "co_viewers")).alias("_best"))
    chosen = answered.join(lists, (F.col("location") == F.col("_loc")) & F.col("session_data").eqNullSafe(F.col("_last")))
    return chosen.select("request_id", F.inline("_best"))


_EVENTS_SQL = """
s AS (SELECT DISTINCT request_id, ts, customer_id, guests FROM searches WHERE customer_id IS NOT NULL),
v AS (SELECT DISTINCT seq, ts, customer_id, hotel_viewed FROM hotel_views WHERE customer_id IS NOT NULL)
"""

CUSTOMER_SESSIONS_SQL = f"""
WITH {_EVENTS_SQL},
e AS (
  SELECT customer_id, ts, 0 AS k, hotel_viewed FROM v
  UNION ALL SELECT customer_id, ts, 1, NULL FROM s
),
p AS (SELECT *, lag(ts) OVER (PARTITION BY customer_id ORDER BY ts, k) AS prev FROM e),
n AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
       OVER (PARTITION BY customer_id ORDER BY ts, k ROWS UNBOUNDED PRECEDING) AS session FROM p
),
f AS (SELECT *, min(CASE WHEN k = 1 THEN ts END) OVER (PARTITION BY customer_id, session) AS asked FROM n)
SELECT customer_id, min(ts) AS session_start, max(ts) AS session_end,
       count(*) FILTER (WHERE k = 0) AS views, count(*) FILTER (WHERE k = 1) AS searches,
       count(DISTINCT hotel_viewed) AS hotels,
       CASE WHEN max(k) = 1 THEN count(*) FILTER (WHERE k = 0 AND ts <= asked) END AS views_before_search
FROM f GROUP BY customer_id, session
"""

CUSTOMER_TRAVEL_HABITS_SQL = """
WITH s AS (SELECT DISTINCT * FROM searches WHERE customer_id IS NOT NULL),
v AS (SELECT DISTINCT * FROM hotel_views WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id FROM s UNION SELECT customer_id FROM v)
SELECT customer_id,
       (SELECT count(*) FROM s WHERE s.customer_id = c.customer_id) AS searches,
       (SELECT count(*) FROM v WHERE v.customer_id = c.customer_id) AS views,
       (SELECT avg(CASE WHEN guests = 1 THEN 1.0 ELSE 0.0 END) FROM s WHERE s.customer_id = c.customer_id) AS business_share,
       (SELECT CAST(median(check_out_date - check_in_date) AS DOUBLE) FROM s
        WHERE s.customer_id = c.customer_id AND check_out_date > check_in_date) AS median_nights,
       l.location AS top_location, h.hotel_viewed AS top_hotel,
       greatest((SELECT max(ts) FROM s WHERE s.customer_id = c.customer_id),
                (SELECT max(ts) FROM v WHERE v.customer_id = c.customer_id)) AS last_active
FROM c
LEFT JOIN (SELECT customer_id, location FROM s WHERE location IS NOT NULL GROUP BY customer_id, location
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, location) = 1) l USING (customer_id)
LEFT JOIN (SELECT customer_id, hotel_viewed FROM v WHERE hotel_viewed IS NOT NULL GROUP BY customer_id, hotel_viewed
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, hotel_viewed) = 1) h USING (customer_id)
"""

# Looks up every search's views directly, one customer at a time.
EVALUATE_RECOMMENDATIONS_SQL = f"""
WITH {_EVENTS_SQL},
past AS (SELECT s.request_id, v.* FROM s JOIN v ON v.customer_id = s.customer_id AND v.ts <= s.ts),
outcome AS (
  SELECT s.request_id, arg_min(struct_pack(h := v.hotel_viewed), (v.ts, v.seq)).h AS hotel
  FROM s JOIN v ON v.customer_id = s.customer_id AND v.ts > s.ts GROUP BY ALL
),
advice AS (
  SELECT 'last_viewed' AS strategy, request_id, arg_max(struct_pack(h := hotel_viewed), (ts, seq)).h AS hotel FROM past GROUP BY ALL
  UNION ALL
  SELECT 'most_viewed', request_id, hotel_viewed FROM past WHERE hotel_viewed IS NOT NULL GROUP BY request_id, hotel_viewed
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, max((ts, seq)) DESC) = 1
)
SELECT strategy, CASE WHEN guests = 1 THEN 'BUSINESS' ELSE 'FUN' END AS trip_type, count(*) AS searches,
       count(*) FILTER (WHERE a.hotel = o.hotel) AS hits, count(*) FILTER (WHERE a.hotel = o.hotel) / count(*) AS hit_rate
FROM advice a JOIN outcome o USING (request_id) JOIN s USING (request_id)
WHERE a.hotel IS NOT NULL AND o.hotel IS NOT NULL GROUP BY ALL
"""

SUGGEST_DESTINATION_HOTELS_SQL = f"""
WITH lv AS ({ATTACH_LAST_VIEWED_SQL}),
r AS (SELECT DISTINCT request_id, location, session_data FROM searches JOIN lv USING (request_id)),
seen AS (SELECT DISTINCT customer_id, hotel_viewed AS hotel FROM hotel_views WHERE customer_id IS NOT NULL AND hotel_viewed IS NOT NULL),
both_seen AS (SELECT a.hotel, b.hotel AS other, count(*) AS n FROM seen a JOIN seen b USING (customer_id) GROUP BY ALL),
one_seen AS (SELECT hotel, count(*) AS n FROM seen GROUP BY ALL),
c AS (
  SELECT r.request_id, h.Hotel AS hotel,
         CASE WHEN session_data IS NULL THEN coalesce(o.n, 0) ELSE coalesce(b.n, 0) END AS co_viewers
  FROM r JOIN (SELECT DISTINCT Location, Hotel FROM hotels WHERE Hotel IS NOT NULL) h ON h.Location = r.location
  LEFT JOIN both_seen b ON b.hotel = h.Hotel AND b.other = r.session_data
  LEFT JOIN one_seen o ON o.hotel = h.Hotel
)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY co_viewers DESC, hotel) AS INTEGER) AS rank, hotel, co_viewers
FROM c QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY co_viewers DESC, hotel) <= 5
"""
