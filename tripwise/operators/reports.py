"""Data-quality and demand reports over searches, views, catalog and feedback."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.functions.columns import trip_type, utc_day
from tripwise.operators.catalog import ATTACH_HOTELS_SQL
from tripwise.operators.clickstream import ATTACH_LAST_VIEWED_SQL

# Sketch entries as a power of two: estimates stay within a few hundredths of the count.
SKETCH_LOG2_SIZE = 14


def searches_without_prior_view(answered: DataFrame) -> DataFrame:
    """Searches that had no earlier view of their customer (``viewed_seq`` is null).

    ``answered`` is the output of ``attach_last_viewed`` and must carry ``ts``.
    """
    return answered.where(F.col("viewed_seq").isNull()).select("request_id", "customer_id", "ts")


def last_viewed_outside_destination(answered: DataFrame, hotels: DataFrame) -> DataFrame:
    """Searches whose last-viewed hotel is not in the catalog at the searched location."""
    pairs = hotels.select(F.col("Location").alias("_loc"), F.col("Hotel").alias("_hotel")).distinct()
    recommended = answered.where(F.col("session_data").isNotNull())
    outside = recommended.join(
        pairs, (F.col("location") == F.col("_loc")) & (F.col("session_data") == F.col("_hotel")), "left_anti"
    )
    return outside.select("request_id", "location", "session_data")


def approx_distinct_viewers_by_hotel(views: DataFrame, log2_size: int = SKETCH_LOG2_SIZE) -> DataFrame:
    """Estimated distinct customers per viewed hotel (mergeable sketches, map-side combined)."""
    return (
        views.where(F.col("hotel_viewed").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("hotel_viewed")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log2_size)).cast("double").alias("viewers_estimate"))
    )


def approx_distinct_searchers_by_location(searches: DataFrame, log2_size: int = SKETCH_LOG2_SIZE) -> DataFrame:
    """Estimated distinct customers searching each location."""
    return (
        searches.where(F.col("location").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("location")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log2_size)).cast("double").alias("searchers_estimate"))
    )


def searches_without_hotels(searches: DataFrame, hotels: DataFrame) -> DataFrame:
    """Searches whose location is null or equals no catalog Location exactly."""
    locations = hotels.select(F.col("Location").alias("_loc")).where(F.col("_loc").isNotNull()).distinct()
    return searches.join(locations, F.col("location") == F.col("_loc"), "left_anti").select("request_id", "location")


def searches_missing_customer_data(searches: DataFrame, profiles: DataFrame, preferences: DataFrame) -> DataFrame:
    """Searches whose customer lacks a profile or preferences, with which one exists."""
    p = profiles.select(F.col("customer_id").alias("_pid"))
    h = preferences.select(F.col("customer_id").alias("_hid"))
    ids = p.join(h, p["_pid"] == h["_hid"], "full").select(
        F.coalesce("_pid", "_hid").alias("_cid"),
        F.col("_pid").isNotNull().alias("_hp"),
        F.col("_hid").isNotNull().alias("_hh"),
    )
    flagged = searches.join(ids, searches["customer_id"] == ids["_cid"], "left").select(
        "request_id",
        "customer_id",
        F.coalesce("_hp", F.lit(False)).alias("has_profile"),
        F.coalesce("_hh", F.lit(False)).alias("has_preferences"),
    )
    return flagged.where(~(F.col("has_profile") & F.col("has_preferences")))


def _metric(df: DataFrame, name: str, value: Column) -> DataFrame:
    return df.agg(value.cast("bigint").alias("value")).select(F.lit(name).alias("metric"), "value")


def slice_control_totals(answered: DataFrame, views: DataFrame, hotels: DataFrame) -> DataFrame:
    """One row of exact control totals of the minimum personalization job.

    ``answered`` is the output of ``attach_last_viewed`` with ``location`` and
    ``guests``. Offer counts come from catalog row counts per location joined to the
    searches, so no offer list is built just to be counted. The three totals come from
    three aggregations folded into one row by a keyed union, not by joins.
    """
    per_location = hotels.where(F.col("Location").isNotNull()).groupBy(F.col("Location").alias("_loc")).agg(
        F.count(F.lit(1)).alias("_offers")
    )
    offers = F.coalesce(F.col("_offers"), F.lit(0))
    counted = answered.join(per_location, F.col("location") == F.col("_loc"), "left")
    per_search = counted.agg(
        F.count(F.lit(1)).alias("searches"),
        F.count(F.when(F.col("guests") == 1, 1)).alias("business_searches"),
        F.count(F.when(F.col("viewed_seq").isNull(), 1)).alias("searches_without_prior_view"),
        F.count(F.when(offers == 0, 1)).alias("searches_without_hotels"),
        F.coalesce(F.sum(offers), F.lit(0)).cast("bigint").alias("hotel_cards"),
    )
    metrics = (
        per_search.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("bigint").alias("value"))
                          for c in per_search.columns])
            ).alias("m")
        )
        .select("m.*")
        .unionByName(_metric(views, "views", F.count_distinct("seq")))
        .unionByName(_metric(hotels, "hotels", F.count(F.lit(1))))
    )
    order = ["searches", "business_searches", "searches_without_prior_view", "searches_without_hotels",
             "hotel_cards", "views", "hotels"]
    return metrics.agg(
        *[F.coalesce(F.max(F.when(F.col("metric") == m, F.col("value"))), F.lit(0)).cast("bigint").alias(m)
          for m in order]
    )


def normalize_place(text: Column) -> Column:
    """Trim surrounding white space, collapse inner runs to one space, lower-case."""
    stripped = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(stripped, r"(?U)\s+", " "))


def location_match_report(searches: DataFrame, hotels: DataFrame) -> DataFrame:
    """Searched locations with no exact catalog match, and the catalog texts they resemble.

    A catalog Location is a candidate when its normalized text, or the normalized
    part before its first comma, equals the normalized search text.
    """
    catalog = hotels.select(F.col("Location").alias("_loc")).where(F.col("_loc").isNotNull()).distinct()
    unmatched = searches.where(F.col("location").isNotNull()).join(
        catalog, F.col("location") == F.col("_loc"), "left_anti"
    )
    counts = unmatched.groupBy("location").agg(F.count_distinct("request_id").alias("searches"))
    keys = catalog.select(
        "_loc",
        F.explode(
            F.array_distinct(F.array(normalize_place(F.col("_loc")),
                                     normalize_place(F.substring_index(F.col("_loc"), ",", 1))))
        ).alias("_key"),
    )
    matched = counts.withColumn("_norm", normalize_place(F.col("location"))).join(
        keys, F.col("_norm") == F.col("_key"), "left"
    )
    return matched.groupBy("location", "searches").agg(
        F.sort_array(F.collect_set("_loc")).alias("candidates")
    ).select("location", F.col("searches").cast("bigint"), "candidates")


def feedback_summary(feedback: DataFrame) -> DataFrame:
    """Counts of likes and dislikes of the itinerary and of each named aspect.

    Rows sharing a seq are copies and count once, and an aspect repeated in one list
    counts once: both follow from counting distinct seq per aspect and polarity, so
    only small marks are shuffled, never whole feedback rows.
    """
    marks = feedback.select(
        "seq",
        F.explode(
            F.array_union(
                F.array(
                    F.when(F.col("likes_itinerary"), F.struct(F.lit("Itinerary").alias("aspect"),
                                                              F.lit("like").alias("polarity"))),
                    F.when(F.col("dislikes_itinerary"), F.struct(F.lit("Itinerary").alias("aspect"),
                                                                 F.lit("dislike").alias("polarity"))),
                ),
                F.array_union(
                    F.transform(F.coalesce("feedback_likes", F.array().cast("array<string>")),
                                lambda a: F.struct(a.alias("aspect"), F.lit("like").alias("polarity"))),
                    F.transform(F.coalesce("feedback_dislikes", F.array().cast("array<string>")),
                                lambda a: F.struct(a.alias("aspect"), F.lit("dislike").alias("polarity"))),
                ),
            )
        ).alias("m")
    ).where(F.col("m").isNotNull() & F.col("m.aspect").isNotNull())
    return marks.groupBy(F.col("m.aspect").alias("aspect"), F.col("m.polarity").alias("polarity")).agg(
        F.count_distinct("seq").alias("rows")
    )


SEARCHES_WITHOUT_PRIOR_VIEW_SQL = f"""
WITH lv AS ({ATTACH_LAST_VIEWED_SQL})
SELECT DISTINCT s.request_id, s.customer_id, s.ts
FROM searches s JOIN lv USING (request_id) WHERE lv.viewed_seq IS NULL
"""

LAST_VIEWED_OUTSIDE_DESTINATION_SQL = f"""
WITH lv AS ({ATTACH_LAST_VIEWED_SQL}),
s AS (SELECT DISTINCT request_id, location FROM searches)
SELECT s.request_id, s.location, lv.session_data
FROM s JOIN lv USING (request_id)
WHERE lv.session_data IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM hotels h WHERE h.Location = s.location AND h.Hotel = lv.session_data)
"""

SEARCHES_WITHOUT_HOTELS_SQL = """
SELECT DISTINCT request_id, location FROM searches s
WHERE location IS NULL OR NOT EXISTS (SELECT 1 FROM hotels h WHERE h.Location = s.location)
"""

SEARCHES_MISSING_CUSTOMER_DATA_SQL = """
WITH s AS (SELECT DISTINCT request_id, customer_id FROM searches),
f AS (
  SELECT request_id, customer_id,
         coalesce(EXISTS (SELECT 1 FROM profiles p WHERE p.customer_id = s.customer_id), false) AS has_profile,
         coalesce(EXISTS (SELECT 1 FROM preferences r WHERE r.customer_id = s.customer_id), false) AS has_preferences
  FROM s
)
SELECT * FROM f WHERE NOT (has_profile AND has_preferences)
"""

SLICE_CONTROL_TOTALS_SQL = f"""
WITH lv AS ({ATTACH_LAST_VIEWED_SQL}),
ah AS ({ATTACH_HOTELS_SQL}),
s AS (SELECT DISTINCT request_id, guests FROM searches)
SELECT CAST(count(*) AS BIGINT) AS searches,
       CAST(count(*) FILTER (WHERE s.guests = 1) AS BIGINT) AS business_searches,
       CAST(count(*) FILTER (WHERE lv.viewed_seq IS NULL) AS BIGINT) AS searches_without_prior_view,
       CAST(count(*) FILTER (WHERE len(ah.hotels) = 0) AS BIGINT) AS searches_without_hotels,
       CAST(coalesce(sum(len(ah.hotels)), 0) AS BIGINT) AS hotel_cards,
       (SELECT CAST(count(DISTINCT seq) AS BIGINT) FROM hotel_views) AS views,
       (SELECT CAST(count(*) AS BIGINT) FROM hotels) AS hotels
FROM s JOIN lv USING (request_id) JOIN ah USING (request_id)
"""

LOCATION_MATCH_REPORT_SQL = r"""
WITH cat AS (SELECT DISTINCT Location FROM hotels WHERE Location IS NOT NULL),
u AS (
  SELECT location, CAST(count(DISTINCT request_id) AS BIGINT) AS searches
  FROM searches s
  WHERE location IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cat WHERE cat.Location = s.location)
  GROUP BY location
),
norm AS (
  SELECT Location,
         lower(regexp_replace(regexp_replace(Location, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS k1,
         lower(regexp_replace(regexp_replace(split_part(Location, ',', 1), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS k2
  FROM cat
)
SELECT u.location, u.searches,
       coalesce((SELECT list(DISTINCT n.Location ORDER BY n.Location) FROM norm n
                 WHERE lower(regexp_replace(regexp_replace(u.location, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))
                       IN (n.k1, n.k2)), []) AS candidates
FROM u
"""

FEEDBACK_SUMMARY_SQL = """
WITH f AS (SELECT DISTINCT * FROM feedback),
m AS (
  SELECT 'Itinerary' AS aspect, 'like' AS polarity, seq FROM f WHERE likes_itinerary
  UNION ALL SELECT 'Itinerary', 'dislike', seq FROM f WHERE dislikes_itinerary
  UNION ALL SELECT DISTINCT unnest(feedback_likes), 'like', seq FROM f
  UNION ALL SELECT DISTINCT unnest(feedback_dislikes), 'dislike', seq FROM f
)
SELECT aspect, polarity, CAST(count(DISTINCT seq) AS BIGINT) AS rows
FROM m WHERE aspect IS NOT NULL GROUP BY aspect, polarity
"""

APPROX_DISTINCT_VIEWERS_BY_HOTEL_EXACT_SQL = """
SELECT hotel_viewed, CAST(count(DISTINCT customer_id) AS DOUBLE) AS viewers_estimate
FROM hotel_views WHERE hotel_viewed IS NOT NULL AND customer_id IS NOT NULL GROUP BY hotel_viewed
"""

APPROX_DISTINCT_SEARCHERS_BY_LOCATION_EXACT_SQL = """
SELECT location, CAST(count(DISTINCT customer_id) AS DOUBLE) AS searchers_estimate
FROM searches WHERE location IS NOT NULL AND customer_id IS NOT NULL GROUP BY location
"""


def destination_demand_by_day(searches: DataFrame) -> DataFrame:
    """Per searched location and UTC day: searches, business share, searchers and mean stay.

    Counts are exact; the distinct searcher count is a two-phase aggregation, so a hot
    destination is reduced map-side before the shuffle.
    """
    return (
        searches.where(F.col("location").isNotNull())
        .groupBy("location", utc_day("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("searches"),
            F.count(F.when(F.col("guests") == 1, 1)).alias("business_searches"),
            F.count_distinct("customer_id").alias("searchers"),
            F.avg(F.datediff("check_out_date", "check_in_date")).alias("mean_nights"),
        )
    )


def recommendation_match_by_location(answered: DataFrame, hotels: DataFrame) -> DataFrame:
    """Per searched location: searches, how many carry a last-viewed hotel, and how many of
    those hotels the catalog offers at that location. ``answered`` comes from
    ``attach_last_viewed`` and carries ``location``."""
    pairs = hotels.select(F.col("Location").alias("_loc"), F.col("Hotel").alias("_hotel"), F.lit(True).alias("_in")).distinct()
    flagged = answered.where(F.col("location").isNotNull()).join(
        pairs, (F.col("location") == F.col("_loc")) & (F.col("session_data") == F.col("_hotel")), "left"
    )
    return flagged.groupBy("location").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count(F.col("session_data")).alias("with_recommendation"),
        F.count(F.col("_in")).alias("recommendation_in_catalog"),
    )


def recommendation_freshness(answered: DataFrame) -> DataFrame:
    """How long before each search its recommended (last viewed) hotel was viewed.

    ``answered`` comes from ``attach_last_viewed`` and carries ``ts``; searches without
    a recommendation get no row.
    """
    gap = (F.unix_micros("ts") - F.unix_micros("viewed_at")) / F.lit(60_000_000.0)
    return answered.where(F.col("session_data").isNotNull()).select(
        "request_id", "customer_id", "session_data", "viewed_at", gap.alias("minutes_since_view")
    )


def feedback_by_trip_type(feedback: DataFrame, searches: DataFrame) -> DataFrame:
    """Feedback per trip type and searched location, with the shares that liked and disliked the itinerary.

    ``feedback`` names its search; without a known search it is left out.
    """
    rated = feedback.where(F.col("request_id").isNotNull()).select("seq", "request_id", "likes_itinerary", "dislikes_itinerary").dropDuplicates(["seq"])
    asked = searches.select("request_id", trip_type().alias("trip_type"), "location").dropDuplicates(["request_id"])
    n, liked, disliked = F.count(F.lit(1)), F.count_if("likes_itinerary"), F.count_if("dislikes_itinerary")
    return rated.join(asked, "request_id").groupBy("trip_type", "location").agg(
        n.alias("feedback"), liked.alias("liked"), disliked.alias("disliked"), (liked / n).alias("liked_share"), (disliked / n).alias("disliked_share"))


FEEDBACK_BY_TRIP_TYPE_SQL = """
WITH f AS (SELECT DISTINCT seq, request_id, likes_itinerary AS l, dislikes_itinerary AS d FROM itinerary_feedback),
s AS (SELECT DISTINCT request_id, guests, location FROM searches)
SELECT CASE WHEN guests = 1 THEN 'BUSINESS' ELSE 'FUN' END AS trip_type, location, count(*) AS feedback,
       count(*) FILTER (WHERE l) AS liked, count(*) FILTER (WHERE d) AS disliked,
       count(*) FILTER (WHERE l) / count(*) AS liked_share, count(*) FILTER (WHERE d) / count(*) AS disliked_share
FROM f JOIN s USING (request_id) GROUP BY ALL
"""

DESTINATION_DEMAND_BY_DAY_SQL = """
SELECT location, CAST(timezone('UTC', ts) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS searches,
       CAST(count(*) FILTER (WHERE guests = 1) AS BIGINT) AS business_searches,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS searchers,
       avg(check_out_date - check_in_date) AS mean_nights
FROM (SELECT DISTINCT * FROM searches) s
WHERE location IS NOT NULL
GROUP BY location, CAST(timezone('UTC', ts) AS DATE)
"""

RECOMMENDATION_MATCH_BY_LOCATION_SQL = f"""
WITH lv AS ({ATTACH_LAST_VIEWED_SQL}),
s AS (SELECT DISTINCT request_id, location FROM searches WHERE location IS NOT NULL)
SELECT s.location,
       CAST(count(*) AS BIGINT) AS searches,
       CAST(count(lv.session_data) AS BIGINT) AS with_recommendation,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM hotels h
            WHERE h.Location = s.location AND h.Hotel = lv.session_data)) AS BIGINT) AS recommendation_in_catalog
FROM s JOIN lv USING (request_id)
GROUP BY s.location
"""

RECOMMENDATION_FRESHNESS_SQL = """
WITH s AS (SELECT DISTINCT request_id, seq, ts, customer_id FROM searches),
v AS (SELECT DISTINCT seq, ts, customer_id, hotel_viewed FROM hotel_views WHERE customer_id IS NOT NULL),
ev AS (
  SELECT customer_id, ts, 0 AS k, seq, NULL AS request_id,
         struct_pack(seq := seq, hotel := hotel_viewed, ts := ts) AS view FROM v
  UNION ALL
  SELECT customer_id, ts, 1 AS k, seq, request_id, NULL AS view FROM s WHERE customer_id IS NOT NULL
),
w AS (
  SELECT request_id, customer_id, k, ts,
         last_value(view IGNORE NULLS) OVER (PARTITION BY customer_id ORDER BY ts, k, seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lv
  FROM ev
)
SELECT request_id, customer_id, lv.hotel AS session_data, lv.ts AS viewed_at,
       (epoch_us(ts) - epoch_us(lv.ts)) / 60000000.0 AS minutes_since_view
FROM w WHERE k = 1 AND lv.hotel IS NOT NULL
"""


def _named_in(text: Column, name: Column) -> Column:
    """``name`` stands in ``text`` with no letter or digit right before or after it; both are normalized."""
    edge = r"[\p{L}\p{Nd}]"
    quoted = F.replace(name, F.lit(r"\E"), F.lit(r"\E\\E\Q"))
    pattern = F.concat(F.lit(rf"(?<!{edge})\Q"), quoted, F.lit(rf"\E(?!{edge})"))
    return F.coalesce((name != "") & text.contains(name) & F.rlike(text, pattern), F.lit(False))


def audit_itineraries(responses: DataFrame, profiles: DataFrame) -> DataFrame:
    """Whether each itinerary names its customer or their home, and how many of its hotels it names.

    Case and the amount of white space don't matter. Responses without an itinerary are left out.
    """
    who = profiles.select(F.col("customer_id").alias("_pid"), normalize_place(F.col("customer_name")).alias("_name"), normalize_place(F.col("customer_home")).alias("_home"))
    hotels = F.array_distinct(F.transform(F.filter("hotels", lambda h: h["Hotel"].isNotNull()), lambda h: normalize_place(h["Hotel"])))
    written = responses.where(F.col("itinerary").isNotNull()).select(
        "partition", "offset", "customer_id", normalize_place(F.col("itinerary")).alias("_text"), hotels.alias("_hotels"))
    return written.join(who, F.col("customer_id") == F.col("_pid"), "left").select(
        "partition", "offset", "customer_id",
        _named_in(F.col("_text"), F.col("_name")).alias("names_customer"),
        _named_in(F.col("_text"), F.col("_home")).alias("names_home"),
        F.coalesce(F.array_size(F.filter("_hotels", lambda h: _named_in(F.col("_text"), h))), F.lit(0)).alias("named_hotels"),
    )
