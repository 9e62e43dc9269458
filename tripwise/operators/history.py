"""States that were in force at an earlier moment, from change logs.

A change log holds the whole new state of a listing or customer with each change, or its
withdrawal. Late changes count by their time, and repeats of a change count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.functions.columns import offer_struct, price_text, trip_type
from tripwise.operators.clickstream import attach_last_viewed
from tripwise.schemas import OFFERS, PREFERENCE_FIELDS, PREFERENCES, PROFILE, PROFILE_FIELDS

LISTING_FIELDS = ["Location", "Hotel", "Price", "Room_Size"]


def last_at_each_moment(changes: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Of several changes of one ``key`` at one time, the one with the greatest ``seq``."""
    kept = F.max_by(F.struct("seq", "deleted", *fields), "seq").alias("_last")
    return changes.groupBy(key, "ts").agg(kept).select(key, "ts", "_last.*")


def validity_periods(changes: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """One row per longest period in which ``key`` had the same ``fields``: valid_from, valid_to, fields.

    ``valid_to`` is null while the state is in force. A withdrawal ends a period, and a return
    starts a new one even with the old values.
    """
    order = Window.partitionBy(key).orderBy("ts")
    state = F.when(~F.col("deleted"), F.struct(*fields)).alias("_state")
    states = last_at_each_moment(changes, key, fields).select(key, "ts", state)
    turns = states.withColumn("_before", F.lag("_state").over(order)).where(~F.col("_state").eqNullSafe(F.col("_before")))
    periods = turns.select(key, F.col("ts").alias("valid_from"), F.lead("ts").over(order).alias("valid_to"), "_state")
    return periods.where(F.col("_state").isNotNull()).select(key, "valid_from", "valid_to", "_state.*")


def _last_change(searches: DataFrame, changes: DataFrame, search_key: str, change_key: str) -> DataFrame:
    """Add ``_changed_at``: when the searches' key last changed, at or before each search.

    This is the lookup of last viewed hotels, with changes for views, so it shares its plan: a key
    that many searches have is split by time.
    """
    asked = searches.select(*[F.col(c).alias(f"_of_{c}") for c in searches.columns if c not in ("request_id", "seq", "ts")],
                            "request_id", "seq", "ts", F.col(search_key).alias("customer_id"))
    turns = changes.select(F.col(change_key).alias("customer_id"), "ts").distinct().select(
        "customer_id", "ts", F.lit(0).cast("bigint").alias("seq"), F.lit(None).cast("string").alias("hotel_viewed"))
    found = attach_last_viewed(asked, turns)
    return found.select(*[F.col(c if c in ("request_id", "seq", "ts") else f"_of_{c}").alias(c) for c in searches.columns], F.col("viewed_at").alias("_changed_at"))


def _placed_in_time(searches: DataFrame, listings: DataFrame, path: str) -> DataFrame:
    """Add ``_changed_at``: when the offers at each search's location last changed. Written to ``path``, since it is read twice."""
    turns = listings.select("Location", F.explode(F.array("valid_from", "valid_to")).alias("ts")).where(F.col("ts").isNotNull())
    found = _last_change(searches, turns, "location", "Location")
    found.write.parquet(path)
    return searches.sparkSession.read.schema(found.schema).parquet(path)


def _offers_since(placed: DataFrame, listings: DataFrame) -> DataFrame:
    """The list of offers in force from each moment that some search needs: _at, _since, _offers."""
    needed = placed.where(F.col("_changed_at").isNotNull()).select(F.col("location").alias("_at"), F.col("_changed_at").alias("_since")).distinct()
    in_force = (F.col("_at") == F.col("Location")) & (F.col("valid_from") <= F.col("_since")) & F.coalesce(F.col("_since") < F.col("valid_to"), F.lit(True))
    return needed.join(listings, in_force).groupBy("_at", "_since").agg(F.sort_array(F.collect_list(F.struct("Hotel", "Price", "Room_Size", "Location"))).alias("_offers"))


def _with_offers(placed: DataFrame, offers: DataFrame) -> DataFrame:
    """Add ``hotels`` to searches with their location and ``_changed_at``."""
    shaped = F.transform("_offers", lambda r: offer_struct(r["Location"], r["Hotel"], price_text(r["Price"]), r["Room_Size"])).cast(OFFERS)
    joined = placed.join(offers, (F.col("location") == F.col("_at")) & (F.col("_changed_at") == F.col("_since")), "left")
    return joined.withColumn("hotels", F.coalesce(shaped, F.array().cast(OFFERS)))


def attach_hotels_of_the_time(searches: DataFrame, listings: DataFrame, work_dir: str) -> DataFrame:
    """Add ``hotels``: the offers at each search's exact location that were in force at its time.

    ``listings`` are the ``validity_periods`` of the catalog. A location's list changes when a
    period begins or ends. Each search finds the last such moment, and a list is built once for every
    moment that some search needs. The moments found are written below ``work_dir``.
    """
    placed = _placed_in_time(searches, listings, f"{work_dir}/moments")
    return _with_offers(placed, _offers_since(placed, listings)).select(*searches.columns, "hotels")


def attach_state_of_the_time(searches: DataFrame, changes: DataFrame, fields: list[str], name: str, schema) -> DataFrame:
    """Add struct ``name``: the ``fields`` in force for each search's customer at its time, else null."""
    dated = _last_change(searches, changes, "customer_id", "customer_id")
    states = last_at_each_moment(changes, "customer_id", fields).where(~F.col("deleted")).select(
        F.col("customer_id").alias("_whose"), F.col("ts").alias("_since"), F.struct(*fields).cast(schema).alias(name))
    joined = dated.join(states, (F.col("customer_id") == F.col("_whose")) & (F.col("_changed_at") == F.col("_since")), "left")
    return joined.select(*searches.columns, name)


def replay_searches(searches: DataFrame, views: DataFrame, listing_changes: DataFrame, profile_changes: DataFrame, preference_changes: DataFrame,
                    work_dir: str) -> DataFrame:
    """Every distinct search with what was known at its own time.

    Trip type, last viewed hotel, the offers at the location, and the customer's profile and
    preferences. Nothing that changed later has a part in it.
    """
    seen = attach_last_viewed(searches.select("request_id", "seq", "ts", "customer_id", "guests"), views)
    seen = seen.select("request_id", "customer_id", trip_type("guests").alias("trip_type"), "session_data")
    # each lookup starts from the searches themselves: one on top of another would repeat those below it
    placed, asked = searches.select("request_id", "seq", "ts", "location"), searches.select("request_id", "seq", "ts", "customer_id")
    validity_periods(listing_changes, "listing_id", LISTING_FIELDS).write.parquet(f"{work_dir}/listings")
    listings = searches.sparkSession.read.parquet(f"{work_dir}/listings")
    moments = _placed_in_time(placed, listings, f"{work_dir}/moments")
    profiles = attach_state_of_the_time(asked, profile_changes, PROFILE_FIELDS, "customer_profile", PROFILE)
    preferences = attach_state_of_the_time(asked, preference_changes, PREFERENCE_FIELDS, "customer_history", PREFERENCES)
    for part, names in ((moments, ("location", "_changed_at")), (profiles, ("customer_profile",)), (preferences, ("customer_history",))):
        seen = seen.join(part.select("request_id", *names), "request_id")
    # lists of offers are far longer than the rest of a row, so they are joined last and never moved with a search
    return _with_offers(seen, _offers_since(moments, listings)).select(
        "request_id", "customer_id", "trip_type", "session_data", "hotels", "customer_profile", "customer_history")


MAINTAIN_CATALOG_HISTORY_SQL = """
WITH one AS (
  SELECT * FROM (SELECT DISTINCT * FROM hotel_changes)
  QUALIFY row_number() OVER (PARTITION BY listing_id, ts ORDER BY seq DESC) = 1
), s AS (
  SELECT listing_id, ts, CASE WHEN NOT deleted THEN struct_pack(l := Location, h := Hotel, p := Price, r := Room_Size) END AS state FROM one
), turns AS (
  SELECT * FROM s QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY listing_id ORDER BY ts)
), periods AS (
  SELECT *, lead(ts) OVER (PARTITION BY listing_id ORDER BY ts) AS valid_to FROM turns
)
SELECT listing_id, ts AS valid_from, valid_to, state.l AS Location, state.h AS Hotel, state.p AS Price, state.r AS Room_Size
FROM periods WHERE state IS NOT NULL
"""

# Joins each search to every change before it, so it is for small tables only.
REPLAY_SEARCHES_SQL = """
WITH s AS (SELECT DISTINCT request_id, seq, ts, customer_id, location, guests FROM searches),
v AS (
  SELECT s.request_id, arg_max(struct_pack(h := w.hotel_viewed), struct_pack(t := w.ts, q := w.seq)) AS view
  FROM s JOIN hotel_views w ON w.customer_id = s.customer_id AND w.ts <= s.ts GROUP BY 1
), p AS (
  SELECT s.request_id, arg_max(struct_pack(d := c.deleted, v := struct_pack(customer_age := c.customer_age, customer_gender := c.customer_gender,
         customer_home := c.customer_home, customer_hotel_loyalty := c.customer_hotel_loyalty, customer_flight_loyalty := c.customer_flight_loyalty)),
         struct_pack(t := c.ts, q := c.seq)) AS x
  FROM s JOIN profile_changes c ON c.customer_id = s.customer_id AND c.ts <= s.ts GROUP BY 1
), f AS (
  SELECT s.request_id, arg_max(struct_pack(d := c.deleted, v := struct_pack(preferred_travel_type := c.preferred_travel_type,
         preferred_activities := c.preferred_activities, preferred_perks := c.preferred_perks)), struct_pack(t := c.ts, q := c.seq)) AS x
  FROM s JOIN preference_changes c ON c.customer_id = s.customer_id AND c.ts <= s.ts GROUP BY 1
), candidates AS (
  SELECT DISTINCT s.request_id, s.location, s.ts, c.listing_id FROM s JOIN (SELECT DISTINCT listing_id, Location FROM hotel_changes) c ON c.Location = s.location
), l AS (
  SELECT k.request_id, k.location, k.listing_id,
         arg_max(struct_pack(d := c.deleted, Location := c.Location, Hotel := c.Hotel, Price := c.Price, Room_Size := c.Room_Size), struct_pack(t := c.ts, q := c.seq)) AS x
  FROM candidates k JOIN hotel_changes c ON c.listing_id = k.listing_id AND c.ts <= k.ts GROUP BY ALL
), h AS (
  SELECT request_id, list(struct_pack(Location := x.Location, Hotel := x.Hotel, Price := CAST(x.Price AS VARCHAR), Room_Size := x.Room_Size)
         ORDER BY x.Hotel NULLS FIRST, x.Price NULLS FIRST, x.Room_Size NULLS FIRST) AS hotels
  FROM l WHERE NOT x.d AND x.Location = location GROUP BY 1
)
SELECT s.request_id, s.customer_id, CASE WHEN s.guests = 1 THEN 'BUSINESS' ELSE 'FUN' END AS trip_type, v.view.h AS session_data, coalesce(h.hotels, []) AS hotels,
       CASE WHEN NOT p.x.d THEN p.x.v END AS customer_profile, CASE WHEN NOT f.x.d THEN f.x.v END AS customer_history
FROM s LEFT JOIN v USING (request_id) LEFT JOIN p USING (request_id) LEFT JOIN f USING (request_id) LEFT JOIN h USING (request_id)
"""
