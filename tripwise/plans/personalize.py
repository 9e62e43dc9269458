"""The personalization dataflow in batch: minimum slice and enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.functions.columns import nights, trip_type
from tripwise.operators.catalog import ATTACH_HOTELS_SQL, attach_hotels
from tripwise.operators.clickstream import ATTACH_LAST_VIEWED_SQL, attach_last_viewed
from tripwise.operators.customers import attach_customer
from tripwise.operators.searches import classify_trip_type
from tripwise.schemas import PREFERENCE_FIELDS, PROFILE_FIELDS


def personalize_searches_minimum(searches: DataFrame, views: DataFrame, hotels: DataFrame) -> DataFrame:
    """For every search: trip type, the hotel last viewed before it, and the hotels at the destination.

    The event shuffle (by customer and hour) carries only the narrow search columns;
    the wide offer lists are attached last through a broadcast of the catalog.
    """
    narrow = searches.select("request_id", "seq", "ts", "customer_id", "location", "guests")
    with_view = attach_last_viewed(narrow, views)
    labelled = classify_trip_type(with_view)
    answered = attach_hotels(labelled, hotels)
    return answered.select(
        "request_id",
        "customer_id",
        "location",
        "trip_type",
        "session_data",
        "viewed_seq",
        "hotels",
        F.size("hotels").alias("n_offers"),
    )


PERSONALIZE_SEARCHES_MINIMUM_SQL = f"""
WITH lv AS ({ATTACH_LAST_VIEWED_SQL}),
ah AS ({ATTACH_HOTELS_SQL}),
s AS (SELECT DISTINCT request_id, customer_id, location, guests FROM searches)
SELECT s.request_id, s.customer_id, s.location,
       CASE WHEN s.guests = 1 THEN 'BUSINESS' ELSE 'FUN' END AS trip_type,
       lv.session_data, lv.viewed_seq, ah.hotels, CAST(len(ah.hotels) AS INTEGER) AS n_offers
FROM s JOIN lv USING (request_id) JOIN ah USING (request_id)
"""


def enrich_searches(searches: DataFrame, views: DataFrame, profiles: DataFrame, preferences: DataFrame) -> DataFrame:
    """Flat table of every search: stored fields, trip type, nights, last view, profile, preferences."""
    with_view = attach_last_viewed(searches, views)
    enriched = attach_customer(with_view, profiles, preferences)
    return enriched.select(
        "request_id",
        "customer_id",
        "location",
        "check_in_date",
        "check_out_date",
        "guests",
        trip_type("guests").alias("trip_type"),
        nights().alias("nights"),
        "session_data",
        *[F.col(f"customer_profile.{c}").alias(c) for c in PROFILE_FIELDS],
        *[F.col(f"customer_history.{c}").alias(c) for c in PREFERENCE_FIELDS],
    )


ENRICH_SEARCHES_SQL = f"""
WITH lv AS ({ATTACH_LAST_VIEWED_SQL}),
s AS (SELECT DISTINCT request_id, customer_id, location, check_in_date, check_out_date, guests FROM searches)
SELECT s.request_id, s.customer_id, s.location, s.check_in_date, s.check_out_date, s.guests,
       CASE WHEN s.guests = 1 THEN 'BUSINESS' ELSE 'FUN' END AS trip_type,
       CAST(s.check_out_date - s.check_in_date AS INTEGER) AS nights,
       lv.session_data,
       p.customer_age, p.customer_gender, p.customer_home, p.customer_hotel_loyalty, p.customer_flight_loyalty,
       r.preferred_travel_type, r.preferred_activities, r.preferred_perks
FROM s JOIN lv USING (request_id)
LEFT JOIN profiles p ON s.customer_id = p.customer_id
LEFT JOIN preferences r ON s.customer_id = r.customer_id
"""
