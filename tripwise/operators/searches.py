"""Per-search labels: trip type and length of stay."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripwise.functions.columns import nights, trip_type


def distinct_searches(searches: DataFrame) -> DataFrame:
    """One row per request_id; rows sharing a request_id are redelivered copies."""
    return searches.dropDuplicates(["request_id"])


def classify_trip_type(searches: DataFrame) -> DataFrame:
    """Add ``trip_type``: BUSINESS for exactly one guest, FUN otherwise (null included)."""
    return searches.withColumn("trip_type", trip_type("guests"))


def length_of_stay(searches: DataFrame) -> DataFrame:
    """Add ``nights`` = check-out minus check-in in days; null if a date is missing."""
    return searches.withColumn("nights", nights())


CLASSIFY_TRIP_TYPE_SQL = """
SELECT DISTINCT request_id, guests,
       CASE WHEN guests = 1 THEN 'BUSINESS' ELSE 'FUN' END AS trip_type
FROM searches
"""

LENGTH_OF_STAY_SQL = """
SELECT DISTINCT request_id, check_in_date, check_out_date,
       CAST(check_out_date - check_in_date AS INTEGER) AS nights
FROM searches
"""
