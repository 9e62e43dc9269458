"""Spark schemas shared by the jobs.

Every table is read with a fixed schema; nothing is inferred at run time.
"""

from pyspark.sql import types as T

# One hotel offer as shown to a customer; the price is text with two decimals.
OFFER = T.StructType(
    [
        T.StructField("Location", T.StringType()),
        T.StructField("Hotel", T.StringType()),
        T.StructField("Price", T.StringType()),
        T.StructField("Room_Size", T.StringType()),
    ]
)
OFFERS = T.ArrayType(OFFER)

CATALOG = T.StructType(
    [
        T.StructField("Location", T.StringType()),
        T.StructField("Hotel", T.StringType()),
        T.StructField("Price", T.DecimalType(10, 2)),
        T.StructField("Room_Size", T.StringType()),
    ]
)

PROFILE_FIELDS = [
    "customer_age",
    "customer_gender",
    "customer_home",
    "customer_hotel_loyalty",
    "customer_flight_loyalty",
]
PREFERENCE_FIELDS = ["preferred_travel_type", "preferred_activities", "preferred_perks"]

PROFILE = T.StructType(
    [
        T.StructField("customer_age", T.IntegerType()),
        T.StructField("customer_gender", T.StringType()),
        T.StructField("customer_home", T.StringType()),
        T.StructField("customer_hotel_loyalty", T.StringType()),
        T.StructField("customer_flight_loyalty", T.StringType()),
    ]
)
PREFERENCES = T.StructType([T.StructField(f, T.StringType()) for f in PREFERENCE_FIELDS])

SEARCHES = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("check_in_date", T.DateType()),
        T.StructField("check_out_date", T.DateType()),
        T.StructField("guests", T.DoubleType()),
    ]
)
HOTEL_VIEWS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("hotel_viewed", T.StringType()),
    ]
)
FEEDBACK = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("likes_itinerary", T.BooleanType()),
        T.StructField("dislikes_itinerary", T.BooleanType()),
        T.StructField("feedback_likes", T.ArrayType(T.StringType())),
        T.StructField("feedback_dislikes", T.ArrayType(T.StringType())),
    ]
)
# Broker records, with the columns a Kafka source produces.
MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)
PROFILES = T.StructType(
    [T.StructField("customer_id", T.StringType()), T.StructField("customer_name", T.StringType())]
    + list(PROFILE.fields)
)
PREFERENCES_TABLE = T.StructType([T.StructField("customer_id", T.StringType())] + list(PREFERENCES.fields))
PAST_TRIP = T.StructType(
    [
        T.StructField("Date", T.DateType()),
        T.StructField("Destination", T.StringType()),
        T.StructField("Hotel", T.StringType()),
    ]
)
PAST_TRIPS = T.StructType([T.StructField("customer_id", T.StringType())] + list(PAST_TRIP.fields))

TABLE_SCHEMAS = {
    "searches": SEARCHES,
    "hotel_views": HOTEL_VIEWS,
    "feedback": FEEDBACK,
    "topic_log": MESSAGES,
    "response_log": MESSAGES,
    "profiles": PROFILES,
    "preferences": PREFERENCES_TABLE,
    "past_trips": PAST_TRIPS,
}

TOPIC_SEARCHES = "search_requests"
TOPIC_ACTIVITY = "user_activity"
TOPIC_RESPONSES = "search_responses"
