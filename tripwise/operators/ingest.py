"""Broker ingest: route, decode, classify and type the records of the event topics.

Each record is classified once into ``view``, ``search``, ``feedback`` or ``reject``
(with reason ``malformed``, ``missing_key`` or ``wrong_type``); the typed tables are
projections of that one classification, so accepted plus rejected always equals the
distinct input records. Redelivered records repeat whole rows and count once by
``(topic, partition, offset)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.functions import wire
from tripwise.functions.columns import utf8_text
from tripwise.schemas import OFFERS, TOPIC_ACTIVITY, TOPIC_SEARCHES

RECORD_KEY = ["topic", "partition", "offset"]
FEEDBACK_KEYS = ["likes_itinerary", "dislikes_itinerary", "feedback_likes", "feedback_dislikes"]
SEARCH_KEYS = ["customer_id", "location", "guests"]
MALFORMED, MISSING_KEY, WRONG_TYPE = "malformed", "missing_key", "wrong_type"


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``; copies are whole-row repeats."""
    return messages.dropDuplicates(RECORD_KEY)


def read_event_topics(messages: DataFrame, topics=(TOPIC_ACTIVITY, TOPIC_SEARCHES)) -> DataFrame:
    """Records of the given topics with the broker's six columns, value left as bytes."""
    wanted = list(topics)
    if not wanted:
        return messages.where(F.lit(False))
    return distinct_records(messages.where(F.col("topic").isin(wanted)))


def route_by_topic(messages: DataFrame) -> DataFrame:
    """``branch`` is ``activity`` for topic user_activity exactly, ``search`` otherwise."""
    keys = messages.select(*RECORD_KEY).distinct()
    return keys.withColumn(
        "branch",
        F.when(F.col("topic").eqNullSafe(TOPIC_ACTIVITY), F.lit("activity")).otherwise(F.lit("search")),
    )


def ingest_legacy_messages(messages: DataFrame) -> DataFrame:
    """Mark legacy (Python dict text) records and give every record its JSON payload.

    Valid JSON of any kind passes through unchanged; legacy dict text is rewritten as
    the equivalent JSON object; anything else gets a null payload.
    """
    text = utf8_text("value")
    records = distinct_records(messages).select(*RECORD_KEY, text.alias("_text"))
    json_ok = wire.is_valid_json(F.col("_text"))
    legacy_json = wire.legacy_as_json(F.col("_text"))
    return records.select(
        *RECORD_KEY,
        (~json_ok & legacy_json.isNotNull()).alias("legacy"),
        F.when(json_ok, F.col("_text")).otherwise(legacy_json).alias("payload"),
    )


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def classify_records(messages: DataFrame) -> DataFrame:
    """Decode and classify each distinct record (see ``classify``)."""
    return classify(distinct_records(messages))


def _computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column whose value is computed once for each row, also where later filters use it.

    A filter on a plain column moves below it and computes the column's value again, once for
    each time it is named there; no filter moves below a generated row.
    """
    return rows.select("*", F.explode(F.array(value)).alias(name))


def classify(records: DataFrame) -> DataFrame:
    """Decode and classify records, keeping every typed field.

    Columns: the broker columns, ``kind``, ``reason``, ``_v`` (the parsed payload as a
    variant) and the typed fields of all three kinds. Callers project what they need.
    """
    parsed = _computed_once(records, "_v", wire.parse_payload(utf8_text("value")))
    v = F.col("_v")
    has = {k: wire.has_key(v, k) for k in ["customer_id", "hotel_viewed", "location", "guests", *FEEDBACK_KEYS]}
    customer_ok = has["customer_id"] & ~wire.is_null_value(v, "customer_id")
    activity = F.col("topic").eqNullSafe(TOPIC_ACTIVITY)

    view_types = wire.is_integer_or_text(v, "customer_id") & wire.is_text_or_null(v, "hotel_viewed")
    feedback_types = _all(
        [wire.is_bool_or_null(v, k) | ~has[k] for k in FEEDBACK_KEYS[:2]]
        + [wire.is_text_list_or_null(v, k) | ~has[k] for k in FEEDBACK_KEYS[2:]]
    )
    search_types = (
        wire.is_integer_or_text(v, "customer_id")
        & wire.is_text_or_null(v, "location")
        & wire.is_number_or_null(v, "guests")
    )
    search_keys = _all([has[k] for k in SEARCH_KEYS]) & customer_ok

    outcome = (
        F.when(v.isNull(), F.struct(F.lit("reject").alias("kind"), F.lit(MALFORMED).alias("reason")))
        .when(activity & has["hotel_viewed"] & ~customer_ok, _reject(MISSING_KEY))
        .when(activity & has["hotel_viewed"] & ~view_types, _reject(WRONG_TYPE))
        .when(activity & has["hotel_viewed"], _accept("view"))
        .when(activity & _any([has[k] for k in FEEDBACK_KEYS]) & ~feedback_types, _reject(WRONG_TYPE))
        .when(activity & _any([has[k] for k in FEEDBACK_KEYS]), _accept("feedback"))
        .when(activity, _reject(MISSING_KEY))
        .when(~search_keys, _reject(MISSING_KEY))
        .when(~search_types, _reject(WRONG_TYPE))
        .otherwise(_accept("search"))
    )
    classified = _computed_once(parsed, "_o", outcome).select(
        "*", F.col("_o.kind").alias("kind"), F.col("_o.reason").alias("reason")
    ).drop("_o")
    return classified.select(
        *classified.columns,
        F.concat_ws("-", "topic", F.col("partition").cast("string"), F.col("offset").cast("string")).alias(
            "request_id"
        ),
        F.col("timestamp").alias("ts"),
        wire.text_of(v, "customer_id").alias("customer_id"),
        wire.text_of(v, "location").alias("location"),
        wire.iso_date(v, "check_in_date").alias("check_in_date"),
        wire.iso_date(v, "check_out_date").alias("check_out_date"),
        F.try_variant_get(v, "$.guests", "double").alias("guests"),
        wire.text_of(v, "hotel_viewed").alias("hotel_viewed"),
        F.try_variant_get(v, "$.likes_itinerary", "boolean").alias("likes_itinerary"),
        F.try_variant_get(v, "$.dislikes_itinerary", "boolean").alias("dislikes_itinerary"),
        F.try_variant_get(v, "$.feedback_likes", "array<string>").alias("feedback_likes"),
        F.try_variant_get(v, "$.feedback_dislikes", "array<string>").alias("feedback_dislikes"),
    )


def _reject(reason: str) -> Column:
    return F.struct(F.lit("reject").alias("kind"), F.lit(reason).alias("reason"))


def _accept(kind: str) -> Column:
    return F.struct(F.lit(kind).alias("kind"), F.lit(None).cast("string").alias("reason"))


SEARCH_COLUMNS = ["request_id", "ts", "customer_id", "location", "check_in_date", "check_out_date", "guests"]
VIEW_COLUMNS = ["partition", "offset", "ts", "customer_id", "hotel_viewed"]
FEEDBACK_COLUMNS = ["partition", "offset", "ts", *FEEDBACK_KEYS]
REJECT_COLUMNS = ["topic", "partition", "offset", "timestamp", "value", "reason"]


def outcomes(classified: DataFrame) -> DataFrame:
    return classified.select(*RECORD_KEY, "kind", "reason")


def typed_searches(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind") == "search").select(*SEARCH_COLUMNS)


def typed_views(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind") == "view").select(*VIEW_COLUMNS)


def typed_feedback(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind") == "feedback").select(*FEEDBACK_COLUMNS)


def rejects(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind") == "reject").select(*REJECT_COLUMNS)


def ingest_search_requests(messages: DataFrame) -> DataFrame:
    """Typed searches from records of every topic other than user_activity."""
    return typed_searches(classify_records(messages.where(~F.col("topic").eqNullSafe(TOPIC_ACTIVITY))))


def ingest_activity(messages: DataFrame) -> DataFrame:
    """Typed hotel views from user_activity records (feedback and rejects are split off)."""
    return typed_views(classify_records(messages.where(F.col("topic").eqNullSafe(TOPIC_ACTIVITY))))


def ingest_feedback(messages: DataFrame) -> DataFrame:
    """Typed itinerary feedback from user_activity records."""
    return typed_feedback(classify_records(messages.where(F.col("topic").eqNullSafe(TOPIC_ACTIVITY))))


def ingest_reconciliation(classified: DataFrame) -> DataFrame:
    """Per topic and outcome (``view``, ``search``, ``feedback``, ``reject:<reason>``), the record count."""
    outcome = F.when(F.col("kind") == "reject", F.concat(F.lit("reject:"), F.col("reason"))).otherwise(F.col("kind"))
    return classified.groupBy("topic", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("records"))


# --- responses ---------------------------------------------------------------------

RESPONSE_SCHEMA = (
    "hotels array<struct<Location:string,Hotel:string,Price:string,Room_Size:string>>, "
    "itinerary string, request_id string, customer_id string, error string"
)


# A price written as a JSON number; quoted, it keeps its digits through parsing.
NUMERIC_PRICE = r'("Price"\s*+:\s*+)(-?+[0-9][0-9.eE+-]*+)'


def classify_responses(messages: DataFrame) -> DataFrame:
    """Parse each distinct response record; rejects carry ``reason``."""
    return parse_responses(messages.dropDuplicates(["partition", "offset"]))


def parse_responses(records: DataFrame) -> DataFrame:
    """Parse response records, copies included; rejects carry ``reason``.

    Prices keep their exact text: JSON strings as written (``None`` becomes null) and
    JSON numbers as their literal digits.
    """
    text = utf8_text("value")
    with_text = records.withColumn("_text", text)
    keys = F.json_object_keys(F.col("_text"))
    ok = wire.is_json_object(F.col("_text"))
    reason = F.when(~ok, F.lit(MALFORMED)).when(
        ~(F.array_contains(keys, "hotels") & F.array_contains(keys, "itinerary")), F.lit(MISSING_KEY)
    )
    parsed = with_text.withColumn("reason", reason).withColumn(
        "_r", F.when(F.col("reason").isNull(), F.from_json(F.regexp_replace("_text", NUMERIC_PRICE, r'$1"$2"'), RESPONSE_SCHEMA))
    )
    hotels = F.transform(
        F.coalesce(F.col("_r.hotels"), F.array().cast(OFFERS)),
        lambda h: F.struct(
            h["Location"].alias("Location"),
            h["Hotel"].alias("Hotel"),
            F.when(h["Price"] != "None", h["Price"]).alias("Price"),
            h["Room_Size"].alias("Room_Size"),
        ),
    )
    return parsed.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "value",
        "reason",
        F.col("_r.request_id").alias("request_id"),
        F.col("_r.customer_id").alias("customer_id"),
        hotels.cast(OFFERS).alias("hotels"),
        F.col("_r.itinerary").alias("itinerary"),
        F.col("_r.error").alias("error"),
    )


RESPONSE_COLUMNS = ["partition", "offset", "request_id", "customer_id", "hotels", "itinerary", "error"]


def ingest_responses(messages: DataFrame) -> DataFrame:
    """Nested responses ``(partition, offset, request_id, customer_id, hotels, itinerary, error)``."""
    return classify_responses(messages).where(F.col("reason").isNull()).select(*RESPONSE_COLUMNS)


def response_rejects(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def generation_error_summary(responses: DataFrame) -> DataFrame:
    """Failed generations by error text, and how many of them still carried hotels."""
    return (
        responses.where(F.col("error").isNotNull())
        .groupBy("error")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.count(F.when(F.size("hotels") > 0, 1)).alias("with_hotels"),
        )
    )


def dedupe_responses_by_request(classified: DataFrame) -> DataFrame:
    """One response per request id: the record with the earliest (timestamp, partition, offset)."""
    valid = classified.where(F.col("reason").isNull() & F.col("request_id").isNotNull())
    first = valid.groupBy("request_id").agg(
        F.min_by(
            F.struct("partition", "offset", "customer_id", F.size("hotels").alias("n_hotels"), "error"),
            F.struct("timestamp", "partition", "offset"),
        ).alias("_r")
    )
    return first.select(
        "request_id",
        "_r.partition",
        "_r.offset",
        "_r.customer_id",
        F.col("_r.n_hotels").cast("int").alias("n_hotels"),
        "_r.error",
    )


READ_EVENT_TOPICS_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp", "key", "value" FROM topic_log
WHERE topic IN ('user_activity', 'search_requests')
"""

ROUTE_BY_TOPIC_SQL = """
SELECT DISTINCT topic, "partition", "offset",
       CASE WHEN topic = 'user_activity' THEN 'activity' ELSE 'search' END AS branch
FROM topic_log
"""


# Independent formulation of response parsing with DuckDB's JSON functions.
INGEST_RESPONSES_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", "timestamp", value FROM response_log),
t AS (SELECT "partition", "offset", "timestamp", try(decode(value)) AS txt FROM r),
ok AS (
  SELECT * FROM t
  WHERE json_valid(txt) AND json_type(txt) = 'OBJECT'
    AND list_contains(json_keys(txt), 'hotels') AND list_contains(json_keys(txt), 'itinerary')
)
SELECT "partition", "offset",
       txt->>'$.request_id' AS request_id,
       txt->>'$.customer_id' AS customer_id,
       coalesce(list_transform(CAST(json_extract(txt, '$.hotels') AS JSON[]),
                               lambda h: struct_pack(Location := h->>'$.Location', Hotel := h->>'$.Hotel',
                                                Price := nullif(h->>'$.Price', 'None'),
                                                Room_Size := h->>'$.Room_Size')), []) AS hotels,
       txt->>'$.itinerary' AS itinerary,
       txt->>'$.error' AS error
FROM ok
"""

HOTEL_CARDS_SQL = f"""
WITH resp AS ({INGEST_RESPONSES_SQL}),
e AS (SELECT "partition", "offset", unnest(hotels) AS h, generate_subscripts(hotels, 1) - 1 AS pos FROM resp)
SELECT "partition", "offset", CAST(pos AS INTEGER) AS pos, h.Hotel AS hotel,
       '$' || h.Price || ' per night' AS price_label, h.Room_Size AS room_size
FROM e
"""

GENERATION_ERROR_SUMMARY_SQL = f"""
WITH resp AS ({INGEST_RESPONSES_SQL})
SELECT error, CAST(count(*) AS BIGINT) AS responses,
       CAST(count(*) FILTER (WHERE len(hotels) > 0) AS BIGINT) AS with_hotels
FROM resp WHERE error IS NOT NULL GROUP BY error
"""

DEDUPE_RESPONSES_BY_REQUEST_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", "timestamp", value FROM response_log),
t AS (SELECT "partition", "offset", "timestamp", try(decode(value)) AS txt FROM r),
ok AS (
  SELECT * FROM t
  WHERE json_valid(txt) AND json_type(txt) = 'OBJECT'
    AND list_contains(json_keys(txt), 'hotels') AND list_contains(json_keys(txt), 'itinerary')
    AND txt->>'$.request_id' IS NOT NULL
)
SELECT txt->>'$.request_id' AS request_id, "partition", "offset", txt->>'$.customer_id' AS customer_id,
       CAST(coalesce(json_array_length(txt, '$.hotels'), 0) AS INTEGER) AS n_hotels, txt->>'$.error' AS error
FROM ok
QUALIFY row_number() OVER (PARTITION BY txt->>'$.request_id' ORDER BY "timestamp", "partition", "offset") = 1
"""
