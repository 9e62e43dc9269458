"""Packaged jobs: each reads the tables it needs from a folder and returns its result.

Every function takes ``(spark, folder)`` where ``folder`` holds one
``<table>.parquet`` per table. They are thin: all logic lives in the operators,
plans and streaming modules, which take DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.generators import stand_in_factory
from tripwise.operators import behaviour, cards
from tripwise.operators import catalog as cat
from tripwise.operators import clickstream as clicks
from tripwise.operators import customers as cust
from tripwise.operators import history as past
from tripwise.operators import ingest as ing
from tripwise.operators import itinerary as itin
from tripwise.operators import reports as rep
from tripwise.operators import searches as srch
from tripwise.plans import answers, click_table, consuming, erasure, maintenance, personalize
from tripwise.plans import ingest as ing_plan
from tripwise.schemas import TOPIC_ACTIVITY, TOPIC_RESPONSES
from tripwise.session import new_run_dir
from tripwise.sources import broker, positions
from tripwise.sources.broker import Broker
from tripwise.sources.tables import read_table, stream_table, table_path
from tripwise.streaming import delivery, services
from tripwise.streaming import last_viewed as lv
from tripwise.streaming.runner import read_batches, run_available


def _hotels(spark: SparkSession, folder: str) -> DataFrame:
    return cat.catalog_columns(read_table(spark, folder, "hotels"))


def personalize_searches_minimum(spark: SparkSession, folder: str) -> DataFrame:
    """Every search with its trip type, the hotel last viewed before it and the hotels at its destination."""
    return personalize.personalize_searches_minimum(
        read_table(spark, folder, "searches"), read_table(spark, folder, "hotel_views"), _hotels(spark, folder)
    )


def classify_trip_type(spark: SparkSession, folder: str) -> DataFrame:
    """Trip type of every search: BUSINESS for exactly one guest, FUN otherwise."""
    s = srch.distinct_searches(read_table(spark, folder, "searches"))
    return srch.classify_trip_type(s).select("request_id", "guests", "trip_type")


def length_of_stay(spark: SparkSession, folder: str) -> DataFrame:
    """Nights between check-in and check-out of every search."""
    s = srch.distinct_searches(read_table(spark, folder, "searches"))
    return srch.length_of_stay(s).select("request_id", "check_in_date", "check_out_date", "nights")


def scan_hotel_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The hotel catalog, first four columns named by position."""
    return cat.scan_hotel_catalog(spark, f"{folder.rstrip('/')}/hotels.parquet")


def project_hotel_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows shaped as offers, prices as two-decimal text."""
    return cat.project_hotel_offers(_hotels(spark, folder))


def hotels_in_location(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows at one exact location: the one with the most catalog rows (ties by smaller text)."""
    hotels = _hotels(spark, folder)
    deepest = spark.sql(cat.DEEPEST_LOCATION_SQL.replace("FROM hotels", "FROM {h}"), h=hotels).first()
    return cat.hotels_in_location(hotels, deepest[0] if deepest else None)


def offers_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Each catalog location with its ordered list of offers."""
    return cat.offers_by_location(_hotels(spark, folder))


def attach_hotels(spark: SparkSession, folder: str) -> DataFrame:
    """Every search with all offers at its exact location (empty when none)."""
    s = srch.distinct_searches(read_table(spark, folder, "searches")).select("request_id", "location")
    return cat.attach_hotels(s, _hotels(spark, folder))


def dedupe_hotel_views(spark: SparkSession, folder: str) -> DataFrame:
    """Hotel views with redelivered copies removed, written below the state root."""
    path = f"{new_run_dir(spark, 'hotel-views')}/hotel_views"
    clicks.dedupe_hotel_views(read_table(spark, folder, "hotel_views")).write.parquet(path)
    return spark.read.parquet(path)


def click_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's viewed hotels in time order, repeats kept."""
    return clicks.click_history(read_table(spark, folder, "hotel_views"))


def last_viewed_hotel(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's most recent hotel view."""
    return clicks.last_viewed_hotel(read_table(spark, folder, "hotel_views"))


def attach_last_viewed(spark: SparkSession, folder: str) -> DataFrame:
    """Every search with the hotel its customer last viewed at or before it."""
    s = read_table(spark, folder, "searches").select("request_id", "seq", "ts", "customer_id")
    out = clicks.attach_last_viewed(s, read_table(spark, folder, "hotel_views"))
    return out.select("request_id", "customer_id", "session_data", "viewed_seq")


def _searches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "searches")


def _answered(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct searches with their last view (the as-of lookup)."""
    s = _searches(spark, folder).select("request_id", "seq", "ts", "customer_id", "location")
    return clicks.attach_last_viewed(s, read_table(spark, folder, "hotel_views"))


def attach_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every search with its customer's profile (age, gender, home, loyalties)."""
    s = srch.distinct_searches(_searches(spark, folder)).select("request_id", "customer_id")
    return cust.attach_profile(s, read_table(spark, folder, "profiles"))


def attach_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """Every search with its customer's travel preferences."""
    s = srch.distinct_searches(_searches(spark, folder)).select("request_id", "customer_id")
    return cust.attach_preferences(s, read_table(spark, folder, "preferences"))


def customer_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One profile page row per customer: loyalties, preferences and past trips."""
    return cust.customer_overview(
        read_table(spark, folder, "profiles"),
        read_table(spark, folder, "preferences"),
        read_table(spark, folder, "past_trips"),
    )


def enrich_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Flat table of every search with trip type, nights, last view, profile and preferences."""
    return personalize.enrich_searches(
        _searches(spark, folder),
        read_table(spark, folder, "hotel_views"),
        read_table(spark, folder, "profiles"),
        read_table(spark, folder, "preferences"),
    )


def searches_without_prior_view(spark: SparkSession, folder: str) -> DataFrame:
    """Searches made before their customer viewed any hotel."""
    return rep.searches_without_prior_view(_answered(spark, folder))


def last_viewed_outside_destination(spark: SparkSession, folder: str) -> DataFrame:
    """Searches whose recommended hotel is not offered at the searched location."""
    return rep.last_viewed_outside_destination(_answered(spark, folder), _hotels(spark, folder))


def approx_distinct_viewers_by_hotel(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct customers who viewed each hotel."""
    return rep.approx_distinct_viewers_by_hotel(read_table(spark, folder, "hotel_views"))


def approx_distinct_searchers_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct customers searching each location."""
    return rep.approx_distinct_searchers_by_location(_searches(spark, folder))


def searches_without_hotels(spark: SparkSession, folder: str) -> DataFrame:
    """Searches whose location has no catalog hotel."""
    s = _searches(spark, folder).select("request_id", "location")
    return srch.distinct_searches(rep.searches_without_hotels(s, _hotels(spark, folder)))


def searches_missing_customer_data(spark: SparkSession, folder: str) -> DataFrame:
    """Searches whose customer lacks a profile or preferences."""
    s = _searches(spark, folder).select("request_id", "customer_id")
    return srch.distinct_searches(
        rep.searches_missing_customer_data(s, read_table(spark, folder, "profiles"), read_table(spark, folder, "preferences"))
    )


def slice_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One row of control totals of the minimum personalization job."""
    s = _searches(spark, folder).select("request_id", "seq", "ts", "customer_id", "location", "guests")
    answered = clicks.attach_last_viewed(s, read_table(spark, folder, "hotel_views"))
    return rep.slice_control_totals(answered, read_table(spark, folder, "hotel_views"), _hotels(spark, folder))


def location_match_report(spark: SparkSession, folder: str) -> DataFrame:
    """Searched locations missing from the catalog, with similar catalog locations."""
    return rep.location_match_report(_searches(spark, folder), _hotels(spark, folder))


def feedback_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Likes and dislikes of itineraries, overall and per aspect."""
    return rep.feedback_summary(read_table(spark, folder, "feedback"))


def search_hotel_cards(spark: SparkSession, folder: str) -> DataFrame:
    """One display card per offer shown for every search."""
    s = srch.distinct_searches(_searches(spark, folder)).select("request_id", "location")
    return cards.search_hotel_cards(s, _hotels(spark, folder))


def _topic_log(spark: SparkSession, folder: str) -> Broker:
    return Broker(folder=folder, glob="topic_log.parquet")


def read_event_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Both event topics through the broker's file replay source, one row per record."""
    return ing.distinct_records(broker.read_topics(spark, _topic_log(spark, folder)))


def route_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Broker records split into the activity and search paths."""
    return ing.route_by_topic(read_table(spark, folder, "topic_log"))


def ingest_legacy_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Broker payloads as JSON, with Python-dict text rewritten."""
    return ing.ingest_legacy_messages(read_table(spark, folder, "topic_log"))


def _ingest_topics(spark: SparkSession, folder: str, activity: bool) -> str:
    """Ingest one side of the log into typed tables and a reject table; returns their folder."""
    out = _run_dir(spark, "ingest")
    log = read_table(spark, folder, "topic_log")
    side = F.col("topic").eqNullSafe(TOPIC_ACTIVITY)
    ing_plan.ingest_event_topics(log.where(side if activity else ~side), out)
    return out


def ingest_search_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Typed searches; rejects of the search topics are written next to them."""
    return spark.read.parquet(f"{_ingest_topics(spark, folder, False)}/searches")


def ingest_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Typed hotel views; feedback and rejects of the activity topic are written next to them."""
    return spark.read.parquet(f"{_ingest_topics(spark, folder, True)}/hotel_views")


def ingest_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Typed itinerary feedback split off the activity topic."""
    return spark.read.parquet(f"{_ingest_topics(spark, folder, True)}/feedback")


def ingest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic, how many records became each kind of row or reject."""
    return ing.ingest_reconciliation(ing.classify_records(read_table(spark, folder, "topic_log")))


def ingest_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed response records: hotels, itinerary, request and error; rejects are written below the state root."""
    log = read_table(spark, folder, "response_log")
    ing.response_rejects(ing.classify_responses(log)).write.parquet(f"{_run_dir(spark, 'responses')}/rejects")
    return ing.ingest_responses(log)


def generation_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Failed generations by error text, and how many still carried hotels."""
    return ing.generation_error_summary(ing.ingest_responses(read_table(spark, folder, "response_log")))


def dedupe_responses_by_request(spark: SparkSession, folder: str) -> DataFrame:
    """One response per request id, the earliest delivered."""
    return ing.dedupe_responses_by_request(ing.classify_responses(read_table(spark, folder, "response_log")))


def hotel_cards(spark: SparkSession, folder: str) -> DataFrame:
    """One display card per hotel of every parsed response."""
    return cards.hotel_cards(ing.ingest_responses(read_table(spark, folder, "response_log")))


def _run_dir(spark: SparkSession, name: str) -> str:
    return new_run_dir(spark, name)


def _dims(spark: SparkSession, folder: str):
    return read_table(spark, folder, "profiles"), read_table(spark, folder, "preferences")


def build_itinerary_context(spark: SparkSession, folder: str) -> DataFrame:
    """Each search's itinerary context: trip type, last viewed hotel, trip details, profile, preferences."""
    s = _searches(spark, folder).select(*answers.SEARCH_FIELDS)
    with_view = clicks.attach_last_viewed(s, read_table(spark, folder, "hotel_views"))
    labelled = srch.classify_trip_type(with_view)
    profiles, preferences = _dims(spark, folder)
    enriched = cust.attach_customer(labelled, profiles, preferences)
    return itin.build_itinerary_context(enriched).select("request_id", "context")


def render_itinerary_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """One itinerary prompt per search, carrying the planner's rules."""
    profiles, preferences = _dims(spark, folder)
    prompts = answers.itinerary_prompts(_searches(spark, folder), read_table(spark, folder, "hotel_views"),
                                        profiles, preferences)
    return prompts.select("request_id", "prompt")


def generate_itineraries(spark: SparkSession, folder: str) -> DataFrame:
    """Itineraries from the offline stand-in generator, written once under the state root."""
    profiles, preferences = _dims(spark, folder)
    prompts = answers.itinerary_prompts(_searches(spark, folder), read_table(spark, folder, "hotel_views"),
                                        profiles, preferences, answers.generation_tasks(_searches(spark, folder)))
    out = answers.generate_once(prompts, stand_in_factory, f"{_run_dir(spark, 'generate')}/generated")
    return out.select("request_id", "itinerary", "error")


def _answer(spark: SparkSession, folder: str) -> DataFrame:
    run = _run_dir(spark, "answer")
    profiles, preferences = _dims(spark, folder)
    return answers.answer_searches(
        _searches(spark, folder),
        read_table(spark, folder, "hotel_views"),
        _hotels(spark, folder),
        profiles,
        preferences,
        stand_in_factory,
        run,
        sink=Broker(folder=f"{run}/search_responses"),
        parallelism=answers.generation_tasks(_searches(spark, folder)),
    )


def answer_searches(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship job with the offline stand-in generator; responses are also published."""
    return _answer(spark, folder)


def publish_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every answered search as one JSON message on the response topic."""
    return broker.publish_responses(_answer(spark, folder))


def _published(spark: SparkSession, name: str, messages: DataFrame) -> DataFrame:
    sink = Broker(folder=f"{_run_dir(spark, name)}/topic")
    broker.write_messages(messages, sink)
    return spark.read.parquet(sink.folder).select("topic", "timestamp", "value")


def publish_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Hotel views written as JSON messages on the activity topic."""
    return _published(spark, "publish-clicks", broker.publish_clicks(read_table(spark, folder, "hotel_views")))


def publish_search_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Searches written as JSON messages on the search topic, ISO dates."""
    return _published(spark, "publish-searches", broker.publish_search_requests(_searches(spark, folder)))


def publish_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Itinerary feedback written as JSON messages on the activity topic."""
    return _published(spark, "publish-feedback", broker.publish_feedback(read_table(spark, folder, "feedback")))


# --- jobs that keep state: runs go to fresh folders below the session's state root ---


def ingest_event_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the broker log and write typed searches, views, feedback and rejects."""
    out = _run_dir(spark, "ingest")
    written = ing_plan.ingest_event_topics(read_table(spark, folder, "topic_log"), out)
    return ing.outcomes(written)


def backfill_last_viewed_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Last-viewed answers computed day by day, carrying state between days."""
    return maintenance.backfill_last_viewed_by_day(
        _searches(spark, folder), read_table(spark, folder, "hotel_views"), _run_dir(spark, "backfill")
    )


def read_new_responses(spark: SparkSession, folder: str) -> DataFrame:
    """First run of a new consumer: starts at the end of every partition and commits it."""
    root = _run_dir(spark, "responses-position")
    log = broker.read_topics(spark, Broker(folder=folder, glob="response_log.parquet"), [TOPIC_RESPONSES], stream=True)
    return positions.deliver(log, root)


def consume_search_responses(spark: SparkSession, folder: str) -> DataFrame:
    """First run of a new response reader: commits the end of the log and returns nothing new."""
    run = _run_dir(spark, "consume")
    return consuming.consume_search_responses(_stream(spark, folder, "response_log"), run)


def _stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return stream_table(spark, folder, name)


def stream_last_viewed(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming last-view state: each search answered once as it arrives."""
    run = _run_dir(spark, "stream-last-viewed")
    events = lv.view_events(_stream(spark, folder, "hotel_views")).unionByName(
        lv.search_events(_stream(spark, folder, "searches"))
    )
    run_available(lv.stream_last_viewed(events), f"{run}/checkpoint", f"{run}/out")
    return spark.read.parquet(f"{run}/out").select("request_id", "customer_id", "session_data", "viewed_seq")


def stream_personalize_searches_minimum(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming version of the minimum personalization job."""
    run = _run_dir(spark, "stream-minimum")
    answers_stream = services.personalize_stream(
        _stream(spark, folder, "searches"), _stream(spark, folder, "hotel_views"), _hotels(spark, folder)
    )
    run_available(answers_stream, f"{run}/checkpoint", f"{run}/out")
    return spark.read.parquet(f"{run}/out")


def stream_click_history(spark: SparkSession, folder: str) -> DataFrame:
    """Click history kept current as views stream in."""
    run = _run_dir(spark, "stream-history")
    services.run_click_history(_stream(spark, folder, "hotel_views"), f"{run}/history", f"{run}/checkpoint")
    return click_table.read_click_history(spark, f"{run}/history")


def stream_ingest_event_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming broker ingest into typed tables and rejects."""
    run = _run_dir(spark, "stream-ingest")
    services.run_ingest(_stream(spark, folder, "topic_log"), f"{run}/out", f"{run}/checkpoint")
    return read_batches(spark, f"{run}/out/outcomes")


def stream_dedupe_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Each response request id delivered once to streaming readers."""
    run = _run_dir(spark, "stream-dedupe")
    run_available(services.dedupe_responses_stream(_stream(spark, folder, "response_log")),
                  f"{run}/checkpoint", f"{run}/out")
    return spark.read.parquet(f"{run}/out")


def stream_hotel_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Hotel cards produced continuously from arriving responses."""
    run = _run_dir(spark, "stream-cards")
    services.run_hotel_cards(_stream(spark, folder, "response_log"), f"{run}/out", f"{run}/checkpoint")
    return read_batches(spark, f"{run}/out/cards")


def _stream_responses(spark: SparkSession, folder: str, catalog) -> DataFrame:
    run = _run_dir(spark, "stream-responses")
    profiles, preferences = _dims(spark, folder)
    services.run_search_responses(
        _stream(spark, folder, "topic_log"),
        catalog,
        profiles,
        preferences,
        stand_in_factory,
        f"{run}/out",
        f"{run}/checkpoint",
        sink=Broker(folder=f"{run}/search_responses"),
    )
    return read_batches(spark, f"{run}/out/responses")


def stream_search_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The streaming backend: ingest, last-view state, answers, publishing."""
    hotels = _hotels(spark, folder)
    return _stream_responses(spark, folder, lambda: hotels)


def stream_answers_with_catalog_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Like the streaming backend, but the catalog folder is read again for every micro-batch."""
    return _stream_responses(spark, folder, lambda: _hotels(spark, folder))


def run_search_service(spark: SparkSession, folder: str) -> DataFrame:
    """The whole service over the log: searches answered, published and delivered to readers."""
    run = _run_dir(spark, "search-service")
    hotels = _hotels(spark, folder)
    profiles, preferences = _dims(spark, folder)
    return delivery.run_search_service(_stream(spark, folder, "topic_log"), lambda: hotels, profiles, preferences, stand_in_factory,
                                       f"{run}/out", f"{run}/checkpoint", Broker(folder=f"{run}/search_responses"))


def replay_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Every search with the hotels, prices, profile and preferences in force at its own time."""
    names = ("searches", "hotel_views", "hotel_changes", "profile_changes", "preference_changes")
    return past.replay_searches(*[read_table(spark, folder, name) for name in names], _run_dir(spark, "replay"))


def destination_demand_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Searches, business share, searchers and mean nights per location and day."""
    return rep.destination_demand_by_day(srch.distinct_searches(_searches(spark, folder)))


def recommendation_match_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Per location, how often the recommended hotel is offered there."""
    return rep.recommendation_match_by_location(_answered(spark, folder), _hotels(spark, folder))


def recommendation_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes between each search and the view of the hotel it recommends."""
    return rep.recommendation_freshness(_answered(spark, folder))


def customer_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Browsing sessions of every customer, cut at pauses of more than 30 minutes."""
    return behaviour.customer_sessions(_searches(spark, folder), read_table(spark, folder, "hotel_views"))


def customer_travel_habits(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's usual trip, stay, destination and hotel, from their own searches and views."""
    return behaviour.customer_travel_habits(_searches(spark, folder), read_table(spark, folder, "hotel_views"))


def evaluate_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """How often customers next view the hotel recommended, by strategy and trip type."""
    return behaviour.evaluate_recommendations(_searches(spark, folder), read_table(spark, folder, "hotel_views"))


def suggest_destination_hotels(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five hotels at each search's destination, by viewers shared with its last viewed hotel."""
    return behaviour.suggest_destination_hotels(_answered(spark, folder), read_table(spark, folder, "hotel_views"), _hotels(spark, folder))


def feedback_by_trip_type(spark: SparkSession, folder: str) -> DataFrame:
    """Shares of liked and disliked itineraries per trip type and destination."""
    return rep.feedback_by_trip_type(read_table(spark, folder, "itinerary_feedback"), _searches(spark, folder))


def audit_itineraries(spark: SparkSession, folder: str) -> DataFrame:
    """Which generated itineraries reveal the customer, and how many hotels they name."""
    return rep.audit_itineraries(ing.ingest_responses(read_table(spark, folder, "response_log")), read_table(spark, folder, "profiles"))


def erase_customers(spark: SparkSession, folder: str, ids: tuple[str, ...] = ("1", "2")) -> DataFrame:
    """Write all tables without the given customers, below the state root; counts per table."""
    names = [*erasure.OWNED, "itinerary_feedback", *erasure.LOGS]
    return erasure.erase_customers({n: spark.read.parquet(table_path(folder, n)) for n in names}, list(ids), _run_dir(spark, "erased"))
