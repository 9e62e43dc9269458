"""Physical plans: no Cartesian products, Python only where it must run, pruned scans."""

import re

import pytest

from tripwise import jobs
from tripwise.operators import ingest
from tripwise.sources.tables import read_table

PYTHON_NODES = r"MapInPandas|ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|PythonUDF"
BATCH_JOBS = [
    "personalize_searches_minimum", "classify_trip_type", "length_of_stay", "offers_by_location", "attach_hotels",
    "click_history", "last_viewed_hotel", "attach_last_viewed", "attach_profile", "attach_preferences",
    "customer_overview", "enrich_searches", "searches_without_prior_view", "last_viewed_outside_destination",
    "approx_distinct_viewers_by_hotel", "approx_distinct_searchers_by_location", "searches_without_hotels",
    "searches_missing_customer_data", "slice_control_totals", "location_match_report", "feedback_summary",
    "search_hotel_cards", "route_by_topic", "ingest_legacy_messages", "ingest_reconciliation", "ingest_responses",
    "generation_error_summary", "dedupe_responses_by_request", "hotel_cards", "render_itinerary_prompts",
    "build_itinerary_context", "destination_demand_by_day", "recommendation_match_by_location",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_cartesian_product_and_no_python(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not re.search(r"CartesianProduct|BroadcastNestedLoopJoin", plan)
    assert not re.search(PYTHON_NODES, plan)


def test_as_of_lookup_reads_only_the_columns_it_needs(spark, sf001):
    plan = _plan(jobs.attach_last_viewed(spark, sf001))
    for schema in re.findall(r"ReadSchema: (struct<[^>]*>)", plan):
        assert "check_in_date" not in schema and "guests" not in schema and "location" not in schema


def test_catalog_is_broadcast_to_the_searches(spark, sf001):
    plan = _plan(jobs.personalize_searches_minimum(spark, sf001))
    assert "BroadcastHashJoin" in plan


def test_sessions_gather_no_list_of_a_customers_hotels(spark, sf001):
    assert "collect_" not in _plan(jobs.customer_sessions(spark, sf001))


def test_payloads_are_parsed_once_whatever_is_selected_by_kind(spark, sf001):
    classified = ingest.classify(read_table(spark, sf001, "topic_log"))
    parsed = _plan(classified).count("VariantExpressionEvalUtils.parseJson")
    assert parsed and _plan(ingest.typed_searches(classified)).count("VariantExpressionEvalUtils.parseJson") == parsed


def test_replay_never_moves_offer_lists_with_their_searches(spark, sf001):
    last_join = re.search(r"Join \[([^\]]*)\]", _plan(jobs.replay_searches(spark, sf001)))[1]
    assert "_changed_at" in last_join
