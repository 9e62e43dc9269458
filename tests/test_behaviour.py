"""Reports on how customers behave, on a few rows made up for the tests."""

import pytest

from tripwise.operators import behaviour


def _tables(spark):
    at = "timestamp'2024-06-01 00:00:00' + make_interval(0, 0, 0, 0, hours)"
    views = spark.sql(f"SELECT seq, {at} ts, customer_id, hotel_viewed FROM VALUES (1L, 0, 'a', 'X'), (2L, 1, 'a', 'X'), (2L, 1, 'a', 'X'), (3L, 2, 'a', 'Y'), "
                      "(5L, 4, 'a', 'X'), (6L, 5, 'b', 'Z'), (8L, 6, 'b', 'Z'), (9L, 6, null, 'Z') v(seq, hours, customer_id, hotel_viewed)")
    searches = spark.sql(f"SELECT request_id, {at} ts, customer_id, guests FROM VALUES ('r4', 3, 'a', 1D), ('r4', 3, 'a', 1D), ('r7', 5, 'b', 2D), "
                         "('r10', 9, 'b', 2D), ('r11', 5, null, 1D) s(request_id, hours, customer_id, guests)")
    return searches, views


@pytest.mark.parametrize("busy_customer", [0, 5, 1_000])
def test_recommendations_count_the_same_for_busy_and_other_customers(spark, busy_customer):
    got = behaviour.evaluate_recommendations(*_tables(spark), busy_customer).collect()
    assert sorted(map(tuple, got)) == [("last_viewed", "BUSINESS", 1, 0, 0.0), ("last_viewed", "FUN", 1, 1, 1.0),
                                       ("most_viewed", "BUSINESS", 1, 1, 1.0), ("most_viewed", "FUN", 1, 1, 1.0)]


def test_events_of_most_customers_are_shuffled_once(spark):
    plan = behaviour._followed_at_once(*_tables(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
