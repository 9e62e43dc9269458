"""The click-history table over increments of made-up views."""

import datetime

from tripwise.operators.clickstream import click_history
from tripwise.plans import click_table

SCHEMA = "seq long, ts timestamp, customer_id string, hotel_viewed string"


def _rows(history):
    return {r.customer_id: (r.hotels_viewed, r.n_views) for r in history.collect()}


def test_a_merge_rewrites_only_the_cells_of_its_views(spark, tmp_path):
    at = lambda month, hour: datetime.datetime(2024, month, 10, hour)
    old = [(i, at(1 + i % 3, i % 5), str(i % 40), f"h{i}") for i in range(400)]
    late = [(500, at(1, 1), "7", None), (501, at(1, 1), None, "h"), (0, *old[0][1:])]
    root = str(tmp_path / "table")
    assert click_table.read_click_history(spark, root).count() == 0
    everything = click_table.merge_views(spark, root, spark.createDataFrame(old, SCHEMA))
    before = click_table._current_cells(spark, root)
    assert len(before) == everything > 30
    increment = spark.createDataFrame(late, SCHEMA)
    want = _rows(click_history(spark.createDataFrame(old + late, SCHEMA)))
    assert click_table.merge_views(spark, root, increment) <= 2
    after = click_table._current_cells(spark, root)
    assert 1 <= sum(before[c] != after[c] for c in after) <= 2
    assert _rows(click_table.read_click_history(spark, root)) == want
    assert _rows(click_table.upsert_click_history(spark, root, increment)) == want
    assert click_table.merge_views(spark, root, increment.limit(0)) == 0


def test_views_travel_once_to_be_merged_and_written(spark):
    views = spark.createDataFrame([(1, datetime.datetime(2024, 1, 1), "1", "h")], SCHEMA).selectExpr("customer_id", "ts AS _b", "struct(ts, seq, hotel_viewed) AS _view")
    plan = click_table._chunks(views, 16)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
