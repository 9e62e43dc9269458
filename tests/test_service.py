"""The search service delivers every search once, whatever write it stops after."""

import json
import os
import shutil
import time
from collections import Counter
from datetime import datetime, timezone

import pytest

from tripwise import jobs
from tripwise.operators.ingest import distinct_records
from tripwise.schemas import MESSAGES, TOPIC_ACTIVITY, TOPIC_SEARCHES


def _log(spark, folder, first, last):
    """Records ``first`` to ``last`` of a log made up for these tests: views, searches and one broken payload."""
    rows = []
    for i in range(first, last):
        at = datetime(2024, 6, 1, 0, 0, i, tzinfo=timezone.utc)
        view = {"customer_id": i % 3, "hotel_viewed": f"Hotel {i}"}
        search = {"customer_id": str(i % 3), "location": ["Here", "Nowhere"][i % 2], "check_in_date": "2024-07-01", "check_out_date": None, "guests": 1}
        value = "{broken" if i == 4 else json.dumps(view if i % 3 == 0 else search)
        rows.append((TOPIC_ACTIVITY if i % 3 == 0 else TOPIC_SEARCHES, 0, i, at, None, value.encode()))
    spark.createDataFrame(rows, MESSAGES).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture
def few_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


class Stopped(Exception):
    pass


def test_service_over_the_packaged_log_delivers_every_accepted_search(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = jobs.run_search_service(spark, folder).collect()
    accepted = {r.request_id for r in jobs.ingest_search_requests(spark, folder).collect()}
    assert Counter(r.request_id for r in rows) == Counter(accepted)
