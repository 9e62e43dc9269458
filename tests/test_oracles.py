"""Each packaged job against independent DuckDB SQL over the same Parquet tables."""

import os

import pytest

from tests.oracle import assert_same
from tripwise import jobs
from tripwise.operators import  clickstream, reports, searches


def test_backfill_by_day_equals_as_of_lookup(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert_same(jobs.backfill_last_viewed_by_day(spark, path), path, clickstream.ATTACH_LAST_VIEWED_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sketches_stay_within_five_percent(spark, folder):
    from tests.oracle import duckdb_rows

    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    for job, sql in [
        (jobs.approx_distinct_viewers_by_hotel, reports.APPROX_DISTINCT_VIEWERS_BY_HOTEL_EXACT_SQL),
        (jobs.approx_distinct_searchers_by_location, reports.APPROX_DISTINCT_SEARCHERS_BY_LOCATION_EXACT_SQL),
    ]:
        got = {r[0]: r[1] for r in job(spark, path).collect()}
        _, exact = duckdb_rows(path, sql)
        want = dict(exact)
        assert set(got) == set(want)
        for key, n in want.items():
            assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)
