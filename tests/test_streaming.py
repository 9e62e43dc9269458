"""Streams give the batch answers across micro-batch splits and restarts."""

import os

import duckdb
import pytest
from tripwise import jobs


def _src():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _write_pieces(src, dst, table, where_clauses):
    os.makedirs(dst, exist_ok=True)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for i, where in enumerate(where_clauses):
        con.execute(
            f"COPY (SELECT * FROM '{src}/{table}.parquet' WHERE {where}) TO '{dst}/{table}_{i}.parquet' (FORMAT parquet)"
        )


def _ts_cuts():
    return ["ts < TIMESTAMPTZ '2024-07-01'", "ts >= TIMESTAMPTZ '2024-07-01' AND ts < TIMESTAMPTZ '2024-08-01'",
            "ts >= TIMESTAMPTZ '2024-08-01'"]


@pytest.mark.parametrize("name", ["stream_search_responses", "stream_answers_with_catalog_refresh"])
def test_streaming_backend_answers_each_accepted_search_once(spark, name):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = getattr(jobs, name)(spark, src).collect()
    ids = [r.request_id for r in rows]
    assert len(ids) == len(set(ids))
    accepted = {r.request_id for r in jobs.ingest_search_requests(spark, src).collect()}
    assert set(ids) == accepted
    assert all((r.itinerary is None) != (r.error is None) for r in rows)


def test_streaming_backend_answers_equal_a_brute_force_lookup(spark):
    from tests import brute_ingest as B

    src = _src()
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT topic, \"partition\", \"offset\", \"timestamp\", value FROM '{src}/topic_log.parquet'"
    ).fetchall()
    views, searches = {}, []
    for topic, p, o, ts, value in rows:
        kind, _, typed = B.classify(topic, value)
        if kind == "view":
            views.setdefault(typed["customer_id"], []).append((ts, 0, p, o, typed["hotel_viewed"]))
        elif kind == "search":
            searches.append((f"{topic}-{p}-{o}", (ts, 1, p, o), typed))
    expected = {}
    for rid, key, typed in searches:
        seen = [v for v in views.get(typed["customer_id"], []) if v[:4] < key]
        expected[rid] = (max(seen)[4] if seen else None,
                         "BUSINESS" if typed["guests"] == 1 else "FUN")
    got = {r.request_id: (r.session_data, r.trip_type) for r in jobs.stream_search_responses(spark, src).collect()}
    assert got == expected
