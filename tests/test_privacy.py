"""Itinerary audits and erasure against plain Python over the same tables."""

import os
import re
from collections import Counter

import pytest

from tests.brute_ingest import parse_payload
from tripwise import jobs
from tripwise.operators.ingest import ingest_responses
from tripwise.operators.reports import audit_itineraries
from tripwise.plans.erasure import erase_customers

FOLDERS = ["sf0.001", "odd"]


def _plain(text):
    return re.sub(r"\s+", " ", text or "").strip().lower()


def _named(text, name):
    text, name = _plain(text), _plain(name)
    at = text.find(name) if name else -1
    while at >= 0:
        around = text[at - 1 : at] + text[at + len(name) : at + len(name) + 1]
        if not any(c.isalpha() or c.isdecimal() for c in around):
            return True
        at = text.find(name, at + 1)
    return False


@pytest.mark.parametrize("folder", FOLDERS)
def test_audit_equals_a_text_search(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    people = {r.customer_id: r for r in spark.read.parquet(f"{path}/profiles.parquet").collect()}
    want = {}
    for r in ingest_responses(spark.read.parquet(f"{path}/response_log.parquet")).collect():
        if r.itinerary is not None:
            p = people.get(r.customer_id)
            hotels = {_plain(h.Hotel) for h in r.hotels}
            want[r.partition, r.offset] = (r.customer_id, bool(p) and _named(r.itinerary, p.customer_name), bool(p) and _named(r.itinerary, p.customer_home),
                                           sum(_named(r.itinerary, h) for h in hotels))
    assert {(r[0], r[1]): tuple(r[2:]) for r in jobs.audit_itineraries(spark, path).collect()} == want


def test_names_are_whole_words_in_any_case_and_spacing(spark):
    # people and itineraries made up for this test
    people = spark.createDataFrame([("7", "Ann  Lee", " "), ("8", r"A\E(b", None)], "customer_id string, customer_name string, customer_home string")
    texts = ["Dear ANN\nlee, stay at Inn.", "Dear Joann Lee", "dear ann lees", "(Ann Lee)"]
    rows = [(0, i, "7", [("Inn",), (" INN ",), ("",), (None,)], t) for i, t in enumerate(texts)] + [(0, 9, "8", [], r"for a\e(b!"), (0, 10, None, None, "x")]
    responses = spark.createDataFrame(rows, "partition int, offset long, customer_id string, hotels array<struct<Hotel:string>>, itinerary string")
    found = {r.offset: (r.names_customer, r.names_home, r.named_hotels) for r in audit_itineraries(responses, people).collect()}
    assert found == {0: (True, False, 1), 1: (False, False, 0), 2: (False, False, 0), 3: (True, False, 0), 9: (True, False, 0), 10: (False, False, 0)}


def _theirs(name, row, asked, ids):
    if name == "itinerary_feedback":
        return row.request_id in asked, False
    if not name.endswith("_log"):
        return row.customer_id in ids, False
    value, legacy = parse_payload(row.value)
    value = None if legacy and name == "response_log" else value
    key = bytes(row.key).decode("utf-8", "replace") if row.key is not None else None
    named = value.get("customer_id") if value else None
    return key in ids or (type(named) in (str, int) and str(named) in ids), value is None


@pytest.mark.parametrize("folder", FOLDERS)
def test_erasure_leaves_exactly_the_other_rows(spark, folder, tmp_path):
    path, ids = os.path.join(os.environ["TEST_DATA_DIR"], folder), ["1", "2"]
    names = ["searches", "hotel_views", "itinerary_feedback", "profiles", "preferences", "past_trips", "topic_log", "response_log"]
    tables = {n: spark.read.parquet(f"{path}/{n}.parquet") for n in names}
    asked = {r.request_id for r in tables["searches"].collect() if r.customer_id in ids}
    report = {r.table_name: tuple(r)[1:] for r in erase_customers(tables, ids, str(tmp_path / "a")).collect()}
    for name in names:
        rows = [(r, *_theirs(name, r, asked, ids)) for r in tables[name].collect()]
        left = spark.read.parquet(str(tmp_path / "a" / name))
        assert left.columns == tables[name].columns
        assert Counter(map(repr, left.collect())) == Counter(repr(r) for r, gone, _ in rows if not gone)
        assert report[name] == (sum(g for _, g, _ in rows), sum(not g for _, g, _ in rows), sum(u and not g for _, g, u in rows))
    again = erase_customers({n: spark.read.parquet(str(tmp_path / "a" / n)) for n in names}, ids, str(tmp_path / "b"))
    assert {r.rows_erased for r in again.collect()} == {0}
