import json
import os

import duckdb
import pytest

from tests import brute_ingest as B
from tests.oracle import normalize
from tripwise.operators import ingest as ing
from tripwise.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]


def _records(folder):
    con = duckdb.connect()
    return con.execute(
        f"SELECT DISTINCT topic, \"partition\", \"offset\", \"timestamp\", value FROM '{folder}/topic_log.parquet'"
    ).fetchall()


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    classified = ing.classify_records(read_table(spark, folder, "topic_log")).cache()
    yield folder, classified
    classified.unpersist()


def test_every_record_gets_the_brute_force_outcome(case):
    folder, classified = case
    expected = {(t, p, o): B.classify(t, v)[:2] for t, p, o, _, v in _records(folder)}
    got = {(r.topic, r.partition, r.offset): (r.kind, r.reason) for r in ing.outcomes(classified).collect()}
    assert got == expected


def test_typed_tables_match_the_brute_force_rows(case):
    folder, classified = case
    want_s, want_v, want_f = [], [], []
    for t, p, o, ts, v in _records(folder):
        kind, _, typed = B.classify(t, v)
        ts = normalize(ts)
        if kind == "search":
            want_s.append((f"{t}-{p}-{o}", ts, typed["customer_id"], typed["location"], typed["check_in_date"],
                           typed["check_out_date"], typed["guests"]))
        elif kind == "view":
            want_v.append((p, o, ts, typed["customer_id"], typed["hotel_viewed"]))
        elif kind == "feedback":
            want_f.append((p, o, ts, *[normalize(typed[k]) for k in B.FEEDBACK_KEYS]))
    for df, want in [(ing.typed_searches(classified), want_s), (ing.typed_views(classified), want_v),
                     (ing.typed_feedback(classified), want_f)]:
        got = sorted(tuple(normalize(x) for x in r) for r in df.collect())
        assert got == sorted(tuple(normalize(x) for x in w) for w in want)


def test_accepted_plus_rejected_equals_distinct_input(case):
    folder, classified = case
    recon = {(r.topic, r.outcome): r.records for r in ing.ingest_reconciliation(classified).collect()}
    per_topic = {}
    for (topic, _), n in recon.items():
        per_topic[topic] = per_topic.get(topic, 0) + n
    distinct = {}
    for t, *_ in _records(folder):
        distinct[t] = distinct.get(t, 0) + 1
    assert per_topic == distinct
    assert all(n > 0 for n in recon.values())


def test_legacy_rows_become_equivalent_json(case):
    folder, classified = case
    spark = classified.sparkSession
    rows = ing.ingest_legacy_messages(read_table(spark, folder, "topic_log")).collect()
    by_key = {(r.topic, r.partition, r.offset): r for r in rows}
    for t, p, o, _, v in _records(folder):
        obj, legacy = B.legacy_payload(v)
        r = by_key[(t, p, o)]
        assert r.legacy == legacy
        if obj is None and not legacy and r.payload is None:
            continue
        assert json.loads(r.payload) == obj
        if not legacy:
            assert r.payload == bytes(v).decode("utf-8")


def test_malformed_text_is_never_evaluated(spark):
    # Made-up payloads for the test: code text that must be rejected, not run.
    rows = [
        ("user_activity", 0, 1, b"__import__('os').system('false')"),
        ("search_requests", 0, 2, b"{'customer_id': '1', 'location': open('x').read(), 'guests': 1}"),
        ("search_requests", 0, 3, b"{'customer_id': '1', 'location': 'x\\' OR \\'1\\'=\\'1', 'guests': 2}"),
    ]
    df = spark.createDataFrame(
        [(t, p, o, None, None, v) for t, p, o, v in rows],
        "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary",
    )
    got = {r.offset: (r.kind, r.reason) for r in ing.outcomes(ing.classify_records(df)).collect()}
    assert got == {1: ("reject", "malformed"), 2: ("reject", "malformed"), 3: ("search", None)}
    loc = ing.typed_searches(ing.classify_records(df)).first().location
    assert loc == "x' OR '1'='1"


def _legacy_cases():
    import datetime as dt

    from hypothesis import strategies as st

    alphabet = st.sampled_from(list("abcXYZ019 ,:{}[]'\"\\\n\t\x01\x7féü中😀") + [" "])
    text = st.text(alphabet, max_size=12)
    scalar = st.one_of(
        text, st.none(), st.booleans(), st.integers(-10**6, 10**6),
        st.floats(allow_nan=False, allow_infinity=False, width=64),
        st.dates(dt.date(1, 1, 1), dt.date(9999, 12, 31)),
    )
    value = st.one_of(scalar, st.lists(st.one_of(text, st.none(), st.integers(0, 9)), max_size=3))
    return st.lists(st.dictionaries(text, value, max_size=4), min_size=1, max_size=25)


def _python_display(obj):
    """repr() of a dict, with date values shown as datetime.date(y, m, d) calls."""
    import datetime as dt

    parts = []
    for k, v in obj.items():
        shown = f"datetime.date({v.year}, {v.month}, {v.day})" if isinstance(v, dt.date) else repr(v)
        parts.append(f"{k!r}: {shown}")
    return "{" + ", ".join(parts) + "}"


def _as_json_value(v):
    import datetime as dt

    return v.isoformat() if isinstance(v, dt.date) else v


def test_legacy_rewrite_round_trips_python_displays(spark):
    from hypothesis import given, settings

    from tripwise.functions import wire
    from pyspark.sql import functions as F

    @settings(max_examples=15, deadline=None)
    @given(_legacy_cases())
    def check(dicts):
        texts = [_python_display(d) for d in dicts]
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        got = [r[0] for r in df.select(wire.payload_json(F.col("t"))).collect()]
        for d, t, payload in zip(dicts, texts, got):
            if not d:
                assert payload is not None and json.loads(payload) == {}
                continue
            try:
                json.loads(t)
                continue  # also valid JSON as written; passed through unchanged
            except ValueError:
                pass
            assert payload is not None, t
            assert json.loads(payload) == {k: _as_json_value(v) for k, v in d.items()}, t

    check()


def test_customer_ids_are_text_or_numbers_written_without_a_point(spark):
    # payloads made up for this test
    ids = {"1": "view", '"1.0"': "view", "12345678901234567890": "view", "9" * 43: "view", "-" + "9" * 38: "view", "1.0": "reject", "1e0": "reject", "2.5": "reject"}
    rows = [("user_activity", 0, i, None, f'{{"customer_id": {v}, "hotel_viewed": "h"}}'.encode()) for i, v in enumerate(ids)]
    log = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")
    got = {r.offset: r.kind for r in ing.classify_records(log).select("offset", "kind").collect()}
    assert got == dict(enumerate(ids.values()))


def test_unusual_but_valid_payloads_are_read_as_python_reads_them(spark):
    # payloads made up for this test
    view, search = "user_activity", "search_requests"
    cases = [
        (view, '{"customer_id": 1, "customer_id": "2", "hotel_viewed": "a", "hotel_viewed": "b"}'),
        (view, '{"customer_id": 1, "hotel_viewed": "a", "hotel_viewed": null}'),
        (view, '{"customer_id": 1, "hotel_viewed": "a", "extra": {"x": 1, "x": 2}}'),
        (view, '{"customer_id": 1, "customer_id": 1}'),
        (view, '{"customer_id": 1, "customer_id": 1, "hotel_viewed": "a"}} x'),
        (view, '{"customer_id": 1, "customer_id": 1, "hotel_viewed": "a"}, {}'),
        (view, '{"customer_id": ' + "7" * 43 + ', "hotel_viewed": "a"}'),
        (view, repr({"customer_id": 10**45, "hotel_viewed": "a"})),
        (view, repr({"customer_id": 1, "hotel_viewed": "\U000e0001 \\U0001f600 \U0010ffff 😀 \x85"})),
        (view, "{'customer_id': 1, 'customer_id': '3', 'hotel_viewed': '\\U0001f600 \\U00000041 \\\\U0001f600'}"),
        (view, "{'customer_id': 1, 'hotel_viewed': '\\Uffffffff'}"),
        (view, "{'customer_id': 1, 'hotel_viewed': 'a'} }"),
        (search, '{"customer_id": "1", "location": "a", "location": "b", "guests": 1, "guests": 2.5}'),
        (search, '{"customer_id": "1", "location": "\\"customer_id\\": ' + "7" * 43 + '", "guests": 1}'),
    ]
    rows = [(topic, 0, i, None, text.encode()) for i, (topic, text) in enumerate(cases)]
    log = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")
    got = {r.offset: r for r in ing.classify_records(log).drop("_v").collect()}
    payloads = {r.offset: r for r in ing.ingest_legacy_messages(log).collect()}
    for i, (topic, text) in enumerate(cases):
        kind, reason, typed = B.classify(topic, text.encode())
        assert (got[i].kind, got[i].reason) == (kind, reason), text
        assert {k: got[i][k] for k in typed} == typed
        obj, legacy = B.legacy_payload(text.encode())
        assert payloads[i].legacy == legacy
        assert (payloads[i].payload and json.loads(payloads[i].payload)) == obj


def test_responses_may_repeat_a_key(spark):
    value = b'{"hotels": null, "hotels": [{"Hotel": "Inn", "Price": 89.50}], "itinerary": "a", "itinerary": "b"}'  # made up for this test
    log = spark.createDataFrame([("search_responses", 0, 1, None, value)], "topic string, partition int, offset long, timestamp timestamp, value binary")
    row = ing.ingest_responses(log).first()
    assert ([(h.Hotel, h.Price) for h in row.hotels], row.itinerary) == ([("Inn", "89.50")], "b")
