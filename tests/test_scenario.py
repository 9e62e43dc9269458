"""A hand-written walkthrough of the minimum slice, with edge cases (all rows made up)."""

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tripwise.operators.clickstream import attach_last_viewed
from tripwise.plans.personalize import personalize_searches_minimum
from tripwise.schemas import CATALOG, HOTEL_VIEWS, SEARCHES

T0 = dt.datetime(2024, 7, 1, 9, 0, 0)
IN, OUT = dt.date(2024, 7, 6), dt.date(2024, 7, 10)

CATALOG_ROWS = [
    ("Austin, Texas", "Cedar Lodge", Decimal("199.99"), "1 King"),
    ("Austin, Texas", "River Inn", Decimal("200.00"), "2 Queen"),
    ("Atlanta, Georgia", "Peach House", None, "1 King"),
    ("Coeur d'Alene, Idaho", "Lake Rest", Decimal("89.50"), "Suite"),
]


def at(seq):
    return T0 + dt.timedelta(minutes=seq)


def test_walkthrough(spark):
    views = [(2, at(2), "1", "Cedar Lodge"), (3, at(3), "1", "River Inn"), (7, at(7), "1", "Cedar Lodge"),
             (7, at(7), "1", "Cedar Lodge"), (10, at(11), "3", None), (12, at(12), "01", "Hidden Inn")]
    searches = [
        ("r1", 1, at(1), "1", "Austin, Texas", IN, OUT, 1.0),
        ("r4", 4, at(4), "1", "Austin, Texas", IN, OUT, 1.0),
        ("r5", 5, at(5), "1", "Austin, Texas", IN, OUT, 4.0),
        ("r6", 6, at(6), "2", "Austin", IN, OUT, None),
        ("r8", 8, at(8), "1", "Atlanta, Georgia", IN, OUT, 0.0),
        ("r8", 8, at(8), "1", "Atlanta, Georgia", IN, OUT, 0.0),
        ("r9", 9, at(9), "2", "Coeur d'Alene, Idaho", IN, OUT, 1.0),
        ("r11", 11, at(11), "3", "Austin, Texas", IN, OUT, 1.5),
        ("r13", 13, at(13), "1", None, IN, OUT, 2.0),
        ("r14", 14, at(14), None, "Austin, Texas", IN, OUT, 1.0),
    ]
    out = personalize_searches_minimum(
        spark.createDataFrame(searches, SEARCHES),
        spark.createDataFrame(views, HOTEL_VIEWS),
        spark.createDataFrame(CATALOG_ROWS, CATALOG),
    )
    got = {r.request_id: (r.trip_type, r.session_data, r.viewed_seq, r.n_offers) for r in out.collect()}
    assert got == {
        "r1": ("BUSINESS", None, None, 2),
        "r4": ("BUSINESS", "River Inn", 3, 2),
        "r5": ("FUN", "River Inn", 3, 2),
        "r6": ("FUN", None, None, 0),
        "r8": ("FUN", "Cedar Lodge", 7, 1),
        "r9": ("BUSINESS", None, None, 1),
        "r11": ("FUN", None, 10, 2),
        "r13": ("FUN", "Cedar Lodge", 7, 0),
        "r14": ("BUSINESS", None, None, 2),
    }
    offers = {r.request_id: r.hotels for r in out.collect()}
    assert [h.Hotel for h in offers["r1"]] == ["Cedar Lodge", "River Inn"]
    assert [h.Price for h in offers["r1"]] == ["199.99", "200.00"]
    assert offers["r8"][0].Price is None
    assert offers["r9"][0].Price == "89.50"


def _brute(searches, views):
    out = {}
    for rid, seq, ts, cust in searches:
        best = None
        for vseq, vts, vcust, hotel in views:
            if cust is not None and vcust == cust and vts <= ts:
                if best is None or (vts, vseq) > (best[0], best[1]):
                    best = (vts, vseq, hotel)
        out[rid] = (None, None) if best is None else (best[2], best[1])
    return out


events = st.lists(
    st.tuples(st.sampled_from(["1", "1", "1", "2", None]), st.integers(0, 400), st.booleans(),
              st.sampled_from(["A", "B", None])),
    min_size=1, max_size=60,
)


@settings(max_examples=12, deadline=None)
@given(events)
def test_bucketed_as_of_equals_brute_force(spark, rows):
    views, searches = [], []
    for seq, (cust, minute, is_view, hotel) in enumerate(rows):
        ts = T0 + dt.timedelta(seconds=37 * minute)
        if is_view:
            views.append((seq, ts, cust, hotel))
        else:
            searches.append((f"r{seq}", seq, ts, cust))
    sdf = spark.createDataFrame(searches, "request_id string, seq bigint, ts timestamp, customer_id string")
    vdf = spark.createDataFrame(views, HOTEL_VIEWS)
    got = {r.request_id: (r.session_data, r.viewed_seq) for r in attach_last_viewed(sdf, vdf, "minute").collect()}
    assert got == _brute(searches, views)


def test_answers_do_not_depend_on_row_order_or_partitioning(spark, sf01):
    from pyspark.sql import functions as F

    from tripwise.sources.tables import read_table

    searches = read_table(spark, sf01, "searches").select("request_id", "seq", "ts", "customer_id")
    views = read_table(spark, sf01, "hotel_views")
    base = sorted(map(tuple, attach_last_viewed(searches, views).collect()))
    shuffled = attach_last_viewed(
        searches.repartition(13).orderBy(F.rand(7)), views.repartition(5).orderBy(F.rand(3))
    )
    assert sorted(map(tuple, shuffled.collect())) == base


def test_later_views_never_change_earlier_answers(spark, sf01):
    from pyspark.sql import functions as F

    from tripwise.sources.tables import read_table

    searches = read_table(spark, sf01, "searches").select("request_id", "seq", "ts", "customer_id")
    views = read_table(spark, sf01, "hotel_views")
    base = sorted(map(tuple, attach_last_viewed(searches, views).collect()))
    # Made-up later views: every view repeated a year later under a new seq.
    later = views.select(
        (F.col("seq") + F.lit(10**12)).alias("seq"),
        (F.col("ts") + F.expr("INTERVAL 365 DAYS")).alias("ts"),
        "customer_id",
        F.lit("Later Hotel").alias("hotel_viewed"),
    )
    with_later = attach_last_viewed(searches, views.unionByName(later))
    assert sorted(map(tuple, with_later.collect())) == base
