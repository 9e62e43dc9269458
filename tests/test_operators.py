"""Small made-up inputs for operator edge cases."""

import datetime as dt
from decimal import Decimal

from tripwise.operators import behaviour, catalog, reports, searches
from tripwise.schemas import CATALOG, FEEDBACK


def test_trip_type_and_nights_edges(spark):
    rows = [("a", 1.0), ("b", 1.5), ("c", 0.0), ("d", -1.0), ("e", None), ("f", 4.0)]
    df = searches.classify_trip_type(spark.createDataFrame(rows, "request_id string, guests double"))
    assert {r.request_id: r.trip_type for r in df.collect()} == {
        "a": "BUSINESS", "b": "FUN", "c": "FUN", "d": "FUN", "e": "FUN", "f": "FUN"}
    d = dt.date(2024, 7, 6)
    stays = spark.createDataFrame(
        [("a", d, dt.date(2024, 7, 10)), ("b", d, d), ("c", d, dt.date(2024, 7, 1)), ("e", None, d)],
        "request_id string, check_in_date date, check_out_date date",
    )
    assert {r.request_id: r.nights for r in searches.length_of_stay(stays).collect()} == {
        "a": 4, "b": 0, "c": -5, "e": None}


def test_price_text_and_exact_location_match(spark):
    rows = [("Coeur d'Alene, Idaho", "Lake Rest", Decimal("89.50"), "Suite"),
            ("Austin, Texas", "Free Stay", Decimal("0.00"), None),
            ("Austin, Texas", "Big", Decimal("1234.5"), "1 King"),
            ("Austin, Texas ", "Trailing", None, "1 King"),
            ("x' OR '1'='1", "Quote", Decimal("1.00"), "1 King")]
    hotels = spark.createDataFrame(rows, CATALOG)
    prices = {r.Hotel: r.Price for r in catalog.project_hotel_offers(hotels).collect()}
    assert prices == {"Lake Rest": "89.50", "Free Stay": "0.00", "Big": "1234.50", "Trailing": None, "Quote": "1.00"}
    assert [r.Hotel for r in catalog.hotels_in_location(hotels, "Coeur d'Alene, Idaho").collect()] == ["Lake Rest"]
    assert [r.Hotel for r in catalog.hotels_in_location(hotels, "x' OR '1'='1").collect()] == ["Quote"]
    assert catalog.hotels_in_location(hotels, "Coeur d'Alene").count() == 0
    assert catalog.hotels_in_location(hotels, None).count() == 0
    austin = {r.Location: [h.Hotel for h in r.hotels] for r in catalog.offers_by_location(hotels).collect()}
    assert austin["Austin, Texas"] == ["Big", "Free Stay"] and austin["Austin, Texas "] == ["Trailing"]


def test_feedback_counts_each_row_once_per_aspect(spark):
    ts = dt.datetime(2024, 7, 1)
    rows = [(1, ts, True, True, ["Hotel", "Hotel"], []), (1, ts, True, True, ["Hotel", "Hotel"], []),
            (2, ts, None, False, None, ["Restaurants"]), (3, ts, False, None, [], None)]
    got = {(r.aspect, r.polarity): r.rows for r in reports.feedback_summary(spark.createDataFrame(rows, FEEDBACK))
           .collect()}
    assert got == {("Itinerary", "like"): 1, ("Itinerary", "dislike"): 1, ("Hotel", "like"): 1,
                   ("Restaurants", "dislike"): 1}


def test_location_normalizing_finds_candidates(spark):
    hotels = spark.createDataFrame(
        [("Austin, Texas", "A", None, None), ("Lac d'Oré, Quellen", "B", None, None)], CATALOG)
    s = spark.createDataFrame(
        [("r1", "  austin,   TEXAS "), ("r2", "Austin"), ("r3", "LAC D'ORÉ"), ("r4", "Nowhere"), ("r5", "Austin, Texas")],
        "request_id string, location string",
    )
    got = {r.location: (r.searches, list(r.candidates)) for r in reports.location_match_report(s, hotels).collect()}
    assert got == {"  austin,   TEXAS ": (1, ["Austin, Texas"]), "Austin": (1, ["Austin, Texas"]),
                   "LAC D'ORÉ": (1, ["Lac d'Oré, Quellen"]), "Nowhere": (1, [])}


def test_catalog_columns_are_named_by_position(spark, tmp_path):
    path = str(tmp_path / "cat")
    spark.createDataFrame(
        [("Austin, Texas", "Cedar Lodge", Decimal("199.99"), " 1 King ", 4, "extra")],
        "place string, name string, cost decimal(10,2), room string, stars int, note string",
    ).write.parquet(path)
    got = catalog.scan_hotel_catalog(spark, path)
    assert got.columns == ["Location", "Hotel", "Price", "Room_Size"]
    assert [tuple(r) for r in got.collect()] == [("Austin, Texas", "Cedar Lodge", Decimal("199.99"), " 1 King ")]


def test_suggestions_count_shared_viewers_without_rows_for_hotel_pairs(spark):
    at = "timestamp'2024-06-01 00:00:00'"
    views = spark.range(3 * 400).selectExpr("id seq", f"{at} ts", "string(id % 3) customer_id", "'h' || id div 3 hotel_viewed")
    hotels = spark.range(400).selectExpr("'x' Location", "'h' || id Hotel")
    answered = spark.range(400).selectExpr("string(id) request_id", "'x' location", "'h' || id session_data")
    out = behaviour.suggest_destination_hotels(answered, views, hotels)
    best = sorted(f"h{i}" for i in range(400))[:5]
    assert {(r.request_id, r.rank, r.hotel, r.co_viewers) for r in out.collect()} == {
        (str(i), n, hotel, 3) for i in range(400) for n, hotel in enumerate(best, 1)}
    rows = [m["value"] for m in _row_counts(out)]
    assert rows and max(rows) < 400 * 400


def _row_counts(df):
    """Rows that each step of the last run of ``df`` put out."""
    plan = df._jdf.queryExecution().executedPlan()
    todo, found = [plan], []
    while todo:
        node = todo.pop()
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            todo.append(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            todo.append(node.plan())
        metric = node.metrics().get("numOutputRows")
        if metric.isDefined():
            found.append({"node": name, "value": metric.get().value()})
        children = node.children()
        todo += [children.apply(i) for i in range(children.size())]
    return found
