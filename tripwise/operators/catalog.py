"""Hotel catalog: scan, offers, lookup by location and attachment to searches.

The catalog depends on the set of destinations, not on traffic. Spark broadcasts its
per-location offer lists when their size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.columns import offer_struct, price_text
from tripwise.schemas import OFFERS

CATALOG_COLUMNS = ["Location", "Hotel", "Price", "Room_Size"]


def catalog_columns(table: DataFrame) -> DataFrame:
    """Name the first four columns Location, Hotel, Price, Room_Size by position; drop the rest."""
    first = table.columns[:4]
    return table.select(
        F.col(f"`{first[0]}`").cast("string").alias("Location"),
        F.col(f"`{first[1]}`").cast("string").alias("Hotel"),
        F.col(f"`{first[2]}`").try_cast("decimal(10,2)").alias("Price"),
        F.col(f"`{first[3]}`").cast("string").alias("Room_Size"),
    )


def scan_hotel_catalog(
    spark: SparkSession, source: str, fmt: str = "parquet", options: dict[str, str] | None = None
) -> DataFrame:
    """Read the catalog from a file path (``fmt`` parquet, orc, csv, ...) or JDBC.

    For ``fmt="jdbc"`` the ``options`` carry ``url`` and credentials and ``source`` is
    the table name; Spark pushes filters on Location down to the database as bound
    comparisons, so a location text is never spliced into SQL.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    table = reader.option("dbtable", source).load() if fmt == "jdbc" else reader.load(source)
    return catalog_columns(table)


def project_hotel_offers(hotels: DataFrame) -> DataFrame:
    """Offers as shown to customers: the price becomes two-decimal text, null stays null."""
    return hotels.select("Location", "Hotel", price_text("Price").alias("Price"), "Room_Size")


def hotels_in_location(hotels: DataFrame, location: str | None) -> DataFrame:
    """Catalog rows whose Location equals ``location`` exactly; none for a null location."""
    if location is None:
        return hotels.where(F.lit(False))
    return hotels.where(F.col("Location") == F.lit(location))


def _sorted_offers(rows: Column) -> Column:
    """Order offers by Hotel, numeric Price, Room_Size (nulls first), then shape them."""
    return F.transform(
        F.sort_array(rows),
        lambda r: offer_struct(r["Location"], r["Hotel"], price_text(r["Price"]), r["Room_Size"]),
    )


def offers_by_location(hotels: DataFrame) -> DataFrame:
    """One row per exact Location text with its ordered offer list and length."""
    grouped = hotels.groupBy("Location").agg(
        F.collect_list(F.struct("Hotel", "Price", "Room_Size", "Location")).alias("_rows")
    )
    return grouped.select(
        "Location",
        _sorted_offers(F.col("_rows")).cast(OFFERS).alias("hotels"),
        F.size("_rows").alias("n_offers"),
    )


def attach_hotels(searches: DataFrame, hotels: DataFrame, location_col: str = "location") -> DataFrame:
    """Add ``hotels``: every offer at the search's exact location, or an empty list.

    A left join on the location text keeps exactly one row per search, since the
    offer lists have one row per location.
    """
    offers = offers_by_location(hotels).where(F.col("Location").isNotNull()).select(
        F.col("Location").alias("_loc"), F.col("hotels").alias("_hotels")
    )
    joined = searches.join(offers, F.col(location_col) == F.col("_loc"), "left")
    return joined.drop("_loc").withColumn(
        "hotels", F.coalesce(F.col("_hotels"), F.array().cast(OFFERS))
    ).drop("_hotels")


OFFERS_SQL_ORDER = "ORDER BY Hotel NULLS FIRST, Price NULLS FIRST, Room_Size NULLS FIRST"

SCAN_HOTEL_CATALOG_SQL = "SELECT Location, Hotel, Price, Room_Size FROM hotels"

PROJECT_HOTEL_OFFERS_SQL = """
SELECT Location, Hotel, CAST(Price AS VARCHAR) AS Price, Room_Size FROM hotels
"""

# The location looked up by the packaged job: the one with the most catalog rows.
DEEPEST_LOCATION_SQL = """
SELECT Location FROM hotels WHERE Location IS NOT NULL
GROUP BY Location ORDER BY count(*) DESC, Location LIMIT 1
"""

HOTELS_IN_LOCATION_SQL = f"""
SELECT Location, Hotel, Price, Room_Size FROM hotels
WHERE Location = ({DEEPEST_LOCATION_SQL})
"""

OFFERS_BY_LOCATION_SQL = f"""
SELECT Location,
       list(struct_pack(Location := Location, Hotel := Hotel,
                        Price := CAST(Price AS VARCHAR), Room_Size := Room_Size)
            {OFFERS_SQL_ORDER}) AS hotels,
       CAST(count(*) AS INTEGER) AS n_offers
FROM hotels GROUP BY Location
"""

ATTACH_HOTELS_SQL = f"""
WITH offers AS ({OFFERS_BY_LOCATION_SQL}),
s AS (SELECT DISTINCT request_id, location FROM searches)
SELECT s.request_id, s.location,
       coalesce(o.hotels, []) AS hotels
FROM s LEFT JOIN offers o ON s.location = o.Location
"""
