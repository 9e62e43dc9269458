"""Built-in column expressions shared by several operators (all JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trip labels: exactly one guest is a business trip, anything else a leisure trip.
BUSINESS = "BUSINESS"
FUN = "FUN"


def trip_type(guests: Column | str = "guests") -> Column:
    """``BUSINESS`` when guests equals 1 (1.0 included), ``FUN`` otherwise, null included."""
    g = F.col(guests) if isinstance(guests, str) else guests
    return F.when(g == F.lit(1.0), F.lit(BUSINESS)).otherwise(F.lit(FUN))


def nights(check_in: str = "check_in_date", check_out: str = "check_out_date") -> Column:
    """Days from check-in to check-out; null when either is null, negatives kept."""
    return F.datediff(F.col(check_out), F.col(check_in)).cast("int")


def price_text(price: Column | str = "Price") -> Column:
    """A catalog price as text with exactly two decimals, null kept as null."""
    p = F.col(price) if isinstance(price, str) else price
    return p.cast("decimal(10,2)").cast("string")


def price_label(price_txt: Column) -> Column:
    """Display label such as ``$199.99 per night``; null for a null price."""
    return F.concat(F.lit("$"), price_txt, F.lit(" per night"))


def utf8_text(value: Column | str = "value") -> Column:
    """Payload bytes as text, or null when they are not valid UTF-8."""
    v = F.col(value) if isinstance(value, str) else value
    return F.try_validate_utf8(v.cast("string"))


def offer_struct(location: Column, hotel: Column, price_txt: Column, room_size: Column) -> Column:
    return F.struct(
        location.alias("Location"), hotel.alias("Hotel"), price_txt.alias("Price"), room_size.alias("Room_Size")
    )


_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str = "ts") -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(_MICROS_PER_DAY)).cast("int"))
