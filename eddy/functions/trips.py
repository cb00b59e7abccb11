"""Trip expressions: strict pickup-time parsing, line parsing and nearest centre."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickup time layout, month-first without leading zeros (e.g. 9/1/2014 0:11:00).
PICKUP_TIME_FORMAT = "M/d/yyyy H:mm:ss"
# A decimal floating-point number: optional sign, digits with an optional point
# and exponent, optional blanks around it.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def pickup_hour(dt: Column, fmt: str = PICKUP_TIME_FORMAT) -> Column:
    """Hour of day of a pickup time read strictly as ``fmt``; null when it does not fit."""
    return F.hour(F.try_to_timestamp(dt, F.lit(fmt)))


def pickup_hour_start(dt: Column, fmt: str = PICKUP_TIME_FORMAT) -> Column:
    """A pickup time cut to its full hour; null when it does not fit ``fmt``."""
    return F.date_trunc("hour", F.try_to_timestamp(dt, F.lit(fmt)))


def decimal_or_null(text: Column) -> Column:
    """The number in ``text`` if it is a plain decimal number, else null."""
    return F.when(text.rlike(DECIMAL_PATTERN), F.regexp_replace(text, r"^\s+|\s+$", "").try_cast("double"))


def nearest_centre(lat: Column, lon: Column, centres: Sequence[tuple[float, float]]) -> Column:
    """Index of the centre nearest in Euclidean distance (degrees); ties to the lower index."""
    candidates = [
        F.struct(F.sqrt(F.pow(lat - F.lit(c_lat), 2) + F.pow(lon - F.lit(c_lon), 2)).alias("d"),
                 F.lit(i).alias("i"))
        for i, (c_lat, c_lon) in enumerate(centres)]
    return F.least(*candidates)["i"]


def split_fields(line: Column) -> Column:
    """Comma-separated fields with trailing empty fields dropped (no quote handling)."""
    trimmed = F.regexp_replace(line, ",+\\z", "")
    return F.when(trimmed == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, ",", -1))


def parse_trip_line(line: Column) -> Column:
    """struct(dt, lat, lon, base, reason): typed trip fields, or a reject reason."""
    fields = split_fields(line)
    lat = decimal_or_null(F.get(fields, 1))
    lon = decimal_or_null(F.get(fields, 2))
    reason = (F.when(F.size(fields) < 4, F.lit("too_few_fields"))
              .when(lat.isNull(), F.lit("bad_lat"))
              .when(lon.isNull(), F.lit("bad_lon")))
    return F.struct(F.get(fields, 0).alias("dt"), lat.alias("lat"), lon.alias("lon"),
                    F.get(fields, 3).alias("base"), reason.alias("reason"))
