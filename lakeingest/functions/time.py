"""Timestamp expressions: ISO-8601 instants and wall-clock zone conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with an optional zone designator (Z or +HH:MM / -HH:MM).
_ISO = r"^\s*(\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?)\s*(Z|[+-]\d{2}:?\d{2})?\s*$"


def iso_to_utc_ntz(c: Column) -> Column:
    """The instant an ISO-8601 text denotes, as a naive timestamp on the UTC clock.

    The local part is parsed as a naive timestamp and the zone offset is then
    subtracted, so the result does not depend on the session time zone.
    Unparsable text gives NULL.
    """
    local = F.regexp_extract(c, _ISO, 1)
    zone = F.regexp_extract(c, _ISO, 2)
    ts = F.when(F.length(local) > 0, local).try_cast("timestamp_ntz")
    digits = F.regexp_replace(zone, ":", "")
    sign = F.when(F.substring(digits, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = F.when(
        (F.length(digits) == 5),
        sign * (F.substring(digits, 2, 2).cast("int") * 60 + F.substring(digits, 4, 2).cast("int")),
    ).otherwise(F.lit(0))
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), minutes)


def wall_clock_to_utc(c: Column, source_zone: str) -> Column:
    """Convert a naive wall-clock timestamp in ``source_zone`` to the naive UTC wall clock."""
    return F.convert_timezone(F.lit(source_zone), F.lit("UTC"), c)
