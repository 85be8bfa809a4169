"""Typed tables from the racing API's JSON objects.

The raw table holds one JSON object per row with the request that served it
(``endpoint``, ``param_name``, ``param_value``); per-session endpoints are
requested by ``session_key``, so ``param_value`` is the session. Payloads are
parsed once into VARIANT and fields are read with strict JSON typing: a
field that is absent, null or of another JSON type is NULL.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeingest.functions import jsonfields as J
from lakeingest.functions.time import iso_to_utc_ntz

STANDARD_ENDPOINTS = (
    "drivers", "intervals", "laps", "pit", "race_control",
    "session_result", "starting_grid", "stints", "team_radio", "weather",
)
HIGH_VOLUME_ENDPOINTS = ("car_data", "location", "position")

# Field types per endpoint (JSON field name to Spark type); timestamps are ISO text.
LAP_FIELDS = {
    "driver_number": "int", "lap_number": "int", "date_start": "timestamp", "lap_duration": "double",
    "duration_sector_1": "double", "duration_sector_2": "double", "duration_sector_3": "double",
    "is_pit_out_lap": "boolean", "st_speed": "int",
}
CAR_FIELDS = {"driver_number": "int", "date": "timestamp", "speed": "int", "throttle": "int", "brake": "int", "drs": "int"}


def endpoint_objects(api: DataFrame, endpoint: str, distinct: bool = True) -> DataFrame:
    """``(session_key, payload)`` of one endpoint; identical pairs once when ``distinct``.

    The endpoint filter reaches the Parquet scan. De-duplication hashes on
    the payload text as well, so a session holding a large share of the data
    is still spread over many tasks.
    """
    o = api.filter(F.col("endpoint") == endpoint).select(F.col("param_value").alias("session_key"), "payload")
    return o.dropDuplicates(["session_key", "payload"]) if distinct else o


def parsed(objs: DataFrame, keep: tuple[str, ...], label: str) -> DataFrame:
    """Parse each payload once into VARIANT ``__v``, observing parsed and unparsable counts.

    The observation (metric name ``parsed_<label>_<id>``) reports how many
    payloads were read and how many were not JSON. It also marks the parse
    as a step of its own: Catalyst does not push later filters on typed
    fields below it, which would re-parse the payload inside each predicate.
    """
    out = objs.select(*keep, J.parse(F.col("payload")).alias("__v"))
    return out.observe(
        f"parsed_{label}_{uuid.uuid4().hex[:8]}",
        F.count(F.lit(1)).alias("payloads"),
        F.count_if(F.col("__v").isNull()).alias("unparsable"),
    )


def typed(objs: DataFrame, fields: Mapping[str, str], keep: tuple[str, ...] = ("session_key",), label: str = "objects") -> DataFrame:
    """Project typed fields out of the payload, parsing it once."""
    parsed_objs = parsed(objs, keep, label)
    v = F.col("__v")
    cols: list[Column] = []
    for name, kind in fields.items():
        if kind == "timestamp":
            cols.append(iso_to_utc_ntz(J.field(v, name, "string")).alias(name))
        else:
            cols.append(J.field(v, name, kind).alias(name))
    return parsed_objs.select(*keep, *cols)


def lap_table(api: DataFrame) -> DataFrame:
    """Typed laps: one row per distinct (session, payload), repeated laps included."""
    return typed(endpoint_objects(api, "laps"), LAP_FIELDS)


def car_samples(api: DataFrame) -> DataFrame:
    """Typed car telemetry samples with a driver number."""
    return typed(endpoint_objects(api, "car_data"), CAR_FIELDS).filter(F.col("driver_number").isNotNull())


def gap_parts(v: Column, name: str) -> tuple[Column, Column]:
    """A gap field as ``(seconds, laps)``: a JSON number, or text ``+N LAP`` / ``+N LAPS``."""
    seconds = J.field(v, name, "double")
    text = J.field(v, name, "string")
    laps = F.regexp_extract(text, r"^\+(\d+) LAPS?\z", 1)
    return seconds, F.when(F.length(laps) > 0, laps.try_cast("int"))


def greatest_payload(df: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """One row per key: the fields of the row with the greatest payload text."""
    best = F.max(F.struct("payload", *fields)).alias("__b")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__b.{f}").alias(f) for f in fields])
