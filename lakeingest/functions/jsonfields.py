"""Typed access to JSON object fields.

Payloads are parsed once into Spark's VARIANT type. A field is returned only
when its JSON type suits the requested type; an absent field, JSON null or a
value of another JSON type gives NULL, so ``"5"`` is never read as the number 5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(payload: Column) -> Column:
    """Parse JSON text into a VARIANT; text that is not JSON gives NULL."""
    return F.try_parse_json(payload)


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def json_type(v: Column, name: str) -> Column:
    """The JSON type name of a field: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, ..."""
    return F.schema_of_variant(_field(v, name))


def field(v: Column, name: str, kind: str) -> Column:
    """Field ``name`` of VARIANT ``v`` as ``kind`` (string, int, bigint, double, boolean).

    Whole-number kinds accept integer JSON numbers (and decimals with no
    fractional part); double accepts any JSON number.
    """
    f = _field(v, name)
    t = F.schema_of_variant(f)
    if kind == "string":
        ok = t == "STRING"
    elif kind in ("int", "bigint"):
        ok = (t == "BIGINT") | (t.startswith("DECIMAL") & t.endswith(",0)"))
    elif kind == "double":
        ok = (t == "BIGINT") | t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT")
    elif kind == "boolean":
        ok = t == "BOOLEAN"
    else:
        raise ValueError(f"unsupported kind {kind!r}")
    return F.when(ok, F.try_variant_get(f, "$", kind))


def field_json(v: Column, name: str) -> Column:
    """The compact JSON text of a field; NULL when the field is absent."""
    f = _field(v, name)
    return F.when(f.isNotNull(), F.to_json(f))
