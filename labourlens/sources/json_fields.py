"""Typed access to fields of parsed JSON (Spark VARIANT values).

A field of the wrong JSON type reads as null, so one odd value never spoils the
rest of its page or posting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def field(v: Column, path: str) -> Column:
    """The VARIANT at ``path`` (``$.a.b``), SQL null when absent."""
    return F.try_variant_get(v, path, "variant")


def json_type(v: Column) -> Column:
    """Type name of a VARIANT value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, OBJECT<..>, ARRAY<..>, VOID."""
    return F.schema_of_variant(v)


def is_number(v: Column) -> Column:
    t = json_type(v)
    return t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL")


def as_string(v: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(json_type(v) == "STRING", F.try_variant_get(v, "$", "string"))


def as_double(v: Column) -> Column:
    """The value when it is a JSON number, else null."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def as_bigint(v: Column) -> Column:
    """The value when it is a JSON integer that fits 64 bits, else null."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "bigint"))


def as_text(v: Column) -> Column:
    """A JSON string as its text, a JSON number as its JSON text (infinite ones without quotes); other types give null."""
    return F.when(json_type(v) == "STRING", F.try_variant_get(v, "$", "string")).when(
        is_number(v), F.btrim(F.to_json(v), F.lit('"'))
    )


def as_array(v: Column) -> Column:
    """A JSON array as array<variant>, else null."""
    return F.try_variant_get(v, "$", "array<variant>")
