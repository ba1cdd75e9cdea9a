"""JSON field access over bodies parsed to VARIANT.

Bodies are parsed once with ``try_parse_json`` (NULL for text that is not JSON)
and fields are read with ``try_variant_get``, which keeps the distinction the
raw tables store: a missing key becomes ``""`` while a JSON null becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from coursecat.functions import _col

# Variant type names of JSON numbers without a fraction or exponent.
INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# Variant type names of floating-point numbers; decimals are DECIMAL(p,s).
FLOAT_KINDS = ("FLOAT", "DOUBLE")


def parse_body(col) -> Column:
    """Parse JSON text to VARIANT; malformed or truncated text gives NULL."""
    return F.try_parse_json(_col(col))


def with_parsed(df, body: str = "body", name: str = "_v"):
    """Add ``name``: ``body`` parsed once per row.

    The parse goes through a one-element ``explode``. A filter cannot be pushed
    below a generator onto its generated column, so later filters and
    projections all read this one parsed value instead of having the parse
    substituted into each of them.
    """
    return df.select("*", F.explode(F.array(parse_body(body))).alias(name))


def member(v, path: str) -> Column:
    """The value at ``path`` as VARIANT; SQL NULL when the path is missing."""
    return F.try_variant_get(_col(v), path, "variant")


def json_text(v, path: str = "$") -> Column:
    """A string as sent, a number as decimal text, JSON null as NULL, others as JSON text."""
    return F.try_variant_get(_col(v), path, "string")


def json_field(v, path: str) -> Column:
    """Field rule of the raw tables: missing key gives ``""``, JSON null gives NULL."""
    return F.when(member(v, path).isNull(), F.lit("")).otherwise(json_text(v, path))


def json_kind(v, path: str = "$") -> Column:
    """Type name of the value (OBJECT<...>, ARRAY<...>, STRING, BIGINT, VOID for null, ...)."""
    return F.schema_of_variant(member(v, path))


def is_object(v, path: str = "$") -> Column:
    """True when the value is a JSON object."""
    return F.try_variant_get(_col(v), path, "map<string,variant>").isNotNull()


def json_array(v, path: str = "$") -> Column:
    """The value as an array of VARIANT; NULL when it is missing or not an array."""
    return F.try_variant_get(_col(v), path, "array<variant>")


def json_integer(v, path: str) -> Column:
    """The value as bigint when it is a JSON integer; NULL when missing, null or another type."""
    return F.when(json_kind(v, path).isin(*INTEGER_KINDS),
                  F.try_variant_get(_col(v), path, "bigint"))


def json_number(v, path: str) -> Column:
    """The value as double when it is a JSON number; NULL when missing, null or another type."""
    kind = json_kind(v, path)
    numeric = kind.isin(*INTEGER_KINDS, *FLOAT_KINDS) | kind.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(_col(v), path, "double"))


def is_string(v, path: str = "$") -> Column:
    """True when the value is a JSON string."""
    return json_kind(v, path) == F.lit("STRING")


def object_or_empty(v) -> Column:
    """The value when it is an object, else an empty object, so every field reads as missing."""
    c = _col(v)
    return F.when(is_object(c), c).otherwise(F.parse_json(F.lit("{}")))
