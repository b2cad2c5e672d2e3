"""Typed access to raw JSON request bodies.

Bodies are parsed into Spark's VARIANT, which keeps each value's JSON type, so
a missing key (SQL NULL), a JSON ``null`` (VOID), a string ``"1"``, a number
``1.0`` (DECIMAL) and an integer ``1`` (BIGINT) stay distinguishable.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def parse_body(text: Column) -> Column:
    """VARIANT of a JSON text, or NULL when the text is not exactly one JSON value.

    The parser ignores what follows the first value. So the text is parsed as
    the first of two array elements, the second being its own digest, which no
    text can hold: if the digest is not read back there, the text ended the
    array early, held several values or none. Of repeated keys the last counts.
    """
    if session := SparkSession.getActiveSession():
        session.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    seal = F.sha2(text, 256)
    sealed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), seal, F.lit('"]')))
    return F.when(F.try_variant_get(sealed, "$[1]", "string") == seal, F.variant_get(sealed, "$[0]", "variant"))


def json_kind(v: Column) -> Column:
    """object, array, string, number, boolean or null for a VARIANT; NULL for NULL."""
    schema = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .otherwise("number")
    )


def body_kind(text: Column) -> Column:
    """``json_kind`` of a raw body, with 'invalid' for text that is not JSON."""
    v = parse_body(text)
    return F.when(text.isNull(), F.lit(None).cast("string")).when(v.isNull(), "invalid").otherwise(
        json_kind(v)
    )


def object_keys(v: Column) -> Column:
    """Sorted distinct top-level keys of a VARIANT object, else NULL."""
    return F.when(
        json_kind(v) == "object", F.array_sort(F.array_distinct(F.json_object_keys(F.to_json(v))))
    )


def field(v: Column, key: str) -> Column:
    """The VARIANT under ``key`` of an object (NULL if absent or not an object)."""
    return F.variant_get(v, f"$['{key}']", "variant")


def as_string(v: Column) -> Column:
    """The string value of a VARIANT holding a JSON string, else NULL."""
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def as_integer(v: Column) -> Column:
    """The value of a VARIANT holding a JSON integer that fits in 64 bits, else NULL.

    Strings, fractions (even ``1.0``), exponents, booleans and null are not integers.
    """
    return F.when(F.schema_of_variant(v) == "BIGINT", F.variant_get(v, "$", "bigint"))


def integer_ref(text: Column) -> Column:
    """A raw JSON text read as a 64-bit integer, else NULL (for ids sent as JSON)."""
    return as_integer(parse_body(text))


def string_field(text_or_variant: Column, key: str) -> Column:
    """The string under ``key`` of a parsed body, else NULL."""
    return as_string(field(text_or_variant, key))
