"""Reading API payloads with Spark's VARIANT type.

Bodies stay strings at rest and are parsed once per row with ``try_parse_json``; fields are then
read with ``variant_get`` and typed with ``schema_of_variant`` on the (small) field value. Unlike
``from_json`` with a fixed schema, this keeps a list whose elements are not all objects, tells a
numeric timestamp from a string one, and lets a counter be told apart as missing, null, readable
or junk.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_WS = "[ \\t\\r\\n]*"


def parse(body: Column | str) -> Column:
    """The body as VARIANT, NULL when it is NULL, empty or not JSON."""
    return F.try_parse_json(body)


def text_is_object(body: Column | str) -> Column:
    """True when a parsed body is a JSON object (its first significant character is ``{``)."""
    return F.coalesce(F.col(body) if isinstance(body, str) else body, F.lit("")).rlike(f"^{_JSON_WS}\\{{")


def text_is_list(body: Column | str) -> Column:
    """True when a parsed body is a JSON list (its first significant character is ``[``)."""
    return F.coalesce(F.col(body) if isinstance(body, str) else body, F.lit("")).rlike(f"^{_JSON_WS}\\[")


def field(v: Column, path: str) -> Column:
    """The value at ``path`` as VARIANT; SQL NULL when missing or when ``v`` is not an object."""
    return F.try_variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """The JSON type of a VARIANT value: OBJECT, ARRAY, STRING, BIGINT, ..., VOID for null."""
    return F.regexp_extract(F.schema_of_variant(v), "^[A-Z]+", 0)


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v) == "OBJECT", F.lit(False))


def elements(v: Column, path: str = "$") -> Column:
    """The list at ``path`` as ``array<variant>``, NULL when it is not a list."""
    return F.try_variant_get(v, path, "array<variant>")


def string(v: Column, path: str) -> Column:
    """The string at ``path``; NULL when missing or not a JSON string (numbers are not cast)."""
    value = field(v, path)
    return F.when(kind(value) == "STRING", F.try_variant_get(value, "$", "string"))


def nonempty_string(v: Column, path: str) -> Column:
    s = string(v, path)
    return F.when(F.length(s) > 0, s)


_INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def counter(v: Column, path: str) -> tuple[Column, Column]:
    """Read a counter: ``(value, readable)``.

    Missing or JSON null is 0; a JSON integer or a string of ASCII digits is its value; anything
    else (a fraction, a boolean, ``"x"``, ``"n/a"``, an integer beyond 64 bits) is unreadable and
    gives ``(NULL, False)``.
    """
    value = field(v, path)
    k = kind(value)
    as_text = F.try_variant_get(value, "$", "string")
    parsed = (
        F.when(value.isNull() | (k == "VOID"), F.lit(0).cast("bigint"))
        .when(k.isin(*_INTEGRAL), F.try_variant_get(value, "$", "bigint"))
        .when((k == "STRING") & as_text.rlike("^[0-9]+$"), as_text.try_cast("bigint"))
    )
    return parsed, parsed.isNotNull()


def integer(v: Column, path: str) -> Column:
    """An identifier: a JSON integer or digit string, else NULL (missing is NULL, not 0)."""
    value = field(v, path)
    k = kind(value)
    as_text = F.try_variant_get(value, "$", "string")
    return (
        F.when(k.isin(*_INTEGRAL), F.try_variant_get(value, "$", "bigint"))
        .when((k == "STRING") & as_text.rlike("^[0-9]+$"), as_text.try_cast("bigint"))
    )


def json_integer(v: Column, path: str) -> Column:
    """A JSON integer; NULL for anything else, digit strings included."""
    value = field(v, path)
    return F.when(kind(value).isin(*_INTEGRAL), F.try_variant_get(value, "$", "bigint"))


def flag(v: Column, path: str) -> Column:
    """A flag with JSON truthiness: missing, null, false, 0 and "" are false."""
    value = field(v, path)
    k = kind(value)
    return (
        F.when(value.isNull() | (k == "VOID"), F.lit(False))
        .when(k == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))
        .when(k == "STRING", F.length(F.try_variant_get(value, "$", "string")) > 0)
        .when(k.isin("OBJECT", "ARRAY"), F.to_json(value) != F.when(k == "OBJECT", "{}").otherwise("[]"))
        .otherwise(F.coalesce(F.try_variant_get(value, "$", "double") != 0, F.lit(True)))
    )


def instant(v: Column, path: str) -> Column:
    """An ISO-8601 instant string read as a UTC timestamp; NULL when missing or unreadable."""
    return F.try_to_timestamp(string(v, path))


def sorted_json(v: Column) -> Column:
    """Canonical JSON text of a VARIANT value, with object keys sorted."""
    return F.to_json(v)
