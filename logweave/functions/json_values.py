"""JSON record values: validity, objects, change envelopes and field access.

Values are parsed once into Spark's VARIANT type (``try_parse_json``), which
yields null for text that is not JSON (truncated, markup, raw control
characters, duplicate keys).  The top-level object is then viewed as
``map<string, variant>``, which gives exact-name and case-insensitive field
access without a declared schema.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_TYPES = r"\A(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)\z"


def parse_variant(text: Column) -> Column:
    """The JSON text as a variant, or null when it is not valid JSON."""
    return F.try_parse_json(text)


def is_json(text: Column) -> Column:
    """Whether the whole text is one JSON value.

    The parser ignores what follows the first value, so the text must also fit into an
    array, as its only element, and into an object.
    """
    alone = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    inside = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.coalesce((F.size(alone) == 1) & inside.isNotNull(), F.lit(False))


def object_fields(text: Column) -> Column:
    """The top-level fields of a JSON object as ``map<string, variant>``.

    Null when ``text`` is null, is not JSON, or is JSON but not an object.
    """
    parsed = F.try_variant_get(parse_variant(text), "$", "map<string,variant>")
    return F.when(is_json(text), parsed)


def json_status(text: Column) -> Column:
    """``tombstone`` (null), ``object``, ``not_object`` (valid JSON of another kind) or ``not_json``."""
    parsed = parse_variant(text)
    is_obj = F.try_variant_get(parsed, "$", "map<string,variant>").isNotNull()
    return (
        F.when(text.isNull(), F.lit("tombstone"))
        .when(~is_json(text), F.lit("not_json"))
        .when(is_obj, F.lit("object"))
        .when(parsed.isNotNull(), F.lit("not_object"))
        .otherwise(F.lit("not_json"))
    )


def variant_type(v: Column) -> Column:
    """Type name of a variant value (``STRING``, ``BIGINT``, ``OBJECT<...>``, ``VOID``...)."""
    return F.schema_of_variant(v)


def is_json_string(v: Column) -> Column:
    return F.coalesce(variant_type(v) == "STRING", F.lit(False))


def is_json_number(v: Column) -> Column:
    return F.coalesce(variant_type(v).rlike(NUMBER_TYPES), F.lit(False))


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def field(fields: Column, name: str) -> Column:
    """The variant value of the field named exactly ``name`` (null if absent)."""
    return F.try_element_at(fields, F.lit(name))


def has_field(fields: Column, name: str) -> Column:
    return F.coalesce(F.map_contains_key(fields, F.lit(name)), F.lit(False))


def field_ci(fields: Column, name: str | Column) -> Column:
    """The variant value of the first field whose lower-cased name equals ``name`` (lower case)."""
    target = F.lit(name.lower()) if isinstance(name, str) else name
    matches = F.filter(F.map_entries(fields), lambda e: F.lower(e["key"]) == target)
    return F.try_element_at(matches, F.lit(1))["value"]


def field_given(fields: Column, name: str) -> Column:
    """Whether the field that :func:`field_ci` finds is there and not JSON null."""
    value = field_ci(fields, name)
    return value.isNotNull() & ~is_json_null(value)


def is_envelope(fields: Column) -> Column:
    """A change envelope: an object with a string ``op`` and an ``after`` field."""
    return has_field(fields, "after") & is_json_string(field(fields, "op"))


def envelope_op(fields: Column) -> Column:
    return F.when(is_envelope(fields), F.variant_get(field(fields, "op"), "$", "string"))


def as_type(v: Column, data_type: str) -> Column:
    """Cast a variant value to ``data_type``; numbers written as text are converted too."""
    return F.try_variant_get(v, "$", data_type)


def variant_json(v: Column) -> Column:
    """JSON text of a variant value."""
    return F.to_json(v)
