"""Strict JSON reading and canonical JSON writing as native column expressions.

Reading: ``from_json`` is lenient (it turns numbers into strings, reads
``"NaN"`` as a double, ignores unknown members and accepts single quotes), so
bodies are decoded with the variant parser instead, which rejects single
quotes, ``NaN`` tokens and, unless the session allows them, repeated members.
It does accept trailing text after the first value, so the body is wrapped as
``[body,"md5(body)"]`` and element 1 must come back equal to the hash: any
trailing text either breaks the array or shifts element 1.

Writing: ``to_json`` with null fields kept, UTC millisecond times and Spark's
double spelling (``50.0``, ``1.0E7``, ``"NaN"``) is the canonical form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.times import CONTRACT_TIME_FORMAT

# Options that make to_json write the contract form.
JSON_WRITE_OPTIONS = {
    "timestampFormat": CONTRACT_TIME_FORMAT,
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}

# schema_of_variant names of integer tokens that fit in 64 bits.
INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
FLOAT_KINDS = ("DOUBLE", "FLOAT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_compact_json(struct_col: Column) -> Column:
    """Compact JSON of a struct, members in struct order, nulls written."""
    return F.to_json(struct_col, JSON_WRITE_OPTIONS)


def utf8_text(body: Column | str) -> Column:
    """The body as a string when it is valid UTF-8, else null."""
    b = _col(body)
    return F.when(F.is_valid_utf8(b), b.cast("string"))


def single_document(text: Column | str) -> Column:
    """The one JSON value in ``text`` (variant), or null when the text is not
    exactly one JSON value followed only by white space."""
    t = _col(text)
    digest = F.md5(t)
    wrapped = F.try_parse_json(F.concat(F.lit("["), t, F.lit(',"'), digest, F.lit('"]')))
    tail = F.try_variant_get(wrapped, "$[1]", "string")
    return F.when(tail == digest, F.try_variant_get(wrapped, "$[0]", "variant"))


def as_object(doc: Column | str) -> Column:
    """A variant JSON object as ``map<string, variant>``; null for anything else."""
    return F.try_variant_get(_col(doc), "$", "map<string,variant>")


def member(obj: Column | str, name: str) -> Column:
    """A member of a decoded object (variant), SQL null when absent."""
    return F.try_element_at(_col(obj), F.lit(name))


def kind(v: Column) -> Column:
    """Token kind of a scalar variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, VOID (JSON null), OBJECT<...> or ARRAY<...>; null when absent."""
    return F.schema_of_variant(v)


def is_json_string(k: Column) -> Column:
    return F.coalesce(k == F.lit("STRING"), F.lit(False))


def is_json_null(k: Column) -> Column:
    return F.coalesce(k == F.lit("VOID"), F.lit(False))


def is_json_integer_token(k: Column) -> Column:
    """An integer token within 64 bits (``42``; not ``42.0`` or ``1e2``)."""
    return F.coalesce(k.isin(*INTEGER_KINDS), F.lit(False))


def is_json_number(k: Column) -> Column:
    return F.coalesce(k.isin(*INTEGER_KINDS, *FLOAT_KINDS) | k.startswith("DECIMAL("), F.lit(False))


def is_integral_number(k: Column, v: Column) -> Column:
    """A number with no fractional part, as JSON Schema's ``integer`` reads it."""
    as_double = F.try_variant_get(v, "$", "double")
    integral_decimal = k.startswith("DECIMAL(") & k.endswith(",0)")
    integral_float = k.isin(*FLOAT_KINDS) & ~F.isnan(as_double) & (F.abs(as_double) != F.lit(float("inf"))) & (
        as_double == F.floor(as_double)
    )
    return F.coalesce(k.isin(*INTEGER_KINDS) | integral_decimal | integral_float, F.lit(False))


def variant_string(v: Column) -> Column:
    """The string of a string token, else null (numbers are not converted)."""
    return F.when(is_json_string(kind(v)), F.try_variant_get(v, "$", "string"))


def object_names(obj: Column | str) -> Column:
    """Sorted member names of a decoded object."""
    return F.array_sort(F.map_keys(_col(obj)))
