"""Strict JSON parsing and type conversion for loosely typed JSON values.

Spark's JSON functions stop after the first value and ignore trailing content. To reject
such input, it is parsed inside a wrapper that ends with a sentinel. The sentinel appears
in its expected position only if the input is exactly one well-formed value. It is
generated randomly so that the input cannot spoof it.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from downrange.functions import ColumnOrName, to_column

_END_SENTINEL = secrets.token_urlsafe(8)

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# An array of strings without escapes, which can be split without a parser.
_PLAIN_STRING = r'"[^"\\\x00-\x1f]*+"'
_PLAIN_LIST = rf"^\[(?:{_PLAIN_STRING}(?:, ?{_PLAIN_STRING})*+)?\]\z"

_ANY_STRING = r'"((?:[^"\\]++|\\.)*+)"'

# Falsy non-boolean JSON values, as serialized by Spark.
_FALSE_VALUES = ("0", "0.0", "-0.0", '""', "[]", "{}")

# Maps each JSON type to the corresponding Spark variant type names.
_TYPE_NAMES = {
    "null": ("VOID",),
    "boolean": ("BOOLEAN",),
    "number": ("BIGINT", "DECIMAL", "DOUBLE"),
    "string": ("STRING",),
    "array": ("ARRAY",),
    "object": ("OBJECT",),
}


def parse_as(text: ColumnOrName, sql_type: str) -> Column:
    """Parse a JSON string as ``sql_type``; return null on malformed input or a type mismatch."""
    return _parse_wrapped(text, sql_type)[0]


def is_well_formed(text: ColumnOrName) -> Column:
    """Check that the string is exactly one JSON value, ignoring surrounding whitespace."""
    # Run the cheapest check first. Only the last one accepts objects with duplicate keys.
    return (
        F.when(to_column(text).rlike(_PLAIN_LIST), True)
        .when(_ends_with_sentinel(_parse_wrapped_variant(text)), True)
        .otherwise(_parse_wrapped(text, "STRING").isNotNull())
    )


def elements(text: ColumnOrName, element_type: str = "VARIANT") -> Column:
    """Parse a JSON array, nulling elements of the wrong type; return null for other input."""

    def parse_element(item: Column) -> Column:
        if element_type.startswith("STRUCT"):
            return parse_as(item, element_type)
        return F.try_parse_json(item).try_cast(element_type)

    return _parse_array_via_variant(
        text,
        f"ARRAY<{element_type}>",
        F.transform(json_array_elements(text), parse_element),
    )


def string_elements(text: ColumnOrName) -> Column:
    """Parse a JSON array, nulling non-string elements; return null for other input."""
    matches = F.regexp_extract_all(text, F.lit('"([^"]*)"'))
    return F.when(to_column(text).rlike(_PLAIN_LIST), matches).otherwise(
        _parse_string_array(text)
    )


def json_array_elements(text: ColumnOrName) -> Column:
    """Split a JSON array into one JSON string per element; return null for other input.

    Preserves key order and the distinction between ``3`` and ``3.0``.
    """
    # The first parse unquotes string elements; the second identifies them for re-quoting.
    return F.zip_with(
        parse_as(text, "ARRAY<STRING>"),
        F.coalesce(_parse_string_array(text), F.array()),
        lambda raw, string: F.coalesce(
            F.to_json(string.cast("variant")), raw, F.lit("null")
        ),
    )


def json_type_of(value: ColumnOrName) -> Column:
    """Return a variant's JSON type: null, boolean, number, string, array or object."""
    # Type names can be parameterized, so match on their unique four-letter prefixes.
    type_by_prefix = {
        name[:4]: json_type
        for json_type, names in _TYPE_NAMES.items()
        for name in names
    }
    lookup = F.map_from_arrays(
        F.lit(list(type_by_prefix)), F.lit(list(type_by_prefix.values()))
    )
    return lookup[F.substring(F.schema_of_variant(value), 1, 4)]


def as_text(value: ColumnOrName) -> Column:
    """Cast a variant to string, formatting numbers like :func:`parse_as` (``7.0`` is not ``7``)."""
    value = to_column(value)
    text = value.try_cast("string")
    number = value.try_cast("double")
    # Variants drop trailing zeros, but the type still distinguishes 64-bit integers from decimals.
    is_decimal = F.schema_of_variant(value).startswith("DECIMAL") & (
        F.abs(number) < 2.0**63
    )
    return F.when(is_decimal, number.cast("string")).otherwise(text)


def as_integer(value: ColumnOrName) -> Column:
    """Cast a variant to bigint if it is a 64-bit integer literal; otherwise return null."""
    return F.when(
        F.schema_of_variant(value) == "BIGINT", to_column(value).try_cast("bigint")
    )


def as_number(value: ColumnOrName) -> Column:
    """Cast a numeric variant to double; return null otherwise, including for numeric strings."""
    return F.when(json_type_of(value) == "number", to_column(value).try_cast("double"))


def as_flag(value: ColumnOrName) -> Column:
    """Convert a variant to 0 (false, zero or empty), null (null or missing) or 1 (otherwise)."""
    return (
        F.when(
            F.schema_of_variant(value) == "BOOLEAN",
            to_column(value).try_cast("boolean"),
        )
        .when(~F.is_variant_null(value), ~F.to_json(value).isin(*_FALSE_VALUES))
        .cast("int")
    )


def _parse_wrapped(text: ColumnOrName, sql_type: str) -> Column:
    """Return ``[value, null]`` if the input is exactly one ``sql_type`` value, otherwise null."""

    def unwrap_if_valid(parsed: Column) -> Column:
        # Input that closes the wrapper array early always adds or removes a key.
        keys_match = F.map_keys(parsed["frame"]) == F.lit(
            [_END_SENTINEL, f"{_END_SENTINEL}."]
        )
        items = parsed["frame"][_END_SENTINEL]
        return F.when(
            keys_match & parsed["broken"].isNull() & (F.size(items) == 2), items
        )

    wrapped = F.concat(
        F.lit(f'{{"frame":{{"{_END_SENTINEL}":['),
        text,
        F.lit(f',null],"{_END_SENTINEL}.":null}}}}'),
    )
    schema = f"frame MAP<STRING, ARRAY<{sql_type}>>, broken STRING"
    # Bind the result to a lambda argument so that from_json is evaluated only once.
    return F.transform(
        F.array(F.from_json(wrapped, schema, _STRICT_OPTIONS)), unwrap_if_valid
    )[0]


def _parse_wrapped_variant(text: ColumnOrName) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]')))


def _ends_with_sentinel(wrapped: Column) -> Column:
    return F.try_variant_get(wrapped, "$[1]", "STRING") == _END_SENTINEL


def _parse_array_via_variant(
    text: ColumnOrName, array_type: str, fallback: Column
) -> Column:
    """Parse a JSON array with the fast variant parser, using ``fallback`` for duplicate keys."""
    wrapped = _parse_wrapped_variant(text)
    items = F.try_variant_get(wrapped, "$[0]", array_type)
    has_objects = to_column(text).contains("{")
    return F.when(_ends_with_sentinel(wrapped), items).when(has_objects, fallback)


def _parse_string_array(text: ColumnOrName) -> Column:
    # Prefix every string with "s" to distinguish it from stringified values of other types.
    tagged = parse_as(F.regexp_replace(text, _ANY_STRING, '"s$1"'), "ARRAY<STRING>")
    untagged = F.transform(
        tagged, lambda x: F.when(x.startswith("s"), F.substr(x, F.lit(2)))
    )
    # Only JSON strings can be cast to BINARY, whereas every JSON type can be cast to STRING.
    strings = _parse_array_via_variant(
        text, "ARRAY<BINARY>", untagged.cast("array<binary>")
    )
    return strings.cast("array<string>")
