"""Parsing of a JSON column into typed columns, based on a list of declared fields."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downrange.functions import compute_once
from downrange.functions.json_text import (
    as_flag,
    as_integer,
    as_number,
    as_text,
    parse_as,
)


class FieldKind(Enum):
    """How a JSON value is converted to a column. Missing and null values are null unless noted."""

    TEXT = auto()
    """The string with escapes decoded; any other value as its JSON text."""
    INTEGER = auto()
    """Null unless the value is a 64-bit integer."""
    NUMBER = auto()
    """Null unless the value is a JSON number."""
    FLAG = auto()
    """0 for false, zero and empty values, otherwise 1."""
    LIST = auto()
    """The array as JSON text, or ``[]`` if there is none."""
    OBJECT = auto()
    """The object as JSON text, or ``{}`` if there is none."""
    RECORDS = auto()
    """An array with one struct of the field's ``members`` per element; empty if no array."""
    VARIANT = auto()
    """The raw value. An explicit null stays distinct from a missing key."""


@dataclass(frozen=True)
class Field:
    """An output column, read from the dotted ``path``, which defaults to the column name.

    ``if_absent`` is the default for a flag or number whose key is missing; it does not
    apply to an explicit null.
    """

    column: str
    kind: FieldKind = FieldKind.TEXT
    path: str | None = None
    if_absent: int | None = None
    members: tuple[Field, ...] = ()

    @property
    def keys(self) -> list[str]:
        """The segments of the field's JSON path."""
        return (self.path or self.column).split(".")

    @property
    def is_verbatim(self) -> bool:
        """Whether the value can be parsed directly as a string, without knowing its JSON type."""
        return len(self.keys) == 1 and self.kind in (
            FieldKind.TEXT,
            FieldKind.LIST,
            FieldKind.OBJECT,
        )


_EMPTY_JSON = {FieldKind.LIST: "[]", FieldKind.OBJECT: "{}"}

# Patterns for a JSON string that starts with a bracket or brace, literal or Unicode-escaped.
_QUOTED_BRACKETS = ('"[', '"{', r"\u005", r"\u007")


def extract_fields(
    df: DataFrame,
    fields: Sequence[Field],
    keep: Sequence[str] = (),
    json_column: str = "doc",
) -> DataFrame:
    """Select the ``keep`` columns and extract one column per field, in batch or streaming.

    Only the declared keys are parsed. If a document is not exactly one well-formed
    object, all of its fields are treated as missing.
    """
    types = {
        field.keys[0]: "STRING" if field.is_verbatim else "VARIANT" for field in fields
    }
    fields_ddl = ", ".join(f"`{key}`: {sql_type}" for key, sql_type in types.items())
    parse_exprs = [parse_as(json_column, f"STRUCT<{fields_ddl}>").alias("declared")]
    if any(field.is_verbatim and field.kind in _EMPTY_JSON for field in fields):
        # As text, the string "[1]" is indistinguishable from the array [1]. The rare documents
        # where this can happen are parsed again as VARIANT to recover the JSON types.
        is_ambiguous = reduce(or_, map(F.col(json_column).contains, _QUOTED_BRACKETS))
        parse_exprs.append(
            F.when(is_ambiguous, F.try_parse_json(json_column)).alias("typed")
        )
    parsed_df = df.select(*keep, compute_once(F.struct(*parse_exprs)).alias("_parsed"))
    return parsed_df.select(*keep, *map(_build_field_column, fields))


@cache
def _build_field_column(field: Field) -> Column:
    """Build a field's column from ``_parsed``. Cached because it takes dozens of JVM calls."""
    key, *nested_keys = field.keys
    raw = F.col("_parsed.declared")[key]
    if not field.is_verbatim:
        value = _from_variant(field, raw, nested_keys)
    elif field.kind is FieldKind.TEXT:
        value = raw
    else:
        is_unquoted = F.try_variant_get("_parsed.typed", f"$.{key}", "BINARY").isNull()
        value = _container_or_empty(F.when(is_unquoted, raw), field.kind)
    return value.alias(field.column)


def _from_variant(field: Field, parent: Column, keys: Sequence[str]) -> Column:
    raw = (
        F.try_variant_get(parent, ".".join(["$", *keys]), "VARIANT") if keys else parent
    )
    match field.kind:
        case FieldKind.TEXT:
            value = as_text(raw)
        case FieldKind.INTEGER:
            value = as_integer(raw)
        case FieldKind.NUMBER:
            value = as_number(raw)
        case FieldKind.FLAG:
            value = as_flag(raw)
        case FieldKind.LIST | FieldKind.OBJECT:
            value = _container_or_empty(F.to_json(raw), field.kind)
        case FieldKind.RECORDS:
            value = _records(raw, field.members)
        case FieldKind.VARIANT:
            value = raw
    if field.if_absent is None:
        return value
    return F.when(raw.isNull(), field.if_absent).otherwise(value)


def _records(array: Column, members: Sequence[Field]) -> Column:
    def to_struct(item: Column) -> Column:
        values = (
            _from_variant(member, item[member.keys[0]], member.keys[1:]).alias(
                member.column
            )
            for member in members
        )
        return F.struct(*values)

    keys = dict.fromkeys(member.keys[0] for member in members)
    element_type = f"STRUCT<{', '.join(f'`{key}`: VARIANT' for key in keys)}>"
    return F.transform(
        F.coalesce(array.try_cast(f"ARRAY<{element_type}>"), F.array()), to_struct
    )


def _container_or_empty(text: Column, kind: FieldKind) -> Column:
    empty_json = _EMPTY_JSON[kind]
    return F.when(text.startswith(empty_json[0]), text).otherwise(empty_json)
