"""Feed document schemas and SQL expressions that report the first validation error."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from spokehouse.functions import json_values as js


@dataclass(frozen=True)
class Field:
    """Validation rule for one key: either a predicate on its value or a nested schema."""

    expected: str
    test: Callable[[str], str] | None = None
    shape: Schema | None = None
    required: bool = True
    preferred_key: str | None = None


Schema = Mapping[str, Field]


def _make_optional(field: Field, preferred_key: str | None = None) -> Field:
    return replace(field, required=False, preferred_key=preferred_key)


def _any_of(expected: str, *predicates: Callable[[str], str]) -> Field:
    return Field(
        expected,
        lambda value: "("
        + " OR ".join(predicate(value) for predicate in predicates)
        + ")",
    )


_STRING = Field("a string", js.is_string)
_NUMBER = Field("a number", js.spells_number)
_INTEGER = Field("an integer", js.spells_integer)
_BOOLEAN = Field("a boolean", js.spells_boolean)
_OBJECT = Field("an object", js.is_object)
_STRING_ARRAY = Field("an array of strings", js.is_string_array)
_WHOLE_NUMBER_OR_STRING = _any_of(
    "a whole number or a string", js.is_whole_number, js.is_string
)

# The fields that the feed declares for each object type. Other keys are ignored.
LOCATION: Schema = {
    "city": _STRING,
    "country": _STRING,
    "latitude": _NUMBER,
    "longitude": _NUMBER,
}
SUMMARY_SCHEMA: Schema = {
    "id": _STRING,
    "name": _STRING,
    "href": _STRING,
    "company": _any_of(
        "a string or an array of strings", js.is_string, js.is_string_array
    ),
    "location": Field("an object", shape=LOCATION),
    "gbfs_href": _make_optional(_STRING),
    "ebikes": _make_optional(_BOOLEAN),
}
EXTRA_SCHEMA: Schema = {
    "uid": _make_optional(_STRING),
    "renting": _make_optional(_WHOLE_NUMBER_OR_STRING),
    "returning": _make_optional(_WHOLE_NUMBER_OR_STRING),
    "last_updated": _make_optional(_WHOLE_NUMBER_OR_STRING),
    "has_ebikes": _make_optional(_BOOLEAN),
    "ebikes": _make_optional(_WHOLE_NUMBER_OR_STRING),
    "payment": _make_optional(_STRING_ARRAY),
    "payment_terminal": _make_optional(_BOOLEAN, preferred_key="payment-terminal"),
    "slots": _make_optional(_WHOLE_NUMBER_OR_STRING),
    "rental_uris": _make_optional(_OBJECT),
}
STATION_SCHEMA: Schema = {
    "id": _STRING,
    "name": _STRING,
    "latitude": _NUMBER,
    "longitude": _NUMBER,
    "timestamp": _STRING,
    "free_bikes": _INTEGER,
    "empty_slots": _make_optional(_INTEGER),
    "extra": _make_optional(Field("an object", shape=EXTRA_SCHEMA)),
}
VEHICLE_SCHEMA: Schema = {
    "id": _STRING,
    "latitude": _NUMBER,
    "longitude": _NUMBER,
    "timestamp": _STRING,
    "extra": _make_optional(_OBJECT),
    "kind": _make_optional(_STRING),
}


def declared_keys(schema: Schema) -> list[str]:
    """Return all keys in a schema, including aliases."""
    return [
        *schema,
        *(field.preferred_key for field in schema.values() if field.preferred_key),
    ]


def get_field_value(record: str, schema: Schema, name: str) -> str:
    """Return SQL that reads a field. The preferred key takes precedence if present, even as JSON null."""
    preferred_key = schema[name].preferred_key
    default_expr = f"{record}.`{name}`"
    return (
        f"coalesce({record}.`{preferred_key}`, {default_expr})"
        if preferred_key
        else default_expr
    )


def first_validation_error(record: str, schema: Schema) -> str:
    """Return SQL for a variant struct's first error, e.g. ``.extra.uid must be ...``; null if valid."""
    error_exprs = ", ".join(
        _field_validation_error(record, schema, name) for name in schema
    )
    return f"IF({record} IS NULL, ' must be an object', coalesce({error_exprs}))"


def _field_validation_error(record: str, schema: Schema, name: str) -> str:
    field = schema[name]
    value = get_field_value(record, schema, name)
    if field.shape is None:
        error_expr = (
            f"IF({field.test(value)}, NULL, '.{name} must be {field.expected}')"
        )
    else:
        alias = f"{name}_fields"
        struct_expr = js.to_variant_struct(value, declared_keys(field.shape))
        error_expr = f"concat('.{name}', {js.let(alias, struct_expr, first_validation_error(alias, field.shape))})"
    return (
        error_expr
        if field.required
        else f"IF({js.is_absent(value)}, NULL, {error_expr})"
    )
