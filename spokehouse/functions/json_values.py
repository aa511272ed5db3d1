"""Type predicates and conversions for JSON values stored as variants.

Feeds must be validated against their original JSON types: ``from_json`` would silently coerce a
numeric id to a string and reject ``"7"`` as a count. Variants preserve the type and distinguish a
missing key (SQL null) from a JSON null.

Every function takes and returns Spark SQL strings, so the same rule works in a projection and in a
lambda over an array. Predicates never return null; conversions return null for invalid values.
"""

import uuid
from collections.abc import Iterable

# Numeric and boolean formats accepted inside JSON strings.
_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_TRUE_STRINGS = ("true", "t", "yes", "y", "on", "1")
_FALSE_STRINGS = ("false", "f", "no", "n", "off", "0")
_NON_FINITE_STRINGS = ("NaN", "Infinity", "-Infinity")

# Spark's parsers ignore trailing content after the first JSON value. To detect it, the input is
# parsed as the first element of an array whose second element must be this sentinel. The sentinel
# is randomly generated in each process, so the input cannot spoof it.
_END_SENTINEL = f"end-{uuid.uuid4().hex}"


def parse_document(text: str) -> str:
    """Parse JSON text for use with ``is_well_formed`` and ``at``."""
    return f"""try_parse_json(concat('[', {text}, ',"{_END_SENTINEL}"]'))"""


def is_well_formed(document: str) -> str:
    has_sentinel = (
        f"try_variant_get({document}, '$[1]', 'string') <=> '{_END_SENTINEL}'"
    )
    return f"({has_sentinel} AND try_variant_get({document}, '$[2]') IS NULL)"


def at(document: str, path: str, sql_type: str = "variant") -> str:
    """Extract the value at a dotted path; null if the document is malformed or the cast fails."""
    extracted = f"try_variant_get({document}, '$[0].{path}', '{sql_type}')"
    return f"IF({is_well_formed(document)}, {extracted}, NULL)"


def parse_member(text: str, key: str) -> str:
    """Parse one top-level member of a JSON object without materializing the others."""
    parsed = (
        f"""from_json(concat('[', {text}, ',{{"{key}":"{_END_SENTINEL}"}}]'), """
        f"'array<{variant_struct_type([key])}>', "
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"
    )
    is_complete = f"array_size(parsed) = 2 AND CAST(get(parsed, 1).`{key}` AS STRING) = '{_END_SENTINEL}'"
    return let("parsed", parsed, f"IF({is_complete}, get(parsed, 0).`{key}`, NULL)")


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def variant_struct_type(keys: Iterable[str]) -> str:
    """Return the DDL for a struct with one variant field per key."""
    return "struct<" + ", ".join(f"`{key}`: variant" for key in keys) + ">"


def to_variant_struct(value: str, keys: Iterable[str]) -> str:
    """Cast an object to a struct of variants with the given keys; null for non-objects."""
    return f"try_cast({value} AS {variant_struct_type(keys)})"


def json_type(value: str) -> str:
    """Return the JSON type: ``string``, ``number``, ``boolean``, ``array``, ``object`` or ``null``."""
    return (
        f"CASE WHEN {is_string(value)} THEN 'string' WHEN {is_number(value)} THEN 'number' "
        f"WHEN {is_absent(value)} THEN 'null' WHEN {is_object(value)} THEN 'object' "
        f"WHEN {is_boolean(value)} THEN 'boolean' ELSE 'array' END"
    )


def is_absent(value: str) -> str:
    return f"({value} IS NULL OR is_variant_null({value}))"


def is_object(value: str) -> str:
    return f"({to_variant_struct(value, [])} IS NOT NULL)"


def is_string(value: str) -> str:
    return f"(schema_of_variant({value}) <=> 'STRING')"


def is_boolean(value: str) -> str:
    return f"(schema_of_variant({value}) <=> 'BOOLEAN')"


def is_number(value: str) -> str:
    base_type = f"substring_index(schema_of_variant({value}), '(', 1)"
    return f"coalesce({base_type} IN ('BIGINT', 'DECIMAL', 'DOUBLE'), false)"


def is_whole_number(value: str) -> str:
    """Check for a JSON number that has no fractional part, such as 7 or 7.0, and fits in 64 bits."""
    is_integral = f"try_cast({value} AS BIGINT) <=> try_cast({value} AS DOUBLE)"
    return f"(schema_of_variant({value}) <=> 'BIGINT' OR {is_number(value)} AND {is_integral})"


def is_double(value: str) -> str:
    """Check for a JSON number or a string representing a non-finite double (NaN or infinity)."""
    return f"({is_number(value)} OR coalesce(CAST({value} AS STRING) IN {_NON_FINITE_STRINGS}, false))"


def is_string_array(value: str) -> str:
    items = f"try_cast({value} AS array<variant>)"
    return f"coalesce(forall({items}, item -> {is_string('item')}), false)"


def spells_number(value: str) -> str:
    """Check for a JSON number or a string containing a decimal number."""
    matches_decimal = f"CAST({value} AS STRING) RLIKE r'{_DECIMAL_PATTERN}'"
    return f"({is_number(value)} OR {is_string(value)} AND {matches_decimal})"


def spells_integer(value: str) -> str:
    """Check for a whole JSON number or a digit string with optional sign and surrounding spaces."""
    matches_integer = f"CAST({value} AS STRING) RLIKE r'{_INTEGER_PATTERN}'"
    fits_bigint = f"try_cast({value} AS BIGINT) IS NOT NULL"
    return f"({is_whole_number(value)} OR {is_string(value)} AND {matches_integer} AND {fits_bigint})"


def spells_boolean(value: str) -> str:
    return f"({is_boolean(value)} OR lower(CAST({value} AS STRING)) IN {_TRUE_STRINGS + _FALSE_STRINGS})"


def to_boolean(value: str) -> str:
    """Convert a JSON boolean, 1 or 0, or a string such as ``"yes"`` or ``"OFF"`` to a boolean."""
    lowercased = f"lower(CAST({value} AS STRING))"
    return (
        f"CASE WHEN {is_boolean(value)} THEN try_cast({value} AS BOOLEAN) "
        f"WHEN {lowercased} IN {_TRUE_STRINGS} THEN true WHEN {lowercased} IN {_FALSE_STRINGS} THEN false END"
    )


def to_integer(value: str) -> str:
    return f"IF({spells_integer(value)}, try_cast({value} AS BIGINT), NULL)"


def cast_strict(value: str, sql_type: str) -> str:
    """Cast a value to ``sql_type`` if its JSON type matches; otherwise return null."""
    predicates = {
        "string": is_string,
        "boolean": is_boolean,
        "double": is_double,
        "int": is_whole_number,
        "bigint": is_whole_number,
    }
    return f"IF({predicates[sql_type](value)}, try_cast({value} AS {sql_type}), NULL)"
