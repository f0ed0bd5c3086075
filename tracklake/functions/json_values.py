"""Extract typed values from untrusted JSON.

The functions take and return Spark SQL strings. The ``as_*`` readers take a VARIANT and return null
for anything they cannot convert, so bad data never fails a job:

* text is read from strings (unchanged) and from integers (as digits);
* 64-bit integers and doubles are read from JSON numbers, quoted or unquoted;
* booleans are read from ``true`` and ``false``, and dates from valid ``yyyy-MM-dd`` strings;
* lists are read from arrays, element by element.

A missing key is SQL null and a JSON null is a VARIANT null, so the two can be distinguished.
"""

import secrets
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import SparkSession

OBJECT_TYPE = "map<string, variant>"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'fault')"
)
# Randomly generated so that input data cannot spoof it.
_SENTINEL_KEY = f"k{secrets.token_hex(8)}"
_PARSED_VALUES = f"_json.{_SENTINEL_KEY}['text']"
_PARSED_VALUE = f"get({_PARSED_VALUES}, 0)"
_IS_VALID_JSON = (
    f"_json.fault IS NULL AND map_keys(_json.{_SENTINEL_KEY}) = array('text', '{_SENTINEL_KEY}') "
    f"AND size({_PARSED_VALUES}) = 1"
)
_INTEGER_PATTERN = r"r'^-?\d+\z'"
_NUMBER_PATTERN = r"r'^-?\d+(\.\d+)?([eE][-+]?\d+)?\z'"
_DATE_PATTERN = r"r'^(?!0000)\d{4}-\d\d-\d\d\z'"
# Matches a pipe delimiter followed by Spark's string form of an array, object, boolean or float.
_JSON_LIKE_PATTERN = (
    r"""r'\|(?:[\[{]|(?:true|false|"-?Infinity"|-?\d++[.eE][-+.eE\d]++)(?:\||\z))'"""
)

# Integers that overflow 64 bits are stored as decimals with scale 0.
_TEXT_TYPES = ", ".join(
    ["'STRING'", "'BIGINT'", *(f"'DECIMAL({n},0)'" for n in range(19, 39))]
)


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate object keys, which are valid JSON, keeping the last value for each key.

    Spark only exposes this as a session setting, so call it before parsing VARIANTs.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _bind(value: str, name: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body`` so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _parse_with_sentinel(text: str, schema: str) -> str:
    """Parse ``text`` wrapped between sentinel keys, with ``fault`` as the corrupt record column.

    Spark's parser ignores content after the first value and returns partial results for malformed
    input. Checking that the wrapper is intact detects the former, and ``fault`` detects the latter.
    """
    wrapped = f"""concat('{{"{_SENTINEL_KEY}":{{"text":[', {text}, '],"{_SENTINEL_KEY}":null}}}}')"""
    wrapper_schema = f"{_SENTINEL_KEY} map<string, array<{schema}>>, fault string"
    return f"from_json({wrapped}, '{wrapper_schema}', {_STRICT_JSON_OPTIONS})"


def parse(text: str, schema: str) -> str:
    """Parse ``text``, returning null unless it is a single valid JSON value matching ``schema``."""
    value = f"CASE WHEN {_IS_VALID_JSON} THEN {_PARSED_VALUE} END"
    return _bind(_parse_with_sentinel(text, schema), "_json", value)


def parse_keys(text: str, keys: Iterable[str]) -> str:
    """Parse ``text`` into a struct with one VARIANT per key, or null if it is not a JSON object."""
    return parse(text, "struct<" + ", ".join(f"`{key}`: variant" for key in keys) + ">")


def once(expression: str, alias: str) -> str:
    """Select ``expression`` as ``alias``, evaluating it once per row however the alias is used.

    The optimiser inlines a plain alias into every filter that it pushes down, which would parse the
    same text many times. It cannot push a filter below a generator.
    """
    return f"explode(array({expression})) AS {alias}"


def at(value: str, path: str) -> str:
    """Extract the VARIANT at a JSON path such as ``$.album.id`` or ``$[0].url``."""
    return f"try_variant_get({value}, '{path}')"


def as_text(value: str) -> str:
    return f"CASE WHEN schema_of_variant({value}) IN ({_TEXT_TYPES}) THEN cast({value} AS string) END"


def as_integer(value: str) -> str:
    dtype = f"schema_of_variant({value})"
    is_quoted_int = (
        f"{dtype} = 'STRING' AND cast({value} AS string) RLIKE {_INTEGER_PATTERN}"
    )
    return f"CASE WHEN {dtype} = 'BIGINT' OR ({is_quoted_int}) THEN try_cast({value} AS bigint) END"


def as_double(value: str) -> str:
    is_unquoted = f"schema_of_variant({value}) NOT IN ('STRING', 'BOOLEAN')"
    is_numeric_text = f"cast({value} AS string) RLIKE {_NUMBER_PATTERN}"
    return f"CASE WHEN {is_unquoted} OR {is_numeric_text} THEN try_cast({value} AS double) END"


def as_boolean(value: str) -> str:
    return f"CASE WHEN schema_of_variant({value}) = 'BOOLEAN' THEN cast({value} AS boolean) END"


def _parse_date(text: str) -> str:
    return f"CASE WHEN {text} RLIKE {_DATE_PATTERN} THEN try_cast({text} AS date) END"


def as_date(value: str) -> str:
    return _parse_date(f"cast({value} AS string)")


def as_list(value: str) -> str:
    return f"try_cast({value} AS array<variant>)"


def as_object(value: str) -> str:
    return f"try_cast({value} AS {OBJECT_TYPE})"


def as_text_list(value: str) -> str:
    return f"transform({as_list(value)}, _element -> {as_text('_element')})"


READERS: dict[str, Callable[[str], str]] = {
    "string": as_text,
    "bigint": as_integer,
    "double": as_double,
    "boolean": as_boolean,
    "date": as_date,
    "array<string>": as_text_list,
}


def _parse_typed(text: str, fields: Mapping[str, str]) -> str:
    """Parse a record with a typed schema. Dates stay strings, as Spark is too lenient with them."""
    field_defs = (
        f"`{name}`: {dtype.replace('date', 'string')}" for name, dtype in fields.items()
    )
    return _parse_with_sentinel(text, f"struct<{', '.join(field_defs)}>")


def _typed_field(name: str) -> str:
    return f"{_PARSED_VALUE}.`{name}`"


def _is_typed_parse_reliable(fields: Mapping[str, str]) -> str:
    """Build a predicate ensuring that the typed parse in ``_json`` agrees with the VARIANT readers.

    The typed parser reports every type mismatch except in string fields, where it silently coerces
    any value. Strings that look like other JSON types are therefore also treated as unreliable.
    """
    string_exprs = [
        "''",
        *(_typed_field(name) for name, dtype in fields.items() if "string" in dtype),
    ]
    return f"{_IS_VALID_JSON} AND concat_ws('|', {', '.join(string_exprs)}) NOT RLIKE {_JSON_LIKE_PATTERN}"


def build_record_projections(text: str, fields: Mapping[str, str]) -> list[list[str]]:
    """Build projections that, applied in order, add a JSON object's typed ``fields`` as columns.

    Reading VARIANTs is slow, so it is only a fallback for records whose typed parse is unreliable.
    Separate projections, unlike one nested expression, keep clean records on the codegen path.
    """
    typed_exprs, variant_exprs = [], []
    for name, dtype in fields.items():
        typed_exprs.append(
            f"{_parse_date(_typed_field(name)) if dtype == 'date' else _typed_field(name)} AS `{name}`"
        )
        variant_exprs.append(f"{READERS[dtype](f'_values.`{name}`')} AS `{name}`")
    fast_path = f"struct({', '.join(typed_exprs)})"
    fallback = _bind(
        parse_keys(text, fields), "_values", f"struct({', '.join(variant_exprs)})"
    )
    return [
        ["*", once(_parse_typed(text, fields), "_json")],
        [
            "* EXCEPT (_json)",
            f"if({_is_typed_parse_reliable(fields)}, {fast_path}, {fallback}) AS _record",
        ],
        ["* EXCEPT (_record)", "inline(array(_record))"],
    ]


def passes_fast_validation(
    text: str, fields: Mapping[str, str], required: Iterable[str]
) -> str:
    """Build a cheap predicate that accepts most records. A record that fails may still be valid.

    If it is true, the record has the ``required`` fields and all its ``fields`` can be parsed.
    """
    date_exprs = [
        _typed_field(name) for name, dtype in fields.items() if dtype == "date"
    ]
    checks = [
        _is_typed_parse_reliable(fields),
        *(f"{_typed_field(name)} IS NOT NULL" for name in required),
        *(
            f"({value} IS NULL OR {_parse_date(value)} IS NOT NULL)"
            for value in date_exprs
        ),
    ]
    return _bind(
        _parse_typed(text, fields), "_json", f"({' AND '.join(checks)}) IS TRUE"
    )


def type_name(value: str) -> str:
    """Return the JSON type of a VARIANT: null, boolean, number, string, array or object."""
    return (
        f"decode(left(schema_of_variant({value}), 3), 'STR', 'string', 'VOI', 'null', "
        "'BOO', 'boolean', 'ARR', 'array', 'OBJ', 'object', 'number')"
    )
