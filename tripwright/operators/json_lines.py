"""Parsing and validation of JSON Lines events, one per ``raw_line``.

Spark's JSON readers are permissive: they ignore content after the first value and coerce numbers to strings.
Events need stricter validation, so syntax, types and values are parsed separately.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright import schemas
from tripwright.operators.events import validate_events
from tripwright.operators.validation import Check, add_errors

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_TEXT_FIELDS = [name for name in schemas.SENT_EVENT.names if name != "location"]


def _from_json(text: str, schema: str) -> str:
    return f"from_json({text}, '{schema}', {_STRICT_JSON_OPTIONS})"


def _fields(names: list[str], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into ``_typed`` variants and ``_text`` strings; set ``_defect`` unless it is one JSON object."""
    # Use the line's hash as a sentinel: the line is exactly one JSON value if [line, hash] parses as a two-element
    # array ending in that hash.
    sentinel = "CAST(xxhash64(raw_line) AS STRING)"
    variant_schema = f"{_fields(_TEXT_FIELDS, 'variant')}, location struct<{_fields(schemas.LOCATION.names, 'variant')}>"
    # Only a string that begins with a brace can be mistaken for an object, so few lines need the _quoted parse.
    may_have_quoted_object = (
        r"""contains(raw_line, '"{') OR contains(raw_line, r'"\u007')"""
    )
    parsed = lines.selectExpr(
        "*",
        _from_json(f"concat('[', raw_line, ',', {sentinel}, ']')", "array<string>")
        + " AS _sealed",
        _from_json("raw_line", variant_schema) + " AS _typed",
        _from_json("raw_line", _fields(schemas.SENT_EVENT.names, "string"))
        + " AS _text",
        _from_json(f"IF({may_have_quoted_object}, raw_line, NULL)", "location variant")
        + " AS _quoted",
    )
    is_object = f"startswith(_text.location, '{{') AND NOT {_is_string('_quoted.location', '_text.location')}"
    return parsed.selectExpr(
        "*",
        rf"""CASE WHEN (size(_sealed) = 2 AND get(_sealed, 1) = {sentinel}) IS NOT TRUE THEN 'not_json'
                  WHEN raw_line NOT RLIKE r'^\s*\{{' THEN 'not_object' END AS _defect""",
        f"(_typed.location IS NOT NULL AND {is_object}) IS TRUE AS _has_location",
    )


def _is_string(typed: str, text: str) -> str:
    # If a duplicate key's last value cannot be parsed as a variant, the variant parse keeps an earlier value.
    # The string parse never does, so the two must agree.
    return f"(schema_of_variant({typed}) = 'STRING' AND CAST({typed} AS STRING) = {text}) IS TRUE"


def _is_number(typed: str) -> str:
    return f"substring_index(schema_of_variant({typed}), '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')"


def _as_text(typed: str, text: str) -> str:
    is_integer = rf"{_is_number(typed)} AND {text} RLIKE r'^-?[0-9]+\z'"
    return f"IF({_is_string(typed, text)} OR {is_integer}, {text}, NULL)"


def _as_double(typed: str, text: str) -> str:
    return f"IF({_is_number(typed)}, try_cast({text} AS DOUBLE), NULL)"


def validate_event_shape(lines: DataFrame) -> DataFrame:
    """Check that each line is an object with six string fields and a location object. Values are not validated.

    Adds ``is_valid`` and ``errors``: ``not_json``, ``not_object``, or a comma-separated list of invalid fields.
    """
    field_checks = {
        name: _is_string(f"_typed.{name}", f"_text.{name}") for name in _TEXT_FIELDS
    }
    field_checks["location"] = "_has_location"
    invalid_fields = ", ".join(
        f"IF({field_checks[name]}, NULL, '{name}')" for name in schemas.SENT_EVENT.names
    )
    validated = _parse_lines(lines).selectExpr(
        *lines.columns, f"coalesce(_defect, concat_ws(',', {invalid_fields})) AS errors"
    )
    return validated.selectExpr(*lines.columns, "errors = '' AS is_valid", "errors")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into flattened event columns and add ``errors``, which is empty for valid events.

    Coordinates must be JSON numbers. String fields also accept integers, which are converted to strings.
    """
    location_expr = _from_json(
        "IF(_has_location, _text.location, NULL)",
        _fields(schemas.LOCATION.names, "string"),
    )
    fields = {
        name: (_as_text, f"_typed.{name}", f"_text.{name}") for name in _TEXT_FIELDS
    } | {
        "location_lat": (_as_double, "_typed.location.lat", "_place.lat"),
        "location_lon": (_as_double, "_typed.location.lon", "_place.lon"),
        "address": (_as_text, "_typed.location.address", "_place.address"),
    }
    flattened = (
        _parse_lines(lines)
        .selectExpr("*", f"{location_expr} AS _place")
        .selectExpr(
            "*",
            *(
                f"{convert(typed, text)} AS {name}"
                for name, (convert, typed, text) in fields.items()
            ),
        )
    )
    type_checks = [
        Check(
            "_text.location IS NOT NULL AND NOT _has_location",
            "location",
            "wrong_type",
            "_text.location",
        ),
        *(
            Check(f"{text} IS NOT NULL AND {name} IS NULL", name, "wrong_type", text)
            for name, (_, _, text) in fields.items()
        ),
    ]
    line_errors = "array(named_struct('field', 'raw_line', 'problem', _defect, 'bad_value', CAST(NULL AS STRING)))"
    validated = validate_events(add_errors(flattened, type_checks))
    return validated.select(
        *lines.columns,
        *schemas.FLAT_EVENT.names,
        F.expr(f"IF(_defect IS NULL, errors, {line_errors}) AS errors"),
    )
