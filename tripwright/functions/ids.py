"""Validation and normalisation of trip identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# UUIDs are stored in canonical form. Input may use any case, hyphens between four-digit groups and one pair of braces.
_CANONICAL_UUID_PATTERN = (
    r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
)
_UUID_DIGITS_PATTERN = "[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}"
_ACCEPTED_UUID_PATTERN = rf"^(?:{_UUID_DIGITS_PATTERN}|\{{{_UUID_DIGITS_PATTERN}\}})\z"


def canonical_trip_id(text: str = "trip_id") -> Column:
    """Normalise a UUID to lowercase 8-4-4-4-12 format, or return null if the text is not a UUID."""
    hex_digits = f"lower(translate({text}, '{{}}-', ''))"
    hyphenated = f"regexp_replace({hex_digits}, '^(.{{8}})(.{{4}})(.{{4}})(.{{4}})', '$1-$2-$3-$4-')"
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{_CANONICAL_UUID_PATTERN}' THEN {text} WHEN {text} RLIKE r'{_ACCEPTED_UUID_PATTERN}' THEN {hyphenated} END"
    )
