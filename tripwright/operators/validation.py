"""Row-level validation of table constraints. Each failed check appends to the row's ``errors`` array.

An error records the ``field``, the ``problem`` and the original input as ``bad_value``.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright import schemas
from tripwright.functions.arrays import pushdown_barrier
from tripwright.functions.ids import canonical_trip_id
from tripwright.operators.keyed import skew_safe_join

IS_VALID = "size(errors) = 0"
IS_INVALID = "size(errors) > 0"


class Check(NamedTuple):
    """A rule that reports an error when ``condition`` is true. ``condition`` and ``bad_value`` are SQL expressions."""

    condition: str
    field: str
    problem: str
    bad_value: str = "NULL"

    @property
    def errors(self) -> str:
        """SQL expression for an array containing the error, or an empty array if the check passes."""
        value = f"CAST({self.bad_value} AS STRING)"
        error = f"named_struct('field', '{self.field}', 'problem', '{self.problem}', 'bad_value', {value})"
        return f"IF({self.condition}, array({error}), array())"


def add_errors(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Apply ``checks`` and append any failures to the ``errors`` column."""
    existing_errors = ["errors"] if "errors" in df.columns else []
    return df.withColumn(
        "errors",
        F.expr(
            f"concat({', '.join(existing_errors + [check.errors for check in checks])})"
        ),
    )


def check_required(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report ``missing`` for a null in any of ``columns``. Empty strings pass."""
    return add_errors(
        df, [Check(f"{name} IS NULL", name, "missing") for name in columns]
    )


def check_domains(df: DataFrame, domains: Mapping[str, Sequence[str]]) -> DataFrame:
    """Report ``not_allowed`` for a value outside its column's allowed values. Nulls pass."""
    checks = [
        Check(
            f"{name} NOT IN ({', '.join(map(repr, allowed))})",
            name,
            "not_allowed",
            name,
        )
        for name, allowed in domains.items()
    ]
    return add_errors(df, checks)


def parse_columns(
    df: DataFrame, parsers: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Replace string columns with their parsed values, and report ``malformed`` for strings that parse to null."""
    parsed = df.select(
        "*",
        pushdown_barrier(
            **{f"_{name}": parse(name) for name, parse in parsers.items()}
        ),
    )
    checks = [
        Check(f"{name} IS NOT NULL AND _{name} IS NULL", name, "malformed", name)
        for name in parsers
    ]
    replaced = add_errors(parsed, checks).withColumns(
        {name: F.expr(f"_{name}") for name in parsers}
    )
    return replaced.drop(*(f"_{name}" for name in parsers))


def explode_errors(validated: DataFrame, *keys: str) -> DataFrame:
    """Return one row per error, with the source row's ``keys`` as the leading columns."""
    # With plain inline, Spark would infer a non-empty array filter and evaluate every check twice.
    return validated.selectExpr(*keys, "inline_outer(errors)").filter(
        "field IS NOT NULL"
    )


def validate_trips(incoming: DataFrame) -> DataFrame:
    """Validate trips, adding ``errors`` and normalizing ``trip_id``. The original id is kept as ``sent_trip_id``."""
    validated = check_required(
        incoming.selectExpr("*", "trip_id AS sent_trip_id"),
        schemas.REQUIRED_TRIP_COLUMNS,
    )
    return check_domains(
        parse_columns(validated, {"trip_id": canonical_trip_id}), schemas.TRIP_DOMAINS
    )


def find_trip_violations(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one row per ``write_id`` and violated trips table constraint, including the primary key."""
    writes = validate_trips(
        incoming.select("write_id", "trip_id", "start_time", "status").distinct()
    )
    first_writes = (
        incoming.select(canonical_trip_id().alias("trip_id"), "write_id")
        .groupBy("trip_id")
        .agg(F.expr("min(write_id) AS first_write_id"))
        .filter("trip_id IS NOT NULL")
        .join(stored.selectExpr("trip_id", "true AS stored"), "trip_id", "left")
    )
    key_checks = [
        Check("write_id > first_write_id", "trip_id", "repeated_key"),
        Check("stored", "trip_id", "already_stored"),
    ]
    errors = explode_errors(
        add_errors(skew_safe_join(writes, first_writes, ["trip_id"]), key_checks),
        "write_id",
        "sent_trip_id",
    )
    return errors.selectExpr(
        "write_id",
        """CASE WHEN problem IN ('missing', 'malformed') THEN concat(problem, '_', field)
                WHEN problem = 'not_allowed' THEN concat(field, '_', problem)
                ELSE problem END AS problem""",
        "sent_trip_id AS trip_id",
    )
