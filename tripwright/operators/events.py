"""Flatten, validate and normalise raw events for storage and analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright import schemas
from tripwright.functions.arrays import pushdown_barrier
from tripwright.functions.geo import EVENT_POINT, has_valid_coordinates
from tripwright.functions.ids import canonical_trip_id
from tripwright.functions.times import parse_event_time
from tripwright.operators.keyed import skew_safe_join, sparse_anti_join
from tripwright.operators.ordered import OrderedGroups
from tripwright.operators.validation import (
    IS_INVALID,
    IS_VALID,
    Check,
    add_errors,
    check_domains,
    check_required,
    parse_columns,
)

FEED_ORDER = ("batch_id", "feed_id")
COORDINATE_DECIMALS = 6


def flatten_events(raw_events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten the location struct into three columns. Unknown columns are dropped unless named in ``keep``."""
    field_paths = {
        "location_lat": "location.lat",
        "location_lon": "location.lon",
        "address": "location.address",
    }
    return raw_events.selectExpr(
        *keep,
        *(
            f"{field_paths.get(name, name)} AS {name}"
            for name in schemas.FLAT_EVENT.names
        ),
    )


def validate_events(flat_events: DataFrame) -> DataFrame:
    """Parse the trip id and timestamp of flattened events, and list all validation failures in ``errors``."""
    checked = check_required(flat_events, schemas.REQUIRED_EVENT_COLUMNS)
    parsed = parse_columns(
        checked, {"trip_id": canonical_trip_id, "timestamp": parse_event_time}
    )
    return check_domains(parsed, schemas.EVENT_DOMAINS)


def validate_feed(feed: DataFrame) -> DataFrame:
    """Flatten and validate a batch or streaming feed, keeping each event's feed position and raw payload (``sent``)."""
    raw_payload = f"struct({', '.join(schemas.SENT_EVENT.names)}) AS sent"
    return validate_events(
        flatten_events(feed, keep=[*schemas.FEED_POSITION.names, raw_payload])
    )


def valid_events(feed: DataFrame) -> DataFrame:
    """Return a feed's valid events, flattened and parsed, with their feed position."""
    return validate_feed(feed).filter(IS_VALID).drop("sent", "errors")


def reject_invalid_batches(validated: DataFrame) -> DataFrame:
    """Add a ``batch_rejected`` error to valid events whose batch contains an invalid event."""
    invalid_batches = (
        validated.filter(IS_INVALID)
        .selectExpr("batch_id", "true AS _spoiled")
        .distinct()
    )
    batch_check = Check(
        f"_spoiled AND {IS_VALID}", "batch_id", "batch_rejected", "batch_id"
    )
    return add_errors(
        skew_safe_join(validated, invalid_batches, ["batch_id"]), [batch_check]
    ).drop("_spoiled")


def assign_event_ids(
    events: DataFrame,
    start: int = 1,
    order: Sequence[str] = FEED_ORDER,
    row_count: int | None = None,
) -> DataFrame:
    """Assign consecutive event ids from ``start`` in the given order, without shuffling to a single partition."""
    numbered = OrderedGroups.of(events, [], order, row_count).numbered("_number").rows
    return numbered.selectExpr(f"_number + {start - 1:d}L AS event_id", *events.columns)


def round_coordinates(events: DataFrame, scale: int = COORDINATE_DECIMALS) -> DataFrame:
    """Round latitude and longitude half to even, and set ``changed`` if either value was modified."""
    rounded = {name: f"bround({name}, {scale:d})" for name in EVENT_POINT}
    changed = " OR ".join(
        f"{name} IS DISTINCT FROM {expr}" for name, expr in rounded.items()
    )
    return events.withColumns(
        {name: F.expr(expr) for name, expr in {**rounded, "changed": changed}.items()}
    )


def with_canonical_ids(events: DataFrame) -> DataFrame:
    """Normalise ``trip_id`` to its canonical form, or null if it is not a UUID."""
    return events.withColumn("trip_id", canonical_trip_id())


def filter_valid_trip_ids(events: DataFrame) -> DataFrame:
    """Keep events whose ``trip_id`` is a UUID, and normalise it to its canonical form."""
    parsed = events.select(
        "*", pushdown_barrier(_canonical=canonical_trip_id())
    ).filter("_canonical IS NOT NULL")
    return parsed.withColumn("trip_id", F.expr("_canonical")).drop("_canonical")


def exclude_archived_events(staged: DataFrame, archived: DataFrame) -> DataFrame:
    """Drop staged events that were already archived by an interrupted flush."""
    return sparse_anti_join(staged, archived, "event_id")


def build_event_history(staged: DataFrame, archived: DataFrame) -> DataFrame:
    """Union staged and archived events, keeping only the archived row when an event is in both."""
    return archived.unionByName(exclude_archived_events(staged, archived))


def filter_located_events(events: DataFrame, checkpoint: str) -> DataFrame:
    """Keep events at the given checkpoint that have valid coordinates."""
    return events.filter(f"checkpoint = '{checkpoint}'").filter(
        has_valid_coordinates(EVENT_POINT)
    )


def distinct_events(events: DataFrame) -> DataFrame:
    """Deduplicate resent events, keeping the smallest ``event_id`` and counting occurrences in ``copies``.

    Columns outside the event schema take their values from the retained row.
    """
    extra_columns = [
        f"min_by({name}, event_id) AS {name}"
        for name in events.columns
        if name not in schemas.EVENT.names
    ]
    aggregates = ["min(event_id) AS event_id", *extra_columns, "count(*) AS copies"]
    return events.groupBy(*schemas.FLAT_EVENT.names).agg(*map(F.expr, aggregates))
