"""Queries for event validation, cleaning and ingestion into staging."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright import schemas
from tripwright.functions import addresses, ids, times
from tripwright.operators import events, json_lines, validation
from tripwright.plans import ingest, setup
from tripwright.queries.shared import (
    VALIDATED_FEED_CTE,
    FLAT_COLUMNS,
    create_empty_warehouse,
    load_staged_events,
    parse_time_sql,
    uuid_sql,
)
from tripwright.sources.datasets import load, load_repartitioned
from tripwright.sources.scratch import create_scratch_dir
from tripwright.sources.warehouse import MAIN_TABLES
from tripwright.streaming import ingest as live


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the four main tables, rerun table creation, and return per-column statistics."""
    warehouse = create_empty_warehouse(spark)
    initial_counts_sql = ", ".join(
        f"'{name}', {table.read().count()}L"
        for name, table in warehouse.main_tables.items()
    )
    setup.load_tables(warehouse, data_dir)
    return setup.describe_tables(warehouse.create_missing()).selectExpr(
        "table_name",
        "column_name",
        "position",
        f"map({initial_counts_sql})[table_name] AS rows_when_created",
        "row_count",
        "null_count",
    )


CREATE_TABLES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name, {position} AS position,
        0::BIGINT AS rows_when_created, count(*) AS row_count, count(*) - count({column}) AS null_count
    FROM {table.name}"""
    for table in MAIN_TABLES
    for position, column in enumerate(table.schema.names, start=1)
)


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed, rejecting any batch that contains an invalid event, and return the staging table."""
    warehouse = create_empty_warehouse(spark)
    ingest.ingest_events(warehouse, load(spark, data_dir, "event_feed"))
    return warehouse.staging.read()


INGEST_EVENTS_SQL = f"""
WITH {VALIDATED_FEED_CTE}
SELECT row_number() OVER (ORDER BY batch_id, feed_id) AS event_id, {FLAT_COLUMNS}
FROM valid WHERE batch_id NOT IN (SELECT batch_id FROM checked WHERE NOT is_valid)
"""


def ingest_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event lines to files, ingest them, and return the staged events and quarantined lines."""
    warehouse = create_empty_warehouse(spark)
    input_dir = create_scratch_dir(spark, "lines")
    load_repartitioned(spark, data_dir, "event_lines").select("raw_line").write.mode(
        "append"
    ).text(input_dir)
    live.ingest_json_files(warehouse, input_dir)
    accepted_df = warehouse.staging.read().selectExpr(
        "true AS accepted", *schemas.FLAT_EVENT.names
    )
    rejected_df = warehouse.quarantined_lines.read().selectExpr(
        "false AS accepted", "raw_line AS rejected_line"
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def _json_text_sql(path: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{path}') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN doc ->> '$.{path}' END"


def _json_number_sql(path: str) -> str:
    is_number = f"json_type(doc, '$.{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_number} THEN (doc ->> '$.{path}')::DOUBLE END"


_DOCUMENTS = "documents AS (SELECT *, CASE WHEN json_valid(raw_line) THEN raw_line END AS doc FROM event_lines)"

VETTED_LINES = f"""{_DOCUMENTS}, fields AS (
    SELECT line_id, raw_line, {uuid_sql(_json_text_sql("trip_id"))} AS trip_id,
        {_json_text_sql("rider_id")} AS rider_id,
        {_json_text_sql("driver_id")} AS driver_id, {parse_time_sql(_json_text_sql("timestamp"))} AS timestamp,
        {_json_number_sql("location.lat")} AS location_lat, {_json_number_sql("location.lon")} AS location_lon,
        {_json_text_sql("location.address")} AS address, doc ->> '$.status' AS status,
        doc ->> '$.checkpoint' AS checkpoint
    FROM documents WHERE replace(raw_line, ' ', '') != ''
), vetted AS (
    SELECT *,
        trip_id IS NOT NULL AND rider_id IS NOT NULL AND driver_id IS NOT NULL AND timestamp IS NOT NULL
        AND location_lat IS NOT NULL AND location_lon IS NOT NULL AND address IS NOT NULL
        AND coalesce(status IN ('in_progress', 'completed', 'cancelled'), true)
        AND coalesce(checkpoint IN ('pickup', 'dropoff', 'cancelled'), true) AS accepted
    FROM fields
)"""

INGEST_JSON_FILES_SQL = f"""
WITH {VETTED_LINES}
SELECT accepted, {FLAT_COLUMNS} FROM vetted WHERE accepted
UNION ALL BY NAME
SELECT accepted, raw_line AS rejected_line FROM vetted WHERE NOT accepted
"""


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed, replay quarantined events with the default corrections, and return each event's outcome."""
    warehouse = create_empty_warehouse(spark)
    result = ingest.ingest_events(
        warehouse, load(spark, data_dir, "event_feed"), ingest.OnInvalid.QUARANTINE
    )
    ingest.replay_quarantine(warehouse)
    outcome_sql = (
        f"IF(event_id <= {result.events_inserted}L, 'accepted', 'recovered') AS outcome"
    )
    staged_df = warehouse.staging.read("feed_id").selectExpr(
        "feed_id", outcome_sql, *schemas.FLAT_EVENT.names
    )
    quarantined_df = warehouse.quarantined_events.read().selectExpr(
        "feed_id", "'quarantined' AS outcome"
    )
    return staged_df.unionByName(quarantined_df, allowMissingColumns=True)


def _trim_sql(text: str) -> str:
    return f"trim({text}, ' ' || chr(9) || chr(10) || chr(13))"


def _normalize_spelling_sql(text: str) -> str:
    lowercased = (
        f"translate({_trim_sql(text)}, '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    return f"if({lowercased} = 'canceled', 'cancelled', {lowercased})"


REPLAY_QUARANTINE_SQL = f"""
WITH accepted AS (WITH {VALIDATED_FEED_CTE} SELECT feed_id FROM valid), corrected_feed AS (
    SELECT * REPLACE ({_trim_sql("trip_id")} AS trip_id, {_trim_sql("timestamp")} AS timestamp,
        {_normalize_spelling_sql("status")} AS status, {_normalize_spelling_sql("checkpoint")} AS checkpoint)
    FROM event_feed
), stored AS (WITH {VALIDATED_FEED_CTE.replace("event_feed", "corrected_feed")} FROM valid)
SELECT feed_id,
    CASE WHEN feed_id IN (FROM accepted) THEN 'accepted' WHEN trip_id IS NULL THEN 'quarantined' ELSE 'recovered' END
        AS outcome,
    {FLAT_COLUMNS}
FROM (SELECT feed_id FROM event_feed) LEFT JOIN stored USING (feed_id)
"""


def validate_event_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each JSON line against the top-level event schema and report any invalid fields."""
    return json_lines.validate_event_shape(
        load_repartitioned(spark, data_dir, "event_lines")
    ).drop("raw_line")


_FAILING_FIELDS = ", ".join(
    f"CASE WHEN json_type(doc, '$.{name}') IS DISTINCT FROM '{'OBJECT' if name == 'location' else 'VARCHAR'}'"
    f" THEN '{name}' END"
    for name in schemas.SENT_EVENT.names
)

VALIDATE_EVENT_SHAPE_SQL = f"""
WITH {_DOCUMENTS}, vetted AS (
    SELECT line_id,
        CASE WHEN doc IS NULL THEN 'not_json'
             WHEN json_type(doc) != 'OBJECT' THEN 'not_object'
             ELSE concat_ws(',', {_FAILING_FIELDS}) END AS errors
    FROM documents
)
SELECT line_id, errors = '' AS is_valid, errors FROM vetted
"""


def _load_flat_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.flatten_events(load(spark, data_dir, "event_feed"), keep=["feed_id"])


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the feed's location struct into top-level columns, without validating or parsing."""
    return _load_flat_feed(spark, data_dir)


FLATTEN_EVENTS_SQL = """
SELECT feed_id, trip_id, rider_id, driver_id, timestamp, location.lat AS location_lat, location.lon AS location_lon,
    location.address AS address, status, checkpoint
FROM event_feed
"""


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each null in a required field of the feed."""
    validated_df = validation.check_required(
        _load_flat_feed(spark, data_dir), schemas.REQUIRED_EVENT_COLUMNS
    )
    return validation.explode_errors(validated_df, "feed_id").select("feed_id", "field")


CHECK_REQUIRED_SQL = f"WITH flat AS ({FLATTEN_EVENTS_SQL})\n" + "\nUNION ALL ".join(
    f"SELECT feed_id, '{name}' AS field FROM flat WHERE {name} IS NULL"
    for name in schemas.REQUIRED_EVENT_COLUMNS
)


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each status or checkpoint in the feed that is outside the allowed values."""
    validated_df = validation.check_domains(
        _load_flat_feed(spark, data_dir), schemas.EVENT_DOMAINS
    )
    return validation.explode_errors(validated_df, "feed_id").drop("problem")


CHECK_DOMAINS_SQL = """
SELECT feed_id, 'status' AS field, status AS bad_value
FROM event_feed WHERE status NOT IN ('in_progress', 'completed', 'cancelled')
UNION ALL
SELECT feed_id, 'checkpoint', checkpoint FROM event_feed WHERE checkpoint NOT IN ('pickup', 'dropoff', 'cancelled')
"""


def check_event_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all constraint violations in the feed, one row per event and field."""
    return validation.explode_errors(
        events.validate_events(_load_flat_feed(spark, data_dir)), "feed_id"
    )


CHECK_EVENT_CONSTRAINTS_SQL = f"""
SELECT feed_id, field, 'missing' AS problem, NULL::VARCHAR AS bad_value FROM ({CHECK_REQUIRED_SQL})
UNION ALL
SELECT feed_id, field, 'not_allowed', bad_value FROM ({CHECK_DOMAINS_SQL})
UNION ALL
SELECT feed_id, 'trip_id', 'malformed', trip_id FROM event_feed WHERE trip_id IS NOT NULL AND {uuid_sql()} IS NULL
UNION ALL
SELECT feed_id, 'timestamp', 'malformed', timestamp
FROM event_feed WHERE timestamp IS NOT NULL AND {parse_time_sql("timestamp")} IS NULL
"""


def canonical_trip_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each trip ID in the feed to canonical UUID format; invalid IDs become null."""
    return load(spark, data_dir, "event_feed").select(
        "feed_id", ids.canonical_trip_id().alias("trip_id")
    )


CANONICAL_TRIP_ID_SQL = f"SELECT feed_id, {uuid_sql()} AS trip_id FROM event_feed"


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's ISO 8601 event times as timezone-naive timestamps; invalid values become null."""
    return load(spark, data_dir, "event_feed").select(
        "feed_id", times.parse_event_time().alias("timestamp")
    )


PARSE_EVENT_TIME_SQL = (
    f"SELECT feed_id, {parse_time_sql('timestamp')} AS timestamp FROM event_feed"
)


def assign_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs to the feed's events in arrival order."""
    return events.assign_event_ids(
        load(spark, data_dir, "event_feed").select(*events.FEED_ORDER)
    )


ASSIGN_EVENT_IDS_SQL = """
SELECT row_number() OVER (ORDER BY batch_id, feed_id) AS event_id, batch_id, feed_id FROM event_feed
"""


def round_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round staged event coordinates to six decimal places and flag the rows that changed."""
    return events.round_coordinates(
        load_staged_events(spark, data_dir).select(
            "event_id", "location_lat", "location_lon"
        )
    )


def _half_even_sql(value: str) -> str:
    decimal_value = f"{value}::VARCHAR::DECIMAL(38, 24)"
    is_tie_above_even = f"abs({decimal_value}) % 0.000002 = 0.0000005"
    rounded = f"CASE WHEN {is_tie_above_even} THEN trunc({decimal_value}, 6) ELSE round({decimal_value}, 6) END"
    return f"CASE WHEN abs({value}) < 1e13 THEN ({rounded})::VARCHAR::DOUBLE ELSE {value} END"


ROUND_COORDINATES_SQL = f"""
SELECT event_id, lat AS location_lat, lon AS location_lon, lat != e.location_lat OR lon != e.location_lon AS changed
FROM (SELECT *, {_half_even_sql("location_lat")} AS lat, {_half_even_sql("location_lon")} AS lon FROM staged_events) e
"""


def single_line_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each address in the feed to a single line and flag the rows that changed."""
    return load(spark, data_dir, "event_feed").select(
        "feed_id",
        addresses.single_line_address("location.address").alias("address"),
        F.expr("contains(location.address, chr(10)) IS TRUE AS changed"),
    )


SINGLE_LINE_ADDRESS_SQL = """
SELECT feed_id, replace(location.address, chr(10), ', ') AS address,
    replace(location.address, chr(10), ', ') IS DISTINCT FROM location.address AS changed
FROM event_feed
"""
