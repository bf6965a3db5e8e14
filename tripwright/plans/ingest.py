"""Validate incoming events and append them to staging."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.operators.events import (
    FEED_ORDER,
    assign_event_ids,
    validate_feed,
    reject_invalid_batches,
)
from tripwright.operators.json_lines import validate_lines
from tripwright.operators.validation import IS_INVALID, IS_VALID
from tripwright.plans.steps import IdRange, log_report, run_concurrently
from tripwright.sources.scratch import cached, materialize
from tripwright.sources.table import PART_COLUMN
from tripwright.sources.warehouse import Warehouse

_TRIM_SQL = r"btrim({}, ' \t\r\n')"
_LOWERCASE_SQL = f"translate({_TRIM_SQL}, '{ascii_uppercase}', '{ascii_lowercase}')"
_NORMALIZE_SPELLING_SQL = (
    rf"regexp_replace({_LOWERCASE_SQL}, r'\Acanceled\z', 'cancelled')"
)
# SQL fixes for the most common producer errors: surrounding whitespace, uppercase, and the spelling "canceled".
DEFAULT_CORRECTIONS = {
    **{name: _TRIM_SQL.format(name) for name in ("trip_id", "timestamp")},
    **{name: _NORMALIZE_SPELLING_SQL.format(name) for name in ("status", "checkpoint")},
}


class OnInvalid(StrEnum):
    """Whether to quarantine an invalid event's entire batch or only the event itself."""

    REJECT_BATCH = "reject_batch"
    QUARANTINE = "quarantine"


@dataclass(frozen=True)
class IngestReport:
    """Counts of staged events, quarantined events and rejected batches for one ingest run."""

    events_inserted: int = 0
    events_quarantined: int = 0
    batches_rejected: int = 0


@dataclass(frozen=True)
class ReplayReport:
    """Counts of events recovered to staging and events still quarantined after a replay."""

    events_recovered: int
    events_quarantined: int


class Ingester:
    """Appends events to a staging table. It must be the only job appending to that table.

    The maximum stored event id is read once and then tracked in memory, so a stream reuses one instance across
    micro-batches. Small staging writes are compacted; disable ``merge`` when another job is rewriting the table.
    """

    def __init__(self, warehouse: Warehouse, merge: bool = True):
        self._warehouse, self._merge = warehouse, merge
        self._next_id: int | None = None

    def add_feed(
        self, feed: DataFrame, on_invalid: OnInvalid, tag: str = ""
    ) -> IngestReport:
        """Stage a feed's valid events in a single write, and quarantine the rest with their errors.

        Writes are idempotent. A stream passes its micro-batch's ``tag``, which is checked without reading any data.
        Without a tag, already stored events are skipped by ``feed_id``, so the feed may overlap an earlier one.
        Raises ``ValueError`` if any event has a null ``feed_id`` or ``batch_id``.
        """
        warehouse = self._warehouse
        quarantine = self._warehouse.quarantined_events
        reject_batches = OnInvalid(on_invalid) is OnInvalid.REJECT_BATCH
        feed_id_range = None if tag else IdRange.of(feed, "feed_id")
        if feed_id_range:
            existing_ids = (
                table.read(*table.spec.bookkeeping.names)
                for table in warehouse.tables_of_taken_ids()
            )
            feed = feed_id_range.not_stored_in(feed, *existing_ids)
        with_errors = validate_feed(feed)
        with cached(
            reject_invalid_batches(with_errors) if reject_batches else with_errors
        ) as validated:
            conditions = (IS_VALID, IS_INVALID, "feed_id IS NULL OR batch_id IS NULL")
            valid_count, invalid_count, missing_id_count = validated.selectExpr(
                *(f"count_if({condition})" for condition in conditions)
            ).first()
            if missing_id_count:
                raise ValueError(
                    f"{missing_id_count} events have no feed_id or batch_id; ingest such events as JSON lines"
                )
            invalid_events = validated.filter(IS_INVALID).select(
                "feed_id", "batch_id", "sent.*", "errors"
            )
            to_quarantine = (
                feed_id_range.not_stored_in(invalid_events, quarantine.read())
                if feed_id_range
                else invalid_events
            )
            counts = run_concurrently(
                warehouse.spark,
                lambda: self._stage(
                    validated.filter(IS_VALID), FEED_ORDER, tag, valid_count
                ),
                lambda: (
                    quarantine.append(to_quarantine, tag, merge=True)
                    if invalid_count
                    else 0
                ),
                lambda: (
                    invalid_events.select("batch_id").distinct().count()
                    if invalid_count and reject_batches
                    else 0
                ),
            )
        return log_report(IngestReport(*counts))

    def add_lines(self, lines: DataFrame, tag: str) -> IngestReport:
        """Stage valid JSON Lines events and quarantine invalid lines, skipping blank ones. Idempotent per ``tag``."""
        quarantine = self._warehouse.quarantined_lines
        # File splits and read order are deterministic, so a line gets the same position when recomputed on a retry.
        indexed_lines = lines.filter("trim(raw_line) != ''").selectExpr(
            "*", "monotonically_increasing_id() AS position"
        )
        with cached(validate_lines(indexed_lines)) as validated:
            counts = run_concurrently(
                self._warehouse.spark,
                lambda: self._stage(validated.filter(IS_VALID), ["position"], tag),
                lambda: quarantine.append(
                    validated.filter(IS_INVALID), tag, merge=True
                ),
            )
        return log_report(IngestReport(*counts))

    def _stage(
        self,
        events: DataFrame,
        order_by: Sequence[str],
        tag: str,
        row_count: int | None = None,
    ) -> int:
        first_id = self._next_id or self._highest_stored_id() + 1
        # A failed write may still have committed, so invalidate the cached id to force a fresh lookup after a failure.
        self._next_id = None
        inserted_count = self._warehouse.staging.append(
            assign_event_ids(events, first_id, order_by, row_count), tag, self._merge
        )
        self._next_id = first_id + inserted_count
        return inserted_count

    def _highest_stored_id(self) -> int:
        max_id = 0
        for table in self._warehouse.tables_of_taken_ids():
            # Staging almost always holds the maximum id, and filtering on it lets the scan skip most of the archive.
            max_id = (
                table.read()
                .filter(f"event_id > {max_id}L")
                .selectExpr("max(event_id)")
                .first()[0]
                or max_id
            )
        return max_id


def ingest_events(
    warehouse: Warehouse,
    feed: DataFrame,
    on_invalid: OnInvalid = OnInvalid.REJECT_BATCH,
) -> IngestReport:
    """Validate and flatten nested events, assign ids and append to staging. Batches are all-or-nothing by default."""
    return Ingester(warehouse).add_feed(feed, on_invalid)


def replay_quarantine(
    warehouse: Warehouse, corrections: Mapping[str, str] = DEFAULT_CORRECTIONS
) -> ReplayReport:
    """Apply per-field SQL ``corrections`` to quarantined events and stage those that become valid.

    The rest stay in quarantine unchanged. Staging is written first and deduplicates on ``feed_id``, so neither a
    restart nor re-ingesting the same feed creates duplicates.
    """
    quarantine = warehouse.quarantined_events
    snapshot = quarantine.snapshot()
    quarantined = quarantine.read(PART_COLUMN, snapshot=snapshot)
    corrected = validate_feed(
        quarantined.withColumns(
            {name: F.expr(sql) for name, sql in corrections.items()}
        )
    )
    valid_events = materialize(
        corrected.filter(IS_VALID).select("feed_id", "batch_id", "sent.*")
    )
    recovered_count = ingest_events(
        warehouse, valid_events, OnInvalid.QUARANTINE
    ).events_inserted
    marked = quarantined.join(
        valid_events.selectExpr("feed_id", "true AS recovered"), "feed_id", "left"
    )
    quarantine.draft_removal(snapshot, marked, "recovered").publish()
    return log_report(ReplayReport(recovered_count, quarantine.read().count()))
