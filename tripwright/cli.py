"""The command line: one sub-command per job. Reports are printed as JSON, and rows as JSON Lines."""

import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass

from pyspark.sql import DataFrame, SparkSession

from tripwright import schemas
from tripwright.operators.search import DEFAULT_LIMIT, TripSearch
from tripwright.plans import (
    ingest,
    lifecycle,
    maintenance,
    repair,
    retention,
    service,
    setup,
    trips,
)
from tripwright.queries.catalog import get_all_queries
from tripwright.session import build_session
from tripwright.sources.export import to_json_lines, export_trips_json
from tripwright.sources.table import TableNotFound
from tripwright.sources.warehouse import MAIN_TABLES, Warehouse, read_trips
from tripwright.sources.writes import READER_GRACE_SECONDS
from tripwright.streaming import ingest as live
from tripwright.streaming.loops import TimedLoops
from tripwright.streaming.monitors import MONITORS
from tripwright.streaming.runner import UNTIL_DRAINED, read_stream

_STREAMS = {
    "ingest": live.stream_ingest,
    "completion": live.stream_completion,
    "flush": live.stream_flush,
}


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.root, args.grace_seconds)


def _feed(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.FEED).format(args.format).load(args.source)


def _build_trip_search(args: Namespace) -> TripSearch:
    return TripSearch(
        args.start_time, args.end_time, args.distance_eq, args.number_of_trips
    )


def _get_trigger_options(args: Namespace) -> dict[str, str]:
    return {"trigger": args.trigger} if args.trigger else {}


def _create_tables(spark: SparkSession, args: Namespace) -> object:
    """Set up the tables that are missing: empty, on top of a dataset's files, or with a copy of them."""
    if args.adopt:
        setup.register_external_tables(_open_warehouse(spark, args), args.adopt)
    warehouse = _open_warehouse(spark, args).create_missing()
    return (
        setup.load_tables(warehouse, args.load_from)
        if args.load_from
        else list(warehouse.main_tables)
    )


def _import_postgres(spark: SparkSession, args: Namespace) -> object:
    """Copy a PostgreSQL table into one of the main tables."""
    warehouse = _open_warehouse(spark, args).create_missing()
    return {
        args.table: setup.import_from_postgres(
            warehouse, args.url, args.source, args.table
        )
    }


def _describe(spark: SparkSession, args: Namespace) -> object:
    """Show the columns, rows and nulls of the main tables; fails if one cannot be read."""
    return setup.describe_tables(_open_warehouse(spark, args))


def _ingest(spark: SparkSession, args: Namespace) -> object:
    """Append a feed of nested events to staging."""
    return ingest.ingest_events(
        _open_warehouse(spark, args), _feed(spark, args), args.on_invalid
    )


def _ingest_lines(spark: SparkSession, args: Namespace) -> object:
    """Append the events in the new JSON Lines files of a folder to staging, once or at an interval."""
    if not args.trigger:
        return live.ingest_json_files(_open_warehouse(spark, args), args.folder)
    return live.start_ingest_stream(
        _open_warehouse(spark, args), args.folder, args.trigger, _show
    ).awaitTermination()


def _stream_lines(spark: SparkSession, args: Namespace) -> None:
    """Follow a folder of JSON Lines files of plain events: stage, track and flush."""
    live.start_pipeline_stream(
        _open_warehouse(spark, args),
        args.folder,
        on_report=_show,
        **_get_trigger_options(args),
    ).awaitTermination()


def _replay_quarantine(spark: SparkSession, args: Namespace) -> object:
    """Correct quarantined events and stage those that are then valid."""
    return ingest.replay_quarantine(
        _open_warehouse(spark, args), dict(args.set or ingest.DEFAULT_CORRECTIONS)
    )


def _track(spark: SparkSession, args: Namespace) -> object:
    """Add the trips with exactly two staged events to the tracker."""
    return lifecycle.track_completed_trips(_open_warehouse(spark, args))


def _flush(spark: SparkSession, args: Namespace) -> object:
    """Move the events of complete trips to the archive."""
    return lifecycle.flush_completed_trips(_open_warehouse(spark, args))


def _archive_silent(spark: SparkSession, args: Namespace) -> object:
    """Move the trips without a recent event to the archive, complete or not."""
    return lifecycle.archive_inactive_trips(_open_warehouse(spark, args), args.since)


def _cycle(spark: SparkSession, args: Namespace) -> object:
    """Ingest a feed, track and flush."""
    return service.run_service_cycle(_open_warehouse(spark, args), _feed(spark, args))


def _rollup(spark: SparkSession, args: Namespace) -> object:
    """Insert a row for every trip that has events but is not stored."""
    return trips.rollup_trips(_open_warehouse(spark, args))


def _refresh(spark: SparkSession, args: Namespace) -> object:
    """Insert missing trip rows and repair outdated ones."""
    return (
        trips.refresh_stale_trips(_open_warehouse(spark, args))
        .groupBy("action")
        .count()
    )


def _merge_trips(spark: SparkSession, args: Namespace) -> object:
    """Insert trip rows made elsewhere; the first write of each trip wins."""
    incoming = (
        spark.read.schema(schemas.INCOMING_TRIP).format(args.format).load(args.source)
    )
    return trips.insert_trips_if_absent(_open_warehouse(spark, args), incoming)


def _search(spark: SparkSession, args: Namespace) -> object:
    """Print or export the stored trips that match."""
    matches = _build_trip_search(args).apply(read_trips(spark, args.root))
    return (
        {"folder": export_trips_json(matches, args.export)} if args.export else matches
    )


def _feed_to_search(spark: SparkSession, args: Namespace) -> object:
    """Take a feed through every stage, and export the trips that match."""
    return {
        "matches": service.run_end_to_end(
            spark, args.root, _feed(spark, args), _build_trip_search(args), args.export
        ).count()
    }


def _deduplicate(spark: SparkSession, args: Namespace) -> object:
    """Remove resent events from staging."""
    kept = maintenance.deduplicate_staging(_open_warehouse(spark, args))
    return kept.selectExpr(
        "count(*) AS events_kept", "coalesce(sum(copies - 1), 0) AS events_removed"
    )


def _compact(spark: SparkSession, args: Namespace) -> object:
    """Rewrite the archive's scattered dates into few files."""
    return {
        "dates_compacted": maintenance.compact_archive(_open_warehouse(spark, args))
    }


def _repair(spark: SparkSession, args: Namespace) -> object:
    """Archive stranded events and bring the tracker into line with them."""
    return repair.repair_trip_tables(_open_warehouse(spark, args))


def _purge(spark: SparkSession, args: Namespace) -> object:
    """Delete the trips that have no staged event and no activity from a date on."""
    return retention.purge_expired_trips(_open_warehouse(spark, args), args.keep_from)


def _unused_folders(spark: SparkSession, args: Namespace) -> object:
    """List the folders and files that may be deleted while no job is running."""
    return {
        name: table.unused_folders()
        for name, table in _open_warehouse(spark, args).main_tables.items()
    }


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Follow a folder of feed files: stage them, detect complete trips, or stage, track and flush."""
    feed = read_stream(spark, args.source, schemas.FEED, args.format)
    _STREAMS[args.job](
        _open_warehouse(spark, args).create_missing(),
        feed,
        on_report=_show,
        **_get_trigger_options(args),
    ).awaitTermination()


def _loops(spark: SparkSession, args: Namespace) -> None:
    """Ingest, track and flush side by side, every 1, 5 and 30 seconds."""
    with TimedLoops(
        _open_warehouse(spark, args),
        read_stream(spark, args.source, schemas.FEED, args.format),
    ) as loops:
        loops.wait(args.seconds)


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Keep a live view up to date from a folder of event files."""
    monitor = MONITORS[args.view]
    events = read_stream(spark, args.source, monitor.source, args.format)
    monitor.start(
        _open_warehouse(spark, args), events, **_get_trigger_options(args)
    ).awaitTermination()


def _view(spark: SparkSession, args: Namespace) -> object:
    """Print or write a live view as it stands."""
    view = MONITORS[args.view].read(_open_warehouse(spark, args))
    return view.write.parquet(args.output) if args.output else view


def _query(spark: SparkSession, args: Namespace) -> object:
    """Run a job or report on a dataset folder, without changing it."""
    result = get_all_queries()[args.name](spark, args.data_dir)
    return result.write.parquet(args.output) if args.output else result


def build_parser() -> ArgumentParser:
    """The parser of all sub-commands."""
    parser = ArgumentParser(
        prog="tripwright",
        description="Ingest, archive, roll up, search and analyse ride events.",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[SparkSession, Namespace], object], *shared: ArgumentParser
    ) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=shared
        )
        added.set_defaults(run=run)
        return added

    tables, source, wanted, timing, output = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    tables.add_argument("root", help="the folder of the stored tables")
    tables.add_argument(
        "--grace-seconds",
        type=float,
        default=READER_GRACE_SECONDS,
        help="how long replaced files stay for readers",
    )
    output.add_argument(
        "--output",
        metavar="FOLDER",
        help="write Parquet to this new folder instead of printing",
    )
    source.add_argument("source", help="the file or folder to read")
    source.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "json"]
    )
    wanted.add_argument("--start-time", help="earliest start, as an ISO date or time")
    wanted.add_argument("--end-time", help="latest end, as an ISO date or time")
    wanted.add_argument(
        "--distance-eq", type=float, help="distance in whole kilometres; 0 for any"
    )
    wanted.add_argument(
        "--number-of-trips",
        type=int,
        default=DEFAULT_LIMIT,
        help="row limit; 0 for all",
    )
    timing.add_argument(
        "--trigger", help=f"an interval such as '5 seconds', or {UNTIL_DRAINED}"
    )

    contents = command(_create_tables, tables).add_mutually_exclusive_group()
    contents.add_argument(
        "--adopt", metavar="DATA_DIR", help="start from this dataset without copying it"
    )
    contents.add_argument(
        "--load-from", metavar="DATA_DIR", help="copy this dataset in"
    )
    database = command(_import_postgres, tables)
    database.add_argument("url", help="a JDBC URL")
    database.add_argument("source", help="the table's name in the database")
    database.add_argument("table", choices=[spec.name for spec in MAIN_TABLES])
    command(_ingest, tables, source).add_argument(
        "--on-invalid",
        type=ingest.OnInvalid,
        choices=list(ingest.OnInvalid),
        default=ingest.OnInvalid.REJECT_BATCH,
    )
    for run in (_ingest_lines, _stream_lines):
        command(run, tables, timing).add_argument("folder")
    command(_replay_quarantine, tables).add_argument(
        "--set",
        nargs=2,
        action="append",
        metavar=("FIELD", "SQL"),
        help="a correction, in place of the usual ones",
    )
    command(_purge, tables).add_argument("keep_from", help="an ISO date or time")
    for run in (
        _track,
        _flush,
        _rollup,
        _refresh,
        _deduplicate,
        _compact,
        _repair,
        _describe,
        _unused_folders,
    ):
        command(run, tables)
    command(_archive_silent, tables).add_argument("since", help="an ISO date or time")
    command(_cycle, tables, source)
    command(_merge_trips, tables, source)
    command(_search, tables, wanted).add_argument("--export", metavar="FOLDER")
    command(_feed_to_search, tables, source, wanted).add_argument(
        "--export", metavar="FOLDER", required=True
    )
    command(_stream, tables, source, timing).add_argument(
        "--job", choices=_STREAMS, default="flush"
    )
    command(_loops, tables, source).add_argument(
        "--seconds", type=float, help="drain and stop after this long"
    )
    command(_monitor, tables, source, timing).add_argument("view", choices=MONITORS)
    command(_view, tables, output).add_argument("view", choices=MONITORS)
    query = command(_query, output)
    query.add_argument(
        "name",
        choices=sorted(get_all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument("data_dir")
    return parser


def _show(result: object) -> None:
    if isinstance(result, DataFrame):
        for (line,) in to_json_lines(result).toLocalIterator():
            print(line)
    elif result is not None:
        print(
            json.dumps(asdict(result) if is_dataclass(result) else result), flush=True
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 2 for a bad argument or a missing table."""
    args = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("tripwright").setLevel(logging.INFO)
    try:
        _show(
            args.run(
                SparkSession.getActiveSession() or build_session(args.master), args
            )
        )
    except (ValueError, FileNotFoundError, TableNotFound) as error:
        print(f"tripwright: {error}", file=sys.stderr)
        return 2
    return 0
