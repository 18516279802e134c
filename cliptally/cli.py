"""Running statistics over clip-view events: one command per job."""

import argparse
import csv
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cliptally import schemas
from cliptally.functions.clock import utc_date_of_instant
from cliptally.jobs import (
    consolidate,
    export,
    ingest,
    keyed_store,
    publish,
    quarantine,
    replay,
    snapshot,
    summaries,
)
from cliptally.operators.packing import EVENTS_PER_MESSAGE
from cliptally.plans.catalog import QUERIES
from cliptally.plans.inputs import read_stored_totals
from cliptally.sources.events import read_events
from cliptally.sources.filesystem import Folder
from cliptally.sources.tables import read_parquet
from cliptally.sources.versioned import Version, VersionedOutput
from cliptally.streaming import daily, distinct, landing, publisher, subscriber, totals
from cliptally.streaming.runner import DEFAULT_STREAM_OPTIONS, StreamOptions

MESSAGE_STREAMS = {
    "snapshot": subscriber.follow_snapshot,
    "events": landing.follow_events,
    "keyed-events": landing.follow_keyed_events,
}
STREAMS = {
    **MESSAGE_STREAMS,
    "channel": publisher.follow_and_publish,
    "event-files": landing.follow_event_files,
    "viewable-time": totals.follow_viewable_time,
    "top-publishers": totals.follow_top_publishers,
    "country-views": totals.follow_country_views,
    "clip-estimates": totals.follow_clip_estimates,
    "unique-clips": distinct.follow_unique_clips,
    "new-clip-pairs": distinct.follow_new_clip_pairs,
    "totals-without-repeats": distinct.follow_totals_without_repeats,
    "daily-statistics": daily.follow_daily_statistics,
}
SUMMARIES = {
    "clips": summaries.ClipSummaries,
    "daily-clips": summaries.DailyClipSummaries,
    "publishers": summaries.PublisherFrequencies,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command on the session configured by `spark-submit`, or on a local session."""
    args = _build_parser().parse_args(argv)
    args.run(
        SparkSession.builder.appName(f"cliptally {args.command}").getOrCreate(), args
    )


def _validate_table_schema(
    spark: SparkSession, schema: StructType, location: str, file_format: str = "parquet"
) -> None:
    """Reject a table with no expected columns; it would read as nulls and commit an empty step."""
    table = Folder(spark, location)
    has_files = table.is_file() or table.last_name("[^_.]*") is not None
    if file_format not in ("parquet", "orc") or not has_files:
        return
    if set(schema.names).isdisjoint(spark.read.load(location, file_format).columns):
        raise SystemExit(
            f"{location} has none of the columns {', '.join(schema.names)}"
        )


def _require_latest_version(output: VersionedOutput) -> Version:
    """Return the latest version of an output, or exit if nothing has been committed."""
    version = output.latest()
    if version.number == 0:
        raise SystemExit(f"nothing has been committed at {output.root.location}")
    return version


def _read_table(spark: SparkSession, schema: StructType, location: str) -> DataFrame:
    _validate_table_schema(spark, schema, location)
    return read_parquet(spark, schema, location)


def _read_input_events(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    _validate_table_schema(spark, schemas.EVENT_SCHEMA, args.events, args.events_format)
    return read_events(spark, args.events, args.events_format)


def _write_report(df: DataFrame, location: str | None) -> None:
    """Write all rows as a Parquet table, or print them as CSV if no location is given."""
    if location:
        df.write.parquet(location)
        return
    writer = csv.writer(sys.stdout, lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())


def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a table of random events."""
    publish.write_generated_events(
        spark, args.output, args.count, args.seed, args.clip_width, args.publisher_width
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Pack a table of events into messages and add them to a channel folder."""
    publish.publish_events(
        _read_input_events(spark, args), args.channel, args.events_per_message
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming query that updates an output; 'snapshot' runs the subscriber."""
    start_stream = STREAMS[args.stream]
    stored_totals = args.stored and read_stored_totals(spark, args.stored)
    extra_args = {
        "zone": args.zone,
        "known_clips": args.known_clips,
        "key_field": args.key_field,
    }
    extra_args["stored"] = stored_totals
    kwargs = {name: value for name, value in extra_args.items() if value is not None}
    if unsupported := kwargs.keys() - inspect.signature(start_stream).parameters.keys():
        raise SystemExit(
            f"{args.stream} does not take --{min(unsupported).replace('_', '-')}"
        )
    if start_stream is not landing.follow_event_files:
        schema = (
            schemas.MESSAGE_SCHEMA
            if args.stream in MESSAGE_STREAMS
            else schemas.EVENT_SCHEMA
        )
        _validate_table_schema(spark, schema, args.source, args.source_format)
    options = StreamOptions(
        args.interval,
        args.stop_when_caught_up,
        args.source_format,
        args.files_per_update,
    )
    start_stream(
        spark, args.source, args.state, args.output, options, **kwargs
    ).awaitTermination()


def _apply_batch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a table of events into a snapshot, once per step id."""
    store = snapshot.SnapshotStore(spark, args.snapshot)
    if args.stored:
        store.add_stored_totals(read_stored_totals(spark, args.stored))
    store.add_events(_read_input_events(spark, args), args.step, args.zone)


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a message log to a snapshot day by day."""
    messages = _read_table(spark, schemas.MESSAGE_SCHEMA, args.messages)
    if args.before:
        messages = messages.filter(
            utc_date_of_instant(messages["received_at"]) < args.before
        )
    report = replay.replay_message_log(messages, args.snapshot, args.zone)
    _write_report(report.orderBy("received_date"), args.report)


def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reprocess the rejected messages of a snapshot that can be repaired."""
    store = snapshot.SnapshotStore(spark, args.snapshot)
    _require_latest_version(store)
    store.recover_rejects(args.step, args.zone)


def _merge_retired_subscribers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the latest archived document of each retired subscriber into a snapshot."""
    archived = _read_table(spark, schemas.ARCHIVED_SNAPSHOT_SCHEMA, args.archive)
    consolidate.merge_retired_subscribers(archived, args.step, args.snapshot)


def _merge_subscribers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the combined totals of the latest archived document of each subscriber."""
    archived = _read_table(spark, schemas.ARCHIVED_SNAPSHOT_SCHEMA, args.archive)
    consolidate.merge_subscriber_snapshots(archived, args.step, args.output)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a snapshot as a nested document."""
    store = snapshot.SnapshotStore(spark, args.snapshot)
    updated_at = _require_latest_version(store).notes["last_update_timestamp"]
    if args.lookups:
        export.export_lookups(
            store.parts(), args.output, updated_at, file_format=args.format
        )
    else:
        export.export_snapshot(store, args.output, updated_at, file_format=args.format)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new JSON-lines event files from a folder and quarantine malformed lines."""
    ingest.IngestedEvents(spark, args.output).add_folder(args.files)


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split an event log into valid and quarantined events."""
    event_log = _read_table(spark, schemas.EVENT_LOG_SCHEMA, args.log)
    _write_report(quarantine.validate_events(event_log, args.output), args.report)


def _classify_messages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Classify the messages in a log and quarantine the malformed ones."""
    quarantine.classify_and_quarantine_messages(
        _read_table(spark, schemas.MESSAGE_SCHEMA, args.messages), args.output
    )


def _write_keyed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write events to a new key-value store."""
    keyed_store.write_keyed_events(
        _read_input_events(spark, args), args.output, args.key_field
    )


def _upsert_keyed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert events into a key-value store, once per step id."""
    initial = None
    if args.initial and VersionedOutput(spark, args.initial).latest().number:
        initial = keyed_store.read_keyed_store(spark, args.initial)
    elif args.initial:
        initial = _read_table(spark, schemas.KEYED_EVENT_SCHEMA, args.initial)
    events = _read_input_events(spark, args)
    keyed_store.upsert_keyed_events(
        events, args.step, args.store, initial, args.key_field
    )


def _summarize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge events into stored summaries, once per step id, and report the estimates."""
    store = SUMMARIES[args.summary](spark, args.output)
    store.add(_read_input_events(spark, args), args.step)
    _write_report(store.estimates(), args.report)


def _print_status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print an output's latest version, plus the top publishers and update time for a snapshot."""
    version = _require_latest_version(VersionedOutput(spark, args.output))
    version_info = {"version": version.number, "step": version.step}
    print(json.dumps(version_info | version.settings | version.notes))


def _list_superseded_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the data folders of an output that its latest versions no longer reference."""
    for folder in VersionedOutput(spark, args.output).superseded_folders(args.keep):
        print(folder)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a folder containing the standard tables."""
    _write_report(QUERIES[args.name](spark, args.tables), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cliptally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    choices = {
        "stream": list(STREAMS),
        "summary": list(SUMMARIES),
        "name": sorted(QUERIES),
    }
    zone_help = "time zone whose clocks tell day from night (default: UTC)"
    stored_help = "folder with the four stored_* tables to start from"
    report_help = "write the result here as Parquet instead of printing it"
    key_help = "event field that is the key (default: that of the store, or event_id)"

    def add_command(name: str, handler: Callable, *positionals: str) -> Callable:
        """Register a subcommand and return its `add_argument` method."""
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            allowed = choices.get(positional)
            help_text = allowed and ", ".join(allowed)
            subparser.add_argument(
                positional, choices=allowed, metavar=positional, help=help_text
            )
        if "events" in positionals:
            formats = ["parquet", "orc", "json"]
            subparser.add_argument(
                "--events-format", default="parquet", choices=formats
            )
        return subparser.add_argument

    add_option = add_command("generate", _generate, "output")
    add_option("--count", type=int, required=True)
    add_option("--seed", type=int, default=0)
    add_option("--clip-width", type=int, default=4)
    add_option("--publisher-width", type=int, default=2)

    add_option = add_command("publish", _publish, "events", "channel")
    add_option("--events-per-message", type=int, default=EVENTS_PER_MESSAGE)

    add_option = add_command(
        "follow", _run_stream, "stream", "source", "state", "output"
    )
    add_option(
        "--interval",
        type=float,
        default=DEFAULT_STREAM_OPTIONS.interval_seconds,
        help="seconds per update",
    )
    add_option("--stop-when-caught-up", action="store_true")
    add_option(
        "--source-format",
        default=DEFAULT_STREAM_OPTIONS.source_format,
        help="'text' for a channel folder",
    )
    add_option("--files-per-update", type=int)
    add_option("--zone", help=zone_help)
    add_option("--stored", help=stored_help)
    add_option(
        "--known-clips", help="table of clip lists that are not to be announced as new"
    )
    add_option("--key-field", choices=schemas.EVENT_FIELDS, help=key_help)

    add_option = add_command("apply-batch", _apply_batch, "events", "step", "snapshot")
    add_option("--zone", default="UTC", help=zone_help)
    add_option("--stored", help=stored_help)

    add_option = add_command("replay", _replay, "messages", "snapshot")
    add_option("--zone", default="UTC", help=zone_help)
    add_option(
        "--before",
        type=date.fromisoformat,
        help="first UTC date that is not complete yet",
    )
    add_option("--report", help=report_help)

    add_option = add_command("recover", _recover, "step", "snapshot")
    add_option("--zone", default="UTC", help=zone_help)

    add_command("take-over", _merge_retired_subscribers, "archive", "step", "snapshot")
    add_command("merge-subscribers", _merge_subscribers, "archive", "step", "output")

    add_option = add_command("export", _export, "snapshot", "output")
    add_option("--lookups", action="store_true", help="write mappings instead of lists")
    add_option("--format", default="parquet", choices=list(export.WRITERS))

    add_command("ingest", _ingest, "files", "output")
    add_command("screen", _classify_messages, "messages", "output")

    add_option = add_command("validate", _validate, "log", "output")
    add_option("--report", help=report_help)

    add_option = add_command("write-keyed", _write_keyed, "events", "output")
    add_option("--key-field", default="event_id", choices=schemas.EVENT_FIELDS)

    add_option = add_command("upsert-keyed", _upsert_keyed, "events", "step", "store")
    add_option(
        "--initial", help="key-value table to start from while the store is empty"
    )
    add_option("--key-field", choices=schemas.EVENT_FIELDS, help=key_help)

    add_option = add_command(
        "summarize", _summarize, "summary", "events", "step", "output"
    )
    add_option("--report", help=report_help)

    add_command("status", _print_status, "output")

    add_option = add_command("superseded", _list_superseded_folders, "output")
    add_option(
        "--keep",
        type=int,
        required=True,
        help="number of versions that must stay readable",
    )

    add_option = add_command("query", _query, "name", "tables")
    add_option("--output", help=report_help)
    return parser
