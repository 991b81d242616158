"""Find threats in HTTP logs and keep a block list of their sources."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from threatlens import defaults, schemas
from threatlens.blocklist import active, exports
from threatlens.blocklist.store import BlockStore
from threatlens.ingest.decode import with_event_time
from threatlens.ingest.publish import publish_events
from threatlens.ingest.quarantine import EventTable
from threatlens.learning.training import retrain_on_logs, train_threat_model
from threatlens.plans.catalog import JOBS
from threatlens.session import build_session
from threatlens.sources.commits import CommitFolder
from threatlens.sources.models import load_forest
from threatlens.sources.tables import read_parquet
from threatlens.sources.topics import FolderTopic, KafkaTopic, Topic
from threatlens.streaming.monitor import MonitorSettings, run_monitor
from threatlens.streaming.runner import Run, await_queries
from threatlens.streaming.watchers import MONITORS, start_monitor
from threatlens.traffic.windows import WindowStatsTable

EXPORTS = {
    "ips": exports.export_blocked_ips,
    "blocks": exports.export_blocks,
    "networks": exports.export_networks,
    "documents": exports.export_snapshot,
    "filter": exports.export_block_filter,
}

Arguments = argparse.Namespace


def publish(spark: SparkSession, args: Arguments) -> None:
    """Send archived log events to the raw log topic."""
    publish_events(read_parquet(spark, args.logs, schemas.ARCHIVE_FIELDS), _topic(args))


def train(spark: SparkSession, args: Arguments) -> None:
    """Train the threat forest, report its hold-out accuracy and save it."""
    if args.logs:
        retrain_on_logs(
            read_parquet(spark, args.logs, schemas.ARCHIVE_FIELDS),
            args.model,
            args.max_rows,
        )
    else:
        train_threat_model(
            read_parquet(spark, args.samples, schemas.SAMPLE_FIELDS),
            args.model,
            max_rows=args.max_rows,
        )


def monitor(spark: SparkSession, args: Arguments) -> None:
    """Keep window statistics and block threats on the raw log topic."""
    settings = MonitorSettings(
        topic=_create_source_topic(args),
        model_location=args.model,
        model_name=args.model_name,
        store_location=args.store,
        stats_location=args.stats,
        audit_location=args.audit,
        run=_run(args),
        threshold=args.threshold,
        ttl_seconds=args.ttl,
        wall_clock=args.clock == "wall",
        forget_expired=not args.keep_expired,
    )
    run_monitor(spark, settings)


def watch(spark: SparkSession, args: Arguments) -> None:
    """Run one of the other streaming jobs on the raw log topic."""
    forest = load_forest(spark, args.model, args.model_name) if args.model else None
    messages = _create_source_topic(args).subscribe(spark, args.checkpoint)
    await_queries(*start_monitor(args.watcher, messages, args.to, _run(args), forest))


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Merge a load of archived events into the table of event-time window statistics."""
    events = with_event_time(read_parquet(spark, args.logs, schemas.ARCHIVE_FIELDS))
    WindowStatsTable(spark, args.table).merge(events, args.load)


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Load captured messages into an event table, and quarantine the invalid ones."""
    EventTable(spark, args.table).ingest(
        read_parquet(spark, args.messages, schemas.MESSAGE_FIELDS)
    )


def threats(spark: SparkSession, args: Arguments) -> None:
    """List the records of the active threats."""
    _write_or_show(
        active.active_threats(_load_active_entries(spark, args, missing_ok=True)), args
    )


def board(spark: SparkSession, args: Arguments) -> None:
    """Show the active threats, newest first."""
    _write_or_show(
        active.threat_board(_load_active_entries(spark, args), args.zone).orderBy(
            "board_rank"
        ),
        args,
    )


def export(spark: SparkSession, args: Arguments) -> None:
    """Export the block list, and print the folder that holds the new version."""
    EXPORTS[args.form](_load_active_entries(spark, args), args.to)
    folder = CommitFolder(spark, args.to)
    print(folder.path(folder.latest()))


def prune(spark: SparkSession, args: Arguments) -> None:
    """Compact a stopped monitor's block store to its unexpired entries, and print the folders it no longer needs."""
    store = BlockStore(spark, args.store)
    store.drop_expired(args.at)
    for commit in store.superseded_commits():
        print(store.folder.path(commit))


def run(spark: SparkSession, args: Arguments) -> None:
    """Run one of the ready-made jobs on a data folder."""
    _write_or_show(JOBS[args.job](spark, args.data), args)


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per action above."""
    parser = argparse.ArgumentParser(prog="threatlens", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, *option_sets: Callable, **extra: object
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__, **extra
        )
        options.set_defaults(action=action)
        for add_options in option_sets:
            add_options(options)
        return options

    options = command(publish, _topic_options)
    options.add_argument("--logs", required=True, help="Parquet table of log events")

    options = command(train)
    options.add_argument("--model", required=True, help="where to save the model")
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument("--samples", help="Parquet table of labelled feature rows")
    source.add_argument("--logs", help="Parquet table of labelled log events")
    options.add_argument(
        "--max-rows",
        type=int,
        default=defaults.MAX_TRAINING_ROWS,
        help="most rows to fit to",
    )

    options = command(monitor, _topic_options, _stream_options, _store_options)
    _add_model_options(options, required=True)
    options.add_argument(
        "--stats", help="write window statistics here, not to the console"
    )
    options.add_argument("--audit", help="write an audit line per threat here")
    options.add_argument(
        "--threshold",
        type=float,
        default=defaults.THREAT_THRESHOLD,
        help="block above this score",
    )
    options.add_argument(
        "--clock",
        choices=("wall", "broker"),
        default="wall",
        help="what windows and blocks go by",
    )
    options.add_argument(
        "--keep-expired", action="store_true", help="keep past offenders in the store"
    )

    options = command(watch, _topic_options, _stream_options)
    _add_model_options(options, required=False)
    options.add_argument("watcher", choices=MONITORS)
    options.add_argument("--to", required=True, help="location of the output")

    options = command(backfill)
    options.add_argument(
        "--logs", required=True, help="Parquet table of the load's events"
    )
    options.add_argument(
        "--load", required=True, help="the load's name; a name seen before is ignored"
    )
    options.add_argument("--table", required=True, help="location of the statistics")

    options = command(ingest)
    options.add_argument(
        "--messages", required=True, help="Parquet capture of the topic"
    )
    options.add_argument("--table", required=True, help="location of the event table")

    command(threats, _store_options, _moment_options, _result_options)

    options = command(board, _store_options, _moment_options, _result_options)
    options.add_argument("--zone", default="UTC", help="the viewer's time zone")

    options = command(export, _store_options, _moment_options)
    options.add_argument("form", choices=EXPORTS)
    options.add_argument("--to", required=True, help="location of the export")

    command(prune, _store_options, _moment_options)

    jobs = "\n".join(
        f"  {name:28}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    options = command(
        run,
        _result_options,
        epilog=f"jobs:\n{jobs}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    options.add_argument("job", choices=JOBS, metavar="job")
    options.add_argument("--data", required=True, help="folder of the input tables")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command line, in the given session or a new one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("threatlens").setLevel(logging.INFO)
    args.action(spark or build_session(), args)


def _topic_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--broker",
        default=os.environ.get("KAFKA_BROKER", defaults.BROKER),
        help="Kafka host:port",
    )
    options.add_argument("--topic", default=defaults.LOG_TOPIC, help="Kafka topic")
    options.add_argument(
        "--folder", help="use this folder of message files in place of a broker"
    )


def _stream_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--checkpoint", required=True, help="where to save progress, and to resume from"
    )
    options.add_argument(
        "--interval", type=int, default=2, help="least seconds between micro-batches"
    )
    options.add_argument(
        "--batch-size",
        type=int,
        help="most messages, or files of a folder, per micro-batch",
    )
    options.add_argument(
        "--partitions",
        type=int,
        help="state partitions of a new checkpoint; default is one per core",
    )
    options.add_argument(
        "--start",
        choices=("earliest", "latest"),
        help="default is latest on Kafka, else earliest",
    )
    options.add_argument(
        "--once", action="store_true", help="stop when the available input is done"
    )


def _add_model_options(options: argparse.ArgumentParser, required: bool) -> None:
    options.add_argument(
        "--model",
        required=required,
        help="a trained model, or a Parquet table of tree nodes",
    )
    options.add_argument(
        "--model-name", help="which of the models or versions there to use"
    )


def _store_options(options: argparse.ArgumentParser) -> None:
    options.add_argument("--store", required=True, help="location of the block store")
    lifetime = "seconds that a new block lasts, and any in a plain write log; a store knows its own"
    options.add_argument(
        "--ttl", type=int, default=defaults.BLOCK_TTL_SECONDS, help=lifetime
    )


def _moment_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--at",
        type=_instant,
        default=datetime.now(timezone.utc),
        help="ISO time; default is now",
    )


def _result_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--output",
        help="write all rows as Parquet to this new folder instead of showing some",
    )
    options.add_argument("--rows", type=int, default=50, help="how many rows to show")


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)


def _topic(args: Arguments) -> Topic:
    return (
        FolderTopic(args.folder) if args.folder else KafkaTopic(args.broker, args.topic)
    )


def _create_source_topic(args: Arguments) -> Topic:
    if args.folder:
        return FolderTopic(
            args.folder, args.batch_size, start_at_end=args.start == "latest"
        )
    return KafkaTopic(args.broker, args.topic, args.start or "latest", args.batch_size)


def _run(args: Arguments) -> Run:
    return Run(
        args.checkpoint,
        follow=not args.once,
        interval_seconds=args.interval,
        partitions=args.partitions,
    )


def _load_active_entries(
    spark: SparkSession, args: Arguments, missing_ok: bool = False
) -> DataFrame:
    return active.read_active_entries(spark, args.store, args.at, args.ttl, missing_ok)


def _write_or_show(rows: DataFrame, args: Arguments) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.rows, truncate=False)
