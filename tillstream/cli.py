"""The command line: run and manage the streaming jobs, publish records, and run any plan over stored tables."""

import argparse
import inspect
import signal
import sys
from collections.abc import Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from tillstream.functions.lines import SINK_KINDS
from tillstream.plans.catalog import PLANS
from tillstream.plans.replaying import build_replay_config
from tillstream.rules import (
    CHECKPOINT_INTERVAL_MS,
    DEFAULT_WINDOWS,
    INACTIVITY_TIMEOUT_MS,
    WindowRule,
)
from tillstream.schemas import RECORDS
from tillstream.session import build_session
from tillstream.sinks.tables import save_table
from tillstream.sources.kafka import DEFAULT_TOPIC, KafkaTopic
from tillstream.sources.log_files import read_log_files
from tillstream.sources.replay import Replay
from tillstream.sources.topics import (
    DEFAULT_PARTITIONS,
    FolderTopic,
    TableTopic,
    WritableTopic,
)
from tillstream.storage import Folder
from tillstream.streaming.board import JobBoard
from tillstream.streaming.config import JobConfig
from tillstream.streaming.manager import JOB_TYPES, JobManager
from tillstream.streaming.publish import PublishJob


def _create_topic(spark: SparkSession, args: argparse.Namespace) -> WritableTopic:
    if args.brokers:
        options = dict(option.split("=", 1) for option in args.kafka_option)
        return KafkaTopic(
            spark, args.brokers, args.topic or DEFAULT_TOPIC, args.partitions, options
        )
    folder = Folder(spark, args.topic or f"{args.home}/topic")
    return FolderTopic(folder, partitions=args.partitions or DEFAULT_PARTITIONS)


def _create_job_manager(
    spark: SparkSession, args: argparse.Namespace, **rules
) -> JobManager:
    checkpoints = Folder(spark, args.checkpoints or f"{args.home}/checkpoints")
    return JobManager(
        JobConfig(
            _create_topic(spark, args),
            Folder(spark, f"{args.home}/output"),
            checkpoints,
            **rules,
        )
    )


def _create_job_board(spark: SparkSession, args: argparse.Namespace) -> JobBoard:
    return JobBoard(Folder(spark, f"{args.home}/running"))


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Encode a Parquet table of records and publish it to the topic, in slices of its arrival order."""
    with (
        Replay(TableTopic(spark, args.records.rstrip("/"), RECORDS)) as replay,
        PublishJob(
            build_replay_config(replay, None), _create_topic(spark, args)
        ) as publisher,
    ):
        replay.play(publisher)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run streaming jobs, each from its checkpoint, until they are stopped."""
    rules = {
        "windows": WindowRule(args.window_ms, args.delay_ms, args.allowed_ms),
        "timeout_ms": args.timeout_ms,
        "partition_lag_ms": args.partition_lag_ms,
        "trigger_ms": None if args.once else args.trigger_ms,
        "echo": not args.quiet,
        "strict": args.strict,
        "state_partitions": args.state_partitions,
    }
    board = _create_job_board(spark, args)
    for name in args.jobs:
        board.await_vacancy(name)
    with _create_job_manager(spark, args, **rules) as jobs:
        if args.from_savepoint:
            for name in args.jobs:
                jobs.restore(name, Folder(spark, args.from_savepoint))
        board.supervise([jobs.start(name) for name in args.jobs])


def _list(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the jobs, running or stopped, with the checkpoints that they keep and the time of the last."""
    for job in _create_job_manager(spark, args).known():
        status = (
            "running"
            if _create_job_board(spark, args).is_running(job.name)
            else "stopped"
        )
        kept = job.checkpoint.batch_ids()
        if kept:
            status += f", batches {kept[0]} to {kept[-1]}, last at {job.checkpoint.committed_at(kept[-1])}"
        print(f"{job.name}: {status}")


def _stop(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ask the process that runs a job to stop that job."""
    _create_job_board(spark, args).request_stop(args.job)


def _savepoint(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the state and read position of a running or stopped job under a name."""
    print(
        _create_job_manager(spark, args)
        .save(args.job, Folder(spark, f"{args.home}/savepoints"), args.name)
        .path
    )


def _state(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show what a checkpoint of a job holds."""
    snapshot = _create_job_manager(spark, args).job(args.job).snapshot(args.batch)
    print(snapshot.progress)
    for name, table in snapshot.state.items():
        print(f"{name}: {table.count()} rows")
        table.show(args.show, truncate=False)


def _collect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the lines of a text log to a Parquet table, from which the plans for old logs read them."""
    read_log_files(Folder(spark, args.log), args.sink, args.run_id).write.parquet(
        args.table, mode="append"
    )


def _plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a plan over a folder of stored tables."""
    plan = PLANS[args.name]
    writes = "output" in inspect.signature(plan).parameters
    result = plan(spark, args.data, args.output) if writes else plan(spark, args.data)
    if args.output:
        result = save_table(result, Folder(spark, args.output), "result")
    result.show(args.show, truncate=False)


def _format_doc_summaries(documented: dict[str, object]) -> str:
    return "\n".join(
        f"{name}\n    {inspect.getdoc(thing).splitlines()[0]}"
        for name, thing in documented.items()
    )


def _build_location_parser() -> argparse.ArgumentParser:
    """The arguments that say where jobs read, write and keep their checkpoints."""
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--home",
        required=True,
        help="shared folder for output, checkpoints and savepoints",
    )
    parser.add_argument(
        "--checkpoints", help="another folder for the checkpoints than HOME/checkpoints"
    )
    parser.add_argument(
        "--brokers", help="Kafka brokers; without them a folder stands in for the topic"
    )
    parser.add_argument(
        "--kafka-option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="for the connector",
    )
    parser.add_argument(
        "--topic",
        help=f"Kafka topic (default {DEFAULT_TOPIC}) or folder (default HOME/topic)",
    )
    parser.add_argument(
        "--partitions", type=int, help="the topic's number of partitions"
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillstream", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    locations = _build_location_parser()
    showing = argparse.ArgumentParser(add_help=False)
    showing.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default %(default)s)",
    )

    def command(
        action, *parents: argparse.ArgumentParser, epilog: str | None = None
    ) -> argparse.ArgumentParser:
        texts = {
            "help": action.__doc__,
            "description": action.__doc__,
            "epilog": epilog,
        }
        added = commands.add_parser(
            action.__name__.lstrip("_"),
            parents=parents,
            formatter_class=argparse.RawDescriptionHelpFormatter,
            **texts,
        )
        added.set_defaults(action=action)
        return added

    command(_publish, locations).add_argument("records", help="Parquet file or folder")

    run = command(_run, locations, epilog=_format_doc_summaries(JOB_TYPES))
    run.add_argument("jobs", nargs="+", choices=JOB_TYPES, metavar="JOB")
    run.add_argument(
        "--once", action="store_true", help="stop when the input so far is done"
    )
    run.add_argument(
        "--quiet",
        action="store_true",
        help="do not echo the lines to the executors' consoles",
    )
    run.add_argument(
        "--strict",
        action="store_true",
        help="fail at an invalid message instead of quarantining it",
    )
    run.add_argument(
        "--from-savepoint",
        metavar="FOLDER",
        help="begin at a savepoint; needs new --checkpoints",
    )
    run.add_argument(
        "--state-partitions",
        type=int,
        metavar="N",
        help="for a new checkpoint: partitions of its state",
    )
    for option, default, meaning in (
        ("--trigger-ms", CHECKPOINT_INTERVAL_MS, "time between checkpoints"),
        ("--window-ms", DEFAULT_WINDOWS.size_ms, "size of a window"),
        ("--delay-ms", DEFAULT_WINDOWS.delay_ms, "how far the watermark trails"),
        ("--allowed-ms", DEFAULT_WINDOWS.allowed_ms, "allowed lateness"),
        ("--timeout-ms", INACTIVITY_TIMEOUT_MS, "silence that raises an alert"),
        (
            "--partition-lag-ms",
            0,
            "how long alerts wait for a topic partition that is read behind the others",
        ),
    ):
        run.add_argument(
            option,
            type=int,
            default=default,
            metavar="MS",
            help=f"{meaning} (default %(default)s)",
        )

    command(_list, locations)
    command(_stop, locations).add_argument("job", choices=JOB_TYPES, metavar="JOB")

    savepoint = command(_savepoint, locations)
    savepoint.add_argument("job", choices=JOB_TYPES, metavar="JOB")
    savepoint.add_argument("name")

    state = command(_state, locations, showing)
    state.add_argument("job", choices=JOB_TYPES, metavar="JOB")
    state.add_argument("--batch", type=int, help="an earlier checkpoint than the last")

    collect = command(_collect)
    collect.add_argument("sink", choices=SINK_KINDS, help="the kind of log")
    collect.add_argument("log", help="the folder that holds its hourly folders")
    collect.add_argument(
        "table", help="usually sink_lines.parquet in the folder of the stored tables"
    )
    collect.add_argument(
        "--run-id", type=int, default=0, help="tells the logs of different runs apart"
    )

    plan = command(_plan, showing, epilog=_format_doc_summaries(PLANS))
    plan.add_argument("name", choices=PLANS, metavar="PLAN")
    plan.add_argument("--data", required=True, help="folder of the stored tables")
    plan.add_argument(
        "--output", help="folder for what the plan writes and for its result"
    )
    return parser


def execute(spark: SparkSession, argv: Sequence[str]) -> None:
    """Run one command on an existing session."""
    args = _build_parser().parse_args(argv)
    args.action(spark, args)


def main() -> None:
    """Run the command of this process. A mistake in its use, or a failed job, ends it with a message."""
    args = _build_parser().parse_args()
    spark = build_session()
    spark.sparkContext.setLogLevel("ERROR")
    # Leaving through an exception lets the running jobs stop cleanly.
    for number in (signal.SIGINT, signal.SIGTERM):
        signal.signal(number, lambda received, _: sys.exit(128 + received))
    try:
        args.action(spark, args)
    except (ValueError, FileExistsError, StreamingQueryException) as error:
        sys.exit(f"tillstream: {error}")
