"""CLI to run jobs, publish samples, run and maintain the ingest service, and refresh the dashboard."""

import argparse
import inspect
import itertools
import logging
import os
import textwrap
import time
import typing
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from sondeline import schemas
from sondeline.dashboard import DashboardStore
from sondeline.operators import codec, quality
from sondeline.operators.selection import (
    DEFAULT_RANGE_MINUTES,
    Selection,
    with_position_id,
)
from sondeline.plans.registry import Job, all_jobs
from sondeline.session import get_cluster_session, run_in_parallel, get_local_session
from sondeline.sources.database import Database, readings_table, windows_table
from sondeline.sources.topic import FolderTopic, KafkaTopic
from sondeline.streaming import ingest
from sondeline.streaming.control import StreamSettings

_LOG = logging.getLogger(__name__)

# The dashboard exits after this many consecutive failed refreshes.
_MAX_CONSECUTIVE_FAILURES = 100


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.command(options)


def seconds(text: str) -> timedelta:
    """Parse a duration given in seconds."""
    return timedelta(seconds=float(text))


def assignment(text: str) -> tuple[str, str]:
    """Parse ``name=value`` into a ``(name, value)`` pair."""
    name, value = text.split("=", 1)
    return name, value


_PARSERS_BY_TYPE = {
    datetime: datetime.fromisoformat,
    timedelta: seconds,
    int: int,
    float: float,
    str: str,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sondeline", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    topic_args = argparse.ArgumentParser(add_help=False)
    topic_args.add_argument(
        "--topic",
        required=True,
        help="a Kafka topic or, without --servers, a topic folder",
    )
    topic_args.add_argument("--servers", help="Kafka bootstrap servers")
    topic_args.add_argument(
        "--option",
        type=assignment,
        action="append",
        default=[],
        help="a Kafka connector option",
    )
    store_args = argparse.ArgumentParser(add_help=False)
    store_args.add_argument(
        "--store", required=True, help="the folder of the service's tables"
    )

    def add_duration(
        subparser: argparse.ArgumentParser,
        name: str,
        default: timedelta | None,
        help_text: str,
    ) -> None:
        subparser.add_argument(
            name, type=seconds, default=default, metavar="SECONDS", help=help_text
        )

    add_command("list", _list_jobs).add_argument(
        "job", nargs="?", choices=sorted(all_jobs()), metavar="job"
    )

    run_cmd = add_command("run", _run)
    run_cmd.add_argument("job", choices=sorted(all_jobs()), metavar="job")
    run_cmd.add_argument("data_dir")
    run_cmd.add_argument("parameters", type=assignment, nargs="*", metavar="name=value")
    run_cmd.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )

    add_command("publish", _publish, topic_args).add_argument(
        "samples", help="a Parquet table of device samples"
    )

    add_command("init", _init_tables, store_args)
    add_command("compact", _compact_tables, store_args)

    ingest_cmd = add_command("ingest", _run_ingest, topic_args, store_args)
    ingest_cmd.add_argument(
        "--checkpoint", required=True, help="a shared folder for the streams' progress"
    )
    ingest_cmd.add_argument(
        "--start",
        choices=["latest", "earliest"],
        default="latest",
        help="on the first run",
    )
    ingest_cmd.add_argument(
        "--once", action="store_true", help="process what has arrived and end"
    )
    add_duration(
        ingest_cmd, "--every", timedelta(0), "the least time from one batch to the next"
    )
    add_duration(
        ingest_cmd,
        "--lateness",
        ingest.LATENESS,
        "how long a window waits for late readings",
    )
    add_duration(
        ingest_cmd,
        "--max-lead",
        None,
        "keep readings dated this far after their arrival out of the windows",
    )

    dashboard_cmd = add_command("dashboard", _run_dashboard, store_args)
    dashboard_cmd.add_argument(
        "--board", required=True, help="the folder in which the panels are published"
    )
    dashboard_cmd.add_argument(
        "--minutes",
        type=int,
        default=DEFAULT_RANGE_MINUTES,
        help="the length of the range",
    )
    dashboard_cmd.add_argument("--sensor", type=int, help="by default all sensors")
    dashboard_cmd.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="by default the time of each refresh",
    )
    dashboard_cmd.add_argument("--refreshes", type=int, help="end after this many")
    add_duration(
        dashboard_cmd,
        "--every",
        timedelta(seconds=2),
        "the pause between two refreshes",
    )
    return parser


def _list_jobs(options: argparse.Namespace) -> None:
    """List the jobs with their parameters, or describe one of them in full."""
    for name, job in sorted(all_jobs().items()):
        if options.job in (None, name):
            description = (
                inspect.getdoc(job)
                if options.job
                else inspect.getdoc(job).splitlines()[0]
            )
            print(
                f"{name}({', '.join(_get_parameter_parsers(job))})\n{textwrap.indent(description, '    ')}"
            )


def _run(options: argparse.Namespace) -> None:
    """Run a job on a data directory. Timestamps use ISO 8601 and durations are in seconds."""
    job = all_jobs()[options.job]
    parsers = _get_parameter_parsers(job)
    if unknown := [name for name, _ in options.parameters if name not in parsers]:
        raise SystemExit(
            f"{options.job} takes {', '.join(parsers) or 'no parameters'}, not {', '.join(unknown)}"
        )
    result = job(
        _get_spark_session(),
        options.data_dir,
        **{name: parsers[name](text) for name, text in options.parameters},
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=False)


def _publish(options: argparse.Namespace) -> None:
    """Clean device samples and publish them to a topic."""
    spark = _get_spark_session()
    samples = spark.read.schema(schemas.READING).parquet(options.samples)
    _build_topic(spark, options).publish(codec.encode(quality.clean_samples(samples)))


def _init_tables(options: argparse.Namespace) -> None:
    """Initialize the tables while the service is stopped: truncate readings, keeping windows and checkpoints."""
    ingest.set_up(_build_ingest_tables(_get_spark_session(), options))


def _compact_tables(options: argparse.Namespace) -> None:
    """Compact the Parquet tables while the service is stopped, and print obsolete directories that can be deleted."""
    tables = ingest.parquet_tables(_get_spark_session(), options.store)
    for table in (tables.readings, tables.windows, tables.quarantine):
        table.compact()
        for path in table.leftovers():
            print(path)


def _run_ingest(options: argparse.Namespace) -> None:
    """Stream a topic into the readings and windows tables."""
    spark = _get_spark_session()
    messages = _build_topic(spark, options).subscribe(
        options.start, bookmark=f"{options.checkpoint}/bookmark"
    )
    settings = StreamSettings(
        options.checkpoint, None if options.once else options.every
    )
    rules = ingest.WindowRules(lateness=options.lateness, max_lead=options.max_lead)
    ingest.run_service(messages, _build_ingest_tables(spark, options), settings, rules)


def _run_dashboard(options: argparse.Namespace) -> None:
    """Periodically refresh the live and trend views from the ingest tables."""
    spark = _get_spark_session()
    tables = _build_ingest_tables(spark, options)
    dashboard = DashboardStore(spark, options.board)

    def refresh() -> None:
        selection = Selection(
            options.as_of or datetime.now(UTC), options.minutes, options.sensor
        )
        run_in_parallel(
            spark,
            lambda: dashboard.refresh_sensors(tables.readings),
            lambda: dashboard.refresh_live(
                with_position_id(tables.readings.read_since(selection.cutoff)),
                selection,
            ),
            lambda: dashboard.refresh_trends(
                tables.windows.read_since(selection.cutoff), selection
            ),
        )

    _run_refresh_loop(refresh, options.every, options.refreshes)


def _run_refresh_loop(
    refresh: Callable[[], None], delay: timedelta, max_refreshes: int | None
) -> None:
    """Refresh ``max_refreshes`` times, or forever if None. Transient storage errors only leave the dashboard stale."""
    consecutive_failures = 0
    for attempt in itertools.islice(itertools.count(1), max_refreshes):
        try:
            refresh()
            consecutive_failures = 0
        except (Py4JJavaError, PySparkException):
            consecutive_failures += 1
            if (
                consecutive_failures == _MAX_CONSECUTIVE_FAILURES
                or attempt == max_refreshes
            ):
                raise
            _LOG.exception(
                "Refresh %d failed; the board keeps its last panels", attempt
            )
        if attempt != max_refreshes:
            time.sleep(delay.total_seconds())


def _get_parameter_parsers(job: Job) -> dict[str, Callable[[str], object]]:
    """Map each optional job parameter that can be passed as a string to its parser."""
    return {
        name: _PARSERS_BY_TYPE[parameter_type]
        for name, parameter in inspect.signature(job).parameters.items()
        for parameter_type in typing.get_args(parameter.annotation)
        or [parameter.annotation]
        if parameter.default is not parameter.empty
        and parameter_type in _PARSERS_BY_TYPE
    }


def _get_spark_session() -> SparkSession:
    """Return the active session, or create a cluster session under ``spark-submit`` and a local one otherwise."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    return (
        get_cluster_session()
        if is_spark_submit
        else get_local_session(os.cpu_count() or 1)
    )


def _build_topic(
    spark: SparkSession, options: argparse.Namespace
) -> KafkaTopic | FolderTopic:
    if options.servers:
        return KafkaTopic(spark, options.servers, options.topic, dict(options.option))
    return FolderTopic(spark, options.topic)


def _build_ingest_tables(
    spark: SparkSession, options: argparse.Namespace
) -> ingest.IngestTables:
    """Return the ingest tables, using the session's database if configured. The quarantine is always Parquet."""
    tables = ingest.parquet_tables(spark, options.store)
    if database := Database.from_settings(spark):
        return replace(
            tables, readings=readings_table(database), windows=windows_table(database)
        )
    return tables
