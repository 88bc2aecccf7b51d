"""Command line. Cluster settings come from ``spark-submit`` or from ``--conf``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from cardsieve.plans import live, operations
from cardsieve.plans.registry import get_all_jobs
from cardsieve.policy import Policy
from cardsieve.session import build_session
from cardsieve.sources import feeds, topic
from cardsieve.sources.inputs import Inputs
from cardsieve.storage.warehouse import Warehouse
from cardsieve.streaming import monitors, patterns
from cardsieve.streaming.deduplication import Deduplication
from cardsieve.streaming.ingestion import DumpIngestion
from cardsieve.streaming.job import LIVE_TRIGGER_INTERVAL, StreamJob
from cardsieve.streaming.screening import Screening

_MONITORS = {
    watcher.name: watcher
    for watcher in (
        Deduplication,
        monitors.ArrivalLag,
        monitors.HeavyHitters,
        monitors.Preview,
        patterns.CardSessions,
        patterns.ProbeThenSpend,
        patterns.VelocityAlerts,
    )
}
# These check messages against the published lookup and the gazetteer.
_INTEGRITY_MONITORS = {
    watcher.name: watcher for watcher in (monitors.BatchCounts, monitors.RecordNumbers)
}


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return build_session(
        f"cardsieve {arguments.command}",
        dict(pair.split("=", 1) for pair in arguments.conf),
    )


def _output_result(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.result:
        result.write.parquet(arguments.result)
    else:
        result.show(truncate=40)


def _list(_: argparse.Namespace) -> None:
    for name, job in get_all_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _describe(arguments: argparse.Namespace) -> None:
    print(inspect.getdoc(get_all_jobs()[arguments.job]))


def _run(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments)
    job = get_all_jobs()[arguments.job]
    uses_tables = "output_dir" in inspect.signature(job).parameters
    _output_result(
        job(
            spark,
            arguments.data,
            **({"output_dir": arguments.warehouse} if uses_tables else {}),
        ),
        arguments,
    )


def _read_topic(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    if arguments.kafka:
        return topic.read_kafka(
            spark, *arguments.kafka, max_per_batch=arguments.max_per_batch
        )
    return topic.read_folder(
        spark, arguments.folder, max_per_batch=arguments.max_per_batch
    )


def _build_policy(arguments: argparse.Namespace) -> Policy:
    return Policy(
        **{field.name: getattr(arguments, field.name) for field in fields(Policy)}
    )


def _create_stop_event(arguments: argparse.Namespace) -> Event:
    stop = Event()
    if arguments.once:
        stop.set()
    return stop


def _run_streaming_job(
    job: StreamJob,
    stream: DataFrame,
    arguments: argparse.Namespace,
    interval: str = LIVE_TRIGGER_INTERVAL,
) -> None:
    if arguments.once:
        with job.running(stream) as query:
            query.processAllAvailable()
    else:
        job.start(stream, interval).awaitTermination()


def _screen(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments)
    inputs = Inputs(spark, arguments.data)
    screener = Screening(
        Warehouse(spark, arguments.warehouse),
        inputs.postcodes(),
        _build_policy(arguments),
    )
    live.screen(
        inputs,
        screener,
        _read_topic(spark, arguments),
        arguments.refresh_seconds,
        _create_stop_event(arguments),
    )


def _operate(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments)
    inputs = Inputs(spark, arguments.data)
    warehouse = Warehouse(spark, arguments.warehouse)

    def lines(feed: feeds.Feed) -> DataFrame:
        return feeds.read_lines(spark.read, getattr(arguments, feed.name), feed)

    screener = operations.build_screening_pipeline(
        inputs, warehouse, lines, _build_policy(arguments)
    )
    live.screen(
        inputs,
        screener,
        _read_topic(spark, arguments),
        stop=_create_stop_event(arguments),
    )


def _watch(arguments: argparse.Namespace) -> None:
    if arguments.watcher in _INTEGRITY_MONITORS and not arguments.data:
        raise SystemExit(f"{arguments.watcher} needs --data, for the gazetteer")
    spark = _create_session(arguments)
    warehouse = Warehouse(spark, arguments.warehouse)
    if arguments.watcher in _INTEGRITY_MONITORS:
        watcher = _INTEGRITY_MONITORS[arguments.watcher](
            warehouse, Inputs(spark, arguments.data).postcodes()
        )
    else:
        watcher = _MONITORS[arguments.watcher](warehouse)
    _run_streaming_job(
        watcher, _read_topic(spark, arguments), arguments, arguments.interval
    )


def _inquire(arguments: argparse.Namespace) -> None:
    _output_result(
        operations.inquire(
            Warehouse(_create_session(arguments), arguments.warehouse), arguments.cards
        ),
        arguments,
    )


def _archive(arguments: argparse.Namespace) -> None:
    operations.archive(
        Warehouse(_create_session(arguments), arguments.warehouse),
        arguments.before,
        _build_policy(arguments),
    )


def _sql(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments)
    warehouse = Warehouse(spark, arguments.warehouse)
    spark.table(warehouse.declare_ledger()).createOrReplaceTempView("ledger")
    warehouse.lookup().read().createOrReplaceTempView("lookup")
    _output_result(spark.sql(arguments.query), arguments)


def _ingest(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments)
    lines = feeds.read_lines(spark.readStream, arguments.folder, feeds.TRANSACTIONS)
    _run_streaming_job(
        DumpIngestion(Warehouse(spark, arguments.warehouse)), lines, arguments
    )


def _build_parser() -> argparse.ArgumentParser:
    data, warehouse, source, result, policy = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    data.add_argument("--data", required=True, help="folder of input tables")
    warehouse.add_argument(
        "--warehouse",
        required=True,
        help="folder of the stored tables and stream checkpoints",
    )
    service = argparse.ArgumentParser(add_help=False, parents=[warehouse])
    service.add_argument(
        "--once",
        action="store_true",
        help="take what has arrived and stop, as for a scheduled run",
    )
    one_source = source.add_mutually_exclusive_group(required=True)
    one_source.add_argument("--kafka", nargs=2, metavar=("BROKERS", "TOPIC"))
    one_source.add_argument(
        "--folder", help="folder in which Parquet files of records land"
    )
    source.add_argument(
        "--max-per-batch",
        type=int,
        help="most Kafka records, or files, in one micro-batch",
    )
    result.add_argument(
        "--result",
        help="new folder to write the result to, instead of showing its first rows",
    )
    for field in fields(Policy):
        policy.add_argument(
            f"--{field.name.replace('_', '-')}", type=field.type, default=field.default
        )

    parser = argparse.ArgumentParser(
        prog="cardsieve", description="Card-payment fraud screening on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        action: Callable, purpose: str, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=purpose, parents=options
        )
        added.set_defaults(action=action)
        return added

    command(_list, "list the jobs")
    command(_describe, "say what a job returns").add_argument(
        "job", choices=get_all_jobs(), metavar="JOB"
    )

    run = command(_run, "run one job to its end", data, result)
    run.add_argument("job", choices=get_all_jobs(), metavar="JOB")
    run.add_argument(
        "--warehouse",
        help="folder of the job's stored tables; scratch space by default",
    )

    screen = command(
        _screen, "screen a live topic until stopped", data, service, source, policy
    )
    screen.add_argument(
        "--refresh-seconds", type=float, help="pause between refreshes of the lookup"
    )

    operate = command(
        _operate,
        "screen and take in deliveries until stopped",
        data,
        service,
        source,
        policy,
    )
    for feed in feeds.FEEDS:
        operate.add_argument(
            f"--{feed.name}",
            required=True,
            help=f"landing folder of the delivered {feed.name}",
        )

    watch = command(
        _watch,
        "run a monitor or pattern detector on a live topic until stopped",
        service,
        source,
    )
    watch.add_argument("watcher", choices=_MONITORS | _INTEGRITY_MONITORS)
    watch.add_argument(
        "--data",
        help="folder of input tables, for the watchers that need the gazetteer",
    )
    watch.add_argument(
        "--interval", default="1 minute", help="time between micro-batches"
    )

    ingest = command(
        _ingest, "upsert CSV dumps into the ledger as they land, until stopped", service
    )
    ingest.add_argument(
        "--folder",
        required=True,
        help="landing folder, with a delivered_on=DATE folder per delivery",
    )

    inquire = command(
        _inquire, "fetch the profile and transactions of some cards", warehouse, result
    )
    inquire.add_argument("cards", nargs="+", metavar="CARD")

    archive = command(
        _archive, "move old transactions out of the live ledger", warehouse, policy
    )
    archive.add_argument(
        "--before",
        required=True,
        type=date.fromisoformat,
        help="first day that stays, as YYYY-MM-DD",
    )

    command(
        _sql, "query the views 'ledger' and 'lookup'", warehouse, result
    ).add_argument("query")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cardsieve").setLevel(logging.INFO)
    arguments.action(arguments)
