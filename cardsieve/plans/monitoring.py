"""Jobs that replay the archived topic through the streaming monitors and pattern detectors."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardsieve.plans.profiles import bootstrap_warehouse
from cardsieve.plans.registry import job
from cardsieve.session import run_concurrently
from cardsieve.sources.inputs import Inputs
from cardsieve.sources.replay import replay_topic
from cardsieve.storage.warehouse import Warehouse
from cardsieve.streaming import monitors, patterns
from cardsieve.streaming.deduplication import Deduplication
from cardsieve.streaming.job import Job


def _run_replay(monitor: Job, data_dir: str) -> Job:
    return monitor.run(
        replay_topic(Inputs(monitor.spark, data_dir).topic(), monitor.replay_folder)
    )


def _run_replay_with_lookup(
    monitor_factory: Callable[[Warehouse, DataFrame], Job],
    warehouse: Warehouse,
    data_dir: str,
) -> Job:
    inputs = Inputs(warehouse.spark, data_dir)
    monitor = monitor_factory(warehouse, inputs.postcodes())
    replay, _ = run_concurrently(
        warehouse.spark,
        lambda: replay_topic(inputs.topic(), monitor.replay_folder),
        lambda: bootstrap_warehouse(inputs, warehouse),
    )
    return monitor.run(replay)


@job
def stream_deduplicate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate streamed transactions, keeping the first occurrence regardless of how late a duplicate arrives.

    One row per card, amount and timestamp among the valid messages, whether or not the card has a profile.
    """
    return _run_replay(
        Deduplication(Warehouse(spark, output_dir)), data_dir
    ).transactions.read()


@job
def stream_batch_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the messages received and processed in each second of the stream.

    One row per second in which a message arrived. A message counts as processed if it was scored, was a duplicate, or
    referenced an unknown card.
    """
    return _run_replay_with_lookup(
        monitors.BatchCounts, Warehouse(spark, output_dir), data_dir
    ).counts()


@job
def stream_record_numbers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Number processed messages sequentially within each topic partition to provide a gapless audit trail.

    One row per message that was scored, was a duplicate, or referenced an unknown card. ``number_in_batch`` resets
    for each second of arrival time.
    """
    return _run_replay_with_lookup(
        monitors.RecordNumbers, Warehouse(spark, output_dir), data_dir
    ).trail.read()


@job
def stream_preview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Show operators the first ten raw messages of each second.

    One row per previewed message, selected by ``seq``. Payloads are neither truncated nor validated.
    """
    return _run_replay(monitors.Preview(Warehouse(spark, output_dir)), data_dir).shown()


@job
def stream_arrival_lag(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor delayed, future-dated and out-of-order messages per topic partition and hour.

    One row per partition and arrival hour, over the valid messages. A message is delayed if its lag exceeds one
    minute, and out of order if a purchase with a later event time has already arrived for the same card.
    """
    return _run_replay(
        monitors.ArrivalLag(Warehouse(spark, output_dir)), data_dir
    ).report()


@job
def stream_heavy_hitters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track cards and terminals that account for at least 0.5% of the stream, to detect traffic spikes early.

    One row per qualifying card or terminal. ``messages`` never overestimates the true count, and underestimates it
    by less than 0.1% of ``total_messages``.
    """
    return _run_replay(
        monitors.HeavyHitters(Warehouse(spark, output_dir)), data_dir
    ).report()


@job
def stream_velocity_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on cards with four or more transactions within a ten-minute sliding window.

    One row per card and window; windows slide every five minutes. Duplicates are excluded, and late messages update
    earlier alerts.
    """
    return _run_replay(
        patterns.VelocityAlerts(Warehouse(spark, output_dir)), data_dir
    ).alerts.read()


@job
def stream_card_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each card's transactions, starting a new session after more than 30 minutes of inactivity.

    One row per session, including single-transaction sessions, with its time span, total and distinct postcode count.
    """
    return _run_replay(
        patterns.CardSessions(Warehouse(spark, output_dir)), data_dir
    ).sessions()


@job
def stream_probe_then_spend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect card testing: a charge of at most 2 followed within ten minutes by a charge of at least 100.

    One row per matching large charge, with the number of preceding test charges (``probes``) and their latest ``seq``.
    """
    return _run_replay(
        patterns.ProbeThenSpend(Warehouse(spark, output_dir)), data_dir
    ).findings()
