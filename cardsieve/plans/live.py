"""Jobs that run the screening stream and feed its verdicts back into the lookup.

``screen`` is the long-running service. The other jobs replay the archived topic through the same streaming code.
"""

import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import cache, partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from cardsieve import schemas
from cardsieve.analytics import card_history
from cardsieve.analytics.verdicts import summarize_card_outcomes
from cardsieve.functions import exprs
from cardsieve.functions.times import DAY, HOUR, floor_seconds, start_of_day, utc_week
from cardsieve.models import rule_weights
from cardsieve.operators import profiles, screening
from cardsieve.operators.relational import attach
from cardsieve.operators.timeline import Timeline
from cardsieve.plans.ledger import LEDGER_COLUMNS
from cardsieve.plans.profiles import (
    apply_deliveries,
    get_current_holders,
    bootstrap_warehouse,
    build_lookup_provenance,
    publish_lookup,
    refresh_lookup,
)
from cardsieve.plans.registry import job
from cardsieve.policy import DEFAULT_POLICY
from cardsieve.session import in_background, run_concurrently
from cardsieve.sources import feeds
from cardsieve.sources.inputs import Inputs
from cardsieve.sources.messages import decode
from cardsieve.sources.replay import Replay, replay_deliveries, replay_topic
from cardsieve.storage import scratch
from cardsieve.storage.warehouse import Warehouse
from cardsieve.streaming import variants
from cardsieve.streaming.job import LIVE_TRIGGER_INTERVAL, Job
from cardsieve.streaming.screening import Screening

# The first arrival date that is screened against the corrected lookup.
LOOKUP_SWAP_DATE = date(2024, 7, 24)
# Rebuild interval and cutover delay, both in arrival time, used when no schedule is provided.
REBUILD_EVERY, REBUILD_TAKES = 4 * DAY, 6 * HOUR
_CATALOG_SYNC_INTERVAL_SECONDS = 60


def screen(
    inputs: Inputs,
    screener: Screening,
    stream: DataFrame,
    refresh_seconds: float | None = None,
    stop: Event | None = None,
) -> None:
    """Screen a live topic in one-second micro-batches, refreshing the catalog view ``ledger`` every minute.

    Args:
        stream: the streaming DataFrame from ``topic.read_kafka`` or ``topic.read_folder``.
        refresh_seconds: the delay between lookup refreshes from the warehouse's ledger and dimensions;
            screening continues during a refresh.
        stop: signals a graceful shutdown; all available messages are processed before the call returns.
    """
    warehouse = screener.warehouse
    bootstrap_warehouse(inputs, warehouse, screener.policy)
    last_refresh = time.monotonic()
    last_catalog_sync = float("-inf")
    with screener.running(stream, LIVE_TRIGGER_INTERVAL) as query:
        while not query.awaitTermination(1):
            if stop and stop.is_set():
                query.processAllAvailable()
                break
            if refresh_seconds and time.monotonic() >= last_refresh + refresh_seconds:
                refresh_lookup(inputs, warehouse, policy=screener.policy)
                last_refresh = time.monotonic()
            if time.monotonic() >= last_catalog_sync + _CATALOG_SYNC_INTERVAL_SECONDS:
                warehouse.declare_ledger()
                last_catalog_sync = time.monotonic()
    warehouse.declare_ledger()


def set_up_replay(
    inputs: Inputs, warehouse: Warehouse, at_least: int = 1, breaks: Sequence[int] = ()
) -> Replay:
    """Stage the archived topic for replay while bootstrapping the initial ledger and lookup."""
    folder = warehouse.path(f"replays/{Screening.name}")
    replay, _ = run_concurrently(
        inputs.spark,
        lambda: replay_topic(inputs.topic(), folder, at_least, breaks),
        lambda: bootstrap_warehouse(inputs, warehouse),
    )
    return replay


def screened(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    kind: Callable[[Warehouse, DataFrame], Job] = Screening,
) -> Job:
    """Replay the archived topic through a screening job and return the completed job."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    replay = set_up_replay(inputs, warehouse)
    return kind(warehouse, inputs.postcodes()).run(replay)


@job
def stream_fraud_screening(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Screen the stream against each card's limit, credit score and travel speed, and record every verdict.

    One row per scored message. Verdicts are written to the ledger, genuine transactions update the card's position in
    the lookup, and unscored messages are quarantined. Results are independent of batch boundaries and restarts.
    """
    verdicts = screened(spark, data_dir, output_dir).verdicts()
    return verdicts.select("seq", *schemas.names(schemas.TRANSACTION))


@job
def stream_ledger_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a single deduplicated ledger of historical transactions and streamed verdicts.

    Returns the full ledger after the last message. ``seq`` identifies the message that inserted the row. It is null
    for historical rows, which take precedence over duplicates in the stream.
    """
    return spark.table(
        screened(spark, data_dir, output_dir).warehouse.declare_ledger()
    ).select(*LEDGER_COLUMNS, "seq")


@job
def stream_profile_write_back(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the lookup current while screening: each genuine transaction updates its card's postcode and timestamp.

    Returns the lookup after the last message. Limits, scores and amounts stay as published until the next rebuild.
    """
    return screened(spark, data_dir, output_dir).warehouse.lookup().read()


@job
def stream_hourly_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a dashboard table of verdicts and declined amounts by event-time hour and cardholder country.

    One row per hour and country with a verdict. Late and future-dated messages count in their event-time hour, and
    ``fraud_cards`` is an exact count.
    """
    return screened(spark, data_dir, output_dir, variants.DashboardScreening).hours()


@job
def stream_adaptive_limits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Screen the stream with limits that are recomputed after every genuine transaction.

    One row per scored message. ``limit`` is based on the card's ten latest accepted amounts as of that message,
    across both the history and the stream.
    """
    verdicts = screened(
        spark, data_dir, output_dir, variants.AdaptiveScreening
    ).verdicts()
    return verdicts.select("seq", "card_id", "limit", "status")


@job
def stream_score_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Screen the stream against a credit score feed, using the score as of each message's arrival time.

    One row per scored message. A delivery takes effect the following day. ``score_date`` identifies the delivery used
    and is null if the published score still applied.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    feed = variants.ScoreFeed(warehouse)
    replay, _ = run_concurrently(
        spark,
        lambda: set_up_replay(inputs, warehouse),
        lambda: feed.run(
            replay_deliveries(
                inputs.archived_lines(feeds.SCORES), feed.replay_folder, feeds.SCORES
            )
        ),
    )
    verdicts = (
        variants.ScoreFeedScreening(warehouse, inputs.postcodes())
        .run(replay)
        .verdicts()
    )
    return verdicts.select("seq", "card_id", "score", "score_date", "status")


@job
def stream_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every live verdict with a model trained on the history, so the riskiest can be reviewed first.

    One row per scored message. ``probability`` is computed from the saved rule weights and is null if there were too
    few labels to fit them.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    replay = set_up_replay(inputs, warehouse)
    history = warehouse.ledger().history.read()
    lookup = warehouse.lookup().profiles.read()
    rule_weights.save(
        warehouse,
        rule_weights.fit(
            card_history.rule_evidence(history, lookup, inputs.postcodes())
        ),
    )
    verdicts = (
        variants.ModelScreening(warehouse, inputs.postcodes()).run(replay).verdicts()
    )
    return verdicts.select("seq", "card_id", "status", "probability")


@job
def stream_restart_recovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stop, crash and restart the screening job, then summarize its final stored outputs per card.

    One row per published card, with its verdict counts, quarantined message counts and final position. The results
    must match those of an uninterrupted run.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    screener = variants.run_recovery_drill(
        warehouse, set_up_replay(inputs, warehouse, at_least=3), inputs.postcodes()
    )
    return summarize_card_outcomes(
        warehouse.lookup().read(), screener.verdicts(), screener.quarantine()
    )


@job
def profile_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and republish the lookup after streamed verdicts have been merged into the ledger.

    Returns the new lookup, with each card's ``previous_limit``. Only genuine verdicts affect the result.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = screened(spark, data_dir, output_dir).warehouse
    previous_limits = (
        warehouse.lookup()
        .profiles.read()
        .selectExpr("card_id", "`limit` AS previous_limit")
    )
    return publish_lookup(inputs, warehouse).join(previous_limits, "card_id", "left")


@job
def stream_profile_swap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    swap_day: date = LOOKUP_SWAP_DATE,
) -> DataFrame:
    """Hot-swap a corrected lookup into the running screening job, preserving card positions and streaming state.

    One row per scored message, with the ``lookup_version`` used to score it. The second version applies from the first
    message that arrived on or after ``swap_day``.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    (swap_seq,) = (
        inputs.topic()
        .where(f"arrival_ts >= {start_of_day(swap_day)}")
        .selectExpr("min(seq)")
        .first()
    )
    replay = set_up_replay(
        inputs, warehouse, breaks=[] if swap_seq is None else [swap_seq]
    )
    screener = Screening(warehouse, inputs.postcodes())
    with screener.running(replay.stream) as query:
        replay.feed(query, until=swap_seq)
        if swap_seq is not None:
            apply_deliveries(inputs, warehouse, inputs.data_lines, with_verdicts=False)
        replay.feed(query)
    return screener.verdicts().select(
        "seq", "card_id", "lookup_version", "limit", "score", "status"
    )


def _get_rebuild_schedule(inputs: Inputs) -> list[tuple[int, int, int]]:
    """Return the number, exclusive read cutoff ``seq`` and cutover ``seq`` of rebuilds that cut over in the topic."""
    rebuilds, topic = inputs.rebuilds(), inputs.topic()
    if rebuilds is None:
        periods = topic.selectExpr(
            "*", f"{floor_seconds('arrival_ts', REBUILD_EVERY)} AS rebuild_no"
        )
        cutover_expr = f"min(seq) FILTER (WHERE unix_seconds(arrival_ts) >= rebuild_no + {REBUILD_TAKES})"
        rebuilds = periods.groupBy("rebuild_no").agg(*exprs("min(seq)", cutover_expr))
    (last_seq,) = topic.selectExpr("max(seq)").first()
    schedule = (
        (rebuild_no, read_seq + 1, max(cutover_seq, read_seq + 1))
        for rebuild_no, read_seq, cutover_seq in rebuilds.dropna().collect()
    )
    return [
        rebuild
        for rebuild in schedule
        if last_seq is not None and rebuild[-1] <= last_seq
    ]


@job
def concurrent_refresh_screening(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Screen the topic continuously while scheduled rebuilds from the growing ledger replace the lookup.

    One row per scored message, with the ``lookup_version``, limit and score applied to it.

    The table ``lookup_rebuilds`` defines the last message each rebuild reads from the ledger and the message at which
    it cuts over. Without it, a rebuild starts every four days in arrival time and cuts over six hours later. Screening
    continues while the rebuild runs in the background. Rebuilds may overlap, and a failed rebuild is never published.
    Verdicts are independent of execution timing and batch boundaries.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    screener = Screening(warehouse, inputs.postcodes())
    profile_table = warehouse.lookup().profiles
    pending = {}
    (last_screened_seq,) = screener.decisions.read().selectExpr("max(seq)").first()
    events = sorted(
        (seq, is_cutover, f"rebuild-{rebuild_no}-before{first_unread_seq}")
        for rebuild_no, first_unread_seq, cutover_seq in _get_rebuild_schedule(inputs)
        if last_screened_seq is None or cutover_seq > last_screened_seq
        for seq, is_cutover in ((first_unread_seq, False), (cutover_seq, True))
    )
    replay = set_up_replay(inputs, warehouse, breaks=[seq for seq, *_ in events])

    @cache
    def get_cached_holders(*dimension_versions: int) -> DataFrame:
        return scratch.materialize(get_current_holders(inputs, warehouse))

    def get_holders() -> DataFrame:
        return get_cached_holders(
            *(
                warehouse.dimension(feed).version
                for feed in (feeds.MEMBERS, feeds.SCORES)
            )
        )

    def rebuild_lookup(ledger_rows: DataFrame) -> DataFrame:
        return scratch.materialize(profiles.build_lookup(ledger_rows, get_holders()))

    with scratch.scope(spark), ThreadPoolExecutor() as pool, screener.running(
        replay.stream
    ) as query:
        for seq, is_cutover, label in events:
            replay.feed(query, until=seq)
            if is_cutover:
                future, metadata = pending.pop(label)
                profile_table.replace(future.result(), label, metadata)
            else:
                ledger = warehouse.ledger()
                snapshot = ledger.read().where(f"seq IS NULL OR seq < {seq}L")
                rebuild_task = partial(rebuild_lookup, snapshot)
                metadata = build_lookup_provenance(
                    ledger, DEFAULT_POLICY, with_verdicts=False
                ) | {"has_verdicts": True}
                pending[label] = in_background(pool, spark, rebuild_task), metadata
        replay.feed(query)
    return screener.verdicts().select(
        "seq", "card_id", "amount", "ts", "lookup_version", "limit", "score", "status"
    )


@job
def weekly_screening_cycle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the weekly cycle: refresh the lookup, screen the week's messages and write the verdicts to the ledger.

    One row per scored message, with the Monday of its arrival week and that week's limit. Each refresh is incremental
    and ranks only the cards affected by the previous week.

    A rerun screens only messages without a verdict, including the remainder of a partially processed week.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    initial_lookup = warehouse.table("first_weekly_lookup", schemas.PROFILE)
    postcodes = inputs.postcodes()
    initial_lookup.replace(
        bootstrap_warehouse(inputs, warehouse), warehouse.ledger().history.last_label
    )
    to_score = screening.select_messages_to_score(
        screening.validate_against_lookup(
            decode(inputs.records()), initial_lookup.read(), postcodes
        )
    )
    to_score = to_score.selectExpr(
        *schemas.names(schemas.MESSAGE),
        "lat",
        "lon",
        f"{utc_week('arrival_ts')} AS week_start",
    )

    ledger = warehouse.ledger()
    verdict_schema = f"{schemas.MESSAGE}, lat double, lon double, week_start date, limit bigint, status string"
    verdict_table = warehouse.table("weekly_verdicts", verdict_schema)
    pending_messages = to_score.join(verdict_table.read(), "seq", "left_anti")
    messages = Timeline.store(
        pending_messages.sortWithinPartitions("week_start"), ["card_id"], "seq"
    )
    (last_started_week,) = verdict_table.read().selectExpr("max(week_start)").first()

    def write_verdicts_to_ledger(label: str) -> None:
        ledger.record(screening.to_ledger_rows(verdict_table.written_by(label)), label)

    def prepare_card_terms(week: date) -> DataFrame:
        if last_started_week is None or week > last_started_week:
            refresh_lookup(inputs, warehouse, f"week-{week}")
            return screening.card_terms(warehouse.lookup().profiles.read(), postcodes)
        # Resume a partially processed week with its original lookup and the card positions from its existing verdicts.
        recent_verdicts = verdict_table.read().where(f"week_start >= DATE '{week}'")
        prior_ledger = attach(
            ledger.read(), recent_verdicts.select("seq"), "seq", how="left_anti"
        )
        positions = screening.get_last_positions(
            recent_verdicts.where(f"week_start = DATE '{week}'")
        )
        lookup = profiles.build_lookup(
            prior_ledger, get_current_holders(inputs, warehouse)
        )
        return screening.card_terms(lookup, postcodes, positions)

    if verdict_table.version:
        write_verdicts_to_ledger(verdict_table.last_label)
    for week, last_seq in sorted(
        messages.rows.groupBy("week_start").max("seq").collect()
    ):
        week_messages = messages.where(f"week_start = DATE '{week}'").attach(
            prepare_card_terms(week), "card_id"
        )
        verdict_table.append(
            screening.judge(week_messages), f"week-{week}-to{last_seq}"
        )
        write_verdicts_to_ledger(verdict_table.last_label)
    return verdict_table.read().select(
        "seq", "card_id", "week_start", "limit", "status"
    )
