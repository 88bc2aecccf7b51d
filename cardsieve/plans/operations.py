"""Warehouse-level jobs: end-to-end processing, card inquiries and archival."""

import logging
from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardsieve.analytics.verdicts import BLOCKING_DECLINES
from cardsieve.functions.rules import IS_FRAUD
from cardsieve.operators import profiles
from cardsieve.operators.relational import attach, create_literal_df, top_n_per_key
from cardsieve.plans import live
from cardsieve.plans.ledger import LEDGER_COLUMNS
from cardsieve.plans.profiles import apply_deliveries
from cardsieve.plans.registry import job
from cardsieve.policy import DEFAULT_POLICY, Policy
from cardsieve.sources.feeds import FeedLines
from cardsieve.sources.inputs import Inputs
from cardsieve.storage import scratch
from cardsieve.storage.buckets import KeyFilter
from cardsieve.storage.ledger import SOURCE
from cardsieve.storage.warehouse import Warehouse
from cardsieve.streaming.operation import ScreeningPipeline

log = logging.getLogger(__name__)

ARCHIVE_BEFORE = date(2024, 1, 1)


def build_screening_pipeline(
    inputs: Inputs,
    warehouse: Warehouse,
    feed_lines: FeedLines,
    policy: Policy = DEFAULT_POLICY,
) -> ScreeningPipeline:
    """Build a screening stream that also ingests ``feed_lines`` and rebuilds the lookup after each delivery."""
    on_delivery = partial(apply_deliveries, inputs, warehouse, policy=policy)
    return ScreeningPipeline(
        warehouse, inputs.postcodes(), feed_lines, on_delivery, policy
    )


def inquire(warehouse: Warehouse, cards: DataFrame | Iterable[str]) -> DataFrame:
    """Return the profiles and all live and archived transactions of the given cards, using bucket pruning."""
    if not isinstance(cards, DataFrame):
        cards = create_literal_df(
            warehouse.spark, "card_id string", ([card_id] for card_id in cards)
        )
    key_filter = KeyFilter(cards, "card_id", is_exact=False)
    profiles_df = (
        warehouse.lookup()
        .read(key_filter)
        .selectExpr(
            "card_id",
            "true AS in_lookup",
            "`limit`",
            "score",
            "postcode AS last_postcode",
            "transaction_date AS last_transaction_date",
        )
    )
    requested_df = (
        cards.select("card_id")
        .distinct()
        .join(profiles_df, "card_id", "left")
        .fillna(False, "in_lookup")
    )
    ledger_df = warehouse.ledger().read_with_archive(key_filter)
    ledger_df = ledger_df.select(
        "card_id", "ts", "amount", "postcode", "pos_id", "status", "seq"
    )
    unmatched_df = requested_df.join(
        ledger_df.select("card_id").distinct(), "card_id", "left_anti"
    )
    # Equivalent to an outer join, which is avoided because AQE cannot split skewed partitions on its nullable side.
    result_df = attach(ledger_df, requested_df, "card_id", how="inner").unionByName(
        unmatched_df, allowMissingColumns=True
    )
    return result_df.select(*requested_df.columns, *ledger_df.columns[1:])


def archive(
    warehouse: Warehouse, before: date, policy: Policy = DEFAULT_POLICY
) -> None:
    """Archive transactions older than ``before``, except those that a card's profile depends on."""
    ledger = warehouse.ledger()
    with scratch.scope(warehouse.spark):
        ledger_df = ledger.read(gathered=True, staged=True)
        superseded_folders = ledger.move_to_archive(
            profiles.flag_profile_basis(ledger_df, before, policy), before
        )
    warehouse.declare_ledger()
    for folder in superseded_folders:
        log.info(
            "an earlier run wrote %s, which is superseded and can be expired", folder
        )


@job
def warehouse_operation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline on one warehouse: history load, deliveries, lookup rebuilds and live screening.

    One row per transaction, read from the catalog view ``ledger``. ``source`` is its last writer: ``history``,
    ``delivery`` or ``stream``. Each delivery is merged into the stored ledger and dimensions, and the lookup is rebuilt
    from them, just before the first message of a later day. A rerun processes only new deliveries and messages.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    replay = live.set_up_replay(inputs, warehouse)
    build_screening_pipeline(inputs, warehouse, inputs.data_lines).run(replay).finish()
    return spark.table(warehouse.declare_ledger()).selectExpr(
        *LEDGER_COLUMNS, f"{SOURCE} AS source", "seq"
    )


@job
def card_inquiry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up the current profile and all transactions of cards that screening blocked or quarantined as unknown.

    One row per ledger row of each card, or one with nulls if it has none. ``in_lookup`` indicates whether the card has
    a profile. ``cardsieve inquire`` runs the same query for arbitrary cards.
    """
    screener = live.screened(spark, data_dir, output_dir)
    unknown_df = (
        screener.quarantine().where("reason = 'unknown_card'").select("card_id")
    )
    latest_verdicts_df = top_n_per_key(
        screener.verdicts(), ["card_id"], "seq DESC", BLOCKING_DECLINES, "place"
    )
    blocked_df = (
        latest_verdicts_df.where(IS_FRAUD)
        .groupBy("card_id")
        .count()
        .where(f"count = {BLOCKING_DECLINES}")
    )
    return inquire(
        screener.warehouse,
        scratch.materialize(blocked_df.select("card_id").union(unknown_df).distinct()),
    )


@job
def ledger_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    before: date = ARCHIVE_BEFORE,
) -> DataFrame:
    """Archive old transactions to keep the ledger small, except those that a card's profile still depends on.

    One row per transaction after screening, with ``store`` set to ``live`` or ``archive``. A card's ten latest accepted
    rows, including ties, stay live regardless of age, so a lookup rebuilt from the live rows alone is unchanged.
    """
    warehouse = live.screened(spark, data_dir, output_dir).warehouse
    archive(warehouse, before)
    return (
        warehouse.ledger().read_with_archive().select(*LEDGER_COLUMNS, "seq", "store")
    )
