"""Jobs for migrating from the legacy system: computing its ledger keys, auditing collisions and replaying its stores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cardsieve import schemas
from cardsieve.functions.keys import RANDOM_KEY_EXPR
from cardsieve.operators import legacy, profiles, screening, transactions
from cardsieve.operators.relational import without
from cardsieve.operators.timeline import Timeline
from cardsieve.plans.profiles import get_initial_holders
from cardsieve.plans.registry import job
from cardsieve.session import run_concurrently
from cardsieve.sources.inputs import Inputs
from cardsieve.sources.messages import decode, decode_valid_messages
from cardsieve.storage import scratch
from cardsieve.storage.warehouse import Warehouse


@job
def ledger_load_sum_key(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the history into a ledger keyed by the checksum of card number plus amount, deduplicating on that key.

    One row per key, containing one of the ``source_rows`` postings that share it. Postings without a numeric card ID
    or a finite amount are quarantined.
    """
    history = Inputs(spark, data_dir).history()
    warehouse = Warehouse(spark, output_dir)
    schema = f"unique_id bigint, source_rows bigint, {schemas.TRANSACTION}"
    ledger = warehouse.keyed_table("sum_key_ledger", schema, "unique_id")
    run_concurrently(
        spark,
        lambda: ledger.upsert(legacy.deduplicate_by_batch_key(history)),
        lambda: warehouse.quarantine(
            "sum_key_history", history.where(f"NOT ({legacy.HAS_LEGACY_BATCH_KEY})")
        ),
    )
    return ledger.read()


@job
def ledger_load_random_key(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load every posting unchanged into a new ledger with random surrogate keys, so that no row overwrites another.

    One row per posting, including duplicates and invalid rows. Keys are 32 hexadecimal digits and stable once stored.
    """
    keyed_history = (
        Inputs(spark, data_dir)
        .history()
        .selectExpr(f"{RANDOM_KEY_EXPR} AS unique_id", "*")
    )
    return Warehouse(spark, output_dir).save("random_key_ledger", keyed_history)


@job
def message_checksum_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each message's legacy 32-bit ledger key, used to look up its row in the legacy store.

    One row per valid message, including the hash input. ``legacy_id`` differs from ``unique_id`` for
    purchases in hour 12, which the legacy system parsed as hour 00.
    """
    return legacy.compute_message_keys(
        decode_valid_messages(Inputs(spark, data_dir).records())
    )


@job
def key_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct transactions that collisions would overwrite under each of the two legacy 32-bit keys.

    One row for the ``sum`` key and one for the ``content`` key. ``lost`` is the number of transactions in excess of
    one per key, and ``cross_card_keys`` counts keys shared by multiple cards.
    """
    return legacy.count_key_collisions(Inputs(spark, data_dir).history())


@job
def legacy_parity_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    restarts_after: Sequence[int] | None = None,
) -> DataFrame:
    """Rebuild the legacy ledger and lookup, reproducing their defects, and reconcile against the correct ledger.

    One row per transaction in either ledger. ``finding`` is ``agree``, ``status_differs``, ``lost_by_legacy`` or
    ``only_in_legacy``; ``legacy_run`` is the run that last wrote the row, or 0 for the batch load.

    The two stores are saved as ``legacy_ledger`` and ``legacy_lookup``.

    Args:
        restarts_after: the last ``seq`` of each interrupted legacy run. Defaults to the values in the table
            ``legacy_restarts``, or to no restarts if that table is missing.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    history = inputs.history()
    holders = get_initial_holders(inputs)
    postcodes = inputs.postcodes()
    decoded = scratch.materialize(decode(inputs.records()).drop("payload"))

    def build_legacy_ledger() -> DataFrame:
        restarts = inputs.restarts() if restarts_after is None else restarts_after
        ledger, lookup = legacy.replay_stores(
            history, holders, decoded, postcodes, restarts
        )
        warehouse.save("legacy_lookup", lookup)
        return warehouse.save("legacy_ledger", ledger)

    def build_correct_ledger() -> DataFrame:
        baseline = scratch.materialize(transactions.deduplicate_postings(history))
        validated = screening.validate_against_lookup(
            decoded, profiles.build_lookup(baseline, holders), postcodes
        )
        verdicts = screening.judge(
            Timeline.store(
                screening.select_messages_to_score(validated), ["card_id"], "seq"
            )
        )
        new_rows = without(
            screening.to_ledger_rows(verdicts).drop("seq"),
            baseline,
            schemas.TRANSACTION_KEY,
        )
        return baseline.unionByName(scratch.materialize(new_rows))

    return legacy.reconcile(
        *run_concurrently(spark, build_legacy_ledger, build_correct_ledger)
    )
