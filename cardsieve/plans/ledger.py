"""Jobs that load the ledger and apply corrections to it."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve import schemas
from cardsieve.functions.keys import identity_key
from cardsieve.operators import sieve, transactions
from cardsieve.plans.registry import job
from cardsieve.session import run_concurrently
from cardsieve.sources import feeds
from cardsieve.sources.inputs import Inputs
from cardsieve.sources.replay import replay_deliveries
from cardsieve.storage import buckets
from cardsieve.storage.ledger import Ledger
from cardsieve.storage.warehouse import Warehouse
from cardsieve.streaming.ingestion import DumpIngestion

LEDGER_COLUMNS = schemas.names(schemas.LEDGER)


def get_current_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None, archived: bool = True
) -> DataFrame:
    """Return the stored ledger with corrections and verdicts, or the deduplicated input history if none is loaded."""
    ledger = Warehouse(spark, output_dir).ledger() if output_dir else None
    if not ledger or not ledger.is_loaded:
        return transactions.deduplicate_postings(Inputs(spark, data_dir).history())
    return (ledger.read_with_archive() if archived else ledger.read()).select(
        LEDGER_COLUMNS
    )


def load_history(warehouse: Warehouse, history: DataFrame, label: str = "") -> Ledger:
    """Upsert postings into the ledger, quarantining those without a card ID, finite amount or valid timestamp."""
    ledger = warehouse.ledger()

    def upsert_postings() -> None:
        postings = history.where("card_id IS NOT NULL")
        if not ledger.is_loaded:
            postings = buckets.repartition_by_shard(
                postings, "card_id", "transaction_dt", "amount"
            )
        ledger.load(transactions.deduplicate_postings(postings), label)

    run_concurrently(
        warehouse.spark,
        upsert_postings,
        lambda: warehouse.quarantine("history", transactions.unkeyed(history), label),
    )
    return ledger


def load_inputs(inputs: Inputs, warehouse: Warehouse) -> Ledger:
    """Load the input folder's history into the ledger, unless this version of it is already loaded."""
    return load_history(warehouse, inputs.history(), inputs.history_label())


def load_deliveries(warehouse: Warehouse, lines: DataFrame) -> None:
    """Upsert the data lines of dated transaction dumps into the ledger, quarantining invalid lines."""
    postings = feeds.parse(lines, feeds.TRANSACTIONS)
    label = f"lines-{lines.selectExpr(feeds.DIGEST).first()[0]}"
    rejects = feeds.build_quarantine_rows(lines, transactions.unkeyed(postings))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.ledger().deliver(
            transactions.deduplicate_per_delivery(postings), label
        ),
        lambda: warehouse.quarantine("delivered_transactions", rejects, label),
    )


@job
def ledger_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently upsert the history into the ledger, keyed by card, amount and timestamp.

    Returns the ledger's current rows with their ``unique_id``. Conflicting duplicates resolve to the minimum status,
    so FRAUD takes precedence over GENUINE. Postings without a valid key are quarantined with a reason.
    """
    warehouse = Warehouse(spark, output_dir)
    ledger_rows = load_inputs(Inputs(spark, data_dir), warehouse).read()
    warehouse.declare_ledger()
    return ledger_rows.selectExpr(
        f"{identity_key('card_id', 'amount', 'ts')} AS unique_id", *LEDGER_COLUMNS
    )


@job
def ledger_merge_dumps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge dumps of late postings and corrections into the ledger, keeping each transaction's latest delivery.

    Returns the full ledger. ``delivered_on`` is the latest delivery containing the row, and ``change`` is
    ``inserted``, ``updated`` or ``unchanged`` relative to the loaded history.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    run_concurrently(
        spark,
        lambda: load_inputs(inputs, warehouse),
        lambda: load_deliveries(warehouse, inputs.data_lines(feeds.TRANSACTIONS)),
    )
    warehouse.declare_ledger()
    ledger = warehouse.ledger()
    baseline = ledger.history.read()
    delivered = ledger.deliveries.read()
    if sieve.should_use_bloom_filter(spark, buckets.estimate_input_bytes(baseline)):
        baseline = sieve.apply_bloom_filter(
            baseline, delivered, schemas.TRANSACTION_KEY, delivered.count()
        )
    merged = transactions.classify_net_changes(ledger.read(), baseline)
    return merged.select(*LEDGER_COLUMNS, "delivered_on", "change")


@job
def stream_dump_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert transaction dumps into the ledger as they land in a folder, and log row counts for each delivery.

    One row per delivery date. ``parsed`` rows are broken down into rows without a key, duplicates within the
    delivery (``collapsed``), and inserted, updated and unchanged rows.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    lines = inputs.archived_lines(feeds.TRANSACTIONS)
    ingestion = DumpIngestion(warehouse)
    run_concurrently(
        spark,
        lambda: ingestion.run(
            replay_deliveries(lines, ingestion.replay_folder, feeds.TRANSACTIONS)
        ),
        lambda: load_inputs(inputs, warehouse),
    )
    dates = lines.select("delivered_on").distinct()
    return warehouse.save(
        "delivery_log",
        dates.join(ingestion.delivery_log(), "delivered_on", "left").fillna(0),
    )


@job
def ledger_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every version of each corrected transaction with its validity period (SCD Type 2).

    Redelivering an unchanged row does not create a version. ``valid_from`` is null for the loaded history, and
    ``valid_to`` is null for the current version. Transactions that never changed are excluded.
    """
    inputs = Inputs(spark, data_dir)
    delivered = transactions.filter_valid_postings(inputs.delivered(feeds.TRANSACTIONS))
    return transactions.build_version_history(
        transactions.deduplicate_postings(inputs.history()), delivered
    )
